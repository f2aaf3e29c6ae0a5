"""Lot-level process analytics for wet-clean manufacturing on Spark.

Grades every production lot against limit rules, ranks likely root causes,
recommends corrective actions, builds reporting marts and control-chart
statistics, and trains and explains an equipment failure-risk model. All work
is expressed as DataFrame plans over Parquet tables.
"""

__all__ = ["session", "workspace"]
