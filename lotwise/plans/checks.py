"""Data-quality queries over a folder of production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..workspace import Workspace

# Input tables counted by ``table_counts``, in report order.
INPUT_TABLES = ["equipment_master", "recipe_master", "chemical_lot", "lot_history",
                "process_condition", "sensor_history", "quality_result", "maintenance_history",
                "action_recommendation", "process_limit", "cause_rule", "action_template"]


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of every input table (minimum 1) and of the main results (no minimum)."""
    ws = Workspace(spark, base, written=["sensor_means", "anomalies"])
    named = [(t, ws.table(t), 1) for t in INPUT_TABLES]
    named += [("anomaly_result", ws.anomalies, None), ("root_cause_result", ws.causes, None),
              ("lot_trend", ws.signal_trend, None)]
    return quality.table_counts(named)


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate keys, missing required values, bad codes and orphan references."""
    return quality.constraint_violations(Workspace(spark, base).tables)


def incomplete_lots(spark: SparkSession, base: str) -> DataFrame:
    """Lots the diagnosis cannot grade for want of a process row, inspection or samples."""
    t = Workspace(spark, base).tables
    return quality.incomplete_lots(t["lot_history"], t["process_condition"], t["quality_result"],
                                   t["sensor_history"])


def sample_count_check(spark: SparkSession, base: str, expected: int = 6) -> DataFrame:
    """Lots whose number of distinct sensor samples is not ``expected``."""
    t = Workspace(spark, base).tables
    return quality.sample_count_check(t["lot_history"], t["sensor_history"], expected)


def value_range_check(spark: SparkSession, base: str) -> DataFrame:
    """Inspection rows with yield out of range, negative defects or an unknown result."""
    return quality.value_range_check(Workspace(spark, base).table("quality_result"))
