"""Small mergeable summaries of sensor readings, from which any period's quartiles follow.

A day of one tool and sensor becomes a quantile sketch (KLL) with its exact count and range.
Merged sketches err no more than one over all readings, so a period reads as many rows as it has
days and never the samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import SENSOR_COLUMNS

#: Accuracy of the sketches: ranks err by about 0.4 % of the readings.
SKETCH_SIZE = 800
SENSOR = ["equipment_id", "parameter_name"]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def day_summaries(samples: DataFrame) -> DataFrame:
    """One summary per tool, sensor and day of distinct samples, without missing readings."""
    readings = (samples.select("equipment_id", F.to_date("measured_at").alias("day"), *SENSOR_COLUMNS)
                .unpivot(["equipment_id", "day"], SENSOR_COLUMNS, "parameter_name", "value")
                .where(F.col("value").isNotNull() & ~F.isnan("value")))
    return readings.groupBy(*SENSOR, "day").agg(
        F.count("*").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def period_quartiles(summaries: DataFrame, period: Column) -> DataFrame:
    """Count, range and approximate quartiles of each tool and sensor in each ``period`` of days."""
    merged = summaries.groupBy(*SENSOR, period.alias("period")).agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank)) for name, rank in QUARTILES.items()}
    return merged.select(*SENSOR, "period", "n", "min", *(q.alias(name) for name, q in quartiles.items()), "max")
