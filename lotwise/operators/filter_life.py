"""How long a tool's filter will last, learned from its finished replacement cycles.

Tools wear out their filters at their own pace, so the cycles that a tool has finished say most
about the next one. Lots of tools with such a past are forecast from the time that is left
of the mean cycle. Lots of the others are forecast by a forest from the age of the filter and
the sensor levels, which drift as it clogs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .trace import is_filter_replacement

WEAR = ["hours_since_replacement", "filter_differential_pressure", "flow_rate", "motor_current", "vibration"]
PACE = ["usual_hours_left"]
TARGET = "actual_remaining_hours"
FORECAST_COLUMNS = ["lot_id", "equipment_id", "start_time", "split", "hours_since_replacement", TARGET,
                    "predicted_remaining_hours"]


def hours_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3.6e9)


def filter_cycles(maintenance: DataFrame) -> DataFrame:
    """One row per filter and tool: when it came and went, and how long earlier ones lasted.

    ``later`` counts the tool's later replacements; ``usual_hours`` is the mean life of its
    earlier filters, null for the first.
    """
    changes = maintenance.where(is_filter_replacement()).select(
        "equipment_id", F.col("maintenance_date").alias("opened_at")).distinct()
    order = Window.partitionBy("equipment_id").orderBy("opened_at")
    newest = Window.partitionBy("equipment_id").orderBy(F.desc("opened_at"))
    return (changes.withColumn("closed_at", F.lead("opened_at").over(order))
            .withColumn("later", F.row_number().over(newest) - 1)
            .withColumn("usual_hours", F.avg(hours_between("opened_at", "closed_at")).over(
                order.rowsBetween(Window.unboundedPreceding, -1))))


def lots_with_filter(lots: DataFrame, cycles: DataFrame) -> DataFrame:
    """Each lot with the filter that its tool had at its start; lots before the first known one are left out."""
    cycles = cycles.withColumnRenamed("equipment_id", "tool")
    inside = ((F.col("tool") == F.col("equipment_id")) & (F.col("start_time") >= F.col("opened_at"))
              & (F.col("closed_at").isNull() | (F.col("start_time") < F.col("closed_at"))))
    return lots.select("lot_id", "equipment_id", "start_time").join(cycles, inside).drop("tool")


def filter_lots(lots: DataFrame, sensor_means: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Every lot with a filter whose age is known: TRAIN, TEST (the last finished cycle) or CURRENT."""
    age = hours_between("opened_at", "start_time")
    # a sensor that didn't report has a level that no working one shows
    levels = [F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(-1.0)).alias(c) for c in WEAR[1:]]
    return (lots_with_filter(lots, filter_cycles(maintenance))
            .join(sensor_means.select("lot_id", *WEAR[1:]), "lot_id", "left")
            .select("lot_id", "equipment_id", "start_time",
                    F.when(F.col("later") == 0, "CURRENT").when(F.col("later") == 1, "TEST").otherwise("TRAIN").alias("split"),
                    age.alias("hours_since_replacement"), hours_between("start_time", "closed_at").alias(TARGET),
                    (F.col("usual_hours") - age).alias("usual_hours_left"), *levels))


@dataclass
class FilterLife:
    """The two fitted models; either is None without lots to learn it from."""

    pace: PipelineModel | None
    wear: PipelineModel | None

    @classmethod
    def fit(cls, train: DataFrame, seed: int = 42) -> FilterLife:
        known = train.where("usual_hours_left is not null")
        # robust to the few filters that were changed early
        line = LinearRegression(featuresCol="features", labelCol=TARGET, loss="huber")
        forest = RandomForestRegressor(featuresCol="features", labelCol=TARGET, numTrees=100, maxDepth=6,
                                       minInstancesPerNode=20, seed=seed)

        def fitted(rows: DataFrame, columns: list[str], last) -> PipelineModel | None:
            if rows.isEmpty():
                return None
            return Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"), last]).fit(rows)

        return cls(fitted(known, PACE, line), fitted(train, WEAR, forest))

    def predict(self, lots: DataFrame) -> DataFrame:
        """Adds ``predicted_remaining_hours``, never negative; null if nothing was learned."""
        by_pace = F.col("usual_hours_left").isNotNull() if self.pace else F.lit(False)

        def scored(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
            if model is None:
                return rows.withColumn("predicted_remaining_hours", F.lit(None).cast("double"))
            return model.transform(rows).drop("features").withColumn(
                "prediction", F.greatest("prediction", F.lit(0.0))).withColumnRenamed(
                "prediction", "predicted_remaining_hours")

        late = scored(lots.where(~by_pace), self.wear)
        return late if self.pace is None else late.unionByName(scored(lots.where(by_pace), self.pace))


def forecast_errors(forecast: DataFrame, median_hours: float | None) -> DataFrame:
    """Mean absolute error on the TEST lots, beside that of always saying the training median."""
    return forecast.where("split = 'TEST'").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("predicted_remaining_hours") - F.col(TARGET))).alias("mean_absolute_error"),
        F.avg(F.abs(F.lit(median_hours).cast("double") - F.col(TARGET))).alias("median_absolute_error"))
