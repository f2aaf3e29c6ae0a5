"""Lots graded as their rows stream in, on Spark's keyed aggregation state.

The state of a lot holds its own row, its current process and inspection rows and its
distinct samples, so late, repeated and corrected rows fall into place by themselves. Every
batch emits only the lots that it changed. These are graded by the batch query and appended,
one row for each lot with all its anomalies, also if none are left; readers take each lot's
last row. Lots that arrive before their recipe wait in a table of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import write_stage

FACTS = ["lot_history", "process_condition", "quality_result", "sensor_history"]
BATCH = "batch"


def changed_lots(rows: DataFrame) -> DataFrame:
    """Streamed rows of all tables (see ``keyed.envelope``) to the facts of each lot, and each recipe."""
    newest = F.max_by("quality_result", F.struct("quality_result.inspected_at", "quality_result.quality_id"))
    return rows.groupBy(F.coalesce(*(f"{t}.lot_id" for t in FACTS)).alias("lot_id"),
                        F.col("recipe_master.recipe_id").alias("recipe_id")).agg(
        F.max("lot_history").alias("lot_history"), newest.alias("quality_result"),
        F.max_by("process_condition", "process_condition.process_id").alias("process_condition"),
        F.collect_set("sensor_history").alias("sensor_history"), F.max("recipe_master").alias("recipe_master"))


def tables_of(lots: DataFrame, recipes: DataFrame) -> dict[str, DataFrame]:
    """The production tables of these lots alone."""
    single = {t: lots.where(f"{t} is not null").select(f"{t}.*") for t in FACTS[:3]}
    return {**single, "sensor_history": lots.select(F.inline("sensor_history")), "recipe_master": recipes}


class LotGrader:
    """Grades the lots of each batch and appends the result under ``out``.

    ``anomalies_of`` gives the anomaly rows of a few production tables.
    """

    def __init__(self, spark: SparkSession, out: str, anomalies_of: Callable[[dict[str, DataFrame]], DataFrame]):
        self.spark, self.out, self.anomalies_of = spark, out, anomalies_of

    def _append(self, name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(self.out, name)
        rows.write.mode("append").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        # a batch that is repeated after a failure appends equal rows, which count once
        changed = write_stage(self.spark, changed.withColumn(BATCH, F.lit(batch_id)))
        lots = changed.where("lot_id is not null").drop("recipe_id", "recipe_master")
        arrived = changed.where("recipe_master is not null").select("recipe_master.*")
        recipes = self._append("recipes", arrived).distinct()
        recipe = F.col("lot_history.recipe_id") == F.col("recipe_id")
        waiting = self._append("waiting", lots.join(recipes, recipe, "left_anti").where("lot_history is not null"))
        if not waiting.isEmpty():
            ready = (waiting.join(arrived, recipe, "left_semi").join(lots, "lot_id", "left_anti")
                     .groupBy("lot_id").agg(F.max_by(F.struct(*lots.columns), BATCH).alias("lot")).select("lot.*"))
            lots = lots.unionByName(write_stage(self.spark, ready))
        found = self.anomalies_of(tables_of(lots, recipes))
        graded = found.groupBy("lot_id").agg(F.collect_list(F.struct(*found.columns)).alias("anomalies"))
        self._append("graded", lots.select("lot_id").join(graded, "lot_id", "left").select(
            "lot_id", F.coalesce("anomalies", F.array().cast(graded.schema["anomalies"].dataType)).alias("anomalies"),
            F.lit(batch_id).alias(BATCH)))

    def result(self) -> DataFrame:
        """Anomalies of every lot as last graded."""
        graded = self.spark.read.parquet(os.path.join(self.out, "graded"))
        return graded.groupBy("lot_id").agg(F.max_by("anomalies", BATCH).alias("anomalies")).select(F.inline("anomalies"))
