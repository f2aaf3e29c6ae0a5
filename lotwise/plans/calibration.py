"""Failure scores as probabilities that match how often failures really follow."""

from __future__ import annotations

import os
import uuid
from fractions import Fraction

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, model
from ..operators.features import FEATURES, HORIZON, LABEL
from ..sources.store import TableStore
from ..workspace import Workspace, write_stage
from .ingest import default_out
from .model_selection import cut_times, has_both_labels

PERIODS = [Fraction(3, 5), Fraction(4, 5)]
COLUMNS = ["lot_id", "equipment_id", "start_time", "split", LABEL, "raw_probability", "calibrated_probability", "risk_level"]


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The rising step line from scores to failure rates, or None without lots to learn it from."""
    if scored.isEmpty():
        return None
    return IsotonicRegression(featuresCol="raw_probability", labelCol="label", predictionCol="calibrated_probability").fit(
        scored.select("raw_probability", F.col(LABEL).cast("double").alias("label")))


def calibrate(scored: DataFrame, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """Adds ``calibrated_probability``, which never falls where the score rises."""
    if calibration is None:
        return scored.withColumn("calibrated_probability", F.col("raw_probability"))
    return calibration.transform(scored)


def risk_calibration_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Calibrated failure risk of later lots (TEST) and of each tool's newest lot (CURRENT).

    The forest learns from the first three fifths of the lots and its calibration from the
    next fifth, each without lots whose label looks beyond its period. Both are saved in a new
    folder, which ``calibration_errors`` names beside the mean squared error before and after.
    """
    rows = write_stage(spark, features.rolling_features(Workspace(spark, base, written=["sensor_means"]).lot_trend).select(
        "lot_id", "equipment_id", "start_time", "horizon_end", "lots_ahead", LABEL, *FEATURES))
    finished = rows.where(F.col("lots_ahead") == HORIZON)
    learned, tuned = (F.lit(t) for t in cut_times(finished, PERIODS))
    start, seen = F.col("start_time"), F.col("horizon_end")
    train = finished.where((start < learned) & (seen < learned))
    if not has_both_labels(train):
        raise ValueError("the training rows hold a single label value")
    forest = model.train_forest(train)

    def scored(lots: DataFrame) -> DataFrame:
        return model.score(forest, lots).withColumnRenamed("failure_probability", "raw_probability")

    calibration = fit_calibration(write_stage(spark, scored(
        finished.where((start >= learned) & (start < tuned) & (seen < tuned))).select("raw_probability", LABEL)))
    store = TableStore(spark, out or default_out(spark, base))
    path = os.path.join(store.root, "calibrated_models", uuid.uuid4().hex)
    model.save_model(forest, path, FEATURES)
    if calibration:
        calibration.write().save(os.path.join(path, "calibration"))

    test = finished.where(start >= tuned).withColumn("split", F.lit("TEST"))
    newest = features.latest_feature_rows(rows).withColumn("split", F.lit("CURRENT")).withColumn(
        LABEL, F.lit(None).cast("int"))
    found = calibrate(scored(test.unionByName(newest)), calibration)
    result = write_stage(spark, found.withColumn("risk_level", model.risk_level(F.col("calibrated_probability"))).select(COLUMNS))

    def squares(column: str) -> Column:
        return F.avg((F.col(column) - F.col(LABEL)) ** 2)

    store.write("calibration_errors", result.where("split = 'TEST'").agg(
        F.count("*").alias("test_rows"), squares("raw_probability").alias("error_before"),
        squares("calibrated_probability").alias("error_after")).withColumn("model_path", F.lit(path)).coalesce(1), fmt="json")
    return result
