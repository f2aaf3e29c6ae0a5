"""Filters between two replacements: sensors that drift, and the hours that are left."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.drift import drift_onsets, sensor_points
from ..operators.filter_life import FORECAST_COLUMNS, TARGET, FilterLife, filter_lots, forecast_errors
from ..sources.store import TableStore
from ..workspace import Workspace, write_stage
from .ingest import default_out


def sensor_drift_onsets(spark: SparkSession, base: str, least_share: float = 0.5) -> DataFrame:
    """When each sensor began to drift after a filter change, and how fast."""
    ws = Workspace(spark, base)
    points = sensor_points(ws.table("lot_history"), ws.sensor_means, ws.table("maintenance_history"))
    # read three times: for the means, the sums of each day and the lots
    return drift_onsets(write_stage(spark, points), least_share)


def filter_life_forecast(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hours that the filter had left at each lot of a tool's current and last finished filter.

    The models are saved in a new folder under ``out``, whose path ``filter_life_errors``
    names beside the errors on the finished filters.
    """
    ws = Workspace(spark, base)
    store = TableStore(spark, out or default_out(spark, base))
    lots = write_stage(spark, filter_lots(ws.table("lot_history"), ws.sensor_means, ws.table("maintenance_history")))
    train = lots.where("split = 'TRAIN'")
    models = FilterLife.fit(train)
    path = os.path.join(store.root, "filter_life_models", uuid.uuid4().hex)
    for name in ("pace", "wear"):
        if getattr(models, name):
            getattr(models, name).write().save(os.path.join(path, name))
    forecast = write_stage(spark, models.predict(lots.where("split <> 'TRAIN'")).select(FORECAST_COLUMNS))
    median = train.selectExpr(f"percentile_approx({TARGET}, 0.5, 100000)").head()[0]
    errors = forecast_errors(forecast, median).selectExpr("*", f"'{path}' as model_path")
    store.write("filter_life_errors", errors.coalesce(1), fmt="json")
    return forecast
