"""Control-chart and capability queries over a folder of production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import spc, summaries
from ..sources.store import TableStore
from ..workspace import Workspace
from .ingest import default_out


def spc_control_limits(spark: SparkSession, base: str, equipment_id: str | None = None,
                       last_n: int = 60) -> DataFrame:
    """Mean, sigma, control limits and out-of-limit counts over the newest lots."""
    ws = Workspace(spark, base).newest(last_n, equipment_id)
    return spc.spc_control_limits(ws.signal_trend, ws.limits, last_n)


def process_capability(spark: SparkSession, base: str, equipment_id: str | None = None,
                       last_n: int = 60) -> DataFrame:
    """Cp, Cpk, grade and off-centre flag per monitored signal."""
    return spc.process_capability(spc_control_limits(spark, base, equipment_id, last_n))


def spc_violations(spark: SparkSession, base: str, equipment_id: str | None = None,
                   last_n: int = 60) -> DataFrame:
    """Lots of the chart window outside specification or control limits."""
    ws = Workspace(spark, base).newest(last_n, equipment_id)
    return spc.spc_violations(ws.signal_trend, ws.limits, last_n)


def fleet_capability(spark: SparkSession, base: str) -> DataFrame:
    """Capability of every tool and signal over its whole history, ranked."""
    ws = Workspace(spark, base)
    return spc.fleet_capability(ws.signal_trend, ws.limits)


def capability_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Twenty-bin histogram of each monitored signal per tool."""
    ws = Workspace(spark, base, written=["sensor_means"])
    return spc.capability_histogram(ws.signal_trend, ws.limits)


def sensor_period_quartiles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quartiles of every sensor per tool, for each month and the whole history.

    Stores ``sensor_day_summaries``, a small summary per tool, sensor and day, and reads no
    sample for any period after that.
    """
    store = TableStore(spark, out or default_out(spark, base))
    path = store.write("sensor_day_summaries", summaries.day_summaries(Workspace(spark, base).samples))
    days = spark.read.parquet(path)
    return summaries.period_quartiles(days, F.date_format("day", "yyyy-MM")).unionByName(
        summaries.period_quartiles(days, F.lit("ALL")))


def signal_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of each monitored signal per tool."""
    ws = Workspace(spark, base)
    return spc.signal_quartiles(ws.signal_trend, ws.limits)


def moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Trailing five-lot moving averages per tool."""
    return spc.moving_average(Workspace(spark, base, written=["sensor_means"]).signal_trend)


def period_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Last ten lots against the ten before, per tool."""
    return spc.period_comparison(Workspace(spark, base).ends_of_tools(20).signal_trend)


def degradation_check(spark: SparkSession, base: str) -> DataFrame:
    """Tools whose recent filter pressure rose clearly above their early level."""
    ws = Workspace(spark, base)
    ends = ws.ends_of_tools(newest=10, oldest=20)
    return spc.degradation_check(ends.signal_trend, ws.lots_having().groupBy("equipment_id").agg(
        F.count("*").alias("lot_count")))


def peer_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Tools whose mean particle count is above that of the other tools."""
    return spc.peer_comparison(Workspace(spark, base).signal_trend)


def run_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    """Long runs on one side, steady rises or falls and shifts of the mean, per tool and signal."""
    ws = Workspace(spark, base, written=["sensor_means"])
    return spc.run_rule_violations(ws.signal_trend, ws.limits)
