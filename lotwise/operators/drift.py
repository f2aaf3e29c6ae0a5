"""When a tool's sensors began to drift after a filter change, and how fast.

The level of a sensor over one filter's life is fitted by a line that is flat until its onset
and straight from then on. Every lot is tried as the onset. What a fit needs are sums over
all later lots, which come from the sums of later days and those of the same day, so no task
holds the lots of a busy tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import SENSOR_COLUMNS
from .filter_life import filter_cycles, lots_with_filter

CYCLE = ["equipment_id", "cycle_start", "parameter_name"]
TIE = 1e-9
_SUMS = ["n", "t", "tt", "y", "ty"]


def sensor_points(lots: DataFrame, sensor_means: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Finite sensor levels of every lot, by tool, filter and sensor."""
    placed = lots_with_filter(lots, filter_cycles(maintenance)).select(
        "lot_id", "equipment_id", F.col("opened_at").alias("cycle_start"), "start_time")
    long = placed.join(sensor_means.select("lot_id", *SENSOR_COLUMNS), "lot_id").unpivot(
        ["equipment_id", "cycle_start", "start_time"], SENSOR_COLUMNS, "parameter_name", "value")
    return long.where(F.abs("value") < float("inf"))


def drift_onsets(points: DataFrame, least_share: float = 0.5, least_points: int = 10, least_after: int = 5) -> DataFrame:
    """The best fit of each filter and sensor that explains ``least_share`` of the squares.

    Of equally good onsets the earliest counts. Sensors that never change have no row.
    """
    whole = points.groupBy(*CYCLE).agg(
        F.count("*").alias("lot_count"), F.avg("value").alias("mean"), F.min("value").alias("least"),
        F.max("value").alias("greatest")).where((F.col("lot_count") >= least_points) & (F.col("greatest") - F.col("least") > TIE))
    days = F.timestamp_diff("MICROSECOND", "cycle_start", "start_time") / F.lit(8.64e10)
    # values around their mean and times in days keep the sums short
    centred = (points.join(whole.select(*CYCLE, "mean"), CYCLE)
               .select(*CYCLE, "start_time", days.alias("t"), (F.col("value") - F.col("mean")).alias("y"))
               .withColumns({"day": F.to_date("start_time"), "n": F.lit(1.0), "tt": F.col("t") * F.col("t"),
                             "ty": F.col("t") * F.col("y")}))
    per_day = centred.groupBy(*CYCLE, "day").agg(*(F.sum(c).alias(f"later_{c}") for c in _SUMS),
                                                 F.sum(F.col("y") * F.col("y")).alias("squares"))
    of_cycle = Window.partitionBy(*CYCLE)
    later_days = of_cycle.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(*CYCLE, "day", F.sum("squares").over(of_cycle).alias("squares"),
                             *(F.coalesce(F.sum(f"later_{c}").over(later_days), F.lit(0.0)).alias(f"later_{c}") for c in _SUMS))

    same_day = Window.partitionBy(*CYCLE, "day").orderBy(F.desc("start_time"))
    # lots of the onset's own time add nothing to any sum but that of n, which rank() leaves out
    after = {c: F.col(f"later_{c}") + F.coalesce(F.sum(c).over(same_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
             for c in _SUMS}
    tried = centred.join(per_day, [*CYCLE, "day"]).select(
        *CYCLE, "start_time", "squares", F.col("t").alias("onset"), *(v.alias(f"after_{c}") for c, v in after.items()),
        (F.col("later_n") + F.rank().over(same_day) - 1).alias("following"))
    n, t, tt, y, ty = (F.col(f"after_{c}") for c in _SUMS)
    onset = F.col("onset")
    fits = (tried.where(F.col("following") >= least_after).join(whole.select(*CYCLE, "mean", "lot_count"), CYCLE)
            .withColumns({"x": t - n * onset, "xx": tt - 2 * onset * t + n * onset * onset, "xy": ty - onset * y})
            .withColumn("spread", F.col("xx") - F.col("x") * F.col("x") / F.col("lot_count"))
            .withColumn("slope", F.col("xy") / F.col("spread"))
            .withColumn("share", F.col("slope") * F.col("xy") / F.col("squares")))
    best = fits.groupBy(*CYCLE).agg(F.max("share").alias("best")).where(F.col("best") >= least_share)
    found = fits.join(best, CYCLE).where(F.col("share") >= F.col("best") - TIE).groupBy(*CYCLE).agg(
        F.min_by(F.struct("start_time", "mean", "slope", "x", "lot_count", "share"), "start_time").alias("f"))
    return found.select(*CYCLE, F.col("f.start_time").alias("onset_at"),
                        F.expr("f.mean - f.slope * f.x / f.lot_count").alias("level"), F.col("f.slope").alias("slope_per_day"),
                        F.col("f.share").alias("explained_share"), F.col("f.lot_count").alias("lot_count"))
