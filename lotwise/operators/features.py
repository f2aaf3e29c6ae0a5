"""Rolling lot features and failure labels for the maintenance model.

For each tool, lots are taken in (start_time, lot_id) order. Six signals get
five-lot rolling statistics (mean, sample deviation, min, max, least-squares
slope) and a one-lot change; the label says whether a WARNING or CRITICAL lot
follows within the next ten lots. All frames are bounded (4 back, 10 ahead),
so they run over (tool, chunk) windows from ``functions.sequence``: one sort,
no per-tool partition, and every frame shares the same window specification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import HOME, POS, chunk_window, chunked_frames, day_bucket, sequence_positions
from ..operators.prepare import TREND_COLUMNS

# Model signals, in feature order.
SIGNALS = ["filter_differential_pressure", "flow_rate", "motor_current", "vibration",
           "particle_count", "yield_percent"]
# Feature suffixes per signal, in feature order.
SUFFIXES = ["mean_5", "std_5", "min_5", "max_5", "slope_5", "change_1"]
FEATURES = [f"{s}_{x}" for s in SIGNALS for x in SUFFIXES]

WINDOW = 5
HORIZON = 10
LABEL = "failure_within_10_lots"

DATASET_COLUMNS = [
    "equipment_id", *[c for c in TREND_COLUMNS if c != "equipment_id"], "current_failure",
    *FEATURES, LABEL, "remaining_lots_to_failure",
]


def failure_flag(severity: Column) -> Column:
    """1 when the lot graded WARNING or CRITICAL; a missing severity counts as NORMAL."""
    return F.upper(F.coalesce(severity, F.lit("NORMAL"))).isin("WARNING", "CRITICAL").cast("int")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def rolling_features(trend: DataFrame, chunk_rows: int | None = None,
                     keep_incomplete: bool = False) -> DataFrame:
    """Features and labels for every lot-trend row (``keep_incomplete``) or only complete ones.

    Also carries ``horizon_end`` (start of the last lot the label looks at) and
    ``lots_ahead`` (how many it looks at), used to keep a time-ordered evaluation free of
    leakage and of unfinished labels.
    """
    pos = sequence_positions(trend, ["equipment_id"], ["start_time", "lot_id"],
                             day_bucket("start_time"))
    pos = pos.withColumn("current_failure", failure_flag(F.col("severity")))
    framed = chunked_frames(pos, back=WINDOW - 1, ahead=HORIZON,
                            **({"chunk_rows": chunk_rows} if chunk_rows else {}))
    w = chunk_window(["equipment_id"])
    frame = w.rowsBetween(-(WINDOW - 1), 0)
    ahead = w.rowsBetween(1, HORIZON)
    cols = []
    for s in SIGNALS:
        y = F.nanvl(F.col(s).cast("double"), F.lit(None).cast("double"))
        full = F.count(y).over(frame) == WINDOW
        lag = [F.lag(y, k).over(w) for k in range(WINDOW - 1, 0, -1)]  # y0 .. y3
        slope = (F.lit(-2.0) * lag[0] - lag[1] + lag[3] + F.lit(2.0) * y) / F.lit(10.0)
        cols += [
            F.when(full, F.avg(y).over(frame)).alias(f"{s}_mean_5"),
            F.when(full, F.stddev_samp(y).over(frame)).alias(f"{s}_std_5"),
            F.when(full, F.min(y).over(frame)).alias(f"{s}_min_5"),
            F.when(full, F.max(y).over(frame)).alias(f"{s}_max_5"),
            F.when(full, slope).alias(f"{s}_slope_5"),
            (y - F.lag(y, 1).over(w)).alias(f"{s}_change_1"),
        ]
    first_hit = F.min(F.when(F.col("current_failure") == 1, F.col(POS))).over(ahead)
    out = framed.select(
        *TREND_COLUMNS, "current_failure", HOME, *cols,
        F.coalesce(F.max("current_failure").over(ahead), F.lit(0)).cast("int").alias(LABEL),
        (first_hit - F.col(POS)).cast("int").alias("remaining_lots_to_failure"),
        F.max("start_time").over(ahead).alias("horizon_end"),
        F.count(F.lit(1)).over(ahead).alias("lots_ahead"),
    ).where(F.col(HOME)).drop(HOME)
    if keep_incomplete:
        return out
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & _finite(F.col(f))
    return out.where(complete)


def maintenance_dataset(trend: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Feature-complete rows with both targets, in the dataset's column order."""
    return rolling_features(trend, chunk_rows).select(*DATASET_COLUMNS)


def latest_feature_rows(dataset: DataFrame) -> DataFrame:
    """The newest feature-complete lot of each tool, all columns unchanged."""
    cols = [c for c in dataset.columns if c != "equipment_id"]
    newest = F.max_by(F.struct(*cols), F.struct("start_time", "lot_id")).alias("_r")
    return dataset.groupBy("equipment_id").agg(newest).select("equipment_id", "_r.*")


def label_summary(dataset: DataFrame) -> DataFrame:
    """Label balance per tool with the mean distance to the next failure."""
    pos = F.col(LABEL) == 1
    g = dataset.groupBy("equipment_id").agg(
        F.count("*").alias("rows"),
        F.count_if(pos).alias("positive_rows"),
        F.count_if(~pos).alias("negative_rows"),
        F.avg(F.when(pos, F.col("remaining_lots_to_failure"))).alias("mean_lots_to_failure"),
    )
    return g.select("equipment_id", "rows", "positive_rows", "negative_rows",
                    (F.col("positive_rows") / F.col("rows")).alias("positive_rate"),
                    "mean_lots_to_failure")
