"""Lot-grain inputs of every analysis.

Production facts arrive at different grains (many samples per lot, repeated
inspections, occasionally several process rows). Everything downstream works
at lot grain, so children are reduced to one row per lot *before* they are
joined (aggregation before join): the current inspection, the newest process
row and the mean of each sensor over the lot's distinct samples. All of these
reductions are aggregates with a map-side partial step, so a key with many
rows is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_code, round_half_up, safe_ratio
from ..sources.schemas import SENSOR_COLUMNS

QUALITY_VALUES = [
    "yield_percent",
    "particle_count",
    "metal_contamination_ppb",
    "water_mark_count",
    "organic_residue_count",
    "pattern_collapse_count",
]


def _latest_per_key(df: DataFrame, key: str, by: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``by`` tuple.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a key
    with many rows is reduced before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    picked = F.max_by(F.struct(*cols), F.struct(*by)).alias("_row")
    return df.groupBy(key).agg(picked).select(key, "_row.*")


def current_quality(quality_result: DataFrame) -> DataFrame:
    """Current inspection per lot: latest ``inspected_at``, then greatest ``quality_id``."""
    return _latest_per_key(quality_result, "lot_id", ["inspected_at", "quality_id"])


def current_process(process_condition: DataFrame) -> DataFrame:
    """One process row per lot: the greatest ``process_id``."""
    return _latest_per_key(process_condition, "lot_id", ["process_id"])


def distinct_samples(sensor_history: DataFrame) -> DataFrame:
    """Sensor samples with delivered copies removed (copies share ``sensor_id``).

    The de-duplication is an aggregate on (lot_id, sensor_id) with a map-side
    partial step, so many copies of one sample collapse before the shuffle,
    and the shuffle spreads a lot's samples by sensor id: even a lot id that
    holds a large share of all rows (a test run, say) does not land in one
    task. The per-lot aggregates that follow are partial aggregates as well.
    """
    return sensor_history.dropDuplicates(["lot_id", "sensor_id"])


# Sensor rows that one task gathers, and those of one lot beyond which the lot is not gathered.
TASK_ROWS = 100_000
CROWDED_ROWS = 10_000


def samples_per_lot(sensor_history: DataFrame) -> DataFrame:
    """Number of sensor rows of each lot, copies included."""
    return sensor_history.groupBy(F.col("lot_id").alias("lot")).agg(F.count("*").alias("rows"))


def distinct_samples_by_lot(sensor_history: DataFrame, tasks: int, crowded: DataFrame | None) -> DataFrame:
    """``distinct_samples`` for aggregates per lot, which then need hardly another shuffle.

    All samples of a lot lie in one of ``tasks`` partitions; only those of ``crowded`` lots
    (rows of ``samples_per_lot``) are spread by sensor id.
    """
    if crowded is None:
        return distinct_samples(sensor_history.repartition(tasks, "lot_id"))
    same = F.col("lot_id").eqNullSafe(F.col("lot"))
    others = sensor_history.join(crowded, same, "left_anti").repartition(tasks, "lot_id")
    return distinct_samples(others).unionByName(distinct_samples(sensor_history.join(crowded, same, "left_semi")))


def _not_nan(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


MEAN_DIGITS = 9


def sensor_means(samples: DataFrame) -> DataFrame:
    """Mean of each sensor per lot over distinct samples (NaN and null ignored).

    Means are rounded half up to 9 decimals: far below sensor resolution, but
    it makes the value independent of the order in which a cluster sums the
    samples, so a lot whose exact mean sits on a limit always grades the same.
    """
    return samples.groupBy("lot_id").agg(
        F.count("*").alias("samples"),
        *[round_half_up(F.avg(_not_nan(c)), MEAN_DIGITS).alias(c) for c in SENSOR_COLUMNS],
    )


def sensor_lot_average(samples: DataFrame) -> DataFrame:
    """``sensor_means`` with the most frequent tool among the lot's samples, ties to the smallest id."""
    per_tool = samples.groupBy("lot_id", "equipment_id").agg(F.count("*").alias("_k"))
    tool = per_tool.groupBy("lot_id").agg(
        F.min_by("equipment_id", F.struct(-F.col("_k"), F.col("equipment_id"))).alias("equipment_id")
    )
    return sensor_means(samples).join(tool, "lot_id").select("lot_id", "equipment_id", "samples", *SENSOR_COLUMNS)


def deviation_columns(actual_conc: Column, target_conc: Column, actual_temp: Column,
                      target_temp: Column) -> list[Column]:
    conc = F.when(target_conc == 0, F.lit(0.0)).otherwise(
        safe_ratio(F.abs(actual_conc - target_conc), target_conc, None) * F.lit(100.0)
    )
    return [
        conc.alias("concentration_deviation_percent"),
        F.abs(actual_temp - target_temp).alias("temperature_deviation"),
    ]


def recipe_deviation(process_condition: DataFrame, lot_history: DataFrame,
                     recipe_master: DataFrame) -> DataFrame:
    """Distance of actual concentration and bath temperature from the recipe targets."""
    lots = lot_history.select("lot_id", "recipe_id")
    recipes = recipe_master.select("recipe_id", "target_concentration",
                                               "target_bath_temperature")
    j = process_condition.join(lots, "lot_id").join(recipes, "recipe_id")
    return j.select(
        "process_id", "lot_id", "recipe_id",
        *deviation_columns(F.col("chemical_concentration"), F.col("target_concentration"),
                           F.col("bath_temperature"), F.col("target_bath_temperature")),
    )


PROFILE_COLUMNS = [
    "lot_id", "equipment_id", "recipe_id", "start_time", *QUALITY_VALUES, "inspection_result",
    "bath_age_hours", "diw_resistivity", "concentration_deviation_percent",
    "temperature_deviation", *SENSOR_COLUMNS,
]


def lot_profile(lot_history: DataFrame, process: DataFrame, recipe_master: DataFrame,
                quality: DataFrame, sensor_means: DataFrame) -> DataFrame:
    """One wide row per gradable lot (process row, known recipe, inspection, samples).

    ``process`` and ``quality`` are already one row per lot (``current_process``,
    ``current_quality``).
    """
    recipes = recipe_master.select("recipe_id", "target_concentration",
                                               "target_bath_temperature")
    lots = lot_history.select("lot_id", "equipment_id", "recipe_id", "start_time")
    q = quality.select("lot_id", *QUALITY_VALUES,
                       clean_code("inspection_result").alias("inspection_result"))
    p = process.select("lot_id", "chemical_concentration", "bath_temperature",
                       "bath_age_hours", "diw_resistivity")
    s = sensor_means.select("lot_id", *SENSOR_COLUMNS)
    j = lots.join(p, "lot_id").join(q, "lot_id").join(s, "lot_id").join(recipes, "recipe_id")
    return j.select(
        "lot_id", "equipment_id", "recipe_id", "start_time",
        *QUALITY_VALUES, "inspection_result", "bath_age_hours", "diw_resistivity",
        *deviation_columns(F.col("chemical_concentration"), F.col("target_concentration"),
                           F.col("bath_temperature"), F.col("target_bath_temperature")),
        *SENSOR_COLUMNS,
    )


TREND_COLUMNS = [
    "lot_id", "equipment_id", "start_time", "lot_status", "yield_percent", "particle_count",
    "metal_contamination_ppb", "water_mark_count", "bath_age_hours", "diw_resistivity",
    "flow_rate", "filter_differential_pressure", "motor_current", "vibration", "severity",
]


def signal_trend(lot_history: DataFrame, process: DataFrame, quality: DataFrame,
                 sensor_means: DataFrame) -> DataFrame:
    """Lot-level time series of settings, inspection and sensors (no recipe needed)."""
    lots = lot_history.select("lot_id", "equipment_id", "start_time",
                       clean_code("lot_status").alias("lot_status"))
    q = quality.select("lot_id", "yield_percent", "particle_count", "metal_contamination_ppb",
                       "water_mark_count")
    p = process.select("lot_id", "bath_age_hours", "diw_resistivity")
    s = sensor_means.select("lot_id", "flow_rate", "filter_differential_pressure",
                            "motor_current", "vibration")
    return lots.join(p, "lot_id").join(q, "lot_id").join(s, "lot_id").select(
        *[c for c in TREND_COLUMNS if c != "severity"])


def lot_trend(signals: DataFrame, lot_severity: DataFrame) -> DataFrame:
    """``signal_trend`` with the lot's worst severity."""
    worst = lot_severity.select("lot_id", F.col("lot_severity").alias("severity"))
    return signals.join(worst, "lot_id", "left").fillna("NORMAL", ["severity"]).select(*TREND_COLUMNS)
