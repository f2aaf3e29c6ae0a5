"""Loading rules: alarm codes, lot disposition, approved chemicals, master merges,
method-scoped replacement of result rows and quarantine of bad fact rows.

All rules are row-level expressions or key-grain aggregates with a map-side
partial step; repeated copies of a sensor sample are counted, not sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_code
from .prepare import current_quality

DP_ALARM = "DP_HIGH"
DP_ALARM_LIMIT = 2.0
STATUS_VALUES = ["PASS", "HOLD", "FAIL"]


# ---- derived codes ------------------------------------------------------------------------

def derived_alarm(dp: Column) -> Column:
    """DP_HIGH when filter differential pressure reached the alarm limit (NaN and null: none)."""
    v = F.nanvl(dp, F.lit(None).cast("double"))
    return F.when(v >= DP_ALARM_LIMIT, F.lit(DP_ALARM))


def alarm_rows(samples: DataFrame) -> DataFrame:
    """Derived and recorded alarm of each sample, and whether they disagree on DP_HIGH."""
    derived = derived_alarm(F.col("filter_differential_pressure"))
    recorded = clean_code("alarm_code")
    is_d = F.coalesce(derived == DP_ALARM, F.lit(False))
    is_r = F.coalesce(recorded == DP_ALARM, F.lit(False))
    return samples.select(
        "sensor_id", "lot_id", "equipment_id", "measured_at",
        derived.alias("derived_alarm"), recorded.alias("recorded_alarm"),
        (is_d != is_r).alias("mismatch"),
    )


def sensor_alarms(sensor_history: DataFrame) -> DataFrame:
    """One row per distinct sample (copies share ``sensor_id``) with its alarm check."""
    return alarm_rows(sensor_history.dropDuplicates(["sensor_id"]))


def lot_disposition(quality_result: DataFrame, lot_history: DataFrame) -> DataFrame:
    """Disposition and failed wafers recomputed from the current inspection of each lot."""
    q = current_quality(quality_result)
    y, pc = F.col("yield_percent"), F.col("particle_count")
    disposition = (F.when((y < 94) | (pc >= 25), "FAIL").when((y < 96) | (pc >= 18), "HOLD")
                   .otherwise("PASS"))
    failed = F.bround(F.lit(25.0) * (F.lit(100.0) - y) / F.lit(100.0), 0).cast("long")
    lots = lot_history.select("lot_id", F.col("lot_status").alias("recorded_lot_status"))
    j = q.join(lots, "lot_id", "left")
    recorded = clean_code("inspection_result")
    return j.select(
        "lot_id", "yield_percent", "particle_count", disposition.alias("disposition"),
        failed.alias("failed_wafers"), recorded.alias("recorded_inspection"),
        "recorded_lot_status", (disposition == recorded).alias("agrees"),
    )


# ---- master records -----------------------------------------------------------------------

def upsert(current: DataFrame, incoming: DataFrame, key: str,
           version: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the greatest ``version`` tuple, incoming rows winning ties.

    With no version columns every incoming row replaces the current row of its
    key and other keys keep theirs. The merge is one aggregate with a
    map-side partial step, so a key repeated in many rows is reduced before
    the shuffle. Merging a table with itself, or twice, changes nothing.
    """
    cols = current.columns
    src = "_incoming"
    both = current.select(*cols, F.lit(0).alias(src)).unionByName(
        incoming.select(*cols, F.lit(1).alias(src)))
    order = F.struct(*[F.col(c) for c in (version or [])], F.col(src),
                     *[F.col(c) for c in cols if c != key and c not in (version or [])])
    picked = F.max_by(F.struct(*[c for c in cols if c != key]), order).alias("_row")
    return both.groupBy(key).agg(picked).select(key, "_row.*").select(*cols)


def current_chemical_lots(chemical_lot: DataFrame) -> DataFrame:
    """Chemical certificates merged by id: the latest ``updated_at`` is current."""
    empty = chemical_lot.limit(0)
    return upsert(empty, chemical_lot, "chemical_lot_id", ["updated_at"])


def approved_chemicals(recipe_master: DataFrame, chemical_lot: DataFrame) -> DataFrame:
    """Per recipe: the greatest current certified (PASS) lot of its chemical type, or null."""
    ok = current_chemical_lots(chemical_lot).where(F.col("coa_result") == "PASS")
    best = ok.groupBy("chemical_type").agg(F.max("chemical_lot_id").alias("chemical_lot_id"))
    return recipe_master.select("recipe_id", "chemical_type").join(
        best, "chemical_type", "left").select("recipe_id", "chemical_type",
                                                           "chemical_lot_id")


# ---- stored results -----------------------------------------------------------------------

def replace_method_rows(stored: DataFrame | None, fresh: DataFrame, method_col: str,
                        method: str) -> DataFrame:
    """The stored rows of other methods plus ``fresh`` (an empty ``fresh`` still clears ``method``)."""
    if stored is None:
        return fresh
    keep = stored.where(F.col(method_col).isNull() | (F.col(method_col) != method))
    return keep.select(*fresh.columns).unionByName(fresh)


# ---- quarantine ---------------------------------------------------------------------------

def _reasons(*checks: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _null_any(df: DataFrame, skip: tuple[str, ...] = ()) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns if c not in skip])


def _has(keys: DataFrame, col: str, flag: str) -> DataFrame:
    return keys.select(F.col(col)).where(F.col(col).isNotNull()).distinct().withColumn(
        flag, F.lit(True))


def mark_lot_history(lots: DataFrame, equipment: DataFrame, recipes: DataFrame,
                     chemicals: DataFrame) -> DataFrame:
    """Lot rows with ``reasons`` (empty when clean); small masters are broadcast lookups."""
    j = (lots.join(_has(equipment, "equipment_id", "_eq"), "equipment_id", "left")
         .join(_has(recipes, "recipe_id", "_rc"), "recipe_id", "left")
         .join(_has(chemicals, "chemical_lot_id", "_ch"), "chemical_lot_id", "left"))
    reasons = _reasons(
        ("NULL_VALUE", _null_any(lots)),
        ("BAD_STATUS", ~F.coalesce(clean_code("lot_status").isin(*STATUS_VALUES), F.lit(False))),
        ("UNKNOWN_EQUIPMENT", F.col("_eq").isNull()),
        ("UNKNOWN_RECIPE", F.col("_rc").isNull()),
        ("UNKNOWN_CHEMICAL_LOT", F.col("_ch").isNull()),
    )
    return j.select(*lots.columns, reasons.alias("reasons")).withColumn(
        "lot_status", clean_code("lot_status"))


def mark_child(rows: DataFrame, lot_ids: DataFrame, extra: list[tuple[str, Column]] | None = None,
               nullable: tuple[str, ...] = ()) -> DataFrame:
    """Child rows with ``reasons``: nulls, unknown lot and any ``extra`` checks."""
    j = rows.join(_has(lot_ids, "lot_id", "_lot"), "lot_id", "left")
    reasons = _reasons(("NULL_VALUE", _null_any(rows, nullable)),
                       ("UNKNOWN_LOT", F.col("_lot").isNull()), *(extra or []))
    return j.select(*rows.columns, reasons.alias("reasons"))


def collapse_copies(sensor_history: DataFrame) -> DataFrame:
    """One row per ``sensor_id`` with ``_copies``, the number of delivered copies.

    An aggregate with a map-side partial step: however many copies one
    sample has, they are reduced before the shuffle, never sorted in one task.
    """
    cols = [c for c in sensor_history.columns if c != "sensor_id"]
    return sensor_history.groupBy("sensor_id").agg(
        F.first(F.struct(*cols)).alias("_r"), F.count(F.lit(1)).alias("_copies")
    ).select("sensor_id", "_r.*", "_copies").select(*sensor_history.columns, "_copies")


def split_copies(marked: DataFrame) -> DataFrame:
    """Rows to write from collapsed samples: the sample itself, plus its surplus copies.

    A clean sample is written once and its other copies are quarantined as one
    row standing for ``_copies - 1`` rows (DUPLICATE_SAMPLE); a sample with
    another fault is quarantined with all its copies.
    """
    cols = [c for c in marked.columns if c not in ("reasons", "_copies")]
    clean = F.size("reasons") == 0
    keep = F.struct(F.col("reasons").alias("reasons"),
                    F.when(clean, F.lit(1)).otherwise(F.col("_copies")).alias("_copies"))
    extra = F.when(clean & (F.col("_copies") > 1),
                   F.struct(F.array(F.lit("DUPLICATE_SAMPLE")).alias("reasons"),
                            (F.col("_copies") - 1).alias("_copies")))
    out = marked.select(*cols, F.explode(F.array_compact(F.array(keep, extra))).alias("_o"))
    return out.select(*cols, F.col("_o.reasons").alias("reasons"),
                      F.col("_o._copies").cast("long").alias("_copies"))
