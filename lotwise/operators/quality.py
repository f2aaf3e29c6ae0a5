"""Data-quality findings over the production tables.

Each check returns a DataFrame of findings and leaves the decision to fail to
the caller. Children are reduced to key grain before they meet their parents
(for example, sensor samples are counted per lot before the orphan anti-join),
so the large fact table is shuffled once, already partially aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import SENSOR_COLUMNS

# Allowed values of the coded columns, compared exactly as stored.
STATUS_VALUES = ["PASS", "HOLD", "FAIL"]
TOOL_STATUS_VALUES = ["RUN", "IDLE", "PM", "DOWN"]
COA_VALUES = ["PASS", "FAIL"]
MAINTENANCE_TYPES = ["INSPECTION", "CLEANING", "REPAIR", "REPLACEMENT", "PM"]
ACTION_STATUS_VALUES = ["OPEN", "IN_PROGRESS", "DONE"]
PRIORITY_VALUES = ["LOW", "MEDIUM", "HIGH", "URGENT"]

# (table, key column) pairs that must be unique.
UNIQUE_KEYS = [
    ("lot_history", "lot_id"),
    ("process_condition", "lot_id"),
    ("quality_result", "lot_id"),
    ("sensor_history", "sensor_id"),
    ("chemical_lot", "chemical_lot_id"),
    ("equipment_master", "equipment_id"),
    ("recipe_master", "recipe_id"),
]
# (table, column) pairs that must not be null beyond the declared never-null columns.
REQUIRED = [("lot_history", "end_time"), *[("sensor_history", c) for c in SENSOR_COLUMNS]]
# (table, column, allowed values).
ENUMS = [
    ("lot_history", "lot_status", STATUS_VALUES),
    ("quality_result", "inspection_result", STATUS_VALUES),
    ("equipment_master", "status", TOOL_STATUS_VALUES),
    ("chemical_lot", "coa_result", COA_VALUES),
    ("maintenance_history", "maintenance_type", MAINTENANCE_TYPES),
    ("action_recommendation", "action_status", ACTION_STATUS_VALUES),
    ("action_recommendation", "priority", PRIORITY_VALUES),
]
# (child table, column, parent table, parent column).
REFERENCES = [
    ("process_condition", "lot_id", "lot_history", "lot_id"),
    ("quality_result", "lot_id", "lot_history", "lot_id"),
    ("sensor_history", "lot_id", "lot_history", "lot_id"),
    ("action_recommendation", "lot_id", "lot_history", "lot_id"),
    ("lot_history", "equipment_id", "equipment_master", "equipment_id"),
    ("lot_history", "recipe_id", "recipe_master", "recipe_id"),
    ("lot_history", "chemical_lot_id", "chemical_lot", "chemical_lot_id"),
    ("sensor_history", "equipment_id", "equipment_master", "equipment_id"),
    ("maintenance_history", "equipment_id", "equipment_master", "equipment_id"),
]

FINDING_SCHEMA = "table_name string, column_name string, rule string, violations bigint"


def _finding(df: DataFrame, table: str, column: str, rule: str, count) -> DataFrame:
    return df.agg(count.cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"), "violations")


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return _finding(per_key, table, key, "DUPLICATE_KEY", F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)))


def bad_values(df: DataFrame, table: str) -> DataFrame:
    """Missing required values and values outside enums, for all columns in one pass."""
    bad = [(c, "NULL_REQUIRED", F.col(c).isNull()) for t, c in REQUIRED if t == table]
    bad += [(c, "BAD_ENUM", F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
            for t, c, allowed in ENUMS if t == table]
    found = df.agg(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.count_if(is_bad).alias("violations"))
        for c, rule, is_bad in bad]).alias("found"))
    return found.select(F.lit(table).alias("table_name"), F.inline("found"))


def orphans(child: DataFrame, table: str, column: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose reference is missing from the parent (null references are not orphans)."""
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_col).alias(column)).where(F.col(column).isNotNull())
    missing = refs.join(keys, column, "left_anti")
    return _finding(missing, table, column, "ORPHAN", F.coalesce(F.sum("_n"), F.lit(0)))


def constraint_violations(tables) -> DataFrame:
    """Duplicate keys, missing required values, values outside enums and orphan references."""
    parts = [duplicate_keys(tables[t], t, k) for t, k in UNIQUE_KEYS]
    parts += [bad_values(tables[t], t) for t in dict.fromkeys(x[0] for x in [*REQUIRED, *ENUMS])]
    parts += [orphans(tables[t], t, c, tables[p], pc) for t, c, p, pc in REFERENCES]
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


def table_counts(named: list[tuple[str, DataFrame, int | None]]) -> DataFrame:
    """Rows per table with a required minimum (null: no minimum)."""
    parts = []
    for name, df, minimum in named:
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(minimum).cast("long").alias("min_rows")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.coalesce(F.col("row_count") >= F.col("min_rows"), F.lit(True)))


def _present(df: DataFrame, flag: str) -> DataFrame:
    return df.groupBy("lot_id").agg(F.lit(True).alias(flag))


def incomplete_lots(lot_history: DataFrame, process_condition: DataFrame,
                    quality_result: DataFrame, sensor_history: DataFrame) -> DataFrame:
    """Lots without a process row, an inspection or any sensor sample."""
    j = (lot_history.select("lot_id", "equipment_id")
         .join(_present(process_condition, "has_process"), "lot_id", "left")
         .join(_present(quality_result, "has_quality"), "lot_id", "left")
         .join(_present(sensor_history, "has_samples"), "lot_id", "left"))
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c)
             for c in ["has_process", "has_quality", "has_samples"]]
    out = j.select("lot_id", "equipment_id", *flags)
    return out.where(~(F.col("has_process") & F.col("has_quality") & F.col("has_samples")))


def sample_count_check(lot_history: DataFrame, sensor_history: DataFrame,
                       expected: int = 6) -> DataFrame:
    """Lots whose number of distinct samples differs from ``expected`` (lots with none included)."""
    per_lot = (sensor_history.select("lot_id", "sensor_id").dropDuplicates()
               .groupBy("lot_id").agg(F.count(F.lit(1)).alias("samples")))
    j = lot_history.select("lot_id", "equipment_id").join(per_lot, "lot_id", "left")
    out = j.select("lot_id", "equipment_id",
                   F.coalesce("samples", F.lit(0)).cast("long").alias("samples"))
    return out.where(F.col("samples") != expected)


def value_range_check(quality_result: DataFrame, low: float = 85.0, high: float = 100.0) -> DataFrame:
    """One row per inspection row and failed rule: yield range, negative defects, unknown result."""
    y = F.col("yield_percent")
    defects = ["particle_count", "water_mark_count", "organic_residue_count",
               "pattern_collapse_count", "metal_contamination_ppb"]
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in defects])
    rules = [
        ("YIELD_RANGE", y.isNull() | (y < low) | (y > high)),
        ("NEGATIVE_DEFECT", negative),
        ("BAD_RESULT", ~F.coalesce(F.col("inspection_result").isin(*STATUS_VALUES), F.lit(False))),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return quality_result.select("quality_id", "lot_id", F.explode(failed).alias("rule"))
