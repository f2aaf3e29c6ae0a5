"""Severity grading of measurements against a limit table.

A limit row carries ``direction`` (LOWER: lower is better, HIGHER: higher is
better, null: two-sided band) and up to eight limits. Comparisons against a
null limit are null, which a ``when`` branch treats as not matched, so absent
limits simply never fire.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity levels in increasing order of seriousness.
SEVERITY_ORDER = {"NORMAL": 0, "WATCH": 1, "WARNING": 2, "CRITICAL": 3}
# Score weight of an anomaly by its severity.
SEVERITY_WEIGHT = {"WATCH": 1.0, "WARNING": 2.0, "CRITICAL": 3.0}
# Priority levels of an action, least to most urgent.
PRIORITY_ORDER = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "URGENT": 4}
# Risk levels of a failure probability, least to most serious.
RISK_ORDER = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


def ordinal(col: Column | str, order: dict[str, int], default: int | None = None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for name, rank in order.items():
        expr = (F.when(c == name, F.lit(rank)) if expr is None else expr.when(c == name, F.lit(rank)))
    return expr.otherwise(F.lit(default)).cast("int")


def level_of(ordinal_col: Column, order: dict[str, int]) -> Column:
    expr = None
    for name, rank in order.items():
        expr = (F.when(ordinal_col == rank, F.lit(name)) if expr is None
                else expr.when(ordinal_col == rank, F.lit(name)))
    return expr


def grade_lower(v: Column) -> Column:
    """Lower is better."""
    return (
        F.when((v >= F.col("critical_min")) | (v > F.col("warning_max")), "CRITICAL")
        .when(v <= F.col("normal_max"), "NORMAL")
        .when(v <= F.col("watch_max"), "WATCH")
        .otherwise("WARNING")
    )


def grade_higher(v: Column) -> Column:
    """Higher is better. The critical boundary is ``critical_max`` when set."""
    return (
        F.when(v < F.coalesce(F.col("critical_max"), F.col("critical_min")), "CRITICAL")
        .when((v < F.col("warning_min")) | (v < F.col("watch_min")), "WARNING")
        .when(v < F.col("normal_min"), "WATCH")
        .otherwise("NORMAL")
    )


def grade_band(v: Column) -> Column:
    """Two-sided band: normal band, then warning band, outside the critical band."""
    return (
        F.when((v >= F.col("normal_min")) & (v <= F.col("normal_max")), "NORMAL")
        .when((v >= F.col("warning_min")) & (v <= F.col("warning_max")), "WARNING")
        .when((v < F.col("critical_min")) | (v > F.col("critical_max")), "CRITICAL")
        .otherwise("WATCH")
    )


def grade(v: Column) -> Column:
    """Severity of ``v`` against the limit columns in scope; null value → null."""
    d = F.upper(F.col("direction"))
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(d == "LOWER", grade_lower(v))
        .when(d == "HIGHER", grade_higher(v))
        .otherwise(grade_band(v))
    )


def reference_value() -> Column:
    """The limit a measurement is judged against."""
    d = F.upper(F.col("direction"))
    return (
        F.when(d == "LOWER", F.col("normal_max"))
        .when(d == "HIGHER", F.col("normal_min"))
        .otherwise((F.col("normal_min") + F.col("normal_max")) / F.lit(2.0))
    )
