"""Numeric column helpers shared by all operators.

Rounding is half-up on the decimal value as seen by a person reading the
number: 70.875 gives 70.88, though its product of factors may be stored as
70.87499999999999. So the scaled value is first rounded to six decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, digits: int = 2) -> Column:
    """Round half up; NaN and infinities stay as they are."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    scaled = c * F.lit(scale)
    if digits < 9:
        scaled = F.round(scaled, 6)
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, F.floor(scaled + F.lit(0.5)) / F.lit(scale)).otherwise(c).cast("double")


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the divisor is zero or null (ANSI-safe)."""
    out = F.try_divide(num, den)
    return out if default is None else F.coalesce(out, F.lit(float(default)))


def clean_code(col: Column | str) -> Column:
    """Trimmed, upper-cased code text; empty text becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.upper(F.trim(c))
    return F.when(t == "", F.lit(None)).otherwise(t)
