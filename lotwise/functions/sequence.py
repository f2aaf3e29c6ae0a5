"""Ordered sequences without hot partitions.

Lot-count windows ("this lot and the 4 before it on the same tool") would
normally be ``Window.partitionBy(tool)``, which puts a tool's whole history in
one task. One busy tool can hold a large share of all lots, so these helpers
split each sequence instead:

1. ``sequence_positions`` numbers rows 1..n inside their key. Each row gets a
   coarse *bucket* that never decreases along the order (for a tool's lots:
   the start day). Bucket sizes are counted (a small table: keys × buckets),
   prefix-summed per key, and rows are numbered inside their (key, bucket).
   Every step is deterministic, so a retried task or a re-executed branch
   sees the same numbers, and no task holds more than one bucket.
2. ``chunked_frames`` cuts each numbered sequence into chunks of
   ``chunk_rows`` positions and copies the few rows that neighbouring chunks
   need for their look-back and look-ahead frames. Windows are then
   partitioned by (key, chunk), which bounds every task by the chunk size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
CHUNK = "_chunk"
HOME = "_home"

DEFAULT_CHUNK_ROWS = 200_000


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sequence_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    with_count: bool = False,
) -> DataFrame:
    """Add ``_pos``: 1-based rank of the row inside ``keys`` by (``bucket``, ``order``).

    ``bucket`` must be non-decreasing along ``order`` inside a key (or the
    numbering follows (bucket, order), which is enough when only uniqueness
    matters); ``order`` must break every tie. With ``with_count`` also add
    ``_n``, the size of the key group. Empty ``keys`` numbers the whole frame,
    and then the number of distinct buckets must stay small.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    if with_count:
        sizes = sizes.withColumn("_n", F.sum("_size").over(Window.partitionBy(*keys)))
    j = b.join(sizes.drop("_size"), [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order))
    return (
        j.withColumn(POS, (F.col("_before") + F.row_number().over(inside)).cast("long"))
        .drop("_bucket", "_before")
    )


def day_bucket(ts: str | Column) -> Column:
    """Days since the epoch: a coarse, order-preserving bucket of a time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(c))


def hash_bucket(col: str, digits: int = 3) -> Column:
    """A stable bucket (first hex digits of the MD5 of the text; 16^digits buckets).

    For numberings where only uniqueness and repeatability matter.
    """
    return F.substring(F.md5(F.col(col).cast("string")), 1, digits)


def chunked_frames(
    df: DataFrame,
    back: int,
    ahead: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Assign rows (numbered by ``sequence_positions``) to overlapping chunks.

    Each row appears once with ``_home`` true in its own chunk, and once more
    with ``_home`` false in a neighbouring chunk when it lies within ``back``
    rows of the chunk's end or ``ahead`` rows of its start. A window partitioned
    by (keys, ``_chunk``) and ordered by ``_pos`` then sees every row a frame of
    ``back`` rows behind and ``ahead`` rows ahead needs; keep ``_home`` rows after.
    """
    if chunk_rows < back + ahead + 1:
        raise ValueError("chunk_rows must exceed the frame length")
    c = F.floor((F.col(POS) - 1) / F.lit(chunk_rows))
    start = c * chunk_rows + 1
    end = (c + 1) * chunk_rows
    targets = F.array_compact(
        F.array(
            F.struct(c.alias("c"), F.lit(True).alias("h")),
            F.when(F.col(POS) > end - back, F.struct((c + 1).alias("c"), F.lit(False).alias("h"))),
            F.when((F.col(POS) < start + ahead) & (c > 0),
                   F.struct((c - 1).alias("c"), F.lit(False).alias("h"))),
        )
    )
    t = F.explode(targets).alias("_t")
    return (
        df.select("*", t)
        .withColumn(CHUNK, F.col("_t.c").cast("long"))
        .withColumn(HOME, F.col("_t.h"))
        .drop("_t")
    )


def chunk_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, CHUNK).orderBy(POS)


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    bucket: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before``: the sum of ``<col>`` over all rows strictly earlier in order.

    ``bucket`` must be non-decreasing along ``order`` and take a bounded
    number of values; rows are summed inside buckets and buckets are summed
    in a small table, so no task sees more than one bucket.
    """
    b = df.withColumn("_bucket", bucket)
    tot = b.groupBy("_bucket").agg(*[F.sum(v).alias(f"_{v}_t") for v in value_cols])
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    for v in value_cols:
        tot = tot.withColumn(f"_{v}_o", F.coalesce(F.sum(f"_{v}_t").over(earlier), F.lit(0)))
    j = b.join(tot, "_bucket")
    inside = Window.partitionBy("_bucket").orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    for v in value_cols:
        j = j.withColumn(f"{v}_before",
                         F.col(f"_{v}_o") + F.coalesce(F.sum(v).over(inside), F.lit(0)))
        j = j.drop(f"_{v}_t", f"_{v}_o")
    return j.drop("_bucket")
