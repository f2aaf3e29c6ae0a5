"""Exact Jaccard join of documents on word shingles, with count-vector trees.

Documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.8. The result names each document's connected component. No link is lost:

1. Documents with equal sets form one class; one stands for all.
2. A linked document shares at least 80 % of its shingles with others. Shingle hashes
   are dealt over partitions that count, for each class, how many of its shingles
   occur elsewhere. The rest of the corpus, nearly all of it, is done.
3. Two linked sets share a hash among the smallest 20 % of either. Documents meet at
   each of these hashes. There, shingles hashed into groups give each document a point
   of group counts. The summed minima of two points bound the overlap of the sets, and
   the upper corner of a tree node bounds it for all points below. A crowded hash is
   cut into blocks by set size, and each pair of blocks that can link meets by itself.
4. Each document proposes its best partners of other components, and the exact sets
   decide. Components merge and the step repeats, with more partners each time, until
   no pair within the bound is left untried between different components. So a large group of copies needs few
   pairs, not all of them.

Texts without words, and nulls, are empty and link with nothing; a text of fewer than
five words is one shingle. Letters A to Z compare in lower case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import write_stage
from .components import connected_components
from .words import Texts, mix, pieces, shingle_sets

GROUPS = 256
_COARSE = 32
PERCENT = 80
_LEAF = 32
#: Documents of one block of a crowded hash; a task holds two blocks at a time.
CROWD = 1 << 14


def _sets(part: pa.RecordBatch) -> list[np.ndarray]:
    return shingle_sets(Texts(part.column("text"), lower=True))


def _key(shingles: np.ndarray) -> int:
    """Hash of a whole set."""
    return int((mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)).view(np.int64))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch):
            sets = _sets(part)
            yield pa.record_batch([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([_key(s) for s in sets], pa.int64())],
                                  names=["doc_id", "n_shingles", "key"])


def _deal(n_parts: int, held_shingles: int = 2 << 20):
    """Shingles of each class, by partition: class keys, their counts, and 32 bits of each hash."""

    def emit(classes: dict[int, np.ndarray]) -> pa.RecordBatch:
        keys = np.fromiter(classes, np.int64, len(classes))
        counts = np.array([len(s) for s in classes.values()])
        hashes = np.concatenate(list(classes.values()))
        part = (hashes % np.uint64(n_parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(n_parts + 1))
        owner = np.repeat(np.arange(len(keys)), counts)[order]
        low = (hashes >> np.uint64(32)).astype(np.uint32)[order]
        rows = []
        for p in range(n_parts):
            a, b = cuts[p], cuts[p + 1]
            if b > a:
                who, n = np.unique(owner[a:b], return_counts=True)
                rows.append((p, keys[who].tobytes(), n.astype(np.int32).tobytes(), low[a:b].tobytes()))
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                               names=["part", "keys", "counts", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for part in pieces(batch):
                for s in _sets(part):
                    if len(s) and (key := _key(s)) not in held:
                        held[key] = s
                        size += len(s)
                if size > held_shingles:
                    yield emit(held)
                    held, size = {}, 0
        if held:
            yield emit(held)

    return run


def _count_shared(group: pa.Table) -> pa.Table:
    """For each class, its shingles in this partition that another class has too."""
    keys = np.concatenate([np.frombuffer(x, np.int64) for x in group["keys"].to_pylist()])
    counts = np.concatenate([np.frombuffer(x, np.int32) for x in group["counts"].to_pylist()])
    hashes = np.concatenate([np.frombuffer(x, np.uint32) for x in group["hashes"].to_pylist()])
    keys, number = np.unique(keys, return_inverse=True)
    pair = np.unique(hashes.astype(np.uint64) << np.uint64(32) | np.repeat(number, counts).astype(np.uint64))
    shingle, owner = pair >> np.uint64(32), (pair & np.uint64(0xFFFFFFFF)).astype(np.int64)
    same = shingle[1:] == shingle[:-1]
    shared = np.zeros(len(pair), bool)
    shared[1:] |= same
    shared[:-1] |= same
    n = np.bincount(owner[shared], minlength=len(keys))
    return pa.table({"key": keys[n > 0], "shared": n[n > 0]})


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted shingles and group counts of each text."""
    for batch in batches:
        for part in pieces(batch):
            sets = _sets(part)
            counts = [np.bincount((s >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
                      .clip(max=65535).astype(np.uint16).tobytes() for s in sets]
            yield pa.record_batch([part.column("doc_id"), pa.array([s.view(np.int64) for s in sets],
                                                                   pa.list_(pa.int64())),
                                   pa.array(counts, pa.binary())], names=["doc_id", "shingles", "point"])


def _need(a, b):
    """Least overlap of linked sets with these sizes."""
    return PERCENT * (a + b) / (100 + PERCENT)


def propose(ids: np.ndarray, sizes: np.ndarray, comps: np.ndarray, points: np.ndarray,
            tried: list[set[int]], most: int) -> set[tuple[int, int]]:
    """For each document its ``most`` best untried partners of other components, by bounded overlap."""
    order = np.lexsort((ids, sizes))
    ids, sizes, comps, points = ids[order], sizes[order], comps[order], points[order]
    leaves = [slice(i, i + _LEAF) for i in range(0, len(ids), _LEAF)]
    # a cell at its limit bounds nothing
    points = np.where(points == 65535, np.float32(1e9), points.astype(np.float32))
    rough = points.reshape(len(ids), _COARSE, -1).sum(axis=2)
    corner = np.array([rough[x].max(axis=0) for x in leaves])
    smallest = np.array([sizes[x].min() for x in leaves])
    single = np.array([comps[x][0] if (comps[x] == comps[x][0]).all() else -1 for x in leaves])
    found = set()
    for i in range(len(ids)):
        near = ((np.minimum(corner, rough[i]).sum(axis=1) >= _need(sizes[i], smallest) - 1e-3)
                & ((single != comps[i]) | (single == -1)))
        if not near.any():
            continue
        at = np.concatenate([np.arange(leaves[x].start, min(leaves[x].stop, len(ids)))
                             for x in np.flatnonzero(near)])
        at = at[comps[at] != comps[i]]
        at = at[np.minimum(rough[at], rough[i]).sum(axis=1) >= _need(sizes[i], sizes[at]) - 1e-3]
        if not len(at):
            continue
        bound = np.minimum(points[at], points[i]).sum(axis=1) - _need(sizes[i], sizes[at])
        best = at[np.argsort(-bound, kind="stable")[:(bound >= -1e-3).sum()]]
        done, n = tried[order[i]], 0
        for j in ids[best].tolist():
            if j not in done:
                found.add((min(int(ids[i]), j), max(int(ids[i]), j)))
                n += 1
                if n == most:
                    break
    return found


def _meet(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Proposals of rows that arrive sorted by meeting hash."""
    seen: set[tuple[int, int]] = set()
    rest: pa.Table | None = None

    def handle(table: pa.Table) -> None:
        hashes = table["hash"].to_numpy()
        cuts = np.flatnonzero(np.diff(hashes)) + 1
        ids, sizes, comps = (table[c].to_numpy() for c in ("doc_id", "n", "component"))
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(hashes)]):
            if b - a > 1 and (comps[a:b] != comps[a]).any():
                held = table.slice(a, b - a)
                points = np.frombuffer(b"".join(held["point"].to_pylist()), np.uint16).reshape(-1, GROUPS)
                seen.update(propose(ids[a:b], sizes[a:b], comps[a:b], points,
                                    [set(x or ()) for x in held["tried"].to_pylist()], most))

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        hashes = table["hash"].to_numpy()
        # the last hash may go on in the next batch
        whole = int(np.searchsorted(hashes, hashes[-1])) if len(hashes) else 0
        handle(table.slice(0, whole))
        rest = table.slice(whole)
    if rest is not None:
        handle(rest)
    if seen:
        a, b = zip(*sorted(seen))
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def crowded_blocks(spark: SparkSession, rows: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame] | None:
    """Blocks of the hashes at which more than ``crowd`` rows (hash, n) meet, or None without any.

    The first table places the sets of each size (hash, n, first, same), the second has
    the pairs of blocks in which each block takes part (hash, block, cells).
    """
    big = write_stage(spark, rows.groupBy("hash").count().where(F.col("count") > crowd).select("hash"))
    if big.isEmpty():
        return None
    below = Window.partitionBy("hash").orderBy("n")
    places = write_stage(spark, rows.join(big, "hash").groupBy("hash", "n").agg(F.count("*").alias("same"))
                         .select("hash", "n", (F.sum("same").over(below) - F.col("same")).alias("first"), "same"))
    spread = F.sequence(F.floor(F.col("first") / crowd), F.floor((F.col("first") + F.col("same") - 1) / crowd))
    ranges = (places.select("hash", "n", F.explode(spread).alias("block"))
              .groupBy("hash", "block").agg(F.min("n").alias("least"), F.max("n").alias("most")))
    a, b = ranges.select("hash", F.col("block").alias("i"), "most"), ranges.select("hash", F.col("block").alias("j"), "least")
    # sets whose sizes differ by more can't link
    cells = a.join(b, "hash").where(f"i <= j and {PERCENT} * least <= 100 * most")
    return places, write_stage(spark, cells.select(
        "hash", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"), F.struct("i", "j").alias("cell"))
        .groupBy("hash", "block").agg(F.collect_list("cell").alias("cells")))


def spread_crowds(rows: DataFrame, blocks: tuple[DataFrame, DataFrame] | None, crowd: int) -> DataFrame:
    """The rows with a ``hash`` of its own for each pair of blocks; those of other hashes stay as they are."""
    if blocks is None:
        return rows
    places, cells = blocks
    at = F.col("first") + F.pmod(F.xxhash64("doc_id"), "same")
    return (rows.join(places, ["hash", "n"], "left").withColumn("block", F.floor(at / crowd))
            .join(cells, ["hash", "block"], "left").withColumn("cell", F.explode_outer("cells"))
            .withColumn("hash", F.when(F.col("cell").isNull(), F.col("hash")).otherwise(F.xxhash64("hash", "cell")))
            .select(rows.columns))


def near_duplicates(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_shingles and component_id of every document."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sized = write_stage(spark, docs.mapInArrow(_sizes, "doc_id long, n_shingles long, key long"))
    classes = sized.where("n_shingles > 0").groupBy("key", "n_shingles").agg(F.min("doc_id").alias("class_id"))

    total = sized.agg(F.sum("n_shingles")).head()[0] or 0
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / (4 << 20)))
    shared = (docs.mapInArrow(_deal(n_parts), "part int, keys binary, counts binary, hashes binary")
              .groupBy("part").applyInArrow(_count_shared, "key long, shared long")
              .groupBy("key").agg(F.sum("shared").alias("shared")))
    likely = (classes.join(shared, "key").where(f"100 * shared >= {PERCENT} * n_shingles")
              .select(F.col("class_id").alias("doc_id")))
    points = write_stage(spark, docs.join(likely, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                         .mapInArrow(_points, "doc_id long, shingles array<long>, point binary"))

    size = F.size("shingles")
    # the smallest hashes of which linked sets share one
    meeting = F.slice("shingles", 1, (size - F.ceil(size * PERCENT / 100) + 1).cast("int"))
    blocks = crowded_blocks(spark, points.select(F.explode(meeting).alias("hash"), size.cast("long").alias("n")), crowd)
    state = points.select("doc_id", F.col("doc_id").alias("component"), F.array().cast("array<long>").alias("tried"))
    # two rounds at a few hashes merge most copies, then rounds at all hashes find every link
    most, hashes = 4, F.slice(meeting, 1, 3)
    while True:
        rows = (points.join(state, "doc_id")
                .select(F.explode(hashes if most < 64 else meeting).alias("hash"), "doc_id", size.cast("long").alias("n"), "component",
                        "point", "tried"))
        pairs = (spread_crowds(rows, blocks, crowd).repartition("hash").sortWithinPartitions("hash")
                 .mapInArrow(partial(_meet, most=most), "a long, b long").distinct())
        x = points.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
        y = points.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        checked = write_stage(spark, pairs.join(x, "a").join(y, "b").select(
            "a", "b", (100 * both >= PERCENT * (F.size("x") + F.size("y") - both)).alias("linked")))
        each = (checked.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").count()
                .agg(F.max("count")).head()[0])
        if not each and most >= 64:
            break
        label = state.select("doc_id", "component")
        links = (checked.where("linked").join(label.toDF("a", "ca"), "a").join(label.toDF("b", "cb"), "b")
                 .select(F.col("ca").alias("a"), F.col("cb").alias("b")))
        merged = connected_components(links).toDF("component", "merged")
        failed = checked.where("not linked").select("a", "b")
        failed = (failed.union(failed.select("b", "a")).groupBy("a").agg(F.collect_set("b").alias("failed"))
                  .withColumnRenamed("a", "doc_id"))
        state = write_stage(spark, state.join(merged, "component", "left").join(failed, "doc_id", "left").select(
            "doc_id", F.coalesce("merged", "component").alias("component"),
            F.when(F.col("failed").isNull(), F.col("tried")).otherwise(F.concat("tried", "failed")).alias("tried")))

        # a document whose proposals were cut short is in at least that many pairs
        if most >= 64 and each < most:
            break
        most *= 4

    # a component is named by the smallest document of any of its classes
    named = (classes.join(state.select(F.col("doc_id").alias("class_id"), "component"), "class_id", "left")
             .select("key", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
    return sized.join(named, ["key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
