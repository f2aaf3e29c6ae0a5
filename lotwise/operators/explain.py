"""Exact tree attributions (path-dependent TreeSHAP) for an MLlib random forest.

For one tree and one row, the expected output when only the features in S
are known is sum over leaves of v_leaf * prod_{j in path} (o_j if j in S else
z_j), where, for each distinct feature j on the leaf's path, o_j is 1 when the
row satisfies every split on j along the path and z_j is the product of the
cover ratios (child cover / parent cover) of those splits. That game splits
into one product game per leaf, whose Shapley value for feature i is

    v * (o_i - z_i) * sum_k w(k, d) * e_k(i),   w(k, d) = k! (d - 1 - k)! / d!

with d the number of distinct features on the path and e_k(i) the k-th
coefficient of prod_{j != i} (z_j + o_j t) (Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles"). Written
with the Beta-integral form of w(k, d), the sum over k is an integral of a
low-degree polynomial, evaluated exactly by Gauss-Legendre quadrature
(see ``forest_shap``). The sum over leaves is vectorised with NumPy: rows x
leaves x path features.

The forest's leaf table is bounded by the model's settings (trees x 2^depth
leaves), not by the data, so it is broadcast once; the rows to explain stay
partitioned and are processed batch by batch in ``mapInPandas``. Forest
output is the mean over trees of the leaf's class-1 share, as in MLlib, so
base value + attributions = predicted class-1 probability.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Cap on rows x leaves x path length held in memory at once inside a task.
CELLS_PER_STEP = 4_000_000


@dataclass
class LeafTable:
    """All leaves of a forest, each path padded to ``depth`` distinct features.

    A padding slot has feature 0, bounds (-inf, inf) and zero fraction 1: a
    player that never changes the game, which leaves every Shapley value
    unchanged and gets attribution 0 itself. Padding makes the whole forest
    one array computation.
    """

    trees: int
    depth: int
    base: float
    value: np.ndarray            # (L,) class-1 share of the leaf
    feature: np.ndarray          # (L, depth) feature index
    lo: np.ndarray               # (L, depth) row follows the path when lo < x <= hi
    hi: np.ndarray
    zero: np.ndarray             # (L, depth) product of cover ratios


def forest_data_path(model_path: str) -> str:
    """Path pattern of the forest stage's node table in a saved ``PipelineModel``."""
    return os.path.join(model_path, "stages", "*RandomForest*", "data")


def read_nodes(spark: SparkSession, model_path: str) -> pd.DataFrame:
    """The saved forest's nodes: one row per (tree, node). Bounded by the forest settings."""
    nodes = spark.read.parquet(forest_data_path(model_path))
    return nodes.select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        F.col("nodeData.impurityStats").alias("stats"),
    ).toPandas()


def _tree_leaves(nodes: pd.DataFrame) -> list[tuple]:
    """(value, {feature: (lo, hi, zero fraction)}) for every leaf of one tree."""
    by_id = {int(r.id): r for r in nodes.itertuples(index=False)}
    cover = {i: float(np.sum(r.stats)) for i, r in by_id.items()}
    leaves = []
    stack = [(min(by_id), {})]
    while stack:
        nid, path = stack.pop()
        r = by_id[nid]
        if r.left < 0:
            stats = np.asarray(r.stats, dtype=float)
            total = stats.sum()
            leaves.append((stats[1] / total if total > 0 and stats.size > 1 else 0.0, path))
            continue
        f, t = int(r.feature), float(r.threshold)
        lo, hi, z = path.get(f, (-math.inf, math.inf, 1.0))
        for child, go_left in ((int(r.left), True), (int(r.right), False)):
            ratio = cover[child] / cover[nid] if cover[nid] > 0 else 0.0
            bounds = (lo, min(hi, t), z * ratio) if go_left else (max(lo, t), hi, z * ratio)
            stack.append((child, {**path, f: bounds}))
    return leaves


def leaf_table(nodes: pd.DataFrame) -> LeafTable:
    """The padded leaf table of a forest's node table (see ``read_nodes``)."""
    per_tree = [_tree_leaves(t) for _, t in nodes.groupby("tree", sort=True)]
    leaves = [leaf for tree in per_tree for leaf in tree]
    depth = max([len(p) for _, p in leaves] + [1])
    n = len(leaves)
    value = np.array([v for v, _ in leaves], dtype=float)
    feature = np.zeros((n, depth), dtype=np.int64)
    lo = np.full((n, depth), -math.inf)
    hi = np.full((n, depth), math.inf)
    zero = np.ones((n, depth))
    for k, (_, path) in enumerate(leaves):
        for j, (f, (a, b, z)) in enumerate(sorted(path.items())):
            feature[k, j], lo[k, j], hi[k, j], zero[k, j] = f, a, b, z
    trees = max(1, len(per_tree))
    base = float(np.sum(value * np.prod(zero, axis=1))) / trees
    return LeafTable(trees=trees, depth=depth, base=base, value=value, feature=feature, lo=lo,
                     hi=hi, zero=zero)


def _quadrature(depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre nodes and weights on [0, 1], exact for degree < depth polynomials."""
    x, w = np.polynomial.legendre.leggauss(max(1, (depth + 1) // 2))
    return (x + 1.0) / 2.0, w / 2.0


def forest_shap(x: np.ndarray, t: LeafTable) -> tuple[float, np.ndarray]:
    """Base value and class-1 attributions (rows, features), averaged over trees.

    Uses the integral form of the Shapley weights, k! (d-1-k)! / d! =
    integral of t^k (1-t)^(d-1-k) over [0, 1], so a leaf adds to feature i

        v * (o_i - z_i) * integral of prod_{j != i} (z_j + (o_j - z_j) t) dt,

    a polynomial of degree below the path length that Gauss-Legendre
    quadrature with ceil(depth / 2) nodes integrates exactly. Products over
    the other path features come from prefix and suffix products.
    """
    rows, n_features = x.shape
    phi = np.zeros((rows, n_features))
    d = t.depth
    nodes, weights = _quadrature(d)
    flat_features = t.feature.ravel()
    step = max(1, CELLS_PER_STEP // max(1, t.value.size * d))
    for s in range(0, rows, step):
        xf = x[s:s + step][:, t.feature]                       # (R, L, d)
        one = ((xf > t.lo) & (xf <= t.hi)).astype(float)
        diff = one - t.zero
        integral = np.zeros_like(diff)
        for node, weight in zip(nodes, weights):
            f = t.zero + diff * node
            before = np.ones_like(f)
            before[..., 1:] = np.cumprod(f[..., :-1], axis=-1)
            after = np.ones_like(f)
            after[..., :-1] = np.cumprod(f[..., :0:-1], axis=-1)[..., ::-1]
            integral += weight * before * after
        contrib = t.value[:, None] * diff * integral             # (R, L, d)
        for r in range(contrib.shape[0]):
            phi[s + r] += np.bincount(flat_features, weights=contrib[r].ravel(),
                                      minlength=n_features)
    return t.base, phi / t.trees


def forest_interactions(x: np.ndarray, t: LeafTable) -> tuple[float, np.ndarray]:
    """Base value and class-1 interactions (rows, features x features), averaged over trees.

    Two features share their Shapley interaction index: a leaf adds half of

        v * (o_i - z_i) * (o_j - z_j) * integral of prod_{k != i, j} (z_k + (o_k - z_k) t) dt

    to each side. With f_k for the factors, that product is the whole one over f_i * f_j, so
    all pairs of all leaves are one matrix product for each quadrature node. A feature's own
    entry is what is left of its attribution.
    """
    base, single = forest_shap(x, t)
    rows, n = x.shape
    out = np.zeros((rows, n, n))
    leaves = t.value.size
    places = (np.arange(leaves)[:, None] * n + t.feature).ravel()
    nodes, weights = _quadrature(t.depth)
    for r in range(rows):
        xf = x[r][t.feature]                                     # (L, d)
        diff = ((xf > t.lo) & (xf <= t.hi)).astype(float) - t.zero
        for node, weight in zip(nodes, weights):
            f = t.zero + diff * node
            # a factor is 0 only where its difference is 0 too
            share = np.divide(diff, f, out=np.zeros_like(f), where=f > 0)
            share = np.bincount(places, weights=share.ravel(), minlength=leaves * n).reshape(leaves, n)
            out[r] += share.T @ (share * (weight * t.value * f.prod(axis=1))[:, None])
        out[r] /= 2 * t.trees
        np.fill_diagonal(out[r], 0.0)
        out[r] = (out[r] + out[r].T) / 2
        np.fill_diagonal(out[r], single[r] - out[r].sum(axis=1))
    return base, out.reshape(rows, n * n)


def shap_frame(rows: DataFrame, features: list[str], table: LeafTable,
               keep: list[str], measure: Callable[[np.ndarray, LeafTable], tuple[float, np.ndarray]] = forest_shap) -> DataFrame:
    """The ``keep`` columns plus ``base_value``, ``shap`` and ``values`` (arrays in feature order).

    ``measure`` gives the values of ``shap``: attributions, or the interactions of all pairs.
    The leaf table is broadcast once; ``rows`` are explained where they lie.
    """
    spark = rows.sparkSession
    # plain arrays in the broadcast, and this module's code shipped with the task,
    # so executors need no copy of the package
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shared = spark.sparkContext.broadcast(asdict(table))
    schema_keep = rows.select(*keep).schema
    out_schema = schema_keep.add("base_value", DoubleType()).add("shap", ArrayType(DoubleType())).add(
        "values", ArrayType(DoubleType()))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = LeafTable(**shared.value)
        for b in batches:
            if b.empty:
                continue
            x = b[features].to_numpy(dtype=float)
            base, phi = measure(x, forest)
            out = b[keep].copy()
            out["base_value"] = base
            out["shap"] = list(phi)
            out["values"] = list(x)
            yield out

    # rows are few per task when they are few overall: spread them over the cores
    spread = rows.repartition(spark.sparkContext.defaultParallelism, *keep[:1])
    return spread.select(*keep, *[c for c in features if c not in keep]).mapInPandas(
        explain, out_schema)
