"""How unusual each lot's measurements are together, by an isolation forest.

A tree cuts a small sample of lots at random values of random measurements until every
lot is alone. Unusual lots are alone after few cuts, whatever the reason, so the score
needs no limits and no labels. Each lot decides by a hash which trees it joins. Spark grows
the trees in parallel and scores the lots in batches against the forest, whose size depends
on its settings alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .prepare import PROFILE_COLUMNS

MEASUREMENTS = [c for c in PROFILE_COLUMNS[PROFILE_COLUMNS.index("yield_percent"):] if c != "inspection_result"]
NODE = ["feature", "cut", "left", "missing_left", "depth"]
_FOREST = "tree int, usual_depth double, feature array<int>, cut array<double>, left array<int>, missing_left array<boolean>, depth array<double>"


def mean_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean number of cuts that single out one of ``n`` values of a random tree."""
    n = np.asarray(n, float)
    more = np.maximum(n, 3)
    return np.where(n < 2, 0.0, np.where(n == 2, 1.0, 2 * (np.log(more - 1) + np.euler_gamma) - 2 * (more - 1) / more))


def grow_tree(rows: np.ndarray, seed: int) -> list[list]:
    """Nodes of one tree, as the columns ``NODE``; the right child follows the left one.

    A leaf has feature -1. Missing values go where more of the sample went.
    """
    rng = np.random.default_rng(seed)
    deepest = int(np.ceil(np.log2(max(len(rows), 2))))
    nodes: list[tuple] = [()]
    open_nodes = [(0, rows, 0)]
    while open_nodes:
        at, part, depth = open_nodes.pop()
        known = np.isfinite(part)
        low = np.where(known, part, np.inf).min(axis=0, initial=np.inf)
        high = np.where(known, part, -np.inf).max(axis=0, initial=-np.inf)
        choices = np.flatnonzero(high > low)
        if depth == deepest or len(choices) == 0:
            nodes[at] = (-1, 0.0, 0, False, depth + float(mean_depth(len(part))))
            continue
        feature = int(rng.choice(choices))
        cut = float(rng.uniform(low[feature], high[feature]))
        value, here = part[:, feature], known[:, feature]
        missing_left = bool(2 * np.sum(value[here] <= cut) >= np.sum(here))
        goes_left = np.where(here, value <= cut, missing_left)
        left = len(nodes)
        nodes += [(), ()]
        nodes[at] = (feature, cut, left, missing_left, 0.0)
        open_nodes += [(left, part[goes_left], depth + 1), (left + 1, part[~goes_left], depth + 1)]
    return [list(c) for c in zip(*nodes)]


def leaf_depths(tree: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Number of cuts that single out each row."""
    at = np.zeros(len(rows), np.int64)
    inner = np.flatnonzero(tree["feature"][at] >= 0)
    while len(inner):
        node = at[inner]
        value = rows[inner, tree["feature"][node]]
        goes_left = np.where(np.isfinite(value), value <= tree["cut"][node], tree["missing_left"][node])
        at[inner] = tree["left"][node] + ~goes_left
        inner = inner[tree["feature"][at[inner]] >= 0]
    return tree["depth"][at]


def _values(frame: pd.DataFrame) -> np.ndarray:
    # single precision hides the last bits of means, which depend on the order of their samples
    return frame[MEASUREMENTS].to_numpy(float, na_value=np.nan).astype(np.float32).astype(float)


def grow_forest(profile: DataFrame, trees: int = 200, sample: int = 256, seed: int = 42) -> DataFrame:
    """One row per tree, each grown on about ``sample`` lots."""
    share = sample / max(profile.count(), 1)
    drawn = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.pmod(
        F.xxhash64(F.lit(seed), "lot_id", t), F.lit(1 << 30)) < share * (1 << 30))

    def grow(key: tuple[int], frame: pd.DataFrame) -> pd.DataFrame:
        rows = _values(frame.sort_values("lot_id"))
        return pd.DataFrame([[key[0], float(mean_depth(len(rows))), *grow_tree(rows, seed + key[0])]],
                            columns=["tree", "usual_depth", *NODE])

    return (profile.select("lot_id", *MEASUREMENTS, F.explode(drawn).alias("tree"))
            .groupBy("tree").applyInPandas(grow, _FOREST))


def lot_outliers(profile: DataFrame, trees: int = 200, sample: int = 256, seed: int = 42) -> DataFrame:
    """Outlier score of each lot profile, from 0 (common) to 1 (very unusual).

    A lot with missing or infinite measurements is judged by the others, and a lot without
    any to compare it with scores 0.5. The same lots get the same scores, in any order.
    ``profile`` is read three times.
    """
    grown = grow_forest(profile, trees, sample, seed).orderBy("tree").collect()
    forest = profile.sparkSession.sparkContext.broadcast(
        [{c: np.array(row[c]) for c in NODE} for row in grown])
    usual = sum(row.usual_depth for row in grown)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = _values(frame)
            depth = sum((leaf_depths(tree, rows) for tree in forest.value), np.zeros(len(rows)))
            share = depth / usual if usual else np.ones(len(rows))
            out = frame[["lot_id", "equipment_id", "start_time"]]
            yield out.assign(outlier_score=2.0 ** -share)

    columns = profile.select("lot_id", "equipment_id", "start_time", *MEASUREMENTS)
    return columns.mapInPandas(score, "lot_id string, equipment_id string, start_time timestamp_ntz, outlier_score double")
