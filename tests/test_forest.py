"""Forests trained from counts of binned rows."""

from __future__ import annotations

import random

from lotwise.operators import explain, model
from lotwise.operators.features import LABEL


def _lots(spark, n=600):
    rng = random.Random(4)
    rows = [(str(i), x := rng.random(), rng.random(), int(x + 0.3 * rng.random() > 0.7)) for i in range(n)]
    return spark.createDataFrame(rows, f"lot_id string, a double, b double, {LABEL} int")


def test_nodes_keep_the_row_limits_and_count_every_drawn_row(spark, tmp_path):
    fitted = model.train_forest(_lots(spark), ["a", "b"], numTrees=8, maxDepth=10)
    path = str(tmp_path / "m")
    fitted.save(path)
    drawn = spark.read.parquet(explain.forest_data_path(path)).selectExpr("treeID", "nodeData.*").toPandas()
    for _, tree in drawn.groupby("treeID"):
        rows = tree.set_index("id").rawCount
        split = tree[tree.leftChild >= 0]
        assert len(split) and (split.rawCount >= 5).all() and (tree.rawCount >= 2).all()
        assert (rows[split.leftChild].to_numpy() + rows[split.rightChild].to_numpy() == split.rawCount).all()
        assert 450 < rows[0] < 750
    assert drawn.groupby("treeID").rawCount.first().nunique() > 1


def test_a_clear_cut_is_found(spark):
    rows = [(str(i), float(i % 20), float(i % 7), int(i % 20 > 12)) for i in range(400)]
    lots = spark.createDataFrame(rows, f"lot_id string, a double, b double, {LABEL} int")
    fitted = model.train_forest(lots, ["a", "b"], numTrees=3, maxDepth=4)
    assert "(feature 0 <= 12.5)" in fitted.stages[-1].toDebugString
    assert model.score(fitted, lots).where(f"prediction != {LABEL}").isEmpty()
