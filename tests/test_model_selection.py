"""Model selection: folds against pandas, areas against brute force, and what is saved."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from lotwise.operators import model
from lotwise.operators.features import FEATURES, LABEL


def test_precision_recall_area_counts_ties_once(spark):
    rng = random.Random(4)
    rows = [(round(rng.random(), 1), int(rng.random() < 0.4)) for _ in range(300)]
    positives = sum(y for _, y in rows)
    want = sum(sum(y for t, y in rows if t >= s) / sum(t >= s for t, _ in rows) for s, label in rows if label) / positives
    scored = spark.createDataFrame(rows, f"s double, {LABEL} int")
    assert model.pr_auc(scored, "s").head()[0] == pytest.approx(want, abs=1e-12)
    assert model.pr_auc(scored.where(f"{LABEL} = 0"), "s").head()[0] is None


def test_boosted_trees_learn(spark):
    rng = random.Random(1)
    rows = [(str(i), x := rng.random(), rng.random(), int(x > 0.6)) for i in range(600)]
    data = spark.createDataFrame(rows, f"lot_id string, a double, b double, {LABEL} int")
    fitted = model.train_boosted_trees(data.where("lot_id < '4'"), ["a", "b"])
    scored = model.score(fitted, data.where("lot_id >= '4'"))
    assert model.roc_auc(scored, "failure_probability").head().roc_auc > 0.95


def test_training_rows_are_spread_and_give_the_same_trees_however_they_lie(spark, monkeypatch):
    monkeypatch.setattr(model, "PARTITION_ROWS", 50)
    rng = random.Random(2)
    rows = [(str(i), x := rng.random(), rng.random(), int(x + rng.random() > 1)) for i in range(1000)]
    data = spark.createDataFrame(rows, f"lot_id string, a double, b double, {LABEL} int")
    sizes = []

    class Sizes(Pipeline):
        def _fit(self, dataset):
            sizes.extend(r["count"] for r in dataset.groupBy(F.spark_partition_id()).count().collect())
            return super()._fit(dataset)

    monkeypatch.setattr(model, "Pipeline", Sizes)
    one, many = (model.train_forest(lots, ["a", "b"], numTrees=5, maxDepth=4) for lots in (
        data.coalesce(1), data.repartition(3, "a")))
    assert sum(sizes) == 2000 and max(sizes) < 100
    assert one.stages[-1].toDebugString.split("\n")[1:] == many.stages[-1].toDebugString.split("\n")[1:]
