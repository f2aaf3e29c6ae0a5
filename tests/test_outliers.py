"""Outlier scores of lots: worth against graded severity, repeatability and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.operators import outliers
from lotwise.plans import diagnosis


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_critical_lots_are_more_unusual(spark, request, folder):
    base = request.getfixturevalue(folder)
    scored = diagnosis.lot_outliers(spark, base).toPandas()
    assert scored.lot_id.is_unique and len(scored) == diagnosis.lot_profile(spark, base).count()
    assert scored.outlier_score.between(0, 1).all()
    critical = {r.lot_id for r in diagnosis.lot_severity(spark, base).where("lot_severity = 'CRITICAL'").collect()}
    is_critical = scored.lot_id.isin(critical)
    ranks, n = scored.outlier_score.rank(), is_critical.sum()
    assert (ranks[is_critical].sum() - n * (n + 1) / 2) / (n * (~is_critical).sum()) > 0.8


def test_scores_do_not_depend_on_row_order_and_stand_missing_values(spark, small):
    profile = diagnosis.lot_profile(spark, small)
    first, second = (diag.orderBy("lot_id").toPandas() for diag in (
        outliers.lot_outliers(profile, trees=20),
        outliers.lot_outliers(profile.orderBy(F.rand(3)).repartition(7), trees=20)))
    assert first.equals(second)
    number = F.lit(None).cast("double")
    odd = profile.withColumn("vibration", F.lit(float("nan"))).withColumn("yield_percent", number).withColumn(
        "flow_rate", F.lit(float("inf")))
    assert outliers.lot_outliers(odd, trees=20).where("outlier_score between 0 and 1").count() == len(first)
    assert [r.outlier_score for r in outliers.lot_outliers(profile.limit(1).coalesce(1), trees=5).collect()] == [0.5]
    assert outliers.lot_outliers(profile.limit(0), trees=5).collect() == []


def test_far_values_are_alone_sooner():
    rng = np.random.default_rng(0)
    rows = np.vstack([rng.normal(size=(255, 17)), np.full((1, 17), 9.0)])
    depth = sum(outliers.leaf_depths(dict(zip(outliers.NODE, map(np.array, outliers.grow_tree(rows, s)))), rows)
                for s in range(50)) / 50
    assert depth.argmin() == 255


def test_mean_depth_matches_random_cuts():
    exact = [0.0, 0.0]
    for n in range(2, 257):     # a cut leaves 1 to n - 1 values on its left, each equally likely
        exact.append(1 + 2 * sum(k * exact[k] for k in range(1, n)) / n / (n - 1))
    assert outliers.mean_depth(2) == exact[2]
    assert np.abs(outliers.mean_depth(np.arange(50, 257)) - exact[50:]).max() < 0.03
