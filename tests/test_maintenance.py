"""Failure-risk queries: SQL parity of the deterministic ones, worked examples,
split properties, and exactness of the tree attributions."""

from __future__ import annotations

import itertools
import math
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lotwise.operators import explain, features, model, prepare
from lotwise.plans import maintenance, maintenance_sql
from lotwise.sources.schemas import SENSOR_COLUMNS
from lotwise.sources.tables import tables_from_frames

from .conftest import assert_same_rows, duck_for

NAMES = ["maintenance_dataset", "latest_feature_rows", "label_summary", "model_metrics", "roc_auc",
         "classification_report", "risk_ranking", "risk_kpis", "risk_messages"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = getattr(maintenance, name)(spark, base)
    assert_same_rows(df, duck_for(base), getattr(maintenance_sql, name.upper() + "_SQL"), tol=1e-7)


def _trend(spark, values, tool="T1"):
    rows = [(f"L{i:02d}", tool, i, float(v), "NORMAL") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "lot_id string, equipment_id string, h int, v double, severity string")
    df = df.withColumn("start_time", F.timestamp_seconds(F.col("h") * 3600).cast("timestamp_ntz"))
    for c in ["lot_status"]:
        df = df.withColumn(c, F.lit("PASS"))
    for c in ["yield_percent", "metal_contamination_ppb", "bath_age_hours", "diw_resistivity",
              "flow_rate", "filter_differential_pressure", "motor_current", "vibration"]:
        df = df.withColumn(c, F.col("v"))
    for c in ["particle_count", "water_mark_count"]:
        df = df.withColumn(c, F.col("v").cast("long"))
    return df.drop("h", "v")


def test_rolling_worked_example(spark):
    rows = features.rolling_features(_trend(spark, [1, 2, 4, 7, 11]), keep_incomplete=True)
    last = rows.orderBy(F.col("start_time").desc()).first()
    assert last["yield_percent_mean_5"] == pytest.approx(5.0)
    assert last["yield_percent_std_5"] == pytest.approx(4.062019, abs=1e-6)
    assert last["yield_percent_slope_5"] == pytest.approx(2.5)
    assert last["yield_percent_change_1"] == pytest.approx(4.0)
    first = rows.orderBy("start_time").first()
    assert first["yield_percent_mean_5"] is None and first["yield_percent_change_1"] is None


def test_label_looks_ahead_ten_lots_only(spark):
    trend = _trend(spark, range(15)).withColumn(
        "severity", F.when(F.col("lot_id") == "L12", "WARNING").otherwise("NORMAL"))
    rows = {r.lot_id: r for r in features.rolling_features(trend, keep_incomplete=True).collect()}
    assert rows["L01"]["failure_within_10_lots"] == 0
    assert rows["L02"]["failure_within_10_lots"] == 1 and rows["L02"]["remaining_lots_to_failure"] == 10
    assert rows["L11"]["remaining_lots_to_failure"] == 1
    assert rows["L12"]["failure_within_10_lots"] == 0


def test_chunked_features_match_unchunked(spark, small):
    trend = maintenance.Workspace(spark, small).lot_trend
    whole = features.maintenance_dataset(trend).orderBy("lot_id").collect()
    pieces = features.maintenance_dataset(trend, chunk_rows=16).orderBy("lot_id").collect()
    assert whole == pieces


def test_stratified_split_keeps_balance_and_repeats(spark, small):
    a = maintenance.stratified_split(spark, small).collect()
    b = maintenance.stratified_split(spark, small).collect()
    assert sorted(a) == sorted(b)
    for label in (0, 1):
        rows = [r for r in a if r.failure_within_10_lots == label]
        test = sum(r.split == "TEST" for r in rows)
        assert abs(test - 0.2 * len(rows)) <= 1


def test_single_label_is_an_error(spark):
    ds = spark.createDataFrame([(f"L{i}", 1) for i in range(10)],
                               "lot_id string, failure_within_10_lots int")
    with pytest.raises(Exception, match="single label"):
        model.stratified_split(ds).collect()


def _known_output(nodes, x):
    """E[f(x) | x_S] of one tree, as a function of the known features S."""
    by_id = {int(r.id): r for r in nodes.itertuples(index=False)}

    def expect(nid, known):
        r = by_id[nid]
        if r.left < 0:
            s = np.asarray(r.stats, dtype=float)
            return s[1] / s.sum()
        f = int(r.feature)
        if f in known:
            return expect(int(r.left) if x[f] <= r.threshold else int(r.right), known)
        cl, cr, c = (float(np.sum(by_id[int(i)].stats)) for i in (r.left, r.right, nid))
        return (cl * expect(int(r.left), known) + cr * expect(int(r.right), known)) / c

    return lambda known: expect(min(by_id), known)


def _brute_force_shap(nodes, x, n_features):
    """Exact Shapley values of E[f(x) | x_S] by enumerating every feature subset."""
    expect = _known_output(nodes, x)
    phi = np.zeros(n_features)
    for i in range(n_features):
        others = [j for j in range(n_features) if j != i]
        for k in range(n_features):
            for subset in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                s = set(subset)
                phi[i] += w * (expect(s | {i}) - expect(s))
    return expect(set()), phi


def _brute_force_interaction(nodes, x, n_features, i, j):
    """Exact Shapley interaction index of two features by enumerating every subset of the others."""
    expect = _known_output(nodes, x)
    others = [k for k in range(n_features) if k not in (i, j)]
    total = 0.0
    for k in range(len(others) + 1):
        w = math.factorial(k) * math.factorial(n_features - k - 2) / math.factorial(n_features - 1)
        for subset in map(set, itertools.combinations(others, k)):
            total += w * (expect(subset | {i, j}) - expect(subset | {i}) - expect(subset | {j}) + expect(subset))
    return total


def test_tree_shap_matches_brute_force_and_adds_up(spark, tmp_path):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4))
    y = ((x[:, 0] + 0.5 * x[:, 1] * x[:, 2] + 0.2 * rng.normal(size=300)) > 0).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)],
                               "a double, b double, c double, d double, label double")
    vec = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(df)
    forest = RandomForestClassifier(numTrees=3, maxDepth=4, seed=3).fit(vec)
    from pyspark.ml import PipelineModel
    path = str(tmp_path / "m")
    PipelineModel(stages=[forest]).write().overwrite().save(path)
    nodes = explain.read_nodes(spark, path)
    table = explain.leaf_table(nodes)
    probe = x[:5]
    base, phi = explain.forest_shap(probe, table)
    probs = [r.probability[1] for r in forest.transform(vec).limit(5).collect()]
    for k in range(5):
        expected_base, expected = 0.0, np.zeros(4)
        for _, tree in nodes.groupby("tree"):
            b, p = _brute_force_shap(tree, probe[k], 4)
            expected_base += b / 3
            expected += p / 3
        assert base == pytest.approx(expected_base, abs=1e-9)
        assert phi[k] == pytest.approx(expected, abs=1e-9)
        assert base + phi[k].sum() == pytest.approx(probs[k], abs=1e-9)
    _, both = explain.forest_interactions(probe, table)
    for k, matrix in enumerate(both.reshape(5, 4, 4)):
        assert matrix == pytest.approx(matrix.T, abs=1e-12) and matrix.sum(axis=1) == pytest.approx(phi[k], abs=1e-9)
        for i, j in itertools.combinations(range(4), 2):
            trees = [_brute_force_interaction(tree, probe[k], 4, i, j) for _, tree in nodes.groupby("tree")]
            assert matrix[i, j] == pytest.approx(sum(trees) / 3 / 2, abs=1e-9)


def test_attributions_add_up_to_probability(spark, small):
    shap = maintenance.shap_attributions(spark, small)
    totals = shap.groupBy("equipment_id").agg(
        F.sum("shap_value").alias("s"), F.max("base_value").alias("b"),
        F.max("failure_probability").alias("p"), F.count("*").alias("n"),
        F.max("importance_rank").alias("r")).collect()
    assert totals
    for t in totals:
        assert t.n == 36 and t.r == 36
        assert t.b + t.s == pytest.approx(t.p, abs=1e-6)


def test_interactions_add_up_to_attributions(spark, small):
    pairs = maintenance.shap_interactions(spark, small).toPandas()
    shap = maintenance.shap_attributions(spark, small).toPandas()
    assert len(pairs) == 36 * len(shap)
    value = pairs.set_index(["equipment_id", "feature", "other_feature"]).interaction_value
    assert abs(value - value.swaplevel(1, 2).reindex(value.index)).max() < 1e-9
    summed = value.groupby(level=[0, 1]).sum()
    assert abs(summed - shap.set_index(["equipment_id", "feature"]).shap_value.reindex(summed.index)).max() < 1e-6


def test_interactions_hold_no_table_of_pairs_for_each_leaf():
    leaves, depth, n = 20_000, 10, 36
    rng = np.random.default_rng(3)
    lo = rng.normal(size=(leaves, depth))
    table = explain.LeafTable(trees=30, depth=depth, base=0.5, value=rng.random(leaves),
                              feature=rng.permuted(np.tile(np.arange(n), (leaves, 1)), axis=1)[:, :depth],
                              lo=lo, hi=lo + 2, zero=rng.uniform(0.1, 0.9, (leaves, depth)))
    x = rng.normal(size=(1, n))
    tracemalloc.start()
    try:
        _, pairs = explain.forest_interactions(x, table)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(pairs.reshape(n, n).sum(axis=1), explain.forest_shap(x, table)[1][0])
    # one such table of numbers has this size, and several were needed
    assert most < 3 * 8 * leaves * depth * depth


def test_maintenance_brief_names_the_top_factors(spark, small):
    risk = {r.equipment_id: r.failure_probability for r in maintenance.equipment_risk(spark, small).collect()}
    top = maintenance.top_attributions(spark, small).collect()
    briefs = maintenance.maintenance_brief(spark, small).collect()
    assert [r.equipment_id for r in briefs] == sorted(risk, key=lambda e: (-risk[e], e))
    for r in briefs:
        for factors, kind, missing in ((r.raising_factors, "RAISES", "No feature raises the risk."),
                                       (r.lowering_factors, "LOWERS", "No feature lowers the risk.")):
            ranked = sorted((t.direction_rank, t.feature) for t in top
                            if (t.equipment_id, t.contribution_direction) == (r.equipment_id, kind))
            assert factors == [f for _, f in ranked]
            assert (missing in r.summary) == (not ranked) and all(f in r.summary for f in factors)
        assert r.risk_band == next(band for least, band in [(0.8, "VERY_HIGH"), (0.6, "HIGH"), (0.4, "ELEVATED"), (0, "LOW")]
                                   if r.failure_probability >= least)


def test_time_ordered_evaluation_keeps_labels_before_the_cut(spark, small, monkeypatch):
    fit = model.train_forest
    monkeypatch.setattr(model, "train_forest", lambda rows, **settings: fit(rows, numTrees=5, maxDepth=3, **settings))
    got = maintenance.time_ordered_evaluation(spark, small).head()
    trend = maintenance.Workspace(spark, small).lot_trend.toPandas().sort_values(["equipment_id", "start_time", "lot_id"])
    later = {r.lot_id: r.starts for r in trend.assign(starts=[
        list(g.start_time[i + 1:i + 11]) for _, g in trend.groupby("equipment_id") for i in range(len(g))]).itertuples()}
    rows = maintenance.dataset_of(maintenance.Workspace(spark, small)).toPandas().sort_values(["start_time", "lot_id"])
    cut = rows.start_time.iloc[math.ceil(0.8 * len(rows)) - 1]
    train = [r for r in rows.itertuples() if r.start_time < cut and all(t < cut for t in later[r.lot_id])]
    assert (got.cut_time, got.train_rows, got.test_rows) == (cut, len(train), (rows.start_time >= cut).sum())
    assert 0 <= got.accuracy <= 1


def test_reloaded_model_scores_identically(spark, small):
    fitted = maintenance.fit_forest(spark, small)
    latest = maintenance.latest_feature_rows(spark, small)
    again, _ = model.load_model(fitted.path)
    a = {r.equipment_id: r.failure_probability for r in model.score(fitted.model, latest).collect()}
    b = {r.equipment_id: r.failure_probability for r in model.score(again, latest).collect()}
    assert a == b
    imp = maintenance.feature_importance(spark, small).collect()
    assert len(imp) == 36 and sum(r.importance for r in imp) == pytest.approx(1.0)
    assert fitted.metrics["roc_auc"] > 0.5


def test_newest_rows_read_the_facts_of_finished_tools_once(spark, small, monkeypatch):
    asked = []
    having = maintenance.Workspace.lots_having
    monkeypatch.setattr(maintenance.Workspace, "lots_having", lambda ws, *a: asked.append(1) or having(ws, *a))
    maintenance.latest_feature_rows(spark, small)
    assert len(asked) == 1


@pytest.mark.parametrize("most", [3, 1000])
def test_means_of_samples_gathered_by_lot(spark, most, monkeypatch):
    """Same means with repeated samples, missing lots and values, and lots that are too crowded to gather."""
    monkeypatch.setattr(prepare, "CROWDED_ROWS", most)
    rows = [(i, lot, None if i % 5 == 0 else float(i)) for i, lot in enumerate(["A"] * 9 + ["B"] * 2 + [None] * 4 + ["C"])]
    samples = spark.createDataFrame(rows + rows[:3], "sensor_id long, lot_id string, v double")
    samples = samples.select("sensor_id", "lot_id", *[F.col("v").alias(c) for c in SENSOR_COLUMNS])
    ws = maintenance.Workspace(spark, tables=tables_from_frames(spark, {"sensor_history": samples}), gathered=True)
    means = ws.sensor_means
    plain = prepare.sensor_means(prepare.distinct_samples(samples))
    assert sorted(map(str, means.collect())) == sorted(map(str, plain.collect()))


def test_model_metrics_shuffle_the_samples_once(spark, small, monkeypatch):
    plans = []
    means = prepare.sensor_means

    def watched(samples):
        out = means(samples)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(prepare, "sensor_means", watched)
    maintenance.model_metrics(spark, small)
    assert [p.count("Exchange") for p in plans] == [1]


def test_top_attributions_agree_with_attributions(spark, small):
    top = maintenance.top_attributions(spark, small).collect()
    shap = maintenance.shap_attributions(spark, small).collect()
    by_tool = {}
    for r in shap:
        by_tool.setdefault(r.equipment_id, []).append(r)
    for t in top:
        rows = [r for r in by_tool[t.equipment_id] if r.contribution_direction == t.contribution_direction]
        rows.sort(key=lambda r: -r.absolute_shap_value)
        assert rows[t.direction_rank - 1].feature == t.feature


def test_threshold_report_counts_every_threshold(spark):
    rows = [(0.0, 0), (0.3, 0), (0.5, 1), (0.55, 0), (0.9, 1)]
    scored = spark.createDataFrame(rows, f"p double, {model.LABEL} int")
    report = model.threshold_report(scored, "p").orderBy("threshold_percent").collect()
    assert [r.threshold_percent for r in report] == list(range(0, 101, 5))
    for r in report:
        said = [(p >= r.threshold_percent / 100, y) for p, y in rows]
        assert (r.tp, r.fp) == (said.count((True, 1)), said.count((True, 0)))
        assert r.tp + r.fn == 2 and r.tn + r.fp == 3
    assert [r.threshold_percent for r in report if r.best] == [35]


def test_cut_time_is_read_from_counts(spark):
    rows = spark.sql("select explode(array(1, 2, 2, 2, 3, 4, 5, 6, 7, 8)) as day").selectExpr(
        "cast(date_add(date'2024-01-01', day) as timestamp_ntz) as start_time")
    for share, day in [(0.1, 2), (0.2, 3), (0.4, 3), (0.8, 7), (1.0, 9)]:
        assert spark.range(1).select(maintenance.cut_time(rows, share)).head()[0].day == day
