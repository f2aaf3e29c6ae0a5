"""Streams equal their batch queries across a stop and restart; jobs rerun to identical tables."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import functions as F

from lotwise.operators import features
from lotwise.plans import diagnosis, ingest, ingest_sql, jobs, maintenance, streams
from lotwise.sources.schemas import SCHEMAS
from lotwise.sources.store import TableStore
from lotwise.sources.tables import read_table
from lotwise.streaming import lot_facts
from lotwise.streaming.episodes import join_runs
from lotwise.workspace import write_stage

from .conftest import assert_same_rows, duck_for, rows_of_spark

STREAMED = ["lot_history", "process_condition", "sensor_history", "quality_result", "recipe_master",
            "process_limit"]


def _split_copy(spark, src, dst, parts=3):
    """Copy the tables into folders of several files, late rows last (as they arrive)."""
    for t in STREAMED:
        df = spark.read.schema(SCHEMAS[t]).parquet(os.path.join(src, f"{t}.parquet"))
        rows = df.withColumn("_k", F.xxhash64(*df.columns) % parts)
        for k in range(parts):
            rows.where(F.abs(F.col("_k")) == k).drop("_k").coalesce(1).write.parquet(
                os.path.join(dst, f"{t}.parquet", f"part{k}"))


def _same(a, b):
    cols = a.columns
    return sorted(rows_of_spark(a.select(*cols))) == sorted(rows_of_spark(b.select(*cols)))


def _release(staged, folder, part, tables=STREAMED):
    for t in tables:
        src = os.path.join(staged, f"{t}.parquet", f"part{part}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(folder, f"{t}.parquet", f"p{part}-{f}"))


@pytest.mark.parametrize("kind", ["alarms", "anomalies", "features"])
def test_stream_restart_equals_batch(spark, small, tmp_path, kind):
    staged = str(tmp_path / "staged")
    folder = str(tmp_path / "live")
    _split_copy(spark, small, staged)
    for t in STREAMED:
        os.makedirs(os.path.join(folder, f"{t}.parquet"))
    out = str(tmp_path / "out")
    ck = str(tmp_path / "ck")
    run = {"alarms": streams.stream_sensor_alarms, "anomalies": streams.stream_anomaly_detection,
           "features": streams.stream_lot_features}[kind]
    _release(staged, folder, 0)
    run(spark, folder, out=out, checkpoint=ck)          # first run, then stop
    _release(staged, folder, 1)
    _release(staged, folder, 2)
    got = run(spark, folder, out=out, checkpoint=ck)    # restart from the checkpoint
    again = run(spark, folder, out=out, checkpoint=ck)  # nothing new: same rows
    batch = {"alarms": ingest.sensor_alarms(spark, small),
             "anomalies": diagnosis.detect_anomalies(spark, small),
             "features": maintenance.latest_feature_rows(spark, small)}[kind]
    assert _same(got, batch.select(*got.columns))
    assert _same(again, got)
    key = {"alarms": ["sensor_id"], "anomalies": ["lot_id", "parameter_name"],
           "features": ["equipment_id"]}[kind]
    assert got.count() == got.select(*key).distinct().count()


def test_streamed_features_grade_only_the_newest_lots(spark, small, tmp_path, monkeypatch):
    graded = []
    whole = features.maintenance_dataset
    monkeypatch.setattr(features, "maintenance_dataset", lambda trend: graded.append(trend.count()) or whole(trend))
    streams.stream_lot_features(spark, small, str(tmp_path / "out"), str(tmp_path / "ck"))
    lots = spark.read.parquet(os.path.join(small, "lot_history.parquet")).count()
    assert graded and sum(graded) < lots / 2


def test_streamed_features_find_touched_tools_once(spark, small, tmp_path):
    """The tools of a batch are stored before the tables are filtered by them."""
    plans = []
    refresh = streams.feature_refresh(spark, small, str(tmp_path / "out"))
    compute = refresh.compute

    def watched(acc, keys):
        plans.append(keys._jdf.queryExecution().optimizedPlan().toString())
        return compute(acc, keys)

    refresh.compute = watched
    refresh.run(str(tmp_path / "ck"))
    assert plans and all("Join" not in p and "Aggregate" not in p for p in plans)


def test_streamed_features_of_repeated_and_incomplete_rows(spark, small, tmp_path):
    """Rows sent twice count once; lots without facts, without a tool and facts without a lot change nothing."""
    live = str(tmp_path / "live")
    _split_copy(spark, small, live, parts=1)
    for t in STREAMED:
        _release(live, live, 0, [t])
    lots = spark.read.schema(SCHEMAS["lot_history"]).parquet(os.path.join(small, "lot_history.parquet"))
    samples = spark.read.schema(SCHEMAS["sensor_history"]).parquet(os.path.join(small, "sensor_history.parquet"))
    # made up for the test: a tool whose lots have no facts, and a lot without a tool
    bare = lots.limit(3).withColumns({"lot_id": F.concat(F.lit("BARE-"), "lot_id"), "equipment_id": F.lit("BARE")})
    untooled = lots.limit(1).withColumns({"lot_id": F.lit("UNTOOLED"), "equipment_id": F.lit(None).cast("string")})
    for table, rows in {"lot_history": lots.unionByName(bare).unionByName(untooled),
                        "sensor_history": samples.unionByName(samples.withColumn("lot_id", F.lit(None).cast("string")))}.items():
        rows.coalesce(1).write.mode("append").parquet(os.path.join(live, f"{table}.parquet"))
    got = streams.stream_lot_features(spark, live, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert _same(got, maintenance.latest_feature_rows(spark, small).select(*got.columns))


def _streamed_lots(spark, folder):
    """The lots of a folder as a stream's state holds them."""
    tables = [read_table(spark, folder, t).select(F.struct("*").alias(t)) for t in [*lot_facts.FACTS, "recipe_master"]]
    return lot_facts.changed_lots(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables))


def test_each_graded_lot_is_stored_once(spark, small, tmp_path, monkeypatch):
    stored = []

    def watched(session, rows):
        stage = write_stage(session, rows)
        stored.append(stage.where("lot_id is not null").count())
        return stage

    monkeypatch.setattr(lot_facts, "write_stage", watched)
    streams.stream_anomaly_detection(spark, small, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sum(stored) == _streamed_lots(spark, small).where("lot_id is not null").count()


def test_anomalies_follow_corrections_that_arrive_later(spark, odd, tmp_path):
    """One file at a time: lots before their recipes, and second inspections after the first grading."""
    live, out, ck = (str(tmp_path / n) for n in ("live", "out", "ck"))
    _split_copy(spark, odd, live, parts=2)
    for t in STREAMED:
        for k in range(2):
            _release(live, live, k, [t])
    got = streams.stream_anomaly_detection(spark, live, out, ck, files_per_batch=1)
    assert _same(got, diagnosis.detect_anomalies(spark, odd, out=out).select(*got.columns))


@pytest.mark.parametrize("seed", [1, 2])
def test_alarm_episodes_in_any_order_of_arrival(spark, odd, tmp_path, seed):
    """Samples in random files, some sent twice, with a restart in between, equal one batch."""
    rows = spark.read.schema(SCHEMAS["sensor_history"]).parquet(os.path.join(odd, "sensor_history.parquet"))
    live, out, ck = (str(tmp_path / n) for n in ("live", "out", "ck"))
    part = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(4))
    for k in range(4):
        arrived = rows.where(part == k).unionAll(rows.where((part == 0) & (F.lit(k) > 0)).limit(500))
        arrived.coalesce(1).write.mode("append").parquet(os.path.join(live, "sensor_history.parquet"))
        if k == 1:
            streams.stream_alarm_episodes(spark, live, out, ck, files_per_batch=1)
    got = streams.stream_alarm_episodes(spark, live, out, ck, files_per_batch=1)
    assert_same_rows(got, duck_for(odd), ingest_sql.ALARM_EPISODES_SQL)


def test_alarm_runs_join_and_split_at_the_gap():
    def run(at, *lots, peak=None):
        return {"first_at": at, "last_at": at, "samples": [at], "lots": list(lots), "peak": peak}

    apart = join_runs([run(0, "a", peak=2.0), run(30), run(60, "b")], gap=30)
    assert [r["first_at"] for r in apart] == [0, 30, 60]
    (joined,) = join_runs([*apart, run(15, "a", peak=3.0), run(45)], gap=30)
    assert joined == {"first_at": 0, "last_at": 60, "samples": [0, 15, 30, 45, 60], "lots": ["a", "b"], "peak": 3.0}


def test_diagnosis_run_reruns_to_identical_tables(spark, odd, tmp_path):
    out = str(tmp_path / "w")
    first = jobs.diagnosis_run(spark, odd, out=out)
    second = jobs.diagnosis_run(spark, odd, out=out)
    assert _same(first, second)
    store = TableStore(spark, out)
    for name in ["anomaly_result", "root_cause_result", "action_recommendation"]:
        a, b = (spark.read.parquet(store.path(name, v)) for v in store.versions(name)[-2:])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    quarantined = spark.read.parquet(store.current_path("quarantine_lots"))
    graded = first.select("lot_id")
    assert quarantined.join(graded, "lot_id").count() == 0
    lots = {r.lot_id for r in first.collect()}
    assert lots == {r.lot_id for r in diagnosis.lot_severity(spark, odd).collect()}


def test_predictive_maintenance_run_writes_its_outputs(spark, small, tmp_path):
    from lotwise.sources.files import read_csv_table
    out = str(tmp_path / "w")
    risk = jobs.predictive_maintenance_run(spark, small, out=out).collect()
    store = TableStore(spark, out)
    ds = maintenance.maintenance_dataset(spark, small)
    back = read_csv_table(spark, store.current_path("maintenance_dataset"), ds.schema)
    assert _same(back, ds)
    assert len(risk) == ds.select("equipment_id").distinct().count()
    assert all(0.0 <= r.failure_probability <= 1.0 for r in risk)
    shap = read_csv_table(spark, store.current_path("shap_attributions"),
                          maintenance.shap_attributions(spark, small).schema)
    assert shap.count() == 36 * len(risk)
    metrics = spark.read.json(store.current_path("model_metrics")).first()
    assert metrics.roc_auc > 0.5 and len(metrics.features) == 36
