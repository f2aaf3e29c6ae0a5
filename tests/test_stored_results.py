"""Jobs keep what others stored: rows of other methods, and follow-ups of actions."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotwise.operators import marts
from lotwise.plans import diagnosis, ingest, jobs, reporting
from lotwise.sources.store import TableStore
from lotwise.workspace import Workspace


def test_jobs_keep_stored_rows(spark, small, tmp_path, monkeypatch):
    out = str(tmp_path)
    store = TableStore(spark, out)
    jobs.diagnosis_run(spark, small, out)
    first = store.read("action_recommendation")
    done = first.where("action_status = 'OPEN'").agg(F.min("action_id")).head()[0]
    store.write("action_recommendation", first.withColumn(
        "action_status", F.when(F.col("action_id") == done, "DONE").otherwise(F.col("action_status"))))
    found = store.read("anomaly_result")
    other = found.limit(1).withColumn("detection_method", F.lit("MANUAL"))
    store.write("anomaly_result", found.unionByName(other))

    monkeypatch.setattr(jobs, "MARTS", {"anomaly_distribution": reporting.anomaly_distribution})
    jobs.reporting_marts_refresh(spark, small, out)
    assert store.read("anomaly_result").where("detection_method = 'MANUAL'").count() == 1
    assert store.read("anomaly_distribution").agg(F.sum("anomaly_count")).head()[0] == found.count()

    jobs.diagnosis_run(spark, small, out)
    assert store.read("action_recommendation").where(f"action_id = {done}").head().action_status == "DONE"


def test_follow_ups_survive_every_job(spark, small, tmp_path):
    out = str(tmp_path)
    store = TableStore(spark, out)
    kept = {r.action_id for r in Workspace(spark, small).table("action_recommendation")
            .where("action_status <> 'OPEN'").collect()}

    def followed() -> set[int]:
        return {r.action_id for r in store.read("action_recommendation").where("action_status <> 'OPEN'").collect()}

    def start_one() -> None:
        actions = store.read("action_recommendation")
        first = actions.where("action_status = 'OPEN'").agg(F.min("action_id")).head()[0]
        kept.add(first)
        store.write("action_recommendation", actions.withColumn("action_status", F.when(
            F.col("action_id") == first, "IN_PROGRESS").otherwise(F.col("action_status"))))

    diagnosis.refresh_open_actions(spark, small, out=out)
    for job in (jobs.diagnosis_run, diagnosis.refresh_open_actions, jobs.diagnosis_run):
        start_one()
        job(spark, small, out=out)
        assert followed() == kept
    # a load empties the result tables, and the follow-ups of the input come back
    ingest.ingest_production_tables(spark, small, out=out)
    jobs.diagnosis_run(spark, small, out=out)
    assert followed() == {r.action_id for r in Workspace(spark, small).table("action_recommendation")
                          .where("action_status <> 'OPEN'").collect()} != set()


def test_queries_store_their_results(spark, small, tmp_path):
    out = str(tmp_path)
    store = TableStore(spark, out)
    found = diagnosis.detect_anomalies(spark, small, out=out)
    store.write("anomaly_result", found.unionByName(found.limit(1).withColumn("detection_method", F.lit("MANUAL"))))
    assert diagnosis.detect_anomalies(spark, small, out=out).count() == found.count()
    assert store.read("anomaly_result").count() == found.count() + 1
    actions = diagnosis.refresh_open_actions(spark, small, out=out)
    assert store.read("action_recommendation").count() == actions.count() > 0
    merged = ingest.upsert_master(spark, small, out=out)
    ingest.upsert_master(spark, small, out=out)
    assert sorted(store.read("chemical_lot").collect()) == sorted(merged.collect())


def test_rankings_of_a_tool_equal_the_leagues_of_its_lots(spark, small):
    ws = Workspace(spark, small)
    lots = ws.table("lot_history")
    tool = lots.agg(F.min("equipment_id")).head()[0]
    own = lots.where(F.col("equipment_id") == tool).select("lot_id")
    ranked = marts.equipment_rankings(ws.anomalies, ws.causes, ws.open_actions, lots).where(
        F.col("equipment_id") == tool).orderBy("ranking", "position").collect()

    def names(kind):
        return [(r.name, r.total_count) for r in ranked if r.ranking == kind]

    causes = marts.top_root_causes(ws.causes.join(own, "lot_id", "left_semi")).collect()
    actions = marts.top_actions(ws.open_actions.join(own, "lot_id", "left_semi")).collect()
    levels = marts.anomaly_distribution(ws.anomalies.join(own, "lot_id", "left_semi")).collect()
    assert names("CAUSE") == [(r.cause_name, r.occurrences) for r in causes]
    assert names("ACTION") == [(r.action_name, r.total_count) for r in actions]
    assert names("SEVERITY") == [(r.severity, r.anomaly_count) for r in levels]
