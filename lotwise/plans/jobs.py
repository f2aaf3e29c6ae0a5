"""End-to-end jobs: diagnosis, failure-risk model and reporting marts.

Each job writes its stage tables as new versions in an output folder
(``sources.store``) and reads each stage back before the next one uses it.
That cuts the lineage at every stage: a lost executor recomputes at most one
stage, and later stages scan compact Parquet instead of replaying the whole
plan. Reruns on the same input write identical tables: run times default to
the input's as-of time and new action ids follow the stored ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diagnose, marts, quality
from ..operators.detect import ANOMALY_COLUMNS, RULE_METHOD
from ..operators.ingest import replace_method_rows
from ..operators.model import binary_metrics, classification_report, feature_importance
from ..sources.schemas import ANOMALY_RESULT, ROOT_CAUSE_RESULT
from ..sources.store import TableStore
from ..workspace import Workspace, stored_stages, write_stage
from . import diagnosis, maintenance, reporting, spc
from .diagnosis import CAUSE_METHOD
from .ingest import default_out

log = logging.getLogger(__name__)

RUN_COLUMNS = ["equipment_id", "lot_id", "start_time", "failure_probability", "risk_level"]


def ungradable_lots(ws: Workspace) -> DataFrame:
    """Lots the diagnosis cannot grade, with the parts they lack."""
    t = ws.tables
    lacking = quality.incomplete_lots(t["lot_history"], t["process_condition"],
                                      t["quality_result"], t["sensor_history"])
    recipes = t["recipe_master"].select("recipe_id").distinct().withColumn("known_recipe",
                                                                             F.lit(True))
    lots = t["lot_history"].select("lot_id", "equipment_id", "recipe_id").join(
        recipes, "recipe_id", "left")
    j = lots.join(lacking.drop("equipment_id"), "lot_id", "left")
    flags = [F.coalesce(F.col(c), F.lit(True)).alias(c)
             for c in ["has_process", "has_quality", "has_samples"]]
    out = j.select("lot_id", "equipment_id", *flags,
                   F.coalesce("known_recipe", F.lit(False)).alias("known_recipe"))
    return out.where(~(F.col("has_process") & F.col("has_quality") & F.col("has_samples")
                       & F.col("known_recipe")))


def _write_back(store: TableStore, name: str, df: DataFrame, schema=None) -> DataFrame:
    path = store.write(name, df)
    reader = store.spark.read
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


def diagnosis_run(spark: SparkSession, base: str, out: str | None = None,
                  run_time=None) -> DataFrame:
    """Grade every lot, rank causes, recommend actions and store the three result tables.

    Returns one row per abnormal lot: severity, anomaly count, top cause and top action.
    """
    ws = Workspace(spark, base, run_time=run_time)
    store = TableStore(spark, out or default_out(spark, base))
    store.write("quarantine_lots", ungradable_lots(ws))

    fresh = ws.anomalies.select(*ANOMALY_COLUMNS)
    stored = store.read("anomaly_result", schema=ANOMALY_RESULT)
    anomalies_all = _write_back(store, "anomaly_result",
                                replace_method_rows(stored, fresh, "detection_method", RULE_METHOD),
                                ANOMALY_RESULT)
    ws.__dict__["anomalies"] = anomalies_all.where(F.col("detection_method") == RULE_METHOD)

    new_causes = ws.causes.select(*diagnose.ROOT_CAUSE_COLUMNS)
    stored = store.read("root_cause_result", schema=ROOT_CAUSE_RESULT)
    causes_all = _write_back(store, "root_cause_result",
                             replace_method_rows(stored, new_causes, "analysis_method", CAUSE_METHOD),
                             ROOT_CAUSE_RESULT)
    ws.__dict__["causes"] = causes_all.where(F.col("analysis_method") == CAUSE_METHOD)

    ws.__dict__["actions"] = diagnosis.store_actions(ws, store)

    chain = _write_back(store, "analysis_chain_check",
                        marts.analysis_chain_check(ws.anomalies, ws.causes, ws.open_actions))
    for row in chain.where(~F.col("passed")).collect():
        log.warning("diagnosis chain check %s failed for %d lots", row.check_name, row.lot_count)
    return diagnosis.top_lot_fields(ws)


def predictive_maintenance_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build features, train, save and reload the forest, score and explain each tool's newest lot.

    Writes the dataset, metrics, importances, predictions and attributions.
    Returns one row per scored tool.
    """
    store = TableStore(spark, out or default_out(spark, base))
    fitted = maintenance.fit_forest(spark, base)
    store.write("maintenance_dataset_parquet", fitted.dataset)
    store.write("maintenance_dataset", fitted.dataset, fmt="csv")
    for name, report in [("confusion_matrix", binary_metrics), ("class_report", classification_report)]:
        store.write(name, report(fitted.test_scores, "failure_probability").coalesce(1), fmt="csv")
    m = fitted.metrics
    store.write("model_metrics", spark.createDataFrame(
        [(fitted.model_path, int(m["test_rows"]), m["accuracy"], m["roc_auc"], fitted.features)],
        "model_path string, test_rows bigint, accuracy double, roc_auc double, "
        "features array<string>").coalesce(1), fmt="json")
    store.write("feature_importance",
                feature_importance(spark, fitted.model, fitted.features).coalesce(1), fmt="csv")
    risk = _write_back(store, "equipment_risk_parquet", maintenance.equipment_risk_of(spark, base))
    store.write("equipment_risk", risk, fmt="csv")
    shap = maintenance.attributions(spark, risk, fitted).select(*maintenance.SHAP_COLUMNS)
    store.write("shap_attributions", shap, fmt="csv")
    return risk.select(*RUN_COLUMNS)


# Marts written by the reporting refresh: name -> query over the folder.
MARTS = {
    "lot_analysis_summary": reporting.lot_analysis_summary,
    "recent_lot_summary": reporting.recent_lot_summary,
    "focus_lot": reporting.focus_lot,
    "overall_kpis": reporting.overall_kpis,
    "equipment_summary": reporting.equipment_summary,
    "equipment_audit": reporting.equipment_audit,
    "equipment_quality": reporting.equipment_quality,
    "anomaly_distribution": reporting.anomaly_distribution,
    "anomalies_by_equipment": reporting.anomalies_by_equipment,
    "primary_causes_by_equipment": reporting.primary_causes_by_equipment,
    "actions_by_priority": reporting.actions_by_priority,
    "analysis_funnel": reporting.analysis_funnel,
    "worst_equipment": reporting.worst_equipment,
    "top_anomaly_parameters": reporting.top_anomaly_parameters,
    "top_root_causes": reporting.top_root_causes,
    "frequent_causes": reporting.frequent_causes,
    "top_actions": reporting.top_actions,
    "frequent_actions": reporting.frequent_actions,
    "executive_brief": reporting.executive_brief,
    "equipment_scope": reporting.equipment_scope,
    "equipment_drilldown": reporting.equipment_drilldown,
    "equipment_rankings": reporting.equipment_rankings,
    "lot_trend": reporting.lot_trend,
    "spc_control_limits": spc.spc_control_limits,
    "process_capability": spc.process_capability,
    "fleet_capability": spc.fleet_capability,
    "capability_histogram": spc.capability_histogram,
    "moving_average": spc.moving_average,
    "period_comparison": spc.period_comparison,
    "spc_violations": spc.spc_violations,
    "signal_quartiles": spc.signal_quartiles,
    "degradation_check": spc.degradation_check,
    "peer_comparison": spc.peer_comparison,
    "run_rule_violations": spc.run_rule_violations,
}


def reporting_marts_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write every dashboard and report mart from the stored result tables.

    The result tables are only read. One that holds no row, as after a load, is computed as
    a stage of this run. Returns one row per mart with its row count, read back from the written table.
    """
    ws = Workspace(spark, base)
    store = TableStore(spark, out or default_out(spark, base))
    stages = {}

    def stage(name: str, table: str | None, method: Column | None = None) -> None:
        stored = store.read_filled(table) if table else None
        if stored is None:
            stored = write_stage(spark, getattr(ws, name))
        elif method is not None:
            stored = stored.where(method)
        stages[name] = ws.__dict__[name] = stored

    stage("sensor_means", None)
    stage("anomalies", "anomaly_result", F.col("detection_method") == RULE_METHOD)
    stage("causes", "root_cause_result", F.col("analysis_method") == CAUSE_METHOD)
    stage("new_actions", None)
    stage("actions", "action_recommendation")
    stage("lot_trend", None)
    counts = []
    with stored_stages(base, **stages):
        for name, query in MARTS.items():
            path = store.write(name, query(spark, base))
            counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(name).alias("mart_name"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
