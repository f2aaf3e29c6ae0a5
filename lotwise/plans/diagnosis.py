"""Diagnosis queries over a folder of production tables.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame: which lots are abnormal, why, and what to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import detect, diagnose, outliers, patterns, prepare, recommend
from ..operators.detect import RULE_METHOD
from ..operators.ingest import replace_method_rows
from ..sources.schemas import ANOMALY_RESULT, ROOT_CAUSE_RESULT
from ..sources.store import TableStore
from ..workspace import Workspace, write_stage
from .ingest import default_out

CAUSE_METHOD = "RULE_BASED_RCA"


def _replace_stored(spark: SparkSession, root: str, name: str, schema, fresh: DataFrame,
                    column: str, method: str) -> DataFrame:
    """Replace one method's rows of a stored table, and return them as stored."""
    store = TableStore(spark, root)
    path = store.write(name, replace_method_rows(store.read(name, schema=schema), fresh, column, method))
    return spark.read.schema(schema).parquet(path).where(F.col(column) == method).select(*fresh.columns)


def lot_profile(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per gradable lot: targets, settings, inspection, sensor means."""
    return Workspace(spark, base).profile.select(*prepare.PROFILE_COLUMNS)


def sensor_lot_average(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the seven sensors per lot over its distinct samples."""
    return prepare.sensor_lot_average(Workspace(spark, base).samples)


def recipe_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Concentration and temperature distance from the recipe, per process row."""
    ws = Workspace(spark, base)
    return prepare.recipe_deviation(ws.table("process_condition"), ws.table("lot_history"),
                                    ws.table("recipe_master"))


def measurement_grades(spark: SparkSession, base: str) -> DataFrame:
    """The 17 graded measurements of every gradable lot, normal ones included."""
    return Workspace(spark, base).grades.select(*detect.GRADE_COLUMNS)


def detect_anomalies(spark: SparkSession, base: str, run_time=None, out: str | None = None) -> DataFrame:
    """Every non-normal measurement with its severity and a message; replaces the stored ones."""
    fresh = Workspace(spark, base, run_time=run_time).anomalies.select(*detect.ANOMALY_COLUMNS)
    return _replace_stored(spark, out or default_out(spark, base), "anomaly_result", ANOMALY_RESULT, fresh,
                           "detection_method", RULE_METHOD)


def lot_severity(spark: SparkSession, base: str) -> DataFrame:
    """Worst severity and anomaly counts per abnormal lot."""
    return Workspace(spark, base).severity


def lot_outliers(spark: SparkSession, base: str, trees: int = 200, sample: int = 256) -> DataFrame:
    """How unusual each lot's measurements are together, learned without limits or labels."""
    return outliers.lot_outliers(write_stage(spark, lot_profile(spark, base)), trees, sample)


def anomaly_patterns(spark: SparkSession, base: str, least_support: float = 0.01) -> DataFrame:
    """Sets of parameters that go wrong together, as candidates for new cause rules."""
    ws = Workspace(spark, base, written=["sensor_means"])
    return patterns.anomaly_patterns(ws.profile, ws.anomalies, ws.cause_rule, least_support)


def cause_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate cause of every abnormal lot, scored, before the cut-off."""
    return Workspace(spark, base).cause_scores.select(*diagnose.SCORE_COLUMNS)


def cause_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Readable evidence behind each scored cause."""
    return Workspace(spark, base).cause_scores.select("lot_id", "cause_code", "evidence_items",
                                                      "bonus_notes")


def root_causes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Top three likely causes per abnormal lot with share, confidence and evidence; replaces the stored ones."""
    fresh = Workspace(spark, base).causes.select(*diagnose.ROOT_CAUSE_COLUMNS)
    return _replace_stored(spark, out or default_out(spark, base), "root_cause_result", ROOT_CAUSE_RESULT, fresh,
                           "analysis_method", CAUSE_METHOD)


def action_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Each kept cause times its action templates, scored and prioritised."""
    return Workspace(spark, base, written=["anomalies"]).candidates.select(*recommend.CANDIDATE_COLUMNS)


def recommended_actions(spark: SparkSession, base: str, run_time=None) -> DataFrame:
    """Top three distinct actions per lot as new OPEN recommendations."""
    ws = Workspace(spark, base, run_time=run_time, written=["anomalies"])
    return ws.new_actions.select(*recommend.RECOMMENDED_COLUMNS)


def store_actions(ws: Workspace, store: TableStore) -> DataFrame:
    """Replace the stored OPEN actions by the new recommendations, and return the table as stored.

    Follow-ups live in the stored table once it has rows; until then the input's count.
    """
    stored = store.read_filled("action_recommendation")
    actions = ws.actions if stored is None else recommend.refresh_open_actions(stored, ws.new_actions)
    path = store.write("action_recommendation", actions.select(*recommend.ACTION_TABLE_COLUMNS))
    return ws.spark.read.parquet(path)


def refresh_open_actions(spark: SparkSession, base: str, run_time=None, out: str | None = None) -> DataFrame:
    """The action table after replacing its OPEN rows with new recommendations, as newly stored."""
    ws = Workspace(spark, base, run_time=run_time, written=["anomalies"])
    return store_actions(ws, TableStore(spark, out or default_out(spark, base)))


def top_lot_fields(ws: Workspace) -> DataFrame:
    """Per abnormal lot: severity, count, rank-1 cause and rank-1 new action."""
    top_cause = ws.causes.where(F.col("cause_rank") == 1).select(
        "lot_id", F.col("cause_name").alias("top_cause"),
        F.col("contribution_percent").alias("top_contribution_percent"))
    top_action = ws.new_actions.where(F.col("action_rank") == 1).select(
        "lot_id", F.col("action_name").alias("top_action"), F.col("priority").alias("top_priority"))
    tools = ws.anomalies.groupBy("lot_id").agg(F.first("equipment_id").alias("equipment_id"))
    return (
        ws.severity.join(tools, "lot_id")
        .join(top_cause, "lot_id", "left")
        .join(top_action, "lot_id", "left")
        .select("lot_id", "equipment_id", "lot_severity", "anomaly_count", "top_cause",
                "top_contribution_percent", "top_action", "top_priority")
    )
