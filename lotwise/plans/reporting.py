"""Dashboard and report queries over a folder of production tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts
from ..workspace import Workspace, write_stage


# Stages that a lot summary and a tool summary read several times.
DIAGNOSED = ["anomalies"]
PROFILED = ["sensor_means", "anomalies"]


def summary_of(ws: Workspace) -> DataFrame:
    return marts.lot_analysis_summary(ws.table("lot_history"), ws.quality, ws.severity, ws.causes,
                                      ws.open_actions)


def equipment_summary_of(ws: Workspace) -> DataFrame:
    return marts.equipment_summary(ws.profile, ws.severity, ws.anomalies)


def recent_of(ws: Workspace, limit: int = 12, equipment_id: str | None = None) -> DataFrame:
    ws = ws.newest(limit, equipment_id, having=["quality_result"])
    return marts.recent_lot_summary(summary_of(ws), ws.quality, ws.actions, limit)


def busiest_tool(lot_history: DataFrame) -> Column:
    """The tool with the most lots (ties: smallest id), as a scalar subquery."""
    g = lot_history.groupBy("equipment_id").agg(F.count("*").alias("n"))
    return g.select(F.min_by("equipment_id", F.struct(-F.col("n"), F.col("equipment_id")))).scalar()


def lot_analysis_summary(spark: SparkSession, base: str) -> DataFrame:
    """Every inspected lot with its diagnosis counts and top cause and action."""
    return summary_of(Workspace(spark, base, written=DIAGNOSED)).select(*marts.SUMMARY_COLUMNS)


def recent_lot_summary(spark: SparkSession, base: str, limit: int = 12,
                       equipment_id: str | None = None) -> DataFrame:
    """The newest inspected lots, fleet-wide or for one tool."""
    return recent_of(Workspace(spark, base, written=DIAGNOSED), limit, equipment_id)


def focus_lot(spark: SparkSession, base: str) -> DataFrame:
    """The one lot a report should discuss first."""
    return marts.focus_lot(recent_of(Workspace(spark, base, written=DIAGNOSED)))


def equipment_drilldown(spark: SparkSession, base: str, equipment_id: str | None = None, lots: int = 48) -> DataFrame:
    """Newest lots, causes and open actions of one tool (default: the busiest tool).

    Only about its ``lots`` newest lots are diagnosed, and more if these don't fill the view.
    """
    ws = Workspace(spark, base, written=DIAGNOSED)
    tool = F.lit(equipment_id) if equipment_id is not None else busiest_tool(ws.table("lot_history"))
    ws = ws.for_tool(tool)
    for newest in (lots, 16 * lots, None):
        part = ws if newest is None else ws.ends_of_tools(newest, having=["quality_result"])
        view = write_stage(spark, marts.equipment_drilldown(
            tool, part.table("lot_history"), summary_of(part), part.causes, part.open_actions))
        if view.count() == marts.DRILLDOWN_ROWS:
            break
    return view


def analysis_chain_check(spark: SparkSession, base: str) -> DataFrame:
    """Counts of lots whose diagnosis chain is broken, one row per check."""
    ws = Workspace(spark, base, written=DIAGNOSED)
    return marts.analysis_chain_check(ws.anomalies, ws.causes, ws.open_actions)


def overall_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One-row fleet health summary."""
    ws = Workspace(spark, base, written=DIAGNOSED)
    return marts.overall_kpis(summary_of(ws), ws.quality, ws.actions)


def equipment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per tool quality, sensor levels, failures and anomalies over gradable lots."""
    return equipment_summary_of(Workspace(spark, base, written=PROFILED))


def equipment_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per tool audit over inspected lots, samples not required."""
    ws = Workspace(spark, base, written=DIAGNOSED)
    return marts.equipment_audit(ws.table("lot_history"), ws.quality, ws.severity, ws.anomalies)


def equipment_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per tool quality from raw facts only."""
    ws = Workspace(spark, base)
    return marts.equipment_quality(ws.table("lot_history"), ws.quality)


def anomaly_distribution(spark: SparkSession, base: str, equipment_id: str | None = None) -> DataFrame:
    """Anomalies per severity, worst first."""
    return marts.anomaly_distribution(Workspace(spark, base).for_tool(equipment_id).anomalies)


def anomalies_by_equipment(spark: SparkSession, base: str) -> DataFrame:
    """Anomalies per tool, most first."""
    return marts.anomalies_by_equipment(Workspace(spark, base).anomalies)


def primary_causes_by_equipment(spark: SparkSession, base: str) -> DataFrame:
    """How often each cause ranks first on each tool."""
    ws = Workspace(spark, base)
    return marts.primary_causes_by_equipment(ws.causes, ws.table("lot_history"))


def actions_by_priority(spark: SparkSession, base: str) -> DataFrame:
    """Open actions per priority, most urgent first."""
    return marts.actions_by_priority(Workspace(spark, base, written=DIAGNOSED).open_actions)


def analysis_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Lots at each stage of the diagnosis."""
    ws = Workspace(spark, base, written=DIAGNOSED)
    return marts.analysis_funnel(summary_of(ws), ws.anomalies, ws.causes, ws.open_actions)


def worst_equipment(spark: SparkSession, base: str) -> DataFrame:
    """The tool that most needs attention."""
    return marts.worst_equipment(equipment_summary_of(Workspace(spark, base, written=PROFILED)))


def top_anomaly_parameters(spark: SparkSession, base: str, equipment_id: str | None = None) -> DataFrame:
    """The five most often abnormal parameters."""
    return marts.top_anomaly_parameters(Workspace(spark, base).for_tool(equipment_id).anomalies)


def top_root_causes(spark: SparkSession, base: str, equipment_id: str | None = None) -> DataFrame:
    """Cause league table."""
    return marts.top_root_causes(Workspace(spark, base).for_tool(equipment_id).causes)


def frequent_causes(spark: SparkSession, base: str, equipment_id: str | None = None) -> DataFrame:
    """The ten most frequent ranked causes."""
    return marts.frequent_causes(Workspace(spark, base).for_tool(equipment_id).causes)


def top_actions(spark: SparkSession, base: str, equipment_id: str | None = None) -> DataFrame:
    """League table of open actions by name, target and owner."""
    return marts.top_actions(Workspace(spark, base, written=DIAGNOSED).for_tool(equipment_id).open_actions)


def frequent_actions(spark: SparkSession, base: str, equipment_id: str | None = None) -> DataFrame:
    """The ten most frequent open action names."""
    return marts.frequent_actions(Workspace(spark, base, written=DIAGNOSED).for_tool(equipment_id).open_actions)


def executive_brief(spark: SparkSession, base: str) -> DataFrame:
    """One-row executive summary."""
    ws = Workspace(spark, base, written=PROFILED)
    kpis = marts.overall_kpis(summary_of(ws), ws.quality, ws.actions)
    worst = marts.worst_equipment(equipment_summary_of(ws))
    return marts.executive_brief(kpis, worst, marts.focus_lot(recent_of(ws)))


def equipment_scope(spark: SparkSession, base: str) -> DataFrame:
    """Tools that have lots, for choosing the scope of charts and reports."""
    ws = Workspace(spark, base)
    return marts.equipment_scope(ws.table("lot_history"), ws.table("equipment_master"))


def lot_trend(spark: SparkSession, base: str, equipment_id: str | None = None) -> DataFrame:
    """Lot-level time series with quality, process, sensor means and severity."""
    return Workspace(spark, base, written=["sensor_means"]).for_tool(equipment_id).lot_trend


def equipment_rankings(spark: SparkSession, base: str) -> DataFrame:
    """League tables of causes, open actions and severities for each tool."""
    ws = Workspace(spark, base, written=DIAGNOSED)
    return marts.equipment_rankings(ws.anomalies, ws.causes, ws.open_actions, ws.table("lot_history"))
