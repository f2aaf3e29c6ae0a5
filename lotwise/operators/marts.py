"""Reporting marts: lot summaries, fleet KPIs, tool summaries and league tables.

Every mart reduces its inputs to lot or tool grain with ordinary aggregates
(partial aggregation before the shuffle) and joins at that grain. League
tables are ranked with a window over their own few grouped rows (one row per
cause, action template or severity), never over raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grading import PRIORITY_ORDER, SEVERITY_ORDER, ordinal
from ..functions.numeric import clean_code, round_half_up, safe_ratio

SUMMARY_COLUMNS = ["lot_id", "equipment_id", "start_time", "yield_percent", "lot_severity",
                   "anomaly_count", "critical_count", "warning_count", "watch_count", "cause_count",
                   "open_action_count", "top_cause", "top_contribution_percent", "top_confidence",
                   "top_action", "top_priority"]


def _rank1(col: str, rank_col: str) -> Column:
    return F.max(F.when(F.col(rank_col) == 1, F.col(col)))


def cause_digest(causes: DataFrame) -> DataFrame:
    """Per lot: number of ranked causes and the rank-1 cause fields."""
    return causes.groupBy("lot_id").agg(
        F.count("*").alias("cause_count"),
        _rank1("cause_name", "cause_rank").alias("top_cause"),
        _rank1("contribution_percent", "cause_rank").alias("top_contribution_percent"),
        _rank1("confidence_level", "cause_rank").alias("top_confidence"),
    )


def open_action_digest(open_actions: DataFrame) -> DataFrame:
    """Per lot: number of OPEN actions and the rank-1 OPEN action fields."""
    return open_actions.groupBy("lot_id").agg(
        F.count("*").alias("open_action_count"),
        _rank1("action_name", "action_rank").alias("top_action"),
        _rank1("priority", "action_rank").alias("top_priority"),
    )


def lot_analysis_summary(lot_history: DataFrame, quality: DataFrame, severity: DataFrame,
                         causes: DataFrame, open_actions: DataFrame) -> DataFrame:
    """Every inspected lot with anomaly counts, cause count, open actions and top fields."""
    lots = lot_history.select("lot_id", "equipment_id", "start_time")
    q = quality.select("lot_id", "yield_percent")
    j = (lots.join(q, "lot_id")
         .join(severity, "lot_id", "left")
         .join(cause_digest(causes), "lot_id", "left")
         .join(open_action_digest(open_actions), "lot_id", "left"))
    zero = F.lit(0).cast("long")
    return j.select(
        "lot_id", "equipment_id", "start_time",
        round_half_up("yield_percent", 2).alias("yield_percent"),
        F.coalesce("lot_severity", F.lit("NORMAL")).alias("lot_severity"),
        *[F.coalesce(c, zero).alias(c) for c in
          ["anomaly_count", "critical_count", "warning_count", "watch_count", "cause_count",
           "open_action_count"]],
        "top_cause", "top_contribution_percent", "top_confidence", "top_action", "top_priority",
    )


def recent_lot_summary(summary: DataFrame, quality: DataFrame, actions: DataFrame,
                       limit: int = 12, equipment_id: str | None = None) -> DataFrame:
    """The newest inspected lots with their rank-1 action of any status.

    The cut to ``limit`` rows happens first (a top-k), so the follow-up joins
    touch only those rows.
    """
    if not isinstance(limit, int) or limit <= 0:
        raise ValueError("limit must be a positive integer")
    s = summary
    if equipment_id is not None:
        s = s.where(F.col("equipment_id") == equipment_id)
    newest = s.orderBy(F.col("start_time").desc(), F.col("lot_id").desc()).limit(limit)
    rank1 = actions.where(F.col("action_rank") == 1)
    is_open = (clean_code("action_status") == "OPEN").cast("int")
    pick = rank1.groupBy("lot_id").agg(
        F.max_by(F.struct("action_name", "priority"),
                 F.struct(F.coalesce(is_open, F.lit(0)), F.col("created_at"), F.col("action_id"))
                 ).alias("_a"))
    q = quality.select("lot_id", "particle_count")
    j = newest.join(q, "lot_id", "left").join(pick, "lot_id", "left")
    return j.select(
        "lot_id", "equipment_id", "start_time", "yield_percent", "particle_count",
        "anomaly_count", "lot_severity", "top_cause",
        F.col("_a.action_name").alias("top_action"), F.col("_a.priority").alias("top_priority"),
    ).orderBy(F.col("start_time").desc(), F.col("lot_id").desc())


NO_CAUSE = "No ranked cause"
NO_ACTION = "No recommended action"
NO_PRIORITY = "NONE"


def focus_lot(recent: DataFrame) -> DataFrame:
    """The worst, then newest, lot among the recent lots, with placeholders."""
    o = ordinal("lot_severity", SEVERITY_ORDER, 0)
    top = recent.orderBy(o.desc(), F.col("start_time").desc(), F.col("lot_id").desc()).limit(1)
    return top.select(
        "lot_id", "equipment_id", "lot_severity", "yield_percent",
        F.coalesce("top_cause", F.lit(NO_CAUSE)).alias("top_cause"),
        F.coalesce("top_action", F.lit(NO_ACTION)).alias("top_action"),
        F.coalesce("top_priority", F.lit(NO_PRIORITY)).alias("top_priority"),
    )


#: Rows of a full drill-down: 8 lots, 9 causes and 9 actions.
DRILLDOWN_ROWS = 26


def equipment_drilldown(equipment: Column, lot_history: DataFrame, summary: DataFrame,
                        causes: DataFrame, open_actions: DataFrame) -> DataFrame:
    """Newest 8 lots, 9 cause rows and 9 OPEN actions of one tool."""
    lots = lot_history.where(F.col("equipment_id") == equipment).select("lot_id", "start_time")
    newest = [F.col("start_time").desc(), F.col("rank").asc(), F.col("lot_id").desc()]
    lot_rows = (summary.where(F.col("equipment_id") == equipment)
                .select(F.lit("LOT").alias("section"), "lot_id", "start_time",
                        F.lit(None).cast("long").alias("rank"), F.lit(None).cast("string").alias("name"))
                .orderBy(*newest).limit(8))
    cause_rows = (causes.join(lots, "lot_id")
                  .select(F.lit("CAUSE").alias("section"), "lot_id", "start_time",
                          F.col("cause_rank").cast("long").alias("rank"),
                          F.col("cause_name").alias("name"))
                  .orderBy(*newest).limit(9))
    action_rows = (open_actions.join(lots, "lot_id")
                   .select(F.lit("ACTION").alias("section"), "lot_id", "start_time",
                           F.col("action_rank").cast("long").alias("rank"),
                           F.col("action_name").alias("name"))
                   .orderBy(*newest).limit(9))
    return lot_rows.unionByName(cause_rows).unionByName(action_rows)


CHAIN_CHECKS = ["ANOMALY_NO_CAUSE", "CAUSE_NO_ACTION", "OVER_3_CAUSES", "OVER_3_ACTIONS",
                "CONTRIBUTION_OUT_OF_RANGE"]


def analysis_chain_check(anomalies: DataFrame, causes: DataFrame,
                         open_actions: DataFrame) -> DataFrame:
    """Counts of lots that break the anomaly → cause → action chain (always five rows)."""
    a = anomalies.select("lot_id").distinct().select("lot_id", F.lit(True).alias("has_anomaly"))
    c = causes.groupBy("lot_id").agg(
        F.count("*").alias("causes"),
        F.max(F.when(F.col("cause_rank") == 1, F.col("contribution_percent"))).alias("top_share"))
    o = open_actions.groupBy("lot_id").agg(F.count("*").alias("open_actions"))
    per_lot = a.join(c, "lot_id", "full").join(o, "lot_id", "full")
    has_a = F.coalesce("has_anomaly", F.lit(False))
    n_c = F.coalesce("causes", F.lit(0))
    n_o = F.coalesce("open_actions", F.lit(0))
    counts = per_lot.agg(
        F.count_if(has_a & (n_c == 0)).alias("ANOMALY_NO_CAUSE"),
        F.count_if((n_c > 0) & (n_o == 0)).alias("CAUSE_NO_ACTION"),
        F.count_if(n_c > 3).alias("OVER_3_CAUSES"),
        F.count_if(n_o > 3).alias("OVER_3_ACTIONS"),
        F.count_if((F.col("top_share") < 0) | (F.col("top_share") > 100)).alias(
            "CONTRIBUTION_OUT_OF_RANGE"),
    )
    longf = counts.unpivot([], CHAIN_CHECKS, "check_name", "lot_count")
    return longf.select("check_name", F.col("lot_count").cast("long").alias("lot_count"),
                        (F.col("lot_count") == 0).alias("passed"))


def overall_kpis(summary: DataFrame, quality: DataFrame, actions: DataFrame) -> DataFrame:
    """One-row fleet health summary; also one row on empty input."""
    q = quality.select("lot_id", "yield_percent", "particle_count",
                       clean_code("inspection_result").alias("_result"))
    s = summary.select("lot_id", "anomaly_count", "lot_severity").join(q, "lot_id", "left")
    agg = s.agg(
        # the summary has one row for each lot
        F.count("lot_id").alias("total_lots"),
        F.count_if(F.col("anomaly_count") > 0).alias("abnormal_lots"),
        F.count_if(F.col("lot_severity") == "CRITICAL").alias("critical_lots"),
        F.count_if(F.col("_result") == "FAIL").alias("fail_lots"),
        F.avg("yield_percent").alias("_y"),
        F.avg("particle_count").alias("_p"),
    )
    open_n = actions.where(clean_code("action_status") == "OPEN").select(F.count("*")).scalar()
    status = (F.when(F.col("critical_lots") > 0, "CRITICAL")
              .when(F.col("fail_lots") > 0, "WARNING")
              .when(F.col("abnormal_lots") > 0, "WATCH")
              .otherwise("NORMAL"))
    return agg.select(
        "total_lots", "abnormal_lots", "critical_lots", "fail_lots",
        F.coalesce(round_half_up("_y", 2), F.lit(0.0)).alias("avg_yield"),
        F.coalesce(round_half_up("_p", 2), F.lit(0.0)).alias("avg_particles"),
        open_n.cast("long").alias("open_actions"),
        round_half_up(safe_ratio(F.col("abnormal_lots"), F.col("total_lots"), 0.0) * F.lit(100.0),
                      2).alias("abnormal_rate"),
        status.alias("overall_status"),
    )


def _anomaly_counts(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy("lot_id").agg(F.count("*").alias("_anoms"))


def equipment_summary(profile: DataFrame, severity: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per tool over gradable lots: quality and sensor means, failures, criticals, anomalies."""
    j = (profile.select("lot_id", "equipment_id", "yield_percent", "particle_count", "flow_rate",
                        "filter_differential_pressure", "vibration", "inspection_result")
         .join(severity.select("lot_id", "lot_severity"), "lot_id", "left")
         .join(_anomaly_counts(anomalies), "lot_id", "left"))
    agg = j.groupBy("equipment_id").agg(
        F.count("*").alias("lot_count"),
        round_half_up(F.avg("yield_percent"), 2).alias("avg_yield"),
        round_half_up(F.avg("particle_count"), 2).alias("avg_particles"),
        round_half_up(F.avg("flow_rate"), 2).alias("avg_flow"),
        round_half_up(F.avg("filter_differential_pressure"), 3).alias("avg_dp"),
        round_half_up(F.avg("vibration"), 3).alias("avg_vibration"),
        F.count_if(F.col("inspection_result") == "FAIL").alias("fail_lots"),
        F.count_if(F.col("inspection_result") == "HOLD").alias("hold_lots"),
        F.count_if(F.col("lot_severity") == "CRITICAL").alias("critical_lots"),
        F.coalesce(F.sum("_anoms"), F.lit(0)).cast("long").alias("anomaly_count"),
    )
    return agg


def equipment_audit(lot_history: DataFrame, quality: DataFrame, severity: DataFrame,
                    anomalies: DataFrame) -> DataFrame:
    """Per tool over inspected lots (samples not required)."""
    q = quality.select("lot_id", "yield_percent", "particle_count",
                       clean_code("inspection_result").alias("_result"))
    j = (lot_history.select("lot_id", "equipment_id").join(q, "lot_id")
         .join(severity.select("lot_id", "lot_severity"), "lot_id", "left")
         .join(_anomaly_counts(anomalies), "lot_id", "left"))
    return j.groupBy("equipment_id").agg(
        F.count("*").alias("lot_count"),
        round_half_up(F.avg("yield_percent"), 2).alias("avg_yield"),
        round_half_up(F.avg("particle_count"), 2).alias("avg_particles"),
        F.count_if(F.col("_result") == "FAIL").alias("fail_lots"),
        F.count_if(F.col("_result") == "HOLD").alias("hold_lots"),
        F.count_if(F.col("lot_severity") == "CRITICAL").alias("critical_lots"),
        F.count_if(F.col("lot_severity") == "WARNING").alias("warning_lots"),
        F.coalesce(F.sum("_anoms"), F.lit(0)).cast("long").alias("anomaly_count"),
    )


def equipment_quality(lot_history: DataFrame, quality: DataFrame) -> DataFrame:
    """Per tool quality from raw facts only."""
    q = quality.select("lot_id", "yield_percent", "particle_count",
                       clean_code("inspection_result").alias("_result"))
    j = lot_history.select("lot_id", "equipment_id").join(q, "lot_id")
    return j.groupBy("equipment_id").agg(
        F.count("*").alias("lot_count"),
        round_half_up(F.avg("yield_percent"), 2).alias("avg_yield"),
        round_half_up(F.avg("particle_count"), 2).alias("avg_particles"),
        F.count_if(F.col("_result") == "FAIL").alias("fail_lots"),
    )


def anomaly_distribution(anomalies: DataFrame) -> DataFrame:
    o = ordinal("severity", SEVERITY_ORDER)
    return (anomalies.groupBy("severity").agg(F.count("*").alias("anomaly_count"))
            .select("severity", o.alias("severity_order"), "anomaly_count")
            .orderBy(F.col("severity_order").desc()))


def anomalies_by_equipment(anomalies: DataFrame) -> DataFrame:
    return (anomalies.groupBy("equipment_id")
            .agg(F.count("*").alias("anomaly_count"),
                 F.count_distinct("lot_id").alias("abnormal_lots"))
            .orderBy(F.col("anomaly_count").desc(), F.col("equipment_id").asc()))


def primary_causes_by_equipment(causes: DataFrame, lot_history: DataFrame) -> DataFrame:
    first = causes.where(F.col("cause_rank") == 1).join(
        lot_history.select("lot_id", "equipment_id"), "lot_id")
    return (first.groupBy("equipment_id", "cause_name").agg(F.count("*").alias("lot_count"))
            .orderBy("equipment_id", F.col("lot_count").desc(), "cause_name"))


def actions_by_priority(open_actions: DataFrame) -> DataFrame:
    p = clean_code("priority")
    grouped = open_actions.groupBy(p.alias("priority")).agg(F.count("*").alias("action_count"))
    return (grouped.select("priority", ordinal("priority", PRIORITY_ORDER, 0).alias("priority_order"),
                           "action_count")
            .orderBy(F.col("priority_order").desc(), "priority"))


def analysis_funnel(summary: DataFrame, anomalies: DataFrame, causes: DataFrame,
                    open_actions: DataFrame) -> DataFrame:
    inspected = summary.select("lot_id", "lot_severity")
    marks = (inspected
             .join(anomalies.select("lot_id").distinct().withColumn("_a", F.lit(1)), "lot_id", "left")
             .join(causes.select("lot_id").distinct().withColumn("_c", F.lit(1)), "lot_id", "left")
             .join(open_actions.select("lot_id").distinct().withColumn("_o", F.lit(1)), "lot_id",
                   "left"))
    return marks.agg(
        F.count("*").alias("total_lots"),
        F.count("_a").alias("lots_with_anomalies"),
        F.count("_c").alias("lots_with_causes"),
        F.count("_o").alias("lots_with_actions"),
        F.count_if(F.col("lot_severity") == "CRITICAL").alias("critical_lots"),
        F.count_if(F.col("lot_severity") == "WARNING").alias("warning_lots"),
    )


def worst_equipment(equipment: DataFrame) -> DataFrame:
    score = 5 * F.col("critical_lots") + 3 * F.col("fail_lots") + F.col("anomaly_count")
    return (equipment.select("equipment_id", score.cast("long").alias("risk_score"),
                             "critical_lots", "fail_lots", "anomaly_count")
            .orderBy(F.col("risk_score").desc(), F.col("equipment_id").asc()).limit(1))


def _positioned(df: DataFrame, order: list[Column], name: str = "position",
                limit: int | None = None) -> DataFrame:
    """Number the (few) grouped rows of a league table in ``order``."""
    ranked = df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    if limit is not None:
        ranked = ranked.where(F.col(name) <= limit)
    return ranked.orderBy(name)


def top_anomaly_parameters(anomalies: DataFrame, top: int = 5) -> DataFrame:
    g = anomalies.groupBy("parameter_name").agg(
        F.count("*").alias("anomaly_count"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_count"))
    r = _positioned(g, [F.col("anomaly_count").desc(), F.col("parameter_name").asc()], "rank", top)
    return r.select("rank", "parameter_name", "anomaly_count", "critical_count")


def cause_league(causes: DataFrame, *keys: str) -> DataFrame:
    return causes.groupBy(*keys, "cause_name").agg(
        F.count_if(F.col("cause_rank") == 1).alias("rank1_count"),
        F.count("*").alias("occurrences"),
        round_half_up(F.avg("contribution_percent"), 2).alias("avg_contribution"),
        F.count_if(F.col("confidence_level") == "HIGH").alias("high_confidence_count"),
    )


def _cause_order() -> list[Column]:
    return [F.col("rank1_count").desc(), F.col("occurrences").desc(),
            F.col("avg_contribution").desc(), F.col("cause_name").asc()]


def top_root_causes(causes: DataFrame) -> DataFrame:
    r = _positioned(cause_league(causes), _cause_order())
    return r.select("position", "cause_name", "rank1_count", "occurrences", "avg_contribution",
                    "high_confidence_count")


def frequent_causes(causes: DataFrame, top: int = 10) -> DataFrame:
    g = cause_league(causes)
    r = _positioned(g, [F.col("occurrences").desc(), F.col("avg_contribution").desc(),
                        F.col("cause_name").asc()], limit=top)
    return r.select("position", "cause_name", "occurrences", "avg_contribution")


def action_league(open_actions: DataFrame, *keys: str) -> DataFrame:
    return open_actions.groupBy(*keys, "action_name", "target", "responsible_department").agg(
        F.count_if(F.col("action_rank") == 1).alias("rank1_count"),
        F.count_if(F.col("priority") == "URGENT").alias("urgent_count"),
        F.count_if(F.col("priority") == "HIGH").alias("high_count"),
        F.count("*").alias("total_count"),
    )


def _action_order() -> list[Column]:
    return [F.col("rank1_count").desc(), F.col("urgent_count").desc(), F.col("total_count").desc(),
            F.col("action_name").asc(), F.col("target").asc(), F.col("responsible_department").asc()]


def top_actions(open_actions: DataFrame) -> DataFrame:
    r = _positioned(action_league(open_actions), _action_order())
    return r.select("position", "action_name", "target", "responsible_department", "rank1_count",
                    "urgent_count", "high_count", "total_count")


def frequent_actions(open_actions: DataFrame, top: int = 10) -> DataFrame:
    g = open_actions.groupBy("action_name").agg(F.count("*").alias("action_count"))
    r = _positioned(g, [F.col("action_count").desc(), F.col("action_name").asc()], limit=top)
    return r.select("position", "action_name", "action_count")


def executive_brief(kpis: DataFrame, worst: DataFrame, focus: DataFrame) -> DataFrame:
    """One row: fleet status, worst tool, focus lot and a short conclusion."""
    worst_id = worst.select("equipment_id").scalar()
    # one scalar subquery for all focus fields, so the focus lot is found once
    f = focus.select(F.struct("lot_id", "lot_severity", "top_cause", "top_action")).scalar()
    row = kpis.select(
        "overall_status", "total_lots", "abnormal_rate",
        worst_id.alias("worst_equipment_id"),
        f["lot_id"].alias("focus_lot_id"), f["lot_severity"].alias("focus_severity"),
        f["top_cause"].alias("focus_cause"), f["top_action"].alias("focus_action"),
    )
    conclusion = F.concat(
        F.lit("Fleet status is "), F.col("overall_status"), F.lit(". "),
        F.when(F.col("worst_equipment_id").isNull(), F.lit("No tool stands out. "))
        .otherwise(F.concat(F.lit("Tool "), F.col("worst_equipment_id"),
                            F.lit(" needs attention first. "))),
        F.when(F.col("focus_lot_id").isNull(), F.lit("No recent lot to review."))
        .otherwise(F.concat(F.lit("Review lot "), F.col("focus_lot_id"), F.lit(" ("),
                            F.coalesce(F.col("focus_severity"), F.lit("NORMAL")),
                            F.lit("): likely cause "),
                            F.coalesce(F.col("focus_cause"), F.lit(NO_CAUSE)),
                            F.lit(", next step "),
                            F.coalesce(F.col("focus_action"), F.lit(NO_ACTION)), F.lit("."))),
    )
    return row.withColumn("conclusion", conclusion)


def equipment_scope(lot_history: DataFrame, equipment_master: DataFrame) -> DataFrame:
    """Tools that have lots, in order, with lot counts and whether they are in the master."""
    known = equipment_master.select("equipment_id").distinct().withColumn("_m", F.lit(True))
    g = lot_history.groupBy("equipment_id").agg(F.count("*").alias("lot_count"))
    return (g.join(known, "equipment_id", "left")
            .select("equipment_id", "lot_count", F.coalesce("_m", F.lit(False)).alias("in_master"))
            .orderBy("equipment_id"))


def equipment_rankings(anomalies: DataFrame, causes: DataFrame, open_actions: DataFrame,
                       lots: DataFrame) -> DataFrame:
    """The leagues of causes, open actions and severities, one set for each tool.

    Rows are counted per tool before anything is ordered, so each sort holds a few names.
    """
    tool = lots.select("lot_id", "equipment_id")
    none = F.lit(None).cast("string")

    def ranking(kind: str, league: DataFrame, order: list[Column], name: str, total: str,
                target: Column = none, owner: Column = none, first: Column | None = None) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("equipment_id").orderBy(*order)).cast("int")
        return league.select(
            "equipment_id", F.lit(kind).alias("ranking"), place.alias("position"), F.col(name).alias("name"),
            target.alias("target"), owner.alias("responsible_department"),
            (F.lit(None).cast("long") if first is None else first).alias("first_count"),
            F.col(total).alias("total_count"))

    def of_tools(rows: DataFrame) -> DataFrame:
        return rows.select([c for c in rows.columns if c != "equipment_id"]).join(tool, "lot_id")

    levels = of_tools(anomalies).groupBy("equipment_id", "severity").agg(F.count("*").alias("total_count"))
    return (
        ranking("CAUSE", cause_league(of_tools(causes), "equipment_id"), _cause_order(), "cause_name",
                "occurrences", first=F.col("rank1_count"))
        .unionByName(ranking("ACTION", action_league(of_tools(open_actions), "equipment_id"), _action_order(),
                             "action_name", "total_count", F.col("target"), F.col("responsible_department"),
                             F.col("rank1_count")))
        .unionByName(ranking("SEVERITY", levels, [ordinal("severity", SEVERITY_ORDER).desc()], "severity",
                             "total_count")))
