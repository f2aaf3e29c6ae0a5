"""Root-cause scoring of abnormal lots.

A cause rule table holds WEIGHT rows (parameter → weight) and BONUS rows (a
weight added when two parameters are abnormal together). Scoring is a
broadcast hash join of the anomaly rows to the rule rows on
``parameter_name``, followed by one aggregate per (lot, cause). Anomalies are
already partitioned by ``lot_id``, so neither the aggregate nor the per-lot
ranking window needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grading import SEVERITY_ORDER, SEVERITY_WEIGHT, ordinal
from ..functions.numeric import round_half_up, safe_ratio

RCA_METHOD = "RULE_BASED_RCA"

SCORE_COLUMNS = ["lot_id", "cause_code", "cause_order", "base_score", "bonus_score", "score",
                 "matched_parameters", "min_score"]

ROOT_CAUSE_COLUMNS = ["lot_id", "cause_rank", "cause_name", "score", "contribution_percent",
                      "confidence_level", "evidence", "analysis_method"]


def _severity_weight():
    c = F.col("severity")
    expr = None
    for name, w in SEVERITY_WEIGHT.items():
        expr = F.when(c == name, F.lit(w)) if expr is None else expr.when(c == name, F.lit(w))
    return expr.otherwise(F.lit(0.0))


def cause_scores(anomalies: DataFrame, cause_rule: DataFrame) -> DataFrame:
    """Score of every cause with at least one matched WEIGHT rule, per lot.

    Also carries the evidence of the score: ``evidence_items`` (matched
    parameters, worst first, then by name, as ``name=value(SEVERITY)``) and
    ``bonus_notes`` (applied BONUS rules, null when none).
    """
    rules = cause_rule.select(
        "rule_id", "cause_code", "cause_order", F.upper("rule_kind").alias("rule_kind"),
        "parameter_name", "other_parameter_name", "weight", "min_score",
    )
    a = anomalies.select("lot_id", "parameter_name", "measured_value", "severity")
    # the lot's abnormal parameters, at most one row per parameter, kept beside each row
    a = a.withColumn("_abnormal", F.collect_set("parameter_name").over(Window.partitionBy("lot_id")))
    hits = a.join(rules, "parameter_name")
    is_weight = F.col("rule_kind") == "WEIGHT"
    is_bonus = (F.col("rule_kind") == "BONUS") & F.array_contains("_abnormal", F.col("other_parameter_name"))
    hits = hits.where(is_weight | is_bonus)
    shown = F.format_string("%.2f", round_half_up(F.col("measured_value"), 2))
    item = F.struct(
        (-ordinal("severity", SEVERITY_ORDER)).alias("o"),
        F.col("parameter_name").alias("p"),
        F.concat(F.col("parameter_name"), F.lit("="), shown, F.lit("("), F.col("severity"),
                 F.lit(")")).alias("t"),
    )
    note = F.struct(
        F.col("rule_id").alias("r"),
        F.format_string("%s+%s bonus +%s", F.col("parameter_name"), F.col("other_parameter_name"),
                        F.col("weight").cast("string")).alias("t"),
    )
    agg = hits.groupBy("lot_id", "cause_code").agg(
        F.first("cause_order").alias("cause_order"),
        F.first("min_score").alias("min_score"),
        F.sum(F.when(is_weight, F.col("weight") * _severity_weight())).alias("base_score"),
        F.coalesce(F.sum(F.when(~is_weight, F.col("weight"))), F.lit(0.0)).alias("bonus_score"),
        F.count_if(is_weight).alias("matched_parameters"),
        F.collect_list(F.when(is_weight, item)).alias("_items"),
        F.collect_list(F.when(~is_weight, note)).alias("_notes"),
    )
    agg = agg.where(F.col("matched_parameters") > 0)
    items = F.transform(F.array_sort("_items"), lambda s: s["t"])
    notes = F.transform(F.array_sort("_notes"), lambda s: s["t"])
    return agg.select(
        "lot_id", "cause_code", F.col("cause_order").cast("int").alias("cause_order"),
        "base_score", "bonus_score",
        (F.col("base_score") + F.col("bonus_score")).alias("score"),
        F.col("matched_parameters").cast("long").alias("matched_parameters"),
        "min_score",
        F.array_join(items, "; ").alias("evidence_items"),
        F.when(F.size("_notes") > 0, F.array_join(notes, "; ")).alias("bonus_notes"),
    )


def confidence_level(score, matched):
    return (
        F.when((score >= 18) & (matched >= 3), "HIGH")
        .when((score >= 9) & (matched >= 2), "MEDIUM")
        .otherwise("LOW")
    )


def root_causes(scores: DataFrame, top: int = 3) -> DataFrame:
    """Top causes per lot with contribution share among the kept causes."""
    kept = scores.where(F.col("score") >= F.col("min_score"))
    w = Window.partitionBy("lot_id").orderBy(F.col("score").desc(), F.col("cause_order").asc(),
                                            F.col("cause_code").asc())
    ranked = kept.withColumn("cause_rank", F.row_number().over(w)).where(F.col("cause_rank") <= top)
    total = F.sum("score").over(Window.partitionBy("lot_id"))
    evidence = F.when(F.col("bonus_notes").isNull(), F.col("evidence_items")).otherwise(
        F.concat_ws("; ", F.col("evidence_items"), F.col("bonus_notes")))
    return ranked.select(
        "lot_id",
        F.col("cause_rank").cast("long").alias("cause_rank"),
        F.col("cause_code").alias("cause_name"),
        "score",
        round_half_up(safe_ratio(F.col("score"), total, 0.0) * F.lit(100.0), 2).alias("contribution_percent"),
        confidence_level(F.col("score"), F.col("matched_parameters")).alias("confidence_level"),
        evidence.alias("evidence"),
        F.lit(RCA_METHOD).alias("analysis_method"),
    )
