"""Corrective-action recommendation from ranked causes.

Each kept cause of a lot is expanded into its action templates (a broadcast
join on ``cause_code``), scored and prioritised, de-duplicated by action name
and cut to the top actions per lot. All windows are per lot and run inside
the ``lot_id`` partitioning inherited from the cause table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import clean_code, round_half_up
from ..functions.sequence import hash_bucket, sequence_positions

CANDIDATE_COLUMNS = ["lot_id", "cause_rank", "cause_name", "template_rank", "action_name", "target",
                     "responsible_department", "expected_effect", "action_score", "priority"]

RECOMMENDED_COLUMNS = ["lot_id", "action_rank", "action_name", "target", "priority",
                       "expected_effect", "responsible_department", "action_score",
                       "action_status", "created_at"]

ACTION_TABLE_COLUMNS = ["action_id", "lot_id", "action_rank", "action_name", "target", "priority",
                        "expected_effect", "responsible_department", "action_status", "created_at"]


def action_score(base: Column, confidence: Column, cause_rank: Column, lot_sev: Column,
                 contribution: Column) -> Column:
    """round2(base * c * r * s * (0.7 + max(contribution / 100, 0.1)))."""
    c = F.when(confidence == "HIGH", 1.2).when(confidence == "MEDIUM", 1.0).otherwise(0.8)
    r = (F.when(cause_rank == 1, 1.0).when(cause_rank == 2, 0.85)
         .when(cause_rank == 3, 0.7).otherwise(0.6))
    s = F.when(lot_sev == "CRITICAL", 1.25).when(lot_sev == "WARNING", 1.1).otherwise(1.0)
    share = F.greatest(contribution / F.lit(100.0), F.lit(0.1))
    return round_half_up(base * c * r * s * (F.lit(0.7) + share), 2)


def action_priority(score: Column, lot_sev: Column) -> Column:
    return (
        F.when((score >= 95) | ((score >= 85) & (lot_sev == "CRITICAL")), "URGENT")
        .when(score >= 70, "HIGH")
        .when(score >= 45, "MEDIUM")
        .otherwise("LOW")
    )


def action_candidates(causes: DataFrame, templates: DataFrame, severity: DataFrame) -> DataFrame:
    """Every kept cause of a lot times its templates, scored and prioritised.

    A lot without a severity row counts as WATCH.
    """
    t = templates.select(
        F.col("cause_code").alias("cause_name"), "template_rank", "action_name", "target",
        "base_priority", "responsible_department", "expected_effect")
    sev = severity.select("lot_id", "lot_severity")
    j = causes.join(t, "cause_name").join(sev, "lot_id", "left")
    lot_sev = F.coalesce(F.col("lot_severity"), F.lit("WATCH"))
    score = action_score(F.col("base_priority"), F.col("confidence_level"), F.col("cause_rank"),
                         lot_sev, F.col("contribution_percent"))
    return j.withColumn("action_score", score).select(
        "lot_id", "cause_rank", "cause_name",
        F.col("template_rank").cast("int").alias("template_rank"),
        "action_name", "target", "responsible_department", "expected_effect", "action_score",
        action_priority(F.col("action_score"), lot_sev).alias("priority"),
    )


def recommended_actions(candidates: DataFrame, run_time: Column, top: int = 3) -> DataFrame:
    """Top distinct actions per lot as new OPEN recommendations."""
    order = [F.col("action_score").desc(), F.col("cause_rank").asc(), F.col("template_rank").asc()]
    best = candidates.withColumn(
        "_k", F.row_number().over(Window.partitionBy("lot_id", "action_name").orderBy(*order))
    ).where(F.col("_k") == 1)
    ranked = best.withColumn(
        "action_rank", F.row_number().over(Window.partitionBy("lot_id").orderBy(*order))
    ).where(F.col("action_rank") <= top)
    return ranked.select(
        "lot_id", F.col("action_rank").cast("long").alias("action_rank"), "action_name", "target",
        "priority", "expected_effect", "responsible_department", "action_score",
        F.lit("OPEN").alias("action_status"),
        run_time.cast("timestamp_ntz").alias("created_at"),
    )


def refresh_open_actions(stored: DataFrame, new_actions: DataFrame) -> DataFrame:
    """Stored non-OPEN actions unchanged plus the new OPEN recommendations.

    New rows get ids after the greatest kept id, so those of replaced OPEN rows
    can be given again and a rerun stores the same table. They are numbered by a
    stable bucket of the lot id, then lot id and rank, through a prefix sum
    over bucket sizes, so a rerun on the same input assigns the same ids and
    no task numbers more than one bucket.
    """
    kept = stored.where(F.coalesce(clean_code("action_status"), F.lit("")) != "OPEN")
    kept = kept.select(*ACTION_TABLE_COLUMNS)
    top_id = kept.select(F.coalesce(F.max("action_id"), F.lit(0))).scalar()
    numbered = sequence_positions(new_actions, [], ["lot_id", "action_rank"],
                                  hash_bucket("lot_id"))
    fresh = numbered.select(
        (top_id + F.col("_pos")).cast("long").alias("action_id"),
        "lot_id", "action_rank", "action_name", "target", "priority", "expected_effect",
        "responsible_department", "action_status", "created_at",
    )
    return kept.unionByName(fresh)
