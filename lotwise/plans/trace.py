"""Tracing queries: recalled chemicals, what failed lots share, and maintenance between lots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest, trace
from ..sources.tables import Tables


def chemical_recall_trace(spark: SparkSession, base: str) -> DataFrame:
    """Every lot cleaned with an unknown, expired or no longer certified chemical batch."""
    t = Tables(spark, base)
    return trace.chemical_recall_trace(t["lot_history"], t["chemical_lot"])


def failure_commonality(spark: SparkSession, base: str) -> DataFrame:
    """Tools, recipes, products, steps, batches and suppliers that failed lots have in common."""
    t = Tables(spark, base)
    disposition = ingest.lot_disposition(t["quality_result"], t["lot_history"])
    return trace.failure_commonality(t["lot_history"], disposition, t["chemical_lot"])


def adjusted_failure_factors(spark: SparkSession, base: str) -> DataFrame:
    """What failed lots have in common, after allowing for factors that go together."""
    t = Tables(spark, base)
    disposition = ingest.lot_disposition(t["quality_result"], t["lot_history"])
    return trace.adjusted_failure_factors(trace.judged_lots(t["lot_history"], disposition, t["chemical_lot"]))


def maintenance_events(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance done before each lot and the age of the tool's filter at its start."""
    t = Tables(spark, base)
    return trace.maintenance_events(t["lot_history"], t["maintenance_history"])
