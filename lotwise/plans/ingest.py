"""Loading queries: alarm and disposition checks, master merges, quarantine and clean loads.

Writing queries take an output folder (``out``); without one they use a
folder derived from the input path under the session's shared checkpoint
folder. Output tables are versioned (``sources.store``): a write never
replaces files in place, and the newest committed version is current.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import clean_code
from ..operators import ingest
from ..operators.detect import ANOMALY_COLUMNS
from ..sources.schemas import ANOMALY_RESULT, ROOT_CAUSE_RESULT, SCHEMAS
from ..sources.store import TableStore
from ..session import scratch_dir
from ..workspace import Workspace, write_stage

FACT_TABLES = ["lot_history", "process_condition", "sensor_history", "quality_result"]
MASTER_TABLES = ["equipment_master", "recipe_master", "chemical_lot"]


def default_out(spark: SparkSession, base: str) -> str:
    return scratch_dir(spark, os.path.join("warehouse", hashlib.sha1(base.encode()).hexdigest()[:16]))


def sensor_alarms(spark: SparkSession, base: str) -> DataFrame:
    """Alarm code derived from filter pressure against the recorded code, per sample."""
    return ingest.sensor_alarms(Workspace(spark, base).table("sensor_history"))


def lot_disposition(spark: SparkSession, base: str) -> DataFrame:
    """PASS/HOLD/FAIL and failed wafers recomputed from each lot's current inspection."""
    t = Workspace(spark, base).tables
    return ingest.lot_disposition(t["quality_result"], t["lot_history"])


def approved_chemicals(spark: SparkSession, base: str) -> DataFrame:
    """The certified chemical lot each recipe should use."""
    t = Workspace(spark, base).tables
    return ingest.approved_chemicals(t["recipe_master"], t["chemical_lot"])


def upsert_master(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merged chemical lots (latest certificate per id).

    The three merged masters are written as new versions under
    ``out``: each incoming table is merged into the stored one by key.
    """
    t = Workspace(spark, base).tables
    store = TableStore(spark, out or default_out(spark, base))
    keys = {"equipment_master": ("equipment_id", None),
            "recipe_master": ("recipe_id", None),
            "chemical_lot": ("chemical_lot_id", ["updated_at"])}
    for name, (key, version) in keys.items():
        stored = store.read(name, schema=SCHEMAS[name])
        current = stored if stored is not None else t[name].limit(0)
        store.write(name, ingest.upsert(current, t[name], key, version))
    return ingest.current_chemical_lots(t["chemical_lot"])


def replace_by_method(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store fresh RULE_BASED anomalies, keeping the stored rows of other methods."""
    ws = Workspace(spark, base)
    store = TableStore(spark, out or default_out(spark, base))
    stored = store.read("anomaly_result", schema=ANOMALY_RESULT)
    fresh = ws.anomalies.select(*ANOMALY_COLUMNS)
    path = store.write("anomaly_result",
                       ingest.replace_method_rows(stored, fresh, "detection_method", "RULE_BASED"))
    return spark.read.schema(ANOMALY_RESULT).parquet(path)


def _marked_facts(ws: Workspace) -> dict[str, tuple[DataFrame, str]]:
    """Each fact table with ``reasons`` and the date column it is partitioned by."""
    t = ws.tables
    lots = t["lot_history"]
    lot_days = lots.select("lot_id", F.to_date("start_time").alias("start_date")).dropDuplicates(
        ["lot_id"])
    status_ok = ~F.coalesce(clean_code("inspection_result").isin(*ingest.STATUS_VALUES),
                            F.lit(False))
    sensors = ingest.collapse_copies(t["sensor_history"])
    marked_sensors = ingest.split_copies(
        ingest.mark_child(sensors, lots, nullable=("alarm_code", "_copies")))
    quality = ingest.mark_child(t["quality_result"], lots, [("BAD_RESULT", status_ok)]).withColumn(
        "inspection_result", clean_code("inspection_result"))
    process = ingest.mark_child(t["process_condition"], lots).join(lot_days, "lot_id", "left")
    return {
        "lot_history": (ingest.mark_lot_history(lots, t["equipment_master"], t["recipe_master"],
                                                t["chemical_lot"])
                        .withColumn("start_date", F.to_date("start_time")), "start_date"),
        "process_condition": (process, "start_date"),
        "sensor_history": (marked_sensors.withColumn("measured_date", F.to_date("measured_at")),
                           "measured_date"),
        "quality_result": (quality.withColumn("inspected_date", F.to_date("inspected_at")),
                           "inspected_date"),
    }


def ingest_production_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load, check and quarantine the fact tables; write clean facts partitioned by day.

    Quarantined rows carry ``reason`` and ``copies`` (identical delivered copies
    of a sensor sample are stored once with their number). Masters are written
    as they are; the three result tables are written empty.
    Returns rows read, written and quarantined per fact table, read back from
    the written tables.
    """
    ws = Workspace(spark, base)
    store = TableStore(spark, out or default_out(spark, base))
    counts = []
    for name, (marked, day) in _marked_facts(ws).items():
        if "_copies" not in marked.columns:
            marked = marked.withColumn("_copies", F.lit(1).cast("long"))
        marked = write_stage(spark, marked)
        clean = marked.where(F.size("reasons") == 0).drop("reasons", "_copies")
        # a quarantined row may stand for several identical delivered copies
        bad = marked.where(F.size("reasons") > 0).withColumn(
            "reason", F.array_join("reasons", ",")).withColumnRenamed("_copies", "copies").drop(
            "reasons")
        # rebalance by day: one writer per day, with AQE splitting a heavy day and
        # merging light ones, instead of every task writing a file for every day
        clean_path = store.write(name, clean.hint("rebalance", day), partition_by=[day])
        bad_path = store.write(f"quarantine_{name}", bad)
        written = spark.read.parquet(clean_path).select(F.count(F.lit(1))).scalar()
        quarantined = spark.read.parquet(bad_path).select(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long")).scalar()
        counts.append(ws.table(name).agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read", written.alias("rows_written"),
            quarantined.alias("rows_quarantined")))
    for name in MASTER_TABLES:
        store.write(name, ws.table(name))
    for name, schema in [("anomaly_result", ANOMALY_RESULT), ("root_cause_result", ROOT_CAUSE_RESULT),
                         ("action_recommendation", SCHEMAS["action_recommendation"])]:
        store.write(name, spark.createDataFrame([], schema))
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df
