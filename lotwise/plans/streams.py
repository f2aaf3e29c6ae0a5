"""Streaming queries: alarm codes, lot grading and tool features kept current as rows arrive.

Each query reads its tables as file streams. Alarms, alarm episodes and anomalies use
Spark's keyed state and only append rows. Features keep a keyed result table current with
``streaming.keyed.KeyedRefresh``: the batch query is rerun, per micro-batch, only for
the newest lots of the tools that the batch touched. The functions below process
everything available and return the result table; pass ``out`` and ``checkpoint`` to
resume an earlier run.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, ingest
from ..session import scratch_dir
from ..sources.schemas import SCHEMAS
from ..sources.tables import read_table, tables_from_frames
from ..streaming import episodes
from ..streaming.keyed import KeyedRefresh, envelope, stream_path
from ..streaming.lot_facts import LotGrader, changed_lots
from ..workspace import Workspace
from .maintenance import newest_rows_of

ANOMALY_STREAM_COLUMNS = ["lot_id", "equipment_id", "parameter_name", "anomaly_type",
                          "measured_value", "reference_value", "severity"]
FEATURE_STREAM_COLUMNS = ["equipment_id", "lot_id", "start_time", *features.FEATURES]
LOT_FACTS = ["lot_history", "process_condition", "sensor_history", "quality_result"]


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    root = out or scratch_dir(spark, os.path.join("streams", name, uuid.uuid4().hex))
    return root, checkpoint or os.path.join(root, "_checkpoint")


def _sources(base: str, names: list[str]) -> dict:
    return {t: (stream_path(base, t), SCHEMAS[t]) for t in names}


def _run(refresh: KeyedRefresh, checkpoint: str, columns: list[str]) -> DataFrame:
    refresh.run(checkpoint)
    result = refresh.result()
    return result.select(*columns) if result is not None else None


def samples_stream(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Sensor samples as files arrive; ``files_per_batch`` bounds how many are read at a time."""
    reader = spark.readStream.schema(SCHEMAS["sensor_history"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(base, "sensor_history"))


def append_all(changes: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run a stream over all that is there, appending its rows to ``out``, and read them back."""
    path = os.path.join(out, "rows")
    (changes.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return changes.sparkSession.read.schema(changes.schema).parquet(path)


def stream_sensor_alarms(spark: SparkSession, base: str, out: str | None = None,
                         checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Alarm check of each distinct sample, appended once as samples stream in."""
    out, checkpoint = _folders(spark, "sensor_alarms", out, checkpoint)
    samples = samples_stream(spark, base, files_per_batch).dropDuplicates(["sensor_id"])
    return append_all(ingest.alarm_rows(samples), out, checkpoint)


def stream_alarm_episodes(spark: SparkSession, base: str, out: str | None = None, checkpoint: str | None = None,
                          gap_minutes: float = 30, files_per_batch: int | None = None) -> DataFrame:
    """Alarm samples of a tool less than ``gap_minutes`` apart, as one episode each.

    Late samples extend or join episodes. Resume a stream with the gap it began with.
    """
    out, checkpoint = _folders(spark, "alarm_episodes", out, checkpoint)
    changes = episodes.alarm_changes(samples_stream(spark, base, files_per_batch), gap_minutes)
    return episodes.alarm_episodes(append_all(changes, out, checkpoint), gap_minutes)


def _lots_of_recipes(batch, acc) -> DataFrame:
    recipes = batch["recipe_master"].select("recipe_id")
    return acc["lot_history"].join(recipes, "recipe_id", "left_semi").select("lot_id")


def _touched_lots(batch, acc) -> DataFrame:
    parts = [batch[t].select("lot_id") for t in LOT_FACTS] + [_lots_of_recipes(batch, acc)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("lot_id").isNotNull()).distinct()


def stream_anomaly_detection(spark: SparkSession, base: str, out: str | None = None, checkpoint: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Anomaly rows of every gradable lot, graded anew whenever its rows arrive."""
    out, checkpoint = _folders(spark, "anomaly_detection", out, checkpoint)
    limits = read_table(spark, base, "process_limit")

    def anomalies_of(tables: dict[str, DataFrame]) -> DataFrame:
        ws = Workspace(spark, tables=tables_from_frames(spark, tables), limits=limits)
        return ws.anomalies.select(*ANOMALY_STREAM_COLUMNS)

    grader = LotGrader(spark, out, anomalies_of)
    rows = envelope(spark, _sources(base, [*LOT_FACTS, "recipe_master"]), files_per_batch)
    (changed_lots(rows).writeStream.foreachBatch(grader).outputMode("update").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return grader.result()


def feature_refresh(spark: SparkSession, base: str, out: str) -> KeyedRefresh:
    def touched(batch, acc):
        lots = _touched_lots(batch, acc)
        tools = acc["lot_history"].join(lots, "lot_id", "left_semi").select("equipment_id")
        return tools.where(F.col("equipment_id").isNotNull()).select(
            F.col("equipment_id").alias("key"))

    def compute(acc, keys):
        lots = acc["lot_history"].join(keys, "equipment_id", "left_semi").select(*SCHEMAS["lot_history"].fieldNames())
        # a lot's samples, process and inspection rows count once by their own ids
        lots = lots.dropDuplicates().persist(StorageLevel.DISK_ONLY)
        acc = {**acc, "lot_history": lots, "recipe_master": acc["recipe_master"].dropDuplicates()}
        # features need no other table
        tables = {t: spark.createDataFrame([], schema) for t, schema in SCHEMAS.items()}
        tables |= {**acc, "process_limit": read_table(spark, base, "process_limit")}
        # only the newest lots of each tool are graded, not its whole history
        ws = Workspace(spark, tables=tables_from_frames(spark, tables), written=["sensor_means", "lot_trend"])
        newest = newest_rows_of(ws).select(*FEATURE_STREAM_COLUMNS)
        lots.unpersist()
        return newest

    return KeyedRefresh(spark, _sources(base, [*LOT_FACTS, "recipe_master"]), "equipment_id",
                        touched, compute, out)


def stream_lot_features(spark: SparkSession, base: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Rolling features of each tool's newest feature-complete lot, kept current."""
    out, checkpoint = _folders(spark, "lot_features", out, checkpoint)
    return _run(feature_refresh(spark, base, out), checkpoint, FEATURE_STREAM_COLUMNS)
