"""Keyed incremental refresh of a batch query over streamed tables.

Several production tables arrive as file streams. Every micro-batch
(``foreachBatch``):

1. appends the arriving rows of each table to an accumulated table under
   the output folder (append only; a replayed batch appends exact copies,
   which readers drop);
2. finds the keys the batch touches (lots, tools or samples);
3. reruns the batch query on the accumulated rows of those keys only;
4. writes the result table as a new version (``sources.store``) in which the
   touched keys' rows are replaced.

The final table therefore equals the batch query over the whole input,
whatever the arrival order, and late rows simply touch their key again. The
streaming checkpoint records which files were consumed, so a stopped query
restarts where it stopped; a batch that ran but was not committed is
replayed and yields the same table.

All streams are unioned into one query through an envelope with one typed
struct column per table (null for the other tables' rows), so one micro-batch
sees all tables consistently and values pass through unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.store import TableStore
from ..workspace import write_stage

BATCH = "_batch_id"


def stream_path(base: str, table: str) -> str:
    """A path the file stream source can watch: the table's folder, or a glob for one file."""
    path = os.path.join(base, f"{table}.parquet")
    return path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"


def envelope(spark: SparkSession, sources: dict[str, tuple[str, StructType]],
             files_per_batch: int | None = None) -> DataFrame:
    """The streams of all tables as one, with a struct column for each table."""
    streams = []
    for table, (path, schema) in sources.items():
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        cols = [F.struct(*schema.fieldNames()).alias(t) if t == table else F.lit(None).cast(sch).alias(t)
                for t, (_, sch) in sources.items()]
        streams.append(reader.parquet(path).select(F.lit(table).alias("table"), *cols))
    return reduce(DataFrame.unionByName, streams)


@dataclass
class KeyedRefresh:
    """A batch query refreshed per key from streamed tables.

    ``touched(batch, acc)`` gives the keys (one column named ``key``) that a
    micro-batch touches, from the batch's rows per table and the accumulated
    tables; ``compute(acc, keys)`` runs the batch query on accumulated tables
    restricted to those keys and returns rows carrying the ``key`` column. Accumulated
    tables can hold exact copies of rows, which ``compute`` drops where they matter.
    """

    spark: SparkSession
    sources: dict[str, tuple[str, StructType]]
    key: str
    touched: Callable[[dict[str, DataFrame], dict[str, DataFrame]], DataFrame]
    compute: Callable[[dict[str, DataFrame], DataFrame], DataFrame]
    out: str
    result_name: str = "result"
    max_files_per_trigger: int | None = None

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.out)

    def acc_path(self, table: str) -> str:
        return os.path.join(self.out, "accumulated", table)

    def accumulated(self, table: str) -> DataFrame:
        schema = self.sources[table][1]
        path = self.acc_path(table)
        fs_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = fs_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(fs_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        arrived = {}
        for table, (_, schema) in self.sources.items():
            rows = batch.where(F.col("table") == table).select(f"{table}.*")
            rows.withColumn(BATCH, F.lit(batch_id)).write.mode("append").partitionBy(BATCH).parquet(
                self.acc_path(table))
            arrived[table] = rows
        acc = {t: self.accumulated(t) for t in self.sources}
        # few keys, written once: every table is filtered by them, several times
        keys = write_stage(self.spark, self.touched(arrived, acc).select(F.col("key").alias(self.key)).distinct())
        batch.unpersist()
        fresh = self.compute(acc, keys)
        previous = self.store.read(self.result_name)
        if previous is None:
            merged = fresh
        else:
            kept = previous.join(keys, self.key, "left_anti")
            merged = kept.unionByName(fresh.select(*previous.columns))
        self.store.write(self.result_name, merged)

    def run(self, checkpoint: str, available_now: bool = True):
        """Start the stream; with ``available_now`` process what is there and stop."""
        writer = envelope(self.spark, self.sources, self.max_files_per_trigger).writeStream.foreachBatch(self._batch).option(
            "checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def result(self) -> DataFrame | None:
        return self.store.read(self.result_name)
