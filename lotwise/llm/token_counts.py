"""Document lengths in flat token files that have no index.

A flat file is a plain run of fixed-width token ids in which an end-of-document id
follows each document. Files are cut into blocks that tasks read on their own. Each
task finds the end ids of its block in one vectorised comparison; a prefix scan over
the blocks of a file then gives every block the place where its first document
began and the number of documents before it.

An empty file has no documents. Tokens after the last end id are one more document
with ``ended`` false. A size that isn't a multiple of the id width is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import write_stage


def separator_scan(files: DataFrame, end_id: int, width: int = 2,
                   block_tokens: int = 4 << 20) -> DataFrame:
    """Length of each document of the files; ``files`` has the columns path and n_bytes.

    Returns path, document (its place in the file, from 0), start, n_tokens (with the
    end id) and ended.
    """
    step = block_tokens * width
    checked = F.when(F.col("n_bytes") % width == 0, F.col("n_bytes")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of token ids: "), "path")))
    blocks = (files.where("n_bytes > 0")
              .select("path", F.explode(F.sequence(F.lit(0), (checked - 1).cast("long"), F.lit(step)))
                      .alias("at"), "n_bytes")
              .select("path", "at", F.least(F.lit(step), F.col("n_bytes") - F.col("at")).alias("size")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    source.seek(row["at"])
                    ids = np.frombuffer(source.read(row["size"]), f"<u{width}")
                # places just after each end id, counted from the start of the file
                ends = np.flatnonzero(ids == end_id) + (1 + row["at"] // width)
                yield pa.record_batch(
                    [pa.array([row["path"]]), pa.array([row["at"]], pa.int64()),
                     pa.array([row["at"] // width + len(ids)], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], names=["path", "at", "stop", "ends"])

    n = files.sparkSession.sparkContext.defaultParallelism * 4
    found = write_stage(files.sparkSession, blocks.repartition(n, "path", "at").mapInArrow(
        run, "path string, at long, stop long, ends array<long>"))

    # the scan carries two numbers for each block, not its documents
    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("at"))) == 1
    stitched = (found.select("path", "at", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1))
                             .alias("last_end"))
                .select("path", "at", last.alias("last"),
                        F.coalesce(F.max("last_end").over(earlier), F.lit(0)).alias("open"),
                        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    ends = F.when(F.col("last") & (F.coalesce(F.try_element_at("ends", F.lit(-1)), "open") < F.col("stop")),
                  F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("open"), "ends")
    return (found.join(stitched, ["path", "at"])
            .select("path", "before", F.size("ends").alias("n"), starts.alias("starts"),
                    F.posexplode(ends).alias("i", "stop"))
            .select("path", (F.col("before") + F.col("i")).alias("document"),
                    F.get("starts", "i").alias("start"),
                    (F.col("stop") - F.get("starts", "i")).alias("n_tokens"),
                    (F.col("i") < F.col("n")).alias("ended")))
