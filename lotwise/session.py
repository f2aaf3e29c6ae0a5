"""Spark session settings suited to these jobs.

``local_session`` is for development and tests on one machine. On a cluster,
build the session with the cluster's own settings and use ``tune`` to apply
the SQL options the jobs rely on (adaptive execution, skew handling, UTC).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SQL_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # lot-grain stages do much work per row on little data: keep coalesced
    # partitions small enough that every core gets a share
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    for k, v in SQL_OPTIONS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "lotwise", checkpoint_dir: str | None = None) -> SparkSession:
    """A single-machine session; ``checkpoint_dir`` is its scratch folder for cut lineage."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in SQL_OPTIONS.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there, which every executor can reach.
    Only a local session may fall back to a fresh folder of its own; on a
    cluster an unset folder is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="lotwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for intermediate tables."""
    return os.path.join(ensure_checkpoint_dir(spark), name)
