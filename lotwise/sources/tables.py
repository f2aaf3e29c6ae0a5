"""Reading production tables from a folder of Parquet files.

A folder holds one ``<table>.parquet`` per table. ``read_table`` applies the
declared schema; ``Tables`` is a small lazy accessor so that one job reads each
table once and every derived stage is built from the same DataFrame objects
(Spark then reuses identical exchanges inside one plan).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one production table with its declared schema (lazy)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy, memoised access to the raw tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    @cached_property
    def names(self) -> list[str]:
        return list(SCHEMAS)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """Wrap in-memory DataFrames (tests, streams) in the ``Tables`` interface."""
    t = Tables(spark, "")
    t._frames.update(frames)
    return t
