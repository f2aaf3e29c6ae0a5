"""Versioned output tables: each write goes to a new folder, readers take the newest.

A stored table lives under ``<root>/<name>/v<NNNNNN>/``. Writing never
touches an existing version: it writes the next version and, once Spark has
committed it (``_SUCCESS``), that version is current. A reader therefore never
sees a half-written table, a failed write leaves the current version in
place, and a job can read the current version while it writes the next one
(the swap needed when new rows are merged into a stored table). Old versions
are kept; clearing them is left to the owner of the folder.

Listing uses Hadoop's file system API, so the same code works on a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        fs, p = self._fs_path(os.path.join(self.root, name))
        if not fs.exists(p):
            return []
        found = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and fs.exists(self._fs_path(os.path.join(str(st.getPath()), "_SUCCESS"))[1]):
                found.append(int(m.group(1)))
        return sorted(found)

    def path(self, name: str, version: int) -> str:
        return os.path.join(self.root, name, f"v{version:06d}")

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return self.path(name, v[-1]) if v else None

    def read(self, name: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
        """The current version, or None when the table was never written."""
        path = self.current_path(name)
        if path is None:
            return None
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            reader = reader.option("header", True)
        return reader.load(path)

    def read_filled(self, name: str, schema=None) -> DataFrame | None:
        """The current version, or None when the table is absent or holds no row.

        A fresh load empties the result tables; they count as not stored until a job fills them.
        """
        stored = self.read(name, schema=schema)
        return None if stored is None or stored.isEmpty() else stored

    def write(self, name: str, df: DataFrame, fmt: str = "parquet",
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and return its path."""
        v = self.versions(name)
        fs, p = self._fs_path(os.path.join(self.root, name))
        taken = [int(m.group(1)) for st in (fs.listStatus(p) if fs.exists(p) else [])
                 if (m := _VERSION.match(st.getPath().getName()))]
        nxt = max(v + taken + [0]) + 1
        path = self.path(name, nxt)
        w = df.write.format(fmt).mode("errorifexists")
        if fmt == "csv":
            w = w.option("header", True)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
        return path
