"""Shared stages of one analysis run over a folder of production tables.

A ``Workspace`` builds each derived stage (lot profile, anomalies, causes,
actions, lot trend ...) at most once per run and hands the same DataFrame to
every consumer. Inside one query Spark then sees identical sub-plans and
reuses their exchanges, so, for example, a mart that reads the anomaly table
three times computes it once.

Every stage is lazy, so filters, limits and column pruning reach the scans.
Queries that read the per-lot sensor means or the anomaly table several times
name them in ``written``: such a stage is written once as Parquet under the
shared checkpoint folder and scanned by each reader. Differently pruned readers
never share an exchange, so each would otherwise aggregate the raw facts again.
With ``gathered``, samples are counted per lot first, so that they can be shuffled once
for their means instead of twice, in tasks of bounded size.

``for_lots`` gives the same analysis of some lots only. Their facts are picked
before anything is aggregated, so a chart of the newest 60 lots does not pay for
the whole history.

Rule tables (limits, cause rules, action templates) default to the tables in
the same folder; pass other DataFrames to run what-if rule sets.
"""

from __future__ import annotations

import atexit
import os
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .operators import detect, diagnose, prepare, recommend
from .session import scratch_dir
from .sources.schemas import SCHEMAS
from .sources.tables import Tables, tables_from_frames


def as_of_time(quality_result: DataFrame) -> Column:
    """Latest inspection time of the input, as a scalar subquery."""
    return quality_result.select(F.max("inspected_at")).scalar()


# Tables with rows of a lot, and those that a lot needs for its trend.
LOT_TABLES = ["lot_history", "process_condition", "quality_result", "sensor_history", "action_recommendation"]
PARTS = ("process_condition", "quality_result", "sensor_history")

_PINNED: dict[str, dict[str, DataFrame]] = {}
_STAGE_ROOTS: dict[str, tuple] = {}


def _remove_stage_folders() -> None:
    """Delete the stage folders this process wrote (and nothing else)."""
    for path, (fs, hpath) in list(_STAGE_ROOTS.items()):
        try:
            fs.delete(hpath, True)
        except Exception:
            pass
        _STAGE_ROOTS.pop(path, None)


atexit.register(_remove_stage_folders)


def stage_path(spark: SparkSession) -> str:
    """A fresh folder for one stage table, under this process's own stage folder."""
    root = scratch_dir(spark, os.path.join("stages", f"run-{os.getpid()}-{_RUN}"))
    if root not in _STAGE_ROOTS:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        _STAGE_ROOTS[root] = (fs, hpath)
    return os.path.join(root, uuid.uuid4().hex)


_RUN = uuid.uuid4().hex[:12]


def write_stage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet stage table and return a scan of it (one job)."""
    path = stage_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_stages(base: str, **frames: DataFrame) -> Iterator[None]:
    """Within the block, workspaces of ``base`` use these frames for the named stages.

    A job that has written a stage (for example the anomaly table) pins the
    table it read back, so every query built inside the block starts from
    the stored stage instead of recomputing its lineage.
    """
    previous = _PINNED.get(base)
    _PINNED[base] = {**(previous or {}), **frames}
    try:
        yield
    finally:
        if previous is None:
            _PINNED.pop(base, None)
        else:
            _PINNED[base] = previous


class Workspace:
    def __init__(self, spark: SparkSession, base: str | None = None, *,
                 tables: Tables | None = None, run_time=None,
                 limits: DataFrame | None = None, cause_rule: DataFrame | None = None,
                 action_template: DataFrame | None = None, written: Collection[str] = (),
                 gathered: bool = False):
        self.spark = spark
        self.written = written
        self.gathered = gathered
        self.tables = tables if tables is not None else Tables(spark, base)
        self._run_time = run_time
        self._limits = limits
        self._cause_rule = cause_rule
        self._action_template = action_template
        self._pinned = _PINNED.get(base, {})
        self.__dict__.update(self._pinned)

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        return write_stage(self.spark, df) if name in self.written else df

    # ---- scope ------------------------------------------------------------------------------
    def for_lots(self, lots: DataFrame) -> Workspace:
        """The same analysis of these lots only; ``lots`` has a lot_id column."""
        keep = lots.select("lot_id")

        def only(df: DataFrame) -> DataFrame:
            return df.join(keep, "lot_id", "left_semi").select(df.columns)

        facts = {t: only(self.table(t)) for t in LOT_TABLES}
        others = {t: self.table(t) for t in SCHEMAS if t not in facts}
        scope = Workspace(self.spark, tables=tables_from_frames(self.spark, facts | others),
                          run_time=self.run_time, limits=self._limits, cause_rule=self._cause_rule,
                          action_template=self._action_template, written=self.written, gathered=self.gathered)
        scope._pinned = {name: only(frame) for name, frame in self._pinned.items()}
        scope.__dict__.update(scope._pinned)
        return scope

    def for_tool(self, equipment_id: str | Column | None) -> Workspace:
        """The same analysis of one tool's lots; None keeps the whole fleet."""
        if equipment_id is None:
            return self
        return self.for_lots(self.table("lot_history").where(F.col("equipment_id") == equipment_id))

    def lots_having(self, tables: Collection[str] = PARTS) -> DataFrame:
        """Id, tool and start of the lots with rows in all these tables."""
        lots = self.table("lot_history").select("lot_id", "equipment_id", "start_time")
        for name in tables:
            lots = lots.join(self.table(name).select("lot_id").distinct(), "lot_id", "left_semi")
        return lots

    def ends_of_tools(self, newest: int, oldest: int = 0, having: Collection[str] = PARTS) -> Workspace:
        """The same analysis of at least each tool's ``newest`` and ``oldest`` lots with rows in ``having``.

        Whole days are taken, found from the number of lots per tool and day, so no tool's
        lots are sorted to choose them, and lots that start at the same time stay together.
        """
        lots = self.lots_having(having).withColumn("day", F.to_date("start_time"))
        per_day = lots.groupBy("equipment_id", "day").agg(F.count("*").alias("lots"))

        def beyond(order: Column) -> Column:
            days = Window.partitionBy("equipment_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            return F.coalesce(F.sum("lots").over(days), F.lit(0))

        days = (per_day.withColumns({"later": beyond(F.desc("day")), "earlier": beyond(F.asc("day"))})
                .where((F.col("later") < newest) | (F.col("earlier") < oldest)))
        chosen = lots.join(days, ["equipment_id", "day"], "left_semi").select("lot_id")
        # few ids, by which every fact table is filtered
        return self.for_lots(write_stage(self.spark, chosen))

    def newest(self, n: int, equipment_id: str | None = None, having: Collection[str] = PARTS) -> Workspace:
        """The same analysis of the ``n`` newest lots that have rows in all the tables ``having``.

        Only lot ids and start times are read to choose them.
        """
        if not isinstance(n, int) or n <= 0:
            raise ValueError("the number of lots must be a positive integer")
        lots = self.lots_having(having)
        if equipment_id is not None:
            lots = lots.where(F.col("equipment_id") == equipment_id)
        return self.for_lots(lots.orderBy(F.desc("start_time"), F.desc("lot_id")).limit(n))

    # ---- inputs -----------------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def run_time(self) -> Column:
        """Time stamped on new result rows.

        The given run time, else the as-of time of the input (its latest
        inspection), so that rerunning on the same input stores the same rows.
        """
        if self._run_time is None:
            return as_of_time(self.table("quality_result"))
        return F.lit(self._run_time).cast("timestamp_ntz")

    @property
    def limits(self) -> DataFrame:
        return self._limits if self._limits is not None else self.table("process_limit")

    @property
    def cause_rule(self) -> DataFrame:
        return self._cause_rule if self._cause_rule is not None else self.table("cause_rule")

    @property
    def action_template(self) -> DataFrame:
        if self._action_template is not None:
            return self._action_template
        return self.table("action_template")

    # ---- lot grain --------------------------------------------------------------------------
    @cached_property
    def samples(self) -> DataFrame:
        rows = self.table("sensor_history")
        if not self.gathered:
            return prepare.distinct_samples(rows)
        per_lot = prepare.samples_per_lot(rows)
        total, most = per_lot.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.max("rows"), F.lit(0))).first()
        crowded = None
        if most > prepare.CROWDED_ROWS:
            crowded = write_stage(self.spark, per_lot.where(F.col("rows") > prepare.CROWDED_ROWS))
        return prepare.distinct_samples_by_lot(rows, total // prepare.TASK_ROWS + 1, crowded)

    @cached_property
    def sensor_means(self) -> DataFrame:
        return self._stage("sensor_means", prepare.sensor_means(self.samples))

    @cached_property
    def quality(self) -> DataFrame:
        return prepare.current_quality(self.table("quality_result"))

    @cached_property
    def process(self) -> DataFrame:
        return prepare.current_process(self.table("process_condition"))

    @cached_property
    def profile(self) -> DataFrame:
        return prepare.lot_profile(self.table("lot_history"), self.process,
                                   self.table("recipe_master"), self.quality, self.sensor_means)

    # ---- diagnosis --------------------------------------------------------------------------
    @cached_property
    def grades(self) -> DataFrame:
        return detect.measurement_grades(self.profile, self.limits)

    @cached_property
    def anomalies(self) -> DataFrame:
        return self._stage("anomalies", detect.detect_anomalies(self.grades, self.run_time))

    @cached_property
    def severity(self) -> DataFrame:
        return detect.lot_severity(self.anomalies)

    @cached_property
    def cause_scores(self) -> DataFrame:
        return diagnose.cause_scores(self.anomalies, self.cause_rule)

    @cached_property
    def causes(self) -> DataFrame:
        return diagnose.root_causes(self.cause_scores)

    @cached_property
    def candidates(self) -> DataFrame:
        return recommend.action_candidates(self.causes, self.action_template, self.severity)

    @cached_property
    def new_actions(self) -> DataFrame:
        return recommend.recommended_actions(self.candidates, self.run_time)

    @cached_property
    def actions(self) -> DataFrame:
        """The action table after the refresh: kept follow-ups plus new OPEN rows."""
        return recommend.refresh_open_actions(self.table("action_recommendation"), self.new_actions)

    @cached_property
    def open_actions(self) -> DataFrame:
        return self.actions.where(F.upper(F.trim("action_status")) == "OPEN")

    # ---- time series ------------------------------------------------------------------------
    @property
    def signal_trend(self) -> DataFrame:
        """The lot trend without severity, so without any grading."""
        if "lot_trend" in self.__dict__:
            return self.lot_trend.drop("severity")
        return prepare.signal_trend(self.table("lot_history"), self.process, self.quality, self.sensor_means)

    @cached_property
    def lot_trend(self) -> DataFrame:
        return self._stage("lot_trend", prepare.lot_trend(
            prepare.signal_trend(self.table("lot_history"), self.process, self.quality, self.sensor_means),
            self.severity))
