"""Alarm episodes from a stream of sensor samples, on Spark's keyed state.

The state of a tool, an alarm code and a day holds that day's runs of alarm samples. A
late sample extends a run, joins two of them or starts one. Every change appends the
day's runs anew, with a higher revision, so a batch writes only the days it touched and
a busy tool is spread over many keys. Readers take the last revision of each day and
join the runs that go on past midnight.

The stream's checkpoint covers the state, the files read and the rows appended, so a
restarted stream neither loses nor doubles a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.numeric import clean_code
from ..operators.ingest import derived_alarm

KEYS = ["equipment_id", "alarm_code", "day"]
_RUN = "struct<first_at: bigint, last_at: bigint, samples: array<bigint>, lots: array<string>, peak: double>"
STATE = f"revision bigint, runs array<{_RUN}>"
CHANGES = f"equipment_id string, alarm_code string, day date, revision bigint, runs array<{_RUN}>"
_ZERO = "timestamp_ntz'1970-01-01'"


def alarm_samples(samples: DataFrame) -> DataFrame:
    """One row for each alarm that a sample derives or records, with its time in microseconds."""
    codes = F.array(derived_alarm(F.col("filter_differential_pressure")), clean_code("alarm_code"))
    return samples.select(
        "equipment_id", F.explode(F.array_distinct(F.array_compact(codes))).alias("alarm_code"),
        F.to_date("measured_at").alias("day"), F.expr(f"timestampdiff(MICROSECOND, {_ZERO}, measured_at)").alias("at"),
        "sensor_id", "lot_id", F.nanvl("filter_differential_pressure", F.lit(None).cast("double")).alias("pressure"))


def join_runs(runs: list[dict], gap: int) -> list[dict]:
    """Runs in order of time; those less than ``gap`` microseconds apart become one."""
    out: list[dict] = []
    for run in sorted(runs, key=lambda r: r["first_at"]):
        last = out[-1] if out else None
        if last is None or run["first_at"] - last["last_at"] >= gap:
            out.append(dict(run))
            continue
        last["last_at"] = max(last["last_at"], run["last_at"])
        last["samples"] = [*last["samples"], *run["samples"]]
        last["lots"] = sorted({*last["lots"], *run["lots"]})
        last["peak"] = max((p for p in (last["peak"], run["peak"]) if p is not None), default=None)
    return out


def alarm_changes(samples: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Streamed samples to the runs of every tool, alarm code and day that they change."""
    gap = round(gap_minutes * 60_000_000)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        revision, held = state.get if state.exists else (0, [])
        runs = [r.asDict() for r in held]
        seen = {s for r in runs for s in r["samples"]}
        fresh = []
        for frame in frames:
            for at, sensor_id, lot_id, pressure in zip(frame["at"], frame["sensor_id"], frame["lot_id"], frame["pressure"]):
                if sensor_id not in seen:
                    seen.add(sensor_id)
                    fresh.append({"first_at": int(at), "last_at": int(at), "samples": [int(sensor_id)],
                                  "lots": [] if lot_id is None else [lot_id],
                                  "peak": None if pd.isna(pressure) else float(pressure)})
        if fresh:
            runs = join_runs(runs + fresh, gap)
            state.update((revision + 1, runs))
            yield pd.DataFrame([(*key, revision + 1, runs)], columns=[*KEYS, "revision", "runs"])

    return (alarm_samples(samples).groupBy(*KEYS)
            .applyInPandasWithState(update, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout))


def _time(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(_ZERO))


def alarm_episodes(changes: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Episodes from the stored changes of ``alarm_changes``; both need the same gap."""
    days = changes.groupBy(*KEYS).agg(F.max_by("runs", "revision").alias("runs"))
    order = Window.partitionBy("equipment_id", "alarm_code").orderBy("first_at")
    pause = F.col("first_at") - F.lag("last_at").over(order)
    begins = (F.coalesce(pause >= round(gap_minutes * 60_000_000), F.lit(True))).cast("int")
    return (days.select("equipment_id", "alarm_code", F.inline("runs"))
            .withColumn("begins", begins).withColumn("episode", F.sum("begins").over(order))
            .groupBy("equipment_id", "alarm_code", "episode")
            .agg(_time(F.min("first_at")).alias("first_at"), _time(F.max("last_at")).alias("last_at"),
                 F.sum(F.size("samples")).alias("sample_count"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("lots")))).cast("long").alias("lot_count"),
                 F.max("peak").alias("peak_filter_pressure"))
            .drop("episode"))
