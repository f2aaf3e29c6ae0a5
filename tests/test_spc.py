"""Control-chart queries against reference SQL, plus properties of the approximate ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise.operators import spc as spc_ops
from lotwise.plans import spc, spc_sql
from lotwise.sources.schemas import SENSOR_COLUMNS
from lotwise.workspace import Workspace

from .conftest import assert_same_rows, duck_for

NAMES = ["spc_control_limits", "process_capability", "spc_violations", "fleet_capability",
         "capability_histogram", "moving_average", "period_comparison", "degradation_check",
         "peer_comparison", "run_rule_violations"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = getattr(spc, name)(spark, base)
    assert_same_rows(df, duck_for(base), getattr(spc_sql, name.upper() + "_SQL"), tol=1e-7)


def test_capability_worked_example(spark):
    limits = spark.createDataFrame(
        [("yield_percent", 96.0, 100.0)], "parameter_name string, spec_lsl double, spec_usl double")
    trend = spark.createDataFrame(
        [(f"L{i}", "T1", i, v, 1, 1.0, 1.0, 1.0, 1.0) for i, v in enumerate([97.0, 98.0, 99.0])],
        "lot_id string, equipment_id string, day int, yield_percent double, particle_count bigint, "
        "filter_differential_pressure double, flow_rate double, motor_current double, "
        "vibration double",
    ).withColumn("start_time", F.timestamp_seconds(F.col("day") * 3600).cast("timestamp_ntz"))
    ctrl = spc_ops.spc_control_limits(trend, limits, 60).collect()[0]
    assert (ctrl.n, ctrl.mean, ctrl.sigma, ctrl.lcl, ctrl.ucl) == (3, 98.0, 1.0, 95.0, 101.0)
    cap = spc_ops.process_capability(spc_ops.spc_control_limits(trend, limits, 60)).collect()[0]
    assert cap.cp == pytest.approx(0.6667, abs=1e-4) and cap.cpk == pytest.approx(0.6667, abs=1e-4)
    flat = trend.withColumn("yield_percent", F.lit(98.0))
    cap0 = spc_ops.process_capability(spc_ops.spc_control_limits(flat, limits, 60)).collect()[0]
    assert (cap0.cp, cap0.cpk, cap0.grade) == (0.0, 0.0, "NEEDS_IMPROVEMENT")


def test_quartiles_are_data_values_near_exact_rank(spark, small):
    got = {(r.equipment_id, r.parameter_name): r for r in spc.signal_quartiles(spark, small).collect()}
    ws = Workspace(spark, small)
    values = spc_ops.signal_values(ws.lot_trend, ws.limits).where("value IS NOT NULL")
    by_pair: dict = {}
    for r in values.select("equipment_id", "parameter_name", "value").collect():
        by_pair.setdefault((r.equipment_id, r.parameter_name), []).append(r.value)
    assert set(got) == set(by_pair)
    for key, vals in by_pair.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row.n == n and row.min == vals[0] and row.max == vals[-1]
        assert row.q1 <= row.median <= row.q3
        for q, est in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert est in vals
            exact = q * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert min(abs(r - exact) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_chunked_windows_match_unchunked(spark, small):
    trend = Workspace(spark, small).lot_trend
    whole = spc_ops.moving_average(trend).orderBy("lot_id").collect()
    pieces = spc_ops.moving_average(trend, chunk_rows=7).orderBy("lot_id").collect()
    assert whole == pieces


def test_run_rules_at_the_sixth_rise_and_across_chunks(spark):
    # made-up signal: six rising points, then a constant one on another tool
    limits = spark.createDataFrame(
        [("vibration", None, 9.0)], "parameter_name string, spec_lsl double, spec_usl double")
    rows = [(f"A{i}", "A", i, float(i)) for i in range(1, 7)] + [(f"B{i}", "B", i, 3.0) for i in range(1, 12)]
    trend = spark.createDataFrame(rows, "lot_id string, equipment_id string, day int, vibration double")
    trend = trend.withColumn("start_time", F.expr("cast(date_add(date'2024-01-01', day) as timestamp_ntz)"))
    for name in spc_ops.SPC_SIGNALS:
        if name != "vibration":
            trend = trend.withColumn(name, F.lit(None).cast("double"))
    for chunk in (None, 8):
        found = spc_ops.run_rule_violations(trend, limits, chunk_rows=chunk).collect()
        assert [(r.lot_id, r.rule, r.direction, r.value) for r in found] == [("A6", "TREND", "UP", 6.0)]


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_sensor_quartiles_of_merged_days(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    got = spc.sensor_period_quartiles(spark, base, out=str(tmp_path)).toPandas()
    sensors = ", ".join(SENSOR_COLUMNS)
    values = duck_for(base).sql(f"""
        UNPIVOT (SELECT equipment_id, strftime(measured_at, '%Y-%m') AS period, {sensors}
                 FROM (SELECT DISTINCT ON (sensor_id) * FROM sensor_history))
        ON {sensors} INTO NAME parameter_name VALUE value""").df()
    values = values[values.value.notna()]
    exact = {k: np.sort(v.to_numpy()) for k, v in pd.concat([values, values.assign(period="ALL")]).groupby(
        ["equipment_id", "parameter_name", "period"]).value}
    assert len(got) == len(exact)
    for r in got.itertuples():
        v = exact[r.equipment_id, r.parameter_name, r.period]
        assert (r.n, r.min, r.max) == (len(v), v[0], v[-1]) and r.min <= r.q1 <= r.median <= r.q3 <= r.max
        for value, rank in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            first, last = np.searchsorted(v, value) + 1, np.searchsorted(v, value, side="right")
            allowed = max(1, 0.01 * len(v))
            assert first <= last and first - allowed <= rank * len(v) <= last + allowed
