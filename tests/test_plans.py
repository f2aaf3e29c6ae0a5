"""Plan shape of the per-lot sensor aggregation: the sensor table is the largest input,
so its scan must read only the columns the means need and take lot filters at the source."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lotwise import workspace
from lotwise.operators import marts
from lotwise.operators.prepare import distinct_samples, sensor_lot_average
from lotwise.plans import reporting, spc
from lotwise.sources.tables import Tables


def _formatted(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _sensor_scan(plan: str) -> str:
    scans = re.findall(r"\(\d+\) Scan parquet[^\n]*\n(?:[^\n]+\n)*?ReadSchema: ([^\n]+)", plan)
    sensor = [s for s in scans if "filter_differential_pressure" in s]
    assert len(sensor) == 1, plan
    return sensor[0]


def test_sensor_means_prune_unused_columns(spark, small, capsys):
    sensors = Tables(spark, small)["sensor_history"]
    plan = _formatted(sensor_lot_average(distinct_samples(sensors)), capsys)
    schema = _sensor_scan(plan)
    assert "measured_at" not in schema and "alarm_code" not in schema
    assert "lot_id" in schema and "vibration" in schema


def test_lot_filter_reaches_the_sensor_scan(spark, small, capsys):
    sensors = Tables(spark, small)["sensor_history"]
    one_lot = sensors.select("lot_id").orderBy("lot_id").first()["lot_id"]
    means = sensor_lot_average(distinct_samples(sensors)).where(F.col("lot_id") == one_lot)
    plan = _formatted(means, capsys)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any(f"EqualTo(lot_id,{one_lot})" in p for p in pushed), plan
    assert means.count() == 1


def test_control_limits_are_lazy_and_read_no_grading(spark, small, capsys, monkeypatch):
    """Building the query starts no job; the newest lots are chosen before sensor values are averaged."""
    monkeypatch.setattr(workspace, "write_stage", lambda *_: pytest.fail("a stage was written"))
    spark.sparkContext.setJobGroup("lazy", "build only")
    found = spc.spc_control_limits(spark, small)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("lazy")
    plan = _formatted(found, capsys)
    assert "critical_min" not in plan and "recipe_master" not in plan
    assert "TakeOrderedAndProject" in plan


def test_league_of_a_tool_equals_the_league_of_its_lots(spark, small):
    ws = workspace.Workspace(spark, small)
    own = ws.table("lot_history").where("equipment_id = 'WCT-0107'").select("lot_id")
    causes = marts.top_root_causes(ws.causes.join(own, "lot_id", "left_semi")).collect()
    assert causes and reporting.top_root_causes(spark, small, "WCT-0107").collect() == causes
    actions = marts.top_actions(ws.open_actions.join(own, "lot_id", "left_semi")).collect()
    assert actions and reporting.top_actions(spark, small, "WCT-0107").collect() == actions
