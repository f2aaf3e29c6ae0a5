"""Filter forecasts: cycles and ages against SQL, and worth against the training median."""

from __future__ import annotations

import pytest

from lotwise.operators.drift import drift_onsets
from lotwise.operators.filter_life import FilterLife
from lotwise.plans.filter_life import filter_life_forecast, sensor_drift_onsets
from lotwise.plans.filter_life_sql import SENSOR_DRIFT_ONSETS_SQL
from lotwise.sources.store import TableStore

from .conftest import assert_same_rows, duck_for

FILTER_AGES_SQL = """
WITH changes AS (
  SELECT DISTINCT equipment_id, maintenance_date AS opened_at FROM maintenance_history
  WHERE upper(trim(component)) = 'FILTER' AND replacement_flag = 1
), cycles AS (
  SELECT *, lead(opened_at) OVER (PARTITION BY equipment_id ORDER BY opened_at) AS closed_at,
    row_number() OVER (PARTITION BY equipment_id ORDER BY opened_at DESC) AS newest FROM changes
)
SELECT lot_id, l.equipment_id, start_time, CASE newest WHEN 1 THEN 'CURRENT' ELSE 'TEST' END AS split,
  epoch_us(start_time - opened_at) / 3.6e9 AS hours_since_replacement,
  epoch_us(closed_at - start_time) / 3.6e9 AS actual_remaining_hours
FROM lot_history l ASOF JOIN cycles c ON l.equipment_id = c.equipment_id AND l.start_time >= c.opened_at
WHERE newest <= 2"""


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_forecast_beats_the_median(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    got = filter_life_forecast(spark, base, out=str(tmp_path))
    assert_same_rows(got.drop("predicted_remaining_hours"), duck_for(base), FILTER_AGES_SQL)
    assert got.where("predicted_remaining_hours >= 0").count() == got.count()
    errors = TableStore(spark, str(tmp_path)).read("filter_life_errors", fmt="json").head()
    assert errors.test_rows == got.where("split = 'TEST'").count()
    assert errors.mean_absolute_error < 0.5 * errors.median_absolute_error


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_drift_onsets_match_fits_of_every_onset(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(sensor_drift_onsets(spark, base), duck_for(base), SENSOR_DRIFT_ONSETS_SQL, tol=1e-7)


def test_planted_drift_is_found(spark):
    rows = [("T", s, float(k), y) for k in range(30) for s, y in [
        ("drifts", 2.0 + 0.5 * max(k - 12, 0)), ("constant", 2.0), ("noisy", float(k % 2)), ("few", 1.0 * k)] if s != "few" or k < 9]
    points = spark.createDataFrame(rows, "equipment_id string, parameter_name string, day double, value double").selectExpr(
        "equipment_id", "timestamp_ntz'2026-01-01' as cycle_start", "parameter_name",
        "timestampadd(HOUR, cast(day * 24 as int), timestamp_ntz'2026-01-01') as start_time", "value")
    (found,) = drift_onsets(points).collect()
    assert (found.parameter_name, found.onset_at.day, found.lot_count) == ("drifts", 13, 30)
    assert (found.level, found.slope_per_day, found.explained_share) == pytest.approx((2.0, 0.5, 1.0))


def test_forecast_without_a_past(spark):
    schema = ("lot_id string, split string, hours_since_replacement double, actual_remaining_hours double, "
              "usual_hours_left double, filter_differential_pressure double, flow_rate double, motor_current double, "
              "vibration double")
    lots = spark.createDataFrame([("a", "CURRENT", 5.0, None, 90.0, 1.0, 1.0, 1.0, 1.0),
                                  ("b", "CURRENT", 5.0, None, None, 1.0, 1.0, 1.0, -1.0)], schema)
    nothing = FilterLife.fit(lots.limit(0)).predict(lots).collect()
    assert [r.predicted_remaining_hours for r in nothing] == [None, None]
    train = spark.createDataFrame([(f"t{k}", "TRAIN", float(k), 100.0 - k, None, 1.0, 1.0, 1.0, 1.0)
                                   for k in range(100)], schema)
    got = {r.lot_id: r.predicted_remaining_hours for r in FilterLife.fit(train).predict(lots).collect()}
    assert got["a"] == got["b"] > 55
