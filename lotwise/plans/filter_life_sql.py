"""Reference SQL (DuckDB dialect) for queries about filters."""

from __future__ import annotations

from .diagnosis_sql import SENSOR_LOT_AVERAGE_SQL

_SENSORS = ("pump_pressure, flow_rate, filter_differential_pressure, nozzle_pressure, motor_current, vibration, "
            "exhaust_pressure")

# every possible onset of every filter and sensor, each fitted anew
SENSOR_DRIFT_ONSETS_SQL = "WITH averages AS (" + SENSOR_LOT_AVERAGE_SQL + f"""),
changes AS (
    SELECT DISTINCT equipment_id, maintenance_date AS cycle_start FROM maintenance_history
    WHERE upper(trim(component)) = 'FILTER' AND replacement_flag = 1
),
levels AS (
    UNPIVOT (SELECT lot_id, {_SENSORS} FROM averages) ON {_SENSORS} INTO NAME parameter_name VALUE value
),
points AS (
    SELECT l.equipment_id, c.cycle_start, v.parameter_name, l.start_time, v.value
    FROM lot_history l ASOF JOIN changes c ON l.equipment_id = c.equipment_id AND l.start_time >= c.cycle_start
    JOIN levels v ON v.lot_id = l.lot_id WHERE isfinite(v.value)
),
fits AS (
    SELECT o.equipment_id, o.cycle_start, o.parameter_name, o.start_time AS onset_at, count(*) AS lot_count,
        regr_intercept(p.value, x) AS level, regr_slope(p.value, x) AS slope_per_day, regr_r2(p.value, x) AS explained_share
    FROM (SELECT DISTINCT equipment_id, cycle_start, parameter_name, start_time FROM points) o
    JOIN (SELECT * FROM points) p USING (equipment_id, cycle_start, parameter_name),
    LATERAL (SELECT greatest(epoch_us(p.start_time - o.start_time), 0) / 8.64e10 AS x)
    GROUP BY ALL
    HAVING count(*) FILTER (WHERE p.start_time > o.start_time) >= 5 AND count(*) >= 10 AND max(p.value) - min(p.value) > 1e-9
),
best AS (
    SELECT *, max(explained_share) OVER (PARTITION BY equipment_id, cycle_start, parameter_name) AS best FROM fits
)
SELECT equipment_id, cycle_start, parameter_name, onset_at, level, slope_per_day, explained_share, lot_count FROM best
WHERE best >= 0.5 AND explained_share >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY equipment_id, cycle_start, parameter_name ORDER BY onset_at) = 1"""
