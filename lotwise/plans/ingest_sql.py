"""Reference SQL (DuckDB dialect) for the loading-rule queries."""

from __future__ import annotations

SENSOR_ALARMS_SQL = """
WITH samples AS (SELECT DISTINCT ON (sensor_id) * FROM sensor_history),
coded AS (
    SELECT sensor_id, lot_id, equipment_id, measured_at,
        CASE WHEN NOT isnan(filter_differential_pressure) AND filter_differential_pressure >= 2.0
             THEN 'DP_HIGH' END AS derived_alarm,
        nullif(upper(trim(alarm_code)), '') AS recorded_alarm
    FROM samples
)
SELECT *, coalesce(derived_alarm = 'DP_HIGH', false) <> coalesce(recorded_alarm = 'DP_HIGH', false)
    AS mismatch
FROM coded"""

LOT_DISPOSITION_SQL = """
WITH cq AS (
    SELECT * FROM quality_result
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY inspected_at DESC, quality_id DESC) = 1
),
d AS (
    SELECT q.lot_id, q.yield_percent, q.particle_count,
        CASE WHEN q.yield_percent < 94 OR q.particle_count >= 25 THEN 'FAIL'
             WHEN q.yield_percent < 96 OR q.particle_count >= 18 THEN 'HOLD' ELSE 'PASS' END
            AS disposition,
        round_even(25.0 * (100.0 - q.yield_percent) / 100.0, 0)::BIGINT AS failed_wafers,
        nullif(upper(trim(q.inspection_result)), '') AS recorded_inspection,
        l.lot_status AS recorded_lot_status
    FROM cq q LEFT JOIN lot_history l ON l.lot_id = q.lot_id
)
SELECT lot_id, yield_percent, particle_count, disposition, failed_wafers, recorded_inspection,
    recorded_lot_status, disposition = recorded_inspection AS agrees
FROM d"""

UPSERT_MASTER_SQL = """
SELECT * FROM chemical_lot
QUALIFY row_number() OVER (PARTITION BY chemical_lot_id ORDER BY updated_at DESC) = 1"""

APPROVED_CHEMICALS_SQL = """
WITH cur AS (""" + UPSERT_MASTER_SQL + """),
best AS (
    SELECT chemical_type, max(chemical_lot_id) AS chemical_lot_id FROM cur
    WHERE coa_result = 'PASS' GROUP BY chemical_type
)
SELECT r.recipe_id, r.chemical_type, b.chemical_lot_id
FROM recipe_master r LEFT JOIN best b ON b.chemical_type = r.chemical_type"""

# alarm episodes: samples of a tool and alarm code less than 30 minutes apart
ALARM_EPISODES_SQL = """
WITH samples AS (
  SELECT DISTINCT ON (sensor_id) *, CASE WHEN isnan(filter_differential_pressure) THEN NULL
    ELSE filter_differential_pressure END AS pressure FROM sensor_history
), alarms AS (
  SELECT DISTINCT equipment_id, sensor_id, lot_id, measured_at, pressure,
    unnest([CASE WHEN pressure >= 2.0 THEN 'DP_HIGH' END, nullif(upper(trim(alarm_code)), '')]) AS alarm_code FROM samples
), begins AS (
  SELECT *, coalesce(measured_at - lag(measured_at) OVER w >= INTERVAL 30 MINUTE, true)::INT AS begins
  FROM alarms WHERE alarm_code IS NOT NULL
  WINDOW w AS (PARTITION BY equipment_id, alarm_code ORDER BY measured_at, sensor_id)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY equipment_id, alarm_code ORDER BY measured_at, sensor_id) AS episode FROM begins
)
SELECT equipment_id, alarm_code, min(measured_at) AS first_at, max(measured_at) AS last_at, count(*) AS sample_count,
  count(DISTINCT lot_id) AS lot_count, max(pressure) AS peak_filter_pressure
FROM numbered GROUP BY equipment_id, alarm_code, episode
"""
