"""Reference SQL (DuckDB dialect) for the data-quality queries."""

from __future__ import annotations

from .diagnosis_sql import DIAGNOSIS_CTES

_INPUTS = ["equipment_master", "recipe_master", "chemical_lot", "lot_history",
           "process_condition", "sensor_history", "quality_result", "maintenance_history",
           "action_recommendation", "process_limit", "cause_rule", "action_template"]

TABLE_COUNTS_SQL = "WITH " + DIAGNOSIS_CTES + """,
trend AS (
    SELECT l.lot_id FROM lot_history l
    JOIN proc p ON p.lot_id = l.lot_id
    JOIN cq q ON q.lot_id = l.lot_id
    JOIN sensor_means s ON s.lot_id = l.lot_id
),
counted AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, 1::BIGINT AS min_rows FROM {t}"
    for t in _INPUTS) + """
    UNION ALL SELECT 'anomaly_result', count(*)::BIGINT, NULL::BIGINT FROM anomalies
    UNION ALL SELECT 'root_cause_result', count(*)::BIGINT, NULL::BIGINT FROM causes
    UNION ALL SELECT 'lot_trend', count(*)::BIGINT, NULL::BIGINT FROM trend
)
SELECT table_name, row_count, min_rows, coalesce(row_count >= min_rows, true) AS passed
FROM counted"""


def _dup(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'DUPLICATE_KEY' AS rule, "
            f"(count(*) - count(DISTINCT {key}) - CASE WHEN count(*) > count({key}) THEN 1 ELSE 0 END)"
            f"::BIGINT AS violations FROM {table}")


def _null(table: str, col: str) -> str:
    return (f"SELECT '{table}', '{col}', 'NULL_REQUIRED', "
            f"count(*) FILTER (WHERE {col} IS NULL)::BIGINT FROM {table}")


def _enum(table: str, col: str, allowed: list[str]) -> str:
    vals = ", ".join(f"'{v}'" for v in allowed)
    return (f"SELECT '{table}', '{col}', 'BAD_ENUM', "
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({vals}))::BIGINT FROM {table}")


def _orphan(table: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{table}', '{col}', 'ORPHAN', count(*)::BIGINT FROM {table} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")


_SENSORS = ["pump_pressure", "flow_rate", "filter_differential_pressure", "nozzle_pressure",
            "motor_current", "vibration", "exhaust_pressure"]

CONSTRAINT_VIOLATIONS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join([
    _dup("lot_history", "lot_id"), _dup("process_condition", "lot_id"),
    _dup("quality_result", "lot_id"), _dup("sensor_history", "sensor_id"),
    _dup("chemical_lot", "chemical_lot_id"), _dup("equipment_master", "equipment_id"),
    _dup("recipe_master", "recipe_id"),
    _null("lot_history", "end_time"), *[_null("sensor_history", c) for c in _SENSORS],
    _enum("lot_history", "lot_status", ["PASS", "HOLD", "FAIL"]),
    _enum("quality_result", "inspection_result", ["PASS", "HOLD", "FAIL"]),
    _enum("equipment_master", "status", ["RUN", "IDLE", "PM", "DOWN"]),
    _enum("chemical_lot", "coa_result", ["PASS", "FAIL"]),
    _enum("maintenance_history", "maintenance_type",
          ["INSPECTION", "CLEANING", "REPAIR", "REPLACEMENT", "PM"]),
    _enum("action_recommendation", "action_status", ["OPEN", "IN_PROGRESS", "DONE"]),
    _enum("action_recommendation", "priority", ["LOW", "MEDIUM", "HIGH", "URGENT"]),
    _orphan("process_condition", "lot_id", "lot_history", "lot_id"),
    _orphan("quality_result", "lot_id", "lot_history", "lot_id"),
    _orphan("sensor_history", "lot_id", "lot_history", "lot_id"),
    _orphan("action_recommendation", "lot_id", "lot_history", "lot_id"),
    _orphan("lot_history", "equipment_id", "equipment_master", "equipment_id"),
    _orphan("lot_history", "recipe_id", "recipe_master", "recipe_id"),
    _orphan("lot_history", "chemical_lot_id", "chemical_lot", "chemical_lot_id"),
    _orphan("sensor_history", "equipment_id", "equipment_master", "equipment_id"),
    _orphan("maintenance_history", "equipment_id", "equipment_master", "equipment_id"),
]) + "\n) WHERE violations > 0"

INCOMPLETE_LOTS_SQL = """
SELECT lot_id, equipment_id, has_process, has_quality, has_samples FROM (
    SELECT l.lot_id, l.equipment_id,
        EXISTS (SELECT 1 FROM process_condition p WHERE p.lot_id = l.lot_id) AS has_process,
        EXISTS (SELECT 1 FROM quality_result q WHERE q.lot_id = l.lot_id) AS has_quality,
        EXISTS (SELECT 1 FROM sensor_history s WHERE s.lot_id = l.lot_id) AS has_samples
    FROM lot_history l
) WHERE NOT (has_process AND has_quality AND has_samples)"""

SAMPLE_COUNT_CHECK_SQL = """
SELECT l.lot_id, l.equipment_id, coalesce(s.samples, 0)::BIGINT AS samples
FROM lot_history l
LEFT JOIN (SELECT lot_id, count(DISTINCT sensor_id) AS samples FROM sensor_history GROUP BY lot_id) s
  ON s.lot_id = l.lot_id
WHERE coalesce(s.samples, 0) <> 6"""

VALUE_RANGE_CHECK_SQL = """
SELECT quality_id, lot_id, 'YIELD_RANGE' AS rule FROM quality_result
WHERE yield_percent IS NULL OR isnan(yield_percent) OR yield_percent < 85 OR yield_percent > 100
UNION ALL
SELECT quality_id, lot_id, 'NEGATIVE_DEFECT' FROM quality_result
WHERE particle_count < 0 OR water_mark_count < 0 OR organic_residue_count < 0
   OR pattern_collapse_count < 0 OR metal_contamination_ppb < 0
UNION ALL
SELECT quality_id, lot_id, 'BAD_RESULT' FROM quality_result
WHERE inspection_result IS NULL OR inspection_result NOT IN ('PASS', 'HOLD', 'FAIL')"""
