"""Declared schemas of the production tables.

Every table is read with an explicit schema so that a file with a drifting
column type fails at the scan instead of deep inside a job. Times are zoneless
(``TimestampNTZType``): the plant records local wall-clock time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, D, L, I, TS, DT = StringType(), DoubleType(), LongType(), IntegerType(), TimestampNTZType(), DateType()

SENSOR_COLUMNS = [
    "pump_pressure",
    "flow_rate",
    "filter_differential_pressure",
    "nozzle_pressure",
    "motor_current",
    "vibration",
    "exhaust_pressure",
]

SCHEMAS: dict[str, StructType] = {
    "equipment_master": _schema(
        ("equipment_id", S), ("equipment_name", S), ("equipment_type", S),
        ("location", S), ("install_date", DT), ("status", S),
    ),
    "recipe_master": _schema(
        ("recipe_id", S), ("recipe_name", S), ("chemical_type", S),
        ("target_concentration", D), ("target_bath_temperature", D),
        ("target_cleaning_time", D), ("target_rinse_time", D), ("target_drying_time", D),
        ("target_megasonic_power", D), ("target_spin_speed", D), ("target_diw_resistivity", D),
    ),
    "chemical_lot": _schema(
        ("chemical_lot_id", S), ("chemical_type", S), ("supplier", S),
        ("manufacture_date", DT), ("expiry_date", DT), ("purity", D),
        ("metal_contamination_ppb", D), ("particle_level", D), ("ph", D),
        ("conductivity", D), ("coa_result", S), ("updated_at", TS),
    ),
    "lot_history": _schema(
        ("lot_id", S), ("product_type", S), ("process_step", S), ("recipe_id", S),
        ("equipment_id", S), ("chemical_lot_id", S), ("start_time", TS),
        ("end_time", TS), ("lot_status", S),
    ),
    "process_condition": _schema(
        ("process_id", L), ("lot_id", S), ("chemical_concentration", D),
        ("bath_temperature", D), ("cleaning_time", D), ("rinse_time", D),
        ("drying_time", D), ("megasonic_power", D), ("spin_speed", D),
        ("diw_resistivity", D), ("bath_age_hours", D),
    ),
    "sensor_history": _schema(
        ("sensor_id", L), ("lot_id", S), ("equipment_id", S), ("measured_at", TS),
        *[(c, D) for c in SENSOR_COLUMNS],
        ("alarm_code", S),
    ),
    "quality_result": _schema(
        ("quality_id", L), ("lot_id", S), ("particle_count", L),
        ("metal_contamination_ppb", D), ("water_mark_count", L),
        ("organic_residue_count", L), ("pattern_collapse_count", L),
        ("yield_percent", D), ("inspection_result", S), ("inspected_at", TS),
    ),
    "maintenance_history": _schema(
        ("maintenance_id", L), ("equipment_id", S), ("maintenance_date", TS),
        ("component", S), ("maintenance_type", S), ("action_description", S),
        ("replacement_flag", I), ("usage_hours", D), ("remaining_life_hours", D),
        ("engineer_name", S),
    ),
    "action_recommendation": _schema(
        ("action_id", L), ("lot_id", S), ("action_rank", L), ("action_name", S),
        ("target", S), ("priority", S), ("expected_effect", S),
        ("responsible_department", S), ("action_status", S), ("created_at", TS),
    ),
    "process_limit": _schema(
        ("parameter_name", S), ("parameter_group", S), ("unit", S), ("direction", S),
        ("normal_min", D), ("normal_max", D), ("watch_min", D), ("watch_max", D),
        ("warning_min", D), ("warning_max", D), ("critical_min", D), ("critical_max", D),
        ("spec_lsl", D), ("spec_usl", D),
    ),
    "cause_rule": _schema(
        ("rule_id", L), ("cause_code", S), ("cause_order", I), ("rule_kind", S),
        ("parameter_name", S), ("other_parameter_name", S), ("weight", D), ("min_score", D),
    ),
    "action_template": _schema(
        ("template_id", S), ("cause_code", S), ("template_rank", I), ("action_name", S),
        ("target", S), ("base_priority", D), ("responsible_department", S),
        ("expected_effect", S),
    ),
}

# Output schema of the stored anomaly table (one row per lot, parameter and method).
ANOMALY_RESULT = _schema(
    ("lot_id", S), ("equipment_id", S), ("detected_at", TS), ("anomaly_type", S),
    ("parameter_name", S), ("measured_value", D), ("reference_value", D),
    ("severity", S), ("detection_method", S), ("message", S),
)

# Output schema of the stored cause table (one row per lot, rank and method).
ROOT_CAUSE_RESULT = _schema(
    ("lot_id", S), ("cause_rank", L), ("cause_name", S), ("score", D),
    ("contribution_percent", D), ("confidence_level", S), ("evidence", S),
    ("analysis_method", S),
)

PRODUCTION_TABLES = list(SCHEMAS)
