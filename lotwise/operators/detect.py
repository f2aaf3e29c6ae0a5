"""Rule-based grading of lots and the anomaly table.

Each gradable lot is unpivoted into one row per limited parameter, joined to
the (tiny, broadcast) limit table and graded by the limit's direction. The
unpivot and the broadcast join are narrow, so the anomaly table keeps the
``lot_id`` hash partitioning of the lot profile and the per-lot work that
follows (scores, ranks, severities) runs without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.grading import SEVERITY_ORDER, grade, level_of, ordinal, reference_value
from ..functions.numeric import round_half_up
from ..sources.schemas import SENSOR_COLUMNS

# The graded measurements of a lot profile, in the order they are reported.
MEASUREMENTS = [
    "yield_percent",
    "particle_count",
    "metal_contamination_ppb",
    "water_mark_count",
    "organic_residue_count",
    "pattern_collapse_count",
    *SENSOR_COLUMNS,
    "bath_age_hours",
    "diw_resistivity",
    "concentration_deviation_percent",
    "temperature_deviation",
]

RULE_METHOD = "RULE_BASED"

GRADE_COLUMNS = ["lot_id", "equipment_id", "parameter_group", "parameter_name", "value",
                 "reference_value", "severity"]

ANOMALY_COLUMNS = ["lot_id", "equipment_id", "detected_at", "anomaly_type", "parameter_name",
                   "measured_value", "reference_value", "severity", "detection_method", "message"]


def measurements_long(profile: DataFrame) -> DataFrame:
    """One row per lot and measurement: (lot_id, equipment_id, parameter_name, value)."""
    wide = profile.select("lot_id", "equipment_id",
                          *[F.col(m).cast("double").alias(m) for m in MEASUREMENTS])
    return wide.unpivot(["lot_id", "equipment_id"], MEASUREMENTS, "parameter_name", "value")


def measurement_grades(profile: DataFrame, limits: DataFrame) -> DataFrame:
    """Every measurement of every gradable lot with its severity and reference value.

    NaN is treated like a missing value: it gets no severity.
    """
    longf = measurements_long(profile)
    lim = limits
    j = longf.join(lim, "parameter_name")
    v = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    return j.select(
        "lot_id", "equipment_id", "parameter_group", "parameter_name", "value",
        reference_value().alias("reference_value"),
        grade(v).alias("severity"),
        "unit",
    )


def anomaly_message(name: Column, value: Column, unit: Column, severity: Column) -> Column:
    """One readable sentence per anomaly; the value is rounded half up to 2 decimals."""
    shown = F.format_string("%.2f", round_half_up(value, 2))
    lead = (
        F.when(severity == "CRITICAL", F.lit("Critical: "))
        .when(severity == "WARNING", F.lit("Warning: "))
        .otherwise(F.lit("Watch: "))
    )
    tail = (
        F.when(severity == "CRITICAL", F.lit(" is beyond the critical limit; act now."))
        .when(severity == "WARNING", F.lit(" is outside the warning limit; check soon."))
        .otherwise(F.lit(" is drifting from normal; keep watching."))
    )
    return F.concat(lead, name, F.lit(" at "), shown, F.lit(" "), F.coalesce(unit, F.lit("")), tail)


def detect_anomalies(grades: DataFrame, run_time: Column) -> DataFrame:
    """Non-normal graded measurements, stamped with the run time and a message."""
    ab = grades.where(F.col("severity").isin("WATCH", "WARNING", "CRITICAL"))
    return ab.select(
        "lot_id",
        "equipment_id",
        run_time.cast("timestamp_ntz").alias("detected_at"),
        F.col("parameter_group").alias("anomaly_type"),
        "parameter_name",
        F.col("value").alias("measured_value"),
        "reference_value",
        "severity",
        F.lit(RULE_METHOD).alias("detection_method"),
        anomaly_message(F.col("parameter_name"), F.col("value"), F.col("unit"),
                        F.col("severity")).alias("message"),
    )


def lot_severity(anomalies: DataFrame) -> DataFrame:
    """Worst severity and anomaly counts per abnormal lot."""
    o = ordinal("severity", SEVERITY_ORDER)
    agg = anomalies.groupBy("lot_id").agg(
        F.max(o).alias("_worst"),
        F.count("*").alias("anomaly_count"),
        F.count_if(F.col("severity") == "WATCH").alias("watch_count"),
        F.count_if(F.col("severity") == "WARNING").alias("warning_count"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_count"),
    )
    return agg.select(
        "lot_id",
        level_of(F.col("_worst"), SEVERITY_ORDER).alias("lot_severity"),
        "anomaly_count", "watch_count", "warning_count", "critical_count",
    )
