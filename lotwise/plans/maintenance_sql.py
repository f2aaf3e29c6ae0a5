"""Reference SQL (DuckDB dialect) for the deterministic failure-risk queries.

The forest itself has no SQL statement; these cover the feature dataset, its
summaries and the evaluation and reporting queries that use the stand-in
score least(1, filter-pressure mean / 2.5).
"""

from __future__ import annotations

from .reporting_sql import REPORTING_CTES

_SIGNALS = ["filter_differential_pressure", "flow_rate", "motor_current", "vibration",
            "particle_count", "yield_percent"]
_W = "(PARTITION BY equipment_id ORDER BY start_time, lot_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"
_O = "(PARTITION BY equipment_id ORDER BY start_time, lot_id)"
_AHEAD = "(PARTITION BY equipment_id ORDER BY start_time, lot_id ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING)"


def _features(s: str) -> str:
    v = f"CAST({s} AS DOUBLE)"
    full = f"count({v}) OVER {_W} = 5"
    lags = [f"lag({v}, {k}) OVER {_O}" for k in (4, 3, 2, 1)]
    slope = f"(-2 * {lags[0]} - {lags[1]} + {lags[3]} + 2 * {v}) / 10.0"
    return ",\n        ".join([
        f"CASE WHEN {full} THEN avg({v}) OVER {_W} END AS {s}_mean_5",
        f"CASE WHEN {full} THEN stddev_samp({v}) OVER {_W} END AS {s}_std_5",
        f"CASE WHEN {full} THEN min({v}) OVER {_W} END AS {s}_min_5",
        f"CASE WHEN {full} THEN max({v}) OVER {_W} END AS {s}_max_5",
        f"CASE WHEN {full} THEN {slope} END AS {s}_slope_5",
        f"{v} - lag({v}, 1) OVER {_O} AS {s}_change_1",
    ])


_FEATURES = [f"{s}_{x}" for s in _SIGNALS
             for x in ["mean_5", "std_5", "min_5", "max_5", "slope_5", "change_1"]]

MAINTENANCE_CTES = REPORTING_CTES + """,
trend AS (
    SELECT l.lot_id, l.equipment_id, l.start_time, nullif(upper(trim(l.lot_status)), '') AS lot_status,
        q.yield_percent, q.particle_count, q.metal_contamination_ppb, q.water_mark_count,
        p.bath_age_hours, p.diw_resistivity, s.flow_rate, s.filter_differential_pressure,
        s.motor_current, s.vibration, coalesce(v.lot_severity, 'NORMAL') AS severity,
        CASE WHEN upper(coalesce(v.lot_severity, 'NORMAL')) IN ('WARNING', 'CRITICAL')
             THEN 1 ELSE 0 END AS current_failure
    FROM lot_history l
    JOIN proc p ON p.lot_id = l.lot_id
    JOIN cq q ON q.lot_id = l.lot_id
    JOIN sensor_means s ON s.lot_id = l.lot_id
    LEFT JOIN severity v ON v.lot_id = l.lot_id
),
numbered AS (
    SELECT *, row_number() OVER """ + _O + """ AS n FROM trend
),
featured AS (
    SELECT equipment_id, lot_id, start_time, lot_status, yield_percent, particle_count,
        metal_contamination_ppb, water_mark_count, bath_age_hours, diw_resistivity, flow_rate,
        filter_differential_pressure, motor_current, vibration, severity,
        current_failure::INTEGER AS current_failure,
        """ + ",\n        ".join(_features(s) for s in _SIGNALS) + """,
        coalesce(max(current_failure) OVER """ + _AHEAD + """, 0)::INTEGER AS failure_within_10_lots,
        (min(CASE WHEN current_failure = 1 THEN n END) OVER """ + _AHEAD + """ - n)::INTEGER
            AS remaining_lots_to_failure
    FROM numbered
),
dataset AS (
    SELECT * FROM featured WHERE """ + " AND ".join(
    f"{f} IS NOT NULL AND isfinite({f})" for f in _FEATURES) + """
),
latest AS (
    SELECT * FROM dataset
    QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY start_time DESC, lot_id DESC) = 1
),
stand_in AS (
    SELECT lot_id, failure_within_10_lots AS y,
        least(1.0, filter_differential_pressure_mean_5 / 2.5) AS p
    FROM dataset
),
ranking AS (
    SELECT equipment_id, lot_id, least(1.0, filter_differential_pressure_mean_5 / 2.5) AS p
    FROM latest
),
risk_rows AS (
    SELECT equipment_id, lot_id, p AS failure_probability,
        CASE WHEN p >= 0.8 THEN 'CRITICAL' WHEN p >= 0.6 THEN 'HIGH'
             WHEN p >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
    FROM ranking
)"""

MAINTENANCE_DATASET_SQL = "WITH " + MAINTENANCE_CTES + " SELECT * FROM dataset"

LATEST_FEATURE_ROWS_SQL = "WITH " + MAINTENANCE_CTES + " SELECT * FROM latest"

LABEL_SUMMARY_SQL = "WITH " + MAINTENANCE_CTES + """
SELECT equipment_id, count(*) AS rows,
    count(*) FILTER (WHERE failure_within_10_lots = 1) AS positive_rows,
    count(*) FILTER (WHERE failure_within_10_lots <> 1) AS negative_rows,
    (count(*) FILTER (WHERE failure_within_10_lots = 1))::DOUBLE / count(*) AS positive_rate,
    avg(CASE WHEN failure_within_10_lots = 1 THEN remaining_lots_to_failure END) AS mean_lots_to_failure
FROM dataset GROUP BY equipment_id"""

MODEL_METRICS_SQL = "WITH " + MAINTENANCE_CTES + """,
m AS (
    SELECT count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn,
        count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
        count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn,
        count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp,
        count(*) AS test_size
    FROM stand_in
)
SELECT tn, fp, fn, tp,
    coalesce((tp + tn)::DOUBLE / nullif(test_size, 0), 0) AS accuracy,
    coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
    test_size
FROM m"""

ROC_AUC_SQL = "WITH " + MAINTENANCE_CTES + """,
pos AS (SELECT p FROM stand_in WHERE y = 1),
neg AS (SELECT p FROM stand_in WHERE y <> 1),
pairs AS (
    SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS good
    FROM pos a, neg b
)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
    CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
         THEN (SELECT good FROM pairs) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg))
    END AS roc_auc"""

CLASSIFICATION_REPORT_SQL = "WITH " + MAINTENANCE_CTES + """,
c AS (
    SELECT CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS pred, y FROM stand_in
),
per_class AS (
    SELECT k::VARCHAR AS label,
        coalesce((count(*) FILTER (WHERE pred = k AND y = k))::DOUBLE
                 / nullif(count(*) FILTER (WHERE pred = k), 0), 0) AS precision,
        coalesce((count(*) FILTER (WHERE pred = k AND y = k))::DOUBLE
                 / nullif(count(*) FILTER (WHERE y = k), 0), 0) AS recall,
        count(*) FILTER (WHERE y = k) AS support
    FROM c, (VALUES (0), (1)) t(k) GROUP BY k
),
scored AS (
    SELECT label, precision, recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
    FROM per_class
)
SELECT label, precision, recall, f1, support::BIGINT AS support FROM scored
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM scored
UNION ALL
SELECT 'weighted avg',
    coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
    coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
    coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT
FROM scored"""

RISK_RANKING_SQL = "WITH " + MAINTENANCE_CTES + """
SELECT (row_number() OVER (ORDER BY CASE risk_level WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 3
        WHEN 'MEDIUM' THEN 2 ELSE 1 END DESC, failure_probability DESC, equipment_id))::INTEGER
        AS position,
    equipment_id, lot_id, failure_probability, risk_level
FROM risk_rows"""

RISK_KPIS_SQL = "WITH " + MAINTENANCE_CTES + """
SELECT count(*) AS equipment_count, max(failure_probability) AS max_probability,
    avg(failure_probability) AS mean_probability,
    count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical_count,
    count(*) FILTER (WHERE risk_level IN ('CRITICAL', 'HIGH')) AS critical_or_high_count
FROM risk_rows"""

RISK_MESSAGES_SQL = "WITH " + MAINTENANCE_CTES + """,
texts AS (
    SELECT equipment_id, risk_level,
        printf('%.1f', floor(round(failure_probability * 100.0 * 10, 6) + 0.5) / 10) || '%' AS percent_text
    FROM risk_rows
)
SELECT equipment_id, risk_level, percent_text,
    CASE risk_level WHEN 'CRITICAL' THEN 'INSPECT_NOW' WHEN 'HIGH' THEN 'CHECK_BEFORE_PRODUCTION'
         WHEN 'MEDIUM' THEN 'KEEP_WATCHING' ELSE 'LOW_RISK' END AS advice_code,
    CASE risk_level
        WHEN 'CRITICAL' THEN 'Inspect ' || equipment_id || ' now: failure risk ' || percent_text || '.'
        WHEN 'HIGH' THEN 'Check ' || equipment_id || ' before the next production run: failure risk '
                         || percent_text || '.'
        WHEN 'MEDIUM' THEN 'Keep watching ' || equipment_id || ': failure risk ' || percent_text || '.'
        ELSE equipment_id || ' is at low risk (' || percent_text || ').'
    END AS message
FROM texts"""
