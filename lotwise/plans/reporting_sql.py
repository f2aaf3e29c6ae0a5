"""Reference SQL (DuckDB dialect) for the reporting queries, built on the diagnosis CTEs."""

from __future__ import annotations

from .diagnosis_sql import DIAGNOSIS_CTES

REPORTING_CTES = DIAGNOSIS_CTES + """,
cause_digest AS (
    SELECT lot_id, count(*) AS cause_count,
        max(CASE WHEN cause_rank = 1 THEN cause_name END) AS top_cause,
        max(CASE WHEN cause_rank = 1 THEN contribution_percent END) AS top_contribution_percent,
        max(CASE WHEN cause_rank = 1 THEN confidence_level END) AS top_confidence
    FROM causes GROUP BY lot_id
),
action_digest AS (
    SELECT lot_id, count(*) AS open_action_count,
        max(CASE WHEN action_rank = 1 THEN action_name END) AS top_action,
        max(CASE WHEN action_rank = 1 THEN priority END) AS top_priority
    FROM open_actions GROUP BY lot_id
),
summary AS (
    SELECT l.lot_id, l.equipment_id, l.start_time,
        floor(round(q.yield_percent * 100.0, 6) + 0.5) / 100.0 AS yield_percent,
        coalesce(s.lot_severity, 'NORMAL') AS lot_severity,
        coalesce(s.anomaly_count, 0) AS anomaly_count,
        coalesce(s.critical_count, 0) AS critical_count,
        coalesce(s.warning_count, 0) AS warning_count,
        coalesce(s.watch_count, 0) AS watch_count,
        coalesce(c.cause_count, 0) AS cause_count,
        coalesce(a.open_action_count, 0) AS open_action_count,
        c.top_cause, c.top_contribution_percent, c.top_confidence, a.top_action, a.top_priority
    FROM lot_history l
    JOIN cq q ON q.lot_id = l.lot_id
    LEFT JOIN severity s ON s.lot_id = l.lot_id
    LEFT JOIN cause_digest c ON c.lot_id = l.lot_id
    LEFT JOIN action_digest a ON a.lot_id = l.lot_id
),
rank1_any AS (
    SELECT lot_id, action_name, priority FROM actions WHERE action_rank = 1
    QUALIFY row_number() OVER (
        PARTITION BY lot_id
        ORDER BY CASE WHEN upper(trim(action_status)) = 'OPEN' THEN 1 ELSE 0 END DESC,
                 created_at DESC, action_id DESC) = 1
),
recent AS (
    SELECT s.lot_id, s.equipment_id, s.start_time, s.yield_percent, q.particle_count,
        s.anomaly_count, s.lot_severity, s.top_cause, r.action_name AS top_action,
        r.priority AS top_priority
    FROM (SELECT * FROM summary ORDER BY start_time DESC, lot_id DESC LIMIT 12) s
    LEFT JOIN cq q ON q.lot_id = s.lot_id
    LEFT JOIN rank1_any r ON r.lot_id = s.lot_id
),
focus AS (
    SELECT lot_id, equipment_id, lot_severity, yield_percent,
        coalesce(top_cause, 'No ranked cause') AS top_cause,
        coalesce(top_action, 'No recommended action') AS top_action,
        coalesce(top_priority, 'NONE') AS top_priority
    FROM recent
    ORDER BY CASE lot_severity WHEN 'CRITICAL' THEN 3 WHEN 'WARNING' THEN 2 WHEN 'WATCH' THEN 1
             ELSE 0 END DESC, start_time DESC, lot_id DESC
    LIMIT 1
),
anomaly_counts AS (SELECT lot_id, count(*) AS n FROM anomalies GROUP BY lot_id),
equipment_summary AS (
    SELECT p.equipment_id, count(*) AS lot_count,
        floor(round(avg(p.yield_percent) * 100.0, 6) + 0.5) / 100.0 AS avg_yield,
        floor(round(avg(p.particle_count) * 100.0, 6) + 0.5) / 100.0 AS avg_particles,
        floor(round(avg(p.flow_rate) * 100.0, 6) + 0.5) / 100.0 AS avg_flow,
        floor(round(avg(p.filter_differential_pressure) * 1000.0, 6) + 0.5) / 1000.0 AS avg_dp,
        floor(round(avg(p.vibration) * 1000.0, 6) + 0.5) / 1000.0 AS avg_vibration,
        count(*) FILTER (WHERE p.inspection_result = 'FAIL') AS fail_lots,
        count(*) FILTER (WHERE p.inspection_result = 'HOLD') AS hold_lots,
        count(*) FILTER (WHERE s.lot_severity = 'CRITICAL') AS critical_lots,
        coalesce(sum(a.n), 0) AS anomaly_count
    FROM profile p
    LEFT JOIN severity s ON s.lot_id = p.lot_id
    LEFT JOIN anomaly_counts a ON a.lot_id = p.lot_id
    GROUP BY p.equipment_id
),
worst AS (
    SELECT equipment_id, 5 * critical_lots + 3 * fail_lots + anomaly_count AS risk_score,
        critical_lots, fail_lots, anomaly_count
    FROM equipment_summary ORDER BY risk_score DESC, equipment_id LIMIT 1
),
kpis AS (
    SELECT count(DISTINCT s.lot_id) AS total_lots,
        count(DISTINCT CASE WHEN s.anomaly_count > 0 THEN s.lot_id END) AS abnormal_lots,
        count(DISTINCT CASE WHEN s.lot_severity = 'CRITICAL' THEN s.lot_id END) AS critical_lots,
        count(DISTINCT CASE WHEN nullif(upper(trim(q.inspection_result)), '') = 'FAIL'
                            THEN s.lot_id END) AS fail_lots,
        coalesce(floor(round(avg(q.yield_percent) * 100.0, 6) + 0.5) / 100.0, 0.0) AS avg_yield,
        coalesce(floor(round(avg(q.particle_count) * 100.0, 6) + 0.5) / 100.0, 0.0) AS avg_particles,
        (SELECT count(*) FROM open_actions) AS open_actions
    FROM summary s LEFT JOIN cq q ON q.lot_id = s.lot_id
),
kpis_final AS (
    SELECT total_lots, abnormal_lots, critical_lots, fail_lots, avg_yield, avg_particles,
        open_actions,
        CASE WHEN total_lots = 0 THEN 0.0
             ELSE floor(round(abnormal_lots / total_lots * 100.0 * 100.0, 6) + 0.5) / 100.0 END AS abnormal_rate,
        CASE WHEN critical_lots > 0 THEN 'CRITICAL' WHEN fail_lots > 0 THEN 'WARNING'
             WHEN abnormal_lots > 0 THEN 'WATCH' ELSE 'NORMAL' END AS overall_status
    FROM kpis
),
cause_league AS (
    SELECT cause_name, count(*) FILTER (WHERE cause_rank = 1) AS rank1_count,
        count(*) AS occurrences,
        floor(round(avg(contribution_percent) * 100.0, 6) + 0.5) / 100.0 AS avg_contribution,
        count(*) FILTER (WHERE confidence_level = 'HIGH') AS high_confidence_count
    FROM causes GROUP BY cause_name
)"""

LOT_ANALYSIS_SUMMARY_SQL = "WITH " + REPORTING_CTES + " SELECT * FROM summary"

RECENT_LOT_SUMMARY_SQL = "WITH " + REPORTING_CTES + " SELECT * FROM recent"

FOCUS_LOT_SQL = "WITH " + REPORTING_CTES + " SELECT * FROM focus"

ANALYSIS_CHAIN_CHECK_SQL = "WITH " + REPORTING_CTES + """,
per_lot AS (
    SELECT coalesce(a.lot_id, c.lot_id, o.lot_id) AS lot_id, a.lot_id IS NOT NULL AS has_anomaly,
        coalesce(c.n, 0) AS causes, c.top_share, coalesce(o.n, 0) AS open_n
    FROM (SELECT DISTINCT lot_id FROM anomalies) a
    FULL JOIN (SELECT lot_id, count(*) AS n,
                      max(CASE WHEN cause_rank = 1 THEN contribution_percent END) AS top_share
               FROM causes GROUP BY lot_id) c ON c.lot_id = a.lot_id
    FULL JOIN (SELECT lot_id, count(*) AS n FROM open_actions GROUP BY lot_id) o
      ON o.lot_id = coalesce(a.lot_id, c.lot_id)
),
counts AS (
    SELECT 'ANOMALY_NO_CAUSE' AS check_name, count(*) FILTER (WHERE has_anomaly AND causes = 0) AS n FROM per_lot
    UNION ALL SELECT 'CAUSE_NO_ACTION', count(*) FILTER (WHERE causes > 0 AND open_n = 0) FROM per_lot
    UNION ALL SELECT 'OVER_3_CAUSES', count(*) FILTER (WHERE causes > 3) FROM per_lot
    UNION ALL SELECT 'OVER_3_ACTIONS', count(*) FILTER (WHERE open_n > 3) FROM per_lot
    UNION ALL SELECT 'CONTRIBUTION_OUT_OF_RANGE',
        count(*) FILTER (WHERE top_share < 0 OR top_share > 100) FROM per_lot
)
SELECT check_name, CAST(n AS BIGINT) AS lot_count, n = 0 AS passed FROM counts"""

OVERALL_KPIS_SQL = "WITH " + REPORTING_CTES + " SELECT * FROM kpis_final"

EQUIPMENT_SUMMARY_SQL = "WITH " + REPORTING_CTES + " SELECT * FROM equipment_summary"

EQUIPMENT_AUDIT_SQL = "WITH " + REPORTING_CTES + """
SELECT l.equipment_id, count(*) AS lot_count,
    floor(round(avg(q.yield_percent) * 100.0, 6) + 0.5) / 100.0 AS avg_yield,
    floor(round(avg(q.particle_count) * 100.0, 6) + 0.5) / 100.0 AS avg_particles,
    count(*) FILTER (WHERE nullif(upper(trim(q.inspection_result)), '') = 'FAIL') AS fail_lots,
    count(*) FILTER (WHERE nullif(upper(trim(q.inspection_result)), '') = 'HOLD') AS hold_lots,
    count(*) FILTER (WHERE s.lot_severity = 'CRITICAL') AS critical_lots,
    count(*) FILTER (WHERE s.lot_severity = 'WARNING') AS warning_lots,
    coalesce(sum(a.n), 0) AS anomaly_count
FROM lot_history l JOIN cq q ON q.lot_id = l.lot_id
LEFT JOIN severity s ON s.lot_id = l.lot_id
LEFT JOIN anomaly_counts a ON a.lot_id = l.lot_id
GROUP BY l.equipment_id"""

EQUIPMENT_QUALITY_SQL = "WITH " + REPORTING_CTES + """
SELECT l.equipment_id, count(*) AS lot_count,
    floor(round(avg(q.yield_percent) * 100.0, 6) + 0.5) / 100.0 AS avg_yield,
    floor(round(avg(q.particle_count) * 100.0, 6) + 0.5) / 100.0 AS avg_particles,
    count(*) FILTER (WHERE nullif(upper(trim(q.inspection_result)), '') = 'FAIL') AS fail_lots
FROM lot_history l JOIN cq q ON q.lot_id = l.lot_id
GROUP BY l.equipment_id"""

ANOMALY_DISTRIBUTION_SQL = "WITH " + REPORTING_CTES + """
SELECT severity,
    CAST(CASE severity WHEN 'WATCH' THEN 1 WHEN 'WARNING' THEN 2 WHEN 'CRITICAL' THEN 3 END AS INTEGER)
        AS severity_order,
    count(*) AS anomaly_count
FROM anomalies GROUP BY severity ORDER BY severity_order DESC"""

ANOMALIES_BY_EQUIPMENT_SQL = "WITH " + REPORTING_CTES + """
SELECT equipment_id, count(*) AS anomaly_count, count(DISTINCT lot_id) AS abnormal_lots
FROM anomalies GROUP BY equipment_id ORDER BY anomaly_count DESC, equipment_id"""

PRIMARY_CAUSES_BY_EQUIPMENT_SQL = "WITH " + REPORTING_CTES + """
SELECT l.equipment_id, c.cause_name, count(*) AS lot_count
FROM causes c JOIN lot_history l ON l.lot_id = c.lot_id
WHERE c.cause_rank = 1
GROUP BY l.equipment_id, c.cause_name
ORDER BY l.equipment_id, lot_count DESC, c.cause_name"""

ACTIONS_BY_PRIORITY_SQL = "WITH " + REPORTING_CTES + """
SELECT nullif(upper(trim(priority)), '') AS priority,
    CAST(CASE nullif(upper(trim(priority)), '') WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2
         WHEN 'HIGH' THEN 3 WHEN 'URGENT' THEN 4 ELSE 0 END AS INTEGER) AS priority_order,
    count(*) AS action_count
FROM open_actions GROUP BY 1 ORDER BY priority_order DESC, priority"""

ANALYSIS_FUNNEL_SQL = "WITH " + REPORTING_CTES + """
SELECT count(*) AS total_lots,
    count(*) FILTER (WHERE lot_id IN (SELECT lot_id FROM anomalies)) AS lots_with_anomalies,
    count(*) FILTER (WHERE lot_id IN (SELECT lot_id FROM causes)) AS lots_with_causes,
    count(*) FILTER (WHERE lot_id IN (SELECT lot_id FROM open_actions)) AS lots_with_actions,
    count(*) FILTER (WHERE lot_severity = 'CRITICAL') AS critical_lots,
    count(*) FILTER (WHERE lot_severity = 'WARNING') AS warning_lots
FROM summary"""

WORST_EQUIPMENT_SQL = "WITH " + REPORTING_CTES + " SELECT * FROM worst"

TOP_ANOMALY_PARAMETERS_SQL = "WITH " + REPORTING_CTES + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, parameter_name) AS INTEGER) AS rank,
    parameter_name, count(*) AS anomaly_count,
    count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_count
FROM anomalies GROUP BY parameter_name ORDER BY rank LIMIT 5"""

TOP_ROOT_CAUSES_SQL = "WITH " + REPORTING_CTES + """
SELECT CAST(row_number() OVER (ORDER BY rank1_count DESC, occurrences DESC, avg_contribution DESC,
                                     cause_name) AS INTEGER) AS position,
    cause_name, rank1_count, occurrences, avg_contribution, high_confidence_count
FROM cause_league ORDER BY position"""

FREQUENT_CAUSES_SQL = "WITH " + REPORTING_CTES + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, avg_contribution DESC, cause_name)
            AS INTEGER) AS position, cause_name, occurrences, avg_contribution
FROM cause_league ORDER BY position LIMIT 10"""

TOP_ACTIONS_SQL = "WITH " + REPORTING_CTES + """,
g AS (
    SELECT action_name, target, responsible_department,
        count(*) FILTER (WHERE action_rank = 1) AS rank1_count,
        count(*) FILTER (WHERE priority = 'URGENT') AS urgent_count,
        count(*) FILTER (WHERE priority = 'HIGH') AS high_count,
        count(*) AS total_count
    FROM open_actions GROUP BY action_name, target, responsible_department
)
SELECT CAST(row_number() OVER (ORDER BY rank1_count DESC, urgent_count DESC, total_count DESC,
                                     action_name, target, responsible_department) AS INTEGER)
        AS position, *
FROM g ORDER BY position"""

FREQUENT_ACTIONS_SQL = "WITH " + REPORTING_CTES + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, action_name) AS INTEGER) AS position,
    action_name, count(*) AS action_count
FROM open_actions GROUP BY action_name ORDER BY position LIMIT 10"""

EXECUTIVE_BRIEF_SQL = "WITH " + REPORTING_CTES + """,
row0 AS (
    SELECT k.overall_status, k.total_lots, k.abnormal_rate,
        (SELECT equipment_id FROM worst) AS worst_equipment_id,
        (SELECT lot_id FROM focus) AS focus_lot_id,
        (SELECT lot_severity FROM focus) AS focus_severity,
        (SELECT top_cause FROM focus) AS focus_cause,
        (SELECT top_action FROM focus) AS focus_action
    FROM kpis_final k
)
SELECT *,
    'Fleet status is ' || overall_status || '. '
    || CASE WHEN worst_equipment_id IS NULL THEN 'No tool stands out. '
            ELSE 'Tool ' || worst_equipment_id || ' needs attention first. ' END
    || CASE WHEN focus_lot_id IS NULL THEN 'No recent lot to review.'
            ELSE 'Review lot ' || focus_lot_id || ' (' || coalesce(focus_severity, 'NORMAL')
                 || '): likely cause ' || coalesce(focus_cause, 'No ranked cause')
                 || ', next step ' || coalesce(focus_action, 'No recommended action') || '.' END
        AS conclusion
FROM row0"""

EQUIPMENT_SCOPE_SQL = """
SELECT l.equipment_id, count(*) AS lot_count,
    bool_or(m.equipment_id IS NOT NULL) AS in_master
FROM lot_history l
LEFT JOIN (SELECT DISTINCT equipment_id FROM equipment_master) m ON m.equipment_id = l.equipment_id
GROUP BY l.equipment_id ORDER BY l.equipment_id"""

LOT_TREND_SQL = "WITH " + REPORTING_CTES + """
SELECT l.lot_id, l.equipment_id, l.start_time, nullif(upper(trim(l.lot_status)), '') AS lot_status,
    q.yield_percent, q.particle_count, q.metal_contamination_ppb, q.water_mark_count,
    p.bath_age_hours, p.diw_resistivity, s.flow_rate, s.filter_differential_pressure,
    s.motor_current, s.vibration, coalesce(v.lot_severity, 'NORMAL') AS severity
FROM lot_history l
JOIN proc p ON p.lot_id = l.lot_id
JOIN cq q ON q.lot_id = l.lot_id
JOIN sensor_means s ON s.lot_id = l.lot_id
LEFT JOIN severity v ON v.lot_id = l.lot_id"""

EQUIPMENT_DRILLDOWN_SQL = "WITH " + REPORTING_CTES + """,
tool AS (
    SELECT equipment_id FROM lot_history GROUP BY equipment_id
    ORDER BY count(*) DESC, equipment_id LIMIT 1
),
lot_rows AS (
    SELECT 'LOT' AS section, lot_id, start_time, CAST(NULL AS BIGINT) AS rank,
        CAST(NULL AS VARCHAR) AS name
    FROM summary WHERE equipment_id = (SELECT equipment_id FROM tool)
    ORDER BY start_time DESC, lot_id DESC LIMIT 8
),
cause_rows AS (
    SELECT 'CAUSE' AS section, c.lot_id, l.start_time, c.cause_rank AS rank, c.cause_name AS name
    FROM causes c JOIN lot_history l ON l.lot_id = c.lot_id
    WHERE l.equipment_id = (SELECT equipment_id FROM tool)
    ORDER BY l.start_time DESC, c.cause_rank, c.lot_id DESC LIMIT 9
),
action_rows AS (
    SELECT 'ACTION' AS section, a.lot_id, l.start_time, a.action_rank AS rank, a.action_name AS name
    FROM open_actions a JOIN lot_history l ON l.lot_id = a.lot_id
    WHERE l.equipment_id = (SELECT equipment_id FROM tool)
    ORDER BY l.start_time DESC, a.action_rank, a.lot_id DESC LIMIT 9
)
SELECT * FROM lot_rows UNION ALL SELECT * FROM cause_rows UNION ALL SELECT * FROM action_rows"""
