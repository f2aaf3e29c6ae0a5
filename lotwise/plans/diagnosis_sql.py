"""Reference SQL (DuckDB dialect) for the diagnosis queries.

Each constant states, as one plain SQL query over the production tables
registered as views, what the Spark query of the same name returns. The tests
run both and compare. The SQL is written for clarity, not speed: windows over
whole tables and correlated lookups that the Spark plans avoid.
"""

from __future__ import annotations

# Lot-grain inputs: distinct samples, sensor means, current inspection,
# newest process row, and the wide lot profile.
LOT_GRAIN_CTES = """
samples AS (
    SELECT DISTINCT ON (sensor_id) * FROM sensor_history
),
tool_votes AS (
    SELECT lot_id, equipment_id,
           row_number() OVER (PARTITION BY lot_id ORDER BY count(*) DESC, equipment_id) AS k
    FROM samples GROUP BY lot_id, equipment_id
),
sensor_means AS (
    SELECT s.lot_id, any_value(t.equipment_id) AS equipment_id, count(*) AS samples,
        floor(avg(CASE WHEN isnan(pump_pressure) THEN NULL ELSE pump_pressure END) * 1e9 + 0.5) / 1e9 AS pump_pressure,
        floor(avg(CASE WHEN isnan(flow_rate) THEN NULL ELSE flow_rate END) * 1e9 + 0.5) / 1e9 AS flow_rate,
        floor(avg(CASE WHEN isnan(filter_differential_pressure) THEN NULL
                 ELSE filter_differential_pressure END) * 1e9 + 0.5) / 1e9 AS filter_differential_pressure,
        floor(avg(CASE WHEN isnan(nozzle_pressure) THEN NULL ELSE nozzle_pressure END) * 1e9 + 0.5) / 1e9 AS nozzle_pressure,
        floor(avg(CASE WHEN isnan(motor_current) THEN NULL ELSE motor_current END) * 1e9 + 0.5) / 1e9 AS motor_current,
        floor(avg(CASE WHEN isnan(vibration) THEN NULL ELSE vibration END) * 1e9 + 0.5) / 1e9 AS vibration,
        floor(avg(CASE WHEN isnan(exhaust_pressure) THEN NULL ELSE exhaust_pressure END) * 1e9 + 0.5) / 1e9 AS exhaust_pressure
    FROM samples s JOIN tool_votes t ON t.lot_id = s.lot_id AND t.k = 1
    GROUP BY s.lot_id
),
cq AS (
    SELECT * FROM quality_result
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY inspected_at DESC, quality_id DESC) = 1
),
proc AS (
    SELECT * FROM process_condition
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY process_id DESC) = 1
),
profile AS (
    SELECT l.lot_id, l.equipment_id, l.recipe_id, l.start_time,
        q.yield_percent, q.particle_count, q.metal_contamination_ppb, q.water_mark_count,
        q.organic_residue_count, q.pattern_collapse_count,
        nullif(upper(trim(q.inspection_result)), '') AS inspection_result,
        p.bath_age_hours, p.diw_resistivity,
        CASE WHEN r.target_concentration = 0 THEN 0.0
             ELSE abs(p.chemical_concentration - r.target_concentration) / r.target_concentration * 100.0
        END AS concentration_deviation_percent,
        abs(p.bath_temperature - r.target_bath_temperature) AS temperature_deviation,
        s.pump_pressure, s.flow_rate, s.filter_differential_pressure, s.nozzle_pressure,
        s.motor_current, s.vibration, s.exhaust_pressure
    FROM lot_history l
    JOIN proc p ON p.lot_id = l.lot_id
    JOIN cq q ON q.lot_id = l.lot_id
    JOIN sensor_means s ON s.lot_id = l.lot_id
    JOIN recipe_master r ON r.recipe_id = l.recipe_id
)"""

# Grading, anomalies and lot severity. The run time defaults to the latest inspection.
DETECTION_CTES = LOT_GRAIN_CTES + """,
wide AS (
    SELECT lot_id, equipment_id,
        CAST(yield_percent AS DOUBLE) AS yield_percent,
        CAST(particle_count AS DOUBLE) AS particle_count,
        CAST(metal_contamination_ppb AS DOUBLE) AS metal_contamination_ppb,
        CAST(water_mark_count AS DOUBLE) AS water_mark_count,
        CAST(organic_residue_count AS DOUBLE) AS organic_residue_count,
        CAST(pattern_collapse_count AS DOUBLE) AS pattern_collapse_count,
        pump_pressure, flow_rate, filter_differential_pressure, nozzle_pressure,
        motor_current, vibration, exhaust_pressure, bath_age_hours, diw_resistivity,
        concentration_deviation_percent, temperature_deviation
    FROM profile
),
long AS (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR parameter_name IN (
        yield_percent, particle_count, metal_contamination_ppb, water_mark_count,
        organic_residue_count, pattern_collapse_count, pump_pressure, flow_rate,
        filter_differential_pressure, nozzle_pressure, motor_current, vibration,
        exhaust_pressure, bath_age_hours, diw_resistivity, concentration_deviation_percent,
        temperature_deviation))
),
grades AS (
    SELECT m.lot_id, m.equipment_id, l.parameter_group, m.parameter_name, m.value, l.unit,
        CASE WHEN upper(l.direction) = 'LOWER' THEN l.normal_max
             WHEN upper(l.direction) = 'HIGHER' THEN l.normal_min
             ELSE (l.normal_min + l.normal_max) / 2.0 END AS reference_value,
        CASE WHEN m.value IS NULL OR isnan(m.value) THEN NULL
             WHEN upper(l.direction) = 'LOWER' THEN
                CASE WHEN m.value >= l.critical_min OR m.value > l.warning_max THEN 'CRITICAL'
                     WHEN m.value <= l.normal_max THEN 'NORMAL'
                     WHEN m.value <= l.watch_max THEN 'WATCH'
                     ELSE 'WARNING' END
             WHEN upper(l.direction) = 'HIGHER' THEN
                CASE WHEN m.value < coalesce(l.critical_max, l.critical_min) THEN 'CRITICAL'
                     WHEN m.value < l.warning_min OR m.value < l.watch_min THEN 'WARNING'
                     WHEN m.value < l.normal_min THEN 'WATCH'
                     ELSE 'NORMAL' END
             ELSE
                CASE WHEN m.value >= l.normal_min AND m.value <= l.normal_max THEN 'NORMAL'
                     WHEN m.value >= l.warning_min AND m.value <= l.warning_max THEN 'WARNING'
                     WHEN m.value < l.critical_min OR m.value > l.critical_max THEN 'CRITICAL'
                     ELSE 'WATCH' END
        END AS severity
    FROM long m JOIN process_limit l ON l.parameter_name = m.parameter_name
),
run AS (SELECT max(inspected_at) AS run_time FROM quality_result),
anomalies AS (
    SELECT g.lot_id, g.equipment_id, run.run_time AS detected_at, g.parameter_group AS anomaly_type,
        g.parameter_name, g.value AS measured_value, g.reference_value, g.severity,
        'RULE_BASED' AS detection_method,
        CASE g.severity WHEN 'CRITICAL' THEN 'Critical: ' WHEN 'WARNING' THEN 'Warning: '
             ELSE 'Watch: ' END
        || g.parameter_name || ' at ' || printf('%.2f', floor(round(g.value * 100.0, 6) + 0.5) / 100.0)
        || ' ' || coalesce(g.unit, '')
        || CASE g.severity WHEN 'CRITICAL' THEN ' is beyond the critical limit; act now.'
                WHEN 'WARNING' THEN ' is outside the warning limit; check soon.'
                ELSE ' is drifting from normal; keep watching.' END AS message
    FROM grades g, run
    WHERE g.severity IN ('WATCH', 'WARNING', 'CRITICAL')
),
severity AS (
    SELECT lot_id,
        CASE max(CASE severity WHEN 'WATCH' THEN 1 WHEN 'WARNING' THEN 2 WHEN 'CRITICAL' THEN 3 END)
             WHEN 1 THEN 'WATCH' WHEN 2 THEN 'WARNING' WHEN 3 THEN 'CRITICAL' END AS lot_severity,
        count(*) AS anomaly_count,
        count(*) FILTER (WHERE severity = 'WATCH') AS watch_count,
        count(*) FILTER (WHERE severity = 'WARNING') AS warning_count,
        count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_count
    FROM anomalies GROUP BY lot_id
)"""

# Cause scores with evidence, the ranked causes, action candidates, new
# actions and the refreshed action table.
DIAGNOSIS_CTES = DETECTION_CTES + """,
weight_hits AS (
    SELECT a.lot_id, r.cause_code, r.cause_order, r.min_score, a.parameter_name, a.measured_value,
        a.severity, r.weight * CASE a.severity WHEN 'WATCH' THEN 1.0::DOUBLE
            WHEN 'WARNING' THEN 2.0::DOUBLE WHEN 'CRITICAL' THEN 3.0::DOUBLE END AS points
    FROM anomalies a JOIN cause_rule r
      ON upper(r.rule_kind) = 'WEIGHT' AND r.parameter_name = a.parameter_name
),
bonus_hits AS (
    SELECT a.lot_id, r.cause_code, r.rule_id, r.weight,
        printf('%s+%s bonus +%s', r.parameter_name, r.other_parameter_name,
               CAST(r.weight AS VARCHAR)) AS note
    FROM anomalies a
    JOIN cause_rule r ON upper(r.rule_kind) = 'BONUS' AND r.parameter_name = a.parameter_name
    JOIN anomalies b ON b.lot_id = a.lot_id AND b.parameter_name = r.other_parameter_name
),
bonus AS (
    SELECT lot_id, cause_code, sum(weight) AS bonus_score,
           string_agg(note, '; ' ORDER BY rule_id) AS bonus_notes
    FROM bonus_hits GROUP BY lot_id, cause_code
),
scores AS (
    SELECT w.lot_id, w.cause_code, CAST(any_value(w.cause_order) AS INTEGER) AS cause_order,
        sum(w.points) AS base_score,
        coalesce(any_value(b.bonus_score), 0.0) AS bonus_score,
        sum(w.points) + coalesce(any_value(b.bonus_score), 0.0) AS score,
        count(*) AS matched_parameters,
        any_value(w.min_score) AS min_score,
        string_agg(w.parameter_name || '=' || printf('%.2f', floor(round(w.measured_value * 100.0, 6) + 0.5) / 100.0)
                   || '(' || w.severity || ')', '; '
                   ORDER BY CASE w.severity WHEN 'CRITICAL' THEN 3 WHEN 'WARNING' THEN 2 ELSE 1 END DESC,
                            w.parameter_name) AS evidence_items,
        any_value(b.bonus_notes) AS bonus_notes
    FROM weight_hits w LEFT JOIN bonus b ON b.lot_id = w.lot_id AND b.cause_code = w.cause_code
    GROUP BY w.lot_id, w.cause_code
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY score DESC, cause_order, cause_code)
              AS cause_rank
    FROM scores WHERE score >= min_score
),
causes AS (
    SELECT lot_id, cause_rank, cause_code AS cause_name, score,
        floor(round(score / sum(score) OVER (PARTITION BY lot_id) * 100.0 * 100.0, 6) + 0.5) / 100.0
            AS contribution_percent,
        CASE WHEN score >= 18 AND matched_parameters >= 3 THEN 'HIGH'
             WHEN score >= 9 AND matched_parameters >= 2 THEN 'MEDIUM' ELSE 'LOW' END
            AS confidence_level,
        CASE WHEN bonus_notes IS NULL THEN evidence_items
             ELSE evidence_items || '; ' || bonus_notes END AS evidence,
        'RULE_BASED_RCA' AS analysis_method
    FROM ranked WHERE cause_rank <= 3
),
candidates_raw AS (
    SELECT c.lot_id, c.cause_rank, c.cause_name, t.template_rank, t.action_name, t.target,
        t.responsible_department, t.expected_effect, coalesce(s.lot_severity, 'WATCH') AS lot_sev,
        floor(round(t.base_priority
              * CASE c.confidence_level WHEN 'HIGH' THEN 1.2::DOUBLE WHEN 'MEDIUM' THEN 1.0::DOUBLE
                     ELSE 0.8::DOUBLE END
              * CASE c.cause_rank WHEN 1 THEN 1.0::DOUBLE WHEN 2 THEN 0.85::DOUBLE
                     WHEN 3 THEN 0.7::DOUBLE ELSE 0.6::DOUBLE END
              * CASE coalesce(s.lot_severity, 'WATCH') WHEN 'CRITICAL' THEN 1.25::DOUBLE
                     WHEN 'WARNING' THEN 1.1::DOUBLE ELSE 1.0::DOUBLE END
              * (0.7::DOUBLE + greatest(c.contribution_percent / 100.0::DOUBLE, 0.1::DOUBLE))
              * 100.0, 6) + 0.5) / 100.0 AS action_score
    FROM causes c
    JOIN action_template t ON t.cause_code = c.cause_name
    LEFT JOIN severity s ON s.lot_id = c.lot_id
),
candidates AS (
    SELECT lot_id, cause_rank, cause_name, CAST(template_rank AS INTEGER) AS template_rank,
        action_name, target, responsible_department, expected_effect, action_score,
        CASE WHEN action_score >= 95 OR (action_score >= 85 AND lot_sev = 'CRITICAL') THEN 'URGENT'
             WHEN action_score >= 70 THEN 'HIGH' WHEN action_score >= 45 THEN 'MEDIUM'
             ELSE 'LOW' END AS priority
    FROM candidates_raw
),
best_per_name AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY lot_id, action_name
                               ORDER BY action_score DESC, cause_rank, template_rank) = 1
),
new_actions AS (
    SELECT lot_id, action_rank, action_name, target, priority, expected_effect,
        responsible_department, action_score, 'OPEN' AS action_status, run.run_time AS created_at
    FROM (SELECT *, row_number() OVER (PARTITION BY lot_id
                                       ORDER BY action_score DESC, cause_rank, template_rank)
                    AS action_rank
          FROM best_per_name) x, run
    WHERE action_rank <= 3
),
actions AS (
    SELECT action_id, lot_id, action_rank, action_name, target, priority, expected_effect,
        responsible_department, action_status, created_at
    FROM action_recommendation
    WHERE upper(trim(action_status)) <> 'OPEN' OR action_status IS NULL
    UNION ALL
    SELECT (SELECT coalesce(max(action_id), 0) FROM action_recommendation
            WHERE coalesce(upper(trim(action_status)), '') <> 'OPEN')
               + row_number() OVER (ORDER BY substr(md5(lot_id), 1, 3), lot_id, action_rank) AS action_id,
        lot_id, action_rank, action_name, target, priority, expected_effect,
        responsible_department, action_status, created_at
    FROM new_actions
),
open_actions AS (
    SELECT * FROM actions WHERE upper(trim(action_status)) = 'OPEN'
)"""

LOT_PROFILE_SQL = "WITH " + LOT_GRAIN_CTES + " SELECT * FROM profile"

SENSOR_LOT_AVERAGE_SQL = "WITH " + LOT_GRAIN_CTES + " SELECT * FROM sensor_means"

RECIPE_DEVIATION_SQL = """
SELECT p.process_id, p.lot_id, l.recipe_id,
    CASE WHEN r.target_concentration = 0 THEN 0.0
         ELSE abs(p.chemical_concentration - r.target_concentration) / r.target_concentration * 100.0
    END AS concentration_deviation_percent,
    abs(p.bath_temperature - r.target_bath_temperature) AS temperature_deviation
FROM process_condition p
JOIN lot_history l ON l.lot_id = p.lot_id
JOIN recipe_master r ON r.recipe_id = l.recipe_id
"""

MEASUREMENT_GRADES_SQL = "WITH " + DETECTION_CTES + """
SELECT lot_id, equipment_id, parameter_group, parameter_name, value, reference_value, severity
FROM grades"""

DETECT_ANOMALIES_SQL = "WITH " + DETECTION_CTES + " SELECT * FROM anomalies"

LOT_SEVERITY_SQL = "WITH " + DETECTION_CTES + " SELECT * FROM severity"

CAUSE_SCORES_SQL = "WITH " + DIAGNOSIS_CTES + """
SELECT lot_id, cause_code, cause_order, base_score, bonus_score, score, matched_parameters, min_score
FROM scores"""

CAUSE_EVIDENCE_SQL = "WITH " + DIAGNOSIS_CTES + """
SELECT lot_id, cause_code, evidence_items, bonus_notes FROM scores"""

ROOT_CAUSES_SQL = "WITH " + DIAGNOSIS_CTES + " SELECT * FROM causes"

ACTION_CANDIDATES_SQL = "WITH " + DIAGNOSIS_CTES + " SELECT * FROM candidates"

RECOMMENDED_ACTIONS_SQL = "WITH " + DIAGNOSIS_CTES + " SELECT * FROM new_actions"

REFRESH_OPEN_ACTIONS_SQL = "WITH " + DIAGNOSIS_CTES + " SELECT * FROM actions"

# sets of parameters as the bits of a number, compared with the bits of every lot
ANOMALY_PATTERNS_SQL = "WITH anomalies AS (" + DETECT_ANOMALIES_SQL + "), profiles AS (" + LOT_PROFILE_SQL + """),
names AS (SELECT parameter_name, row_number() OVER (ORDER BY parameter_name) - 1 AS place
          FROM (SELECT DISTINCT parameter_name FROM anomalies)),
total AS (SELECT count(*) AS lots FROM profiles),
marks AS (SELECT mark, count(*) AS lots FROM (
    SELECT lot_id, sum(1 << place) AS mark FROM anomalies JOIN names USING (parameter_name) GROUP BY lot_id) GROUP BY mark),
single AS (SELECT place, parameter_name, sum(m.lots) / any_value(t.lots) AS support
           FROM names, marks m, total t WHERE m.mark & (1 << place) > 0 GROUP BY ALL),
sets AS (
    SELECT s.mark, sum(m.lots) AS lot_count FROM range(1, 1 << (SELECT count(*) FROM names)) s(mark)
    JOIN marks m ON m.mark & s.mark = s.mark WHERE bit_count(s.mark) > 1
    GROUP BY s.mark HAVING sum(m.lots) >= 0.01 * (SELECT lots FROM total)),
members AS (SELECT s.mark, s.lot_count, i.parameter_name, i.support FROM sets s JOIN single i ON s.mark & (1 << i.place) > 0)
SELECT string_agg(parameter_name, ', ' ORDER BY parameter_name) AS parameters, count(*)::INT AS parameter_count,
    any_value(lot_count)::BIGINT AS lot_count, any_value(lot_count) / any_value(t.lots) AS support,
    any_value(lot_count) / any_value(t.lots) / product(support) AS lift,
    coalesce((SELECT bool_or(list_contains(list(m.parameter_name), r.parameter_name)
                             AND list_contains(list(m.parameter_name), r.other_parameter_name))
              FROM cause_rule r WHERE r.rule_kind = 'BONUS'), false) AS has_bonus
FROM members m, total t GROUP BY mark"""
