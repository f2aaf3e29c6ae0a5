"""Reference SQL (DuckDB dialect) for the control-chart queries."""

from __future__ import annotations

from .reporting_sql import LOT_TREND_SQL, REPORTING_CTES

SPC_CTES = REPORTING_CTES + """,
trend AS (
    SELECT l.lot_id, l.equipment_id, l.start_time, nullif(upper(trim(l.lot_status)), '') AS lot_status,
        q.yield_percent, q.particle_count, q.metal_contamination_ppb, q.water_mark_count,
        p.bath_age_hours, p.diw_resistivity, s.flow_rate, s.filter_differential_pressure,
        s.motor_current, s.vibration, coalesce(v.lot_severity, 'NORMAL') AS severity
    FROM lot_history l
    JOIN proc p ON p.lot_id = l.lot_id
    JOIN cq q ON q.lot_id = l.lot_id
    JOIN sensor_means s ON s.lot_id = l.lot_id
    LEFT JOIN severity v ON v.lot_id = l.lot_id
),
spec AS (
    SELECT parameter_name, spec_lsl, spec_usl FROM process_limit
    WHERE spec_lsl IS NOT NULL OR spec_usl IS NOT NULL
),
signal_long AS (
    SELECT * FROM (
        SELECT lot_id, equipment_id, start_time,
            CAST(yield_percent AS DOUBLE) AS yield_percent,
            CAST(particle_count AS DOUBLE) AS particle_count,
            filter_differential_pressure, flow_rate, motor_current, vibration
        FROM trend
    ) UNPIVOT INCLUDE NULLS (value FOR parameter_name IN (yield_percent, particle_count,
        filter_differential_pressure, flow_rate, motor_current, vibration))
),
signals AS (
    SELECT s.*, p.spec_lsl, p.spec_usl FROM signal_long s JOIN spec p USING (parameter_name)
),
window_lots AS (
    SELECT lot_id FROM trend ORDER BY start_time DESC, lot_id DESC LIMIT 60
),
window_values AS (
    SELECT * FROM signals WHERE lot_id IN (SELECT lot_id FROM window_lots)
),
window_stats AS (
    SELECT parameter_name, count(value) AS n, avg(value) AS mean,
        CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sigma,
        any_value(spec_lsl) AS spec_lsl, any_value(spec_usl) AS spec_usl
    FROM window_values GROUP BY parameter_name
),
control AS (
    SELECT s.parameter_name, s.n, s.mean, s.sigma, s.mean - 3.0 * s.sigma AS lcl,
        s.mean + 3.0 * s.sigma AS ucl, s.spec_lsl, s.spec_usl,
        (SELECT count(*) FROM window_values v WHERE v.parameter_name = s.parameter_name
           AND (v.value < v.spec_lsl OR v.value > v.spec_usl)) AS out_of_spec,
        (SELECT count(*) FROM window_values v WHERE v.parameter_name = s.parameter_name
           AND (v.value < s.mean - 3.0 * s.sigma OR v.value > s.mean + 3.0 * s.sigma))
            AS out_of_control
    FROM window_stats s
),
tool_stats AS (
    SELECT equipment_id, parameter_name, count(value) AS n, avg(value) AS mean,
        CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sigma,
        any_value(spec_lsl) AS spec_lsl, any_value(spec_usl) AS spec_usl,
        count(*) FILTER (WHERE value < spec_lsl OR value > spec_usl) AS out_of_spec
    FROM signals GROUP BY equipment_id, parameter_name
),
tool_cap AS (
    SELECT *,
        CASE WHEN sigma IS NULL THEN NULL WHEN sigma = 0 THEN 0.0
             ELSE (spec_usl - spec_lsl) / (6.0 * sigma) END AS cp,
        CASE WHEN sigma IS NULL THEN NULL WHEN sigma = 0 THEN 0.0
             ELSE least(spec_usl - mean, mean - spec_lsl) / (3.0 * sigma) END AS cpk
    FROM tool_stats
),
positions AS (
    SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY start_time, lot_id) AS pos,
        count(*) OVER (PARTITION BY equipment_id) AS n_lots
    FROM trend
)"""

GRADE = """CASE WHEN cpk >= 1.67 THEN 'EXCELLENT' WHEN cpk >= 1.33 THEN 'CAPABLE'
                WHEN cpk >= 1.0 THEN 'MARGINAL' ELSE 'NEEDS_IMPROVEMENT' END"""

SPC_CONTROL_LIMITS_SQL = "WITH " + SPC_CTES + " SELECT * FROM control"

PROCESS_CAPABILITY_SQL = "WITH " + SPC_CTES + """,
cap AS (
    SELECT parameter_name, mean, sigma,
        CASE WHEN sigma IS NULL THEN NULL WHEN sigma = 0 THEN 0.0
             ELSE (spec_usl - spec_lsl) / (6.0 * sigma) END AS cp,
        CASE WHEN sigma IS NULL THEN NULL WHEN sigma = 0 THEN 0.0
             ELSE least(spec_usl - mean, mean - spec_lsl) / (3.0 * sigma) END AS cpk
    FROM control
)
SELECT parameter_name, mean, sigma, cp, cpk, """ + GRADE + """ AS grade,
    coalesce(cp - cpk >= 0.2, false) AS off_centre
FROM cap"""

SPC_VIOLATIONS_SQL = "WITH " + SPC_CTES + """
SELECT v.lot_id, v.equipment_id, v.start_time, v.parameter_name, v.value,
    CASE WHEN v.value < v.spec_lsl OR v.value > v.spec_usl THEN 'OUT_OF_SPEC'
         ELSE 'OUT_OF_CONTROL' END AS violation
FROM window_values v JOIN control c USING (parameter_name)
WHERE v.value < v.spec_lsl OR v.value > v.spec_usl OR v.value < c.lcl OR v.value > c.ucl"""

FLEET_CAPABILITY_SQL = "WITH " + SPC_CTES + """
SELECT equipment_id, parameter_name, n, mean, sigma, cp, cpk, """ + GRADE + """ AS grade,
    out_of_spec,
    CAST(row_number() OVER (PARTITION BY parameter_name ORDER BY cpk DESC NULLS LAST, equipment_id)
         AS INTEGER) AS capability_rank
FROM tool_cap"""

CAPABILITY_HISTOGRAM_SQL = "WITH " + SPC_CTES + """,
rng AS (
    SELECT equipment_id, parameter_name, min(value) AS lo, max(value) AS hi,
        (max(value) - min(value)) / 20.0 AS width
    FROM signals WHERE value IS NOT NULL GROUP BY equipment_id, parameter_name
),
binned AS (
    SELECT s.equipment_id, s.parameter_name,
        CAST(CASE WHEN r.width = 0 THEN 1
                  ELSE least(floor((s.value - r.lo) / r.width) + 1, 20) END AS INTEGER) AS bin
    FROM signals s JOIN rng r USING (equipment_id, parameter_name)
    WHERE s.value IS NOT NULL
),
counts AS (SELECT equipment_id, parameter_name, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT r.equipment_id, r.parameter_name, CAST(g.bin AS INTEGER) AS bin,
    r.lo + (g.bin - 1) * r.width AS bin_low, r.lo + g.bin * r.width AS bin_high,
    coalesce(c.n, 0) AS lot_count
FROM rng r CROSS JOIN range(1, 21) g(bin)
LEFT JOIN counts c ON c.equipment_id = r.equipment_id AND c.parameter_name = r.parameter_name
    AND c.bin = g.bin"""

MOVING_AVERAGE_SQL = "WITH " + SPC_CTES + """
SELECT lot_id, equipment_id, start_time,
    avg(yield_percent) OVER w AS yield_percent_ma5,
    avg(CAST(particle_count AS DOUBLE)) OVER w AS particle_count_ma5,
    avg(filter_differential_pressure) OVER w AS filter_differential_pressure_ma5,
    avg(flow_rate) OVER w AS flow_rate_ma5,
    avg(motor_current) OVER w AS motor_current_ma5,
    avg(vibration) OVER w AS vibration_ma5
FROM trend
WINDOW w AS (PARTITION BY equipment_id ORDER BY start_time, lot_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

PERIOD_COMPARISON_SQL = "WITH " + SPC_CTES + """,
marked AS (SELECT *, n_lots - pos + 1 AS rev FROM positions),
g AS (
    SELECT equipment_id,
        count(*) FILTER (WHERE rev <= 10) AS recent_lots,
        count(*) FILTER (WHERE rev > 10 AND rev <= 20) AS earlier_lots,
        avg(yield_percent) FILTER (WHERE rev <= 10) AS ry,
        avg(yield_percent) FILTER (WHERE rev > 10 AND rev <= 20) AS ey,
        avg(particle_count) FILTER (WHERE rev <= 10) AS rp,
        avg(particle_count) FILTER (WHERE rev > 10 AND rev <= 20) AS ep,
        avg(filter_differential_pressure) FILTER (WHERE rev <= 10) AS rd,
        avg(filter_differential_pressure) FILTER (WHERE rev > 10 AND rev <= 20) AS ed,
        max(filter_differential_pressure) FILTER (WHERE rev = 1) AS last_dp,
        max(filter_differential_pressure) FILTER (WHERE rev = least(n_lots, 10)) AS first_dp
    FROM marked GROUP BY equipment_id
)
SELECT equipment_id, recent_lots, earlier_lots,
    CASE WHEN earlier_lots = 0 OR ey IS NULL OR ey = 0 THEN 0.0 ELSE ry - ey END AS yield_diff,
    CASE WHEN earlier_lots = 0 OR ep IS NULL OR ep = 0 THEN 0.0 ELSE (rp - ep) / ep * 100.0 END
        AS particle_change_pct,
    CASE WHEN earlier_lots = 0 OR ed IS NULL OR ed = 0 THEN 0.0 ELSE (rd - ed) / ed * 100.0 END
        AS dp_change_pct,
    CASE WHEN last_dp IS NULL OR first_dp IS NULL THEN 'FLAT' WHEN last_dp > first_dp THEN 'UP'
         WHEN last_dp < first_dp THEN 'DOWN' ELSE 'FLAT' END AS dp_direction
FROM g"""

DEGRADATION_CHECK_SQL = "WITH " + SPC_CTES + """,
g AS (
    SELECT equipment_id, count(*) AS lot_count,
        avg(filter_differential_pressure) FILTER (WHERE pos <= 20) AS early_dp,
        avg(filter_differential_pressure) FILTER (WHERE n_lots - pos + 1 <= 10) AS recent_dp
    FROM positions WHERE n_lots >= 30 GROUP BY equipment_id
)
SELECT equipment_id, lot_count, early_dp, recent_dp, recent_dp - early_dp AS increase,
    coalesce(recent_dp - early_dp > 0.20, false) AS degraded
FROM g"""

PEER_COMPARISON_SQL = "WITH " + SPC_CTES + """,
m AS (SELECT equipment_id, avg(particle_count) AS mean_particles FROM trend GROUP BY equipment_id)
SELECT a.equipment_id, a.mean_particles,
    (SELECT avg(b.mean_particles) FROM m b WHERE b.equipment_id <> a.equipment_id) AS peer_mean,
    coalesce(a.mean_particles > (SELECT avg(b.mean_particles) FROM m b
                                 WHERE b.equipment_id <> a.equipment_id), false) AS above_peers
FROM m a"""

RUN_RULE_VIOLATIONS_SQL = "WITH trend AS (" + LOT_TREND_SQL + """),
points AS (
    SELECT u.* FROM (
        SELECT lot_id, equipment_id, start_time,
            unnest(['yield_percent', 'particle_count', 'filter_differential_pressure', 'flow_rate',
                    'motor_current', 'vibration']) AS parameter_name,
            unnest([yield_percent, particle_count::DOUBLE, filter_differential_pressure, flow_rate,
                    motor_current, vibration]) AS value
        FROM trend) u
    JOIN process_limit p ON p.parameter_name = u.parameter_name
        AND (p.spec_lsl IS NOT NULL OR p.spec_usl IS NOT NULL)
    WHERE isfinite(value)
),
far AS (
    SELECT *, value - avg(value) OVER tool AS d, stddev_samp(value) OVER tool AS sigma,
        value - lag(value) OVER seq AS step, row_number() OVER seq AS n
    FROM points
    WINDOW tool AS (PARTITION BY equipment_id, parameter_name),
        seq AS (PARTITION BY equipment_id, parameter_name ORDER BY start_time, lot_id)
),
runs AS (
    SELECT *, min(d) OVER w7 AS low, max(d) OVER w7 AS high, min(step) OVER w5 AS least,
        max(step) OVER w5 AS most, avg(d) OVER w8 AS shift
    FROM far
    WINDOW w5 AS (PARTITION BY equipment_id, parameter_name ORDER BY n ROWS 4 PRECEDING),
        w7 AS (PARTITION BY equipment_id, parameter_name ORDER BY n ROWS 6 PRECEDING),
        w8 AS (PARTITION BY equipment_id, parameter_name ORDER BY n ROWS 7 PRECEDING)
),
broken AS (
    SELECT *, 'SAME_SIDE' AS rule, CASE WHEN low > 1e-9 THEN 'UP' ELSE 'DOWN' END AS direction
    FROM runs WHERE n >= 7 AND (low > 1e-9 OR high < -1e-9)
    UNION ALL SELECT *, 'TREND', CASE WHEN least > 1e-9 THEN 'UP' ELSE 'DOWN' END
    FROM runs WHERE n >= 6 AND (least > 1e-9 OR most < -1e-9)
    UNION ALL SELECT *, 'MEAN_SHIFT', CASE WHEN shift > 0 THEN 'UP' ELSE 'DOWN' END
    FROM runs WHERE n >= 8 AND abs(shift) > 1.5 * sigma + 1e-9
)
SELECT lot_id, equipment_id, start_time, parameter_name, rule, direction, value FROM broken"""
