"""Reference SQL (DuckDB dialect) for the tracing queries."""

from __future__ import annotations

from .ingest_sql import LOT_DISPOSITION_SQL, UPSERT_MASTER_SQL

CHEMICAL_RECALL_TRACE_SQL = "WITH cur AS (" + UPSERT_MASTER_SQL + """),
lots AS (
    SELECT l.lot_id, l.equipment_id, l.start_time, l.chemical_lot_id, c.supplier,
        (SELECT arg_max(struct_pack(r := h.coa_result), h.updated_at) FROM chemical_lot h
         WHERE h.chemical_lot_id = l.chemical_lot_id AND h.updated_at <= l.start_time).r AS coa_at_start,
        c.coa_result AS coa_now,
        coalesce(CAST(l.start_time AS DATE) > c.expiry_date, false) AS expired_at_start
    FROM lot_history l LEFT JOIN cur c ON c.chemical_lot_id = l.chemical_lot_id
)
SELECT *, coalesce(coa_at_start = 'PASS', false) AND coa_now IS DISTINCT FROM 'PASS' AS recalled
FROM lots WHERE coa_now IS DISTINCT FROM 'PASS' OR expired_at_start"""

FAILURE_COMMONALITY_SQL = "WITH cur AS (" + UPSERT_MASTER_SQL + "), disp AS (" + LOT_DISPOSITION_SQL + """),
judged AS (
    SELECT l.*, c.supplier, d.disposition = 'FAIL' AS failed
    FROM lot_history l JOIN disp d ON d.lot_id = l.lot_id
    LEFT JOIN cur c ON c.chemical_lot_id = l.chemical_lot_id
),
long AS (
    SELECT failed, unnest(['equipment_id', 'recipe_id', 'product_type', 'process_step',
                           'chemical_lot_id', 'supplier']) AS factor,
        unnest([equipment_id, recipe_id, product_type, process_step, chemical_lot_id, supplier]) AS value
    FROM judged
),
v AS (
    SELECT factor, value, count(*) AS lots, count(*) FILTER (WHERE failed) AS failed_lots
    FROM long WHERE value IS NOT NULL GROUP BY ALL
),
t AS (
    SELECT *, sum(lots) OVER (PARTITION BY factor) AS n, sum(failed_lots) OVER (PARTITION BY factor) AS f
    FROM v
),
z AS (
    SELECT factor, value, lots, failed_lots, failed_lots / lots AS fail_rate,
        CASE WHEN n > lots THEN (f - failed_lots) / (n - lots) END AS other_fail_rate,
        CASE WHEN n = lots THEN NULL WHEN f = 0 OR f = n THEN 0
             ELSE round((failed_lots / lots - (f - failed_lots) / (n - lots))
                        / sqrt(f / n * (1 - f / n) * (1 / lots + 1 / (n - lots))), 6) END AS z_score
    FROM t
)
SELECT row_number() OVER (ORDER BY z_score DESC NULLS LAST, factor, value)::INT AS position, * FROM z"""

MAINTENANCE_EVENTS_SQL = """
WITH lots AS (
    SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY start_time, lot_id) AS pos
    FROM lot_history
),
work AS (
    SELECT *, coalesce(replacement_flag = 1, false) AS replaced,
        coalesce(replacement_flag = 1 AND upper(trim(component)) = 'FILTER', false) AS new_filter
    FROM maintenance_history
),
counted AS (
    SELECT w.maintenance_id, w.equipment_id, any_value(w.replaced) AS replaced, min(l.pos) AS pos
    FROM work w JOIN lots l ON l.equipment_id = w.equipment_id AND l.start_time >= w.maintenance_date
    GROUP BY w.maintenance_id, w.equipment_id
),
per_lot AS (
    SELECT equipment_id, pos, count(*) AS work_count, count(*) FILTER (WHERE replaced) AS replacement_count
    FROM counted GROUP BY ALL
),
age AS (
    SELECT l.lot_id, max(w.maintenance_date) AS worked_at,
        max(w.maintenance_date) FILTER (WHERE w.new_filter) AS filter_at
    FROM lots l JOIN work w ON w.equipment_id = l.equipment_id AND w.maintenance_date <= l.start_time
    GROUP BY l.lot_id
),
since AS (
    SELECT l.lot_id, count(e.lot_id) AS n
    FROM lots l JOIN age a ON a.lot_id = l.lot_id AND a.filter_at IS NOT NULL
    LEFT JOIN lots e ON e.equipment_id = l.equipment_id AND e.pos < l.pos AND e.start_time >= a.filter_at
    GROUP BY l.lot_id
)
SELECT l.lot_id, l.equipment_id, l.start_time, coalesce(p.work_count, 0) AS work_count,
    coalesce(p.replacement_count, 0) AS replacement_count,
    date_diff('microsecond', a.worked_at, l.start_time) / 3.6e9 AS hours_since_maintenance,
    date_diff('microsecond', a.filter_at, l.start_time) / 3.6e9 AS hours_since_filter_replacement,
    s.n AS lots_since_filter_replacement
FROM lots l LEFT JOIN per_lot p ON p.equipment_id = l.equipment_id AND p.pos = l.pos
LEFT JOIN age a ON a.lot_id = l.lot_id LEFT JOIN since s ON s.lot_id = l.lot_id"""

_FACTOR_LIST = ", ".join(f"{{'factor': '{f}', 'value': {f}}}" for f in (
    "equipment_id", "recipe_id", "product_type", "process_step", "chemical_lot_id", "supplier"))

ADJUSTED_FAILURE_FACTORS_SQL = "WITH cur AS (" + UPSERT_MASTER_SQL + "), disp AS (" + LOT_DISPOSITION_SQL + f"""),
judged AS (
    SELECT l.lot_id, d.disposition = 'FAIL' AS failed, [{_FACTOR_LIST}] AS factors
    FROM lot_history l JOIN disp d ON d.lot_id = l.lot_id
    LEFT JOIN (SELECT chemical_lot_id AS batch, supplier FROM cur) c ON c.batch = l.chemical_lot_id
),
long AS (SELECT lot_id, failed, unnest(factors, recursive := true) FROM judged),
known AS (SELECT * FROM long WHERE value IS NOT NULL),
pairs AS (
    SELECT a.failed, a.factor, a.value, b.factor AS adjusted_for, b.value AS stratum
    FROM known a JOIN known b ON a.lot_id = b.lot_id AND a.factor <> b.factor
),
cells AS (
    SELECT factor, value, adjusted_for, stratum, count(*) FILTER (WHERE failed) AS a, count(*) FILTER (WHERE NOT failed) AS b
    FROM pairs GROUP BY ALL
),
tables AS (
    SELECT *, sum(a) OVER g - a AS c, sum(b) OVER g - b AS d, sum(a + b) OVER g AS n FROM cells
    WINDOW g AS (PARTITION BY factor, adjusted_for, stratum)
),
compared AS (
    SELECT factor, value, adjusted_for, sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
        round(sum(a - (a + b) * (a + c) / n)
              / nullif(sqrt(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))) FILTER (WHERE n > 1)), 0), 6) AS z_score
    FROM tables GROUP BY ALL
),
least AS (
    SELECT * FROM compared
    QUALIFY row_number() OVER (PARTITION BY factor, value ORDER BY z_score NULLS LAST, adjusted_for) = 1
)
SELECT row_number() OVER (ORDER BY z_score DESC NULLS LAST, factor, value)::INT AS position,
    factor, value, adjusted_for, odds_ratio, z_score
FROM least"""
