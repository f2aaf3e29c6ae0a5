"""Data checks and loading rules: SQL parity, planted defects and rerun laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotwise.operators import ingest as ingest_ops
from lotwise.operators import quality
from lotwise.plans import checks, checks_sql, ingest, ingest_sql
from lotwise.sources.schemas import SCHEMAS

from .conftest import assert_same_rows, duck_for, rows_of_spark

CASES = [
    (checks, checks_sql, "table_counts"),
    (checks, checks_sql, "constraint_violations"),
    (checks, checks_sql, "incomplete_lots"),
    (checks, checks_sql, "sample_count_check"),
    (checks, checks_sql, "value_range_check"),
    (ingest, ingest_sql, "sensor_alarms"),
    (ingest, ingest_sql, "lot_disposition"),
    (ingest, ingest_sql, "upsert_master"),
    (ingest, ingest_sql, "approved_chemicals"),
]


@pytest.mark.parametrize("mod,sql,name", CASES, ids=[c[2] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, mod, sql, name):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(mod, name)(spark, base), duck_for(base),
                     getattr(sql, name.upper() + "_SQL"))


def test_planted_defects_are_found(spark):
    # made-up rows for the test: a repeated key, a bad code, an orphan, a negative count
    lots = spark.createDataFrame(
        [("L1", "T1", "R1", "C1", "PASS", 1), ("L1", "T1", "R1", "C1", "pass", None),
         ("L2", "TX", "R1", "C1", "HOLD", None)],
        "lot_id string, equipment_id string, recipe_id string, chemical_lot_id string, lot_status string, end_time int")
    tools = spark.createDataFrame([("T1",)], "equipment_id string")
    dup = quality.duplicate_keys(lots, "lot_history", "lot_id").first()
    assert dup.violations == 1
    bad = {(r.column_name, r.rule): r.violations for r in quality.bad_values(lots, "lot_history").collect()}
    assert bad == {("lot_status", "BAD_ENUM"): 1, ("end_time", "NULL_REQUIRED"): 2}
    orphan = quality.orphans(lots, "lot_history", "equipment_id", tools, "equipment_id").first()
    assert orphan.violations == 1
    q = spark.createDataFrame([(1, "L1", -1, 0, 0, 0, 0.1, 99.0, "PASS"), (2, "L2", 1, 0, 0, 0, 0.1, 100.4, "Hold ")],
                              "quality_id bigint, lot_id string, particle_count bigint, water_mark_count bigint, "
                              "organic_residue_count bigint, pattern_collapse_count bigint, "
                              "metal_contamination_ppb double, yield_percent double, inspection_result string")
    found = sorted((r.quality_id, r.rule) for r in quality.value_range_check(q).collect())
    assert found == [(1, "NEGATIVE_DEFECT"), (2, "BAD_RESULT"), (2, "YIELD_RANGE")]


def test_upsert_laws(spark, small):
    chem = spark.read.schema(SCHEMAS["chemical_lot"]).parquet(f"{small}/chemical_lot.parquet")
    once = ingest_ops.upsert(chem.limit(0), chem, "chemical_lot_id", ["updated_at"])
    twice = ingest_ops.upsert(once, chem, "chemical_lot_id", ["updated_at"])
    with_self = ingest_ops.upsert(once, once, "chemical_lot_id", ["updated_at"])
    shuffled = ingest_ops.upsert(chem.limit(0), chem.orderBy(F.rand(1)), "chemical_lot_id", ["updated_at"])
    expected = sorted(rows_of_spark(once))
    for other in (twice, with_self, shuffled):
        assert sorted(rows_of_spark(other)) == expected
    assert once.count() == chem.select("chemical_lot_id").distinct().count()


def test_replace_by_method_keeps_other_methods_and_clears_on_empty(spark):
    stored = spark.createDataFrame([("L1", "A"), ("L2", "B"), ("L3", "A")], "lot_id string, m string")
    fresh = spark.createDataFrame([("L9", "A")], "lot_id string, m string")
    got = sorted(tuple(r) for r in ingest_ops.replace_method_rows(stored, fresh, "m", "A").collect())
    assert got == [("L2", "B"), ("L9", "A")]
    cleared = ingest_ops.replace_method_rows(stored, fresh.limit(0), "m", "A").collect()
    assert [tuple(r) for r in cleared] == [("L2", "B")]


def test_ingest_counts_add_up_and_rerun_writes_same_tables(spark, odd, tmp_path):
    out = str(tmp_path / "warehouse")
    first = {r.table_name: r for r in ingest.ingest_production_tables(spark, odd, out).collect()}
    assert set(first) == set(ingest.FACT_TABLES)
    for r in first.values():
        assert r.rows_read == r.rows_written + r.rows_quarantined
    assert first["sensor_history"].rows_quarantined > 0
    second = {r.table_name: r for r in ingest.ingest_production_tables(spark, odd, out).collect()}
    assert first == second
    from lotwise.sources.store import TableStore
    store = TableStore(spark, out)
    assert store.versions("sensor_history") == [1, 2]
    a = spark.read.parquet(store.path("sensor_history", 1))
    b = spark.read.parquet(store.path("sensor_history", 2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    clean_lots = spark.read.parquet(store.current_path("lot_history"))
    assert clean_lots.where(~F.col("lot_status").isin("PASS", "HOLD", "FAIL")).count() == 0


def test_csv_round_trip_of_the_feature_dataset(spark, small, tmp_path):
    from lotwise.plans import maintenance
    from lotwise.sources.files import read_csv_table
    ds = maintenance.maintenance_dataset(spark, small)
    path = str(tmp_path / "dataset_csv")
    ds.write.option("header", True).csv(path)
    back = read_csv_table(spark, path, ds.schema, drop_bad_rows=True)
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(ds))


def test_csv_source_checks_columns_and_drops_unparsed_rows(spark, tmp_path):
    from lotwise.sources.files import read_csv_table
    path = tmp_path / "f.csv"
    # made-up file for the test: a byte-order mark and one value that is not a number
    path.write_text("﻿feature,importance\na,0.5\nb,not-a-number\n", encoding="utf-8")
    schema = spark.createDataFrame([], "feature string, importance double").schema
    rows = read_csv_table(spark, str(path), schema, drop_bad_rows=True).collect()
    assert [(r.feature, r.importance) for r in rows] == [("a", 0.5)]
    with pytest.raises(ValueError, match="rank"):
        read_csv_table(spark, str(path), schema, required=["feature", "rank"])
