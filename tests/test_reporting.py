"""Reporting marts against their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from lotwise.plans import reporting, reporting_sql

from .conftest import assert_same_rows, duck_for

NAMES = [
    "lot_analysis_summary", "recent_lot_summary", "focus_lot", "equipment_drilldown",
    "analysis_chain_check", "overall_kpis", "equipment_summary", "equipment_audit",
    "equipment_quality", "anomaly_distribution", "anomalies_by_equipment",
    "primary_causes_by_equipment", "actions_by_priority", "analysis_funnel", "worst_equipment",
    "top_anomaly_parameters", "top_root_causes", "frequent_causes", "top_actions",
    "frequent_actions", "executive_brief", "equipment_scope", "lot_trend",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = getattr(reporting, name)(spark, base)
    assert_same_rows(df, duck_for(base), getattr(reporting_sql, name.upper() + "_SQL"))


def test_recent_limit_must_be_positive(spark, small):
    with pytest.raises(ValueError):
        reporting.recent_lot_summary(spark, small, limit=0)


def test_recent_for_one_tool(spark, small):
    rows = reporting.recent_lot_summary(spark, small, limit=5, equipment_id="WCT-0101").collect()
    assert 0 < len(rows) <= 5
    assert {r.equipment_id for r in rows} == {"WCT-0101"}
    times = [r.start_time for r in rows]
    assert times == sorted(times, reverse=True)
