"""Diagnosis queries against their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from lotwise.plans import diagnosis, diagnosis_sql

from .conftest import assert_same_rows, duck_for

CASES = [
    ("lot_profile", diagnosis_sql.LOT_PROFILE_SQL),
    ("sensor_lot_average", diagnosis_sql.SENSOR_LOT_AVERAGE_SQL),
    ("recipe_deviation", diagnosis_sql.RECIPE_DEVIATION_SQL),
    ("measurement_grades", diagnosis_sql.MEASUREMENT_GRADES_SQL),
    ("detect_anomalies", diagnosis_sql.DETECT_ANOMALIES_SQL),
    ("lot_severity", diagnosis_sql.LOT_SEVERITY_SQL),
    ("anomaly_patterns", diagnosis_sql.ANOMALY_PATTERNS_SQL),
    ("cause_scores", diagnosis_sql.CAUSE_SCORES_SQL),
    ("cause_evidence", diagnosis_sql.CAUSE_EVIDENCE_SQL),
    ("root_causes", diagnosis_sql.ROOT_CAUSES_SQL),
    ("action_candidates", diagnosis_sql.ACTION_CANDIDATES_SQL),
    ("recommended_actions", diagnosis_sql.RECOMMENDED_ACTIONS_SQL),
    ("refresh_open_actions", diagnosis_sql.REFRESH_OPEN_ACTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    df = getattr(diagnosis, name)(spark, base)
    assert_same_rows(df, duck_for(base), sql)
