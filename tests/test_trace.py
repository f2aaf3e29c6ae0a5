"""Tracing queries against reference SQL."""

from __future__ import annotations

import pytest

from lotwise.plans import trace, trace_sql

from .conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("name", ["chemical_recall_trace", "failure_commonality", "adjusted_failure_factors",
                                  "maintenance_events"])
@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(trace, name)(spark, base), duck_for(base),
                     getattr(trace_sql, name.upper() + "_SQL"), tol=1e-6)
