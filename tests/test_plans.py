"""Physical plans: no cartesian or nested-loop joins anywhere, Python only
where payloads are searched, and scan filters pushed into Parquet."""

from __future__ import annotations

import pytest

from pinloom.plans import jobs

READ_ONLY = ["scan_requests", "url_point", "contains_join", "nearest_join", "area_triplets",
             "monthly_report", "window_progress", "overlapping_boundaries", "tag_report_groups",
             "unmatched_surveys", "text_point", "hierarchy_integrity_audit"]
NO_PYTHON = ["url_point", "area_triplets", "nearest_join", "window_progress", "text_point",
             "overlapping_boundaries", "session_point_quality"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_or_nested_loop(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", NO_PYTHON)
def test_python_only_for_payloads(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan


def test_scan_filters_are_pushed(spark, sf001):
    plan = _plan(jobs.scan_requests(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "In(api_type" in plan
