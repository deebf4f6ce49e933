"""Logged rows that a job reads in several places are parsed and located once."""

from __future__ import annotations

import pytest

from pinloom.operators import reports
from pinloom.plans import api, jobs
from pinloom.sources.tables import Tables
from tests.test_runs import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_payloads_are_parsed_once(spark, folder):
    t = Tables(spark, folder)
    for rows in (api.span_detail(t), api.loaded_rows(t), jobs.locate_distinct_points(spark, folder)):
        assert "_scan_payloads" not in _plan(rows) and rows.count() > 0


def test_unlocated_rows_are_filled_from_stored_ones(spark, folder):
    assert "_scan_payloads" not in _plan(jobs.resolve_unlocated_by_pincode(spark, folder))


def test_unlocated_rows_are_joined_to_areas_once(spark, folder):
    # `_rlat` is the key of that join.
    assert "_rlat" not in _plan(jobs.resolve_unlocated_by_pincode(spark, folder))


@pytest.mark.parametrize("name", ["top_pincodes_per_group", "monthly_report"])
def test_reports_count_stored_rows(spark, folder, monkeypatch, name):
    plans, keep = [], reports.computed_once
    monkeypatch.setattr(reports, "computed_once", lambda df: plans.append(_plan(df)) or keep(df))
    assert getattr(jobs, name)(spark, folder).count() > 0
    assert plans and not any("_scan_payloads" in plan for plan in plans)
