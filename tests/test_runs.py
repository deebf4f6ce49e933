"""Loads that keep a ledger, on small tables made up for the tests: what they write, what a
failure leaves behind, and that repeating them changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pinloom import config
from pinloom.plans import runs
from pinloom.sources.tables import Tables

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)
START = config.ANCHOR
SQUARE = "POLYGON((77 12, 78 12, 78 13, 77 13, 77 12))"


def wall(i):
    """The start of window i by the ledger's clock."""
    return dt.datetime(2026, 1, 17) + 3 * i * DAY


@pytest.fixture()
def folder(spark, tmp_path):
    """Six windows of logs: in each a located call, one in no area, one that failed and one without
    a point; submissions go on for two months after the logs."""
    path = str(tmp_path / "tables")

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")

    calls = ["?lat=12.5&lng=77.5", "?lat=20.5&lng=80.5", "?q=1", "?q=2"]
    times = [START + 3 * i * DAY + DAY for i in range(6)]
    put("request_logs", [(10 * i + k, f"r{10 * i + k}", "/v3/geocode.json", "v3", 7, None, "/v3/geocode.json" + q, None, t, "200")
                         for i, t in enumerate(times) for k, q in enumerate(calls)],
        "id long, requestid string, api_type string, api_version string, bunit_id long, tenant_id string, path string, "
        "query_string string, created_at timestamp, status string")
    put("response_logs", [(f"r{10 * i + 2}", '{"status": "failed"}', t) for i, t in enumerate(times)], "requestid string, data string, created_at timestamp")
    put("session_activities", [], "id long, session_id string, api_type string, path string, query_string string, "
                                  "searched_latitude double, searched_longitude double, created_at timestamp, status string")
    put("submissions", [(i, "at 12.250000, 77.250000", 1, START + 20 * i * DAY) for i in range(4)],
        "id long, content string, survey_id long, server_created_at timestamp")
    put("surveys", [(1, "s", 7)], "id long, name string, bunit_id long")
    put("areas", [(1, 2, "560001 - Town", 55, None), (2, 3, "District", 8, None), (3, None, "State", 9, None)],
        "id long, parent_id long, display_name string, aa_order int, to_date timestamp")
    put("boundaries", [(1, SQUARE, 55, None)], "aa_id long, geom string, aa_order int, to_date timestamp")
    put("report_groups", [("unit", ["7"], [])], "name string, bunit_ids array<string>, tenant_ids array<string>")
    marked = wall(5)
    put("window_ledger", [("api_enrichment", wall(0), wall(1), 99, "SUCCESS", marked), ("api_enrichment", wall(1), wall(2), 5, "FAILED", marked),
                          ("api_enrichment", wall(2), wall(3), 7, "success", marked), ("other", wall(1), wall(2), 1, "RUNNING", marked)],
        "pipeline_name string, window_start timestamp_ntz, window_end timestamp_ntz, last_processed_id long, status string, updated_at timestamp_ntz")
    # One request of the first window came after it had been marked, one of the second before.
    put("request_arrivals", [(0, START + 40 * DAY), (1, None), (2, START + DAY), (10, START + 40 * DAY)], "id long, arrived_at timestamp")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_backfill_leaves_other_months_alone(spark, folder, tmp_path):
    t, path = Tables(spark, folder), str(tmp_path / "out")
    runs.load_windows(t, path, [START + 3 * i * DAY for i in range(6)])
    published = rows(runs.publish_loaded(t, path))
    files = lambda month: sorted((d, f, os.stat(f"{d}/{f}").st_mtime_ns) for d, _, names in os.walk(f"{path}/reports/month={month}") for f in names)
    before = files("2026-01-01"), files("2026-02-01")
    month = dt.date(2026, 2, 1)
    assert rows(runs.report_month_backfill(t, path, month, month)) == [r for r in published if r[0] == month]
    assert files("2026-01-01") == before[0] and files("2026-02-01") != before[1]
