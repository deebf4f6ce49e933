"""Reports, load windows, the ledger and rerun-safe writes."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from pinloom.functions import timecols
from pinloom.operators import reports, windows

UTC = dt.timezone.utc
IST = dt.timezone(dt.timedelta(hours=5, minutes=30))

# Made-up enriched rows, groups and ledgers for the test.
ENRICHED = ("bunit_id long, tenant_id string, api_type string, api_version string, latitude double, "
            "longitude double, state string, district string, pincode string, address string, created_at timestamp")


def _api(spark, rows):
    return spark.createDataFrame(rows, ENRICHED)


def test_report_groups_rollup_and_ranking(spark):
    t = dt.datetime(2026, 2, 10, tzinfo=UTC)
    api_rows = _api(spark, [
        (1, "t1", "a", None, 1.0, 1.0, "S1", "D1", "560001", None, t),
        (1, "t1", "a", None, 1.0, 1.0, "S1", "D1", "560001", None, t),
        (2, None, "a", None, 1.0, 1.0, "S1", "D1", "560001", None, t),
        (3, None, "a", None, 1.0, 1.0, "n/a", "D1", "560001", None, t),
        (3, None, "a", None, 1.0, 1.0, "S3", "D3", "Central", None, t),
    ])
    groups = spark.createDataFrame([("g1", ["1"], ["t1"]), ("g2", [], ["t1"]), ("g3", [], [])],
                                   "name string, bunit_ids array<string>, tenant_ids array<string>")
    subs_rows = spark.createDataFrame([("S2", "D2", "560002 - X", t)],
                                      "state string, district string, pincode string, server_created_at timestamp")
    counts = reports.monthly_counts(api_rows)
    rolled = reports.geo_rollup(reports.tag_report_groups(counts, groups))
    compared = reports.compare_sources(rolled, reports.submission_rollup(subs_rows))
    ranked = reports.rank_report(rolled, compared).where(F.col("level") == "state").orderBy(
        "report_group", "position").collect()
    got = [(r.report_group, r.state, r.hit_count, r.submission_count, r.position) for r in ranked]
    assert got == [("g1", "S1", 2, None, 1), ("g2", "S1", 2, None, 1),
                   ("latlong", "S1", 3, 0, 1), ("latlong", "S2", 0, 1, 2)]
    totals = rolled.groupBy("report_group", "level").agg(F.sum("hit_count").alias("n")).collect()
    by_group = {}
    for r in totals:
        by_group.setdefault(r.report_group, set()).add(r.n)
    assert all(len(v) == 1 for v in by_group.values())


def test_months_in_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 31, 19, 0, tzinfo=UTC),),
                                (dt.datetime(2026, 1, 31, 18, 0, tzinfo=UTC),)], "t timestamp")
    got = [r[0] for r in df.select(timecols.local_month(F.col("t"), "+05:30")).collect()]
    assert got == [dt.date(2026, 2, 1), dt.date(2026, 1, 1)]


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(p, ws, we, c, s, we) for p, ws, we, c, s in rows],
        "pipeline_name string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "last_processed_id long, status string, updated_at timestamp_ntz")


def test_next_window_rules(spark):
    j1, j4, j7 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 4), dt.datetime(2026, 1, 7)
    start = dt.datetime(2026, 1, 1, tzinfo=IST)
    empty = _ledger(spark, [("p", j1, j4, 0, "SUCCESS")]).where(F.lit(False))
    assert windows.next_window(empty, "p", start)[:3] == (start, start + dt.timedelta(days=3), 0)
    ws, we, c, _ = windows.next_window(_ledger(spark, [("p", j1, j4, 40, "RUNNING")]), "p", start)
    assert (ws, we, c) == (start, start + dt.timedelta(days=3), 40)
    ws, we, c, _ = windows.next_window(_ledger(spark, [("p", j1, j4, 40, "FAILED")]), "p", start)
    assert c == 40 and ws == start
    ws, we, c, _ = windows.next_window(_ledger(spark, [("p", j1, j4, 40, "SUCCESS"), ("p", j4, j7, 9, "success")]),
                                       "p", start)
    assert ws == dt.datetime(2026, 1, 7, tzinfo=IST) and we == dt.datetime(2026, 1, 10, tzinfo=IST) and c == 0


def test_touched_months(spark):
    led = _ledger(spark, [("p", dt.datetime(2026, 1, 31), dt.datetime(2026, 2, 3), 0, "SUCCESS"),
                          ("p", dt.datetime(2026, 1, 29), dt.datetime(2026, 2, 1), 0, "SUCCESS")])
    got = sorted((r.window_start.day, r.month) for r in windows.touched_months(led).collect())
    assert got == [(29, dt.date(2026, 1, 1)), (31, dt.date(2026, 1, 1)), (31, dt.date(2026, 2, 1))]


def test_wall_clock_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 17, 0, 0, 0, 250000),)], "w timestamp_ntz")
    inst = df.select(timecols.wall_to_instant(F.col("w"), "+05:30").alias("i"))
    got = inst.select("i", timecols.instant_to_wall(F.col("i"), "+05:30").alias("w")).first()
    assert got.i.astimezone(UTC) == dt.datetime(2026, 1, 16, 18, 30, 0, 250000, tzinfo=UTC)
    assert got.w == dt.datetime(2026, 1, 17, 0, 0, 0, 250000)


def test_ledger_upsert_replaces_equal_keys(spark):
    j1, j4, j7 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 4), dt.datetime(2026, 1, 7)
    old = _ledger(spark, [("p", j1, j4, 5, "RUNNING"), ("p", j4, j7, 9, "SUCCESS"), ("q", j1, j4, 1, "FAILED")])
    new = _ledger(spark, [("p", j1, j4, 40, "SUCCESS")])
    got = sorted((r.pipeline_name, r.window_start.day, r.last_processed_id, r.status)
                 for r in windows.upsert_ledger(old, new).collect())
    assert got == [("p", 1, 40, "SUCCESS"), ("p", 4, 9, "SUCCESS"), ("q", 1, 1, "FAILED")]


def test_window_rows_use_wall_clock_bounds(spark):
    req = spark.createDataFrame(
        [(1, "/v3/geocode.json", dt.datetime(2026, 1, 16, 18, 30, tzinfo=UTC)),
         (7, "/v3/geocode.json", dt.datetime(2026, 1, 19, 18, 29, tzinfo=UTC)),
         (9, "/v3/static_map.png", dt.datetime(2026, 1, 17, tzinfo=UTC)),
         (3, "/v3/geocode.json", dt.datetime(2026, 1, 19, 18, 30, tzinfo=UTC))],
        "id long, api_type string, created_at timestamp")
    req = req.select("id", F.lit("r").alias("requestid"), "api_type", F.lit(None).cast("string").alias("api_version"),
                     F.lit(None).cast("long").alias("bunit_id"), F.lit(None).cast("string").alias("tenant_id"),
                     F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("query_string"),
                     "created_at", F.lit(None).cast("string").alias("status"))
    got = sorted((r.window_start, r.window_end, r.last_processed_id) for r in windows.window_rows(req).collect())
    assert got == [(dt.datetime(2026, 1, 17), dt.datetime(2026, 1, 20), 7),
                   (dt.datetime(2026, 1, 20), dt.datetime(2026, 1, 23), 3)]


def test_positions_follow_the_order_of_the_whole_report(spark):
    rng = random.Random(3)
    month, rows = dt.date(2026, 2, 1), []
    for group in ("latlong", "unit"):
        for level in ("pincode", "district", "state"):
            keys = {tuple(rng.choice(["56", "5600", "É", "a", "ab", "B"]) + str(rng.randrange(40)) if part >= i else None for part in range(3))
                    for _ in range(300) for i in [["pincode", "district", "state"].index(level)]}
            rows += [(month, group, level, *key, rng.choice([1, 1, 1, 2, 30]), rng.randrange(3) if group == "latlong" else None) for key in keys]
    df = spark.createDataFrame(rows, "month date, report_group string, level string, pincode string, district string, state string, "
                                     "hit_count long, submission_count long")
    got = {}
    for r in reports.numbered(df).collect():
        got.setdefault((r.report_group, r.level), []).append((r.position, tuple(r)[3:8]))
    text = lambda c: (c is not None, (c or "").encode())
    for (group, level), found in got.items():
        mine = [r[3:] for r in rows if r[1:3] == (group, level)]
        assert sorted(found) == list(enumerate(sorted(mine, key=lambda r: (-r[3], -(r[4] or 0), *map(text, r[:3]))), 1))
    assert len(got) == 6
