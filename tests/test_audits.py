"""Overlap of polygons, coverage gaps, late arrivals, disagreeing pincodes and tables
under other column names."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import timecols
from pinloom.operators import spatial
from pinloom.plans import api, jobs, runs
from pinloom.sources.tables import Tables, renamed

SQUARE = "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0))"


@pytest.mark.parametrize("other, meets", [
    ("POLYGON((4 4, 0 4, 0 0, 4 0, 4 4))", True),  # the same from another vertex
    ("POLYGON((0 0, 0 4, 4 4, 4 0, 0 0))", True),  # the same the other way round
    ("POLYGON((0 0, 2 0, 2 4, 0 4, 0 0))", True),  # half of it, along three edges
    ("POLYGON((0 1, 4 1, 4 3, 0 3, 0 1))", True),  # a band from edge to edge
    ("POLYGON((1 1, 2 1, 2 2, 1 1))", True),  # well inside
    ("POLYGON((2 -2, 6 2, 2 6, -2 2, 2 -2))", True),  # its corners lie on the edges
    ("POLYGON((-1 1, 5 1, 5 2, -1 2, -1 1))", True),  # a cross
    ("POLYGON((4 0, 8 0, 8 4, 4 4, 4 0))", False),  # a neighbour along an edge
    ("POLYGON((4 1, 8 1, 8 3, 4 3, 4 1))", False),  # along part of an edge
    ("POLYGON((4 4, 8 4, 8 8, 4 8, 4 4))", False),  # at a corner
    ("POLYGON((-1 -1, 5 -1, 5 5, -1 5, -1 -1), (0 0, 4 0, 4 4, 0 4, 0 0))", False),  # its hole is the square
    ("POLYGON((9 9, 10 9, 10 10, 9 9))", False),
])
def test_overlap_means_a_shared_interior_point(spark, other, meets):
    rows = spark.createDataFrame([(1, SQUARE), (2, other)], "aa_id long, geom string")
    found = spatial.overlapping_areas(spatial.polygon_parts(rows), 1.0).collect()
    assert [tuple(r) for r in found] == ([(1, 2)] if meets else [])


def test_late_arrivals(spark, sf001):
    t = Tables(spark, sf001)
    arrived = {r["id"]: r["arrived_at"] for r in t.request_arrivals.collect()}
    requests = [(r["id"], r["created_at"]) for r in jobs.scan_requests(spark, sf001).collect()]
    ledger = t.window_ledger.where("status = 'SUCCESS'").select("pipeline_name", "window_start", *(
        timecols.wall_to_instant(F.col(c), config.ZONE).alias(a) for c, a in
        (("window_start", "lo"), ("window_end", "hi"), ("updated_at", "marked"))))
    expected = {}
    for row in ledger.distinct().collect():
        ids = [i for i, at in requests if row["lo"] <= at < row["hi"]]
        late = [arrived[i] for i in ids if arrived.get(i) and arrived[i] >= row["marked"]]
        expected[row["pipeline_name"], row["window_start"]] = (len(ids), len(late), max(late, default=None))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.window_late_arrivals(spark, sf001).collect()}
    assert found == expected and any(late for _, late, _ in found.values())


def test_disagreements_add_up(spark, sf0001):
    rows = api.span_detail(Tables(spark, sf0001)).select("src_pincode", "geo_pincode").collect()
    pairs = Counter((a, b) for a, b in rows if a and b)
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.pincode_disagreement_pairs(spark, sf0001).collect()}
    total = Counter()
    for (_, b), n in pairs.items():
        total[b] += n
    assert found == {(a, b): (n, total[b], n / total[b]) for (a, b), n in pairs.items() if a != b}


def test_coverage_gaps_hold_every_located_row(spark, sf0001):
    gaps = jobs.area_coverage_gaps(spark, sf0001).collect()
    detail = api.span_detail(Tables(spark, sf0001))
    assert sum(r["located_rows"] for r in gaps) == detail.count()
    assert sum(r["uncovered_rows"] for r in gaps) == detail.where("area_id is null").count()
    ranked = sorted((r for r in gaps if r["district_id"] is not None), key=lambda r: r["position"])
    assert [r["position"] for r in ranked] == list(range(1, len(ranked) + 1))
    order = [(-r["uncovered_share"], -r["uncovered_rows"], r["district_id"]) for r in ranked]
    assert order == sorted(order) and all(r["position"] is None for r in gaps if r["district_id"] is None)


def test_mapped_columns_take_the_place_of_others(spark):
    rows = spark.createDataFrame([(1, "wrong", "true", 5)], "id long, created_at string, logged string, more long")
    assert renamed(rows, {"created_at": "logged"}, "logs").collect()[0].asDict() == {"id": 1, "more": 5, "created_at": "true"}
    with pytest.raises(ValueError, match="logs has no column absent"):
        renamed(rows, {"id": "absent"}, "logs")


def test_half_a_backfill_range_is_refused(spark, sf0001, tmp_path):
    with pytest.raises(ValueError, match="both start and end"):
        runs.submissions_backfill(spark, sf0001, str(tmp_path / "out"), start=dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))
