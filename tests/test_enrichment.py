"""Point precedence, hierarchy folding and spatial matching on small
tables built here, including broken chains, holes, edges and overlaps."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from pinloom.functions import urls
from pinloom.operators import hierarchy, logs, spatial
from pinloom.sources import tables as src

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 20, tzinfo=UTC)

# Made-up log rows, areas and polygons for the test.
UNION_SCHEMA = ("id long, requestid string, api_type string, api_version string, bunit_id long, "
                "tenant_id string, path string, query_string string, created_at timestamp, status string, "
                "response_data string, response_created_at timestamp, session_id string, "
                "searched_latitude double, searched_longitude double, source string")

A = "lat=12.9&lng=77.5"
B = '{"status":"%s","data":{"lat":13.1,"lng":77.6}}'


def _row(i, api, path, data=None, session=None, source="request"):
    lat, lng = session if session else (None, None)
    return (i, f"r{i}", api, None, None, None, path, None, T0, None, data, T0 if data else None,
            f"s{i}" if session else None, lat, lng, source)


def test_precedence_and_outcomes(spark):
    rows = [
        _row(1, "/v3/geocode.json", f"/g?{A}", B % "ok"),
        _row(2, "/v3/directions.json", f"/v3/directions.json?{A}", B % "ok"),
        _row(3, "/v3/geocode.json", f"/g?{A}", B % "Failed"),
        _row(4, "/v3/geocode.json", "/g", '{"status":"error","lat":13.1,"lng":77.6}'),
        _row(5, "/v3/geocode.json", "/g"),
        _row(6, "/s", f"/s?{A}", session=(95.0, 77.5), source="session"),
        _row(7, "/s", "/s", session=(14.0, 78.0), source="session"),
    ]
    df = logs.parse_rows(spark.createDataFrame(rows, UNION_SCHEMA))
    got = {r["id"]: (r["outcome"], r["point_from"], r["point"] and (r["point"]["lat"], r["point"]["lng"]))
           for r in df.collect()}
    assert got[1] == ("kept", "response", (13.1, 77.6))
    assert got[2] == ("kept", "directions", (12.9, 77.5)) or got[2] == ("kept", "request", (12.9, 77.5))
    assert got[3] == ("kept", "request", (12.9, 77.5))
    assert got[4] == ("dropped_error", None, None)
    assert got[5] == ("dropped_no_latlong", None, None)
    assert got[6] == ("dropped_no_latlong", None, None)
    assert got[7] == ("kept", "session", (14.0, 78.0))


def test_merge_fields_response_wins_unless_error(spark):
    rows = [
        _row(1, "/v3/geocode.json", f"/g?{A}&state=Url+State&pincode=560001",
             '{"status":"ok","state":"Resp State","lat":13.1,"lng":77.6}'),
        _row(2, "/v3/geocode.json", f"/g?{A}&state=Url+State", '{"status":"error","state":"Resp"}'),
    ]
    df = logs.parse_rows(spark.createDataFrame(rows, UNION_SCHEMA))
    got = {r["id"]: (r["src_state"], r["src_pincode"]) for r in df.collect()}
    assert got == {1: ("Resp State", "560001"), 2: ("Url State", None)}


def test_url_points_are_only_read_where_they_decide(spark, monkeypatch):
    unread = F.raise_error(F.lit("the URL's point was read")).cast("struct<lat:double,lng:double>")
    monkeypatch.setattr(urls, "url_point", lambda firsts: unread)
    monkeypatch.setattr(logs, "_parse_columns", logs._parse_columns.__wrapped__)
    rows = [_row(1, "/v3/geocode.json", f"/g?{A}", B % "ok"), _row(7, "/s", f"/s?{A}", session=(14.0, 78.0), source="session")]
    got = logs.parse_rows(spark.createDataFrame(rows, UNION_SCHEMA)).select("id", "point_from").collect()
    assert sorted(map(tuple, got)) == [(1, "response"), (7, "session")]


AREA_SCHEMA = "id long, parent_id long, display_name string, aa_order int, to_date timestamp"


def _areas(spark, rows):
    return spark.createDataFrame(rows, AREA_SCHEMA)


def test_hierarchy_chains(spark):
    old = dt.datetime(2020, 1, 1, tzinfo=UTC)
    rows = [
        (1, 10, "560001 - A", 55, None), (10, 11, "Ward", 20, None), (11, 12, "D", 8, None), (12, None, "S", 9, None),
        (2, 21, "560002", 55, None), (21, 22, "S2", 9, None), (22, None, "D2", 8, None),
        (3, 31, "560003", 55, None), (31, 32, "Dn", None, None), (32, None, "Sn", None, None),
        (4, 41, "560004", 55, None), (41, 42, "Dr", 8, old), (42, None, "S4", 9, None),
        (5, 11, "Central", 55, None),
        (6, 61, "Central", 55, None), (61, 11, "560006", 20, None),
        (7, 7, "560007", 55, None),
        (8, 999, "560008", 55, None),
        (9, 91, "560009", 55, None), (91, 12, "n/a", 8, None),
    ]
    trip = {r["area_id"]: (r["pincode"], r["district"], r["state"])
            for r in hierarchy.area_triplets(_areas(spark, rows)).collect()}
    assert trip[1] == ("560001", "D", "S")
    assert trip[2] == ("560002", None, "S2")
    assert trip[3] == ("560003", "Dn", "Sn")
    assert trip[4] == ("560004", None, None)
    assert trip[5] == (None, None, None)
    assert trip[6] == ("560006", "D", "S")
    assert trip[7] == ("560007", None, None)
    assert trip[8] == ("560008", None, None)
    assert trip[9] == ("560009", "n/a", "S")
    depth = {r["start_id"]: r["depth"] for r in
             hierarchy.area_ancestors(_areas(spark, rows)).groupBy("start_id").agg(F.max("depth").alias("depth")).collect()}
    assert depth[7] == 10 and depth[1] == 4 and depth[8] == 1


def test_lookup_by_pincode(spark):
    areas = _areas(spark, [(1, 11, "560001 - A", 55, None), (11, 12, "D", 8, None), (12, None, "S", 9, None),
                           (2, 11, "560002", 20, None), (3, None, "560003 x", 55, None)])
    bounds = spark.createDataFrame([(1, "POLYGON((0 0,1 0,1 1,0 0))", 55, None),
                                    (2, "POLYGON((0 0,1 0,1 1,0 0))", 20, None),
                                    (3, "POLYGON((0 0,1 0,1 1,0 0))", 55, None)],
                                   "aa_id long, geom string, aa_order int, to_date timestamp")
    pins = spark.createDataFrame([("560001",), ("560002",), ("560003",), ("999999",)], "pincode string")
    got = {r["pincode"]: (r["district"], r["state"]) for r in
           hierarchy.lookup_by_pincode(pins, areas, bounds).collect()}
    assert got == {"560001": ("D", "S"), "560002": ("D", "S"), "560003": (None, None), "999999": (None, None)}


SQUARE_WITH_HOLE = ("POLYGON((77 12, 78 12, 78 13, 77 13, 77 12),"
                    "(77.4 12.4, 77.6 12.4, 77.6 12.6, 77.4 12.6, 77.4 12.4))")


def _parts(spark, geoms):
    active = spark.createDataFrame(geoms, "aa_id long, geom string")
    return spatial.polygon_parts(active)


def test_containment_holes_edges_overlaps(spark):
    parts = _parts(spark, [
        (100, SQUARE_WITH_HOLE),
        (90, "MULTIPOLYGON(((78.5 12, 79 12, 79 12.5, 78.5 12)),((77.1 12.1, 77.3 12.1, 77.3 12.3, 77.1 12.3, 77.1 12.1)))"),
        (80, "POLYGON((77 12, 78 12, 78"),
    ])
    pts = spark.createDataFrame([(12.2, 77.2), (12.5, 77.5), (12.0, 77.5), (12.8, 77.8), (12.1, 78.8),
                                 (11.9, 77.5), (12.25, 78.6)], "lat double, lng double")
    for cell in (0.1, 0.37, 2.0):
        cells = spatial.contain_cells(parts, cell)
        got = {(r["lat"], r["lng"]): r["area_id"] for r in spatial.contains_join(pts, cells, cell).collect()}
        assert got == {(12.2, 77.2): 90, (12.5, 77.5): None, (12.0, 77.5): None, (12.8, 77.8): 100,
                       (12.1, 78.8): 90, (11.9, 77.5): None, (12.25, 78.6): None}


def test_points_are_compared_with_the_edges_near_their_cell(spark):
    n, radius = 720, 0.4
    ring = [(77.55 + radius * math.cos(2 * math.pi * i / n), 12.55 + radius * math.sin(2 * math.pi * i / n)) for i in range(n)]
    text = ", ".join(f"{x} {y}" for x, y in [*ring, ring[0]])
    cells = spatial.contain_cells(_parts(spark, [(100, f"POLYGON(({text}))")]))
    assert cells.agg(F.max(F.size("edges"))).first()[0] < n / 3
    # Every 0.05 degrees, so that many points lie on the borders of cells.
    pts = [(round(12.1 + i * 0.05, 2), round(77.1 + j * 0.05, 2)) for i in range(19) for j in range(19)]
    found = spatial.contains_join(spark.createDataFrame(pts, "lat double, lng double"), cells).collect()
    apart = {(r["lat"], r["lng"]): math.hypot(r["lat"] - 12.55, r["lng"] - 77.55) for r in found}
    clear = [r for r in found if abs(apart[r["lat"], r["lng"]] - radius) > 1e-4]
    assert len(clear) > 340 and all((r["area_id"] == 100) == (apart[r["lat"], r["lng"]] < radius) for r in clear)


def test_nearest_within_radius(spark):
    parts = _parts(spark, [(100, SQUARE_WITH_HOLE)])
    pts = spark.createDataFrame([(12.0, 77.5), (11.997, 77.5), (11.99, 77.5), (12.5, 77.5)],
                                "lat double, lng double")
    got = {(r["lat"], r["lng"]): (r["area_id"], r["distance_m"]) for r in
           spatial.nearest_join(pts, spatial.near_cells(parts, 500.0), 500.0).collect()}
    assert got[(12.0, 77.5)][0] == 100 and got[(12.0, 77.5)][1] < 1.0
    assert got[(11.997, 77.5)][0] == 100 and abs(got[(11.997, 77.5)][1] - 331.7) < 3
    assert got[(11.99, 77.5)] == (None, None)
    assert got[(12.5, 77.5)] == (None, None)


def test_locate_keeps_row_count_and_unrounded_points(spark):
    parts = _parts(spark, [(100, SQUARE_WITH_HOLE)])
    rows = spark.createDataFrame([(1, 12.2000001, 77.2), (2, 12.2000004, 77.2), (3, 12.5, 77.5), (4, 12.2, 77.2)],
                                 "id int, lat double, lng double")
    out = spatial.locate_points(rows, spatial.contain_cells(parts)).collect()
    assert len(out) == 4
    got = {r["id"]: (r["lat"], r["area_id"], r["match_type"]) for r in out}
    assert got[1] == (12.2000001, 100, "exact") and got[3] == (12.5, None, None)


def test_active_boundaries_filters(spark):
    areas = _areas(spark, [(1, None, "a", 55, None), (2, None, "b", 55, T0), (3, None, "c", 8, None)])
    b = spark.createDataFrame([(1, "g1", 55, None), (1, "g1b", 55, None), (1, "g1old", 55, T0),
                               (2, "g2", 55, None), (3, "g3", 55, None), (1, "g1x", None, None)],
                              "aa_id long, geom string, aa_order int, to_date timestamp")
    got = sorted(r["geom"] for r in src.active_boundaries(b, areas).collect())
    assert got == ["g1", "g1b"]


def test_hot_request_ids_are_split_without_changing_rows(spark):
    # made-up logs: one id has most requests, one most responses, one many of both
    def rows(times, extra):
        return [(i,) for name, n in times.items() for i in [name] * n] + [(r,) for r in extra]
    req = spark.createDataFrame(rows({"asked": 1500, "both": 700, "answered": 2}, ["alone", None, None]), "requestid string")
    req = req.withColumn("id", F.monotonically_increasing_id()).withColumn("api_type", F.lit("a"))
    resp = spark.createDataFrame(rows({"asked": 2, "both": 300, "answered": 2500}, ["orphan", None]), "requestid string")
    resp = resp.select("requestid", F.monotonically_increasing_id().cast("string").alias("data"), F.lit(None).cast("timestamp").alias("created_at"))
    req, resp = (spark.createDataFrame(df.collect(), df.schema) for df in (req, resp))
    want = req.join(resp, "requestid", "left").select("id", "requestid", "data")
    for few in (False, True):
        got = logs.attach_responses(req, resp, task_rows=100, few_requests=few).select("id", "requestid", "response_data")
        assert Counter(got.collect()) == Counter(want.collect())
        sizes = logs.attach_responses(req, resp, partitions=40, task_rows=100, few_requests=few).groupBy(F.spark_partition_id()).count()
        assert sizes.agg(F.max("count")).first()[0] < want.count() / 8


def test_responses_to_others_are_not_shuffled(spark):
    resp = spark.range(200_000).select(F.concat(F.lit("r"), F.col("id")).alias("requestid"), F.lit("x").alias("data"))
    few = spark.createDataFrame([(f"r{i * 999}",) for i in range(10)] + [("unknown",), (None,)], "requestid string")
    many = spark.range(0, 200_000, 100).select(F.concat(F.lit("r"), F.col("id")).alias("requestid"))
    for requests, n in ((few, 10), (many, 2000)):
        left = logs.only_requested(resp, requests)
        assert left.join(requests, "requestid", "left_semi").count() == n
        assert left.count() < n + 0.03 * 200_000
    assert logs.only_requested(resp, few).count() < 1000
    assert logs.only_requested(resp, few.where("false")).count() == 0
    assert logs.only_requested(resp, many, max_words=10).count() == 200_000
