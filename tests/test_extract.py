"""Point and field extraction from URLs, payloads and text (worked cases)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pinloom.functions import points, text, urls

# Made-up request URLs, payloads and survey texts for the test.
URL_CASES = [
    ("/x?lat=12.9&lng=77.5", (12.9, 77.5)),
    ("/x?LATITUDE=12.9&Lon=77.5", (12.9, 77.5)),
    ("/x?lat=12.9&lat=13.9&lng=77.5", (12.9, 77.5)),
    ("/x?lat=12.9&latitude=13.9&lng=77.5", (13.9, 77.5)),
    ("/x?lat=12.9&latitude=abc&lng=77.5", None),
    ("/x?lat=&lat=12.9&lng=77.5", (12.9, 77.5)),
    ("/x?lat=0&lng=77.5&origin=13.1,77.6", None),
    ("/x?lat=12.9&origin=13.1,77.6", (13.1, 77.6)),
    ("/x?origin=14.1,78.1&origins=12.9%2C77.5|13.1,77.6", (12.9, 77.5)),
    ("/x?origins=0,0|13.1,77.6&source=14.1,78.1", (14.1, 78.1)),
    ("/x?origins=depot;13.1+77.6", (13.1, 77.6)),
    ("/x?origin=Sector+12+45+Main+Rd", (12.0, 45.0)),
    ("/x?Origin=13.1,77.6", None),
    ("lat=12.9&lng=77.5", None),
    ("/x?lat=12.9&lng=77.5#frag", (12.9, 77.5)),
    ("/x?lat=1%zz&lng=77.5", None),
]


def _point(row):
    return None if row is None or row["lat"] is None else (row["lat"], row["lng"])


def test_url_points(spark):
    df = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(URL_CASES)], "i int, u string")
    out = df.select("i", urls.url_point(urls.first_values(urls.params(F.col("u")))).alias("p"))
    got = {r["i"]: _point(r["p"]) for r in out.collect()}
    for i, (u, want) in enumerate(URL_CASES):
        assert got[i] == want, u


def test_directions_origin(spark):
    u = "/v4/directions.json?origins=14.1,78.1&origin=0,0&origin=13.1,77.6"
    df = spark.createDataFrame([(u,), ("/v4/geocode.json?origin=13.1,77.6",),
                                ("/V4/Directions.JSON/?origin=13.2,77.6",)], "u string")
    out = df.select(urls.directions_origin(F.col("u"), urls.params(F.col("u"))).alias("p")).collect()
    assert [_point(r["p"]) for r in out] == [(13.1, 77.6), None, (13.2, 77.6)]


def test_params_keep_order_repeats_and_decoding(spark):
    df = spark.createDataFrame([("/p?a=1&b=&c&a=x+y%21&%6Be=v%zz",)], "u string")
    ps = df.select(F.inline(urls.params(F.col("u")))).collect()
    assert [(r.position, r.key, r.value) for r in ps] == [
        (1, "a", "1"), (2, "a", "x y!"), (3, "ke", "v%zz")]


PAYLOAD_CASES = [
    ('{"data":{"location":{"lat":12.9,"lng":"77.5"}}}', (12.9, 77.5)),
    ('{"z":{"lat":12.9,"lng":77.5},"a":{"lat":13.1,"lng":77.6}}', (12.9, 77.5)),
    ('{"c":{"lat":13.1,"lng":77.6},"lat":12.9,"lng":77.5}', (12.9, 77.5)),
    ('{"lat":0,"lng":0,"c":{"lat":13.1,"lng":77.6}}', (13.1, 77.6)),
    ('{"g":"POINT(77.6 13.1)","lat":12.9,"lng":77.5}', (13.1, 77.6)),
    ('{"lat":12.9,"g":"POINT(77.6 13.1)","lng":77.5}', (12.9, 77.5)),
    ('{"g":"POINT(0 0)","c":{"lat":13.1,"lng":77.6}}', None),
    ('{"line":[[12.9,77.5],[13.1,77.6]]}', (12.9, 77.5)),
    ('{"coordinates":[12.9,77.5]}', None),
    ('["POINT(77.6 13.1)"]', None),
    ('{"lat":true,"lng":77.5}', (1.0, 77.5)),
    ("not json", None),
    ('{"lat": 12.9, "lng": 77.', None),
]

FIELD_CASES = [
    ('{"a":{"state":"Inner"},"state":"Outer"}', "state", "Inner"),
    ('{"state":"n/a","b":{"State":" Coast "}}', "state", "Coast"),
    ('{"zip":560001}', "pincode", "560001"),
    ('{"zip":560001.0}', "pincode", None),
    ('{"district":7}', "district", None),
    ('{"pin_code":"350624-East"}', "pincode", "350624"),
    ('{"pincode":"560001 Central"}', "pincode", None),
]

_FIELD_INDEX = {"pincode": 3, "district": 4, "state": 5, "address": 6}


TEXT_CASES = [
    ("at 12.97, 77.59 today", (12.97, 77.59)),
    ("123.45, 77.1", (23.45, 77.1)),
    ("0.0,0.0 then 12.9,77.5", None),
    ("12,77", None),
    ("gps 13.1,   -77.25 ok", (13.1, -77.25)),
    (None, None),
]


def test_text_points(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(TEXT_CASES)], "i int, c string")
    out = df.select("i", points.valid_or_null(points.text_point(F.col("c"))).alias("p")).collect()
    got = {r["i"]: _point(r["p"]) for r in out}
    assert [got[i] for i in range(len(TEXT_CASES))] == [w for _, w in TEXT_CASES]


LABEL_CASES = [
    ("560001", "560001", "560001", "560001", None),
    ("560001 – Central", "560001", "560001", "560001", "Central"),
    ("560001 Central", None, "560001", "560001", "Central"),
    ("Central 560001", None, "560001", None, "Central 560001"),
    ("5600012", None, None, "560001", "2"),
    ("  560001 - Zone 4 ", "560001", "560001", "560001", "Zone 4"),
]


def test_label_and_pincode_grammars(spark):
    df = spark.createDataFrame([(v,) for v, *_ in LABEL_CASES], "v string")
    out = df.select(text.clean_pincode(F.col("v")).alias("src"), text.label_pincode(F.col("v")).alias("lab"),
                    text.report_pincode(F.col("v")).alias("rep"), text.clean_area_name(F.col("v")).alias("name"))
    got = [tuple(r) for r in out.collect()]
    assert got == [tuple(c[1:]) for c in LABEL_CASES]


def test_clean_name_fields(spark):
    df = spark.createDataFrame([(" Coast ",), ("N/A",), ("\tnull ",), ("",), (None,), ("Kērala",)], "v string")
    got = [r[0] for r in df.select(text.clean_name_field(F.col("v"))).collect()]
    assert got == ["Coast", None, None, None, None, "Kērala"]


def test_brand_and_version(spark):
    df = spark.createDataFrame([("/v3.2/brands/7816/locate.json?x=1", "/v3.2/brands/:brand_id/locate.json"),
                                ("/v3.1/brands/12x/geocode.json", "/v4/search.json"),
                                (None, None)], "p string, a string")
    got = [tuple(r) for r in df.select(urls.brand_from_path(F.col("p")), urls.version_from_api(F.col("a"))).collect()]
    assert got == [(7816, "v3.2"), (None, None), (None, None)]


def test_valid_point_rule(spark):
    rows = [(12.0, 77.0), (0.0, 77.0), (95.0, 77.0), (float("nan"), 77.0), (None, 77.0),
            (-90.0, 180.0), (float("inf"), 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r[0] for r in df.select(points.is_valid(F.col("a"), F.col("b"))).collect()]
    assert got == [True, False, False, False, False, True, False]
