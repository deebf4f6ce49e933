"""Column expressions that read and validate coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?"

# Two numbers separated by a comma and/or white space, as in waypoint lists.
PAIR_RE = rf"({_NUM})\s*[,\s]\s*({_NUM})"

# A WKT point anywhere in a text, any case: POINT(x y), x the longitude.
WKT_POINT_RE = rf"(?i)POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)"

# Decimal "lat, lng" written in free text.
TEXT_POINT_RE = r"(-?[0-9]{1,2}\.[0-9]+),\s*(-?[0-9]{1,3}\.[0-9]+)"

POINT_TYPE = "struct<lat:double,lng:double>"


def is_valid(lat: Column, lng: Column) -> Column:
    """Finite, in range and on neither zero axis; false when either is null."""
    ok = (
        lat.between(-90.0, 90.0)
        & lng.between(-180.0, 180.0)
        & (lat != 0.0)
        & (lng != 0.0)
        & ~F.isnan(lat)
        & ~F.isnan(lng)
    )
    return F.coalesce(ok, F.lit(False))


def point(lat: Column, lng: Column) -> Column:
    return F.struct(lat.cast("double").alias("lat"), lng.cast("double").alias("lng"))


def let(value: Column, fn) -> Column:
    """fn applied to `value`, which is evaluated once however often fn uses it."""
    return F.try_element_at(F.transform(F.array(value), fn), F.lit(1))


def valid_or_null(p: Column) -> Column:
    """The point when it passes the validity rule, else null."""
    return F.try_element_at(F.filter(F.array(p), lambda q: is_valid(q["lat"], q["lng"])), F.lit(1))


def first_pair(value: Column) -> Column:
    """First coordinate pair of a waypoint list, as (lat, lng), unvalidated.

    The list splits on '|' and ';'; '+' reads as a space; the first fragment
    holding two numbers decides, even when that pair is invalid. A pair
    cannot span a separator, so the first fragment with a pair holds the
    leftmost pair of the whole value, which one regular expression finds."""
    def read(t):
        return let(F.regexp_extract(t, PAIR_RE, 1), lambda a: F.when(
            a != "", point(a.try_cast("double"), F.regexp_extract(t, PAIR_RE, 2).try_cast("double"))))
    return let(F.translate(value, "+", " "), read)


def wkt_point(text: Column) -> Column:
    """First WKT point in a text as (lat, lng), unvalidated."""
    def read(t):
        x = F.regexp_extract(t, WKT_POINT_RE, 1)
        return F.when(x != "", point(F.regexp_extract(t, WKT_POINT_RE, 2).try_cast("double"),
                                     x.try_cast("double")))
    return let(text, read)


def text_point(text: Column) -> Column:
    """First decimal 'lat, lng' pair in free text, unvalidated."""
    def read(t):
        a = F.regexp_extract(t, TEXT_POINT_RE, 1)
        return F.when(a != "", point(a.try_cast("double"),
                                     F.regexp_extract(t, TEXT_POINT_RE, 2).try_cast("double")))
    return let(text, read)
