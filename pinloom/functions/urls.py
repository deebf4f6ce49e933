"""Column expressions over logged request URLs.

A URL's query becomes an ordered array of decoded (position, key, value)
structs; repeated keys and their order are kept, which a map type would lose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import points, text

PARAMS_TYPE = "array<struct<position:int,key:string,value:string>>"


def url_text(path: Column, query_string: Column) -> Column:
    """The path, or the query string when the path is null or empty."""
    return F.when(path.isNull() | (path == ""), query_string).otherwise(path)


def _decode(c: Column) -> Column:
    # '+' and %XX decode; a '%' that starts no escape stays as it is. Text
    # with neither character is returned as it is.
    escaped = F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.when((F.instr(c, "%") > 0) | (F.instr(c, "+") > 0),
                  F.coalesce(F.try_url_decode(escaped), c)).otherwise(c)


def url_query(url: Column) -> Column:
    """The text after the first '?' of what stands before the first '#'; empty without a '?' there."""
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def url_path_part(url: Column) -> Column:
    """The URL before its query and fragment."""
    return F.regexp_extract(url, r"^([^?#]*)", 1)


def params(url: Column) -> Column:
    """Ordered decoded parameters; pairs without '=' or with an empty value vanish."""
    parts = F.split(F.coalesce(url_query(url), F.lit("")), "&")
    kept = F.filter(parts, lambda p: (F.instr(p, "=") > 0) & (F.instr(p, "=") < F.length(p)))
    return F.transform(
        kept,
        lambda p, i: F.struct(
            (i + 1).cast("int").alias("position"),
            _decode(F.substring_index(p, "=", 1)).alias("key"),
            _decode(F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("value"),
        ),
    )


def first_values(ps: Column) -> Column:
    """Only the first occurrence of each key, in order of first appearance."""
    return points.let(ps, lambda a: F.filter(
        a,
        lambda p, i: ~F.exists(F.slice(a, F.lit(1), i), lambda q: q["key"] == p["key"]),
    ))


def _first_value_of(ps: Column, key: str) -> Column:
    return F.try_element_at(F.filter(ps, lambda p: p["key"] == key), F.lit(1))["value"]


def _last_named(firsts: Column, names: tuple[str, ...]) -> Column:
    return F.try_element_at(
        F.filter(firsts, lambda p: F.lower(p["key"]).isin(*names)), F.lit(-1))["value"]


def pair_point(firsts: Column, keys: tuple[str, ...]) -> Column:
    """The valid point of the first of the waypoint-list parameters `keys` that has one."""
    return F.coalesce(*[points.valid_or_null(points.first_pair(_first_value_of(firsts, k))) for k in keys])


def url_point(firsts: Column) -> Column:
    """Point from named parameters, else from waypoint-list parameters.

    The last-seen latitude (longitude) key decides even when its value is
    not a number. Waypoint lists are tried only when either number is
    missing, in the fixed key order, until one gives a valid point."""
    lat = text.parse_number(_last_named(firsts, config.LAT_KEYS))
    lng = text.parse_number(_last_named(firsts, config.LNG_KEYS))
    fallback = pair_point(firsts, config.PAIR_KEYS)
    return points.let(points.point(lat, lng), lambda named: F.when(
        named["lat"].isNotNull() & named["lng"].isNotNull(), points.valid_or_null(named)
    ).otherwise(fallback))


def is_directions_path(url: Column) -> Column:
    p = F.regexp_replace(F.lower(url_path_part(url)), "/+$", "")
    return F.coalesce(p.endswith("/directions.json"), F.lit(False))


def directions_origin(url: Column, ps: Column) -> Column:
    """First valid pair among all 'origin' values, then all 'origins' values,
    for URLs whose path ends in /directions.json."""
    ordered = points.let(ps, lambda a: F.concat(
        F.filter(a, lambda p: p["key"] == "origin"),
        F.filter(a, lambda p: p["key"] == "origins"),
    ))
    pairs = F.transform(ordered, lambda p: points.first_pair(p["value"]))
    found = F.try_element_at(
        F.filter(pairs, lambda q: points.is_valid(q["lat"], q["lng"])), F.lit(1))
    return F.when(is_directions_path(url), found)


def _first_clean(firsts: Column, keys: tuple[str, ...], clean) -> Column:
    vals = F.transform(
        firsts, lambda p: F.when(F.lower(p["key"]).isin(*keys), clean(p["value"])))
    return F.try_element_at(F.filter(vals, lambda v: v.isNotNull()), F.lit(1))


def url_fields(firsts: Column) -> Column:
    """First valid pincode, district, state and address among the parameters; null if none
    of them is named so, as in most URLs."""
    keys = config.PINCODE_KEYS + config.DISTRICT_KEYS + config.STATE_KEYS + config.ADDRESS_KEYS
    return points.let(F.filter(firsts, lambda p: F.lower(p["key"]).isin(*keys)), lambda named: F.when(F.size(named) > 0, F.struct(
        _first_clean(named, config.PINCODE_KEYS, text.clean_pincode).alias("pincode"),
        _first_clean(named, config.DISTRICT_KEYS, text.clean_name_field).alias("district"),
        _first_clean(named, config.STATE_KEYS, text.clean_name_field).alias("state"),
        _first_clean(named, config.ADDRESS_KEYS, text.clean_name_field).alias("address"),
    )))


def brand_from_path(path: Column) -> Column:
    """Business unit of a brand-scoped path: /brands/<digits> then '/', '.', '?' or the end."""
    d = F.regexp_extract(path, r"/brands/([0-9]+)(?:/|\.|\?|$)", 1)
    return text.nonblank(d).try_cast("long")


def version_from_api(api_type: Column) -> Column:
    """'v<major>.<minor>' from the first '/v<major>.<minor>' of an endpoint name."""
    v = F.regexp_extract(api_type, r"/v([0-9]+\.[0-9]+)", 1)
    return F.concat(F.lit("v"), text.nonblank(v))
