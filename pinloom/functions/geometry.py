"""Planar geometry as Spark expressions: WKT polygons to coordinate arrays,
point-in-polygon by even-odd ray casting with an edge test, and
point-to-boundary distance in metres.

A polygon part is `array<array<struct<x:double,y:double>>>`: its rings, each
a closed list of (longitude, latitude) vertices. The lambdas run inside the
JVM; the grid join in `operators.spatial` keeps the number of
point-polygon candidates small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RINGS_TYPE = "array<array<struct<x:double,y:double>>>"

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"

# WGS84 semi-major axis (m) and first eccentricity squared.
WGS84_A = 6378137.0
WGS84_E2 = 0.00669437999014

# How far beside an edge (in degrees, about 1 mm) an overlap of polygons is looked for.
SIDE_DEG = 1e-8


def parse_wkt(geom: Column) -> Column:
    """POLYGON or MULTIPOLYGON text to a struct of its parts and a validity flag.

    Valid means the text parses, every position has two numbers and every
    ring is closed with at least four positions."""
    norm = F.regexp_replace(F.upper(F.trim(geom)), r"\s*([(),])\s*", "$1")
    parts_text = (
        F.when(norm.rlike(r"(?s)^POLYGON\(\(.*\)\)$"),
               F.array(F.regexp_extract(norm, r"(?s)^POLYGON\(\((.*)\)\)$", 1)))
        .when(norm.rlike(r"(?s)^MULTIPOLYGON\(\(\(.*\)\)\)$"),
              F.split(F.regexp_extract(norm, r"(?s)^MULTIPOLYGON\(\(\((.*)\)\)\)$", 1),
                      r"\)\),\(\("))
    )
    ring_texts = F.transform(parts_text, lambda p: F.split(p, r"\),\("))
    pos_texts = F.transform(
        ring_texts, lambda rs: F.transform(rs, lambda r: F.split(r, ",")))

    def _pos(t: Column) -> Column:
        xy = F.split(F.trim(t), r"\s+")
        return F.struct(
            F.try_element_at(xy, F.lit(1)).try_cast("double").alias("x"),
            F.try_element_at(xy, F.lit(2)).try_cast("double").alias("y"),
        )

    parts = F.transform(
        pos_texts, lambda rs: F.transform(rs, lambda r: F.transform(r, _pos)))

    def _pos_ok(t: Column) -> Column:
        return F.trim(t).rlike(rf"^{_NUM}\s+{_NUM}$")

    def _ring_ok(texts: Column, ring: Column) -> Column:
        return (
            F.forall(texts, _pos_ok)
            & (F.size(ring) >= 4)
            & (F.element_at(ring, 1)["x"] == F.element_at(ring, -1)["x"])
            & (F.element_at(ring, 1)["y"] == F.element_at(ring, -1)["y"])
        )

    valid = parts_text.isNotNull() & F.forall(
        F.arrays_zip(pos_texts.alias("t"), parts.alias("g")),
        lambda z: F.forall(
            F.arrays_zip(z["t"].alias("t"), z["g"].alias("g")),
            lambda rz: _ring_ok(rz["t"], rz["g"]),
        ),
    )
    return F.struct(F.when(valid, parts).alias("parts"), F.coalesce(valid, F.lit(False)).alias("valid"))


def bbox(rings: Column) -> Column:
    """Bounding box of a polygon part."""
    xs = F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p["x"])))
    ys = F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p["y"])))
    return F.struct(F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
                    F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"))


def _edges(ring: Column):
    return F.sequence(F.lit(1), F.size(ring) - 1)


def even_odd(rings: Column, px: Column, py: Column) -> Column:
    """Whether a point that is on no edge lies inside, by the even-odd rule."""

    def crosses(r: Column, i: Column) -> Column:
        a, b = F.element_at(r, i), F.element_at(r, i + 1)
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return F.when(straddles, px < x_at).otherwise(F.lit(False))

    return F.aggregate(
        rings, F.lit(False),
        lambda acc, r: acc != F.aggregate(
            _edges(r), F.lit(False), lambda a2, i: a2 != crosses(r, i)),
    )


def contains(edges: Column, px: Column, py: Column) -> Column:
    """Strict containment: inside by the even-odd rule and on no edge. `edges` are those of
    `edges_within`, at least the ones that the point's parallel meets at or east of it."""

    def crosses(e: Column) -> Column:
        x_at = (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
        return F.when((e["ay"] > py) != (e["by"] > py), px < x_at).otherwise(F.lit(False))

    def on_edge(e: Column) -> Column:
        cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
        return (
            (F.abs(cross) <= F.lit(1e-12))
            & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
            & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
        )

    inside = F.aggregate(edges, F.lit(False), lambda odd, e: odd != crosses(e))
    return inside & ~F.exists(edges, on_edge)


def edges_within(rings: Column, box: Column) -> Column:
    """The edges (ax, ay, bx, by) of a polygon part whose boxes meet `box`."""
    def ends(r: Column, i: Column) -> Column:
        a, b = F.element_at(r, i), F.element_at(r, i + 1)
        return F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))

    return F.filter(F.flatten(F.transform(rings, lambda r: F.transform(_edges(r), lambda i: ends(r, i)))), lambda e: (
        (F.greatest(e["ax"], e["bx"]) >= box["minx"]) & (F.least(e["ax"], e["bx"]) <= box["maxx"])
        & (F.greatest(e["ay"], e["by"]) >= box["miny"]) & (F.least(e["ay"], e["by"]) <= box["maxy"])))


def interiors_meet(p: Column, p_box: Column, q: Column, q_box: Column) -> Column:
    """Whether two polygon parts, given with their boxes, share an interior point.

    Where they do, the shared region is bounded by pieces of their edges. So each edge is
    cut where the other part meets it, and a point `SIDE_DEG` to either side of the middle
    of a piece is in both parts for some piece. Parts that only touch have no such point."""

    def at(e: Column, f: Column) -> Column:
        """Where along edge e the edge f meets it, as shares of its length."""
        dx, dy, ex, ey = e["bx"] - e["ax"], e["by"] - e["ay"], f["bx"] - f["ax"], f["by"] - f["ay"]
        gx, gy, turn = f["ax"] - e["ax"], f["ay"] - e["ay"], dx * ey - dy * ex
        crossed = F.try_divide(gx * dy - gy * dx, turn).between(-1e-9, 1 + 1e-9)
        on_line = F.abs(dx * gy - dy * gx) <= SIDE_DEG * F.sqrt(dx * dx + dy * dy)
        return F.array(F.when(crossed, F.try_divide(gx * ey - gy * ex, turn)),
                       F.when(on_line, F.try_divide(gx * dx + gy * dy, dx * dx + dy * dy)))

    def cuts(e: Column, others: Column) -> Column:
        near = F.filter(others, lambda f: (
            (F.greatest(f["ax"], f["bx"]) >= F.least(e["ax"], e["bx"]) - SIDE_DEG)
            & (F.least(f["ax"], f["bx"]) <= F.greatest(e["ax"], e["bx"]) + SIDE_DEG)
            & (F.greatest(f["ay"], f["by"]) >= F.least(e["ay"], e["by"]) - SIDE_DEG)
            & (F.least(f["ay"], f["by"]) <= F.greatest(e["ay"], e["by"]) + SIDE_DEG)))
        inner = F.filter(F.flatten(F.transform(near, lambda f: at(e, f))), lambda t: (t > 0) & (t < 1))
        return F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), inner)))

    def beside(e: Column, t: Column) -> Column:
        dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
        step = F.try_divide(F.lit(SIDE_DEG), F.sqrt(dx * dx + dy * dy))
        sides = F.array(*(F.struct((e["ax"] + t * dx - side * step * dy).alias("x"),
                                   (e["ay"] + t * dy + side * step * dx).alias("y")) for side in (1, -1)))

        def within(v: Column, box: Column) -> Column:
            return v["x"].between(box["minx"], box["maxx"]) & v["y"].between(box["miny"], box["maxy"])

        return F.exists(sides, lambda v: within(v, p_box) & within(v, q_box)
                        & even_odd(q, v["x"], v["y"]) & even_odd(p, v["x"], v["y"]))

    def bounds_some(one: Column, others: Column) -> Column:
        # An array of one gives the cuts a name, so that they are made once.
        return F.exists(one, lambda e: F.exists(F.array(cuts(e, others)), lambda ts: F.exists(
            _edges(ts), lambda k: beside(e, (F.element_at(ts, k) + F.element_at(ts, k + 1)) / 2))))

    both = F.array(F.struct(edges_within(p, q_box).alias("p"), edges_within(q, p_box).alias("q")))
    return F.exists(both, lambda edges: F.coalesce(bounds_some(edges["p"], edges["q"]), F.lit(False))
                    | F.coalesce(bounds_some(edges["q"], edges["p"]), F.lit(False)))


def metres_per_degree(lat: Column):
    """(metres per degree of longitude, of latitude) on WGS84 at a latitude."""
    phi = F.radians(lat)
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2)
    n = F.lit(WGS84_A) / F.sqrt(w)
    m = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    k = F.lit(3.141592653589793 / 180.0)
    return n * F.cos(phi) * k, m * k


def boundary_distance_m(rings: Column, px: Column, py: Column) -> Column:
    """Least distance in metres from the point to any ring edge, in the local
    tangent plane of the point with WGS84 radii of curvature."""
    kx, ky = metres_per_degree(py)

    def seg(r: Column, i: Column) -> Column:
        a, b = F.element_at(r, i), F.element_at(r, i + 1)
        ax, ay = (a["x"] - px) * kx, (a["y"] - py) * ky
        dx, dy = (b["x"] - a["x"]) * kx, (b["y"] - a["y"]) * ky
        len2 = dx * dx + dy * dy
        t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(
            F.lit(0.0), -(ax * dx + ay * dy) / len2))).otherwise(F.lit(0.0))
        return F.sqrt(F.pow(ax + t * dx, 2) + F.pow(ay + t * dy, 2))

    return F.aggregate(
        rings, F.lit(float("inf")),
        lambda acc, r: F.least(acc, F.aggregate(
            _edges(r), F.lit(float("inf")), lambda a2, i: F.least(a2, seg(r, i)))),
    )
