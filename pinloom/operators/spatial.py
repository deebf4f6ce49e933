"""Spatial joins of points to postal polygons, without a geometry library.

Each polygon part is copied to the grid cells its bounding box covers, and
points equi-join on their own cell, so the exact test runs only on the few
polygons near a point. The polygon side is a dimension: it is broadcast
after a row and vertex count, else the join is a shuffle join on the cell
that AQE splits when one cell is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import geometry
from pinloom.functions.cache import per_context
from pinloom.operators.common import broadcast_if_bounded, computed_once, stored_once

# Vertex bound of a broadcast polygon-cell table (16 bytes per vertex).
MAX_BROADCAST_VERTICES = 16_000_000

# How far beyond a grid cell (in degrees) edges still count for its points.
CELL_MARGIN_DEG = 1e-6


def polygon_parts(active: DataFrame) -> DataFrame:
    """One row per part of each valid geometry: aa_id, rings and bounding box."""
    parsed = active.select("aa_id", geometry.parse_wkt(F.col("geom")).alias("g"))
    parts = (parsed.where(F.col("g.valid"))
             .select("aa_id", F.posexplode("g.parts").alias("part", "rings")))
    return parts.withColumn("box", geometry.bbox(F.col("rings")))


def _cell(v, cell_deg: float):
    return F.floor(v / F.lit(cell_deg)).cast("long")


def _cells(parts: DataFrame, cell_deg: float, pad_lat=None, pad_lng=None) -> DataFrame:
    """Parts copied to every grid cell that their (padded) box overlaps."""
    minx, maxx = F.col("box.minx"), F.col("box.maxx")
    miny, maxy = F.col("box.miny"), F.col("box.maxy")
    if pad_lat is not None:
        minx, maxx = minx - pad_lng, maxx + pad_lng
        miny, maxy = miny - pad_lat, maxy + pad_lat
    return (parts
            .withColumn("cx", F.explode(F.sequence(_cell(minx, cell_deg), _cell(maxx, cell_deg))))
            .withColumn("cy", F.explode(F.sequence(_cell(miny, cell_deg), _cell(maxy, cell_deg)))))


def _sized(cells: DataFrame, vertices: F.Column) -> DataFrame:
    return broadcast_if_bounded(cells, weight=vertices, max_weight=MAX_BROADCAST_VERTICES)


def contain_cells(parts: DataFrame, cell_deg: float = config.CELL_DEG) -> DataFrame:
    """Polygon parts per grid cell for the containment join, size-checked.

    Whether a point is inside depends only on the edges at its latitude that reach its
    longitude or lie east of it. So each cell has only the edges that count for its points,
    with a margin for the rounding of its borders."""
    west, south = (F.col(c) * F.lit(cell_deg) - F.lit(CELL_MARGIN_DEG) for c in ("cx", "cy"))
    reach = F.struct(west.alias("minx"), F.lit(float("inf")).alias("maxx"), south.alias("miny"),
                     (south + F.lit(cell_deg + 2 * CELL_MARGIN_DEG)).alias("maxy"))
    cells = _cells(parts, cell_deg).withColumn("edges", geometry.edges_within(F.col("rings"), reach))
    # Kept, since each job that joins them would cut the polygons again.
    cells = computed_once(cells.select("cx", "cy", F.col("aa_id").alias("_aa"), "edges", "box"))
    return _sized(cells, 2 * F.size("edges"))


def contains_join(pts: DataFrame, cells: DataFrame, cell_deg: float = config.CELL_DEG,
                  lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Each distinct point with the lowest aa_id whose polygon strictly holds it.

    `cells` comes from `contain_cells` with the same cell size. Returns the
    point columns, area_id and match_type ('exact' or null)."""
    p = pts.select(F.col(lat).alias("_py"), F.col(lng).alias("_px")).withColumn(
        "_cx", _cell(F.col("_px"), cell_deg)).withColumn("_cy", _cell(F.col("_py"), cell_deg))
    hit = p.join(cells, _contains_condition(), "left").withColumnRenamed(
        "_py", lat).withColumnRenamed("_px", lng)
    return (hit.groupBy(lat, lng).agg(F.min("_aa").alias("area_id"))
            .withColumn("match_type", F.when(F.col("area_id").isNotNull(), F.lit("exact"))))


@per_context
def _contains_condition() -> F.Column:
    px, py = F.col("_px"), F.col("_py")
    return ((F.col("_cx") == F.col("cx")) & (F.col("_cy") == F.col("cy"))
            & px.between(F.col("box.minx"), F.col("box.maxx"))
            & py.between(F.col("box.miny"), F.col("box.maxy"))
            & geometry.contains(F.col("edges"), px, py))


def near_cells(parts: DataFrame, radius_m: float = config.FALLBACK_RADIUS_M,
               cell_deg: float = config.CELL_DEG) -> DataFrame:
    """Polygon parts per grid cell of their box padded by the radius."""
    pad_lat = radius_m / 110_000.0
    max_abs = F.greatest(F.abs(F.col("box.miny")), F.abs(F.col("box.maxy"))) + F.lit(pad_lat)
    pad_lng = F.lit(radius_m) / (F.lit(111_000.0) * F.cos(F.radians(F.least(max_abs, F.lit(89.0)))))
    padded = parts.withColumn("_plng", pad_lng).withColumn("_plat", F.lit(pad_lat))
    return _sized(_cells(padded, cell_deg, F.col("_plat"), F.col("_plng")).select(
        "cx", "cy", F.col("aa_id").alias("_aa"), "rings", "box", "_plng", "_plat"), F.size(F.flatten("rings")))


def nearest_join(pts: DataFrame, cells: DataFrame, radius_m: float = config.FALLBACK_RADIUS_M,
                 cell_deg: float = config.CELL_DEG, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Each point with the nearest polygon whose boundary is within the radius.

    `cells` comes from `near_cells` with the same radius and cell size. Ties
    go to the lowest aa_id. Returns the point columns, area_id, distance_m
    and match_type ('buffer' or null)."""
    p = pts.select(F.col(lat).alias("_py"), F.col(lng).alias("_px")).withColumn(
        "_cx", _cell(F.col("_px"), cell_deg)).withColumn("_cy", _cell(F.col("_py"), cell_deg))
    near_cond, dist = _nearest_columns()
    cand = (p.join(cells, near_cond, "left").withColumn("_d", dist)
            .withColumnRenamed("_py", lat).withColumnRenamed("_px", lng))
    near = F.when(F.col("_d") <= F.lit(radius_m), F.struct(F.col("_d").alias("d"), F.col("_aa").alias("a")))
    best = cand.groupBy(lat, lng).agg(F.min(near).alias("_best"))
    return best.select(
        lat, lng, F.col("_best.a").alias("area_id"), F.col("_best.d").alias("distance_m"),
        F.when(F.col("_best").isNotNull(), F.lit("buffer")).alias("match_type"))


@per_context
def _nearest_columns():
    px, py = F.col("_px"), F.col("_py")
    cond = ((F.col("_cx") == F.col("cx")) & (F.col("_cy") == F.col("cy"))
            & px.between(F.col("box.minx") - F.col("_plng"), F.col("box.maxx") + F.col("_plng"))
            & py.between(F.col("box.miny") - F.col("_plat"), F.col("box.maxy") + F.col("_plat")))
    dist = F.when(F.col("_aa").isNotNull(), geometry.boundary_distance_m(F.col("rings"), px, py))
    return cond, dist


def locate_points(rows: DataFrame, cells: DataFrame, near: DataFrame | None = None,
                  radius_m: float = 0.0, cell_deg: float = config.CELL_DEG) -> DataFrame:
    """Looks each row's point up once per distinct point rounded to 6 decimals
    and attaches area_id and match_type back to every row (`lat`/`lng` stay
    unrounded). With `near` cells and a positive radius, misses of the
    containment test go to the nearest-polygon fallback."""
    keyed = rows.withColumn("_rlat", F.round("lat", 6)).withColumn("_rlng", F.round("lng", 6))
    distinct = keyed.where(F.col("_rlat").isNotNull() & F.col("_rlng").isNotNull()).select(
        F.col("_rlat").alias("lat"), F.col("_rlng").alias("lng")).distinct()
    found = contains_join(distinct, cells, cell_deg)
    if near is not None and radius_m > 0:
        misses = found.where(F.col("area_id").isNull()).select("lat", "lng")
        fallback = nearest_join(misses, near, radius_m, cell_deg).select(
            "lat", "lng", F.col("area_id").alias("_near"), F.col("match_type").alias("_near_type"))
        found = (found.join(fallback, ["lat", "lng"], "left")
                 .select("lat", "lng",
                         F.coalesce("area_id", "_near").alias("area_id"),
                         F.coalesce("match_type", "_near_type").alias("match_type")))
    # Jobs that read the located rows several times don't search the polygons again.
    lookup = stored_once(found).select(F.col("lat").alias("_rlat"), F.col("lng").alias("_rlng"),
                                       "area_id", "match_type")
    return keyed.join(lookup, ["_rlat", "_rlng"], "left").drop("_rlat", "_rlng")


def overlapping_areas(parts: DataFrame, cell_deg: float = config.CELL_DEG) -> DataFrame:
    """Pairs (area_a < area_b) of areas with polygon parts that share an interior point.
    Parts whose boxes overlap meet on a grid cell by their ids; the rings join later, so
    that they are shuffled once for each pair and not for each cell."""
    parts = parts.withColumn("pid", F.xxhash64("aa_id", "part", "rings"))
    boxes = _cells(parts.select("pid", "aa_id", "box"), cell_deg)
    close = F.expr("a.aa_id < b.aa_id and a.box.minx < b.box.maxx and b.box.minx < a.box.maxx "
                   "and a.box.miny < b.box.maxy and b.box.miny < a.box.maxy")
    same_cell = (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy"))
    pairs = boxes.alias("a").join(boxes.alias("b"), same_cell & close).select(
        F.col("a.pid").alias("pid_a"), F.col("b.pid").alias("pid_b")).distinct()
    rings = parts.select("pid", "aa_id", "rings", "box").dropDuplicates(["pid"])
    for side in "ab":
        pairs = pairs.join(rings.withColumnsRenamed({c: f"{c}_{side}" for c in rings.columns}), f"pid_{side}")
    met = pairs.where(geometry.interiors_meet(*(F.col(c) for c in ("rings_a", "box_a", "rings_b", "box_b"))))
    return met.select(F.col("aa_id_a").alias("area_a"), F.col("aa_id_b").alias("area_b")).distinct()
