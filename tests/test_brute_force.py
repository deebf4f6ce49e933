"""Jobs without reference SQL against brute-force versions written here in
plain Python, over the shared tables."""

from __future__ import annotations

import json
import math
from collections import Counter
import re
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pinloom.functions import urls
from pinloom.plans import jobs


NUMBER = r"[-+]?\d*\.?\d+(?:[eE][-+]?\d+)?"
TWO_NUMBERS = re.compile(rf"({NUMBER})(?:\s*,\s*|\s+)({NUMBER})", re.ASCII)
AXES = ({"lat", "latitude"}, {"lng", "lon", "long", "longitude"})


def number_or_none(value):
    try:
        return float(value)
    except ValueError:
        return None


def is_place(lat, lng):
    return 0 < abs(lat) <= 90 and 0 < abs(lng) <= 180


def first_two_numbers(value):
    found = (TWO_NUMBERS.search(part) for part in re.split("[|;]", value.replace("+", " ")))
    return next(((float(m[1]), float(m[2])) for m in found if m), None)


def expected_point(path, query_string):
    """The point of a URL, or None: named numbers decide if there are two, waypoint lists else."""
    before_fragment = (path or query_string or "").partition("#")[0]
    first = {}
    for pair in before_fragment.partition("?")[2].split("&"):
        key, _, value = (unquote_plus(side) for side in pair.partition("="))
        if value:
            first.setdefault(key, value)
    named = [number_or_none(([first[k] for k in first if k.lower() in axis] or [""])[-1]) for axis in AXES]
    if None not in named:
        return tuple(named) if is_place(*named) else None
    pairs = [first_two_numbers(first[k]) for k in ("origins", "origin", "source", "path") if k in first]
    return next((p for p in pairs if p and is_place(*p)), None)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_url_point_matches_python(spark, sf001):
    want = {r["id"]: expected_point(r["path"], r["query_string"]) for r in _table(sf001, "request_logs")}
    got = {r["id"]: (None if r["lat"] is None else (r["lat"], r["lng"]))
           for r in jobs.url_point(spark, sf001).collect()}
    bad = [i for i in want if want[i] != got[i]]
    assert not bad, [(i, want[i], got[i]) for i in bad[:5]]


def test_a_query_ends_at_the_first_hash_sign(spark):
    rows = ["/x#f?lat=12.5&lng=77.5", "/x?lat=12.5&lng=77.5#f?lat=1", "/x?lat=1#f&lng=2", "/x", None, "/x?a=1?b=2&c==3&d=&e"]
    df = spark.createDataFrame(list(enumerate(rows)), "id long, url string")
    got = {r.id: [(p.position, p.key, p.value) for p in r.ps] for r in df.select("id", urls.params(F.col("url")).alias("ps")).collect()}
    assert got == {0: [], 1: [(1, "lat", "12.5"), (2, "lng", "77.5")], 2: [(1, "lat", "1")], 3: [], 4: [],
                   5: [(1, "a", "1?b=2"), (2, "c", "=3")]}


def _ring_contains(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if ((y1 > y) != (y2 > y)) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _on_edge(ring, x, y):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if abs(cross) <= 1e-12 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def _parse(geom):
    g = re.sub(r"\s*([(),])\s*", r"\1", geom.strip().upper())
    if g.startswith("POLYGON((") and g.endswith("))"):
        polys = [g[len("POLYGON(("):-2]]
    elif g.startswith("MULTIPOLYGON(((") and g.endswith(")))"):
        polys = g[len("MULTIPOLYGON((("):-3].split(")),((")
    else:
        return None
    out = []
    for p in polys:
        rings = []
        for r in p.split("),("):
            try:
                pts = [tuple(float(v) for v in pos.split()) for pos in r.split(",")]
            except ValueError:
                return None
            if any(len(q) != 2 for q in pts) or len(pts) < 4 or pts[0] != pts[-1]:
                return None
            rings.append(pts)
        out.append(rings)
    return out


def test_contains_join_matches_brute_force(spark, sf001):
    parts = []
    for r in jobs.active_boundaries(spark, sf001).collect():
        for poly in _parse(r["geom"]) or []:
            xs = [x for ring in poly for x, _ in ring]
            ys = [y for ring in poly for _, y in ring]
            parts.append((r["aa_id"], poly, min(xs), max(xs), min(ys), max(ys)))
    got = jobs.contains_join(spark, sf001).collect()
    mismatches = []
    for row in got:
        x, y = row["lng"], row["lat"]
        hits = [a for a, poly, x0, x1, y0, y1 in parts
                if x0 <= x <= x1 and y0 <= y <= y1
                and sum(_ring_contains(ring, x, y) for ring in poly) % 2 == 1
                and not any(_on_edge(ring, x, y) for ring in poly)]
        want = min(hits) if hits else None
        if want != row["area_id"]:
            mismatches.append((y, x, want, row["area_id"]))
    assert not mismatches, mismatches[:5]


def _vincenty(lat1, lon1, lat2, lon2):
    """Geodesic distance in metres on WGS84 (Vincenty's inverse formula)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * su1 * su2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-12:
            break
    u2s = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2s / 16384 * (4096 + u2s * (-768 + u2s * (320 - 175 * u2s)))
    B = u2s / 1024 * (256 + u2s * (-128 + u2s * (74 - 47 * u2s)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm * c2sm) - B / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * A * (sig - ds)


def _boundary_distance(poly, lat, lng, steps=400):
    best = float("inf")
    for ring in poly:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if min(abs(y1 - lat), abs(y2 - lat)) > 0.1 and (y1 - lat) * (y2 - lat) > 0:
                continue
            for k in range(steps + 1):
                t = k / steps
                best = min(best, _vincenty(lat, lng, y1 + t * (y2 - y1), x1 + t * (x2 - x1)))
    return best


def test_nearest_join_distances_are_geodesic(spark, sf001):
    polys = {}
    for r in jobs.active_boundaries(spark, sf001).collect():
        for poly in _parse(r["geom"]) or []:
            polys.setdefault(r["aa_id"], []).append(poly)
    rows = [r for r in jobs.nearest_join(spark, sf001).collect() if r["area_id"] is not None]
    assert rows
    for r in rows[:20]:
        ref = min(_boundary_distance(p, r["lat"], r["lng"]) for p in polys[r["area_id"]])
        assert abs(r["distance_m"] - ref) <= max(1.0, 0.005 * ref), (r, ref)


def _named(label):
    """An area's name without the pincode that its label starts with."""
    return re.sub(r"[0-9]{6}\s*[-–]?\s*", "", label, count=1).strip() if re.match("[0-9]{6}", label) else label


def _fold(chain):
    """(pincode, district, state) of a chain of areas: the first area with a pincode, then
    the first named one that can be a district, then the next that ends the chain."""
    labels = [(area["aa_order"], (area["display_name"] or "").strip()) for area in chain]
    pins = [re.search(r"(?<!\w)[0-9]{6}(?!\w)" if level == 55 else r"^[0-9]{6}(?=\s*$|\s*[-–])", label) for level, label in labels]
    begin = next((i for i, pin in enumerate(pins) if pin), None)
    if begin is None:
        return None, None, None
    above = [(level, _named(label)) for level, label in labels[begin + 1:] if level is not None or label]
    top = next((i for i, (level, _) in enumerate(above) if level == 9), len(above))
    district = next((i for i, (level, name) in enumerate(above[:top]) if level in (8, None) and name), top)
    state = next((i for i, (level, _) in enumerate(above) if level == 9 or level is None and i > district), None)
    return (pins[begin][0], above[district][1] if district < top else None,
            (above[state][1] or None) if state is not None else None)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_area_triplets_match_python_walk(spark, sf001, which):
    folder = sf001 if which == "sf0.01" else sf001.replace("sf0.01", "odd")
    areas = _table(folder, "areas")
    current = {a["id"]: a for a in areas if a["to_date"] is None}
    want = {}
    for a in current.values():
        if a["aa_order"] != 55:
            continue
        chain, node = [a], a
        while len(chain) < 10 and node["parent_id"] is not None and node["parent_id"] in current:
            node = current[node["parent_id"]]
            chain.append(node)
        want[a["id"]] = _fold(chain)
    got = {r["area_id"]: (r["pincode"], r["district"], r["state"])
           for r in jobs.area_triplets(spark, folder).collect()}
    assert got == want


def test_hierarchy_audit_matches_python(spark, sf001):
    folder = sf001.replace("sf0.01", "odd")
    areas = _table(folder, "areas")
    by_id = {a["id"]: a for a in areas}
    current = {a["id"]: a for a in areas if a["to_date"] is None}
    want = {}
    for a in current.values():
        if a["aa_order"] != 55:
            continue
        chain, node = [a], a
        while len(chain) < 10 and node["parent_id"] is not None and node["parent_id"] in current:
            node = current[node["parent_id"]]
            chain.append(node)
        issues = set()
        last = chain[-1]
        if len(chain) < 10 and last["parent_id"] is not None:
            issues.add("missing_parent" if last["parent_id"] not in by_id else "retired_parent")
        if len(chain) >= 10:
            issues.add("depth_limit")
        for name, value in zip(("no_pincode", "no_district", "no_state"), _fold(chain)):
            if value is None:
                issues.add(name)
        if issues:
            want[a["id"]] = (len(chain), sorted(issues))
    got = {r["area_id"]: (r["chain_length"], list(r["issues"]))
           for r in jobs.hierarchy_integrity_audit(spark, folder).collect()}
    assert got == want


def test_boundary_audit_matches_python(spark, sf001):
    folder = sf001.replace("sf0.01", "odd")
    cur55 = {a["id"] for a in _table(folder, "areas") if a["to_date"] is None and a["aa_order"] == 55}
    want = Counter()
    for b in _table(folder, "boundaries"):
        issues = []
        if _parse(b["geom"]) is None:
            issues.append("bad_wkt")
        if b["to_date"] is not None:
            issues.append("retired")
        if b["aa_order"] != 55:
            issues.append("level_not_55")
        if b["aa_id"] not in cur55:
            issues.append("area_not_current")
        if issues:
            want[(b["aa_id"], tuple(sorted(issues)))] += 1
    got = Counter((r["aa_id"], tuple(r["issues"])) for r in jobs.boundary_validity_audit(spark, folder).collect())
    assert got == want


def paths_of(value, path=None):
    """(path, type) of every value in parsed JSON."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in paths_of(v, k if path is None else f"{path}.{k}")}
    if isinstance(value, list):
        return {p for v in value for p in paths_of(v, f"{path or ''}[]")}
    kind = "null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number"
    return {(path or "", kind)}


def test_payload_paths_match_python(spark, sf001):
    asked, want, types = {}, Counter(), {}
    for r in jobs.scan_requests(spark, sf001).where("requestid is not null").collect():
        asked.setdefault(r.requestid, []).append(r.api_type)
    for r in _table(sf001, "response_logs"):
        try:
            found = paths_of(json.loads(r["data"] or ""))
        except ValueError:
            continue
        for api_type in asked.get(r["requestid"], []):
            want.update({(api_type, path) for path, _ in found})
            for path, kind in found:
                types.setdefault((api_type, path), set()).add(kind)
    got = {(r.api_type, r.path): (r.payloads, r.types) for r in jobs.payload_paths(spark, sf001).collect()}
    assert got == {key: (n, sorted(types[key])) for key, n in want.items()} and got
