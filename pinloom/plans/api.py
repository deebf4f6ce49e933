"""Enrichment of API logs: requests, their responses and session activity
of a window, or of every window of the span at once, to located rows with
pincode, district and state.

The whole job is one plan: scans with pushed-down time and endpoint
filters, a shuffle join of requests to responses on the request id, one
projection that parses URLs and payloads, a lookup of distinct points in
the polygon grid, and broadcast joins to the folded area hierarchy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import text, timecols, urls
from pinloom.operators import hierarchy, logs, spatial
from pinloom.operators.common import broadcast_if_bounded, computed_once, stored_once
from pinloom.sources import tables as src

ENRICHED_COLUMNS = ["bunit_id", "tenant_id", "api_type", "api_version", "latitude", "longitude",
                    "state", "district", "pincode", "address", "created_at"]

# Columns kept beside the output for audits: window, row identity, point,
# match and the source and spatial fields.
DETAIL_COLUMNS = ["window_start", "window_end", "source", "id", "requestid", "session_id",
                  "response_created_at", "lat", "lng", "point_from", "area_id", "match_type",
                  "src_pincode", "src_district", "src_state", "src_address",
                  "geo_pincode", "geo_district", "geo_state"]

# What the lookup of areas and the output need of a parsed row.
PARSED_COLUMNS = ["bunit_id", "tenant_id", "api_type", "api_version", "created_at", "outcome",
                  *(c for c in DETAIL_COLUMNS if c not in ("area_id", "match_type") and not c.startswith("geo_"))]


def windowed(df: DataFrame, ts: str, start, end, windows, anchor, days) -> DataFrame:
    """`df` with the window of each row: [start, end) if given, else that of its `ts` on the
    grid of the anchor, and only those in `windows` if given."""
    if start is not None:
        return (df.withColumn("window_start", timecols.lit_instant(start))
                .withColumn("window_end", timecols.lit_instant(end)))
    df = src.with_window(df, ts, anchor, days)
    return df if windows is None else df.where(F.col("window_start").isin(*map(timecols.lit_instant, windows)))


def bounds(start, end, windows, anchor, days) -> tuple[dt.datetime, dt.datetime | None]:
    """The times between which rows are read, for the scan to skip others."""
    if start is not None:
        return start, end
    return (min(windows), max(windows) + dt.timedelta(days=days)) if windows else (anchor, end)


def union_rows(t, start: dt.datetime | None = None, end: dt.datetime | None = None,
               windows: list[dt.datetime] | None = None, anchor: dt.datetime = config.ANCHOR, days: int = config.WINDOW_DAYS,
               allowed=config.ALLOWED_API_TYPES, session_types=config.SESSION_API_TYPES,
               few_requests: bool | None = None) -> DataFrame:
    """Joined request rows plus scanned session rows, with their window.

    With start and end, one window [start, end); with `windows`, those that start
    then; otherwise every window of the span, each row in the window of its own
    created_at. `few_requests` says that most responses belong to other requests, as
    they do outside of some windows."""
    lo, hi = bounds(start, end, windows, anchor, days)
    req = windowed(src.scan_requests(t.request_logs, lo, hi, allowed), "created_at", start, end, windows, anchor, days)
    ses = windowed(src.scan_sessions(t.session_activities, lo, hi, session_types), "created_at", start, end, windows, anchor, days)
    some = start is not None or windows is not None
    joined = logs.attach_responses(req, t.response_logs, few_requests=some if few_requests is None else few_requests)
    return logs.union_sources(joined, ses)


def parsed_rows(t, **kw) -> DataFrame:
    """`union_rows` with the derived columns of `logs.parse_rows`."""
    return logs.parse_rows(union_rows(t, **kw))


def polygon_parts(t) -> DataFrame:
    """Valid parts of the active boundaries, kept for every job of `t`."""
    return t.memo("parts", lambda: computed_once(spatial.polygon_parts(src.active_boundaries(t.boundaries, t.areas))))


def contain_cells(t, cell_deg: float = config.CELL_DEG) -> DataFrame:
    return t.memo(f"cells:{cell_deg}", lambda: spatial.contain_cells(polygon_parts(t), cell_deg))


def near_cells(t, radius_m: float, cell_deg: float = config.CELL_DEG) -> DataFrame:
    return t.memo(f"near:{radius_m}:{cell_deg}",
                  lambda: spatial.near_cells(polygon_parts(t), radius_m, cell_deg))


def triplets(t) -> DataFrame:
    """(area_id, geo_pincode, geo_district, geo_state), broadcast after a size check."""
    def build():
        trip = hierarchy.area_triplets(t.areas).select(
            "area_id", F.col("pincode").alias("geo_pincode"),
            F.col("district").alias("geo_district"), F.col("state").alias("geo_state"))
        return broadcast_if_bounded(computed_once(trip))
    return t.memo("triplets", build)


def resolve_areas(rows: DataFrame, t, radius_m: float = 0.0,
                  cell_deg: float = config.CELL_DEG) -> DataFrame:
    """Rows with `lat`/`lng` gain area_id, match_type and geo_pincode,
    geo_district, geo_state of the area found for their point."""
    near = near_cells(t, radius_m, cell_deg) if radius_m > 0 else None
    located = spatial.locate_points(rows, contain_cells(t, cell_deg), near, radius_m, cell_deg)
    return located.join(triplets(t), "area_id", "left")


def overlay(df: DataFrame) -> DataFrame:
    """Each of pincode, district, state: the spatial value when non-empty,
    else the cleaned source value."""
    for f in ("pincode", "district", "state"):
        df = df.withColumn(f, F.coalesce(text.blank_to_null(F.col(f"geo_{f}")), F.col(f"src_{f}")))
    return df.withColumn("address", F.col("src_address"))


def rejected_id() -> F.Column:
    """What names a dropped row: the first non-empty of session id, request id and row id."""
    return F.coalesce(text.blank_to_null(F.col("session_id")), text.blank_to_null(F.col("requestid")), F.col("id").cast("string"))


def enriched_detail(t, start: dt.datetime | None = None, end: dt.datetime | None = None,
                    anchor: dt.datetime = config.ANCHOR, days: int = config.WINDOW_DAYS,
                    cell_deg: float = config.CELL_DEG, dropped: bool = False, **scan) -> DataFrame:
    """Kept rows with every intermediate column: window, source ids, point,
    matched area, source and spatial fields, and the 11 output columns. With `dropped`
    the other rows are there too, told apart by their outcome."""
    parsed = parsed_rows(t, start=start, end=end, anchor=anchor, days=days, **scan)
    session = F.col("source") == "session"
    kept = (logs.clean_source_fields(parsed if dropped else parsed.where(F.col("outcome") == "kept"))
            .withColumn("lat", F.col("point.lat")).withColumn("lng", F.col("point.lng"))
            .withColumn("bunit_id", F.when(session, urls.brand_from_path(F.col("path")))
                        .otherwise(F.col("bunit_id")))
            .withColumn("api_version", F.when(session, urls.version_from_api(F.col("api_type")))
                        .otherwise(F.col("api_version")))
            .withColumn("tenant_id", F.when(session, F.lit(None).cast("string"))
                        .otherwise(F.col("tenant_id"))))
    # Both the distinct points and the rows they are looked up for come from the parsed rows.
    kept = stored_once(kept.select(*PARSED_COLUMNS))
    out = (overlay(resolve_areas(kept, t, 0.0, cell_deg))
           .withColumn("latitude", F.col("lat")).withColumn("longitude", F.col("lng")))
    for c in ("tenant_id", "api_type", "api_version", "state", "district", "pincode", "address"):
        out = out.withColumn(c, text.blank_to_null(F.col(c)))
    return out.select(*ENRICHED_COLUMNS, *DETAIL_COLUMNS, "outcome")


def loaded_rows(t, **kw) -> DataFrame:
    """What a load keeps of its logged rows: the enriched columns, window_start, the id of the
    logged request, the outcome and, for dropped rows, the id that the dead-letter list names them by."""
    return enriched_detail(t, dropped=True, **kw).select(*ENRICHED_COLUMNS, "window_start", *loaded_columns())


def loaded_columns() -> list[F.Column]:
    """log_id, rejected_id and outcome, from the columns of `enriched_detail`."""
    return [F.when(F.col("source") == "request", F.col("id")).alias("log_id"),
            F.when(F.col("outcome") != "kept", rejected_id()).alias("rejected_id"), F.col("outcome")]


def span_detail(t) -> DataFrame:
    """`enriched_detail` of the whole span with default settings."""
    return t.memo("api_span", lambda: enriched_detail(t))


def enrich_api_logs(t, start: dt.datetime, end: dt.datetime, **kw) -> DataFrame:
    """The 11 enriched columns of one window [start, end)."""
    return enriched_detail(t, start=start, end=end, **kw).select(*ENRICHED_COLUMNS)


def enrich_api_span(t, **kw) -> DataFrame:
    """The 11 enriched columns plus window_start, for every window of the span."""
    return enriched_detail(t, **kw).select(*ENRICHED_COLUMNS, "window_start")
