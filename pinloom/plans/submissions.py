"""Enrichment of survey submissions: a point from free text, the survey's
name and business unit, and the area by containment or, for misses, by the
nearest polygon within a radius."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import points, text
from pinloom.operators.common import broadcast_if_bounded
from pinloom.plans import api
from pinloom.sources import tables as src

SUBMISSION_OUTPUT = ["name", "bunit_id", "latitude", "longitude", "state", "district", "pincode",
                     "server_created_at"]


def attach_surveys(subs: DataFrame, surveys: DataFrame) -> DataFrame:
    """Survey name, business unit as decimal text and survey_matched; the
    surveys table is a dimension, broadcast after a size check."""
    sv = broadcast_if_bounded(surveys.select(
        F.col("id").alias("_sid"), F.col("name"), F.col("bunit_id").cast("string").alias("bunit_id"),
        F.lit(True).alias("_matched")))
    joined = subs.join(sv, subs["survey_id"] == sv["_sid"], "left")
    return joined.withColumn("survey_matched", F.coalesce(F.col("_matched"), F.lit(False))).drop(
        "_sid", "_matched")


def with_text_point(subs: DataFrame) -> DataFrame:
    """Adds lat/lng of the first decimal pair in content, null unless valid."""
    p = points.valid_or_null(points.text_point(F.col("content")))
    return subs.withColumn("_tp", p).withColumn("lat", F.col("_tp.lat")).withColumn(
        "lng", F.col("_tp.lng")).drop("_tp")


def submission_rows(t, start: dt.datetime | None = None, end: dt.datetime | None = None,
                    anchor: dt.datetime | None = config.ANCHOR,
                    days: int = config.WINDOW_DAYS, windows: list[dt.datetime] | None = None) -> DataFrame:
    """Scanned submissions with survey columns, text point and, with no
    explicit range, the load window of their server time, which `windows` can restrict."""
    subs = src.scan_submissions(t.submissions, *api.bounds(start, end, windows, None, days))
    if start is not None or anchor is not None:
        subs = api.windowed(subs, "server_created_at", start, end, windows, anchor, days)
    return with_text_point(attach_surveys(subs, t.surveys))


def enriched_detail(t, start: dt.datetime | None = None, end: dt.datetime | None = None,
                    radius_m: float = config.FALLBACK_RADIUS_M, cell_deg: float = config.CELL_DEG,
                    anchor: dt.datetime | None = config.ANCHOR, days: int = config.WINDOW_DAYS,
                    windows: list[dt.datetime] | None = None) -> DataFrame:
    """Located submissions with area_id, match_type and the output columns."""
    rows = submission_rows(t, start, end, anchor, days, windows).where(F.col("lat").isNotNull())
    located = api.resolve_areas(rows, t, radius_m, cell_deg)
    return (located
            .withColumn("pincode", text.nonblank(F.col("geo_pincode")))
            .withColumn("district", text.nonblank(F.col("geo_district")))
            .withColumn("state", text.nonblank(F.col("geo_state")))
            .withColumn("latitude", F.col("lat")).withColumn("longitude", F.col("lng")))


def span_detail(t) -> DataFrame:
    """`enriched_detail` of the whole span with default settings."""
    return t.memo("sub_span", lambda: enriched_detail(t))


def enrich_submissions(t, start: dt.datetime, end: dt.datetime, **kw) -> DataFrame:
    """The 8 submission output columns for [start, end)."""
    if not start < end:
        raise ValueError(f"submission range start {start} must be before end {end}")
    return enriched_detail(t, start=start, end=end, **kw).select(*SUBMISSION_OUTPUT)


def enrich_submissions_span(t, **kw) -> DataFrame:
    """The 8 output columns plus window_start, for every window of the span."""
    return enriched_detail(t, **kw).select(*SUBMISSION_OUTPUT, "window_start")
