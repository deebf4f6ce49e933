"""Every job of the package as a function of (spark, folder).

`folder` holds the input tables (see `sources.tables.read_table`). Jobs
that concern one window run here over every window of the span at once,
each row in the window of its own time, so their work grows with the
tables. Jobs that write (sinks, scheduled runs, streams) write under a
fresh folder inside the cluster's checkpoint folder and return what they
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import geometry, payload, points, text, timecols, urls
from pinloom.operators import hierarchy, logs, reports, spatial, trips, windows
from pinloom.operators.common import broadcast_if_bounded, stored_once, work_dir
from pinloom.plans import api, runs, submissions as subs
from pinloom.sources import tables as src
from pinloom.sources.tables import Tables
from pinloom.streaming import loads

ZONE = config.ZONE


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- scans

def scan_requests(spark, folder):
    return src.scan_requests(_t(spark, folder).request_logs, config.ANCHOR, None)


def scan_sessions(spark, folder):
    return src.scan_sessions(_t(spark, folder).session_activities, config.ANCHOR, None)


def scan_submissions(spark, folder):
    return src.scan_submissions(_t(spark, folder).submissions, config.ANCHOR, None)


def active_boundaries(spark, folder):
    t = _t(spark, folder)
    return src.active_boundaries(t.boundaries, t.areas)


# ---------------------------------------------------------------- extraction

def _request_params(t: Tables) -> DataFrame:
    r = t.request_logs
    return r.select("id", urls.params(urls.url_text(F.col("path"), F.col("query_string"))).alias("ps"))


def url_params(spark, folder):
    return _request_params(_t(spark, folder)).select("id", F.inline("ps"))


def url_point(spark, folder):
    t = _t(spark, folder)
    p = logs.lateral(_request_params(t), firsts=urls.first_values(F.col("ps")))
    return p.select("id", _point_columns(urls.url_point(F.col("firsts"))))


def _point_columns(p: F.Column):
    return F.inline(F.array(F.struct(p["lat"].alias("lat"), p["lng"].alias("lng"))))


def pair_list_point(spark, folder):
    rows = url_params(spark, folder).where(F.col("key").isin(*config.PAIR_KEYS))
    return rows.select("id", "position", "key", _point_columns(points.first_pair(F.col("value"))))


def directions_origin(spark, folder):
    t = _t(spark, folder)
    r = t.request_logs.select("id", urls.url_text(F.col("path"), F.col("query_string")).alias("u"))
    r = r.where(urls.is_directions_path(F.col("u")))
    return r.select("id", _point_columns(urls.directions_origin(F.col("u"), urls.params(F.col("u")))))


def wkt_points(spark, folder):
    r = _t(spark, folder).response_logs
    p = logs.lateral(r, p=points.wkt_point(F.col("data")))
    return p.where(F.col("p").isNotNull()).select(
        "requestid", "created_at", F.col("p.lat").alias("lat"), F.col("p.lng").alias("lng"))


def _payloads(t: Tables) -> DataFrame:
    return t.response_logs.withColumn("pay", payload.scan(F.col("data")))


def json_point(spark, folder):
    return _payloads(_t(spark, folder)).select(
        "requestid", "created_at", F.col("pay.lat").alias("lat"), F.col("pay.lng").alias("lng"))


def json_fields(spark, folder):
    return _payloads(_t(spark, folder)).select(
        "requestid", "created_at", *[F.col(f"pay.{f}").alias(f) for f in
                                     ("pincode", "district", "state", "address")])


def payload_paths(spark, folder):
    """Per endpoint, the paths at which its response payloads hold values, how many do, and of
    which types, to choose the keys that points and area fields are read from.

    Payloads are walked where they are read; only counts of their paths meet the requests."""
    t = _t(spark, folder)
    found = t.response_logs.where("requestid is not null").select("requestid", payload.value_paths(F.col("data")).alias("paths"))
    # A path with values of two types is there twice, and counts once.
    marked = F.transform("paths", lambda p, i: F.struct(p["path"].alias("path"), p["type"].alias("type"), (
        (i == 0) | (F.get(F.col("paths"), i - 1)["path"] != p["path"])).cast("long").alias("first")))
    answers = found.select("requestid", F.inline(marked)).groupBy("requestid", "path", "type").agg(F.sum("first").alias("payloads"))
    asked = (src.scan_requests(t.request_logs, config.ANCHOR, None).where("requestid is not null")
             .groupBy("requestid", "api_type").agg(F.count(F.lit(1)).alias("requests")))
    return (answers.join(asked, "requestid").groupBy("api_type", "path")
            .agg(F.sum(F.col("payloads") * F.col("requests")).alias("payloads"), F.array_sort(F.collect_set("type")).alias("types")))


def url_fields(spark, folder):
    t = _t(spark, folder)
    p = logs.lateral(_request_params(t), firsts=urls.first_values(F.col("ps")))
    p = logs.lateral(p, f=urls.url_fields(F.col("firsts")))
    return p.select("id", *[F.col(f"f.{c}").alias(c) for c in ("pincode", "district", "state", "address")])


def text_point(spark, folder):
    s = subs.with_text_point(_t(spark, folder).submissions.select("id", "content"))
    return s.where(F.col("lat").isNotNull()).select("id", "lat", "lng")


def brand_and_version(spark, folder):
    t = _t(spark, folder)
    ses = t.session_activities.select(F.lit("session").alias("source"), "id", "path", "api_type")
    req = t.request_logs.select(F.lit("request").alias("source"), "id", "path", "api_type")
    return logs.brand_and_version(ses.unionByName(req)).select(
        "source", "id", "bunit_from_path", "version_from_api")


def clean_admin_fields(spark, folder):
    keys = config.PINCODE_KEYS + config.DISTRICT_KEYS + config.STATE_KEYS + config.ADDRESS_KEYS
    p = url_params(spark, folder).where(F.lower("key").isin(*keys))
    k = F.lower("key")
    field = (F.when(k.isin(*config.PINCODE_KEYS), "pincode").when(k.isin(*config.DISTRICT_KEYS), "district")
             .when(k.isin(*config.STATE_KEYS), "state").otherwise("address"))
    p = p.withColumn("field", field)
    clean = F.when(F.col("field") == "pincode", text.clean_pincode(F.col("value"))).otherwise(
        text.clean_name_field(F.col("value")))
    return p.select("id", "position", "field", F.col("value").alias("raw"), clean.alias("clean"))


def parse_area_labels(spark, folder):
    a = _t(spark, folder).areas
    return a.select("id", "aa_order", text.label_pincode(F.col("display_name")).alias("label_pincode"),
                    text.clean_area_name(F.col("display_name")).alias("clean_name"))


def valid_points(spark, folder):
    s = _t(spark, folder).session_activities
    return s.where(points.is_valid(F.col("searched_latitude"), F.col("searched_longitude"))).select(
        "id", F.col("searched_latitude").alias("latitude"), F.col("searched_longitude").alias("longitude"))


# ---------------------------------------------------------------- joins and parsing

def attach_responses(spark, folder):
    t = _t(spark, folder)
    req = src.scan_requests(t.request_logs, config.ANCHOR, None)
    return logs.attach_responses(req, t.response_logs)


def attach_surveys(spark, folder):
    t = _t(spark, folder)
    s = src.scan_submissions(t.submissions, config.ANCHOR, None)
    return subs.attach_surveys(s, t.surveys).select(
        "id", "content", "survey_id", "server_created_at", "name", "bunit_id", "survey_matched")


def union_sources(spark, folder):
    return api.union_rows(_t(spark, folder)).select(*logs.UNION_COLUMNS)


def _parsed(spark, folder) -> DataFrame:
    return api.parsed_rows(_t(spark, folder))


def flag_errors(spark, folder):
    p = _parsed(spark, folder).where(F.col("source") == "request")
    return p.select("id", "requestid", "response_created_at", "is_error")


def resolve_point(spark, folder):
    return _parsed(spark, folder).select(
        "source", "id", "requestid", "response_created_at",
        F.col("point.lat").alias("lat"), F.col("point.lng").alias("lng"), "point_from")


def merge_source_fields(spark, folder):
    return _parsed(spark, folder).select(
        "source", "id", "requestid", "response_created_at",
        *[F.col(f"src_{f}").alias(f) for f in ("pincode", "district", "state", "address")])


def classify_rows(spark, folder):
    return _parsed(spark, folder).select(
        "source", "id", "requestid", "session_id", "response_created_at", "outcome")


def overlay_admin(spark, folder):
    d = api.span_detail(_t(spark, folder))
    return d.select("source", "id", "requestid", "response_created_at", "pincode", "district",
                    "state", "address", "lat", "lng")


# ---------------------------------------------------------------- spatial and hierarchy

def _parts(t: Tables) -> DataFrame:
    return api.polygon_parts(t)


def contains_join(spark, folder):
    t = _t(spark, folder)
    p = _parsed(spark, folder).where(F.col("point").isNotNull())
    pts = p.select(F.round("point.lat", 6).alias("lat"), F.round("point.lng", 6).alias("lng")).distinct()
    return spatial.contains_join(pts, api.contain_cells(t))


def _submission_points(t: Tables) -> DataFrame:
    s = subs.with_text_point(t.submissions.select("id", "content"))
    return (s.where(F.col("lat").isNotNull())
            .select(F.round("lat", 6).alias("lat"), F.round("lng", 6).alias("lng")).distinct())


def nearest_join(spark, folder):
    t = _t(spark, folder)
    found = spatial.contains_join(_submission_points(t), api.contain_cells(t))
    misses = found.where(F.col("area_id").isNull()).select("lat", "lng")
    radius = config.FALLBACK_RADIUS_M
    return spatial.nearest_join(misses, api.near_cells(t, radius), radius)


def locate_distinct_points(spark, folder):
    t = _t(spark, folder)
    p = _parsed(spark, folder).where(F.col("point").isNotNull()).select(
        "source", "id", "requestid", "response_created_at", "point.lat", "point.lng")
    located = spatial.locate_points(stored_once(p), api.contain_cells(t))
    return located.select("source", "id", "requestid", "response_created_at", "lat", "lng",
                          "area_id", "match_type")


def trip_flows(spark, folder):
    """Monthly requests from one pincode to another, of all allowed calls that name both ends."""
    t = _t(spark, folder)
    requests = src.scan_requests(t.request_logs, config.ANCHOR, None)
    return trips.flows(trips.ends(requests), api.contain_cells(t), api.triplets(t), ZONE)


def area_ancestors(spark, folder):
    return hierarchy.area_ancestors(_t(spark, folder).areas).select(
        "start_id", "depth", "node_id", "display_name", "aa_order")


def area_triplets(spark, folder):
    return hierarchy.area_triplets(_t(spark, folder).areas)


def lookup_by_pincode(spark, folder):
    t = _t(spark, folder)
    merged = logs.clean_source_fields(_parsed(spark, folder)).select(F.col("src_pincode").alias("pincode"))
    return hierarchy.lookup_by_pincode(merged, t.areas, t.boundaries)


# ---------------------------------------------------------------- enrichment

def _enriched(t: Tables) -> DataFrame:
    return api.span_detail(t).select(*api.ENRICHED_COLUMNS)


def _located(t: Tables) -> DataFrame:
    return subs.span_detail(t).select(*subs.SUBMISSION_OUTPUT)


def enrich_api_logs(spark, folder):
    """Loads every window: enriched rows, dead letters, rows without an area, and ledger."""
    return runs.enrich_span(_t(spark, folder), _work(spark)).select(*api.ENRICHED_COLUMNS)


def enrich_submissions(spark, folder):
    """Exports the submissions of every window, each different row once, and returns all."""
    t = _t(spark, folder)
    starts = runs.span_windows(t, ("submissions",), "server_created_at")
    return runs.load_submissions(t, _work(spark), starts).select(*subs.SUBMISSION_OUTPUT)


def reportable_rows(spark, folder):
    return reports.reportable(_enriched(_t(spark, folder))).select(*api.ENRICHED_COLUMNS)


def incomplete_rows(spark, folder):
    e = _enriched(_t(spark, folder))
    missing = None
    for c in ("pincode", "district", "state"):
        m = F.col(c).isNull() | (F.col(c) == "")
        missing = m if missing is None else missing | m
    return e.where(missing)


def unresolved_rows(spark, folder):
    t = _t(spark, folder)
    return runs.unresolved_of(api.span_detail(t), subs.span_detail(t))


def rejected_ids(spark, folder):
    return runs.rejected_rows(_parsed(spark, folder))


def resolve_unlocated_by_pincode(spark, folder):
    t = _t(spark, folder)
    # Their pincodes are looked up before they are filled, without joining all rows to their areas again.
    d = stored_once(api.span_detail(t).where(F.col("area_id").isNull() & F.col("pincode").isNotNull())
                    .select(*api.ENRICHED_COLUMNS))
    look = broadcast_if_bounded(hierarchy.lookup_by_pincode(d.select("pincode"), t.areas, t.boundaries)
                                .select("pincode", F.col("district").alias("_ld"), F.col("state").alias("_ls")))
    out = (d.join(look, "pincode", "left")
           .withColumn("district", F.coalesce("_ld", "district"))
           .withColumn("state", F.coalesce("_ls", "state")))
    return out.select(*api.ENRICHED_COLUMNS)


# ---------------------------------------------------------------- reports

def monthly_counts(spark, folder):
    return reports.monthly_counts(_enriched(_t(spark, folder)), ZONE)


def tag_report_groups(spark, folder):
    return reports.tag_report_groups(monthly_counts(spark, folder), _t(spark, folder).report_groups)


def geo_rollup(spark, folder):
    return reports.geo_rollup(tag_report_groups(spark, folder))


def submission_rollup(spark, folder):
    return reports.submission_rollup(_located(_t(spark, folder)), ZONE)


def compare_sources(spark, folder):
    return reports.compare_sources(geo_rollup(spark, folder), submission_rollup(spark, folder))


def rank_report(spark, folder):
    t = _t(spark, folder)
    return runs.reports_for(t, api.span_detail(t), subs.span_detail(t))


def monthly_report(spark, folder):
    """Publishes the reports of every month and returns them."""
    t = _t(spark, folder)
    return runs.publish_months(t, _enriched(t), _located(t), f"{_work(spark)}/reports")


def report_without_submissions(spark, folder):
    """Publishes the reports of every month where submissions aren't exported."""
    t = _t(spark, folder)
    return runs.publish_months(t, _enriched(t), None, f"{_work(spark)}/reports")


def monthly_report_changes(spark, folder):
    """Which areas gained, lost, appeared or vanished from one month's reports to the next."""
    return reports.month_changes(geo_rollup(spark, folder))


def unified_pincode_report(spark, folder):
    """Monthly hits per pincode under one district and state, however they are spelled in the rows."""
    t = _t(spark, folder)
    rows = reports.reportable(_enriched(t)).where(F.col("created_at").isNotNull())
    official = hierarchy.lookup_by_pincode(rows.select("pincode"), t.areas, t.boundaries)
    return reports.unified_pincodes(rows, official, ZONE)


def top_pincodes_per_group(spark, folder):
    r = rank_report(spark, folder)
    return r.where((F.col("level") == "pincode") & (F.col("position") <= 10))


def daily_state_hits(spark, folder):
    r = reports.reportable(_enriched(_t(spark, folder)))
    return (r.groupBy(timecols.local_date(F.col("created_at"), ZONE).alias("day"), "state")
            .agg(F.count(F.lit(1)).alias("hits")))


def brand_monthly_activity(spark, folder):
    e = _enriched(_t(spark, folder)).where(F.col("created_at").isNotNull())
    p6 = text.report_pincode(F.col("pincode"))
    ok = (p6.isNotNull() & reports._usable(F.col("district")) & reports._usable(F.col("state")))
    e = e.withColumn("_ok", ok).withColumn("_p6", F.when(ok, p6))
    return (e.groupBy(timecols.local_month(F.col("created_at"), ZONE).alias("month"), "bunit_id")
            .agg(F.count(F.lit(1)).alias("enriched_rows"),
                 F.count_if("_ok").alias("reportable_rows"),
                 F.countDistinct("_p6").alias("distinct_pincodes")))


def approx_distinct_points_per_pincode(spark, folder):
    """Distinct rounded points per month and pincode, counted exactly by a
    two-level aggregation (which is within any approximation bound)."""
    r = reports.reportable(_enriched(_t(spark, folder))).where(F.col("created_at").isNotNull())
    pts = r.select(timecols.local_month(F.col("created_at"), ZONE).alias("month"), "pincode",
                   F.round("latitude", 6).alias("la"), F.round("longitude", 6).alias("lo")).distinct()
    return pts.groupBy("month", "pincode").agg(F.count(F.lit(1)).alias("approx_points"))


# ---------------------------------------------------------------- windows and ledger

def assign_windows(spark, folder):
    return windows.assign_windows(_t(spark, folder).request_logs)


def pending_rows(spark, folder):
    t = _t(spark, folder)
    return windows.pending_rows(t.window_ledger, t.request_logs, dt.datetime.now(dt.timezone.utc))


def rows_in_last_success(spark, folder):
    t = _t(spark, folder)
    return windows.rows_in_last_success(t.window_ledger, t.submissions)


def touched_months(spark, folder):
    return windows.touched_months(_t(spark, folder).window_ledger)


def window_ledger(spark, folder):
    t = _t(spark, folder)
    new = windows.window_rows(t.request_logs)
    return windows.upsert_ledger(t.window_ledger, new)


def window_progress(spark, folder):
    t = _t(spark, folder)
    return windows.window_progress(t.window_ledger, t.request_logs, ZONE)


def window_late_arrivals(spark, folder):
    t = _t(spark, folder)
    return windows.late_arrivals(t.window_ledger, t.request_logs, t.request_arrivals)


# ---------------------------------------------------------------- run summaries and audits

def outcome_counts(spark, folder):
    p = _parsed(spark, folder)
    return (p.groupBy("window_start", "window_end")
            .agg(F.count_if(F.col("outcome") == "kept").alias("kept"),
                 F.count_if(F.col("outcome") == "dropped_error").alias("dropped_error"),
                 F.count_if(F.col("outcome") == "dropped_no_latlong").alias("dropped_no_latlong")))


def _by_source(t: Tables) -> DataFrame:
    a = api.span_detail(t).select(F.lit("api").alias("source"), "window_start", "match_type",
                                      "pincode", "district", "state")
    s = subs.span_detail(t).select(F.lit("submissions").alias("source"), "window_start",
                                       "match_type", "pincode", "district", "state")
    return a.unionByName(s)


def match_stats(spark, folder):
    d = _by_source(_t(spark, folder))
    return (d.groupBy("source", "window_start")
            .agg(F.count_if(F.col("match_type") == "exact").alias("exact_rows"),
                 F.count_if(F.col("match_type") == "buffer").alias("buffer_rows"),
                 F.count_if(F.col("match_type").isNull()).alias("unmatched_rows"),
                 F.count(F.lit(1)).alias("total_rows")))


def completeness_stats(spark, folder):
    d = _by_source(_t(spark, folder))
    n = sum((F.col(c).isNotNull() & (F.col(c) != "")).cast("int") for c in ("pincode", "district", "state"))
    d = d.withColumn("_n", F.coalesce(n, F.lit(0)))
    return (d.groupBy("source", "window_start")
            .agg(F.count_if(F.col("_n") == 3).alias("full"),
                 F.count_if(F.col("_n").between(1, 2)).alias("partial"),
                 F.count_if(F.col("_n") == 0).alias("none")))


def unmatched_surveys(spark, folder):
    return runs.unmatched_survey_summary(subs.submission_rows(_t(spark, folder)))


def late_response_audit(spark, folder):
    t = _t(spark, folder)
    req = src.with_window(src.scan_requests(t.request_logs, config.ANCHOR, None), "created_at")
    j = logs.attach_responses(req, t.response_logs)
    return (j.groupBy("window_start", "api_type")
            .agg(F.countDistinct("requestid").alias("requests"),
                 F.count("response_created_at").alias("responses"),
                 F.count_if(F.col("response_created_at") >= F.col("window_end")).alias("late_responses")))


def duplicate_request_audit(spark, folder):
    t = _t(spark, folder)
    r = (t.request_logs.where(F.col("requestid").isNotNull()).groupBy("requestid")
         .agg(F.count(F.lit(1)).alias("request_rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id")))
    # Identical rows are grouped by a SHA-256 digest and the length of the
    # payload rather than the payload itself, so kilobyte payloads are not
    # shuffled.
    groups = (t.response_logs.where(F.col("requestid").isNotNull())
              .groupBy("requestid", "created_at", F.isnull("data").alias("_null"),
                       F.sha2(F.col("data"), 256).alias("_h"), F.length("data").alias("_len"))
              .agg(F.count(F.lit(1)).alias("_n")))
    s = groups.groupBy("requestid").agg(F.sum("_n").alias("response_rows"),
                                        F.sum(F.col("_n") - 1).alias("repeated_responses"))
    j = r.join(s, "requestid", "full")
    out = j.select("requestid", F.coalesce("request_rows", F.lit(0)).cast("long").alias("request_rows"),
                   "min_id", "max_id",
                   F.coalesce("response_rows", F.lit(0)).cast("long").alias("response_rows"),
                   F.coalesce("repeated_responses", F.lit(0)).cast("long").alias("repeated_responses"))
    return out.where((F.col("request_rows") > 1) | (F.col("repeated_responses") > 0))


def hierarchy_integrity_audit(spark, folder):
    a = _t(spark, folder).areas
    starts = (hierarchy.current_areas(a).where(F.col("aa_order") == config.LEVEL_PINCODE)
              .select(F.col("node_id").alias("start_id"), "node_id", F.col("display_name").alias("_dn")))
    chains = hierarchy.chain_arrays(starts.select("start_id", "node_id"), a, "start_id")
    trip = hierarchy.fold_chains(chains, "start_id")
    ids = broadcast_if_bounded(a.select(F.col("id").alias("_pid"),
                                        (F.col("to_date").isNotNull() if "to_date" in a.columns
                                         else F.lit(False)).alias("_retired")))
    c = (chains.join(trip, "start_id").join(ids, chains["end_parent"] == ids["_pid"], "left")
         .join(starts.select("start_id", "_dn"), "start_id"))
    length = F.size("nodes")
    ended_at_parent = (length < config.MAX_CHAIN_DEPTH) & F.col("end_parent").isNotNull()
    issues = F.array_compact(F.array(
        F.when(ended_at_parent & F.col("_pid").isNull(), F.lit("missing_parent")),
        F.when(ended_at_parent & F.coalesce(F.col("_retired"), F.lit(False)), F.lit("retired_parent")),
        F.when(length >= config.MAX_CHAIN_DEPTH, F.lit("depth_limit")),
        F.when(F.col("pincode").isNull(), F.lit("no_pincode")),
        F.when(F.col("district").isNull(), F.lit("no_district")),
        F.when(F.col("state").isNull(), F.lit("no_state")),
    ))
    out = c.select(F.col("start_id").alias("area_id"), F.col("_dn").alias("display_name"),
                   length.cast("int").alias("chain_length"), F.array_sort(issues).alias("issues"))
    return out.where(F.size("issues") > 0)


def boundary_validity_audit(spark, folder):
    t = _t(spark, folder)
    b = t.boundaries
    cur55 = broadcast_if_bounded(
        t.areas.where((F.col("aa_order") == config.LEVEL_PINCODE) & F.col("to_date").isNull())
        .select(F.col("id").alias("_cid")).distinct())
    j = b.join(cur55, b["aa_id"] == cur55["_cid"], "left")
    issues = F.array_compact(F.array(
        F.when(~geometry.parse_wkt(F.col("geom"))["valid"], F.lit("bad_wkt")),
        F.when(F.col("to_date").isNotNull(), F.lit("retired")),
        F.when(F.coalesce(F.col("aa_order") != config.LEVEL_PINCODE, F.lit(True)), F.lit("level_not_55")),
        F.when(F.col("_cid").isNull(), F.lit("area_not_current")),
    ))
    out = j.select("aa_id", F.array_sort(issues).alias("issues"))
    return out.where(F.size("issues") > 0)


def overlapping_boundaries(spark, folder, cell_deg: float = config.CELL_DEG):
    """Pairs of areas whose current polygons share interior points."""
    return spatial.overlapping_areas(_parts(_t(spark, folder)), cell_deg)


def source_vs_spatial_pincode(spark, folder):
    d = api.span_detail(_t(spark, folder))
    d = d.where(F.col("src_pincode").isNotNull() & text.blank_to_null(F.col("geo_pincode")).isNotNull())
    return (d.groupBy(timecols.local_month(F.col("created_at"), ZONE).alias("month"),
                      F.col("geo_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("rows_both"),
                 F.count_if(F.col("src_pincode") == F.col("geo_pincode")).alias("rows_agree")))


def pincode_disagreement_pairs(spark, folder):
    """How often rows that name one pincode lie in the polygon of another, per pair of
    the two, to find mislabelled polygons."""
    d = api.span_detail(_t(spark, folder)).select(
        F.col("src_pincode").alias("source_pincode"), text.blank_to_null(F.col("geo_pincode")).alias("spatial_pincode"))
    pairs = (d.where(F.col("source_pincode").isNotNull() & F.col("spatial_pincode").isNotNull())
             .groupBy("source_pincode", "spatial_pincode").agg(F.count(F.lit(1)).alias("disagreeing_rows")))
    pairs = pairs.withColumn("spatial_rows", F.sum("disagreeing_rows").over(Window.partitionBy("spatial_pincode")))
    return (pairs.where("source_pincode != spatial_pincode")
            .withColumn("share", F.col("disagreeing_rows") / F.col("spatial_rows")))


def area_coverage_gaps(spark, folder):
    """Per district, the share of located rows that fall in no pincode polygon, ranked to
    show where boundary data is missing. Points in no district have a row without a rank."""
    t = _t(spark, folder)
    districts = t.boundaries.where((F.col("aa_order") == config.LEVEL_DISTRICT) & F.col("to_date").isNull())
    cells = spatial.contain_cells(spatial.polygon_parts(districts), config.DISTRICT_CELL_DEG)
    rows = api.span_detail(t).select("lat", "lng", F.col("area_id").isNull().alias("uncovered"))
    found = spatial.locate_points(rows, cells, cell_deg=config.DISTRICT_CELL_DEG)
    gaps = found.groupBy(F.col("area_id").alias("district_id")).agg(
        F.count(F.lit(1)).alias("located_rows"), F.count_if("uncovered").alias("uncovered_rows"))
    gaps = gaps.withColumn("uncovered_share", F.col("uncovered_rows") / F.col("located_rows"))
    names = t.areas.select(F.col("id").alias("district_id"), text.clean_area_name(F.col("display_name")).alias("district"))
    # One row a district, so that one task can rank them.
    rank = F.row_number().over(Window.orderBy(
        F.col("district_id").isNull(), F.desc("uncovered_share"), F.desc("uncovered_rows"), "district_id"))
    return gaps.join(names, "district_id", "left").select(
        "district_id", "district", "located_rows", "uncovered_rows", "uncovered_share",
        F.when(F.col("district_id").isNotNull(), rank).alias("position"))


def api_error_rates(spark, folder):
    t = _t(spark, folder)
    req = src.scan_requests(t.request_logs)
    flags = (t.response_logs.where(F.col("requestid").isNotNull())
             .withColumn("_e", payload.scan(F.col("data"))["is_error"])
             .groupBy("requestid").agg(F.max(F.col("_e").cast("int")).alias("_err")))
    j = req.join(flags, "requestid", "left")
    return (j.groupBy(timecols.local_date(F.col("created_at"), ZONE).alias("day"), "api_type")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("_err") == 1).alias("error_requests"),
                 F.count_if(F.col("_err").isNull()).alias("no_response")))


def response_latency_quantiles(spark, folder):
    t = _t(spark, folder)
    j = logs.attach_responses(src.scan_requests(t.request_logs), t.response_logs)
    j = j.where(F.col("response_created_at").isNotNull()).withColumn(
        "_d", (F.unix_micros("response_created_at") - F.unix_micros("created_at")) / F.lit(1e6))
    q = F.percentile_approx("_d", [0.5, 0.95, 0.99], 10000)
    return (j.groupBy("api_type").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("api_type", "pairs", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"),
                    F.col("_q")[2].alias("p99_s")))


def unresolved_hotspots(spark, folder):
    u = unresolved_rows(spark, folder)
    cell = lambda c: F.floor(F.col(c) * 100) / 100.0
    return (u.groupBy(cell("lat").alias("cell_lat"), cell("lng").alias("cell_lng"))
            .agg(F.count_if(F.col("api_type").isNotNull()).alias("api_rows"),
                 F.count_if(F.col("api_type").isNull()).alias("submission_rows")))


def survey_coverage(spark, folder):
    t = _t(spark, folder)
    s = subs.with_text_point(subs.attach_surveys(t.submissions.select(*src.SUBMISSION_COLUMNS), t.surveys))
    located = subs.enriched_detail(t, anchor=None).select("id", F.col("pincode").isNotNull().alias("_loc"))
    j = s.join(located, "id", "left")
    return (j.groupBy("survey_id")
            .agg(F.first("survey_matched").alias("survey_matched"),
                 F.count(F.lit(1)).alias("submissions"),
                 F.count_if(F.col("lat").isNotNull()).alias("with_point"),
                 F.count_if(F.coalesce(F.col("_loc"), F.lit(False))).alias("located")))


def window_reconciliation(spark, folder):
    t = _t(spark, folder)
    elig = (src.with_window(src.scan_requests(t.request_logs, config.ANCHOR, None), "created_at")
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("eligible_requests")))
    ses = (src.with_window(src.scan_sessions(t.session_activities, config.ANCHOR, None), "created_at")
           .groupBy("window_start").agg(F.count(F.lit(1)).alias("sessions")))
    # Logged rows are parsed and located once; what is written are the kept ones.
    kept = F.col("outcome") == "kept"
    oc = (api.enriched_detail(t, dropped=True).groupBy("window_start")
          .agg(F.count(F.lit(1)).alias("joined_rows"), F.count_if(kept).alias("kept"), F.count_if(kept).alias("written"),
               F.count_if(F.col("outcome") == "dropped_error").alias("dropped_error"),
               F.count_if(F.col("outcome") == "dropped_no_latlong").alias("dropped_no_latlong"),
               F.count_if(kept & runs.no_area()).alias("unresolved")))
    out = oc.join(elig, "window_start", "full").join(ses, "window_start", "full")
    cols = ["eligible_requests", "sessions", "joined_rows", "kept", "dropped_error",
            "dropped_no_latlong", "written", "unresolved"]
    return out.select("window_start", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def session_point_quality(spark, folder):
    s = _t(spark, folder).session_activities
    lat, lng = F.col("searched_latitude"), F.col("searched_longitude")
    missing = lat.isNull() | lng.isNull()
    zero = ~missing & ((lat == 0) | (lng == 0))
    valid = points.is_valid(lat, lng)
    return (s.groupBy("api_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
                 F.count_if(zero).alias("zero"),
                 F.count_if(~missing & ~zero & ~valid).alias("out_of_range"),
                 F.count_if(valid).alias("valid")))


# ---------------------------------------------------------------- jobs that write

def _work(spark) -> str:
    return work_dir(spark)


def write_enriched(spark, folder):
    return runs.write_enriched_scenario(spark, folder, _work(spark))


def insert_new_submissions(spark, folder):
    return runs.insert_new_submissions_scenario(spark, folder, _work(spark))


def daily_window_run(spark, folder):
    return runs.daily_window_run(spark, folder, _work(spark), dt.datetime.now(dt.timezone.utc))


def submissions_backfill(spark, folder):
    return runs.submissions_backfill(spark, folder, _work(spark), runs=2)


def backfill_missed_windows(spark, folder):
    """Loads the windows of the 90 days from the anchor on that the ledger doesn't call a success."""
    return runs.backfill_missed_windows(spark, folder, _work(spark), config.ANCHOR + dt.timedelta(days=90))


def incremental_load(spark, folder):
    return loads.incremental_load(spark, folder, _work(spark))


def streaming_rejected_ids(spark, folder):
    return loads.streaming_rejected_ids(spark, folder, _work(spark))


def streaming_monthly_counts(spark, folder):
    return loads.streaming_monthly_counts(spark, folder, _work(spark))


def streaming_submissions_export(spark, folder):
    return loads.streaming_submissions_export(spark, folder, _work(spark))
