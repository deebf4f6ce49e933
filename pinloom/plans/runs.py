"""Jobs that write: rerun-safe loads, exports, report publishing and the
scheduled window run. Each writes under a folder it is given and reads
back what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import timecols
from pinloom.operators import reports, windows
from pinloom.plans import api, submissions as subs
from pinloom.operators.common import stored_once
from pinloom.sources import sinks
from pinloom.sources import tables as src
from pinloom.sources.tables import Tables
from pinloom.sources.versions import Versions

LEDGER_OUT = ["pipeline_name", "window_start", "window_end", "last_processed_id", "status"]


def span_windows(t: Tables, tables: tuple[str, ...] = ("request_logs", "session_activities"), ts: str = "created_at",
                 anchor: dt.datetime = config.ANCHOR, days: int = config.WINDOW_DAYS) -> list[dt.datetime]:
    """Starts of every window from the anchor to the latest event of any of the
    tables (control values from one aggregate each, not data)."""
    ends = [getattr(t, name).agg(F.max(ts).alias("m")).first()["m"] for name in tables]
    ends = [windows._aware(end) for end in ends if end is not None]
    if not ends:
        return []
    last = max(ends)
    out, w = [], anchor
    while w <= last:
        out.append(w)
        w = w + dt.timedelta(days=days)
    return out


def report_months(starts: list[dt.datetime], days: int, zone: str = config.ZONE) -> list[dt.date]:
    """Calendar months (in the zone) that the windows overlap."""
    off = dt.timedelta(seconds=timecols.offset_seconds(zone))
    months: set[dt.date] = set()
    for s in starts:
        lo = (s.astimezone(dt.timezone.utc) + off).replace(tzinfo=None)
        hi = lo + dt.timedelta(days=days) - dt.timedelta(microseconds=1)
        m = dt.date(lo.year, lo.month, 1)
        while m <= dt.date(hi.year, hi.month, 1):
            months.add(m)
            m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return sorted(months)


# ---------------------------------------------------------------- loads of windows

def load_windows(t: Tables, path: str, starts: list[dt.datetime], days: int = config.WINDOW_DAYS,
                 anchor: dt.datetime | None = None) -> None:
    """Load the API logs of the given windows into the tables under `path`: the enriched rows
    and the dead letters, which change together, and the rows that got a point but no area.
    Earlier rows of these windows are replaced. All windows are loaded by one plan; they lie
    on the grid of `anchor`, or of the first of them."""
    rows = api.loaded_rows(t, windows=starts, anchor=anchor or min(starts), days=days)
    sinks.write_enriched(t.spark, rows, os.path.join(path, "enriched_api"), starts)
    list_unresolved(t, path, starts)


def list_unresolved(t: Tables, path: str, starts: list[dt.datetime]) -> None:
    """Renew the list of API rows of some windows that got a point but no area."""
    fresh = sinks.read_enriched(t.spark, os.path.join(path, "enriched_api")).where(
        F.col("window_start").isin(*map(timecols.lit_instant, starts)))
    unresolved = fresh.where(no_area()).select(*sinks.UNRESOLVED_COLUMNS[:-1], F.lit("api").alias("source"))
    sinks.unresolved(t.spark, os.path.join(path, "unresolved_api")).replace(unresolved, starts)


def load_submissions(t: Tables, path: str, starts: list[dt.datetime], days: int = config.WINDOW_DAYS,
                     anchor: dt.datetime | None = None) -> DataFrame:
    """Add the submissions of the given windows to the output under `path`, unless they are
    there already, and replace these windows' located submissions without an area and their
    counts of submissions to unknown surveys. Returns the located submissions of the
    windows, those that were there included."""
    window = {"windows": starts, "anchor": anchor or min(starts), "days": days}
    rows = stored_once(subs.enriched_detail(t, **window).select(*subs.SUBMISSION_OUTPUT, "window_start"))
    sinks.insert_new(t.spark, rows.select(*subs.SUBMISSION_OUTPUT), os.path.join(path, "enriched_submissions"), subs.SUBMISSION_OUTPUT)
    nothing = F.lit(None).cast("string")
    unresolved = rows.where(no_area()).select(
        "window_start", nothing.alias("api_type"), "latitude", "longitude", F.lit(None).cast("timestamp").alias("created_at"),
        F.lit("submissions").alias("source"))
    sinks.unresolved(t.spark, os.path.join(path, "unresolved_submissions")).replace(unresolved, starts)
    unknown = unmatched_survey_summary(subs.submission_rows(t, **window)).withColumn("source", F.lit("submissions"))
    sinks.unmatched_surveys(t.spark, os.path.join(path, "unmatched_surveys")).replace(unknown, starts)
    return rows


def write_enriched_scenario(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Load every window, then the first two again; the table read back."""
    t = Tables(spark, folder)
    starts = span_windows(t)
    load_windows(t, path, starts)
    load_windows(t, path, starts[:2])
    return sinks.read_enriched(spark, os.path.join(path, "enriched_api"))


def read_evolved_output(spark: SparkSession, *paths: str) -> DataFrame:
    """An enriched table whose older files were written before the time
    column existed, read as one table: rows of those files have a null
    created_at and so count in no month."""
    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    for c in api.ENRICHED_COLUMNS:
        if c not in merged.columns:
            merged = merged.withColumn(c, F.lit(None).cast("timestamp" if c == "created_at" else "string"))
    return merged.select(*api.ENRICHED_COLUMNS)


# ---------------------------------------------------------------- submission output

def export_windows(t: Tables, path: str, starts: list[dt.datetime]) -> list[int]:
    """One insert batch per window; returns the rows really inserted per batch."""
    detail = subs.span_detail(t)
    counts = []
    for s in starts:
        batch = detail.where(F.col("window_start") == F.lit(s)).select(*subs.SUBMISSION_OUTPUT)
        counts.append(sinks.insert_new(t.spark, batch, path, subs.SUBMISSION_OUTPUT))
    return counts


def insert_new_submissions_scenario(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Export each window into an empty table, then the first window again."""
    t = Tables(spark, folder)
    starts = span_windows(t, ("submissions",), "server_created_at")
    inserted = export_windows(t, path, starts + starts[:1])
    out = spark.read.parquet(path).select(*subs.SUBMISSION_OUTPUT)
    out.inserted_per_batch = inserted
    return out


def submissions_backfill(spark: SparkSession, folder: str, path: str,
                         start: dt.datetime | None = None, end: dt.datetime | None = None,
                         pipeline: str = config.DEFAULT_PIPELINE, runs: int = 1) -> DataFrame:
    """Export an explicit range, or the latest SUCCESS window of the ledger,
    into the submission output without duplicates; also writes the
    unresolved rows beside it. The range is checked before anything is read."""
    if (start is None) != (end is None):
        raise ValueError("a backfill range needs both start and end")
    t = Tables(spark, folder)
    if start is None:
        start, end = windows.latest_success(t.window_ledger, pipeline)
    if not start < end:
        raise ValueError(f"backfill start {start} must be before end {end}")
    for _ in range(runs):
        d = subs.enriched_detail(t, start=start, end=end)
        sinks.insert_new(spark, d.select(*subs.SUBMISSION_OUTPUT), path, subs.SUBMISSION_OUTPUT)
    unresolved = d.where(F.col("pincode").isNull() & F.col("district").isNull() & F.col("state").isNull())
    unresolved.select(F.lit(None).cast("string").alias("requestid"), F.lit(None).cast("string").alias("api_type"),
                      "lat", "lng", F.lit(None).cast("timestamp").alias("created_at")) \
        .write.mode("overwrite").parquet(path.rstrip("/") + "_unresolved")
    return spark.read.parquet(path).select(*subs.SUBMISSION_OUTPUT)


# ---------------------------------------------------------------- reports

def reports_for(t: Tables, api_rows: DataFrame, sub_rows: DataFrame, zone: str = config.ZONE) -> DataFrame:
    """Ordered reports of every month of the given enriched rows."""
    counts = reports.monthly_counts(api_rows, zone)
    rolled = reports.geo_rollup(reports.tag_report_groups(counts, t.report_groups))
    compared = reports.compare_sources(rolled, reports.submission_rollup(sub_rows, zone))
    return reports.rank_report(rolled, compared)


def _within(rows: DataFrame, ts: str, months: list[dt.date], zone: str) -> DataFrame:
    """The rows of some months; files of other times are skipped."""
    if not months:
        return rows.limit(0)
    off = dt.timedelta(seconds=timecols.offset_seconds(zone))
    first = dt.datetime.combine(min(months), dt.time(), dt.timezone.utc) - off
    end = dt.datetime.combine(max(months) + dt.timedelta(days=31), dt.time(), dt.timezone.utc) - off
    return rows.where((F.col(ts) >= timecols.lit_instant(first)) & (F.col(ts) < timecols.lit_instant(end))
                      & timecols.local_month(F.col(ts), zone).isin(*months))


def publish_months(t: Tables, api_rows: DataFrame, sub_rows: DataFrame | None, path: str,
                   months: list[dt.date] | None = None, zone: str = config.ZONE) -> DataFrame:
    """Publish the reports of the given months from enriched rows, replacing
    each month whole; returns every published report read back. By default these are all
    months that have rows to report or an earlier report. Without an output of
    submissions, or with one that lacks a needed column, no submission counts."""
    if sub_rows is None or not {"pincode", "district", "state", "server_created_at"} <= set(sub_rows.columns):
        sub_rows = t.spark.createDataFrame([], "pincode string, district string, state string, server_created_at timestamp")
    if months is not None:
        api_rows, sub_rows = _within(api_rows, "created_at", months, zone), _within(sub_rows, "server_created_at", months, zone)
    sinks.publish_reports(t.spark, reports_for(t, api_rows, sub_rows, zone), path, months)
    return sinks.read_reports(t.spark, path)


def publish_loaded(t: Tables, path: str, months: list[dt.date] | None = None, zone: str = config.ZONE) -> DataFrame:
    """Publish reports from the tables that loads have written under `path`."""
    stored = os.path.join(path, "enriched_submissions")
    sub_rows = t.spark.read.parquet(stored) if sinks.exists(t.spark, stored) else None
    return publish_months(t, sinks.read_enriched(t.spark, os.path.join(path, "enriched_api")), sub_rows,
                          os.path.join(path, "reports"), months, zone)


def report_month_backfill(t: Tables, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Recompute the reports of the months from `first` to `last` from the tables that loads have
    written under `path`, and replace these; returns them. Other months' files aren't touched."""
    months = [dt.date(y, m, 1) for y in range(first.year, last.year + 1) for m in range(1, 13)
              if (first.year, first.month) <= (y, m) <= (last.year, last.month)]
    return publish_loaded(t, path, months).where(F.col("month").isin(*months))


# ---------------------------------------------------------------- dead letters and follow-ups

def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Dropped rows as (window_start, outcome, id)."""
    return parsed.where(F.col("outcome") != "kept").select("window_start", "outcome", api.rejected_id().alias("id"))


def no_area() -> F.Column:
    """Whether a row has none of pincode, district and state."""
    return F.concat(*(F.coalesce(F.col(c), F.lit("")) for c in ("pincode", "district", "state"))) == ""


def unresolved_of(api_rows: DataFrame, sub_rows: DataFrame) -> DataFrame:
    """Located rows with none of pincode, district and state."""
    a = api_rows.where(no_area()).select("requestid", "api_type", "lat", "lng", "created_at")
    s = sub_rows.where(no_area()).select(
        F.lit(None).cast("string").alias("requestid"), F.lit(None).cast("string").alias("api_type"),
        "lat", "lng", F.lit(None).cast("timestamp").alias("created_at"))
    return a.unionByName(s)


def unmatched_survey_summary(rows: DataFrame, sample: int = 10, buckets: int = 64) -> DataFrame:
    """Per window: submissions with a point but no known survey, and a sample
    of up to `sample` of their survey ids, bounded in every task (at most
    `sample` rows per hash bucket by a sorted window, then per window)."""
    r = rows.where(F.col("lat").isNotNull() & ~F.col("survey_matched"))
    counts = r.groupBy("window_start").agg(F.count(F.lit(1)).alias("unmatched_count"))
    b = r.withColumn("_b", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    w = Window.partitionBy("window_start", "_b").orderBy("id")
    few = b.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= sample)
    samples = few.groupBy("window_start").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("id", "survey_id"))), 1, sample).alias("_s"))
    return counts.join(samples, "window_start").select(
        "window_start", "unmatched_count",
        F.transform("_s", lambda x: x["survey_id"]).alias("sample_survey_ids"))


# ---------------------------------------------------------------- runs that keep a ledger

class LedgerStore(Versions):
    """The run ledger under `path`, which goes on from `first` as long as it is empty."""

    def __init__(self, spark: SparkSession, path: str, first: DataFrame):
        super().__init__(spark, path)
        if not self.latest():
            self.write(first.select(*windows.LEDGER_COLUMNS))

    def mark(self, pipeline: str, starts: list[dt.datetime], days: int, status: str, cursors: dict[dt.datetime, int],
             zone: str = config.ZONE) -> None:
        """Give windows a status, the time of the change, and their greatest request id."""
        rows = self.spark.createDataFrame([(w, cursors.get(w, 0)) for w in starts], "ws timestamp, cursor long").select(
            F.lit(pipeline).alias("pipeline_name"),
            timecols.instant_to_wall(F.col("ws"), zone).alias("window_start"),
            timecols.instant_to_wall(timecols.plus_days(F.col("ws"), days), zone).alias("window_end"),
            F.col("cursor").alias("last_processed_id"), F.lit(status).alias("status"),
            timecols.instant_to_wall(F.current_timestamp(), zone).alias("updated_at"))
        self.write(windows.upsert_ledger(self.read(), rows))


def greatest_ids(t: Tables, starts: list[dt.datetime], days: int = config.WINDOW_DAYS) -> dict[dt.datetime, int]:
    """The greatest id among the requests of each window, 0 if it has none."""
    rows = src.scan_requests(t.request_logs, min(starts), max(starts) + dt.timedelta(days=days))
    found = src.with_window(rows, "created_at", min(starts), days).groupBy("window_start").agg(F.max("id").alias("top")).collect()
    tops = {r["window_start"].timestamp(): r["top"] for r in found}
    return {w: tops.get(w.timestamp(), 0) for w in starts}


def run_windows(t: Tables, path: str, store: LedgerStore, pipeline: str, starts: list[dt.datetime],
                cursors: dict[dt.datetime, int], days: int = config.WINDOW_DAYS, zone: str = config.ZONE,
                submissions: bool = True, reports: bool = True) -> None:
    """Load windows, refresh the reports of the months they touch, and keep the ledger:
    RUNNING while at work, then SUCCESS with the greatest request id of each window, or the
    one in `cursors` if that is greater. A failure marks them FAILED, so that the next run
    takes them up again; what it has written by then is replaced."""
    if not starts:
        return
    store.mark(pipeline, starts, days, "RUNNING", cursors, zone)
    try:
        grids: dict[dt.timedelta, list[dt.datetime]] = {}
        for w in starts:
            grids.setdefault((w - config.ANCHOR) % dt.timedelta(days=days), []).append(w)
        for part in grids.values():
            load_windows(t, path, part, days)
            if submissions:
                load_submissions(t, path, part, days)
        if reports:
            publish_loaded(t, path, report_months(starts, days, zone), zone)
        tops = [top for part in grids.values() for top in greatest_ids(t, part, days).items()]
        store.mark(pipeline, starts, days, "SUCCESS", {w: max(cursors.get(w, 0), top) for w, top in tops}, zone)
    except Exception:
        store.mark(pipeline, starts, days, "FAILED", cursors, zone)
        raise


def enrich_span(t: Tables, path: str, pipeline: str = config.DEFAULT_PIPELINE) -> DataFrame:
    """Load the API logs of every window of the span at once, with the ledger kept, but
    without submissions and reports; returns the enriched rows."""
    store = LedgerStore(t.spark, os.path.join(path, "ledger"), t.window_ledger)
    run_windows(t, path, store, pipeline, span_windows(t), {}, submissions=False, reports=False)
    return sinks.read_enriched(t.spark, os.path.join(path, "enriched_api"))


def daily_window_run(spark: SparkSession, folder: str, path: str, as_of: dt.datetime,
                     pipeline: str = config.DEFAULT_PIPELINE, days: int = config.WINDOW_DAYS,
                     zone: str = config.ZONE) -> DataFrame:
    """Pick the next window from the ledger and run it if it has closed by `as_of`. The
    ledger kept under `path` by earlier runs counts; the input ledger only starts it.
    Returns the ledger after the run."""
    t = Tables(spark, folder)
    store = LedgerStore(spark, os.path.join(path, "ledger"), t.window_ledger)
    ws, we, cursor, _ = windows.next_window(store.read(), pipeline, config.ANCHOR, days, zone)
    if we <= as_of:
        run_windows(t, path, store, pipeline, [ws], {ws: cursor}, days, zone)
    return store.read().select(*LEDGER_OUT)


def backfill_missed_windows(spark: SparkSession, folder: str, path: str, as_of: dt.datetime,
                            start: dt.datetime = config.ANCHOR, pipeline: str = config.DEFAULT_PIPELINE,
                            days: int = config.WINDOW_DAYS, zone: str = config.ZONE, at_once: int = 40) -> DataFrame:
    """Load every window from `start` on that has closed by `as_of` and that the ledger
    doesn't call a SUCCESS, whether it failed, was left running or was never begun. Up to
    `at_once` windows share one plan. Returns the ledger after the run; a second run finds
    nothing to do."""
    t = Tables(spark, folder)
    store = LedgerStore(spark, os.path.join(path, "ledger"), t.window_ledger)
    missed = windows.missed_windows(store.read(), start, as_of, pipeline, days, zone)
    for i in range(0, len(missed), at_once):
        part = dict(list(missed.items())[i:i + at_once])
        run_windows(t, path, store, pipeline, list(part), part, days, zone)
    return store.read().select(*LEDGER_OUT)


def reload_late_windows(spark: SparkSession, folder: str, path: str, pipeline: str = config.DEFAULT_PIPELINE,
                        days: int = config.WINDOW_DAYS, zone: str = config.ZONE) -> DataFrame:
    """Load again every window that got more requests after it was marked SUCCESS. The
    window's rows under `path` are replaced at once, those of other windows stay. Returns,
    for each of them, its start by the ledger's clock, how many requests were late, and how
    many enriched rows it had before and has now. The ledger gets the time of the
    reload, so a second run reloads nothing."""
    t = Tables(spark, folder)
    store = LedgerStore(spark, os.path.join(path, "ledger"), t.window_ledger)
    ledger = store.read().where(F.col("pipeline_name") == pipeline)
    late = windows.late_arrivals(ledger, t.request_logs, t.request_arrivals, zone).where("late_requests > 0")
    late = late.join(ledger.select("window_start", "last_processed_id").distinct(), "window_start").select(
        timecols.wall_to_instant(F.col("window_start"), zone).alias("ws"), "window_start", "late_requests", "last_processed_id").collect()
    starts = {r["ws"].astimezone(dt.timezone.utc): r for r in late}
    table = sinks.api_rows(spark, os.path.join(path, "enriched_api"))
    before = table.counts("kept")
    run_windows(t, path, store, pipeline, list(starts), {w: r["last_processed_id"] for w, r in starts.items()}, days, zone, submissions=False)
    after = table.counts("kept")
    return spark.createDataFrame(
        [(r["window_start"], r["late_requests"], before.get(w.timestamp(), 0), after.get(w.timestamp(), 0)) for w, r in starts.items()],
        "window_start timestamp_ntz, late_requests long, rows_before long, rows_after long")
