"""Load windows and the run ledger.

The ledger is a small table with one row per (pipeline, window start) whose
bounds are wall-clock times in the deployment zone. Decisions taken from it
(the next window, the latest success) are one-row aggregates brought to the
driver as control values; the fact tables are then filtered with literal
bounds, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import timecols
from pinloom.operators.common import broadcast_if_bounded
from pinloom.operators.reports import touched_months_of
from pinloom.sources import tables as src

LEDGER_COLUMNS = ["pipeline_name", "window_start", "window_end", "last_processed_id", "status",
                  "updated_at"]


def assign_windows(requests: DataFrame, anchor: dt.datetime | None = config.ANCHOR,
                   days: int = config.WINDOW_DAYS) -> DataFrame:
    """Every request with the half-open window of `days` days, counted from
    the anchor (or the earliest created_at), that holds its created_at."""
    if anchor is None:
        first = requests.agg(F.min("created_at").alias("m")).first()["m"]
        a = F.lit(first)
    else:
        a = timecols.lit_instant(anchor)
    ws = timecols.window_start(F.col("created_at"), a, days)
    return requests.select("id", "created_at", ws.alias("window_start")).withColumn(
        "window_end", timecols.plus_days(F.col("window_start"), days))


def ledger_instants(ledger: DataFrame, zone: str = config.ZONE) -> DataFrame:
    """Ledger rows with ws / we: their bounds as instants."""
    return (ledger.withColumn("ws", timecols.wall_to_instant(F.col("window_start"), zone))
            .withColumn("we", timecols.wall_to_instant(F.col("window_end"), zone)))


def next_window(ledger: DataFrame, pipeline: str = config.DEFAULT_PIPELINE,
                start: dt.datetime = config.ANCHOR, days: int = config.WINDOW_DAYS,
                zone: str = config.ZONE) -> tuple[dt.datetime, dt.datetime, int, str | None]:
    """(start, end, cursor, status of the deciding row) of the window to load.

    The pipeline's row with the greatest window_end decides: RUNNING or
    FAILED resumes that window after its cursor; any other status opens the
    next window at its end; no row opens [start, start + days)."""
    latest = (ledger_instants(ledger.where(F.col("pipeline_name") == pipeline), zone)
              .agg(F.max_by(F.struct("ws", "we", "last_processed_id", "status"),
                            F.col("window_end")).alias("r"))
              .first()["r"])
    if latest is None:
        return start, start + dt.timedelta(days=days), 0, None
    ws, we = _aware(latest["ws"]), _aware(latest["we"])
    if latest["status"] in ("RUNNING", "FAILED"):
        return ws, we, int(latest["last_processed_id"] or 0), latest["status"]
    return we, we + dt.timedelta(days=days), 0, latest["status"]


def missed_windows(ledger: DataFrame, start: dt.datetime, as_of: dt.datetime, pipeline: str = config.DEFAULT_PIPELINE,
                   days: int = config.WINDOW_DAYS, zone: str = config.ZONE) -> dict[dt.datetime, int]:
    """The consecutive windows from `start` on that end by `as_of` and have no SUCCESS row in
    the pipeline's ledger, with the cursor of the row they have, 0 if none."""
    rows = ledger_instants(ledger.where(F.col("pipeline_name") == pipeline), zone).select("ws", "status", "last_processed_id").collect()
    known = {_aware(r["ws"]): r for r in rows if r["ws"]}
    count = max(0, (as_of - start) // dt.timedelta(days=days))
    closed = [start + i * dt.timedelta(days=days) for i in range(count)]
    return {w: (known[w]["last_processed_id"] or 0) if w in known else 0 for w in closed
            if w not in known or known[w]["status"] != "SUCCESS"}


def _aware(value: dt.datetime) -> dt.datetime:
    """Python datetimes collected from Spark are naive local times of the
    driver process; make them aware."""
    if value.tzinfo is None:
        return value.astimezone(dt.timezone.utc)
    return value


def pending_rows(ledger: DataFrame, requests: DataFrame, as_of: dt.datetime,
                 pipeline: str = config.DEFAULT_PIPELINE, start: dt.datetime = config.ANCHOR,
                 days: int = config.WINDOW_DAYS, zone: str = config.ZONE,
                 allowed=config.ALLOWED_API_TYPES) -> DataFrame:
    """Requests still to load: scan_requests rows of the window `next_window`
    picks, above its cursor, when that window has closed by `as_of`."""
    ws, we, cursor, _ = next_window(ledger, pipeline, start, days, zone)
    rows = src.scan_requests(requests, ws, we, allowed)
    if cursor:  # the rest of a window that was begun
        rows = rows.where(F.col("id") > F.lit(cursor))
    if we > as_of:
        rows = rows.where(F.lit(False))
    return rows.select("id", "requestid", "api_type", "created_at",
                       timecols.lit_instant(ws).alias("window_start"))


def latest_success(ledger: DataFrame, pipeline: str = config.DEFAULT_PIPELINE,
                   zone: str = config.ZONE) -> tuple[dt.datetime, dt.datetime]:
    """Bounds (instants) of the pipeline's SUCCESS row with the greatest end."""
    r = (ledger_instants(ledger.where((F.col("pipeline_name") == pipeline)
                                      & (F.col("status") == "SUCCESS")), zone)
         .agg(F.max_by(F.struct("ws", "we"), F.col("window_end")).alias("r")).first()["r"])
    if r is None:
        raise LookupError(f"no SUCCESS window in the ledger for pipeline {pipeline!r}")
    return _aware(r["ws"]), _aware(r["we"])


def rows_in_last_success(ledger: DataFrame, submissions: DataFrame,
                         pipeline: str = config.DEFAULT_PIPELINE, zone: str = config.ZONE) -> DataFrame:
    ws, we = latest_success(ledger, pipeline, zone)
    return src.scan_submissions(submissions, ws, we)


def touched_months(ledger: DataFrame) -> DataFrame:
    """(pipeline_name, window_start, month) per calendar month a ledger
    window overlaps; its wall-clock bounds are already local times."""
    return touched_months_of(ledger.select("pipeline_name", "window_start", "window_end"),
                             "window_start", "window_end").select(
        "pipeline_name", "window_start", "month")


def window_rows(requests: DataFrame, pipeline: str = config.DEFAULT_PIPELINE,
                status: str = "SUCCESS", anchor: dt.datetime = config.ANCHOR,
                days: int = config.WINDOW_DAYS, zone: str = config.ZONE,
                allowed=config.ALLOWED_API_TYPES) -> DataFrame:
    """A new ledger row per window holding an allowed request, with the
    greatest such id as cursor."""
    req = src.with_window(src.scan_requests(requests, anchor, None, allowed), "created_at",
                          anchor, days)
    agg = req.groupBy("window_start", "window_end").agg(F.max("id").alias("last_processed_id"))
    return agg.select(
        F.lit(pipeline).alias("pipeline_name"),
        timecols.instant_to_wall(F.col("window_start"), zone).alias("window_start"),
        timecols.instant_to_wall(F.col("window_end"), zone).alias("window_end"),
        "last_processed_id", F.lit(status).alias("status"),
        timecols.instant_to_wall(F.current_timestamp(), zone).alias("updated_at"))


def upsert_ledger(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The ledger with rows of `new_rows` replacing rows of equal
    (pipeline_name, window_start)."""
    keys = ["pipeline_name", "window_start"]
    kept = ledger.select(*LEDGER_COLUMNS).join(new_rows.select(*keys), keys, "left_anti")
    return kept.unionByName(new_rows.select(*LEDGER_COLUMNS))


def advance_ledger(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The ledger of a stream after a batch whose windows are `new_rows`. Each window keeps
    its greatest cursor; the latest window of a pipeline is RUNNING and all before it are a
    SUCCESS, also while late rows still come in. Applying a batch twice changes nothing else."""
    both = ledger.select(*LEDGER_COLUMNS).unionByName(new_rows.select(*LEDGER_COLUMNS))
    rows = both.groupBy("pipeline_name", "window_start").agg(
        F.max("window_end").alias("window_end"), F.max("last_processed_id").alias("last_processed_id"), F.max("updated_at").alias("updated_at"))
    latest = rows.groupBy("pipeline_name").agg(F.max("window_start").alias("latest"))
    status = F.when(F.col("window_start") == F.col("latest"), "RUNNING").otherwise("SUCCESS")
    return rows.join(latest, "pipeline_name").withColumn("status", status).select(*LEDGER_COLUMNS)


def window_progress(ledger: DataFrame, requests: DataFrame, zone: str = config.ZONE,
                    allowed=config.ALLOWED_API_TYPES) -> DataFrame:
    """Per ledger row: eligible requests of its bounds, those at or below its
    cursor, and the percentage (capped at 100; 100 when there are none).

    Requests meet the ledger by an equi-join on local date against the
    ledger's days (a broadcast of the small ledger), then the exact bounds."""
    led = (ledger_instants(ledger.select("pipeline_name", "window_start", "window_end",
                                         "last_processed_id"), zone)
           .withColumn("_rid", F.struct("pipeline_name", "window_start")))
    days = led.withColumn("_day", F.explode(F.when(
        F.col("we") > F.col("ws"),
        F.sequence(timecols.local_date(F.col("ws"), zone),
                   timecols.local_date(timecols.plus_us(F.col("we"), -1), zone)))))
    req = (src.scan_requests(requests, allowed=allowed).select("id", "created_at")
           .withColumn("_day", timecols.local_date(F.col("created_at"), zone)))
    hits = (req.join(broadcast_if_bounded(days.select("_rid", "_day", "ws", "we", "last_processed_id")),
                     "_day")
            .where((F.col("created_at") >= F.col("ws")) & (F.col("created_at") < F.col("we")))
            .groupBy("_rid").agg(F.count(F.lit(1)).alias("total"),
                                 F.count_if(F.col("id") <= F.col("last_processed_id")).alias("done")))
    out = led.join(hits, "_rid", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    done = F.coalesce(F.col("done"), F.lit(0)).cast("long")
    pct = F.when(total == 0, F.lit(100.0)).otherwise(
        F.least(F.lit(100.0), done.cast("double") * 100.0 / total.cast("double")))
    return out.select("pipeline_name", "window_start", total.alias("total"), done.alias("done"),
                      pct.alias("percent"))


def late_arrivals(ledger: DataFrame, requests: DataFrame, arrivals: DataFrame,
                  zone: str = config.ZONE, allowed=config.ALLOWED_API_TYPES) -> DataFrame:
    """Per SUCCESS row of the ledger: its window's requests, and those of them that
    arrived only when it had been marked so. A request without an arrival time isn't late.

    Requests meet the ledger by local day, as in `window_progress`."""
    done = ledger.where(F.col("status") == "SUCCESS").select("pipeline_name", "window_start", "window_end", "updated_at").distinct()
    led = ledger_instants(done, zone).withColumn("marked_at", timecols.wall_to_instant(F.col("updated_at"), zone))
    days = led.withColumn("day", F.explode(F.when(F.col("we") > F.col("ws"), F.sequence(
        timecols.local_date(F.col("ws"), zone), timecols.local_date(timecols.plus_us(F.col("we"), -1), zone)))))
    rows = src.scan_requests(requests, allowed=allowed).select("id", "created_at").join(
        arrivals.select("id", "arrived_at"), "id", "left").withColumn("day", timecols.local_date(F.col("created_at"), zone))
    late = F.col("arrived_at") >= F.col("marked_at")
    found = (rows.join(broadcast_if_bounded(days.select("pipeline_name", "window_start", "day", "ws", "we", "marked_at")), "day")
             .where("created_at >= ws and created_at < we").groupBy("pipeline_name", "window_start")
             .agg(F.count(F.lit(1)).alias("requests"), F.count_if(late).alias("late_requests"),
                  F.max(F.when(late, F.col("arrived_at"))).alias("last_arrived_at")))
    return done.select("pipeline_name", "window_start").join(found, ["pipeline_name", "window_start"], "left").select(
        "pipeline_name", "window_start", F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("late_requests", F.lit(0)).alias("late_requests"), "last_arrived_at")
