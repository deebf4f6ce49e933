"""Second chances for requests on the dead-letter list."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import timecols
from pinloom.operators.common import stored_once
from pinloom.plans import api, runs
from pinloom.sources import sinks
from pinloom.sources.tables import Tables


def retry_rejected_requests(t: Tables, path: str, days: int = config.WINDOW_DAYS, zone: str = config.ZONE) -> DataFrame:
    """Try every request again of which the loads under `path` kept nothing, with all
    responses that there are by now.

    Rows that now have a point join the enriched table, and the dead letters of the retried
    requests are replaced by those still rejected, both at once. Windows in which nothing
    changed aren't written, so a second run changes no table. The reports of each month with
    recovered rows are published anew; if a run stops just before that, publish these months again.

    Returns one row per retried request: window_start, id, late_responses (logged at or
    after the end of its window), kept_rows and rejected_rows."""
    table = sinks.api_rows(t.spark, os.path.join(path, "enriched_api"))
    error, pointless = (F.count_if(F.col("outcome") == name) for name in ("dropped_error", "dropped_no_latlong"))
    dead = (table.read().where((F.col("outcome") != "kept") & F.col("log_id").isNotNull())
            .groupBy("window_start", "log_id").agg(error.alias("errors_before"), pointless.alias("pointless_before"))
            .join(table.read("kept").select("log_id"), "log_id", "left_anti"))
    dead = stored_once(dead)
    first = dead.agg(F.min("window_start").alias("first")).first()["first"]
    requests = t.request_logs.join(dead.select(F.col("log_id").alias("id")), "id", "left_semi").select(*t.request_logs.columns)
    again = t.derive(request_logs=requests, session_activities=t.session_activities.limit(0))
    anchor = first.astimezone(dt.timezone.utc) if first else config.ANCHOR
    rows = api.enriched_detail(again, anchor=anchor, days=days, dropped=True, few_requests=True)
    rows = rows.select(*api.ENRICHED_COLUMNS, "response_created_at", *api.loaded_columns()).join(dead, "log_id")
    rows = stored_once(rows)

    late = F.count_if(F.col("response_created_at") >= timecols.plus_days(F.col("window_start"), days))
    tried = rows.groupBy("window_start", "log_id", "errors_before", "pointless_before").agg(
        late.alias("late_responses"), F.count_if(F.col("outcome") == "kept").alias("kept_rows"),
        error.alias("errors"), pointless.alias("pointless"))
    differs = (F.col("kept_rows") > 0) | (F.col("errors") != F.col("errors_before")) | (F.col("pointless") != F.col("pointless_before"))
    changed = [r["window_start"].astimezone(dt.timezone.utc) for r in tried.where(differs).select("window_start").distinct().collect()]
    if changed:
        others = table.read().join(dead.select("log_id"), "log_id", "left_anti")
        table.replace(others.unionByName(rows.select(*others.columns)), changed)
        runs.list_unresolved(t, path, changed)
    recovered = rows.where(F.col("outcome") == "kept").select(timecols.local_month(F.col("created_at"), zone).alias("month"))
    months = sorted(r["month"] for r in recovered.distinct().collect())
    if months:
        runs.publish_loaded(t, path, months, zone)
    return tried.select("window_start", F.col("log_id").alias("id"), "late_responses", "kept_rows",
                        (F.col("errors") + F.col("pointless")).alias("rejected_rows"))
