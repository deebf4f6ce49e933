"""Monthly reports: reportable rows, counts per area and customer, report
groups, the three-level rollup and the ordering of each report.

Counting happens once at the finest grain (month, area, business unit,
tenant) with map-side partial aggregation; groups and levels are derived
from those counts, never from the raw rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import text, timecols
from pinloom.operators.common import broadcast_if_bounded, computed_once

REPORT_COLUMNS = ["month", "report_group", "level", "pincode", "district", "state",
                  "hit_count", "submission_count", "position"]


def _usable(c):
    t = text.trim_ws(c)
    return c.isNotNull() & (t != "") & ~F.lower(t).isin(*config.PLACEHOLDERS)


def reportable(df: DataFrame) -> DataFrame:
    """Rows whose pincode starts with six digits (which replace it) and whose
    district and state are usable; district and state stay raw."""
    return (df.withColumn("_p6", text.report_pincode(F.col("pincode")))
            .where(F.col("_p6").isNotNull() & _usable(F.col("district")) & _usable(F.col("state")))
            .withColumn("pincode", F.col("_p6")).drop("_p6"))


def monthly_counts(enriched: DataFrame, zone: str = config.ZONE) -> DataFrame:
    """Reportable rows per month, pincode, district, state, unit and tenant."""
    r = reportable(enriched).where(F.col("created_at").isNotNull())
    return (r.groupBy(timecols.local_month(F.col("created_at"), zone).alias("month"),
                      "pincode", "district", "state", "bunit_id", "tenant_id")
            .agg(F.count(F.lit(1)).alias("hit_count")))


def _members(groups: DataFrame, column: str) -> DataFrame:
    """value -> array of group names listing it in `column`."""
    return (groups.select("name", F.explode(column).alias("_v")).where(F.col("_v").isNotNull())
            .groupBy("_v").agg(F.array_sort(F.collect_set("name")).alias("_g")))


def tag_report_groups(counts: DataFrame, groups: DataFrame,
                      all_rows: str = config.ALL_ROWS_GROUP) -> DataFrame:
    """Every count row in the all-rows group and once in each group listing
    its business unit (as decimal text) or its tenant. Group membership
    lists are configuration-sized and broadcast after a size check."""
    by_unit = broadcast_if_bounded(_members(groups, "bunit_ids").withColumnRenamed("_g", "_gu"))
    by_tenant = broadcast_if_bounded(_members(groups, "tenant_ids").withColumnRenamed("_g", "_gt"))
    c = counts.withColumn("_u", F.col("bunit_id").cast("string"))
    c = (c.join(by_unit, c["_u"] == by_unit["_v"], "left").drop("_v")
         .join(by_tenant, F.col("tenant_id") == by_tenant["_v"], "left").drop("_v"))
    tags = F.array_union(F.array(F.lit(all_rows)),
                         F.array_union(F.coalesce("_gu", F.array().cast("array<string>")),
                                       F.coalesce("_gt", F.array().cast("array<string>"))))
    return (c.withColumn("report_group", F.explode(tags))
            .select("month", "report_group", "pincode", "district", "state", "bunit_id",
                    "tenant_id", "hit_count"))


def rollup_levels(df: DataFrame, measure: str, out: str, keys=("month", "report_group")) -> DataFrame:
    """Sums `measure` at the pincode, district and state levels (no total)."""
    k = list(keys)
    sets = [[*k, "state", "district", "pincode"], [*k, "state", "district"], [*k, "state"]]
    g = df.groupingSets(sets, *k, "state", "district", "pincode").agg(
        F.sum(measure).cast("long").alias(out),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "pincode").when(F.col("_gid") == 1, "district")
             .otherwise("state"))
    return g.withColumn("level", level).select(*k, "level", "pincode", "district", "state", out)


def geo_rollup(tagged: DataFrame) -> DataFrame:
    return rollup_levels(tagged, "hit_count", "hit_count")


def submission_rollup(enriched_subs: DataFrame, zone: str = config.ZONE,
                      all_rows: str = config.ALL_ROWS_GROUP) -> DataFrame:
    """Reportable submissions per month of server time at the three levels."""
    r = (reportable(enriched_subs).where(F.col("server_created_at").isNotNull())
         .withColumn("month", timecols.local_month(F.col("server_created_at"), zone))
         .withColumn("report_group", F.lit(all_rows)).withColumn("_one", F.lit(1)))
    return rollup_levels(r, "_one", "submission_count")


def compare_sources(api_rollup: DataFrame, sub_rollup: DataFrame,
                    all_rows: str = config.ALL_ROWS_GROUP) -> DataFrame:
    """All-rows API counts beside submission counts per key, zero-filled.
    A union and one aggregation, which treats null keys as equal."""
    keys = ["month", "report_group", "level", "pincode", "district", "state"]
    a = (api_rollup.where(F.col("report_group") == all_rows)
         .select(*keys, "hit_count", F.lit(0).cast("long").alias("submission_count")))
    s = sub_rollup.select(*keys, F.lit(0).cast("long").alias("hit_count"), "submission_count")
    return (a.unionByName(s).groupBy(*keys)
            .agg(F.sum("hit_count").cast("long").alias("hit_count"),
                 F.sum("submission_count").cast("long").alias("submission_count")))


def rank_report(api_rollup: DataFrame, compared: DataFrame,
                all_rows: str = config.ALL_ROWS_GROUP) -> DataFrame:
    """Numbers each (month, group, level) report by hit count descending, then
    submission count descending, then the level's keys as text."""
    others = (api_rollup.where(F.col("report_group") != all_rows)
              .withColumn("submission_count", F.lit(None).cast("long")))
    return numbered(computed_once(others.unionByName(compared))).select(*REPORT_COLUMNS)


def numbered(rows: DataFrame) -> DataFrame:
    """Adds the `position` of each row in its report.

    A report is cut into groups that follow one another in its order: rows of equal counts
    whose first key starts alike. Tasks number the rows of a group; how many rows the groups
    before it have comes from their sizes. So no task has to sort a whole report."""
    report, group = ["month", "report_group", "level"], ["_hits", "_submissions", "_start"]
    rows = (rows.withColumn("_hits", -F.col("hit_count")).withColumn("_submissions", -F.coalesce("submission_count", F.lit(0)))
            .withColumn("_start", F.substring(F.coalesce("pincode", "district", "state", F.lit("")), 1, 3)))
    earlier = Window.partitionBy(*report).orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*report, *group).count().select(
        *report, *group, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*report, *group).orderBy(*(F.col(c).asc_nulls_first() for c in ("pincode", "district", "state")))
    return (rows.withColumn("_place", F.row_number().over(inside)).join(before, report + group)
            .withColumn("position", (F.col("_before") + F.col("_place")).cast("int")).drop(*group, "_before", "_place"))


def month_changes(rollup: DataFrame) -> DataFrame:
    """Each area's count of a month beside that of the month before, for every month after the
    first that has a report up to the last. Areas that occur in one of the two months are
    there, with 0 for the other.

    Each count is sent to its own month and to the next, where one aggregation puts them
    side by side; that treats null keys as equal, as a join wouldn't."""
    keys = ["month", "report_group", "level", "pincode", "district", "state"]
    span = rollup.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    none = F.lit(0).cast("long")
    later = F.add_months("month", 1).alias("month")
    both = rollup.select(*keys, "hit_count", none.alias("previous_hit_count")).unionByName(
        rollup.select(later, *keys[1:], none.alias("hit_count"), F.col("hit_count").alias("previous_hit_count")))
    sums = both.groupBy(*keys).agg(F.sum("hit_count").alias("hit_count"), F.sum("previous_hit_count").alias("previous_hit_count"))
    change = F.col("hit_count") - F.col("previous_hit_count")
    return (sums.join(F.broadcast(span), (F.col("month") > F.col("first")) & (F.col("month") <= F.col("last"))).drop("first", "last")
            .withColumn("change", change)
            .withColumn("change_percent", F.when(F.col("previous_hit_count") != 0, 100 * change / F.col("previous_hit_count"))))


def unified_pincodes(rows: DataFrame, official: DataFrame, zone: str = config.ZONE) -> DataFrame:
    """Reportable rows per month and pincode, under one district and state for each pincode:
    those in `official` (pincode, district, state) if both are usable, else the pair of
    trimmed names that most of its rows carry, ties to the lowest by code point.

    Rows are counted once by month, pincode and names as written; all else comes from
    these counts, so a pincode with many rows is no burden for a task."""
    counts = (rows.groupBy(timecols.local_month(F.col("created_at"), zone).alias("month"), "pincode", "district", "state")
              .agg(F.count(F.lit(1)).alias("n")))
    votes = counts.groupBy("pincode", text.trim_ws(F.col("district")).alias("district"), text.trim_ws(F.col("state")).alias("state")).agg(F.sum("n").alias("n"))
    chosen = votes.groupBy("pincode").agg(F.min(F.struct((-F.col("n")).alias("n"), "district", "state")).alias("most"))
    known = official.where(_usable(F.col("district")) & _usable(F.col("state"))).select(
        "pincode", F.struct("district", "state").alias("known"))
    names = chosen.join(known, "pincode", "left").select(
        "pincode", *(F.coalesce(F.col(f"known.{c}"), F.col(f"most.{c}")).alias(c) for c in ("district", "state")))
    months = counts.groupBy("month", "pincode").agg(F.sum("n").alias("hit_count"), F.count(F.lit(1)).alias("name_pairs"))
    return months.join(names, "pincode").select("month", "pincode", "district", "state", "hit_count", "name_pairs")


def touched_months_of(windows: DataFrame, start: str, end: str) -> DataFrame:
    """Adds `month` per calendar month (of instants already in local wall
    time, as timestamp_ntz) that [start, end) overlaps."""
    first = F.trunc(F.to_date(F.col(start)), "month")
    last_instant = F.col(end) - F.expr("INTERVAL 1 MICROSECOND")
    last = F.trunc(F.to_date(last_instant), "month")
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return windows.withColumn("month", F.explode(F.when(F.col(end) > F.col(start), months)
                                                 .otherwise(F.array().cast("array<date>"))))
