"""Laws that hold on the shared test tables: outcome totals, level totals,
coverage, and streaming or rerun results equal to one batch run."""

from __future__ import annotations

from pyspark.sql import functions as F

from pinloom.plans import jobs
from tests.compare import bag


def test_outcomes_sum_to_input(spark, sf001):
    oc = jobs.outcome_counts(spark, sf001)
    total = oc.agg(F.sum(F.col("kept") + F.col("dropped_error") + F.col("dropped_no_latlong"))).first()[0]
    assert total == jobs.union_sources(spark, sf001).count()


def test_reconciliation_laws(spark, sf001):
    for r in jobs.window_reconciliation(spark, sf001).collect():
        assert r.written == r.kept
        assert r.kept + r.dropped_error + r.dropped_no_latlong == r.joined_rows


def test_rollup_levels_agree(spark, sf001):
    g = jobs.geo_rollup(spark, sf001)
    per = g.groupBy("month", "report_group", "level").agg(F.sum("hit_count").alias("n"))
    spread = per.groupBy("month", "report_group").agg(F.countDistinct("n").alias("k"))
    assert spread.where(F.col("k") != 1).count() == 0
    latlong = per.where((F.col("report_group") == "latlong") & (F.col("level") == "state"))
    assert latlong.agg(F.sum("n")).first()[0] == jobs.reportable_rows(spark, sf001).count()


def test_incomplete_rows_cover_exactly(spark, sf001):
    e = jobs.enrich_api_logs(spark, sf001)
    inc = jobs.incomplete_rows(spark, sf001).count()
    full = e.where(F.col("pincode").isNotNull() & F.col("district").isNotNull() & F.col("state").isNotNull()).count()
    assert inc + full == e.count()


def test_locate_keeps_rows(spark, sf001):
    assert (jobs.locate_distinct_points(spark, sf001).count()
            == jobs.resolve_point(spark, sf001).where(F.col("lat").isNotNull()).count())


def test_streaming_load_equals_batch(spark, sf001):
    assert bag(jobs.incremental_load(spark, sf001).collect()) == bag(jobs.enrich_api_logs(spark, sf001).collect())


def test_streaming_counts_equal_batch(spark, sf001):
    assert bag(jobs.streaming_monthly_counts(spark, sf001).collect()) == bag(jobs.monthly_counts(spark, sf001).collect())


def test_rerun_write_equals_one_load(spark, sf001):
    once = jobs.enrich_api_logs(spark, sf001).collect()
    twice = jobs.write_enriched(spark, sf001).drop("window_start").collect()
    assert bag(once) == bag(twice)


def test_submission_exports_are_distinct(spark, sf001):
    distinct = jobs.enrich_submissions(spark, sf001).distinct().collect()
    assert bag(jobs.insert_new_submissions(spark, sf001).collect()) == bag(distinct)
    assert bag(jobs.streaming_submissions_export(spark, sf001).collect()) == bag(distinct)


def test_unmatched_survey_samples_come_from_their_window(spark, sf001):
    from pinloom.plans import submissions as subs
    from pinloom.sources.tables import Tables
    rows = (subs.submission_rows(Tables(spark, sf001))
            .where(F.col("lat").isNotNull() & ~F.col("survey_matched")).collect())
    by_window = {}
    for r in rows:
        by_window.setdefault(r.window_start, []).append(r.survey_id)
    out = jobs.unmatched_surveys(spark, sf001).collect()
    assert {r.window_start for r in out} == set(by_window)
    for r in out:
        ids = by_window[r.window_start]
        assert r.unmatched_count == len(ids)
        assert len(r.sample_survey_ids) == min(10, len(ids))
        pool = list(ids)
        for s in r.sample_survey_ids:
            pool.remove(s)
