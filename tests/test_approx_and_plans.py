"""Approximate listener counts against exact ones, and the shape of key plans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from playledger.operators.plays import qualifying_plays
from playledger.plans import analysis_jobs, catalog_jobs, report_jobs
from playledger.sources.shards import scan_week_shards, write_day_partitioned
from playledger.sources.tables import read_table


def test_listener_estimates_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = analysis_jobs.approx_listeners_per_track_week(spark, root)
    plays = qualifying_plays(read_table(spark, root, "listen_events")).where(F.col("track_id").isNotNull())
    exact = plays.groupBy("week_start", "track_id").agg(
        F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("exact_plays")
    )
    rows = got.join(exact, ["week_start", "track_id"], "full").collect()
    assert rows and all(r.listeners is not None and r.exact is not None for r in rows)
    assert all(r.plays == r.exact_plays for r in rows)
    assert all((r.listeners == 0) == (r.exact == 0) for r in rows)
    within = sum(abs(r.listeners - r.exact) <= 0.05 * r.exact for r in rows)
    assert within >= 0.95 * len(rows)
    for r in rows:
        assert abs(r.listeners - r.exact) <= 0.2 * r.exact or r.exact == 0
        if r.exact < 40:
            assert abs(r.listeners - r.exact) <= 2
    # A hit track has many listeners: the sketch is exercised beyond its exact range.
    assert max(r.exact for r in rows) > 100


def test_holder_listener_estimates_within_bounds(spark, data_dir):
    from playledger.functions.calendar import utc_date
    from playledger.operators.ownership import usable_rights

    root = f"{data_dir}/sf0.01"
    got = analysis_jobs.approx_listeners_per_holder_week(spark, root)
    plays = qualifying_plays(read_table(spark, root, "listen_events")).where(F.col("track_id").isNotNull())
    rights = usable_rights(read_table(spark, root, "track_rights")).alias("r")
    p = plays.withColumn("event_date", utc_date("event_time")).alias("p")
    pairs = p.join(
        rights,
        (F.col("p.track_id") == F.col("r.track_id")) & F.col("p.event_date").between(F.col("r.valid_from"), F.col("r.valid_to")),
    )
    exact = pairs.groupBy("p.week_start", "r.rightsholder_id").agg(
        F.countDistinct("p.user_id").alias("exact"), F.count(F.lit(1)).alias("exact_plays")
    )
    holder = F.col("rightsholder_id").isNotNull()
    rows = got.where(holder).join(exact.where(holder), ["week_start", "rightsholder_id"], "full").collect()
    assert rows and all(r.listeners is not None and r.exact is not None for r in rows)
    assert all(r.credited_plays == r.exact_plays for r in rows)
    within = sum(abs(r.listeners - r.exact) <= 0.05 * r.exact for r in rows)
    assert within >= 0.95 * len(rows)
    assert all(abs(r.listeners - r.exact) <= max(2, 0.2 * r.exact) for r in rows)


def _plan(frame) -> str:
    """The formatted physical plan, which lists each scan's pushed filters in full."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        frame.explain("formatted")
    return text.getvalue()


def test_week_plays_push_filters_into_the_scan(spark, data_dir):
    plan = _plan(report_jobs.weekly_plays(spark, f"{data_dir}/sf0.01", store=False))
    assert "PushedFilters" in plan
    for column in ("shard_date", "event_time", "duration"):
        assert f"GreaterThanOrEqual({column}" in plan, column


def test_report_plan_has_no_nested_loop_or_cartesian_join(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for frame in (
        report_jobs.weekly_reporting(spark, root, store=False),
        report_jobs.play_owner_attribution(spark, root),
        catalog_jobs.ownership_overlaps(spark, root),
        analysis_jobs.dropped_plays_summary(spark, root),
    ):
        plan = _plan(frame)
        assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_play_counts_are_combined_before_the_ownership_join(spark, data_dir):
    plan = _plan(report_jobs.weekly_plays_rightsholder(spark, f"{data_dir}/sf0.01", store=False))
    assert "partial_count(1)" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "event_time" in line]
    assert schemas and all("listen_id" not in line for line in schemas)


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(analysis_jobs.weekly_track_chart(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_holder_filter_reaches_the_ownership_scan(spark, data_dir):
    frame = report_jobs.holder_statement(spark, f"{data_dir}/sf0.01", holder=3300000001)
    pushed = [l for l in _plan(frame).splitlines() if l.startswith("PushedFilters") and "valid_from" in l]
    assert any("EqualTo(rightsholder_id,3300000001)" in l for l in pushed)


def test_day_partitioned_store_prunes_shard_partitions(spark, data_dir, tmp_path):
    listens = read_table(spark, f"{data_dir}/sf0.001", "listen_events")
    path = str(tmp_path / "by_day")
    write_day_partitioned(listens, path)
    stored = spark.read.parquet(path)
    week = scan_week_shards(stored, "2024-12-11")
    plan = _plan(week)
    assert any(l.startswith("PartitionFilters") and "shard_date" in l for l in plan.splitlines())
    assert week.count() == scan_week_shards(listens, "2024-12-11").count()


def test_report_reuses_the_play_count_shuffle(spark, data_dir):
    """Stages 4 and 5 both need stage 3; the executed plan computes the play counts once."""
    frame = report_jobs.weekly_reporting(spark, f"{data_dir}/sf0.01", store=False)
    frame.collect()
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        frame.explain()
    assert "ReusedExchange" in text.getvalue()


def test_lazy_reports_read_the_plays_once(spark, data_dir):
    """Without adaptive execution, the plan shows which shuffles are reused before anything runs."""
    root = f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (
            lambda: report_jobs.weekly_reporting(spark, root, store=False),
            lambda: report_jobs.holder_statement(spark, root),
            lambda: analysis_jobs.track_weekly_earnings(spark, root),
            lambda: analysis_jobs.late_play_corrections(spark, root),
            lambda: analysis_jobs.user_centric_payouts(spark, root),
            lambda: analysis_jobs.dropped_plays_summary(spark, root),
            lambda: analysis_jobs.untitled_price_impact(spark, root),
            lambda: analysis_jobs.unpaid_holders(spark, root),
            lambda: analysis_jobs.payout_reconciliation(spark, root),
        ):
            frame = job()
            scans = [line for line in _plan(frame).splitlines() if line.startswith("ReadSchema") and "event_time" in line]
            assert len(scans) == 1, frame.columns
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_jobs_open_only_the_tables_they_use(spark, data_dir, tmp_path):
    (tmp_path / "listen_events.parquet").symlink_to(f"{data_dir}/sf0.001/listen_events.parquet")
    assert analysis_jobs.weekly_track_chart(spark, str(tmp_path)).count() > 0


def test_backfill_stores_few_files_per_week(spark, data_dir, tmp_path):
    report_jobs.report_backfill(spark, f"{data_dir}/sf0.01", out=str(tmp_path))
    for stage in ("weekly_plays_rightsholder", "weekly_reporting"):
        for week in (tmp_path / stage).glob("week_start=*"):
            assert len(list(week.glob("*.parquet"))) <= 2
