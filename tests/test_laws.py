"""Accounting identities between queries, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playledger.plans import analysis_jobs, input_jobs, report_jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_every_delivered_play_is_accounted_for_once(spark, root):
    rows = analysis_jobs.dropped_plays_summary(spark, root).collect()
    assert rows
    for r in rows:
        assert r.shard_rows == r.no_event_time + r.other_week + r.too_short + r.qualifying
        assert r.owner_pairs == r.untitled_pairs + r.unpaid_pairs + r.reported_pairs
        assert r.no_owner <= r.qualifying


def test_ledger_rows_add_up_to_holder_counts(spark, root):
    ledger = report_jobs.play_owner_attribution(spark, root).groupBy("week_start", "track_id", "rightsholder_id").count()
    counts = report_jobs.plays_by_track_holder_all_weeks(spark, root)
    joined = counts.join(ledger, ["week_start", "track_id", "rightsholder_id"], "full").collect()
    assert joined and all(r.plays == r["count"] for r in joined)


def test_single_payouts_are_fully_distributed(spark, root):
    rec = analysis_jobs.payout_reconciliation(spark, root)
    single = rec.where((F.col("payout_rows") == 1) & F.col("paid").isNotNull() & F.col("reported").isNotNull()).collect()
    assert single
    assert all(abs(r.difference) <= 1e-6 * max(1.0, abs(r.paid)) for r in single)


def test_untitled_plays_explain_the_title_stage_loss(spark, root):
    untitled = analysis_jobs.untitled_tracks_in_week(spark, root).agg(F.sum("plays")).first()[0]
    all_weeks = report_jobs.plays_by_track_holder_all_weeks(spark, root).agg(F.sum("plays")).first()[0]
    dropped = analysis_jobs.dropped_plays_summary(spark, root).agg(F.sum("owner_pairs")).first()[0]
    assert all_weeks == dropped
    assert 0 < untitled < all_weeks


def test_late_plays_and_quarantine_agree(spark, root):
    late = input_jobs.late_plays_lost(spark, root).agg(F.sum("plays")).first()[0]
    flagged = input_jobs.listen_row_quarantine(spark, root)
    other_week = flagged.where((F.col("reason") == "other_week")).count()
    with_track_null = (
        flagged.where(F.col("reason") == "no_track")
        .where(F.col("event_time").isNotNull() & (F.col("duration") >= 30))
    )
    # Late plays without a track are flagged no_track first; all others are flagged other_week.
    from playledger.functions.calendar import utc_date, week_start

    late_without_track = with_track_null.where(week_start(utc_date("event_time")) != week_start("shard_date")).count()
    assert late == other_week + late_without_track
