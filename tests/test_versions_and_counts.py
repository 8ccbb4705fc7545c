"""Published versions of a week, and play counts kept from newly delivered shards."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from playledger import config
from playledger.plans import play_counts, versions
from playledger.plans import stages as st
from tests import golden as g
from tests.conftest import rows_of

REPORT = config.WEEKLY_REPORTING


def report(spark, out, **which) -> list[tuple]:
    return rows_of(versions.read_versions(spark, out, REPORT, **which).drop("week_start", "version", "latest"))


def test_readers_see_whole_versions_and_can_go_back(spark, tmp_path):
    out, inputs, first = str(tmp_path), g.golden_inputs(spark), sorted(g.STAGE5, key=repr)
    assert report(spark, out) == []
    versions.publish_weeks(spark, inputs, out, [g.WEEK])
    broken = inputs.replace(payouts=inputs.payouts.withColumn("amount", F.raise_error(F.lit("made up failure")).cast("double")))
    with pytest.raises(Exception, match="made up failure"):
        versions.publish_weeks(spark, broken, out, [g.WEEK])
    assert [tuple(r)[:3] for r in versions.versions(spark, out).collect()] == [(g.WEEK, 1, True)]
    assert versions.read_versions(spark, out, config.WEEKLY_PLAYS).count() == 14
    assert report(spark, out) == first
    versions.publish_weeks(spark, inputs.replace(payouts=inputs.payouts.where(F.lit(False))), out, [g.WEEK])
    assert report(spark, out) == []
    assert report(spark, out, version=1) == first
    assert {(r.version, r.latest) for r in versions.read_versions(spark, out, REPORT, every=True).collect()} == {(1, False)}


def test_runs_at_the_same_time_never_mix(spark, tmp_path):
    out, inputs = str(tmp_path), g.golden_inputs(spark)
    holders = [10, 20, 40]
    only = [inputs.replace(payouts=inputs.payouts.where(F.col("rightsholder_id") == h)) for h in holders]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda i: versions.publish_weeks(spark, i, out, [g.WEEK]), only))
    rows = versions.read_versions(spark, out, REPORT, every=True).collect()
    seen = {v: {r.rightsholder_id for r in rows if r.version == v} for v in (1, 2, 3)}
    assert sorted(map(list, seen.values())) == [[h] for h in holders]
    assert {r.version for r in rows if r.latest} == {3}


def test_counts_follow_deliveries_in_any_order(spark, tmp_path):
    inputs, path = g.golden_inputs(spark), str(tmp_path / "counts")
    days = sorted({row[0] for row in g.LISTENS}, reverse=True)
    assert play_counts.read_play_counts(spark, path).count() == 0
    short = inputs.listens.where((F.col("shard_date") != F.lit(days[1])) | (F.col("track_id") == 2))
    for day in days:
        play_counts.update_play_counts(short, [day], path)
    play_counts.update_play_counts(inputs.listens, [days[1]], path)  # delivered again, complete
    counts = play_counts.read_play_counts(spark, path)
    whole = st.weekly_plays(inputs.listens, None).where(F.col("track_id").isNotNull())
    expected = whole.groupBy("shard_date", F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("event_time").cast("timestamp_ntz"))).alias("d"), "track_id").count()
    assert rows_of(counts) == rows_of(expected)
    assert rows_of(play_counts.credit_counts(counts, inputs.rights).drop("week_start")) == sorted(g.STAGE2, key=repr)
    play_counts.update_play_counts(inputs.listens.where(F.lit(False)), [dt.date(2019, 5, 6)], path)
    assert {r.shard_date for r in play_counts.read_play_counts(spark, path).collect()} == {d for d in days if d > dt.date(2019, 5, 6) and d != dt.date(2019, 5, 13)}
