"""Streaming jobs: two deliveries of shard files with a restart in between."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playledger import config
from playledger.operators.plays import qualifying_plays
from playledger.plans import stages as st
from playledger.plans.runs import run_weeks
from playledger.sources.payouts import ready_weeks
from playledger.sources.shards import write_day_partitioned
from playledger.sources.store import read_output
from playledger.sources.tables import load_inputs, read_table
from playledger.streaming import listens as streams
from tests.conftest import rows_of

SPLIT = dt.date(2024, 12, 16)


@pytest.fixture(scope="module")
def listens(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", config.LISTEN_EVENTS)


def _run_twice(listens, source, start):
    for part in (F.col("shard_date") < F.lit(SPLIT), F.col("shard_date") >= F.lit(SPLIT)):
        listens.where(part).write.mode("append").partitionBy("shard_date").parquet(source)
        query = start()
        query.awaitTermination()
        assert query.exception() is None


def test_ingest_survives_restart_without_loss_or_duplicates(spark, listens, tmp_path):
    source, target, ckpt = (str(tmp_path / n) for n in ("source", "target", "ckpt"))
    _run_twice(listens, source, lambda: streams.start_listen_ingest(spark, source, target, ckpt, max_files_per_trigger=25))
    # A replay of the same checkpoint with nothing new adds nothing.
    query = streams.start_listen_ingest(spark, source, target, ckpt)
    query.awaitTermination()
    assert rows_of(streams.read_ingested(spark, target)) == rows_of(listens)


def test_running_counts_match_batch_counts(spark, listens, tmp_path):
    source, target, ckpt = (str(tmp_path / n) for n in ("source", "target", "ckpt"))
    _run_twice(
        listens, source, lambda: streams.start_weekly_play_counts(spark, source, target, ckpt, max_files_per_trigger=25)
    )
    expected = (
        qualifying_plays(listens)
        .where(F.col("track_id").isNotNull())
        .groupBy("week_start", "track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    assert rows_of(streams.read_play_counts(spark, target)) == rows_of(expected)


def test_report_refresh_ends_equal_to_a_backfill(spark, data_dir, listens, tmp_path):
    root = f"{data_dir}/sf0.001"
    source, out, ckpt = (str(tmp_path / n) for n in ("source", "out", "ckpt"))
    _run_twice(listens, source, lambda: streams.start_report_refresh(spark, source, root, out, ckpt, max_files_per_trigger=500))
    inputs = load_inputs(spark, root)
    first, last = listens.agg(F.min("shard_date"), F.max("shard_date")).first()
    from playledger.functions.calendar import weeks_touching

    weeks = ready_weeks(inputs.payout_tables, weeks_touching(first, last))
    expected = st.compute_stages(inputs, weeks).report
    assert rows_of(read_output(spark, out, config.WEEKLY_REPORTING)) == rows_of(expected)


def test_a_late_day_keeps_the_rest_of_its_week(spark, data_dir, listens, tmp_path):
    root, source, out = f"{data_dir}/sf0.001", str(tmp_path / "source"), str(tmp_path / "out")
    week = dt.date(2024, 12, 9)
    inputs = load_inputs(spark, root)
    run_weeks(spark, inputs, out, [week])
    before = rows_of(read_output(spark, out, config.WEEKLY_REPORTING))
    listens.where(F.col("shard_date") == F.lit(week)).write.partitionBy("shard_date").parquet(source)
    query = streams.start_report_refresh(spark, source, root, out, str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert query.exception() is None
    assert before and rows_of(read_output(spark, out, config.WEEKLY_REPORTING)) == before


def test_batch_and_stream_ingest_refuse_each_others_folders(spark, listens, tmp_path):
    source, by_batch, by_stream = (str(tmp_path / n) for n in ("source", "batch", "stream"))
    some = listens.where(F.col("shard_date") == F.lit(SPLIT))
    some.write.partitionBy("shard_date").parquet(source)
    write_day_partitioned(some, by_batch)
    with pytest.raises(ValueError, match="batch ingest"):
        streams.start_listen_ingest(spark, source, by_batch, str(tmp_path / "ckpt1"))
    streams.start_listen_ingest(spark, source, by_stream, str(tmp_path / "ckpt2")).awaitTermination()
    with pytest.raises(ValueError, match="stream ingest"):
        write_day_partitioned(some, by_stream)
    for stored in (by_batch, by_stream):
        assert rows_of(streams.read_ingested(spark, stored)) == rows_of(some)


def test_a_new_checkpoint_does_not_spoil_the_counts(spark, data_dir, tmp_path):
    """The first stream counts in many batches; the second, with its own checkpoint, in one."""
    plays = read_table(spark, f"{data_dir}/sf0.001", config.LISTEN_EVENTS)
    source, target = str(tmp_path / "source"), str(tmp_path / "counts")
    plays.repartition(4).write.parquet(source)
    found = []
    for name, files in (("first", 1), ("second", 100)):
        streams.start_weekly_play_counts(spark, source, target, str(tmp_path / name), max_files_per_trigger=files).awaitTermination()
        found.append(sorted(tuple(r) for r in streams.read_play_counts(spark, target).collect()))
    assert found[0] == found[1] and found[0]
