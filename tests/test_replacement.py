"""Replacing stored weeks, salts of split joins, and checks of inputs that change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playledger import config
from playledger.operators.joins import split_hot_join
from playledger.plans import input_jobs
from playledger.sources.shards import read_shard_folders
from playledger.sources.store import read_output, write_weeks
from playledger.sources.tables import MissingColumnsError, read_table

WEEK = dt.date(2024, 12, 9)


def test_failed_write_keeps_the_old_rows(spark, tmp_path):
    out, name = str(tmp_path), config.WEEKLY_PLAYS_RIGHTSHOLDER
    schema = read_output(spark, out, name).schema
    rows = [tuple(WEEK if f.name == "week_start" else 1 for f in schema.fields)]
    write_weeks(spark.createDataFrame(rows, schema), out, name, [WEEK])
    broken = spark.createDataFrame(rows, schema).withColumn("track_id", F.raise_error(F.lit("made up failure")).cast("long"))
    with pytest.raises(Exception, match="made up failure"):
        write_weeks(broken, out, name, [WEEK])
    assert read_output(spark, out, name).count() == 1
    write_weeks(spark.createDataFrame([], schema), out, name, [WEEK])
    assert read_output(spark, out, name).count() == 0


def test_split_join_is_the_same_in_any_row_order(spark):
    rows = [(1, i) for i in range(40)] + [(2, 7)]
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k int, name string")
    for order in (rows, rows[::-1]):
        big = spark.createDataFrame(order, "k int, v int")
        joined = split_hot_join(big, small, ["k"], rows_per_split=5)
        assert "monotonically_increasing_id" not in joined._jdf.queryExecution().toString()
        assert sorted((r["k"], r["v"]) for r in joined.collect()) == sorted(rows)


def test_replaced_input_is_checked_again(spark, tmp_path):
    path = str(tmp_path / f"{config.RIGHTSHOLDER_PAYOUTS}.parquet")
    payouts = spark.sql("SELECT DATE '2024-12-09' AS week_start, 1L AS rightsholder_id, 2.0D AS amount")
    payouts.write.parquet(path)
    assert read_table(spark, str(tmp_path), config.RIGHTSHOLDER_PAYOUTS).count() == 1
    payouts.drop("amount").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingColumnsError):
        read_table(spark, str(tmp_path), config.RIGHTSHOLDER_PAYOUTS)


def test_shard_folders_without_a_date_are_ignored(spark, tmp_path, data_dir):
    plays = spark.read.parquet(f"{data_dir}/sf0.001/listen_events.parquet").limit(5).drop("shard_date").coalesce(1)
    for day in ("20241209", "20241399"):
        plays.write.parquet(str(tmp_path / f"listen_{day}"))
    found = read_shard_folders(spark, str(tmp_path))
    assert [r["shard_date"] for r in found.select("shard_date").distinct().collect()] == [WEEK]
    assert found.count() == 5


def test_quarantine_of_sound_rows_passes_them_on(spark, tmp_path):
    row = spark.sql(
        "SELECT 1L AS listen_id, DATE '2024-12-09' AS shard_date, 1L AS track_id, 1L AS user_id, TIMESTAMP '2024-12-09 12:00:00' AS event_time, "
        "40L AS duration, 'ios' AS platform, 'GB' AS country, named_struct('os_version', '1', 'app_version', '1') AS client, "
        "TIMESTAMP '2024-12-09 12:00:05' AS ingested_at"
    )
    row.write.parquet(str(tmp_path / "listen_events.parquet"))
    assert input_jobs.listen_row_quarantine(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    assert spark.read.parquet(str(tmp_path / "out" / "listen_passed")).count() == 1
