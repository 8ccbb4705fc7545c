"""Shard folders, week replacement and ranking on small frames built here (all rows made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playledger import config, schemas
from playledger.operators.titles import rank_titles
from playledger.sources.shards import ingest_listen_shards
from playledger.sources.store import read_output, write_weeks

UTC = dt.timezone.utc


def _listens(spark, day: dt.date, n: int):
    rows = [
        (i, day, 7, None, dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC), 60, None, "GB", None,
         dt.datetime(day.year, day.month, day.day, 13, tzinfo=UTC))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, schemas.LISTEN_EVENTS)


def test_ingest_reads_only_shard_folders(spark, tmp_path):
    shards = tmp_path / "landing"
    for day, n in ((dt.date(2024, 12, 1), 3), (dt.date(2024, 12, 3), 2)):
        _listens(spark, day, n).drop("shard_date").write.parquet(str(shards / f"listen_{day:%Y%m%d}"))
    _listens(spark, dt.date(2024, 12, 2), 4).drop("shard_date").write.parquet(str(shards / "listen_backup"))
    got = ingest_listen_shards(spark, str(shards), str(tmp_path / "by_day"))
    counts = {r.shard_date: r["count"] for r in got.groupBy("shard_date").count().collect()}
    assert counts == {dt.date(2024, 12, 1): 3, dt.date(2024, 12, 3): 2}
    assert got.columns == schemas.LISTEN_EVENTS.fieldNames()
    again = ingest_listen_shards(spark, str(shards), str(tmp_path / "by_day"))
    assert again.count() == 5


def test_ingest_without_shard_folders_fails(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        ingest_listen_shards(spark, str(tmp_path / "empty"), str(tmp_path / "out")).count()


def test_replacing_a_week_from_its_own_rows(spark, tmp_path):
    out = str(tmp_path / "out")
    name = config.WEEKLY_RIGHTSHOLDER_PAYOUT
    weeks = [dt.date(2024, 12, 2), dt.date(2024, 12, 9)]
    rows = [(w, h, 2, 10.0, 5.0) for w in weeks for h in (1, 2)]
    write_weeks(spark.createDataFrame(rows, schemas.OUTPUTS[name]), out, name, weeks)
    changed = read_output(spark, out, name, weeks[:1]).withColumn("total_plays", F.col("total_plays") + 1)
    write_weeks(changed, out, name, weeks[:1])
    # The week's files were just replaced: repeat the write with the same rows, read anew.
    changed = read_output(spark, out, name, weeks[:1]).withColumn("total_plays", F.col("total_plays") + 0).checkpoint()
    write_weeks(changed, out, name, weeks[:1])
    got = {(r.week_start, r.rightsholder_id): r.total_plays for r in read_output(spark, out, name).collect()}
    assert got == {(weeks[0], 1): 3, (weeks[0], 2): 3, (weeks[1], 1): 2, (weeks[1], 2): 2}
    write_weeks(changed.where(F.lit(False)), out, name, weeks[1:])
    assert {r.week_start for r in read_output(spark, out, name).collect()} == {weeks[0]}


def test_title_ranking_numbers_copies_consecutively(spark):
    rows = [(1, "b", "x")] * 5 + [(1, None, "y"), (1, "B", None), (1, "a", "x"), (2, "z", "q")]
    got = rank_titles(spark.createDataFrame(rows, schemas.TRACK_INFORMATION)).collect()
    by_track = {}
    for r in got:
        by_track.setdefault(r.track_id, []).append((r.rn, r.track_title))
    assert sorted(by_track[1]) == [(1, None), (2, "B"), (3, "a"), (4, "b"), (5, "b"), (6, "b"), (7, "b"), (8, "b")]
    assert by_track[2] == [(1, "z")]


def test_inputs_are_checked_for_required_columns(spark, tmp_path):
    from playledger.sources.tables import MissingColumnsError, read_table

    root = str(tmp_path)
    spark.createDataFrame([(dt.date(2024, 12, 9), 2)], "week_start date, rightsholder_id int").write.parquet(
        f"{root}/rightsholder_payouts.parquet"
    )
    with pytest.raises(MissingColumnsError, match="amount"):
        read_table(spark, root, "rightsholder_payouts")
    spark.createDataFrame([(dt.date(2024, 12, 9), 2, 1.5)], "week_start date, rightsholder_id int, amount float").write.mode(
        "overwrite"
    ).parquet(f"{root}/rightsholder_payouts.parquet")
    row = read_table(spark, root, "rightsholder_payouts").first()
    assert (row.rightsholder_id, row.amount) == (2, 1.5)


def test_concurrent_writers_of_a_week_take_turns(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    out = str(tmp_path / "out")
    name = config.WEEKLY_RIGHTSHOLDER_PAYOUT
    week = dt.date(2024, 12, 2)
    frames = [
        spark.createDataFrame([(week, h, 1, float(k), 1.0) for h in range(20)], schemas.OUTPUTS[name]) for k in range(4)
    ]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda f: write_weeks(f, out, name, [week]), frames))
    amounts = {r.weekly_payout for r in read_output(spark, out, name).collect()}
    assert len(amounts) == 1
    assert read_output(spark, out, name).count() == 20
