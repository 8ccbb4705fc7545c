"""The reporting calendar: run-date helpers and their Column counterparts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playledger.functions import calendar as cal


@pytest.mark.parametrize(
    "ds, start, end, start_ts, end_ts",
    [
        ("2021-03-05", "20210301", "20210307", "2021-03-01 00:00:00 UTC", "2021-03-08 00:00:00 UTC"),
        ("2021-03-01", "20210301", "20210307", "2021-03-01 00:00:00 UTC", "2021-03-08 00:00:00 UTC"),
        ("2021-03-07", "20210301", "20210307", "2021-03-01 00:00:00 UTC", "2021-03-08 00:00:00 UTC"),
        ("2021-01-01", "20201228", "20210103", "2020-12-28 00:00:00 UTC", "2021-01-04 00:00:00 UTC"),
        ("2020-02-29", "20200224", "20200301", "2020-02-24 00:00:00 UTC", "2020-03-02 00:00:00 UTC"),
        ("2021-3-5", "20210301", "20210307", "2021-03-01 00:00:00 UTC", "2021-03-08 00:00:00 UTC"),
        ("2025-01-01", "20241230", "20250105", "2024-12-30 00:00:00 UTC", "2025-01-06 00:00:00 UTC"),
    ],
)
def test_run_week(ds, start, end, start_ts, end_ts):
    week = cal.RunWeek.of(ds)
    assert (week.start_key, week.end_key, week.start_timestamp, week.end_timestamp) == (start, end, start_ts, end_ts)


def test_named_days():
    week = cal.RunWeek.of("2021-03-05")
    assert cal.weekday_index("monday") == 0
    assert cal.weekday_index("sunday") == 6
    assert week.day_key("tuesday") == "20210302"
    assert week.day_key("monday") == "20210301"


def test_invalid_inputs():
    with pytest.raises(ValueError):
        cal.parse_run_date("2021-02-30")
    with pytest.raises(KeyError):
        cal.weekday_index("Monday")
    with pytest.raises(ValueError):
        cal.weeks_touching("2021-03-08", "2021-03-01")


def test_weeks_touching():
    weeks = cal.weeks_touching("2024-10-30", "2024-11-04")
    assert weeks == [dt.date(2024, 10, 28), dt.date(2024, 11, 4)]


def test_column_functions_match_run_week(spark):
    days = [dt.date(2021, 3, 5), dt.date(2021, 1, 1), dt.date(2020, 2, 29), dt.date(2025, 1, 1), dt.date(2024, 12, 29)]
    frame = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d",
        cal.week_start("d").alias("monday"),
        cal.week_start_key("d").alias("sk"),
        cal.week_end_key("d").alias("ek"),
        cal.week_start_timestamp("d").alias("sts"),
        cal.week_end_timestamp("d").alias("ets"),
        cal.weekday_position("d").alias("idx"),
        cal.weekday_name("d").alias("name"),
        cal.weekday_date_key("d", F.lit("tuesday")).alias("tue"),
    )
    for r in frame.collect():
        w = cal.RunWeek.of(r.d)
        assert r.monday == w.monday
        assert (r.sk, r.ek, r.sts, r.ets) == (w.start_key, w.end_key, w.start_timestamp, w.end_timestamp)
        assert r.idx == r.d.weekday()
        assert r.name == cal.DAY_NAMES[r.d.weekday()]
        assert r.tue == w.day_key("tuesday")


def test_unknown_day_name_fails_the_job(spark):
    frame = spark.createDataFrame([(dt.date(2021, 3, 5), "Monday")], "d date, n string")
    with pytest.raises(Exception):
        frame.select(cal.weekday_date_key("d", "n")).collect()


def test_utc_date_ignores_session_time_zone(spark):
    instants = [
        dt.datetime(2024, 12, 8, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 12, 9, 0, 0, tzinfo=dt.timezone.utc),
        dt.datetime(1970, 1, 1, 0, 0, tzinfo=dt.timezone.utc),
        dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc),
        dt.datetime(2038, 1, 1, 0, 0, tzinfo=dt.timezone.utc),
    ]
    frame = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.d for r in frame.select(cal.utc_date("t").alias("d")).collect()]
            assert got == [t.date() for t in instants]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_instants_are_read_as_utc():
    from playledger.plans.runs import parse_instant

    utc = dt.timezone.utc
    expected = dt.datetime(2025, 1, 20, tzinfo=utc)
    for text in ("2025-01-20", "2025-1-20", "2025-01-20 00:00:00", "2025-01-20T02:00:00+02:00", "2025-01-20T00:00:00Z"):
        assert parse_instant(text) == expected
    assert parse_instant(dt.datetime(2025, 1, 20)) == expected
