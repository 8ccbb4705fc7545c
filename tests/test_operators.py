"""Operators on small frames built here, checked against brute force.

Every row in this file is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from playledger import schemas
from playledger.config import SplitPolicy
from playledger.operators import ownership as own
from playledger.operators import quality, titles
from playledger.sources.shards import union_shard_tables

D = dt.date


def _random_rights(seed: int, n: int = 120):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        track = rnd.randint(1, 6)
        holder = rnd.choice([1, 2, 3, None])
        start = D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        end = start + dt.timedelta(days=rnd.randint(-3, 20))
        if rnd.random() < 0.05:
            start = None
        if rnd.random() < 0.05:
            end = None
        rows.append((track, holder, start, end))
    rows += rows[:10]  # exact repeats
    return rows


def _sound(rows):
    return [r for r in rows if r[2] is not None and r[3] is not None and r[2] <= r[3]]


@pytest.mark.parametrize("seed", [1, 2])
def test_overlaps_equal_all_overlapping_pairs(spark, seed):
    rows = _random_rights(seed)
    got = own.ownership_overlaps(spark.createDataFrame(rows, schemas.TRACK_RIGHTS)).collect()
    sound = _sound(rows)
    expected = []
    for i in range(len(sound)):
        for j in range(i + 1, len(sound)):
            a, b = sound[i], sound[j]
            if a[0] != b[0] or max(a[2], b[2]) > min(a[3], b[3]):
                continue
            key = lambda r: (r[2], r[3], (r[1] is not None, r[1] or 0))
            a, b = sorted([a, b], key=key)
            expected.append((a[0], a[1], b[1], b[2], min(a[3], b[3]), a[1] == b[1]))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("seed", [3, 4])
def test_gaps_equal_uncovered_day_runs(spark, seed):
    rows = _random_rights(seed)
    got = own.ownership_gaps(spark.createDataFrame(rows, schemas.TRACK_RIGHTS)).collect()
    expected = []
    sound = _sound(rows)
    for track in sorted({r[0] for r in sound}):
        periods = [r for r in sound if r[0] == track]
        if len(periods) < 2:
            continue
        first, last = min(r[2] for r in periods), max(r[3] for r in periods)
        covered = {r[2] + dt.timedelta(days=k) for r in periods for k in range((r[3] - r[2]).days + 1)}
        day, run = first, None
        while day <= last:
            if day not in covered:
                run = (run[0], day) if run else (day, day)
            elif run:
                expected.append((track, run[0], run[1], (run[1] - run[0]).days + 1))
                run = None
            day += dt.timedelta(days=1)
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("seed", [5, 6])
def test_merged_periods_cover_the_same_days(spark, seed):
    rows = _random_rights(seed)
    got = own.merge_periods(spark.createDataFrame(rows, schemas.TRACK_RIGHTS)).collect()
    usable = [r for r in _sound(rows) if r[1] is not None]
    for key in {(r[0], r[1]) for r in usable}:
        src = [r for r in usable if (r[0], r[1]) == key]
        merged = sorted((r.valid_from, r.valid_to, r.source_rows) for r in got if (r.track_id, r.rightsholder_id) == key)
        days = {r[2] + dt.timedelta(days=k) for r in src for k in range((r[3] - r[2]).days + 1)}
        assert {m[0] + dt.timedelta(days=k) for m in merged for k in range((m[1] - m[0]).days + 1)} == days
        assert sum(m[2] for m in merged) == len(src)
        for (a, b) in zip(merged, merged[1:]):
            assert b[0] > a[1] + dt.timedelta(days=1)


def test_quarantine_splits_every_row_once(spark):
    rows = _random_rights(7) + [(9, None, D(2024, 1, 1), D(2024, 2, 1)), (9, 1, D(2024, 3, 1), D(2024, 2, 1))]
    clean, flagged = own.quarantine_rights(spark.createDataFrame(rows, schemas.TRACK_RIGHTS))
    back = [tuple(r)[:4] for r in clean.collect()] + [tuple(r)[:4] for r in flagged.collect()]
    assert sorted(back, key=repr) == sorted(rows, key=repr)
    reasons = {tuple(r)[:4]: r.reason for r in flagged.collect()}
    assert reasons[(9, None, D(2024, 1, 1), D(2024, 2, 1))] == "null_holder"
    assert reasons[(9, 1, D(2024, 3, 1), D(2024, 2, 1))] == "reversed"
    assert len(clean.collect()) == len({r for r in rows if r[1] is not None and r[2] and r[3] and r[2] <= r[3]})


def test_expand_counts_generates_exact_copies(spark):
    groups = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 25)], "k string, n long")
    from playledger.operators.expand import expand_counts

    got = expand_counts(groups, F.col("n"), chunk=4).groupBy("k").count().collect()
    assert sorted(map(tuple, got)) == [("b", 1), ("c", 7), ("d", 25)]


def test_salted_attribution_equals_unsalted(spark):
    utc = dt.timezone.utc
    plays = [
        (i, 1 if i % 3 else 2, dt.datetime(2024, 1, 1 + i % 4, 12, tzinfo=utc)) for i in range(300)
    ] + [(999, None, dt.datetime(2024, 1, 2, tzinfo=utc))]
    frame = spark.createDataFrame(plays, "listen_id long, track_id long, event_time timestamp").withColumn(
        "event_date", F.to_date(F.col("event_time"))
    )
    rights = spark.createDataFrame(
        [(1, 10, D(2024, 1, 1), D(2024, 1, 2)), (1, 20, D(2024, 1, 2), D(2024, 1, 9)), (2, 30, D(2023, 1, 1), D(2030, 1, 1)),
         (2, 30, D(2023, 1, 1), D(2030, 1, 1))],
        schemas.TRACK_RIGHTS,
    )
    salted = own.attribute_plays(frame, rights, SplitPolicy(rows_per_split=7))
    plain = own.attribute_plays(frame, rights, SplitPolicy(rows_per_split=10**9))
    cols = ["listen_id", "rightsholder_id", "valid_from"]
    assert sorted(map(tuple, salted.select(cols).collect()), key=repr) == sorted(
        map(tuple, plain.select(cols).collect()), key=repr
    )
    assert salted.count() > 300


def test_canonical_title():
    # Spellings made up for the test: case, doubled and trailing spaces, decomposed accents.
    assert titles.canonical_title("  Café  Del   Mar ") == titles.canonical_title("café del mar")
    assert titles.canonical_title(None) is None


def test_duplicate_listens_identical_is_null_safe(spark):
    utc = dt.timezone.utc
    base = (1, D(2024, 1, 1), 5, None, dt.datetime(2024, 1, 1, tzinfo=utc), 40, None, "GB", None, dt.datetime(2024, 1, 1, 1, tzinfo=utc))
    other = (2, D(2024, 1, 1), 5, 7, dt.datetime(2024, 1, 1, tzinfo=utc), 40, "ios", "GB", ("1", None), dt.datetime(2024, 1, 1, 1, tzinfo=utc))
    later = other[:1] + (D(2024, 1, 2),) + other[2:9] + (dt.datetime(2024, 1, 2, 1, tzinfo=utc),)
    frame = spark.createDataFrame([base, base, other, later, (3,) + base[1:]], schemas.LISTEN_EVENTS)
    got = {r.listen_id: r for r in quality.duplicate_listens(frame).collect()}
    assert set(got) == {1, 2}
    assert got[1].identical and got[1].copies == 2 and got[1].shards == 1
    assert not got[2].identical and got[2].shards == 2


def test_union_of_drifted_shard_tables(spark):
    utc = dt.timezone.utc
    old = spark.createDataFrame(
        [(1, D(2024, 11, 30), 5, None, dt.datetime(2024, 11, 30, tzinfo=utc), 40, "ios", dt.datetime(2024, 11, 30, tzinfo=utc))],
        "listen_id long, shard_date date, track_id long, user_id long, event_time timestamp, duration long, platform string, ingested_at timestamp",
    )
    new = spark.createDataFrame(
        [(2, D(2024, 12, 1), 6, 9, dt.datetime(2024, 12, 1, tzinfo=utc), 50, "web", "GB", ("1", "2"), dt.datetime(2024, 12, 1, tzinfo=utc))],
        schemas.LISTEN_EVENTS,
    )
    got = union_shard_tables([old, new, old])
    assert got.schema == schemas.LISTEN_EVENTS
    rows = sorted(got.collect(), key=lambda r: r.listen_id)
    assert [r.listen_id for r in rows] == [1, 1, 2]
    assert rows[0].client is None and rows[0].country is None and rows[2].client.app_version == "2"


def test_pricing_is_the_same_with_and_without_split_holders(spark):
    from playledger.operators.pricing import holder_totals, price_titled

    week = D(2024, 12, 9)
    # Holder 1 owns most tracks, holder 3 has two prices, holder 4 is unpaid, one holder is null.
    titled = spark.createDataFrame(
        [(week, t, 1 + t % 3, 1 if t % 5 else 2, f"t{t}") for t in range(60)]
        + [(week, 100, 4, None, "x"), (week, 101, 3, None, None)],
        "week_start date, track_id long, track_count_per_rightsholder long, rightsholder_id long, track_title string",
    )
    payouts = spark.createDataFrame(
        [(week, 1, 10.0), (week, 2, 5.0), (week, 2, 5.0), (week, None, 1.0), (week, 3, None)],
        schemas.RIGHTSHOLDER_PAYOUTS,
    )
    totals = holder_totals(titled, payouts)
    whole = price_titled(titled, totals)
    split = price_titled(titled, totals, rows_per_split=4)
    key = lambda r: repr(tuple(r))
    assert sorted(whole.collect(), key=key) == sorted(split.collect(), key=key)
    assert whole.count() == 60


def test_split_join_with_null_keys_and_several_hot_keys(spark):
    from playledger.operators.joins import split_hot_join

    big = spark.createDataFrame(
        [(k, i) for k, n in ((1, 50), (2, 30), (3, 2)) for i in range(n)] + [(None, 0), (None, 1)],
        "k long, i long",
    )
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "z")], "k long, v string")
    got = split_hot_join(big, small, ["k"], rows_per_split=8)
    plain = big.join(small, ["k"])
    key = lambda r: (r.k, r.i, r.v)
    assert sorted(got.select("k", "i", "v").collect(), key=key) == sorted(plain.select("k", "i", "v").collect(), key=key)
    assert got.count() == 50 * 2 + 30 + 2
