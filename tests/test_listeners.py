"""Listener jobs against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playledger import schemas
from playledger.config import SplitPolicy
from playledger.operators import listeners

WEEK = dt.date(2024, 12, 9)
UTC = dt.timezone.utc
START = dt.datetime(2024, 12, 9, tzinfo=UTC)


def overlaps(plays: list[tuple]) -> list[tuple]:
    """Expected rows for (week, user, listen_id, start, seconds) by comparing every pair of plays."""
    of_user = defaultdict(set)
    for week, user, listen, at, seconds in plays:
        if user is not None:
            of_user[week, user].add((listen, at, seconds))
    found = []
    for (week, user), single in of_user.items():
        spans = [(at, at + dt.timedelta(seconds=s)) for _, at, s in single]
        touched = sum(any(i != j and a < d and c < b for j, (c, d) in enumerate(spans)) for i, (a, b) in enumerate(spans))
        peak = max(sum(c <= a < d for c, d in spans) for a, _ in spans)
        if touched:
            found.append((week, user, len(spans), touched, peak))
    return sorted(found)


@pytest.fixture(scope="module")
def plays() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for i in range(900):
        user = rng.choice([None, 1, 1, 1, 2, 3, 4, 5, 6])
        spread = 6 * 86_400 if user and user > 2 else 5 * 3600
        at = START + dt.timedelta(seconds=rng.randrange(0, spread, 30), microseconds=rng.choice([0, 0, 1]))
        rows.append((WEEK, user, i, at, rng.choice([30, 60, 90, 240, 9000])))
    day = dt.timedelta(days=1)
    rows += [
        (WEEK, 10, 1, START, 60), (WEEK, 10, 2, START + dt.timedelta(seconds=60), 60),  # one starts when the other ends
        (WEEK, 11, 1, START, 60), (WEEK, 11, 1, START, 60),  # a copy of one play
        (WEEK, 12, 1, START, 60), (WEEK, 12, 2, START, 60),  # both at once
        (WEEK, 13, 1, START, 5 * 86_400), (WEEK, 13, 2, START + 4 * day, 30),  # a play that runs for days
        (WEEK, 14, 1, START, 10**15), (WEEK, 14, 2, START + 6 * day, 30),
        (WEEK + 7 * day, 15, 1, START + 7 * day, 60), (WEEK, 15, 2, START + 7 * day - dt.timedelta(seconds=5), 60),  # two weeks
    ]
    return rows


def test_overlapping_plays_match_pairwise_comparison(spark, plays):
    frame = spark.createDataFrame(plays, "week_start date, user_id long, listen_id long, event_time timestamp, duration long")
    got = sorted(tuple(r) for r in listeners.simultaneous_plays(frame).collect())
    expected = overlaps([(w, u, i, at, min(s, 20 * 86_400)) for w, u, i, at, s in plays])
    assert got == expected
    assert {12, 13, 14} <= {user for _, user, *_ in expected} and not {10, 11, 15} & {user for _, user, *_ in expected}


def shares(plays: list[tuple], rights: list[tuple], payouts: list[tuple]) -> dict:
    credits = [(w, u, h) for w, u, t, day in plays for track, h, a, b in rights if u and t == track and h and b and a <= day <= b]
    found = {}
    for week in {w for w, *_ in credits}:
        amounts = [a for w, _, a in payouts if w == week and a is not None]
        if not amounts:
            continue
        here = [(u, h) for w, u, h in credits if w == week]
        users = {u for u, _ in here}
        for holder in {h for _, h in here}:
            mine = [u for u, h in here if h == holder]
            part = sum(1 / sum(u == v for v, _ in here) for u in mine)
            found[week, holder] = (len(mine), len(set(mine)), sum(amounts) * len(mine) / len(here), sum(amounts) * part / len(users))
    return found


@pytest.mark.parametrize("rows_per_split", [3, 1_000_000])
def test_payout_shares_match_credit_by_credit(spark, rows_per_split):
    rng = random.Random(8)
    weeks = [WEEK, WEEK + dt.timedelta(days=7), WEEK + dt.timedelta(days=14)]
    plays = []
    for _ in range(400):
        week = rng.choice(weeks)
        plays.append((week, rng.choice([None, 1, 1, 2, 3, 4]), rng.choice([None, 7, 7, 7, 8, 9]), week + dt.timedelta(days=rng.randrange(7))))
    far = dt.date(9999, 12, 31)
    rights = [(7, 100, WEEK, WEEK + dt.timedelta(days=3)), (7, 200, WEEK + dt.timedelta(days=3), far), (8, 100, WEEK, far), (8, None, WEEK, far), (8, 100, WEEK, None)]
    payouts = [(weeks[0], 100, 50.0), (weeks[0], None, 25.0), (weeks[0], 100, 50.0), (weeks[0], 1, None), (weeks[1], 5, -4.0), (weeks[2], 100, None)]
    got = listeners.user_centric_payouts(
        spark.createDataFrame(plays, "week_start date, user_id long, track_id long, event_date date"),
        spark.createDataFrame(rights, schemas.TRACK_RIGHTS),
        spark.createDataFrame(payouts, schemas.RIGHTSHOLDER_PAYOUTS),
        SplitPolicy(rows_per_split),
    )
    found = {(r.week_start, r.rightsholder_id): tuple(r)[2:] for r in got.collect()}
    expected = shares(plays, rights, payouts)
    assert found.keys() == expected.keys() and {w for w, _ in found} == set(weeks[:2])
    for key, row in expected.items():
        assert found[key] == pytest.approx(row)
    for week, pool in ((weeks[0], 125.0), (weeks[1], -4.0)):  # each way gives out all the money
        for column in (2, 3):
            assert sum(row[column] for (w, _), row in found.items() if w == week) == pytest.approx(pool)


def test_nobody_listens(spark):
    nothing = spark.createDataFrame([], "week_start date, user_id long, listen_id long, event_time timestamp, duration long")
    assert listeners.simultaneous_plays(nothing.where(F.lit(True))).collect() == []
