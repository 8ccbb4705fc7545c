"""A hand-worked reporting week (Monday 2019-05-06 to Sunday 2019-05-12).

All rows are made up for the tests; each listen row notes the rule it probes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from playledger import schemas
from playledger.sources.tables import Inputs

D = dt.date
UTC = dt.timezone.utc


def T(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


RUN_DATE = "2019-05-08"
WEEK = D(2019, 5, 6)

# (shard_date, track_id, event_time, duration); no shards for May 7, 10 and 11.
LISTENS = [
    (D(2019, 5, 6), 1, T(2019, 5, 6, 0, 0, 0), 30),  # kept: inclusive lower bounds
    (D(2019, 5, 6), 1, T(2019, 5, 6, 10, 0, 0), 29),  # too short
    (D(2019, 5, 6), 1, T(2019, 5, 5, 23, 59, 59), 60),  # event in the previous week
    (D(2019, 5, 8), 1, T(2019, 5, 8, 23, 59, 59, 999999), 60),  # last instant of holder 10
    (D(2019, 5, 9), 1, T(2019, 5, 9, 0, 0, 0), 60),  # first instant of holder 20
    (D(2019, 5, 12), 2, T(2019, 5, 12, 23, 59, 59, 999999), 60),  # last instant of the week
    (D(2019, 5, 12), 2, T(2019, 5, 13, 0, 0, 0), 60),  # exclusive upper bound
    (D(2019, 5, 13), 2, T(2019, 5, 12, 22, 0, 0), 60),  # late across the week boundary
    (D(2019, 5, 9), 2, T(2019, 5, 7, 12, 0, 0), 60),  # late inside the week
    (D(2019, 5, 9), 2, T(2019, 5, 7, 12, 0, 0), 60),  # exact duplicate
    (D(2019, 5, 9), 2, T(2019, 5, 9, 12, 0, 0), None),  # null duration
    (D(2019, 5, 9), 3, T(2019, 5, 9, 12, 0, 0), 60),  # track without title
    (D(2019, 5, 9), 4, T(2019, 5, 9, 12, 0, 0), 60),  # two owners at once
    (D(2019, 5, 9), 5, T(2019, 5, 9, 12, 0, 0), 60),  # owner with null valid_to
    (D(2019, 5, 9), 6, T(2019, 5, 9, 12, 0, 0), 60),  # owner with two equal payouts
    (D(2019, 5, 9), 7, T(2019, 5, 9, 12, 0, 0), 60),  # owner with two different payouts
    (D(2019, 5, 9), 8, T(2019, 5, 9, 12, 0, 0), 60),  # owner without payout
    (D(2019, 5, 9), 9, T(2019, 5, 9, 12, 0, 0), 60),  # owner with a null payout
    (D(2019, 5, 9), None, T(2019, 5, 9, 12, 0, 0), 60),  # null track never joins
]

RIGHTS = [
    (1, 10, D(2019, 1, 1), D(2019, 5, 8)),
    (1, 20, D(2019, 5, 9), D(2019, 12, 31)),
    (2, 10, D(2019, 1, 1), D(2019, 12, 31)),
    (3, 10, D(2019, 1, 1), D(2019, 12, 31)),
    (4, 20, D(2019, 1, 1), D(2019, 5, 9)),
    (4, 30, D(2019, 5, 9), D(2019, 12, 31)),
    (5, 10, D(2019, 1, 1), None),
    (6, 40, D(2019, 1, 1), D(2019, 12, 31)),
    (7, 50, D(2019, 1, 1), D(2019, 12, 31)),
    (8, 60, D(2019, 1, 1), D(2019, 12, 31)),
    (9, 70, D(2019, 1, 1), D(2019, 12, 31)),
]

TITLES = [
    (1, "alpha"),
    (1, "Zulu"),
    (2, "Beta"),
    (4, "Delta"),
    (4, None),
    (5, "Echo"),
    (6, "Foxtrot"),
    (7, "Golf"),
    (8, "Hotel"),
    (9, "India"),
]

PAYOUTS = [
    (WEEK, 10, 100.0),
    (WEEK, 20, 30.0),
    (WEEK, 30, 7.0),
    (WEEK, 40, 8.0),
    (WEEK, 40, 8.0),
    (WEEK, 50, 5.0),
    (WEEK, 50, 6.0),
    (WEEK, 70, None),
    (WEEK, 99, 1.0),
]

STAGE2 = [
    (1, 2, 10),
    (1, 1, 20),
    (2, 3, 10),
    (3, 1, 10),
    (4, 1, 20),
    (4, 1, 30),
    (6, 1, 40),
    (7, 1, 50),
    (8, 1, 60),
    (9, 1, 70),
]

TITLE_OF = {1: "Zulu", 2: "Beta", 4: None, 6: "Foxtrot", 7: "Golf", 8: "Hotel", 9: "India"}

STAGE4 = [
    (10, 5, 100.0, 20.0),
    (20, 2, 30.0, 15.0),
    (30, 1, 7.0, 7.0),
    (40, 2, 8.0, 4.0),
    (50, 1, 5.0, 5.0),
    (50, 1, 6.0, 6.0),
    (70, 1, None, None),
]

STAGE5 = [
    ("20190506", "20190512", 1, "Zulu", 10, 2, 20.0),
    ("20190506", "20190512", 2, "Beta", 10, 3, 20.0),
    ("20190506", "20190512", 1, "Zulu", 20, 1, 15.0),
    ("20190506", "20190512", 4, None, 20, 1, 15.0),
    ("20190506", "20190512", 4, None, 30, 1, 7.0),
    ("20190506", "20190512", 6, "Foxtrot", 40, 1, 4.0),
    ("20190506", "20190512", 7, "Golf", 50, 1, 5.0),
    ("20190506", "20190512", 7, "Golf", 50, 1, 6.0),
    ("20190506", "20190512", 9, "India", 70, 1, None),
]


def golden_inputs(spark: SparkSession, payout_weeks=(WEEK,)) -> Inputs:
    listens = [
        (i, shard, track, 1000 + i, ts, dur, "ios", "GB", ("17", "1.0"), dt.datetime.combine(shard, dt.time(23), UTC))
        for i, (shard, track, ts, dur) in enumerate(LISTENS)
    ]
    return Inputs(
        listens=spark.createDataFrame(listens, schemas.LISTEN_EVENTS),
        rights=spark.createDataFrame(RIGHTS, schemas.TRACK_RIGHTS),
        titles=spark.createDataFrame([(t, title, "artist") for t, title in TITLES], schemas.TRACK_INFORMATION),
        payouts=spark.createDataFrame(PAYOUTS, schemas.RIGHTSHOLDER_PAYOUTS),
        payout_tables=spark.createDataFrame(
            [(w, T(2019, 5, 13, 6, 0, 0)) for w in payout_weeks], schemas.PAYOUT_TABLES
        ),
    )
