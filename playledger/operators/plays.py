"""Play selection: week and duration filters, qualifying plays and play-days.

A play qualifies for the week W when its shard day and the UTC day of its
event time both fall in W (Monday to Sunday) and it lasted at least the
minimum duration.  A play delivered into a shard of a later week therefore
counts in no week.  Repeated rows all count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.config import MIN_DURATION_SECONDS
from playledger.functions.calendar import RunWeek, utc_date, utc_instant, week_start
from playledger.sources.shards import scan_week_shards


def filter_event_week(listens: DataFrame, ds: str) -> DataFrame:
    """Rows whose event time lies in ``[W 00:00, W+7 00:00)`` UTC; shard day untested.

    The bounds are timestamp literals, so the test is pushed to the scan.
    """
    week = RunWeek.of(ds)
    t = F.col("event_time")
    return listens.where((t >= F.lit(week.start_instant)) & (t < F.lit(week.end_instant)))


def filter_min_duration(listens: DataFrame, minimum: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Rows that played at least ``minimum`` seconds (null durations fail)."""
    return listens.where(F.col("duration") >= F.lit(minimum))


def week_plays(listens: DataFrame, ds: str, minimum: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Stage 1 rows for ds's week: its shards, its event times, long enough."""
    return filter_min_duration(filter_event_week(scan_week_shards(listens, ds), ds), minimum)


def qualifying_plays(
    listens: DataFrame,
    weeks: list[dt.date] | None = None,
    minimum: int = MIN_DURATION_SECONDS,
) -> DataFrame:
    """Qualifying plays of every week (or of ``weeks``), tagged with ``week_start`` and ``event_date``.

    For a list of weeks the overall shard-day and event-time ranges are added
    as literal predicates so that they prune the scan; the per-row test is
    that both days fall in the same week.
    """
    event_date = utc_date("event_time")
    plays = listens.where(
        F.col("shard_date").isNotNull() & F.col("event_time").isNotNull() & (F.col("duration") >= F.lit(minimum))
    )
    if weeks is not None and not weeks:
        return plays.where(F.lit(False)).withColumn("week_start", week_start("shard_date")).withColumn(
            "event_date", event_date
        )
    if weeks is not None:
        weeks = sorted(set(weeks))
        first, last = weeks[0], weeks[-1] + dt.timedelta(days=6)
        plays = plays.where(
            F.col("shard_date").between(F.lit(first), F.lit(last))
            & (F.col("event_time") >= F.lit(utc_instant(first)))
            & (F.col("event_time") < F.lit(utc_instant(last + dt.timedelta(days=1))))
        )
    plays = plays.withColumn("week_start", week_start("shard_date")).withColumn("event_date", event_date)
    plays = plays.where(week_start("event_date") == F.col("week_start"))
    if weeks is not None:
        plays = plays.where(F.col("week_start").isin(weeks))
    return plays


def play_days(plays: DataFrame) -> DataFrame:
    """Qualifying plays counted per week, track and UTC day (null tracks kept as a group).

    Ownership periods change only at day boundaries, so every ownership
    question about a play can be answered at this grain.  The count is a
    two-phase aggregation: each scan task folds a hot track's plays into at
    most seven rows per week before anything is shuffled.
    """
    return plays.groupBy("week_start", "track_id", "event_date").agg(F.count(F.lit(1)).alias("plays"))
