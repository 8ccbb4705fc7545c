"""Stored play counts, kept up to date from newly delivered shards alone.

Counts per shard day, day of listening and track are all that stage 2 needs from the plays.  A daily run
counts the new shard, and takes the week's other days from the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.functions.calendar import week_start
from playledger.operators.ownership import count_by_holder, credit_play_days
from playledger.operators.plays import qualifying_plays
from playledger.sources.store import read_or_none, replace_parts

COUNTS = T.StructType(
    [
        T.StructField("shard_date", T.DateType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("plays", T.LongType()),
    ]
)


def update_play_counts(listens: DataFrame, days: list[dt.date], path: str) -> None:
    """Count the qualifying plays of the shards of ``days`` and put them in place of those shards' earlier counts.

    ``listens`` may hold other days; they are not read.  A shard delivered again therefore never adds to its
    earlier counts, and one without a qualifying play clears them.
    """
    delivered = qualifying_plays(listens.where(F.col("shard_date").isin(days)))
    counts = (
        delivered.where(F.col("track_id").isNotNull())
        .groupBy("shard_date", "event_date", "track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    replace_parts(counts, path, COUNTS, "shard_date", days)


def read_play_counts(spark: SparkSession, path: str) -> DataFrame:
    """All stored counts."""
    counts = read_or_none(spark, path, COUNTS)
    return (spark.createDataFrame([], COUNTS) if counts is None else counts).select(*COUNTS.fieldNames())


def credit_counts(counts: DataFrame, rights: DataFrame) -> DataFrame:
    """Stage 2 of every week in ``counts``: ``week_start, track_id, track_count_per_rightsholder, rightsholder_id``."""
    days = counts.groupBy(week_start("shard_date").alias("week_start"), "track_id", "event_date").agg(F.sum("plays").alias("plays"))
    return count_by_holder(credit_play_days(days, rights)).select(
        "week_start", "track_id", "track_count_per_rightsholder", "rightsholder_id"
    )
