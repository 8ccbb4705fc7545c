"""Data-quality checks on delivered plays, shards and payout rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger import schemas
from playledger.config import MIN_DURATION_SECONDS
from playledger.functions.calendar import (
    DAY_NAMES,
    parse_run_date,
    utc_date,
    week_end_key,
    week_end_timestamp,
    week_start,
    week_start_key,
    week_start_timestamp,
    weekday_date_key,
    weekday_name,
    weekday_position,
)
from playledger.sources.shards import SHARD_PREFIX

LISTEN_COLUMNS = schemas.LISTEN_EVENTS.fieldNames()


def listen_rejection_reason(minimum: int = MIN_DURATION_SECONDS):
    """Why a play row can never count in any weekly report (null when it can)."""
    other_week = week_start(utc_date("event_time")) != week_start("shard_date")
    return (
        F.when(F.col("track_id").isNull(), "no_track")
        .when(F.col("event_time").isNull(), "no_event_time")
        .when(F.col("duration").isNull() | (F.col("duration") < 0), "bad_duration")
        .when(F.col("duration") < F.lit(minimum), "short")
        .when(other_week, "other_week")
    )


def quarantine_listens(listens: DataFrame, minimum: int = MIN_DURATION_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Split play rows into (passed unchanged, flagged with ``reason``); row-local, no shuffle."""
    tagged = listens.select(*LISTEN_COLUMNS, listen_rejection_reason(minimum).alias("reason"))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def duplicate_listens(listens: DataFrame) -> DataFrame:
    """listen_ids delivered more than once, with copy, shard and arrival statistics.

    Copies are first counted per id from the id column alone; only rows of
    repeated ids are then read whole (a semi-join, broadcast by adaptive
    execution when the repeated ids are few).  All statistics combine
    map-side; ``identical`` compares the smallest and largest whole row of
    the id (null-safe), which are equal exactly when every copy is the same.
    """
    repeated = (
        listens.groupBy("listen_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("listen_id")
    )
    copies = listens.join(repeated, "listen_id", "left_semi")
    row = F.struct(*[F.col(c) for c in LISTEN_COLUMNS])
    per_id = copies.groupBy("listen_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("shard_date").alias("shards"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.min(row).alias("low"),
        F.max(row).alias("high"),
    )
    return per_id.where(F.col("copies") >= 2).select(
        "listen_id",
        "copies",
        "shards",
        "first_ingested",
        "last_ingested",
        F.col("low").eqNullSafe(F.col("high")).alias("identical"),
    )


def missing_shard_days(listens: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Days from start to end (inclusive) without any listen row in their shard."""
    first, last = parse_run_date(start), parse_run_date(end)
    if first > last:
        raise ValueError(f"start {first} is after end {last}")
    spark = listens.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("shard_date")
    )
    present = listens.where(F.col("shard_date").between(F.lit(first), F.lit(last))).select("shard_date").distinct()
    return days.join(present, "shard_date", "left_anti").select("shard_date", week_start("shard_date").alias("week_start"))


def reporting_calendar(listens: DataFrame) -> DataFrame:
    """Every shard day with its week's keys, bounds, weekday index and name."""
    days = listens.select(F.col("shard_date").alias("day")).where(F.col("day").isNotNull()).distinct()
    return days.select(
        "day",
        week_start_key("day").alias("week_start_key"),
        week_end_key("day").alias("week_end_key"),
        week_start_timestamp("day").alias("week_start_ts"),
        week_end_timestamp("day").alias("week_end_ts"),
        weekday_position("day").cast("int").alias("weekday_index"),
        weekday_name("day").alias("weekday_name"),
    )


def week_input_check(listens: DataFrame, payout_tables: DataFrame, prefix: str = SHARD_PREFIX) -> DataFrame:
    """The seven daily play tables that each week's report expects, by name, and whether they and the payouts arrived.

    Covers every week that has a play table or a payout table.
    """
    rows = listens.where(F.col("shard_date").isNotNull()).groupBy("shard_date").agg(F.count(F.lit(1)).alias("shard_rows"))
    paid = payout_tables.where(weekday_position("week_start") == 0).select("week_start").distinct()
    weeks = rows.select(week_start("shard_date").alias("week_start"), F.lit(False).alias("paid")).unionByName(paid.withColumn("paid", F.lit(True)))
    weeks = weeks.groupBy("week_start").agg(F.max("paid").alias("payout_exists"))
    days = weeks.withColumn("weekday", F.explode(F.array(*map(F.lit, DAY_NAMES))))
    expected = days.withColumn("shard_name", F.concat(F.lit(prefix), weekday_date_key("week_start", "weekday")))
    found = rows.select(F.concat(F.lit(prefix), F.date_format("shard_date", "yyyyMMdd")).alias("shard_name"), "shard_rows")
    return expected.join(found, "shard_name", "left").select(
        "week_start",
        "weekday",
        "shard_name",
        F.col("shard_rows").isNotNull().alias("arrived"),
        F.coalesce("shard_rows", F.lit(0).cast("bigint")).alias("shard_rows"),
        "payout_exists",
    )


def late_plays_lost(listens: DataFrame, minimum: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Long-enough plays whose UTC event week differs from their shard week, per week pair."""
    tagged = listens.where(
        F.col("event_time").isNotNull() & F.col("shard_date").isNotNull() & (F.col("duration") >= F.lit(minimum))
    ).select(week_start(utc_date("event_time")).alias("event_week"), week_start("shard_date").alias("shard_week"))
    return (
        tagged.where(F.col("event_week") != F.col("shard_week"))
        .groupBy("event_week", "shard_week")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def duplicate_payouts(payouts: DataFrame) -> DataFrame:
    """Holders with two or more payout rows in a week, and whether those rows agree."""
    per_holder = (
        payouts.where(F.col("rightsholder_id").isNotNull())
        .groupBy("week_start", "rightsholder_id")
        .agg(
            F.count(F.lit(1)).alias("payout_rows"),
            F.countDistinct("amount").alias("distinct_amounts"),
            F.max(F.col("amount").isNull()).alias("has_null_amount"),
        )
    )
    identical = (F.col("distinct_amounts") + F.col("has_null_amount").cast("int")) == 1
    return per_holder.where(F.col("payout_rows") >= 2).select(
        "week_start", "rightsholder_id", "payout_rows", "distinct_amounts", "has_null_amount", identical.alias("identical")
    )
