"""Weekly payout tables: existence gate and week loads."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.calendar import RunWeek, weeks_touching


@dataclass(frozen=True)
class WeekPayouts:
    """One week's payout rows, and whether the week's payout table exists.

    Both a missing and an empty table give no rows; only an existing table
    lets the week be reported (an empty one yields an empty report).
    """

    week_start: dt.date
    rows: DataFrame
    table_exists: bool


def payout_table_exists(payout_tables: DataFrame, week: dt.date) -> bool:
    """Whether the registry lists a payout table for the week of Monday ``week``."""
    return not payout_tables.where(F.col("week_start") == F.lit(week)).isEmpty()


def load_week_payouts(payouts: DataFrame, payout_tables: DataFrame, ds: str) -> WeekPayouts:
    """Payout rows of ds's week exactly as published, plus the existence flag."""
    week = RunWeek.of(ds).monday
    rows = payouts.where(F.col("week_start") == F.lit(week)).select("week_start", "rightsholder_id", "amount")
    return WeekPayouts(week, rows, payout_table_exists(payout_tables, week))


def week_frame(spark: SparkSession, weeks: list[dt.date]) -> DataFrame:
    """A one-column (``week_start``) frame of the given Mondays."""
    return spark.createDataFrame([(w,) for w in weeks], "week_start date")


def payout_gate(spark: SparkSession, payouts: DataFrame, payout_tables: DataFrame, start: str, end: str) -> DataFrame:
    """For every week touching ``start``..``end``: is it ready, and how many payout rows.

    Readiness is the existence of the week's payout table, not its content.
    """
    weeks = weeks_touching(start, end)
    first, last = weeks[0], weeks[-1]
    registered = (
        payout_tables.where(F.col("week_start").between(F.lit(first), F.lit(last)))
        .groupBy("week_start")
        .agg(F.lit(True).alias("ready"))
    )
    counts = (
        payouts.where(F.col("week_start").between(F.lit(first), F.lit(last)))
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("payout_rows"))
    )
    return (
        week_frame(spark, weeks)
        .join(registered, "week_start", "left")
        .join(counts, "week_start", "left")
        .select(
            "week_start",
            F.coalesce("ready", F.lit(False)).alias("ready"),
            F.coalesce("payout_rows", F.lit(0)).cast("bigint").alias("payout_rows"),
        )
    )


def ready_weeks(payout_tables: DataFrame, weeks: list[dt.date]) -> list[dt.date]:
    """Those of ``weeks`` whose payout table exists (a short driver-side list of dates)."""
    if not weeks:
        return []
    found = (
        payout_tables.where(F.col("week_start").isin(weeks)).select("week_start").distinct().collect()
    )
    present = {r.week_start for r in found}
    return [w for w in weeks if w in present]


def registered_weeks(payout_tables: DataFrame) -> list[dt.date]:
    """Every week with a published payout table (the registry is one small row per week)."""
    return sorted(r.week_start for r in payout_tables.select("week_start").distinct().collect() if r.week_start)
