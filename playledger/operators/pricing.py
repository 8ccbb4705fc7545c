"""Pricing: holder totals, unit price and the report projection.

Payout rows are never summed.  A holder's titled plays are multiplied by the
number of payout rows with each distinct amount (nulls one group), so two
equal rows double the plays and halve the price, and two different amounts
give the holder two prices.  The price is not rounded; a null amount gives a
null price, and zero or negative amounts pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.config import DEFAULT_SPLIT
from playledger.operators.joins import split_hot_join
from playledger.functions.calendar import week_end_key, week_start_key

WEEK_HOLDER = ["week_start", "rightsholder_id"]


def holder_plays(titled: DataFrame) -> DataFrame:
    """Titled plays per week and holder."""
    return (
        titled.where(F.col("rightsholder_id").isNotNull())
        .groupBy(*WEEK_HOLDER)
        .agg(F.sum("track_count_per_rightsholder").alias("plays"))
    )


def holder_totals(titled: DataFrame, payouts: DataFrame) -> DataFrame:
    """Stage 4 per week: ``rightsholder_id, total_plays, weekly_payout, per_track_payout``.

    Equivalent to joining every titled row with every payout row of its
    holder and grouping by holder and amount, but both sides are aggregated
    first (plays per holder, copies per amount), so the join is one small
    row per holder and amount on each side.
    """
    amounts = (
        payouts.where(F.col("rightsholder_id").isNotNull())
        .groupBy("week_start", "rightsholder_id", "amount")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = holder_plays(titled).join(amounts, WEEK_HOLDER)
    total = (F.col("plays") * F.col("copies")).cast("bigint")
    return joined.select(
        "week_start",
        "rightsholder_id",
        total.alias("total_plays"),
        F.col("amount").cast("double").alias("weekly_payout"),
        (F.col("amount").cast("double") / total).alias("per_track_payout"),
    )


def price_titled(
    titled: DataFrame,
    totals: DataFrame,
    rows_per_split: int = DEFAULT_SPLIT.rows_per_split,
) -> DataFrame:
    """Stage 5 per week: each titled row once per price of its holder, as report columns.

    ``totals`` holds one row per holder and amount.  The join splits holders
    with more than ``rows_per_split`` plays over several tasks
    (``split_hot_join``), so a holder owning a large share of tracks never
    gathers in one task.  A titled row stands for at least one play, so plays
    bound the rows, and ``holder_totals`` has already summed them: Spark
    reuses that shuffle instead of reading the plays again.
    """
    prices = totals.select("week_start", "rightsholder_id", "per_track_payout")
    return project_report(split_hot_join(titled, prices, WEEK_HOLDER, rows_per_split, counts=holder_plays(titled), count="plays"))


def project_report(priced: DataFrame) -> DataFrame:
    """Report columns: the week's start and end (Sunday) keys as ``yyyymmdd`` text, the track,
    its title and holder, its plays as ``total_plays`` and the price as ``unit_price``."""
    return priced.select(
        "week_start",
        week_start_key("week_start").alias("reporting_period_start_date"),
        week_end_key("week_start").alias("reporting_period_end_date"),
        "track_id",
        "track_title",
        "rightsholder_id",
        F.col("track_count_per_rightsholder").alias("total_plays"),
        F.col("per_track_payout").alias("unit_price"),
    )
