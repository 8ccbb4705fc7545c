"""Closed weeks restated with the plays that arrived after their report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.config import DEFAULT_SPLIT, MIN_DURATION_SECONDS
from playledger.functions.calendar import utc_date, week_start
from playledger.operators.joins import split_hot_join
from playledger.operators.ownership import credit_play_days
from playledger.sources.tables import Inputs

WEEK_HOLDER = ["week_start", "rightsholder_id"]


def plays_with_late_ones(inputs: Inputs, minimum: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Titled plays per week of listening, track and holder: ``reported`` ones, and those that came too ``late``.

    Reported plays arrived in a shard of their own week, late ones in a shard of a later week.  Only weeks with
    a payout table count.  One pass over the plays finds both.
    """
    day = utc_date("event_time")
    listens = inputs.listens.where(
        F.col("track_id").isNotNull() & F.col("event_time").isNotNull() & F.col("shard_date").isNotNull() & (F.col("duration") >= minimum)
    )
    dated = listens.select("track_id", day.alias("event_date"), week_start(day).alias("week_start"), week_start("shard_date").alias("shard_week"))
    days = (
        dated.where(F.col("shard_week") >= F.col("week_start"))
        .groupBy("week_start", "track_id", "event_date")
        .agg(
            F.count_if(F.col("shard_week") == F.col("week_start")).alias("reported"),
            F.count_if(F.col("shard_week") > F.col("week_start")).alias("late"),
        )
        .join(inputs.payout_tables.select("week_start").distinct(), "week_start", "left_semi")
    )
    credited = credit_play_days(days, inputs.rights.where(F.col("rightsholder_id").isNotNull()))
    counts = credited.groupBy("week_start", "track_id", "rightsholder_id").agg(F.sum("reported").alias("reported"), F.sum("late").alias("late"))
    return counts.join(inputs.titles.select("track_id").distinct(), "track_id", "left_semi")


def affected_holders(counts: DataFrame) -> DataFrame:
    """Holders with late plays, per week, with all their plays before and after the correction."""
    totals = counts.groupBy(*WEEK_HOLDER).agg(
        F.sum("reported").alias("reported_total"), F.sum(F.col("reported") + F.col("late")).alias("corrected_total"),
        F.sum("late").alias("late_total"),
    )
    return totals.where(F.col("late_total") > 0).drop("late_total")


def price_sums(holders: DataFrame, payouts: DataFrame) -> DataFrame:
    """What one play earns each of ``holders``, summed over its payout amounts, before and after the correction.

    Prices follow the report: every distinct amount is spread over the holder's plays times the number of rows
    with that amount.  Holders without a payout row in the week drop out.
    """
    amounts = (
        payouts.where(F.col("rightsholder_id").isNotNull())
        .groupBy(*WEEK_HOLDER, "amount")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    priced = holders.join(amounts, WEEK_HOLDER)

    def price(total: str):
        return F.sum(F.when(F.col(total) > 0, F.col("amount") / (F.col(total) * F.col("copies"))))

    return priced.groupBy(*WEEK_HOLDER).agg(price("reported_total").alias("reported_price"), price("corrected_total").alias("corrected_price"))


def late_play_corrections(inputs: Inputs, rows_per_split: int = DEFAULT_SPLIT.rows_per_split) -> DataFrame:
    """Every line of the holders that late plays reach, as reported and as corrected.

    A late play lowers the price of all plays of its holder, so the holder's other tracks change too.  Holders
    without late plays keep their report and are neither priced nor returned.
    """
    counts = plays_with_late_ones(inputs)
    holders = affected_holders(counts)
    priced = price_sums(holders, inputs.payouts)
    # A line stands for at least one play, so plays bound a holder's lines.
    lines = split_hot_join(counts, priced, WEEK_HOLDER, rows_per_split, counts=holders, count="corrected_total")
    corrected = F.col("reported") + F.col("late")
    earned = F.when(F.col("reported") == 0, F.lit(0.0)).otherwise(F.col("reported") * F.col("reported_price"))
    return lines.select(
        *WEEK_HOLDER,
        "track_id",
        F.col("reported").alias("reported_plays"),
        corrected.alias("corrected_plays"),
        earned.alias("reported_earnings"),
        (corrected * F.col("corrected_price")).alias("corrected_earnings"),
    )
