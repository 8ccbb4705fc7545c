"""What single listeners did: plays running at the same time, and where each listener's money would go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.config import DEFAULT_SPLIT, SplitPolicy
from playledger.operators.joins import split_hot_join
from playledger.operators.ownership import credit_play_days

WEEK_USER = ["week_start", "user_id"]
WEEK_HOLDER = ["week_start", "rightsholder_id"]
MICROS = 1_000_000
SLOT_SECONDS = 3600
WEEK_SECONDS = 7 * 24 * 3600


def simultaneous_plays(plays: DataFrame) -> DataFrame:
    """Listeners with overlapping plays: per week their ``plays``, how many are ``overlapping``, and the ``peak``.

    ``plays`` holds qualifying plays with ``week_start``.  Copies of a play (same listener, ``listen_id``, time
    and duration) are one play.  A play runs from ``event_time`` for ``duration`` seconds, its end excluded.

    One sweep over starts and ends keeps a running count of the plays that run.  A play overlaps no other
    exactly when its start raises the count from 0 to 1 and the next event is an end.  The sweep is cut into
    hours: each begins with the count that the hours before it leave over, so a busy account's plays are
    spread over many tasks.
    """
    # No play of a week starts after its end, so longer durations than a week make no difference.
    seconds = F.least(F.col("duration"), F.lit(WEEK_SECONDS))
    begin = F.unix_micros("event_time")
    single = (
        plays.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("duration") > 0))
        .select(*WEEK_USER, "listen_id", begin.alias("begin"), (begin + seconds * MICROS).alias("end"), "duration")
        .distinct()
    )
    both = F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    )
    events = single.select(*WEEK_USER, F.inline(both)).withColumn("slot", F.floor(F.col("at") / (SLOT_SECONDS * MICROS)))

    by_slot = [*WEEK_USER, "slot"]
    slots = events.groupBy(*by_slot).agg(F.sum("change").alias("net"), F.min(F.struct("at", "change"))["change"].alias("first"))
    in_time = Window.partitionBy(*WEEK_USER).orderBy("slot")
    slots = slots.select(
        *by_slot,
        F.coalesce(F.sum("net").over(in_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("left_over"),
        F.lead("first").over(in_time).alias("next_slot"),
    )

    # At one moment, ends (-1) come before starts (1).
    sweep = Window.partitionBy(*by_slot).orderBy("at", "change")
    running = F.col("left_over") + F.sum("change").over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    following = F.coalesce(F.lead("change").over(sweep), F.col("next_slot"))
    swept = events.join(slots, by_slot).select(*WEEK_USER, "change", running.alias("running"), following.alias("following"))
    starts = F.col("change") == 1
    alone = starts & (F.col("running") == 1) & (F.col("following") == -1)
    found = swept.groupBy(*WEEK_USER).agg(
        F.count_if(starts).alias("plays"), F.count_if(starts & ~alone).alias("overlapping"), F.max("running").alias("peak")
    )
    return found.where(F.col("overlapping") > 0)


def user_centric_payouts(plays: DataFrame, rights: DataFrame, payouts: DataFrame, split: SplitPolicy = DEFAULT_SPLIT) -> DataFrame:
    """Each week's payout money shared among holders in two ways.

    ``pro_rata`` shares it by plays.  ``user_centric`` gives every listener an equal part and splits that part
    evenly over the listener's own credited plays, so it stays with the holders they listened to.

    ``plays`` holds qualifying plays with ``week_start`` and ``event_date``; those without a listener or an owner
    take no part.  A play with several ownership rows is credited once for each.  The money of a week is the sum
    of its payout rows; weeks without any amount are left out.
    """
    heard = (
        plays.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
        .groupBy(*WEEK_USER, "track_id", "event_date")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    days = heard.groupBy("track_id", "event_date").agg(F.sum("plays").alias("n"))
    # The test keeps this shuffle equal to the one that counts the days, so Spark computes it once.
    owners = credit_play_days(days.where(F.col("n") > 0).select("track_id", "event_date"), rights.where(F.col("rightsholder_id").isNotNull()))
    owners = owners.select("track_id", "event_date", "rightsholder_id")
    credited = split_hot_join(heard, owners, ["track_id", "event_date"], split.rows_per_split, counts=days)

    of_listener = credited.groupBy(*WEEK_USER, "rightsholder_id").agg(F.sum("plays").alias("credits"))
    listener = Window.partitionBy(*WEEK_USER)
    parts = of_listener.select(
        *WEEK_HOLDER,
        "credits",
        (F.col("credits") / F.sum("credits").over(listener)).alias("part"),
        # Marks one row per listener, so that listeners can be counted without another shuffle.
        (F.row_number().over(listener.orderBy("rightsholder_id")) == 1).alias("marked"),
    )
    holders = parts.groupBy(*WEEK_HOLDER).agg(
        F.sum("credits").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("part").alias("parts"), F.count_if("marked").alias("marked")
    )
    weeks = holders.groupBy("week_start").agg(F.sum("plays").alias("all_plays"), F.sum("marked").alias("all_listeners"))
    pools = payouts.where(F.col("amount").isNotNull()).groupBy("week_start").agg(F.sum("amount").alias("pool"))
    return (
        holders.join(weeks.join(pools, "week_start"), "week_start")
        .select(
            *WEEK_HOLDER,
            "plays",
            "listeners",
            (F.col("pool") * F.col("plays") / F.col("all_plays")).alias("pro_rata"),
            (F.col("pool") * F.col("parts") / F.col("all_listeners")).alias("user_centric"),
        )
    )
