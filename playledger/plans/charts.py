"""Charts and trends over every week: top tracks, earnings, week-over-week, listeners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.calendar import week_start
from playledger.operators.ownership import credit_play_days, usable_rights
from playledger.operators.plays import qualifying_plays
from playledger.plans import stages as st
from playledger.sources.payouts import registered_weeks
from playledger.sources.tables import Inputs

# Register precision of the distinct-listener sketch: 2^12 registers, about
# 1.6% relative standard error; small groups are counted exactly in the
# sketch's list mode.
LISTENER_SKETCH_LG_K = 12


def _top(frame: DataFrame, partition: list[str], order: list, k: int) -> DataFrame:
    """First ``k`` rows per partition in ``order``, numbered as ``rank``.

    Filtering a row number by a constant is planned as a group limit that is
    applied before the shuffle as well, so no partition sends more than
    ``k`` rows per group.
    """
    ranked = frame.withColumn("rank", F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def weekly_track_chart(inputs: Inputs, size: int = 100) -> DataFrame:
    """The ``size`` most played tracks of each week (ties by smaller track id)."""
    counts = (
        qualifying_plays(inputs.listens)
        .where(F.col("track_id").isNotNull())
        .groupBy("week_start", "track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    top = _top(counts, ["week_start"], [F.desc("plays"), F.asc("track_id")], size)
    return top.select("week_start", F.col("rank").cast("int").alias("rank"), "track_id", "plays")


def all_ready_reports(inputs: Inputs) -> DataFrame:
    """The report of every week that has a payout table, with ``week_start``.

    The ready weeks become literal bounds on the plan, so shards of other
    weeks are not read.
    """
    return st.compute_stages(inputs, registered_weeks(inputs.payout_tables)).report


def top_tracks_per_holder(inputs: Inputs, k: int = 5) -> DataFrame:
    """Each holder's ``k`` most played reported tracks per ready week."""
    tracks = all_ready_reports(inputs).select(
        "week_start", "rightsholder_id", "track_id", "track_title", "total_plays"
    ).distinct()
    top = _top(tracks, ["week_start", "rightsholder_id"], [F.desc("total_plays"), F.asc("track_id")], k)
    return top.select(
        "week_start", "rightsholder_id", F.col("rank").cast("int").alias("rank"), "track_id", "track_title", "total_plays"
    )


def track_weekly_earnings(inputs: Inputs) -> DataFrame:
    """What each track earned per ready week over all its holders and prices."""
    return all_ready_reports(inputs).groupBy("week_start", "track_id").agg(
        F.max("track_title").alias("track_title"),
        F.countDistinct("rightsholder_id").alias("holders"),
        F.sum(F.col("total_plays") * F.col("unit_price")).alias("earnings"),
    )


def holder_week_over_week(inputs: Inputs) -> DataFrame:
    """Each holder's titled, owned plays per week and the change from the week before."""
    titled = st.compute_stages(inputs, None).titled.where(F.col("rightsholder_id").isNotNull())
    weekly = titled.groupBy("week_start", "rightsholder_id").agg(
        F.sum("track_count_per_rightsholder").cast("bigint").alias("plays")
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "rightsholder_id", F.col("plays").alias("prev_plays")
    )
    return weekly.join(prev, ["week_start", "rightsholder_id"], "left").select(
        "week_start", "rightsholder_id", "plays", "prev_plays", (F.col("plays") - F.col("prev_plays")).alias("change")
    )


def approx_listeners_per_track_week(inputs: Inputs, lg_k: int = LISTENER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listeners and exact plays per week and track, in one aggregation.

    The listener count is a HyperLogLog sketch per group: mergeable, so it
    is combined map-side like a sum, and bounded in size whatever the number
    of listeners.
    """
    plays = qualifying_plays(inputs.listens).where(F.col("track_id").isNotNull())
    return plays.groupBy("week_start", "track_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def late_arrival_profile(inputs: Inputs) -> DataFrame:
    """Qualifying plays per shard week by how many days after their UTC event day they arrived.

    Shows how long after a week closes its plays keep arriving, which is how
    long the daily refresh must keep recomputing that week.
    """
    plays = qualifying_plays(inputs.listens)
    return plays.groupBy(
        "week_start", F.datediff("shard_date", "event_date").cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("plays"))


def platform_country_plays(inputs: Inputs) -> DataFrame:
    """Qualifying plays per week, client platform and country, with both free-text columns tidied.

    Platform is trimmed and lower-cased, country trimmed and upper-cased;
    empty text reads as null.
    """
    def tidy(column: str, case) -> F.Column:
        text = case(F.trim(F.col(column)))
        return F.when(text != "", text)

    plays = qualifying_plays(inputs.listens)
    return plays.groupBy(
        "week_start", tidy("platform", F.lower).alias("platform"), tidy("country", F.upper).alias("country")
    ).agg(F.count(F.lit(1)).alias("plays"))


def ownership_changes_in_week(inputs: Inputs) -> DataFrame:
    """Tracks whose holders on a week's Monday differ from those on its Sunday.

    Uses ownership periods alone, for every week holding a shard day, so a
    mid-week transfer shows before any play is counted.  Each ownership row
    is expanded to the weeks of that range it touches (at most the number of
    weeks in the data), never paired with all weeks.
    """
    weeks = inputs.listens.where(F.col("shard_date").isNotNull()).agg(
        F.min(week_start("shard_date")).alias("first"), F.max(week_start("shard_date")).alias("last")
    )
    bounds = weeks.first()
    if bounds is None or bounds["first"] is None:
        schema = "week_start date, track_id bigint, monday_holders array<bigint>, sunday_holders array<bigint>"
        return inputs.listens.sparkSession.createDataFrame([], schema)
    first, last = bounds["first"], bounds["last"]
    present = (
        inputs.listens.where(F.col("shard_date").isNotNull())
        .select(week_start("shard_date").alias("week_start"))
        .distinct()
    )
    rights = usable_rights(inputs.rights, first, last + dt.timedelta(days=6)).where(
        F.col("rightsholder_id").isNotNull() & (F.col("valid_from") <= F.col("valid_to"))
    )
    touched = rights.withColumn(
        "week_start",
        F.explode(
            F.sequence(
                F.greatest(week_start("valid_from"), F.lit(first)),
                F.least(week_start("valid_to"), F.lit(last)),
                F.expr("INTERVAL 7 DAYS"),
            )
        ),
    ).join(present, "week_start", "left_semi")
    sunday = F.date_add("week_start", 6)
    on_monday = (F.col("valid_from") <= F.col("week_start")) & (F.col("valid_to") >= F.col("week_start"))
    on_sunday = (F.col("valid_from") <= sunday) & (F.col("valid_to") >= sunday)
    holders = touched.groupBy("week_start", "track_id").agg(
        F.array_sort(F.collect_set(F.when(on_monday, F.col("rightsholder_id")))).alias("monday_holders"),
        F.array_sort(F.collect_set(F.when(on_sunday, F.col("rightsholder_id")))).alias("sunday_holders"),
    )
    return holders.where(F.col("monday_holders") != F.col("sunday_holders"))


def approx_listeners_per_holder_week(inputs: Inputs, lg_k: int = LISTENER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listeners each holder reached per week through the plays credited to it.

    Plays are reduced once to a listener sketch per week, track and UTC day;
    those sketches follow the day-grain ownership join and are merged per
    holder, so a listener heard on several of a holder's tracks counts once
    and no play is read twice.  ``credited_plays`` is exact.
    """
    plays = qualifying_plays(inputs.listens).where(F.col("track_id").isNotNull())
    days = plays.groupBy("week_start", "track_id", "event_date").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"), F.count(F.lit(1)).alias("plays")
    )
    credited = credit_play_days(days, inputs.rights)
    return credited.groupBy("week_start", "rightsholder_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        F.sum("plays").cast("bigint").alias("credited_plays"),
    )
