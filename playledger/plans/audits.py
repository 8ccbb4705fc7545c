"""Audits of what the weekly report drops, repeats or leaves unpaid.

All of them work over every week at once and reuse the report's own stages.
Play-level questions are answered on play-days (plays per week, track and
UTC day), which is exact because ownership changes only at midnight and
keeps a hot track from concentrating in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.config import MIN_DURATION_SECONDS
from playledger.functions.calendar import utc_date, week_start
from playledger.operators.ownership import credit_play_days, usable_rights
from playledger.operators.plays import play_days, qualifying_plays
from playledger.plans import stages as st
from playledger.sources.payouts import registered_weeks
from playledger.sources.tables import Inputs

WEEK_TRACK = ["week_start", "track_id"]
WEEK_HOLDER = ["week_start", "rightsholder_id"]


def _days(inputs: Inputs) -> DataFrame:
    return play_days(qualifying_plays(inputs.listens))


def _ready(inputs: Inputs) -> DataFrame:
    return inputs.payout_tables.select("week_start").distinct()


def _titled_tracks(inputs: Inputs) -> DataFrame:
    return inputs.titles.select("track_id").distinct()


def unowned_plays(inputs: Inputs) -> DataFrame:
    """Qualifying plays no ownership row covers, per week and track (null track one group)."""
    d = _days(inputs).alias("d")
    r = usable_rights(inputs.rights).alias("r")
    cond = (F.col("d.track_id") == F.col("r.track_id")) & F.col("d.event_date").between(
        F.col("r.valid_from"), F.col("r.valid_to")
    )
    unowned = d.join(r, cond, "left_anti").groupBy(*WEEK_TRACK).agg(F.sum("plays").cast("bigint").alias("plays"))
    known = inputs.rights.where(F.col("track_id").isNotNull()).select("track_id").distinct().withColumn("known", F.lit(True))
    return unowned.join(known, "track_id", "left").select(
        "week_start", "track_id", "plays", F.coalesce("known", F.lit(False)).alias("has_rights_rows")
    )


def multi_owner_plays(inputs: Inputs) -> DataFrame:
    """Qualifying plays matched by two or more ownership rows, per week and track.

    One pass over credited play-days: per day the number of matching rows
    and the set of their holders (a handful per track and day), then per
    week and track the plays, extra credits and distinct holders of the
    days with two or more matches.
    """
    credited = credit_play_days(_days(inputs), inputs.rights)
    per_day = credited.groupBy("week_start", "track_id", "event_date").agg(
        F.max("plays").alias("plays"),
        F.count(F.lit(1)).alias("matches"),
        F.collect_set("rightsholder_id").alias("day_holders"),
    )
    return (
        per_day.where(F.col("matches") >= 2)
        .groupBy(*WEEK_TRACK)
        .agg(
            F.sum("plays").cast("bigint").alias("plays"),
            F.sum(F.col("plays") * (F.col("matches") - 1)).cast("bigint").alias("extra_credits"),
            F.size(F.array_distinct(F.flatten(F.collect_list("day_holders")))).cast("bigint").alias("holders"),
        )
    )


def by_holder_all_weeks(inputs: Inputs) -> DataFrame:
    """Stage 2 for every week: ``week_start, track_id, track_count_per_rightsholder, rightsholder_id``."""
    return st.plays_by_holder(st.weekly_plays(inputs.listens, None), inputs.rights)


def untitled_tracks_in_week(inputs: Inputs) -> DataFrame:
    """Owned plays of tracks without any title row, per week, track and holder."""
    return (
        by_holder_all_weeks(inputs)
        .join(_titled_tracks(inputs), "track_id", "left_anti")
        .select("week_start", "track_id", "rightsholder_id", F.col("track_count_per_rightsholder").alias("plays"))
    )


def midweek_transfers(inputs: Inputs) -> DataFrame:
    """Tracks whose plays in a week were credited to two or more holders (null counts as one)."""
    per_track = by_holder_all_weeks(inputs).groupBy(*WEEK_TRACK).agg(
        (F.countDistinct("rightsholder_id") + F.max(F.col("rightsholder_id").isNull()).cast("int"))
        .cast("bigint")
        .alias("holders"),
        F.sum("track_count_per_rightsholder").cast("bigint").alias("plays"),
        F.sort_array(F.collect_list("rightsholder_id")).alias("known"),
        F.max(F.col("rightsholder_id").isNull()).alias("has_null"),
    )
    ids = F.when(F.col("has_null"), F.concat(F.array(F.lit(None).cast("bigint")), F.col("known"))).otherwise(F.col("known"))
    return per_track.where(F.col("holders") >= 2).select("week_start", "track_id", "holders", "plays", ids.alias("holder_ids"))


def unpaid_holders(inputs: Inputs) -> DataFrame:
    """Holders with titled, owned plays in a ready week but no payout row (null holder one group).

    Plays are summed per holder first, so a holder of very many tracks is one row when payouts are looked up.
    """
    titled = st.compute_stages(inputs, registered_weeks(inputs.payout_tables)).titled
    h = titled.groupBy(*WEEK_HOLDER).agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("track_count_per_rightsholder").cast("bigint").alias("plays")
    ).alias("h")
    p = inputs.payouts.select(*WEEK_HOLDER).alias("p")
    cond = (F.col("h.week_start") == F.col("p.week_start")) & (F.col("h.rightsholder_id") == F.col("p.rightsholder_id"))
    return h.join(p, cond, "left_anti")


def payouts_without_plays(inputs: Inputs) -> DataFrame:
    """Payout rows the report ignores because the holder has no titled, owned plays that week."""
    titled = st.compute_stages(inputs, None).titled.select(*WEEK_HOLDER).distinct()
    grouped = inputs.payouts.groupBy(*WEEK_HOLDER).agg(
        F.count(F.lit(1)).alias("payout_rows"), F.sum("amount").cast("double").alias("amount_total")
    )
    g = grouped.alias("g")
    t = titled.alias("t")
    cond = (F.col("g.week_start") == F.col("t.week_start")) & (F.col("g.rightsholder_id") == F.col("t.rightsholder_id"))
    return g.join(t, cond, "left_anti").select("week_start", "rightsholder_id", "payout_rows", "amount_total")


def payout_reconciliation(inputs: Inputs) -> DataFrame:
    """What each paid holder received in a ready week against what its report lines add up to."""
    ready = _ready(inputs)
    paid = (
        inputs.payouts.where(F.col("rightsholder_id").isNotNull())
        .join(ready, "week_start", "left_semi")
        .groupBy(*WEEK_HOLDER)
        .agg(F.count(F.lit(1)).alias("payout_rows"), F.sum("amount").cast("double").alias("paid"))
    )
    reported = (
        st.compute_stages(inputs, registered_weeks(inputs.payout_tables))
        .report.groupBy(*WEEK_HOLDER)
        .agg(F.sum(F.col("total_plays") * F.col("unit_price")).alias("reported"))
    )
    return paid.join(reported, WEEK_HOLDER, "left").select(
        "week_start",
        "rightsholder_id",
        "payout_rows",
        "paid",
        "reported",
        (F.col("reported") - F.col("paid")).alias("difference"),
    )


def holder_statement_totals(inputs: Inputs) -> DataFrame:
    """One row per holder and ready week: report lines, plays and earnings beside the payout.

    A holder has one line per track and distinct payout amount.  All sums follow from the holder's plays and
    payout rows, so the report's lines need not be computed.
    """
    titled = st.compute_stages(inputs, registered_weeks(inputs.payout_tables)).titled
    held = titled.where(F.col("rightsholder_id").isNotNull()).groupBy(*WEEK_HOLDER).agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("track_count_per_rightsholder").alias("plays")
    )
    amounts = inputs.payouts.groupBy(*WEEK_HOLDER, "amount").agg(F.count(F.lit(1)).alias("copies"))
    price = F.col("amount") / (F.col("plays") * F.col("copies"))
    return held.join(amounts, WEEK_HOLDER).groupBy(*WEEK_HOLDER, "tracks", "plays").agg(
        F.count(F.lit(1)).alias("amounts"), F.sum(F.col("plays") * price).alias("earnings"), F.sum(F.col("amount") * F.col("copies")).alias("payout")
    ).select(*WEEK_HOLDER, (F.col("tracks") * F.col("amounts")).alias("lines"), "plays", "earnings", "payout")


def untitled_price_impact(inputs: Inputs) -> DataFrame:
    """How much dropping untitled tracks raised each affected holder's unit price."""
    titled = _titled_tracks(inputs).withColumn("titled", F.lit(True))
    plays = F.col("track_count_per_rightsholder")
    holders = (
        by_holder_all_weeks(inputs)
        .where(F.col("rightsholder_id").isNotNull())
        .join(titled, "track_id", "left")
        .groupBy(*WEEK_HOLDER)
        .agg(
            F.sum(F.when(F.col("titled").isNull(), plays)).cast("bigint").alias("untitled_plays"),
            F.sum(F.when(F.col("titled"), plays)).alias("titled_plays"),
            F.sum(plays).alias("all_plays"),
        )
        .where(F.col("untitled_plays").isNotNull())
    )
    amounts = (
        inputs.payouts.where(F.col("rightsholder_id").isNotNull())
        .join(_ready(inputs), "week_start", "left_semi")
        .groupBy("week_start", "rightsholder_id", "amount")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    amount = F.col("amount").cast("double")
    return holders.join(amounts, WEEK_HOLDER).select(
        *WEEK_HOLDER,
        amount.alias("weekly_payout"),
        "untitled_plays",
        (amount / (F.col("titled_plays") * F.col("copies"))).alias("reported_price"),
        (amount / (F.col("all_plays") * F.col("copies"))).alias("price_with_untitled"),
    )


def dropped_plays_summary(inputs: Inputs, minimum: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Per shard week, where every delivered play goes: each rule's losses and what is reported.

    One pass counts all plays by outcome; qualifying ones keep their track and day.  Their owners are looked up
    once, and what reaches each holder is summed before payouts are.
    """
    day = utc_date("event_time")
    outcome = (
        F.when(F.col("event_time").isNull(), "no_event_time")
        .when(week_start(day) != week_start("shard_date"), "other_week")
        .when(F.col("duration").isNull() | (F.col("duration") < F.lit(minimum)), "too_short")
        .otherwise("qualifying")
    )
    qualifies = F.col("outcome") == "qualifying"
    tagged = inputs.listens.where(F.col("shard_date").isNotNull()).withColumn("outcome", outcome)
    days = (
        tagged.groupBy(
            week_start("shard_date").alias("week_start"),
            "outcome",
            F.when(qualifies, F.col("track_id")).alias("track_id"),
            F.when(qualifies, day).alias("event_date"),
        )
        .agg(F.count(F.lit(1)).alias("plays"))
    )

    def s(cond):
        return F.sum(F.when(cond, F.col("plays")).otherwise(0)).cast("bigint")

    rows = days.groupBy("week_start").agg(
        F.sum("plays").cast("bigint").alias("shard_rows"),
        *[s(F.col("outcome") == name).alias(name) for name in ("no_event_time", "other_week", "too_short", "qualifying")],
    )

    # Plays that do not qualify have no day here, so they find no owner.
    credited = credit_play_days(days, inputs.rights, how="left")
    titled = _titled_tracks(inputs).withColumn("titled", F.lit(True))
    holders = (
        credited.join(titled, "track_id", "left")
        .groupBy(*WEEK_HOLDER, "outcome", "owned", F.col("titled").isNotNull().alias("titled"))
        .agg(F.sum("plays").alias("plays"))
    )
    paid = (
        inputs.payouts.where(F.col("rightsholder_id").isNotNull())
        .select(*WEEK_HOLDER)
        .distinct()
        .join(_ready(inputs), "week_start", "left_semi")
        .withColumn("paid", F.lit(True))
    )
    is_paid = F.col("paid").isNotNull()
    owned = F.col("owned")
    pairs = holders.join(paid, WEEK_HOLDER, "left").groupBy("week_start").agg(
        s(~owned & qualifies).alias("no_owner"),
        s(owned).alias("owner_pairs"),
        s(owned & ~F.col("titled")).alias("untitled_pairs"),
        s(owned & F.col("titled") & ~is_paid).alias("unpaid_pairs"),
        s(owned & F.col("titled") & is_paid).alias("reported_pairs"),
    )
    return rows.join(pairs, "week_start")
