"""Ownership periods: crediting plays, validity checks and period analytics.

An ownership row covers every instant from ``valid_from`` 00:00 UTC through
the end of ``valid_to``.  A null bound matches nothing (a null ``valid_to``
is not open-ended); overlapping or repeated rows each take the play.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.config import DEFAULT_SPLIT, SplitPolicy
from playledger.operators.expand import expand_counts
from playledger.operators.joins import split_hot_join

RIGHTS_COLUMNS = ("track_id", "rightsholder_id", "valid_from", "valid_to")


def usable_rights(rights: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Rows that can match a play; only those touching ``first``..``last`` when given.

    The day range is a literal predicate and prunes the scan of a large
    ownership history down to the periods a run can use.
    """
    cond = F.col("track_id").isNotNull() & F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull()
    if first is not None and last is not None:
        cond = cond & (F.col("valid_from") <= F.lit(last)) & (F.col("valid_to") >= F.lit(first))
    return rights.where(cond).select(*RIGHTS_COLUMNS)


def _covers(day: Column, rights_alias: str) -> Column:
    return day.between(F.col(f"{rights_alias}.valid_from"), F.col(f"{rights_alias}.valid_to"))


def credit_play_days(days: DataFrame, rights: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each play-day with every ownership row of its track covering that day.

    ``days`` holds ``track_id`` and ``event_date`` (plus anything else, kept).
    An equi-join on the track with the day range as a residual condition;
    both sides hold at most a handful of rows per track and day, so the join
    carries no hot key.  With ``how="left"`` unmatched play-days are kept
    with null ownership columns.
    """
    d = days.alias("d")
    r = usable_rights(rights).alias("r")
    cond = (F.col("d.track_id") == F.col("r.track_id")) & _covers(F.col("d.event_date"), "r")
    return d.join(r, cond, how).select(
        "d.*",
        F.col("r.track_id").isNotNull().alias("owned"),
        F.col("r.rightsholder_id").alias("rightsholder_id"),
        F.col("r.valid_from").alias("valid_from"),
        F.col("r.valid_to").alias("valid_to"),
    )


def count_by_holder(credited: DataFrame) -> DataFrame:
    """Stage 2 counts from credited play-days: pairs per week, track and holder."""
    return (
        credited.groupBy("week_start", "track_id", "rightsholder_id")
        .agg(F.sum("plays").cast("bigint").alias("track_count_per_rightsholder"))
    )


def attribute_plays(plays: DataFrame, rights: DataFrame, split: SplitPolicy = DEFAULT_SPLIT) -> DataFrame:
    """Pair every play with every ownership row valid at its moment, play by play.

    ``plays`` holds ``track_id`` and ``event_date``.  Ownership rows are
    first matched to the distinct (track, day) keys of the plays, then the
    plays are joined to them on that key with hot keys split
    (``split_hot_join``): a key with more than ``split.rows_per_split``
    plays is spread over several tasks.
    """
    keyed = plays.where(F.col("track_id").isNotNull())
    days = keyed.groupBy("track_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    # The test keeps this shuffle equal to the one that counts the days, so Spark computes it once.
    owners = credit_play_days(days.where(F.col("n") > 0).select("track_id", "event_date"), rights).drop("owned")
    return split_hot_join(keyed, owners, ["track_id", "event_date"], split.rows_per_split, counts=days)


# --------------------------------------------------------------------------
# Period checks and analytics
# --------------------------------------------------------------------------


def validity_bounds(rights: DataFrame) -> DataFrame:
    """Add the half-open UTC instants ``valid_start`` and ``valid_end``.

    ``valid_end`` is midnight UTC after ``valid_to`` (exclusive); for
    9999-12-31 that instant is not representable and ``valid_end`` is null,
    meaning open-ended.
    """
    def midnight(day: Column) -> Column:
        return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(86_400_000_000))

    end = F.when(F.col("valid_to") < F.lit(dt.date(9999, 12, 31)), midnight(F.date_add("valid_to", 1)))
    return rights.select(*RIGHTS_COLUMNS, midnight(F.col("valid_from")).alias("valid_start"), end.alias("valid_end"))


def ownership_as_of(rights: DataFrame, day: dt.date) -> DataFrame:
    """Distinct ownership rows covering ``day`` (literal bounds, pushed to the scan)."""
    d = F.lit(day)
    return rights.where((F.col("valid_from") <= d) & (F.col("valid_to") >= d)).select(*RIGHTS_COLUMNS).distinct()


def _sound(rights: DataFrame) -> DataFrame:
    return rights.where(
        F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull() & (F.col("valid_from") <= F.col("valid_to"))
    )


def quarantine_rights(rights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ownership rows into (clean, flagged-with-reason).

    Reasons, first that applies: null_holder, null_bound, reversed, repeat
    (k exact copies flag k-1 and keep one).  Copies are found by counting
    each distinct row (a two-phase aggregation), so a row repeated very many
    times is never gathered in one task; its k-1 flagged copies are
    regenerated from the count.
    """
    reason = (
        F.when(F.col("rightsholder_id").isNull(), "null_holder")
        .when(F.col("valid_from").isNull() | F.col("valid_to").isNull(), "null_bound")
        .when(F.col("valid_to") < F.col("valid_from"), "reversed")
    )
    tagged = rights.select(*RIGHTS_COLUMNS).withColumn("reason", reason)
    groups = tagged.where(F.col("reason").isNull()).groupBy(*RIGHTS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    clean = groups.select(*RIGHTS_COLUMNS)
    repeats = expand_counts(groups.where(F.col("copies") > 1), F.col("copies") - 1).select(
        *RIGHTS_COLUMNS, F.lit("repeat").alias("reason")
    )
    flagged = tagged.where(F.col("reason").isNotNull()).unionByName(repeats)
    return clean, flagged


def ownership_overlaps(rights: DataFrame) -> DataFrame:
    """Unordered pairs of sound periods of one track sharing at least one day.

    Output-sensitive and robust to repeated rows.  Identical rows are first
    counted (a map-side combined aggregation).  The track's distinct periods
    are numbered by (start, end, holder nulls first); for period ``g`` the
    distinct periods overlapping it later in that order are exactly
    positions ``g+1 .. r_g``, where ``r_g`` counts the track's periods
    starting on or before ``g``'s end, found with one running count over
    starts and ends.  Partner positions are generated with ``sequence`` and
    joined back on the unique (track, position) key, so no non-overlapping
    pair is formed.  Each pair of distinct periods stands for
    ``copies_a * copies_b`` output rows and each period with ``k`` copies
    for ``k(k-1)/2`` pairs among them; those rows are regenerated in chunks
    spread over tasks.
    """
    groups = _sound(rights).groupBy(*RIGHTS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy("track_id").orderBy("valid_from", "valid_to", F.asc_nulls_first("rightsholder_id"))
    numbered = groups.withColumn("pos", F.row_number().over(order))
    # Starts and ends in one stream per track; at equal days starts sort first,
    # so a period starting on another's last day counts as overlapping it.
    events = numbered.select(
        "track_id", F.col("valid_from").alias("day"), F.lit(0).alias("kind"), F.lit(None).cast("int").alias("pos")
    ).unionByName(numbered.select("track_id", F.col("valid_to").alias("day"), F.lit(1).alias("kind"), "pos"))
    sweep = Window.partitionBy("track_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    reach = (
        events.withColumn("started", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(sweep))
        .where(F.col("kind") == 1)
        .select("track_id", "pos", F.col("started").cast("int").alias("reach"))
    )
    a = numbered.join(reach, ["track_id", "pos"]).where(F.col("reach") > F.col("pos"))
    partners = a.select(
        "track_id",
        F.col("rightsholder_id").alias("holder_a"),
        F.col("valid_to").alias("to_a"),
        F.col("copies").alias("copies_a"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("reach"))).alias("pos"),
    )
    b = numbered.select(
        "track_id",
        "pos",
        F.col("rightsholder_id").alias("holder_b"),
        F.col("valid_from").alias("from_b"),
        F.col("valid_to").alias("to_b"),
        F.col("copies").alias("copies_b"),
    )
    between = partners.join(b, ["track_id", "pos"]).select(
        "track_id",
        "holder_a",
        "holder_b",
        F.col("from_b").alias("overlap_from"),
        F.least("to_a", "to_b").alias("overlap_to"),
        (F.col("copies_a") * F.col("copies_b")).alias("pairs"),
    )
    within = numbered.where(F.col("copies") > 1).select(
        "track_id",
        F.col("rightsholder_id").alias("holder_a"),
        F.col("rightsholder_id").alias("holder_b"),
        F.col("valid_from").alias("overlap_from"),
        F.col("valid_to").alias("overlap_to"),
        (F.col("copies") * (F.col("copies") - 1) / 2).cast("bigint").alias("pairs"),
    )
    return expand_counts(between.unionByName(within), F.col("pairs")).select(
        "track_id",
        "holder_a",
        "holder_b",
        "overlap_from",
        "overlap_to",
        F.col("holder_a").eqNullSafe(F.col("holder_b")).alias("same_holder"),
    )


def _coverage_changes(periods: DataFrame, key: list[str]) -> DataFrame:
    """Per key and day: net change of coverage (+1 at each start, -1 the day after each end)
    and the number of periods starting that day.

    A two-phase aggregation, so a key's rows collapse to at most one row per
    calendar day before any sort: the sweeps below see a bounded number of
    days per key however many periods it has.
    """
    starts = periods.select(*key, F.col("valid_from").alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("starts"))
    ends = periods.select(*key, F.date_add("valid_to", 1).alias("day"), F.lit(-1).alias("delta"), F.lit(0).alias("starts"))
    return starts.unionByName(ends).groupBy(*key, "day").agg(
        F.sum("delta").alias("delta"), F.sum("starts").alias("starts")
    )


def ownership_gaps(rights: DataFrame) -> DataFrame:
    """Maximal runs of uncovered days between a track's first and last sound period.

    A sweep over the track's coverage-change days: coverage is the running
    sum of the changes, and a change day after which coverage is zero, with
    a later change day, opens a gap that ends the day before that next
    change.
    """
    sound = _sound(rights).select("track_id", "valid_from", "valid_to")
    changes = _coverage_changes(sound, ["track_id"]).where(F.col("delta") != 0)
    order = Window.partitionBy("track_id").orderBy("day")
    swept = changes.withColumn(
        "covered", F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("next_day", F.lead("day").over(order))
    gaps = swept.where((F.col("covered") == 0) & F.col("next_day").isNotNull())
    return gaps.select(
        "track_id",
        F.col("day").alias("gap_from"),
        F.date_sub("next_day", 1).alias("gap_to"),
        F.datediff("next_day", "day").cast("int").alias("days"),
    )


def merge_periods(rights: DataFrame) -> DataFrame:
    """Maximal periods per track and holder, merging rows that overlap or touch.

    A sweep over the coverage-change days of each track and holder: a
    merged period opens on a day where coverage rises from zero and closes
    the day before it returns to zero.  Touching rows (one ending the day
    before another starts) cancel out on that day and so stay in one
    period; ``source_rows`` adds the rows starting inside the period.
    """
    key = ["track_id", "rightsholder_id"]
    usable = _sound(rights).where(F.col("rightsholder_id").isNotNull()).select(*RIGHTS_COLUMNS)
    changes = _coverage_changes(usable, key)
    order = Window.partitionBy(*key).orderBy("day")
    covered = F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0))
    swept = changes.withColumn("covered", covered).withColumn(
        "opens", ((F.col("covered") - F.col("delta") == 0) & (F.col("covered") > 0)).cast("int")
    )
    runs = swept.withColumn("period", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*key, "period").agg(
        F.min("day").alias("valid_from"),
        F.date_sub(F.max("day"), 1).alias("valid_to"),
        F.sum("starts").cast("bigint").alias("source_rows"),
    ).drop("period")
