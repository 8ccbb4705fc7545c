"""The five report stages, for any set of weeks in one plan.

Every frame carries ``week_start``, so one week is a list of one.  Stage 2
is computed from play-days (plays per track and UTC day) rather than from
single plays: ownership changes only at midnight, the counts are exact, and
the only step that touches individual plays is a map-side-combined count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger import config, schemas
from playledger.config import MIN_DURATION_SECONDS
from playledger.functions.calendar import utc_date
from playledger.operators.ownership import count_by_holder, credit_play_days, usable_rights
from playledger.operators.plays import play_days, qualifying_plays
from playledger.operators.pricing import holder_totals, price_titled
from playledger.operators.titles import chosen_titles
from playledger.sources.tables import Inputs


def weekly_plays(listens: DataFrame, weeks: list[dt.date] | None, minimum: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Stage 1: qualifying plays with all their columns, and ``week_start`` first."""
    plays = qualifying_plays(listens, weeks, minimum)
    return plays.select("week_start", *schemas.LISTEN_EVENTS.fieldNames())


def _day_range(weeks: list[dt.date] | None) -> tuple[dt.date | None, dt.date | None]:
    if not weeks:
        return None, None
    return min(weeks), max(weeks) + dt.timedelta(days=6)


def plays_by_holder(plays: DataFrame, rights: DataFrame, weeks: list[dt.date] | None = None) -> DataFrame:
    """Stage 2 from stage 1 rows: ``week_start, track_id, track_count_per_rightsholder, rightsholder_id``."""
    first, last = _day_range(weeks)
    days = play_days(
        plays.where(F.col("track_id").isNotNull()).select(
            "week_start", "track_id", utc_date("event_time").alias("event_date")
        )
    )
    credited = credit_play_days(days, usable_rights(rights, first, last))
    return count_by_holder(credited).select(
        "week_start", "track_id", "track_count_per_rightsholder", "rightsholder_id"
    )


def titled_plays(counts: DataFrame, titles: DataFrame) -> DataFrame:
    """Stage 3: stage 2 rows with the track's display title; untitled tracks dropped."""
    return counts.join(chosen_titles(titles), "track_id").select(
        "week_start", "track_id", "track_count_per_rightsholder", "rightsholder_id", "track_title"
    )


def holder_payouts(titled: DataFrame, payouts: DataFrame, weeks: list[dt.date] | None = None) -> DataFrame:
    """Stage 4: plays, payout and price per play for each holder and payout amount."""
    if weeks:
        payouts = payouts.where(F.col("week_start").isin(list(weeks)))
    return holder_totals(titled, payouts)


def weekly_report(titled: DataFrame, totals: DataFrame) -> DataFrame:
    """Stage 5: the report rows, with ``week_start`` first."""
    return price_titled(titled, totals)


def stage_rows(name: str, read: Callable[[str], DataFrame], inputs: Inputs, weeks: list[dt.date]) -> DataFrame:
    """The rows of one stage for ``weeks``, from the inputs and from earlier stages as ``read`` gives them."""
    if name == config.WEEKLY_PLAYS:
        return weekly_plays(inputs.listens, weeks)
    if name == config.WEEKLY_PLAYS_RIGHTSHOLDER:
        return plays_by_holder(read(config.WEEKLY_PLAYS), inputs.rights, weeks)
    if name == config.WEEKLY_PLAYS_TITLE_RIGHTSHOLDER:
        return titled_plays(read(config.WEEKLY_PLAYS_RIGHTSHOLDER), inputs.titles)
    titled = read(config.WEEKLY_PLAYS_TITLE_RIGHTSHOLDER)
    if name == config.WEEKLY_RIGHTSHOLDER_PAYOUT:
        return holder_payouts(titled, inputs.payouts, weeks)
    return weekly_report(titled, read(config.WEEKLY_RIGHTSHOLDER_PAYOUT))


@dataclass(frozen=True)
class Stages:
    """All five stages of a set of weeks, as lazy frames with ``week_start``."""

    plays: DataFrame
    by_holder: DataFrame
    titled: DataFrame
    totals: DataFrame
    report: DataFrame


def compute_stages(inputs: Inputs, weeks: list[dt.date] | None, minimum: int = MIN_DURATION_SECONDS) -> Stages:
    """Build stages 1-5 for ``weeks`` (all weeks when None) as one lazy plan."""
    plays = weekly_plays(inputs.listens, weeks, minimum)
    by_holder = plays_by_holder(plays, inputs.rights, weeks)
    titled = titled_plays(by_holder, inputs.titles)
    totals = holder_payouts(titled, inputs.payouts, weeks)
    report = weekly_report(titled, totals)
    return Stages(plays, by_holder, titled, totals, report)
