"""Names and tunables shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Input table names, as stored under an input root.
LISTEN_EVENTS = "listen_events"
TRACK_RIGHTS = "track_rights"
TRACK_INFORMATION = "track_information"
RIGHTSHOLDER_PAYOUTS = "rightsholder_payouts"
PAYOUT_TABLES = "payout_tables"

# Stored stage outputs, in pipeline order; each is partitioned by week_start.
WEEKLY_PLAYS = "weekly_plays"
WEEKLY_PLAYS_RIGHTSHOLDER = "weekly_plays_rightsholder"
WEEKLY_PLAYS_TITLE_RIGHTSHOLDER = "weekly_plays_title_rightsholder"
WEEKLY_RIGHTSHOLDER_PAYOUT = "weekly_rightsholder_payout"
WEEKLY_REPORTING = "weekly_reporting"
STAGE_OUTPUTS = (
    WEEKLY_PLAYS,
    WEEKLY_PLAYS_RIGHTSHOLDER,
    WEEKLY_PLAYS_TITLE_RIGHTSHOLDER,
    WEEKLY_RIGHTSHOLDER_PAYOUT,
    WEEKLY_REPORTING,
)

# A play counts for payouts when it lasted at least this many seconds.
MIN_DURATION_SECONDS = 30

# Example parameters used when a job is called without its own: a week in
# which the most played track changes holder mid-week, a range covering the
# thirteen reporting weeks of the sample data, and a holder of that track.
EXAMPLE_RUN_DATE = "2024-12-11"
EXAMPLE_RANGE_START = "2024-10-28"
EXAMPLE_RANGE_END = "2025-02-02"
EXAMPLE_HOLDER_ID = 3300000001
EXAMPLE_AS_OF_DATE = "2024-12-15"
EXAMPLE_LAST_RUN = "2025-01-20 00:00:00"


@dataclass(frozen=True)
class SplitPolicy:
    """How play-level joins split hot keys.

    A (track, day) key with more than ``rows_per_split`` plays is spread over
    ``ceil(plays / rows_per_split)`` salted sub-keys; its few ownership rows
    are repeated once per sub-key.  The list of hot keys therefore holds at
    most ``total_plays / rows_per_split`` rows, which bounds what is broadcast.
    """

    rows_per_split: int = 1_000_000


DEFAULT_SPLIT = SplitPolicy()
