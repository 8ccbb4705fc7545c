"""Report jobs: the five stages for a run date, all-weeks stages and stored runs.

Every job takes a Spark session and the folder holding the input tables.
Jobs that store outputs take ``out``, the root of the stored outputs; when
it is omitted they write to a fresh folder under the shared checkpoint
folder.  Beside each job, ``*_SQL`` states its expected rows in plain SQL, play
by play; the tests run it and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import config
from playledger.config import EXAMPLE_HOLDER_ID, EXAMPLE_RANGE_END, EXAMPLE_RANGE_START, EXAMPLE_RUN_DATE
from playledger.functions.calendar import RunWeek, weeks_touching
from playledger.operators.ownership import attribute_plays
from playledger.operators.plays import qualifying_plays
from playledger.plans import runs
from playledger.plans import sql as q
from playledger.plans import stages as st
from playledger.sources.payouts import payout_table_exists, ready_weeks, registered_weeks
from playledger.sources.statements import read_statements, write_statements
from playledger.sources.store import output_root, read_output
from playledger.sources.tables import load_inputs


def _stage(spark: SparkSession, root: str, ds: str, index: int, out: str | None, store: bool) -> DataFrame:
    """Stage ``index`` (1-5) for ds's week.

    By default stages 1..``index`` are stored as week W of their outputs
    under ``out`` (each computed from the stored stage before it) and the
    stored rows of stage ``index`` are returned.  With ``store=False`` the
    stage is returned as a lazy plan and nothing is written.
    """
    inputs = load_inputs(spark, root)
    week = RunWeek.of(ds).monday
    if store:
        out = output_root(spark, out)
        runs.run_weeks(spark, inputs, out, [week], upto=index)
        return read_output(spark, out, config.STAGE_OUTPUTS[index - 1], [week]).drop("week_start")
    s = st.compute_stages(inputs, [week])
    return (s.plays, s.by_holder, s.titled, s.totals, s.report)[index - 1].drop("week_start")


def weekly_plays(
    spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE, out: str | None = None, store: bool = True
) -> DataFrame:
    """Stage 1: the week's qualifying plays with all their columns.

    Reads only the week's seven shard days (a pushed-down range), keeps plays
    whose UTC event time lies in the week and that lasted at least 30 s.
    """
    return _stage(spark, root, ds, 1, out, store)


WEEKLY_PLAYS_SQL = f"""
SELECT {q.LISTEN_UTC} FROM listen_events
WHERE shard_date BETWEEN DATE '2024-12-09' AND DATE '2024-12-15'
  AND event_time >= TIMESTAMPTZ '2024-12-09 00:00:00+00'
  AND event_time < TIMESTAMPTZ '2024-12-16 00:00:00+00'
  AND duration >= 30
"""


def weekly_plays_rightsholder(
    spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE, out: str | None = None, store: bool = True
) -> DataFrame:
    """Stage 2: plays per track and holder, crediting every owner valid at the moment of play."""
    return _stage(spark, root, ds, 2, out, store)


WEEKLY_PLAYS_RIGHTSHOLDER_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}
SELECT track_id, CAST(count(*) AS BIGINT) AS track_count_per_rightsholder, rightsholder_id
FROM pairs WHERE week_start = DATE '2024-12-09'
GROUP BY track_id, rightsholder_id
"""


def weekly_plays_title_rightsholder(
    spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE, out: str | None = None, store: bool = True
) -> DataFrame:
    """Stage 3: stage 2 with each track's display title; untitled tracks dropped."""
    return _stage(spark, root, ds, 3, out, store)


WEEKLY_PLAYS_TITLE_RIGHTSHOLDER_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}, {q.BY_HOLDER}, {q.CHOSEN}, {q.TITLED}
SELECT track_id, plays AS track_count_per_rightsholder, rightsholder_id, track_title
FROM titled WHERE week_start = DATE '2024-12-09'
"""


def weekly_rightsholder_payout(
    spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE, out: str | None = None, store: bool = True
) -> DataFrame:
    """Stage 4: each holder's plays, weekly payout and price per play, per payout amount."""
    return _stage(spark, root, ds, 4, out, store)


WEEKLY_RIGHTSHOLDER_PAYOUT_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}, {q.BY_HOLDER}, {q.CHOSEN}, {q.TITLED}
SELECT t.rightsholder_id, CAST(sum(t.plays) AS BIGINT) AS total_plays,
       p.amount AS weekly_payout, p.amount / sum(t.plays) AS per_track_payout
FROM titled t JOIN rightsholder_payouts p
  ON p.week_start = DATE '2024-12-09' AND t.rightsholder_id = p.rightsholder_id
WHERE t.week_start = DATE '2024-12-09'
GROUP BY p.amount, t.rightsholder_id
"""


def weekly_reporting(
    spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE, out: str | None = None, store: bool = True
) -> DataFrame:
    """Stage 5, the weekly report: plays and unit price per track and holder for ds's week."""
    return _stage(spark, root, ds, 5, out, store)


WEEKLY_REPORTING_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}, {q.BY_HOLDER}, {q.CHOSEN}, {q.TITLED},
stage4 AS (
  SELECT t.rightsholder_id, p.amount / sum(t.plays) AS per_track_payout
  FROM titled t JOIN rightsholder_payouts p
    ON p.week_start = DATE '2024-12-09' AND t.rightsholder_id = p.rightsholder_id
  WHERE t.week_start = DATE '2024-12-09'
  GROUP BY p.amount, t.rightsholder_id
)
SELECT '20241209' AS reporting_period_start_date, '20241215' AS reporting_period_end_date,
       t.track_id, t.track_title, t.rightsholder_id, t.plays AS total_plays, s.per_track_payout AS unit_price
FROM titled t JOIN stage4 s ON t.rightsholder_id = s.rightsholder_id
WHERE t.week_start = DATE '2024-12-09'
"""


def plays_by_track_holder_all_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Stage 2 for every week at once, with no payout test."""
    inputs = load_inputs(spark, root)
    plays = st.weekly_plays(inputs.listens, None)
    return st.plays_by_holder(plays, inputs.rights).select(
        "week_start", "track_id", "rightsholder_id", F.col("track_count_per_rightsholder").alias("plays")
    )


PLAYS_BY_TRACK_HOLDER_ALL_WEEKS_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}
SELECT week_start, track_id, rightsholder_id, CAST(count(*) AS BIGINT) AS plays
FROM pairs GROUP BY week_start, track_id, rightsholder_id
"""


def holder_weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stage 4 for every week with a payout table."""
    inputs = load_inputs(spark, root)
    return st.compute_stages(inputs, registered_weeks(inputs.payout_tables)).totals


HOLDER_WEEKLY_TOTALS_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}, {q.BY_HOLDER}, {q.CHOSEN}, {q.TITLED}, {q.TOTALS}
SELECT * FROM totals
"""


def play_owner_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Play-level ledger: every qualifying play paired with each ownership row valid at its moment."""
    inputs = load_inputs(spark, root)
    plays = qualifying_plays(inputs.listens).select("week_start", "listen_id", "track_id", "event_time", "event_date")
    pairs = attribute_plays(plays, inputs.rights)
    return pairs.select("week_start", "listen_id", "track_id", "event_time", "rightsholder_id", "valid_from", "valid_to")


PLAY_OWNER_ATTRIBUTION_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}
SELECT week_start, listen_id, track_id, timezone('UTC', event_time) AS event_time, rightsholder_id, valid_from, valid_to
FROM pairs
"""


def daily_report_run(spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE, out: str | None = None) -> DataFrame:
    """The scheduled daily run for ds: if the week's payout table exists, store all five stages.

    Returns the stored report of the week; nothing is written and no rows
    return when the payout table does not exist.
    """
    return runs.daily_report_run(spark, load_inputs(spark, root), ds, output_root(spark, out))


DAILY_REPORT_RUN_SQL = f"""
WITH {q.ALL_STAGES}
SELECT reporting_period_start_date, reporting_period_end_date, track_id, track_title,
       rightsholder_id, total_plays, unit_price
FROM report WHERE week_start = DATE '2024-12-09'
"""


def report_backfill(
    spark: SparkSession,
    root: str,
    start: str = EXAMPLE_RANGE_START,
    end: str = EXAMPLE_RANGE_END,
    out: str | None = None,
) -> DataFrame:
    """Catch-up: compute and store every ready week touching start..end once; return the reports."""
    return runs.report_backfill(spark, load_inputs(spark, root), start, end, output_root(spark, out))


REPORT_BACKFILL_SQL = f"""
WITH {q.ALL_STAGES}
SELECT * FROM report
WHERE week_start BETWEEN DATE '2024-10-28' AND DATE '2025-01-27'
"""


def holder_statement(
    spark: SparkSession,
    root: str,
    holder: int = EXAMPLE_HOLDER_ID,
    start: str = EXAMPLE_RANGE_START,
    end: str = EXAMPLE_RANGE_END,
) -> DataFrame:
    """One holder's report lines over start..end, for every ready week.

    Computed lazily; the holder filter is pushed through the stages down to
    the ownership scan, so only the holder's tracks are joined and priced.
    """
    inputs = load_inputs(spark, root)
    weeks = ready_weeks(inputs.payout_tables, weeks_touching(start, end))
    if not weeks:
        return runs.empty_report(spark, with_week=True)
    report = st.compute_stages(inputs, weeks).report
    return report.where(F.col("rightsholder_id") == F.lit(holder))


HOLDER_STATEMENT_SQL = f"""
WITH {q.ALL_STAGES}
SELECT * FROM report
WHERE week_start BETWEEN DATE '2024-10-28' AND DATE '2025-01-27' AND rightsholder_id = 3300000001
"""


def backfill_restart(
    spark: SparkSession,
    root: str,
    start: str = EXAMPLE_RANGE_START,
    end: str = EXAMPLE_RANGE_END,
    out: str | None = None,
) -> DataFrame:
    """Resume an interrupted backfill stored under ``out``.

    Ready weeks whose five outputs are not all recorded as finished are
    recomputed in all five outputs; finished weeks are kept.  Returns the
    stored report over the range, with ``week_start``.
    """
    return runs.backfill_restart(spark, load_inputs(spark, root), start, end, output_root(spark, out))


def export_holder_statements(spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE, out: str | None = None) -> DataFrame:
    """Write the report of ds's week as text files per rights holder under ``<out>/statements``, and read them back.

    Runs the week first.  If the week's payout table does not exist, nothing
    is written or removed and no rows return.
    """
    inputs, week, out = load_inputs(spark, root), RunWeek.of(ds).monday, output_root(spark, out)
    if not payout_table_exists(inputs.payout_tables, week):
        return runs.empty_report(spark)
    write_statements(runs.daily_report_run(spark, inputs, ds, out), f"{out}/statements", week)
    return read_statements(spark, f"{out}/statements", week)


EXPORT_HOLDER_STATEMENTS_SQL = DAILY_REPORT_RUN_SQL
