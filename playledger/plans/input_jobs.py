"""Input jobs: shard scans and filters, payout loading and gating, and play-row checks.

Each job takes a Spark session and the folder holding the input tables;
jobs that store outputs take ``out`` (default: a fresh folder under the
shared checkpoint folder).  Beside each job, ``*_SQL`` states its expected rows in plain SQL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playledger.config import (
    EXAMPLE_LAST_RUN,
    EXAMPLE_RANGE_END,
    EXAMPLE_RANGE_START,
    EXAMPLE_RUN_DATE,
    LISTEN_EVENTS,
    MIN_DURATION_SECONDS,
    PAYOUT_TABLES,
)
from playledger.operators import plays as pl
from playledger.operators import quality
from playledger.plans import runs
from playledger.plans import sql as q
from playledger.sources import payouts as po
from playledger.sources.shards import scan_week_shards as _scan_week_shards
from playledger.sources.store import output_path, output_root
from playledger.sources.tables import load_inputs, read_table

log = logging.getLogger(__name__)


def scan_week_shards(spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Rows of the seven daily shards of ds's week, before any test on event time or duration."""
    return _scan_week_shards(read_table(spark, root, LISTEN_EVENTS), ds)


SCAN_WEEK_SHARDS_SQL = f"""
SELECT {q.LISTEN_UTC} FROM listen_events WHERE shard_date BETWEEN DATE '2024-12-09' AND DATE '2024-12-15'
"""


def filter_event_week(spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Plays whose UTC event time falls in ds's week, whichever shard they arrived in."""
    return pl.filter_event_week(read_table(spark, root, LISTEN_EVENTS), ds)


FILTER_EVENT_WEEK_SQL = f"""
SELECT {q.LISTEN_UTC} FROM listen_events
WHERE event_time >= TIMESTAMPTZ '2024-12-09 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-12-16 00:00:00+00'
"""


def filter_min_duration(spark: SparkSession, root: str, minimum: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Plays long enough to count for payouts, over all shards."""
    return pl.filter_min_duration(read_table(spark, root, LISTEN_EVENTS), minimum)


FILTER_MIN_DURATION_SQL = f"SELECT {q.LISTEN_UTC} FROM listen_events WHERE duration >= 30"


def load_week_payouts(spark: SparkSession, root: str, ds: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """One week's payout rows as published; logs whether the week's payout table exists.

    Use ``playledger.sources.payouts.load_week_payouts`` to get the existence
    flag together with the rows.
    """
    inputs = load_inputs(spark, root)
    week = po.load_week_payouts(inputs.payouts, inputs.payout_tables, ds)
    if week.table_exists:
        log.info("payout table for week %s exists", week.week_start)
    else:
        log.warning("payout table for week %s is missing", week.week_start)
    return week.rows


LOAD_WEEK_PAYOUTS_SQL = """
SELECT week_start, rightsholder_id, amount FROM rightsholder_payouts WHERE week_start = DATE '2024-12-09'
"""


def payout_gate(spark: SparkSession, root: str, start: str = EXAMPLE_RANGE_START, end: str = EXAMPLE_RANGE_END) -> DataFrame:
    """For every week touching start..end: whether its payout table exists, and its payout rows."""
    inputs = load_inputs(spark, root)
    return po.payout_gate(spark, inputs.payouts, inputs.payout_tables, start, end)


PAYOUT_GATE_SQL = """
WITH weeks AS (
  SELECT CAST(w AS DATE) AS week_start
  FROM generate_series(TIMESTAMP '2024-10-28', TIMESTAMP '2025-01-27', INTERVAL 7 DAY) t(w)
)
SELECT w.week_start,
       EXISTS (SELECT 1 FROM payout_tables t WHERE t.week_start = w.week_start) AS ready,
       CAST((SELECT count(*) FROM rightsholder_payouts p WHERE p.week_start = w.week_start) AS BIGINT) AS payout_rows
FROM weeks w
"""


def missing_shards(spark: SparkSession, root: str, start: str = EXAMPLE_RANGE_START, end: str = EXAMPLE_RANGE_END) -> DataFrame:
    """Days from start to end for which no daily listen shard arrived."""
    return quality.missing_shard_days(read_table(spark, root, LISTEN_EVENTS), start, end)


MISSING_SHARDS_SQL = """
SELECT CAST(d AS DATE) AS shard_date, CAST(date_trunc('week', CAST(d AS DATE)) AS DATE) AS week_start
FROM generate_series(TIMESTAMP '2024-10-28', TIMESTAMP '2025-02-02', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT shard_date FROM listen_events WHERE shard_date IS NOT NULL)
"""


def reporting_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every shard day with its reporting week's keys and bounds as reports and shard names write them."""
    return quality.reporting_calendar(read_table(spark, root, LISTEN_EVENTS))


REPORTING_CALENDAR_SQL = f"""
WITH days AS (SELECT DISTINCT shard_date AS day FROM listen_events WHERE shard_date IS NOT NULL)
SELECT day,
       strftime({q.monday('day')}, '%Y%m%d') AS week_start_key,
       strftime({q.monday('day')} + 6, '%Y%m%d') AS week_end_key,
       strftime({q.monday('day')}, '%Y-%m-%d') || ' 00:00:00 UTC' AS week_start_ts,
       strftime({q.monday('day')} + 7, '%Y-%m-%d') || ' 00:00:00 UTC' AS week_end_ts,
       CAST(isodow(day) - 1 AS INTEGER) AS weekday_index,
       lower(dayname(day)) AS weekday_name
FROM days
"""


def week_input_check(spark: SparkSession, root: str) -> DataFrame:
    """Each week's seven expected daily play tables, whether each arrived, and whether the week can be paid."""
    return quality.week_input_check(read_table(spark, root, LISTEN_EVENTS), read_table(spark, root, PAYOUT_TABLES))


WEEK_INPUT_CHECK_SQL = f"""
WITH weeks AS (
  SELECT {q.monday('shard_date')} AS week_start FROM listen_events WHERE shard_date IS NOT NULL
  UNION SELECT week_start FROM payout_tables WHERE isodow(week_start) = 1
),
days AS (SELECT week_start, week_start + CAST(i AS INTEGER) AS day FROM weeks, range(7) t(i))
SELECT week_start, lower(dayname(day)) AS weekday, 'listen_' || strftime(day, '%Y%m%d') AS shard_name,
       count(l.shard_date) > 0 AS arrived, CAST(count(l.shard_date) AS BIGINT) AS shard_rows,
       week_start IN (SELECT week_start FROM payout_tables) AS payout_exists
FROM days LEFT JOIN listen_events l ON l.shard_date = days.day
GROUP BY week_start, day
"""


def weeks_to_refresh(
    spark: SparkSession, root: str, t: str = EXAMPLE_LAST_RUN, out: str | None = None, refresh: bool = True
) -> DataFrame:
    """Ready weeks whose reports may have changed since ``t`` (UTC): new shard rows or payout table.

    By default the listed weeks are then recomputed and replaced in all five
    outputs under ``out`` and this run's read time is recorded there for the
    next refresh; with ``refresh=False`` the weeks are only listed.
    """
    if refresh:
        return runs.refresh_changed_weeks(spark, root, output_root(spark, out), since=t)
    inputs = load_inputs(spark, root)
    return runs.weeks_to_refresh(inputs.listens, inputs.payout_tables, runs.parse_instant(t))


WEEKS_TO_REFRESH_SQL = f"""
WITH fresh AS (
  SELECT {q.monday('shard_date')} AS week_start, count(*) AS n
  FROM listen_events WHERE ingested_at > TIMESTAMPTZ '2025-01-20 00:00:00+00' GROUP BY 1
)
SELECT t.week_start, CAST(coalesce(f.n, 0) AS BIGINT) AS new_listen_rows
FROM payout_tables t LEFT JOIN fresh f ON f.week_start = t.week_start
WHERE f.n IS NOT NULL OR t.created_at > TIMESTAMPTZ '2025-01-20 00:00:00+00'
"""


def listen_row_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside play rows that can never count, each with its reason.

    Writes the flagged rows to ``<out>/listen_quarantine`` (partitioned by
    shard day) and returns them as stored.  The other rows pass on unchanged
    to ``<out>/listen_passed``, partitioned alike.
    """
    out = output_root(spark, out)
    passed, flagged = quality.quarantine_listens(read_table(spark, root, LISTEN_EVENTS))
    flagged.write.mode("overwrite").partitionBy("shard_date").parquet(output_path(out, "listen_quarantine"))
    passed.write.mode("overwrite").partitionBy("shard_date").parquet(output_path(out, "listen_passed"))
    stored = spark.read.schema(flagged.schema).parquet(output_path(out, "listen_quarantine"))
    return stored.select(*quality.LISTEN_COLUMNS, "reason")


LISTEN_ROW_QUARANTINE_SQL = f"""
SELECT {q.LISTEN_UTC} FROM (
  SELECT *, CASE
      WHEN track_id IS NULL THEN 'no_track'
      WHEN event_time IS NULL THEN 'no_event_time'
      WHEN duration IS NULL OR duration < 0 THEN 'bad_duration'
      WHEN duration < 30 THEN 'short'
      WHEN {q.monday(q.EVENT_DAY)} <> {q.monday('shard_date')} THEN 'other_week'
    END AS reason
  FROM listen_events) t
WHERE reason IS NOT NULL
"""


def duplicate_listen_events(spark: SparkSession, root: str) -> DataFrame:
    """Play events delivered more than once (each copy still counts in reports)."""
    return quality.duplicate_listens(read_table(spark, root, LISTEN_EVENTS))


DUPLICATE_LISTEN_EVENTS_SQL = """
SELECT listen_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT shard_date) AS BIGINT) AS shards,
       timezone('UTC', min(ingested_at)) AS first_ingested, timezone('UTC', max(ingested_at)) AS last_ingested,
       count(DISTINCT {'s': shard_date, 't': track_id, 'u': user_id, 'e': event_time, 'd': duration,
                       'p': platform, 'c': country, 'k': client, 'i': ingested_at}) = 1 AS identical
FROM listen_events GROUP BY listen_id HAVING count(*) >= 2
"""


def late_plays_lost(spark: SparkSession, root: str) -> DataFrame:
    """Long-enough plays no report counts because shard week and event week differ."""
    return quality.late_plays_lost(read_table(spark, root, LISTEN_EVENTS))


LATE_PLAYS_LOST_SQL = f"""
SELECT {q.monday(q.EVENT_DAY)} AS event_week, {q.monday('shard_date')} AS shard_week, CAST(count(*) AS BIGINT) AS plays
FROM listen_events
WHERE event_time IS NOT NULL AND duration >= 30 AND {q.monday(q.EVENT_DAY)} <> {q.monday('shard_date')}
GROUP BY 1, 2
"""


def duplicate_payout_rows(spark: SparkSession, root: str) -> DataFrame:
    """Holders with more than one payout row in a week."""
    return quality.duplicate_payouts(load_inputs(spark, root).payouts)


DUPLICATE_PAYOUT_ROWS_SQL = """
SELECT week_start, rightsholder_id, CAST(count(*) AS BIGINT) AS payout_rows,
       CAST(count(DISTINCT amount) AS BIGINT) AS distinct_amounts,
       bool_or(amount IS NULL) AS has_null_amount,
       (min(amount) IS NOT DISTINCT FROM max(amount)) AND (count(amount) = 0 OR count(amount) = count(*)) AS identical
FROM rightsholder_payouts WHERE rightsholder_id IS NOT NULL
GROUP BY week_start, rightsholder_id HAVING count(*) >= 2
"""
