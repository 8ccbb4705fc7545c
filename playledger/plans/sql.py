"""Shared SQL fragments for the expected-rows statements kept beside each job.

Those statements say, in plain SQL over the input tables (DuckDB
dialect), what a job returns; the tests run them and compare.  They compute
everything play by play, the straightforward way, so they check the jobs'
pre-aggregated plans independently.
"""

# UTC calendar day of a play's event time.
EVENT_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"

# Listen columns with the two instants as UTC wall-clock timestamps.
LISTEN_UTC = "* REPLACE (timezone('UTC', event_time) AS event_time, timezone('UTC', ingested_at) AS ingested_at)"

# Monday of a date's week.
def monday(expr: str) -> str:
    return f"CAST(date_trunc('week', {expr}) AS DATE)"


# Qualifying plays of every week, with week_start.
QUALIFYING = f"""
qualifying AS (
  SELECT *, {monday('shard_date')} AS week_start, {EVENT_DAY} AS event_date
  FROM listen_events
  WHERE duration >= 30 AND event_time IS NOT NULL AND shard_date IS NOT NULL
    AND {monday('shard_date')} = {monday(EVENT_DAY)}
)"""

# Pairs of a qualifying play and an ownership row covering its UTC day.
PAIRS = """
pairs AS (
  SELECT q.week_start, q.listen_id, q.track_id, q.event_time, q.event_date,
         r.rightsholder_id, r.valid_from, r.valid_to
  FROM qualifying q JOIN track_rights r
    ON q.track_id = r.track_id AND q.event_date BETWEEN r.valid_from AND r.valid_to
)"""

# Stage 2 for every week.
BY_HOLDER = """
by_holder AS (
  SELECT week_start, track_id, CAST(count(*) AS BIGINT) AS plays, rightsholder_id
  FROM pairs GROUP BY week_start, track_id, rightsholder_id
)"""

# Display title per track.
CHOSEN = """
chosen AS (
  SELECT track_id, track_title FROM (
    SELECT track_id, track_title,
           row_number() OVER (PARTITION BY track_id ORDER BY track_title ASC NULLS FIRST) AS rn
    FROM track_information) t
  WHERE rn = 1
)"""

# Stage 3 for every week.
TITLED = """
titled AS (
  SELECT b.week_start, b.track_id, b.plays, b.rightsholder_id, c.track_title
  FROM by_holder b JOIN chosen c ON b.track_id = c.track_id
)"""

# Stage 4 for every week with a payout table.
TOTALS = """
totals AS (
  SELECT t.week_start, t.rightsholder_id, CAST(sum(t.plays) AS BIGINT) AS total_plays,
         p.amount AS weekly_payout, p.amount / sum(t.plays) AS per_track_payout
  FROM titled t JOIN rightsholder_payouts p
    ON t.week_start = p.week_start AND t.rightsholder_id = p.rightsholder_id
  WHERE t.week_start IN (SELECT week_start FROM payout_tables)
  GROUP BY t.week_start, t.rightsholder_id, p.amount
)"""

# Stage 5 for every week with a payout table.
REPORT = """
report AS (
  SELECT t.week_start,
         strftime(t.week_start, '%Y%m%d') AS reporting_period_start_date,
         strftime(t.week_start + 6, '%Y%m%d') AS reporting_period_end_date,
         t.track_id, t.track_title, t.rightsholder_id, t.plays AS total_plays,
         s.per_track_payout AS unit_price
  FROM titled t JOIN totals s ON t.week_start = s.week_start AND t.rightsholder_id = s.rightsholder_id
)"""

ALL_STAGES = ",".join([QUALIFYING, PAIRS, BY_HOLDER, CHOSEN, TITLED, TOTALS, REPORT])
