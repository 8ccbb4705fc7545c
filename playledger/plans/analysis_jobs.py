"""Audit and chart jobs over every week of the data.

Each job takes a Spark session and the folder holding the input tables;
beside each job, ``*_SQL`` states its expected rows in plain SQL, play by play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import listeners
from playledger.operators.plays import qualifying_plays
from playledger.plans import audits, charts, corrections
from playledger.plans import sql as q
from playledger.sources.tables import load_inputs


def unowned_plays(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying plays no ownership period covers, per week and track."""
    return audits.unowned_plays(load_inputs(spark, root))


UNOWNED_PLAYS_SQL = f"""
WITH {q.QUALIFYING}
SELECT week_start, track_id, CAST(count(*) AS BIGINT) AS plays, has_rights_rows
FROM (
  SELECT q.*, EXISTS (SELECT 1 FROM track_rights r WHERE r.track_id = q.track_id) AS has_rights_rows
  FROM qualifying q
  WHERE NOT EXISTS (SELECT 1 FROM track_rights r
                    WHERE r.track_id = q.track_id AND q.event_date BETWEEN r.valid_from AND r.valid_to)
) u
GROUP BY week_start, track_id, has_rights_rows
"""


def multi_owner_plays(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying plays credited more than once by overlapping or repeated ownership rows."""
    return audits.multi_owner_plays(load_inputs(spark, root))


MULTI_OWNER_PLAYS_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS},
matched AS (
  SELECT q.week_start, q.track_id, q.event_date,
         (SELECT count(*) FROM track_rights r
          WHERE r.track_id = q.track_id AND q.event_date BETWEEN r.valid_from AND r.valid_to) AS matches
  FROM qualifying q
),
counts AS (
  SELECT week_start, track_id, CAST(count(*) AS BIGINT) AS plays, CAST(sum(matches - 1) AS BIGINT) AS extra_credits
  FROM matched WHERE matches >= 2 GROUP BY week_start, track_id
),
holders AS (
  SELECT p.week_start, p.track_id, CAST(count(DISTINCT p.rightsholder_id) AS BIGINT) AS holders
  FROM pairs p
  WHERE (SELECT count(*) FROM track_rights r
         WHERE r.track_id = p.track_id AND p.event_date BETWEEN r.valid_from AND r.valid_to) >= 2
  GROUP BY p.week_start, p.track_id
)
SELECT c.week_start, c.track_id, c.plays, c.extra_credits, h.holders
FROM counts c JOIN holders h ON c.week_start = h.week_start AND c.track_id = h.track_id
"""


def untitled_tracks_in_week(spark: SparkSession, root: str) -> DataFrame:
    """Owned plays dropped from the report because their track has no title row."""
    return audits.untitled_tracks_in_week(load_inputs(spark, root))


UNTITLED_TRACKS_IN_WEEK_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}, {q.BY_HOLDER}
SELECT week_start, track_id, rightsholder_id, plays FROM by_holder b
WHERE NOT EXISTS (SELECT 1 FROM track_information t WHERE t.track_id = b.track_id)
"""


def midweek_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Tracks whose plays in a week were split between holders."""
    return audits.midweek_transfers(load_inputs(spark, root))


MIDWEEK_TRANSFERS_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}, {q.BY_HOLDER}
SELECT week_start, track_id,
       CAST(count(DISTINCT rightsholder_id) + max(CASE WHEN rightsholder_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS holders,
       CAST(sum(plays) AS BIGINT) AS plays,
       list(rightsholder_id ORDER BY rightsholder_id ASC NULLS FIRST) AS holder_ids
FROM by_holder GROUP BY week_start, track_id
HAVING count(DISTINCT rightsholder_id) + max(CASE WHEN rightsholder_id IS NULL THEN 1 ELSE 0 END) >= 2
"""


def unpaid_holders(spark: SparkSession, root: str) -> DataFrame:
    """Holders with titled, owned plays in a ready week but no payout row."""
    return audits.unpaid_holders(load_inputs(spark, root))


UNPAID_HOLDERS_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}, {q.BY_HOLDER}, {q.CHOSEN}, {q.TITLED}
SELECT week_start, rightsholder_id, CAST(count(*) AS BIGINT) AS tracks, CAST(sum(plays) AS BIGINT) AS plays
FROM titled t
WHERE week_start IN (SELECT week_start FROM payout_tables)
  AND NOT EXISTS (SELECT 1 FROM rightsholder_payouts p
                  WHERE p.week_start = t.week_start AND p.rightsholder_id = t.rightsholder_id)
GROUP BY week_start, rightsholder_id
"""


def payouts_without_plays(spark: SparkSession, root: str) -> DataFrame:
    """Payout rows the report ignores because the holder has no titled, owned plays that week."""
    return audits.payouts_without_plays(load_inputs(spark, root))


PAYOUTS_WITHOUT_PLAYS_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}, {q.BY_HOLDER}, {q.CHOSEN}, {q.TITLED}
SELECT week_start, rightsholder_id, CAST(count(*) AS BIGINT) AS payout_rows, sum(amount) AS amount_total
FROM rightsholder_payouts p
WHERE NOT EXISTS (SELECT 1 FROM titled t WHERE t.week_start = p.week_start AND t.rightsholder_id = p.rightsholder_id)
GROUP BY week_start, rightsholder_id
"""


def payout_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each paid holder's payout in a ready week against the sum of its report lines."""
    return audits.payout_reconciliation(load_inputs(spark, root))


PAYOUT_RECONCILIATION_SQL = f"""
WITH {q.ALL_STAGES},
paid AS (
  SELECT week_start, rightsholder_id, CAST(count(*) AS BIGINT) AS payout_rows, sum(amount) AS paid
  FROM rightsholder_payouts
  WHERE rightsholder_id IS NOT NULL AND week_start IN (SELECT week_start FROM payout_tables)
  GROUP BY week_start, rightsholder_id
),
reported AS (
  SELECT week_start, rightsholder_id, sum(total_plays * unit_price) AS reported
  FROM report GROUP BY week_start, rightsholder_id
)
SELECT p.week_start, p.rightsholder_id, p.payout_rows, p.paid, r.reported, r.reported - p.paid AS difference
FROM paid p LEFT JOIN reported r ON p.week_start = r.week_start AND p.rightsholder_id = r.rightsholder_id
"""


def untitled_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """How dropping untitled tracks before pricing raised affected holders' unit prices."""
    return audits.untitled_price_impact(load_inputs(spark, root))


UNTITLED_PRICE_IMPACT_SQL = f"""
WITH {q.ALL_STAGES},
untitled AS (
  SELECT week_start, rightsholder_id, sum(plays) AS untitled_plays FROM by_holder b
  WHERE rightsholder_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM track_information t WHERE t.track_id = b.track_id)
  GROUP BY week_start, rightsholder_id
),
all_plays AS (
  SELECT week_start, rightsholder_id, sum(plays) AS all_plays FROM by_holder GROUP BY week_start, rightsholder_id
),
amounts AS (
  SELECT week_start, rightsholder_id, amount, count(*) AS copies FROM rightsholder_payouts
  WHERE rightsholder_id IS NOT NULL AND week_start IN (SELECT week_start FROM payout_tables)
  GROUP BY week_start, rightsholder_id, amount
)
SELECT a.week_start, a.rightsholder_id, a.amount AS weekly_payout, CAST(u.untitled_plays AS BIGINT) AS untitled_plays,
       s.per_track_payout AS reported_price, a.amount / (l.all_plays * a.copies) AS price_with_untitled
FROM amounts a
JOIN untitled u ON a.week_start = u.week_start AND a.rightsholder_id = u.rightsholder_id
JOIN all_plays l ON a.week_start = l.week_start AND a.rightsholder_id = l.rightsholder_id
LEFT JOIN totals s ON a.week_start = s.week_start AND a.rightsholder_id = s.rightsholder_id
  AND a.amount IS NOT DISTINCT FROM s.weekly_payout
"""


def dropped_plays_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per shard week, how many delivered plays each reporting rule drops and how many are reported."""
    return audits.dropped_plays_summary(load_inputs(spark, root))


DROPPED_PLAYS_SUMMARY_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS},
shard AS (
  SELECT {q.monday('shard_date')} AS week_start,
         count(*) AS shard_rows,
         count(*) FILTER (WHERE event_time IS NULL) AS no_event_time,
         count(*) FILTER (WHERE event_time IS NOT NULL AND {q.monday(q.EVENT_DAY)} <> {q.monday('shard_date')}) AS other_week,
         count(*) FILTER (WHERE event_time IS NOT NULL AND {q.monday(q.EVENT_DAY)} = {q.monday('shard_date')}
                          AND (duration IS NULL OR duration < 30)) AS too_short,
         count(*) FILTER (WHERE event_time IS NOT NULL AND {q.monday(q.EVENT_DAY)} = {q.monday('shard_date')}
                          AND duration >= 30) AS qualifying
  FROM listen_events GROUP BY 1
),
no_owner AS (
  SELECT week_start, count(*) AS no_owner FROM qualifying q
  WHERE NOT EXISTS (SELECT 1 FROM track_rights r
                    WHERE r.track_id = q.track_id AND q.event_date BETWEEN r.valid_from AND r.valid_to)
  GROUP BY week_start
),
flagged AS (
  SELECT p.week_start,
         EXISTS (SELECT 1 FROM track_information t WHERE t.track_id = p.track_id) AS titled,
         p.week_start IN (SELECT week_start FROM payout_tables)
           AND EXISTS (SELECT 1 FROM rightsholder_payouts y
                       WHERE y.week_start = p.week_start AND y.rightsholder_id = p.rightsholder_id) AS paid
  FROM pairs p
),
pair_counts AS (
  SELECT week_start, count(*) AS owner_pairs,
         count(*) FILTER (WHERE NOT titled) AS untitled_pairs,
         count(*) FILTER (WHERE titled AND NOT paid) AS unpaid_pairs,
         count(*) FILTER (WHERE titled AND paid) AS reported_pairs
  FROM flagged GROUP BY week_start
)
SELECT s.week_start, CAST(s.shard_rows AS BIGINT) AS shard_rows, CAST(s.no_event_time AS BIGINT) AS no_event_time,
       CAST(s.other_week AS BIGINT) AS other_week, CAST(s.too_short AS BIGINT) AS too_short,
       CAST(s.qualifying AS BIGINT) AS qualifying, CAST(coalesce(n.no_owner, 0) AS BIGINT) AS no_owner,
       CAST(coalesce(c.owner_pairs, 0) AS BIGINT) AS owner_pairs,
       CAST(coalesce(c.untitled_pairs, 0) AS BIGINT) AS untitled_pairs,
       CAST(coalesce(c.unpaid_pairs, 0) AS BIGINT) AS unpaid_pairs,
       CAST(coalesce(c.reported_pairs, 0) AS BIGINT) AS reported_pairs
FROM shard s LEFT JOIN no_owner n ON s.week_start = n.week_start LEFT JOIN pair_counts c ON s.week_start = c.week_start
"""


def weekly_track_chart(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most played tracks of each week, regardless of ownership or payouts."""
    return charts.weekly_track_chart(load_inputs(spark, root))


WEEKLY_TRACK_CHART_SQL = f"""
WITH {q.QUALIFYING},
counts AS (SELECT week_start, track_id, CAST(count(*) AS BIGINT) AS plays FROM qualifying
           WHERE track_id IS NOT NULL GROUP BY week_start, track_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id ASC) AS rank FROM counts)
SELECT week_start, CAST(rank AS INTEGER) AS rank, track_id, plays FROM ranked WHERE rank <= 100
"""


def top_tracks_per_holder(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's five most played reported tracks per ready week."""
    return charts.top_tracks_per_holder(load_inputs(spark, root))


TOP_TRACKS_PER_HOLDER_SQL = f"""
WITH {q.ALL_STAGES},
tracks AS (SELECT DISTINCT week_start, rightsholder_id, track_id, track_title, total_plays FROM report),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start, rightsholder_id
                                        ORDER BY total_plays DESC, track_id ASC) AS rank FROM tracks)
SELECT week_start, rightsholder_id, CAST(rank AS INTEGER) AS rank, track_id, track_title, total_plays
FROM ranked WHERE rank <= 5
"""


def track_weekly_earnings(spark: SparkSession, root: str) -> DataFrame:
    """What each track earned per ready week, over all holders and prices in the report."""
    return charts.track_weekly_earnings(load_inputs(spark, root))


TRACK_WEEKLY_EARNINGS_SQL = f"""
WITH {q.ALL_STAGES}
SELECT week_start, track_id, first(track_title) AS track_title,
       CAST(count(DISTINCT rightsholder_id) AS BIGINT) AS holders, sum(total_plays * unit_price) AS earnings
FROM report GROUP BY week_start, track_id
"""


def holder_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's titled, owned plays per week with the change from the previous week."""
    return charts.holder_week_over_week(load_inputs(spark, root))


HOLDER_WEEK_OVER_WEEK_SQL = f"""
WITH {q.QUALIFYING}, {q.PAIRS}, {q.BY_HOLDER}, {q.CHOSEN}, {q.TITLED},
weekly AS (SELECT week_start, rightsholder_id, CAST(sum(plays) AS BIGINT) AS plays FROM titled
           WHERE rightsholder_id IS NOT NULL GROUP BY week_start, rightsholder_id)
SELECT w.week_start, w.rightsholder_id, w.plays, p.plays AS prev_plays, w.plays - p.plays AS change
FROM weekly w LEFT JOIN weekly p ON p.week_start = w.week_start - 7 AND p.rightsholder_id = w.rightsholder_id
"""


def approx_listeners_per_track_week(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners and exact plays per week and track, in one pass."""
    return charts.approx_listeners_per_track_week(load_inputs(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying plays per shard week by days between event day and shard day."""
    return charts.late_arrival_profile(load_inputs(spark, root))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {q.QUALIFYING}
SELECT week_start, CAST(shard_date - event_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS plays
FROM qualifying GROUP BY 1, 2
"""


def platform_country_plays(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying plays per week, tidied platform and country."""
    return charts.platform_country_plays(load_inputs(spark, root))


PLATFORM_COUNTRY_PLAYS_SQL = f"""
WITH {q.QUALIFYING}
SELECT week_start, nullif(lower(trim(platform)), '') AS platform, nullif(upper(trim(country)), '') AS country,
       CAST(count(*) AS BIGINT) AS plays
FROM qualifying GROUP BY 1, 2, 3
"""


def ownership_changes_in_week(spark: SparkSession, root: str) -> DataFrame:
    """Tracks whose holder set on a data week's Monday differs from its Sunday, from ownership alone."""
    return charts.ownership_changes_in_week(load_inputs(spark, root))


OWNERSHIP_CHANGES_IN_WEEK_SQL = f"""
WITH weeks AS (SELECT DISTINCT {q.monday('shard_date')} AS week_start FROM listen_events WHERE shard_date IS NOT NULL),
pairs AS (
  SELECT w.week_start, r.track_id, r.rightsholder_id,
         r.valid_from <= w.week_start AND r.valid_to >= w.week_start AS on_monday,
         r.valid_from <= w.week_start + 6 AND r.valid_to >= w.week_start + 6 AS on_sunday
  FROM weeks w JOIN track_rights r
    ON r.valid_from <= w.week_start + 6 AND r.valid_to >= w.week_start
  WHERE r.track_id IS NOT NULL AND r.rightsholder_id IS NOT NULL
),
holders AS (
  SELECT week_start, track_id,
         coalesce(list(DISTINCT rightsholder_id ORDER BY rightsholder_id) FILTER (WHERE on_monday), []) AS monday_holders,
         coalesce(list(DISTINCT rightsholder_id ORDER BY rightsholder_id) FILTER (WHERE on_sunday), []) AS sunday_holders
  FROM pairs GROUP BY week_start, track_id
)
SELECT * FROM holders WHERE monday_holders <> sunday_holders
"""


def approx_listeners_per_holder_week(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per holder and week over the plays credited to the holder."""
    return charts.approx_listeners_per_holder_week(load_inputs(spark, root))


def simultaneous_plays(spark: SparkSession, root: str) -> DataFrame:
    """Listeners with plays running at the same time in a week, a sign of shared or automated accounts."""
    return listeners.simultaneous_plays(qualifying_plays(load_inputs(spark, root).listens))


SIMULTANEOUS_PLAYS_SQL = f"""
WITH {q.QUALIFYING},
single AS (
  SELECT DISTINCT week_start, user_id, listen_id, duration, event_time AS began, event_time + to_seconds(duration) AS ended
  FROM qualifying WHERE user_id IS NOT NULL
),
met AS (
  SELECT a.week_start, a.user_id, a.listen_id, a.began, a.duration,
         count(*) AS touching, count(*) FILTER (WHERE b.began <= a.began) AS running
  FROM single a JOIN single b
    ON a.week_start = b.week_start AND a.user_id = b.user_id AND b.began < a.ended AND a.began < b.ended
  GROUP BY ALL
)
SELECT week_start, user_id, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE touching > 1) AS BIGINT) AS overlapping, CAST(max(running) AS BIGINT) AS peak
FROM met GROUP BY week_start, user_id HAVING max(touching) > 1
"""


def user_centric_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Each week's payout money shared by plays, and by what every single listener played."""
    inputs = load_inputs(spark, root)
    return listeners.user_centric_payouts(qualifying_plays(inputs.listens), inputs.rights, inputs.payouts)


USER_CENTRIC_PAYOUTS_SQL = f"""
WITH {q.QUALIFYING},
credits AS (
  SELECT q.week_start, q.user_id, r.rightsholder_id
  FROM qualifying q JOIN track_rights r ON q.track_id = r.track_id AND q.event_date BETWEEN r.valid_from AND r.valid_to
  WHERE q.user_id IS NOT NULL AND r.rightsholder_id IS NOT NULL
),
parts AS (SELECT *, 1 / count(*) OVER (PARTITION BY week_start, user_id) AS part FROM credits),
weeks AS (SELECT week_start, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM credits GROUP BY week_start),
pools AS (SELECT week_start, sum(amount) AS pool FROM rightsholder_payouts WHERE amount IS NOT NULL GROUP BY week_start)
SELECT p.week_start, p.rightsholder_id, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT p.user_id) AS BIGINT) AS listeners,
       any_value(pool) * count(*) / any_value(w.plays) AS pro_rata, any_value(pool) * sum(part) / any_value(w.listeners) AS user_centric
FROM parts p JOIN weeks w ON p.week_start = w.week_start JOIN pools ON p.week_start = pools.week_start
GROUP BY p.week_start, p.rightsholder_id
"""


def late_play_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the holders that plays reached after their week's report, as reported and as corrected."""
    return corrections.late_play_corrections(load_inputs(spark, root))


LATE_PLAY_CORRECTIONS_SQL = f"""
WITH reported AS (WITH {q.ALL_STAGES} SELECT * FROM report),
qualifying AS (
  SELECT *, {q.monday(q.EVENT_DAY)} AS week_start, {q.EVENT_DAY} AS event_date
  FROM listen_events WHERE duration >= 30 AND {q.monday('shard_date')} >= {q.monday(q.EVENT_DAY)}
),
{",".join([q.PAIRS, q.BY_HOLDER, q.CHOSEN, q.TITLED, q.TOTALS, q.REPORT])},
late AS (
  SELECT DISTINCT l.week_start, r.rightsholder_id
  FROM qualifying l
  JOIN track_rights t ON l.track_id = t.track_id AND l.event_date BETWEEN t.valid_from AND t.valid_to
  JOIN report r ON l.week_start = r.week_start AND l.track_id = r.track_id AND t.rightsholder_id = r.rightsholder_id
  WHERE l.shard_date > l.week_start + 6
),
before AS (
  SELECT week_start, rightsholder_id, track_id, max(total_plays) AS plays, sum(total_plays * unit_price) AS earnings
  FROM reported GROUP BY ALL
),
now AS (
  SELECT week_start, rightsholder_id, track_id, max(total_plays) AS plays, sum(total_plays * unit_price) AS earnings
  FROM report GROUP BY ALL
)
SELECT n.week_start, n.rightsholder_id, n.track_id, coalesce(b.plays, 0) AS reported_plays, n.plays AS corrected_plays,
       CASE WHEN b.plays IS NULL THEN 0 ELSE b.earnings END AS reported_earnings, n.earnings AS corrected_earnings
FROM now n JOIN late l ON n.week_start = l.week_start AND n.rightsholder_id = l.rightsholder_id
LEFT JOIN before b ON b.week_start = n.week_start AND b.rightsholder_id = n.rightsholder_id AND b.track_id = n.track_id
"""


def holder_statement_totals(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per holder and ready week: lines, plays and earnings beside the payout."""
    return audits.holder_statement_totals(load_inputs(spark, root))


HOLDER_STATEMENT_TOTALS_SQL = f"""
WITH {q.ALL_STAGES},
tracks AS (SELECT DISTINCT week_start, rightsholder_id, track_id, total_plays FROM report),
plays AS (SELECT week_start, rightsholder_id, CAST(sum(total_plays) AS BIGINT) AS plays FROM tracks GROUP BY ALL),
paid AS (SELECT week_start, rightsholder_id, sum(amount) AS payout FROM rightsholder_payouts GROUP BY ALL)
SELECT r.week_start, r.rightsholder_id, CAST(count(*) AS BIGINT) AS lines, any_value(p.plays) AS plays,
       sum(r.total_plays * r.unit_price) AS earnings, max(paid.payout) AS payout
FROM report r
JOIN plays p ON r.week_start = p.week_start AND r.rightsholder_id = p.rightsholder_id
JOIN paid ON r.week_start = paid.week_start AND r.rightsholder_id = paid.rightsholder_id
GROUP BY r.week_start, r.rightsholder_id
"""
