"""Catalogue jobs: ownership periods and track titles.

Each job takes a Spark session and the folder holding the input tables;
beside each job, ``*_SQL`` states its expected rows in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.config import EXAMPLE_AS_OF_DATE, TRACK_INFORMATION, TRACK_RIGHTS
from playledger.functions.calendar import parse_run_date
from playledger.operators import ownership as own
from playledger.operators import titles as ti
from playledger.sources.store import output_path, output_root
from playledger.sources.tables import read_table

_SOUND = """
sound AS (
  SELECT * FROM track_rights
  WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_from <= valid_to
)"""


def ownership_validity_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each ownership row with its half-open UTC validity range."""
    return own.validity_bounds(read_table(spark, root, TRACK_RIGHTS))


OWNERSHIP_VALIDITY_BOUNDS_SQL = """
SELECT track_id, rightsholder_id, valid_from, valid_to,
       CAST(valid_from AS TIMESTAMP) AS valid_start,
       CASE WHEN valid_to < DATE '9999-12-31' THEN CAST(valid_to + 1 AS TIMESTAMP) END AS valid_end
FROM track_rights
"""


def ownership_as_of(spark: SparkSession, root: str, day: str = EXAMPLE_AS_OF_DATE) -> DataFrame:
    """Who holds each track's rights on ``day``, by the report's matching rule."""
    return own.ownership_as_of(read_table(spark, root, TRACK_RIGHTS), parse_run_date(day))


OWNERSHIP_AS_OF_SQL = """
SELECT DISTINCT track_id, rightsholder_id, valid_from, valid_to FROM track_rights
WHERE valid_from <= DATE '2024-12-15' AND valid_to >= DATE '2024-12-15'
"""


def ownership_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of ownership periods of one track that share at least one day."""
    return own.ownership_overlaps(read_table(spark, root, TRACK_RIGHTS))


OWNERSHIP_OVERLAPS_SQL = f"""
WITH {_SOUND.strip()},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY track_id
                               ORDER BY valid_from, valid_to, rightsholder_id ASC NULLS FIRST) AS pos
  FROM sound
)
SELECT a.track_id, a.rightsholder_id AS holder_a, b.rightsholder_id AS holder_b,
       greatest(a.valid_from, b.valid_from) AS overlap_from, least(a.valid_to, b.valid_to) AS overlap_to,
       a.rightsholder_id IS NOT DISTINCT FROM b.rightsholder_id AS same_holder
FROM numbered a JOIN numbered b ON a.track_id = b.track_id AND a.pos < b.pos
WHERE greatest(a.valid_from, b.valid_from) <= least(a.valid_to, b.valid_to)
"""


def ownership_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days inside a track's ownership history that nobody holds."""
    return own.ownership_gaps(read_table(spark, root, TRACK_RIGHTS))


OWNERSHIP_GAPS_SQL = f"""
WITH {_SOUND.strip()},
starts AS (
  SELECT DISTINCT r.track_id, r.valid_to + 1 AS gap_from
  FROM sound r
  WHERE r.valid_to < (SELECT max(valid_to) FROM sound m WHERE m.track_id = r.track_id)
    AND NOT EXISTS (SELECT 1 FROM sound c WHERE c.track_id = r.track_id
                    AND c.valid_from <= r.valid_to + 1 AND c.valid_to >= r.valid_to + 1)
)
SELECT s.track_id, s.gap_from,
       (SELECT min(c.valid_from) FROM sound c WHERE c.track_id = s.track_id AND c.valid_from > s.gap_from) - 1 AS gap_to,
       CAST((SELECT min(c.valid_from) FROM sound c WHERE c.track_id = s.track_id AND c.valid_from > s.gap_from)
            - s.gap_from AS INTEGER) AS days
FROM starts s
"""


def ownership_periods_merged(spark: SparkSession, root: str) -> DataFrame:
    """Each track's history condensed to maximal periods per holder."""
    return own.merge_periods(read_table(spark, root, TRACK_RIGHTS))


OWNERSHIP_PERIODS_MERGED_SQL = f"""
WITH {_SOUND.strip()},
usable AS (SELECT * FROM sound WHERE rightsholder_id IS NOT NULL),
starts AS (
  SELECT DISTINCT u.track_id, u.rightsholder_id, u.valid_from AS s FROM usable u
  WHERE NOT EXISTS (SELECT 1 FROM usable c WHERE c.track_id = u.track_id AND c.rightsholder_id = u.rightsholder_id
                    AND c.valid_from < u.valid_from AND c.valid_to >= u.valid_from - 1)
),
ends AS (
  SELECT DISTINCT u.track_id, u.rightsholder_id, u.valid_to AS e FROM usable u
  WHERE NOT EXISTS (SELECT 1 FROM usable c WHERE c.track_id = u.track_id AND c.rightsholder_id = u.rightsholder_id
                    AND c.valid_to > u.valid_to AND c.valid_from <= u.valid_to + 1)
),
periods AS (
  SELECT s.track_id, s.rightsholder_id, s.s AS valid_from,
         (SELECT min(e.e) FROM ends e WHERE e.track_id = s.track_id AND e.rightsholder_id = s.rightsholder_id
            AND e.e >= s.s) AS valid_to
  FROM starts s
)
SELECT p.track_id, p.rightsholder_id, p.valid_from, p.valid_to,
       CAST((SELECT count(*) FROM usable u WHERE u.track_id = p.track_id AND u.rightsholder_id = p.rightsholder_id
             AND u.valid_from BETWEEN p.valid_from AND p.valid_to) AS BIGINT) AS source_rows
FROM periods p
"""


def ownership_row_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside unusable ownership rows with a reason.

    Writes the clean rows to ``<out>/track_rights_clean`` and the flagged rows
    to ``<out>/track_rights_quarantine``; returns the flagged rows as stored.
    """
    out = output_root(spark, out)
    clean, flagged = own.quarantine_rights(read_table(spark, root, TRACK_RIGHTS))
    clean.write.mode("overwrite").parquet(output_path(out, "track_rights_clean"))
    flagged.write.mode("overwrite").parquet(output_path(out, "track_rights_quarantine"))
    return spark.read.parquet(output_path(out, "track_rights_quarantine")).select(*own.RIGHTS_COLUMNS, "reason")


OWNERSHIP_ROW_QUARANTINE_SQL = """
WITH tagged AS (
  SELECT track_id, rightsholder_id, valid_from, valid_to, CASE
      WHEN rightsholder_id IS NULL THEN 'null_holder'
      WHEN valid_from IS NULL OR valid_to IS NULL THEN 'null_bound'
      WHEN valid_to < valid_from THEN 'reversed'
    END AS reason
  FROM track_rights
),
copies AS (
  SELECT track_id, rightsholder_id, valid_from, valid_to,
         row_number() OVER (PARTITION BY track_id, rightsholder_id, valid_from, valid_to) AS copy
  FROM tagged WHERE reason IS NULL
)
SELECT * FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT track_id, rightsholder_id, valid_from, valid_to, 'repeat' FROM copies WHERE copy > 1
"""


def title_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each track's title rows numbered in title order, as used to pick the displayed title."""
    return ti.rank_titles(read_table(spark, root, TRACK_INFORMATION))


TITLE_RANKING_SQL = """
SELECT track_id, track_title, artist_name,
       CAST(row_number() OVER (PARTITION BY track_id
                               ORDER BY track_title ASC NULLS FIRST, artist_name ASC NULLS FIRST) AS INTEGER) AS rn
FROM track_information
"""


def chosen_titles(spark: SparkSession, root: str) -> DataFrame:
    """One display title per catalogued track."""
    return ti.chosen_titles(read_table(spark, root, TRACK_INFORMATION))


CHOSEN_TITLES_SQL = """
SELECT track_id, track_title FROM (
  SELECT track_id, track_title,
         row_number() OVER (PARTITION BY track_id ORDER BY track_title ASC NULLS FIRST) AS rn
  FROM track_information) t
WHERE rn = 1
"""


def title_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tracks delivered with several titles, and whether they differ only in case, spacing or accents."""
    return ti.title_conflicts(read_table(spark, root, TRACK_INFORMATION))


TITLE_CONFLICTS_SQL = """
WITH chosen AS (
  SELECT track_id, track_title AS chosen FROM (
    SELECT track_id, track_title,
           row_number() OVER (PARTITION BY track_id ORDER BY track_title ASC NULLS FIRST) AS rn
    FROM track_information) t
  WHERE rn = 1
),
counted AS (
  SELECT track_id, CAST(count(DISTINCT track_title) AS BIGINT) AS titles,
         CAST(count(DISTINCT lower(nfc_normalize(trim(regexp_replace(track_title, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')))))
              AS BIGINT) AS variants
  FROM track_information WHERE track_title IS NOT NULL GROUP BY track_id
)
SELECT c.track_id, c.titles, c.variants, h.chosen
FROM counted c LEFT JOIN chosen h ON c.track_id = h.track_id
WHERE c.titles >= 2
"""
