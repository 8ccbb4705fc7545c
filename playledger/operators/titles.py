"""Track titles: ranking, the displayed title and spelling conflicts.

Titles are compared as stored, by Unicode code point (Spark's binary string
order), with null first: a track with any null title row displays null, and
'Zulu' precedes 'alpha'.  Titles come from the whole feed, not from a week.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.expand import expand_counts


def rank_titles(titles: DataFrame) -> DataFrame:
    """Number each track's title rows 1.. in ascending title order, nulls first (``rn``).

    Rows with equal titles take consecutive numbers; the artist name breaks
    such ties so that numbering is repeatable.  Identical rows are counted
    first (map-side combined) and the running count over each track's
    distinct (title, artist) pairs gives every pair its first number; its
    copies are then regenerated with consecutive numbers, in chunks spread
    over tasks.  A row delivered very many times is thus never numbered in
    one task.
    """
    key = ["track_id", "track_title", "artist_name"]
    groups = titles.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy("track_id").orderBy(F.asc_nulls_first("track_title"), F.asc_nulls_first("artist_name"))
    before = F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = groups.withColumn("before", F.coalesce(before, F.lit(0)))
    copies = expand_counts(numbered, F.col("copies"), index="copy")
    return copies.select(*key, (F.col("before") + F.col("copy")).cast("int").alias("rn"))


def chosen_titles(titles: DataFrame) -> DataFrame:
    """One display title per track: the first in title order, null if any row is null.

    Computed as an aggregation (smallest title plus a null count) rather than
    a ranking, so it is combined map-side and a track with very many title
    rows never has to be gathered in one task.
    """
    agg = titles.groupBy("track_id").agg(
        F.min("track_title").alias("smallest"),
        F.sum(F.when(F.col("track_title").isNull(), 1).otherwise(0)).alias("null_rows"),
    )
    return agg.select("track_id", F.when(F.col("null_rows") == 0, F.col("smallest")).alias("track_title"))


def canonical_title(title: str | None) -> str | None:
    """Title with white-space runs collapsed to one space, trimmed, NFC-normalised, lower-cased."""
    if title is None:
        return None
    collapsed = re.sub(r"[ \t\n\r\f\v]+", " ", title).strip(" ")
    return unicodedata.normalize("NFC", collapsed).lower()


def _canonical_title_udf():
    """A vectorised UDF applying ``canonical_title``.

    Built inside a function so that it is shipped to Python workers by value
    and needs only the standard library there, not this package.
    """

    def canonical(titles: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        def one(title: str) -> str:
            return ud.normalize("NFC", re_.sub(r"[ \t\n\r\f\v]+", " ", title).strip(" ")).lower()

        return titles.map(one, na_action="ignore")

    return F.pandas_udf(canonical, "string")


def title_conflicts(titles: DataFrame) -> DataFrame:
    """Tracks with two or more distinct stored titles, and how many survive normalisation.

    Only the distinct titles of tracks with several of them reach the Python
    normaliser, which is needed for Unicode NFC; everything else stays in
    Spark expressions.
    """
    distinct = titles.where(F.col("track_title").isNotNull()).select("track_id", "track_title").distinct()
    per_track = F.count(F.lit(1)).over(Window.partitionBy("track_id"))
    several = distinct.withColumn("stored", per_track).where(F.col("stored") >= 2)
    counted = several.withColumn("canonical", _canonical_title_udf()("track_title")).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("titles"),
        F.countDistinct("canonical").alias("variants"),
    )
    chosen = chosen_titles(titles).withColumnRenamed("track_title", "chosen")
    return counted.join(chosen, "track_id", "left").select("track_id", "titles", "variants", "chosen")
