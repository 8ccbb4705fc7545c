"""Play counts, ownership and titles stored side by side by track, so that plays can be credited again cheaply.

The three tables lie in a dataset of the catalog and are divided into the same buckets by ``track_id``.  Joins
and sums by track then need no shuffle, and a corrected catalogue costs neither the raw plays nor a new sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.operators.ownership import RIGHTS_COLUMNS, count_by_holder, credit_play_days
from playledger.operators.plays import play_days, qualifying_plays
from playledger.plans.stages import titled_plays
from playledger.sources.catalog import qualified
from playledger.sources.tables import Inputs

BUCKETS = 200
COUNTS, RIGHTS, TITLES = "play_days_by_track", "rights_by_track", "titles_by_track"


def _store(rows: DataFrame, dataset: str, name: str, buckets: int, mode: str = "errorifexists") -> None:
    """Write one file per bucket: rows are dealt to tasks exactly as they are to buckets."""
    spread = rows.repartition(buckets, "track_id")
    spread.write.mode(mode).bucketBy(buckets, "track_id").sortBy("track_id").saveAsTable(qualified(dataset, name))


def fill_track_store(inputs: Inputs, dataset: str, buckets: int = BUCKETS) -> None:
    """Store the qualifying plays of all weeks, counted per UTC day, and the whole catalogue."""
    days = play_days(qualifying_plays(inputs.listens).where(F.col("track_id").isNotNull()))
    _store(days, dataset, COUNTS, buckets)
    _store(inputs.rights.select(*RIGHTS_COLUMNS, F.lit(0).alias("delivery")), dataset, RIGHTS, buckets)
    _store(inputs.titles.select("track_id", "track_title"), dataset, TITLES, buckets)


def deliver_rights(spark: SparkSession, dataset: str, rights: DataFrame, buckets: int = BUCKETS) -> None:
    """Replace the ownership rows of the tracks that ``rights`` names; all other tracks keep theirs.

    Rows are added under the next delivery number, and only a track's latest delivery counts, so nothing stored
    is written again.  ``buckets`` must be the number that the store was filled with.
    """
    last = spark.table(qualified(dataset, RIGHTS)).agg(F.max("delivery")).first()[0] or 0
    _store(rights.select(*RIGHTS_COLUMNS, F.lit(last + 1).alias("delivery")), dataset, RIGHTS, buckets, "append")


def current_rights(spark: SparkSession, dataset: str) -> DataFrame:
    """The ownership rows that count: those of each track's latest delivery."""
    latest = F.max("delivery").over(Window.partitionBy("track_id"))
    rows = spark.table(qualified(dataset, RIGHTS)).withColumn("latest", latest)
    return rows.where(F.col("delivery") == F.col("latest")).select(*RIGHTS_COLUMNS)


def credit_track_store(spark: SparkSession, dataset: str) -> DataFrame:
    """Stage 3 of all weeks from the store alone: plays per week, track and holder, with titles."""
    credited = credit_play_days(spark.table(qualified(dataset, COUNTS)), current_rights(spark, dataset))
    return titled_plays(count_by_holder(credited), spark.table(qualified(dataset, TITLES)))
