"""Weekly payout tables as delivered: one folder per week, with the week in its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger import schemas
from playledger.config import PAYOUT_TABLES, RIGHTSHOLDER_PAYOUTS
from playledger.sources.shards import dated_folders, folder_day
from playledger.sources.store import replace_parts
from playledger.sources.tables import read_table, table_path

# A payout folder is named ``payout_`` followed by the Monday of its week as yyyymmdd.
PAYOUT_PREFIX = "payout_"
DELIVERED = T.StructType([f for f in schemas.RIGHTSHOLDER_PAYOUTS.fields if f.name != "week_start"])


def read_payout_folders(spark: SparkSession, root: str, prefix: str = PAYOUT_PREFIX) -> DataFrame:
    """The rows of every ``<prefix>yyyymmdd`` folder under ``root``, with the ``week_start`` of its name.

    Folders whose digits are no date are ignored.
    """
    rows = spark.read.schema(DELIVERED).parquet(dated_folders(root, prefix))
    week = folder_day(F.col("_metadata.file_path"), prefix)
    return rows.where(week.isNotNull()).select(week.alias("week_start"), *DELIVERED.fieldNames())


def delivered_payout_tables(spark: SparkSession, root: str, prefix: str = PAYOUT_PREFIX) -> DataFrame:
    """``week_start`` and ``created_at`` of every delivered table, those without rows included.

    Found from the names and times of the files alone; none is opened.
    """
    files = spark.read.format("binaryFile").load(dated_folders(root, prefix))
    found = files.select(folder_day(F.col("path"), prefix).alias("week_start"), F.col("modificationTime").alias("created_at"))
    return found.where(F.col("week_start").isNotNull()).groupBy("week_start").agg(F.max("created_at").alias("created_at"))


def ingest_payout_tables(spark: SparkSession, root: str, out: str, prefix: str = PAYOUT_PREFIX) -> DataFrame:
    """Store all delivered payouts as one dataset by week, and a record of the delivered tables beside it.

    Both become input tables under ``out``, so reports can read that folder.  The record tells an empty payout
    table, whose week may be reported, from a missing one.  A week delivered again replaces its stored rows,
    also by none; weeks that are no longer under ``root`` keep theirs.  Returns all stored payouts.
    """
    tables = delivered_payout_tables(spark, root, prefix)
    weeks = [row.week_start for row in tables.select("week_start").collect()]  # one small row per week
    replace_parts(read_payout_folders(spark, root, prefix), table_path(out, RIGHTSHOLDER_PAYOUTS), schemas.RIGHTSHOLDER_PAYOUTS, "week_start", weeks)
    # Last, so that a week is never on record before its rows are stored.
    replace_parts(tables, table_path(out, PAYOUT_TABLES), schemas.PAYOUT_TABLES, "week_start", weeks)
    return read_table(spark, out, RIGHTSHOLDER_PAYOUTS, check=False).select(*schemas.RIGHTSHOLDER_PAYOUTS.fieldNames())
