"""Daily listen shards: week scans, folder ingest and drifted-table unions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import schemas
from playledger.functions.calendar import RunWeek

# A shard folder is named ``listen_`` followed by its day as yyyymmdd.
SHARD_PREFIX = "listen_"
_EIGHT_DIGITS = "[0-9]" * 8


def scan_week_shards(listens: DataFrame, ds: str) -> DataFrame:
    """Rows of the seven daily shards of ds's week, untested otherwise.

    The shard-day range is a literal predicate, so it becomes a partition
    filter on a day-partitioned dataset (or a row-group filter on a flat
    file).  Missing days simply contribute nothing.
    """
    week = RunWeek.of(ds)
    return listens.where(F.col("shard_date").between(F.lit(week.monday), F.lit(week.sunday)))


def dated_folders(root: str, prefix: str) -> str:
    """A path pattern for the folders under ``root`` whose name is ``prefix`` and eight digits."""
    return f"{root.rstrip('/')}/{prefix}{_EIGHT_DIGITS}"


def folder_day(path: Column, prefix: str) -> Column:
    """The date in the name of such a folder, from the path of a file in it; null if its digits are no date."""
    digits = F.regexp_extract(path, "/" + re.escape(prefix) + "([0-9]{8})/", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def read_shard_folders(spark: SparkSession, root: str, prefix: str = SHARD_PREFIX) -> DataFrame:
    """Read every ``<prefix>yyyymmdd`` folder under ``root`` as one relation.

    Files are read with the declared shard schema (no inference, so columns
    missing from older shards read as null) and ``shard_date`` is recovered
    from each file's folder name.  Other folders, and those whose digits are no date, are ignored; a root without
    any shard folder raises.
    """
    shards = spark.read.schema(schemas.LISTEN_SHARD).parquet(dated_folders(root, prefix))
    day = folder_day(F.col("_metadata.file_path"), prefix)
    return shards.where(day.isNotNull()).select(*[day.alias(c) if c == "shard_date" else F.col(c) for c in schemas.LISTEN_EVENTS.fieldNames()])


def _exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def written_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a stream keeps its log of committed files under ``path``; Spark then reads only those."""
    return _exists(lambda: spark.read.text(f"{path.rstrip('/')}/_spark_metadata")) is not None


def holds_plays(spark: SparkSession, path: str) -> bool:
    """Whether a dataset of plays with at least one row is stored at ``path``."""
    plays = _exists(lambda: spark.read.schema(schemas.LISTEN_EVENTS).parquet(path))
    return plays is not None and not plays.isEmpty()


def write_day_partitioned(listens: DataFrame, out: str) -> None:
    """Store plays as one dataset partitioned by ``shard_date``.

    Days present in ``listens`` replace their stored partition; other days
    are left alone, so re-ingesting a shard is idempotent.  No shuffle is
    added: a scan task of one shard folder writes that day's files, so a day
    holding a large share of all rows is still written by many tasks.  A
    folder that a stream writes is refused, since readers would not see the rows.
    """
    if written_by_stream(listens.sparkSession, out):
        raise ValueError(f"{out} belongs to a stream ingest, which would hide these plays; use another folder")
    (
        listens.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("shard_date")
        .parquet(out)
    )


def read_day_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned play dataset back in the declared column order."""
    return spark.read.schema(schemas.LISTEN_EVENTS).parquet(path).select(*schemas.LISTEN_EVENTS.fieldNames())


def ingest_listen_shards(spark: SparkSession, shard_root: str, out: str) -> DataFrame:
    """Read all shard folders under ``shard_root`` and store them day-partitioned at ``out``.

    Returns the stored dataset as read back.
    """
    write_day_partitioned(read_shard_folders(spark, shard_root), out)
    return read_day_partitioned(spark, out)


def union_shard_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Concatenate daily shard tables whose columns drifted over time.

    Columns are matched by name; a table lacking a column contributes nulls
    for it.  Every row is kept, and the result has the declared listen_events
    columns in their declared order and types.
    """
    frames = list(tables)
    if not frames:
        raise ValueError("no shard tables to union")
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    have = set(merged.columns)
    return merged.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.LISTEN_EVENTS.fields
        ]
    )
