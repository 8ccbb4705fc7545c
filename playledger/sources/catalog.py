"""The report's inputs and outputs as named tables of a Spark catalog.

An input dataset (a schema of the catalog) holds one table of plays per day and one table of payouts per
week, with the date at the end of the name and not among the columns, and the ownership and title histories.
Outputs are tables of their own, with the week's Monday at the end of the name.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import config, schemas
from playledger.sources.shards import SHARD_PREFIX, union_shard_tables
from playledger.sources.tables import Inputs, check_required


@dataclass(frozen=True)
class InputNames:
    """How an input dataset names its tables; the first two are followed by a date as yyyymmdd."""

    listens: str = SHARD_PREFIX
    payouts: str = "payout_"
    rights: str = "track_rightsholder_rollup"
    titles: str = "track_information_rollup"


def dated(prefix: str, day: dt.date) -> str:
    """The name of a dated table."""
    return f"{prefix}{day:%Y%m%d}"


def qualified(dataset: str, name: str) -> str:
    return f"{dataset}.`{name}`"


def has_table(spark: SparkSession, dataset: str, name: str) -> bool:
    return spark.catalog.tableExists(qualified(dataset, name))


def _checked(spark: SparkSession, dataset: str, name: str, table: str, in_name: str | None = None) -> DataFrame:
    """A named table that has the columns required of ``table``, except the date that is in its name."""
    frame = spark.table(qualified(dataset, name))
    check_required(table, frame.schema, tuple(c for c in schemas.REQUIRED[table] if c != in_name))
    return frame


def week_inputs(spark: SparkSession, dataset: str, week: dt.date, names: InputNames = InputNames()) -> Inputs:
    """The inputs of the week of Monday ``week``: only its own daily and payout tables are looked up.

    Days without a table add no plays.  The payout table must exist.
    """

    def listens() -> DataFrame:
        days = [week + dt.timedelta(days=i) for i in range(7)]
        found = [d for d in days if has_table(spark, dataset, dated(names.listens, d))]
        if not found:
            return spark.createDataFrame([], schemas.LISTEN_EVENTS)
        return union_shard_tables(
            _checked(spark, dataset, dated(names.listens, d), config.LISTEN_EVENTS, "shard_date").withColumn("shard_date", F.lit(d))
            for d in found
        )

    payouts = _checked(spark, dataset, dated(names.payouts, week), config.RIGHTSHOLDER_PAYOUTS, "week_start")
    return Inputs(
        listens=listens,
        rights=lambda: _checked(spark, dataset, names.rights, config.TRACK_RIGHTS),
        titles=lambda: _checked(spark, dataset, names.titles, config.TRACK_INFORMATION),
        payouts=payouts.withColumn("week_start", F.lit(week)),
        payout_tables=lambda: spark.createDataFrame([(week, None)], schemas.PAYOUT_TABLES),
    )


@dataclass(frozen=True)
class WeekTables:
    """The stage outputs of one week as tables of an output dataset, each named after its stage and the week."""

    spark: SparkSession
    dataset: str
    week: dt.date

    def name(self, stage: str) -> str:
        return qualified(self.dataset, dated(f"{stage}_", self.week))

    def stored(self, stage: str) -> bool:
        return self.spark.catalog.tableExists(self.name(stage))

    def read(self, stage: str) -> DataFrame:
        """A stored stage with ``week_start``, as the next stages expect it."""
        return self.spark.table(self.name(stage)).withColumn("week_start", F.lit(self.week))

    def write(self, rows: DataFrame, stage: str) -> None:
        """Store a stage, in place of an earlier table of that name; no other table is touched."""
        rows.select(*schemas.STAGE_COLUMNS[stage]).write.mode("overwrite").saveAsTable(self.name(stage))
