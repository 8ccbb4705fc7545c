"""Comparing two versions of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restatement_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Multiset difference of two reports: rows whose count changed, as removed/added copies.

    One aggregation over both reports tagged +1/-1 (nulls group together),
    instead of a join on every column.
    """
    columns = before.columns
    tagged = before.select(*columns, F.lit(1).alias("_side")).unionByName(
        after.select(*columns, F.lit(-1).alias("_side"))
    )
    delta = tagged.groupBy(*columns).agg(F.sum("_side").alias("_delta")).where(F.col("_delta") != 0)
    return delta.select(
        *columns,
        F.when(F.col("_delta") > 0, "removed").otherwise("added").alias("change"),
        F.abs("_delta").cast("bigint").alias("copies"),
    )
