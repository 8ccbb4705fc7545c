"""Regenerating repeated rows from their counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expand_counts(groups: DataFrame, count: Column, chunk: int = 100_000, index: str | None = None) -> DataFrame:
    """Repeat each row of ``groups`` ``count`` times (numbered 1.. in column ``index`` if given).

    Rows with at most ``chunk`` copies are repeated where they are.  Others are cut into chunks of that many
    copies, which are spread over tasks, so a very large count is generated by many tasks.
    """
    counted = groups.withColumn("_n", count.cast("bigint"))
    size = F.lit(chunk).cast("bigint")

    def copies(rows: DataFrame, before: Column) -> DataFrame:
        found = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(size, F.col("_n") - before))))
        return found.select(*groups.columns, *([(before + F.col("_copy")).alias(index)] if index else []))

    few = copies(counted.where((F.col("_n") > 0) & (F.col("_n") <= size)), F.lit(0).cast("bigint"))
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / size).cast("bigint"))
    many = counted.where(F.col("_n") > size).withColumn("_chunk", F.explode(chunks)).repartition("_chunk", *groups.columns)
    return few.unionByName(copies(many, F.col("_chunk") * size))
