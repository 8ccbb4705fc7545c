"""Equi-joins that split hot keys of the large side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(counts: DataFrame, keys: list[str], count: str, rows_per_split: int) -> DataFrame:
    """Keys with more than ``rows_per_split`` rows and how many splits each needs.

    At most ``total rows / rows_per_split`` keys qualify, which bounds the
    size of this frame whatever the data; it is broadcast by the joins below.
    """
    return counts.where(F.col(count) > F.lit(rows_per_split)).select(
        *keys, F.ceil(F.col(count) / F.lit(rows_per_split)).cast("int").alias("_splits")
    )


def split_hot_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    rows_per_split: int,
    counts: DataFrame | None = None,
    count: str = "n",
) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``keys``, spreading hot keys of ``big`` over tasks.

    A key of ``big`` with more than ``rows_per_split`` rows gets a salt in
    ``[0, splits)`` per row and its rows in ``small`` are repeated once per
    salt, so no join task receives more than about ``rows_per_split`` rows
    of one key.  ``counts`` (rows of ``big`` per key, in column ``count``)
    may be passed when already computed.  The salt of a row is a hash of its
    values, so a recomputed row gets the same salt in whatever order its
    partition arrives.
    """
    if counts is None:
        counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))
    hot = F.broadcast(hot_keys(counts, keys, count, rows_per_split))
    salted_big = (
        big.join(hot, keys, "left")
        .withColumn(
            SALT,
            F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in big.columns)), F.col("_splits")).cast("int")
            ),
        )
        .drop("_splits")
    )
    repeated_small = (
        small.join(hot, keys, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce("_splits", F.lit(1)) - 1)))
        .drop("_splits")
    )
    return salted_big.join(repeated_small, [*keys, SALT], "inner").drop(SALT)
