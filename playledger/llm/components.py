"""Connected components of links held as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.storage import stored

EDGES_PER_FILE = 1_000_000


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``), the smallest node it is connected with.

    Returns ``node`` and ``component``.  Each pass relinks neighbours to the smallest node known
    around them, first from the larger side and then from the smaller one, until every component is
    a star around its smallest node.  Long chains shrink by a constant factor per pass.  Each
    pass is stored in the shared folder, and only a count and a checksum reach the driver.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct())
    seen = _state(edges)
    files = seen[0] // EDGES_PER_FILE + 1  # relinking never adds edges
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        raised = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        between = raised.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(between.union(lowest).distinct().coalesce(files))
        now = _state(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
