"""Batches of similar length with as little padding as possible.

Texts are padded to the length of their bucket.  A histogram of all lengths, which is no longer
than the longest sequence allowed, decides the bucket boundaries: dynamic programming finds those
with the least padding over the whole corpus.  Batches are then filled bucket by bucket up to a
budget of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.storage import stored
from playledger.llm.words import WORD

MAX_LENGTH = 2048
BUCKETS = 8
BATCH_TOKENS = 65_536
# Sequences that one task numbers at a time.
SHARD_ROWS = 50_000


def bucket_lengths(counts: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Ascending bucket lengths, at most ``buckets``, that minimise padding for ``counts`` by length."""
    lengths = np.array(sorted(counts), dtype=np.float64)
    if not len(lengths):
        return []
    number = np.array([counts[int(n)] for n in lengths], dtype=np.float64)
    rows = np.concatenate([[0], np.cumsum(number)])
    tokens = np.concatenate([[0], np.cumsum(number * lengths)])
    # padding[i, j]: of a bucket that holds the lengths from place i to place j
    padding = lengths * (rows[1:] - rows[:-1, None]) - (tokens[1:] - tokens[:-1, None])
    padding[np.tril_indices(len(lengths), -1)] = np.inf
    best, choices = padding[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.concatenate([[np.inf], best[:-1]])[:, None] + padding
        total[0] = best  # one bucket fewer
        choices.append(total.argmin(axis=0))
        best = total.min(axis=0)
    ends, last = [len(lengths) - 1], len(lengths) - 1
    for choice in reversed(choices):
        if start := int(choice[last]):
            last = start - 1
            ends.append(last)
    return [int(lengths[e]) for e in reversed(ends)]


def packed(
    documents: DataFrame,
    tokens: Column | None = None,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Where each document goes: one row per sequence, with its bucket and batch.

    ``tokens`` gives a document's length; by default it has one token per word and one for its end, so
    an empty or null text has length 1.  Documents longer than ``max_length`` continue in further
    sequences (``piece``, from token ``start``), so nothing is cut off.  A batch holds as many sequences
    of ``bucket_length`` as fit ``batch_tokens`` (one at least), and only the last batch of a bucket may
    hold fewer.  Repeated rows are packed as often as they occur.
    """
    if tokens is None:
        tokens = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) + 1
    sized = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("mix"), tokens.cast("long").alias("tokens"))
    pieces = F.explode(F.expr(f"sequence(0L, greatest((tokens - 1) div {max_length}, 0L))")).alias("piece")
    start = F.col("piece") * max_length
    rows = sized.select("doc_id", "mix", "tokens", pieces).select(
        "doc_id", "piece", start.alias("start"), F.least(F.col("tokens") - start, F.lit(max_length)).alias("n_tokens"), "mix"
    )
    rows = stored(rows)
    counts = {r["n_tokens"]: r["count"] for r in rows.groupBy("n_tokens").count().collect()}
    bounds = bucket_lengths(counts, buckets) or [max_length]
    shards = {b: 1 for b in bounds}
    for low, high in zip([-1, *bounds], bounds):
        shards[high] += sum(c for n, c in counts.items() if low < n <= high) // SHARD_ROWS
    bucket = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("n_tokens")), 1)
    number = F.element_at(F.create_map(*(F.lit(x) for pair in shards.items() for x in pair)), F.col("bucket_length"))
    rows = rows.withColumn("bucket_length", bucket)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("mix", "piece"), number))
    before = F.sum("count").over(Window.partitionBy("bucket_length").orderBy("shard")) - F.col("count")
    offsets = stored(rows.groupBy("bucket_length", "shard").count().withColumn("before", before).drop("count"))
    place = F.row_number().over(Window.partitionBy("bucket_length", "shard").orderBy("mix", "doc_id", "piece", "n_tokens")) - 1
    held = F.greatest(F.lit(1), F.expr(f"{batch_tokens} div greatest(bucket_length, 1)"))
    return (
        rows.withColumn("place", place)
        .join(offsets, ["bucket_length", "shard"])
        .withColumn("batch", F.floor((F.col("before") + F.col("place")) / held))
        .select("doc_id", "piece", "start", "n_tokens", "bucket_length", "batch")
    )
