"""Documents with equal texts, found without gathering a group of copies in one task.

Copies are merged in three steps, and each step compares whole texts, not only digests: first
within each task that reads them, then in parts of a heavy digest, then over all parts.  A
digest is heavy when it has more than one row in ``HEAVY``.  There are fewer than ``HEAVY`` of these
at any table size, and no part holds much more than that share of the rows.

Texts are equal when they are identical after lower-casing A-Z; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.storage import stored
from playledger.operators.joins import split_hot_join

HEAVY = 1000


def comparable(text: Column) -> Column:
    """``text`` as it is compared."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """The largest id and the number of documents per key."""
    return rows.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def equal_texts(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` of the compared text, ``keep_id`` and ``group_size``.

    ``keep_id`` is the largest id among the documents with an equal text, and ``group_size`` counts
    them, repeated rows included.  Ids may be null; a group without any id has a null ``keep_id``.
    Only ``doc_id`` and ``text`` are read, so other columns may have any name.  An empty table gives
    an empty result.  Different texts that share a digest are still told apart.
    """
    texts = documents.select("doc_id", comparable(F.col("text")).alias("compared")).withColumn("digest", digest(F.col("compared")))
    rows = stored(texts.select("doc_id", "digest"))
    share = rows.count() / HEAVY
    counts = rows.groupBy("digest").agg(F.count("*").alias("n"))
    heavy = stored(counts.where(F.col("n") > share).withColumn("parts", F.ceil(F.col("n") / share).cast("int")))

    # Spark merges the equal rows of a task before it sends them; those of a heavy digest share the task's part.
    parts = texts.join(F.broadcast(heavy.drop("n")), "digest", "left").select(
        "digest", "compared", F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size"),
        (F.spark_partition_id() % F.col("parts")).alias("part"),
    )
    parts = _merged(parts, "digest", "part", "compared")
    # Only heavy digests have a further step, so only their texts are kept for it.
    parts = stored(parts.withColumn("compared", F.when(F.col("part").isNotNull(), F.col("compared"))))
    whole = _merged(parts.where("part IS NOT NULL"), "digest", "compared")
    groups = stored(parts.where("part IS NULL").drop("part").unionByName(whole).drop("compared"))

    shared = groups.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    alone = groups
    told_apart = None
    if not shared.isEmpty():
        # Several texts have one digest: their documents find their group by the text itself.
        shared = stored(shared)
        alone, rows = (frame.join(shared, "digest", "left_anti") for frame in (groups, rows))
        clashing = texts.join(shared, "digest", "left_semi")
        found = _merged(clashing.select("digest", "compared", F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size")), "digest", "compared")
        told_apart = clashing.join(found, ["digest", "compared"]).drop("compared")
    result = split_hot_join(rows, alone, ["digest"], max(int(share), 1), heavy).select("doc_id", "digest", "keep_id", "group_size")
    return result if told_apart is None else result.unionByName(told_apart.select(*result.columns))


def keep_one_per_text(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without repeated texts: of equal ones, the row with the largest id stays.

    Where that row itself is repeated, one of its copies stays.
    """
    groups = equal_texts(documents)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(F.col("doc_id").alias("kept"), "digest").distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), sha256(comparable(F.col("text"))).alias("digest_"))
    same = F.col("id").eqNullSafe(F.col("kept")) & (F.col("digest_") == F.col("digest"))
    rows = rows.join(kept, same, "left_semi").dropDuplicates(["id", "digest_"])
    return rows.select(*[F.col("row").getField(c).alias(c) for c in documents.columns])
