"""The corpus operators as jobs over a folder of tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import alignment
from playledger.llm import exact_duplicates as exact
from playledger.llm import html_text, licenses, merkle, mixing, neighbours, packing, perspectives, simhash, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int = 5):
    """A fixed part of the documents, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    mixed = mixing.mixture(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels"), _fold() != 0)
    scored = toxicity.score(documents, model)
    return scored.select(
        "doc_id",
        F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity score").alias("score"),
        (F.col("toxicity score") >= 0.5).cast("int").alias("predicted"),
    )


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The bucket and batch of every document's token sequences."""
    return packing.packed(_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint (hexadecimal) and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return perspectives.rotated(_table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.with_main_text(_table(spark, folder, "pages"), ["page_id", "url"])
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    found = neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumn("rank", F.col("rank").cast("int"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document, and their families."""
    documents = _table(spark, folder, "documents")
    found = licenses.notices(documents, licenses.train(documents))
    return found.withColumn("families", F.array_sort(F.array_distinct("notices.family")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all documents with an equal text."""
    found = exact.equal_texts(_table(spark, folder, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return found.select("doc_id", "keep_id", "group_size", kept, F.col("digest").alias("text_sha256"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree, and whether its row still leads to the root.

    One row in seven is given a wrong length first, so that its proof must fail.
    """
    def leaf(n_chars):
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    documents = _table(spark, folder, "documents")
    leaves = documents.select("doc_id", "lang", leaf(F.col("n_chars")).alias("digest"), F.when(changed, leaf(F.col("n_chars") + 1)).alias("altered"))
    found = merkle.manifest(leaves, "lang", "doc_id")
    folded = merkle.fold(F.coalesce("altered", "digest"), F.col("proof"))
    found = found.select("*", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
    verified = F.col("folded_root") == F.col("root")
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", verified.alias("verified"))


def tokenizer_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers fit together in every document.

    ``tokenizers`` is the folder with their files; by default the one that TOKENIZER_DIR names.
    """
    files = (f"{tokenizers or os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    rows = alignment.aligned(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.with_link_counts(rows.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
