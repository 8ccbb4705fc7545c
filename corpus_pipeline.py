"""From raw documents to training batches: drop toxic texts and near duplicates, mix sources, pack.

Each stage takes the session, the documents that the stage before it kept, and the folder of input
tables.  All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import mixing, packing, simhash, toxicity
from playledger.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not call toxic."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = toxicity.train(docs, labels, F.lit(True))
    return toxicity.score(docs, model, docs.columns).where("`toxicity score` < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out until each source has its share of words."""
    return mixing.mixed_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The bucket and batch of each document's token sequences."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each stage's rows are stored before the next reads them."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
