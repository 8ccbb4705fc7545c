"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has eight bytes, and two fingerprints that differ in at most ``d`` bits agree in at
least ``8 - d`` byte positions.  An inverted index over byte positions therefore finds every pair:
candidates are tallied by the positional bytes they share, those under the guaranteed minimum are
left out, and the rest is verified bit by bit.

One byte alone is a poor index key: each of the 2,048 lists would hold a fixed share of all
documents.  The index keys are therefore groups of byte positions together with their bytes, chosen
so that every pair within ``d`` bits still shares at least one key, and lists stay short as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.llm.components import smallest_reachable
from playledger.llm.storage import stored
from playledger.llm.words import slices, split_words

SHINGLE_WORDS = 3
MAX_BITS = 2
# Lists longer than this are indexed further instead of being paired up.
LIST_LIMIT = 64
_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every run of ``width`` words, and where each text's runs start."""
    words, first = split_words(texts)
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(runs)])
    if not len(words):
        return np.empty(0, np.uint64), starts
    ends = np.cumsum(np.asarray(pc.binary_length(words), dtype=np.int64) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    everything = pa.ListArray.from_arrays([0, len(words)], words)
    whole = pc.binary_join(everything, pa.scalar(" ", words.type))[0].as_buffer().to_pybytes()
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], runs)
    last = np.minimum(at + width, np.repeat(first[1:], runs)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(begins[at].tolist(), ends[last].tolist())
    return np.fromiter((digest(whole[a:b], 42) for a, b in spans), np.uint64, len(at)), starts


def _majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per run of hashes, the bits set in over half of them (0 for an empty run)."""
    counts = np.diff(starts)
    blocks = -(-counts // 255)  # so many sums of at most 255 ones fit a byte
    edges = np.concatenate([[0], np.cumsum(blocks)])
    cuts = np.repeat(starts[:-1], blocks) + 255 * (np.arange(edges[-1]) - np.repeat(edges[:-1], blocks))
    result, full = np.zeros(len(counts), np.uint64), counts > 0
    if not full.any():
        return result
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), edges[:-1][full], axis=0)
        for byte in range(8):
            over = 2 * ones[:, byte] > counts[full]
            result[full] |= over.astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def fingerprint_texts(texts: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text as an unsigned 64-bit integer."""
    return _majority_bits(*_shingle_hashes(texts, width))


def with_fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the same bits) of every document.

    Texts shorter than ``width`` words hash as a whole; null and empty texts have fingerprint 0.
    """
    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = fingerprint_texts(batch["text"], width).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    schema = T.StructType([chosen.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return chosen.mapInArrow(run, schema)


def _byte_masks(positions: Iterable[Iterable[int]]) -> list[int]:
    """For each set of byte positions, the signed 64-bit mask that keeps those bytes."""
    masks = (sum(0xFF << 8 * p for p in chosen) for chosen in positions)
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _long_array(values: Iterable[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def _lists(prints: DataFrame, masks: list[int]) -> DataFrame:
    """The inverted index: each fingerprint under each mask, with the length of the list it falls in."""
    kept = F.transform(_long_array(masks), lambda m: F.col("fingerprint").bitwiseAND(m))
    rows = prints.select("fingerprint", F.posexplode(kept).alias("mask", "kept"))
    size = F.expr("count(*) OVER (PARTITION BY mask, kept)")
    return rows.withColumn("size", size).where("size > 1")


def _differing_bytes(x: Column) -> Column:
    return reduce(Column.__add__, (F.when(x.bitwiseAND(F.lit(0xFF << 8 * p if p < 7 else -(1 << 56))) != 0, 1).otherwise(0) for p in range(8)))


def _pairs_in_lists(lists: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of lists of bounded length that share enough positional bytes and differ in few enough bits."""

    def near(a: Column, b: Column) -> Column:
        return (b > a) & (_differing_bytes(a.bitwiseXOR(b)) <= max_bits) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)

    members = lists.groupBy("mask", "kept").agg(F.collect_list("fingerprint").alias("prints"))
    partners = F.transform(
        "prints",
        lambda a: F.transform(F.filter("prints", lambda b: near(a, b)), lambda b: F.struct(a.alias("a"), b.alias("b"))),
    )
    return members.select(F.inline(F.flatten(partners)))


def links(prints: DataFrame, max_bits: int = MAX_BITS, list_limit: int = LIST_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct ``fingerprint`` values within ``max_bits`` (0 to 3) bits.

    The four pairs of neighbouring byte positions leave ``4 - max_bits`` pairs untouched by the
    differing bits, which gives the index keys.  The fingerprints of a list longer than
    ``list_limit`` are indexed again by ``8 - max_bits`` single positions.  Where even such a list
    is longer, its members are linked through shared patterns with ``max_bits`` bits blanked out:
    all fingerprints of one pattern are within reach of each other, so one link to the smallest is
    enough.  No list is cut and no pair of long lists is tried.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    coarse = [[2 * p + i for p in pairs for i in (0, 1)] for pairs in combinations(range(4), 4 - max_bits)]
    fine = list(combinations(range(8), 8 - max_bits))
    lists = _lists(prints, _byte_masks(coarse))
    found = _pairs_in_lists(lists.where(F.col("size") <= list_limit), max_bits)
    long_lists = stored(lists.where(F.col("size") > list_limit).select("fingerprint").distinct())
    if not long_lists.isEmpty():
        again = _lists(long_lists, _byte_masks(fine))
        found = found.union(_pairs_in_lists(again.where(F.col("size") <= list_limit), max_bits))
        found = found.union(_links_by_pattern(again.where(F.col("size") > list_limit), fine, max_bits))
    return found.distinct()


def _links_by_pattern(lists: DataFrame, positions: list[tuple[int, ...]], max_bits: int) -> DataFrame:
    blanks = []
    for mask, kept in enumerate(positions):
        free = [8 * p + i for p in range(8) if p not in kept for i in range(8)]
        for bits in combinations(free, max_bits):
            blank = sum(1 << b for b in bits)
            blanks.append((mask, blank - (1 << 64) if blank >> 63 else blank))
    rows = lists.join(lists.sparkSession.createDataFrame(blanks, "mask int, blank long"), "mask")
    rows = rows.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.bitwise_not("blank")))
    smallest = F.expr("min(fingerprint) OVER (PARTITION BY blank, pattern)")
    return rows.select(smallest.alias("a"), F.col("fingerprint").alias("b")).where("a <> b")


def near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every document with its ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints at most
    ``max_bits`` bits apart, the document's own included.  Equal fingerprints are collapsed before any
    list is built, so exact copies cost nothing more.  A null ``doc_id`` is passed on but is never a
    component's id.  One row comes out per input row.
    """
    prints = stored(with_fingerprints(documents, doc_id, text, width))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = smallest_reachable(links(classes.select("fingerprint"), max_bits))
    linked = classes.join(reached, classes["fingerprint"] == reached["node"])
    firsts = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(firsts, "component").select("fingerprint", "component_id")
    names = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(names, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` without near duplicates: of each group the one with the smallest ``doc_id`` stays.

    Rows that repeat a ``doc_id`` count as one document.  A row without a ``doc_id`` always stays, since
    nothing can point at it.
    """
    groups = near_duplicates(documents.where("doc_id IS NOT NULL"))
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    unique = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unique.select(documents.columns).unionByName(documents.where("doc_id IS NULL"))
