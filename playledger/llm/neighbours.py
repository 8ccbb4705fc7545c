"""Nearest neighbours by largest inner product, through a few random projections.

Vectors get one more coordinate that gives them all the same length, so the largest inner product is the
smallest distance.  A projection with Gaussian (2-stable) entries keeps distances up to a chi-square
factor.  The projected vectors are held in kd-trees, and a query verifies candidates in
order of projected distance until the chi-square distribution says that a nearer one would have turned up.

Queries meet the vectors in blocks of bounded size: each task holds one block of either.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playledger.llm.storage import stored

PROJECTIONS = 8  # an even number
CONFIDENCE = 0.95
LEAF = 128
VECTOR_BLOCK = 8192
QUERY_BLOCK = 4096


def _chi_square_limit(confidence: float, freedom: int = PROJECTIONS) -> float:
    """The value that a chi-square variable with an even number of degrees exceeds with chance ``1 - confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (middle, high) if above > 1 - confidence else (low, middle)
    return high


def kd_leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Row numbers by leaf of a kd-tree that halves its widest coordinate at the median."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        order = np.argpartition(points[rows, widest], half)
        todo += [rows[order[half:]], rows[order[:half]]]
    return leaves


def search(vectors: np.ndarray, queries: np.ndarray, count: int, longest: float, confidence: float = CONFIDENCE) -> np.ndarray:
    """Row numbers in ``vectors`` of each query's ``count`` largest inner products found, in no order (-1: none).

    ``longest`` is the length that all vectors are extended to.
    """
    count = min(count, len(vectors))
    extra = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    stable = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    points, places = np.column_stack([vectors, extra]) @ stable, queries @ stable[:-1]
    leaves = kd_leaves(points)
    gaps = np.empty((len(queries), len(leaves)))
    for i, rows in enumerate(leaves):
        low, high = points[rows].min(axis=0), points[rows].max(axis=0)
        gaps[:, i] = (np.maximum(np.maximum(low - places, places - high), 0) ** 2).sum(axis=1)
    order = np.argsort(gaps, axis=1)
    scores = np.full((len(queries), count), -np.inf)
    found = np.full((len(queries), count), -1)
    lengths, limit = (queries**2).sum(axis=1) + longest**2, _chi_square_limit(confidence)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf = order[active, step]
        reach = lengths[active] - 2 * scores[active].min(axis=1)  # squared distance of the last neighbour so far
        going = gaps[active, leaf] <= limit * reach
        active, leaf = active[going], leaf[going]
        by_leaf = np.argsort(leaf, kind="stable")
        for group in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            if not len(group):
                continue
            who, rows = active[group], leaves[leaf[group[0]]]
            all_scores = np.hstack([scores[who], queries[who] @ vectors[rows].T])
            all_rows = np.hstack([found[who], np.broadcast_to(rows, (len(who), len(rows)))])
            best = np.argpartition(-all_scores, count - 1, axis=1)[:, :count]
            scores[who] = np.take_along_axis(all_scores, best, axis=1)
            found[who] = np.take_along_axis(all_rows, best, axis=1)
    return found


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, confidence: float = CONFIDENCE) -> DataFrame:
    """For each query row the ``count`` nearest other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; null, empty and zero vectors and those with a null or
    non-finite component take no part, and vectors are compared with those of the same length only.
    Ties go to the smaller ``vec_id``.  Rows with one vector are searched as one and
    told apart afterwards, so many copies cost nothing and none hides another.  A row that repeats
    both id and vector counts once.
    """
    wide = F.col("embedding").cast("array<double>")
    sound = F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(wide, lambda x: x != 0)
    rows = stored(vectors.select("vec_id", wide.alias("vector"), is_query.alias("asks")).where(sound).distinct())
    # Of equal vectors, more than count + 1 can't be among anyone's neighbours.
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    held = rows.withColumn("turn", turn).where(F.col("turn") <= count + 1)
    held = held.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    size, longest = rows.agg(F.count("*"), F.max(F.sqrt(norm))).first()
    asking = rows.where("asks").select("vec_id", "vector")
    vector_blocks, query_blocks = size // VECTOR_BLOCK + 1, asking.count() // QUERY_BLOCK + 1

    def spread(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return frame.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int").alias(own), every.alias(other))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table([pa.array([], kind) for kind in (id_type, id_type, pa.float64())], names)
        owners, asking_ids = left["ids"].combine_chunks(), right["vec_id"].combine_chunks()
        matrix, asked = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (left, right))
        hits = search(matrix, asked, count + 1, longest, confidence)
        query, slot = np.nonzero(hits >= 0)
        hit = hits[query, slot]
        scores = (asked[query] * matrix[hit]).sum(axis=1)
        same = (asked[query] == matrix[hit]).all(axis=1)
        ids = owners.take(pa.array(hit))
        each = pc.list_parent_indices(ids)
        found = pa.table([asking_ids.take(pa.array(query)).take(each), ids.flatten(), pa.array(scores).take(each)], names)
        itself = pc.and_(pa.array(same).take(each), pc.equal(found["query_id"], found["vec_id"]))
        return found.filter(pc.invert(itself))

    names = ["query_id", "vec_id", "score"]
    kind = rows.schema["vec_id"].dataType
    id_type = to_arrow_type(kind)
    keys = ["width", "block", "part"]
    left = spread(held, "block", vector_blocks, "part", query_blocks).groupBy(*keys)
    right = spread(asking, "part", query_blocks, "block", vector_blocks).groupBy(*keys)
    pairs = left.cogroup(right).applyInArrow(run, f"query_id {kind.simpleString()}, vec_id {kind.simpleString()}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
