"""Mixing: targets against a plain loop, and totals, limits and repeatability of the mix."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playledger.llm import mixing


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(order):
        free = [s for s in order if s not in targets]
        share = (sum(sizes.values()) - sum(targets.values())) / sum(weight[s] for s in free)
        over = [s for s in free if share * weight[s] > 3 * sizes[s]]
        targets |= {s: 3.0 * sizes[s] for s in over} if over else {s: share * weight[s] for s in free}
    return targets


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 900, "c": 50, None: 3, "é": 40}, {"a": 5}, {None: 0, "x": 7}, {"z": 0}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(frame).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def documents(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["hot"] * 6 + ["a", "b", "c"]), i) for i in range(1500)]
    rows += [(2000, None, "a", 0), (2001, " \n", None, 0), (None, "one two", "b", 0), (3, "x", "d", 0), (3, "x", "d", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")


def test_sources_reach_their_targets(spark):
    rows = mixing.mixture(documents(spark)).collect()
    assert len(rows) == 1505
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert target == pytest.approx(plain_targets(size))
    for source, words in taken.items():
        assert abs(words - target[source]) <= 30, source
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mixture(documents(spark)).collect()))


def test_mixed_rows_follow_the_mixture(spark):
    frame = documents(spark)
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns
    wanted = {r["doc_id"]: r["n"] for r in mixing.mixture(frame).groupBy("doc_id").agg(F.sum("copies").alias("n")).collect() if r["n"]}
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == wanted


def test_weights_tilt_the_choice(spark):
    frame = spark.createDataFrame([(i, "a b", "s" if i % 4 else "t") for i in range(4000)], "doc_id long, text string, source string")
    rows = mixing.mixture(frame, weight=F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0), weights=(1.0, 9.0)).where("source = 's'")
    mean = {r["even"]: r["n"] for r in rows.groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.avg("copies").alias("n")).collect()}
    assert mean[True] == pytest.approx(3 * mean[False], rel=0.2)


def test_short_texts_are_taken_half_as_often(spark):
    text = F.when(F.col("id") % 2 == 0, F.repeat(F.lit("word "), 100)).otherwise("one word")
    frame = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 8 < 4, "s").otherwise("t").alias("source"))
    rows = mixing.mixture(frame, weights=(1.0, 3.0)).where("source = 's'")
    mean = {r["long"]: r["n"] for r in rows.groupBy((F.col("size") > 2).alias("long")).agg(F.avg("copies").alias("n")).collect()}
    assert mean[True] == pytest.approx(2 * mean[False], rel=0.2)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixture(empty).collect() == [] == mixing.mixed_documents(empty).collect()
