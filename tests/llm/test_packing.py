"""Packing: boundaries against every possible choice, and whole, full batches."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from playledger.llm import packing


def test_boundaries_have_the_least_padding():
    rng = random.Random(5)
    for trial in range(30):
        counts = {n: rng.randrange(1, 50) for n in rng.sample(range(1, 40), rng.randrange(1, 9))}
        buckets = rng.randrange(1, 5)

        def padding(bounds):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in counts.items())

        longest = max(counts)
        choices = (c for k in range(buckets) for c in combinations(counts, k))
        assert padding(packing.bucket_lengths(counts, buckets)) == min(padding([*c, longest]) for c in choices)


def test_every_token_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 20)
    rng = random.Random(2)
    texts = {i: "w " * rng.choice([1, 5, 30, 200]) for i in range(300)} | {300: None, 301: "", 302: "x " * 64}
    rows = [(i, t, 1) for i, t in texts.items()] + [(7, texts[7], 1)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, batch int")
    got = packing.packed(frame, max_length=64, buckets=3, batch_tokens=640).collect()
    tokens, batches = defaultdict(list), Counter()
    for r in got:
        assert r["n_tokens"] <= r["bucket_length"] <= 64
        tokens[r["doc_id"]].append((r["start"], r["n_tokens"]))
        batches[r["bucket_length"], r["batch"]] += 1
    for i, text in texts.items():
        length = len((text or "").split()) + 1
        pieces = [(s, min(64, length - s)) for s in range(0, length, 64)]
        assert sorted(tokens[i]) == sorted(pieces * (3 if i == 7 else 1))
    for length in {b for b, _ in batches}:
        sizes = [n for (b, _), n in sorted(batches.items()) if b == length]
        assert set(sizes[:-1]) <= {640 // length} and sizes[-1] <= 640 // length


def test_lengths_from_a_column(spark):
    frame = spark.createDataFrame([(None, None, 9), (1, "a", 0)], "doc_id long, text string, n int")
    assert sorted(r["n_tokens"] for r in packing.packed(frame, F.col("n")).collect()) == [0, 9]


def test_empty_table(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string")).collect() == []
