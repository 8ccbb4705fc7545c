"""Exact duplicates against a brute-force version."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from playledger.llm import exact_duplicates


def compared(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute(rows: list[tuple]) -> list[tuple]:
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(compared(text), []).append(doc_id)
    largest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return sorted(((i, largest[compared(t)], len(groups[compared(t)])) for i, t in rows), key=repr)


def odd_rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [None, "", " ", "Ab", "aB", "AB ", "É", "é", "İ", "i̇", "ß", "SS", "x" * 300_000, "X" * 300_000, "K", "K"]
    rows = [(i, rng.choice(texts)) for i in range(300)]
    rows += [(1000 + i, "one text has a third of all rows") for i in range(200)]
    return rows + [(7, "Ab"), (7, "Ab"), (None, "Ab"), (None, "no id"), (None, "no id")]


def length_digest(text):
    return F.length(text).cast("string")


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, length_digest, lambda text: F.lit("same")])
def test_groups_match_brute_force_whatever_the_digest(spark, digest):
    rows = odd_rows()
    frame = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, digest string, keep_id int").repartition(7)
    found = exact_duplicates.equal_texts(frame, digest).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=repr) == brute(rows)


def test_one_row_of_each_text_stays(spark):
    rows = odd_rows()
    frame = spark.createDataFrame([(i, t, t) for i, t in rows], "doc_id long, text string, digest string")
    kept = exact_duplicates.keep_one_per_text(frame)
    assert kept.columns == frame.columns
    got = kept.collect()
    assert sorted(compared(r["text"]) for r in got) == sorted({compared(t) for _, t in rows})
    largest = {(i, k) for i, k, _ in brute(rows) if i == k}
    assert {(r["doc_id"], r["doc_id"]) for r in got} <= largest


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates.equal_texts(empty).collect() == []
    assert exact_duplicates.keep_one_per_text(empty).collect() == []
