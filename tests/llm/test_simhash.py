"""SimHash groups against a brute-force version."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from playledger.llm import simhash
from playledger.llm.components import smallest_reachable


def brute_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def brute_components(prints: list[int], reach: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if bin(a ^ b).count("1") <= reach and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["ÀB", "c d", "e", "F", "gh", "i j", "klm", "日本", "x" * 40]
    texts = ["", None, " \t\r\n", "One", "one  ", "One two", "one\x0btwo", "one\x1ctwo", "a b c", "A\nB\fC", "z " * 70_000]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 9))) for _ in range(150)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [brute_fingerprint(t) for t in texts]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame).collect()}
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == brute_components(prints, 2)


@pytest.mark.parametrize("reach", [0, 1, 2, 3])
def test_long_lists_are_linked_as_short_ones(spark, reach):
    rng = random.Random(reach)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(12), rng.randrange(6))) for c in centres for _ in range(40)})
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = smallest_reachable(simhash.links(frame, reach, list_limit=3))
    group = {r["node"]: r["component"] for r in found.collect()}
    expected = brute_components(prints, reach)
    lowest = {g: min(s for s, e in zip(signed, expected) if e == g) for g in set(expected)}
    assert [group.get(s, s) for s in signed] == [lowest[g] for g in expected]


def test_chains_have_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 201)], "a int, b int")
    got = {r["node"]: r["component"] for r in smallest_reachable(chain).collect()}
    assert got == {i: 0 for i in range(61)} | {200: 200, 201: 200}


def test_one_document_of_each_group_stays(spark):
    text = "this invented sentence is long enough to have a stable fingerprint"
    rows = [(5, text), (3, text), (3, text), (None, text), (9, "something else entirely"), (None, None)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [-1, -1, 3, 9]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).collect() == []
    assert simhash.keep_one_per_group(empty).collect() == []
