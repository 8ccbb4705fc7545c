"""Merkle manifests against a brute-force version."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from playledger.llm import merkle, queries


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after it at every level."""
    proofs, level = [[] for _ in digests], list(digests)
    height = 0
    while len(level) > 1:
        for i, proof in enumerate(proofs):
            at = i >> height
            other = level[at ^ 1] if at ^ 1 < len(level) else ""
            proof.append((other, "") if at % 2 else ("", other))
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
        height += 1
    return level[0], proofs


def brute(documents: list[tuple]) -> list[tuple]:
    """Expected rows of documents given as doc_id, source, lang, n_chars, text."""
    found, subroots = [], []
    langs = sorted({d[2] for d in documents}, key=lambda v: (v is not None, (v or "").encode()))
    for lang in langs:
        rows = [(d, row_digest(d)) for d in documents if d[2] == lang]
        rows.sort(key=lambda r: (r[0][0] is not None, r[0][0] or 0, r[1]))
        subroot, proofs = tree([leaf for _, leaf in rows])
        subroots.append(subroot)
        found.append((rows, proofs, subroot))
    root, tops = tree(subroots)
    expected = []
    for (rows, proofs, subroot), top in zip(found, tops):
        for (d, leaf), proof in zip(rows, proofs):
            altered = d[0] is not None and crc32(str(d[0]).encode()) % 7 == 0 and d[3] is not None
            folded = row_digest((*d[:3], d[3] + 1, d[4])) if altered else leaf
            for before, after in proof + top:
                folded = h(before, folded, after)
            expected.append((d[0], leaf, subroot, root, h(*[x for step in proof + top for x in step]), folded, folded == root))
    return sorted(expected, key=repr)


def documents(n: int) -> list[tuple]:
    rows = [(i * i - 50, "s" if i % 3 else None, "hot" if i % 4 else "é", i, f"text {i}" * (i % 5)) for i in range(n)]
    rows += [(7000, None, None, None, None), (7001, "", "", 0, ""), (7002, "x", "one", 3, "a\u00e9\U0001f600" * 9000), (None, "s", "hot", 1, "no id")]
    return rows + [rows[5], rows[5], (rows[5][0], "other", "hot", 9, "same id")]


@pytest.mark.parametrize("levels", [2, 10])
@pytest.mark.parametrize("n", [6, 300])
def test_every_proof_matches_brute_force(spark, tmp_path, monkeypatch, levels, n):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = documents(n)
    schema = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree int"
    spark.createDataFrame([(*r, "extra", 1) for r in rows], schema).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((tuple(r) for r in queries.manifest_proofs(spark, str(tmp_path)).collect()), key=repr)
    assert got == brute(rows)
    assert 0 < sum(not r[-1] for r in got) < len(got)


def test_extra_columns_stay_and_an_empty_table_gives_no_rows(spark):
    leaves = spark.createDataFrame([(1, "a", h("1"), 5, "r"), (2, "a", h("2"), 6, "r")], "id int, part string, digest string, rank int, `row` string")
    found = merkle.manifest(leaves, "part", "id")
    assert found.columns == ["id", "part", "digest", "rank", "row", "subroot", "root", "proof"]
    assert {(r["id"], r["rank"], r["root"]) for r in found.collect()} == {(1, 5, h(h("1"), h("2"))), (2, 6, h(h("1"), h("2")))}
    assert merkle.manifest(leaves.where(F.lit(False)), "part", "id").collect() == []
