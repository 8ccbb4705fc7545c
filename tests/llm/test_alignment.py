"""Token alignment: the byte round trip, and links and counts against a brute-force version."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from playledger.llm import alignment, queries

TEXTS = [
    None, "", " ", "  two  spaces ", "Hello world, hello tokenizers!", "na\u00efve caf\u00e9 \u2014 \u00fc", "\u4f60\u597d\uff0c\u4e16\u754c", "\U0001f600\U0001f600 ok",
    "a \u2581 block", "tab\tand\nline\r\nbreaks", "<|endoftext|> and </s> are plain", "<0x41>", "x" * 20_000, "the cat sat on the mat " * 3000,
    "\ufb01 ligature", "Hello world, hello tokenizers!", "e\u0301 decomposed", "\x00 zero",
]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def brute(folder: str, texts: list[str | None]) -> list[tuple]:
    """The expected rows, from growing byte strings instead of lengths."""
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in zip(ids_b, pieces)]
        bytes_a = [alignment_bytes(a.id_to_token(i)) for i in ids_a]
        if not text or b"".join(bytes_b) != whole or b"".join(bytes_a) != whole:
            found.append(([], [], "", []))
            continue
        groups, links, left_a, left_b, i, at_a, at_b = [], [], [], [], 0, 0, 0
        for j, piece in enumerate(bytes_b):
            at_b += len(piece)
            left_b.append(ids_b[j])
            while at_a < at_b:
                at_a += len(bytes_a[i])
                left_a.append(ids_a[i])
                i += 1
            if at_a == at_b:
                links.append((left_a[-1], left_b[-1]))
                groups.append(",".join(map(str, left_a)) + "|" + ",".join(map(str, left_b)))
                left_a, left_b = [], []
        counts.update(links)
        found.append((ids_a, ids_b, ";".join(groups), links))
    best = {}
    for (_, of_b), n in counts.items():
        best[of_b] = max(best.get(of_b, 0), n)
    return [
        (len(ids_a), len(ids_b), len(links), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
         sha256(groups.encode()).hexdigest() if groups else "")
        for ids_a, ids_b, groups, links in found
    ]


def alignment_bytes(token: str) -> bytes:
    """Bytes of one byte-level token, by the library's own decoder table rebuilt character by character."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = dict(zip(map(chr, printed), printed))
    table |= {chr(0x100 + n): byte for n, byte in enumerate(sorted(set(range(256)) - set(printed)))}
    return bytes(table[c] for c in token)


def test_documents_match_brute_force(spark, tmp_path, folder):
    rows = [(i if i != 5 else None, t, "clash", 3) for i, t in enumerate(TEXTS)]
    rows += [(4, TEXTS[4], "clash", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.tokenizer_links(spark, str(tmp_path), folder)
    expected = [(doc_id, *row) for (doc_id, *_), row in zip(rows, brute(folder, [r[1] for r in rows]))]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    with_tokens = {e[0] for e in expected if e[1]}
    assert {3, 4, 6, 7, 9, 10, 11, 12, 13} <= with_tokens and not with_tokens & {0, 1, 8}


def test_texts_break_where_both_tokenizers_start_a_new_token(folder):
    """Texts made up of words, marks and spaces: their units give the same ids as the whole."""
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        encode_a, _ = alignment.byte_level(file.read())
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        encode_b, _ = alignment.sentence_pieces(file.read())
    rng = random.Random(2)
    parts = ["the", "it's", "'s", "12", "3.5", "(a)", "--", "<s>", "</s>", "\u2581", "caf\u00e9", "e\u0301", "\u0301", "\n", "\t", "", " ", "x.\nNew", "\u00a0", "\U0001f600"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(3000)]
    for encode in (encode_a, encode_b):
        for text, ids in zip(texts, encode(texts)):
            assert [i for unit in encode(alignment.BREAK.split(text)) for i in unit] == ids


def test_texts_aligned_together_equal_texts_aligned_alone(folder):
    """Made-up texts, some with marks that the pieces do not give back; their neighbours keep their tokens."""
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        aligner = alignment.Aligner(definition, file.read())
    rng = random.Random(3)
    parts = ["the", "cat's", "12", "(a)", "caf\u00e9", "\n", "", "x.\nNew", "\U0001f600", *(f"word{i}" for i in range(300))]
    texts = [" ".join(rng.choices(parts + ["a\u2581b"] * (i % 3), k=rng.randrange(60))) for i in range(200)] + [None, "", " "]
    together = list(zip(*(column.to_pylist() for column in aligner.align(pa.array(texts)))))
    assert together == [tuple(column[0].as_py() for column in aligner.align(pa.array([t], pa.string()))) for t in texts]
    assert [n_a == 0 for n_a, *_ in together] == [not t or "\u2581" in t for t in texts]
    units, starts = alignment.cut(pa.array(texts))
    cut = [[u.decode()[1:] for u in units[i:j].to_pylist()] for i, j in zip(starts, starts[1:])]
    assert cut == [alignment.BREAK.split(t or "") for t in texts]


def test_short_texts_do_not_load_the_slow_encoder(folder, monkeypatch):
    """It takes much of a worker's memory, and only very long texts need it."""
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    monkeypatch.setattr(alignment, "tokenizers", None)
    encode, pieces = alignment.byte_level(definition)
    assert b"".join(pieces[i] for i in encode(["short text"])[0]) == b" short text"
    with pytest.raises(AttributeError):
        encode(["x" * (alignment.LONG_TEXT + 1)])


def test_groups_cover_both_sides_in_order():
    lasts = alignment.shared_ends([2, 1, 3], [3, 1, 2])
    assert lasts == ([1, 2], [0, 2])
    groups = alignment.GroupWriter(9, 9)
    assert groups.write([1, 2, 3], [7, 8, 6], *lasts) == "1,2|7;3|8,6"
    assert groups.write([], [], *alignment.shared_ends([], [])) == ""


def test_byte_level_encoder_equals_the_file_it_is_built_from(folder):
    """Every character, alone and beside letters, digits and spaces."""
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    encode, _ = alignment.byte_level(definition)
    known = tokenizers.Tokenizer.from_str(definition)
    known.encode_special_tokens = True
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}{c}1{c} {c} {c}. " for c in characters[i : i + 500]) for i in range(0, len(characters), 500)]
    texts += [" " * 150_000, " " * 2_000_000, "\n" * 5000 + "x", "word" * 50_000]
    assert encode(texts) == [known.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_empty_table(spark, tmp_path, folder):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.tokenizer_links(spark, str(tmp_path), folder).collect() == []
