"""Page texts, chat perspectives, nearest vectors and fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm import fingerprints, neighbours, perspectives
from playledger.llm.html_text import main_text

PROSE = "the cat of the house sat on a mat and it was as happy as it could be with that"
FOREIGN = [
    "Кошка сидела на коврике у дома и была так счастлива, как только может быть счастлива кошка.",
    "Η γάτα καθόταν στο χαλάκι του σπιτιού και ήταν τόσο ευτυχισμένη όσο μπορούσε να είναι.",
    "那只猫坐在房子门口的垫子上，它感到非常高兴，因为今天的天气很好。",
    "Kot siedział na macie przed domem i był tak szczęśliwy, jak tylko może być szczęśliwy kot.",
]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>{PROSE}<p><b>Short.<br></article><footer>{PROSE}</footer>", f"A & B\n\n{PROSE}\n\nShort."),
        (f"<div class='ad'>{PROSE}</div><h2>Head</h2><p>{PROSE}</p><div id=comments><p>{PROSE}</p></div>", f"Head\n\n{PROSE}"),
        (f"<script>if (a < b) '<p>{PROSE}'</script><!-- {PROSE} --><p>{PROSE} &eacute; \n\t x", f"{PROSE} é x"),
        (f"<p><a href='x'>{PROSE}</a></p>", ""),
        (f"<div><h1>Head</h1><p>By <a href='/ann'>Ann Other</a></p><p>{PROSE}</p></div><article><h3><a href='/x'>Teaser</a></h3><p>Read on.</p></article>", f"Head\n\n{PROSE}"),
        ("<nav><a href='/'>Home</a></nav><article><h1>Head</h1><p>Short.</p></article><footer>Imprint</footer>", "Head\n\nShort."),
        (f"<div class='content no-sidebar'><p>{PROSE}</p></div><div class=sidebar><p>{PROSE}</p></div>", PROSE),
        (f"<p>{PROSE}</p><div class='widget'><main class='with-sidebar'><h1>Head</h1><p>{PROSE} too</p></main><div class='comments'><p>{PROSE}</p></div></div>", f"{PROSE}\n\nHead\n\n{PROSE} too"),
        (f"<p>{PROSE}</p><div class='widget'><p>{PROSE}</p><p>{PROSE}</p></div>", "\n\n".join([PROSE] * 3)),
        (f"<h1>Head</h1><p>{PROSE}</p><div class='comments-area'><p>{PROSE}</p><p>{PROSE}</p></div>", f"Head\n\n{PROSE}"),
        (f"<script>for(i=0;i<n;i++){{f()}}</script><p>{PROSE}</p><SCRIPT>'<!--'</SCRIPT ><p>{PROSE}</p><script>x<y", f"{PROSE}\n\n{PROSE}"),
        (f"<head><title>a <b</title><body><button>Go<p>{PROSE}</p>", f"Go\n\n{PROSE}"),
        *((f"<ul><li><a href='/'>x</a></ul><h1>{text[:9]}</h1><p>{text}</p><p>{text[:20]}</p><footer>x</footer>", f"{text[:9]}\n\n{text}\n\n{text[:20]}") for text in FOREIGN),
        (f"<nav><a href='/'>Home</a></nav><article><h1><a href='/p'>My Title</a></h1><p>{PROSE}</p></article>", f"My Title\n\n{PROSE}"),
        (f"<article><p>{PROSE}</p><p>Read <a href='/r'>the full report of the committee</a> here.</p><p>{PROSE}</p></article>", f"{PROSE}\n\nRead the full report of the committee here.\n\n{PROSE}"),
        (f"<p>{PROSE}</p><ul><li><a href='/1'>One story</a><li><a href='/2'>Another story</a></ul><p>{PROSE}</p>", f"{PROSE}\n\n{PROSE}"),
        (f"<div><p>We use cookies so that the site is as good as it can be for you. By reading on you agree to this.</p></div><h1>Head</h1><p>{PROSE}</p>", f"Head\n\n{PROSE}"),
        (f"<h1>Cookies</h1><p>{PROSE}</p><p>Sites that use cookies have to ask for it and you have to agree to that.</p><p>{PROSE}</p>", f"Cookies\n\n{PROSE}\n\nSites that use cookies have to ask for it and you have to agree to that.\n\n{PROSE}"),
        (f"<article><h1>Head</h1><p>{PROSE}</p><h2>3 Comments</h2><h4>Ann</h4><p>{PROSE}</p><p>{PROSE}</p></article>", f"Head\n\n{PROSE}"),
        (f"<h1>Head</h1><p>{PROSE}</p><h2>Comments</h2><p>{PROSE}</p><h2>More</h2><p>{PROSE}</p>", f"Head\n\n{PROSE}\n\nMore\n\n{PROSE}"),
        ("", ""),
        (None, ""),
        ("<p" * 50_000, None),
        ("<button>" * 50_000, None),
    ],
)
def test_main_text(page, text):
    assert text is None or main_text(page) == text
    main_text(page)


def test_every_participant_gets_the_dialogue(spark):
    # An invented dialogue.
    rows = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi<|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, None, "?"), (2, 0, "system", "x")]
    got = {r["speaker"]: r for r in perspectives.rotated(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {"ann", "bob"}
    text = got["ann"]["text"]
    assert text == (
        "<|im_start|>system\nRules<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=unknown\n?<|im_end|>\n"
    )
    assert [text[m["start"] : m["end"]] for m in got["ann"]["mask"]] == ["Hi<|im_end|>\n"]
    assert [got["bob"]["text"][m["start"] : m["end"]] for m in got["bob"]["mask"]] == ["<|im_end|>\n"]


def test_long_dialogues_keep_their_system_message(spark):
    # An invented dialogue: ten numbered turns, then seven without a number.
    rows = [(1, 0, "system", "Rules", "x")] + [(1, i, "ab"[i % 2], f"t{i}", "x") for i in range(1, 10)] + [(2, None, "a", f"n{i}", "x") for i in range(7)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, speaker string")
    got = [r for r in perspectives.rotated(frame, part_turns=4).orderBy("part", "piece").collect() if r["speaker"] == "a"]
    first, second = ([r for r in got if r["conv_id"] == k] for k in (1, 2))
    assert [r["n_turns"] for r in first] == [4, 5, 3] and [r["n_turns"] for r in second] == [4, 3]
    assert all(r["text"].startswith("<|im_start|>system\nRules<|im_end|>\n") for r in first)
    said = [r["text"][m["start"] : m["end"]] for r in first for m in r["mask"]]
    assert said == [f"t{i}<|im_end|>\n" for i in (2, 4, 6, 8)]
    assert perspectives.rotated(frame.limit(0)).collect() == []


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 300)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((900, 12)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:160] = vectors[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 12), (940, [float("nan")] * 12), (960, [])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect()
    hits = 0
    for query in range(0, 900, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        expected = np.lexsort((np.arange(900), -scores.round(9)))[:10].tolist()
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len({r["vec_id"] for r in own} & set(expected))
    assert hits >= 0.9 * 450 and len(found) == 450


def test_likeness_estimates_shared_runs(spark):
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(800)]
    pairs = [(" ".join(words), " ".join(words[:k] + words[:0:-1][: 800 - k])) for k in (0, 200, 400, 800)]
    pairs += [("One two", " one\ttwo "), ("", None), ("", "word"), ("a b c", "a b d")]

    def runs(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else {None}

    a, b = fingerprints.low_bits(F.col("a")), fingerprints.low_bits(F.col("b"))
    frame = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fingerprints.likeness(a, b).alias("near"), fingerprints.packed(a).alias("print"))
    for r in frame.collect():
        x, y = runs(r["a"]), runs(r["b"])
        assert r["near"] == pytest.approx(len(x & y) / len(x | y), abs=0.12)
        assert len(r["print"]) == 2 * fingerprints.BINS
