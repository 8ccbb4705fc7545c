"""Toxicity, licence notices and the language model on small invented texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playledger.llm import licenses, toxicity
from playledger.llm.words import slices, split_words


def sentences(rng: random.Random, n: int, longest: int = 3) -> str:
    return " ".join("".join(rng.choices(["ta", "ri", "mo", "len", "so", "ki"], k=rng.randrange(1, longest + 1))) for _ in range(n))


def test_words_of_sliced_batches():
    texts = [f"A{i} b\x0bC  d" for i in range(50)] + [None, ""]
    batch = pa.RecordBatch.from_pydict({"t": texts})
    parts = [split_words(b["t"]) for b in slices([batch.slice(3)], "t", 60)]
    assert [w for words, _ in parts for w in words.to_pylist()] == [w for i in range(3, 50) for w in (f"a{i}", "b", "c", "d")]
    assert split_words(batch["t"].slice(49))[1].tolist() == [0, 4, 4, 4]


def test_held_out_insults_are_found(spark):
    rng = random.Random(4)
    insults = ["grubwuz", "fexhund", "dwopzak"]  # invented insults
    rows = []
    for i in range(600):
        words = sentences(rng, 40).split()
        if i % 4 == 0:
            for insult in rng.sample(insults, 2):
                words.insert(rng.randrange(40), insult + rng.choice(["", "a", "en", "!"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    scored = {r["doc_id"]: r["toxicity score"] for r in toxicity.score(frame, model).collect()}
    wrong = [i for i, _, toxic in rows if i % 5 == 0 and (scored[i] >= 0.5) != bool(toxic)]
    assert len(wrong) <= 2
    odd = ["g r u b w u z", "gr.ub-wuz", "GRUBWUZ", "", None, " ", "tari " * 30_000]
    assert (model.scores(pa.array(odd)) >= 0.5).tolist() == [True] * 3 + [False] * 4


def test_without_labels_nothing_is_toxic(spark):
    frame = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int")
    model = toxicity.train(frame, labels, F.lit(True))
    assert all(r["toxicity score"] < 0.5 for r in toxicity.score(frame, model).collect())


def test_license_notices(spark):
    rng = random.Random(1)
    texts = ["\n".join(sentences(rng, 12) for _ in range(5)) for _ in range(80)]
    texts[3] += "\nReleased under the MIT License."
    texts[5] = "This work is licensed under the GNU General Public License, version 3.\n" + texts[5]
    texts[7] += "\nPermission to park here needs a license plate."
    texts += ["", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(n["paragraph"], n["family"]) for n in r["notices"]] for r in licenses.notices(frame, licenses.train(frame)).collect()}
    assert found == {i: [] for i in range(82)} | {3: [(5, "MIT")], 5: [(0, "GPL")]}


def test_short_license_notices(spark):
    rng = random.Random(1)
    short = {"Licensed under MIT": "MIT", "Licensed under BSD.": "BSD", "Released under the GPLv3": "GPL", "Licensed under the Apache 2.0": "Apache", "Dedicated to the public domain": "CC0"}
    ordinary = spark.createDataFrame([(i, sentences(rng, 12)) for i in range(400)], "doc_id long, text string")
    frame = spark.createDataFrame([(i, f"\n{notice}") for i, notice in enumerate(short)], "doc_id long, text string")
    found = {r["doc_id"]: [(n["paragraph"], n["family"]) for n in r["notices"]] for r in licenses.notices(frame, licenses.train(ordinary)).collect()}
    assert found == {i: [(1, family)] for i, family in enumerate(short.values())}
    assert licenses.train(ordinary).threshold == licenses.train(ordinary.repartition(3).orderBy(F.desc("doc_id"))).threshold
    assert licenses.template_likeness("The album was released under the name of the band.", licenses.FAMILIES) == 0


def test_license_families_and_unknown_licenses():
    rng = random.Random(5)
    model = licenses.fit([sentences(rng, 12) for _ in range(2000)])
    notices = {
        "Licensed under the Eclipse Public License 2.0": "EPL",
        "SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL",
        "License: Apache-2.0": "Apache",
        "License: BSD-3-Clause": "BSD",
        "Text is available under CC BY-SA 3.0": "CC-BY-SA",
        "This page is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL",
        "Licensed under the GNU General Public License, version 2": "GPL",
        "Released under the AGPLv3.": "AGPL",
        "Licensed under the ISC License": "ISC",
        # Invented licences.
        "Licensed under the Walrus Public License 2.0": None,
        "License: Frobnicate-1.1": None,
        "Released under the QPLX license": None,
    }
    found = {}
    for text, chance in zip(notices, model.probabilities(list(notices))):
        family = licenses.FAMILIES[chance[:-1].argmax()]
        counts = chance[:-1].sum() >= model.threshold and licenses.template_likeness(text, [family]) >= licenses.CONFIRMED
        found[text] = family if counts else None
    assert found == notices
