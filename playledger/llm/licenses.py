"""Licence notices in documents, by family.

A logistic regression over hashed runs of one to three words classifies each paragraph (line).  It is
trained on the notices below, with words dropped, added and run together with ordinary text.  The class of
no known licence has paragraphs of the corpus itself, drawn by a hash over all documents, and
notices of invented licences.  The probability from which a notice counts is set on paragraphs kept back
from training.  A template of the predicted family must confirm it: the notice has most of the template's
words and all of its names.  A licence of none of these families is not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.words import slices, split_words, sum_runs, word_codes

# Usual notices of each licence family.  "license-tag" stands for "License:" and "SPDX-License-Identifier:".
TEMPLATES = {
    "MIT": [
        "released under the MIT license",
        "licensed under the MIT license",
        "license-tag MIT",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ],
    "Apache": [
        "licensed under the Apache license version 2.0",
        "license-tag Apache",
        "you may not use this file except in compliance with the license",
    ],
    "GPL": [
        "licensed under the GNU general public license version 3",
        "redistribute it and/or modify it under the terms of the GNU general public license",
        "released under the GPL",
        "license-tag GPL",
    ],
    "LGPL": ["licensed under the GNU Lesser general public license version 3", "released under the LGPL", "license-tag LGPL"],
    "AGPL": ["licensed under the GNU Affero general public license version 3", "released under the AGPL", "license-tag AGPL"],
    "BSD": [
        "licensed under the BSD license",
        "license-tag BSD",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ],
    "MPL": ["subject to the terms of the Mozilla public license version 2.0", "licensed under the Mozilla public license", "released under the MPL", "license-tag MPL"],
    "EPL": ["licensed under the Eclipse public license version 2.0", "released under the EPL", "license-tag EPL"],
    "ISC": ["licensed under the ISC license", "license-tag ISC"],
    "Boost": ["distributed under the Boost software license version 1.0", "license-tag BSL"],
    "Unlicense": ["this is free and unencumbered software released into the public domain", "released under the Unlicense", "license-tag Unlicense"],
    "CC-BY": ["licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 international license", "license-tag CC BY"],
    "CC-BY-SA": ["licensed under CC BY SA 4.0", "licensed under a Creative Commons Attribution ShareAlike license", "license-tag CC BY SA"],
    "CC-BY-NC": ["licensed under CC BY NC 4.0", "licensed under a Creative Commons Attribution NonCommercial license", "license-tag CC BY NC"],
    "CC-BY-ND": ["licensed under CC BY ND 4.0", "licensed under a Creative Commons Attribution NoDerivatives license", "license-tag CC BY ND"],
    "CC0": ["dedicated to the public domain", "dedicated to the public domain under CC0 1.0", "released under CC0", "license-tag CC0"],
}
FAMILIES = list(TEMPLATES)
FEATURES = 1 << 16
VARIANTS = 150  # training paragraphs made from each template
SAMPLE_DOCUMENTS = 800  # whose paragraphs stand for ordinary text
PASSAGE = 500  # characters of one paragraph that are learned from
FALSE_ALARMS = 0.001
CONFIRMED = 0.6  # share of a template's words
# Words that name no licence, however many of them a paragraph has.
FRAME = frozenset("a any by in is license licensed of or released terms the this to under version with license-tag".split())


_TAG = re.compile(r"\b(?:spdx-)?licen[cs]e(?:-identifier)?:")
_VERSIONED = re.compile(r"^([al]?gpl|mpl|epl)v?\d?$")


def _plain(paragraph: str) -> list[str]:
    """Words in lower case, with hyphenated ones apart; names such as GPLv3 lose their version."""
    text = paragraph.lower()
    if "-" in text or ":" in text:
        text = _TAG.sub(" license_tag ", text).replace("non-commercial", "noncommercial").replace("share-alike", "sharealike")
        text = text.replace("no-derivatives", "noderivatives").replace("license-tag", "license_tag")
    words = re.findall(r"license_tag|[^\W\d_]+\d?", text)
    return ["license-tag" if w == "license_tag" else _VERSIONED.sub(r"\1", w) if "pl" in w else w for w in words]


def _features(paragraph: str) -> np.ndarray:
    words = _plain(paragraph)
    runs = {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
    return np.fromiter((xxhash.xxh32_intdigest(r) % FEATURES for r in sorted(runs)), np.int64)


@dataclass(frozen=True)
class LicenseModel:
    """Weights by feature and family, the last column for no licence, and the probability of any licence from which one counts."""

    weights: np.ndarray
    offsets: np.ndarray
    threshold: float

    def probabilities(self, paragraphs: list[str]) -> np.ndarray:
        found = [_features(p) for p in paragraphs]
        starts = np.concatenate([[0], np.cumsum([len(f) for f in found], dtype=np.int64)])
        return _softmax(sum_runs(self.weights[np.concatenate([*found, np.empty(0, np.int64)])], starts) + self.offsets)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


_TEMPLATE_WORDS = {family: [set(_plain(t)) for t in templates] for family, templates in TEMPLATES.items()}
# Words with a capital letter name the licence.
_TEMPLATE_NAMES = {family: [set(_plain(" ".join(re.findall(r"\b[A-Z]\w*", t)))) for t in templates] for family, templates in TEMPLATES.items()}


def template_likeness(paragraph: str, families: Iterable[str]) -> float:
    """Largest share of the distinct words of one of the families' templates that the paragraph has, if it has all names in it."""
    words = set(_plain(paragraph))
    templates = ((t, names) for f in families for t, names in zip(_TEMPLATE_WORDS[f], _TEMPLATE_NAMES[f]))
    return max(len(words & t) / len(t) if names <= words and words & t - FRAME else 0.0 for t, names in templates)


_PLACES = {w: i for i, w in enumerate(sorted(set().union(*(t for ts in _TEMPLATE_WORDS.values() for t in ts))))}


def _bits(words: Iterable[str]) -> list[int]:
    """The template words among ``words``, as bits of 64-bit numbers."""
    bits = sum(1 << place for place in {_PLACES[w] for w in words if w in _PLACES})
    return [bits >> k & (1 << 64) - 1 for k in range(0, len(_PLACES), 64)]


def _confirmable(codes: np.ndarray, distinct: list[str], starts: np.ndarray) -> np.ndarray:
    """Paragraphs, as runs of word ``codes``, that have enough words of any template to be confirmed."""
    filled = np.flatnonzero(np.diff(starts))
    if not len(filled):
        return filled
    bits = np.array([_bits(_plain(w)) for w in distinct], np.uint64)
    held = np.bitwise_or.reduceat(bits[codes], starts[filled], axis=0)
    enough = np.zeros(len(filled), bool)
    for template in (t for ts in _TEMPLATE_WORDS.values() for t in ts):
        enough |= np.bitwise_count(held & np.array(_bits(template), np.uint64)).sum(axis=1) / len(template) >= CONFIRMED
    return filled[enough]


def fit(ordinary: list[str], seed: int = 0) -> LicenseModel:
    """Train on variants of the templates against ``ordinary`` paragraphs."""
    rng = np.random.default_rng(seed)
    ordinary = [p for p in ordinary if template_likeness(p, FAMILIES) < CONFIRMED] or ["ordinary text"]
    order = rng.permutation(len(ordinary))
    # The paragraphs set apart must not lend their words to a notice either.
    apart, ordinary = ([ordinary[i] for i in part] for part in (order[: len(order) // 4], order[len(order) // 4 :]))
    paragraphs, classes = list(ordinary), [len(FAMILIES)] * len(ordinary)
    unknown: list[str] = []
    for family, templates in TEMPLATES.items():
        for template in templates:
            for _ in range(VARIANTS):
                words = [w for w in template.split() if w[0].isupper() or rng.random() > 0.25]
                near = ordinary[rng.integers(len(ordinary))].split()
                start = rng.integers(len(near)) if near else 0
                around = near[start : start + rng.integers(8) * rng.integers(2)]  # half of the notices stand alone
                paragraphs.append(" ".join([*around, *words] if rng.random() < 0.5 else [*words, *around]))
                classes.append(FAMILIES.index(family))
                if rng.random() < 0.25 and (names := re.findall(r"\b[A-Z]\w*", template)):
                    # The same notice of a licence that does not exist.
                    other = around[:1] or ["unheard"]
                    unknown.append(" ".join(other[0] if w in names else w for w in words))
    paragraphs += unknown
    classes += [len(FAMILIES)] * len(unknown)
    found = [_features(p) for p in paragraphs]
    feature = np.concatenate(found)
    starts = np.concatenate([[0], np.cumsum([len(f) for f in found])])
    row = np.repeat(np.arange(len(paragraphs)), np.diff(starts))
    truth = np.eye(len(FAMILIES) + 1)[np.array(classes)]
    # Each family weighs the same, and the class of no known licence as much as all of them.
    weight = np.append(np.ones(len(FAMILIES)), len(FAMILIES)) / (truth.sum(axis=0) + 1)
    balance = weight[truth.argmax(axis=1)][:, None]
    weights, offsets = np.zeros((FEATURES, truth.shape[1])), np.zeros(truth.shape[1])
    used, place = np.unique(feature, return_inverse=True)
    own, speed = np.zeros((len(used), truth.shape[1])), np.full((len(used), 1), 1e-8)
    for _ in range(80):
        error = (_softmax(sum_runs(own[place], starts) + offsets) - truth) * balance
        slope = np.stack([np.bincount(place, error[row, k], len(used)) for k in range(truth.shape[1])], axis=1)
        speed += (slope**2).max(axis=1, keepdims=True)
        own -= 0.5 * slope / np.sqrt(speed)
        own = np.sign(own) * np.maximum(np.abs(own) - 0.002, 0)  # keeps the weights sparse
        offsets -= error.sum(axis=0)
    weights[used] = own
    model = LicenseModel(weights.astype(np.float32), offsets, 0.5)
    alarms = np.sort(model.probabilities(apart)[:, :-1].sum(axis=1))
    threshold = alarms[int(len(alarms) * (1 - FALSE_ALARMS))] if len(alarms) else 0.5
    return LicenseModel(model.weights, offsets, float(max(threshold, 0.5)))


def train(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LicenseModel:
    """Fit with paragraphs of at most ``sample`` documents, ten from each.

    A hash chooses documents, paragraphs and the passages of long paragraphs, so each has the same chance wherever it
    stands, and the order of rows changes nothing.
    """
    chosen = documents.where("text IS NOT NULL").select("text", F.xxhash64("doc_id", "text").alias("draw")).orderBy("draw", "text").limit(sample)
    lines = F.filter(F.split("text", "\n"), lambda p: F.trim(p) != "")
    drawn = F.slice(F.array_sort(F.transform(lines, lambda p: F.struct(F.xxhash64("draw", p).alias("draw"), p.alias("line")))), 1, 10)

    def passage(row: Column) -> Column:
        start = F.pmod(row["draw"], F.greatest(F.length(row["line"]) - PASSAGE + 1, F.lit(1))).cast("int")
        return F.substring(row["line"], start + 1, F.lit(PASSAGE))

    rows = chosen.select(F.transform(drawn, passage).alias("lines"))
    return fit(sorted({p for r in rows.toArrow()["lines"].to_pylist() for p in r}))


def notices(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id`` and the licence ``notices`` of each document: paragraph number, family, probability and template likeness.

    Paragraphs are the lines of the whole text, numbered from 0.  A document without a notice, an empty
    and a null text have an empty list.  Repeated rows are all returned; other columns are not read.
    """
    chosen = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
            flat, owner = lines.flatten(), np.asarray(pc.list_parent_indices(lines))
            words, starts = split_words(flat)
            codes, distinct = word_codes(words)
            at = _confirmable(codes, distinct, starts)
            texts = flat.take(pa.array(at)).to_pylist()
            first = np.searchsorted(owner, np.arange(batch.num_rows))
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            chances = shared.value.probabilities(texts) if texts else []
            for line, text, chance in zip(at, texts, chances):
                if chance[:-1].sum() < shared.value.threshold:
                    continue
                best = int(chance[:-1].argmax())
                likeness = template_likeness(text, [FAMILIES[best]])
                if likeness >= CONFIRMED:
                    doc = owner[line]
                    found[doc].append({"paragraph": int(line - first[doc]), "family": FAMILIES[best], "probability": float(chance[best]), "likeness": likeness})
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "notices"])

    kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64())]))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {id_type}, notices array<struct<paragraph:int,family:string,probability:double,likeness:double>>")
