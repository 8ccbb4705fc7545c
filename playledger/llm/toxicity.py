"""Toxic documents, found by a string-kernel support vector machine.

Two strings are alike when they share subsequences of three or four letters, and the more so the fewer gaps
these have.  Inflected, misspelt or interrupted insults ("mo-ron", "m.o.r.o.n") therefore stay close to the plain
word.  The machine compares each string with a bounded set of landmarks (Nyström's method) and learns
from labelled texts which likeness matters.  A label belongs to a whole text, of which most words
are harmless: training alternates between guessing the insults of toxic texts and learning from the guess.

The kernel is an inner product, so the trained machine folds into one weight per subsequence.
Scoring a corpus then needs no comparison with the landmarks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.llm.words import slices, split_words, word_codes

# Labelled texts to learn from, at most: toxic and clean ones.
SAMPLE = (1200, 2400)
LANDMARKS = 384
GAP_DECAY = 0.6
# Where the further letters of a subsequence lie after its first: three letters within five
# places, or four letters with at most one gap.
PATTERNS = [*combinations(range(1, 5), 2), (1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)]
FEATURE_BITS = 17
EDGES = ".,;:!?\"'()[]{}…«»“”"


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words without punctuation around them, and for each the row of its text.

    Three or more single letters in a row ("i d i o t") also count as one word.
    """
    words, starts = split_words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    words = pc.utf8_trim(words, EDGES)
    single = np.flatnonzero(np.asarray(pc.utf8_length(words)) == 1)
    if len(single) > 2:
        cuts = np.flatnonzero((np.diff(single) != 1) | (np.diff(row[single]) != 0)) + 1
        runs = [r for r in np.split(single, cuts) if len(r) > 2]
        joined = ["".join(words.slice(r[0], len(r)).to_pylist()) for r in runs]
        words = pa.concat_arrays([words, pa.array(joined, words.type)])
        row = np.concatenate([row, row[[r[0] for r in runs]]]) if runs else row
    return words, row


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed subsequences of each word: feature, word and weight, scaled to unit length.

    Word starts and ends count as letters.  Each letter skipped multiplies the weight by ``GAP_DECAY``.
    """
    letters = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letters.astype(np.uint64)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    features, owners, weights = [], [], []
    for places in PATTERNS:
        last = places[-1]
        at = np.flatnonzero(word[:-last] == word[last:])
        mixed = letters[at] + np.uint64(len(places))
        for place in places:
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
            mixed += letters[at + place]
        mixed *= np.uint64(0x94D049BB133111EB)
        features.append((mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
        owners.append(word[at])
        weights.append(np.full(len(at), GAP_DECAY ** (last - len(places)), np.float32))
    feature, owner, weight = map(np.concatenate, (features, owners, weights))
    norm = np.sqrt(np.bincount(owner, weight * weight, minlength=len(words)))
    return feature, owner, weight / np.maximum(norm, 1e-9)[owner].astype(np.float32)


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, weights: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear support vector machine by damped Newton steps from ``weights``; ``y`` is 1 or -1."""

    def loss(w: np.ndarray) -> float:
        return ridge * (w @ w) + cost @ np.maximum(1 - y * (x @ w), 0) ** 2

    now = loss(weights)
    for _ in range(20):
        inside = y * (x @ weights) < 1
        scaled = x[inside] * cost[inside, None]
        aim = np.linalg.solve(scaled.T @ x[inside] + ridge * np.eye(x.shape[1]), scaled.T @ y[inside])
        tries = ((loss(w), w) for w in (weights + part * (aim - weights) for part in (1, 0.5, 0.25, 0.1, 0.03)))
        then, better = next((t for t in tries if t[0] < now), (now, weights))
        if now - then <= 1e-4 * now:
            return better
        now, weights = then, better
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per hashed subsequence; a text's score is that of its worst word, scaled to 0..1."""

    weights: np.ndarray
    middle: float
    slope: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        scores = [np.zeros(0)]
        for start in range(0, len(words), 20_000):
            part = words[start : start + 20_000]
            feature, owner, weight = _subsequences(part)
            scores.append(np.bincount(owner, weight * self.weights[feature], minlength=len(part)))
        return np.concatenate(scores)

    def worst_words(self, texts: pa.Array) -> np.ndarray:
        words, row = _units(texts)
        codes, distinct = word_codes(words)
        scores = self.word_scores(distinct)
        # A word with signs inside also counts as its letters alone.
        broken = [i for i, w in enumerate(distinct) if not w.isalnum()]
        letters = ["".join(filter(str.isalnum, distinct[i])) for i in broken]
        scores[broken] = np.maximum(scores[broken], self.word_scores(letters))
        worst = np.zeros(len(texts))
        np.maximum.at(worst, row, scores[codes])
        return worst

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (self.worst_words(texts) - self.middle)))


def _fit_words(words: list[str], code: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Subsequence weights from the words of all texts in order, each with its text's label.

    A word counts once for each word that it follows, so copies of a text add nothing.
    """
    follows = np.unique((np.concatenate([[0], code[:-1]]) * len(words) + code) * 2 + toxic)
    in_toxic = np.bincount(follows // 2 % len(words), follows % 2, minlength=len(words))
    in_clean = np.bincount(follows // 2 % len(words), 1 - follows % 2, minlength=len(words))
    rates = in_toxic / in_toxic.sum(), in_clean / in_clean.sum()
    suspicion = (rates[0] - rates[1]) / np.sqrt((in_toxic + in_clean + 3) / len(follows))
    order = np.argsort(-suspicion, kind="stable")
    common = np.argsort(-in_clean, kind="stable")
    marks = np.unique(np.concatenate([order[: LANDMARKS * 2 // 3], common[: LANDMARKS // 3]]))

    feature, owner, weight = _subsequences([words[i] for i in marks])
    used, place = np.unique(feature, return_inverse=True)
    landmarks = np.zeros((len(used) + 1, len(marks)), np.float32)  # the last row stands for all other features
    np.add.at(landmarks, (place, owner), weight)
    row_of = np.full(1 << FEATURE_BITS, len(used), np.int32)
    row_of[used] = np.arange(len(used))
    values, vectors = np.linalg.eigh(landmarks.T @ landmarks)
    useful = values > 1e-3 * values.max()
    project = landmarks @ (vectors[:, useful] / np.sqrt(values[useful])).astype(np.float32)

    def coordinates(chosen: np.ndarray) -> np.ndarray:
        rows = []
        for part in np.array_split(chosen, len(chosen) // 500 + 1):
            feature, owner, weight = _subsequences([words[i] for i in part])
            place = np.argsort(owner, kind="stable")
            starts = np.searchsorted(owner[place], np.arange(len(part)))
            rows.append(np.add.reduceat(project[row_of[feature[place]]] * weight[place, None], starts, axis=0))
        return np.concatenate(rows)

    harmless = np.flatnonzero(in_clean > 0)
    insults = np.flatnonzero((in_clean == 0) & (in_toxic >= 3))
    if len(insults) < 5:
        insults = order[in_clean[order] == 0][:20]
    suspects = np.flatnonzero((in_clean == 0) & (in_toxic > 0))
    # Negative words to start with; those the machine gets wrong are added as it learns.
    by_count = harmless[np.argsort(-in_clean[harmless], kind="stable")]
    negatives = np.union1d(by_count[:2000], by_count[:: len(by_count) // 6000 + 1])
    learned, folded = np.zeros(project.shape[1] + 1), np.zeros(1 << FEATURE_BITS)
    for _ in range(5):
        if not len(insults) or not len(negatives):
            break
        chosen = np.concatenate([insults, negatives])
        x = np.column_stack([coordinates(chosen), np.ones(len(chosen), np.float32)]).astype(np.float64)
        y = np.repeat([1.0, -1.0], [len(insults), len(negatives)])
        seen = np.sqrt(np.where(y > 0, in_toxic[chosen], in_clean[chosen]))
        balance = seen[y < 0].sum() / seen[y > 0].sum()
        learned = _squared_hinge(x, y, seen * np.where(y > 0, min(balance, 10.0), 1.0), learned)
        folded = (project @ learned[:-1])[row_of]
        score = ToxicityModel(folded, 0, 1).word_scores(words) + learned[-1]
        wrong = harmless[score[harmless] > -0.8]
        negatives = np.union1d(negatives, wrong[np.argsort(-score[wrong], kind="stable")][:4000])
        insults = suspects[score[suspects] > np.where(in_toxic[suspects] >= 3, 0.0, 0.6)]
    return folded


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Learn from labelled texts; a quarter of them is kept back to place the threshold.

    Without both labels the model calls every text clean.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS), 1.0, 8.0)
    words, row = _units(texts)
    code, distinct = word_codes(words)
    apart = np.zeros(len(toxic), bool)
    for label in (0, 1):
        apart[np.flatnonzero(toxic == label)[3::4]] = True
    learn = ~apart[row]
    weights = _fit_words(distinct, code[learn], toxic[row[learn]])
    worst = ToxicityModel(weights, 0, 1).worst_words(texts)
    # The threshold that mislabels fewest texts, in the middle of the gap that it lies in.
    order = np.argsort(worst)
    places = np.where(apart, 1.0, 0.25)[order]
    errors = np.cumsum(places * toxic[order]) - np.cumsum(places * (1 - toxic[order]))
    best = np.flatnonzero(errors == errors.min())
    cut = best[len(best) // 2]
    middle = (worst[order][cut] + worst[order][min(cut + 1, len(order) - 1)]) / 2
    return ToxicityModel(weights, float(middle), 4.0)


def train(documents: DataFrame, labels: DataFrame, eligible: Column, sample: tuple[int, int] = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` toxic and clean documents among the ``eligible`` rows of ``labels``.

    The sample is chosen by a hash of ``doc_id``.  Rows without a label are left out.
    """
    known = labels.where(eligible & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for v, n in ((1, sample[0]), (0, sample[1]))]
    chosen = F.broadcast(picked[0].union(picked[1]))  # at most sum(sample) rows
    rows = documents.select("doc_id", "text").join(chosen, "doc_id")
    words = F.array_join(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")), " ")
    found = rows.groupBy("doc_id", "toxic").agg(F.max(words).alias("text")).orderBy("doc_id").toArrow()
    return fit(found["text"].combine_chunks(), found["toxic"].to_numpy())


def score(documents: DataFrame, model: ToxicityModel, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``documents`` (by default ``doc_id``) with the ``score`` of its whole ``text``, from 0 to 1.

    A null text counts as empty and scores close to 0.
    """
    columns = ["doc_id"] if columns is None else columns
    chosen = documents.select(*columns, F.col("text").alias("scored text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "scored text"):
            scores = pa.array(shared.value.scores(batch["scored text"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names)

    fields = [*chosen.schema.fields[:-1], T.StructField("toxicity score", T.DoubleType())]
    names = [f.name for f in fields]
    return chosen.mapInArrow(run, T.StructType(fields))
