"""Document fingerprints that estimate how much of their wording two texts share.

One-permutation MinHash: every run of five words is hashed once, the hash picks one of ``BINS``
bins, and each bin keeps its smallest hash.  An empty bin borrows from bins that its own number picks at
random, so texts with the same filled bins borrow alike (optimal densification).  Only the low
``BITS`` bits of each bin are stored; two unrelated texts agree in one of ``2**BITS`` bins by
chance, which ``likeness`` corrects for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
BITS = 8
# Random bins that an empty bin tries before it goes through all filled ones.
TRIES = 6
_SHIFT = 64 - BIN_BITS
_LAST = (1 << _SHIFT) - 1  # the largest hash within a bin, which marks it as empty


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run."""

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE_WORDS))))

    return _once(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _smallest_by_bin(hashes: Column) -> Column:
    """One hash per bin, in order of bins.  A marker in each bin makes sure that none is missing."""
    half = BINS // 2
    markers = F.array(*(F.lit((b << _SHIFT) | _LAST).cast("long") for b in range(-half, half)))

    def first_of_bin(ordered: Column) -> Column:
        def leads(x: Column, i: Column) -> Column:
            return (i == 0) | (F.shiftright(x, _SHIFT) != F.shiftright(F.get(ordered, i - 1), _SHIFT))

        return F.filter(ordered, leads)

    return _once(F.sort_array(F.concat(hashes, markers)), first_of_bin)


def _densified(bins: Column) -> Column:
    def filled(x: Column) -> Column:
        return x.bitwiseAND(F.lit(_LAST)) != _LAST

    def borrowed(j: Column) -> Column:
        def attempt(t: int) -> Column:
            other = F.get(bins, F.xxhash64(j, F.lit(t)).bitwiseAND(F.lit(BINS - 1)).cast("int"))
            return _once(other, lambda x: F.when(filled(x), x))

        choices = F.transform(F.filter(bins, filled), lambda x: F.struct(F.xxhash64(j, F.shiftright(x, _SHIFT)).alias("turn"), x.alias("hash")))
        return F.coalesce(*map(attempt, range(TRIES)), F.array_min(choices)["hash"], F.xxhash64(F.lit("empty"), j))

    return F.transform(bins, lambda x, j: F.when(filled(x), x).otherwise(borrowed(j)))


def low_bits(text: Column) -> Column:
    """The fingerprint of a text as an array of ``BINS`` small integers.

    Case and the kind of white space don't matter.  All null, empty and blank texts are alike, and unlike any other.
    """
    plain = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    words = _once(plain, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")))
    hashes = _once(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(_shingles(w)))
    dense = _once(_smallest_by_bin(hashes), _densified)
    return F.transform(dense, lambda x: x.bitwiseAND(F.lit((1 << BITS) - 1)).cast("int"))


def packed(bits: Column) -> Column:
    """A fingerprint as hexadecimal digits, two for each bin."""
    return F.array_join(F.transform(bits, lambda x: F.substring(F.hex(x + 256), 2, 2)), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of runs of words that two texts have in common (Jaccard), from their ``low_bits``."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e)) / BINS
    chance = 1 / (1 << BITS)
    return F.greatest((same - chance) / (1 - chance), F.lit(0.0))
