"""Words of Arrow text columns, as flat arrays that NumPy can work on.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text (or list items), so memory does not follow row length."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        sizes = pc.fill_null(length(batch[column]), 0)
        part = np.cumsum(np.asarray(sizes, dtype=np.int64)) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.take(pa.array(np.arange(start, end)))


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and per text the position of its first word (one more entry at the end).

    ``lower`` changes A-Z only.
    """
    if texts.offset:  # some string functions misread arrays that start inside a buffer
        texts = texts.take(pa.array(np.arange(len(texts))))
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    full = np.asarray(pc.binary_length(values)) > 0
    before = np.concatenate([[0], np.cumsum(full)])
    return values.filter(pa.array(full)), before[offsets - offsets[0]]


def word_codes(words: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Each word as its index in the list of distinct words."""
    if not len(words):
        return np.empty(0, np.int64), []
    coded = words.dictionary_encode()
    return np.asarray(coded.indices).astype(np.int64), coded.dictionary.to_pylist()


def sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts``; an empty run gives 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[starts[1:]] - total[starts[:-1]]
