"""Which tokens of two tokenizers belong together, text by text and over a whole corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte, a group ends: the ids
between two such places say the same thing in both vocabularies.  The two tokens that end there are linked,
and how often a pair of ids is linked in the corpus tells which id stands for which.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.llm.storage import stored
from playledger.llm.words import slices, sum_runs

# Text aligned at once.  Its groups and links take about seven times as much.
SLICE_BYTES = 2 << 20
# Different words given to a tokenizer in one call.
RUN_BYTES = 4 << 10
# The fast encoder gives up on a million spaces in a row, so longer texts go through a slower one with equal results.
LONG_TEXT = 200_000
# How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where both tokenizers start a new token: at a single space between plain characters.
BREAK = re.compile(r"(?<=[!-~]) (?=[!-~])")
LINK = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])

Encode = Callable[[list[str]], list[list[int]]]


def _printed_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level(definition: str) -> tuple[Encode, list[bytes]]:
    """Encoder and token bytes of a byte-level BPE (the JSON text of a ``tokenizers`` file).

    The vocabulary must be numbered in the order of its merges, and texts are cut into words by ``WORDS``.  The
    text is encoded with a space before it; names of special tokens in a text are plain text.
    """
    codes = _printed_bytes()
    vocabulary = json.loads(definition)
    special = {token["content"] for token in vocabulary["added_tokens"]}
    ranks = {bytes(codes[c] for c in name): i for name, i in vocabulary["model"]["vocab"].items() if name not in special}
    encoding = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece

    @cache
    def careful() -> tokenizers.Tokenizer:
        """Takes tens of megabytes, so it is only built for the first long text."""
        tokenizer = tokenizers.Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(text: str) -> list[int]:
        if len(text) > LONG_TEXT:
            return careful().encode(text, add_special_tokens=False).ids
        return encoding.encode_ordinary(text)

    return lambda texts: [encode(" " + text) for text in texts], pieces


def sentence_pieces(model: bytes) -> tuple[Encode, list[bytes]]:
    """Encoder and token bytes of a SentencePiece model, which puts a space before the text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def piece(i: int) -> bytes:
        name = processor.id_to_piece(i)
        return bytes([int(re.fullmatch("<0x(..)>", name)[1], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()

    return lambda texts: processor.encode(texts, num_threads=1), [piece(i) for i in range(processor.get_piece_size())]


def shared_ends(a: Iterable[int], b: Iterable[int]) -> tuple[list[int], list[int]]:
    """Positions of the tokens that end together in ``a`` and ``b``, given every token's length."""
    end_a, end_b = (np.cumsum(np.asarray(lengths, np.int64)) for lengths in (a, b))
    _, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
    return at_a.tolist(), at_b.tolist()


class GroupWriter:
    """Writes token groups as ``a1,a2|b1;a3|b2``; each id's text is made once, with the mark that follows it."""

    def __init__(self, size_a: int, size_b: int):
        self.size_a, self.size_b = size_a, size_b
        marked = ((size_a, ","), (size_a, "|"), (size_b, ","), (size_b, ";"))
        self.texts = pa.array([f"{i}{mark}" for size, mark in marked for i in range(size)], pa.large_string())

    def write(self, a: Iterable[int], b: Iterable[int], lasts_a: list[int], lasts_b: list[int]) -> str:
        """All groups, each up to the next of the positions in ``lasts_a`` and ``lasts_b``."""
        a, b, lasts_a, lasts_b = (np.array(x, np.int64) for x in (a, b, lasts_a, lasts_b))
        if not len(lasts_a):
            return ""
        sizes_a, sizes_b = np.diff(lasts_a, prepend=-1), np.diff(lasts_b, prepend=-1)
        b += 2 * self.size_a
        a[lasts_a] += self.size_a
        b[lasts_b] += self.size_b
        written = np.empty(len(a) + len(b), np.int64)
        # A token comes after those of its own side and the groups that the other side has finished by then.
        written[np.arange(len(a)) + np.repeat(lasts_b + 1 - sizes_b, sizes_a)] = a
        written[np.arange(len(b)) + np.repeat(lasts_a + 1, sizes_b)] = b
        return str(self.texts.take(pa.array(written)).buffers()[2], "ascii")[:-1]


def cut(texts: pa.Array, breaks: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Texts, each with a space before it, as units that both tokenizers can encode by themselves.

    A unit starts with the text or, with ``breaks``, as ``BREAK`` says.  Also gives the place of every text's
    first unit (one more entry at the end).
    """
    empty, space = (pa.scalar(t, pa.large_string()) for t in ("", " "))
    spaced = pc.binary_join_element_wise(empty, pc.fill_null(texts.cast(pa.large_string()), empty), space)
    edges = np.frombuffer(spaced.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)[: edges[-1]]
    first = np.zeros(len(data), bool)
    if breaks:
        plain = (data >= ord("!")) & (data <= ord("~"))
        first[1:-1] = plain[:-2] & (data[1:-1] == ord(" ")) & plain[2:]
    first[edges[:-1]] = True
    starts = np.append(np.flatnonzero(first), len(data))
    units = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), spaced.buffers()[2]])
    return units, np.searchsorted(starts, edges)


def encoded(units: pa.Array, encode_a: Encode, encode_b: Encode, pieces_b: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all ``units`` on both sides, and which units have any.

    Units that may follow each other in a text are encoded together.  Where that does not give back their bytes,
    halves are tried, down to the units that are to blame.
    """
    starts = np.frombuffer(units.buffers()[1], np.int64)[: len(units) + 1]
    data = units.buffers()[2].to_pybytes()[: starts[-1]]
    codes = np.frombuffer(data, np.uint8)
    plain = (codes >= ord("!")) & (codes <= ord("~"))
    inner = starts[1:-1]
    apart = ~(plain[inner - 1] & plain[np.minimum(inner + 1, len(codes) - 1)])
    runs = [0, *(np.flatnonzero(apart | (np.diff(starts[:-1] // RUN_BYTES) > 0)) + 1).tolist(), len(units)]
    left = list(zip(runs, runs[1:]))[::-1]
    ids_a, ids_b, known = [], [], np.ones(len(units), bool)
    while left:
        i, j = left.pop()
        text = data[starts[i] : starts[j]]
        rest = [text[1:].decode()]  # both encoders put the space there themselves
        (b,) = encode_b(rest)
        # The byte-level side has a token for every byte, so only the other one can change a text.
        if rest[0] and b"".join(map(pieces_b.__getitem__, b)) == text:
            ids_a.append(np.array(encode_a(rest)[0], np.int32))
            ids_b.append(np.array(b, np.int32))
        elif j - i > 1:
            left += [((i + j) // 2, j), (i, (i + j) // 2)]
        else:
            known[i] = False
    none = np.empty(0, np.int32)
    return np.concatenate([none, *ids_a]), np.concatenate([none, *ids_b]), known


class Aligner:
    """Aligns the tokens of a byte-level BPE and a SentencePiece model, given as the contents of their files."""

    def __init__(self, definition: str, model: bytes):
        self.encode_a, pieces_a = byte_level(definition)
        self.encode_b, self.pieces_b = sentence_pieces(model)
        self.length_a, self.length_b = (np.array(list(map(len, pieces))) for pieces in (pieces_a, self.pieces_b))
        self.groups = GroupWriter(len(pieces_a), len(self.pieces_b))
        self.breaks = not any(re.search(b"[^ ] ", piece) for piece in self.pieces_b)  # no piece goes on after a word's end

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Per text the numbers of tokens on both sides and of groups, the groups' text, and the links."""
        units, starts = cut(texts, self.breaks)
        # Most units are words that come again and again, so each different one is aligned once.
        units = units.dictionary_encode()
        codes, units = np.asarray(units.indices), units.dictionary
        a, b, known = encoded(units, self.encode_a, self.encode_b, self.pieces_b)
        lasts_a, lasts_b = shared_ends(self.length_a[a], self.length_b[b])

        # Every unit ends with a token of both sides, and so with a group.
        ends = np.cumsum(np.asarray(pc.binary_length(units)) * known)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        upto = np.stack([np.searchsorted(e, ends, "right") for e in (ends_a, ends_b, ends_a[lasts_a])], axis=1)
        sizes = np.diff(upto, axis=0, prepend=0)
        whole = sum_runs((~known[codes]).astype(np.int64), starts) == 0
        n_a, n_b, n_groups = (sum_runs(sizes[codes], starts) * whole[:, None]).T.copy()
        codes = codes[np.repeat(whole, np.diff(starts))]
        starts = np.append(0, np.cumsum(np.diff(starts) * whole))

        written = f"{self.groups.write(a, b, lasts_a, lasts_b)};".encode()
        marks = np.append(0, np.flatnonzero(np.frombuffer(written, np.uint8) == ord(";")) + 1)
        groups = _strings(np.append(0, marks[upto[:, 2]]), pa.py_buffer(written)).take(pa.array(codes))
        groups = _strings(np.frombuffer(groups.buffers()[1], np.int64)[starts], groups.buffers()[2])

        # Within a group only the last tokens of both sides end together.
        lengths = sizes[codes, 2]
        at = np.repeat(upto[codes, 2] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        pairs = pa.StructArray.from_arrays([pa.array(ids[lasts][at]) for ids, lasts in ((a, lasts_a), (b, lasts_b))], ["a", "b"])
        links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_groups)).astype(np.int32)), pairs)
        return [*map(pa.array, (n_a, n_b, n_groups)), pc.ascii_rtrim(groups, ";").cast(pa.string()), links]


def _strings(edges: np.ndarray, data: pa.Buffer) -> pa.Array:
    """The parts of ``data`` between consecutive ``edges``."""
    return pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), data])


def aligned(documents: DataFrame, byte_bpe: str, piece_model: str, columns: Iterable[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``columns`` of every document with its token groups and links.

    ``byte_bpe`` and ``piece_model`` are files of a byte-level BPE and a SentencePiece model, read on the
    driver only.  Adds ``n_a``, ``n_b`` (tokens), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2``: the ids of
    both sides, group by group) and ``links`` (the pairs of ids that end together).  A text that is null or
    empty, or that the pieces do not give back byte for byte, has no tokens, no groups and no links.
    """
    with open(byte_bpe, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model, "rb") as file:
        model = file.read()
    columns = list(columns)
    kept = documents.select(*[F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(columns)], F.col(f"`{text}`").alias("text"))
    names = kept.columns[:-1]
    added = [
        T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()),
        T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(LINK)),
    ]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        for batch in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], *aligner.align(batch["text"])], [*names, *[f.name for f in added]])

    schema = T.StructType([kept.schema[c] for c in names] + added)
    found = kept.mapInArrow(run, schema)
    return found.select(*[F.col(n).alias(c) for n, c in zip(names, columns)], *[f.name for f in added])


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked (``a``, ``b``, ``n``), and the ``highest`` count of its ``b``.

    Linked tokens end with the same bytes, so one is an ending of the other.  A token has no more endings than
    bytes, so the vocabularies alone bound the number of pairs, however large the corpus is.
    """
    counts = links.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("n"))
    return counts.withColumn("highest", F.max("n").over(Window.partitionBy("b")))


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """``alignments`` (with ``links``) without its links, but with what the corpus says about them.

    ``n_links`` counts a row's links, ``n_best`` those whose pair is the most frequent one of its ``b`` (ties
    included), and ``count_sum`` adds up the pairs' counts.  Rows may repeat; each is counted by itself.
    """
    rows = stored(alignments.withColumn("row number", F.monotonically_increasing_id()))
    counts = F.broadcast(stored(link_counts(rows)))  # bounded by the vocabularies
    links = rows.select("row number", F.inline("links")).join(counts, ["a", "b"])
    sums = links.groupBy("row number").agg(F.sum((F.col("n") == F.col("highest")).cast("long")).alias("n_best"), F.sum("n").alias("count_sum"))
    kept = rows.withColumn("n_links", F.size("links").cast("long")).drop("links")
    found = kept.join(sums, "row number", "left").drop("row number")
    return found.withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in ("n_best", "count_sum")})
