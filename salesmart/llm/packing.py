"""Packing tokenised documents into training sequences.

Documents are cut into pieces of at most one sequence. Pieces are packed largest
first by vector best-fit: a sequence has room for tokens, for documents and for
attention cost (the sum of squared piece lengths), and a piece goes where all three
suffice and the weighted norm of what is left is smallest.

Packing takes two rounds. First each task packs its own documents in blocks, so memory
is bounded by a block. That leaves a few sequences of each block with room. Only their
pieces are then shuffled and packed again, together with those of other tasks, so the
number of sequences hardly depends on how the input was split.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from salesmart.llm.words import text_of

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: Tokens that are packed together, about 64 MB of ids.
BLOCK_TOKENS = 16_000_000
#: Share of any capacity from which a sequence counts as full.
FULL = 0.99
_KNOWN_WORDS = 1_000_000
#: Words in lower case that every normalisation leaves as they are, perhaps with one stop or comma behind.
_PLAIN = re.compile("([a-zà-öø-ÿ]+)([.,]?)")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: itself if it is printable, else the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokens:
    """Token ids of texts, for byte-level tokenizers that lower the case, split at white space and drop it. Ids of words are remembered."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
        self.known: dict[str, bytes] = {"": b""}
        self._letters = _byte_letters()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words. Plain ones go straight to the merge rules, which is several times faster."""
        rest, merge = [], self.tokenizer.model.tokenize
        for word in words:
            if plain := _PLAIN.fullmatch(word.lower()):
                ids = [t.id for part in plain.groups() if part for t in merge(part if part.isascii() else part.encode().decode("latin-1").translate(self._letters))]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False), strict=True):
            self.known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > _KNOWN_WORDS:
            self.known = {"": b""}
        self._learn(list({w for words in split for w in words}.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(1)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece. ``capacity`` is for tokens, documents and attention cost; no piece may exceed it."""
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1) / capacity
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, names, filled, n_open, n_bins = np.ones((64, 3)), np.zeros(64, np.int64), np.zeros(64, np.int64), 0, 0
    smallest = needs.min(axis=0) if len(needs) else 0
    for i in np.argsort(-lengths, kind="stable"):
        after = left[:n_open] - needs[i]
        fits = np.flatnonzero((after >= -1e-12).all(axis=1))
        if len(fits):
            at = fits[np.argmin((after[fits] ** 2) @ weights)]
        else:
            if n_open == len(left):
                left, names, filled = np.concatenate([left, np.ones_like(left)]), np.resize(names, 2 * n_open), np.resize(filled, 2 * n_open)
            at, n_open = n_open, n_open + 1
            left[at], names[at], filled[at], n_bins = 1.0, n_bins, 0, n_bins + 1
        bins[i], offsets[i] = names[at], filled[at]
        left[at] -= needs[i]
        filled[at] += lengths[i]
        if (left[at] < smallest - 1e-12).any():  # nothing fits any more: the last open bin takes its place
            n_open -= 1
            left[at], names[at], filled[at] = left[n_open], names[n_open], filled[n_open]
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids (little-endian 32-bit), sequence_id, offset.

    Every document ends with the end-of-text id; a null or empty text is that id
    alone. ``tokenizer`` is the path of a tokenizer file that every executor has.
    Without other limits, only tokens bound a sequence. Sequence ids are distinct,
    not dense, and the same after a task is run again. Repeated rows are packed
    as often as they occur; an empty table gives no rows.
    """
    capacity = np.array([sequence_tokens, max_documents or sequence_tokens, max_attention or sequence_tokens**2], float)
    longest = int(min(sequence_tokens, capacity[2] ** 0.5))
    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("full", T.BooleanType())])

    def packed(pieces: list[tuple], id_arrow: pa.DataType, first: int) -> Iterator[pa.RecordBatch]:
        """Rows of a block of pieces (document, number, start, ids), whose sequences are numbered from ``first``."""
        lengths = np.array([len(p[3]) // 4 for p in pieces], np.int64)
        bins, offsets = best_fit(lengths, capacity, np.array(weights))
        used = np.stack([np.bincount(bins, need) for need in (lengths, np.ones_like(lengths), lengths**2)], axis=1) / capacity
        full = (used.max(axis=1) >= FULL)[bins]
        for i in range(0, len(pieces), 2000):
            part, rows = pieces[i : i + 2000], slice(i, i + 2000)
            names, numbers, starts, ids = zip(*part, strict=True)
            columns = [
                pa.array(names, id_arrow), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths[rows]),
                pa.array(ids, pa.binary()), pa.array(bins[rows] + first), pa.array(offsets[rows]), pa.array(full[rows])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def in_blocks(pieces_of: Callable[[pa.RecordBatch], Iterator[tuple]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = TaskContext.get().partitionId() << 33
            block, held, id_arrow = [], 0, None
            for batch in batches:
                id_arrow = batch.schema.field(0).type
                for piece in pieces_of(batch):
                    block.append(piece)
                    held += len(piece[3]) // 4
                    if held > block_tokens:
                        yield from packed(block, id_arrow, first)
                        first += len(block)
                        block, held = [], 0
            if block:
                yield from packed(block, id_arrow, first)

        return pack

    def cut(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = _tokens(tokenizer)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            for name, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist()), strict=True):
                ids += end
                for k, at in enumerate(range(0, len(ids) // 4, longest)):
                    yield name, k, at, ids[4 * at : 4 * (at + longest)]

    def reread(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*(batch.column(c).to_pylist() for c in ("doc_id", "piece", "start", "ids")), strict=True)

    tokenised = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))
    once = tokenised.mapInArrow(in_blocks(cut), schema).checkpoint()  # both rounds read it, and ids are made once
    roomy = once.where(~F.col("full"))
    tasks = math.ceil((roomy.agg(F.sum("length")).first()[0] or 0) / block_tokens)
    # sorted, so that a task that is run again packs alike
    twice = roomy.repartition(max(1, tasks)).sortWithinPartitions("sequence_id", "offset").mapInArrow(in_blocks(reread), schema)
    # even numbers for sequences of the first round, odd ones for the second
    numbered = [df.withColumn("sequence_id", 2 * F.col("sequence_id") + k) for k, df in enumerate((once.where("full"), twice))]
    return numbered[0].unionByName(numbered[1]).drop("full")
