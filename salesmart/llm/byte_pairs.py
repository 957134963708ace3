"""Byte-pair encoding and decoding of texts with a public byte-level tokenizer file.

A word starts as its bytes. Over its adjacent pairs stands a segment tree of merge
ranks: the root names the leftmost pair of the lowest rank. Merging that pair changes
three leaves at most, so each merge costs a logarithmic number of steps, and a word
of a million bytes without a space is no trouble. It ends when no pair can be merged.
"""

from __future__ import annotations

import json
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.words import text_of, unused

#: How byte-level tokenizers cut a text into words before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters from here on may belong to another class in the tokenizer's version of Unicode, so it cuts such texts itself.
_LATER = re.compile("[԰-\U0010ffff]")
#: Words and parts that are remembered, about 150 MB of them. With fewer, common words are forgotten and merged again.
_KNOWN = 800_000
_NEVER = 1 << 31
#: Bytes of words that are merged together.
_CELLS = 1 << 18


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: a printable byte is its own letter, the others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerges:
    """Merge rules of byte pairs: arrays of pair keys in order, of their ranks, and of the ids that replace them by rank."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        left, right, self.made = np.array(rules, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((right >= 0) & (self.keys[at] == keys), self.ranks[at], _NEVER)

    def merge(self, words: np.ndarray) -> np.ndarray:
        """The words (rows of ids, filled up with -1) after all merges, with -1 where an id went into the one before it.

        Each row has its own segment tree; rows take one step at a time together.
        """
        count, width = words.shape
        depth = max(width - 2, 0).bit_length()
        size = 1 << depth  # leaves; leaf i holds the rank of the pair that starts at i, then i itself
        ids = np.full((count, size + 2), -1, np.int64)
        ids[:, :width] = words
        place = np.arange(size)
        tree = np.zeros((count, 2 * size), np.int64)
        tree[:, size:] = self._rank(ids[:, :size], ids[:, 1 : size + 1]) << depth | place
        for level in range(depth - 1, -1, -1):
            a = 1 << level
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])
        after = np.tile(np.minimum(np.arange(1, size + 3), size + 1), (count, 1))
        before = np.tile(np.arange(-1, size + 1), (count, 1))
        rows = np.arange(count)
        while True:
            best = tree[rows, 1]
            rows, best = rows[best < _NEVER << depth], best[best < _NEVER << depth]
            if not len(rows):
                return ids
            at = best & (size - 1)
            gone, leader = after[rows, at], before[rows, at]
            follower = after[rows, gone]
            new = self.made[best >> depth]
            ids[rows, at], ids[rows, gone] = new, -1
            after[rows, at], before[rows, follower] = follower, at
            # three leaves change; where there is none, the middle one is written once more
            own = self._rank(new, ids[rows, follower]) << depth | at
            first = leader < 0
            leader = np.where(first, at, leader)
            tree[rows, size + np.where(gone < size, gone, at)] = _NEVER << depth
            tree[rows, size + leader] = self._rank(ids[rows, leader], new) << depth | leader
            tree[rows, size + at] = own
            up, each = np.concatenate([leader, at, np.minimum(gone, size - 1)]) + size, np.concatenate([rows, rows, rows])
            for _ in range(depth):
                up >>= 1
                tree[each, up] = np.minimum(tree[each, 2 * up], tree[each, 2 * up + 1])


class BytePairs:
    """Encodes and decodes as the tokenizer of the file at ``path`` does. Ids of words are remembered."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters, ids = byte_letters(), described["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"])
        self.merges = PairMerges([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in special}
        self.bytes_of |= {i: token.encode() for token, i in special.items()}
        self.special = {token: struct.pack("<I", i) for token, i in special.items()}
        self._named = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    @cached_property
    def _cut(self):
        """How the library itself cuts a text, for the rare texts that need it."""
        return Tokenizer.from_file(self.path).pre_tokenizer.pre_tokenize_str

    def _learn_words(self, words: list[str]) -> None:
        """Remember the ids of new words, merging those of like length together."""
        groups = defaultdict(list)
        for word in words:
            raw = word.encode()
            groups[max(len(raw) - 2, 0).bit_length()].append((word, raw))
        for group in groups.values():
            width = max(len(raw) for _, raw in group)
            step = max(1, _CELLS // width)
            for i in range(0, len(group), step):
                some = group[i : i + step]
                table = np.frombuffer(b"".join([raw.ljust(width, b"\0") for _, raw in some]), np.uint8).reshape(-1, width)
                lengths = np.array([len(raw) for _, raw in some])
                merged = self.merges.merge(np.where(np.arange(width) < lengths[:, None], self.first[table], -1))
                kept = merged >= 0
                flat, ends = merged[kept].astype("<u4").tobytes(), (4 * kept.sum(axis=1).cumsum()).tolist()
                self._words.update(zip([word for word, _ in some], [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))

    def _learn_parts(self, parts: list[str]) -> None:
        cut = [[p[a:b] for _, (a, b) in self._cut(p)] if _LATER.search(p) else _WORDS.findall(p) for p in parts]
        self._learn_words(list({word for words in cut for word in words}.difference(self._words)))
        self._parts.update(zip(parts, [b"".join([self._words[word] for word in words]) for words in cut], strict=True))

    def _split(self, text: str) -> list[str]:
        """Parts of ``text`` that are encoded each by itself: no word goes on after a blank, but a run of blanks is cut by what follows it."""
        if "  " in text:
            return [text]
        head, *rest = text.split(" ")
        return [head, *[" " + part for part in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text. The name of a special token stands for that token."""
        if len(self._parts) + len(self._words) > _KNOWN:
            self._parts, self._words = {}, {}
        named = [self._named.split(t) if self._named else [t] for t in texts]
        split = [[part for i, piece in enumerate(pieces) for part in ([piece] if i % 2 else self._split(piece))] for pieces in named]
        self._parts |= self.special
        self._learn_parts(list({part for parts in split for part in parts}.difference(self._parts)))
        return [b"".join([self._parts[part] for part in parts]) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The text behind little-endian 32-bit ids. Unknown ids are left out; bytes that are no UTF-8 become U+FFFD."""
        found = self.bytes_of.get
        return b"".join([found(i, b"") for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def _in_slices(texts: list[str], characters: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in order, about as many at a time as hold ``characters``."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > characters:
            yield held
            held, size = [], 0
    yield held


@lru_cache(2)
def _byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text as binary: little-endian 32-bit numbers.

    ``tokenizer`` is the path of a tokenizer file that every executor has. Null and
    empty texts have no ids. Rows stay as they are, repeated ones too; a column that
    is already called ``name`` is replaced. To check the round trip, name a column in
    ``decoded``: it gets the text that the ids stand for, in the same pass.
    """

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = _byte_pairs(tokenizer)
        for texts in batches:
            ids = [one for some in _in_slices(texts.tolist()) for one in pairs.encode(some)]
            yield pd.DataFrame({"ids": ids, "decoded": [pairs.decode(one) for one in ids] if decoded else None}, dtype=object)

    kept = [c for c in docs.columns if c.lower() not in {name.lower(), (decoded or name).lower()}]
    both = unused(docs.columns, "encoded")
    found = docs.withColumn(both, encode(text_of(text)))
    return found.select(*kept, F.col(f"{both}.ids").alias(name), *([F.col(f"{both}.decoded").alias(decoded)] if decoded else []))


def decode_texts(docs: DataFrame, tokenizer: str, ids: str = "ids", name: str = "text") -> DataFrame:
    """``docs`` with the text behind the token ids of each row. No ids, or null, give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = _byte_pairs(tokenizer)
        for found in batches:
            yield found.map(pairs.decode)

    return docs.withColumn(name, decode(F.coalesce(F.col(ids), F.lit(b""))))
