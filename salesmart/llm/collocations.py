"""Collocations: phrases whose words stand together more often than their parts lead to expect.

Phrases are counted by the partition method. The tasks are dealt into a few shards, and
each shard is mined whole for phrases that reach the shard's part of the least count. A
phrase that reaches the least count over all texts does so in one shard at least, however
unevenly it is spread, so the union of the shards' phrases lacks none. A second pass
counts these candidates exactly over all texts.

The first pass ships short hashes instead of phrases. The second knows its candidates by
a bit table of fixed size: what passes by chance is counted too, and then lacks the count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import text_of

MAX_WORDS = 3
MIN_COUNT = 10
SHARDS = 3
#: Bits of the table of candidates, as a power of two: 16 MB.
TABLE_BITS = 27
KEY_BITS = 48
_PART_END = b"\n"
_CUTS = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + 10 * _PART_END)


class _Hashes(dict):
    """An odd 64-bit hash per word; zero for the end of a part."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word) | 1 if word != _PART_END else 0
        return found


def words_and_ends(texts: list[str]) -> list[bytes]:
    """The words of all texts in order, A-Z in lower case, with a line feed wherever a part of a text ends."""
    joined = _PART_END.join([t.encode() for t in texts]).lower().translate(_CUTS)
    return [w for w in joined.replace(_PART_END, b" \n ").split(b" ") if w]


def phrase_keys(words: list[bytes], hashes: _Hashes, group: str, max_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each number of words, the key of the phrase that starts at each word; zero where the part ends before the phrase does."""
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    keys = single * np.uint64(xxhash.xxh64_intdigest(group.encode()) | 1)
    for n in range(1, max_words + 1):
        if n > 1:
            following = single[n - 1 :]
            before = keys[: len(following)]
            mixed = (before ^ before >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + following
            keys = np.where((before != 0) & (following != 0), mixed | np.uint64(1), np.uint64(0))
        # 48 bits are enough to tell candidates apart, and a quarter less to ship
        yield n, np.where(keys != 0, (keys ^ keys >> np.uint64(32)) >> np.uint64(64 - KEY_BITS) | np.uint64(1), np.uint64(0))


def _by_group(work: Callable[[str, list[str]], Iterator[pa.RecordBatch]], characters: int) -> Callable:
    """Hand ``work`` the texts of each group, about ``characters`` at a time, which bounds a task's memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held[group].append(text)
                size += len(text)
                if size > characters:
                    for item in held.items():
                        yield from work(*item)
                    held, size = defaultdict(list), 0
        for item in held.items():
            yield from work(*item)

    return run


def _candidate_table(texts: DataFrame, max_words: int, min_count: int, shards: int, table_bits: int) -> bytes:
    """The first pass: a table with a bit set for every phrase that is frequent in a shard."""

    def mine(group: str, some: list[str]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for _, keys in phrase_keys(words_and_ends(some), _Hashes(), group, max_words):
            found, times = np.unique(keys[keys != 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), shard, np.int32)), pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], names=["shard", "key", "n"])

    mined = texts.mapInArrow(_by_group(mine, 8_000_000), "shard int, key bigint, n bigint").repartition("key")
    frequent = mined.groupBy("shard", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= -(-min_count // shards))
    at = F.shiftright("key", KEY_BITS - table_bits) + 1
    filled = frequent.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    table = bytearray(1 << table_bits - 3)
    for bucket, bits in filled.collect():  # 4 KB each, 2 ** table_bits bits together
        table[(bucket - 1) * len(bits) : bucket * len(bits)] = bits
    return bytes(table)


def count_phrases(
    docs: DataFrame, text: str = "text", group: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, shards: int = SHARDS, table_bits: int = TABLE_BITS
) -> DataFrame:
    """group, phrase, words and n for every phrase of up to ``max_words`` words that occurs ``min_count`` times in its group.

    Phrases do not reach over stops, commas, colons, semicolons, question and
    exclamation marks or line ends. The empty phrase has the number of all words. Rows
    that repeat count again; a null group is 'und'; null texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), text_of(text).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(_candidate_table(texts, max_words, min_count, shards, table_bits))

    def count(group: str, some: list[str]) -> Iterator[pa.RecordBatch]:
        bits, words = np.frombuffer(table.value, np.uint8), words_and_ends(some)
        yield rows(group, 0, {b"": len(words) - words.count(_PART_END)})
        for n, keys in phrase_keys(words, _Hashes(), group, max_words):
            at = keys >> np.uint64(KEY_BITS - table_bits)
            starts = np.flatnonzero((keys != 0) & (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1)).tolist()
            yield rows(group, n, Counter([words[i] for i in starts] if n == 1 else [b" ".join(words[i : i + n]) for i in starts]))

    def rows(group: str, n: int, times: dict[bytes, int]) -> pa.RecordBatch:
        phrases = pa.array(times.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array([group] * len(times), pa.string()), phrases, pa.array([n] * len(times), pa.int32()), pa.array(times.values(), pa.int64())], names=["group", "phrase", "words", "n"])

    counted = texts.mapInArrow(_by_group(count, 4_000_000), "group string, phrase string, words int, n bigint")
    return counted.groupBy("group", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))


def score_collocations(counts: DataFrame, cover_percent: int = 50) -> DataFrame:
    """group, phrase, a, l, r, n and score of each phrase of two words or more in ``counts`` (see ``count_phrases``).

    A phrase cut in two occurs ``a`` times, its parts ``l`` and ``r`` times; its score is
    a * a / (l * r) in millionths, rounded down, at the cut where that is lowest (the
    first of several). ``n`` is the number of words in the group. A phrase goes if a
    longer one that contains it has ``cover_percent`` of its occurrences or more.
    """
    phrases = counts.where("words > 1").select("group", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("cut"))
    parts = cuts.select("group", "phrase", "a", "cut", F.expr("array_join(slice(w, 1, cut), ' ')").alias("left"), F.expr("array_join(slice(w, cut + 1, size(w)), ' ')").alias("right"))
    known = counts.where("words > 0")
    both = parts.join(known.select("group", F.col("phrase").alias("left"), F.col("n").alias("l")), ["group", "left"]).join(known.select("group", F.col("phrase").alias("right"), F.col("n").alias("r")), ["group", "right"])
    wide = "CAST({} AS decimal(19, 0))".format  # products pass 64 bits
    scored = both.withColumn("score", F.expr(f"(1000000BD * {wide('a')} * {wide('a')}) DIV ({wide('l')} * {wide('r')})"))
    lowest = scored.groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    inner = F.explode(F.expr("flatten(transform(sequence(2, size(w) - 1), k -> transform(sequence(1, size(w) - k + 1), i -> array_join(slice(w, i, k), ' '))))"))
    longer = phrases.where("size(w) > 2").select("group", "a", inner.alias("phrase")).groupBy("group", "phrase").agg(F.max("a").alias("longest"))
    kept = lowest.join(longer, ["group", "phrase"], "left").where(F.expr(f"longest IS NULL OR 100 * longest < {cover_percent} * a"))
    sizes = counts.where("words = 0").select("group", F.col("n"))
    return kept.join(sizes, "group").select("group", "phrase", "a", "low.l", "low.r", "n", "low.score")


def best_collocations(scored: DataFrame, limit: int, spread: int = 200) -> DataFrame:
    """The first ``limit`` rows of each group with their ``rank``, by score, then occurrences, both descending, then phrase.

    Each group is first cut into ``spread`` parts, so the last step sees ``limit`` rows of each part at most.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(spread))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("group", part).orderBy(*order))).where(F.col("rank") <= limit)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("bigint")).where(F.col("rank") <= limit)
