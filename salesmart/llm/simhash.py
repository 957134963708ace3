"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of the text's word
shingles have it set in their XXH64 hash. Two fingerprints are linked when few
bits differ, and documents reachable over links form a group.

Linked pairs are found by the pigeonhole principle: with d differing bits and
fingerprints cut into d + s blocks, at least s blocks agree, so every linked pair
meets in a join on some choice of s blocks. A bucket of that join can be crowded,
as thousands of near copies differ in few bits. Fingerprints in crowded buckets
are linked without pairs instead: each is sent to all values within d / 2 bits,
and two of them are within d bits just if they meet at such a midpoint. Whatever
meets at one midpoint is linked, so a star of links per midpoint is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.words import text_of, unused

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARED_BLOCKS = 3
#: A bucket with more fingerprints than this is crowded: pairs would cost more than midpoints.
CROWDED = 1500
_SEED = 42
_STEP = 1 << 16


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; zero for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()  # for bytes: A-Z only, and exactly the six blanks
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(width, len(words)) - 1 :] - 1
    spans = zip(starts[: len(last)].tolist(), last.tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _STEP):
        bits = np.unpackbits(hashes[i : i + _STEP].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``docs`` with a bigint fingerprint of the text; null texts count as empty."""

    @F.pandas_udf("bigint")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, of(text_of(text)))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(max_bits: int, shared: int) -> list[int]:
    """A mask for each choice of ``shared`` blocks out of ``max_bits + shared``."""
    blocks = max_bits + shared
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [_signed(sum(chosen)) for chosen in combinations(parts, shared)]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, shared: int = SHARED_BLOCKS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between the distinct values of ``fingerprint``: enough of them to connect all that differ in ``max_bits`` or fewer bits."""
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits, shared)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    sizes = keyed.groupBy("choice", "key").agg(F.count("*").alias("n")).where("n > 1")
    full = sizes.where(F.col("n") > crowded).select("choice", "key").checkpoint()
    # Fingerprints look small enough to broadcast, but each has become a row per choice of blocks.
    left, right = keyed.alias("l"), keyed.alias("r")
    near = F.expr(f"l.choice = r.choice AND l.key = r.key AND l.fingerprint < r.fingerprint AND bit_count(l.fingerprint ^ r.fingerprint) <= {max_bits}")
    if full.isEmpty():
        return left.join(right.hint("merge"), near).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")).distinct()
    sparse = keyed.join(full, ["choice", "key"], "left_anti")
    pairs = sparse.alias("l").join(sparse.alias("r").hint("merge"), near).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
    # an odd distance leaves one bit more on one side, so both sides reach up to the larger half and the pair is tested
    half = (max_bits + 1) // 2
    flips = [_signed(sum(1 << b for b in bits)) for k in range(half + 1) for bits in combinations(range(64), k)]
    spread = keyed.join(full, ["choice", "key"], "left_semi").select("fingerprint").distinct()
    flip = F.from_json(F.lit(str(flips)), "array<bigint>")
    met = spread.repartition("fingerprint").select("fingerprint", F.explode(flip).alias("flip")).groupBy(F.expr("fingerprint ^ flip").alias("midpoint")).agg(F.collect_set("fingerprint").alias("those"))
    stars = met.where("size(those) > 1").select(F.array_min("those").alias("a"), F.explode("those").alias("b")).where("a <> b")
    if max_bits % 2:
        stars = met.where("size(those) > 1").select(F.explode("those").alias("a"), "those").select("a", F.explode("those").alias("b")).where(F.expr(f"a < b AND bit_count(a ^ b) <= {max_bits}"))
    return pairs.unionAll(stars).distinct()


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, shared: int = SHARED_BLOCKS, crowded: int = CROWDED
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (bigint) and component_id, the smallest doc_id reachable over links.

    Texts without words have fingerprint zero and are linked like any other. Null
    ids never become a component's id unless all its documents lack one.
    """
    prints = with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", width).select("doc_id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits, shared, crowded))
    placed = distinct.join(roots.hint("merge"), F.col("node") == F.col("fingerprint"), "left").select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.join(placed.groupBy("root").agg(F.min("least_id").alias("component_id")).hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Of rows that repeat that id one stays. Rows without an id cannot be named, so all of them stay.
    """
    groups = group_near_duplicates(docs.where(F.col(doc_id).isNotNull()), doc_id, text, width, max_bits)
    key, copies = unused(docs.columns, "chosen"), unused(docs.columns, "copies")
    chosen = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(key)).agg(F.count("*").alias(copies)).checkpoint()
    once = docs.join(chosen.where(F.col(copies) == 1), F.col(doc_id) == F.col(key), "left_semi")
    more = docs.join(chosen.where(F.col(copies) > 1), F.col(doc_id) == F.col(key), "left_semi").dropDuplicates([doc_id])
    return once.unionByName(more).unionByName(docs.where(F.col(doc_id).isNull()))
