"""Benchmark decontamination: find short test items inside long documents.

Containment of an item in a document is the share of the item's distinct
five-word shingles that the document has. Comparing whole MinHash signatures
fails here, because a short item is a tiny part of a long document's signature.
So only items are sketched, and the sketch length depends on the item's size:

* An item with n distinct shingles and threshold t reaches containment t only if
  at least ceil(t * n) of them occur in the document, so at most n - ceil(t * n)
  are missing. Of its n - ceil(t * n) + 1 smallest shingle hashes (a bottom-k
  MinHash sketch) at least one is then in the document. No such pair is missed.
* A document is compared with the size partitions it can hold: it needs at least
  ceil(t * n) shingles itself.

Each shingle of a document is looked up once among the items' shingles. A hit in an
item's sketch makes the two a candidate pair, and the hits of a candidate pair are
counted, which gives its exact containment. So the work grows with the shared
shingles, however many items a document holds, and documents are read once and never
shuffled. The items' shingles are broadcast in blocks of a measured size; a larger
benchmark takes more blocks.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import SHINGLE_WORDS, split_words, text_of, unused, window_hashes

MIN_CONTAINMENT = 0.8
#: Shingles of benchmark items that one broadcast holds, about 100 MB.
BLOCK_SHINGLES = 2_000_000


def with_shingles(df: DataFrame, text_col: str, keep: dict[str, str]) -> DataFrame:
    """The columns ``keep`` (new name: column) and ``shingles``, the distinct shingle hashes of the lower-cased text.

    A text of one to four words has one shingle, its whole word sequence. A text without words has none.
    """
    kept = [F.col(f"`{column}`").alias(name) for name, column in keep.items()]
    words = df.select(*kept, split_words(F.lower(text_of(text_col))).alias("words"))
    hashed = words.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    short = F.when(F.size("hashes") > 0, F.array(F.xxhash64("hashes"))).otherwise(F.expr("CAST(array() AS array<bigint>)"))
    whole = F.when(F.size("hashes") < SHINGLE_WORDS, short).otherwise(window_hashes("hashes", SHINGLE_WORDS))
    return hashed.select(*keep, F.array_distinct(whole).alias("shingles"))


def _short_leaks(read: DataFrame, short: DataFrame, width: int, small: bool) -> DataFrame:
    """Documents that hold an item of ``width`` words, fewer than a shingle has, as a whole. ``small`` items fit a broadcast."""

    def runs(df: DataFrame, *keep: str) -> DataFrame:
        hashed = df.select(*keep, F.transform(split_words(F.lower("text")), lambda w: F.xxhash64(w)).alias("hashes"))
        return hashed.select(*keep, F.explode(F.array_distinct(window_hashes("hashes", width))).alias("run"))

    wanted = runs(short.where(F.col("n") == width), "item_id")
    found = runs(read, "doc_id", "text_key").join(F.broadcast(wanted) if small else wanted, "run")
    return found.select("doc_id", "text_key", "item_id", F.lit(1.0).alias("containment"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_containment: float = MIN_CONTAINMENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: doc_id, item_id, containment, text_key.

    ``text_key`` is the MD5 of the document's text, which tells apart documents
    that share an id. Repeated rows give one pair. Null texts and texts without
    words match nothing; null ids are kept as they are. Empty tables give no rows. An
    item of fewer words than a shingle has must occur as a whole.
    """
    named = items.select(F.col(item_id).alias("item_id"), text_of(item_text).alias("text"))
    short = named.withColumn("n", F.size(split_words(F.col("text")))).where(F.col("n").between(1, SHINGLE_WORDS - 1)).checkpoint()
    widths = {r["n"]: r["count"] for r in short.groupBy("n").count().collect()}  # fewer than a shingle has words
    sized = (
        with_shingles(named.where(F.size(split_words(F.col("text"))) >= SHINGLE_WORDS), "text", {"item_id": "item_id"})
        .checkpoint()
        .where(F.size("shingles") > 0)
        .distinct()
        .withColumn("needed", F.ceil(F.size("shingles") * F.lit(min_containment) - F.lit(1e-9)).cast("int"))
        .withColumn("ref", F.xxhash64("item_id", "shingles"))
    )
    total = sized.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_shingles))
    read = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"), F.md5(text_of(text)).alias("text_key"))
    shingled = with_shingles(read, "text", {"doc_id": "doc_id", "text_key": "text_key"})

    def block(k: int) -> DataFrame:
        part = sized.where(F.pmod("ref", F.lit(blocks)) == k)
        items_of = part.select("ref", "item_id", "needed", F.size("shingles").alias("n"))
        entries = part.select("ref", "needed", F.size("shingles").alias("n"), F.posexplode(F.sort_array("shingles")).alias("place", "hash"))
        known = entries.select("hash", "ref", F.col("needed").alias("least"), (F.col("place") <= F.col("n") - F.col("needed")).alias("sketched"))
        # explode_outer: for explode, Spark adds a size filter and computes all shingles once more to test it
        looked_up = shingled.select("doc_id", "text_key", F.size("shingles").alias("has"), F.explode_outer("shingles").alias("hash"))
        # coalesce: for a plain comparison, Spark adds a null filter and computes all shingles once more to test it
        hits = looked_up.join(F.broadcast(known), "hash").where(F.coalesce("has", F.lit(0)) >= F.col("least"))
        # distinct, because a repeated row brings the same shingles again
        counted = hits.groupBy("doc_id", "text_key", "ref").agg(F.count_distinct("hash").alias("shared"), F.max("sketched").alias("candidate"))
        return (
            counted.where("candidate")
            .join(F.broadcast(items_of), "ref")
            .where(F.col("shared") >= F.col("needed"))
            .select("doc_id", "text_key", "item_id", (F.col("shared") / F.col("n")).alias("containment"))
        )

    pairs = reduce(DataFrame.unionByName, [block(k) for k in range(blocks)] + [_short_leaks(read, short, n, count <= block_shingles) for n, count in widths.items()])
    return pairs.groupBy("doc_id", "item_id", "text_key").agg(F.max("containment").alias("containment")).select("doc_id", "item_id", "containment", "text_key")


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; other rows stay as they are."""
    leaks = find_leaks(docs.select(F.lit(0).alias("doc_id"), text), items, text=text, min_containment=min_containment)
    key = unused(docs.columns, "text_key")
    keyed = docs.withColumn(key, F.md5(text_of(text)))
    return keyed.join(leaks.select(F.col("text_key").alias(key)).distinct(), key, "left_anti").select(*docs.columns)
