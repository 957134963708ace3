"""Exact removal of byte strings that already occur earlier in the corpus.

A byte is removed if some string of ``WINDOW`` bytes that covers it also starts
earlier: in a document with a smaller id, or before it in the same document.

Sorting every suffix of the corpus would move many times its size. As with a
difference cover, only a sample of the suffixes is sorted and compared, one bucket
at a time, and the sample is such that equal strings meet in it at the same shift.
Here the text itself chooses the sample: in each window the leftmost 32-byte gram
with the smallest hash, its anchor, which is the same in every copy of the window.
About 3 % of the positions are sampled.

1. Sampled suffixes with the same first bytes (the anchor) form a bucket; anchors
   that only one document has are dropped.
2. The windows around an anchor form one block of text. Ties in a bucket are
   resolved by block: where an earlier document has the whole block, all its windows
   are repeated.
3. Only the first copy of each different block in a bucket is left; its windows are
   compared one by one.

Documents stay whole, bounded chunks of them are hashed at a time, and what is
compared is small: no task holds a bucket, as minima are combined before the
shuffle. Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import gc
import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.words import text_of
from salesmart.session import checkpoint_root

WINDOW = 100
GRAM = 32
#: Window starts that are hashed at a time; a document may be longer.
CHUNK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5
_NO_ID = -(1 << 63)


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and powers of the base and of its inverse modulo 2^64."""
    n = CHUNK + WINDOW + 1
    values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    powers = [np.cumprod(np.array([1] + [b] * n, np.uint64), dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return values, *powers


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Chunk:
    """The windows that start in one chunk of a text, in runs that share an anchor."""

    def __init__(self, data: np.ndarray, at: int):
        self.at = at
        values, powers, self._inverse = _tables()
        part = data[at : at + CHUNK + WINDOW - 1]
        self._sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers[: len(part)], out=self._sums[1:])
        n = len(part) - WINDOW + 1
        grams = self.hashes(np.arange(len(part) - GRAM + 1), GRAM)
        least, where, width = grams, np.arange(len(grams), dtype=np.int32), 1
        goal = WINDOW - GRAM + 1
        while width < goal:  # the smallest gram of each window, from two overlapping halves
            shift = min(width, goal - width)
            right = least[shift:] < least[:-shift]
            least, where, width = np.where(right, least[shift:], least[:-shift]), np.where(right, where[shift:], where[:-shift]), width + shift
        self.begins = np.concatenate([[0], np.flatnonzero(np.diff(where)) + 1])
        self.sizes = np.diff(np.concatenate([self.begins, [n]]))
        self.anchors = grams[where[self.begins]].view(np.int64)
        place = (where[self.begins] - self.begins).astype(np.uint64) << np.uint64(16) | self.sizes.astype(np.uint64)
        self.blocks = _mix(self.hashes(self.begins, self.sizes + WINDOW - 1) + place).view(np.int64)

    def hashes(self, begins: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mix((self._sums[begins + length] - self._sums[begins]) * self._inverse[begins])

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows in the chosen runs (a mask)."""
        chosen = np.flatnonzero(np.repeat(runs, self.sizes))
        return chosen + self.at, self.hashes(chosen, WINDOW).view(np.int64)


def chunks(text: bytes) -> Iterator[Chunk]:
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - WINDOW + 1, CHUNK):
        yield Chunk(data, at)


def _batches(columns: dict[str, list], step: int = 200_000) -> Iterator[pa.RecordBatch]:
    joined = {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in columns.items()}
    for i in range(0, len(next(iter(joined.values()))), step):
        yield pa.RecordBatch.from_pydict({k: v[i : i + step] for k, v in joined.items()})


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, block, doc) once for each document and block."""
    for batch in batches:
        out: dict[str, list] = {"anchor": [], "block": [], "doc": []}
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for c in chunks(text):
                _, first = np.unique(c.blocks, return_index=True)
                out["anchor"].append(c.anchors[first])
                out["block"].append(c.blocks[first])
                out["doc"].append(np.full(len(first), doc))
        yield from _batches(out)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, doc) for each window of the blocks that are compared window by window."""
    for batch in batches:
        out: dict[str, list] = {"window": [], "doc": []}
        for doc, text, blocks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            wanted = blocks.values.to_numpy()
            for c in chunks(zstandard.decompress(text)):
                found = np.unique(c.windows(np.isin(c.blocks, wanted))[1])
                out["window"].append(found)
                out["doc"].append(np.full(len(found), doc))
        yield from _batches(out)


def repeated_bytes(text: bytes, blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A mask of the bytes to remove, given the blocks and windows that earlier documents have."""
    marks = np.zeros(len(text) + 1, np.int32)
    parts = list(chunks(text)) if len(text) <= CHUNK else None
    anchors = np.concatenate([c.anchors for c in parts or chunks(text)] or [np.zeros(0, np.int64)])
    names, counts = np.unique(anchors, return_counts=True)
    again = names[counts > 1]
    own_at, own = [], []
    for c in parts or chunks(text):
        whole = np.isin(c.blocks, blocks)
        starts = [np.flatnonzero(np.repeat(whole, c.sizes)) + c.at]
        if len(windows):
            at, hashes = c.windows(~whole)
            starts.append(at[np.isin(hashes, windows)])
        if len(again):
            at, hashes = c.windows(np.isin(c.anchors, again))
            own_at.append(at)
            own.append(hashes)
        for s in starts:
            marks[s] += 1
            marks[s + WINDOW] -= 1
    if own:
        at, hashes = np.concatenate(own_at), np.concatenate(own)
        first = np.zeros(len(at), bool)
        first[np.unique(hashes, return_index=True)[1]] = True  # windows are in order, so this is the earliest
        marks[at[~first]] += 1
        marks[at[~first] + WINDOW] -= 1
    return marks[:-1].cumsum() > 0


_RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _remove(keep_bytes: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, packed, *found in zip(*(batch.column(i) if i > 1 else batch.column(i).to_pylist() for i in range(4)), strict=True):
                text = zstandard.decompress(packed)
                blocks, windows = (x.values.to_numpy() if x.is_valid else np.zeros(0, np.int64) for x in found)
                gone = repeated_bytes(text, blocks, windows)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1))
                row = {"doc_id": None if doc == _NO_ID else doc, "n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": spans, "kept_sha256": hashlib.sha256(kept).hexdigest()}
                rows.append(row | ({"kept": kept} if keep_bytes else {}))
            fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields + [("kept", pa.binary())] * keep_bytes))

    return remove


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts are moved in compressed form."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([packer.compress(t) for t in batch.column(1).to_pylist()], pa.binary())], names=["doc", "text"])


class Steps:
    """Tables of one run under the shared folder; they cut lineage, and each is deleted once later ones replace it."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, f"{checkpoint_root(spark)}/repeated-spans-{uuid.uuid4().hex}"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{self._folder}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def delete(self, *names: str) -> None:
        jvm = self._spark._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _shared_buckets(sample: DataFrame) -> DataFrame:
    """The sampled blocks whose anchor several documents have."""
    shared = sample.groupBy("anchor").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least <> most").select("anchor")
    return sample.join(shared, "anchor", "left_semi")


def _release(df: DataFrame) -> None:
    """Let Spark delete the files of finished steps now: it does so once both runtimes have collected their garbage."""
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_bytes: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and with ``keep_bytes`` the remaining bytes.

    Texts are taken as UTF-8, null as empty. Rows without an id come before all
    others. Rows that share an id are neither earlier nor later than each other.
    """
    read = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_NO_ID)).alias("doc"), text_of(text).cast("binary").alias("text"))
    steps = Steps(docs.sparkSession)
    several = steps.keep("shared", _shared_buckets(steps.keep("sample", read.mapInArrow(_sample, "anchor bigint, block bigint, doc bigint"))))
    steps.delete("sample")
    _release(docs)
    firsts = steps.keep("firsts", several.groupBy("anchor", "block").agg(F.min("doc").alias("first")))
    later = steps.keep("later", several.join(firsts, ["anchor", "block"]).where("doc > first").groupBy("doc").agg(F.collect_set("block").alias("blocks")))
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    compared = steps.keep("compared", firsts.join(mixed, "anchor", "left_semi").groupBy(F.col("first").alias("doc")).agg(F.collect_set("block").alias("blocks")))
    steps.delete("shared", "firsts")
    _release(docs)
    packed = read.mapInArrow(_pack, "doc bigint, text binary")
    windows = packed.join(compared, "doc").select("doc", "text", "blocks").mapInArrow(_compare, "window bigint, doc bigint")
    # copies of a block are gone by now, so a window comes once per different surrounding; the running minimum spills
    earlier = F.min("doc").over(Window.partitionBy("window").orderBy("doc").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    repeated = windows.withColumn("first", earlier).where("doc > first").groupBy("doc").agg(F.collect_set("window").alias("windows"))
    found = steps.keep("found", later.join(repeated, "doc", "full_outer"))
    steps.delete("later", "compared")
    _release(docs)
    schema = _RESULT + (", kept binary" if keep_bytes else "")
    return packed.join(found, "doc", "left").select("doc", "text", "blocks", "windows").mapInArrow(_remove(keep_bytes), schema)
