"""The text jobs over stored tables, each as a function of (spark, data_dir).

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as
``<name>.parquet``. Every job reads whole tables and whole texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    byte_pairs, collocations, decontaminate, main_text, packing, periodic_runs, quality, quality_rules, repeated_spans, secret_scan, simhash, toxicity, warc)
from salesmart.session import checkpoint_root, ensure_checkpointing


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ensure_checkpointing(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the plain ones, and all spans."""
    found = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    count = [F.expr(f"CAST(size(filter(base, s -> s.kind = {i})) AS bigint)").alias(f"n_{k}") for i, k in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *count, F.sha2(secret_scan.span_list("base"), 256).alias("base_sha256"), secret_scan.span_list("spans").alias("spans"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based quality verdict on every document, with cutoffs proven on the labelled ones."""
    judged = quality_rules.apply_rules(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its containment."""
    return decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def _remainder(n: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def _scored(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    """doc_id, whether its label was held out of learning, its score, and the verdict at 0.7."""
    out = F.coalesce(_remainder(folds) == held_out, F.lit(False))
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def learns_toxicity() -> Column:
    """Whether a label may be learned from; the others measure the accuracy."""
    return _remainder(3) != 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure accuracy."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return _scored(toxicity.score_toxicity(docs, read(spark, data_dir, "labels"), learns_toxicity()), 3, 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to measure accuracy."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return _scored(quality.score_quality(docs, read(spark, data_dir, "labels"), _remainder(4) != 2), 4, 2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = main_text.extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def tokenizer_path() -> str:
    """The word-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives under the shared folder, and list the records read back from them."""
    pages = read(spark, data_dir, "pages")
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are removed."""
    return repeated_spans.remove_repeated_spans(read(spark, data_dir, "documents"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = byte_pairs.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), path, decoded="decoded")
    return decoded.select("doc_id", F.expr("CAST(length(ids) DIV 4 AS bigint)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


# The run with the most repetitions comes first; fractions are compared as products of whole numbers.
_MOST_REPEATED = """try_element_at(array_sort(runs, (a, b) -> CASE
    WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
    WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
    WHEN a.period <> b.period THEN IF(a.period < b.period, -1, 1)
    ELSE 0 END), 1)"""


def run_summary(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the one repeated most often, and digests of all runs and of the text without its repeats."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text")).withColumn("top", F.expr(_MOST_REPEATED))
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def best_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of each language."""
    counts = collocations.count_phrases(read(spark, data_dir, "documents")).checkpoint()
    best = collocations.best_collocations(collocations.score_collocations(counts), 2000)
    return best.select(F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
