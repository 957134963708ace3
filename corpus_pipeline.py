"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is stored as
Parquet and read again as the next stage's documents. All but the last return the
columns of ``documents``. ``data_dir`` also holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, packing, secret_scan, simhash, toxicity
from salesmart.llm.queries import learns_toxicity, read, tokenizer_path
from salesmart.session import checkpoint_root, ensure_checkpointing

MAX_TOXICITY = 0.7


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    scored = toxicity.score_toxicity(docs, read(spark, data_dir, "labels"), learns_toxicity(), name="_toxicity")
    return scored.where(F.col("_toxicity") < MAX_TOXICITY).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    ensure_checkpointing(spark)
    return simhash.drop_near_duplicates(docs)


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return decontaminate.drop_leaks(docs, read(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document stays; secrets in its text are masked, and its length is counted anew."""
    ensure_checkpointing(spark)
    masked = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", reject_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored under the session's shared folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
