"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function returns a running ``StreamingQuery``; its state and
progress live in ``checkpoint``, so stopping and starting it again with the
same checkpoint resumes where it stopped, with no input counted twice.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.frames import literal_frame
from salesmart.functions.dates import month_name_of_number
from salesmart.functions.money import line_amount, rounded
from salesmart.functions.text import clean_model_sql
from salesmart.operators.lists import spread
from salesmart.operators.ranking import rank_desc
from salesmart.plans import reports
from salesmart.plans.flatten import flat_lines, record_problem
from salesmart.sources.export_files import as_packed_records, export_headers, scan_packed_tsv
from salesmart.sources.store import TableStore
from salesmart.tables import EXPORT_LINES_SCHEMA, FLAT_SCHEMA, PACKED_COLUMN_OF_FIELD, Snowflake

STREAM_FLAT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("pos", T.LongType()),
        *FLAT_SCHEMA.fields,
    ]
)

# What the export stream writes: a flat line, or with a reason a line that was set aside.
_STORED_SCHEMA = T.StructType([*STREAM_FLAT_SCHEMA.fields, T.StructField("reason", T.StringType())])


_STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside use the RocksDB state store, unless the session chose a provider other than the default.

    The default provider holds every state row in executor memory; RocksDB
    keeps it on local disk and snapshots it to the checkpoint, so a state that
    grows with the input (every reply id ever seen) does not exhaust memory. A
    query restarted from an existing checkpoint keeps the provider it began
    with, since Spark records it in the checkpoint. A query copies the session's
    settings when it starts, so the session gets its own back afterwards.
    """
    current = spark.conf.get(_STATE_PROVIDER_CONF, None)
    if current is not None and not current.endswith(".HDFSBackedStateStoreProvider"):
        yield
        return
    spark.conf.set(_STATE_PROVIDER_CONF, _DISK_STATE_PROVIDER)
    try:
        yield
    finally:
        if current is None:
            spark.conf.unset(_STATE_PROVIDER_CONF)
        else:
            spark.conf.set(_STATE_PROVIDER_CONF, current)


def listing_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for streams over many folders, which lists them in a few tasks per core.

    By default every folder gets a task of its own, and that takes longer than to list it.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    tasks = 4 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))
    return session


def start_trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "30 seconds")


# ---------------------------------------------------------------- export files to flat lines


def flat_or_set_aside(lines: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Flat lines of export files, and a row with a ``reason`` for each data line that gives none.

    ``first_lines`` holds the first line of every file that ``lines`` has a part of; there
    are as few as files in a micro-batch, so every task gets them all.
    """
    headers = F.broadcast(export_headers(first_lines))
    lines = spread(lines, "file_id", "line_no")
    records, short = scan_packed_tsv(lines, headers)
    packed = as_packed_records(records).withColumn("reason", record_problem())
    # Without its values a record to set aside passes through the flattening as one row.
    readable = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in PACKED_COLUMN_OF_FIELD.values()]
    flat = flat_lines(packed.select("file_id", "line_no", "reason", *readable), ["file_id", "line_no", "reason"], outer=True)
    headless = lines.filter(F.col("line_no") > 1).join(headers, "file_id", "left_anti")
    aside = [
        headless.select("file_id", "line_no", F.lit("no header").alias("reason")),
        short.select("file_id", "line_no", F.lit("short line").alias("reason")),
    ]
    for rows in aside:
        flat = flat.unionByName(rows, allowMissingColumns=True)
    return flat


def start_export_to_flat(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int = 50,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Pick up export files landing under ``landing`` and append their flat lines under ``target``.

    ``landing`` receives one folder ``file_id=<n>`` per export file holding its
    lines (line_no, line) as one or more Parquet files. These may fall into
    different micro-batches, so a batch looks up the headers that it lacks in the
    landing folders of those files; a line whose file has none there is set aside.

    Every attempt at a micro-batch writes one folder of its own, named by batch
    and time. Readers take the last attempt at each batch, so a batch that is
    repeated after a stop counts once. Read results with ``read_export_to_flat``.
    """
    schema = T.StructType([f for f in EXPORT_LINES_SCHEMA.fields if f.name != "file_id"]
                          + [T.StructField("file_id", T.LongType())])
    stream = (
        listing_session(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("basePath", landing)
        .parquet(landing)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_id", "line_no", "line")
        first_lines = lines.filter(F.col("line_no") == 1)
        files = lines.groupBy("file_id").agg(F.min("line_no").alias("first"))  # files_per_trigger at most
        headless = [f"{landing}/file_id={r['file_id']}" for r in files.filter("first > 1").collect()]
        if headless:
            landed = batch.sparkSession.read.schema(schema).option("basePath", landing).parquet(*headless)
            first_lines = first_lines.unionByName(landed.filter(F.col("line_no") == 1).select(*lines.columns))
        flat_or_set_aside(lines, first_lines).write.parquet(f"{target}/batch_id={batch_id}/attempt={time.time_ns()}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_trigger(writer, available_now, interval).start()


def read_export_to_flat(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """(flat lines with file_id, line_no, pos; file_id, line_no, reason of lines set aside) written so far under ``target``."""
    folders = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.LongType())]
    stored = spark.read.schema(T.StructType([*_STORED_SCHEMA.fields, *folders])).parquet(target)
    last = stored.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    rows = stored.join(last, ["batch_id", "attempt"], "left_semi")
    flat = rows.filter(F.col("reason").isNull()).select(*STREAM_FLAT_SCHEMA.fieldNames())
    return flat, rows.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "reason")


# ---------------------------------------------------------------- running totals


def _snapshot_writer(store: TableStore, name: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(name, finish(batch))

    return write


def start_sales_by_region(
    lines: DataFrame,
    sf: Snowflake,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep Region, Total (cents) up to date in ``store`` as order lines arrive on the ``lines`` stream.

    Lines meet the dimension tables as they stand when they arrive. Each micro-batch is
    summed by customer before its sums are placed in regions, so lines are not shuffled
    one by one. The exact sums per region, the table and the number of the batch are
    committed together: a batch that is repeated after a stop counts once. Late lines are
    simply added. A new ``store`` needs a new ``checkpoint``, and the other way round.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        known = store.manifest()
        if "sales_by_region_batch" in known:
            if store.read_entry(known["sales_by_region_batch"]).first()["batch_id"] >= batch_id:
                return
        elif batch_id > 0:
            raise ValueError(f"{store.root} lacks the sums of the batches before {batch_id}; start with a new checkpoint")
        sums = reports.region_sums(replace(sf, order_detail=batch, day_sums=None))
        if "sales_by_region_sums" in known:
            sums = sums.unionByName(store.read_entry(known["sales_by_region_sums"])).groupBy("region").agg(F.sum("S").alias("S"))
        last = literal_frame(lines.sparkSession, [(batch_id,)], "batch_id bigint")
        state = store.stage({"sales_by_region_sums": sums, "sales_by_region_batch": last})
        totals = store.read_entry(state["sales_by_region_sums"]).select(F.col("region").alias("Region"), rounded("S", 2).alias("Total"))
        store.commit({**state, **store.stage({"sales_by_region": totals})})

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start_trigger(writer, available_now, interval).start()


def start_monthly_sales_rank(
    lines: DataFrame,
    product_dim: DataFrame,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the pooled monthly ranking (Month, Total, TotalRank) up to date as order lines arrive.

    The stream keeps one sum of rounded line amounts per calendar month; the
    ranking over those (at most twelve) rows is recomputed for every batch.
    """
    prices = product_dim.select("product_id", "product_unit_price")
    sums = (
        lines.select("product_id", "quantity_ordered", "order_date")
        .join(prices, "product_id")
        .groupBy(F.month("order_date").alias("m"))
        .agg(F.sum(F.round(line_amount(), 0)).alias("S"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        return rank_desc(batch, [], "S", "TotalRank").select(
            month_name_of_number("m").alias("Month"), F.col("S").cast("double").alias("Total"), "TotalRank"
        )

    writer = sums.writeStream.outputMode("complete").foreachBatch(
        _snapshot_writer(store, "monthly_sales_rank", finish)
    ).option("checkpointLocation", checkpoint)
    return start_trigger(writer, available_now, interval).start()


# ---------------------------------------------------------------- model replies


def start_clean_model_replies(
    replies: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append reply_id, asked_at, question, sql for each reply the first time its reply_id arrives.

    Redeliveries are dropped by reply_id in the streaming state; there is no
    watermark, so a late row is never dropped. The state therefore keeps every
    id seen, and is kept in a RocksDB state store on disk (see
    ``state_on_disk``). The Parquet file sink commits each batch once.
    """
    cleaned = replies.dropDuplicates(["reply_id"]).select(
        "reply_id", "asked_at", "question", clean_model_sql("reply").alias("sql")
    )
    writer = cleaned.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    with state_on_disk(replies.sparkSession):
        return start_trigger(writer, available_now, interval).start()
