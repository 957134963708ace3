"""Reading a folder of text files with the number of every line.

Spark cuts long files into splits and hands them to different tasks, none of which
knows how many lines lie before its own. So each line is first stored with its file,
the offset of its split and a number that grows within the split; the lines per split,
added up in order of the offsets, then give the first line number of each split. The
result is the same however the files were cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpointing


def read_numbered_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(lines: file_id, line_no, line; files: file_id, file) of the UTF-8 text files anywhere under ``folder``.

    Files are numbered from 1 in order of their paths, lines from 1 within their file.
    Lines end with a line feed; carriage returns before it are dropped. A file without
    any line does not appear.
    """
    ensure_checkpointing(spark)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    # stored once: another scan may be cut differently
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", "\r+\\z", "").alias("line"),
    ).checkpoint()
    splits = tagged.groupBy("file", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file").orderBy("split")) - F.col("lines")
    placed = splits.select(
        "file", "split", (before - F.col("first") + 1).alias("shift"),
        F.dense_rank().over(Window.orderBy("file")).cast("bigint").alias("file_id"),  # one row per split of a file
    )
    lines = tagged.join(placed, ["file", "split"]).select("file_id", (F.col("at") + F.col("shift")).alias("line_no"), "line")
    return lines, placed.select("file_id", "file").distinct()
