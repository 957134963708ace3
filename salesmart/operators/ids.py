"""Dense, gap-free numbering in a total order, without a single-partition sort.

A global ``row_number()`` moves every row to one task. Instead the rows are
range-partitioned on the sort key, each partition is sorted locally and tagged
with ``monotonically_increasing_id`` (partition index in the upper bits, row
index in the lower 33), and a table with one row per partition gives each
partition its running offset. That table's size is the partition count, which
the caller fixes, so broadcasting it is safe.

Range bounds are sampled, so the tagged rows are checkpointed (reliably, into
the session's shared folder) before they are read twice: once for the
partition sizes and once for the ids. A lost executor then re-reads the
checkpoint instead of re-sampling different bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpointing

_ROW_BITS = 33
_TAG = "_row_tag"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _tagged(df: DataFrame, order: Sequence[str | Column], num_partitions: int | None) -> DataFrame:
    ensure_checkpointing(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return ranged.withColumn(_TAG, F.monotonically_increasing_id()).checkpoint(eager=True)


def _part() -> Column:
    return F.shiftright(F.col(_TAG), _ROW_BITS)


def _row() -> Column:
    return F.col(_TAG).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))


def _unless_too_long(offset: Column) -> Column:
    """``offset``, or a failed job where a partition has more rows than the tag can tell apart.

    Such rows carry tags of the next partition, where some tags then occur twice.
    """
    whole = F.max(_row()) - F.min(_row()) + 1 == F.count(F.lit(1))
    problem = F.raise_error(F.lit(f"more than 2^{_ROW_BITS} rows in one partition: number with more partitions"))
    return F.when(whole, offset).otherwise(problem.cast("bigint"))


def assign_dense_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str = "seq",
    start: int = 1,
    num_partitions: int | None = None,
    within: str | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order``; ties are broken arbitrarily.

    Give a total order (end it with a unique key) when the ids must not depend
    on partitioning. With ``within`` (a column with few distinct values that
    ``order`` starts with), numbering restarts at ``start`` for each of its
    values, so several small key sets are numbered in one pass; the offset
    table then has one row per (partition, value).
    """
    if within is not None:
        first = order[0]
        assert (first if isinstance(first, str) else None) == within, "order must start with the within column"
    tagged = _tagged(df, order, num_partitions)
    groups = [within] if within else []
    local = _row()
    sizes = tagged.groupBy(_part().alias("_part"), *groups).agg(
        _unless_too_long(F.count(F.lit(1))).alias("_rows"), F.min(local).alias("_first")
    )
    running = Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    offsets = sizes.select(
        F.col("_part").alias("_offset_part"),
        *[F.col(g).alias(f"_offset_{g}") for g in groups],
        (F.sum("_rows").over(running) - F.col("_rows") - F.col("_first")).alias("_offset"),
    )
    cond = _part() == F.col("_offset_part")
    for g in groups:
        cond = cond & (F.col(g) == F.col(f"_offset_{g}"))
    joined = tagged.join(F.broadcast(offsets), cond)
    return joined.select(*df.columns, (F.col("_offset") + local + F.lit(start)).cast("bigint").alias(id_col))


def running_offsets(
    df: DataFrame,
    order: Sequence[str | Column],
    weight: str,
    out_col: str = "offset",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = the sum of ``weight`` over all rows before this one in ``order``.

    Used to number the items of many lists consecutively: a list's first item
    gets ``offset + 1``, without sorting the items themselves.
    """
    tagged = _tagged(df, order, num_partitions)
    totals = tagged.groupBy(_part().alias("_part")).agg(_unless_too_long(F.sum(weight)).alias("_weight"))
    offsets = totals.select(
        "_part", (F.sum("_weight").over(Window.orderBy("_part")) - F.col("_weight")).alias("_offset")
    )
    inside = Window.partitionBy(_part()).orderBy(F.col(_TAG)).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_before", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    joined = within.join(F.broadcast(offsets), _part() == F.col("_part"))
    return joined.select(*df.columns, (F.col("_offset") + F.col("_before")).cast("bigint").alias(out_col))
