"""Unnesting parallel ``;``-separated lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import LIST_SEP, split_list


def spread(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition few, wide records by ``keys`` (record_no by default) over the cluster before exploding them.

    Packed records are few and long (thousands of items each), so a small
    input file would otherwise be exploded by one task.
    """
    spark = df.sparkSession
    target = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(target, *(keys or ("record_no",)))


def zipped_length(cols: Sequence[str], sep: str = LIST_SEP) -> Column:
    """Number of positions the lists in ``cols`` zip to: the shortest list's length."""
    sizes = [F.size(split_list(c, sep)) for c in cols]
    return sizes[0] if len(sizes) == 1 else F.least(*sizes)


def zip_explode(
    df: DataFrame,
    cols: Sequence[str],
    keep: Sequence[str | Column] = (),
    sep: str = LIST_SEP,
    pos_col: str = "pos",
    length_of: Sequence[str] | None = None,
    outer: bool = False,
) -> DataFrame:
    """One row per position of the parallel lists in ``cols``.

    Every cell is split on every ``sep`` (empty items kept, nothing trimmed) and
    the lists are zipped by position up to the shortest one, or up to the
    shortest of ``length_of`` when given. The output holds ``keep``, ``pos``
    (0-based, bigint) and one text column per list. Each list is cut before it
    is zipped, so the packed cells are never copied onto the exploded rows. With
    ``outer`` a row whose lists are null is kept as one row without an item.
    """
    lists = {c: split_list(c, sep) for c in cols}
    m = zipped_length(length_of or cols, sep)
    zipped = F.arrays_zip(*[F.slice(a, 1, m).alias(c) for c, a in lists.items()])
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = df.select(*keep, explode(zipped).alias(pos_col, "_item"))
    return exploded.select(
        *[c for c in exploded.columns if c not in (pos_col, "_item")],
        F.col(pos_col).cast("bigint").alias(pos_col),
        *[F.col(f"_item.{c}").alias(c) for c in cols],
    )
