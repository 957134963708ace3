"""Keeping the first or last row per key in a stated order.

Both are a grouped ``min_by``/``max_by`` on a struct, which Spark aggregates
partially on the map side, so a key that holds a large share of the rows is
combined before the shuffle instead of landing whole on one task. Neither
``first`` nor ``dropDuplicates`` says which row survives, so they are not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], fn) -> DataFrame:
    carried = [c for c in values if c not in keys]
    payload = F.struct(*[F.col(c) for c in carried]) if carried else F.lit(None)
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(fn(payload, ordering).alias("_kept"))
    return picked.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in carried])


def first_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each distinct ``keys``, the ``values`` of its row that is smallest in ``order``."""
    return _pick(df, keys, order, values, F.min_by)


def last_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each distinct ``keys``, the ``values`` of its row that is largest in ``order``."""
    return _pick(df, keys, order, values, F.max_by)
