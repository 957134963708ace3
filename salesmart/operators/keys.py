"""Replacing natural keys by ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.checks import fail_unless


def resolve_keys(df: DataFrame, key_map: DataFrame, on: str, key: str, id_col: str, what: str | None = None) -> DataFrame:
    """Replace column ``on`` of ``df`` by ``id_col`` from ``key_map`` (``key`` -> ``id_col``), in place.

    The match is an exact equi-join; a value without a match fails the job with
    an error naming it, so rows are never dropped silently. Spark broadcasts
    the key map when its size allows and shuffles both sides otherwise.
    """
    label = what or on
    ids = key_map.select(F.col(key).alias("_key"), F.col(id_col).alias("_id"))
    joined = df.join(ids, df[on] == ids["_key"], "left")
    checked = fail_unless(
        joined,
        F.col("_id").isNotNull(),
        F.concat(F.lit(f"unknown {label}: "), F.coalesce(F.col(on).cast("string"), F.lit("NULL"))),
    )
    return checked.select(*[F.col("_id").alias(id_col) if c == on else F.col(c) for c in df.columns])
