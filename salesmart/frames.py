"""Small DataFrames from driver-side values.

``createDataFrame`` on a Python list goes through a Python RDD, which starts
Python workers just to read back a few rows, and a literal per value costs a
gateway call each. ``literal_frame`` instead ships the rows as one JSON text
literal that the JVM parses. It is meant for lists bounded by something other
than the data (manifests, row counts, one status per distinct query text).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: str | T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (text, numbers, booleans or nulls) with ``schema``."""
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    fields = struct.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    payload = json.dumps([{f.name: v for v, f in zip(row, fields)} for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(payload), T.ArrayType(struct))))

