"""Value rules for export items, and lazy job failure.

A failed rule must stop the job, but Catalyst prunes a ``raise_error`` that sits
in a column nobody reads, so failures are raised from a filter predicate, which
is always evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign, digits, optionally a point and more digits.
DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"
# Optional sign followed by digits.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(item: Column | str) -> Column:
    return _col(item).rlike(DECIMAL_PATTERN)


def is_integer_text(item: Column | str) -> Column:
    return _col(item).rlike(INTEGER_PATTERN) & _col(item).try_cast("bigint").isNotNull()


def is_date_text(item: Column | str) -> Column:
    t = _col(item)
    return t.rlike("^[0-9]{8}\\z") & F.try_to_date(t, "yyyyMMdd").isNotNull()


def fail_unless(df: DataFrame, ok: Column, message: Column | str) -> DataFrame:
    """Keep every row, but fail the job on the first row where ``ok`` is not true."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.filter(F.when(F.coalesce(ok, F.lit(False)), F.lit(True)).otherwise(F.raise_error(msg).cast("boolean")))
