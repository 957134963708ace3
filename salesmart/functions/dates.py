"""Calendar labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first; a report shows these, not abbreviations.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(d: Column | str) -> Column:
    return F.year(_col(d)).cast("bigint")


def month_of(d: Column | str) -> Column:
    return F.month(_col(d)).cast("bigint")


def quarter_label(d: Column | str) -> Column:
    """'Q1'..'Q4' for months 1-3, 4-6, 7-9 and 10-12."""
    return quarter_label_of_number(F.quarter(_col(d)))


def quarter_label_of_number(q: Column | str) -> Column:
    """'Q1'..'Q4' for quarter number 1-4 (label after grouping on the number, not per line)."""
    return F.concat(F.lit("Q"), _col(q).cast("string"))


def month_name_of_number(m: Column | str) -> Column:
    """Full English name of month number 1-12."""
    names = F.array(*[F.lit(name) for name in MONTH_NAMES])
    return F.element_at(names, _col(m).cast("int"))


def month_name(d: Column | str) -> Column:
    """Full English name of the date's month."""
    return month_name_of_number(F.month(_col(d)))


def parse_yyyymmdd(text: Column | str) -> Column:
    """An eight-digit yyyyMMdd text as a date; null when it is not a valid date."""
    t = _col(text)
    return F.when(t.rlike("^[0-9]{8}\\z"), F.try_to_date(t, "yyyyMMdd"))
