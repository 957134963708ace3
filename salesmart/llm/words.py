"""Column expressions over the words of a text.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def text_of(column: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array when it has none."""
    return F.array_remove(F.split(text, BLANKS), "")


def unused(columns: list[str], name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all ``columns``, whatever their case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def window_hashes(hashes: str, width: int) -> Column:
    """One 64-bit hash per run of ``width`` neighbours in the bigint array column ``hashes``.

    Hashes of runs are made from two overlapping shorter runs, so a run of eight
    takes three steps. An array with fewer elements has no run.
    """

    def pairs(level: str, shift: int) -> str:
        return let("h", level, f"zip_with(h, slice(h, {shift} + 1, size(h)), (a, b) -> xxhash64(a, b))")

    level, covered = hashes, 1
    while covered < width:
        shift = min(covered, width - covered)
        level, covered = pairs(level, shift), covered + shift
    return F.expr(f"IF(size({hashes}) < {width}, CAST(array() AS array<bigint>), slice({level}, 1, greatest(size({hashes}) - {width - 1}, 0)))")
