"""Text helpers: packed list cells, export fields, names and model-written SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEP = ";"

# The characters Python's str.strip() removes by default (str.isspace), in
# code-point order: TAB, LF, VT, FF, CR, the separators FS, GS, RS, US, SPACE,
# NEL, NBSP, OGHAM SPACE MARK, EN QUAD .. HAIR SPACE (U+2000-U+200A), LINE
# SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(cell: Column | str, sep: str = LIST_SEP) -> Column:
    """Split a packed cell on every separator, keeping empty items (an empty cell is one item)."""
    return F.split(_col(cell), F.lit(sep), -1)


def split_fields(line: Column | str) -> Column:
    """Split an export line on every tab, quotes notwithstanding."""
    return F.split(_col(line), F.lit("\t"), -1)


def strip_quotes(value: Column | str) -> Column:
    """Remove all leading and trailing double-quote characters, nothing else."""
    return F.btrim(_col(value), F.lit('"'))


def strip_space(value: Column | str) -> Column:
    """Strip leading and trailing white space the way Python's str.strip() does.

    ``btrim`` with a character set only looks at the two ends, where a regular
    expression would test every position of the text.
    """
    return F.btrim(_col(value), F.lit(WHITESPACE))


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def first_name_of(name: Column | str) -> Column:
    """Text before the first space."""
    return F.substring_index(_col(name), " ", 1)


def last_name_of(name: Column | str) -> Column:
    """Everything after the first space, which may itself hold spaces."""
    n = _col(name)
    return F.substr(n, F.instr(n, " ") + 1)


def clean_model_sql(reply: Column | str) -> Column:
    """Bare SQL from a model's raw reply.

    In order: strip white space; delete every lower-case '```sql' opener, then
    every remaining backtick, and strip; drop a leading 'sql' plus space (any
    case) and strip, then a leading 'sql' plus newline (any case) and strip;
    remove all trailing semicolons and strip; rewrite exact 'COUNT(id)' and
    'count(id)' to 'COUNT(*)'. Other text, prose included, is kept.
    """
    s = strip_space(_col(reply))
    s = F.replace(s, F.lit("```sql"), F.lit(""))
    s = strip_space(F.replace(s, F.lit("`"), F.lit("")))
    s = strip_space(F.regexp_replace(s, "^[sS][qQ][lL] ", ""))
    s = strip_space(F.regexp_replace(s, "^[sS][qQ][lL]\\n", ""))
    s = strip_space(F.regexp_replace(s, ";+\\z", ""))
    s = F.replace(s, F.lit("COUNT(id)"), F.lit("COUNT(*)"))
    return F.replace(s, F.lit("count(id)"), F.lit("COUNT(*)"))
