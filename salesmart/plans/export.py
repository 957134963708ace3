"""Checks on raw export files, and the load of export files into the snowflake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.frames import literal_frame
from salesmart.functions.checks import DECIMAL_PATTERN, INTEGER_PATTERN, is_date_text
from salesmart.functions.text import split_fields, split_list, strip_quotes
from salesmart.plans.normalize import TABLE_NAMES, NormalizedTables, build_tables
from salesmart.plans.quality import check_constraints
from salesmart.sources.export_files import as_packed_records, export_headers, scan_packed_tsv
from salesmart.session import ensure_checkpointing
from salesmart.sources.store import TableStore
from salesmart.tables import EXPORT_FIELDS


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose tab-split field count differs from their header's: short or long."""
    heads = export_headers(lines).select("file_id", "header_fields")
    data = lines.filter(F.col("line_no") > 1).select(
        "file_id", "line_no", F.size(split_fields("line")).cast("bigint").alias("fields")
    )
    off = data.join(heads, "file_id").filter(F.col("fields") != F.col("header_fields"))
    return off.select(
        "file_id",
        "line_no",
        "fields",
        F.col("header_fields").alias("expected"),
        F.when(F.col("fields") < F.col("header_fields"), "short").otherwise("long").alias("reason"),
    )


def export_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: header width, data lines, readable records, rejected lines and ProductName items carried."""
    heads = export_headers(lines)
    data = lines.filter(F.col("line_no") > 1).select("file_id", split_fields("line").alias("fields"))
    joined = data.join(heads.select("file_id", "header_fields", "_at_ProductName"), "file_id")
    is_record = F.size("fields") >= F.col("header_fields")
    items = F.when(
        is_record & F.col("_at_ProductName").isNotNull(),
        F.size(split_list(strip_quotes(F.element_at("fields", F.col("_at_ProductName").cast("int"))))),
    ).otherwise(F.lit(0))
    per_file = joined.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(is_record).alias("records"),
        F.sum(items).alias("items"),
    )
    out = heads.select("file_id", "header_fields").join(per_file, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_id",
        "header_fields",
        F.coalesce(F.col("data_lines"), zero).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("records"), zero).cast("bigint").alias("records"),
        (F.coalesce(F.col("data_lines"), zero) - F.coalesce(F.col("records"), zero)).cast("bigint").alias("rejected"),
        F.coalesce(F.col("items"), zero).cast("bigint").alias("items"),
    )


def _item_rule(field: str, bad) -> Column:
    items = split_list(F.col(field))
    failing = F.filter(items, bad)
    return F.when(
        F.col(field).isNull(), F.struct(F.lit(1).cast("bigint").alias("n"), F.lit(None).cast("string").alias("first"))
    ).when(
        F.size(failing) > 0, F.struct(F.size(failing).cast("bigint").alias("n"), F.element_at(failing, 1).alias("first"))
    )


def value_problems(records: DataFrame) -> DataFrame:
    """One row per (record, failing rule): file_id, line_no, field, bad_items, first_bad."""
    rules = {
        "Name": F.when(
            F.col("Name").isNull(), F.struct(F.lit(1).cast("bigint").alias("n"), F.lit(None).cast("string").alias("first"))
        ).when(
            F.instr("Name", " ") == 0, F.struct(F.lit(1).cast("bigint").alias("n"), F.col("Name").alias("first"))
        ),
        "ProductUnitPrice": _item_rule("ProductUnitPrice", lambda x: ~x.rlike(DECIMAL_PATTERN)),
        "QuantityOrderded": _item_rule("QuantityOrderded", lambda x: ~x.rlike(INTEGER_PATTERN)),
        "OrderDate": _item_rule("OrderDate", lambda x: ~is_date_text(x)),
    }
    checks = F.array(*[F.struct(F.lit(f).alias("field"), r.alias("r")) for f, r in rules.items()])
    found = records.select("file_id", "line_no", F.explode(F.filter(checks, lambda c: c["r"].isNotNull())).alias("c"))
    return found.select(
        "file_id",
        "line_no",
        F.col("c.field").alias("field"),
        F.col("c.r.n").alias("bad_items"),
        F.col("c.r.first").alias("first_bad"),
    )


def validate_export_values(lines: DataFrame) -> DataFrame:
    """Export records whose values would break the normalised load."""
    records, _ = scan_packed_tsv(lines)
    return value_problems(records)


def record_set_aside_reason(records: DataFrame) -> Column:
    """Why an export record must be set aside before the load, or null when it can be loaded.

    A missing column, a name without a space, a list shorter than the
    ProductName list, or an unreadable price, quantity or date item. Items past
    the end of the ProductName list are never loaded, so they are not looked at.
    """
    missing = None
    for f in EXPORT_FIELDS:
        cond = F.col(f).isNull()
        missing = cond if missing is None else missing | cond
    n = F.size(split_list("ProductName"))
    lists = ["ProductCategory", "ProductCategoryDescription", "ProductUnitPrice", "QuantityOrderded", "OrderDate"]
    short = None
    for c in lists:
        cond = F.size(split_list(c)) < n
        short = cond if short is None else short | cond

    def loaded(field: str) -> Column:
        return F.slice(split_list(field), 1, n)

    return (
        F.when(missing, F.lit("missing column"))
        .when(F.instr("Name", " ") == 0, F.lit("name without a space"))
        .when(short, F.lit("short list"))
        .when(F.exists(loaded("ProductUnitPrice"), lambda x: ~x.rlike(DECIMAL_PATTERN)), F.lit("unreadable price"))
        .when(
            F.exists(loaded("QuantityOrderded"), lambda x: ~x.rlike(INTEGER_PATTERN) | x.try_cast("bigint").isNull()),
            F.lit("unreadable quantity"),
        )
        .when(F.exists(loaded("OrderDate"), lambda x: ~is_date_text(x)), F.lit("unreadable date"))
    )


def split_export_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loadable packed records and the quarantine (file_id, line_no, reason) of lines and records set aside.

    The parsed records are checkpointed once, so the six table builders and
    the quarantine read them instead of re-parsing the export lines.
    """
    records, short = scan_packed_tsv(lines)
    reasoned = records.withColumn("_reason", record_set_aside_reason(records)).checkpoint(eager=True)
    good = as_packed_records(reasoned.filter(F.col("_reason").isNull()).drop("_reason"))
    bad = reasoned.filter(F.col("_reason").isNotNull()).select("file_id", "line_no", F.col("_reason").alias("reason"))
    quarantine = short.select("file_id", "line_no", F.lit("short line").alias("reason")).unionByName(bad)
    return good, quarantine


def export_quarantine_report(lines: DataFrame) -> DataFrame:
    """file_id, reason, lines: per export file, how many data lines the load sets aside for each reason.

    The rules are the load's own: a line with fewer fields than its file's
    header is a 'short line' (blank lines included), and a record is set aside
    for the first rule of ``record_set_aside_reason`` it breaks. Files and
    reasons with nothing set aside do not appear. Counted map-side per file
    and reason, so a file holding most of the lines costs one partial count
    per task.
    """
    records, short = scan_packed_tsv(lines)
    bad = records.select("file_id", "line_no", record_set_aside_reason(records).alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    set_aside = short.select("file_id", "line_no", F.lit("short line").alias("reason")).unionByName(bad)
    return set_aside.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


def load_snowflake_from_export(lines: DataFrame, store: TableStore, files: DataFrame | None = None) -> DataFrame:
    """Load export files into the six tables, audit them, replace the stored set and report row counts.

    Short lines and bad records are written to the store's quarantine table,
    with the name of their file where ``files`` (file_id, file) has it.
    The tables are written to fresh folders first and audited from those
    files; only when the audit finds no violation are the six tables and the
    quarantine committed together, so readers see either the previous load or
    this one, never a mix.
    """
    spark = lines.sparkSession
    ensure_checkpointing(spark)
    good, quarantine = split_export_records(lines)
    if files is not None:
        quarantine = quarantine.join(files, "file_id", "left").select("file", *quarantine.columns)
    staged = store.stage({**build_tables(good).tables(), "Quarantine": quarantine})
    written = NormalizedTables(*(store.read_entry(staged[name]) for name in TABLE_NAMES))
    problems = check_constraints(written.as_snowflake()).filter(F.col("violations") != 0).collect()
    if problems:
        raise ValueError(f"built tables violate constraints: {[tuple(p) for p in problems]}")
    counts = store.commit(staged)
    return literal_frame(spark, [(name, counts[name]) for name in TABLE_NAMES], "table string, rows bigint")


# Reference SQL (DuckDB dialect) over the export_lines view.
_HEADERS = """
    h AS (SELECT file_id, string_split(line, chr(9)) AS hf FROM export_lines WHERE line_no = 1),
    d AS (SELECT e.file_id, e.line_no, string_split(e.line, chr(9)) AS f, h.hf
          FROM export_lines e JOIN h ON h.file_id = e.file_id WHERE e.line_no > 1)"""


def _field(name: str) -> str:
    at = f"(len(hf) - list_position(list_reverse(hf), '{name}') + 1)"
    return f"CASE WHEN coalesce(list_position(list_reverse(hf), '{name}'), 0) > 0 " \
           f"THEN regexp_replace(f[{at}], '^\"+|\"+$', '', 'g') END"


SCAN_PACKED_TSV_SQL = f"""
WITH {_HEADERS}
SELECT file_id, line_no, {', '.join(f'{_field(n)} AS {n}' for n in EXPORT_FIELDS)}
FROM d WHERE len(f) >= len(hf)"""

VALIDATE_EXPORT_LINES_SQL = f"""
WITH {_HEADERS}
SELECT file_id, line_no, CAST(len(f) AS BIGINT) AS fields, CAST(len(hf) AS BIGINT) AS expected,
       CASE WHEN len(f) < len(hf) THEN 'short' ELSE 'long' END AS reason
FROM d WHERE len(f) <> len(hf)"""

EXPORT_FILE_SUMMARY_SQL = f"""
WITH {_HEADERS},
    per AS (SELECT file_id, count(*) AS data_lines, count(*) FILTER (WHERE len(f) >= len(hf)) AS records,
                   sum(CASE WHEN len(f) >= len(hf) AND coalesce(list_position(list_reverse(hf), 'ProductName'), 0) > 0
                            THEN len(string_split({_field('ProductName')}, ';')) ELSE 0 END) AS items
            FROM d GROUP BY file_id)
SELECT h.file_id, CAST(len(h.hf) AS BIGINT) AS header_fields, CAST(coalesce(data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(records, 0) AS BIGINT) AS records,
       CAST(coalesce(data_lines, 0) - coalesce(records, 0) AS BIGINT) AS rejected,
       CAST(coalesce(items, 0) AS BIGINT) AS items
FROM h LEFT JOIN per ON per.file_id = h.file_id"""

_BAD_DATE = "NOT (regexp_full_match(x, '[0-9]{8}') AND try_strptime(x, '%Y%m%d') IS NOT NULL)"

VALIDATE_EXPORT_VALUES_SQL = f"""
WITH {_HEADERS},
    r AS (SELECT file_id, line_no, {', '.join(f'{_field(n)} AS {n}' for n in EXPORT_FIELDS)}
          FROM d WHERE len(f) >= len(hf)),
    bad AS (
      SELECT file_id, line_no, 'Name' AS field, 1 AS bad_items, Name AS first_bad
      FROM r WHERE Name IS NULL OR strpos(Name, ' ') = 0
      UNION ALL
      SELECT file_id, line_no, 'ProductUnitPrice', coalesce(len(b), 1), b[1]
      FROM (SELECT *, list_filter(string_split(ProductUnitPrice, ';'),
                                  lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?')) AS b FROM r)
      WHERE ProductUnitPrice IS NULL OR len(b) > 0
      UNION ALL
      SELECT file_id, line_no, 'QuantityOrderded', coalesce(len(b), 1), b[1]
      FROM (SELECT *, list_filter(string_split(QuantityOrderded, ';'), lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+')) AS b
            FROM r)
      WHERE QuantityOrderded IS NULL OR len(b) > 0
      UNION ALL
      SELECT file_id, line_no, 'OrderDate', coalesce(len(b), 1), b[1]
      FROM (SELECT *, list_filter(string_split(OrderDate, ';'), lambda x: {_BAD_DATE}) AS b FROM r)
      WHERE OrderDate IS NULL OR len(b) > 0)
SELECT file_id, line_no, field, CAST(bad_items AS BIGINT) AS bad_items, first_bad FROM bad"""
