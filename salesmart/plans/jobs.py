"""Jobs that write: nightly reports, table replacement, lazy materialisation and CSV export."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.frames import literal_frame
from salesmart.functions.text import full_name
from salesmart.plans import reports
from salesmart.plans.export import load_snowflake_from_export
from salesmart.plans.flatten import flatten_orders
from salesmart.plans.normalize import TABLE_NAMES, NormalizedTables, build_tables
from salesmart.session import ensure_checkpointing
from salesmart.sources.csv_files import sink_flat_csv
from salesmart.sources.store import TableStore, row_count
from salesmart.sources.text_files import read_numbered_lines
from salesmart.tables import Snowflake

NIGHTLY_REPORTS = (
    "customer_order_lines",
    "customer_total",
    "sales_by_customer",
    "sales_by_region",
    "sales_by_country",
    "country_rank_in_region",
    "top_country_per_region",
    "customer_quarterly_sales",
    "top_customers_per_quarter",
    "monthly_sales_rank",
    "max_days_without_order",
)


def _counts(spark: SparkSession, counts: dict[str, int], key: str) -> DataFrame:
    rows = [(name, int(n)) for name, n in counts.items()]
    return literal_frame(spark, rows, f"{key} string, rows bigint")


def report_results(sf: Snowflake, customer_name: str | None) -> dict[str, DataFrame]:
    """Report name -> result of the eleven reports; the two on one customer take ``customer_name``."""
    named = {"customer_order_lines", "customer_total"}
    return {n: getattr(reports, n)(sf, customer_name) if n in named else getattr(reports, n)(sf) for n in NIGHTLY_REPORTS}


def with_day_sums(sf: Snowflake, store: TableStore) -> Snowflake:
    """``sf`` with its order lines also summed by customer and day, written once to ``store`` for all reports."""
    return replace(sf, day_sums=store.read_entry(store.stage({"day_sums": reports.day_sums(sf)})["day_sums"]))


def nightly_reports(sf: Snowflake, store: TableStore, customer_name: str | None) -> DataFrame:
    """Run the eleven reports, replace each stored result as a whole, and return report, rows.

    The order lines are scanned twice: once for their sums by customer and day, which
    are stored and from which ten reports derive, and once for the lines of one
    customer. The reports are written concurrently to fresh folders and committed
    together once all are written; a report that fails stops the job and every
    previous result stays in force.
    """
    staged = store.stage({"day_sums": reports.day_sums(sf)})
    shared = replace(sf, day_sums=store.read_entry(staged["day_sums"]))
    results = store.stage(report_results(shared, customer_name))
    written = store.commit({**staged, **results})
    return _counts(sf.order_detail.sparkSession, {name: written[name] for name in NIGHTLY_REPORTS}, "report")


# The column that a report adds up to one figure: the first of these that it has.
MEASURES = ("Total", "CountryTotal", "MaxDaysWithoutOrder")


def report_totals(store: TableStore) -> DataFrame:
    """report, rows and total (the sum of the report's measure, null when it has none) of the stored reports."""
    manifest, totals = store.manifest(), []
    for name in NIGHTLY_REPORTS:
        result = store.read_entry(manifest[name])
        measure = next(c for c in MEASURES if c in result.columns)
        total = F.sum(F.col(measure).cast("decimal(38,4)")).cast("double").alias("total")
        totals.append(result.agg(F.lit(name).alias("report"), F.lit(row_count(manifest[name])).cast("bigint").alias("rows"), total))
    return reduce(DataFrame.unionByName, totals)


def refresh_reports_from_files(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Load a folder of export text files, run the eleven reports on what was stored, and total them.

    The six tables, the quarantine (file, file_id, line_no, reason) and the reports
    are kept in ``store``; each load replaces the previous one as a whole.
    """
    lines, files = read_numbered_lines(spark, folder)
    load_snowflake_from_export(lines, store, files)
    stored = stored_snowflake(store)
    nightly_reports(stored, store, name_of_customer(stored, 1))
    return report_totals(store)


def name_of_customer(sf: Snowflake, customer_id: int) -> str | None:
    """Full name of one customer id (one row is fetched)."""
    row = sf.customer_dim.filter(F.col("customer_id") == customer_id).select(full_name().alias("n")).first()
    return None if row is None else row["n"]


def sink_table_overwrite(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Replace each named table in ``store`` with its new content, all in one commit; report rows written."""
    spark = next(iter(tables.values())).sparkSession
    return _counts(spark, store.write_all(tables), "table")


def store_normalized(records: DataFrame, store: TableStore) -> DataFrame:
    """Build the six normalised tables, keep them in ``store`` in one commit, and report table, rows."""
    ensure_checkpointing(records.sparkSession)
    return sink_table_overwrite(build_tables(records).tables(), store)


def stored_snowflake(store: TableStore) -> Snowflake:
    """The normalised tables last committed to ``store``, ready for the reports."""
    current = store.manifest()
    missing = [name for name in TABLE_NAMES if name not in current]
    if missing:
        raise KeyError(f"{store.root} lacks the tables {', '.join(missing)}")
    return NormalizedTables(*(store.read_entry(current[name]) for name in TABLE_NAMES)).as_snowflake()


def materialize_if_missing(records: DataFrame, store: TableStore) -> DataFrame:
    """The OrderDetail table from ``store``, building and committing all six tables first when absent.

    A store holds OrderDetail only after a commit that wrote all six tables, so
    a stopped run is never mistaken for a complete one; the rebuild is the
    same deterministic load, so a restart gives the same rows and ids.
    """
    if not store.has(*TABLE_NAMES):
        ensure_checkpointing(records.sparkSession)
        store.write_all(build_tables(records).tables())
    return store.read("OrderDetail")


def export_flat_csv(records: DataFrame, path: str) -> DataFrame:
    """Flatten packed records and write them as a headed CSV folder; one row: rows written."""
    return sink_flat_csv(flatten_orders(records), path)


# Reference SQL (DuckDB dialect) for the row counts the writing jobs report.
SINK_FLAT_CSV_SQL = 'SELECT count(*) AS "rows" FROM flat_orders'

SINK_TABLE_OVERWRITE_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*) AS \"rows\" FROM {name}"
    for name in ("region_dim", "country_dim", "category_dim", "customer_dim", "product_dim", "order_detail")
)


def nightly_reports_sql(report_sql: dict[str, str]) -> str:
    """Row counts of the eleven reports, given each report's reference SQL."""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS report, (SELECT count(*) FROM ({report_sql[name]})) AS \"rows\"" for name in NIGHTLY_REPORTS
    )
