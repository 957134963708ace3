"""Every job of the package as a function of (spark, data_dir).

``data_dir`` holds the stored tables as ``<name>.parquet``: the snowflake
(region_dim, country_dim, category_dim, customer_dim, product_dim,
order_detail), the flat lines (flat_orders), the packed exports
(packed_records, export_lines) and the log of model replies (model_replies).
Jobs that write put their output under the session's shared folder
(``spark.checkpoint.dir``), in a sub-folder named after the job.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.ids import assign_dense_ids as _dense_ids
from salesmart.operators.lists import spread, zip_explode as _zip_explode
from salesmart.plans import adhoc, approx, baskets, changes, delivery, export, flat_reports, flatten, forecast, jobs, normalize, privacy, quality, reports
from salesmart.session import checkpoint_root, ensure_checkpointing
from salesmart.sources.csv_files import sink_flat_csv as _sink_flat_csv
from salesmart.sources.store import TableStore
from salesmart.sources import export_files
from salesmart.streaming import jobs as streams
from salesmart.streaming.reports import start_nightly_reports
from salesmart.tables import SNOWFLAKE_TABLES, load_snowflake, read_table


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job run from the catalog writes: ``<spark.checkpoint.dir>/salesmart/<job>/<input key>``.

    The input key is a digest of ``data_dir``, so runs over different inputs
    never share output, stores or streaming checkpoints.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/salesmart/{job}/{key}"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpointing(spark)
    return read_table(spark, data_dir, "packed_records")


def _snowflake(spark: SparkSession, data_dir: str):
    return load_snowflake(spark, data_dir)


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_orders")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def customer_one_name(spark: SparkSession, data_dir: str) -> str:
    """The full name of customer_id 1, the house account the named reports are run for."""
    return jobs.name_of_customer(_snowflake(spark, data_dir), 1)


# ---------------------------------------------------------------- snowflake reports


def customer_order_lines(spark, data_dir):
    sf = _snowflake(spark, data_dir)
    return reports.customer_order_lines(sf, jobs.name_of_customer(sf, 1))


def customer_total(spark, data_dir):
    sf = _snowflake(spark, data_dir)
    return reports.customer_total(sf, jobs.name_of_customer(sf, 1))


def sales_by_customer(spark, data_dir):
    return reports.sales_by_customer(_snowflake(spark, data_dir))


def sales_by_region(spark, data_dir):
    return reports.sales_by_region(_snowflake(spark, data_dir))


def sales_by_country(spark, data_dir):
    return reports.sales_by_country(_snowflake(spark, data_dir))


def country_rank_in_region(spark, data_dir):
    return reports.country_rank_in_region(_snowflake(spark, data_dir))


def top_country_per_region(spark, data_dir):
    return reports.top_country_per_region(_snowflake(spark, data_dir))


def customer_quarterly_sales(spark, data_dir):
    return reports.customer_quarterly_sales(_snowflake(spark, data_dir))


def top_customers_per_quarter(spark, data_dir):
    return reports.top_customers_per_quarter(_snowflake(spark, data_dir))


def monthly_sales_rank(spark, data_dir):
    return reports.monthly_sales_rank(_snowflake(spark, data_dir))


def max_days_without_order(spark, data_dir):
    return reports.max_days_without_order(_snowflake(spark, data_dir))


def sales_by_category(spark, data_dir):
    return reports.sales_by_category(_snowflake(spark, data_dir))


def top_products_by_revenue(spark, data_dir):
    return reports.top_products_by_revenue(_snowflake(spark, data_dir))


def monthly_sales_by_year(spark, data_dir):
    return reports.monthly_sales_by_year(_snowflake(spark, data_dir))


def yearly_sales_by_region(spark, data_dir):
    return reports.yearly_sales_by_region(_snowflake(spark, data_dir))


def customer_order_gaps(spark, data_dir):
    return reports.customer_order_gaps(_snowflake(spark, data_dir))


def country_share_of_region(spark, data_dir):
    return reports.country_share_of_region(_snowflake(spark, data_dir))


def top_customers_per_country(spark, data_dir):
    return reports.top_customers_per_country(_snowflake(spark, data_dir))


def customer_retention(spark, data_dir):
    return reports.customer_retention(_snowflake(spark, data_dir))


def sales_cube(spark, data_dir):
    """The cube, kept as a table that each run replaces."""
    store = TableStore(spark, output_dir(spark, "sales_cube", data_dir))
    store.write("sales_cube", reports.sales_cube(_snowflake(spark, data_dir)))
    return store.read("sales_cube")


def forecast_category_sales(spark, data_dir):
    return forecast.forecast_category_sales(_snowflake(spark, data_dir))


def products_bought_together(spark, data_dir):
    return baskets.products_bought_together(read_table(spark, data_dir, "web_orders"))


def recommend_products(spark, data_dir):
    """Ten products for each web customer, from the orders before July 2024; later orders can judge them."""
    return baskets.recommend_products(read_table(spark, data_dir, "web_orders"), dt.date(2024, 7, 1))


def customer_lifetime_summary(spark, data_dir):
    return reports.customer_lifetime_summary(_snowflake(spark, data_dir))


def approx_distinct_customers_by_month(spark, data_dir):
    return approx.approx_distinct_customers_by_month(read_table(spark, data_dir, "order_detail"))


def approx_distinct_products_by_region(spark, data_dir):
    return approx.approx_distinct_products_by_region(_snowflake(spark, data_dir))


def approx_line_amount_quantiles(spark, data_dir):
    return approx.approx_line_amount_quantiles(_snowflake(spark, data_dir))


# ---------------------------------------------------------------- audits


def check_constraints(spark, data_dir):
    return quality.check_constraints(_snowflake(spark, data_dir))


def orphan_order_lines(spark, data_dir):
    return quality.orphan_order_lines(_snowflake(spark, data_dir))


def duplicate_customer_names(spark, data_dir):
    return quality.duplicate_customer_names(_snowflake(spark, data_dir))


def conflicting_product_prices(spark, data_dir):
    return quality.conflicting_product_prices(_records(spark, data_dir))


def conflicting_category_descriptions(spark, data_dir):
    return quality.conflicting_category_descriptions(_records(spark, data_dir))


def conflicting_country_regions(spark, data_dir):
    return quality.conflicting_country_regions(_records(spark, data_dir))


def ragged_records(spark, data_dir):
    return quality.ragged_records(_records(spark, data_dir))


def lost_lines_of_repeated_names(spark, data_dir):
    return quality.lost_lines_of_repeated_names(_records(spark, data_dir))


def repeated_flat_lines(spark, data_dir):
    return quality.repeated_flat_lines(_flat(spark, data_dir))


def country_spelling_variants(spark, data_dir):
    return quality.country_spelling_variants(_flat(spark, data_dir))


def reconcile_flat_and_normalized(spark, data_dir):
    return flatten.reconcile_flat_and_normalized(_records(spark, data_dir))


# ---------------------------------------------------------------- normalisation


def zip_explode(spark, data_dir):
    records = _records(spark, data_dir)
    lists = ["product_name", "quantity_orderded", "order_date"]
    return _zip_explode(spread(records), lists, keep=["record_no"]).select("record_no", "pos", *lists)


def first_seen(spark, data_dir):
    records = _records(spark, data_dir)
    return normalize.first_product_items(records).select(
        "product_name", "product_category", "product_unit_price", "record_no", "pos"
    )


def last_seen(spark, data_dir):
    return normalize.last_records(_records(spark, data_dir))


def assign_dense_ids(spark, data_dir):
    ensure_checkpointing(spark)
    lines = read_table(spark, data_dir, "order_detail").select("order_id", "customer_id", "order_date")
    return _dense_ids(lines, ["order_date", "customer_id", "order_id"], "seq").select("order_id", "seq")


def resolve_keys(spark, data_dir):
    return flat_reports.resolve_flat_regions(_flat(spark, data_dir), read_table(spark, data_dir, "region_dim"))


def dim_region(spark, data_dir):
    return normalize.dim_region(_records(spark, data_dir))


def dim_country(spark, data_dir):
    return normalize.dim_country(_records(spark, data_dir))


def dim_customer(spark, data_dir):
    return normalize.dim_customer(_records(spark, data_dir))


def dim_product_category(spark, data_dir):
    return normalize.dim_product_category(_records(spark, data_dir))


def dim_product(spark, data_dir):
    return normalize.dim_product(_records(spark, data_dir))


def fact_order_detail(spark, data_dir):
    return normalize.fact_order_detail(_records(spark, data_dir))


def flatten_orders(spark, data_dir):
    return flatten.flatten_orders(_records(spark, data_dir))


def key_map_region(spark, data_dir):
    return normalize.key_map_region(_records(spark, data_dir))


def key_map_country(spark, data_dir):
    return normalize.key_map_country(_records(spark, data_dir))


def key_map_customer(spark, data_dir):
    return normalize.key_map_customer(_records(spark, data_dir))


def key_map_category(spark, data_dir):
    return normalize.key_map_category(_records(spark, data_dir))


def key_map_product(spark, data_dir):
    return normalize.key_map_product(_records(spark, data_dir))


def normalize_records(spark, data_dir):
    """Row counts of the six tables; ``jobs.stored_snowflake`` reads the tables themselves from the job's folder."""
    return jobs.store_normalized(_records(spark, data_dir), TableStore(spark, output_dir(spark, "normalize", data_dir)))


def region_sales_from_export(spark, data_dir):
    store = TableStore(spark, output_dir(spark, "region_sales_from_export", data_dir))
    jobs.store_normalized(_records(spark, data_dir), store)
    return reports.sales_by_region(jobs.stored_snowflake(store))


# ---------------------------------------------------------------- export files


def scan_packed_tsv(spark, data_dir):
    return export_files.scan_packed_tsv(_lines(spark, data_dir))[0]


def scan_quoted_tsv(spark, data_dir):
    return export_files.scan_quoted_tsv(_lines(spark, data_dir))[0]


def validate_export_lines(spark, data_dir):
    return export.validate_export_lines(_lines(spark, data_dir))


def export_file_summary(spark, data_dir):
    return export.export_file_summary(_lines(spark, data_dir))


def validate_export_values(spark, data_dir):
    return export.validate_export_values(_lines(spark, data_dir))


def export_quarantine_report(spark, data_dir):
    return export.export_quarantine_report(_lines(spark, data_dir))


def load_snowflake_from_export(spark, data_dir):
    ensure_checkpointing(spark)
    store = TableStore(spark, output_dir(spark, "load_snowflake_from_export", data_dir))
    return export.load_snowflake_from_export(_lines(spark, data_dir), store)


# ---------------------------------------------------------------- writing jobs


def nightly_reports(spark, data_dir):
    sf = _snowflake(spark, data_dir)
    store = TableStore(spark, output_dir(spark, "nightly_reports", data_dir))
    return jobs.nightly_reports(sf, store, jobs.name_of_customer(sf, 1))


def sink_table_overwrite(spark, data_dir):
    store = TableStore(spark, output_dir(spark, "sink_table_overwrite", data_dir))
    return jobs.sink_table_overwrite(_snowflake(spark, data_dir).tables(), store)


def materialize_if_missing(spark, data_dir):
    store = TableStore(spark, output_dir(spark, "materialize_if_missing", data_dir))
    return jobs.materialize_if_missing(_records(spark, data_dir), store)


def apply_order_changes(spark, data_dir):
    store = TableStore(spark, output_dir(spark, "apply_order_changes", data_dir))
    return changes.apply_order_changes(read_table(spark, data_dir, "order_detail"), read_table(spark, data_dir, "order_changes"), store)


def anonymise_inactive_customers(spark, data_dir):
    """Forget the names and addresses of everyone who has not ordered since October 2024."""
    tables = [read_table(spark, data_dir, name) for name in ("customer_dim", "order_detail", "web_orders", "flat_orders", "packed_records")]
    store = TableStore(spark, output_dir(spark, "anonymise_inactive_customers", data_dir))
    return privacy.anonymise(privacy.people_of(*tables, dt.date(2024, 10, 1)), store)


def add_delivery_to_snowflake(spark, data_dir):
    """Take the stored tables in where they lie, then add the packed records as a delivery."""
    ensure_checkpointing(spark)
    store = TableStore(spark, output_dir(spark, "add_delivery_to_snowflake", data_dir))
    store.adopt({name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in SNOWFLAKE_TABLES})
    return delivery.add_delivery(_records(spark, data_dir), store)


def sink_flat_csv(spark, data_dir):
    return _sink_flat_csv(_flat(spark, data_dir), output_dir(spark, "sink_flat_csv", data_dir))


def export_flat_csv(spark, data_dir):
    return jobs.export_flat_csv(_records(spark, data_dir), output_dir(spark, "export_flat_csv", data_dir))


# ---------------------------------------------------------------- flat table and ad hoc


def sales_by_region_flat(spark, data_dir):
    return flat_reports.sales_by_region_flat(_flat(spark, data_dir))


def sales_by_country_flat(spark, data_dir):
    return flat_reports.sales_by_country_flat(_flat(spark, data_dir))


def flat_sales_by_country_key(spark, data_dir):
    return flat_reports.flat_sales_by_country_key(_flat(spark, data_dir))


def sales_by_customer_flat(spark, data_dir):
    return flat_reports.sales_by_customer_flat(_flat(spark, data_dir))


def sales_by_category_flat(spark, data_dir):
    return flat_reports.sales_by_category_flat(_flat(spark, data_dir))


def monthly_sales_rank_flat(spark, data_dir):
    return flat_reports.monthly_sales_rank_flat(_flat(spark, data_dir))


def preview_table(spark, data_dir):
    return adhoc.preview_table(read_table(spark, data_dir, "order_detail"), "order_id", 10)


def clean_generated_sql(spark, data_dir):
    return adhoc.clean_generated_sql(read_table(spark, data_dir, "model_replies"))


def chart_series(spark, data_dir):
    return adhoc.chart_series(_flat(spark, data_dir))


# Revenue and lines per region and category, joining the flat table to the snowflake's region table.
RUN_SQL_EXAMPLE = """
SELECT f.region, r.region_id, f.product_category, COUNT(*) AS lines,
       CAST(ROUND(SUM(CAST(f.product_unit_price AS DECIMAL(18,4)) * f.quantity_ordered), 2) AS DOUBLE) AS revenue
FROM flat_orders f JOIN region_dim r ON r.region = f.region
GROUP BY f.region, r.region_id, f.product_category"""


def run_sql(spark, data_dir):
    views = {name: read_table(spark, data_dir, name) for name in (*SNOWFLAKE_TABLES, "flat_orders")}
    return adhoc.run_sql(spark, RUN_SQL_EXAMPLE, views)


def clean_and_run_model_sql(spark, data_dir):
    out = output_dir(spark, "clean_and_run_model_sql", data_dir)
    return adhoc.clean_and_run_model_sql(
        spark, read_table(spark, data_dir, "model_replies"), _flat(spark, data_dir), out
    )


def logged_sql_writer(replies: DataFrame):
    """A stand-in for the language model: the latest logged reply to the same question."""

    def write(question: str) -> str:
        row = (
            replies.filter((F.col("question") == F.lit(question)) & F.col("reply").isNotNull())
            .agg(F.max_by("reply", F.struct("asked_at", "reply_id")).alias("r"))
            .first()
        )
        if row is None or row["r"] is None:
            raise LookupError(f"no logged reply for: {question}")
        return row["r"]

    return write


def answer_english_question(spark, data_dir):
    replies = read_table(spark, data_dir, "model_replies")
    question = (
        replies.filter(F.col("reply").isNotNull())
        .groupBy("question")
        .count()
        .orderBy(F.col("count").desc(), "question")
        .first()["question"]
    )
    return adhoc.answer_english_question(spark, question, logged_sql_writer(replies), _flat(spark, data_dir))



# ---------------------------------------------------------------- streams


def stream_table(spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Table ``name`` of ``data_dir``, a file or a folder of part files, read as a file stream.

    Micro-batches are bounded by size: each has a fixed cost, so many small files share one.
    """
    schema = read_table(spark, data_dir, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(f"{data_dir}/{name}.{{parquet}}")  # a stream takes a single file only through a pattern
    )


def stream_sales_by_region(spark, data_dir):
    out = output_dir(spark, "stream_sales_by_region", data_dir)
    store = TableStore(spark, f"{out}/store")
    lines = stream_table(spark, data_dir, "order_detail")
    streams.start_sales_by_region(lines, _snowflake(spark, data_dir), store, f"{out}/checkpoint").awaitTermination()
    return store.read("sales_by_region")


def stream_monthly_sales_rank(spark, data_dir):
    out = output_dir(spark, "stream_monthly_sales_rank", data_dir)
    store = TableStore(spark, f"{out}/store")
    lines = stream_table(spark, data_dir, "order_detail")
    products = read_table(spark, data_dir, "product_dim")
    streams.start_monthly_sales_rank(lines, products, store, f"{out}/checkpoint").awaitTermination()
    return store.read("monthly_sales_rank")


def stream_nightly_reports(spark, data_dir):
    out = output_dir(spark, "stream_nightly_reports", data_dir)
    store, sf = TableStore(spark, f"{out}/store"), _snowflake(spark, data_dir)
    lines = stream_table(spark, data_dir, "order_detail")
    start_nightly_reports(lines, sf, store, f"{out}/checkpoint", jobs.name_of_customer(sf, 1)).awaitTermination()
    return jobs.report_totals(store)


def stream_clean_model_replies(spark, data_dir):
    out = output_dir(spark, "stream_clean_model_replies", data_dir)
    replies = stream_table(spark, data_dir, "model_replies")
    streams.start_clean_model_replies(replies, f"{out}/sink", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/sink")
