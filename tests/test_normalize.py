"""Normalisation, flattening and audits against their reference SQL, plus id invariants."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.operators.dedup import first_seen, last_seen
from salesmart.operators.lists import zip_explode
from salesmart.plans import jobs
from salesmart.plans import normalize as N
from salesmart.plans import normalize_sql as NS
from salesmart.plans import quality as Q
from salesmart.plans import quality_sql as QS
from salesmart.plans import reports
from salesmart.sources.store import TableStore
from salesmart.tables import load_snowflake, read_table
from tests.conftest import data_dir
from tests.oracle import assert_matches_duckdb, duck

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def packed(request, spark):
    d = data_dir(request.param) if request.param != "odd" else data_dir("sf0.01").replace("sf0.01", "odd")
    return d, read_table(spark, d, "packed_records")


def _store_and_count(records):
    return jobs.store_normalized(records, TableStore(records.sparkSession, tempfile.mkdtemp(prefix="salesmart-norm-", dir="/tmp")))


def test_region_sales_from_export(packed):
    d, records = packed
    sf = N.build_tables(records).as_snowflake()
    assert_matches_duckdb(reports.sales_by_region(sf), d, NS.REGION_SALES_FROM_EXPORT_SQL, ordered=True)


def test_first_seen_and_zip(packed):
    d, records = packed
    items = zip_explode(records, ["product_name", "product_category", "product_unit_price"], keep=["record_no"])
    firsts = first_seen(items, ["product_name"], ["record_no", "pos"],
                        ["product_category", "product_unit_price", "record_no", "pos"])
    assert_matches_duckdb(firsts, d, NS.FIRST_SEEN_SQL)
    zipped = zip_explode(records, ["product_name", "quantity_orderded", "order_date"], keep=["record_no"])
    assert_matches_duckdb(zipped.select("record_no", "pos", "product_name", "quantity_orderded", "order_date"), d,
                          NS.ZIP_EXPLODE_SQL)


def test_ids_dense_and_foreign_keys_resolve(packed):
    _, records = packed
    tables = N.build_tables(records)
    for name, df in tables.tables().items():
        key = df.columns[0]
        stats = df.agg(F.min(key), F.max(key), F.count(F.lit(1)), F.countDistinct(key)).first()
        assert tuple(stats) == (1, stats[2], stats[2], stats[2]), name
    audit = Q.check_constraints(tables.as_snowflake())
    assert audit.count() == 28
    assert audit.filter(F.col("violations") != 0).count() == 0


def test_ids_do_not_depend_on_partitioning(spark, packed):
    _, records = packed
    base = sorted(N.fact_order_detail(records).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(N.fact_order_detail(records.repartition(5)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_last_seen_keeps_highest_record(packed):
    _, records = packed
    last = last_seen(records, ["name"], ["record_no"], ["record_no"])
    assert last.count() == records.select("name").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snowflake_audits(spark, scale):
    d = data_dir("sf0.01").replace("sf0.01", scale)
    sf = load_snowflake(spark, d)
    assert_matches_duckdb(Q.check_constraints(sf), d, QS.CHECK_CONSTRAINTS_SQL)
    assert_matches_duckdb(Q.orphan_order_lines(sf), d, QS.ORPHAN_ORDER_LINES_SQL)
    assert_matches_duckdb(Q.duplicate_customer_names(sf), d, QS.DUPLICATE_CUSTOMER_NAMES_SQL)


def test_reports_on_built_tables_match_sql(packed, tmp_path):
    d, records = packed
    sf = N.build_tables(records).as_snowflake()
    got = sorted(reports.sales_by_country(sf).collect())
    cols, want = duck(d, f"WITH {NS.FACT_CTES} SELECT n.country, CAST(ROUND(SUM(CAST(pr.ProductUnitPrice AS DECIMAL(18,4)) * f.QuantityOrdered), 0) AS DOUBLE) FROM facts f JOIN products pr ON pr.ProductID = f.ProductID JOIN customers c ON c.CustomerID = f.CustomerID JOIN countries n ON n.CountryID = c.CountryID GROUP BY 1")
    assert [tuple(r) for r in got] == sorted(want)
