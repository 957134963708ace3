"""Snowflake reports against their reference SQL, plus sort-order and tie checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.functions.text import full_name
from salesmart.plans import reports as R
from salesmart.plans import reports_sql as S
from salesmart.tables import load_snowflake
from tests.oracle import assert_matches_duckdb

UNNAMED = [
    ("sales_by_customer", R.sales_by_customer, S.SALES_BY_CUSTOMER_SQL, True),
    ("sales_by_region", R.sales_by_region, S.SALES_BY_REGION_SQL, True),
    ("sales_by_country", R.sales_by_country, S.SALES_BY_COUNTRY_SQL, True),
    ("country_rank_in_region", R.country_rank_in_region, S.COUNTRY_RANK_IN_REGION_SQL, True),
    ("top_country_per_region", R.top_country_per_region, S.TOP_COUNTRY_PER_REGION_SQL, True),
    ("customer_quarterly_sales", R.customer_quarterly_sales, S.CUSTOMER_QUARTERLY_SALES_SQL, False),
    ("top_customers_per_quarter", R.top_customers_per_quarter, S.TOP_CUSTOMERS_PER_QUARTER_SQL, True),
    ("monthly_sales_rank", R.monthly_sales_rank, S.MONTHLY_SALES_RANK_SQL, True),
    ("max_days_without_order", R.max_days_without_order, S.MAX_DAYS_WITHOUT_ORDER_SQL, True),
    ("sales_by_category", R.sales_by_category, S.SALES_BY_CATEGORY_SQL, False),
    ("top_products_by_revenue", R.top_products_by_revenue, S.TOP_PRODUCTS_BY_REVENUE_SQL, False),
    ("monthly_sales_by_year", R.monthly_sales_by_year, S.MONTHLY_SALES_BY_YEAR_SQL, False),
    ("yearly_sales_by_region", R.yearly_sales_by_region, S.YEARLY_SALES_BY_REGION_SQL, False),
    ("customer_order_gaps", R.customer_order_gaps, S.CUSTOMER_ORDER_GAPS_SQL, False),
    ("country_share_of_region", R.country_share_of_region, S.COUNTRY_SHARE_OF_REGION_SQL, False),
    ("top_customers_per_country", R.top_customers_per_country, S.TOP_CUSTOMERS_PER_COUNTRY_SQL, False),
    ("customer_lifetime_summary", R.customer_lifetime_summary, S.CUSTOMER_LIFETIME_SUMMARY_SQL, False),
]


@pytest.fixture(scope="module")
def snowflake(spark, sf01):
    return load_snowflake(spark, sf01)


@pytest.fixture(scope="module")
def customer_one(snowflake):
    return snowflake.customer_dim.filter(F.col("customer_id") == 1).select(full_name().alias("n")).first()["n"]


@pytest.mark.parametrize("name,fn,sql,ordered", UNNAMED, ids=[u[0] for u in UNNAMED])
def test_report_matches_sql(snowflake, sf01, name, fn, sql, ordered):
    got = assert_matches_duckdb(fn(snowflake), sf01, sql, ordered=ordered)
    assert got or name in ()


def test_customer_order_lines(snowflake, sf01, customer_one):
    df = R.customer_order_lines(snowflake, customer_one)
    got = assert_matches_duckdb(df, sf01, S.CUSTOMER_ORDER_LINES_SQL, ordered=True)
    assert len(got) > 1000


def test_customer_total(snowflake, sf01, customer_one):
    assert_matches_duckdb(R.customer_total(snowflake, customer_one), sf01, S.CUSTOMER_TOTAL_SQL)


def test_unknown_name_gives_no_rows(snowflake):
    assert R.customer_order_lines(snowflake, "No Such Person").count() == 0
    assert R.customer_total(snowflake, "No Such Person").count() == 0


def test_customer_filter_reaches_scan(snowflake, customer_one):
    plan = R.customer_order_lines(snowflake, customer_one)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(customer_id," in plan


def test_top_k_uses_group_limit(snowflake):
    plan = R.top_customers_per_quarter(snowflake)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
