"""Physical-plan checks: no Python UDFs, no single-task shuffles of large inputs, pruned scans."""

from __future__ import annotations

import re

import pytest

from salesmart.plans import approx, flat_reports, quality, reports
from salesmart.tables import load_snowflake, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SNOWFLAKE_REPORTS = [
    reports.sales_by_customer,
    reports.sales_by_region,
    reports.sales_by_country,
    reports.country_rank_in_region,
    reports.top_country_per_region,
    reports.customer_quarterly_sales,
    reports.top_customers_per_quarter,
    reports.monthly_sales_rank,
    reports.max_days_without_order,
    reports.sales_by_category,
    reports.top_products_by_revenue,
    reports.monthly_sales_by_year,
    reports.yearly_sales_by_region,
    reports.customer_order_gaps,
    reports.country_share_of_region,
    reports.top_customers_per_country,
    reports.customer_lifetime_summary,
    quality.check_constraints,
    quality.orphan_order_lines,
    approx.approx_distinct_products_by_region,
    approx.approx_line_amount_quantiles,
]


@pytest.fixture(scope="module")
def snowflake(spark, sf01):
    return load_snowflake(spark, sf01)


@pytest.mark.parametrize("fn", SNOWFLAKE_REPORTS, ids=[f.__name__ for f in SNOWFLAKE_REPORTS])
def test_no_python_and_no_single_task_shuffle_of_lines(snowflake, fn):
    plan = plan_of(fn(snowflake))
    assert "Python" not in plan
    # A single-partition exchange may only carry data already cut down to a few rows
    # per task: the output of a partial top-k limit or of an aggregate.
    for match in re.finditer(r"Exchange SinglePartition", plan):
        below = plan[match.end():match.end() + 400]
        assert "WindowGroupLimit" in below or "HashAggregate" in below or "ObjectHashAggregate" in below, below


def test_order_ids_are_dealt_out_before_copies_are_sought(snowflake):
    plan = plan_of(quality.check_constraints(snowflake))
    dealt = re.search(r"Exchange hashpartitioning\(order_id#\d+L?, \d+\), REPARTITION_BY_NUM", plan)
    assert dealt and "FileScan" in plan[dealt.end():dealt.end() + 200].split("HashAggregate")[0]
    assert not re.search(r"hashpartitioning\(order_id#\d+L?, \d+\), ENSURE_REQUIREMENTS", plan)


def test_top_products_limits_before_the_single_partition(snowflake):
    plan = plan_of(reports.top_products_by_revenue(snowflake))
    assert "WindowGroupLimit" in plan


def test_line_scan_reads_only_needed_columns(snowflake):
    plan = plan_of(reports.sales_by_region(snowflake))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "order_detail" in line]
    assert scans
    for line in scans:
        schema = re.search(r"ReadSchema: (struct<[^>]*>)", line).group(1)
        assert "order_id" not in schema and "order_date" not in schema, schema


def test_flat_reports_have_no_python(spark, sf01):
    flat = read_table(spark, sf01, "flat_orders")
    for fn in (flat_reports.sales_by_region_flat, flat_reports.monthly_sales_rank_flat,
               quality.repeated_flat_lines, quality.country_spelling_variants):
        assert "Python" not in plan_of(fn(flat))


def _jobs_started_by(spark, group: str, action) -> list[int]:
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
    return list(sc.statusTracker().getJobIdsForGroup(group))


def test_reading_tables_with_declared_schemas_runs_no_job(spark, sf01):
    from salesmart.tables import TABLE_SCHEMAS

    declared = _jobs_started_by(spark, "declared-schema-reads",
                                lambda: [read_table(spark, sf01, name).schema for name in TABLE_SCHEMAS])
    assert declared == []
    inferred = _jobs_started_by(spark, "inferred-schema-read",
                                lambda: spark.read.parquet(f"{sf01}/order_detail.parquet").schema)
    assert inferred != []
