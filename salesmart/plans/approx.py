"""Approximate distinct counts and quantiles with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
standard error, so a 5% bound sits five standard errors out. The sketches are
built per task and merged, so each group ships a fixed-size sketch, never its
rows.

Quantiles use a log-scaled histogram: every amount a > 0 falls in bin
i = ceil(log_g(a)), covering (g^(i-1), g^i]. Bins are counted like any grouped
aggregate (their number is bounded by log_g(max/min), about a thousand for
g = 1.01), running counts over the few bins find the bin holding the exact
q-quantile, and the bin's midpoint 2 g^i / (g + 1) is returned. That midpoint
is within (g - 1) / (g + 1) -- 0.5% for g = 1.01 -- of every value in the bin,
so the answer is within that relative error of the exact quantile whatever the
data's distribution. Zero and negative amounts get their own bins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_of, year_of
from salesmart.plans.reports import customer_places, priced_lines
from salesmart.tables import Snowflake

DISTINCT_RSD = 0.01
QUANTILE_GROWTH = 1.01
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_month(order_detail: DataFrame) -> DataFrame:
    """Year, Month, Customers: estimated distinct customer_id per calendar month with lines."""
    return (
        order_detail.groupBy(year_of("order_date").alias("Year"), month_of("order_date").alias("Month"))
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("Customers"))
    )


def approx_distinct_products_by_region(sf: Snowflake) -> DataFrame:
    """Region, Products: estimated distinct product_id bought per region (through customer and country)."""
    lines = sf.order_detail.select("customer_id", "product_id")
    return (
        lines.join(customer_places(sf).select("customer_id", "region"), "customer_id")
        .groupBy(F.col("region").alias("Region"))
        .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("Products"))
    )


def approx_quantiles(values: DataFrame, column: str, quantiles=QUANTILES, growth: float = QUANTILE_GROWTH) -> DataFrame:
    """Quantile, value: the q-quantile of ``column`` (smallest v with at least q*n values <= v), nulls ignored."""
    log_g = math.log(growth)
    v = F.col(column).cast("double")
    magnitude = F.ceil(F.log(F.abs(v)) / F.lit(log_g))
    sign = F.signum(v).cast("int")
    keyed = values.filter(v.isNotNull()).select(sign.alias("sign"), F.when(v != 0, magnitude).otherwise(0).alias("i"))
    bins = keyed.groupBy("sign", "i").agg(F.count(F.lit(1)).alias("n"))
    order = F.when(F.col("sign") < 0, -F.col("i")).otherwise(F.col("i"))
    ranked = Window.orderBy(F.col("sign"), order)
    everything = Window.partitionBy(F.lit(1))
    mid = F.lit(2.0) * F.pow(F.lit(growth), F.col("i")) / F.lit(growth + 1.0)
    with_cum = bins.select(
        F.col("sign"),
        order.alias("o"),
        (F.col("sign") * mid).alias("rep"),
        F.sum("n").over(ranked.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(everything).alias("total"),
    )
    picks = [
        F.min_by("rep", F.when(F.col("cum") >= F.ceil(F.col("total") * F.lit(q) - F.lit(1e-9)), F.struct("sign", "o"))).alias(
            f"q{i}"
        )
        for i, q in enumerate(quantiles)
    ]
    row = with_cum.agg(*picks)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(float(q)).alias("Quantile"), F.col(f"q{i}").alias("value")) for i, q in enumerate(quantiles)])
    )
    return row.select(stacked.alias("s")).select("s.Quantile", F.col("s.value").alias("value"))


def approx_line_amount_quantiles(sf: Snowflake) -> DataFrame:
    """Quantile, Amount: median, 90th and 99th percentile of line amounts within 0.5% relative error."""
    lines = priced_lines(sf).filter(F.col("quantity_ordered").isNotNull())
    return approx_quantiles(lines, "amount").withColumnRenamed("value", "Amount")


APPROX_DISTINCT_CUSTOMERS_BY_MONTH_EXACT_SQL = """
SELECT year(order_date) AS Year, month(order_date) AS Month, CAST(count(DISTINCT customer_id) AS DOUBLE) AS Customers
FROM order_detail GROUP BY 1, 2"""

APPROX_DISTINCT_PRODUCTS_BY_REGION_EXACT_SQL = """
SELECT r.region AS Region, CAST(count(DISTINCT o.product_id) AS DOUBLE) AS Products
FROM order_detail o JOIN customer_dim c ON c.customer_id = o.customer_id
JOIN country_dim n ON n.country_id = c.country_id JOIN region_dim r ON r.region_id = n.region_id
GROUP BY 1"""

APPROX_LINE_AMOUNT_QUANTILES_EXACT_SQL = """
WITH a AS (SELECT CAST(CAST(p.product_unit_price AS DECIMAL(18,4)) * o.quantity_ordered AS DOUBLE) AS amount
           FROM order_detail o JOIN product_dim p ON p.product_id = o.product_id
           WHERE o.quantity_ordered IS NOT NULL),
    r AS (SELECT amount, row_number() OVER (ORDER BY amount) AS k, count(*) OVER () AS n FROM a),
    q AS (SELECT unnest([0.5, 0.9, 0.99]::DOUBLE[]) AS Quantile)
SELECT q.Quantile, min(r.amount) AS Amount FROM q, r WHERE r.k >= ceil(q.Quantile * r.n - 1e-9) GROUP BY q.Quantile"""
