"""Reports on the flat order table (one row per order line, no ids).

Rows carry no id, so every row counts, repeated deliveries included, and
entities are told apart only by their text exactly as stored. Each report is a
single grouped aggregate that Spark combines map-side before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import line_amount, rounded
from salesmart.functions.text import strip_space
from salesmart.operators.keys import resolve_keys
from salesmart.operators.ranking import rank_desc
from salesmart.functions.dates import month_name_of_number


def _lines_and_total(flat: DataFrame, key: str) -> DataFrame:
    return (
        flat.groupBy(key)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("s"))
        .orderBy(F.col("s").desc_nulls_last(), key)
        .select(key, "lines", rounded("s", 2).alias("total"))
    )


def sales_by_region_flat(flat: DataFrame) -> DataFrame:
    """region, lines, total (cents) per region value, largest first."""
    return _lines_and_total(flat, "region")


def sales_by_country_flat(flat: DataFrame) -> DataFrame:
    """country, lines, total (cents) per country value; 'X ' and 'X' are different countries."""
    return _lines_and_total(flat, "country")


def flat_sales_by_country_key(flat: DataFrame) -> DataFrame:
    """country_key, spellings, lines, total (cents) per country after folding case and outer white space.

    Some exports write a country in capitals or with a trailing space, which
    ``sales_by_country_flat`` keeps apart; here such spellings add up under
    their upper-cased, stripped key. Each spelling is summed first (map-side),
    then the few spellings of a key are combined.
    """
    key = F.upper(strip_space(F.col("country")))
    per_spelling = flat.groupBy(key.alias("country_key"), "country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("s")
    )
    return (
        per_spelling.groupBy("country_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("lines"), F.sum("s").alias("s"))
        .orderBy(F.col("s").desc_nulls_last(), "country_key")
        .select("country_key", "spellings", "lines", rounded("s", 2).alias("total"))
    )


def sales_by_customer_flat(flat: DataFrame) -> DataFrame:
    """customer_name, lines, total (cents) per customer name, largest first."""
    return _lines_and_total(flat, "customer_name")


def sales_by_category_flat(flat: DataFrame) -> DataFrame:
    """product_category, lines, quantity, total (cents) per category."""
    return (
        flat.groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity_ordered").alias("quantity"),
            F.sum(line_amount()).alias("s"),
        )
        .select("product_category", "lines", F.col("quantity").cast("bigint").alias("quantity"),
                rounded("s", 2).alias("total"))
    )


def monthly_sales_rank_flat(flat: DataFrame) -> DataFrame:
    """month, total, total_rank: months of all years pooled, each line's amount rounded to units first."""
    months = flat.groupBy(F.month("order_date").alias("m")).agg(F.sum(F.round(line_amount(), 0)).alias("s"))
    return (
        rank_desc(months, [], "s", "total_rank")
        .orderBy("total_rank", "m")
        .select(month_name_of_number("m").alias("month"), F.col("s").cast("double").alias("total"), "total_rank")
    )


def resolve_flat_regions(flat: DataFrame, region_dim: DataFrame) -> DataFrame:
    """The flat lines with ``region`` replaced in place by its ``region_id``; an unknown region fails the job."""
    return resolve_keys(flat, region_dim, "region", "region", "region_id", "region")


# Reference SQL (DuckDB dialect) for each flat report, over the flat_orders and region_dim views.

SALES_BY_REGION_FLAT_SQL = """
SELECT region, count(*) AS lines,
       CAST(ROUND(SUM(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered), 2) AS DOUBLE) AS total
FROM flat_orders GROUP BY region ORDER BY SUM(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered) DESC, region"""

SALES_BY_COUNTRY_FLAT_SQL = """
SELECT country, count(*) AS lines,
       CAST(ROUND(SUM(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered), 2) AS DOUBLE) AS total
FROM flat_orders GROUP BY country ORDER BY SUM(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered) DESC, country"""

FLAT_SALES_BY_COUNTRY_KEY_SQL = """
WITH s AS (
    SELECT upper(trim(country)) AS country_key, country, count(*) AS lines,
           SUM(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered) AS s
    FROM flat_orders GROUP BY 1, 2)
SELECT country_key, count(*) AS spellings, SUM(lines) AS lines, CAST(ROUND(SUM(s), 2) AS DOUBLE) AS total
FROM s GROUP BY country_key ORDER BY SUM(s) DESC NULLS LAST, country_key"""

SALES_BY_CUSTOMER_FLAT_SQL = """
SELECT customer_name, count(*) AS lines,
       CAST(ROUND(SUM(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered), 2) AS DOUBLE) AS total
FROM flat_orders GROUP BY customer_name
ORDER BY SUM(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered) DESC, customer_name"""

SALES_BY_CATEGORY_FLAT_SQL = """
SELECT product_category, count(*) AS lines, CAST(SUM(quantity_ordered) AS BIGINT) AS quantity,
       CAST(ROUND(SUM(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered), 2) AS DOUBLE) AS total
FROM flat_orders GROUP BY product_category"""

MONTHLY_SALES_RANK_FLAT_SQL = """
WITH m AS (SELECT month(order_date) AS mo,
                  SUM(ROUND(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered, 0)) AS total
           FROM flat_orders GROUP BY 1)
SELECT monthname(make_date(2000, mo, 1)) AS month, CAST(total AS DOUBLE) AS total,
       RANK() OVER (ORDER BY total DESC NULLS LAST) AS total_rank
FROM m ORDER BY total_rank, mo"""

RESOLVE_KEYS_SQL = """
SELECT f.customer_name, f.address, f.city, f.country, r.region_id, f.product_name, f.product_category,
       f.product_category_description, f.product_unit_price, f.quantity_ordered, f.order_date
FROM flat_orders f JOIN region_dim r ON r.region = f.region"""
