"""Audits of the snowflake tables and of packed records.

These jobs report what the load would drop, keep or reject instead of failing:
constraint violations, orphan lines, names shared by several customers,
conflicting first-seen values, ragged lists and lines lost to repeated names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import full_name, split_list, strip_space
from salesmart.operators.lists import spread, zip_explode, zipped_length
from salesmart.tables import PACKED_LIST_COLUMNS, SNOWFLAKE_TABLES, Snowflake

# (child table, column, parent table) for each foreign key of the snowflake.
FOREIGN_KEYS = (
    ("country_dim", "region_id", "region_dim"),
    ("customer_dim", "country_id", "country_dim"),
    ("product_dim", "product_category_id", "category_dim"),
    ("order_detail", "customer_id", "customer_dim"),
    ("order_detail", "product_id", "product_dim"),
)


def _key_and_null_audit(name: str, df: DataFrame) -> DataFrame:
    """Primary-key and not-null violations of one table.

    Ids are counted apart from the nulls, so that a task keeps nothing but ids. Those of
    the order lines are dealt out first: hardly any id repeats, so looking for copies
    before would only fill the memory of the tasks that read the table.
    """
    pk, others = df.columns[0], df.columns[1:]
    ids = spread(df.select(pk), pk) if name == "order_detail" else df.select(pk)
    copies = ids.agg((F.count(F.lit(1)) - F.countDistinct(pk)).cast("bigint").alias("violations"))
    values = [f"not_null:{c}" for c in others]
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(v) for c, v in zip(others, values)])
    rows = copies.select(F.lit("primary_key").alias("constraint"), "violations").unionByName(
        nulls.unpivot([], values, "constraint", "violations")
    )
    return rows.select(F.lit(name).alias("table"), "constraint", "violations")


def _foreign_key_audit(child_name: str, child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    parent_key = parent.columns[0]
    values = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    missing = values.join(keys, values[column] == keys["_parent_key"], "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(child_name).alias("table"), F.lit(f"foreign_key:{column}").alias("constraint"), "violations"
    )


def check_constraints(sf: Snowflake) -> DataFrame:
    """table, constraint, violations for every primary key, not-null column and foreign key.

    Foreign-key values are counted per distinct value before the anti-join, so
    the join sees one row per key, not one per order line.
    """
    tables = sf.tables()
    parts = [_key_and_null_audit(name, tables[name]) for name in SNOWFLAKE_TABLES]
    parts += [_foreign_key_audit(c, tables[c], col, tables[p]) for c, col, p in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_order_lines(sf: Snowflake) -> DataFrame:
    """Order lines whose customer or product has no dimension row, with which one is missing."""
    customers = sf.customer_dim.groupBy(F.col("customer_id").alias("_c")).agg(F.lit(True).alias("has_customer"))
    products = sf.product_dim.groupBy(F.col("product_id").alias("_p")).agg(F.lit(True).alias("has_product"))
    lines = sf.order_detail.select("order_id", "customer_id", "product_id")
    joined = lines.join(customers, lines["customer_id"] == customers["_c"], "left").join(
        products, lines["product_id"] == products["_p"], "left"
    )
    no_c, no_p = F.col("has_customer").isNull(), F.col("has_product").isNull()
    return joined.filter(no_c | no_p).select(
        "order_id",
        "customer_id",
        "product_id",
        F.when(no_c & no_p, "both").when(no_c, "customer").otherwise("product").alias("missing"),
    )


def duplicate_customer_names(sf: Snowflake) -> DataFrame:
    """Full names held by several customer ids, with the id a name lookup resolves to."""
    return (
        sf.customer_dim.groupBy(full_name().alias("Name"))
        .agg(F.countDistinct("customer_id").alias("Customers"), F.max("customer_id").alias("KeptCustomerID"))
        .filter(F.col("Customers") > 1)
    )


def conflicting_product_prices(records: DataFrame) -> DataFrame:
    """Product names exported with more than one price (compared as decimals), with the first price and range."""
    items = zip_explode(spread(records), ["product_name", "product_category", "product_unit_price"], keep=["record_no"])
    priced = items.withColumn("price", F.col("product_unit_price").try_cast("decimal(38,18)"))
    per_name = priced.groupBy("product_name").agg(
        F.min_by("product_unit_price", F.struct("record_no", "pos")).alias("first"),
        F.countDistinct("price").alias("Prices"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )
    return per_name.filter(F.col("Prices") > 1).select(
        F.col("product_name").alias("ProductName"),
        F.col("first").try_cast("double").alias("FirstPrice"),
        "Prices",
        F.col("lo").cast("double").alias("MinPrice"),
        F.col("hi").cast("double").alias("MaxPrice"),
    )


def conflicting_category_descriptions(records: DataFrame) -> DataFrame:
    """Categories exported with more than one description, with the first one (which the table keeps)."""
    items = zip_explode(spread(records), ["product_category", "product_category_description"], keep=["record_no"])
    per_category = items.groupBy("product_category").agg(
        F.min_by("product_category_description", F.struct("record_no", "pos")).alias("FirstDescription"),
        F.countDistinct("product_category_description").alias("Descriptions"),
    )
    return per_category.filter(F.col("Descriptions") > 1).select(
        F.col("product_category").alias("ProductCategory"), "FirstDescription", "Descriptions"
    )


def conflicting_country_regions(records: DataFrame) -> DataFrame:
    """Countries placed under more than one region, with the region of their first record."""
    per_country = records.groupBy("country").agg(
        F.min_by("region", "record_no").alias("FirstRegion"), F.countDistinct("region").alias("Regions")
    )
    return per_country.filter(F.col("Regions") > 1).select(F.col("country").alias("Country"), "FirstRegion", "Regions")


def ragged_records(records: DataFrame) -> DataFrame:
    """Packed records whose six lists differ in length, with each list's length."""
    names = ["names", "categories", "descriptions", "prices", "quantities", "dates"]
    sizes = [F.size(split_list(c)).cast("bigint").alias(n) for c, n in zip(PACKED_LIST_COLUMNS, names)]
    measured = records.select("record_no", *sizes)
    all_equal = F.greatest(*[F.col(n) for n in names]) == F.least(*[F.col(n) for n in names])
    return measured.filter(~all_equal)


def lost_lines_of_repeated_names(records: DataFrame) -> DataFrame:
    """Records whose lines the normalised load drops because a later record has the same name."""
    names = records.groupBy("name").agg(
        F.max("record_no").alias("KeptRecordNo"), F.count(F.lit(1)).alias("holders")
    ).filter(F.col("holders") > 1)
    lines = zipped_length(["product_name", "quantity_orderded", "order_date"])
    return (
        records.select("record_no", "name", lines.cast("bigint").alias("Lines"))
        .join(names, "name")
        .filter(F.col("record_no") != F.col("KeptRecordNo"))
        .select("record_no", "name", "Lines", "KeptRecordNo")
    )


def repeated_flat_lines(flat: DataFrame) -> DataFrame:
    """Flat lines delivered more than once: the eleven columns and how many copies arrived.

    Rows are compared on every column, nulls equal to nulls; the flat reports
    count each copy, so this shows how much of a total repeated deliveries make.
    """
    columns = [F.col(c) for c in flat.columns]
    return flat.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def country_spelling_variants(flat: DataFrame) -> DataFrame:
    """Country values of the flat lines that differ only in case or surrounding white space.

    One row per spelling of a country whose upper-cased, stripped form is
    spelled more than one way: country_key, country (as stored), lines, and
    spellings (how many ways the key is spelled). The flat reports keep the
    spellings apart; this shows where they split one country.
    """
    key = F.upper(strip_space(F.col("country")))
    per_spelling = flat.groupBy(key.alias("country_key"), "country").agg(F.count(F.lit(1)).alias("lines"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("country_key"))
    return per_spelling.withColumn("spellings", spellings).filter(F.col("spellings") > 1)


REPEATED_FLAT_LINES_SQL = """
SELECT customer_name, address, city, country, region, product_name, product_category,
       product_category_description, product_unit_price, quantity_ordered, order_date, count(*) AS copies
FROM flat_orders GROUP BY ALL HAVING count(*) > 1"""

COUNTRY_SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT upper(trim(country)) AS country_key, country, count(*) AS lines FROM flat_orders GROUP BY 1, 2)
SELECT country_key, country, lines, count(*) OVER (PARTITION BY country_key) AS spellings
FROM s QUALIFY count(*) OVER (PARTITION BY country_key) > 1"""
