"""Normalising packed customer records into the six-table snowflake.

Input: packed records, one per exported customer record, with ``record_no``
(export position), the scalars ``name, address, city, country, region`` and six
``;``-separated lists aligned by position: ``product_name, product_category,
product_category_description, product_unit_price, quantity_orderded,
order_date``.

Rules, in brief:

* ids are dense from 1, in code-point order of the natural key (customers:
  first name, last name, record order), assigned by range partitioning, never
  by a single-partition sort;
* "first" means lowest ``(record_no, position)``, taken with a grouped
  ``min_by`` that combines map-side;
* every record becomes a customer, even when its name repeats, but only the
  last record of a name (highest ``record_no``) contributes order lines. The
  lines of earlier records with the same name are dropped -- a quirk of the
  original load that is kept on purpose and reported by
  ``lost_lines_of_repeated_names``;
* a name without a space, an unreadable first price, quantity or date, and a
  key that does not resolve make the job fail rather than lose rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.checks import fail_unless, is_decimal_text, is_integer_text
from salesmart.functions.dates import parse_yyyymmdd
from salesmart.functions.text import first_name_of, full_name, last_name_of
from salesmart.operators.dedup import first_seen, last_seen
from salesmart.operators.ids import assign_dense_ids, running_offsets
from salesmart.operators.keys import resolve_keys
from salesmart.operators.lists import spread, zip_explode, zipped_length
from salesmart.tables import Snowflake

ORDER = "record_no"
TABLE_NAMES = ("Region", "Country", "Customer", "ProductCategory", "Product", "OrderDetail")


# ---------------------------------------------------------------- dimensions

def _key_rows(tag: str, df: DataFrame, k1, k2=None, k3=None, a=None, b=None, c=None) -> DataFrame:
    def col(x, kind="string"):
        return F.lit(None).cast(kind) if x is None else (F.col(x) if isinstance(x, str) else x).cast(kind)

    return df.select(
        F.lit(tag).alias("tag"), col(k1).alias("k1"), col(k2).alias("k2"), col(k3, "bigint").alias("k3"),
        col(a).alias("a"), col(b).alias("b"), col(c).alias("c"),
    )


def _named_records(records: DataFrame) -> DataFrame:
    return fail_unless(
        records.select(ORDER, "name", "address", "city", "country"),
        F.instr("name", " ") > 0,
        F.concat(F.lit("customer name without a space: "), F.col("name")),
    )


def first_product_items(records: DataFrame) -> DataFrame:
    """product_name, product_category, product_unit_price (text), record_no, pos of each name's first item."""
    items = zip_explode(spread(records), ["product_name", "product_category", "product_unit_price"], keep=[ORDER])
    return first_seen(
        items, ["product_name"], [ORDER, "pos"], ["product_category", "product_unit_price", ORDER, "pos"]
    )


def _first_descriptions(records: DataFrame) -> DataFrame:
    items = zip_explode(spread(records), ["product_category", "product_category_description"], keep=[ORDER])
    return first_seen(items, ["product_category"], [ORDER, "pos"], ["product_category_description"])


def dimension_keys(records: DataFrame, tables: set[str]) -> DataFrame:
    """The natural keys of the requested dimension tables, with the values that each table keeps.

    Rows: tag (table name), k1, k2, k3 (the sort key), a, b and c (the values the
    table keeps). Region: k1 = region. Country: k1 = country, a = the
    region of its first record. Customer: k1, k2, k3 = first name, last name,
    record_no; a, b, c = address, city, country. ProductCategory: k1 =
    category, a = first description. Product: k1 = name, a = first category,
    b = first price text.
    """
    parts = []
    if "Region" in tables:
        parts.append(_key_rows("Region", records.select("region").distinct(), "region"))
    if "Country" in tables:
        parts.append(_key_rows("Country", first_seen(records, ["country"], [ORDER], ["region"]), "country", a="region"))
    if "Customer" in tables:
        named = _named_records(records)
        parts.append(_key_rows("Customer", named, first_name_of("name"), last_name_of("name"), ORDER,
                               "address", "city", "country"))
    if "ProductCategory" in tables:
        parts.append(_key_rows("ProductCategory", _first_descriptions(records), "product_category",
                               a="product_category_description"))
    if "Product" in tables:
        parts.append(_key_rows("Product", first_product_items(records), "product_name",
                               a="product_category", b="product_unit_price"))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys


def number_keys(keys: DataFrame) -> DataFrame:
    """``keys`` with an ``id`` of 1..N per table. All tables share one range partitioning and one checkpoint."""
    return assign_dense_ids(keys, ["tag", "k1", "k2", "k3"], "id", within="tag")


def dimension_ids(records: DataFrame, tables: set[str]) -> DataFrame:
    """The keys of ``dimension_keys``, numbered per table in one pass."""
    return number_keys(dimension_keys(records, tables))


def _of(ids: DataFrame, tag: str) -> DataFrame:
    return ids.filter(F.col("tag") == tag)


def region_rows(ids: DataFrame) -> DataFrame:
    return _of(ids, "Region").select(F.col("id").alias("RegionID"), F.col("k1").alias("Region"))


def country_rows(ids: DataFrame, regions: DataFrame) -> DataFrame:
    raw = _of(ids, "Country").select(F.col("id").alias("CountryID"), F.col("k1").alias("Country"),
                                     F.col("a").alias("region"))
    return resolve_keys(raw, regions, "region", "Region", "RegionID", "region").select("CountryID", "Country", "RegionID")


def customer_rows(ids: DataFrame, countries: DataFrame) -> DataFrame:
    raw = _of(ids, "Customer").select(
        F.col("id").alias("CustomerID"), F.col("k1").alias("FirstName"), F.col("k2").alias("LastName"),
        F.col("a").alias("Address"), F.col("b").alias("City"), F.col("c").alias("country"),
        F.col("k3").alias(ORDER), full_name("k1", "k2").alias("name"),
    )
    return resolve_keys(raw, countries, "country", "Country", "CountryID", "country")


def category_rows(ids: DataFrame) -> DataFrame:
    return _of(ids, "ProductCategory").select(
        F.col("id").alias("ProductCategoryID"), F.col("k1").alias("ProductCategory"),
        F.col("a").alias("ProductCategoryDescription"),
    )


def product_rows(ids: DataFrame, categories: DataFrame) -> DataFrame:
    raw = fail_unless(
        _of(ids, "Product"),
        is_decimal_text("b"),
        F.concat(F.lit("unreadable price for product "), F.col("k1"), F.lit(": "), F.coalesce(F.col("b"), F.lit("NULL"))),
    ).select(
        F.col("id").alias("ProductID"), F.col("k1").alias("ProductName"),
        F.col("b").cast("double").alias("ProductUnitPrice"), F.col("a").alias("product_category"),
    )
    linked = resolve_keys(raw, categories, "product_category", "ProductCategory", "ProductCategoryID", "category")
    return linked.select("ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID")


_CUSTOMER_COLUMNS = ["CustomerID", "FirstName", "LastName", "Address", "City", "CountryID"]


def dim_region(records: DataFrame) -> DataFrame:
    """RegionID, Region: distinct region values numbered by name."""
    return region_rows(dimension_ids(records, {"Region"}))


def dim_country(records: DataFrame) -> DataFrame:
    """CountryID, Country, RegionID: distinct countries numbered by name, under their first record's region."""
    ids = dimension_ids(records, {"Region", "Country"})
    return country_rows(ids, region_rows(ids))


def dim_customer(records: DataFrame) -> DataFrame:
    """CustomerID, FirstName, LastName, Address, City, CountryID: one customer per record.

    Numbered by first name, last name (code-point order), then record order.
    """
    ids = dimension_ids(records, {"Region", "Country", "Customer"})
    return customer_rows(ids, country_rows(ids, region_rows(ids))).select(*_CUSTOMER_COLUMNS)


def dim_product_category(records: DataFrame) -> DataFrame:
    """ProductCategoryID, ProductCategory, ProductCategoryDescription, numbered by category name."""
    return category_rows(dimension_ids(records, {"ProductCategory"}))


def dim_product(records: DataFrame) -> DataFrame:
    """ProductID, ProductName, ProductUnitPrice, ProductCategoryID: each name's first price and category."""
    ids = dimension_ids(records, {"ProductCategory", "Product"})
    return product_rows(ids, category_rows(ids))


def fact_order_detail(records: DataFrame, customers: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """OrderID, CustomerID, ProductID, OrderDate, QuantityOrdered.

    Only each name's last record contributes, under the highest CustomerID of
    that name. Its product, quantity and date lists are zipped to the shortest;
    OrderID numbers the items by CustomerID, then position. The numbering is a
    running sum of item counts over the kept records, so only one row per
    customer is sorted, never the items.
    """
    if customers is None or products is None:
        ids = dimension_ids(records, {"Region", "Country", "Customer", "ProductCategory", "Product"})
        customers = customer_rows(ids, country_rows(ids, region_rows(ids)))
        products = product_rows(ids, category_rows(ids))
    line_lists = ["product_name", "quantity_orderded", "order_date"]
    kept = customers.groupBy("name").agg(
        F.max("CustomerID").alias("CustomerID"), F.max_by(ORDER, "CustomerID").alias(ORDER)
    )
    lengths = records.select(ORDER, zipped_length(line_lists).alias("items"))
    sized = kept.join(lengths, ORDER).select(ORDER, "CustomerID", "items")
    offsets = running_offsets(sized, ["CustomerID"], "items", "first_order")
    lists = spread(records.select(ORDER, *line_lists)).join(offsets.select(ORDER, "CustomerID", "first_order"), ORDER)
    items = zip_explode(lists, line_lists, keep=[ORDER, "CustomerID", "first_order"])
    checked = fail_unless(
        items,
        is_integer_text("quantity_orderded") & parse_yyyymmdd("order_date").isNotNull(),
        F.concat(F.lit("unreadable quantity or date in record "), F.col(ORDER).cast("string"), F.lit(": "),
                 F.col("quantity_orderded"), F.lit(" / "), F.col("order_date")),
    )
    typed = checked.select(
        (F.col("first_order") + F.col("pos") + 1).alias("OrderID"),
        "CustomerID",
        "product_name",
        parse_yyyymmdd("order_date").alias("OrderDate"),
        F.col("quantity_orderded").cast("bigint").alias("QuantityOrdered"),
    )
    resolved = resolve_keys(typed, products, "product_name", "ProductName", "ProductID", "product")
    return resolved.select("OrderID", "CustomerID", F.col("ProductID"), "OrderDate", "QuantityOrdered")


# ---------------------------------------------------------------- key maps


def key_map_region(records: DataFrame) -> DataFrame:
    return dim_region(records).select("Region", "RegionID")


def key_map_country(records: DataFrame) -> DataFrame:
    return dim_country(records).select("Country", "CountryID")


def key_map_customer(records: DataFrame) -> DataFrame:
    """Name -> CustomerID; a name held by several customers maps to the highest id."""
    customers = dim_customer(records)
    return customers.groupBy(full_name("FirstName", "LastName").alias("Name")).agg(
        F.max("CustomerID").alias("CustomerID")
    )


def key_map_category(records: DataFrame) -> DataFrame:
    return dim_product_category(records).select("ProductCategory", "ProductCategoryID")


def key_map_product(records: DataFrame) -> DataFrame:
    return dim_product(records).select("ProductName", "ProductID")


# ---------------------------------------------------------------- the whole load


@dataclass(frozen=True)
class NormalizedTables:
    """The six tables built from packed records, under their published column names."""

    Region: DataFrame
    Country: DataFrame
    Customer: DataFrame
    ProductCategory: DataFrame
    Product: DataFrame
    OrderDetail: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def as_snowflake(self) -> Snowflake:
        """The same tables under the stored snowflake column names, for the reports."""
        return Snowflake(
            region_dim=self.Region.select(F.col("RegionID").alias("region_id"), F.col("Region").alias("region")),
            country_dim=self.Country.select(
                F.col("CountryID").alias("country_id"), F.col("Country").alias("country"),
                F.col("RegionID").alias("region_id"),
            ),
            category_dim=self.ProductCategory.select(
                F.col("ProductCategoryID").alias("product_category_id"),
                F.col("ProductCategory").alias("product_category"),
                F.col("ProductCategoryDescription").alias("product_category_description"),
            ),
            customer_dim=self.Customer.select(
                F.col("CustomerID").alias("customer_id"), F.col("FirstName").alias("first_name"),
                F.col("LastName").alias("last_name"), F.col("Address").alias("address"),
                F.col("City").alias("city"), F.col("CountryID").alias("country_id"),
            ),
            product_dim=self.Product.select(
                F.col("ProductID").alias("product_id"), F.col("ProductName").alias("product_name"),
                F.col("ProductUnitPrice").alias("product_unit_price"),
                F.col("ProductCategoryID").alias("product_category_id"),
            ),
            order_detail=self.OrderDetail.select(
                F.col("OrderID").alias("order_id"), F.col("CustomerID").alias("customer_id"),
                F.col("ProductID").alias("product_id"), F.col("OrderDate").alias("order_date"),
                F.col("QuantityOrdered").alias("quantity_ordered"),
            ),
        )


def build_tables(records: DataFrame) -> NormalizedTables:
    """Build the six tables in dependency order, each reusing the ids of those before it.

    The five dimension key sets are numbered in one checkpointed pass and the
    order lines in a second, so later tables and callers read the built keys
    instead of recomputing them.
    """
    ids = dimension_ids(records, {"Region", "Country", "Customer", "ProductCategory", "Product"})
    region = region_rows(ids)
    country = country_rows(ids, region)
    customers = customer_rows(ids, country)
    customer = customers.select(*_CUSTOMER_COLUMNS)
    category = category_rows(ids)
    product = product_rows(ids, category)
    detail = fact_order_detail(records, customers, product)
    return NormalizedTables(region, country, customer, category, product, detail)


def last_records(records: DataFrame) -> DataFrame:
    """The last record (highest record_no) of each distinct name, with its scalars as stored."""
    return last_seen(records, ["name"], [ORDER], [ORDER, "address", "city", "country", "region"]).select(
        ORDER, "name", "address", "city", "country", "region"
    )
