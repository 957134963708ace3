"""Adding a delivery of packed records to a stored snowflake.

Everything stored keeps its row and its id. Names that are new, all customers and the
delivery's order lines get ids above the highest one that the stored tables mention,
in the order in which a first load numbers them. Only the new rows are written: each
of the six tables grows by a folder, and one commit makes all six folders current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.checks import fail_unless, is_decimal_text
from salesmart.plans.normalize import (
    TABLE_NAMES, NormalizedTables, customer_rows, country_rows, category_rows, dimension_keys, fact_order_detail, number_keys,
    product_rows, region_rows,
)
from salesmart.session import ensure_checkpointing
from salesmart.sources.store import TableStore
from salesmart.tables import SNOWFLAKE_TABLES, Snowflake

# Where each id occurs: in its own table, and in the tables that refer to it.
ID_COLUMNS = {
    "Region": [("region_dim", "region_id"), ("country_dim", "region_id")],
    "Country": [("country_dim", "country_id"), ("customer_dim", "country_id")],
    "Customer": [("customer_dim", "customer_id"), ("order_detail", "customer_id")],
    "ProductCategory": [("category_dim", "product_category_id"), ("product_dim", "product_category_id")],
    "Product": [("product_dim", "product_id"), ("order_detail", "product_id")],
    "OrderDetail": [("order_detail", "order_id")],
}

# The tables whose rows are found by name: (table, name column, id column) per published table.
NAMED = {
    "Region": ("region_dim", "region", "region_id"),
    "Country": ("country_dim", "country", "country_id"),
    "ProductCategory": ("category_dim", "product_category", "product_category_id"),
    "Product": ("product_dim", "product_name", "product_id"),
}


def highest_ids(sf: Snowflake) -> dict[str, int]:
    """The highest id of each kind anywhere in the stored tables, references to missing rows included; 0 when there is none."""
    tables, found = sf.tables(), None
    for table, df in tables.items():
        uses = {kind: column for kind, places in ID_COLUMNS.items() for at, column in places if at == table}
        tops = df.agg(*[F.max(column).alias(kind) for kind, column in uses.items()])
        row = tops.select(F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("top")) for kind in uses])).alias("x")).select("x.*")
        found = row if found is None else found.unionByName(row)
    highest = found.groupBy("kind").agg(F.max("top").alias("top")).collect()  # one row per kind
    return {r["kind"]: r["top"] or 0 for r in highest}


def stored_names(sf: Snowflake) -> DataFrame:
    """tag, k1 and id of every stored name; a name stored more than once has its highest id."""
    found = None
    for tag, (table, name, key) in NAMED.items():
        names = sf.tables()[table].groupBy(F.col(name).alias("k1")).agg(F.max(key).alias("id")).select(F.lit(tag).alias("tag"), "k1", "id")
        found = names if found is None else found.unionByName(names)
    return found


def new_rows(sf: Snowflake, records: DataFrame) -> NormalizedTables:
    """The rows that ``records`` add to each table of ``sf``; a record that a first load can't read fails the job."""
    ensure_checkpointing(records.sparkSession)
    start, known = highest_ids(sf), stored_names(sf)
    keys = fail_unless(
        dimension_keys(records, {t for t in TABLE_NAMES if t != "OrderDetail"}),
        (F.col("tag") != "Product") | is_decimal_text("b"),
        F.concat(F.lit("unreadable price for product "), F.col("k1")),
    )
    above = F.element_at(F.create_map(*[F.lit(x) for kind, top in start.items() for x in (kind, top)]), F.col("tag"))
    fresh = number_keys(keys.join(known.select("tag", "k1"), ["tag", "k1"], "left_anti").select(*keys.columns))
    ids = fresh.withColumn("id", F.col("id") + above)
    every = known.unionByName(ids.filter(F.col("tag") != "Customer").select("tag", "k1", "id"))

    def names(tag: str, name: str, key: str) -> DataFrame:
        return every.filter(F.col("tag") == tag).select(F.col("k1").alias(name), F.col("id").alias(key))

    customers = customer_rows(ids, names("Country", "Country", "CountryID"))
    lines = fact_order_detail(records, customers, names("Product", "ProductName", "ProductID"))
    return NormalizedTables(
        Region=region_rows(ids),
        Country=country_rows(ids, names("Region", "Region", "RegionID")),
        Customer=customers.select("CustomerID", "FirstName", "LastName", "Address", "City", "CountryID"),
        ProductCategory=category_rows(ids),
        Product=product_rows(ids, names("ProductCategory", "ProductCategory", "ProductCategoryID")),
        OrderDetail=lines.withColumn("OrderID", F.col("OrderID") + start["OrderDetail"]),
    )


# Foreign keys: (table, column) -> (table, key) that must hold the value.
FOREIGN_KEYS = {
    ("country_dim", "region_id"): ("region_dim", "region_id"),
    ("customer_dim", "country_id"): ("country_dim", "country_id"),
    ("product_dim", "product_category_id"): ("category_dim", "product_category_id"),
    ("order_detail", "customer_id"): ("customer_dim", "customer_id"),
    ("order_detail", "product_id"): ("product_dim", "product_id"),
}


def unresolved(added: Snowflake, stored: Snowflake) -> dict[str, int]:
    """How many added rows refer to a row that neither the delivery nor the stored tables have, per table and column."""
    problems = {}
    for (table, column), (target, key) in FOREIGN_KEYS.items():
        keys = stored.tables()[target].select(F.col(key).alias(column)).unionByName(added.tables()[target].select(F.col(key).alias(column)))
        missing = added.tables()[table].select(column).join(keys, column, "left_anti").count()
        if missing:
            problems[f"{table}.{column}"] = missing
    return problems


def add_delivery(records: DataFrame, store: TableStore) -> DataFrame:
    """Add ``records`` to the snowflake in ``store`` and return the order lines that they brought.

    A run that stops or fails before its commit leaves the six stored tables as they were.
    """
    manifest = store.manifest()
    stored = Snowflake(*(store.read_entry(manifest[name]) for name in SNOWFLAKE_TABLES))
    staged = store.stage(new_rows(stored, records).as_snowflake().tables())
    added = Snowflake(*(store.read_entry(staged[name]) for name in SNOWFLAKE_TABLES))
    if problems := unresolved(added, stored):
        raise ValueError(f"added rows refer to missing rows: {problems}")
    store.commit(staged, extend=True)
    return added.order_detail.select(
        F.col("order_id").alias("OrderID"), F.col("customer_id").alias("CustomerID"), F.col("product_id").alias("ProductID"),
        F.col("order_date").alias("OrderDate"), F.col("quantity_ordered").alias("QuantityOrdered"),
    )
