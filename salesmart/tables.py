"""Table names, schemas and loaders for the three forms of the order data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNOWFLAKE_TABLES = (
    "region_dim",
    "country_dim",
    "category_dim",
    "customer_dim",
    "product_dim",
    "order_detail",
)

# The eleven columns of a flat order line, in their published order.
FLAT_COLUMNS = (
    "customer_name",
    "address",
    "city",
    "country",
    "region",
    "product_name",
    "product_category",
    "product_category_description",
    "product_unit_price",
    "quantity_ordered",
    "order_date",
)

FLAT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FLAT_COLUMNS[:8]]
    + [
        T.StructField("product_unit_price", T.DoubleType()),
        T.StructField("quantity_ordered", T.LongType()),
        T.StructField("order_date", T.DateType()),
    ]
)

# Header names of a packed export, as the export spells them.
EXPORT_FIELDS = (
    "Name",
    "Address",
    "City",
    "Country",
    "Region",
    "ProductName",
    "ProductCategory",
    "ProductCategoryDescription",
    "ProductUnitPrice",
    "QuantityOrderded",
    "OrderDate",
)

# Packed-record column for each export header name.
PACKED_COLUMN_OF_FIELD = {
    "Name": "name",
    "Address": "address",
    "City": "city",
    "Country": "country",
    "Region": "region",
    "ProductName": "product_name",
    "ProductCategory": "product_category",
    "ProductCategoryDescription": "product_category_description",
    "ProductUnitPrice": "product_unit_price",
    "QuantityOrderded": "quantity_orderded",
    "OrderDate": "order_date",
}

PACKED_LIST_COLUMNS = (
    "product_name",
    "product_category",
    "product_category_description",
    "product_unit_price",
    "quantity_orderded",
    "order_date",
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


# Declared schemas of the stored tables. Reading with a declared schema skips
# Spark's schema inference, which costs a job per table read, and turns a file
# whose columns drifted into an error instead of a silently different plan.
def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


_ID, _TEXT = T.LongType(), T.StringType()

TABLE_SCHEMAS = {
    "region_dim": _schema(("region_id", _ID), ("region", _TEXT)),
    "country_dim": _schema(("country_id", _ID), ("country", _TEXT), ("region_id", _ID)),
    "category_dim": _schema(
        ("product_category_id", _ID), ("product_category", _TEXT), ("product_category_description", _TEXT)
    ),
    "customer_dim": _schema(
        ("customer_id", _ID), ("first_name", _TEXT), ("last_name", _TEXT), ("address", _TEXT), ("city", _TEXT),
        ("country_id", _ID),
    ),
    "product_dim": _schema(
        ("product_id", _ID), ("product_name", _TEXT), ("product_unit_price", T.DoubleType()),
        ("product_category_id", _ID),
    ),
    "order_detail": _schema(
        ("order_id", _ID), ("customer_id", _ID), ("product_id", _ID), ("order_date", T.DateType()),
        ("quantity_ordered", T.LongType()),
    ),
    "web_orders": _schema(("order_no", _ID), ("customer_id", _ID), ("product_id", _ID), ("order_date", T.DateType())),
    "flat_orders": FLAT_SCHEMA,
    "packed_records": _schema(("record_no", _ID), *[(c, _TEXT) for c in PACKED_COLUMN_OF_FIELD.values()]),
    "export_lines": EXPORT_LINES_SCHEMA,
    "model_replies": _schema(
        ("reply_id", _ID), ("asked_at", T.TimestampType()), ("question", _TEXT), ("reply", _TEXT)
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Snowflake:
    """The six normalised tables, under the column names of the stored schema.

    region_dim(region_id, region), country_dim(country_id, country, region_id),
    category_dim(product_category_id, product_category,
    product_category_description), customer_dim(customer_id, first_name,
    last_name, address, city, country_id), product_dim(product_id,
    product_name, product_unit_price, product_category_id) and
    order_detail(order_id, customer_id, product_id, order_date,
    quantity_ordered). ``day_sums`` may hold the order lines already summed by
    customer and day (see ``reports.day_sums``); reports then start from it.
    """

    region_dim: DataFrame
    country_dim: DataFrame
    category_dim: DataFrame
    customer_dim: DataFrame
    product_dim: DataFrame
    order_detail: DataFrame
    day_sums: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SNOWFLAKE_TABLES}

    def register_views(self) -> None:
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def load_snowflake(spark: SparkSession, data_dir: str) -> Snowflake:
    """Read the six stored snowflake tables from ``data_dir``."""
    return Snowflake(*(read_table(spark, data_dir, n) for n in SNOWFLAKE_TABLES))
