"""Bringing stored order lines up to date with a feed of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.store import TableStore


def last_values(changes: DataFrame) -> DataFrame:
    """order_id and the last value that the feed gives for each column, null where it gives none.

    Changes count in the order of ``change_no``, however they arrive and however often.
    Each task combines its own rows first, so a line that changes often is no trouble.
    """
    last = [F.expr(f"max_by({c}, change_no) FILTER (WHERE {c} IS NOT NULL)").alias(f"new_{c}") for c in ("order_date", "quantity_ordered", "cancelled")]
    return changes.groupBy("order_id").agg(*last)


def apply_order_changes(lines: DataFrame, changes: DataFrame, store: TableStore) -> DataFrame:
    """The order lines after all changes, without those that end as cancelled.

    They replace the ``order_detail`` table of ``store`` as a whole. Changes to lines
    that are not stored are kept beside it as ``unknown_changes``.
    """
    changed = lines.join(last_values(changes), "order_id", "left").filter(~F.coalesce("new_cancelled", F.lit(False)))
    current = changed.select(
        "order_id", "customer_id", "product_id", F.coalesce("new_order_date", "order_date").alias("order_date"),
        F.coalesce("new_quantity_ordered", "quantity_ordered").alias("quantity_ordered"),
    )
    store.write_all({"order_detail": current, "unknown_changes": changes.join(lines.select("order_id"), "order_id", "left_anti")})
    return store.read("order_detail").select(
        F.col("order_id").alias("OrderID"), F.col("customer_id").alias("CustomerID"), F.col("product_id").alias("ProductID"),
        F.col("order_date").alias("OrderDate"), F.col("quantity_ordered").alias("QuantityOrdered"),
    )


# The same lines in DuckDB's dialect.
APPLY_ORDER_CHANGES_SQL = """
WITH last AS (SELECT order_id, arg_max(order_date, change_no) FILTER (order_date IS NOT NULL) AS d,
                     arg_max(quantity_ordered, change_no) FILTER (quantity_ordered IS NOT NULL) AS q,
                     arg_max(cancelled, change_no) FILTER (cancelled IS NOT NULL) AS gone
              FROM order_changes GROUP BY order_id)
SELECT o.order_id AS OrderID, o.customer_id AS CustomerID, o.product_id AS ProductID,
       coalesce(d, o.order_date) AS OrderDate, coalesce(q, o.quantity_ordered) AS QuantityOrdered
FROM order_detail o LEFT JOIN last USING (order_id) WHERE NOT coalesce(gone, false)"""
