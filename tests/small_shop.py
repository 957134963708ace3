"""A small made-up shop whose reports are worked out by hand.

Ada de Vries occurs twice, Di Om's country and one product are missing, one quantity is
null, and customer 9 is unknown.
"""

from __future__ import annotations

import datetime as dt

from salesmart.tables import TABLE_SCHEMAS, Snowflake


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


TABLES = {
    "region_dim": [(1, "North"), (2, "South")],
    "country_dim": [(1, "Aland", 1), (2, "Borna", 1), (3, "Corta", 2)],
    "category_dim": [(1, "Food", "To eat")],
    "customer_dim": [
        (1, "Ada", "de Vries", "Road 1", "A", 1), (2, "Bo", "Li", "Road 2", "B", 2), (3, "Cy", "Ek", "Road 3", "C", 3),
        (4, "Ada", "de Vries", "Road 4", "C", 3), (5, "Di", "Om", "Road 5", "D", 9),
    ],
    "product_dim": [(1, "Tea", 0.5, 1), (2, "Jam", 10.2, 1), (3, "Kit", 10.4, 1)],
    "order_detail": [
        (1, 1, 1, day("2020-01-01"), 1), (2, 1, 1, day("2021-01-05"), 1), (3, 2, 2, day("2020-02-01"), 1),
        (4, 3, 3, day("2020-02-01"), 1), (5, 3, 3, day("2020-02-01"), None), (6, 4, 2, day("2020-03-01"), 2),
        (7, 4, 99, day("2020-03-11"), 5), (8, 4, 2, day("2020-03-21"), 1), (9, 5, 1, day("2020-01-01"), 2),
        (10, 9, 1, day("2020-01-01"), 2),
    ],
}

NAME = "Ada de Vries"  # resolves to customer 4, the higher id

REPORTS = {
    "customer_order_lines": [(NAME, "Jam", day("2020-03-01"), 10.2, 2, 20.4), (NAME, "Jam", day("2020-03-21"), 10.2, 1, 10.2)],
    "customer_total": [(NAME, 30.6)],
    "sales_by_customer": [(NAME, 30.6), ("Cy Ek", 10.4), ("Bo Li", 10.2), (NAME, 1.0), ("Di Om", 1.0)],
    "sales_by_region": [("South", 41.0), ("North", 11.2)],
    "sales_by_country": [("Corta", 41.0), ("Borna", 10.0), ("Aland", 1.0)],
    "country_rank_in_region": [("North", "Borna", 10.0, 1), ("North", "Aland", 1.0, 2), ("South", "Corta", 41.0, 1)],
    "top_country_per_region": [("North", "Borna", 10.0, 1), ("South", "Corta", 41.0, 1)],
    "customer_quarterly_sales": [
        ("Q1", 2020, 1, 1.0), ("Q1", 2020, 2, 10.0), ("Q1", 2020, 3, 10.0), ("Q1", 2020, 4, 31.0), ("Q1", 2020, 5, 1.0),
        ("Q1", 2020, 9, 1.0), ("Q1", 2021, 1, 1.0),
    ],
    # rank 4 is tied, so customer 1 comes sixth
    "top_customers_per_quarter": [
        ("Q1", 2020, 4, 31.0, 1), ("Q1", 2020, 3, 10.0, 2), ("Q1", 2020, 2, 10.0, 3), ("Q1", 2020, 5, 1.0, 4),
        ("Q1", 2020, 9, 1.0, 4), ("Q1", 2021, 1, 1.0, 1),
    ],
    # each line is rounded before it is added: two lines of 0.50 in January count 2
    "monthly_sales_rank": [("March", 30.0, 1), ("February", 20.0, 2), ("January", 4.0, 3)],
    "max_days_without_order": [
        (1, "Ada", "de Vries", "Aland", day("2021-01-05"), day("2020-01-01"), 370.0),
        (4, "Ada", "de Vries", "Corta", day("2020-03-11"), day("2020-03-01"), 10.0),
        (3, "Cy", "Ek", "Corta", day("2020-02-01"), day("2020-02-01"), 0.0),
    ],
}

UNORDERED = {"customer_quarterly_sales"}


def snowflake(spark, **changed) -> Snowflake:
    """The shop's tables; ``changed`` replaces the rows of some."""
    tables = {**TABLES, **changed}
    return Snowflake(**{name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in tables.items()})
