"""Reference SQL (DuckDB dialect) for flattening and for the audit jobs."""

from salesmart.plans.normalize_sql import FACT_CTES

_FLAT_LINES = """
    flat_lists AS (SELECT record_no, name, address, city, country, region,
                          string_split(product_name, ';') AS n, string_split(product_category, ';') AS c,
                          string_split(product_category_description, ';') AS d,
                          string_split(product_unit_price, ';') AS p, string_split(quantity_orderded, ';') AS q,
                          string_split(order_date, ';') AS t
                   FROM packed_records),
    flat AS (SELECT name AS customer_name, address, city, country, region, n[pos + 1] AS product_name,
                    c[pos + 1] AS product_category, d[pos + 1] AS product_category_description,
                    CAST(p[pos + 1] AS DOUBLE) AS product_unit_price, CAST(q[pos + 1] AS BIGINT) AS quantity_ordered,
                    CAST(strptime(t[pos + 1], '%Y%m%d') AS DATE) AS order_date
             FROM (SELECT *, unnest(range(len(n))) AS pos FROM flat_lists))"""

FLATTEN_ORDERS_SQL = f"WITH {_FLAT_LINES} SELECT * FROM flat"

RECONCILE_FLAT_AND_NORMALIZED_SQL = f"""
WITH {FACT_CTES}, {_FLAT_LINES},
    f AS (SELECT customer_name AS name, SUM(CAST(product_unit_price AS DECIMAL(18,4)) * quantity_ordered) AS ft
          FROM flat GROUP BY 1),
    nn AS (SELECT c.FirstName || ' ' || c.LastName AS name,
                  SUM(CAST(pr.ProductUnitPrice AS DECIMAL(18,4)) * x.QuantityOrdered) AS nt
           FROM facts x JOIN products pr ON pr.ProductID = x.ProductID JOIN customers c ON c.CustomerID = x.CustomerID
           GROUP BY 1)
SELECT coalesce(f.name, nn.name) AS Name, CAST(ROUND(ft, 2) AS DOUBLE) AS FlatTotal,
       CAST(ROUND(nt, 2) AS DOUBLE) AS NormalizedTotal, CAST(ROUND(ft - nt, 2) AS DOUBLE) AS Difference
FROM f FULL JOIN nn ON f.name = nn.name"""


def _pk_and_nulls(table: str, cols: list[str]) -> str:
    pk, others = cols[0], cols[1:]
    parts = [f"SELECT '{table}' AS \"table\", 'primary_key' AS \"constraint\", "
             f"CAST(count(*) - count(DISTINCT {pk}) AS BIGINT) AS violations FROM {table}"]
    parts += [f"SELECT '{table}', 'not_null:{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {table}"
              for c in others]
    return "\nUNION ALL ".join(parts)


def _fk(child: str, col: str, parent: str, parent_key: str) -> str:
    return (f"SELECT '{child}', 'foreign_key:{col}', CAST(count(*) AS BIGINT) FROM {child} x "
            f"WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} y WHERE y.{parent_key} = x.{col})")


CHECK_CONSTRAINTS_SQL = "\nUNION ALL ".join(
    [
        _pk_and_nulls("region_dim", ["region_id", "region"]),
        _pk_and_nulls("country_dim", ["country_id", "country", "region_id"]),
        _pk_and_nulls("category_dim", ["product_category_id", "product_category", "product_category_description"]),
        _pk_and_nulls("customer_dim", ["customer_id", "first_name", "last_name", "address", "city", "country_id"]),
        _pk_and_nulls("product_dim", ["product_id", "product_name", "product_unit_price", "product_category_id"]),
        _pk_and_nulls("order_detail", ["order_id", "customer_id", "product_id", "order_date", "quantity_ordered"]),
        _fk("country_dim", "region_id", "region_dim", "region_id"),
        _fk("customer_dim", "country_id", "country_dim", "country_id"),
        _fk("product_dim", "product_category_id", "category_dim", "product_category_id"),
        _fk("order_detail", "customer_id", "customer_dim", "customer_id"),
        _fk("order_detail", "product_id", "product_dim", "product_id"),
    ]
)

ORPHAN_ORDER_LINES_SQL = """
SELECT o.order_id, o.customer_id, o.product_id,
       CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'both'
            WHEN c.customer_id IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM order_detail o
LEFT JOIN (SELECT DISTINCT customer_id FROM customer_dim) c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT DISTINCT product_id FROM product_dim) p ON p.product_id = o.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL"""

DUPLICATE_CUSTOMER_NAMES_SQL = """
SELECT first_name || ' ' || last_name AS Name, count(DISTINCT customer_id) AS Customers,
       max(customer_id) AS KeptCustomerID
FROM customer_dim GROUP BY 1 HAVING count(DISTINCT customer_id) > 1"""

CONFLICTING_PRODUCT_PRICES_SQL = """
WITH l AS (SELECT record_no, string_split(product_name, ';') AS n, string_split(product_category, ';') AS c,
                  string_split(product_unit_price, ';') AS p FROM packed_records),
    i AS (SELECT record_no, pos, n[pos + 1] AS name, p[pos + 1] AS price
          FROM (SELECT *, unnest(range(least(len(n), len(c), len(p)))) AS pos FROM l))
SELECT name AS ProductName, CAST(arg_min(price, record_no * 10000000 + pos) AS DOUBLE) AS FirstPrice,
       count(DISTINCT CAST(price AS DECIMAL(38,18))) AS Prices,
       CAST(min(CAST(price AS DECIMAL(38,18))) AS DOUBLE) AS MinPrice,
       CAST(max(CAST(price AS DECIMAL(38,18))) AS DOUBLE) AS MaxPrice
FROM i GROUP BY name HAVING count(DISTINCT CAST(price AS DECIMAL(38,18))) > 1"""

CONFLICTING_CATEGORY_DESCRIPTIONS_SQL = """
WITH l AS (SELECT record_no, string_split(product_category, ';') AS c,
                  string_split(product_category_description, ';') AS d FROM packed_records),
    i AS (SELECT record_no, pos, c[pos + 1] AS category, d[pos + 1] AS description
          FROM (SELECT *, unnest(range(least(len(c), len(d)))) AS pos FROM l))
SELECT category AS ProductCategory, arg_min(description, record_no * 10000000 + pos) AS FirstDescription,
       count(DISTINCT description) AS Descriptions
FROM i GROUP BY category HAVING count(DISTINCT description) > 1"""

CONFLICTING_COUNTRY_REGIONS_SQL = """
SELECT country AS Country, arg_min(region, record_no) AS FirstRegion, count(DISTINCT region) AS Regions
FROM packed_records GROUP BY country HAVING count(DISTINCT region) > 1"""

RAGGED_RECORDS_SQL = """
SELECT * FROM (
  SELECT record_no, CAST(len(string_split(product_name, ';')) AS BIGINT) AS names,
         CAST(len(string_split(product_category, ';')) AS BIGINT) AS categories,
         CAST(len(string_split(product_category_description, ';')) AS BIGINT) AS descriptions,
         CAST(len(string_split(product_unit_price, ';')) AS BIGINT) AS prices,
         CAST(len(string_split(quantity_orderded, ';')) AS BIGINT) AS quantities,
         CAST(len(string_split(order_date, ';')) AS BIGINT) AS dates
  FROM packed_records)
WHERE greatest(names, categories, descriptions, prices, quantities, dates)
   <> least(names, categories, descriptions, prices, quantities, dates)"""

LOST_LINES_OF_REPEATED_NAMES_SQL = """
WITH k AS (SELECT name, max(record_no) AS kept, count(*) AS holders FROM packed_records GROUP BY name)
SELECT p.record_no, p.name,
       CAST(least(len(string_split(p.product_name, ';')), len(string_split(p.quantity_orderded, ';')),
                  len(string_split(p.order_date, ';'))) AS BIGINT) AS Lines,
       k.kept AS KeptRecordNo
FROM packed_records p JOIN k ON k.name = p.name
WHERE k.holders > 1 AND p.record_no <> k.kept"""
