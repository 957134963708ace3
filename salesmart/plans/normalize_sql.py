"""Reference SQL (DuckDB dialect) for the normalised tables built from ``packed_records``.

Lists are split on every ';' and zipped by position up to the shortest list;
"first" is the lowest (record_no, position); ids are row numbers in binary
(code-point) string order.
"""

_REGIONS = """
    regions AS (SELECT row_number() OVER (ORDER BY region) AS RegionID, region
                FROM (SELECT DISTINCT region FROM packed_records))"""

_COUNTRIES = _REGIONS + """,
    first_region AS (SELECT country, arg_min(region, record_no) AS region FROM packed_records GROUP BY country),
    countries AS (SELECT row_number() OVER (ORDER BY f.country) AS CountryID, f.country, g.RegionID
                  FROM first_region f JOIN regions g ON g.region = f.region)"""

_CUSTOMERS = _COUNTRIES + """,
    customers AS (SELECT row_number() OVER (ORDER BY split_part(p.name, ' ', 1),
                                                      substr(p.name, strpos(p.name, ' ') + 1), p.record_no) AS CustomerID,
                         p.record_no, p.name, split_part(p.name, ' ', 1) AS FirstName,
                         substr(p.name, strpos(p.name, ' ') + 1) AS LastName, p.address AS Address,
                         p.city AS City, c.CountryID
                  FROM packed_records p JOIN countries c ON c.country = p.country)"""

_CATEGORIES = """
    cat_lists AS (SELECT record_no, string_split(product_category, ';') AS c,
                         string_split(product_category_description, ';') AS d FROM packed_records),
    cat_items AS (SELECT record_no, pos, c[pos + 1] AS category, d[pos + 1] AS description
                  FROM (SELECT *, unnest(range(least(len(c), len(d)))) AS pos FROM cat_lists)),
    categories AS (SELECT row_number() OVER (ORDER BY category) AS ProductCategoryID, category,
                          arg_min(description, record_no * 10000000 + pos) AS description
                   FROM cat_items GROUP BY category)"""

_PRODUCT_ITEMS = """
    prod_lists AS (SELECT record_no, string_split(product_name, ';') AS n, string_split(product_category, ';') AS c,
                          string_split(product_unit_price, ';') AS p FROM packed_records),
    prod_items AS (SELECT record_no, pos, n[pos + 1] AS product_name, c[pos + 1] AS product_category,
                          p[pos + 1] AS product_unit_price
                   FROM (SELECT *, unnest(range(least(len(n), len(c), len(p)))) AS pos FROM prod_lists)),
    first_items AS (SELECT product_name,
                           arg_min(product_category, record_no * 10000000 + pos) AS product_category,
                           arg_min(product_unit_price, record_no * 10000000 + pos) AS product_unit_price,
                           min(record_no * 10000000 + pos) AS first_at
                    FROM prod_items GROUP BY product_name)"""

_PRODUCTS = _CATEGORIES + "," + _PRODUCT_ITEMS + """,
    products AS (SELECT row_number() OVER (ORDER BY f.product_name) AS ProductID, f.product_name AS ProductName,
                        CAST(f.product_unit_price AS DOUBLE) AS ProductUnitPrice, k.ProductCategoryID
                 FROM first_items f JOIN categories k ON k.category = f.product_category)"""

DIM_REGION_SQL = f"WITH {_REGIONS} SELECT RegionID, region AS Region FROM regions"

DIM_COUNTRY_SQL = f"WITH {_COUNTRIES} SELECT CountryID, country AS Country, RegionID FROM countries"

DIM_CUSTOMER_SQL = f"""WITH {_CUSTOMERS}
SELECT CustomerID, FirstName, LastName, Address, City, CountryID FROM customers"""

DIM_PRODUCT_CATEGORY_SQL = f"""WITH {_CATEGORIES}
SELECT ProductCategoryID, category AS ProductCategory, description AS ProductCategoryDescription FROM categories"""

DIM_PRODUCT_SQL = f"WITH {_PRODUCTS} SELECT ProductID, ProductName, ProductUnitPrice, ProductCategoryID FROM products"

FIRST_SEEN_SQL = f"""WITH {_PRODUCT_ITEMS}
SELECT product_name, product_category, product_unit_price,
       CAST(floor(first_at / 10000000) AS BIGINT) AS record_no, CAST(first_at % 10000000 AS BIGINT) AS pos
FROM first_items"""

FACT_CTES = _CUSTOMERS + "," + _PRODUCTS + """,
    kept AS (SELECT name, max(CustomerID) AS CustomerID, arg_max(record_no, CustomerID) AS record_no
             FROM customers GROUP BY name),
    line_lists AS (SELECT p.record_no, k.CustomerID, string_split(p.product_name, ';') AS n,
                          string_split(p.quantity_orderded, ';') AS q, string_split(p.order_date, ';') AS d
                   FROM packed_records p JOIN kept k ON k.record_no = p.record_no),
    line_items AS (SELECT record_no, CustomerID, pos, n[pos + 1] AS product_name, q[pos + 1] AS qty, d[pos + 1] AS day
                   FROM (SELECT *, unnest(range(least(len(n), len(q), len(d)))) AS pos FROM line_lists)),
    facts AS (SELECT row_number() OVER (ORDER BY i.CustomerID, i.pos) AS OrderID, i.CustomerID, pr.ProductID,
                     CAST(strptime(i.day, '%Y%m%d') AS DATE) AS OrderDate, CAST(i.qty AS BIGINT) AS QuantityOrdered
              FROM line_items i JOIN products pr ON pr.ProductName = i.product_name)"""

FACT_ORDER_DETAIL_SQL = f"WITH {FACT_CTES} SELECT OrderID, CustomerID, ProductID, OrderDate, QuantityOrdered FROM facts"

NORMALIZE_SQL = f"""WITH {FACT_CTES}
SELECT 'Region' AS "table", (SELECT count(*) FROM regions) AS "rows"
UNION ALL SELECT 'Country', (SELECT count(*) FROM countries)
UNION ALL SELECT 'Customer', (SELECT count(*) FROM customers)
UNION ALL SELECT 'ProductCategory', (SELECT count(*) FROM categories)
UNION ALL SELECT 'Product', (SELECT count(*) FROM products)
UNION ALL SELECT 'OrderDetail', (SELECT count(*) FROM facts)"""

REGION_SALES_FROM_EXPORT_SQL = f"""WITH {FACT_CTES}
SELECT g.region AS Region,
       CAST(ROUND(SUM(CAST(pr.ProductUnitPrice AS DECIMAL(18,4)) * f.QuantityOrdered), 2) AS DOUBLE) AS Total
FROM facts f JOIN products pr ON pr.ProductID = f.ProductID
JOIN customers c ON c.CustomerID = f.CustomerID
JOIN countries n ON n.CountryID = c.CountryID
JOIN regions g ON g.RegionID = n.RegionID
GROUP BY g.region ORDER BY Total DESC, Region"""

KEY_MAP_REGION_SQL = f"WITH {_REGIONS} SELECT region AS Region, RegionID FROM regions"

KEY_MAP_COUNTRY_SQL = f"WITH {_COUNTRIES} SELECT country AS Country, CountryID FROM countries"

KEY_MAP_CUSTOMER_SQL = f"""WITH {_CUSTOMERS}
SELECT FirstName || ' ' || LastName AS Name, max(CustomerID) AS CustomerID FROM customers GROUP BY 1"""

KEY_MAP_CATEGORY_SQL = f"WITH {_CATEGORIES} SELECT category AS ProductCategory, ProductCategoryID FROM categories"

KEY_MAP_PRODUCT_SQL = f"WITH {_PRODUCTS} SELECT ProductName, ProductID FROM products"

LAST_SEEN_SQL = """
SELECT arg_max(record_no, record_no) AS record_no, name, arg_max(address, record_no) AS address,
       arg_max(city, record_no) AS city, arg_max(country, record_no) AS country, arg_max(region, record_no) AS region
FROM packed_records GROUP BY name"""

ZIP_EXPLODE_SQL = """
WITH l AS (SELECT record_no, string_split(product_name, ';') AS n, string_split(quantity_orderded, ';') AS q,
                  string_split(order_date, ';') AS d FROM packed_records)
SELECT record_no, CAST(pos AS BIGINT) AS pos, n[pos + 1] AS product_name, q[pos + 1] AS quantity_orderded,
       d[pos + 1] AS order_date
FROM (SELECT *, unnest(range(least(len(n), len(q), len(d)))) AS pos FROM l)"""
