"""Reference SQL (DuckDB dialect) stating what each snowflake report returns.

The tables are registered as views under their stored names. Amounts are taken
as DECIMAL(18,4) prices times quantities, summed exactly and rounded half away
from zero, as in the Spark reports. Where a report may pick any of several
tied rows, the SQL makes the same choice as the Spark code.
"""

_AMOUNT = "CAST(p.product_unit_price AS DECIMAL(18,4)) * o.quantity_ordered"

_CUSTOMER_ONE_NAME = """
    nm AS (SELECT first_name || ' ' || last_name AS name FROM customer_dim WHERE customer_id = 1),
    cid AS (SELECT max(c.customer_id) AS id FROM customer_dim c, nm
            WHERE c.first_name || ' ' || c.last_name = nm.name)"""

CUSTOMER_ORDER_LINES_SQL = f"""
WITH {_CUSTOMER_ONE_NAME}
SELECT nm.name AS Name, p.product_name AS ProductName, o.order_date AS OrderDate,
       p.product_unit_price AS ProductUnitPrice, o.quantity_ordered AS QuantityOrdered,
       CAST(ROUND({_AMOUNT}, 2) AS DOUBLE) AS Total
FROM order_detail o JOIN product_dim p ON p.product_id = o.product_id, cid, nm
WHERE o.customer_id = cid.id
ORDER BY o.order_id
"""

CUSTOMER_TOTAL_SQL = f"""
WITH {_CUSTOMER_ONE_NAME}
SELECT any_value(nm.name) AS Name, CAST(ROUND(SUM({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN product_dim p ON p.product_id = o.product_id, cid, nm
WHERE o.customer_id = cid.id
GROUP BY o.customer_id
"""

SALES_BY_CUSTOMER_SQL = f"""
SELECT c.first_name || ' ' || c.last_name AS Name, CAST(ROUND(SUM({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN product_dim p ON p.product_id = o.product_id
JOIN customer_dim c ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY SUM({_AMOUNT}) DESC NULLS LAST, c.customer_id
"""

_SNOWFLAKE_JOIN = """
FROM order_detail o
JOIN product_dim p ON p.product_id = o.product_id
JOIN customer_dim c ON c.customer_id = o.customer_id
JOIN country_dim n ON n.country_id = c.country_id
JOIN region_dim r ON r.region_id = n.region_id"""

SALES_BY_REGION_SQL = f"""
SELECT r.region AS Region, CAST(ROUND(SUM({_AMOUNT}), 2) AS DOUBLE) AS Total
{_SNOWFLAKE_JOIN}
GROUP BY r.region
ORDER BY SUM({_AMOUNT}) DESC NULLS LAST, r.region
"""

SALES_BY_COUNTRY_SQL = f"""
SELECT n.country AS Country, CAST(ROUND(SUM({_AMOUNT}), 0) AS DOUBLE) AS Total
FROM order_detail o
JOIN product_dim p ON p.product_id = o.product_id
JOIN customer_dim c ON c.customer_id = o.customer_id
JOIN country_dim n ON n.country_id = c.country_id
GROUP BY n.country_id, n.country
ORDER BY SUM({_AMOUNT}) DESC NULLS LAST, n.country
"""

_COUNTRY_SUMS = f"""
    s AS (SELECT r.region, n.country, SUM({_AMOUNT}) AS s {_SNOWFLAKE_JOIN}
          GROUP BY r.region, n.country_id, n.country)"""

COUNTRY_RANK_IN_REGION_SQL = f"""
WITH {_COUNTRY_SUMS}
SELECT region AS Region, country AS Country, CAST(ROUND(s, 0) AS DOUBLE) AS CountryTotal,
       RANK() OVER (PARTITION BY region ORDER BY s DESC NULLS LAST) AS TotalRank
FROM s
ORDER BY Region, TotalRank, Country
"""

TOP_COUNTRY_PER_REGION_SQL = f"""
WITH {_COUNTRY_SUMS},
    ranked AS (SELECT *, RANK() OVER (PARTITION BY region ORDER BY s DESC NULLS LAST) AS rk FROM s)
SELECT region AS Region, country AS Country, CAST(ROUND(s, 0) AS DOUBLE) AS CountryTotal,
       rk AS CountryRegionalRank
FROM ranked WHERE rk = 1
ORDER BY Region, Country
"""

_QUARTER_SUMS = f"""
    g AS (SELECT 'Q' || quarter(o.order_date) AS Quarter, year(o.order_date) AS Year,
                 o.customer_id AS CustomerID, SUM({_AMOUNT}) AS s
          FROM order_detail o JOIN product_dim p ON p.product_id = o.product_id
          GROUP BY 1, 2, 3)"""

CUSTOMER_QUARTERLY_SALES_SQL = f"""
WITH {_QUARTER_SUMS}
SELECT Quarter, CAST(Year AS BIGINT) AS Year, CustomerID, CAST(ROUND(s, 0) AS DOUBLE) AS Total
FROM g ORDER BY Year, Quarter, CustomerID
"""

TOP_CUSTOMERS_PER_QUARTER_SQL = f"""
WITH {_QUARTER_SUMS},
    r AS (SELECT *, RANK() OVER (PARTITION BY Year, Quarter ORDER BY s DESC NULLS LAST) AS CustomerRank FROM g)
SELECT Quarter, CAST(Year AS BIGINT) AS Year, CustomerID, CAST(ROUND(s, 0) AS DOUBLE) AS Total, CustomerRank
FROM r WHERE CustomerRank <= 5
ORDER BY Year, Quarter, CustomerRank, CustomerID
"""

MONTHLY_SALES_RANK_SQL = f"""
WITH m AS (SELECT month(o.order_date) AS mo, SUM(ROUND({_AMOUNT}, 0)) AS total
           FROM order_detail o JOIN product_dim p ON p.product_id = o.product_id GROUP BY 1)
SELECT monthname(make_date(2000, mo, 1)) AS Month, CAST(total AS DOUBLE) AS Total,
       RANK() OVER (ORDER BY total DESC NULLS LAST) AS TotalRank
FROM m ORDER BY TotalRank, mo
"""

_LAGGED_LINES = """
    l AS (SELECT o.customer_id, o.order_date,
                 LAG(o.order_date) OVER (PARTITION BY o.customer_id ORDER BY o.order_date) AS prev
          FROM order_detail o JOIN customer_dim c ON c.customer_id = o.customer_id)"""

MAX_DAYS_WITHOUT_ORDER_SQL = f"""
WITH {_LAGGED_LINES},
    g AS (SELECT customer_id, order_date, prev, date_diff('day', prev, order_date) AS gap
          FROM l WHERE prev IS NOT NULL),
    b AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY gap DESC, order_date) AS rn FROM g)
SELECT b.customer_id AS CustomerID, c.first_name AS FirstName, c.last_name AS LastName,
       n.country AS Country, b.order_date AS OrderDate, b.prev AS PreviousOrderDate,
       CAST(b.gap AS DOUBLE) AS MaxDaysWithoutOrder
FROM b JOIN customer_dim c ON c.customer_id = b.customer_id
JOIN country_dim n ON n.country_id = c.country_id
WHERE rn = 1
ORDER BY MaxDaysWithoutOrder DESC, CustomerID DESC
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT k.product_category AS ProductCategory, COUNT(*) AS Lines,
       CAST(SUM(o.quantity_ordered) AS BIGINT) AS Quantity,
       CAST(ROUND(SUM({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN product_dim p ON p.product_id = o.product_id
JOIN category_dim k ON k.product_category_id = p.product_category_id
GROUP BY k.product_category_id, k.product_category
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH s AS (SELECT p.product_id, p.product_name, SUM({_AMOUNT}) AS s
           FROM order_detail o JOIN product_dim p ON p.product_id = o.product_id
           GROUP BY p.product_id, p.product_name),
    r AS (SELECT *, RANK() OVER (ORDER BY s DESC NULLS LAST) AS ProductRank FROM s)
SELECT product_id AS ProductID, product_name AS ProductName, CAST(ROUND(s, 2) AS DOUBLE) AS Total, ProductRank
FROM r WHERE ProductRank <= 10
ORDER BY ProductRank, ProductID
"""

MONTHLY_SALES_BY_YEAR_SQL = f"""
SELECT year(o.order_date) AS Year, month(o.order_date) AS Month, COUNT(*) AS Lines,
       CAST(ROUND(SUM({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o JOIN product_dim p ON p.product_id = o.product_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

YEARLY_SALES_BY_REGION_SQL = f"""
SELECT r.region AS Region, year(o.order_date) AS Year, CAST(ROUND(SUM({_AMOUNT}), 2) AS DOUBLE) AS Total
{_SNOWFLAKE_JOIN}
GROUP BY 1, 2 ORDER BY 1, 2
"""

CUSTOMER_ORDER_GAPS_SQL = f"""
WITH {_LAGGED_LINES}
SELECT customer_id AS CustomerID, order_date AS OrderDate, prev AS PreviousOrderDate,
       CAST(date_diff('day', prev, order_date) AS BIGINT) AS DaysWithoutOrder
FROM l WHERE prev IS NOT NULL
"""

COUNTRY_SHARE_OF_REGION_SQL = f"""
WITH {_COUNTRY_SUMS}
SELECT region AS Region, country AS Country, CAST(ROUND(s, 2) AS DOUBLE) AS CountryTotal,
       CASE WHEN SUM(s) OVER (PARTITION BY region) <> 0
            THEN CAST(s AS DOUBLE) / CAST(SUM(s) OVER (PARTITION BY region) AS DOUBLE) END AS Share
FROM s
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
WITH s AS (SELECT n.country, c.customer_id, c.first_name || ' ' || c.last_name AS name, SUM({_AMOUNT}) AS s
           FROM order_detail o
           JOIN product_dim p ON p.product_id = o.product_id
           JOIN customer_dim c ON c.customer_id = o.customer_id
           JOIN country_dim n ON n.country_id = c.country_id
           GROUP BY n.country, c.customer_id, c.first_name, c.last_name),
    r AS (SELECT *, RANK() OVER (PARTITION BY country ORDER BY s DESC NULLS LAST) AS CustomerRank FROM s)
SELECT country AS Country, customer_id AS CustomerID, name AS Name, CAST(ROUND(s, 2) AS DOUBLE) AS Total, CustomerRank
FROM r WHERE CustomerRank <= 3
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT c.customer_id AS CustomerID, c.first_name || ' ' || c.last_name AS Name,
       MIN(o.order_date) AS FirstOrderDate, MAX(o.order_date) AS LastOrderDate, COUNT(*) AS Lines,
       CAST(ROUND(SUM({_AMOUNT}), 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN product_dim p ON p.product_id = o.product_id
JOIN customer_dim c ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""

CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM order_detail),
     firsts AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY customer_id),
     sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS CohortMonth, date_diff('month', f.cohort, a.m) AS MonthsSince, s.n AS CohortCustomers,
       count(*) AS ActiveCustomers, count(*) / s.n AS Share
FROM active a JOIN firsts f USING (customer_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, a.m, s.n"""

SALES_CUBE_SQL = """
SELECT r.region AS Region, c.country AS Country, k.product_category AS ProductCategory, year(o.order_date) AS Year,
       quarter(o.order_date) AS Quarter, month(o.order_date) AS Month, count(*) AS Lines,
       count(DISTINCT o.customer_id) AS Customers,
       CAST(sum(CAST(p.product_unit_price AS DECIMAL(18, 4)) * o.quantity_ordered) AS DOUBLE) AS Total
FROM order_detail o JOIN product_dim p USING (product_id) JOIN category_dim k USING (product_category_id)
     JOIN customer_dim u USING (customer_id) JOIN country_dim c USING (country_id) JOIN region_dim r USING (region_id)
GROUP BY ROLLUP (r.region, c.country), ROLLUP (k.product_category),
         ROLLUP (year(o.order_date), quarter(o.order_date), month(o.order_date))"""
