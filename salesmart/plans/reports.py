"""Sales reports on the snowflake tables.

Every report joins the order lines only to the dimensions it needs, in the
order that shrinks data first: lines meet ``product_dim`` to get a price, are
summed per customer on the map side, and only the per-customer sums meet the
customer, country and region tables. Nothing is broadcast by hint: Spark
broadcasts the dimension tables whose measured size is under its threshold and
shuffle-joins the rest, and adaptive execution splits a skewed key.

An *amount* is ``product_unit_price`` taken as a decimal with four places
times ``quantity_ordered``; sums are exact and rounded (half away from zero)
only where a report says so. Null quantities are skipped by the sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_name_of_number, month_of, quarter_label_of_number, year_of
from salesmart.functions.money import line_amount, rounded
from salesmart.functions.text import full_name
from salesmart.operators.ranking import rank_desc, top_ranked
from salesmart.tables import Snowflake

# ---------------------------------------------------------------- building blocks


def priced_lines(sf: Snowflake, *cols: str) -> DataFrame:
    """Order lines whose product exists, with their exact ``amount`` and the requested columns."""
    wanted = list(dict.fromkeys(["product_id", "quantity_ordered", *cols]))
    lines = sf.order_detail.select(*wanted)
    prices = sf.product_dim.select("product_id", "product_unit_price")
    return lines.join(prices, "product_id").withColumn("amount", line_amount())


def day_sums(sf: Snowflake) -> DataFrame:
    """The order lines summed by customer and day: what all reports but the list of lines can start from.

    customer_id, order_date, lines (all), priced (lines whose product exists), S
    (their exact amount) and R (the sum of their amounts, each rounded to whole
    units). Sums of several deliveries can be added up again.
    """
    lines = sf.order_detail.select("customer_id", "order_date", "product_id", "quantity_ordered")
    prices = sf.product_dim.select("product_id", "product_unit_price", F.lit(1).alias("known"))
    joined = lines.join(prices, "product_id", "left").withColumn("amount", line_amount())
    return joined.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count("known").alias("priced"), F.sum("amount").alias("S"),
        F.sum(F.round("amount", 0)).alias("R"),
    )


def add_day_sums(*parts: DataFrame) -> DataFrame:
    """Day sums of several deliveries added up."""
    return reduce(DataFrame.unionByName, parts).groupBy("customer_id", "order_date").agg(
        *[F.sum(c).alias(c) for c in ("lines", "priced", "S", "R")]
    )


def customer_sums(sf: Snowflake) -> DataFrame:
    """customer_id, S: each customer's exact amount over lines whose product exists."""
    if sf.day_sums is not None:
        return sf.day_sums.filter("priced > 0").groupBy("customer_id").agg(F.sum("S").alias("S"))
    return priced_lines(sf, "customer_id").groupBy("customer_id").agg(F.sum("amount").alias("S"))


def customer_places(sf: Snowflake) -> DataFrame:
    """customer_id with its country and region, for customers whose links all resolve."""
    countries = sf.country_dim.select("country_id", "country", "region_id")
    regions = sf.region_dim.select("region_id", "region")
    return (
        sf.customer_dim.select("customer_id", "country_id")
        .join(countries, "country_id")
        .join(regions, "region_id")
    )


def country_sums(sf: Snowflake) -> DataFrame:
    """region, country, S per country over the full snowflake join."""
    return (
        customer_sums(sf)
        .join(customer_places(sf), "customer_id")
        .groupBy("region", "country_id", "country")
        .agg(F.sum("S").alias("S"))
    )


def customer_quarter_sums(sf: Snowflake) -> DataFrame:
    """Year, Quarter, CustomerID, S per calendar quarter and customer (customer need not exist)."""
    if sf.day_sums is None:
        lines, amount = priced_lines(sf, "customer_id", "order_date"), "amount"
    else:
        lines, amount = sf.day_sums.filter("priced > 0"), "S"
    sums = lines.groupBy(
        year_of("order_date").alias("Year"),
        F.quarter("order_date").alias("q"),
        F.col("customer_id").alias("CustomerID"),
    ).agg(F.sum(amount).alias("S"))
    return sums.select("Year", quarter_label_of_number("q").alias("Quarter"), "CustomerID", "S")


def resolve_customer_name(sf: Snowflake, name: str) -> int | None:
    """The id a full-name lookup resolves to: the highest customer_id with exactly that name."""
    row = (
        sf.customer_dim.filter(full_name() == F.lit(name))
        .agg(F.max("customer_id").alias("id"))
        .first()
    )
    return None if row is None else row["id"]


# ---------------------------------------------------------------- the eleven reports


def customer_order_lines(sf: Snowflake, name: str) -> DataFrame:
    """Every order line of one named customer, with the line amount rounded to cents.

    The name resolves to the highest customer_id holding it; the id then
    becomes a literal filter that reaches the order-line scan. Lines whose
    product is missing are left out; an unknown name gives no rows. Sorted by
    order_id, which is not returned.
    """
    cid = resolve_customer_name(sf, name)
    lines = sf.order_detail.filter(F.col("customer_id") == F.lit(cid) if cid is not None else F.lit(False))
    products = sf.product_dim.select("product_id", "product_name", "product_unit_price")
    return (
        lines.join(products, "product_id")
        .orderBy("order_id")
        .select(
            F.lit(name).cast("string").alias("Name"),
            F.col("product_name").alias("ProductName"),
            F.col("order_date").alias("OrderDate"),
            F.col("product_unit_price").alias("ProductUnitPrice"),
            F.col("quantity_ordered").alias("QuantityOrdered"),
            rounded(line_amount(), 2).alias("Total"),
        )
    )


def customer_total(sf: Snowflake, name: str) -> DataFrame:
    """One named customer's exact total, rounded to cents; no row if the name or its lines are missing."""
    cid = resolve_customer_name(sf, name)
    asked = F.col("customer_id") == F.lit(cid) if cid is not None else F.lit(False)
    if sf.day_sums is None:
        prices = sf.product_dim.select("product_id", "product_unit_price")
        sums = sf.order_detail.filter(asked).join(prices, "product_id").groupBy("customer_id").agg(F.sum(line_amount()).alias("S"))
    else:
        sums = customer_sums(sf).filter(asked)
    return sums.select(F.lit(name).cast("string").alias("Name"), rounded("S", 2).alias("Total"))


def sales_by_customer(sf: Snowflake) -> DataFrame:
    """Exact total per existing customer, rounded to cents, largest first (ties by customer id)."""
    names = sf.customer_dim.select("customer_id", full_name().alias("Name"))
    return (
        customer_sums(sf)
        .join(names, "customer_id")
        .orderBy(F.col("S").desc_nulls_last(), "customer_id")
        .select("Name", rounded("S", 2).alias("Total"))
    )


def region_sums(sf: Snowflake) -> DataFrame:
    """region, S: exact total per region through the full snowflake join."""
    return customer_sums(sf).join(customer_places(sf), "customer_id").groupBy("region").agg(F.sum("S").alias("S"))


def sales_by_region(sf: Snowflake) -> DataFrame:
    """Exact total per region through the full snowflake join, rounded to cents, largest first."""
    return (
        region_sums(sf)
        .orderBy(F.col("S").desc_nulls_last(), "region")
        .select(F.col("region").alias("Region"), rounded("S", 2).alias("Total"))
    )


def sales_by_country(sf: Snowflake) -> DataFrame:
    """Exact total per country, rounded to whole units, largest first."""
    countries = sf.country_dim.select("country_id", "country")
    return (
        customer_sums(sf)
        .join(sf.customer_dim.select("customer_id", "country_id"), "customer_id")
        .join(countries, "country_id")
        .groupBy("country_id", "country")
        .agg(F.sum("S").alias("S"))
        .orderBy(F.col("S").desc_nulls_last(), "country")
        .select(F.col("country").alias("Country"), rounded("S", 0).alias("Total"))
    )


def country_rank_in_region(sf: Snowflake) -> DataFrame:
    """Countries ranked within their region by unrounded total; totals shown to whole units."""
    ranked = rank_desc(country_sums(sf), ["region"], "S", "TotalRank")
    return ranked.orderBy("region", "TotalRank", "country").select(
        F.col("region").alias("Region"),
        F.col("country").alias("Country"),
        rounded("S", 0).alias("CountryTotal"),
        "TotalRank",
    )


def top_country_per_region(sf: Snowflake) -> DataFrame:
    """Each region's top country by unrounded total, all countries tied at the top kept."""
    top = top_ranked(country_sums(sf), ["region"], "S", "CountryRegionalRank", 1)
    return top.orderBy("region", "country").select(
        F.col("region").alias("Region"),
        F.col("country").alias("Country"),
        rounded("S", 0).alias("CountryTotal"),
        "CountryRegionalRank",
    )


def customer_quarterly_sales(sf: Snowflake) -> DataFrame:
    """Each customer's total per calendar year and quarter, rounded to whole units."""
    return customer_quarter_sums(sf).select("Quarter", "Year", "CustomerID", rounded("S", 0).alias("Total"))


def top_customers_per_quarter(sf: Snowflake, k: int = 5) -> DataFrame:
    """Customers ranked within each calendar quarter by unrounded total; ranks 1..k, ties kept."""
    top = top_ranked(customer_quarter_sums(sf), ["Year", "Quarter"], "S", "CustomerRank", k)
    return top.orderBy("Year", "Quarter", "CustomerRank", "CustomerID").select(
        "Quarter", "Year", "CustomerID", rounded("S", 0).alias("Total"), "CustomerRank"
    )


def monthly_sales_rank(sf: Snowflake) -> DataFrame:
    """Calendar months, all years pooled, ranked by the sum of line amounts each rounded to units."""
    if sf.day_sums is None:
        lines, units = priced_lines(sf, "order_date"), F.round("amount", 0)
    else:
        lines, units = sf.day_sums.filter("priced > 0"), F.col("R")
    months = lines.groupBy(F.month("order_date").alias("m")).agg(F.sum(units).alias("S"))
    ranked = rank_desc(months, [], "S", "TotalRank")
    return ranked.orderBy("TotalRank", "m").select(
        month_name_of_number("m").alias("Month"),
        F.col("S").cast("double").alias("Total"),
        "TotalRank",
    )


def _known_customers(sf: Snowflake, counts: DataFrame) -> DataFrame:
    """Keep the per-customer counts of customers that exist (a semi-join on the already reduced rows)."""
    return counts.join(sf.customer_dim.select("customer_id"), "customer_id", "left_semi")


def max_days_without_order(sf: Snowflake) -> DataFrame:
    """Each customer's longest gap in days between consecutive order lines, with its two dates.

    Lines are first reduced to one row per (customer, day) with a line count,
    so the per-customer window runs over distinct days, whose number is
    bounded by the calendar, not by how many lines a customer has. Consecutive
    days give the gaps; a day with several lines gives a gap of 0. When gaps
    tie, the earliest pair is reported.
    """
    if sf.day_sums is None:
        counts = sf.order_detail.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = sf.day_sums.select("customer_id", "order_date", F.col("lines").alias("n"))
    days = _known_customers(sf, counts)
    w = Window.partitionBy("customer_id").orderBy("order_date")
    prev = F.lag("order_date").over(w)
    gaps = days.select(
        "customer_id",
        "order_date",
        prev.alias("prev_date"),
        "n",
    ).select(
        "customer_id",
        "order_date",
        F.when(F.col("prev_date").isNotNull(), F.col("prev_date"))
        .when(F.col("n") > 1, F.col("order_date"))
        .alias("prev_date"),
    ).filter(F.col("prev_date").isNotNull())
    gaps = gaps.withColumn("gap", F.datediff("order_date", "prev_date"))
    best = gaps.groupBy("customer_id").agg(
        F.min_by(
            F.struct("gap", "order_date", "prev_date"),
            F.struct((-F.col("gap")).alias("g"), F.col("order_date").alias("d")),
        ).alias("b")
    )
    people = sf.customer_dim.select("customer_id", "first_name", "last_name", "country_id")
    countries = sf.country_dim.select("country_id", "country")
    return (
        best.join(people, "customer_id")
        .join(countries, "country_id")
        .orderBy(F.col("b.gap").desc(), F.col("customer_id").desc())
        .select(
            F.col("customer_id").alias("CustomerID"),
            F.col("first_name").alias("FirstName"),
            F.col("last_name").alias("LastName"),
            F.col("country").alias("Country"),
            F.col("b.order_date").alias("OrderDate"),
            F.col("b.prev_date").alias("PreviousOrderDate"),
            F.col("b.gap").cast("double").alias("MaxDaysWithoutOrder"),
        )
    )


# ---------------------------------------------------------------- further reports


def sales_by_category(sf: Snowflake) -> DataFrame:
    """Lines, units and exact amount (cents) per product category."""
    lines = sf.order_detail.select("product_id", "quantity_ordered")
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity_ordered").alias("qty")
    )
    products = sf.product_dim.select("product_id", "product_unit_price", "product_category_id")
    categories = sf.category_dim.select("product_category_id", "product_category")
    joined = per_product.join(products, "product_id").join(categories, "product_category_id")
    return joined.groupBy("product_category_id", "product_category").agg(
        F.sum("lines").alias("Lines"),
        F.sum("qty").alias("Quantity"),
        F.sum(line_amount("product_unit_price", "qty")).alias("S"),
    ).select(
        F.col("product_category").alias("ProductCategory"),
        F.col("Lines").cast("bigint").alias("Lines"),
        F.col("Quantity").cast("bigint").alias("Quantity"),
        rounded("S", 2).alias("Total"),
    )


def top_products_by_revenue(sf: Snowflake, k: int = 10) -> DataFrame:
    """The k products with the largest exact amount, ties at the cut kept."""
    per_product = sf.order_detail.groupBy("product_id").agg(F.sum("quantity_ordered").alias("qty"))
    products = sf.product_dim.select("product_id", "product_name", "product_unit_price")
    sums = per_product.join(products, "product_id").withColumn("S", line_amount("product_unit_price", "qty"))
    top = top_ranked(sums, [], "S", "ProductRank", k)
    return top.select(
        F.col("product_id").alias("ProductID"),
        F.col("product_name").alias("ProductName"),
        rounded("S", 2).alias("Total"),
        "ProductRank",
    )


def monthly_sales_by_year(sf: Snowflake) -> DataFrame:
    """Lines and exact amount (cents) for every calendar year and month with lines."""
    lines = priced_lines(sf, "order_date")
    return (
        lines.groupBy(year_of("order_date").alias("Year"), month_of("order_date").alias("Month"))
        .agg(F.count(F.lit(1)).alias("Lines"), F.sum("amount").alias("S"))
        .select("Year", "Month", "Lines", rounded("S", 2).alias("Total"))
    )


def yearly_sales_by_region(sf: Snowflake) -> DataFrame:
    """Exact amount (cents) per region and calendar year through the full snowflake join."""
    per_customer_year = (
        priced_lines(sf, "customer_id", "order_date")
        .groupBy("customer_id", year_of("order_date").alias("Year"))
        .agg(F.sum("amount").alias("S"))
    )
    return (
        per_customer_year.join(customer_places(sf), "customer_id")
        .groupBy("region", "Year")
        .agg(F.sum("S").alias("S"))
        .select(F.col("region").alias("Region"), "Year", rounded("S", 2).alias("Total"))
    )


def customer_order_gaps(sf: Snowflake, salt_buckets: int = 16) -> DataFrame:
    """Every gap in days between a customer's consecutive order lines (n lines give n-1 rows).

    Lines of one day are interchangeable, so they are counted per (customer,
    day, salt) instead of being sorted: the window runs over those counts, and
    the output rows are generated from them after a repartition, which spreads
    a customer or day holding a large share of the lines over many tasks.
    """
    salt = F.pmod(F.xxhash64("order_id"), F.lit(salt_buckets))
    counts = _known_customers(
        sf, sf.order_detail.groupBy("customer_id", "order_date", salt.alias("salt")).agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("customer_id").orderBy("order_date", "salt")
    prev = F.lag("order_date").over(w)
    marked = counts.select("customer_id", "order_date", "salt", "n", prev.alias("prev_row_date"))
    first_of_day = F.col("prev_row_date").isNull() | (F.col("prev_row_date") != F.col("order_date"))
    zeros = F.when(first_of_day, F.col("n") - 1).otherwise(F.col("n")).cast("int")
    gap_row = F.when(
        first_of_day & F.col("prev_row_date").isNotNull(),
        F.array(F.struct(F.col("order_date").alias("d"), F.col("prev_row_date").alias("p"))),
    ).otherwise(F.array().cast("array<struct<d:date,p:date>>"))
    zero_rows = F.array_repeat(F.struct(F.col("order_date").alias("d"), F.col("order_date").alias("p")), zeros)
    n = int(sf.order_detail.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        marked.select("customer_id", "order_date", "salt", F.concat(gap_row, zero_rows).alias("rows"))
        .repartition(n, "customer_id", "order_date", "salt")
        .select("customer_id", F.explode("rows").alias("r"))
    )
    return rows.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("r.d").alias("OrderDate"),
        F.col("r.p").alias("PreviousOrderDate"),
        F.datediff("r.d", "r.p").cast("bigint").alias("DaysWithoutOrder"),
    )


def country_share_of_region(sf: Snowflake) -> DataFrame:
    """Each country's exact amount (cents) and its share of its region's amount."""
    sums = country_sums(sf)
    region_total = F.sum("S").over(Window.partitionBy("region"))
    return sums.select(
        F.col("region").alias("Region"),
        F.col("country").alias("Country"),
        rounded("S", 2).alias("CountryTotal"),
        F.when(region_total != 0, F.col("S").cast("double") / region_total.cast("double")).alias("Share"),
    )


def top_customers_per_country(sf: Snowflake, k: int = 3) -> DataFrame:
    """Customers ranked within their country by exact amount; ranks 1..k, ties kept."""
    people = sf.customer_dim.select("customer_id", full_name().alias("Name"), "country_id")
    countries = sf.country_dim.select("country_id", "country")
    sums = customer_sums(sf).join(people, "customer_id").join(countries, "country_id")
    top = top_ranked(sums, ["country"], "S", "CustomerRank", k)
    return top.select(
        F.col("country").alias("Country"),
        F.col("customer_id").alias("CustomerID"),
        "Name",
        rounded("S", 2).alias("Total"),
        "CustomerRank",
    )


def customer_lifetime_summary(sf: Snowflake) -> DataFrame:
    """Per existing customer: first and last order date, number of lines and exact total (cents)."""
    per_customer = (
        priced_lines(sf, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
            F.count(F.lit(1)).alias("Lines"),
            F.sum("amount").alias("S"),
        )
    )
    names = sf.customer_dim.select("customer_id", full_name().alias("Name"))
    return per_customer.join(names, "customer_id").select(
        F.col("customer_id").alias("CustomerID"),
        "Name",
        F.col("first").alias("FirstOrderDate"),
        F.col("last").alias("LastOrderDate"),
        "Lines",
        rounded("S", 2).alias("Total"),
    )


def customer_retention(sf: Snowflake) -> DataFrame:
    """How many customers who first ordered in one month order again in each later month.

    One row per month of first order and number of months since, where at least one
    of those customers is active. A customer's months are gathered map-side into one
    set, which the calendar bounds, so repeated lines and large customers cost nothing.
    """
    month = 12 * F.year("order_date") + F.month("order_date") - 1
    active = sf.order_detail.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    since = active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = since.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("since")).agg(F.count(F.lit(1)).alias("active"))
    everyone = F.max("active").over(Window.partitionBy("cohort"))  # in the first month all are active
    return counts.select(
        F.expr("make_date(cohort DIV 12, cohort % 12 + 1, 1)").alias("CohortMonth"),
        F.col("since").cast("bigint").alias("MonthsSince"),
        everyone.alias("CohortCustomers"),
        F.col("active").alias("ActiveCustomers"),
        (F.col("active") / everyone).alias("Share"),
    )


def sales_cube(sf: Snowflake) -> DataFrame:
    """Lines, customers and exact total for every combination of place, category and period, subtotals included.

    A place is a country, a region or everywhere; a period a month, a quarter, a year or
    all time; columns that a row adds up over are null. Lines are summed per customer,
    category and month first. Each of those sums notes for which combinations it is the
    customer's first one, so that distinct customers add up like lines do. Subtotals are
    then made from the few cells of countries, categories and months.
    """
    month = F.trunc("order_date", "MM").alias("month")
    products = sf.product_dim.select("product_id", "product_category_id").join(
        sf.category_dim.select("product_category_id", F.col("product_category").alias("ProductCategory")), "product_category_id"
    )
    lines = priced_lines(sf, "customer_id", "order_date").join(products.drop("product_category_id"), "product_id")
    sums = lines.groupBy("customer_id", "ProductCategory", month).agg(F.count(F.lit(1)).alias("Lines"), F.sum("amount").alias("S"))
    placed = sums.join(customer_places(sf), "customer_id").select(
        "customer_id", F.col("region").alias("Region"), F.col("country").alias("Country"), "ProductCategory", "month", "Lines", "S",
    ).repartition("customer_id")
    periods = {"Year": year_of("month"), "Quarter": F.quarter("month").cast("bigint"), "Month": month_of("month")}
    names, counts, combinations = ["Region", "Country", "ProductCategory"], [], []
    for kept in ([], ["Region"], ["Region", "Country"]):
        for group in (kept, [*kept, "ProductCategory"]):
            by_month, starts = Window.partitionBy("customer_id", *group).orderBy("month"), f"starts_{len(counts)}"
            before = F.lag("month").over(by_month)
            news = [~F.trunc(before, unit).eqNullSafe(F.trunc("month", unit)) for unit in ("YEAR", "QUARTER", "MM")]
            # how many of month, quarter, year and all time the customer appears in for the first time
            placed = placed.withColumn(starts, F.when(F.row_number().over(by_month) == 1, 4).when(news[0], 3).when(news[1], 2).when(news[2], 1).otherwise(0))
            for n in range(4):
                shown = [F.when(F.lit(c in group), F.col(c)).alias(c) for c in names] + [F.when(F.lit(i < n), v).alias(c) for i, (c, v) in enumerate(periods.items())]
                customers = f"customers_{len(counts)}"
                counts.append(F.count_if(F.col(starts) >= 4 - n).alias(customers))
                combinations.append(F.struct(*shown, F.col(customers).alias("Customers")))
    cells = placed.groupBy(*names, "month").agg(F.sum("Lines").alias("Lines"), F.sum("S").alias("S"), *counts)
    return cells.select("Lines", "S", F.inline(F.array(*combinations))).groupBy(*names, *periods).agg(
        F.sum("Lines").alias("Lines"), F.sum("Customers").alias("Customers"), F.sum("S").cast("double").alias("Total")
    )
