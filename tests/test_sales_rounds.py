"""Whole rounds of work on a small shop: reports in three ways, deliveries, text files, comparisons, retention and forecasts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from dataclasses import replace

import pytest

from salesmart.plans import jobs, reports, reports_sql
from salesmart.plans.changes import APPLY_ORDER_CHANGES_SQL, apply_order_changes
from salesmart.plans.delivery import add_delivery
from salesmart.plans.export import load_snowflake_from_export
from salesmart.sources.store import TableStore
from salesmart.tables import EXPORT_FIELDS, EXPORT_LINES_SCHEMA, SNOWFLAKE_TABLES, TABLE_SCHEMAS, load_snowflake, read_table
from tests import small_shop as shop
from tests.oracle import assert_matches_duckdb, assert_same_rows
from tests.test_jobs import python_tables


def fresh() -> str:
    return tempfile.mkdtemp(prefix="salesmart-round-", dir="/tmp")


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_reports(results) -> None:
    for name, wanted in shop.REPORTS.items():
        got = rows(results[name])
        assert (sorted(got) if name in shop.UNORDERED else got) == wanted, name


# ---------------------------------------------------------------- the eleven reports


def test_reports_are_as_worked_out_by_hand(spark):
    sf = shop.snowflake(spark)
    assert_reports(jobs.report_results(sf, shop.NAME))
    assert_reports(jobs.report_results(replace(sf, day_sums=reports.day_sums(sf)), shop.NAME))


def test_nightly_reports_share_their_sums(spark):
    store = TableStore(spark, fresh())
    counts = dict(rows(jobs.nightly_reports(shop.snowflake(spark), store, shop.NAME)))
    assert counts == {name: len(wanted) for name, wanted in shop.REPORTS.items()}
    for name, wanted in shop.REPORTS.items():
        assert sorted(rows(store.read(name))) == sorted(wanted), name
    totals = {r["report"]: r["total"] for r in jobs.report_totals(store).collect()}
    assert totals["sales_by_region"] == 52.2 and totals["country_rank_in_region"] == 52.0 and totals["max_days_without_order"] == 380.0


def test_empty_shop_has_empty_reports(spark):
    store = TableStore(spark, fresh())
    jobs.nightly_reports(shop.snowflake(spark, **{name: [] for name in SNOWFLAKE_TABLES}), store, None)
    assert sorted(rows(jobs.report_totals(store)), key=str) == sorted([(name, 0, None) for name in jobs.NIGHTLY_REPORTS], key=str)


# ---------------------------------------------------------------- deliveries

# Made-up records: a known and a new country, region, category and product, and a name that occurs twice.
DELIVERY = [
    (7, "Bo Li", "Road 9", "B", "Borna", "East", "Tea;Zinc", "Food;Metal", "x;Hard", "9;4.25", "1;2;3", "20220101;20220102"),
    (8, "Al Fo", "Road 8", "E", "Dunor", "East", "Jam", "Food", "x", "9", "5", "20220103"),
    (9, "Bo Li", "Road 7", "B", "Borna", "North", "apple;Tea;Tea", "Food;Food;Food", "x;x;x", "1;1;1", "7;8;8", "20220105;20220104;20220104"),
]


def stored_shop(spark) -> TableStore:
    store = TableStore(spark, fresh())
    store.write_all(shop.snowflake(spark).tables())
    return store


def test_delivery_keeps_stored_rows_and_continues_their_ids(spark):
    store = stored_shop(spark)
    added = rows(add_delivery(spark.createDataFrame(DELIVERY, TABLE_SCHEMAS["packed_records"]), store))
    new = {
        "region_dim": [(3, "East")],
        "country_dim": [(10, "Dunor", 3)],  # a customer refers to country 9, which is missing
        "category_dim": [(2, "Metal", "Hard")],
        # order lines refer to customer 9 and product 99
        "customer_dim": [(10, "Al", "Fo", "Road 8", "E", 10), (11, "Bo", "Li", "Road 9", "B", 2), (12, "Bo", "Li", "Road 7", "B", 2)],
        "product_dim": [(100, "Zinc", 4.25, 2), (101, "apple", 1.0, 1)],
        "order_detail": [
            (11, 10, 2, shop.day("2022-01-03"), 5), (12, 12, 101, shop.day("2022-01-05"), 7),
            (13, 12, 1, shop.day("2022-01-04"), 8), (14, 12, 1, shop.day("2022-01-04"), 8),
        ],
    }
    assert sorted(added) == new["order_detail"]
    for name, lines in new.items():
        assert sorted(rows(store.read(name)), key=lambda r: r[0]) == [*shop.TABLES[name], *lines], name


@pytest.mark.parametrize("position,text", [(1, "Al"), (9, "dear"), (10, "many"), (11, "20221340")])
def test_unreadable_delivery_changes_nothing(spark, position, text):
    store = stored_shop(spark)
    before = store.manifest()
    bad = [*DELIVERY[1]]
    bad[position] = text
    with pytest.raises(Exception):
        add_delivery(spark.createDataFrame([DELIVERY[0], tuple(bad)], TABLE_SCHEMAS["packed_records"]), store)
    assert store.manifest() == before


def test_first_delivery_equals_a_first_load(spark, sf01):
    store = TableStore(spark, fresh())
    store.write_all(shop.snowflake(spark, **{name: [] for name in SNOWFLAKE_TABLES}).tables())
    records = read_table(spark, sf01, "packed_records")
    added = rows(add_delivery(records, store))
    assert sorted(added) == sorted(python_tables([r.asDict() for r in records.collect()])["OrderDetail"])


# ---------------------------------------------------------------- text files


def record(**changed) -> str:
    fields = dict(zip(EXPORT_FIELDS, ["Ada Berg", "Road 1", "Oslo", "Norway", "North", "Tea", "Drinks", "Hot", "2.5", "3", "20200102"], strict=True))
    return "\t".join({**fields, **changed}.values())


def test_reports_from_text_files(spark):
    folder, store = fresh(), TableStore(spark, fresh())
    # made up for the test; the second record has unreadable items past the end of its product list
    first = ["\t".join(EXPORT_FIELDS), record(), record(Name="Bo Dahl", ProductUnitPrice="4;cheap", QuantityOrderded="1;x", OrderDate="20200103;never"), "too short"]
    second = ["\t".join(EXPORT_FIELDS), record(Name="Madonna"), record(Name="Cy Ek", QuantityOrderded="2")]
    for name, lines in (("1.tsv", first), ("2.tsv", second)):
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write("\r\n".join(lines) + "\r\n")
    for size in ("128m", "100"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            totals = {r["report"]: (r["rows"], r["total"]) for r in jobs.refresh_reports_from_files(spark, folder, store).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert totals["sales_by_customer"] == (3, 15.0)  # the price of the first record counts for all
        assert totals["customer_total"] == (1, 7.5) and totals["max_days_without_order"] == (0, None)
        aside = sorted((os.path.basename(r["file"]), r["line_no"], r["reason"]) for r in store.read("Quarantine").collect())
        assert aside == [("1.tsv", 4, "short line"), ("2.tsv", 2, "name without a space")]
        assert sorted(rows(store.read("Customer")))[0][:3] == (1, "Ada", "Berg")


def test_items_past_the_product_list_are_not_looked_at(spark):
    lines = [(1, 1, "\t".join(EXPORT_FIELDS)), (1, 2, record(ProductUnitPrice="2.5;x")), (1, 3, record(Name="Bo Li", ProductUnitPrice="x;2.5"))]
    store = TableStore(spark, fresh())
    load_snowflake_from_export(spark.createDataFrame(lines, EXPORT_LINES_SCHEMA), store)
    assert rows(store.read("Quarantine")) == [(1, 3, "unreadable price")] and store.read("OrderDetail").count() == 1


# ---------------------------------------------------------------- comparisons


# ---------------------------------------------------------------- retention and forecasts


def test_retention_by_hand(spark, sf01):
    dates = {1: ["2020-01-31", "2020-01-02", "2020-02-01", "2021-01-01"], 2: ["2020-01-05", "2020-02-29", "2020-02-29"], 3: ["2020-02-10"]}
    lines = [(i, c, 1, shop.day(d), None) for i, (c, d) in enumerate((c, d) for c, ds in dates.items() for d in ds)]
    got = rows(reports.customer_retention(shop.snowflake(spark, order_detail=lines)))
    january, february = shop.day("2020-01-01"), shop.day("2020-02-01")
    assert sorted(got) == [(january, 0, 2, 2, 1.0), (january, 1, 2, 2, 1.0), (january, 12, 2, 1, 0.5), (february, 0, 1, 1, 1.0)]
    assert_matches_duckdb(reports.customer_retention(load_snowflake(spark, sf01)), sf01, reports_sql.CUSTOMER_RETENTION_SQL)


def monthly_lines(months, units):
    return [(i, 1, 1, dt.date(2018 + m // 12, m % 12 + 1, 15), units(m)) for i, m in enumerate(months)]


# ---------------------------------------------------------------- changes and the cube


def test_changes_apply_in_their_own_order(spark):
    store = TableStore(spark, fresh())
    lines = shop.snowflake(spark).order_detail
    later, columns = shop.day("2022-05-05"), "change_no bigint, order_id bigint, order_date date, quantity_ordered bigint, cancelled boolean"
    feed = [
        (4, 1, None, None, False), (2, 1, later, 7, None), (3, 1, None, 9, True), (3, 1, None, 9, True),  # taken out, then put back
        (5, 3, None, None, True), (1, 3, None, 2, None), (6, 5, None, 3, None), (7, 77, later, 1, None),
    ]
    wanted = {r[0]: r for r in shop.TABLES["order_detail"]} | {1: (1, 1, 1, later, 9), 5: (5, 3, 3, shop.day("2020-02-01"), 3)}
    del wanted[3]
    changes_table = spark.createDataFrame(feed, columns)
    assert sorted(rows(apply_order_changes(lines, changes_table, store))) == sorted(wanted.values(), key=lambda r: r[0])
    assert [r["order_id"] for r in store.read("unknown_changes").collect()] == [77]
    assert sorted(rows(apply_order_changes(store.read("order_detail"), changes_table, store))) == sorted(wanted.values(), key=lambda r: r[0])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cube_and_changes_match_sql(spark, scale, sf01):
    d = sf01.replace("sf0.01", scale)
    assert_matches_duckdb(reports.sales_cube(load_snowflake(spark, d)), d, reports_sql.SALES_CUBE_SQL)
    changed = apply_order_changes(read_table(spark, d, "order_detail"), read_table(spark, d, "order_changes"), TableStore(spark, fresh()))
    assert_matches_duckdb(changed, d, APPLY_ORDER_CHANGES_SQL)


def test_cube_shuffles_each_sum_once(spark, sf001):
    cube = reports.sales_cube(load_snowflake(spark, sf001))
    cube.collect()
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # subtotals are made from cells, not from every customer's sums
