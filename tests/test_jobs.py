"""Writing jobs, the export load and the streams, checked against a plain-Python normaliser."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from salesmart.plans import jobs, normalize, reports
from salesmart.plans.export import load_snowflake_from_export
from salesmart.sources.store import TableStore
from salesmart.streaming import jobs as streams
from salesmart.tables import EXPORT_FIELDS, load_snowflake, read_table
from tests.oracle import assert_same_rows


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


# ---------------------------------------------------------------- a brute-force normaliser


def python_tables(records: list[dict]) -> dict[str, list[tuple]]:
    """The six tables built row by row from packed records, following the load rules directly."""
    records = sorted(records, key=lambda r: r["record_no"])
    regions = sorted({r["region"] for r in records})
    region_id = {x: i + 1 for i, x in enumerate(regions)}
    first_region = {}
    for r in records:
        first_region.setdefault(r["country"], r["region"])
    countries = sorted(first_region)
    country_id = {x: i + 1 for i, x in enumerate(countries)}

    def first_last(name):
        first, _, last = name.partition(" ")
        return first, last

    people = sorted(records, key=lambda r: (*first_last(r["name"]), r["record_no"]))
    customer_rows, best_id = [], {}
    for i, r in enumerate(people, start=1):
        fn, ln = first_last(r["name"])
        customer_rows.append((i, fn, ln, r["address"], r["city"], country_id[r["country"]]))
        best_id[r["name"]] = max(best_id.get(r["name"], 0), i)
    first_desc, first_prod = {}, {}
    for r in records:
        cats = r["product_category"].split(";")
        for c, d in zip(cats, r["product_category_description"].split(";")):
            first_desc.setdefault(c, d)
        for n, c, p in zip(r["product_name"].split(";"), cats, r["product_unit_price"].split(";")):
            first_prod.setdefault(n, (c, p))
    categories = sorted(first_desc)
    category_id = {x: i + 1 for i, x in enumerate(categories)}
    products = sorted(first_prod)
    product_id = {x: i + 1 for i, x in enumerate(products)}
    last_record = {}
    for r in records:
        last_record[r["name"]] = r
    items = []
    for name, r in last_record.items():
        lists = zip(r["product_name"].split(";"), r["quantity_orderded"].split(";"), r["order_date"].split(";"))
        for pos, (n, q, d) in enumerate(lists):
            items.append((best_id[name], pos, product_id[n], dt.datetime.strptime(d, "%Y%m%d").date(), int(q)))
    items.sort(key=lambda x: (x[0], x[1]))
    return {
        "Region": [(region_id[x], x) for x in regions],
        "Country": [(country_id[x], x, region_id[first_region[x]]) for x in countries],
        "Customer": customer_rows,
        "ProductCategory": [(category_id[x], x, first_desc[x]) for x in categories],
        "Product": [(product_id[x], x, float(first_prod[x][1]), category_id[first_prod[x][0]]) for x in products],
        "OrderDetail": [(i, c, p, d, q) for i, (c, _, p, d, q) in enumerate(items, start=1)],
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_build_tables_match_python(spark, scale, sf01):
    d = sf01.replace("sf0.01", scale)
    records = read_table(spark, d, "packed_records")
    want = python_tables([r.asDict() for r in records.collect()])
    got = normalize.build_tables(records).tables()
    for name, rows in want.items():
        assert sorted(tuple(r) for r in got[name].collect()) == sorted(rows), name


def python_export_records(lines: list[tuple]) -> tuple[list[dict], int]:
    """Export lines to loadable packed records by the tab-split rules, with the count set aside."""
    import re

    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    good, rejected = [], 0
    for f, rows in by_file.items():
        head = rows[1].split("\t")
        at = {name: i for i, name in enumerate(head)}
        for n in sorted(k for k in rows if k > 1):
            fields = rows[n].split("\t")
            if len(fields) < len(head):
                rejected += 1
                continue
            rec = {name: (fields[at[name]].strip('"') if name in at else None) for name in EXPORT_FIELDS}
            ok = all(v is not None for v in rec.values()) and " " in rec["Name"]
            if ok:
                k = len(rec["ProductName"].split(";"))
                lists = ["ProductCategory", "ProductCategoryDescription", "ProductUnitPrice", "QuantityOrderded", "OrderDate"]
                ok = all(len(rec[c].split(";")) >= k for c in lists)
            if ok:
                ok = all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", x) for x in rec["ProductUnitPrice"].split(";")[:k])
                ok = ok and all(re.fullmatch(r"[+-]?[0-9]+", x) for x in rec["QuantityOrderded"].split(";")[:k])

                def valid(x):
                    try:
                        return re.fullmatch(r"[0-9]{8}", x) and dt.datetime.strptime(x, "%Y%m%d")
                    except ValueError:
                        return False

                ok = ok and all(valid(x) for x in rec["OrderDate"].split(";")[:k])
            if not ok:
                rejected += 1
                continue
            good.append({"record_no": f * (1 << 32) + n, "name": rec["Name"], "address": rec["Address"],
                         "city": rec["City"], "country": rec["Country"], "region": rec["Region"],
                         "product_name": rec["ProductName"], "product_category": rec["ProductCategory"],
                         "product_category_description": rec["ProductCategoryDescription"],
                         "product_unit_price": rec["ProductUnitPrice"], "quantity_orderded": rec["QuantityOrderded"],
                         "order_date": rec["OrderDate"]})
    return good, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_snowflake_from_export_matches_python(spark, scale, sf01):
    d = sf01.replace("sf0.01", scale)
    lines = read_table(spark, d, "export_lines")
    good, rejected = python_export_records([tuple(r) for r in lines.collect()])
    want = python_tables(good)
    store = TableStore(spark, _fresh("salesmart-load-"))
    counts = {r["table"]: r["rows"] for r in load_snowflake_from_export(lines, store).collect()}
    assert counts == {name: len(rows) for name, rows in want.items()}
    for name, rows in want.items():
        assert sorted(tuple(r) for r in store.read(name).collect()) == sorted(rows), name
    assert store.read("Quarantine").count() == rejected
    again = {r["table"]: r["rows"] for r in load_snowflake_from_export(lines, store).collect()}
    assert again == counts


def test_materialize_if_missing(spark, sf01):
    records = read_table(spark, sf01, "packed_records")
    store = TableStore(spark, _fresh("salesmart-mat-"))
    store.write_all({"Region": normalize.dim_region(records)})
    first = sorted(tuple(r) for r in jobs.materialize_if_missing(records, store).collect())
    assert first == sorted(tuple(r) for r in normalize.fact_order_detail(records).collect())
    second = sorted(tuple(r) for r in jobs.materialize_if_missing(records.limit(0), store).collect())
    assert second == first


def test_reports_run_on_stored_tables(spark, sf01):
    records = read_table(spark, sf01, "packed_records")
    store = TableStore(spark, _fresh("salesmart-norm-"))
    with pytest.raises(KeyError):
        jobs.stored_snowflake(store)
    counts = {r["table"]: r["rows"] for r in jobs.store_normalized(records, store).collect()}
    want = python_tables([r.asDict() for r in records.collect()])
    assert counts == {name: len(rows) for name, rows in want.items()}
    # the total per region, added up row by row
    country_region, price = {r[0]: r[2] for r in want["Country"]}, {r[0]: Decimal(str(r[2])) for r in want["Product"]}
    region_of, names = {r[0]: country_region[r[5]] for r in want["Customer"]}, dict(want["Region"])
    totals = {}
    for _, customer, product, _, quantity in want["OrderDetail"]:
        region = names[region_of[customer]]
        totals[region] = totals.get(region, 0) + price[product] * quantity
    got = {r["Region"]: r["Total"] for r in reports.sales_by_region(jobs.stored_snowflake(store)).collect()}
    assert got == pytest.approx({k: float(v) for k, v in totals.items()}, abs=0.0051)


def test_nightly_reports_and_overwrite(spark, sf01):
    sf = load_snowflake(spark, sf01)
    store = TableStore(spark, _fresh("salesmart-nightly-"))
    name = jobs.name_of_customer(sf, 1)
    counts = {r["report"]: r["rows"] for r in jobs.nightly_reports(sf, store, name).collect()}
    assert set(counts) == set(jobs.NIGHTLY_REPORTS)
    assert counts["sales_by_region"] == reports.sales_by_region(sf).count()
    assert store.read("max_days_without_order").count() == counts["max_days_without_order"]
    written = {r["table"]: r["rows"] for r in jobs.sink_table_overwrite(sf.tables(), store).collect()}
    assert written == {n: df.count() for n, df in sf.tables().items()}
    assert_same_rows([tuple(r) for r in store.read("order_detail").collect()],
                     [tuple(r) for r in sf.order_detail.collect()])
    assert store.read("order_detail").schema == sf.order_detail.schema


# ---------------------------------------------------------------- streams


# Export files made up for the test: file 1 has its columns in another order, a short line and an unreadable price.
_HEADER = "Name\tAddress\tCity\tCountry\tRegion\tProductName\tProductCategory\tProductCategoryDescription\tProductUnitPrice\tQuantityOrderded\tOrderDate"
_EXPORTS = {
    1: [
        "Region\tName\tAddress\tCity\tCountry\tProductName\tProductCategory\tProductCategoryDescription\tProductUnitPrice\tQuantityOrderded\tOrderDate",
        "North\tAda Berg\tRoad 1\tOslo\tNorway\tTea;Jam\tDrinks;Food\tHot;Sweet\t2.5;4\t3;1\t20200102;20200103",
        "North\tAda Berg",
        "North\tBo Dahl\tRoad 2\tOslo\tNorway\tTea\tDrinks\tHot\tcheap\t3\t20200102",
    ],
    2: [_HEADER, 'Cy Ek\t"Road 3"\tRome\tItaly\tSouth\tJam\tFood\tSweet\t4.25\t7\t20210405', "Cy Ek\tRoad 3\tRome\tItaly\tSouth\tTea\tDrinks\tHot\t2\t1\t20210406"],
}
_FLAT = [
    (1, 2, 0, "Ada Berg", "Road 1", "Oslo", "Norway", "North", "Tea", "Drinks", "Hot", 2.5, 3, dt.date(2020, 1, 2)),
    (1, 2, 1, "Ada Berg", "Road 1", "Oslo", "Norway", "North", "Jam", "Food", "Sweet", 4.0, 1, dt.date(2020, 1, 3)),
    (2, 2, 0, "Cy Ek", "Road 3", "Rome", "Italy", "South", "Jam", "Food", "Sweet", 4.25, 7, dt.date(2021, 4, 5)),
    (2, 3, 0, "Cy Ek", "Road 3", "Rome", "Italy", "South", "Tea", "Drinks", "Hot", 2.0, 1, dt.date(2021, 4, 6)),
]


def _land(spark, landing, file_id):
    """Land one export file as a Parquet file per line."""
    for number, line in enumerate(_EXPORTS[file_id], start=1):
        part = spark.createDataFrame([(number, line)], "line_no bigint, line string").coalesce(1)
        part.write.mode("append").parquet(f"{landing}/file_id={file_id}")


def test_export_stream_keeps_every_line_of_files_in_parts(spark):
    root = _fresh("salesmart-stream-")
    landing, target, ckpt = (os.path.join(root, x) for x in ("landing", "target", "ckpt"))
    for file_id in _EXPORTS:
        _land(spark, landing, file_id)
        streams.start_export_to_flat(spark, landing, target, ckpt, files_per_trigger=1).awaitTermination()
    orphan = spark.createDataFrame([(2, "a line without a header")], "line_no bigint, line string")
    orphan.write.parquet(f"{landing}/file_id=3")
    streams.start_export_to_flat(spark, landing, target, ckpt).awaitTermination()
    # a batch that is written again, as after a stop, counts once
    shown = spark.read.parquet(target).filter("batch_id = 1").drop("batch_id", "attempt")
    shown.write.parquet(f"{target}/batch_id=1/attempt={2**62}")
    flat, aside = streams.read_export_to_flat(spark, target)
    assert sorted(tuple(r) for r in flat.collect()) == _FLAT
    assert sorted(tuple(r) for r in aside.collect()) == [(1, 3, "short line"), (1, 4, "unreadable price"), (3, 2, "no header")]


def test_export_stream_lists_many_files_in_few_tasks(spark):
    root, few = _fresh("salesmart-stream-"), 4 * spark.sparkContext.defaultParallelism
    lines = spark.range(2 * few).select(F.col("id").alias("file_id"), F.explode(F.array([F.struct(
        F.lit(n).cast("bigint").alias("line_no"), F.lit(line).alias("line")) for n, line in enumerate(_EXPORTS[2], start=1)])).alias("l"))
    lines.select("file_id", "l.*").write.partitionBy("file_id").parquet(f"{root}/landing")
    query = streams.start_export_to_flat(spark, f"{root}/landing", f"{root}/target", f"{root}/ckpt", files_per_trigger=2 * few)
    query.awaitTermination()
    flat, aside = streams.read_export_to_flat(spark, f"{root}/target")
    assert (flat.count(), aside.count()) == (4 * few, 0)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(query.runId) for stage in tracker.getJobInfo(job).stageIds]
    assert 1 < max(stage.numTasks for stage in stages if stage) <= few


def test_region_and_month_streams_match_batch(spark, sf01):
    sf = load_snowflake(spark, sf01)
    root = _fresh("salesmart-stream-")
    store = TableStore(spark, os.path.join(root, "store"))
    lines = spark.readStream.schema(sf.order_detail.schema).option("pathGlobFilter", "order_detail.parquet") \
        .parquet(sf01)
    for _ in range(2):
        streams.start_sales_by_region(lines, sf, store, os.path.join(root, "c1")).awaitTermination()
        streams.start_monthly_sales_rank(lines, sf.product_dim, store, os.path.join(root, "c2")).awaitTermination()
    assert_same_rows([tuple(r) for r in store.read("sales_by_region").collect()],
                     [tuple(r) for r in reports.sales_by_region(sf).collect()])
    assert_same_rows([tuple(r) for r in store.read("monthly_sales_rank").collect()],
                     [tuple(r) for r in reports.monthly_sales_rank(sf).collect()])


def test_region_stream_keeps_its_sums_in_the_store(spark, sf01):
    sf = load_snowflake(spark, sf01)
    root = _fresh("salesmart-stream-")
    landing, ckpt, store = f"{root}/landing", f"{root}/ckpt", TableStore(spark, f"{root}/store")
    stream = spark.readStream.schema(sf.order_detail.schema).parquet(f"{landing}/*")
    for part in (0, 1):
        sf.order_detail.filter(F.col("order_id") % 2 == part).write.parquet(f"{landing}/{part}")
        streams.start_sales_by_region(stream, sf, store, ckpt).awaitTermination()
    for file in ("1", ".1.crc"):  # as after a stop between the results and the progress of a batch
        os.remove(f"{ckpt}/commits/{file}")
    streams.start_sales_by_region(stream, sf, store, ckpt).awaitTermination()
    assert_same_rows([tuple(r) for r in store.read("sales_by_region").collect()], [tuple(r) for r in reports.sales_by_region(sf).collect()])
    assert not os.path.exists(f"{ckpt}/state")
    sf.order_detail.limit(1).write.parquet(f"{landing}/2")
    with pytest.raises(StreamingQueryException, match="new checkpoint"):
        streams.start_sales_by_region(stream, sf, TableStore(spark, f"{root}/other"), ckpt).awaitTermination()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_quarantine_report_matches_the_load(spark, scale, sf01):
    from salesmart.plans.export import export_quarantine_report

    lines = read_table(spark, sf01.replace("sf0.01", scale), "export_lines")
    store = TableStore(spark, tempfile.mkdtemp(prefix="quarantine-", dir="/tmp"))
    load_snowflake_from_export(lines, store)
    loaded = store.read("Quarantine").groupBy("file_id", "reason").count().collect()
    report = export_quarantine_report(lines).collect()
    assert sorted((r["file_id"], r["reason"], r["lines"]) for r in report) == sorted(
        (r["file_id"], r["reason"], r["count"]) for r in loaded
    )
