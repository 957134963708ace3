"""Export-file readers, CSV round trips, the table store and JDBC."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.operators import ids
from salesmart.plans import export as X
from salesmart.sources.store import TableStore
from salesmart.sources.text_files import read_numbered_lines
from salesmart.tables import EXPORT_FIELDS, EXPORT_LINES_SCHEMA, FLAT_SCHEMA, TABLE_SCHEMAS, read_table
from tests.conftest import data_dir

HEADER = "\t".join(EXPORT_FIELDS)


def _lines(spark, rows):
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


csv.field_size_limit(1 << 30)


def _python_quoted(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line), delimiter="\t", quotechar='"', doublequote=True, strict=False))


def _odd_flat(spark):
    # Made-up flat lines with commas, quotes, line breaks, padding, empty text and nulls.
    rows = [
        ("Ada Lovelace", "1, Main St", "London", "UK", "Europe", 'Lamp "XL"', "Home", "Line1\nLine2", 2.5, 3,
         dt.date(2024, 1, 31)),
        ("Bo Li", "  padded  ", "", "UK ", "Europe", "Desk", "Office", None, 1234567.125, 1, dt.date(2019, 1, 1)),
        ("Bo Li", "  padded  ", "", "UK ", "Europe", "Desk", "Office", None, 1234567.125, 1, dt.date(2019, 1, 1)),
        ("Cy", None, None, "FR", "Europe", "Pen;Ink", "Office", "", 1e-4, None, dt.date(2020, 2, 29)),
    ]
    return spark.createDataFrame(rows, FLAT_SCHEMA)


def test_numbered_lines_do_not_depend_on_splits(spark):
    # Made-up text files: long and short lines, blank ones, carriage returns, no line feed at the end, no line at all.
    texts = {"b.txt": "".join(f"line {i} {'é' * (i % 90)}\r\n" for i in range(3000)), "a b+c%.txt": "one\n\nthree", "c/d.txt": "x\n\n", "empty.txt": ""}
    folder = _fresh("salesmart-text-")
    os.mkdir(os.path.join(folder, "c"))
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
            file.write(text)
    names = ["a b+c%.txt", "b.txt", "c/d.txt"]
    wanted = [(i, n, line.rstrip("\r")) for i, name in enumerate(names, 1) for n, line in enumerate(texts[name].removesuffix("\n").split("\n"), 1)]
    for size in ("128m", "1000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            lines, files = read_numbered_lines(spark, folder)
            assert sorted(map(tuple, lines.collect())) == wanted
            assert [r["file_id"] for r in files.orderBy("file_id").collect()] == [1, 2, 3]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ids_fail_when_a_partition_is_too_long(spark):
    rows = spark.range(20).select("id", (F.col("id") % 17).alias(ids._TAG))  # tags that repeat, as past the limit
    checked = rows.groupBy(ids._part().alias("p")).agg(ids._unless_too_long(F.count("*")).alias("n"))
    with pytest.raises(Exception, match="rows in one partition"):
        checked.collect()


def test_table_store_grows_and_adopts(spark):
    root = _fresh("salesmart-store-")
    spark.range(4).write.parquet(f"{root}/elsewhere")
    store = TableStore(spark, f"{root}/store")
    assert store.adopt({"a": f"{root}/elsewhere"}) == {"a": 4}
    assert store.commit(store.stage({"a": spark.range(10, 13)}), extend=True) == {"a": 3}
    assert sorted(r["id"] for r in store.read("a").collect()) == [0, 1, 2, 3, 10, 11, 12]
    store.write("a", spark.range(1))
    assert store.read("a").count() == 1


def test_table_store_replaces_whole_tables(spark):
    store = TableStore(spark, _fresh("salesmart-store-"))
    assert not store.has("a")
    store.write_all({"a": spark.range(3), "b": spark.range(5)})
    assert store.read("a").count() == 3 and store.read("b").count() == 5
    store.write("a", spark.range(7))
    assert store.read("a").count() == 7 and store.read("b").count() == 5
    failing = spark.range(4).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write_all({"a": spark.range(100), "b": failing})
    assert store.read("a").count() == 7 and store.read("b").count() == 5


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_declared_schemas_match_the_files(spark, scale):
    for name, declared in TABLE_SCHEMAS.items():
        path = os.path.join(data_dir(scale), f"{name}.parquet")
        inferred = spark.read.parquet(path).schema
        assert [(f.name, f.dataType) for f in inferred] == [(f.name, f.dataType) for f in declared], (scale, name)
        assert read_table(spark, data_dir(scale), name).count() == spark.read.parquet(path).count()


def _record(name="Ada Lovelace", products="Lamp", categories="Home", descriptions="Light",
            prices="2.50", quantities="3", dates="20240101") -> str:
    return "\t".join([name, "1 Main St", "City", "Land", "Reg", products, categories, descriptions,
                      prices, quantities, dates])


def test_export_quarantine_report_counts_each_reason(spark):
    # Made-up export files: file 1 breaks each rule once (and has two short
    # lines), file 2 is clean, file 3's header lacks the OrderDate column.
    no_date_header = "\t".join(f for f in EXPORT_FIELDS if f != "OrderDate")
    rows = [
        (1, 1, HEADER),
        (1, 2, _record()),
        (1, 3, "too\tshort"),
        (1, 4, _record(name="Ada")),
        (1, 5, _record(products="Lamp;Desk", categories="Home")),
        (1, 6, _record(prices="2,50")),
        (1, 7, _record(quantities="1.5")),
        (1, 8, _record(dates="20241340")),
        (1, 9, ""),
        (2, 1, HEADER),
        (2, 2, _record(products="Lamp;Desk", categories="Home;Office", descriptions="Light;Work",
                       prices="2.50;10", quantities="3;1", dates="20240101;20240202")),
        (3, 1, no_date_header),
        (3, 2, "\t".join(_record().split("\t")[:-1])),
    ]
    got = {(r["file_id"], r["reason"]): r["lines"] for r in X.export_quarantine_report(_lines(spark, rows)).collect()}
    assert got == {
        (1, "short line"): 2,
        (1, "name without a space"): 1,
        (1, "short list"): 1,
        (1, "unreadable price"): 1,
        (1, "unreadable quantity"): 1,
        (1, "unreadable date"): 1,
        (3, "missing column"): 1,
    }
