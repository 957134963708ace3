"""Products that go together, recommendations, and taking inactive customers' names out."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from salesmart import catalog
from salesmart.plans import privacy
from salesmart.sources.store import TableStore
from salesmart.tables import TABLE_SCHEMAS
from tests.oracle import assert_matches_duckdb

OLD, NEW = dt.date(2024, 1, 1), dt.date(2024, 12, 1)


def web(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["web_orders"])


# ---------------------------------------------------------------- names of inactive customers


def people(spark):
    """Made-up people: Ada has an active namesake, Bo orders in the web shop only, Cy has stopped."""
    customers = [(1, "Ada", "Ek", "Road 1", "A", 1), (2, "Ada", "Ek", "Road 2", "A", 1), (3, "Bo", "Li", " ", "B", 1), (4, "Cy", "de Wit", "Road 4", "C", 1), (None, "No", "Id", "Road 5", "C", 1)]
    lines = [(1, 1, 1, OLD, 1), (2, 2, 1, NEW, 1), (3, 4, 1, OLD, 1), (4, None, 1, NEW, 1)]
    flat = [(name, "Road", "A", "X", "Y", "Tea", "Food", None, 0.5, 2, day) for name, day in (("Ada Ek", OLD), ("Ada Ek", NEW), ("Cy de Wit", OLD), ("Cy de Wit", OLD), ("Di", None), (None, OLD))]
    packed = [(i, name, "Road", "A", "X", "Y", "Tea", "Food", "", "1", "1", dates) for i, (name, dates) in enumerate(
        [("Ada Ek", "20240101;20241001"), ("Ada Ek", "20240101"), ("Cy de Wit", "20240930;20241301;2025"), ("cy de wit", "20250101"), ("Di Om", None)])]
    make = lambda name, rows: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    return privacy.people_of(make("customer_dim", customers), make("order_detail", lines), web(spark, [(1, 3, 1, NEW), (2, None, 1, NEW)]), make("flat_orders", flat), make("packed_records", packed), dt.date(2024, 10, 1))


def test_names_of_inactive_people_go(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="salesmart-names-", dir="/tmp"))
    known = people(spark)
    assert sorted(map(tuple, privacy.anonymise(known, store).collect())) == [("customer_dim", 4, 2, 2), ("flat_orders", 3, 2, 3), ("packed_records", 4, 2, 2)]
    after = {r.customer_id: r for r in store.read("customer_dim").collect()}
    assert [(after[i].first_name, after[i].address) for i in (2, 3, None)] == [("Ada", "Road 2"), ("Bo", " "), ("No", "Road 5")]
    assert after[1].first_name != "Ada" and after[1].last_name != "Ek" and after[1].address == "" and " " not in after[1].first_name
    flat = store.read("flat_orders").collect()
    assert sorted(r.customer_name for r in flat if r.customer_name and r.address) == ["Ada Ek", "Ada Ek"]
    new = [r.customer_name for r in flat if r.address == ""]
    assert len(new) == 3 and len(set(new)) == 2 and all(len(name.split(" ")) == 2 for name in new)
    for name, p in known.items():
        kept = [c for c in p.table.columns if c not in (*p.names, "address")]
        assert sorted(map(str, store.read(name).select(kept).collect())) == sorted(map(str, p.table.select(kept).collect()))


def test_a_name_left_keeps_the_old_tables(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="salesmart-names-", dir="/tmp"))
    known = people(spark)
    store.write_all({name: p.table for name, p in known.items()})
    before = store.manifest()
    monkeypatch.setattr(privacy, "anonymised", lambda p, key: p.table)
    with pytest.raises(RuntimeError, match="old tables stay"):
        privacy.anonymise(known, store)
    assert store.manifest() == before


def test_counts_of_inactive_people_match_sql(spark, sf01):
    assert_matches_duckdb(catalog.anonymise_inactive_customers(spark, sf01), sf01, privacy.ANONYMISE_INACTIVE_CUSTOMERS_SQL)
