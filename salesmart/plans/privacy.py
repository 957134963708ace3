"""Taking names and addresses of customers who stopped ordering out of the stored tables.

A made-up name is worked out from the old one with a random key that is drawn for each
run and stored nowhere by this job, so nobody can work back from it or link tables by
it. Spark's event log can hold the key as part of a plan: keep logs of this job no
longer than the old tables.
"""

from __future__ import annotations

import datetime as dt
import secrets
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.frames import literal_frame
from salesmart.functions.checks import is_date_text
from salesmart.sources.store import TableStore

_CONSONANTS = "bdfghjklmnprstvz"
_VOWELS = ("a", "e", "i", "o", "u", "ai", "au", "ei", "eu", "ia", "ie", "io", "oi", "ou", "ua", "ui")


def _syllables(digest: str, first: int, count: int) -> str:
    """SQL for a capitalised word of ``count`` syllables, one for every two hex digits of ``digest`` from syllable ``first``."""
    vowels = ", ".join(f"'{v}'" for v in _VOWELS)
    digit = "CAST(conv(substring({d}, {at}, 1), 16, 10) AS INT) + 1"
    consonant = f"substring('{_CONSONANTS}', {digit.format(d=digest, at='2 * i + 1')}, 1)"
    vowel = f"element_at(array({vowels}), {digit.format(d=digest, at='2 * i + 2')})"
    return f"initcap(array_join(transform(sequence({first}, {first + count - 1}), i -> concat({consonant}, {vowel})), ''))"


def made_up_name(person: str, key: str) -> tuple[Column, Column]:
    """A first and a last name for each value of column ``person``: the same for equal values, others for other keys.

    Twelve syllables carry 96 bits, so two people get one name only by a chance that
    can be left out of account even among billions; ``anonymise`` checks it anyway.
    """
    digest = f"array(sha2(concat('{key}', CAST({person} AS STRING)), 256))"  # worked out once per word
    return tuple(F.expr(f"transform({digest}, d -> {_syllables('d', *part)})[0]") for part in ((0, 4), (4, 8)))


@dataclass(frozen=True)
class People:
    """A table, the column that tells its people apart, its name columns, and the people who still order (one row each)."""

    table: DataFrame
    person: str
    names: tuple[str, ...]
    active: DataFrame

    def rows(self) -> DataFrame:
        """The table's rows with ``gone``: whether their person stopped ordering. Rows without a person are nobody's."""
        still = self.active.select(F.col(self.person).alias("still"))
        return self.table.join(still, F.col(self.person) == F.col("still"), "left").withColumn(
            "gone", F.col("still").isNull() & F.col(self.person).isNotNull()).drop("still")

    def full_name(self) -> Column:
        return F.concat_ws(" ", *self.names)


def people_of(customers: DataFrame, lines: DataFrame, web_orders: DataFrame, flat: DataFrame, records: DataFrame, day: dt.date) -> dict[str, People]:
    """The people of the three tables that hold names. Who has an order on or after ``day`` is active.

    A customer id is active by its order lines or web orders, a name by the rows of its
    own table. List items of packed records that are no valid date don't count.
    """
    since = F.col("order_date") >= F.lit(day)
    ids = lines.filter(since).select("customer_id").unionByName(web_orders.filter(since).select("customer_id")).distinct()
    recent = F.exists(F.split("order_date", ";"), lambda item: is_date_text(item) & (item >= day.strftime("%Y%m%d")))
    return {
        "customer_dim": People(customers, "customer_id", ("first_name", "last_name"), ids),
        "flat_orders": People(flat, "customer_name", ("customer_name",), flat.filter(since).select("customer_name").distinct()),
        "packed_records": People(records, "name", ("name",), records.filter(recent).select("name").distinct()),
    }


def anonymised(people: People, key: str) -> DataFrame:
    """The table with made-up names and empty addresses for people who stopped ordering; all else stays."""
    first, last = made_up_name(people.person, key)
    new = dict(zip(people.names, (first, last) if len(people.names) == 2 else (F.concat_ws(" ", first, last),))) | {"address": F.lit("")}
    return people.rows().select(*[F.when(F.col("gone"), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in people.table.columns])


def _summary(name: str, people: People) -> DataFrame:
    counted = people.table.filter(F.col(people.person).isNotNull()).groupBy(people.person).agg(F.count(F.lit(1)).alias("rows"))
    return replace(people, table=counted).rows().agg(
        F.lit(name).alias("table"), F.count(F.lit(1)).alias("people"), F.count_if("gone").alias("inactive"),
        F.coalesce(F.sum(F.when(F.col("gone"), F.col("rows"))), F.lit(0)).alias("rows_changed"))


def _names_left(people: People, stored: DataFrame, key: str) -> int:
    """Faults in a changed table: inactive people who kept their name, and made-up names that someone else bears.

    A name is looked for among the rows of its person where people are told apart by id,
    since an active namesake keeps theirs.
    """
    gone = people.rows().filter("gone")
    first, last = made_up_name(people.person, key)
    made_up = gone.select(people.person, F.concat_ws(" ", first, last).alias("new")).distinct()
    old = gone.select(F.col(people.person).alias("who"), people.full_name().alias("full")).distinct()
    now = stored.select(F.col(people.person).alias("who") if len(people.names) == 2 else people.full_name().alias("who"), people.full_name().alias("full")).distinct()
    kept = old.join(now, ["who", "full"], "left_semi")
    borne = made_up.join(people.table.select(people.full_name().alias("new")), "new", "left_semi")
    twice = made_up.groupBy("new").count().filter("count > 1")
    return sum(df.count() for df in (kept, borne, twice))


def anonymise(people: dict[str, People], store: TableStore) -> DataFrame:
    """Write the changed tables to ``store`` and make them current together; returns what changed per table.

    They become current only after a check that no inactive person's name is left and that
    nobody else bears a made-up one. A run that stops earlier leaves the old tables in
    force. The store keeps folders of earlier versions: delete these to forget the names.
    """
    spark, key = store.spark, secrets.token_hex(32)
    staged = store.stage({name: anonymised(p, key) for name, p in people.items()})
    for name, p in people.items():
        if faults := _names_left(p, store.read_entry(staged[name]), key):
            raise RuntimeError(f"{name}: {faults} names are left or borne by others; the old tables stay in force")
    changed = [tuple(_summary(name, p).first()) for name, p in people.items()]
    store.commit(staged)
    return literal_frame(spark, changed, "table string, people bigint, inactive bigint, rows_changed bigint")


# What changes per table, in DuckDB's dialect.
ANONYMISE_INACTIVE_CUSTOMERS_SQL = """
WITH ids AS (SELECT customer_id AS who, customer_id IN (SELECT customer_id FROM order_detail WHERE order_date >= '2024-10-01' AND customer_id IS NOT NULL
                UNION ALL SELECT customer_id FROM web_orders WHERE order_date >= '2024-10-01' AND customer_id IS NOT NULL) AS active FROM customer_dim),
     flat AS (SELECT customer_name AS who, coalesce(order_date >= '2024-10-01', false) AS active FROM flat_orders),
     packed AS (SELECT name AS who, coalesce(len(list_filter(string_split(order_date, ';'), lambda d: regexp_full_match(d, '[0-9]{8}')
                AND try_strptime(d, '%Y%m%d') >= TIMESTAMP '2024-10-01')) > 0, false) AS active FROM packed_records),
     people AS (SELECT 'customer_dim' AS t, who::VARCHAR AS who, bool_or(active) AS active, count(*) AS n FROM ids GROUP BY ALL
                UNION ALL SELECT 'flat_orders', who, bool_or(active), count(*) FROM flat GROUP BY who
                UNION ALL SELECT 'packed_records', who, bool_or(active), count(*) FROM packed GROUP BY who)
SELECT t AS "table", count(*) AS people, count(*) FILTER (NOT active) AS inactive, coalesce(sum(n) FILTER (NOT active), 0)::BIGINT AS rows_changed
FROM people WHERE who IS NOT NULL GROUP BY t"""
