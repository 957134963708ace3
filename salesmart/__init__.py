"""salesmart: sales analytics on order data, written as PySpark DataFrame jobs.

The package reads order exports (raw tab-separated lines or packed records whose
cells hold ``;``-separated order lists), flattens them to one row per order line,
normalises them into a six-table snowflake schema with dense, deterministic ids,
and answers sales questions on either form.

Layout:

* ``functions``  column expressions (money, dates, list cells, SQL text clean-up)
* ``operators``  reusable DataFrame operators (zip-explode, first/last seen,
  dense ids, key resolution, ranking)
* ``sources``    readers and writers (export files, CSV, JDBC, table store)
* ``plans``      the jobs themselves: normalisation, reports, audits, ad-hoc SQL
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from salesmart.tables import Snowflake, load_snowflake, read_table

__all__ = ["Snowflake", "load_snowflake", "read_table"]
