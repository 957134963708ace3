"""A folder of named Parquet tables that are replaced whole.

Each write goes to a fresh folder ``<root>/<table>/<version>``; only when every
table of a commit is fully written is a new manifest version added under
``<root>/_manifest/v=<n>`` (n grows with time, so a folder left by a stopped
commit is never reused), listing the folders that now hold each table. A
reader takes the highest manifest version, so it sees every table of a commit
or none of them: a run stopped midway leaves the previous tables in force and
nothing that looks complete. The manifest is itself a tiny Spark JSON dataset,
committed by Spark's output committer, so no file-system calls are needed.

A table can grow by a folder without being written again (``commit`` with
``extend``), and tables that lie elsewhere can be taken in where they are
(``adopt``).

Older table folders are kept; nothing is deleted.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.frames import literal_frame

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("schema", T.StringType()),
    ]
)

# One table in a manifest: for each of its folders the path, the row count and
# the schema as JSON (so that reading it back needs no schema inference).
Entry = tuple[tuple[str, int, str], ...]


def row_count(entry: Entry) -> int:
    return sum(rows for _, rows, _ in entry)


class TableStore:
    """Named tables under ``root`` with all-or-nothing replacement."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def _entries(self) -> tuple[int, dict[str, Entry]]:
        """(latest version, table -> its folders); (0, {}) when nothing was committed yet."""
        try:
            files = self.spark.read.schema(_MANIFEST_SCHEMA).json(self._manifest_dir).inputFiles()
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return 0, {}
            raise
        latest = max((int(v) for v in re.findall(r"/v=(\d+)/", "\n".join(files))), default=0)
        if not latest:
            return 0, {}
        entries: dict[str, Entry] = {}
        for r in self.spark.read.schema(_MANIFEST_SCHEMA).json(f"{self._manifest_dir}/v={latest}").collect():
            entries[r["table"]] = (*entries.get(r["table"], ()), (r["path"], r["rows"], r["schema"]))
        return latest, entries

    def manifest(self) -> dict[str, Entry]:
        """Table name -> its folders in the latest committed manifest; empty when none exists."""
        return self._entries()[1]

    def has(self, *names: str) -> bool:
        """True when the latest commit holds every one of ``names``."""
        current = self.manifest()
        return all(n in current for n in names)

    def read(self, name: str) -> DataFrame:
        current = self.manifest()
        if name not in current:
            raise KeyError(f"table {name} has never been committed under {self.root}")
        return self.read_entry(current[name])

    def read_entry(self, entry: Entry) -> DataFrame:
        """The table an entry of ``manifest`` or ``stage`` names, read with its recorded schema."""
        schema = entry[0][2]
        reader = self.spark.read
        if schema:
            reader = reader.schema(T.StructType.fromJson(json.loads(schema)))
        return reader.parquet(*[path for path, _, _ in entry])

    def _write_one(self, name: str, df: DataFrame) -> Entry:
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return ((path, self.spark.read.schema(df.schema).parquet(path).count(), df.schema.json()),)

    def stage(self, tables: dict[str, DataFrame], parallel: int = 8) -> dict[str, Entry]:
        """Write every table to a fresh folder without committing it; returns name -> entry.

        The tables are written as concurrent Spark jobs (up to ``parallel`` at a
        time), so small tables do not wait for each other. Staged folders can be
        read (for an audit) before ``commit`` makes them current. If any write
        fails, the error is raised once the others have finished, and nothing
        is committed.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            futures = {name: pool.submit(self._write_one, name, df) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}

    def commit(self, staged: dict[str, Entry], extend: bool = False) -> dict[str, int]:
        """Make staged folders current in one new manifest version; other tables keep theirs.

        With ``extend`` a staged folder is added to those its table has, so the
        rows stored before stay as they are and are not written again. Returns
        the rows of the staged folders.
        """
        latest, current = self._entries()
        entries = {**current, **{name: (*(current.get(name, ()) if extend else ()), *e) for name, e in staged.items()}}
        version = max(latest + 1, int(time.time() * 1000))
        rows = [(name, *folder) for name, entry in sorted(entries.items()) for folder in entry]
        manifest = literal_frame(self.spark, rows, "table string, path string, rows bigint, schema string")
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self._manifest_dir}/v={version}")
        return {name: row_count(entry) for name, entry in staged.items()}

    def adopt(self, paths: dict[str, str]) -> dict[str, int]:
        """Make Parquet data that lies elsewhere the content of tables, without copying it."""
        found = {name: self.spark.read.parquet(path) for name, path in paths.items()}
        return self.commit({name: ((paths[name], df.count(), df.schema.json()),) for name, df in found.items()})

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write every table to a fresh folder, then commit them in one manifest version.

        Tables not named keep their previous folders. Returns rows written per table.
        """
        return self.commit(self.stage(tables))

    def write(self, name: str, df: DataFrame) -> int:
        return self.write_all({name: df})[name]
