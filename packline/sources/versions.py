"""Parquet tables that change in single steps.

A plain overwrite deletes files before it writes new ones: readers see half a table,
and a failed job leaves none. Here every change writes a folder of its own and counts
from the moment its entry appears in the table's change list. Readers take the list as
it stands, so they see the table before the change or after it. A job that fails leaves
a folder that no entry names.

A change can add rows, replace the whole table, or replace the rows of some keys. Keys
without any new row are then gone, as a batch should be that no longer prints anything.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE = "table_change"  # the folders' partition column
ADD, ALL, KEYS = "add", "all", "keys"


@dataclass(frozen=True)
class Change:
    """One entry of a table's change list."""

    number: int
    kind: str
    name: str
    keys: tuple[str, ...] = ()


class VersionedTable:
    """The table under ``path``, with the columns of ``schema``; empty until the first change.

    Its files lie in folders by the columns ``by``, if any.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.by = list(by)

    def changes(self) -> list[Change]:
        """All changes so far, oldest first."""
        folder = self._hadoop_path("_changes")
        fs = folder.getFileSystem(self._conf())
        found = []
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            stream = fs.open(status.getPath())
            try:
                text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text:  # an entry without text is still being written
                kind, name, *keys = text.split("\n")
                found.append(Change(int(status.getPath().getName()), kind, name, tuple(keys)))
        return sorted(found, key=lambda c: c.number)

    def read(self) -> DataFrame:
        """The table as it stands now; later changes do not show in the result."""
        changes = self._current()
        if not changes:
            return self.spark.createDataFrame([], self.schema)
        rows = self._folders("", changes, self.schema)
        replaced = [c for c in changes if c.kind == KEYS]
        if not replaced:
            return rows.select(*self.schema.names)
        keys = list(replaced[-1].keys)
        number = F.create_map(*(F.lit(x) for c in changes for x in (c.name, c.number)))
        latest = self._folders("_keys/", replaced, T.StructType([self.schema[k] for k in keys])).groupBy(*keys).agg(F.max(number[F.col(CHANGE)]).alias("_since"))
        same = [rows[k].eqNullSafe(latest[k]) for k in keys]
        current = rows.join(latest, same, "left").where(F.col("_since").isNull() | (number[rows[CHANGE]] >= F.col("_since")))
        return current.select(*(rows[n] for n in self.schema.names))

    def append(self, rows: DataFrame) -> DataFrame:
        """Add ``rows`` and return exactly the rows written."""
        return self._change(ADD, rows, None, None)

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Make ``rows`` the table, or the table's rows for each row of ``keys``; return the rows written.

        Raises if the table was changed by another job since this call began, because
        ``rows`` may come from the table as it was.
        """
        return self._change(ALL if keys is None else KEYS, rows, keys, len(self.changes()))

    def compact(self, changes: int) -> None:
        """Rewrite the table as one change if it consists of more than so many."""
        if len(self._current()) > changes:
            self.replace(self.read())

    def _current(self) -> list[Change]:
        """The changes since the table was last replaced."""
        changes = self.changes()
        while any(c.kind == ALL for c in changes[1:]):
            changes = changes[1:]
        return changes

    def _change(self, kind: str, rows: DataFrame, keys: DataFrame | None, expected: int | None) -> DataFrame:
        name = f"{len(self.changes()):08d}-{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.names)
        # Adaptive execution gathers the rows of a folder into few files, and cuts large ones.
        (rows.hint("rebalance", *self.by).write.partitionBy(*self.by) if self.by else rows.write).parquet(f"{self.path}/{CHANGE}={name}")
        if keys is not None:
            keys.distinct().write.parquet(f"{self.path}/_keys/{CHANGE}={name}")
        change = Change(0, kind, name, tuple(keys.columns) if keys is not None else ())
        if expected is not None:
            if not self._enter(expected, change):
                raise RuntimeError(f"{self.path} was changed by another job; run again")
        else:
            while not self._enter(len(self.changes()), change):
                pass
        return self._folders("", [change], self.schema).select(*self.schema.names)

    def _enter(self, number: int, change: Change) -> bool:
        """Add an entry under this number, unless there is one."""
        entry = self._hadoop_path(f"_changes/{number:08d}")
        fs = entry.getFileSystem(self._conf())
        try:
            stream = fs.create(entry, False)
        except Py4JJavaError:
            if fs.exists(entry):
                return False
            raise
        stream.write(bytearray("\n".join([change.kind, change.name, *change.keys]).encode()))
        stream.close()
        return True

    def _folders(self, inside: str, changes: list[Change], schema: T.StructType) -> DataFrame:
        """Rows of these changes, each with the name of its change."""
        whole = T.StructType([*schema.fields, T.StructField(CHANGE, T.StringType())])
        base = f"{self.path}/{inside}"
        return self.spark.read.schema(whole).option("basePath", base).parquet(*(f"{base}{CHANGE}={c.name}" for c in changes))

    def _hadoop_path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _conf(self):
        return self.spark._jsc.hadoopConfiguration()
