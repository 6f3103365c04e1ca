"""Where jobs write: report tables, and the order registry.

Jobs write under a folder the caller names; when none is named they write
under the session's shared checkpoint folder (``spark.checkpoint.dir``), which
every executor of a cluster can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from packline.session import work_path
from packline.sources.versions import ALL, VersionedTable


def write_and_read(spark: SparkSession, df: DataFrame, path: str | None, name: str, by: list[str]) -> DataFrame:
    """Make ``df`` the table under ``path``, in one step, and return exactly the rows written.

    ``VersionedTable(spark, path, df.schema, by).read()`` gives the rows of the last run.
    """
    return VersionedTable(spark, path or work_path(spark, name), df.schema, tuple(by)).replace(df)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the work folder and read again, for steps that read it several times."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RegistryTable:
    """The order registry: a table that grows by new orders and can be rewritten in one step.

    It starts as the union of optional read-only base snapshots. Appends add rows and
    never change any. With a single writer, inserting the anti-join of candidates
    against the current table is safe to replay: a second run finds every key present.
    """

    def __init__(self, spark: SparkSession, path: str, base_paths: tuple[str, ...] = (), schema: T.StructType | None = None):
        from packline.sources.tables import ORDER_REGISTRY

        self.spark = spark
        self.base_paths = tuple(base_paths)
        self.table = VersionedTable(spark, path, schema or ORDER_REGISTRY)

    def read(self) -> DataFrame:
        """Every registry row: base snapshots unless the registry was rewritten, then its own."""
        own = self.table.read()
        if not any(c.kind == ALL for c in self.table.changes()):
            for path in self.base_paths:
                own = self.spark.read.schema(self.table.schema).parquet(path).unionByName(own)
        return own

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return exactly the rows written."""
        return self.table.append(rows)

    def rewrite(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole registry; readers see the old registry or the new one."""
        return self.table.replace(rows)
