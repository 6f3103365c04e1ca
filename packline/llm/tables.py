"""Intermediate tables that survive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packline.session import work_path


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, name: str, by: str | None = None, batch_bytes: int | None = None) -> str:
    """Write ``df`` to a fresh path in the cluster's shared work folder, in a folder per value of ``by`` if given.

    The shuffle files behind it are freed as soon as it is written. ``batch_bytes`` bounds
    the Arrow batches that its Python functions get: Spark and the Python process each hold
    one or two per task, and by default a batch has ten thousand rows, however long their texts.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    settings = {FREE_SHUFFLES: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        (df.write.partitionBy(by) if by else df.write).parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return path


def kept(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """``df`` written once and read again, so that later steps neither compute it anew nor depend on the executors that did."""
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name, batch_bytes=batch_bytes))


def discard(spark: SparkSession, path: str) -> None:
    """Delete what ``written`` wrote, once no later step reads it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
