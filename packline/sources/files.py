"""Folders of per-page files as the page tables the document and registry jobs read.

A PDF extractor writes one layout JSON file per page and a listing scraper one
HTML file per saved page. Both are read with Spark's ``binaryFile`` source: the
file content is decoded as UTF-8 in the JVM, and the identifying columns come
from the folder names (Hive-style ``name=value`` folders), so no file is
opened on the driver and each file is one row.

Layout folders: ``<root>/doc_id=<id>/page_no=<n>/<any>.json``.
Listing folders: ``<root>/tab=<TAB>/snapshot_id=<id>/page_no=<n>/<any>.html``;
a page's capture time is its file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Every file under ``folder`` matching ``glob``: folder-name columns, path,
    modification time and the content as text."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.withColumn("text", F.col("content").cast("string")).drop("content", "length")


def read_layout_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Per-page layout JSON files as the ``layout_pages`` table."""
    files = read_text_files(spark, folder, glob)
    return files.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("page_no").cast("int").alias("page_no"),
        F.col("text").alias("layout_json"),
    )


def read_listing_page_files(spark: SparkSession, folder: str, glob: str = "*.html") -> DataFrame:
    """Saved listing HTML files as the ``listing_pages`` table."""
    files = read_text_files(spark, folder, glob)
    return files.select(
        F.col("snapshot_id").cast("long").alias("snapshot_id"),
        F.col("modificationTime").alias("captured_at"),
        F.col("tab").cast("string").alias("tab"),
        F.col("page_no").cast("int").alias("page_no"),
        F.col("text").alias("html"),
    )


def stream_layout_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Per-page layout JSON files as a stream of ``layout_pages`` rows, one per new file."""
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
            T.StructField("doc_id", T.LongType()),
            T.StructField("page_no", T.IntegerType()),
        ]
    )
    files = spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", glob).load(folder)
    return files.select("doc_id", "page_no", F.col("content").cast("string").alias("layout_json"))
