"""Declared schemas of the landed tables and their readers.

Every reader takes the folder holding ``<name>.parquet`` and reads it with a
declared schema, so column pruning and filter pushdown reach the scan and a
drifted file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from packline.session import table_path

EXPORT_LINES = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("order_no", T.DoubleType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("buyer_name", T.StringType()),
        T.StructField("buyer_note", T.StringType()),
        T.StructField("product_status", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_variation", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("inventory_sku", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("shipping_address", T.StringType()),
        T.StructField("courier", T.StringType()),
        T.StructField("tracking_no", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

DOC_PAGES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

LAYOUT_PAGES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("layout_json", T.StringType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("tab", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

LISTING_ROWS = T.StructType(
    [
        T.StructField("capture_seq", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("row_text", T.StringType()),
        T.StructField("tab", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
    ]
)

ORDER_REGISTRY = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("store", T.StringType()),
    ]
)

SCAN_EVENTS = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("input", T.StringType()),
    ]
)

KEYSTROKES = T.StructType(
    [
        T.StructField("key_seq", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ch", T.StringType()),
    ]
)

LANDED_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("doc_id", T.LongType()),
    ]
)

EXPORT_WORKBOOKS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "export_lines": EXPORT_LINES,
    "export_files": EXPORT_FILES,
    "doc_pages": DOC_PAGES,
    "layout_pages": LAYOUT_PAGES,
    "listing_pages": LISTING_PAGES,
    "listing_rows": LISTING_ROWS,
    "order_registry": ORDER_REGISTRY,
    "scan_events": SCAN_EVENTS,
    "keystrokes": KEYSTROKES,
    "landed_files": LANDED_FILES,
    "export_workbooks": EXPORT_WORKBOOKS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: each new file under it is one arrival."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(table_path(root, name))
