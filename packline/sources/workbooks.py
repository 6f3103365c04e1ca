"""Order-export workbooks (.xlsx) landed as one typed line table.

A workbook arrives as a row with its path, file time and bytes, from Spark's
``binaryFile`` source or from a table of waiting files. Its first sheet is decoded
inside the task with the standard library (an .xlsx file is a zip of XML parts). A
workbook cannot be split, so parallelism is per file.

Cells are read as the sheet stores them: shared and inline strings, numbers and
booleans. Whole numbers lose their decimal point in a text column, so long order
numbers stored as numbers keep all their digits. Rows keep the sheet's own numbers, so
blank rows do not shift the positions of those below.

A file that is no workbook, or lacks a column, never stops a job: it becomes a row that
says so.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packline.sources.versions import VersionedTable

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}

# Column headers of an order export and the line-table column each fills.
HEADER_COLUMNS = {
    "NO.": "order_no",
    "Order ID": "order_id",
    "Buyer Name": "buyer_name",
    "Buyer Note": "buyer_note",
    "Product Status": "product_status",
    "Product Name": "product_name",
    "Product Variation": "product_variation",
    "SKU": "sku",
    "Inventory SKU": "inventory_sku",
    "Qty": "qty",
    "Shipping Address": "shipping_address",
    "Courier": "courier",
    "Tracking No": "tracking_no",
}
OPTIONAL_HEADERS = ("Shipping Address", "Courier", "Tracking No")
NUMERIC_COLUMNS = ("order_no", "qty")
SUFFIX = ".xlsx"  # a download that is not complete has another one

LANDED_STATUS, UNREADABLE, COLUMNS_MISSING = "landed", "unreadable", "columns"
# What the standard library raises on files that are cut short, broken or something else.
NOT_A_WORKBOOK = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, AttributeError, EOFError, OSError, NotImplementedError, RuntimeError)

LANDED = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        *[T.StructField(c, T.DoubleType() if c in NUMERIC_COLUMNS else T.StringType()) for c in HEADER_COLUMNS.values()],
        T.StructField("exported_at", T.TimestampType()),
    ]
)
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
# One row per file, without row_idx, and one per line of a landed file.
INTAKE = T.StructType([*LANDED.fields, T.StructField("status", T.StringType())])
REJECTS = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("exported_at", T.TimestampType()), T.StructField("reason", T.StringType())])

_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    n = 0
    for ch in _REF.match(ref).group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """All text of a string item, without the reading aids that may lie beside it."""
    return "".join(t.text or "" for part in node.findall("m:r", NS) or [node] for t in part.findall("m:t", NS))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rid = wb.find("m:sheets/m:sheet", NS).get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _value(cell, shared: list[str]):
    """A cell's content as str, float or bool; None without any."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find("m:is", NS)
        return _text(inline) if inline is not None else None
    v = cell.findtext("m:v", None, NS)
    if v in (None, ""):
        return None
    if kind == "s":
        return shared[int(v)]
    if kind == "b":
        return v == "1"
    return float(v) if kind == "n" else v


def read_sheet_rows(content: bytes) -> dict[int, dict[int, object]]:
    """The first sheet's non-empty cells by row number and column index, both as the sheet numbers them."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS)]
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: dict[int, dict[int, object]] = {}
    number = 0
    for row in sheet.iterfind("m:sheetData/m:row", NS):
        number = int(row.get("r") or number + 1)
        cells, at = {}, -1
        for cell in row.findall("m:c", NS):
            at = _column_index(cell.get("r")) if cell.get("r") else at + 1
            value = _value(cell, shared)
            if value is not None and value != "":
                cells[at] = value
        rows[number] = cells
    return rows


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    return str(int(value)) if value.is_integer() else repr(value)


def _as_number(value):
    if value is None or isinstance(value, (bool, float)):
        return None if isinstance(value, bool) else value
    try:
        return float(value.strip())
    except ValueError:
        return None


def read_workbook(content: bytes | None) -> tuple[str, list[dict]]:
    """A file's status and, if it can be landed, its order lines; row 2 of the sheet is position 1."""
    if not content:
        return UNREADABLE, []
    try:
        rows = read_sheet_rows(content)
    except NOT_A_WORKBOOK:
        return UNREADABLE, []
    where = {str(name).strip(): at for at, name in reversed(rows.get(1, {}).items())}
    if any(name not in where for name in HEADER_COLUMNS if name not in OPTIONAL_HEADERS):
        return COLUMNS_MISSING, []
    lines = []
    for number, cells in rows.items():
        if number > 1 and cells:
            line = {"row_idx": number - 1}
            for name, column in HEADER_COLUMNS.items():
                value = cells.get(where.get(name))
                line[column] = _as_number(value) if column in NUMERIC_COLUMNS else _as_text(value)
            lines.append(line)
    return LANDED_STATUS, lines


def _files(reader, folder: str) -> DataFrame:
    files = reader.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("modificationTime").alias("modified_at"), "content")


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The workbooks under a folder and its subfolders, as ``(path, modified_at, content)``."""
    return _files(spark.read, folder)


def arriving_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The workbooks that appear under a watched folder, as a stream."""
    return _files(spark.readStream.schema(BINARY_FILE), folder)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """``(path, modified_at, content)`` files as rows of :data:`INTAKE`; other suffixes are left out.

    ``batch_id`` is the whole path, as two folders may hold files of one name.
    """
    fields = [pa.field(f.name, {T.LongType: pa.int64(), T.DoubleType: pa.float64(), T.TimestampType: pa.timestamp("us", "UTC")}.get(type(f.dataType), pa.string())) for f in INTAKE]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                path, modified, content = (c[0].as_py() for c in batch.slice(at, 1).columns)
                status, lines = read_workbook(content)
                file = {"batch_id": path, "source_file": path, "exported_at": modified, "status": status}
                yield pa.RecordBatch.from_pylist([file, *(file | line for line in lines)], pa.schema(fields))

    chosen = files.where(F.col("path").endswith(SUFFIX)).select("path", F.col("modified_at").cast("timestamp"), "content")
    return chosen.mapInArrow(decode, INTAKE)


def read_order_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook under ``folder`` as one line table keeping batch, file and row position."""
    return intake_lines(decode_workbooks(workbook_files(spark, folder)))


def intake_lines(intake: DataFrame) -> DataFrame:
    """The order lines of an intake."""
    return intake.where(F.col("row_idx").isNotNull()).select(*LANDED.names)


class WorkbookIntake:
    """Landed workbooks under a folder: ``lines`` with the status of each file, and ``rejects``.

    A file's lines and its status appear in one step. So a file counts as landed exactly
    when its lines are there, and a run that was cut off lands its files again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.landed = VersionedTable(spark, f"{path}/lines", INTAKE)
        self.rejected = VersionedTable(spark, f"{path}/rejects", REJECTS)

    def land(self, files: DataFrame) -> DataFrame:
        """Land the files that are new by path, and return what was written for them."""
        known = self.landed.read().where(F.col("row_idx").isNull()).select(F.col("source_file").alias("path"))
        fresh = self.landed.append(decode_workbooks(files.join(known, "path", "left_anti")))
        refused = self.landed.read().where(F.col("row_idx").isNull() & (F.col("status") != LANDED_STATUS))
        self.rejected.replace(refused.select("source_file", "exported_at", F.col("status").alias("reason")))
        return fresh


def file_report(intake: DataFrame, paid: str = "Paid") -> DataFrame:
    """Per file its status and, if it landed, how many lines, paid lines, paid orders and paid items it holds."""
    is_paid = F.col("row_idx").isNotNull() & (F.col("product_status") == paid)
    counts = intake.groupBy(F.col("source_file").alias("path")).agg(
        F.max("status").alias("status"),
        F.count("row_idx").alias("n_lines"),
        F.coalesce(F.max("row_idx"), F.lit(0)).cast("long").alias("last_row"),
        F.count(F.when(is_paid, 1)).alias("n_paid"),
        F.count_distinct(F.when(is_paid, F.col("order_no"))).alias("n_orders"),
        F.coalesce(F.sum(F.when(is_paid, F.col("qty"))), F.lit(0.0)).alias("qty_paid"),
    )
    only_landed = [F.when(F.col("status") == LANDED_STATUS, F.col(c)).alias(c) for c in counts.columns[2:]]
    return counts.select("path", "status", *only_landed)
