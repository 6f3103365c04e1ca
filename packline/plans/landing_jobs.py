"""Landing jobs: waiting order workbooks to lines, reports and prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.operators import exports as ex
from packline.operators import printing as pr
from packline.session import work_path
from packline.sources.sinks import write_and_read
from packline.sources.tables import read_table
from packline.sources.workbooks import LANDED_STATUS, WorkbookIntake, file_report, intake_lines


def _landed(spark: SparkSession, root: str, out: str | None) -> DataFrame:
    """The intake rows of all waiting workbooks, after landing those that are new."""
    files = read_table(spark, root, "export_workbooks")
    intake = WorkbookIntake(spark, out or work_path(spark, "workbook_intake"))
    intake.land(files)
    return intake.landed.read().join(files.select(F.col("path").alias("source_file")), "source_file", "left_semi")


def workbook_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land every waiting workbook once; per file, whether it landed and what it holds."""
    return file_report(_landed(spark, root, out))


def land_order_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The order lines of every waiting workbook, with file and row position."""
    return intake_lines(_landed(spark, root, out))


def print_new_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Print the newest good workbook of each folder; return its pages with what slips say.

    The text of every printed table is written under ``out``, beside the intake and its
    rejects. A file that cannot be read never hides the one before it.
    """
    base = (out or work_path(spark, "new_workbooks")).rstrip("/")
    landed = _landed(spark, root, f"{base}/intake")
    files = landed.where(F.col("row_idx").isNull() & (F.col("status") == LANDED_STATUS))
    folder = F.regexp_extract("source_file", "(?s)^(.*)/", 1)
    newest = files.groupBy(folder.alias("folder")).agg(F.max_by("source_file", F.struct("exported_at", "source_file")).alias("batch_id"))
    lines = intake_lines(landed).join(newest.select("batch_id"), "batch_id", "left_semi")

    plan = write_and_read(spark, pr.picking_page_plan(lines), f"{base}/page_plan", "page_plan", [])
    write_and_read(spark, pr.printed_table_cells(lines, plan), f"{base}/table_cells", "table_cells", [])
    slips = ex.packing_slips(lines).select("batch_id", "order_no", "order_id", "greeting", "note")
    pages = pr.print_batch_pages(lines, plan).join(slips, ["batch_id", "order_no"], "left")
    return pages.select(F.col("batch_id").alias("path"), "page_seq", "section", "order_no", "rows_on_page", "order_id", "greeting", "note")


# The queries of this module, by name.
QUERIES = ("workbook_intake", "land_order_exports", "print_new_workbooks")
