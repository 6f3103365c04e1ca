"""Export jobs: each takes a session and the folder holding the landed tables.

They read ``export_lines`` (and ``landed_files``) with declared schemas, so the
scans prune columns and push the status filter down, and return a DataFrame.
Jobs whose purpose includes a write perform it and return the table as written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.functions import text as tx
from packline.operators import analytics as an
from packline.operators import exports as ex
from packline.operators import printing as pr
from packline.session import work_path
from packline.sources.sinks import write_and_read
from packline.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")


def normalize_export(spark: SparkSession, root: str) -> DataFrame:
    """Typed export lines, one per (batch_id, row_idx)."""
    return ex.normalize_export(_lines(spark, root))


def paid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct paid lines."""
    return ex.paid_lines(_lines(spark, root)).select(
        "batch_id", "row_idx", "order_id", "product_status", "sku", "inventory_sku", "qty"
    )


def export_line_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Paid lines no fulfilment job can use, with reasons; written partitioned by batch."""
    rejects = ex.line_rejects(_lines(spark, root))
    return write_and_read(spark, rejects, out, "export_line_rejects", ["batch_id"])


def picking_list(spark: SparkSession, root: str) -> DataFrame:
    """What to pick per batch and inventory SKU, in SKU order."""
    return ex.picking_list(_lines(spark, root)).select(
        "batch_id",
        "inventory_sku",
        "qty_total",
        "product_name",
        "product_variation",
        "sku",
        F.col("pick_rank").cast("int").alias("pick_rank"),
    )


def picking_page_plan(spark: SparkSession, root: str) -> DataFrame:
    """Page and slot of every picking row under the greedy page fill."""
    return pr.picking_page_plan(_lines(spark, root))


def packing_slips(spark: SparkSession, root: str) -> DataFrame:
    """One slip header per paid order, in print order."""
    return ex.packing_slips(_lines(spark, root)).withColumn("slip_seq", F.col("slip_seq").cast("int"))


def packing_slip_lines(spark: SparkSession, root: str) -> DataFrame:
    """The printed lines of every slip with offsets and visibility."""
    return ex.packing_slip_lines(_lines(spark, root)).withColumn("line_seq", F.col("line_seq").cast("int"))


def print_batch_pages(spark: SparkSession, root: str) -> DataFrame:
    """The page sequence of every print batch."""
    return pr.print_batch_pages(_lines(spark, root))


def print_batch_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every positioned element of every print-batch page."""
    return pr.print_batch_elements(_lines(spark, root))


def continued_packing_slips(spark: SparkSession, root: str) -> DataFrame:
    """Where each paid line is printed when long slips run on to further pages."""
    return pr.continued_packing_slips(_lines(spark, root))


def printed_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every text cell of every printed table, with its place on the page."""
    return pr.printed_table_cells(_lines(spark, root))


def export_to_print_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole export job: print the newest landed workbook of every download folder.

    Per source the newest ``.xlsx`` file that was read as an order batch is printed,
    ties going to the greatest path. Writes the chosen batches' page sequence, every
    page's positioned elements, and a rejects table of paid lines that lack a field;
    these stay on their order's slip. Returns each source's pages.
    """
    base = (out or work_path(spark, "print_batches")).rstrip("/")
    files = read_table(spark, root, "landed_files").where(F.col("batch_id").isNotNull() & F.col("path").endswith(".xlsx"))
    newest = files.groupBy("source_id").agg(F.max_by(F.struct("path", "batch_id"), F.struct("modified_at", "path")).alias("f"))
    chosen = newest.select("source_id", "f.path", "f.batch_id")
    lines = _lines(spark, root).join(chosen.select("batch_id").distinct(), "batch_id", "left_semi")

    def batch_pages() -> DataFrame:
        pages = write_and_read(spark, pr.print_batch_pages(lines), f"{base}/pages", "pages", ["batch_id"])
        write_and_read(spark, pr.print_batch_elements(lines, pages), f"{base}/elements", "elements", ["batch_id"])
        return pages

    # The rejects table does not depend on the pages: both run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        rejects = pool.submit(write_and_read, spark, ex.line_rejects(lines), f"{base}/rejects", "rejects", ["batch_id"])
        pages = pool.submit(batch_pages)
        rejects.result()
        printed = pages.result().join(chosen, "batch_id")
        return printed.select("source_id", "path", "batch_id", "page_seq", "section", "section_page", "order_no", "rows_on_page")


def clean_buyer_name(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct buyer name cleaned for printing."""
    names = _lines(spark, root).select("buyer_name").filter(F.col("buyer_name").isNotNull()).distinct()
    return names.select("buyer_name", tx.clean_buyer_name("buyer_name").alias("clean_name"))


def greeting(spark: SparkSession, root: str) -> DataFrame:
    """The slip greeting of each distinct buyer name."""
    names = _lines(spark, root).select("buyer_name").filter(F.col("buyer_name").isNotNull()).distinct()
    return names.select("buyer_name", tx.greeting("buyer_name").alias("greeting"))


def _titles(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root).select("product_name").filter(F.col("product_name").isNotNull()).distinct()


def wrap_product_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every wrapped line of every distinct product title."""
    return _titles(spark, root).select("product_name", F.posexplode(tx.title_wrap("product_name")).alias("_pos", "line")).select(
        "product_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def product_title_lines(spark: SparkSession, root: str) -> DataFrame:
    """The printed title cell of every distinct product title."""
    return _titles(spark, root).withColumn("_lines", tx.title_lines("product_name")).select(
        "product_name", F.array_join("_lines", "\n").alias("title_lines"), F.size("_lines").cast("int").alias("n_lines")
    )


def variation_lines(spark: SparkSession, root: str) -> DataFrame:
    """The printed variation cell of every line."""
    lines = ex.distinct_lines(_lines(spark, root))
    return lines.withColumn("_v", tx.variation_values("product_variation", "sku")).select(
        "batch_id", "row_idx", F.array_join("_v", "\n").alias("lines"), F.size("_v").cast("int").alias("n_lines")
    )


def qty_text(spark: SparkSession, root: str) -> DataFrame:
    """The printed quantity of every line."""
    return ex.distinct_lines(_lines(spark, root)).select("batch_id", "row_idx", tx.qty_text("qty").alias("qty_text"))


def row_height(spark: SparkSession, root: str) -> DataFrame:
    """Title lines, variation lines and row height of every line."""
    return ex.line_heights(ex.distinct_lines(_lines(spark, root))).select("batch_id", "row_idx", "t", "v", "height")


def print_date_label(spark: SparkSession, root: str) -> DataFrame:
    """The picking-page date label of every batch."""
    return pr.print_date_labels(_lines(spark, root))


def order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Print order of every batch's paid orders."""
    return ex.order_sequence(_lines(spark, root)).withColumn("seq", F.col("seq").cast("int"))


def order_headers_and_notes(spark: SparkSession, root: str) -> DataFrame:
    """Header values and note of every paid order."""
    return ex.order_headers_and_notes(_lines(spark, root))


def export_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size of every batch's print work."""
    return pr.export_batch_summary(_lines(spark, root))


def daily_pick_demand(spark: SparkSession, root: str) -> DataFrame:
    """Paid quantity per inventory SKU and UTC day."""
    return an.daily_pick_demand(_lines(spark, root))


def approx_distinct_orders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paid orders per UTC export day."""
    return an.approx_distinct_orders_per_day(_lines(spark, root))


def approx_top_inventory_skus(spark: SparkSession, root: str) -> DataFrame:
    """Inventory SKUs with a large share of all paid quantity."""
    return an.top_inventory_skus(_lines(spark, root))


def approx_order_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of paid lines per order."""
    return an.approx_order_size_quantiles(_lines(spark, root))


def slip_overflow_orders(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders whose slip hides some of their lines."""
    return ex.slip_overflow_orders(ex.packing_slip_lines(_lines(spark, root)))


def export_landing_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copied lines per batch, left by workbooks that landed more than once."""
    return ex.export_landing_copies(_lines(spark, root))


# The queries of this module, by name.
QUERIES = (
    "normalize_export",
    "paid_lines",
    "export_line_rejects",
    "picking_list",
    "picking_page_plan",
    "packing_slips",
    "packing_slip_lines",
    "print_batch_pages",
    "print_batch_elements",
    "printed_table_cells",
    "continued_packing_slips",
    "export_to_print_batch",
    "clean_buyer_name",
    "greeting",
    "wrap_product_titles",
    "product_title_lines",
    "variation_lines",
    "qty_text",
    "row_height",
    "print_date_label",
    "order_sequence",
    "order_headers_and_notes",
    "export_batch_summary",
    "daily_pick_demand",
    "approx_distinct_orders_per_day",
    "approx_top_inventory_skus",
    "approx_order_size_quantiles",
    "slip_overflow_orders",
    "export_landing_copies",
)


# --- reference SQL (DuckDB, over the landed tables as views) --------------------------

# White space as Python's str.strip sees it, in RE2 syntax.
SQL_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_DISTINCT_LINES = "lines AS (SELECT DISTINCT * FROM export_lines)"
_PAID_ORDER_LINES = (
    _DISTINCT_LINES
    + ", ol AS (SELECT * REPLACE (CAST(order_no AS BIGINT) AS order_no) FROM lines"
    " WHERE product_status = 'Paid' AND order_no IS NOT NULL AND order_no = floor(order_no)"
    " AND abs(order_no) < 9.2e18)"
)

NORMALIZE_EXPORT_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT batch_id, row_idx,
  CASE WHEN order_no = floor(order_no) AND abs(order_no) < 9.2e18 THEN CAST(order_no AS BIGINT) END AS order_no,
  order_id, buyer_name, buyer_note, product_status, product_name,
  coalesce(product_variation, '') AS product_variation, sku, inventory_sku, qty, exported_at
FROM lines
"""

PAID_LINES_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT batch_id, row_idx, order_id, product_status, sku, inventory_sku, qty
FROM lines WHERE product_status = 'Paid'
"""

EXPORT_LINE_REJECTS_SQL = f"""
WITH {_DISTINCT_LINES}, paid AS (SELECT * FROM lines WHERE product_status = 'Paid')
SELECT batch_id, row_idx, 'order_no' AS reason FROM paid
  WHERE order_no IS NULL OR order_no <> floor(order_no) OR isnan(order_no) OR abs(order_no) >= 9.2e18
UNION ALL SELECT batch_id, row_idx, 'inventory_sku' FROM paid WHERE inventory_sku IS NULL
UNION ALL SELECT batch_id, row_idx, 'qty' FROM paid WHERE qty IS NULL
UNION ALL SELECT batch_id, row_idx, 'order_id' FROM paid WHERE order_id IS NULL
"""

PICKING_LIST_SQL = f"""
WITH {_DISTINCT_LINES},
picks AS (
  SELECT batch_id, inventory_sku, coalesce(sum(qty), 0) AS qty_total,
    arg_min(product_name, row_idx) FILTER (WHERE product_name IS NOT NULL) AS product_name,
    arg_min(coalesce(product_variation, ''), row_idx) AS product_variation,
    arg_min(sku, row_idx) FILTER (WHERE sku IS NOT NULL) AS sku
  FROM lines WHERE product_status = 'Paid' AND inventory_sku IS NOT NULL
  GROUP BY batch_id, inventory_sku)
SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY sku ASC NULLS LAST, inventory_sku) AS INTEGER) AS pick_rank
FROM picks
"""

ORDER_SEQUENCE_SQL = f"""
WITH {_PAID_ORDER_LINES},
o AS (SELECT batch_id, order_no, min(sku) AS min_sku, min(row_idx) AS first_row FROM ol GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY min_sku ASC NULLS LAST, first_row) AS INTEGER) AS seq
FROM o
"""

ORDER_HEADERS_AND_NOTES_SQL = f"""
WITH {_PAID_ORDER_LINES}
SELECT batch_id, order_no,
  arg_min({{'v': buyer_name}}, row_idx).v AS buyer_name,
  arg_min({{'v': order_id}}, row_idx).v AS order_id,
  CASE WHEN bool_and(buyer_note IS NOT NULL) THEN 'Buyer''s Note: ' || arg_min(buyer_note, row_idx) END AS note,
  CAST(count(*) AS INTEGER) AS n_lines
FROM ol GROUP BY ALL
"""

_CLEAN_NAME = (
    "split_part(regexp_replace(regexp_replace(buyer_name, ' [a-zA-Z]?\\.* ', ' ', 'g'), "
    f"'^{SQL_WS}+|{SQL_WS}+$', '', 'g'), '/', 1)"
)

CLEAN_BUYER_NAME_SQL = f"""
SELECT DISTINCT buyer_name, {_CLEAN_NAME} AS clean_name
FROM export_lines WHERE buyer_name IS NOT NULL
"""

_GREETING = f"""
  'Hi ' || array_to_string(list_transform(
      regexp_extract_all(coalesce(list_last(list_filter(
          list_transform(range(0, len(string_split({_CLEAN_NAME}, ' '))),
                         lambda i: array_to_string(string_split({_CLEAN_NAME}, ' ')[1:i], ' ')),
          lambda p: length(p) <= 12)), ''), '(\\pL+|\\PL+)', 1),
      lambda r: CASE WHEN regexp_matches(r, '^\\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') || '!'
"""

GREETING_SQL = f"""
SELECT DISTINCT buyer_name, {_GREETING} AS greeting
FROM export_lines WHERE buyer_name IS NOT NULL
"""

PACKING_SLIPS_SQL = f"""
WITH {_PAID_ORDER_LINES},
o AS (
  SELECT batch_id, order_no, min(sku) AS min_sku, min(row_idx) AS first_row,
    arg_min({{'v': buyer_name}}, row_idx).v AS buyer_name, arg_min({{'v': order_id}}, row_idx).v AS order_id,
    CASE WHEN bool_and(buyer_note IS NOT NULL) THEN 'Buyer''s Note: ' || arg_min(buyer_note, row_idx) END AS note
  FROM ol GROUP BY ALL)
SELECT batch_id, order_no,
  CAST(row_number() OVER (PARTITION BY batch_id ORDER BY min_sku ASC NULLS LAST, first_row) AS INTEGER) AS slip_seq,
  order_id, buyer_name,
  {_GREETING.replace("buyer_name", "coalesce(buyer_name, '')")} AS greeting,
  note
FROM o
"""

_VARIATION_VALUES = (
    "list_append(list_transform(list_filter(string_split(coalesce(product_variation, ''), ','), lambda x: x <> ''),"
    " lambda x: regexp_replace(x, '(?s)^.*:', ''))[1:2], substring(coalesce(sku, ''), 1, 33))"
)

VARIATION_LINES_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT batch_id, row_idx, array_to_string({_VARIATION_VALUES}, chr(10)) AS lines,
  CAST(len({_VARIATION_VALUES}) AS INTEGER) AS n_lines
FROM lines
"""

QTY_TEXT_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT batch_id, row_idx, coalesce(CAST(CAST(trunc(qty) AS HUGEINT) AS VARCHAR), '') AS qty_text
FROM lines
"""

PRINT_DATE_LABEL_SQL = """
SELECT batch_id, strftime(timezone('UTC', max(exported_at)), 'Print Date: %A, %b %d %Y') AS label
FROM export_lines GROUP BY batch_id
"""

DAILY_PICK_DEMAND_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT CAST(timezone('UTC', exported_at) AS DATE) AS day, inventory_sku,
  coalesce(sum(qty), 0) AS qty_total, count(DISTINCT batch_id) AS n_batches, count(*) AS n_lines
FROM lines WHERE product_status = 'Paid' AND inventory_sku IS NOT NULL
GROUP BY ALL
"""


EXPORT_LANDING_COPIES_SQL = """
WITH per_line AS (SELECT batch_id, row_idx, count(*) AS n FROM export_lines GROUP BY batch_id, row_idx)
SELECT batch_id, sum(n) AS n_rows, count(*) AS n_lines, sum(n) - count(*) AS n_copies,
  count(*) FILTER (WHERE n > 1) AS n_copied_lines
FROM per_line GROUP BY batch_id
"""
