"""Order-export operators: typed lines, paid filter, picking list, slips.

Every function takes and returns DataFrames. Lines are identified by
``(batch_id, row_idx)``; a workbook that landed twice gives exact copies of its
lines, so every job keeps one row per line with :func:`distinct_lines`, a
shuffle on that near-unique key that spreads evenly however skewed batches or
SKUs are. Row filters that copies share (the paid status, non-null keys) run
before it, so they reach the Parquet scan.
Aggregations after it (picking list, order headers) get Spark's map-side
partial aggregation, which collapses a hot inventory SKU or a huge batch
before the shuffle instead of sending its lines to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packline.functions import text as tx
from packline.operators.ranking import rank_by_key_then_position

PAID = "Paid"
NOTE_PREFIX = "Buyer's Note: "
LINE_KEY = ["batch_id", "row_idx"]
ORDER_KEY = ["batch_id", "order_no"]

# Page geometry of the printed tables, in half-lines: rows start at line 3,
# a page (or slip canvas) closes at line 40 and a slip shows lines up to 15.
TABLE_TOP = 6
PAGE_CLOSE = 80
SLIP_CANVAS_LAST = 30
SLIP_NOTE_LAST = 26  # where a buyer's note covers the rest


def distinct_lines(lines: DataFrame, *shared: str) -> DataFrame:
    """One row per export line: copies of ``(batch_id, row_idx)`` count once.

    Copies are equal in every column. Naming text columns as ``shared`` makes them keys too,
    which spares a sort where only numbers are used besides.
    """
    return lines.dropDuplicates([*LINE_KEY, *shared])


def whole_order_no(order_no) -> F.Column:
    """``order_no`` as a bigint when it is a whole number, else null."""
    c = F.col(order_no) if isinstance(order_no, str) else order_no
    return F.when(c % 1 == 0, c.try_cast("long"))


def normalize_export(lines: DataFrame) -> DataFrame:
    """Typed line table: whole-number order_no as bigint, null variation as ''."""
    return distinct_lines(lines).select(
        "batch_id",
        "row_idx",
        whole_order_no("order_no").alias("order_no"),
        "order_id",
        "buyer_name",
        "buyer_note",
        "product_status",
        "product_name",
        F.coalesce("product_variation", F.lit("")).alias("product_variation"),
        "sku",
        "inventory_sku",
        F.col("qty").cast("double").alias("qty"),
        "exported_at",
    )


def is_paid(column: str = "product_status", value: str = PAID) -> F.Column:
    """Exact, case- and space-sensitive status match; null is not paid."""
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def paid_lines(lines: DataFrame, column: str = "product_status", value: str = PAID, shared: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines whose status is exactly ``value``.

    Copies of a line are equal rows, so the status filter runs before the
    de-duplication: it reaches the Parquet scan and the shuffle carries paid
    lines only.
    """
    return distinct_lines(lines.filter(F.col(column) == F.lit(value)), *shared)


def line_rejects(lines: DataFrame) -> DataFrame:
    """Paid lines a fulfilment job cannot use, one row per (line, reason)."""
    paid = paid_lines(lines)
    reasons = F.array(
        F.when(whole_order_no("order_no").isNull(), F.lit("order_no")),
        F.when(F.col("inventory_sku").isNull(), F.lit("inventory_sku")),
        F.when(F.col("qty").isNull(), F.lit("qty")),
        F.when(F.col("order_id").isNull(), F.lit("order_id")),
    )
    return paid.select(*LINE_KEY, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def _first_non_null_by(column: str, order: str = "row_idx") -> F.Column:
    """The value of ``column`` on the lowest-``order`` row where it is not null."""
    return F.expr(f"min_by({column}, {order}) FILTER (WHERE {column} IS NOT NULL)")


def picking_list(lines: DataFrame) -> DataFrame:
    """Per batch and inventory SKU: quantity to pick and what to print, ranked by SKU.

    Names, variations and SKUs are the first non-null value in file order, each
    column on its own. Rows are ranked per batch by their SKU (code-point order,
    nulls last), ties broken by inventory SKU.

    Copies of a line add to the quantity but not to the texts. So only quantities are
    shuffled to drop copies, and texts are aggregated where they are read.
    """
    lines = lines.filter(F.col("inventory_sku").isNotNull())
    quantities = paid_lines(lines, shared=("inventory_sku",)).select("batch_id", "inventory_sku", "qty")
    printed = lines.filter(is_paid()).select(
        "batch_id", "inventory_sku", "row_idx", "product_name", F.coalesce("product_variation", F.lit("")).alias("product_variation"), "sku"
    )
    picks = printed.unionByName(quantities, allowMissingColumns=True).groupBy("batch_id", "inventory_sku").agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty_total"),
        _first_non_null_by("product_name").alias("product_name"),
        _first_non_null_by("product_variation").alias("product_variation"),
        _first_non_null_by("sku").alias("sku"),
    )
    return sort_picking_list(picks)


def sort_picking_list(picks: DataFrame) -> DataFrame:
    """Adds ``pick_rank``: per batch by SKU ascending, nulls last, then inventory SKU."""
    w = Window.partitionBy("batch_id").orderBy(F.col("sku").asc_nulls_last(), F.col("inventory_sku").asc())
    return picks.withColumn("pick_rank", F.row_number().over(w))


def paid_order_lines(lines: DataFrame) -> DataFrame:
    """Distinct paid lines that belong to an order: order_no is a whole number.

    They are shuffled by order, whose lines are few, so that what follows per order needs no other shuffle.
    """
    paid = lines.filter(F.col("product_status") == F.lit(PAID)).withColumn("order_no", whole_order_no("order_no"))
    return paid.filter(F.col("order_no").isNotNull()).repartition(*ORDER_KEY).dropDuplicates([*ORDER_KEY, "row_idx"])


def order_summary(order_lines: DataFrame) -> DataFrame:
    """Per paid order: first line's header values, note rule, size and sort key."""
    first = F.min_by(F.struct("buyer_name", "order_id", "buyer_note"), F.col("row_idx"))
    agg = order_lines.groupBy(*ORDER_KEY).agg(
        first.alias("_first"),
        F.bool_and(F.col("buyer_note").isNotNull()).alias("_all_noted"),
        F.min("sku").alias("min_sku"),
        F.min("row_idx").alias("first_row"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
    )
    return agg.select(
        *ORDER_KEY,
        F.col("_first.buyer_name").alias("buyer_name"),
        F.col("_first.order_id").alias("order_id"),
        F.when(F.col("_all_noted"), F.concat(F.lit(NOTE_PREFIX), F.col("_first.buyer_note"))).alias("note"),
        "min_sku",
        "first_row",
        "n_lines",
    )


def sequence_orders(orders: DataFrame) -> DataFrame:
    """Adds ``seq``: print order per batch by smallest paid SKU (nulls last), then first row.

    The rank is computed from bounded pieces, so a batch holding a large share of
    all orders is never ranked by one task.
    """
    return rank_by_key_then_position(orders, ["batch_id"], "min_sku", "first_row", "seq")


def order_sequence(lines: DataFrame) -> DataFrame:
    """Print order of each batch's paid orders."""
    orders = paid_order_lines(lines).groupBy(*ORDER_KEY).agg(
        F.min("sku").alias("min_sku"), F.min("row_idx").alias("first_row")
    )
    return sequence_orders(orders).select(*ORDER_KEY, "min_sku", "first_row", "seq")


def order_headers_and_notes(lines: DataFrame) -> DataFrame:
    """Per paid order: header values of its first paid line and its note rule."""
    return order_summary(paid_order_lines(lines)).select(*ORDER_KEY, "buyer_name", "order_id", "note", "n_lines")


def packing_slips(lines: DataFrame) -> DataFrame:
    """One slip header per paid order, in print order, with its greeting."""
    slips = sequence_orders(order_summary(paid_order_lines(lines)))
    return slips.select(
        *ORDER_KEY,
        F.col("seq").alias("slip_seq"),
        "order_id",
        "buyer_name",
        tx.greeting("buyer_name").alias("greeting"),
        "note",
    )


def line_heights(df: DataFrame, name_col: str = "product_name", variation_col: str = "product_variation") -> DataFrame:
    """Adds ``t`` (title lines, at most 3), ``v`` (variation lines) and ``height`` in half-lines."""
    return (
        df.withColumn("t", tx.title_line_count(name_col))
        .withColumn("v", tx.variation_line_count(variation_col))
        .withColumn("height", tx.row_height("t", "v"))
    )


def with_starts(rows: DataFrame, table: list[str], order: str) -> DataFrame:
    """Adds ``start``: the half-line at which each row of a printed table begins, below the rows before it."""
    before = Window.partitionBy(*table).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("start", (F.lit(TABLE_TOP) + F.coalesce(F.sum("height").over(before), F.lit(0))).cast("int"))


def placed_slip_lines(lines: DataFrame) -> DataFrame:
    """Every paid line with its number and its start on the slip table.

    Lines are in file order and never merged. The window runs per order, whose lines are few.
    """
    numbered = F.row_number().over(Window.partitionBy(*ORDER_KEY).orderBy("row_idx"))
    measured = line_heights(lines.filter(is_paid()))  # before the shuffle, which then carries only the texts that are asked for
    return with_starts(paid_order_lines(measured).withColumn("line_seq", numbered), ORDER_KEY, "row_idx")


def packing_slip_lines(lines: DataFrame) -> DataFrame:
    """Every paid line of every slip with its offset and visibility."""
    return placed_slip_lines(lines).select(
        *ORDER_KEY,
        "row_idx",
        "line_seq",
        "height",
        "start",
        (F.col("start") < PAGE_CLOSE).alias("drawn"),
        (F.col("start") <= SLIP_CANVAS_LAST).alias("on_canvas"),
        tx.qty_text("qty").alias("qty_text"),
    )


def batch_as_of(lines: DataFrame) -> DataFrame:
    """Each batch with the time it is printed at: its latest export time."""
    return lines.groupBy("batch_id").agg(F.max("exported_at").alias("as_of"))


def rejected() -> F.Column:
    """True for a paid line with a null or non-whole order_no, or null inventory_sku, qty or order_id."""
    return is_paid() & (
        whole_order_no("order_no").isNull()
        | F.col("inventory_sku").isNull()
        | F.col("qty").isNull()
        | F.col("order_id").isNull()
    )


def slip_overflow_orders(slip_lines: DataFrame) -> DataFrame:
    """Orders whose packing slip cannot show every line: the table runs past the
    page or past the visible canvas, so a packer reading the slip misses items."""
    per_order = slip_lines.groupBy(*ORDER_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.count(F.when(F.col("drawn"), 1)).cast("int").alias("n_drawn"),
        F.count(F.when(F.col("on_canvas"), 1)).cast("int").alias("n_visible"),
    )
    return per_order.filter(F.col("n_visible") < F.col("n_lines"))


def export_landing_copies(lines: DataFrame) -> DataFrame:
    """Per batch: rows landed, distinct lines and the copies between them, which a
    workbook landing more than once leaves behind. Batches without copies are
    listed too, so the report shows every batch."""
    per_line = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy("batch_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("_n") - F.count(F.lit(1))).alias("n_copies"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("n_copied_lines"),
    )
