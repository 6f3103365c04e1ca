"""Print batches: picking pages, packing-slip pages and their positioned elements.

A batch prints all of its picking pages first, then one slip page per paid
order in slip order. Picking rows are paginated with the greedy page fill of
:mod:`packline.operators.pagination`; slip pages need only the order sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packline.functions import text as tx
from packline.operators import exports as ex
from packline.operators.pagination import paginate
from packline.sources.sinks import kept

THANK_YOU_ASSET = "thank_you"

# Element boxes of an A6 page (298 x 420 points), as (x0, y0, x1, y1).
SLIP_GREETING_BOX = (0, 20, 298, 70)
SLIP_IMAGE_BOX = (0, 70, 298, 260)
SLIP_ORDER_ID_BOX = (5, 3, 80, 20)
SLIP_QR_BOX = (255, 0, 293, 33)
SLIP_TABLE_BOX = (0, 270, 298, 420)
SLIP_NOTE_BOX = (5, 401, 140, 418)
PICKING_TABLE_BOX = (0, 0, 298, 420)
PICKING_DATE_BOX = (200, 400, 290, 415)

# Printed tables, in points: where cells begin, and how high a half-line is.
HEADERS = {"title": ("Product Name", 5.0), "variation": ("Variation Name", 150.0), "qty": ("Qty", 275.0)}
CELL_X = {"title": 5.0, "variation": 150.0, "qty": 280.0}
HEADER_Y = 12.0
HALF_LINE = 5.0
PAGE_HEIGHT = 420


def picking_page_plan(lines: DataFrame) -> DataFrame:
    """Each picking-list row of a batch with its height, page and slot on the page."""
    return _page_plan(ex.picking_list(lines))


def _page_plan(picks: DataFrame) -> DataFrame:
    # Rows are measured before they are ranked, so the sort of a batch moves heights, not texts.
    measured = ex.line_heights(picks).select("batch_id", "inventory_sku", "sku", "height")
    planned = paginate(
        kept(ex.sort_picking_list(measured).drop("sku"), "picking-heights"),
        by=["batch_id"],
        order="pick_rank",
        height="height",
        top=ex.TABLE_TOP,
        close=ex.PAGE_CLOSE,
    )
    return planned.select(
        "batch_id",
        "inventory_sku",
        F.col("pick_rank").cast("int").alias("pick_rank"),
        F.col("height").cast("int").alias("height"),
        "page_no",
        "slot",
    )


def picking_pages(plan: DataFrame) -> DataFrame:
    """One row per picking page of a plan, with its row count."""
    return plan.groupBy("batch_id", "page_no").agg(F.count(F.lit(1)).cast("int").alias("rows_on_page"))


def _batch_page_counts(pages: DataFrame) -> DataFrame:
    return pages.groupBy("batch_id").agg(F.max("page_no").cast("int").alias("n_pick_pages"))


def print_batch_pages(lines: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """The page sequence of every batch: picking pages first, then slips in slip order.

    ``plan``, when given, is the batches' picking-page plan, already computed.
    """
    pages = picking_pages(plan if plan is not None else picking_page_plan(lines))
    orders = ex.order_summary(ex.paid_order_lines(lines)).select(*ex.ORDER_KEY, "min_sku", "first_row", "n_lines")
    slips = ex.sequence_orders(kept(orders, "orders"))
    counts = _batch_page_counts(pages)
    picking = pages.select(
        "batch_id",
        F.col("page_no").alias("page_seq"),
        F.lit("picking").alias("section"),
        F.col("page_no").alias("section_page"),
        F.lit(None).cast("long").alias("order_no"),
        "rows_on_page",
    )
    slip = slips.join(counts, "batch_id", "left").select(
        "batch_id",
        (F.coalesce("n_pick_pages", F.lit(0)) + F.col("seq")).cast("int").alias("page_seq"),
        F.lit("slip").alias("section"),
        F.col("seq").cast("int").alias("section_page"),
        "order_no",
        F.col("n_lines").cast("int").alias("rows_on_page"),
    )
    return picking.unionByName(slip)


def _element(kind: str, payload, box: tuple[int, int, int, int], when=None) -> F.Column:
    fields = [
        F.lit(kind).alias("kind"),
        (payload if isinstance(payload, F.Column) else F.lit(payload)).cast("string").alias("payload"),
        *[F.lit(float(v)).alias(n) for n, v in zip(("x0", "y0", "x1", "y1"), box)],
    ]
    element = F.struct(*fields)
    return element if when is None else F.when(when, element)


def print_batch_elements(lines: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Every positioned element of every page of every print batch.

    Slip pages carry the greeting, a fixed thank-you image, the order ID as text
    and as QR payload, the line table and, when there is one, the buyer's note.
    Picking pages carry the line table and the print-date label. ``pages``,
    when given, is the batches' page sequence (:func:`print_batch_pages`),
    already computed; otherwise it is computed here.
    """
    if pages is None:
        pages = print_batch_pages(lines)
    labels = ex.batch_as_of(lines).select("batch_id", tx.print_date_label("as_of").alias("label"))
    orders = ex.order_summary(ex.paid_order_lines(lines)).select("batch_id", "order_no", "buyer_name", "order_id", "note")

    picking = pages.filter(F.col("section") == "picking").join(labels, "batch_id").select(
        "batch_id",
        "page_seq",
        "section",
        F.array(
            _element("line_table", F.concat(F.lit("picking page "), F.col("section_page").cast("string")), PICKING_TABLE_BOX),
            _element("date_label", F.col("label"), PICKING_DATE_BOX),
        ).alias("elements"),
    )
    slip = pages.filter(F.col("section") == "slip").join(orders, ["batch_id", "order_no"]).select(
        "batch_id",
        "page_seq",
        "section",
        F.filter(
            F.array(
                _element("text", tx.greeting("buyer_name"), SLIP_GREETING_BOX),
                _element("image", THANK_YOU_ASSET, SLIP_IMAGE_BOX),
                _element("text", F.coalesce("order_id", F.lit("")), SLIP_ORDER_ID_BOX),
                _element("qr", F.col("order_id"), SLIP_QR_BOX, when=F.col("order_id").isNotNull()),
                _element("line_table", F.concat(F.lit("order "), F.col("order_no").cast("string")), SLIP_TABLE_BOX),
                _element("text", F.col("note"), SLIP_NOTE_BOX, when=F.col("note").isNotNull()),
            ),
            lambda e: e.isNotNull(),
        ).alias("elements"),
    )
    return (
        picking.unionByName(slip)
        .select("batch_id", "page_seq", "section", F.posexplode("elements").alias("element_no", "e"))
        .select(
            "batch_id",
            F.col("page_seq").cast("int").alias("page_seq"),
            "section",
            (F.col("element_no") + 1).cast("int").alias("element_no"),
            "e.kind",
            "e.payload",
            "e.x0",
            "e.y0",
            "e.x1",
            "e.y1",
        )
    )


def _cells(rows: DataFrame, qty: str) -> DataFrame:
    """The three text cells of each table row, at the baseline of its first text line."""
    texts = {
        "title": F.array_join(tx.title_lines("product_name"), "\n"),
        "variation": F.array_join(tx.variation_values(F.coalesce("product_variation", F.lit("")), "sku"), "\n"),
        "qty": tx.qty_text(qty),
    }
    cells = [F.struct(F.lit(c).alias("cell"), F.coalesce(t, F.lit("")).alias("text"), F.lit(CELL_X[c]).alias("x")) for c, t in texts.items()]
    y = F.col("start") * F.lit(HALF_LINE) + F.col("table_y")
    return rows.select("batch_id", "page_seq", "slot", F.inline(F.array(*cells)), y.alias("y"))


def printed_table_cells(lines: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Every text cell of the table on every page of every print batch, with its place in points.

    Slot 0 holds the headers. ``visible`` is false for cells below the page's end, which
    long slips have. ``plan``, when given, is the batches' picking-page plan, already computed.
    """
    picks = kept(ex.picking_list(lines).drop("pick_rank"), "picking-list")
    plan = kept(_page_plan(picks) if plan is None else plan, "picking-plan")
    pages = kept(print_batch_pages(lines, plan), "pages")
    table_y = F.when(F.col("section") == "slip", F.lit(float(SLIP_TABLE_BOX[1]))).otherwise(F.lit(float(PICKING_TABLE_BOX[1])))

    headers = [F.struct(F.lit(c).alias("cell"), F.lit(t).alias("text"), F.lit(x).alias("x")) for c, (t, x) in HEADERS.items()]
    top = pages.select("batch_id", "page_seq", F.lit(0).alias("slot"), F.inline(F.array(*headers)), (table_y + HEADER_Y).alias("y"))

    picks = ex.with_starts(plan, ["batch_id", "page_no"], "slot").join(picks, ["batch_id", "inventory_sku"])
    picking = _cells(picks.withColumn("page_seq", F.col("page_no")).withColumn("table_y", F.lit(0.0)), "qty_total")
    slips = pages.where("section = 'slip'").select("batch_id", "order_no", "page_seq", table_y.alias("table_y"))
    slip = _cells(ex.placed_slip_lines(lines).join(slips, ex.ORDER_KEY).withColumnRenamed("line_seq", "slot"), "qty")
    return top.unionByName(picking).unionByName(slip).withColumn("visible", F.col("y") <= PAGE_HEIGHT)


def _sum_before(rows: DataFrame, by: str, order: str, value: str, first: DataFrame, chunk_rows: int = 4096) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the rows of the group ranked before, from bounded pieces.

    ``first`` holds a number per group to begin with, if any. It meets the few pieces, so the rows need no shuffle for it.
    """
    rows = rows.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_rows)))
    above = lambda w: F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chunks = rows.groupBy(by, "_chunk").agg(F.sum(value).alias(value)).select(by, "_chunk", above(Window.partitionBy(by).orderBy("_chunk")).alias("_earlier"))
    chunks = chunks.join(first.toDF(by, "_first"), by, "left").withColumn("_earlier", F.col("_earlier") + F.coalesce("_first", F.lit(0))).drop("_first")
    inside = rows.withColumn("_inside", above(Window.partitionBy(by, "_chunk").orderBy(order)))
    return inside.join(chunks, [by, "_chunk"]).withColumn("before", F.col("_inside") + F.col("_earlier")).drop("_chunk", "_inside", "_earlier")


def continued_packing_slips(lines: DataFrame) -> DataFrame:
    """Every paid line on a page of its order's slip: the first page while its table is visible, then further pages.

    A buyer's note covers the end of the first page's table. Further pages are filled
    like picking pages. Pages are numbered as printed: picking pages, then slip by slip.
    """
    order = Window.partitionBy(*ex.ORDER_KEY)
    # An order has a note when all its lines have one. Its text is not needed here.
    placed = ex.placed_slip_lines(lines.withColumn("noted", F.col("buyer_note").isNotNull()))
    last_text = F.when(F.bool_and("noted").over(order), ex.SLIP_NOTE_LAST).otherwise(ex.SLIP_CANVAS_LAST)
    placed = placed.select(*ex.ORDER_KEY, "row_idx", "line_seq", "height", "start", F.min("sku").over(order).alias("min_sku"), last_text.alias("last_text"))
    placed = kept(placed.withColumn("fits", F.col("start") + F.col("height") - 3 <= F.col("last_text")), "slip-lines")
    orders = ex.sequence_orders(placed.where("line_seq = 1").select(*ex.ORDER_KEY, "min_sku", F.col("row_idx").alias("first_row")))
    first = placed.where("fits").withColumn("slip_page", F.lit(1))

    rest = placed.where("not fits").drop("start").withColumn("_rank", F.row_number().over(Window.partitionBy(*ex.ORDER_KEY).orderBy("line_seq")))
    rest = paginate(rest, by=ex.ORDER_KEY, order="_rank", height="height", top=ex.TABLE_TOP, close=ex.PAGE_CLOSE)
    rest = kept(ex.with_starts(rest, [*ex.ORDER_KEY, "page_no"], "slot").withColumn("slip_page", F.col("page_no") + 1), "further-lines")
    on_pages = first.unionByName(rest.select(*first.columns))

    further = rest.groupBy(*ex.ORDER_KEY).agg(F.max("page_no").alias("further"))
    sized = kept(orders.select(*ex.ORDER_KEY, "seq").join(further, ex.ORDER_KEY, "left").withColumn("further", F.coalesce("further", F.lit(0))), "order-pages")
    picking = _batch_page_counts(picking_pages(picking_page_plan(lines)))
    numbered = _sum_before(sized, "batch_id", "seq", "further", first=picking)
    offset = F.col("seq") + F.col("before") - 1
    page_seq = (F.col("offset") + F.col("slip_page")).cast("int").alias("page_seq")
    return on_pages.join(numbered.select(*ex.ORDER_KEY, offset.alias("offset")), ex.ORDER_KEY).select(
        "batch_id", "row_idx", "order_no", F.col("line_seq").cast("int").alias("line_seq"), F.col("height").cast("int").alias("height"), page_seq, F.col("slip_page").cast("int").alias("slip_page"), "start"
    )


def print_date_labels(lines: DataFrame) -> DataFrame:
    """The picking-page date label of every batch, printed at its latest export time."""
    return ex.batch_as_of(lines).select("batch_id", tx.print_date_label("as_of").alias("label"))


def export_batch_summary(lines: DataFrame) -> DataFrame:
    """Per batch, the size of its print work."""
    distinct = ex.distinct_lines(lines)
    paid = ex.is_paid()
    rejected = paid & (
        ex.whole_order_no("order_no").isNull()
        | F.col("inventory_sku").isNull()
        | F.col("qty").isNull()
        | F.col("order_id").isNull()
    )
    sizes = distinct.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(paid, F.lit(1))).alias("n_paid"),
        F.count_distinct(F.when(paid, F.col("order_no"))).alias("n_orders"),
        F.count_distinct(F.when(paid, F.col("inventory_sku"))).alias("n_pick_rows"),
        F.count(F.when(rejected, F.lit(1))).alias("n_rejected_lines"),
    )
    pages = _batch_page_counts(picking_pages(picking_page_plan(lines)))
    return sizes.join(pages, "batch_id", "left").select(
        "batch_id",
        "n_lines",
        "n_paid",
        "n_orders",
        "n_pick_rows",
        F.coalesce("n_pick_pages", F.lit(0)).cast("int").alias("n_pick_pages"),
        F.col("n_orders").alias("n_slips"),
        "n_rejected_lines",
    )
