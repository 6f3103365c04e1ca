"""Downloaded documents: file selection, picking-list detection and page layouts.

Layout pages arrive as extracted JSON (page -> blocks -> lines -> spans). They
are parsed with a declared schema by ``from_json`` and flattened to one row per
block. Order numbers on a picking list are the text blocks printed right after
an image (the barcode); the block before a page's first block is the last
block of the previous parsed page, so anchors are found per page with a window
over the page's blocks plus per-page summaries that carry the last block of
each page to the next one, themselves chained in runs of pages. No window or
group ever spans a whole document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packline.functions import text as tx
from packline.sources.sinks import kept

PICKING_MARKERS = ("Picking List", "Print Date", "Operator", "Total Product")

# A6 page size in points; pages of other sizes are fitted into it.
A6_WIDTH = 298.0
A6_HEIGHT = 420.0

# Offsets of the overlay marks from an order number's box, in points.
QR_OFFSETS = (60.0, -4.0, 90.0, 2.0)
ICON_OFFSETS = (90.0, 0.0, 100.0, 0.0)

SPAN = T.StructType([T.StructField("text", T.StringType()), T.StructField("bbox", T.ArrayType(T.DoubleType()))])
LINE = T.StructType([T.StructField("spans", T.ArrayType(SPAN))])
BLOCK = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("type", T.LongType()),
        T.StructField("image", T.StringType()),
        T.StructField("lines", T.ArrayType(LINE)),
    ]
)
LAYOUT = T.StructType(
    [
        T.StructField("width", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("blocks", T.ArrayType(BLOCK)),
    ]
)

PAGE_KEY = ["doc_id", "page_no"]
BLOCK_KEY = ["doc_id", "page_no", "block_no"]


# --- download folders ---------------------------------------------------------


def is_recent(suffix: str, as_of: dt.datetime, max_age_seconds: int) -> Column:
    """Whether a file's name ends with ``suffix`` (case-sensitive) and its age is at most the limit."""
    oldest = F.lit(as_of) - F.make_dt_interval(secs=F.lit(max_age_seconds))
    return F.col("path").endswith(suffix) & (F.col("modified_at") >= oldest)


def recent_files(files: DataFrame, suffix: str, as_of: dt.datetime, max_age_seconds: int) -> DataFrame:
    """Files whose name ends with ``suffix`` (case-sensitive) and whose age is at most the limit."""
    return files.filter(is_recent(suffix, as_of, max_age_seconds)).select("path", "source_id", "modified_at")


def latest_export(files: DataFrame, suffix: str = ".xlsx", by: str = "source_id") -> DataFrame:
    """Per folder, the candidate with the greatest modification time, ties by greatest path."""
    newest = F.max_by(F.struct("path", "modified_at"), F.struct("modified_at", "path"))
    return (
        files.filter(F.col("path").endswith(suffix))
        .groupBy(by)
        .agg(newest.alias("f"))
        .select(by, "f.path", "f.modified_at")
    )


# --- page texts ---------------------------------------------------------------


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (doc_id, page_no); repeated pages are copies."""
    return pages.dropDuplicates(PAGE_KEY)


def detect_documents(pages: DataFrame, markers: tuple[str, ...] = PICKING_MARKERS) -> DataFrame:
    """Documents whose page 0 contains every marker, with their page count."""
    has_all = F.lit(True)
    for m in markers:
        has_all = has_all & F.col("text").contains(m)
    # The texts stay where they are read; only whether they hold the markers is shuffled.
    first = (F.col("page_no") == 0) & F.coalesce(has_all, F.lit(False))
    stats = distinct_pages(pages.select(*PAGE_KEY, first.alias("_marked"))).groupBy("doc_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_pages"), F.bool_or("_marked").alias("_detected")
    )
    return stats.filter("_detected").select("doc_id", "n_pages")


def detected_doc_ids(pages: DataFrame, markers: tuple[str, ...] = PICKING_MARKERS) -> DataFrame:
    """Ids of the documents recognised as picking lists, read from page 0 only."""
    has_all = F.lit(True)
    for m in markers:
        has_all = has_all & F.col("text").contains(m)
    return pages.filter((F.col("page_no") == 0) & has_all).select("doc_id").distinct()


def document_stats(pages: DataFrame) -> DataFrame:
    """Per document: page count and the page texts concatenated in page order."""
    pages = pages.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("page_no", "text"))).alias("_pages"))
    agg = pages.withColumn("n_pages", F.size("_pages"))
    full = F.array_join(F.transform("_pages", lambda p: F.coalesce(p["text"], F.lit(""))), "")
    return agg.select("doc_id", "n_pages", full.alias("full_text")).withColumn(
        "chars", F.length("full_text").cast("long")
    )


# --- layouts ------------------------------------------------------------------


def parse_layout_pages(layout_pages: DataFrame) -> DataFrame:
    """Every page's parsed layout, or the reason to reject it.

    The text is read as a list of one layout with another field after it, which is only
    reached if the layout is whole and nothing else follows. An ``image`` key makes a block an image
    even if its value is null, so nulls are read as empty texts. Exploding a one-element
    array keeps the optimizer from repeating the parse in what uses it.
    """
    text = F.regexp_replace("layout_json", r'"image"\s*:\s*null', '"image":""')
    field = T.StructType([T.StructField("layouts", T.ArrayType(LAYOUT)), T.StructField("whole", T.BooleanType())])
    read = F.from_json(F.concat(F.lit('{"layouts":['), text, F.lit('],"whole":true}')), field)
    parsed = layout_pages.select(*PAGE_KEY, F.col("layout_json").isNull().alias("_missing"), F.explode_outer(F.array(read)).alias("_read"))
    layout = F.when(F.col("_read.whole") & (F.size("_read.layouts") == 1), F.get("_read.layouts", F.lit(0)))
    reason = F.when(F.col("_missing"), F.lit("null_layout")).when(layout["blocks"].isNull(), F.lit("unparseable_or_no_blocks"))
    return parsed.select(*PAGE_KEY, layout.alias("layout"), reason.alias("reject_reason"))


def layout_rejects(layout_pages: DataFrame) -> DataFrame:
    """Pages that do not parse or have no blocks array, with the reason; copies of a page count once."""
    rejected = parse_layout_pages(layout_pages).filter(F.col("reject_reason").isNotNull())
    return distinct_pages(rejected.select(*PAGE_KEY, F.col("reject_reason").alias("reason")))


def _parsed(layout_pages: DataFrame) -> DataFrame:
    return parse_layout_pages(layout_pages).filter(F.col("reject_reason").isNull())


def layout_block_rows(layout_pages: DataFrame, keep: bool = False) -> DataFrame:
    """One row per block of every parsed page, with all of the block's span texts.

    The layout JSON (images included) is parsed once; the block rows, which no
    longer carry image data, are then hash-partitioned by page, where copies of
    a page count once. The page windows and aggregates that follow need no further
    shuffle. Steps that use different columns of them do not share that exchange, so
    each parses the pages again; with ``keep`` they read parsed pages, written once to the work folder.
    """
    pages = _parsed(layout_pages)
    if keep:
        # Whether a block is an image matters, its data does not.
        marked = F.transform("layout.blocks", lambda b: b.withField("image", F.when(b["image"].isNotNull(), F.lit(""))))
        pages = kept(pages.select(*PAGE_KEY, F.col("layout").withField("blocks", marked).alias("layout")), "parsed-layouts")
    blocks = pages.select(
        *PAGE_KEY,
        F.col("layout.width").alias("width"),
        F.col("layout.height").alias("height"),
        F.posexplode("layout.blocks").alias("block_no", "b"),
    )
    span = F.get(F.get(F.col("b.lines"), 0)["spans"], 0)
    bbox = span["bbox"]
    spans = F.flatten(F.filter(F.transform("b.lines", lambda ln: ln["spans"]["text"]), lambda texts: texts.isNotNull()))
    rows = blocks.select(
        *PAGE_KEY,
        F.col("block_no").cast("int").alias("block_no"),
        F.col("b.image").isNotNull().alias("is_image"),
        span["text"].alias("text"),
        F.get(bbox, 0).alias("x0"),
        F.get(bbox, 1).alias("y0"),
        F.get(bbox, 2).alias("x1"),
        F.get(bbox, 3).alias("y1"),
        "width",
        "height",
        spans.alias("span_texts"),
    )
    return rows.repartition(*PAGE_KEY).dropDuplicates(BLOCK_KEY)


BLOCK_COLUMNS = ["doc_id", "page_no", "block_no", "is_image", "text", "x0", "y0", "x1", "y1", "width", "height"]


def read_layout_blocks(layout_pages: DataFrame) -> DataFrame:
    """One row per block of every parsed page, in reading order, with its first span."""
    return layout_block_rows(layout_pages).select(*BLOCK_COLUMNS)


def span_texts(block_rows: DataFrame) -> DataFrame:
    """Every span text of the blocks, one row per span (from :func:`layout_block_rows`)."""
    return block_rows.select(*BLOCK_KEY, F.posexplode("span_texts").alias("span_no", "text")).filter(
        F.col("text").isNotNull()
    )


def _fit_scale(width, height):
    return F.least(F.lit(A6_WIDTH) / width, F.lit(A6_HEIGHT) / height)


def scale_x(x, width, height) -> F.Column:
    """An x coordinate after the page is fitted to A6, centred."""
    s = _fit_scale(width, height)
    return (F.lit(A6_WIDTH) - width * s) / 2 + x * s


def scale_y(y, width, height) -> F.Column:
    """A y coordinate after the page is fitted to A6, centred."""
    s = _fit_scale(width, height)
    return (F.lit(A6_HEIGHT) - height * s) / 2 + y * s


def with_scaled_box(blocks: DataFrame) -> DataFrame:
    """Adds the block's first-span box in A6 coordinates: sx0, sy0, sx1, sy1."""
    w, h = F.col("width"), F.col("height")
    return blocks.select(
        "*",
        scale_x(F.col("x0"), w, h).alias("sx0"),
        scale_y(F.col("y0"), w, h).alias("sy0"),
        scale_x(F.col("x1"), w, h).alias("sx1"),
        scale_y(F.col("y1"), w, h).alias("sy1"),
    )


def scale_boxes(blocks: DataFrame) -> DataFrame:
    """Non-image blocks that have a box, with the box in A6 coordinates."""
    boxed = blocks.filter(~F.col("is_image") & F.col("x0").isNotNull())
    return with_scaled_box(boxed).select(*BLOCK_KEY, "sx0", "sy0", "sx1", "sy1")


PAGE_CHUNK = 4096


def _previous_page_last_image(blocks: DataFrame, page_chunk: int | None = None) -> DataFrame:
    """Per (doc_id, page_no): whether the last block of the document's previous
    parsed page is an image (null on its first page).

    Pages are summarised to one row each; a window over each run of
    ``page_chunk`` page numbers finds the previous page inside the run, and the
    first page of a run takes the last page of the document's previous
    non-empty run from one summary row per run.
    """
    page_chunk = page_chunk or PAGE_CHUNK
    pages = blocks.groupBy(*PAGE_KEY).agg(F.max_by("is_image", "block_no").alias("_last_is_image"))
    pages = pages.withColumn("_run", F.floor(F.col("page_no") / F.lit(page_chunk)).cast("long"))
    in_run = Window.partitionBy("doc_id", "_run").orderBy("page_no")
    runs = pages.groupBy("doc_id", "_run").agg(F.max_by("_last_is_image", "page_no").alias("_run_last"))
    runs = runs.select("doc_id", "_run", F.lag("_run_last").over(Window.partitionBy("doc_id").orderBy("_run")).alias("_prev_run_last"))
    pages = pages.join(runs, ["doc_id", "_run"], "left")
    prev = F.when(F.lag("page_no").over(in_run).isNull(), F.col("_prev_run_last")).otherwise(F.lag("_last_is_image").over(in_run))
    return pages.select(*PAGE_KEY, prev.alias("_prev_page_image"))


def anchor_blocks(blocks: DataFrame) -> DataFrame:
    """Non-image blocks whose previous block, across page breaks, is an image.

    Inside a page the previous block comes from a window over the page; for a
    page's first block it is the last block of the document's previous parsed
    page (:func:`_previous_page_last_image`). Adds ``crosses_page``: the image
    is the last block of an earlier page.
    """
    in_page = Window.partitionBy(*PAGE_KEY).orderBy("block_no")
    carried = _previous_page_last_image(blocks)
    with_prev = blocks.withColumn("_prev_in_page", F.lag("is_image").over(in_page)).join(carried, PAGE_KEY, "left")
    first = F.col("block_no") == 0
    prev_image = F.when(first, F.col("_prev_page_image")).otherwise(F.col("_prev_in_page"))
    anchors = with_prev.filter(~F.col("is_image") & F.coalesce(prev_image, F.lit(False)))
    return anchors.withColumn("crosses_page", first).drop("_prev_in_page", "_prev_page_image")


def anchor_tokens(anchors: DataFrame) -> DataFrame:
    """Adds ``token``: the order number read from the anchor text, null when none."""
    return anchors.withColumn("token", tx.leading_order_token("text"))


def token_occurrences(tokens: DataFrame, spans: DataFrame) -> DataFrame:
    """Per (doc_id, token): non-overlapping occurrences over the document's span texts.

    A token is a run of word characters, so each occurrence lies inside one
    maximal word-character run of a span. Words are cut into their substrings
    of the lengths the document's tokens have and equi-joined with the tokens;
    only the (span, token) pairs that share such a substring are counted. No
    step pairs every token with every span of a document.
    """
    doc_tokens = tokens.select("doc_id", "token").filter(F.col("token").isNotNull()).distinct()
    lengths = doc_tokens.select("doc_id", F.length("token").alias("_len")).distinct()
    words = spans.select(
        *BLOCK_KEY, "span_no", F.posexplode(F.regexp_extract_all("text", F.lit(r"([\p{L}\p{N}_]+)"), 1)).alias("_w_no", "_word")
    )
    cut = words.join(lengths, "doc_id").filter(F.length("_word") >= F.col("_len"))
    pieces = cut.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.length("_word") - F.col("_len") + 1)).alias("_pos"),
    ).select(*BLOCK_KEY, "span_no", "_w_no", "_word", F.substring("_word", F.col("_pos"), F.col("_len")).alias("token"))
    hits = pieces.join(doc_tokens, ["doc_id", "token"]).dropDuplicates(BLOCK_KEY + ["span_no", "_w_no", "token"])
    counted = hits.select("doc_id", "token", tx.count_occurrences(F.col("_word"), F.col("token")).alias("_n"))
    totals = counted.groupBy("doc_id", "token").agg(F.sum("_n").cast("int").alias("occurrences"))
    return doc_tokens.join(totals, ["doc_id", "token"], "left").select(
        "doc_id", "token", F.coalesce("occurrences", F.lit(0)).alias("occurrences")
    )


def flag_repeated_orders(anchors_with_tokens: DataFrame, spans: DataFrame, match: str = "substring") -> DataFrame:
    """Anchors with a token, its occurrence count in the document and a repeat flag.

    ``match='substring'`` counts occurrences in every span text; ``match='exact'``
    counts the anchors of the document that carry the same token.
    """
    with_token = anchors_with_tokens.filter(F.col("token").isNotNull())
    if match == "exact":
        counts = with_token.groupBy("doc_id", "token").agg(F.count(F.lit(1)).cast("int").alias("occurrences"))
    elif match == "substring":
        counts = token_occurrences(with_token, spans)
    else:
        raise ValueError(f"match must be 'substring' or 'exact', not {match!r}")
    return with_token.join(counts, ["doc_id", "token"]).withColumn("repeated", F.col("occurrences") > 1)


def overlay_elements(flagged: DataFrame) -> DataFrame:
    """QR mark beside every order number and a multi-package icon for repeated ones.

    ``flagged`` holds anchors with token, repeat flag and A6 box (sx0..sy1).
    """
    qx0, qy0, qx1, qy1 = QR_OFFSETS
    ix0, iy0, ix1, iy1 = ICON_OFFSETS
    qr = F.struct(
        F.lit("qr").alias("kind"),
        F.col("token").alias("payload"),
        (F.col("sx0") + qx0).alias("bx0"),
        (F.col("sy0") + qy0).alias("by0"),
        (F.col("sx0") + qx1).alias("bx1"),
        (F.col("sy1") + qy1).alias("by1"),
    )
    icon = F.struct(
        F.lit("icon").alias("kind"),
        F.lit(None).cast("string").alias("payload"),
        (F.col("sx0") + ix0).alias("bx0"),
        (F.col("sy0") + iy0).alias("by0"),
        (F.col("sx0") + ix1).alias("bx1"),
        (F.col("sy1") + iy1).alias("by1"),
    )
    marks = F.filter(F.array(qr, F.when(F.col("repeated"), icon)), lambda m: m.isNotNull())
    return flagged.select(*BLOCK_KEY, F.inline(marks)).select(
        *BLOCK_KEY, "kind", "payload", "bx0", "by0", "bx1", "by1"
    )


def document_overlays(layout_pages: DataFrame, doc_ids: DataFrame | None = None, keep: bool = False) -> DataFrame:
    """The overlay marks of every (or every listed) document, from its layout pages.

    With ``keep``, parsed pages and order numbers are written to the work folder, so that each is computed once.
    """
    if doc_ids is not None:
        layout_pages = layout_pages.join(doc_ids, "doc_id", "left_semi")
    rows = layout_block_rows(layout_pages, keep)
    anchors = anchor_tokens(anchor_blocks(with_scaled_box(rows.select(*BLOCK_COLUMNS))))
    if keep:
        anchors = kept(anchors.select(*BLOCK_KEY, "token", "sx0", "sy0", "sx1", "sy1"), "order-numbers")
    flagged = flag_repeated_orders(anchors, span_texts(rows))
    return overlay_elements(flagged)
