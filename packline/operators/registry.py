"""The first-seen order registry and the order-listing captures that feed it.

The registry is append-only: a key, once stored, is never updated or deleted.
New rows come from listing captures, reduced to the earliest capture per key
and inserted only when the key is absent (an anti-join), which makes every
insert safe to replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import text as tx

PAID_TAB = "PAID"
STORE_RULES = (("North Pier Store", "North Pier"),)
DEFAULT_STORE = "Harbor"
REGISTRY_COLUMNS = ["row_key", "order_number", "first_seen_at", "store"]

# White space inside listing cells, including the no-break space.
_CELL_WS = r"[\s\u00a0]+"


# --- saved listing pages --------------------------------------------------------


def _cell_text(cell) -> F.Column:
    """Visible text of a table cell: comments and tags removed, entities decoded,
    white-space runs collapsed and trimmed."""
    t = F.regexp_replace(cell, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?s)<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        t = F.replace(t, F.lit(entity), F.lit(char))
    t = F.regexp_replace(t, _CELL_WS, " ")
    return F.regexp_replace(t, r"^ | $", "")


def extract_listing_rows(pages: DataFrame) -> DataFrame:
    """Every complete table-body row of every saved listing page: its key and text.

    Rows are taken from inside ``<tbody>`` elements, in document order, after
    HTML comments are removed; a row cut off by a truncated page is left out. The row text joins the non-empty cell
    texts with newlines.
    """
    visible = F.regexp_replace(F.col("html"), r"(?s)<!--.*?-->", "")
    bodies = F.regexp_extract_all(visible, F.lit(r"(?s)<tbody\b[^>]*>(.*?)(?:</tbody>|$)"), 1)
    rows = F.flatten(F.transform(bodies, lambda b: F.regexp_extract_all(b, F.lit(r"(?s)<tr\b[^>]*>.*?</tr>"), 0)))
    exploded = pages.filter(F.col("html").isNotNull()).select(
        "snapshot_id", "captured_at", "tab", F.posexplode(rows).alias("_pos", "_tr")
    )
    open_tag = F.regexp_extract("_tr", r"^<tr\b[^>]*>", 0)
    key = F.when(
        open_tag.rlike(r"data-row-key\s*="),
        F.concat(*(F.regexp_extract(open_tag, rf"data-row-key\s*=\s*{value}", 1) for value in ('"([^"]*)"', "'([^']*)'", "([^\"'\\s>]+)"))),
    )
    cells = F.regexp_extract_all(F.col("_tr"), F.lit(r"(?s)<td\b[^>]*>(.*?)</td>"), 1)
    texts = F.filter(F.transform(cells, _cell_text), lambda c: c != "")
    return exploded.select(
        "snapshot_id",
        (F.col("_pos") + 1).cast("int").alias("row_pos"),
        key.alias("row_key"),
        F.array_join(texts, "\n").alias("row_text"),
        "captured_at",
        "tab",
    )


def listing_page_rejects(pages: DataFrame) -> DataFrame:
    """Saved pages that yield no complete row (null, truncated early or empty)."""
    parsed = extract_listing_rows(pages).select("snapshot_id").distinct()
    return pages.join(parsed, "snapshot_id", "left_anti").select(
        "snapshot_id", F.when(F.col("html").isNull(), "null_html").otherwise("no_rows").alias("reason")
    )


# --- captured rows ----------------------------------------------------------------


def store_label(row_text, rules=STORE_RULES, default: str = DEFAULT_STORE) -> F.Column:
    """The label of the first rule whose marker the text contains, else the default."""
    expr = None
    for marker, label in rules:
        cond = F.coalesce(F.col(row_text).contains(marker) if isinstance(row_text, str) else row_text.contains(marker), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def parse_listing_rows(rows: DataFrame) -> DataFrame:
    """Order number (first line of the row text, untrimmed) of every captured row."""
    return rows.select("capture_seq", "row_key", tx.first_line("row_text").alias("order_number"), "captured_at", "tab")


def tag_store(rows: DataFrame, rules=STORE_RULES, default: str = DEFAULT_STORE) -> DataFrame:
    """Store label of every captured row."""
    return rows.select("capture_seq", store_label("row_text", rules, default).alias("store"))


def first_seen_orders(rows: DataFrame, tab: str = PAID_TAB, order_cols=("captured_at", "capture_seq")) -> DataFrame:
    """One candidate per listing key: the earliest capture of a paid row wins."""
    paid = rows.filter((F.col("tab") == tab) & F.col("row_key").isNotNull())
    first = F.min_by(F.struct("row_text", "captured_at"), F.struct(*order_cols))
    return (
        paid.groupBy("row_key")
        .agg(first.alias("f"))
        .select(
            "row_key",
            tx.first_line("f.row_text").alias("order_number"),
            F.col("f.captured_at").alias("first_seen_at"),
            store_label(F.col("f.row_text")).alias("store"),
        )
    )


def new_orders(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Candidates whose key the registry does not hold yet."""
    return candidates.join(registry.select("row_key"), "row_key", "left_anti").select(*REGISTRY_COLUMNS)


def registry_with_new(registry: DataFrame, added: DataFrame) -> DataFrame:
    """The registry after an insert: old rows unchanged, new rows flagged."""
    return registry.select(*REGISTRY_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        added.select(*REGISTRY_COLUMNS, F.lit(True).alias("is_new"))
    )


def saved_page_candidates(pages: DataFrame, tab: str = PAID_TAB) -> DataFrame:
    """First-seen candidates from saved listing pages of one tab."""
    rows = extract_listing_rows(pages.filter(F.col("tab") == tab)).filter(F.col("row_key").isNotNull())
    return first_seen_orders(rows, tab=tab, order_cols=("captured_at", "snapshot_id", "row_pos"))


def repaired_registry(registry: DataFrame) -> DataFrame:
    """One row per key: its first row, with the order number stripped so that scans find it, and ``n_rows`` it had."""
    first = F.min(F.struct("first_seen_at", "order_number", "store"))
    keys = registry.groupBy("row_key").agg(first.alias("f"), F.count(F.lit(1)).alias("n_rows"))
    return keys.select("row_key", tx.strip_ws("f.order_number").alias("order_number"), "f.first_seen_at", "f.store", "n_rows")


# --- registry checks and reports ------------------------------------------------------


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Keys stored more than once and order numbers held by several keys."""
    keys = (
        registry.groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("key").alias("kind"), F.col("row_key").alias("value"), "n")
    )
    numbers = (
        registry.select(tx.strip_ws("order_number").alias("value"), "row_key")
        .groupBy("value")
        .agg(F.count_distinct("row_key").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("number").alias("kind"), "value", "n")
    )
    return keys.unionByName(numbers)


def registered_numbers(registry: DataFrame) -> DataFrame:
    """Distinct registry order numbers without surrounding white space."""
    return registry.select(tx.strip_ws("order_number").alias("number")).distinct()


def registry_daily_intake(registry: DataFrame) -> DataFrame:
    """Orders first seen per UTC day and store."""
    return (
        registry.groupBy(tx.utc_date("first_seen_at").alias("day"), "store")
        .agg(F.count_distinct("row_key").alias("n_keys"), F.count(F.lit(1)).alias("n_rows"))
    )


def registry_as_of(registry: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One key per order number among rows first seen by ``as_of``: the earliest."""
    seen = registry.filter(F.col("first_seen_at") <= F.lit(as_of))
    first = F.min_by(F.struct("row_key", "first_seen_at", "store"), F.struct("first_seen_at", "row_key"))
    return seen.groupBy("order_number").agg(first.alias("f"), F.count_distinct("row_key").alias("n_keys")).select(
        "order_number", "f.row_key", "f.first_seen_at", "f.store", "n_keys"
    )


def earliest_per_number(registry: DataFrame) -> DataFrame:
    """Per order number as stored: the earliest row by (first_seen_at, row_key).

    An order scanned at ``ts`` is found exactly when this row's first_seen_at is
    at most ``ts``, and then this row's key is the one it resolves to; so lookups
    join a table with one row per number and never fan out.
    """
    first = F.min_by(F.struct("first_seen_at", "row_key"), F.struct("first_seen_at", "row_key"))
    return registry.groupBy("order_number").agg(first.alias("f")).select(
        "order_number", F.col("f.first_seen_at").alias("reg_first_seen_at"), F.col("f.row_key").alias("reg_row_key")
    )


def first_rows_per_key(registry: DataFrame) -> DataFrame:
    """Per key, its earliest row (ties by order number)."""
    first = F.min_by(F.struct("first_seen_at", "order_number", "store"), F.struct("first_seen_at", "order_number"))
    return registry.groupBy("row_key").agg(first.alias("f")).select(
        "row_key", "f.order_number", "f.store", "f.first_seen_at"
    )
