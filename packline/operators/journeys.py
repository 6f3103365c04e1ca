"""Orders followed across the shop's tables: exports, documents, registry and scan stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import text as tx
from packline.operators import exports as ex

CANCELLED = "Cancelled"


def registered_keys(registry: DataFrame) -> DataFrame:
    """``(row_key, order_number, registered_at)``: each key with each stripped number it has, and when it was first seen."""
    number = tx.strip_ws("order_number").alias("order_number")
    return registry.groupBy("row_key", number).agg(F.min("first_seen_at").alias("registered_at"))


def order_journey(lines: DataFrame, printed: DataFrame, registry: DataFrame, actions: DataFrame) -> DataFrame:
    """Per order number, when it was exported as paid, registered, shipped and its label printed, and on how many documents.

    ``printed`` has the ``token`` and ``doc_id`` of every order number on a picking list. Every
    source becomes rows of one shape, so that a single aggregate merges them; only the
    stations' actions, which know keys and not numbers, are joined with the registry first.
    """
    first = lambda action: F.min(F.when(F.col("action") == action, F.col("ts"))).alias(f"{action}_at")
    asked = actions.groupBy("row_key").agg(first("ship"), first("print"))
    registered = registered_keys(registry).join(asked, "row_key", "left").drop("row_key")
    exported = lines.where(F.col("product_status") == ex.PAID).select(F.col("order_id").alias("order_number"), "exported_at")
    on_paper = printed.select(F.col("token").alias("order_number"), "doc_id").distinct()
    steps = registered.unionByName(exported, allowMissingColumns=True).unionByName(on_paper, allowMissingColumns=True)
    return steps.where("order_number <> ''").groupBy("order_number").agg(
        F.min("exported_at").alias("exported_at"),
        F.count("doc_id").alias("n_documents"),
        *(F.min(c).alias(c) for c in ("registered_at", "ship_at", "print_at")),
    )


def cancelled_orders(lines: DataFrame) -> DataFrame:
    """``(order_id, batch_id, exported_at)`` of orders whose every line in their newest export is cancelled."""
    cancelled = F.coalesce(F.col("product_status") == CANCELLED, F.lit(False))
    per_batch = lines.where(F.col("order_id").isNotNull()).groupBy("order_id", "batch_id").agg(F.max("exported_at").alias("exported_at"), F.bool_and(cancelled).alias("cancelled"))
    newest = per_batch.groupBy("order_id").agg(F.max(F.struct("exported_at", "batch_id", "cancelled")).alias("n"))
    return newest.where("n.cancelled").select("order_id", "n.batch_id", "n.exported_at")


def cancelled_orders_shipped(lines: DataFrame, registry: DataFrame, actions: DataFrame) -> DataFrame:
    """Every shipping request for a cancelled order, and whether its export was there before the request."""
    keys = registered_keys(registry).select("row_key", F.col("order_number").alias("order_id"))
    asked = actions.where("action = 'ship'").select("scan_id", "station_id", "ts", "row_key")
    return asked.join(cancelled_orders(lines).join(keys, "order_id"), "row_key").select(
        "scan_id", "order_id", "station_id", "ts", "row_key", "batch_id", "exported_at", (F.col("exported_at") <= F.col("ts")).alias("known_at_scan")
    )


def failed_ship_requests(actions: DataFrame, registry: DataFrame, listing_rows: DataFrame, paid_tab: str = "PAID") -> DataFrame:
    """Orders that the shop's listing still shows as paid after the last request to ship them."""
    asked = actions.where("action = 'ship'").groupBy("row_key").agg(F.count("*").alias("n_ship"), F.max(F.struct("ts", "scan_id", "station_id")).alias("last"))
    shown = listing_rows.where(F.col("row_key").isNotNull()).groupBy("row_key").agg(F.max(F.struct("captured_at", "capture_seq", "tab")).alias("seen"))
    numbers = registry.groupBy("row_key").agg(F.min(F.struct("first_seen_at", "order_number")).alias("r"))
    failed = asked.join(shown, "row_key").where((F.col("seen.captured_at") > F.col("last.ts")) & (F.col("seen.tab") == paid_tab))
    return failed.join(numbers, "row_key", "left").select(
        "row_key", tx.strip_ws("r.order_number").alias("order_number"), "n_ship", F.col("last.ts").alias("last_ship_at"), "last.station_id", F.col("seen.captured_at").alias("seen_at")
    )


def skus_ordered_together(lines: DataFrame) -> DataFrame:
    """Pairs of inventory SKUs that share an order, and how much more often than by chance they do.

    Each order pairs its own few SKUs in a sorted list, so a SKU that many orders hold
    never meets all of them.
    """
    held = lines.where((F.col("product_status") == ex.PAID) & (F.col("order_id") != "") & (F.col("inventory_sku") != ""))
    orders = held.groupBy("order_id").agg(F.array_sort(F.collect_set("inventory_sku")).alias("skus"))
    single = orders.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("n"))
    later = F.posexplode("skus").alias("at", "sku_a")
    pairs = orders.select("skus", later).select("sku_a", F.explode(F.expr("slice(skus, at + 2, size(skus))")).alias("sku_b"))
    both = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("n_both"))
    total = orders.agg(F.count("*").alias("total")).first()[0]
    named = lambda c: single.select(F.col("sku").alias(f"sku_{c}"), F.col("n").alias(f"n_{c}"))
    lift = F.col("n_both") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.join(named("a"), "sku_a").join(named("b"), "sku_b").select("sku_a", "sku_b", "n_both", "n_a", "n_b", lift.alias("lift"))
