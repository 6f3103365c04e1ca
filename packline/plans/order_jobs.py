"""Order jobs: reports that follow orders through several of the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packline.operators import journeys as jn
from packline.plans.document_jobs import DETECT_DOCUMENTS_SQL, LEADING_ORDER_TOKEN_SQL, picking_anchor_tokens
from packline.plans.scan_jobs import SCAN_ACTIONS_SQL, scan_actions
from packline.sources.tables import read_table


def order_journey(spark: SparkSession, root: str) -> DataFrame:
    """How far every order has come: exported, registered, on picking lists, shipped, labelled."""
    lines, registry = (read_table(spark, root, name) for name in ("export_lines", "order_registry"))
    return jn.order_journey(lines, picking_anchor_tokens(spark, root), registry, scan_actions(spark, root))


def cancelled_orders_shipped(spark: SparkSession, root: str) -> DataFrame:
    """Shipping requests for orders that their newest export shows as fully cancelled."""
    lines, registry = (read_table(spark, root, name) for name in ("export_lines", "order_registry"))
    return jn.cancelled_orders_shipped(lines, registry, scan_actions(spark, root))


def failed_ship_requests(spark: SparkSession, root: str) -> DataFrame:
    """Orders still listed as paid after a station asked to ship them."""
    registry, listed = (read_table(spark, root, name) for name in ("order_registry", "listing_rows"))
    return jn.failed_ship_requests(scan_actions(spark, root), registry, listed)


def skus_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Inventory SKUs bought in the same order, to shelve them side by side."""
    return jn.skus_ordered_together(read_table(spark, root, "export_lines"))


# The queries of this module, by name.
QUERIES = ("order_journey", "cancelled_orders_shipped", "failed_ship_requests", "skus_ordered_together")


# --- reference SQL (DuckDB, over the landed tables as views) --------------------------

CANCELLED_ORDERS_SHIPPED_SQL = f"""
WITH newest AS (
  SELECT order_id, unnest(max({{'exported_at': exported_at, 'batch_id': batch_id}})) FROM export_lines WHERE order_id IS NOT NULL GROUP BY order_id),
cancelled AS (
  SELECT * FROM newest n WHERE NOT EXISTS (
    FROM export_lines l WHERE l.order_id = n.order_id AND l.batch_id = n.batch_id AND l.product_status IS DISTINCT FROM 'Cancelled')),
keys AS (SELECT DISTINCT row_key, regexp_replace(order_number, '^\\s+|\\s+$', '', 'g') AS order_id FROM order_registry),
actions AS ({SCAN_ACTIONS_SQL})
SELECT scan_id, order_id, station_id, ts, row_key, batch_id, exported_at, exported_at <= ts AS known_at_scan
FROM actions JOIN keys USING (row_key) JOIN cancelled USING (order_id) WHERE action = 'ship'
"""

FAILED_SHIP_REQUESTS_SQL = f"""
WITH asked AS (
  SELECT row_key, count(*) AS n_ship, max(ts) AS last_ship_at, arg_max(station_id, {{'t': ts, 'i': scan_id}}) AS station_id
  FROM ({SCAN_ACTIONS_SQL}) WHERE action = 'ship' GROUP BY row_key),
shown AS (
  SELECT row_key, max(captured_at) AS seen_at, arg_max(tab, {{'t': captured_at, 's': capture_seq}}) AS tab
  FROM listing_rows WHERE row_key IS NOT NULL GROUP BY row_key),
numbers AS (
  SELECT row_key, regexp_replace(arg_min(order_number, {{'t': first_seen_at, 'n': order_number}}), '^\\s+|\\s+$', '', 'g') AS order_number
  FROM order_registry GROUP BY row_key)
SELECT row_key, order_number, n_ship, last_ship_at, station_id, seen_at
FROM asked JOIN shown USING (row_key) LEFT JOIN numbers USING (row_key) WHERE seen_at > last_ship_at AND tab = 'PAID'
"""

ORDER_JOURNEY_SQL = f"""
WITH exported AS (
  SELECT order_id AS o, min(exported_at) AS exported_at FROM export_lines WHERE product_status = 'Paid' AND order_id <> '' GROUP BY o),
paper AS (
  SELECT token AS o, count(DISTINCT doc_id) AS n_documents FROM ({LEADING_ORDER_TOKEN_SQL})
  WHERE token <> '' AND doc_id IN (SELECT doc_id FROM ({DETECT_DOCUMENTS_SQL})) GROUP BY o),
keys AS (SELECT regexp_replace(order_number, '^\\s+|\\s+$', '', 'g') AS o, row_key, first_seen_at FROM order_registry),
registered AS (
  SELECT o, min(first_seen_at) AS registered_at, min(ts) FILTER (action = 'ship') AS ship_at, min(ts) FILTER (action = 'print') AS print_at
  FROM keys LEFT JOIN ({SCAN_ACTIONS_SQL}) USING (row_key) WHERE o <> '' GROUP BY o)
SELECT o AS order_number, exported_at, coalesce(n_documents, 0) AS n_documents, registered_at, ship_at, print_at
FROM exported FULL JOIN paper USING (o) FULL JOIN registered USING (o)
"""

SKUS_ORDERED_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT order_id, inventory_sku AS sku FROM export_lines WHERE product_status = 'Paid' AND order_id <> '' AND inventory_sku <> ''),
single AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS n_both FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL)
SELECT sku_a, sku_b, n_both, a.n AS n_a, b.n AS n_b, n_both * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.sku = sku_a JOIN single b ON b.sku = sku_b
"""
