"""Registry jobs: listing captures to first-seen orders, inserts and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.operators import exports as ex
from packline.operators import registry as rg
from packline.operators import scans as sc
from packline.session import table_path, work_path
from packline.sources.sinks import RegistryTable, write_and_read
from packline.sources.tables import read_table

UTC = dt.timezone.utc
REGISTRY_AS_OF = dt.datetime(2026, 5, 1, tzinfo=UTC)


def registry_table(spark: SparkSession, root: str, path: str | None = None) -> RegistryTable:
    """The registry seeded by the landed ``order_registry`` table, appending under ``path``."""
    return RegistryTable(spark, path or work_path(spark, "order_registry"), (table_path(root, "order_registry"),))


def extract_listing_rows(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Rows of every saved listing page; pages without rows are counted as rejects."""
    pages = read_table(spark, root, "listing_pages")
    write_and_read(spark, rg.listing_page_rejects(pages), rejects_out, "listing_page_rejects", [])
    return rg.extract_listing_rows(pages)


def parse_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order number and capture time of every captured row."""
    return rg.parse_listing_rows(read_table(spark, root, "listing_rows"))


def tag_store(spark: SparkSession, root: str) -> DataFrame:
    """Store label of every captured row."""
    return rg.tag_store(read_table(spark, root, "listing_rows"))


def first_seen_orders(spark: SparkSession, root: str) -> DataFrame:
    """One first-seen candidate per listing key."""
    return rg.first_seen_orders(read_table(spark, root, "listing_rows"))


def insert_new_orders(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """Append first-seen candidates whose key is not registered; return the rows appended."""
    registry = registry_table(spark, root, registry_path)
    candidates = rg.first_seen_orders(read_table(spark, root, "listing_rows"))
    return registry.append(rg.new_orders(candidates, registry.read()))


def refresh_order_registry(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """The whole registry job: insert new keys, return the registry after the write."""
    registry = registry_table(spark, root, registry_path)
    before = registry.read()
    candidates = rg.first_seen_orders(read_table(spark, root, "listing_rows"))
    added = registry.append(rg.new_orders(candidates, before))
    return rg.registry_with_new(before, added)


def registry_from_saved_pages(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """Registry intake from saved paid-tab listing pages; returns the rows appended."""
    registry = registry_table(spark, root, registry_path)
    candidates = rg.saved_page_candidates(read_table(spark, root, "listing_pages"))
    return registry.append(rg.new_orders(candidates, registry.read()))


def repair_order_registry(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """Rewrite the registry with one clean row per key, in one step; return its rows with how many each key had."""
    registry = registry_table(spark, root, registry_path)
    repaired = rg.repaired_registry(registry.read())
    registry.rewrite(repaired)
    return repaired


def idle_registry_refresh(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """Insert the paid orders that wait whenever a station has been idle; return them with the refresh that did it.

    Every idle signal is a refresh, which sees the listing rows captured by then. An order
    is thus inserted by the first signal at or after its first capture.
    """
    registry = registry_table(spark, root, registry_path)
    signals = sc.idle_refreshes(sc.distinct_scans(read_table(spark, root, "scan_events")))
    waiting = rg.new_orders(rg.first_seen_orders(read_table(spark, root, "listing_rows")), registry.read())
    inserted = sc.first_at_or_after(waiting, "first_seen_at", signals.withColumnRenamed("signal_at", "inserted_at"), "inserted_at")
    # The log is written first: what the registry gets is read from it, and a rerun finds those keys registered.
    log = write_and_read(spark, inserted.where(F.col("inserted_at").isNotNull()), None, "registry_refreshes", [])
    registry.append(log)
    return log


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys stored twice and order numbers held by several keys."""
    return rg.registry_conflicts(read_table(spark, root, "order_registry"))


def export_orders_not_registered(spark: SparkSession, root: str) -> DataFrame:
    """Paid export order IDs the registry never saw."""
    lines = read_table(spark, root, "export_lines")
    paid = lines.filter((F.col("product_status") == ex.PAID) & F.col("order_id").isNotNull())
    orders = paid.groupBy("order_id").agg(
        F.count_distinct("batch_id").cast("int").alias("n_batches"), F.min("exported_at").alias("first_exported_at")
    )
    numbers = rg.registered_numbers(read_table(spark, root, "order_registry"))
    return orders.join(numbers, orders["order_id"] == numbers["number"], "left_anti")


def registry_daily_intake(spark: SparkSession, root: str) -> DataFrame:
    """Orders first seen per day and store."""
    return rg.registry_daily_intake(read_table(spark, root, "order_registry"))


def registry_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The registry as a scanner saw it at the reporting time."""
    return rg.registry_as_of(read_table(spark, root, "order_registry"), REGISTRY_AS_OF)


# The queries of this module, by name.
QUERIES = (
    "extract_listing_rows",
    "parse_listing_rows",
    "tag_store",
    "first_seen_orders",
    "insert_new_orders",
    "refresh_order_registry",
    "registry_from_saved_pages",
    "registry_conflicts",
    "export_orders_not_registered",
    "registry_daily_intake",
    "registry_as_of",
    "repair_order_registry",
    "idle_registry_refresh",
)


# --- reference SQL (DuckDB, over the landed tables as views) --------------------------

_STORE = "CASE WHEN contains(coalesce({t}, ''), 'North Pier Store') THEN 'North Pier' ELSE 'Harbor' END"
_CANDIDATES = f"""
cand AS (
  SELECT row_key, arg_min(row_text, {{'a': captured_at, 's': capture_seq}}) AS row_text,
    min(captured_at) AS first_seen_at
  FROM listing_rows WHERE tab = 'PAID' AND row_key IS NOT NULL GROUP BY row_key),
candidates AS (
  SELECT row_key, split_part(row_text, chr(10), 1) AS order_number, first_seen_at,
    {_STORE.format(t="row_text")} AS store FROM cand)
"""

PARSE_LISTING_ROWS_SQL = """
SELECT capture_seq, row_key, split_part(coalesce(row_text, ''), chr(10), 1) AS order_number, captured_at, tab
FROM listing_rows
"""

TAG_STORE_SQL = f"""
SELECT capture_seq, {_STORE.format(t="row_text")} AS store FROM listing_rows
"""

FIRST_SEEN_ORDERS_SQL = f"""
WITH {_CANDIDATES}
SELECT * FROM candidates
"""

INSERT_NEW_ORDERS_SQL = f"""
WITH {_CANDIDATES}
SELECT * FROM candidates WHERE row_key NOT IN (SELECT row_key FROM order_registry)
"""

REFRESH_ORDER_REGISTRY_SQL = f"""
WITH {_CANDIDATES}
SELECT row_key, order_number, first_seen_at, store, false AS is_new FROM order_registry
UNION ALL
SELECT *, true FROM candidates WHERE row_key NOT IN (SELECT row_key FROM order_registry)
"""

_CELL = (
    "regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace("
    "regexp_replace(regexp_replace(c, '(?s)<!--.*?-->', '', 'g'), '(?s)<[^>]*>', '', 'g'),"
    " '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), '&amp;', '&'),"
    " '[\\s\\x{a0}]+', ' ', 'g'), '^ | $', '', 'g')"
)
_LISTING_ROWS = f"""
bodies AS (
  SELECT snapshot_id, captured_at, tab,
    flatten(list_transform(regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?s)<tbody\\b[^>]*>(.*?)(?:</tbody>|$)', 1),
      lambda b: regexp_extract_all(b, '(?s)<tr\\b[^>]*>.*?</tr>', 0))) AS trs
  FROM listing_pages WHERE html IS NOT NULL),
rows AS (
  SELECT snapshot_id, captured_at, tab, unnest(trs) AS tr, unnest(range(1, len(trs) + 1)) AS row_pos FROM bodies),
parsed AS (
  SELECT snapshot_id, CAST(row_pos AS INTEGER) AS row_pos,
    CASE WHEN regexp_matches(regexp_extract(tr, '^<tr\\b[^>]*>', 0), 'data-row-key\\s*=')
      THEN regexp_extract(regexp_extract(tr, '^<tr\\b[^>]*>', 0), 'data-row-key\\s*=\\s*["'']?([^"''\\s>]*)', 1) END AS row_key,
    array_to_string(list_filter(list_transform(regexp_extract_all(tr, '(?s)<td\\b[^>]*>(.*?)</td>', 1),
      lambda c: {_CELL}), lambda c: c <> ''), chr(10)) AS row_text,
    captured_at, tab
  FROM rows)
"""

EXTRACT_LISTING_ROWS_SQL = f"""
WITH {_LISTING_ROWS}
SELECT * FROM parsed
"""

REGISTRY_FROM_SAVED_PAGES_SQL = f"""
WITH {_LISTING_ROWS},
cand AS (
  SELECT row_key, arg_min(row_text, {{'a': captured_at, 's': snapshot_id, 'p': row_pos}}) AS row_text,
    min(captured_at) AS first_seen_at
  FROM parsed WHERE tab = 'PAID' AND row_key IS NOT NULL GROUP BY row_key)
SELECT row_key, split_part(row_text, chr(10), 1) AS order_number, first_seen_at,
  {_STORE.format(t="row_text")} AS store
FROM cand WHERE row_key NOT IN (SELECT row_key FROM order_registry)
"""

REGISTRY_CONFLICTS_SQL = """
SELECT 'key' AS kind, row_key AS value, count(*) AS n FROM order_registry GROUP BY row_key HAVING count(*) > 1
UNION ALL
SELECT 'number', regexp_replace(order_number, '^\\s+|\\s+$', '', 'g') AS v, count(DISTINCT row_key)
FROM order_registry GROUP BY v HAVING count(DISTINCT row_key) > 1
"""

EXPORT_ORDERS_NOT_REGISTERED_SQL = """
SELECT order_id, CAST(count(DISTINCT batch_id) AS INTEGER) AS n_batches, min(exported_at) AS first_exported_at
FROM export_lines WHERE product_status = 'Paid' AND order_id IS NOT NULL
  AND order_id NOT IN (SELECT regexp_replace(order_number, '^\\s+|\\s+$', '', 'g') FROM order_registry)
GROUP BY order_id
"""

REGISTRY_DAILY_INTAKE_SQL = """
SELECT CAST(timezone('UTC', first_seen_at) AS DATE) AS day, store, count(DISTINCT row_key) AS n_keys, count(*) AS n_rows
FROM order_registry GROUP BY ALL
"""

REGISTRY_AS_OF_SQL = """
SELECT order_number, arg_min(row_key, {'t': first_seen_at, 'k': row_key}) AS row_key, min(first_seen_at) AS first_seen_at,
  arg_min(store, {'t': first_seen_at, 'k': row_key}) AS store, count(DISTINCT row_key) AS n_keys
FROM order_registry WHERE first_seen_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
GROUP BY order_number
"""

REPAIR_ORDER_REGISTRY_SQL = """
SELECT row_key, regexp_replace(arg_min(order_number, {'t': first_seen_at, 'n': order_number, 's': store}), '^\\s+|\\s+$', '', 'g') AS order_number,
  min(first_seen_at) AS first_seen_at, arg_min(store, {'t': first_seen_at, 'n': order_number, 's': store}) AS store, count(*) AS n_rows
FROM order_registry GROUP BY row_key
"""

IDLE_REGISTRY_REFRESH_SQL = f"""
WITH {_CANDIDATES},
times AS (SELECT DISTINCT station_id, ts FROM scan_events),
gaps AS (SELECT ts AS a, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS b FROM times),
signals AS (
  SELECT DISTINCT unnest(list_filter(generate_series(a + INTERVAL 30 MINUTE, b, INTERVAL 30 MINUTE), lambda s: s < b)) AS signal_at
  FROM gaps WHERE b > a + INTERVAL 30 MINUTE)
SELECT c.*, s.signal_at AS inserted_at
FROM candidates c ASOF JOIN signals s ON c.first_seen_at <= s.signal_at
WHERE row_key NOT IN (SELECT row_key FROM order_registry)
"""
