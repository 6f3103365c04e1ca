"""Scan-station jobs: scans and keystrokes to outcomes, actions and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from packline.operators import scans as sc
from packline.sources.tables import read_table

UTC = dt.timezone.utc
BACKLOG_AS_OF = dt.datetime(2026, 6, 1, tzinfo=UTC)


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return sc.classify(sc.distinct_scans(read_table(spark, root, "scan_events")))


def _looked_up(spark: SparkSession, root: str) -> DataFrame:
    return sc.lookup_orders(_classified(spark, root), read_table(spark, root, "order_registry"))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return sc.scan_outcomes(sc.attach_current_order(_looked_up(spark, root)))


def classify_scans(spark: SparkSession, root: str) -> DataFrame:
    """Kind of every scan."""
    return sc.classify_scans(read_table(spark, root, "scan_events"))


def expand_commands(spark: SparkSession, root: str) -> DataFrame:
    """Ordered actions of every command scan."""
    return sc.expand_commands(_classified(spark, root))


def resolve_orders(spark: SparkSession, root: str) -> DataFrame:
    """Registry key and detail link of every order scan."""
    return sc.resolve_orders(_looked_up(spark, root))


def match_scans(spark: SparkSession, root: str) -> DataFrame:
    """Order scans found or not found in the registry as of scan time."""
    return sc.match_scans(_looked_up(spark, root))


def attach_current_order(spark: SparkSession, root: str) -> DataFrame:
    """Every command scan with the station's current order, or rejected."""
    return sc.command_results(_outcomes(spark, root))


def scan_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every scan."""
    return _outcomes(spark, root).select("scan_id", "station_id", "ts", "outcome", "row_key", "after_failed_lookup")


def scan_actions(spark: SparkSession, root: str) -> DataFrame:
    """Shipping and printing requests of every accepted command."""
    return sc.scan_actions(_outcomes(spark, root))


def scan_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Keystrokes grouped into whole scans."""
    return sc.scan_sessions(read_table(spark, root, "keystrokes")).drop("first_key_seq")


def keystroke_scan_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every scan assembled from raw keystrokes."""
    sessions = sc.scan_sessions(read_table(spark, root, "keystrokes"))
    scans = sc.classify(sc.sessions_as_scans(sessions))
    looked_up = sc.lookup_orders(scans, read_table(spark, root, "order_registry"))
    outcomes = sc.scan_outcomes(sc.attach_current_order(looked_up))
    return outcomes.select("station_id", outcomes["ts"].alias("scan_start"), "text", "outcome", "row_key")


def idle_refreshes(spark: SparkSession, root: str) -> DataFrame:
    """Registry refresh signals for every 30 idle minutes of a station."""
    return sc.idle_refreshes(_classified(spark, root))


def station_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Scans of each kind per station and hour."""
    return sc.station_hourly_activity(_classified(spark, root))


def order_ship_requests(spark: SparkSession, root: str) -> DataFrame:
    """First-seen time and first ship and print requests of every key with actions."""
    actions = sc.scan_actions(_outcomes(spark, root))
    return sc.order_ship_requests(actions, read_table(spark, root, "order_registry"))


def unshipped_registered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Registered orders with no ship request yet."""
    actions = sc.scan_actions(_outcomes(spark, root))
    return sc.unshipped_registered_orders(actions, read_table(spark, root, "order_registry"), BACKLOG_AS_OF)


def risky_commands_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Commands acting on an earlier order after a failed lookup, per station and day."""
    return sc.risky_commands_by_station(_outcomes(spark, root))


def station_current_order(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the order its next command would act on after all its scans."""
    return sc.station_current_order(_looked_up(spark, root))


# The queries of this module, by name.
QUERIES = (
    "classify_scans",
    "expand_commands",
    "resolve_orders",
    "match_scans",
    "attach_current_order",
    "scan_outcomes",
    "scan_actions",
    "scan_sessions",
    "keystroke_scan_outcomes",
    "idle_refreshes",
    "station_hourly_activity",
    "order_ship_requests",
    "unshipped_registered_orders",
    "risky_commands_by_station",
    "station_current_order",
)


# --- reference SQL (DuckDB, over the landed tables as views) --------------------------

_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CLASSIFIED = f"""
s AS (SELECT DISTINCT * FROM scan_events),
t AS (SELECT scan_id, station_id, ts, regexp_replace(coalesce(input, ''), '^{_WS}+|{_WS}+$', '', 'g') AS text FROM s),
classified AS (
  SELECT *, CASE WHEN text IN ('READY TO SHIP', 'PRINT', 'RTS&P') THEN 'command'
    WHEN length(text) >= 12 THEN 'order' WHEN text = '' THEN 'empty' ELSE 'partial' END AS kind FROM t)
"""
_LOOKED_UP = """
looked AS (
  SELECT c.scan_id, any_value(c.station_id) AS station_id, any_value(c.ts) AS ts, any_value(c.text) AS text,
    any_value(c.kind) AS kind,
    arg_min(r.row_key, {'t': r.first_seen_at, 'k': r.row_key}) AS row_key
  FROM classified c LEFT JOIN order_registry r
    ON c.kind = 'order' AND r.order_number = c.text AND r.first_seen_at <= c.ts
  GROUP BY c.scan_id),
seq AS (
  SELECT *, CASE WHEN kind = 'order' THEN row_key IS NOT NULL END AS found,
    row_number() OVER (PARTITION BY station_id ORDER BY ts, scan_id) AS pos FROM looked),
state AS (
  SELECT *,
    max(CASE WHEN found THEN pos END) OVER w AS found_pos,
    last_value(CASE WHEN found THEN row_key END IGNORE NULLS) OVER w AS current_key,
    max(CASE WHEN NOT found THEN pos END) OVER w AS failed_pos
  FROM seq
  WINDOW w AS (PARTITION BY station_id ORDER BY ts, scan_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
outcomes AS (
  SELECT scan_id, station_id, ts, text, kind,
    CASE kind WHEN 'order' THEN CASE WHEN found THEN 'found' ELSE 'not_found' END
      WHEN 'command' THEN CASE WHEN current_key IS NOT NULL THEN 'accepted' ELSE 'no_order' END
      ELSE kind END AS outcome,
    CASE kind WHEN 'order' THEN row_key WHEN 'command' THEN current_key END AS row_key,
    kind = 'command' AND current_key IS NOT NULL AND coalesce(failed_pos > found_pos, false) AS after_failed_lookup
  FROM state),
actions AS (
  SELECT scan_id, 1 AS action_seq, CASE text WHEN 'PRINT' THEN 'print' ELSE 'ship' END AS action, row_key, station_id, ts
  FROM outcomes WHERE outcome = 'accepted'
  UNION ALL
  SELECT scan_id, 2, 'print', row_key, station_id, ts FROM outcomes WHERE outcome = 'accepted' AND text = 'RTS&P')
"""

CLASSIFY_SCANS_SQL = f"""
WITH {_CLASSIFIED}
SELECT * FROM classified
"""

EXPAND_COMMANDS_SQL = f"""
WITH {_CLASSIFIED}
SELECT scan_id, 1 AS action_seq, CASE text WHEN 'PRINT' THEN 'print' ELSE 'ship' END AS action, text AS command
FROM classified WHERE kind = 'command'
UNION ALL
SELECT scan_id, 2, 'print', text FROM classified WHERE text = 'RTS&P'
"""

RESOLVE_ORDERS_SQL = f"""
WITH {_CLASSIFIED}, {_LOOKED_UP}
SELECT scan_id, text, row_key, 'https://seller.example/order-detail?orderId=' || row_key AS detail_url
FROM looked WHERE kind = 'order'
"""

MATCH_SCANS_SQL = f"""
WITH {_CLASSIFIED}, {_LOOKED_UP}
SELECT scan_id, station_id, row_key IS NOT NULL AS found FROM looked WHERE kind = 'order'
"""

ATTACH_CURRENT_ORDER_SQL = f"""
WITH {_CLASSIFIED}, {_LOOKED_UP}
SELECT scan_id, station_id, outcome, row_key, after_failed_lookup FROM outcomes WHERE kind = 'command'
"""

SCAN_OUTCOMES_SQL = f"""
WITH {_CLASSIFIED}, {_LOOKED_UP}
SELECT scan_id, station_id, ts, outcome, row_key, after_failed_lookup FROM outcomes
"""

SCAN_ACTIONS_SQL = f"""
WITH {_CLASSIFIED}, {_LOOKED_UP}
SELECT * FROM actions
"""

_SESSIONS = """
k AS (SELECT DISTINCT * FROM keystrokes),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 2 SECOND THEN 1 ELSE 0 END AS new_scan
      FROM k WINDOW w AS (PARTITION BY station_id ORDER BY ts, key_seq)),
n AS (SELECT *, sum(new_scan) OVER (PARTITION BY station_id ORDER BY ts, key_seq) AS sid FROM g),
sessions AS (
  SELECT station_id, min(ts) AS scan_start, max(ts) AS scan_end, CAST(count(*) AS INTEGER) AS n_keys,
    string_agg(ch, '' ORDER BY ts, key_seq) AS text, min(key_seq) AS first_key_seq
  FROM n GROUP BY station_id, sid)
"""

SCAN_SESSIONS_SQL = f"""
WITH {_SESSIONS}
SELECT station_id, scan_start, scan_end, n_keys, text FROM sessions
"""

KEYSTROKE_SCAN_OUTCOMES_SQL = f"""
WITH {_SESSIONS},
scan_events AS (SELECT first_key_seq AS scan_id, station_id, scan_start AS ts, text AS input FROM sessions),
{_CLASSIFIED.strip()}, {_LOOKED_UP}
SELECT station_id, ts AS scan_start, text, outcome, row_key FROM outcomes
"""

IDLE_REFRESHES_SQL = """
WITH t AS (SELECT DISTINCT station_id, ts FROM scan_events),
p AS (SELECT station_id, ts AS a, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS b FROM t)
SELECT station_id, a + k * INTERVAL 30 MINUTE AS signal_at
FROM p, LATERAL (SELECT unnest(range(1, 1000000)) AS k) r
WHERE b IS NOT NULL AND a + k * INTERVAL 30 MINUTE < b
"""

STATION_HOURLY_ACTIVITY_SQL = f"""
WITH {_CLASSIFIED}
SELECT station_id, date_trunc('hour', ts) AS hour, count(*) AS n_scans,
  count(*) FILTER (WHERE kind = 'command') AS n_command, count(*) FILTER (WHERE kind = 'order') AS n_order,
  count(*) FILTER (WHERE kind = 'empty') AS n_empty, count(*) FILTER (WHERE kind = 'partial') AS n_partial
FROM classified GROUP BY ALL
"""

ORDER_SHIP_REQUESTS_SQL = f"""
WITH {_CLASSIFIED}, {_LOOKED_UP},
seen AS (SELECT row_key, min(first_seen_at) AS first_seen_at FROM order_registry GROUP BY row_key)
SELECT a.row_key, s.first_seen_at,
  count(*) FILTER (WHERE action = 'ship') AS n_ship, count(*) FILTER (WHERE action = 'print') AS n_print,
  min(ts) FILTER (WHERE action = 'ship') AS first_ship_at, min(ts) FILTER (WHERE action = 'print') AS first_print_at,
  (epoch_us(min(ts) FILTER (WHERE action = 'ship')) - epoch_us(s.first_seen_at)) / 3600e6 AS hours_to_ship
FROM actions a LEFT JOIN seen s USING (row_key) GROUP BY a.row_key, s.first_seen_at
"""

UNSHIPPED_REGISTERED_ORDERS_SQL = f"""
WITH {_CLASSIFIED}, {_LOOKED_UP},
firsts AS (
  SELECT row_key, arg_min(order_number, {{'t': first_seen_at, 'o': order_number}}) AS order_number,
    arg_min(store, {{'t': first_seen_at, 'o': order_number}}) AS store, min(first_seen_at) AS first_seen_at
  FROM order_registry GROUP BY row_key)
SELECT row_key, order_number, store, first_seen_at,
  (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(first_seen_at)) / 3600e6 AS age_hours
FROM firsts WHERE row_key NOT IN (SELECT row_key FROM actions WHERE action = 'ship')
"""

RISKY_COMMANDS_BY_STATION_SQL = f"""
WITH {_CLASSIFIED}, {_LOOKED_UP}
SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day,
  count(*) FILTER (WHERE kind = 'command') AS n_commands,
  count(*) FILTER (WHERE outcome = 'accepted') AS n_accepted,
  count(*) FILTER (WHERE outcome = 'no_order') AS n_no_order,
  count(*) FILTER (WHERE outcome = 'accepted' AND after_failed_lookup) AS n_after_failed,
  count(*) FILTER (WHERE outcome = 'not_found') AS n_not_found
FROM outcomes GROUP BY ALL HAVING count(*) FILTER (WHERE kind = 'command') > 0
"""

STATION_CURRENT_ORDER_SQL = f"""
WITH {_CLASSIFIED}, {_LOOKED_UP}
SELECT station_id,
  arg_max(row_key, {{'t': ts, 'i': scan_id}}) FILTER (WHERE kind = 'order' AND found) AS row_key,
  arg_max(ts, {{'t': ts, 'i': scan_id}}) FILTER (WHERE kind = 'order' AND found) AS found_at,
  coalesce(max({{'t': ts, 'i': scan_id}}) FILTER (WHERE kind = 'order' AND NOT found)
    > max({{'t': ts, 'i': scan_id}}) FILTER (WHERE kind = 'order' AND found), false) AS after_failed_lookup,
  max(ts) AS last_scan_at
FROM seq GROUP BY station_id
"""
