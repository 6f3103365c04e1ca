"""Barcode-scanner input: classification, registry lookups and the current order.

A packing station scans an order's barcode, then a command; the command acts
on the station's last *found* order. That state is a carry-forward along each
station's scans in ``(ts, scan_id)`` order. It is computed in two levels so no
task holds a station's whole history: a window per station and time chunk
(a day by default, bounded by how fast a person can scan) gives each scan the
state from earlier scans of its chunk, and a small per-chunk summary, carried
across the chunks of the station, supplies the state at each chunk's start.
The same two-level pattern finds each scan's successor for idle signals and
groups keystrokes into scans (per station and hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packline.functions import text as tx
from packline.operators import registry as rg

DETAIL_URL_PREFIX = "https://seller.example/order-detail?orderId="
MIN_ORDER_LEN = 12
CHUNK_MICROS = tx.DAY_MICROS
IDLE_MICROS = 30 * tx.MINUTE_MICROS


def _chunk(ts_col: str = "ts", chunk_micros: int = CHUNK_MICROS) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(chunk_micros)).cast("long")


def distinct_scans(scans: DataFrame) -> DataFrame:
    """One row per scan_id; repeated rows are copies."""
    return scans.dropDuplicates(["scan_id"])


def classify(scans: DataFrame, min_order_len: int = MIN_ORDER_LEN, commands: tuple[str, ...] = tx.COMMANDS) -> DataFrame:
    """Adds the stripped ``text`` and its ``kind`` to already distinct scans."""
    return scans.withColumn("text", tx.scan_text("input")).withColumn("kind", tx.scan_kind("text", min_order_len, commands))


def classify_scans(scans: DataFrame, min_order_len: int = MIN_ORDER_LEN, commands: tuple[str, ...] = tx.COMMANDS) -> DataFrame:
    """Every scan as command, order candidate, empty or partial read.

    ``commands`` are matched exactly and before the length test, so a command
    as long as an order number is still a command.
    """
    return classify(distinct_scans(scans), min_order_len, commands).select("scan_id", "station_id", "ts", "text", "kind")


def expand_commands(classified: DataFrame) -> DataFrame:
    """Each command scan's ordered actions."""
    commands = classified.filter(F.col("kind") == "command")
    return commands.select(
        "scan_id", F.posexplode(tx.command_actions("text")).alias("_pos", "action"), F.col("text").alias("command")
    ).select("scan_id", (F.col("_pos") + 1).cast("int").alias("action_seq"), "action", "command")


def lookup_orders(classified: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``found`` and ``row_key`` to order scans (null for other kinds).

    An order scan is found when the registry held its number (exact match, as
    stored) by the scan's time; its key is the earliest such row. Only order
    scans take part in the join, so the many empty or partial reads, which
    share a handful of texts, never pile onto one join key.
    """
    earliest = rg.earliest_per_number(registry)
    orders = classified.filter(F.col("kind") == "order")
    joined = orders.join(earliest, orders["text"] == earliest["order_number"], "left")
    found = F.coalesce(F.col("reg_first_seen_at") <= F.col("ts"), F.lit(False))
    looked = joined.select(*classified.columns, found.alias("found"), F.when(found, F.col("reg_row_key")).alias("row_key"))
    others = classified.filter(F.col("kind") != "order").select(
        *classified.columns, F.lit(None).cast("boolean").alias("found"), F.lit(None).cast("string").alias("row_key")
    )
    return looked.unionByName(others)


def resolve_orders(looked_up: DataFrame, url_prefix: str = DETAIL_URL_PREFIX) -> DataFrame:
    """Order scans with the key they resolve to and the order-detail link."""
    return looked_up.filter(F.col("kind") == "order").select(
        "scan_id", "text", "row_key", F.concat(F.lit(url_prefix), F.col("row_key")).alias("detail_url")
    )


def match_scans(looked_up: DataFrame) -> DataFrame:
    """Order scans split into found and not found."""
    return looked_up.filter(F.col("kind") == "order").select("scan_id", "station_id", "found")


def attach_current_order(looked_up: DataFrame, order_cols=("ts", "scan_id"), chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Adds ``current_key`` and ``after_failed_lookup`` to every scan.

    ``current_key`` is the key of the station's latest earlier found scan;
    ``after_failed_lookup`` says a not-found order scan came after that found
    scan. Scans of a station are ordered by ``order_cols``, whose first column
    is the event time.
    """
    ts_col = order_cols[0]
    is_found = F.coalesce((F.col("kind") == "order") & F.col("found"), F.lit(False))
    is_failed = F.coalesce((F.col("kind") == "order") & ~F.col("found"), F.lit(False))
    scans = looked_up.withColumn("_chunk", _chunk(ts_col, chunk_micros)).withColumn("_is_found", is_found).withColumn(
        "_is_failed", is_failed
    )

    local = Window.partitionBy("station_id", "_chunk").orderBy(*order_cols)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    scans = (
        scans.withColumn("_pos", F.row_number().over(local))
        .withColumn("_found_pos", F.max(F.when(F.col("_is_found"), F.col("_pos"))).over(before))
        .withColumn("_found_key", F.last(F.when(F.col("_is_found"), F.col("row_key")), ignorenulls=True).over(before))
        .withColumn("_failed_pos", F.max(F.when(F.col("_is_failed"), F.col("_pos"))).over(before))
    )

    order_struct = F.struct(*order_cols)
    summary = scans.groupBy("station_id", "_chunk").agg(
        F.max(F.when(F.col("_is_found"), F.struct(order_struct.alias("o"), F.col("row_key").alias("k")))).alias("_lf"),
        F.max(F.when(F.col("_is_failed"), order_struct)).alias("_lx"),
    )
    summary = summary.select(
        "station_id",
        "_chunk",
        F.col("_lf").isNotNull().alias("_any_found"),
        F.col("_lf.k").alias("_last_key"),
        F.coalesce(F.col("_lx") > F.col("_lf.o"), F.lit(False)).alias("_failed_after"),
        F.col("_lx").isNotNull().alias("_any_failed"),
    )
    prior = Window.partitionBy("station_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "station_id",
        "_chunk",
        F.last(F.when(F.col("_any_found"), F.col("_last_key")), ignorenulls=True).over(prior).alias("_in_key"),
        F.last(F.when(F.col("_any_found"), F.col("_chunk")), ignorenulls=True).over(prior).alias("_in_found_chunk"),
        F.last(F.when(F.col("_any_found"), F.col("_failed_after")), ignorenulls=True).over(prior).alias("_in_failed_after"),
        F.last(F.when(F.col("_any_failed"), F.col("_chunk")), ignorenulls=True).over(prior).alias("_in_failed_chunk"),
    )
    carried = carried.select(
        "station_id",
        "_chunk",
        "_in_key",
        (
            F.coalesce(F.col("_in_failed_after"), F.lit(False))
            | F.coalesce(F.col("_in_failed_chunk") > F.col("_in_found_chunk"), F.lit(False))
        ).alias("_in_failed"),
    )

    has_local = F.col("_found_pos").isNotNull()
    current = F.when(has_local, F.col("_found_key")).otherwise(F.col("_in_key"))
    after_failed = F.when(has_local, F.coalesce(F.col("_failed_pos") > F.col("_found_pos"), F.lit(False))).otherwise(
        F.col("_in_failed") | F.col("_failed_pos").isNotNull()
    )
    out = scans.join(carried, ["station_id", "_chunk"], "left")
    return out.select(*looked_up.columns, current.alias("current_key"), F.coalesce(after_failed, F.lit(False)).alias("_after_failed")).withColumn(
        "after_failed_lookup", F.col("current_key").isNotNull() & F.col("_after_failed")
    ).drop("_after_failed")


def station_current_order(looked_up: DataFrame) -> DataFrame:
    """Per station, after all its scans: the order a next command would act on.

    The latest found order scan by (ts, scan_id) gives ``row_key`` and
    ``found_at``; ``after_failed_lookup`` says a not-found order scan came after
    it; ``last_scan_at`` is the station's latest scan. A per-station aggregate
    with map-side partial results, so a busy station is no single task.
    """
    is_order = F.col("kind") == "order"
    per_station = looked_up.groupBy("station_id").agg(
        F.max(F.when(is_order & F.col("found"), F.struct("ts", "scan_id", "row_key"))).alias("_lf"),
        F.max(F.when(is_order & ~F.col("found"), F.struct("ts", "scan_id"))).alias("_lx"),
        F.max("ts").alias("last_scan_at"),
    )
    return per_station.select(
        "station_id",
        F.col("_lf.row_key").alias("row_key"),
        F.col("_lf.ts").alias("found_at"),
        F.coalesce(F.col("_lx") > F.struct(F.col("_lf.ts").alias("ts"), F.col("_lf.scan_id").alias("scan_id")), F.lit(False)).alias(
            "after_failed_lookup"
        ),
        "last_scan_at",
    )


def scan_outcomes(attached: DataFrame) -> DataFrame:
    """Outcome of every scan and the order it concerns."""
    kind = F.col("kind")
    outcome = (
        F.when(kind == "order", F.when(F.col("found"), "found").otherwise("not_found"))
        .when(kind == "command", F.when(F.col("current_key").isNotNull(), "accepted").otherwise("no_order"))
        .otherwise(kind)
    )
    row_key = F.when(kind == "order", F.col("row_key")).when(kind == "command", F.col("current_key"))
    after = F.when(kind == "command", F.col("after_failed_lookup")).otherwise(F.lit(False))
    return attached.withColumn("outcome", outcome).withColumn("row_key", row_key).withColumn("after_failed_lookup", after)


def command_results(outcomes: DataFrame) -> DataFrame:
    """Command scans with outcome, the key they apply to and the failed-lookup flag."""
    return outcomes.filter(F.col("kind") == "command").select(
        "scan_id", "station_id", "outcome", "row_key", "after_failed_lookup"
    )


def scan_actions(outcomes: DataFrame) -> DataFrame:
    """The shipping and printing requests of every accepted command."""
    accepted = outcomes.filter(F.col("outcome") == "accepted")
    return accepted.select(
        "scan_id", F.posexplode(tx.command_actions("text")).alias("_pos", "action"), "row_key", "station_id", "ts"
    ).select("scan_id", (F.col("_pos") + 1).cast("int").alias("action_seq"), "action", "row_key", "station_id", "ts")


def station_hourly_activity(classified: DataFrame) -> DataFrame:
    """Per station and UTC hour, scans of each kind."""
    k = F.col("kind")
    return classified.groupBy("station_id", tx.utc_trunc("ts", tx.HOUR_MICROS).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.count(F.when(k == "command", 1)).alias("n_command"),
        F.count(F.when(k == "order", 1)).alias("n_order"),
        F.count(F.when(k == "empty", 1)).alias("n_empty"),
        F.count(F.when(k == "partial", 1)).alias("n_partial"),
    )


def risky_commands_by_station(outcomes: DataFrame) -> DataFrame:
    """Per station and UTC day: commands, their outcomes and those after a failed lookup."""
    o = F.col("outcome")
    daily = outcomes.groupBy("station_id", tx.utc_date("ts").alias("day")).agg(
        F.count(F.when(F.col("kind") == "command", 1)).alias("n_commands"),
        F.count(F.when(o == "accepted", 1)).alias("n_accepted"),
        F.count(F.when(o == "no_order", 1)).alias("n_no_order"),
        F.count(F.when((o == "accepted") & F.col("after_failed_lookup"), 1)).alias("n_after_failed"),
        F.count(F.when(o == "not_found", 1)).alias("n_not_found"),
    )
    return daily.filter(F.col("n_commands") > 0)


def order_ship_requests(actions: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered key with actions: first-seen time, action counts and first request times."""
    a = F.col("action")
    per_key = actions.groupBy("row_key").agg(
        F.count(F.when(a == "ship", 1)).alias("n_ship"),
        F.count(F.when(a == "print", 1)).alias("n_print"),
        F.min(F.when(a == "ship", F.col("ts"))).alias("first_ship_at"),
        F.min(F.when(a == "print", F.col("ts"))).alias("first_print_at"),
    )
    seen = registry.groupBy("row_key").agg(F.min("first_seen_at").alias("first_seen_at"))
    hours = (F.unix_micros("first_ship_at") - F.unix_micros("first_seen_at")) / F.lit(float(tx.HOUR_MICROS))
    return per_key.join(seen, "row_key", "left").select(
        "row_key", "first_seen_at", "n_ship", "n_print", "first_ship_at", "first_print_at", hours.alias("hours_to_ship")
    )


def unshipped_registered_orders(actions: DataFrame, registry: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Registered keys no station has requested shipping for, with their age at ``as_of``."""
    shipped = actions.filter(F.col("action") == "ship").select("row_key").distinct()
    keys = rg.first_rows_per_key(registry).join(shipped, "row_key", "left_anti")
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("first_seen_at")) / F.lit(float(tx.HOUR_MICROS))
    return keys.select("row_key", "order_number", "store", "first_seen_at", age.alias("age_hours"))


def next_event(events: DataFrame, by: str, ts: str, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Adds ``next_ts``, the next distinct time of the same ``by`` key (null for the last).

    Successors inside a time chunk come from a window over the chunk; the last
    time of a chunk takes the first time of the key's next non-empty chunk from
    a per-chunk summary.
    """
    times = events.select(by, ts).distinct().withColumn("_chunk", _chunk(ts, chunk_micros))
    local = Window.partitionBy(by, "_chunk").orderBy(ts)
    times = times.withColumn("_next", F.lead(ts).over(local))
    bounds = times.groupBy(by, "_chunk").agg(F.min(ts).alias("_first"))
    later = Window.partitionBy(by).orderBy("_chunk")
    bounds = bounds.select(by, "_chunk", F.lead("_first").over(later).alias("_next_chunk_first"))
    return times.join(bounds, [by, "_chunk"], "left").select(
        by, ts, F.coalesce("_next", "_next_chunk_first").alias("next_ts")
    )


def idle_refreshes(classified: DataFrame, idle_micros: int = IDLE_MICROS, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """A refresh signal at every whole idle period between consecutive scans of a station."""
    pairs = next_event(classified, "station_id", "ts", chunk_micros).filter(F.col("next_ts").isNotNull())
    a, b = F.unix_micros("ts"), F.unix_micros("next_ts")
    n = F.floor((b - a - F.lit(1)) / F.lit(idle_micros)).cast("long")
    pairs = pairs.withColumn("_n", n).filter(F.col("_n") >= 1)
    ks = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_k")
    return pairs.select("station_id", "ts", ks).select(
        "station_id", F.timestamp_micros(F.unix_micros("ts") + F.col("_k") * F.lit(idle_micros)).alias("signal_at")
    )


def first_at_or_after(events: DataFrame, ts: str, marks: DataFrame, mark: str, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Adds ``mark``, the first time in ``marks`` that is at or after each event's ``ts`` (null if none is).

    A forward as-of join without a join key: both sides are laid on one time line, cut
    into chunks. Inside a chunk a window carries each mark back to the events before it;
    an event after its chunk's last mark takes the first mark of a later chunk, from a
    summary with one row per chunk.
    """
    own = F.struct(*events.columns)
    line = events.select(F.col(ts).alias("_at"), own.alias("_event"), F.lit(None).cast("timestamp").alias("_mark"))
    times = marks.select(F.col(mark).cast("timestamp").alias("_at")).where("_at is not null").distinct()
    empty = F.lit(None).cast(line.schema["_event"].dataType)
    line = line.unionByName(times.select("_at", empty.alias("_event"), F.col("_at").alias("_mark"))).withColumn("_chunk", _chunk("_at", chunk_micros))

    chunks = line.groupBy("_chunk").agg(F.min("_mark").alias("_first"))
    later = Window.orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    chunks = chunks.select("_chunk", F.min("_first").over(later).alias("_next"))
    backwards = Window.partitionBy("_chunk").orderBy(F.col("_at").desc(), F.col("_mark").desc_nulls_last())
    carried = line.withColumn("_near", F.last("_mark", ignorenulls=True).over(backwards)).where("_event is not null")
    return carried.join(chunks, carried["_chunk"].eqNullSafe(chunks["_chunk"]), "left").select("_event.*", F.coalesce("_near", "_next").alias(mark))


# --- keystrokes ---------------------------------------------------------------------


SESSION_CHUNK_MICROS = tx.HOUR_MICROS


def scan_sessions(keys: DataFrame, gap_seconds: float = 2.0, chunk_micros: int = SESSION_CHUNK_MICROS) -> DataFrame:
    """Keystrokes grouped into scans: a key more than ``gap_seconds`` after the previous
    key of its station starts a new scan (a key exactly that much later continues it).

    Keys are ordered per station by (ts, key_seq). Each key's predecessor and
    the scan it belongs to come from a window per station and hour; the first
    keys of an hour take them from a small per-hour summary carried across the
    station's hours. Only the keys of one scan are ever gathered together.
    """
    gap = int(round(gap_seconds * 1_000_000))
    keys = keys.dropDuplicates(["key_seq"]).withColumn("_chunk", _chunk("ts", chunk_micros))
    order = F.struct("ts", "key_seq")
    local = Window.partitionBy("station_id", "_chunk").orderBy("ts", "key_seq")

    bounds = keys.groupBy("station_id", "_chunk").agg(F.max("ts").alias("_last_ts"))
    prior = Window.partitionBy("station_id").orderBy("_chunk")
    bounds = bounds.select("station_id", "_chunk", F.lag("_last_ts").over(prior).alias("_prev_chunk_ts"))
    keyed = keys.join(bounds, ["station_id", "_chunk"], "left")

    prev = F.coalesce(F.lag("ts").over(local), F.col("_prev_chunk_ts"))
    starts = prev.isNull() | ((F.unix_micros("ts") - F.unix_micros(prev)) > F.lit(gap))
    keyed = keyed.withColumn("_start", F.when(starts, order))
    keyed = keyed.withColumn(
        "_local_scan", F.last("_start", ignorenulls=True).over(local.rowsBetween(Window.unboundedPreceding, 0))
    )

    last_start = keyed.groupBy("station_id", "_chunk").agg(F.max("_start").alias("_chunk_last_start"))
    carried = last_start.select(
        "station_id",
        "_chunk",
        F.last("_chunk_last_start", ignorenulls=True).over(prior.rowsBetween(Window.unboundedPreceding, -1)).alias("_in_scan"),
    )
    assigned = keyed.join(carried, ["station_id", "_chunk"], "left").withColumn(
        "_scan", F.coalesce("_local_scan", "_in_scan")
    )
    sessions = assigned.groupBy("station_id", "_scan").agg(F.array_sort(F.collect_list(F.struct("ts", "key_seq", "ch"))).alias("_keys"))
    return sessions.select(
        "station_id",
        F.col("_keys")[0]["ts"].alias("scan_start"),
        F.element_at("_keys", -1)["ts"].alias("scan_end"),
        F.size("_keys").cast("int").alias("n_keys"),
        F.array_join(F.transform("_keys", lambda k: k["ch"]), "").alias("text"),
        F.col("_keys")[0]["key_seq"].alias("first_key_seq"),
    )


def sessions_as_scans(sessions: DataFrame) -> DataFrame:
    """Scan sessions in the shape of scan events: one scan per session at its start."""
    return sessions.select(
        F.col("first_key_seq").alias("scan_id"),
        "station_id",
        F.col("scan_start").alias("ts"),
        F.col("text").alias("input"),
    )
