"""Structured Streaming forms of the station, registry, document and landing jobs.

Each function takes a streaming DataFrame (or a folder to watch), the sink
folder(s) and a checkpoint folder, starts the query and returns it. The
checkpoint holds source offsets and operator state, so a restarted query
resumes where it stopped: no input is processed twice and no state is lost.
Sinks are Parquet folders; where a job writes more than one table, or must be
idempotent when a micro-batch is replayed, it writes in ``foreachBatch``.

Event-time lateness: a row whose time is further behind the largest time seen
than the allowance may be dropped. Results are emitted once the allowance has
passed them, so the last open sessions or minutes of a stream are emitted when
later events arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from packline.functions import text as tx
from packline.operators import documents as dc
from packline.operators import registry as rg
from packline.operators import scans as sc
from packline.sources.sinks import RegistryTable
from packline.sources.tables import LAYOUT_PAGES, LISTING_ROWS, ORDER_REGISTRY, SCAN_EVENTS
from packline.sources.versions import VersionedTable
from packline.sources.workbooks import WorkbookIntake

DOCUMENT_POLL = "3 seconds"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- keystrokes -> scans ----------------------------------------------------------------


def scan_sessions_stream(
    keys: DataFrame, out: str, checkpoint: str, lateness: str = "60 seconds", gap: str = "2 seconds", trigger: dict | None = None
) -> StreamingQuery:
    """Keystrokes grouped into scans per station as they arrive, each scan emitted once."""
    deduped = keys.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["key_seq"])
    sessions = deduped.groupBy("station_id", F.session_window("ts", gap).alias("w")).agg(
        F.array_sort(F.collect_list(F.struct("ts", "key_seq", "ch"))).alias("_keys")
    )
    scans = sessions.select(
        "station_id",
        F.col("_keys")[0]["ts"].alias("scan_start"),
        F.element_at("_keys", -1)["ts"].alias("scan_end"),
        F.size("_keys").cast("int").alias("n_keys"),
        F.array_join(F.transform("_keys", lambda k: k["ch"]), "").alias("text"),
    )
    writer = scans.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, trigger)


# --- scans -> per-minute counts -------------------------------------------------------


def scan_kind_counts_stream(scans: DataFrame, out: str, checkpoint: str, lateness: str = "15 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Per station, minute and kind, the number of scans; each minute final once the allowance passes."""
    deduped = scans.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["scan_id"])
    counts = (
        sc.classify(deduped)
        .groupBy("station_id", F.window("ts", "1 minute").alias("w"), "kind")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("station_id", F.col("w.start").alias("minute"), "kind", "n")
    )
    writer = counts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, trigger)


# --- scans -> outcomes and actions ----------------------------------------------------

OUTCOME = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("after_failed_lookup", T.BooleanType()),
    ]
)
STATION_STATE = T.StructType(
    [
        T.StructField("current_key", T.StringType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("p_ts", T.ArrayType(T.LongType())),
        T.StructField("p_id", T.ArrayType(T.LongType())),
        T.StructField("p_text", T.ArrayType(T.StringType())),
        T.StructField("p_kind", T.ArrayType(T.StringType())),
        T.StructField("p_found", T.ArrayType(T.BooleanType())),
        T.StructField("p_key", T.ArrayType(T.StringType())),
    ]
)


def _apply_station_scans(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply a station's scans in (ts, scan_id) order once the watermark has passed them."""
    (station_id,) = key
    if state.exists:
        current, failed, p_ts, p_id, p_text, p_kind, p_found, p_key = state.get
        pending = pd.DataFrame({"ts": p_ts, "scan_id": p_id, "text": p_text, "kind": p_kind, "found": p_found, "row_key": p_key})
    else:
        current, failed = None, False
        pending = pd.DataFrame({"ts": [], "scan_id": [], "text": [], "kind": [], "found": [], "row_key": []})
    parts = [pending]
    for f in frames:
        f = f.assign(ts=f["ts"].astype("datetime64[us]").astype("int64"))
        parts.append(f[["ts", "scan_id", "text", "kind", "found", "row_key"]])
    pending = pd.concat(parts, ignore_index=True).drop_duplicates("scan_id").sort_values(["ts", "scan_id"], kind="stable")
    watermark_us = state.getCurrentWatermarkMs() * 1000
    ready = pending[pending["ts"] <= watermark_us]
    rest = pending[pending["ts"] > watermark_us]

    rows = []
    for r in ready.itertuples(index=False):
        key_out, after, outcome = None, False, r.kind
        if r.kind == "order":
            if bool(r.found):
                current, failed, outcome, key_out = r.row_key, False, "found", r.row_key
            else:
                failed, outcome = True, "not_found"
        elif r.kind == "command":
            if current is not None:
                outcome, key_out, after = "accepted", current, bool(failed)
            else:
                outcome = "no_order"
        rows.append((int(r.scan_id), station_id, int(r.ts), r.text, outcome, key_out, after))

    state.update(
        (
            current,
            bool(failed),
            [int(v) for v in rest["ts"]],
            [int(v) for v in rest["scan_id"]],
            list(rest["text"]),
            list(rest["kind"]),
            [None if v is None or (isinstance(v, float) and np.isnan(v)) else bool(v) for v in rest["found"]],
            [None if v is None or (isinstance(v, float) and np.isnan(v)) else v for v in rest["row_key"]],
        )
    )
    if len(rest):
        state.setTimeoutTimestamp(int(rest["ts"].min()) // 1000 + 1)
    if rows:
        out = pd.DataFrame(rows, columns=[f.name for f in OUTCOME.fields])
        out["ts"] = pd.to_datetime(out["ts"], unit="us")
        yield out


def command_stream(
    scans: DataFrame,
    registry: DataFrame,
    outcomes_out: str,
    actions_out: str,
    checkpoint: str,
    lateness: str = "15 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Every arriving scan resolved against the registry and its station's current order.

    Scans are looked up with a stream-static join against the registry reduced
    to one row per order number, then applied per station in (ts, scan_id)
    order by a stateful function once the watermark has passed them. The
    station's current order and its pending scans live in the checkpointed
    state. Each micro-batch writes its outcomes and the action requests of its
    accepted commands to partitions of its own (``micro_batch``), which it replaces
    when it is run again after a stop.
    """
    deduped = scans.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["scan_id"])
    looked = sc.lookup_orders(sc.classify(deduped), registry)
    applied = looked.select("station_id", "ts", "scan_id", "text", "kind", "found", "row_key").groupBy("station_id").applyInPandasWithState(
        _apply_station_scans, OUTCOME, STATION_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.drop("text").write.mode("overwrite").parquet(f"{outcomes_out}/micro_batch={batch_id}")
        actions = batch.filter(F.col("outcome") == "accepted").select(
            "scan_id", F.posexplode(tx.command_actions("text")).alias("_pos", "action"), "row_key", "station_id", "ts"
        )
        actions.select("scan_id", (F.col("_pos") + 1).cast("int").alias("action_seq"), "action", "row_key", "station_id", "ts").write.mode(
            "overwrite"
        ).parquet(f"{actions_out}/micro_batch={batch_id}")
        batch.unpersist()

    writer = applied.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, trigger)


# --- scans and listing captures -> outcomes under the growing registry -------------------

OUTCOME_COLUMNS = ["scan_id", "station_id", "ts", "outcome", "row_key", "after_failed_lookup"]
COMPACT_AFTER = 50  # micro-batches


def live_scan_lookup_stream(
    scans: DataFrame, listing_rows: DataFrame, registry: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Every scan's outcome under the registry as it grows, kept right however late a row arrives.

    ``registry`` is the registry at the start. Under ``out``, ``scans`` and ``captures`` keep
    what arrived, by micro-batch; ``registered`` holds the orders first seen since, and
    ``outcomes`` the result. A micro-batch corrects the orders that it has captures of, and
    then all scans of each station that it has scans of, or that has scanned one of these
    orders. All of it is written to tables before the micro-batch ends, so a restart goes on
    from there, and a micro-batch that runs again gives the same tables.
    """
    spark = scans.sparkSession
    registered = VersionedTable(spark, f"{out}/registered", ORDER_REGISTRY)
    outcomes = VersionedTable(spark, f"{out}/outcomes", T.StructType([OUTCOME[c] for c in OUTCOME_COLUMNS]))
    streams = scans.select(*SCAN_EVENTS.names, F.lit(True).alias("is_scan")).unionByName(
        listing_rows.select(*LISTING_ROWS.names, F.lit(False).alias("is_scan")), allowMissingColumns=True
    )

    def landed(name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{out}/{name}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        for name, schema, chosen in (("scans", SCAN_EVENTS, F.col("is_scan")), ("captures", LISTING_ROWS, ~F.col("is_scan"))):
            batch.where(chosen).select(*schema.names).write.mode("overwrite").parquet(f"{out}/{name}/micro_batch={batch_id}")
        part = f"micro_batch={batch_id}"
        captured = rg.first_seen_orders(landed(f"captures/{part}", LISTING_ROWS)).select("row_key")
        keys = captured.join(registry, "row_key", "left_anti")
        before = registered.read().join(keys, "row_key", "left_semi")
        after = registered.replace(rg.first_seen_orders(landed("captures", LISTING_ROWS).join(keys, "row_key", "left_semi")), keys)
        numbers = before.unionByName(after).select("order_number").distinct()

        seen = landed("scans", SCAN_EVENTS)
        asked = seen.join(numbers, tx.scan_text("input") == F.col("order_number"), "left_semi")
        stations = asked.select("station_id").unionByName(landed(f"scans/{part}", SCAN_EVENTS).select("station_id")).distinct()
        classified = sc.classify(sc.distinct_scans(seen.join(stations, "station_id", "left_semi")))
        looked = sc.lookup_orders(classified, registry.select(*ORDER_REGISTRY.names).unionByName(registered.read()))
        outcomes.replace(sc.scan_outcomes(sc.attach_current_order(looked)), stations)
        for table in (registered, outcomes):
            table.compact(COMPACT_AFTER)

    writer = streams.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def live_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The outcomes that :func:`live_scan_lookup_stream` keeps, as they stand."""
    return VersionedTable(spark, f"{out}/outcomes", T.StructType([OUTCOME[c] for c in OUTCOME_COLUMNS])).read()


# --- scans -> idle refresh signals ------------------------------------------------------

SIGNAL = T.StructType([T.StructField("station_id", T.LongType()), T.StructField("signal_at", T.TimestampType())])
IDLE_STATE = T.StructType([T.StructField("last_ts", T.LongType()), T.StructField("pending", T.ArrayType(T.LongType()))])


def _idle_signals(idle_us: int):
    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (station_id,) = key
        last, pending = state.get if state.exists else (None, [])
        times = set(pending)
        for f in frames:
            times.update(f["ts"].astype("datetime64[us]").astype("int64").tolist())
        watermark_us = state.getCurrentWatermarkMs() * 1000
        ordered = sorted(times)
        ready = [t for t in ordered if t <= watermark_us]
        rest = [t for t in ordered if t > watermark_us]
        signals = []
        for b in ready:
            if last is not None and b > last:
                k = 1
                while last + k * idle_us < b:
                    signals.append(last + k * idle_us)
                    k += 1
            if last is None or b > last:
                last = b
        state.update((last, rest))
        if rest:
            state.setTimeoutTimestamp(rest[0] // 1000 + 1)
        if signals:
            yield pd.DataFrame({"station_id": [station_id] * len(signals), "signal_at": pd.to_datetime(signals, unit="us")})

    return fn


def idle_refresh_stream(
    scans: DataFrame, out: str, checkpoint: str, lateness: str = "15 minutes", idle_minutes: int = 30, trigger: dict | None = None
) -> StreamingQuery:
    """One refresh request per whole idle period between a station's consecutive scans.

    Each micro-batch appends its signals to ``out``, the table a registry
    refresh reads its requests from. A station that stays silent raises none.
    """
    times = scans.withWatermark("ts", lateness).select("station_id", "ts")
    signals = times.groupBy("station_id").applyInPandasWithState(
        _idle_signals(idle_minutes * tx.MINUTE_MICROS), SIGNAL, IDLE_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = signals.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, trigger)


# --- listing captures -> registry -------------------------------------------------------


def registry_stream(rows: DataFrame, registry: RegistryTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the registry current as captured listing rows arrive.

    Every micro-batch reduces its paid rows to the earliest capture per key and
    appends the keys the registry does not hold yet. Replaying a micro-batch
    after a restart finds its keys present and appends nothing.
    """

    def insert(batch: DataFrame, batch_id: int) -> None:
        candidates = rg.first_seen_orders(batch)
        registry.append(rg.new_orders(candidates, registry.read()))

    writer = rows.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# --- documents -> overlays --------------------------------------------------------------

OVERLAY_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("block_no", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("payload", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in ("bx0", "by0", "bx1", "by1")],
    ]
)
LANDED_PAGE = T.StructType([*LAYOUT_PAGES.fields, T.StructField("text", T.StringType()), T.StructField("is_layout", T.BooleanType())])
MICRO_BATCH = T.StructField("micro_batch", T.LongType())


def watch_documents_stream(
    layout_pages: DataFrame,
    doc_pages: DataFrame,
    out: str,
    rejects_out: str,
    pages_out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Annotate picking-list documents as their layouts and page texts arrive, in any order.

    Each micro-batch lands its pages under ``pages_out`` and annotates the documents
    it touches anew, from all of their pages so far. ``out`` keeps the marks by
    micro-batch, with one row without a mark for a document that has none;
    :func:`document_marks` reads the latest marks of each document. Pages that do
    not parse go to ``rejects_out``. All three are partitioned by micro-batch, and
    a micro-batch that runs again after a stop replaces its own partitions.
    """
    spark = layout_pages.sparkSession
    layouts = layout_pages.select("doc_id", "page_no", "layout_json", F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_layout"))
    texts = doc_pages.select("doc_id", "page_no", F.lit(None).cast("string").alias("layout_json"), "text", F.lit(False).alias("is_layout"))

    def annotate(batch: DataFrame, batch_id: int) -> None:
        part = f"micro_batch={batch_id}"
        batch.sortWithinPartitions("doc_id").write.mode("overwrite").parquet(f"{pages_out}/{part}")
        arrived = spark.read.schema(LANDED_PAGE).parquet(f"{pages_out}/{part}")
        dc.layout_rejects(arrived.filter("is_layout")).write.mode("overwrite").parquet(f"{rejects_out}/{part}")
        docs = arrived.filter("doc_id is not null").select("doc_id").distinct()
        first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        landed = spark.read.schema(T.StructType([*LANDED_PAGE.fields, MICRO_BATCH])).parquet(pages_out)
        pages = landed.filter(F.col("doc_id").between(first, last) & (F.col("micro_batch") <= batch_id)).join(docs, "doc_id", "left_semi")
        marks = dc.document_overlays(pages.filter("is_layout"), dc.detected_doc_ids(pages.filter("not is_layout")))
        docs.join(marks, "doc_id", "left").select(*OVERLAY_SCHEMA.names).write.mode("overwrite").parquet(f"{out}/{part}")

    writer = layouts.unionByName(texts).writeStream.foreachBatch(annotate).option("checkpointLocation", checkpoint)
    return _start(writer, trigger or {"processingTime": DOCUMENT_POLL})


def document_marks(spark: SparkSession, out: str) -> DataFrame:
    """The marks that :func:`watch_documents_stream` last wrote for each document."""
    written = spark.read.schema(T.StructType([*OVERLAY_SCHEMA.fields, MICRO_BATCH])).parquet(out)
    latest = written.groupBy("doc_id").agg(F.max("micro_batch").alias("micro_batch"))
    return written.filter("kind is not null").join(latest, ["doc_id", "micro_batch"]).select(*OVERLAY_SCHEMA.names)


# --- workbooks -> landed lines ----------------------------------------------------------

def export_landing_stream(files: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every order workbook that arrives exactly once, under ``out``.

    ``files`` streams ``(path, modified_at, content)``, from a table of waiting files or
    from :func:`packline.sources.workbooks.arriving_workbooks`. A micro-batch that runs
    again, and a file that arrives again, land nothing. Files that cannot be read go to
    the intake's rejects.
    """
    intake = WorkbookIntake(files.sparkSession, out)

    def land(batch: DataFrame, batch_id: int) -> None:
        intake.land(batch)

    writer = files.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)
