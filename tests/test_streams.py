"""Streaming jobs over several micro-batches and a restart equal their batch forms."""

import random

from pyspark.sql import functions as F

from packline.operators import scans as sc
from packline.sources.tables import SCHEMAS
from packline.streaming import jobs
from rows import at, table

ORDERS = [f"2603020000{i:04d}" for i in range(8)]


def _scans(n=240, seed=4):
    rnd = random.Random(seed)
    rows, t = [], 0.0
    for i in range(n):
        t += rnd.choice([1, 5, 40, 600, 2400])
        text = rnd.choice(ORDERS + ["2603029999ZZZ", "PRINT", "RTS&P", "READY TO SHIP", "", "42"])
        rows.append({"scan_id": i, "station_id": rnd.randint(1, 3), "ts": at(t), "input": text})
    return rows


def _registry(spark):
    rows = [{"row_key": f"K{i}", "order_number": o, "first_seen_at": at(i * 3000), "store": "Harbor"} for i, o in enumerate(ORDERS)]
    return table(spark, "order_registry", rows)


def _arrive(spark, rows, folder, parts):
    size = -(-len(rows) // parts)
    for n in range(parts):
        table(spark, "scan_events", rows[n * size:(n + 1) * size]).coalesce(1).write.parquet(f"{folder}/part={n:03d}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMAS["scan_events"]).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_command_stream_carries_station_state_across_batches_and_restart(spark, tmp_path):
    rows = _scans()
    registry = _registry(spark)
    inp, outcomes, actions, ck = (str(tmp_path / n) for n in ("in", "outcomes", "actions", "ck"))
    _arrive(spark, rows[:120], inp + "/a", 3)
    _run(jobs.command_stream(_stream(spark, inp), registry, outcomes, actions, ck))
    closing = {"scan_id": 10**6, "station_id": -1, "ts": at(10**7), "input": ""}
    _arrive(spark, rows[120:] + [closing], inp + "/b", 3)
    _run(jobs.command_stream(_stream(spark, inp), registry, outcomes, actions, ck))

    events = table(spark, "scan_events", rows)
    batch = sc.scan_outcomes(sc.attach_current_order(sc.lookup_orders(sc.classify(sc.distinct_scans(events)), registry)))
    cols = ["scan_id", "station_id", "ts", "outcome", "row_key", "after_failed_lookup"]
    got = spark.read.parquet(outcomes).select(*cols).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, batch.select(*cols).collect()))
    acts = spark.read.parquet(actions).select("scan_id", "action_seq", "action", "row_key").collect()
    expected = sc.scan_actions(batch).select("scan_id", "action_seq", "action", "row_key").collect()
    assert sorted(map(tuple, acts)) == sorted(map(tuple, expected))


def test_idle_and_kind_count_streams_over_several_batches(spark, tmp_path):
    rows = _scans(seed=9)
    closing = {"scan_id": 10**6, "station_id": -1, "ts": at(10**7), "input": ""}
    _arrive(spark, rows + [closing], str(tmp_path / "in"), 5)

    idle_out, idle_ck = str(tmp_path / "idle"), str(tmp_path / "idle_ck")
    _run(jobs.idle_refresh_stream(_stream(spark, str(tmp_path / "in")), idle_out, idle_ck))
    classified = sc.classify(sc.distinct_scans(table(spark, "scan_events", rows)))
    expected = sc.idle_refreshes(classified).collect()
    assert sorted(map(tuple, spark.read.parquet(idle_out).collect())) == sorted(map(tuple, expected))

    kinds_out, kinds_ck = str(tmp_path / "kinds"), str(tmp_path / "kinds_ck")
    _run(jobs.scan_kind_counts_stream(_stream(spark, str(tmp_path / "in")), kinds_out, kinds_ck))
    counts = classified.groupBy("station_id", F.date_trunc("minute", "ts").alias("minute"), "kind").agg(F.count(F.lit(1)).alias("n"))
    got = spark.read.parquet(kinds_out).select("station_id", "minute", "kind", "n").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, counts.collect()))


def test_session_stream_over_several_batches(spark, tmp_path):
    rnd = random.Random(2)
    keys, t = [], 0.0
    for i in range(300):
        t += rnd.choice([0.01, 0.02, 0.03, 2.0, 2.5, 30.0])
        keys.append({"key_seq": i, "station_id": rnd.randint(1, 2), "ts": at(round(t, 3)), "ch": rnd.choice("AB7\n")})
    closing = {"key_seq": 10**6, "station_id": -1, "ts": at(10**6), "ch": "\n"}
    rows = keys + [closing]
    size = -(-len(rows) // 4)
    for n in range(4):
        table(spark, "keystrokes", rows[n * size:(n + 1) * size]).coalesce(1).write.parquet(str(tmp_path / "in" / f"part={n}"))
    stream = spark.readStream.schema(SCHEMAS["keystrokes"]).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
    _run(jobs.scan_sessions_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck")))
    cols = ["station_id", "scan_start", "scan_end", "n_keys", "text"]
    got = spark.read.parquet(str(tmp_path / "out")).select(*cols).collect()
    expected = sc.scan_sessions(table(spark, "keystrokes", keys)).select(*cols).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_live_lookups_find_orders_registered_while_scanning(spark, tmp_path):
    """Rows of both streams arrive in any order, some captures later than the scans that need them."""
    from packline.operators import registry as rg

    rnd = random.Random(9)
    scans, start = _scans(150), _registry(spark).where("row_key in ('K0', 'K1')")
    captures = [
        {"capture_seq": i, "captured_at": at(rnd.randrange(0, 60_000)), "row_key": rnd.choice([None, *(f"K{k}" for k in range(8))]), "row_text": "", "tab": rnd.choice(["PAID", "UNPAID"]), "page_no": 1}
        for i in range(60)
    ]
    for c in captures:
        c["row_text"] = f"{ORDERS[int(c['row_key'][1:])]}\nHarbor" if c["row_key"] else "none"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    parts = {"scan_events": rnd.sample(scans, len(scans)), "listing_rows": rnd.sample(captures, len(captures))}
    for n in range(3):
        for name, rows in parts.items():
            table(spark, name, [*rows[n::3], *rows[:2]]).coalesce(1).write.parquet(f"{tmp_path}/{name}/part={n}")
        streams = [spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/{name}") for name in parts]
        _run(jobs.live_scan_lookup_stream(*streams, start, out, ck))
        arrived = {name: table(spark, name, [r for k in range(n + 1) for r in rows[k::3]] + rows[:2]) for name, rows in parts.items()}
        grown = start.unionByName(rg.new_orders(rg.first_seen_orders(arrived["listing_rows"]), start))
        batch = sc.scan_outcomes(sc.attach_current_order(sc.lookup_orders(sc.classify(sc.distinct_scans(arrived["scan_events"])), grown)))
        want = sorted(map(tuple, batch.select(*jobs.OUTCOME_COLUMNS).collect()))
        assert sorted(map(tuple, jobs.live_outcomes(spark, out).collect())) == want
