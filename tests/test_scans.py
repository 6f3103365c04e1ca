"""Scan classification, lookups as of scan time, the current order and keystroke sessions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from packline.operators import scans as sc
from rows import at, seen, table

ORDER_A = "26030200000AAA"
ORDER_B = "26030200000BBB"


def registry(spark):
    return table(
        spark,
        "order_registry",
        [
            {"row_key": "KA", "order_number": ORDER_A, "first_seen_at": at(-10), "store": "Harbor"},
            {"row_key": "KA2", "order_number": ORDER_A, "first_seen_at": at(-5), "store": "Harbor"},
            {"row_key": "KB", "order_number": ORDER_B, "first_seen_at": at(1000), "store": "Harbor"},
        ],
    )


def outcomes(spark, scans):
    events = table(spark, "scan_events", scans)
    looked = sc.lookup_orders(sc.classify(sc.distinct_scans(events)), registry(spark))
    return {r.scan_id: r for r in sc.scan_outcomes(sc.attach_current_order(looked)).collect()}


def scan(i, t, text, station=1):
    return {"scan_id": i, "station_id": station, "ts": at(t), "input": text}


def test_command_applies_to_last_found_order(spark):
    got = outcomes(spark, [scan(1, 0, "PRINT"), scan(2, 1, ORDER_A), scan(3, 2, "26030200000ZZZ"), scan(4, 3, " RTS&P "), scan(4, 3, " RTS&P ")])
    assert [(got[i].outcome, got[i].row_key, got[i].after_failed_lookup) for i in (1, 2, 3, 4)] == [
        ("no_order", None, False),
        ("found", "KA", False),
        ("not_found", None, False),
        ("accepted", "KA", True),
    ]


def test_registry_seen_only_by_scan_time(spark):
    got = outcomes(spark, [scan(1, 0, ORDER_B), scan(2, 2000, ORDER_B)])
    assert (got[1].outcome, got[2].outcome, got[2].row_key) == ("not_found", "found", "KB")


def test_current_order_carries_across_days_and_stations_stay_apart(spark):
    day = 86400
    got = outcomes(
        spark,
        [
            scan(1, 0, ORDER_A),
            scan(2, day + 5, "26030200000ZZZ"),
            scan(3, 3 * day, "READY TO SHIP"),
            scan(4, 3 * day + 1, "PRINT", station=2),
            scan(5, 3 * day + 2, ""),
            scan(6, 3 * day + 3, "4200"),
        ],
    )
    assert (got[3].outcome, got[3].row_key, got[3].after_failed_lookup) == ("accepted", "KA", True)
    assert got[4].outcome == "no_order"
    assert (got[5].outcome, got[6].outcome) == ("empty", "partial")


def test_actions_of_accepted_commands(spark):
    events = table(spark, "scan_events", [scan(1, 0, ORDER_A), scan(2, 1, "RTS&P"), scan(3, 2, "READY TO SHIP")])
    looked = sc.lookup_orders(sc.classify(sc.distinct_scans(events)), registry(spark))
    acts = sc.scan_actions(sc.scan_outcomes(sc.attach_current_order(looked))).orderBy("scan_id", "action_seq").collect()
    assert [(r.scan_id, r.action_seq, r.action, r.row_key) for r in acts] == [(2, 1, "ship", "KA"), (2, 2, "print", "KA"), (3, 1, "ship", "KA")]


def key(seq, t, ch, station=1):
    return {"key_seq": seq, "station_id": station, "ts": at(t), "ch": ch}


def test_sessions_split_after_more_than_two_seconds(spark):
    keys = table(spark, "keystrokes", [key(1, 0, "a"), key(2, 2, "b"), key(2, 2, "b"), key(3, 4.001, "\n"), key(4, 0.5, "z", station=2)])
    got = sc.scan_sessions(keys).orderBy("station_id", "scan_start").collect()
    assert [(r.station_id, r.n_keys, r.text) for r in got] == [(1, 2, "ab"), (1, 1, "\n"), (2, 1, "z")]


def test_idle_signals_every_thirty_minutes(spark):
    events = table(spark, "scan_events", [scan(1, 0, "x"), scan(2, 61 * 60, "x"), scan(3, 121 * 60, "x"), scan(4, 0, "y", station=2)])
    got = sorted((r.station_id, r.signal_at) for r in sc.idle_refreshes(sc.classify(sc.distinct_scans(events))).collect())
    assert got == [(1, seen(30 * 60)), (1, seen(60 * 60)), (1, seen(91 * 60))]


def test_sessions_continue_across_hours_and_restart_after_silence(spark):
    hour = 3600
    keys = table(
        spark,
        "keystrokes",
        [key(1, hour - 0.5, "4"), key(2, hour + 1.0, "2"), key(3, hour + 2.0, "\n"), key(4, 3 * hour, "P"), key(5, 3 * hour + 2.0, "X")],
    )
    got = sc.scan_sessions(keys, chunk_micros=hour * 1_000_000).orderBy("scan_start").collect()
    assert [(r.n_keys, r.text) for r in got] == [(3, "42\n"), (2, "PX")]


def _brute_force_current_order(scans):
    """Per station in (ts, scan_id) order: the last found key and whether a failed lookup followed it."""
    out = {}
    for station in {s["station_id"] for s in scans}:
        current, failed = None, False
        for s in sorted((s for s in scans if s["station_id"] == station), key=lambda s: (s["ts"], s["scan_id"])):
            if s["kind"] == "order":
                if s["found"]:
                    current, failed = s["row_key"], False
                else:
                    failed = True
            elif s["kind"] == "command":
                out[s["scan_id"]] = (current, current is not None and failed)
    return out


def test_current_order_matches_brute_force_across_many_chunks(spark):
    import random

    rnd = random.Random(3)
    scans = []
    for i in range(600):
        kind = rnd.choice(["order", "order", "command", "command", "empty"])
        found = rnd.random() < 0.6 if kind == "order" else None
        scans.append(
            {
                "scan_id": i,
                "station_id": rnd.randint(1, 3),
                "ts": at(rnd.choice([rnd.uniform(0, 40), rnd.uniform(0, 400), rnd.uniform(1000, 1300)])),
                "text": "x",
                "kind": kind,
                "found": found,
                "row_key": f"K{i}" if found else None,
            }
        )
    df = spark.createDataFrame(
        [(s["scan_id"], s["station_id"], s["ts"], s["text"], s["kind"], s["found"], s["row_key"]) for s in scans],
        "scan_id long, station_id long, ts timestamp, text string, kind string, found boolean, row_key string",
    )
    got = sc.attach_current_order(df, chunk_micros=10_000_000).filter("kind = 'command'").collect()
    expected = _brute_force_current_order(scans)
    assert {r.scan_id: (r.current_key, r.after_failed_lookup) for r in got} == expected


def test_sessions_and_idle_signals_match_brute_force_with_small_chunks(spark):
    import random

    rnd = random.Random(8)
    keys = [key(i, round(rnd.uniform(0, 90), 3), rnd.choice("AB\n"), station=rnd.randint(1, 2)) for i in range(400)]
    got = sc.scan_sessions(table(spark, "keystrokes", keys), chunk_micros=5_000_000).collect()
    expected = []
    for station in (1, 2):
        run = sorted((k for k in keys if k["station_id"] == station), key=lambda k: (k["ts"], k["key_seq"]))
        current = []
        for k in run:
            if current and (k["ts"] - current[-1]["ts"]).total_seconds() > 2:
                expected.append((station, "".join(c["ch"] for c in current)))
                current = []
            current.append(k)
        if current:
            expected.append((station, "".join(c["ch"] for c in current)))
    assert sorted((r.station_id, r.text) for r in got) == sorted(expected)

    times = sorted({(k["station_id"], k["ts"]) for k in keys})
    events = table(spark, "scan_events", [scan(i, (t - at(0)).total_seconds(), "x", station=s) for i, (s, t) in enumerate(times)])
    idle = sc.idle_refreshes(sc.classify(sc.distinct_scans(events)), idle_micros=7_000_000, chunk_micros=5_000_000)
    signals = sorted((r.station_id, r.signal_at) for r in idle.collect())
    want = []
    for station in (1, 2):
        ts = [t for s, t in times if s == station]
        for a, b in zip(ts, ts[1:]):
            k = 1
            while a + dt.timedelta(seconds=7 * k) < b:
                want.append((station, (a + dt.timedelta(seconds=7 * k)).replace(tzinfo=None)))
                k += 1
    assert signals == sorted(want)


@pytest.mark.parametrize("chunk", [7_000_000, 3_600_000_000])
def test_first_mark_at_or_after_each_event(spark, chunk):
    import bisect
    import random

    rng = random.Random(5)
    times = [rng.randrange(0, 400) for _ in range(120)]
    marks = sorted({rng.randrange(0, 380) for _ in range(25)})
    events = spark.createDataFrame([(i, at(t)) for i, t in enumerate(times)] + [(-1, None)], "n long, ts timestamp")
    found = sc.first_at_or_after(events, "ts", spark.createDataFrame([(at(m),) for m in marks] * 2, "signal timestamp"), "signal", chunk)
    want = {i: seen(marks[k]) if (k := bisect.bisect_left(marks, t)) < len(marks) else None for i, t in enumerate(times)}
    assert {r.n: r.signal for r in found.collect() if r.n >= 0} == want
    assert found.columns == ["n", "ts", "signal"] and found.count() == 121
    assert sc.first_at_or_after(events, "ts", events.where("n < -1").select(F.col("ts").alias("signal")), "signal").where("signal is not null").count() == 0
