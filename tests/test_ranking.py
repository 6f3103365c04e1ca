"""Group ranks from bounded pieces equal a per-group sort, also for a hot group and key."""

import random

import pytest

from packline.operators import exports as ex
from packline.operators.ranking import rank_by_key_then_position
from rows import line, table


@pytest.mark.parametrize("bucket_rows", [1, 7, 100, 1 << 16])
def test_rank_matches_sorting_each_group(spark, bucket_rows):
    rnd = random.Random(bucket_rows)
    rows = [("hot", rnd.choice(["a", "b", None, "é"]), i * 3 + 1) for i in range(2000)]
    rows += [(f"g{k}", rnd.choice(["a", "b", "c", None]), i) for k in range(30) for i in range(rnd.randint(1, 30))]
    df = spark.createDataFrame(rows, "g string, key string, pos long")
    got = rank_by_key_then_position(df, ["g"], "key", "pos", "rank", bucket_rows).collect()
    assert len(got) == len(rows)
    expected = {}
    by_group = {}
    for g, key, pos in rows:
        by_group.setdefault(g, []).append((key is None, key or "", pos))
    for g, items in by_group.items():
        for i, (_, _, pos) in enumerate(sorted(items)):
            expected[(g, pos)] = i + 1
    assert {(r.g, r.pos): r.rank for r in got} == expected


def test_lines_of_an_order_are_shuffled_once(spark):
    lines = table(spark, "export_lines", [line(row_idx=i, order_no=float(i % 3)) for i in range(9)])
    orders = ex.order_summary(ex.placed_slip_lines(lines))
    assert orders._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.order_no, r.first_row, r.n_lines) for r in orders.collect()} == {(0, 0, 3), (1, 1, 3), (2, 2, 3)}


def test_ranked_rows_and_their_counts_are_shuffled_little(spark):
    """Once for the rows, and for their counts: to their bucket, their group and back."""
    rows = spark.createDataFrame([("g", "a", 1), ("g", None, 2), ("g", "a", 3)], "g string, key string, pos long")
    ranked = rank_by_key_then_position(rows, ["g"], "key", "pos", "rank")
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    assert {(r.pos, r.rank) for r in ranked.collect()} == {(1, 1), (3, 2), (2, 3)}
