"""Greedy page fill: hand-worked cases and a brute-force check across chunk borders."""

import random

import pytest

from packline.operators.pagination import paginate


def brute_force(heights, top=6, close=80):
    out, cursor, page, slot = [], top, 1, 0
    for h in heights:
        slot += 1
        out.append((page, slot))
        cursor += h
        if cursor >= close:
            page, slot, cursor = page + 1, 0, top
    return out


def run(spark, groups, chunk_rows):
    rows = [(g, i + 1, h) for g, hs in groups.items() for i, h in enumerate(hs)]
    df = spark.createDataFrame(rows, "g string, rank long, h int")
    got = paginate(df, by=["g"], order="rank", height="h", chunk_rows=chunk_rows).collect()
    return {(r.g, r.rank): (r.page_no, r.slot) for r in got}


def page_sizes(placed, group):
    sizes = {}
    for (g, _), (page, _) in placed.items():
        if g == group:
            sizes[page] = sizes.get(page, 0) + 1
    return [sizes[p] for p in sorted(sizes)]


@pytest.mark.parametrize(
    "height,count,sizes",
    [(3, 26, [25, 1]), (5, 16, [15, 1]), (7, 33, [11, 11, 11])],
)
def test_page_sizes(spark, height, count, sizes):
    placed = run(spark, {"b": [height] * count}, chunk_rows=4096)
    assert page_sizes(placed, "b") == sizes


@pytest.mark.parametrize("chunk_rows", [1, 5, 7, 4096])
def test_matches_brute_force_across_chunks(spark, chunk_rows):
    rnd = random.Random(chunk_rows)
    groups = {f"g{k}": [rnd.choice([3, 5, 7]) for _ in range(rnd.randint(1, 120))] for k in range(6)}
    placed = run(spark, groups, chunk_rows)
    for g, hs in groups.items():
        assert [placed[(g, i + 1)] for i in range(len(hs))] == brute_force(hs)


def test_chunks_are_shuffled_once(spark):
    placed = paginate(spark.range(1, 40).selectExpr("'b' AS g", "id AS rank", "5 AS h"), by=["g"], order="rank", height="h", chunk_rows=7)
    assert placed.count() == len(placed.collect()) == 39
    assert "ReusedExchange" in placed._jdf.queryExecution().executedPlan().toString()
