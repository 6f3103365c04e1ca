"""Clustering against brute force, on small vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from packline.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def by_hand(rows, k, rounds, width, scale):
    """``{vec_id: (cluster, distance)}`` by comparing all distances, with Python integers."""
    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    middles = [v for _, v in kept[:k]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda v: min(range(len(middles)), key=lambda c: (gap(v, middles[c]), c))
    for _ in range(rounds):
        held = {}
        for _, v in kept:
            held.setdefault(place(v), []).append(v)
        middles = [[sum(x) // len(held[c]) for x in zip(*held[c])] if c in held else m for c, m in enumerate(middles)]
    return sorted((i, place(v), gap(v, middles[place(v)])) for i, v in kept), middles


@pytest.mark.parametrize("parts", [1, 5])
def test_clusters_equal_brute_force_with_ties_and_repeats(spark, parts):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-3, 4, 6) / 4).tolist()) for i in range(400)]
    rows += [rows[7], rows[7], (900, [2.0**19, -(2.0**19), 0.0, 1.0, 2.0, 3.0])]
    odd = [(901, None), (902, []), (903, [1.0] * 5), (904, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (905, [float("nan")] * 6), (906, [float("inf")] + [0.0] * 5), (907, [1e300] * 6)]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], SCHEMA).repartition(parts)
    found, middles = centroids.cluster(df, k=7, width=6)
    want, by_sums = by_hand(rows, 7, 3, 6, 64)
    assert sorted(map(tuple, found.collect())) == want and middles.tolist() == by_sums
    out = centroids.with_inertia(found, middles).collect()
    assert {r.inertia for r in out} == {sum(d for _, _, d in want)}
    assert all(r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster) for r in out)
    assert all(r.centroid_sha256 == hashlib.sha256(",".join(map(str, by_sums[r.cluster])).encode()).hexdigest() for r in out)


def test_few_vectors_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0], ""), (5, [1.0, 2.0], ""), (6, [9.0, 9.0], "")], SCHEMA)
    found, middles = centroids.cluster(df, width=2)
    assert len(middles) == 3 and {r.vec_id: r.distance for r in found.collect()} == {None: 0, 5: 0, 6: 0}
    none, middles = centroids.cluster(df.where("vec_id < 0"), width=2)
    assert len(middles) == 0 and centroids.with_inertia(none, middles).count() == 0
