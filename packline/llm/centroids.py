"""Clustering of vectors around centroids, in exact integers, by a tournament of bisectors.

Two centroids are divided by the plane halfway between them. Its normal and threshold
are integers, so the sign of one product tells which of the two a vector is nearer to.
For every pair they are worked out once per task; a vector then finds its centroid by
one test fewer than there are centroids, in which each loser drops out. A vector on the
plane stays with the smaller number. Only the winner's distance is ever computed.

Tasks send one sum per centroid and component, so what comes to the driver depends on
the number of centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packline.llm.tables import kept

LARGEST = 1 << 26  # components beyond it, scaled, would take distances out of 64 bits
ROWS = 16_384


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``(vec_id, vector)``: components times ``scale``, rounded down; vectors that do not qualify are left out."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits = (F.size("embedding") == width) & F.forall("scaled", lambda x: F.coalesce(x.between(-LARGEST, LARGEST), F.lit(False)))
    return vectors.select("vec_id", "embedding", scaled.alias("scaled")).where(fits).select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``normals[i, j]`` and ``thresholds[i, j]``: a vector is nearer to j than to i if its product with the normal is above the threshold."""
    squares = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(vectors: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid, the smaller of two at equal distance."""
    best = np.zeros(len(vectors), dtype=np.int64)
    for other in range(1, len(normals)):
        side = np.einsum("ij,ij->i", vectors, normals[best, other]) - thresholds[best, other]
        best[side > 0] = other
    return best


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, vectors and centroid numbers, some thousand rows at a time."""
    planes = bisectors(centroids)
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            vectors = rows.column(1).flatten().to_numpy().reshape(len(rows), -1).astype(np.int64)
            yield rows.column(0), vectors, nearest(vectors, *planes)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The task's sum for each centroid and component, and how many vectors are in it."""
    sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
    for _, vectors, best in _assigned(batches, centroids):
        np.add.at(sums, best, vectors)
        sizes += np.bincount(best, minlength=len(sizes))
    number, place = np.indices(sums.shape)
    columns = [number.ravel(), place.ravel(), sums.ravel(), np.repeat(sizes, sums.shape[1])]
    yield pa.record_batch([pa.array(c) for c in columns], names=["cluster", "place", "total", "n"])


def _distances(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, vectors, best in _assigned(batches, centroids):
        apart = vectors - centroids[best]
        yield pa.record_batch([ids, pa.array(best.astype(np.int32)), pa.array((apart * apart).sum(axis=1))], names=["vec_id", "cluster", "distance"])


def first_centroids(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors whose ids, after ``seed``, have the smallest SHA-256; a null id comes last."""
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()], dtype=np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    sums = vectors.mapInArrow(lambda b: _sums(b, centroids), "cluster long, place long, total long, n long")
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    after = centroids.copy()
    for r in sums.groupBy("cluster", "place").agg(exact("total"), exact("n")).where("n > 0").collect():
        after[r.cluster, r.place] = int(r.total) // int(r.n)
    return after


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: str = "1:") -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of every vector, and the final centroids, a row each.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns play no part. Components
    are multiplied by ``scale`` and rounded down, and all that follows is exact. A vector
    takes no part if it is null, has not ``width`` components, or has one that is null,
    not finite or, scaled, beyond ``LARGEST``. Repeated rows count as often as they
    occur, and fewer than ``k`` vectors make fewer centroids. Without any vector there
    are no rows. ``distance`` is squared.
    """
    whole = kept(whole_vectors(vectors, width, scale), "whole-vectors")
    centroids = first_centroids(whole, k, seed).reshape(-1, width)
    found = whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(whole, centroids)
        found = whole.mapInArrow(lambda b: _distances(b, centroids), found.schema)
    return found, centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the distances summed over each cluster and over all, and a digest of the cluster's centroid."""
    spark = assigned.sparkSession
    rows = kept(assigned, "assigned-vectors")
    total: Column = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = {r.cluster: int(r.total) for r in rows.groupBy("cluster").agg(total.alias("total")).collect()}
    digests = [(i, sums.get(i, 0), sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, components string")
    named = named.select("cluster", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
    return rows.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
