"""Exact top-k inner products between a query set and all vectors, by score histograms.

No list of scores ever leaves a task. Vectors are cut into chunks, queries into
blocks, and every block meets every chunk. In each pass the chunks count, per
query, how many of their best scores fall into each of some equal bins of the range
that is known to hold the k-th best; the summed counts narrow that range to one bin.
Two or three passes find the exact k-th score. A last one returns what lies above
it, and of those equal to it the smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packline.llm.tables import kept

BINS = 2048
CHUNK = 4096
BLOCK = 1024


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The vectors whose components are all finite, each times ``scale`` and rounded down."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten()
    values = flat.to_numpy(zero_copy_only=False)  # null components become NaN
    ends = np.cumsum(sizes)
    wrong = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    good = (sizes > 0) & (wrong[ends] == wrong[ends - sizes]) & ids.is_valid().to_numpy(zero_copy_only=False)
    values = np.floor(np.where(np.isfinite(values), values, 0) * scale)
    return ids.fill_null(0).to_numpy(zero_copy_only=False)[good], [values[e - n : e] for e, n in zip(ends[good], sizes[good])]


def _matrix(rows: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def _chunks(batches: Iterator[pa.RecordBatch], scale: int, size: int) -> Iterator[pa.RecordBatch]:
    """Vectors as matrices of ``size`` rows, in the order they come."""
    for batch in batches:
        ids, rows = whole_vectors(batch.column(1), batch.column(2), scale)
        for at in range(0, len(rows), size):
            part = rows[at : at + size]
            m = _matrix(part, max(map(len, part)))
            columns = [batch.column(0).slice(0, 1), pa.array([ids[at : at + size].astype("<i8").tobytes()], pa.binary()), pa.array([m.tobytes()], pa.binary()), pa.array([math.sqrt((m * m).sum(axis=1).max())])]
            yield pa.record_batch(columns, names=["block", "ids", "matrix", "longest"])


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and their integer scores; a vector's own score is the lowest there is."""
    queries, ids = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
    q, c = (np.frombuffer(row[k], np.float64).reshape(n, -1) for k, n in (("queries", len(queries)), ("matrix", len(ids))))
    width = min(q.shape[1], c.shape[1])
    q, c = q[:, :width], c[:, :width]
    if len(q) and len(c) and width * np.abs(q).max() * np.abs(c).max() >= 2**53:
        q, c = q.astype(np.int64), c.astype(np.int64)
    scores = (q @ c.T).astype(np.int64)
    scores[queries[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    return queries, ids, scores


def _count(batches: Iterator[pa.RecordBatch], span: int, width: int) -> Iterator[pa.RecordBatch]:
    """Per query, how many of a chunk's best scores lie in each bin of the query's range."""
    for batch in batches:
        for row in batch.to_pylist():
            queries, _, scores = _scores(row)
            found = []
            for q, s, low, need in zip(queries.tolist(), scores, row["lows"], row["needs"]):
                s = s[(s >= low) & (s - low < span)]
                if len(s) > need:
                    s = np.partition(s, len(s) - need)[len(s) - need :]
                bins, n = np.unique((s - low) // width, return_counts=True)
                found.append((np.full(len(bins), q), bins, n))
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["query_id", "bin", "n"])


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per query, a chunk's scores above the k-th, and as many equal ones as may be needed."""
    for batch in batches:
        for row in batch.to_pylist():
            queries, ids, scores = _scores(row)
            found = []
            for q, s, low, need in zip(queries.tolist(), scores, row["lows"], row["needs"]):
                equal = np.flatnonzero(s == low)
                at = np.concatenate([np.flatnonzero(s > low), equal[np.argsort(ids[equal], kind="stable")[:need]]])
                found.append((np.full(len(at), q), ids[at], s[at]))
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best vectors other than itself.

    Both tables have ``vec_id`` and ``embedding``. Components are multiplied by
    ``scale`` and rounded down, and scores are exact integers (up to 64 bits). Equal
    scores rank by smaller ``vec_id``. A vector that is null or empty or holds a null
    or non-finite component takes no part; of two lengths, the longer one's further
    components count for nothing. Fewer than ``k`` vectors are all returned.
    Of queries that repeat a ``vec_id`` the smallest vector asks; vectors that repeat one all count.
    """
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shape = "block long, ids binary, matrix binary, longest double"
    blocks = max(1, -(-queries.count() // BLOCK))
    chunks = kept(vectors.select(F.lit(0).cast("long").alias("block"), "vec_id", "embedding").mapInArrow(lambda b: _chunks(b, scale, CHUNK), shape), "vector-chunks")
    # A block's rows come together in one batch for each task; what a batch splits are blocks of their own.
    placed = queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "embedding").repartition(blocks, "block")
    asked = kept(placed.mapInArrow(lambda b: _chunks(b, scale, BLOCK), shape).select(F.xxhash64("ids").alias("block"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), "longest"), "query-blocks")
    size = (chunks.agg(F.max("longest")).first()[0] or 0.0) * (asked.agg(F.max("longest")).first()[0] or 0.0)
    bound = min(int(size * (1 + 1e-9)) + 1, 2**62)

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["query_ids"], "<i8")
                yield pa.record_batch([pa.array([row["block"]] * len(ids)), pa.array(np.arange(len(ids))), pa.array(ids)], names=["block", "place", "query_id"])

    state = asked.select("block", "query_ids").mapInArrow(ids_of, "block long, place long, query_id long")
    state = state.select("*", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))

    def met(state: DataFrame) -> DataFrame:
        """Every query block, with where its queries stand, beside every chunk."""
        ordered = F.array_sort(F.collect_list(F.struct("place", "low", "need")))
        stand = state.groupBy("block").agg(ordered.alias("s")).select("block", F.col("s.low").alias("lows"), F.col("s.need").alias("needs"))
        names = asked.agg(F.collect_list("block").alias("blocks"))  # one number for each thousand queries
        beside = chunks.drop("block", "longest").join(F.broadcast(names)).select("ids", "matrix", F.explode("blocks").alias("block"))
        return beside.join(asked.drop("longest").join(stand, "block"), "block").drop("block")

    width = 2 * bound + 1
    while width > 1:
        span, width = width, -(-width // BINS)
        counts = met(state).mapInArrow(lambda b, s=span, w=width: _count(b, s, w), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        downwards = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = counts.withColumn("up_to", F.sum("n").over(downwards)).join(state.select("query_id", "need").distinct(), "query_id").where("up_to >= need")
        highest = reached.groupBy("query_id").agg(F.max_by(F.struct("bin", (F.col("need") - F.col("up_to") + F.col("n")).alias("need")), "bin").alias("at"))
        # A query with fewer than k vectors reaches its count nowhere, and keeps the lowest bound: it takes them all.
        narrowed = state.join(highest, "query_id", "left")
        state = kept(narrowed.select("block", "place", "query_id", F.coalesce(F.col("low") + F.col("at.bin") * width, "low").alias("low"), F.coalesce("at.need", "need").alias("need")), "query-ranges")
    best = met(state).mapInArrow(_select, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
