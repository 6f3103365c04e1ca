"""Find benchmark items inside documents, even with their parts in another order.

Items and documents are compared, in lower case, by greedy string tiling over words. Runs of a few
words, hashed while rolling over the text, are the seeds. Documents and items that
share seeds are joined on them; of each such pair, seeds that continue each other
make up the longest common runs. The longest is marked as a tile again and again,
without overlaps on either side, until none is left. A document contains an item
if tiles cover enough of the item's words, wherever they lie.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.llm.words import shingle_hashes, text_slices, word_hashes

SEED_WORDS = 4
COVERAGE = 0.6
_FILTER_BITS = 22  # slots of the table that tells which seeds any item has


def _seeds(batches: Iterator[pa.RecordBatch], size: int, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``(id, seed, place, words)`` of every run of ``size`` words, or of those in a wanted slot."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for at, texts in text_slices(batch.column(1)):
            words, first = word_hashes(pc.utf8_lower(texts))
            seeds = shingle_hashes(words, size)
            row = np.repeat(np.arange(len(texts)), np.diff(first))[: len(seeds)]
            inside = np.arange(len(seeds)) + size <= first[row + 1]
            if wanted is not None:
                inside &= wanted[seeds >> np.uint64(64 - _FILTER_BITS)]
            place = np.flatnonzero(inside)
            row = row[place]
            columns = [ids[at + row].astype(np.int64), seeds[place].astype(np.int64), place - first[row], np.diff(first)[row]]
            yield pa.record_batch([pa.array(c) for c in columns], names=["id", "seed", "place", "words"])


def covered_words(item: np.ndarray, doc: np.ndarray, size: int) -> int:
    """Words of an item under greedy tiles, from the places where it and a document share seeds."""
    order = np.lexsort((item, doc - item))
    item, doc = item[order].astype(np.int64), doc[order].astype(np.int64)
    fresh = np.ones(len(item), dtype=bool)
    fresh[1:] = (np.diff(doc - item) != 0) | (np.diff(item) != 1)
    begin = np.flatnonzero(fresh)
    length = np.diff(np.append(begin, len(item))) + size - 1
    runs = list(zip((-length).tolist(), item[begin].tolist(), doc[begin].tolist()))
    heapq.heapify(runs)
    in_item, in_doc = set(), set()
    within_reach = len({k for n, a, _ in runs for k in range(a, a - n)})
    while runs and len(in_item) < within_reach:
        n, a, b = heapq.heappop(runs)
        free = [k for k in range(-n) if a + k not in in_item and b + k not in in_doc]
        if len(free) == -n:
            in_item.update(range(a, a - n))
            in_doc.update(range(b, b - n))
            continue
        for _, part in itertools.groupby(enumerate(free), lambda x: x[1] - x[0]):  # what earlier tiles left of it
            part = [k for _, k in part]
            if len(part) >= size:
                heapq.heappush(runs, (-len(part), a + part[0], b + part[0]))
    return len(in_item)


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = SEED_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, item_id, covered_words, item_words, coverage)`` of every document that holds an item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Null
    and empty texts hold nothing; an item with fewer than ``size`` words is never found.
    Repeated rows give one result.
    """
    shape = "id long, seed long, place long, words long"
    items = benchmark.where("item_id is not null").select("item_id", "text").dropDuplicates(["item_id"]).mapInArrow(lambda b: _seeds(b, size, None), shape)
    # The filter has a fixed size, however large the benchmark; it only spares seeds that no item has.
    slots = items.select(F.shiftrightunsigned("seed", 64 - _FILTER_BITS).alias("slot")).distinct().toPandas()["slot"]
    wanted = np.zeros(1 << _FILTER_BITS, dtype=bool)
    wanted[slots.to_numpy(dtype=np.int64)] = True
    packed = np.packbits(wanted)
    table = docs.sparkSession.sparkContext.broadcast(packed)

    def doc_seeds(batches):
        yield from _seeds(batches, size, np.unpackbits(table.value).astype(bool))

    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(doc_seeds, shape)
    found = found.select(F.col("id").alias("doc_id"), "seed", F.col("place").alias("doc_place"))
    items = items.select(F.col("id").alias("item_id"), "seed", F.col("place").alias("item_place"), F.col("words").alias("item_words"))
    pairs = found.join(items, "seed").groupBy("doc_id", "item_id", "item_words").agg(
        F.collect_set(F.struct("item_place", "doc_place")).alias("places"), F.count_distinct("item_place").alias("seeds")
    )
    # Tiles have ``size`` words at least, so that each ``size`` covered words take a shared seed or more.
    likely = pairs.where(F.col("seeds") * size >= coverage * F.col("item_words"))

    @F.pandas_udf("long")
    def covered(item: pd.Series, doc: pd.Series) -> pd.Series:
        return pd.Series([covered_words(np.asarray(a), np.asarray(b), size) for a, b in zip(item, doc)], dtype="int64")

    tiled = likely.withColumn("covered_words", covered("places.item_place", "places.doc_place"))
    rated = tiled.withColumn("coverage", F.col("covered_words") / F.col("item_words"))
    return rated.where(F.col("coverage") >= coverage).select("doc_id", "item_id", "covered_words", "item_words", "coverage")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs`` that hold no benchmark item."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
