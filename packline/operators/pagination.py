"""Greedy page fill of printed tables, as a chunked parallel scan.

A page starts with its cursor at ``top`` half-lines. Each row is placed on the
current page and moves the cursor down by its height; when the cursor reaches
``close`` the page is closed, the crossing row stays on it, and the next row
starts a new page at ``top``. Overshoot is discarded at every break, so page
numbers are not a running sum divided by the page capacity.

A page that starts at a given row ends where the running sum of heights has grown by
one page, which a binary search finds. So the fill jumps from page to page, and it does
so in all groups of an Arrow batch at once.

A large group is cut into chunks of ``chunk_rows`` rows. What a chunk does to the fill
depends only on the cursor it starts with, which takes ``close - top`` values, so
each chunk lists its outcome for all of them. Following these small lists per group
gives every chunk's true start, and then it places its rows on its own. No task holds
more than one chunk of rows, however large a group is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 4096


def _sums(heights: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running sums over all chunks' heights, and where each chunk begins and ends in them."""
    flat = heights.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(heights.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    return np.concatenate([[0], np.cumsum(flat)]), np.concatenate([[0], ends[:-1]]), ends


def _outcomes(heights: pa.Array, top: int, close: int) -> np.ndarray:
    """Per chunk and start cursor: the cursor after it, the pages it closes, and the rows on its open page."""
    sums, begin, end = _sums(heights)
    begin, end = (np.repeat(x, close - top) for x in (begin, end))
    cursor = np.tile(np.arange(top, close), len(heights))
    at, pages = begin.copy(), np.zeros(len(begin), dtype=np.int64)
    room = close - cursor  # what the page that starts at row ``at`` has left
    going = np.arange(len(begin))
    while len(going):
        to = np.searchsorted(sums, sums[at[going]] + room[going])
        closed = to <= end[going]
        going = going[closed]
        at[going] = to[closed]
        pages[going] += 1
        room[going] = close - top
    return np.stack([close - room + sums[end] - sums[at], pages, end - at], axis=1).reshape(len(heights), -1)


def _places(heights: pa.Array, cursor: np.ndarray, page: np.ndarray, slot: np.ndarray, top: int, close: int) -> tuple[np.ndarray, np.ndarray]:
    """Page and slot of every row, given each chunk's cursor, page and filled slots at its start."""
    sums, begin, end = _sums(heights)
    fresh = np.zeros(len(sums), dtype=np.int64)
    at, room, last = begin, close - cursor, end
    while len(at):
        to = np.searchsorted(sums, sums[at] + room)
        inside = to < last
        at, last = to[inside], last[inside]
        fresh[at] = 1
        room = np.full(len(at), close - top)
    rows, size = np.arange(len(sums) - 1), end - begin
    if not len(rows):
        return rows, rows
    turned = np.cumsum(fresh)[:-1]
    turned -= np.repeat(turned[begin], size)  # a chunk's first row never begins a page of its own account
    fresh[begin] = 1
    since = rows - np.maximum.accumulate(np.where(fresh[:-1] == 1, rows, 0)) + 1
    return np.repeat(page, size) + turned, since + np.where(turned == 0, np.repeat(slot, size), 0)


def paginate(
    rows: DataFrame,
    by: list[str],
    order: str,
    height: str,
    top: int = 6,
    close: int = 80,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Adds ``page_no`` and ``slot`` (both 1-based) to every row.

    ``order`` must be a 1-based consecutive rank of the rows within ``by``
    (as ``row_number`` gives); ``height`` is each row's height in the cursor's
    unit and must be positive.
    """

    @F.arrow_udf("array<long>")
    def outcomes(heights: pa.Array) -> pa.Array:
        found = _outcomes(heights, top, close)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    @F.arrow_udf("array<struct<chunk:long,cursor:long,page:long,slot:long>>")
    def starts(chunks: pa.Array) -> pa.Array:
        out = []
        for group in chunks.to_pylist():
            cursor, page, slot, found = top, 1, 0, []
            for c in group:
                found.append({"chunk": c["chunk"], "cursor": cursor, "page": page, "slot": slot})
                cursor, closed, left = c["outcome"][3 * (cursor - top) : 3 * (cursor - top) + 3]
                page, slot = page + closed, left + (0 if closed else slot)
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([(k, pa.int64()) for k in ("chunk", "cursor", "page", "slot")])))

    @F.arrow_udf("array<struct<page_no:int,slot:int>>")
    def places(heights: pa.Array, cursor: pa.Array, page: pa.Array, slot: pa.Array) -> pa.Array:
        found = _places(heights, *(x.to_numpy() for x in (cursor, page, slot)), top, close)
        ends = np.concatenate([[0], np.cumsum(heights.value_lengths().to_numpy(zero_copy_only=False))])
        both = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in found], ["page_no", "slot"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), both)

    chunk = F.floor((F.col(order) - 1) / F.lit(chunk_rows)).cast("long")
    held = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_order"), F.struct(*rows.columns).alias("_row"))))
    chunks = rows.groupBy(*by, chunk.alias("_chunk")).agg(held.alias("_rows"))
    chunks = chunks.withColumn("_heights", F.transform("_rows", lambda r: r["_row"][height].cast("int")))

    listed = F.array_sort(F.collect_list(F.struct(F.col("_chunk").alias("chunk"), F.col("_outcome").alias("outcome"))))
    groups = chunks.select(*by, "_chunk", outcomes("_heights").alias("_outcome")).groupBy(*by).agg(listed.alias("_chunks"))
    begun = groups.select(*by, F.inline(starts("_chunks")))
    # Null-safe throughout: a plain comparison filters one use of the chunks for nulls, and they are then shuffled twice.
    same = [chunks[c].eqNullSafe(begun[c]) for c in by] + [chunks["_chunk"].eqNullSafe(begun["chunk"])]
    placed = chunks.join(begun, same).select("_rows", places("_heights", "cursor", "page", "slot").alias("_places"))
    return placed.select(F.inline(F.arrays_zip("_rows", "_places"))).select("_rows._row.*", "_places.page_no", "_places.slot")
