"""Remove passages that repeat anywhere in a corpus, word by word.

Every window of ``RUN_WORDS`` words that occurred before, in a document with a
smaller ``doc_id`` or earlier in the same one, is a repeat, and all words that a
repeat covers are removed. So a repeated passage goes from its first word to its
last, wherever sentences begin and end, and its first copy stays, whole. Words
are compared with case and white space aside.

Neighbouring windows travel together: each is keyed by the smallest hash among the
shorter runs of ``SEED_WORDS`` words in it, which equal windows share and neighbours
mostly do. Only windows whose key occurs again are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.llm.words import find_words, mix, text_slices

RUN_WORDS = 25
SEED_WORDS = 13
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ROWS = "key long, doc_id long, place long, n long, windows binary"


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _windows(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Key and hash of every run of ``size`` words (runs may cross rows; callers cut them)."""
    n = len(words)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, np.uint32)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_STEP, n), out=sums[1:])
    back = _powers(_STEP_BACK, n)
    seed = min(SEED_WORDS, size)
    seeds = mix((sums[seed:] - sums[:-seed]) * back[: n - seed + 1])
    whole = mix((sums[size:] - sums[:-size]) * back[: n - size + 1])
    return _smallest(seeds, size - seed + 1), (whole >> np.uint64(32)).astype(np.uint32)


def _groups(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in some column."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _seen_before(key: np.ndarray, window: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which windows are not the first of their kind by document and place.

    A row that is there twice, with the same ``doc_id``, does not repeat itself.
    """
    order = np.lexsort((place, doc, mix(key + window)))
    key, window, doc, place = key[order], window[order], doc[order], place[order]
    new = _groups(key, window)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = np.zeros(len(order), dtype=bool)
    again[order] = (doc != doc[first]) | (place != place[first])
    return again


def _shared(key: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(key)
    new = _groups(key[order])
    once = new & np.append(new[1:], True)[: len(new)]
    out = np.empty(len(key), dtype=bool)
    out[order] = ~once
    return out


def _members(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... of every run of ``n``, one after another."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


def _window_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``_ROWS``: runs of ``n`` neighbouring windows with one key, from word ``place`` on, and their hashes.

    Windows that occurred before in the slice are repeats already. They have no
    hashes and are keyed by document, so a text has no more rows of one key for its
    copies than there are slices.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for at, texts in text_slices(batch.column(1)):
            words = find_words(texts)
            key, window = _windows(words.hashes(), size)
            row = np.repeat(np.arange(len(texts)), np.diff(words.first))
            whole = row[: len(key)] == row[size - 1 :] if len(key) else np.empty(0, dtype=bool)
            at_word = np.flatnonzero(whole)
            if not len(at_word):
                continue
            key, window, row = key[at_word], window[at_word], row[at_word]
            doc, place = ids[at + row], at_word - words.first[row]
            start = np.flatnonzero(_groups(key, row))
            n = np.diff(np.append(start, len(key)))
            shared = _shared(key[start])
            some = _members(start[shared], n[shared])
            again = np.zeros(len(key), dtype=bool)
            again[some] = _seen_before(key[some], window[some], doc[some], place[some])
            start = np.flatnonzero(_groups(np.where(again, 0, key), row, again))
            n = np.diff(np.append(start, len(key)))
            repeat = again[start]
            ends = np.concatenate([[0], np.cumsum(np.where(repeat, 0, n) * 4)]).astype("<i4")
            hashes = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(window[~again].astype("<u4").tobytes())])
            columns = [np.where(repeat, doc[start], key[start].astype(np.int64)), doc[start], place[start], n]
            yield pa.record_batch([*map(pa.array, columns), hashes], names=[c.split()[0] for c in _ROWS.split(", ")])


def _repeats(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``(doc_id, span)``: first word << 32 | end word of every run of windows that occurred before."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    key, doc, place, n = (rows.column(c).to_numpy() for c in range(4))
    found = pc.equal(pc.binary_length(rows.column(4)), 0).to_numpy()
    at = np.flatnonzero(~found)
    at = at[_shared(key[at])]
    hashes = np.frombuffer(b"".join(rows.column(4).take(pa.array(at)).to_pylist()), dtype="<u4")
    member = np.repeat(at, n[at])
    word = _members(place[at], n[at])
    again = _seen_before(key[member].astype(np.uint64), hashes, doc[member], word)
    member, word = member[again], word[again]
    start = np.flatnonzero(_groups(member, word - np.arange(len(word)))) if len(word) else np.empty(0, dtype=np.int64)
    length = np.diff(np.append(start, len(word)))
    docs = np.concatenate([doc[found], doc[member[start]]])
    first = np.concatenate([place[found], word[start]])
    end = first + np.concatenate([n[found], length]) + size - 1
    yield pa.record_batch([pa.array(docs), pa.array(first << 32 | end)], names=["doc_id", "span"])


def cut(text: str | None, spans) -> tuple[str | None, int]:
    """``text`` without the words of ``spans`` (first << 32 | end), and how many these are."""
    if text is None or spans is None or not len(spans):
        return text, 0
    start = find_words(pa.array([text], pa.large_string())).start
    edges = np.zeros(len(start) + 1, dtype=np.int64)
    spans = np.asarray(spans, dtype=np.int64)
    np.add.at(edges, spans >> 32, 1)
    np.add.at(edges, spans & 0xFFFFFFFF, -1)
    gone = np.cumsum(edges)[:-1] > 0
    raw = text.encode()
    start[0] = 0
    turns = np.flatnonzero(_groups(gone))
    ends = np.append(start[turns[1:]], len(raw))
    return b"".join(raw[a:b] for a, b, out in zip(start[turns].tolist(), ends.tolist(), gone[turns].tolist()) if not out).decode(), int(gone.sum())


def remove_repeats(docs: DataFrame, least_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with repeated passages of ``least_words`` or more cut out of ``text``, and ``removed_words``.

    ``doc_id`` decides which copy is first and should be unique; other columns are
    kept. What is left of a text is unchanged, white space included. Null texts stay
    null, a text that is all repeats becomes empty, and every row stays.
    """
    windows = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(lambda b: _window_rows(b, least_words), _ROWS)
    repeats = windows.repartition("key").mapInArrow(lambda b: _repeats(b, least_words), "doc_id long, span long")
    spans = repeats.groupBy("doc_id").agg(F.collect_set("span").alias("_spans")).withColumnRenamed("doc_id", "_doc")

    @F.pandas_udf("text string, removed long")
    def without(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(t, s) for t, s in zip(texts, found)], columns=["text", "removed"])

    joined = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").withColumn("_cut", without("text", "_spans"))
    return joined.withColumn("text", F.col("_cut.text")).withColumn("removed_words", F.col("_cut.removed")).drop("_doc", "_spans", "_cut")
