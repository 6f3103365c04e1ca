"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

A word is a run of bytes other than space and tab to carriage return, with A-Z
lower-cased, so every other character counts as it is. The work is done on the
column's UTF-8 buffer with numpy, never text by text, and in slices of a few
megabytes, so memory does not depend on the batch size Spark happens to send.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, rows)`` slices of at most ``max_bytes`` of text, or one longer text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a null-free large-string array, and the offsets of its rows in them."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of several texts, in reading order."""

    data: np.ndarray  # the texts' bytes with A-Z lower-cased, and eight spare ones
    start: np.ndarray  # each word's first byte
    length: np.ndarray
    first: np.ndarray  # per text its first word, then the number of words

    def strings(self, at: np.ndarray) -> list[str]:
        """The words at some positions as text."""
        whole = self.data.tobytes()
        return [whole[a:b].decode() for a, b in zip(self.start[at].tolist(), (self.start + self.length)[at].tolist())]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, read eight bytes at a time."""
        eight = np.ndarray(shape=(len(self.data) - 7,), dtype="<u8", buffer=self.data, strides=(1,))
        h = mix(self.length.astype(np.uint64) * _ODD + _ODD)
        h = mix((h ^ (eight[self.start] & _MASKS[np.minimum(self.length, 8)])) * _ODD)
        rest = np.flatnonzero(self.length > 8)
        done = 8
        while len(rest):
            block = eight[self.start[rest] + done] & _MASKS[np.minimum(self.length[rest] - done, 8)]
            h[rest] = mix((h[rest] ^ block) * _ODD)
            done += 8
            rest = rest[self.length[rest] > done]
        return h


def find_words(texts: pa.Array) -> Words:
    """The words of a null-free large-string array."""
    raw, offsets = utf8_buffer(texts)
    data = np.zeros(len(raw) + 8, dtype=np.uint8)
    np.take(_LOWER, raw, out=data[: len(raw)])
    inside = _IS_WORD[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    begins, closes = inside & edge[:-1], inside & edge[1:]
    begins[1:] |= inside[1:] & ~inside[:-1]
    closes[:-1] |= inside[:-1] & ~inside[1:]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(closes) + 1 - start, np.searchsorted(start, offsets))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in reading order, and the index of each row's first word (with a final end)."""
    words = find_words(texts)
    return words.hashes(), words.first


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (runs may cross rows; callers cut them)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        h = h * _ODD + words[i : i + n]
    return mix(h)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per row, its sorted distinct shingles; a shorter row has its whole word sequence as one."""
    words, first = word_hashes(texts)
    runs = shingle_hashes(words, size)
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        n = hi - lo
        if n >= size:
            yield np.unique(runs[lo : hi - size + 1])
        elif n:
            yield mix(shingle_hashes(words[lo:hi], n) + np.uint64(n))
        else:
            yield np.empty(0, dtype=np.uint64)
