"""Pack token ids into fixed-size training sequences, online, by the sum-of-squares rule.

Each task packs the documents it reads, in one pass and without a shuffle. A
document fills whole sequences first; its rest goes into the partly filled
sequence (or a new one) that leaves the smallest sum, over all fill levels, of
the squared number of sequences at that level. The rule keeps few sequences open
at any level, so that a fitting one is mostly at hand. The open sequences are kept
in an array by level: there are at most as many as documents read, and in practice
a few hundred. When the task's input ends, the emptiest open sequences are cut up
to fill the others, so at most one sequence per task stays partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from packline.llm.tokens import encode_documents

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
TASK_SEQUENCES = 1 << 40  # sequence numbers reserved for each task


def crc_of_ids(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


class SumOfSquares:
    """Open sequences by fill level; closed ones are handed to ``emit`` as lists of pieces.

    A piece is ``(doc_id, start, ids, doc_tokens)``.
    """

    def __init__(self, size: int, emit):
        self.size, self.emit = size, emit
        self.count = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(size)]

    def level_for(self, length: int) -> int:
        """The fill level to add ``length`` tokens to; 0 opens a sequence. Ties go to the fullest."""
        here = self.count[: self.size + 1 - length]
        there = self.count[length:]
        growth = 2 * (there - here) + 2  # a sequence moves from one level to another
        growth[-1] = 1 - 2 * here[-1]  # or is full and leaves the levels
        growth[here == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * there[0] + 1  # or is new
        return self.size - length - int(np.argmin(growth[::-1]))

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Cut one document into whole sequences and a rest, and place them."""
        size, n = self.size, len(ids)
        whole = n - n % size
        for start in range(0, whole, size):
            self.emit([(doc_id, start, ids[start : start + size], n)])
        if whole == n:
            return
        level = self.level_for(n - whole)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.count[level] -= 1
        pieces.append((doc_id, whole, ids[whole:].copy(), n))
        level += n - whole
        if level == size:
            self.emit(pieces)
        else:
            self.open[level].append(pieces)
            self.count[level] += 1

    def close(self) -> None:
        """Fill the fullest open sequences with pieces cut from the emptiest, and emit them all."""
        left = [(level, pieces) for level in range(self.size - 1, 0, -1) for pieces in self.open[level]]
        to, last = 0, len(left) - 1
        while to <= last:
            level, pieces = left[to]
            while level < self.size and to < last:
                doc_id, start, ids, n = left[last][1].pop()
                taken = min(len(ids), self.size - level)
                pieces.append((doc_id, start, ids[:taken], n))
                level += taken
                if taken < len(ids):
                    left[last][1].append((doc_id, start + taken, ids[taken:], n))
                elif not left[last][1]:
                    last -= 1
            self.emit(pieces)
            to += 1


def pack_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int) -> Iterator[pa.RecordBatch]:
    """Pack one task's ``(doc_id, text)`` rows."""
    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])
    sequence = TaskContext.get().partitionId() * TASK_SEQUENCES
    rows: list[tuple] = []

    def emit(pieces) -> None:
        nonlocal sequence
        offset = 0
        for doc_id, start, ids, n in pieces:
            rows.append((doc_id, start, len(ids), crc_of_ids(ids), n, sequence, offset))
            offset += len(ids)
        sequence += 1

    def written() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        rows.clear()
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=schema)

    packer = SumOfSquares(size, emit)
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode_documents(batch.column(1), tokenizer)):
            packer.add(doc_id, ids)
        yield written()
    packer.close()
    yield written()


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``size`` tokens.

    Returns one row per piece: its document, the document's ids before it, its
    length, the CRC-32 of its ids, the document's ids in all (with the end id),
    its sequence and its offset there. A null or empty text is the end id alone;
    repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: pack_batches(batches, tokenizer, size), PIECES)
