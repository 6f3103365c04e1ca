"""Find licence notices in documents by the likeness of word pairs.

Templates are compared with every line, every paragraph (lines up to a blank one)
and every window of the template's own length, so a notice is found inside a longer
line too. Two texts are as alike as the Dice coefficient of their sets of
neighbouring word pairs, case and punctuation aside. Only places where enough of a
template's word pairs stand together are compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from packline.llm.licence_texts import LICENCES
from packline.llm.words import find_words, shingle_hashes, text_slices, utf8_buffer

LIKENESS = 0.8
FOUND = "doc_id long, first_line long, last_line long, licence string, likeness double"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def without_punctuation(texts: pa.Array) -> pa.Array:
    """The null-free large-string array with every ASCII symbol turned into a space."""
    raw, offsets = utf8_buffer(texts)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype("<i8").tobytes()), pa.py_buffer(_PLAIN[raw].tobytes())])


class Templates:
    """The wordings of all licences, and which of them have a word pair."""

    def __init__(self) -> None:
        self.names = [name for name, texts in LICENCES.items() for _ in texts]
        words = find_words(without_punctuation(pa.array([t for texts in LICENCES.values() for t in texts], pa.large_string())))
        pairs = shingle_hashes(words.hashes(), 2)
        self.sets = [np.unique(pairs[a : b - 1]) for a, b in zip(words.first[:-1], words.first[1:])]
        self.words = np.diff(words.first)
        owner = np.repeat(np.arange(len(self.sets)), [len(s) for s in self.sets])
        every = np.concatenate(self.sets)
        order = np.argsort(every, kind="stable")
        self.owner = owner[order]
        self.pairs, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.slots = np.zeros(1 << 20, dtype=bool)  # first bits of the word pairs that some template has
        self.slots[self.pairs >> np.uint64(44)] = True

    def places(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(template, position)`` of every word pair that a template has, in this order."""
        at = np.flatnonzero(self.slots[pairs >> np.uint64(44)])
        found = np.minimum(np.searchsorted(self.pairs, pairs[at]), len(self.pairs) - 1)
        same = self.pairs[found] == pairs[at]
        at, found = at[same], found[same]
        n = self.count[found]
        template = self.owner[np.repeat(self.first[found] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        order = np.argsort(template, kind="stable")
        return template[order], np.repeat(at, n)[order]


def _notices(texts: pa.Array, known: Templates, likeness: float) -> Iterator[tuple[int, int, int, str, float]]:
    """``(row, first line, last line, licence, likeness)`` of the notices in a null-free large-string array."""
    plain = without_punctuation(texts)
    raw, offsets = utf8_buffer(plain)
    words = find_words(plain)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    breaks = np.concatenate([[0], np.cumsum(raw == 10)])
    line = breaks[words.start]
    pairs = shingle_hashes(words.hashes(), 2)
    template, at = known.places(pairs)
    inside = row[at] == row[at + 1]
    template, at = template[inside], at[inside]
    if not len(at):
        return
    # Texts this alike share at least so many pairs with the template.
    least = np.ceil(likeness / (2 - likeness) * np.array([len(s) for s in known.sets]) - 1e-9).astype(np.int64)
    tried = []
    last = np.arange(len(at)) + least[template] - 1
    close = np.flatnonzero(last < len(at))
    close = close[(template[last[close]] == template[close]) & (at[last[close]] - at[close] < known.words[template[close]] - 1)]
    tried.append((template[close], at[close], np.minimum(at[close] + known.words[template[close]], words.first[row[at[close]] + 1])))
    for gap in (1, 2):  # lines, then paragraphs
        new = np.ones(len(row), dtype=bool)
        new[1:] = (np.diff(row) > 0) | (np.diff(line) >= gap)
        begins = np.append(np.flatnonzero(new), len(row))
        unit, n = np.unique(template * len(begins) + np.cumsum(new)[at] - 1, return_counts=True)
        t, unit = np.divmod(unit, len(begins))
        enough = n >= least[t]
        tried.append((t[enough], begins[unit[enough]], begins[unit[enough] + 1]))
    alike = []
    for t, a, b in np.unique(np.stack([np.concatenate(c) for c in zip(*tried)], axis=1), axis=0).tolist():
        own = pairs[a : b - 1]
        shared = np.flatnonzero(np.isin(own, known.sets[t]))
        both = len(np.unique(own[shared]))
        score = 2 * both / (len(np.unique(own)) + len(known.sets[t]))
        if score >= likeness:
            alike.append((-both, -score, t, a + int(shared[0]), a + int(shared[-1]) + 1))
    taken: dict[int, list[tuple[int, int]]] = {}
    for _, score, t, a, b in sorted(alike):
        others = taken.setdefault(int(row[a]), [])
        if all(b < c or d < a for c, d in others):
            others.append((a, b))
            top = breaks[offsets[row[a]]]
            yield int(row[a]), int(line[a] - top), int(line[b] - top), known.names[t], -score


def find_licences(docs: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """``(doc_id, first_line, last_line, licence, likeness)`` of every notice like a template.

    Lines count from 0. Of several templates that fit one place, the one that shares
    most word pairs with it is named, then the most alike, then the first. Null and
    empty texts have no licence; repeated rows are found again.
    """
    known = Templates()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            out = [(ids[at + row], *found) for at, texts in text_slices(batch.column(1)) for row, *found in _notices(texts, known, likeness)]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)], names=[c.split()[0] for c in FOUND.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)
