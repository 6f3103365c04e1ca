"""Score document quality by attention over passages, learned from document labels.

Every passage of a text is described by its shares of letters, digits and each
symbol, and by how much it repeats itself, and is encoded by a small layer. Gated
attention weights say how much each passage counts; the document's score comes
from the weighted mean of its passages. Only documents are labelled, so the
weights are learned with the rest: one bad passage can decide.

The model is fitted on the driver from at most ``TRAINING_DOCUMENTS`` labelled
documents, chosen by a hash of their id; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packline.llm.words import find_words, text_slices, utf8_buffer

TRAINING_DOCUMENTS = 10_000
PASSAGE_WORDS = 50
COUNTED_BYTES = 1 << 19
UNITS = 16
KEEP_FROM = 0.3

# One class for each ASCII symbol, and one each for small letters, capitals, digits and other bytes.
_SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.full(256, 3, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[_SYMBOLS] = 4 + np.arange(len(_SYMBOLS))
_CLASSES = 4 + len(_SYMBOLS)
FEATURES = _CLASSES + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage of a null-free large-string array, and each text's first passage.

    Counting takes dozens of bytes for each byte of text, so it sees a few texts at a time.
    """
    found = [_passages(rows) for _, rows in text_slices(texts, COUNTED_BYTES)]
    return np.concatenate([x for x, _ in found]), np.cumsum(np.concatenate([[0], *(np.diff(first) for _, first in found)]))


def _passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, _ = utf8_buffer(texts)
    words = find_words(texts)
    per_row = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-per_row // PASSAGE_WORDS)))])
    row = np.repeat(np.arange(len(texts)), per_row)
    passage = first[row] + (np.arange(len(row)) - words.first[row]) // PASSAGE_WORDS
    n = first[-1]
    size = np.bincount(passage, minlength=n)
    chars = np.bincount(passage, weights=words.length, minlength=n)
    inside = np.repeat(words.start - np.cumsum(words.length) + words.length, words.length) + np.arange(int(words.length.sum()))
    shares = np.bincount(np.repeat(passage, words.length) * _CLASSES + _CLASS[raw[inside]], minlength=n * _CLASSES).reshape(n, _CLASSES)
    hashes = words.hashes()
    again = np.zeros(len(row), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    _, sample = np.unique(hashes ^ (passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(passage[sample], minlength=n)
    some = np.maximum(size, 1)
    out = np.empty((n, FEATURES), dtype=np.float32)
    out[:, :_CLASSES] = np.sqrt(shares / np.maximum(chars, 1)[:, None])
    out[:, _CLASSES:] = np.stack([chars / some / 10, np.bincount(passage, weights=again, minlength=n) / some, distinct / some, size / PASSAGE_WORDS], axis=1)
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and output weights; bags of passages come as rows and their first ones."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (len(mean), UNITS), "bias": (UNITS,), "gate": (UNITS, UNITS), "turn": (UNITS, UNITS), "weigh": (UNITS,), "out": (UNITS,), "level": (1,)}
        self.mean, self.scale = mean, scale
        self.w = {k: (rng.normal(size=s) / np.sqrt(s[0]) if k not in ("bias", "level") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, begin, bag = self.w, first[:-1], np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["bias"])
        turn, gate = np.tanh(h @ w["turn"]), _sigmoid(h @ w["gate"])
        logit = (turn * gate) @ w["weigh"]
        share = np.exp(logit - np.maximum.reduceat(logit, begin)[bag])
        share /= np.add.reduceat(share, begin)[bag]
        mean = np.add.reduceat(share[:, None] * h, begin)
        return {"x": x, "h": h, "turn": turn, "gate": gate, "share": share, "mean": mean, "bag": bag, "score": _sigmoid(mean @ w["out"] + w["level"])}

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w, f = self.w, self.forward(x, first)
        error = ((f["score"] - y) / len(y)).astype(np.float32)
        to_mean = error[:, None] * w["out"]
        spread = to_mean[f["bag"]]
        to_share = (spread * f["h"]).sum(axis=1)
        to_logit = f["share"] * (to_share - np.add.reduceat(f["share"] * to_share, first[:-1])[f["bag"]])
        both = to_logit[:, None] * w["weigh"]
        to_turn = both * f["gate"] * (1 - f["turn"] ** 2)
        to_gate = both * f["turn"] * f["gate"] * (1 - f["gate"])
        to_h = f["share"][:, None] * spread + to_turn @ w["turn"].T + to_gate @ w["gate"].T
        to_in = to_h * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ to_in, "bias": to_in.sum(axis=0), "gate": f["h"].T @ to_gate, "turn": f["h"].T @ to_turn, "weigh": (f["turn"] * f["gate"]).T @ to_logit, "out": f["mean"].T @ error, "level": error.sum(keepdims=True)}


def fit(x: np.ndarray, sizes: np.ndarray, y: np.ndarray, rounds: int = 12, batch: int = 128) -> AttentionModel:
    """Fit by Adam on small batches of documents, in an order that depends on nothing but the data."""
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + np.float32(0.02))
    first = np.concatenate([[0], np.cumsum(sizes)])
    rng = np.random.default_rng(11)
    mean, square, step = {k: 0.0 for k in model.w}, {k: 0.0 for k in model.w}, 0
    for r in range(rounds):
        for docs in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            step += 1
            for k, g in model.gradients(x[rows], np.concatenate([[0], np.cumsum(sizes[docs])]), y[docs]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = 0.01 * (1 - r / rounds)
                model.w[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) whose documents are not held out."""
    usable = labels.where(F.col("quality").isin(0, 1) & ~is_held_out()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in text_slices(batch.column(2)):
                x, first = passages(rows)
                data = [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.record_batch([batch.column(0).slice(at, len(rows)), batch.column(1).slice(at, len(rows)).cast(pa.int64()), pa.array(data, pa.binary())], names=["doc_id", "quality", "passages"])

    rows = texts.mapInArrow(describe, "doc_id long, quality long, passages binary").toPandas().sort_values("doc_id")
    if not len(rows):
        return AttentionModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32))
    bags = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p in rows["passages"]]
    return fit(np.concatenate(bags), np.array([len(b) for b in bags]), rows["quality"].to_numpy(np.float32))


def quality_score(model: AttentionModel, text: Column) -> Column:
    """The model's score of a text column, from 0 to 1."""

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        scores = [model.forward(*passages(rows))["score"] for _, rows in text_slices(texts)]
        return pa.array(np.concatenate(scores).astype(np.float64) if scores else [], pa.float64())

    return rate(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document; higher scores mean better ones.

    Null texts count as empty and are scored like any other. Without labels all
    scores come from an untrained model. Repeated rows get equal rows.
    """
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(learn_quality(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs`` that the classifier does not reject."""
    return docs.where(quality_score(learn_quality(docs, labels), F.col("text")) >= KEEP_FROM)
