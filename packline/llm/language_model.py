"""Log-likelihood of whole documents under a word model learned from the corpus.

A word's chance is that of its class, which a gated recurrent network predicts from
all classes before it in the document, times its share of the class by count. The
most frequent words are classes of their own; other words are grouped by count, by
whether they end a sentence and by whether they have letters beyond ASCII. Words not
learned belong with those seen once.

Word counts and classes come from every document to learn from, and so do the
network's weights: after a start on a few documents, each task trains a copy on the
documents it reads, and the copies are averaged by tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packline.llm.recurrent import END, GatedNetwork
from packline.llm.tables import kept
from packline.llm.words import SLICE_BYTES, find_words, text_slices

OWN_CLASSES = 47  # most frequent words that are classes of their own
LEVELS = 12  # groups by count; each has four classes
CLASSES = 1 + OWN_CLASSES + 4 * LEVELS
START_DOCUMENTS = 500  # the network starts on these, before it sees all others
SCORED_AT_ONCE = 4 << 20  # tokens that a task scores side by side
END_KEY = 0

CHUNK = "chunk long, doc_ids array<long>, learn array<boolean>, sizes array<long>, places binary, keys array<long>, counts array<long>"
ENCODED = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, inside_score double, classes binary"


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word and for each text's end, and the number of tokens per text.

    The two lowest bits say whether a word ends a sentence and has letters beyond ASCII.
    """
    words = find_words(texts)
    end = words.start + words.length
    beyond = np.concatenate([[0], np.cumsum(words.data >= 128)])
    flags = np.isin(words.data[end - 1], np.frombuffer(b".!?", np.uint8)) + 2 * (beyond[end] > beyond[words.start])
    keys = (words.hashes() & ~np.uint64(3) | flags.astype(np.uint64)).astype(np.int64)
    return np.insert(keys, words.first[1:], END_KEY), np.diff(words.first) + 1


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of documents as places in the slice's own list of words, with its counts."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, texts in text_slices(batch.column(1), 2 * SLICE_BYTES):
            keys, sizes = word_keys(texts)
            learn = batch.column(2).slice(at, len(texts))
            own, places = np.unique(keys, return_inverse=True)
            counts = np.bincount(places[np.repeat(learn.to_numpy(zero_copy_only=False), sizes)], minlength=len(own))
            lists = [batch.column(0).slice(at, len(texts)), learn, sizes, own, counts]
            ids, learn, sizes, own, counts = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x)) for x in lists)
            yield pa.record_batch([pa.array([chunk]), ids, learn, sizes, pa.array([places.astype("<u4").tobytes()], pa.binary()), own, counts], names=[c.split()[0] for c in CHUNK.split(", ")])
            chunk += 1


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's words, one row each."""
    for batch in batches:
        for i in range(len(batch)):
            keys, counts = batch.column(1)[i].values, batch.column(2)[i].values
            yield pa.record_batch([keys, pa.array(np.full(len(keys), batch.column(0)[i].as_py())), pa.array(np.arange(len(keys))), counts], names=["key", "chunk", "place", "count"])


def level_class(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The class of words that have none of their own, by count and the key's lowest bits."""
    level = np.where(totals > 1, np.minimum(np.log2(np.maximum(totals, 1)) // 2 + 1, LEVELS - 1), 0).astype(np.int64)
    return 1 + OWN_CLASSES + 4 * level + (keys & 3)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word's count in the whole corpus, sent back to the chunks that have it.

    Chunk -1 gets the task's most frequent words, chunk -2 its sums: tokens,
    distinct words, and the weight of each class.
    """
    rows = [[c.to_numpy() for c in b.columns] for b in batches]
    if not rows:
        return
    key, chunk, place, count = (np.concatenate(c) for c in zip(*rows))
    keys, which = np.unique(key, return_inverse=True)
    total = np.bincount(which, weights=count).astype(np.int64)
    learned = total > 0
    weights = np.bincount(level_class(keys, total)[learned], weights=total[learned] + 1, minlength=CLASSES).astype(np.int64)
    most = np.argsort(-total, kind="stable")[: OWN_CLASSES + 1]
    order = np.argsort(chunk, kind="stable")
    names, begin = np.unique(chunk[order], return_index=True)
    parts = [(-1, keys[most], total[most]), (-2, np.zeros(0, np.int64), np.concatenate([[total.sum(), learned.sum()], weights]))]
    parts += [(int(n), place[at], total[which[at]]) for n, at in zip(names, np.split(order, begin[1:]))]
    for n, places, totals in parts:
        yield pa.record_batch([pa.array([n]), pa.array([places], pa.list_(pa.int64())), pa.array([totals], pa.list_(pa.int64()))], names=["chunk", "places", "totals"])


class Vocabulary:
    """Corpus totals, the words with classes of their own, and the weight of each class."""

    def __init__(self, totals: DataFrame):
        sums = totals.where("chunk = -2").select(F.posexplode("totals").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n")).collect()
        sums = {r.place: r.n for r in sums}
        self.tokens, self.words = sums.get(0, 0), sums.get(1, 0)
        weight = np.array([sums.get(2 + c, 0) for c in range(CLASSES)], dtype=np.int64)
        pairs = totals.where("chunk = -1").select(F.explode(F.arrays_zip("places", "totals")).alias("w")).select("w.places", "w.totals")
        often = [(r[0], r[1]) for r in pairs.where("totals > 0").orderBy(F.desc("totals"), "places").limit(OWN_CLASSES + 1).collect()]
        end = pairs.where(F.col("places") == END_KEY).agg(F.max("totals")).first()[0] or 0
        own = [(k, n) for k, n in often if k != END_KEY][:OWN_CLASSES]
        for k, n in [*own, *[(END_KEY, end)] * (end > 0)]:
            weight[level_class(np.array([k]), np.array([n]))[0]] -= n + 1
        weight[: 1 + len(own)] = [end + 1] + [n + 1 for _, n in own]
        weight[1 + OWN_CLASSES : 5 + OWN_CLASSES] += 1  # room for a word never seen
        self.own = {k: i + 1 for i, (k, _) in enumerate(own)} | {END_KEY: END}
        self.weight = np.maximum(weight, 1)

    def classes(self, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
        out = level_class(keys, totals)
        for key, own in self.own.items():
            out[keys == key] = own
        return out


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Documents as class sequences, with what their words add to the scores."""
    for batch in batches:
        for i in range(len(batch)):
            row = {n: batch.column(n)[i] for n in batch.schema.names}
            ids, learn, sizes, keys = (row[n].values for n in ("doc_ids", "learn", "sizes", "keys"))
            keys, sizes = keys.to_numpy(), sizes.to_numpy()
            totals = np.zeros(len(keys), dtype=np.int64)
            for part in row["parts"]:
                totals[part["places"].values.to_numpy()] = part["totals"].values.to_numpy()
            classes = vocabulary.classes(keys, totals)
            places = np.frombuffer(row["places"].as_py(), "<u4")
            begin = np.cumsum(sizes) - sizes
            added = lambda x: np.add.reduceat(x[places], begin)
            base = np.log10((totals + 1) / (vocabulary.tokens + vocabulary.words + 1))
            inside = np.log10((totals + 1) / vocabulary.weight[classes])
            data = classes[places].astype(np.uint8).tobytes()
            parts = [data[a : a + n] for a, n in zip(begin.tolist(), sizes.tolist())]
            columns = [ids, learn, pa.array(sizes), pa.array(added((totals > 0).astype(np.int64))), pa.array(added(base)), pa.array(added(inside)), pa.array(parts, pa.binary())]
            yield pa.record_batch(columns, names=[c.split()[0] for c in ENCODED.split(", ")])


def _train(encoded: DataFrame) -> np.ndarray:
    """The network's weights after a start on some documents and one pass over all of them."""
    learned = encoded.where("learn").select("doc_id", "classes")
    first = learned.orderBy(F.xxhash64("doc_id"), "doc_id").limit(START_DOCUMENTS).collect()
    start = GatedNetwork(CLASSES).learn(np.frombuffer(b"".join(bytes(r.classes) for r in first), np.uint8), 0.01, passes=3).flat()

    def pass_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = np.concatenate([np.frombuffer(b"".join(b.column(0).to_pylist()), np.uint8) for b in batches] or [np.empty(0, np.uint8)])
        if len(data):
            weights = GatedNetwork(CLASSES).load(start).learn(data, 0.004).flat()
            yield pa.record_batch([pa.array([weights.astype(np.float64)], pa.list_(pa.float64())), pa.array([len(data)])], names=["weights", "n"])

    copies = learned.select("classes").mapInArrow(pass_over, "weights array<double>, n long").select(F.posexplode("weights").alias("place", "w"), "n")
    mean = copies.groupBy("place").agg((F.sum(F.col("w") * F.col("n")) / F.sum("n")).alias("w")).toPandas().sort_values("place")
    return mean["w"].to_numpy() if len(mean) else start


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every document, learning from those for which ``learn`` is true.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (learned ones), ``train_tokens``, ``base_score`` (log10 under add-one word counts)
    and ``score`` (log10 under the network). Null and empty texts are their end alone;
    repeated rows are documents of their own. With nothing to learn from, no word is known.
    """
    texts = docs.select("doc_id", "text", F.coalesce(learn, F.lit(True)).alias("learn"))
    chunks = kept(texts.mapInArrow(_chunks, CHUNK), "word-chunks")
    entries = chunks.select("chunk", "keys", "counts").mapInArrow(_entries, "key long, chunk long, place long, count long")
    totals = kept(entries.repartition("key").mapInArrow(_totals, "chunk long, places array<long>, totals array<long>"), "word-totals")
    vocabulary = Vocabulary(totals)
    parts = totals.where("chunk >= 0").groupBy("chunk").agg(F.collect_list(F.struct("places", "totals")).alias("parts"))
    whole = chunks.drop("counts").join(parts, "chunk").drop("chunk")
    encoded = kept(whole.mapInArrow(lambda b: _encode(b, vocabulary), ENCODED), "encoded-documents")
    weights = _train(encoded).astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GatedNetwork(CLASSES).load(weights)
        held: list[pa.RecordBatch] = []

        def scored() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            found = network.log10_of([np.frombuffer(c, np.uint8) for c in rows.column("classes").to_pylist()])
            rows = rows.drop_columns(["classes"]).append_column("class_score", pa.array(found))
            held.clear()
            return rows.to_batches()[0]

        for batch in batches:
            held.append(batch)
            if sum(b.column("classes").nbytes for b in held) > SCORED_AT_ONCE:
                yield scored()
        if sum(map(len, held)):
            yield scored()

    rows = encoded.mapInArrow(score, ENCODED.replace("classes binary", "class_score double"))
    return rows.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", (F.col("inside_score") + F.col("class_score")).alias("score"))
