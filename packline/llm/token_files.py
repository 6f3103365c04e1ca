"""Training text as compressed token-id files, and reading them back.

Documents are ordered by ``doc_id`` with a range shuffle. Each task encodes its
range and writes it as blocks of a few million ids, each compressed by a grammar
of its own. A block is one row of a Parquet table, so that the files lie wherever
Spark can write. Its bytes are, little-endian:

    8 bytes   magic
    5 int64   documents, first nonterminal, rounds, rules, symbols
    int64     each document's id count
    int64     rules after each round
    int64     ids that each rule stands for
    uint16    the two symbols of each rule
    uint16    the symbols
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.packing import crc_of_ids
from packline.llm.repair import Grammar, compress
from packline.llm.tokens import encode_documents, encoder

MAGIC = b"PLTOKEN1"
BLOCK_IDS = 4 << 20
BLOCKS = "part int, start long, n_ids long, doc_ids array<long>, data binary"
DOCUMENTS = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"


def to_bytes(counts: np.ndarray, grammar: Grammar) -> bytes:
    """One block in the file format."""
    head = [len(counts), grammar.first_rule, len(grammar.rounds), len(grammar.rules), len(grammar.symbols)]
    longs = np.concatenate([head, counts, grammar.rounds, grammar.sizes]).astype("<i8")
    return b"".join([MAGIC, longs.tobytes(), grammar.rules.astype("<u2").tobytes(), grammar.symbols.astype("<u2").tobytes()])


def from_bytes(data: bytes) -> tuple[np.ndarray, Grammar]:
    """Documents' id counts and the grammar of one block."""
    if data[:8] != MAGIC:
        raise ValueError("not a token block")
    docs, first_rule, rounds, rules, symbols = np.frombuffer(data, "<i8", 5, 8).tolist()
    longs = np.frombuffer(data, "<i8", docs + rounds + rules, 48)
    at = 48 + 8 * len(longs)
    pairs = np.frombuffer(data, "<u2", 2 * rules, at).reshape(-1, 2)
    return longs[:docs], Grammar(first_rule, longs[docs : docs + rounds], pairs, longs[docs + rounds :], np.frombuffer(data, "<u2", symbols, at + 4 * rules))


def encode_blocks(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Encode one task's ordered ``(doc_id, text)`` rows into blocks."""
    part = TaskContext.get().partitionId()
    vocabulary = encoder(tokenizer).tokenizer.get_vocab_size()
    start, held, names, size = 0, [], [], 0

    def block() -> pa.RecordBatch:
        counts = np.array([len(x) for x in held], dtype=np.int64)
        data = to_bytes(counts, compress(np.concatenate(held), vocabulary))
        columns = [pa.array([part], pa.int32()), pa.array([start]), pa.array([size]), pa.array([names], pa.list_(pa.int64())), pa.array([data], pa.binary())]
        return pa.record_batch(columns, names=["part", "start", "n_ids", "doc_ids", "data"])

    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode_documents(batch.column(1), tokenizer)):
            held.append(ids)
            names.append(doc_id)
            size += len(ids)
            if size >= BLOCK_IDS:
                yield block()
                start, held, names, size = start + size, [], [], 0
    if held:
        yield block()


def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of each block: its place, length and the CRC-32 of its decoded ids."""
    for batch in batches:
        for row in batch.to_pylist():
            counts, grammar = from_bytes(row["data"])
            ids = grammar.expand(grammar.symbols)
            ends = np.cumsum(counts)
            crc = [crc_of_ids(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
            columns = [pa.array([row["part"]] * len(counts), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - counts), pa.array(counts), pa.array(crc, pa.int64())]
            yield pa.record_batch(columns, names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write every document's ids (null text: the end id alone) in ascending ``doc_id`` order."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: encode_blocks(batches, tokenizer), BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: per document its first id's position in the whole corpus, id count and CRC-32.

    The only thing carried across tasks is one row per written range, to turn
    positions within a range into positions within the corpus. Repeated rows are
    documents of their own; empty tables give no rows.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", (F.sum("n").over(_in_order()) - F.col("n")).alias("before"))
    rows = blocks.mapInArrow(decode_blocks, DOCUMENTS)
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def _in_order():
    from pyspark.sql import Window

    return Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
