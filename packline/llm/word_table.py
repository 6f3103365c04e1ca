"""Token ids of documents through one table of distinct words, and texts back from ids.

Word-level tokenizers encode a text word by word, and words repeat. So texts are split
at white space into blocks of a few thousand documents, each kept as numbers into the
block's own list of words. The lists are cut into pages by word hash, pages of one hash
range come together from all blocks, and there each distinct word is encoded, once. The
ids travel back to the blocks page by page, and a word's number puts them in its place.

No row grows with how often a word occurs: a word that every text holds has one entry
for each block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.llm.numbers import pack, unpack
from packline.llm.tables import discard, written
from packline.llm.words import Words, find_words, text_slices, utf8_buffer

BLOCK_BYTES = 16 << 20
LEAST_RANGES = 8  # hash ranges, as a power of two
RANGE_BYTES = 28  # text behind one more range, likewise

# Control strings are known by their case, and some letters join an accent only in lower case.
CASE_MATTERS = r"(?i)<\|(start|end)oftext\|>|[\x{0300}-\x{036f}]"

SPLIT = "kind string, block long, page int, doc_ids array<long>, n_words array<long>, data binary, classes binary"
SPELLED = "block long, page int, sizes binary, ids binary"  # compressed


def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def words_to_encode(texts: pa.Array, lower: bool) -> Words:
    """The words of a null-free large-string array; A-Z in lower case where that changes no ids, and if ``lower`` is set."""
    words, (raw, offsets) = find_words(texts), utf8_buffer(texts)
    as_written = pc.match_substring_regex(texts, CASE_MATTERS).to_numpy(zero_copy_only=False) | (not lower)
    for at in np.flatnonzero(as_written):
        words.data[offsets[at] : offsets[at + 1]] = raw[offsets[at] : offsets[at + 1]]
    return words


def _block(block: int, doc_ids: list, texts: pa.Array, bits: int, lower: bool) -> list[pa.RecordBatch]:
    """A row with the documents' words as numbers, and a row for each page of the block's word list.

    The list is in order of the words' hashes. Numbers are given to the most frequent
    words first, by powers of two, so that they compress well.
    """
    names = ["kind", "block", "page", "doc_ids", "n_words", "data", "classes"]
    words = words_to_encode(texts, lower)
    hashes, sample, which, times = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
    classes = 64 - np.log2(times).astype(np.int64)
    number = np.empty(len(hashes), dtype=np.uint32)
    number[np.argsort(classes, kind="stable")] = np.arange(len(hashes))
    longs = [pa.array([x], pa.list_(pa.int64())) for x in (doc_ids, np.diff(words.first))]
    text = [pa.array(["text"]), pa.array([block]), pa.array([None], pa.int32()), *longs, pa.array([pack(number[which])], pa.binary()), pa.array([pack(classes)], pa.binary())]
    del which, number
    listed = words.strings(sample)
    pages, begin = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
    data = [" ".join(listed[a:b]).encode() for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(listed)])]
    lists, none = pa.nulls(len(pages), pa.list_(pa.int64())), pa.nulls(len(pages), pa.binary())
    paged = [pa.array(["words"] * len(pages), pa.string()), pa.array([block] * len(pages), pa.int64()), pa.array(pages.astype(np.int32)), lists, lists, pa.array(data, pa.binary()), none]
    return [pa.record_batch(columns, names=names) for columns in (text, paged)]


def _split(batches: Iterator[pa.RecordBatch], bits: int, lower: bool) -> Iterator[pa.RecordBatch]:
    """The blocks of one task's documents."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, texts in text_slices(batch.column(1), BLOCK_BYTES):
            yield from _block(block, batch.column(0).slice(at, len(texts)).to_pylist(), texts, bits, lower)
            block += 1


def _spell(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """The ids of each page's words; rows come ordered by page, and a word is encoded where it first occurs."""
    tokenizer = _load(path)
    page, known = None, {}
    for batch in batches:
        sizes, ids = [], []
        for own, data in zip(batch.column(1).to_pylist(), batch.column(2)):
            if own != page:
                page, known = own, {}
            listed = data.as_py().decode().split(" ")
            fresh = [w for w in listed if w not in known]
            known.update(zip(fresh, (e.ids for e in tokenizer.encode_batch_fast(fresh, add_special_tokens=False))))
            found = [known[w] for w in listed]
            sizes.append(pack(np.fromiter(map(len, found), np.uint32, len(found))))
            ids.append(pack(np.array([i for word in found for i in word], dtype=np.uint32)))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())], names=["block", "page", "sizes", "ids"])


def _document_ids(row: dict) -> pa.RecordBatch:
    """The ids of a block's documents: those of their words, one after the other."""
    pages = row["pages"] or []
    size, ids = (np.concatenate([unpack(p[k]) for p in pages] or [np.empty(0, np.uint32)]).astype(np.int32) for k in ("sizes", "ids"))
    order = np.argsort(unpack(row["classes"]), kind="stable")
    begin, size = (np.cumsum(size, dtype=np.int32) - size)[order], size[order]
    numbers = unpack(row["data"])
    length = size[numbers]
    ends = np.concatenate([[0], np.cumsum(length)])
    place = np.repeat(begin[numbers] - ends[:-1].astype(np.int32), length)
    place += np.arange(len(place), dtype=np.int32)
    cuts = ends[np.concatenate([[0], np.cumsum(row["n_words"])])]
    return pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids[place]))], names=["doc_id", "ids"])


def _put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            yield _document_ids(batch.slice(at, 1).to_pylist()[0])


def _encoded_blocks(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every block with its documents' words as numbers, and the ids of its word list."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_RANGES, (size >> RANGE_BYTES).bit_length())
    normalizer = _load(tokenizer).normalizer
    lower = normalizer is not None and normalizer.normalize_str("AZ") == "az"
    split = written(texts.mapInArrow(lambda b: _split(b, bits, lower), SPLIT), "split-texts", by="kind")
    part = lambda kind: spark.read.schema(SPLIT).parquet(split).where(F.col("kind") == kind)

    pages = part("words").select("block", "page", "data").repartition("page").sortWithinPartitions("page")
    spelled = spark.read.schema(SPELLED).parquet(written(pages.mapInArrow(lambda b: _spell(b, tokenizer), SPELLED), "spelled-words"))
    discard(spark, f"{split}/kind=words")
    lists = spelled.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("page", "sizes", "ids"))).alias("pages"))
    return part("text").select("block", "doc_ids", "n_words", "data", "classes").join(lists, "block", "left")


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids)`` of every document, equal to the whole text's ids without added special tokens.

    ``tokenizer`` is a file of the tokenizers library whose tokens never span white
    space. A null, empty or blank text has no ids. Repeated rows get a row each, a null
    ``doc_id`` stays null, and other columns play no part.
    """
    return _encoded_blocks(docs, tokenizer).mapInArrow(_put_back, "doc_id long, ids array<int>")


def pieces(tokenizer: str) -> list[str]:
    """The piece of every id; as large as the tokenizer's vocabulary, whatever the corpus."""
    loaded = _load(tokenizer)
    if loaded.decoder is not None:
        raise ValueError("only pieces that are joined by spaces can be looked up one by one")
    return [loaded.id_to_token(i) or "" for i in range(loaded.get_vocab_size())]


def joined(ids: np.ndarray, table: list[str]) -> str:
    """The text of some ids, each looked up in the table of pieces."""
    return " ".join(itemgetter(*ids.tolist())(table)) if len(ids) > 1 else "".join(table[i] for i in ids)


def _rows_of(lists: pa.Array) -> Iterator[np.ndarray]:
    flat = lists.flatten().to_numpy()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    return (flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, text)``: the pieces of each row's ids, special tokens too, joined by spaces; no ids give an empty text."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(tokenizer)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([joined(ids, table) for ids in _rows_of(batch.column(1))], pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(texts, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: every document encoded and decoded again.

    The same ids and texts as from ``encode`` and ``decode``, for comparison elsewhere; they
    never leave the task. Odd rows are treated as there.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(tokenizer)
        for batch in _put_back(batches):
            found = [(len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(joined(ids, table).encode()).hexdigest()) for ids in _rows_of(batch.column(1))]
            n, coded, texts = zip(*found) if found else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _encoded_blocks(docs, tokenizer).mapInArrow(rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
