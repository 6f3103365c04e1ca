"""Which tokens of two tokenizers cover the same bytes of a text, and how often which two end together.

A byte-level BPE (A) reads a space and the text; a piece model (B) reads the text and adds
the space itself, so both cover the same bytes. All tokens of some megabytes of text are
sorted by where they start. The furthest end so far is a running maximum, and a token
that starts there begins a new group: the smallest stretch that both tokenizers cut out.
Inside the groups, overlapping tokens are paired; a pair whose two tokens end together is
a link.

Links are counted over the whole corpus, so each document's links are needed again once
the counts are known. Each block of texts keeps its links as numbers into its own list of
distinct pairs, and only these lists are counted, joined with the totals and brought back.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packline.llm.numbers import pack, unpack
from packline.llm.tables import kept
from packline.llm.words import text_slices

BLOCK_BYTES = 4 << 20

# How byte-level BPE cuts a text before it merges bytes.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Letters that have been in Unicode for long, so that every regex engine cuts them alike.
SETTLED = re.compile("[\u0000-ͯЀ-ԣ -⁯　-ヿ一-龥]*")
LONG_RUN = re.compile(r"\S{3000}|\s{3000}")

GROUPS = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
BLOCKS = "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>, pairs array<long>, times array<long>, links binary"
SUMMARY = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones are their own."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_level: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(byte_level)
        self.whole.encode_special_tokens = True
        letters, special = byte_letters(), {t.content for t in self.whole.get_added_tokens_decoder().values()}
        ranks = {bytes(letters[x] for x in token): i for token, i in self.whole.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * self.whole.get_vocab_size()
        for token, i in ranks.items():
            self.a_bytes[i] = token

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.b_bytes = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.a_size, self.b_size = (np.array([len(b) for b in table]) for table in (self.a_bytes, self.b_bytes))
        # A token in a digest, followed by what comes next: another of its group, or the group's end.
        self.written = [f"{i}{mark}" for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for i in range(n) for mark in ends]

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Both id lists of a text; none if either does not give back the text's bytes."""
        if not text:
            return [], []
        spaced = f" {text}"
        if SETTLED.fullmatch(text) and not LONG_RUN.search(text):
            a = self.fast.encode_ordinary(spaced)
        else:
            a = self.whole.encode(spaced, add_special_tokens=False).ids
        b, data = self.pieces.encode(text), spaced.encode()
        same = all(b"".join(map(table.__getitem__, ids)) == data for ids, table in ((a, self.a_bytes), (b, self.b_bytes)))
        return (a, b) if same else ([], [])


@functools.cache
def tokenizers(byte_level: str, piece_model: str) -> Tokenizers:
    """This worker process's pair of tokenizers."""
    return Tokenizers(byte_level, piece_model)


def common_groups(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every A and every B token, given their lengths over the same bytes."""
    end = np.concatenate([np.cumsum(a_size), np.cumsum(b_size)])
    start = end - np.concatenate([a_size, b_size])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(np.concatenate([[0], start[order][1:] >= reach[:-1]])) if len(order) else order
    return number[: len(a_size)], number[len(a_size) :]


def overlaps(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all A and B tokens that share a byte, as two columns."""
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    first = np.searchsorted(b_end, a_end - a_size, side="right")
    met = np.searchsorted(b_end - b_size, a_end, side="left") - first
    a = np.repeat(np.arange(len(a_size)), met)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(met) - met - first, met)


@dataclass
class Aligned:
    """The tokens of several texts, one text after the other, and their groups."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray  # per text
    n_b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray


def align(texts: pa.Array, own: Tokenizers) -> Aligned:
    """Encode texts with both tokenizers and group their tokens."""
    found = [own.encode(t) for t in texts.to_pylist()]
    (a, n_a), (b, n_b) = ((np.fromiter((i for f in found for i in f[s]), np.int64), np.array([len(f[s]) for f in found])) for s in (0, 1))
    return Aligned(a, b, n_a, n_b, *common_groups(own.a_size[a], own.b_size[b]))


def _digests(x: Aligned, own: Tokenizers) -> list[str]:
    """Per text the SHA-256 of its groups: A ids, ``|``, B ids, with ``;`` between groups."""
    last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
    written = np.empty(len(x.a) + len(x.b), dtype=np.int64)
    written[np.arange(len(x.a)) + np.searchsorted(x.b_group, x.a_group, side="left")] = 2 * x.a + last(x.a_group)
    written[np.arange(len(x.b)) + np.searchsorted(x.a_group, x.b_group, side="right")] = 2 * (x.b + len(own.a_bytes)) + last(x.b_group)
    ends = np.cumsum(x.n_a + x.n_b).tolist()
    parts = (written[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends))
    return [sha256("".join(itemgetter(*p)(own.written))[:-1].encode()).hexdigest() if p else "" for p in parts]


def _blocks(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """A row per block of texts: what is known of each text, the distinct linked pairs and the links."""
    own, block = tokenizers(*paths), TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, texts in text_slices(batch.column(1), BLOCK_BYTES):
            x = align(texts, own)
            i, j = overlaps(own.a_size[x.a], own.b_size[x.b])
            together = np.cumsum(own.a_size[x.a])[i] == np.cumsum(own.b_size[x.b])[j]
            i, j = i[together], j[together]
            pairs, links, times = np.unique(x.a[i] << 32 | x.b[j], return_inverse=True, return_counts=True)
            a_ends = np.cumsum(x.n_a)
            per_text = lambda places: np.diff(np.searchsorted(places, np.concatenate([[0], a_ends])))
            fresh = np.flatnonzero(np.append(True, x.a_group[1:] != x.a_group[:-1])[: len(x.a)])
            longs = lambda values: pa.array([values], pa.list_(pa.int64()))
            columns = [pa.array([block]), longs(batch.column(0).slice(at, len(texts)).to_pylist()), longs(x.n_a), longs(x.n_b), longs(per_text(fresh)), longs(per_text(i)), pa.array([_digests(x, own)], pa.list_(pa.string())), longs(pairs), longs(times), pa.array([pack(links)], pa.binary())]
            yield pa.record_batch(columns, names=["block", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "digests", "pairs", "times", "links"])
            block += 1


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the counts of its links; ``counts`` follow the block's pairs in ascending order."""
    for batch in batches:
        for row in batch.to_pylist():
            counts, links = row["counts"] or [], unpack(row["links"])
            total, best = (np.array([c[k] for c in counts], dtype=np.int64)[links] for k in ("total", "best"))
            ends = np.concatenate([[0], np.cumsum(row["n_links"])])
            per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
            longs = [row["doc_ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"], per_text(best), per_text(total)]
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in longs), pa.array(row["digests"], pa.string())], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def token_groups(docs: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """``(doc_id, a_ids, b_ids, a_sizes, b_sizes)``: both id lists, and how many ids of each make up every group.

    A null or empty text has no tokens, and neither has one that a tokenizer changes, as
    a piece model does with U+2581. Control strings inside texts are plain text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(byte_level, piece_model)
        for batch in batches:
            for at, texts in text_slices(batch.column(1), BLOCK_BYTES):
                x = align(texts, own)
                lists = []
                for ids, n, group in ((x.a, x.n_a, x.a_group), (x.b, x.n_b, x.b_group)):
                    cuts = np.concatenate([[0], np.cumsum(n)])
                    lists.append((pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32())), [np.unique(group[a:b], return_counts=True)[1] for a, b in zip(cuts[:-1], cuts[1:])]))
                sizes = [pa.array(s, pa.list_(pa.int32())) for _, s in lists]
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), lists[0][0], lists[1][0], *sizes], names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return docs.select("doc_id", "text").mapInArrow(rows, GROUPS)


def link_counts(pairs: DataFrame) -> DataFrame:
    """``(pair, total, best)``: how often each pair is linked anywhere, and whether no pair with its B id is more often."""
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # at most as many rows as A has ids
    return totals.select("pair", "total", (F.col("total") == F.max("total").over(same_b)).cast("int").alias("best"))


def align_documents(docs: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """Per document its numbers of tokens, groups and links, how common its links are, and a digest of its groups.

    ``n_best`` counts the links that are their B id's most frequent ones in the corpus,
    ties included; ``count_sum`` adds up how often each link's pair occurs there. Texts
    without tokens (see ``token_groups``) have zeros and an empty digest. Repeated rows
    count as often as they occur and get a row each.
    """
    texts = docs.select("doc_id", "text")
    blocks = kept(texts.mapInArrow(lambda b: _blocks(b, (byte_level, piece_model)), BLOCKS), "aligned-texts")
    pairs = blocks.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("block", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    known = pairs.select("block", "pair").join(kept(link_counts(pairs), "link-counts"), "pair")
    lists = known.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pair", "total", "best"))).alias("counts"))
    return blocks.drop("pairs", "times").join(lists, "block", "left").mapInArrow(_summaries, SUMMARY)
