"""Near-duplicate documents: an exact Jaccard join on word shingles by PartEnum signatures.

Two documents are linked when their shingle sets share at least 75 of 100 parts
of their union. Such sets have sizes within a factor of 4/3, and differ in at most
a third of the smaller set's size. So, for sets of one size band, the shingle
domain is cut into partitions, more than two sets may differ in. What a set holds
of a partition, hashed, is a signature, and a third of a set's size plus one of its
non-empty partitions, chosen in one order for all sets, are certain to include one
that a linked set shares. Partitions that hold several shingles come first in that
order and those with nothing but very common shingles last, so that a phrase, line
or passage that many documents share does not make them candidates.

Most texts are like no other. A set with more than a quarter of its shingles to itself
has no links, so all shingles are counted first, as four bytes each, and only the
remaining sets get signatures.

Equal sets are one class throughout. Each set is first compared only with the one
it shares most signatures with. Sets that share a signature and are still not
connected meet by their rarest shingles, step by step, until every pair that may be
linked is either connected or compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packline.llm.components import connected_components
from packline.llm.numbers import pack, unpack
from packline.llm.tables import discard, kept, written
from packline.llm.words import SLICE_BYTES, mix, shingle_sets, text_slices

SHINGLE_WORDS = 5
BAND = 2  # a band's end over its start
COMMON_SHINGLES = 1 << 16  # most common shingles that are put last; only the order of signatures depends on them
COMMON_IN_SLICE = 2  # sets of a few megabytes of text that hold a shingle for it to count as common
STILL_WORTH = 500  # comparisons of single sets go on while one in so many rows gives a link; no result depends on it
_COMMON_SLOTS = 22
_BATCH_BYTES = SLICE_BYTES * 15 // 16  # a batch ends with the text that crosses this, and should still be one slice
_PART_BITS = 10  # the shingle domain is counted in so many parts, as a power of two


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit hash of a shingle set."""
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


def common_table(common: list[int]) -> np.ndarray:
    """A table that is true at the slots of the common shingles."""
    table = np.zeros(1 << _COMMON_SLOTS, dtype=bool)
    table[np.array(common, dtype=np.int64).astype(np.uint64) >> np.uint64(64 - _COMMON_SLOTS)] = True
    return table


def signatures(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The signatures of one sorted shingle set, in every size band that a linked set can be in."""
    n = len(shingles)
    if not n:
        return shingles
    end = BAND
    while end <= n:
        end *= BAND
    out = []
    for end in [end] + [end * BAND] * (4 * n // 3 >= end):
        partitions = end // 2 if end > 16 else 4 * end
        part = (shingles >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        own = mix(np.add.reduceat(shingles, begin) + (part[begin] + np.uint64(partitions)) * np.uint64(77))
        if len(own) <= n // 3:  # two such sets may share no whole partition, but do share a shingle
            out.append(mix(shingles + np.uint64(1)))
        held = np.minimum(np.diff(np.append(begin, n)), 99)
        last = np.logical_and.reduceat(common[shingles >> np.uint64(64 - _COMMON_SLOTS)], begin)
        out.append(own[np.argsort(100 * last - held, kind="stable")[: n // 3 + 1]])
    return np.concatenate(out)


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size and class; a slice's first row also has its common shingles."""
    for batch in batches:
        for at, texts in text_slices(batch.column(1)):
            sets = list(shingle_sets(texts, size))
            ids = [set_id(s) if len(s) else None for s in sets]
            distinct = np.sort(np.concatenate(list(dict(zip(ids, sets)).values())))
            begin = np.flatnonzero(np.concatenate([[True], distinct[1:] != distinct[:-1]])) if len(distinct) else np.empty(0, dtype=np.int64)
            common = distinct[begin[np.diff(np.append(begin, len(distinct))) >= COMMON_IN_SLICE]].astype(np.int64)
            columns = [batch.column(0).slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()), pa.array([common] + [None] * (len(texts) - 1), pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_id", "common"])


def _heads(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ordered by key and set; per row, the smallest set of its key."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[1:] != keys[:-1]
    return keys, sets, sets[np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))]


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``(part, slice, ids, owners, shingles)``: what the distinct sets of a slice hold of each part of the shingle domain.

    ``shingles`` has the 32 bits after the part's, ``owners`` the steps between the places
    of their sets in ``ids``, which only the slice's first row has.
    """
    for batch in batches:
        for _, texts in text_slices(batch.column(1)):
            sets = {set_id(s): s for s in shingle_sets(texts, size) if len(s)}
            if not sets:
                continue
            ids = np.sort(np.fromiter(sets, dtype=np.int64))
            held = [sets[i] for i in ids.tolist()]
            shingles, owner = np.concatenate(held), np.repeat(np.arange(len(ids)), [len(s) for s in held])
            part = (shingles >> np.uint64(64 - _PART_BITS)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            part, owner, shingles = part[order], owner[order], (shingles[order] >> np.uint64(32 - _PART_BITS)).astype("<u4")
            begin = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])).tolist()
            runs = list(zip(begin, [*begin[1:], len(part)]))
            columns = [
                pa.array(part[begin].astype(np.int32)),
                pa.array([set_id(ids.astype(np.uint64))] * len(runs), pa.int64()),
                pa.array([ids.tobytes()] + [None] * (len(runs) - 1), pa.binary()),
                pa.array([pack(np.diff(owner[a:b], prepend=0)) for a, b in runs], pa.binary()),
                pa.array([shingles[a:b].tobytes() for a, b in runs], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["part", "slice", "ids", "owners", "shingles"])


def _held_once(rows: pa.Table) -> pa.Table:
    """``(slice, ids, owners)`` of one part, with the owners of those shingles only that one set holds.

    Shingles that agree in the bits compared count as one, so no set is given too many.
    """
    owners = [np.cumsum(unpack(o), dtype=np.int64) for o in rows["owners"].to_pylist()]
    shingles = np.concatenate([np.frombuffer(s, dtype="<u4") for s in rows["shingles"].to_pylist()])
    placed = np.sort(shingles.astype(np.uint64) << np.uint64(32) | np.arange(len(shingles), dtype=np.uint64))
    differs = np.diff(placed >> np.uint64(32)) != 0
    once = np.zeros(len(shingles), dtype=bool)
    once[(placed & np.uint64(0xFFFFFFFF))[np.append(True, differs) & np.append(differs, True)].astype(np.int64)] = True
    ends = np.cumsum([len(o) for o in owners])
    left = [pack(np.diff(o[once[end - len(o) : end]], prepend=0)) for o, end in zip(owners, ends.tolist())]
    return pa.table({"slice": rows["slice"], "ids": rows["ids"], "owners": pa.array(left, pa.binary())})


def _own_shingles(rows: pa.Table) -> pa.Table:
    """``(set_id, own)``: how many shingles the sets of one slice have to themselves, where there are any."""
    ids = np.frombuffer(next(i for i in rows["ids"].to_pylist() if i is not None), dtype=np.int64)
    own = np.zeros(len(ids), dtype=np.int64)
    for owners in rows["owners"].to_pylist():
        own += np.bincount(np.cumsum(unpack(owners), dtype=np.int64), minlength=len(ids))
    return pa.table({"set_id": ids[own > 0], "own": own[own > 0]})


def _not_alone(texts: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``classes`` whose sets share enough shingles with others to be linked with one."""
    parts = texts.mapInArrow(lambda b: _parts(b, size), "part int, slice long, ids binary, owners binary, shingles binary")
    once = parts.groupBy("part").applyInArrow(_held_once, "slice long, ids binary, owners binary")
    own = once.groupBy("slice").applyInArrow(_own_shingles, "set_id long, own long")
    return classes.join(own, "set_id", "left").where(100 * (F.col("n_shingles") - F.coalesce("own", F.lit(0))) >= percent * F.col("n_shingles"))


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, set_id, head)``: per signature and batch of sets one row without head, keyed by the signature.

    Other sets with that signature in the batch are linked to it at once, in a
    row keyed by the set, so a signature has no more rows than there are batches.
    """
    for batch in batches:
        found = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
        keys, ids, heads = _heads(batch.column(1).flatten().to_numpy(), np.repeat(batch.column(0).to_numpy(), found))
        linked = ids != heads
        columns = [pa.array(np.where(linked, ids, keys)), pa.array(ids), pa.array(heads, mask=~linked)]
        yield pa.record_batch(columns, names=["key", "set_id", "head"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(a, b, shared)``: sets and the smallest set they share signatures with, and how many."""
    rows = [(b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2).is_valid().to_numpy(zero_copy_only=False), b.column(2).fill_null(0).to_numpy()) for b in batches]
    if not rows:
        return
    key, ids, linked, head = (np.concatenate(c) for c in zip(*rows))
    _, a, b = _heads(key[~linked], ids[~linked])
    a, b = np.concatenate([a, ids[linked]]), np.concatenate([b, head[linked]])
    a, b = a[a != b], b[a != b]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    begin = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else np.empty(0, dtype=np.int64)
    yield pa.record_batch([pa.array(a[begin]), pa.array(b[begin]), pa.array(np.diff(np.append(begin, len(a))))], names=["a", "b", "shared"])


def _contents(batches: Iterator[pa.RecordBatch], size: int, common: list[int]) -> Iterator[pa.RecordBatch]:
    """The shingles and signatures of some documents' sets."""
    table = common_table(common)
    for batch in batches:
        for _, texts in text_slices(batch.column(1)):
            sets = list(shingle_sets(texts, size))
            columns = [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64())), pa.array([signatures(s, table).astype(np.int64) for s in sets], pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["set_id", "n", "shingles", "signatures"])


def _linked(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets whose intersection is at least ``percent`` of their union."""
    side = lambda name: contents.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _open_sets(contents: DataFrame, components: DataFrame) -> DataFrame:
    """``(set_id, n, shingles, number, group)``: the sets that share a signature with a set they are not connected with.

    ``number`` and ``group`` stand for the set and its component; small numbers take far
    less room in a shuffle than hashes.
    """
    named = contents.select("set_id", "signatures").join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    rows = named.select(F.explode("signatures").alias("signature"), "set_id", "component")
    shared = rows.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    found = rows.join(shared.select("signature"), "signature", "left_semi").select("set_id", "component").distinct()
    numbered = kept(found.withColumn("number", F.monotonically_increasing_id()), "open-set-numbers")
    groups = numbered.groupBy("component").agg(F.min("number").alias("group"))
    return kept(contents.select("set_id", "n", "shingles").join(numbered.join(groups, "component").drop("component"), "set_id"), "open-sets")


def _rare_shingles(contents: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """``(set_id, n, usual, at, sets, shingle)``: the first shingles of the sets that may still be linked with others.

    All sets list their shingles in one order, rare ones first. Linked sets share so many
    that the first common one comes early in both lists. What thousands of near copies
    have in common comes late, so they meet only where they share an edit. ``usual`` is
    higher for sets whose shingles many sets hold.
    """
    sets = _open_sets(contents, components)
    rows = sets.select(F.explode("shingles").alias("shingle"), "number", "group")
    same = Window.partitionBy("shingle")
    held = rows.select("shingle", "number", F.count("*").over(same).alias("sets"), (F.min("group").over(same) < F.max("group").over(same)).alias("apart"))
    # A link to another component is made of shingles that several components hold.
    lists = held.where("apart").groupBy("number").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("open"), F.sum(F.log2("sets")).alias("usual"))
    lists = lists.join(sets.select("number", "set_id", "n"), "number").where(100 * F.size("open") >= percent * F.col("n"))
    alone = F.col("n") - F.size("open")
    early = F.greatest(F.floor(F.col("n") * (100 - percent) / 100) + 1 - alone, F.lit(0)).cast("int")
    placed = lists.select("set_id", "n", (F.col("usual") / F.col("n")).alias("usual"), alone.alias("alone"), F.posexplode(F.slice("open", F.lit(1), early)).alias("at", "o"))
    placed = placed.select("set_id", "n", "usual", (F.col("alone") + F.col("at")).alias("at"), "o.sets", "o.shingle")
    return placed.where(100 * (F.col("n") - F.col("at")) >= percent * F.col("n"))


def _still_shared(rare: DataFrame, components: DataFrame) -> DataFrame:
    """Rare shingles that sets of several components hold, with the components.

    Of shingles that the same sets hold, as those around one edit, the first in the order
    does. Two sums of hashes stand for these sets.
    """
    rows = rare.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    holders = [F.sum(F.xxhash64("set_id", F.lit(i)).cast("decimal(38,0)")).alias(f"holders_{i}") for i in (0, 1)]
    shared = rows.groupBy("sets", "shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"), *holders).where("least < most")
    first = shared.groupBy("holders_0", "holders_1").agg(F.min(F.struct("sets", "shingle")).alias("s")).select("s.shingle")
    return rows.join(first, "shingle", "left_semi")


def _possible(a: DataFrame, b: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` pairs of unconnected sets with a common shingle early enough in both lists."""
    a, b = a.alias("a"), b.alias("b")
    early = [(100 + percent) * (F.col(f"{side}.n") - F.col(f"{side}.at")) >= percent * (F.col("a.n") + F.col("b.n")) for side in ("a", "b")]
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & early[0] & early[1])
    return pairs.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def _rest_of_links(links: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The links between sets that ``links`` does not connect, as far as they connect any more.

    First all sets with a rare shingle are compared only with the most usual one among
    them, which has few other edits; later turns draw others. That connects large groups of
    near copies with few comparisons. When it finds little more, all pairs that are left
    are compared, so that no link is lost.
    """
    rare = kept(_rare_shingles(contents, connected_components(links), percent), "rare-shingles")
    turn, found, rows = 0, 1, 0
    while STILL_WORTH * found > rows:
        shared = kept(_still_shared(rare, connected_components(links)), "shared-shingles")
        rows = shared.count()
        drawn = F.pmod(F.xxhash64("set_id", F.lit(turn)), F.lit(1000)) * F.lit(turn / 1000)
        one = shared.groupBy("shingle").agg(F.max(F.struct((F.col("usual") + drawn).alias("order"), "set_id", "n", "at", "component")).alias("s")).select("shingle", "s.*")
        more = kept(_linked(_possible(shared, one, percent), contents, percent), "links")
        links, found, turn = links.unionByName(more), more.count(), turn + 1
    shared = kept(_still_shared(rare, connected_components(links)), "shared-shingles")
    pairs = _possible(shared, shared, percent).where("a < b")
    return links.unionByName(kept(_linked(pairs, contents, percent), "links"))


def _closest(pairs: DataFrame) -> DataFrame:
    """For each set the one it shares most signatures with."""
    return pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    Documents whose sets of ``size``-word shingles overlap by ``percent`` of their
    union or more (75 at least) are linked; ``component_id`` is the smallest
    ``doc_id`` reachable by links. A shorter text is one shingle; a null, empty or
    blank text has none and is linked with nothing. Repeated rows get equal rows.
    """
    if percent < 75:
        raise ValueError("the signatures are made for 75 percent and more")
    texts = docs.select("doc_id", "text")
    sets = kept(texts.mapInArrow(lambda b: _describe(b, size), "doc_id long, n_shingles long, set_id long, common array<long>"), "shingle-sets", _BATCH_BYTES)
    often = sets.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
    common = [r.shingle for r in often.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).collect()]

    classes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    likely = kept(_not_alone(texts, classes, size, percent).select("doc_id").distinct(), "likely-documents", _BATCH_BYTES)
    chosen = texts.join(likely, "doc_id", "left_semi").mapInArrow(lambda b: _contents(b, size, common), "set_id long, n long, shingles array<long>, signatures array<long>")
    chosen = chosen.where("n > 0").dropDuplicates(["set_id"])
    path = written(chosen, "set-contents", batch_bytes=_BATCH_BYTES)
    contents = docs.sparkSession.read.schema(chosen.schema).parquet(path)

    rows = contents.select("set_id", "signatures").mapInArrow(_signature_rows, "key long, set_id long, head long")
    found = rows.repartition("key").mapInArrow(_candidates, "a long, b long, shared long")
    found = kept(found.groupBy("a", "b").agg(F.sum("shared").alias("shared")), "candidates")
    links = kept(_linked(_closest(found), contents, percent), "links")
    links = _rest_of_links(links, contents, percent)
    discard(docs.sparkSession, path)
    components = connected_components(links).withColumnRenamed("node", "set_id")

    grouped = classes.select("set_id", "doc_id").join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = 75) -> DataFrame:
    """``docs`` with one document, the one with the smallest ``doc_id``, of each group of near duplicates.

    Of rows that repeat a ``doc_id`` the one with the smallest text stays. Rows without a
    ``doc_id`` all stay: nothing can name them as another document's copy.
    """
    first = kept(near_duplicates(docs, size, percent).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")), "first-documents")
    once, repeated = (docs.join(first.where(rows), "doc_id", "left_semi") for rows in ("rows = 1", "rows > 1"))
    order = Window.partitionBy("doc_id").orderBy("text")
    repeated = repeated.select(F.struct(*docs.columns).alias("row"), F.row_number().over(order).alias("at")).where("at = 1").select("row.*")
    return once.unionByName(repeated).unionByName(docs.where(F.col("doc_id").isNull()))
