"""The pipeline's stages on small corpora made up for the tests."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from packline.llm import decontamination, near_duplicates, quality, tables, tokens

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(f"word{i}" for i in rng.integers(0, 3000, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus with copies, a shared passage, a leaked item, junk, and rows without id, text or both."""
    rng = np.random.default_rng(11)
    good = [prose(rng, 80) for _ in range(40)]
    passage, item = prose(rng, 60), prose(rng, 20)
    junk = ["click here buy now !!! " * 12 for _ in range(40)]
    texts = [*good, good[0], f"{good[1]} {passage}", f"{passage} {prose(rng, 80)}", f"{prose(rng, 40)} {item}", *(f"{j} {i}" for i, j in enumerate(junk))]
    rows = [(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)] + [(None, prose(rng, 80), None, None, None), (900, None, None, None, None), (None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 44), 0) for i in range(len(texts)) if i % 2 == 0 or i > 60]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, item, passage


def test_every_stage_keeps_clean_documents_and_acts_on_its_own_cases(spark, folder):
    path, texts, item, passage = folder
    docs = corpus_pipeline.table(spark, path, "documents")
    kept = corpus_pipeline.keep_good_documents(spark, docs, path)
    assert {r.doc_id for r in kept.collect()} >= set(range(44)) and kept.columns == docs.columns
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.where("doc_id < 44 or doc_id is null"), path)
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [i for i in range(44) if i not in (40, 41)] or 41 in ids and 40 not in ids
    assert ids.count(None) == 2
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id in (41, 42)"), path).collect()}
    assert passage in cut[41].text and passage not in cut[42].text and cut[42].n_chars == len(cut[42].text)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, path)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in clean.collect()} == {43}


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    path, texts, item, _ = folder
    packed = corpus_pipeline.run(spark, path).collect()
    ids = {r.doc_id for r in packed}
    assert not ids & {40, 43} and set(range(40)) <= ids


def test_rows_that_repeat_an_id(spark):
    rng = np.random.default_rng(12)
    a, b = prose(rng, 50), prose(rng, 50)
    rows = [(1, a, "x"), (1, a, "x"), (2, a, "y"), (3, b, "x"), (None, a, "z"), (None, a, "z"), (4, None, "n"), (4, "", "n")]
    df = spark.createDataFrame(rows, "doc_id long, text string, rows string").repartition(3)
    got = near_duplicates.keep_first(df)
    assert got.columns == df.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in got.collect())) == sorted([(1, a), (3, b), (0, a), (0, a), (4, "")])


def test_long_texts_reach_python_a_few_megabytes_at_a_time(spark, monkeypatch):
    words = F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: F.hex(F.xxhash64("id", i)))
    df = spark.range(0, 2400, 1, 1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words).alias("text"))
    before = spark.conf.get(tables.BATCH_BYTES)
    describe = near_duplicates._describe

    def bounded(batches, size):
        for batch in batches:
            assert batch.nbytes < 5 << 20
            yield from describe([batch], size)

    monkeypatch.setattr(near_duplicates, "_describe", bounded)
    got = near_duplicates.near_duplicates(df).collect()
    assert len(got) == 2400 and all(r.component_id == r.doc_id and r.n_shingles == 296 for r in got)
    assert spark.conf.get(tables.BATCH_BYTES) == before


def test_counting_passages_takes_little_more_than_their_texts():
    rng = np.random.default_rng(13)
    texts = pa.array([prose(rng, 1000) for _ in range(400)], pa.large_string())
    tracemalloc.start()
    x, first = quality.passages(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(first) == 401 and first[-1] == len(x) == 400 * 20
    assert np.array_equal(x[first[7] : first[8]], quality.passages(texts[7:8])[0])
    assert peak < 15 * texts.nbytes


def test_encoding_takes_little_more_than_its_texts():
    rng = np.random.default_rng(14)
    texts = pa.array([prose(rng, 2000) for _ in range(600)], pa.large_string())
    path = tokens.default_tokenizer()
    next(tokens.encode_documents(texts[:1], path))
    tracemalloc.start()
    n = sum(len(ids) for ids in tokens.encode_documents(texts, path))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n > 600 * 2000
    assert peak < 6 * texts.nbytes


def test_remembered_words_are_bounded_within_one_text(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 100)
    own = tokens.WordEncoder(tokens.default_tokenizer())
    letters = np.random.default_rng(15).integers(97, 123, (2000, 7), dtype=np.uint8)
    text = " ".join(row.tobytes().decode() for row in letters)  # made-up words
    assert own.encode_all(pa.array([text], pa.large_string()))[0].tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(own.known) <= 100
