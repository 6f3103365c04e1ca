"""Ids and decoded texts against the tokenizers library on whole texts, all made up for the tests."""

import hashlib

import numpy as np
import pytest

from packline.llm import word_table
from packline.llm.tokens import default_tokenizer

ODD = [
    None, "", " \n\t", "one", "One  two\r\nTHREE", "it's DON'T we'll 'S '", "é é ́x İstanbul ΣΑΣ ς ß", "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> <|endof text|>",
    "nbsp joins words\u0085here \x1c\x1d \x00", "日本語 テキスト １２３ ½", "👩‍👩‍👧 🏳️‍🌈!!", "a1b22c333 4.5,6", "J\u030cJ j\u030c H\u0331A e\u0301 E\u0301", "THE the The",  "﻿bom", "one", "x" * 5000,
]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    letters = list("aabcdeéABC .,'\n\t1!?<|>-")
    return [*ODD, *["".join(rng.choice(letters, n)) for n in rng.integers(1, 400, 200)], "many different words " * 100_000]


@pytest.mark.parametrize("parts", [1, 6])
def test_ids_and_texts_equal_the_tokenizer(spark, texts, parts):
    path = default_tokenizer()
    plain = word_table._load(path)
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(parts)
    encoded = word_table.encode(df, path).cache()
    want = {i: plain.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    whole = {i: plain.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    assert {r.doc_id: r.text for r in word_table.decode(encoded, path).collect()} == whole
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert {tuple(r) for r in word_table.round_trip(df, path).collect()} == {(i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(whole[i].encode())) for i, ids in want.items()}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b"), (3, "b"), (3, "b"), (3, None)], "doc_id long, text string")
    path = default_tokenizer()
    got = sorted((r.doc_id or 0, len(r.ids)) for r in word_table.encode(df, path).collect())
    assert got == [(0, 2), (3, 0), (3, 1), (3, 1)]
    assert word_table.round_trip(df.where("doc_id < 0"), path).count() == 0
