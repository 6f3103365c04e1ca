"""Corpus operators against brute force and exact round trips, on small tables made up for the tests."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from packline.llm import chat, decontamination, licences, language_model, near_duplicates, packing, quality, repair, repeated_sentences, token_files, tokens, top_scores

WORDS = [f"w{i}x" for i in range(400)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain ones, copies, near copies, a shared passage, blank, null and odd ones."""
    rng = np.random.default_rng(3)
    plain = [" ".join(sentence(rng, 9) for _ in range(12)) for _ in range(30)]
    passage = " ".join(sentence(rng, 11) for _ in range(6))
    near = [" ".join("edited" if rng.random() < rate else w for w in plain[0].split()) for rate in (0.005, 0.01, 0.02, 0.03, 0.05)]
    shared = [f"{p[:200]} {passage} {p[200:]}" for p in plain[20:24]]
    return [*plain, plain[1], plain[1].upper(), *near, *shared, None, "", " \n", "one two", "One  two", "a <|endoftext|> b é ß \x1c İ", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_shingles string").repartition(3).cache()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_only_sets_that_may_be_linked_are_compared(spark, monkeypatch):
    # Made-up texts: all share most of their words, but only the last two so many that they are linked.
    words = [f"u{i}" for i in range(1000)]
    rows = [(i, " ".join(words[:70] + words[100 + 30 * i : 130 + 30 * i])) for i in range(20)]
    rows += [(20, " ".join(words[800:900])), (21, " ".join(words[800:899]))]
    compared = []
    rest = near_duplicates._rest_of_links
    monkeypatch.setattr(near_duplicates, "_rest_of_links", lambda links, contents, percent: compared.append(contents.count()) or rest(links, contents, percent))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: min(i, 20) for i in range(22)}
    assert compared == [2]


def test_repeats_are_cut_and_the_first_copy_stays(docs, texts):
    got = {r.doc_id: r.text for r in repeated_sentences.remove_repeats(docs).collect()}
    assert got[0] == texts[0] and got[1] == texts[1] and got[30] == "" and got[texts.index(None)] is None
    whole = texts[37][201:].split(". ")[1:5]
    assert all(s in got[37] for s in whole)
    assert not any(s in got[i] for s in whole for i in (38, 39, 40))


def test_repeats_inside_sentences_are_cut_word_by_word(spark):
    # Made-up texts: a passage inside one long sentence, and passages of just enough words and one too few.
    words = [f"v{i}" for i in range(400)]
    own = lambda k: " ".join(words[k : k + 20])
    long, least, short = (" ".join(words[a:b]) for a, b in ((200, 260), (300, 325), (330, 354)))
    rows = [(1, f"{own(0)} {long} {own(20)}"), (2, f"{own(40)} {long.upper()} {own(60)}"), (3, f"{own(80)} {least} {short} end"), (4, f"{short} {own(100)} {least}"), (4, f"{short} {own(100)} {least}"), (5, f"{own(120)} {own(120)} {own(120)}")]
    want = [(1, rows[0][1], 0), (2, f"{own(40)} {own(60)}", 60), (3, rows[2][1], 0), (4, f"{short} {own(100)} ", 25), (4, f"{short} {own(100)} ", 25), (5, f"{own(120)} ", 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 5):
        assert sorted(map(tuple, repeated_sentences.remove_repeats(df.repartition(parts)).collect())) == want


def test_repeats_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        gone = set()
        for k in range(len(words) - 24):
            window = tuple(words[k : k + 25])
            gone |= set(range(k, k + 25)) if window in seen else set()
            seen.add(window)
        want[i] = len(gone)
    assert {r.doc_id: r.removed_words for r in repeated_sentences.remove_repeats(docs).collect()} == want


def test_reordered_benchmark_items_are_found(spark, docs, texts):
    halves = texts[5].split(". ")[2:6]
    items = [(0, ". ".join(halves)), (1, ". ".join(halves[2:] + halves[:2])), (2, "not in any of these texts at all"), (3, None), (4, "w1x")]
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, 0), (5, 1)}


def test_tokens_equal_the_tokenizer_and_survive_files_and_packing(spark, docs, texts, tmp_path):
    path = tokens.default_tokenizer()
    plain = tokens.encoder(path).tokenizer
    ids = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, tokens.END_ID]) for t in texts]
    assert [x.tolist() for x in tokens.encode_documents(pa.array(texts), path)] == [x.tolist() for x in ids]
    crc = lambda x: zlib.crc32(x.astype("<u4").tobytes())
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    starts = np.cumsum([0, *map(len, ids)])
    assert sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "ids")).collect())) == [(i, starts[i], len(x), crc(x)) for i, x in enumerate(ids)]
    pieces = packing.pack_documents(docs, path, 64).collect()
    assert all(p.ids_crc32 == crc(ids[p.doc_id][p.start : p.start + p.length]) for p in pieces)
    assert sum(p.length for p in pieces) == starts[-1]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64 and sum(n < 64 for n in filled.values()) <= 3


def test_grammar_decodes_any_range():
    ids = np.random.default_rng(1).integers(0, 30, 20_000)
    grammar = repair.compress(ids, 49_408)
    assert len(grammar.symbols) < len(ids)
    assert all((grammar.decode(a, b) == ids[a:b]).all() for a, b in [(0, 20_000), (7, 8), (9_999, 12_345)])


def test_top_scores_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-2, 3, 6).astype(float) / 4 for i in range(300)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(500, None), (600, [1.0, None]), (700, [float("nan")] * 6), (800, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in top_scores.top_scores(df, df.where("vec_id % 100 = 0")).collect())
    want = []
    for q in (0, 100, 200):
        best = sorted((-int(np.floor(1024 * vectors[q]) @ np.floor(1024 * v)), i) for i, v in vectors.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want


def test_top_scores_of_repeated_queries(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    df = spark.createDataFrame(rows + [rows[0], (0, [9.0, 9.0])], "vec_id long, embedding array<float>")
    best = top_scores.top_scores(df, df.where("vec_id = 0"), scale=1).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in best] == [(k + 1, k + 1) for k in range(10)]


def test_chat_masks_cover_assistant_texts(spark):
    # Made-up turns, with texts that look like markers.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", " <\\|im_end|> é\n日本 "), (1, 2, "assistant", None), (2, 0, None, None), (1, 3, "assistant", "<|im_sep|>ok")]
    path = chat.chat_tokenizer_path()
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(df, path), path).collect()}
    learned = " <\\|im_end|> é\n日本 <|im_sep|>ok"
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (4, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()


def test_licence_lines(spark):
    rows = [(1, "Some text.\nReleased under the MIT license\nMore."), (2, "No licence here"), (3, None), (4, "")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_line, r.licence) for r in found] == [(1, 1, "MIT")]


def test_licence_notices_inside_longer_lines(spark):
    from packline.llm.licence_texts import LICENCES

    mit = max(LICENCES["MIT"], key=len)
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    # Made-up notices of made-up owners.
    texts = {
        "Copyright (c) 2024 Jane Doe. Released under the MIT License.": ["MIT"],
        "Copyright (c) 2024 Jane Doe. All of it is licensed under the Apache License, Version 2.0. Thank you.": ["Apache-2.0"],
        f"MIT License Copyright (c) 2024 Jane Doe {mit} Read on for more about this project and its makers.": ["MIT"],
        header.format("Lesser", "2.1"): ["LGPL-2.1"],
        header.format("Affero", "3"): ["AGPL-3.0"],
        header.format("", "3").replace("  ", " "): ["GPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Code is under the MIT License and texts are licensed under CC BY-NC-SA 4.0.": ["MIT", "CC-BY-NC-SA-4.0"],
        "A driver under the age of 20 needs a license; the terms of the school are under the roof.": [],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {i: set() for i in range(len(texts))}
    for r in licences.find_licences(df).collect():
        assert r.first_line == r.last_line == 0
        got[r.doc_id].add(r.licence)
    assert list(got.values()) == [set(names) for names in texts.values()]


def test_quality_and_likelihood_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    given, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rated = quality.score_quality(given, labels).where("held_out").join(labels, "doc_id")
    right, n = rated.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")), F.count("*")).first()
    assert n > 50 and right > 0.93
    scored = language_model.score_documents(given, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    assert scored.where("held_out").agg(F.sum(F.col("score") - F.col("base_score"))).first()[0] > 0


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    path = tokens.default_tokenizer()
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    labels = none.select("doc_id", F.lit(1).alias("quality"))
    for df in (near_duplicates.near_duplicates(none), repeated_sentences.remove_repeats(none), decontamination.contaminated(none, benchmark), packing.pack_documents(none, path), licences.find_licences(none), quality.score_quality(none, labels), language_model.score_documents(none, F.lit(True))):
        assert df.count() == 0
