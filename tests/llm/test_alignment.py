"""Alignment of two tokenizers against brute force, on texts made up for the tests."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from packline.llm import alignment

PATHS = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [
    None, "", " ", "word", " leading", "two  spaces\t\n\nand tabs ", "don't stop'll", "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b", "　 wide   nbsp \u0085 \x1c",
    "日本語テキスト 中文", "Ελληνικά кириллица עברית العربية ᲀ ꟊ", "😀👩‍👩‍👧 🏳️‍🌈", "é é ﬁ ½ １２", "\x00 nul", "x" * 20_000, " " * 5_000, "word",
]


def by_hand(own, text):
    """``(groups, links)`` of a text, by looking at every byte offset where both end."""
    a = own.whole.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = own.pieces.encode(text) if text else []
    whole = f" {text}".encode()
    if not text or b"".join(own.a_bytes[i] for i in a) != whole or b"".join(own.b_bytes[i] for i in b) != whole:
        return [], [], [], []
    ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for ids, table in ((a, own.a_bytes), (b, own.b_bytes))]
    groups, links, at = [], [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [ends[0].index(end) + 1, ends[1].index(end) + 1]
        groups.append((a[at[0] : to[0]], b[at[1] : to[1]]))
        links.append((a[to[0] - 1], b[to[1] - 1]))
        at = to
    return a, b, groups, links


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(6)
    letters = list("aabcdefghi  .,'\n\tABé中1!?<|>-s")
    return [*ODD, *["".join(rng.choice(letters, n)) for n in rng.integers(1, 300, 150)], "the many tokens of a long text " * 40_000]


@pytest.mark.parametrize("parts", [1, 5])
def test_alignment_equals_brute_force(spark, texts, parts):
    own = alignment.tokenizers(*PATHS)
    want = {i: by_hand(own, t if len(t or "") < 30_000 else "") for i, t in enumerate(texts)}
    small = [(i, t, "clash") for i, t in enumerate(texts) if len(t or "") < 30_000]
    del want[len(texts) - 1]
    df = spark.createDataFrame(small, "doc_id long, text string, pairs string").repartition(parts)
    count = Counter(link for _, _, _, links in want.values() for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for r in alignment.align_documents(df, *PATHS).collect():
        a, b, groups, links = want[r.doc_id]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = sha256(text.encode()).hexdigest() if a else ""
        assert tuple(r) == (r.doc_id, len(a), len(b), len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), digest), texts[r.doc_id]
    for r in alignment.token_groups(df, *PATHS).collect():
        a, b, groups, _ = want[r.doc_id]
        assert (r.a_ids, r.b_ids, r.a_sizes, r.b_sizes) == (a, b, [len(x) for x, _ in groups], [len(y) for _, y in groups])


def test_long_texts_repeated_rows_and_empty_tables(spark, texts):
    df = spark.createDataFrame([(None, texts[-1]), (1, "word"), (1, "word")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in alignment.align_documents(df, *PATHS).collect())
    assert got[1] == got[2] and got[0][1] > 200_000
    assert alignment.align_documents(df.where("doc_id < 0"), *PATHS).count() == 0


def test_overlapping_tokens_are_paired():
    a, b = alignment.overlaps(np.array([2, 3, 1]), np.array([1, 3, 2]))
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2)]
