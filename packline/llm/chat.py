"""Format conversations for training, with a loss mask that is aligned by text offsets.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. A whole
conversation is rendered and encoded once; tokens come with their offsets in the
rendered text, and the spans of the turns to learn are matched with the token spans
by binary search. The markers are tokens of their own, so no token crosses a turn's
edge. Inside roles and texts every ``<|`` is written ``<\\|``, with one more backslash
for each that stands there already, so no text can pass for a marker.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
LEARNED_ROLE = "assistant"
FORMATTED = "conv_id long, n_turns long, formatted string, token_ids array<int>, loss_mask array<boolean>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def chat_tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def chat_tokenizer(path: str):
    """A byte-level tokenizer that knows the turn markers and keeps white space in its offsets."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text, and the spans in it to be learned."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = f"{START}{escape(role)}{SEPARATOR}"
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given their spans in order, overlap one of the ordered spans to be learned."""
    mask = np.zeros(len(offsets), dtype=bool)
    if len(offsets) and spans:
        begin, end = np.array(spans).T
        first = np.searchsorted(offsets[:, 1], begin, side="right")
        last = np.searchsorted(offsets[:, 0], end, side="left")
        for a, b, full in zip(first.tolist(), last.tolist(), end > begin):
            mask[a:b] |= full
    return mask


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation: its rendered text, its token ids and which of them to learn.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered
    by ``turn``, equal ones by role and text, and repeated rows are kept. Null roles and
    texts are empty. A conversation is one training example, so its turns meet in one task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = chat_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500).to_pylist()
                rendered = [render(r["turns"]) for r in rows]
                encodings = own.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks = [loss_mask(np.array(e.offsets, dtype=np.int64).reshape(-1, 2), spans) for e, (_, spans) in zip(encodings, rendered)]
                columns = [pa.array([r["conv_id"] for r in rows], pa.int64()), pa.array([len(r["turns"]) for r in rows], pa.int64()), pa.array([text for text, _ in rendered], pa.string()), pa.array([e.ids for e in encodings], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))]
                yield pa.record_batch(columns, names=["conv_id", "n_turns", "formatted", "token_ids", "loss_mask"])

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    return grouped.mapInArrow(encode, FORMATTED)


def learned_texts(ids: list[int], mask: list[bool], tokenizer) -> list[str]:
    """The texts under the mask, decoded from the token ids, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.asarray(mask, dtype=np.int8), [0]])))
    return [unescape(tokenizer.decode(ids[a:b], skip_special_tokens=False)) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of the turns and of the learned text, both read back from formatted conversations."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = chat_tokenizer(tokenizer)
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                turns = TURN.findall(r["formatted"])
                told = "".join(f"{unescape(role)}\n{unescape(text)}\n" for role, text in turns)
                learned = "".join(learned_texts(r["token_ids"], r["loss_mask"], own))
                out.append((r["conv_id"], len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(r["formatted"])))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, types)], names=[c.split()[0] for c in DIGESTS.split(", ")])

    return formatted.mapInArrow(digest, DIGESTS)
