"""Fast token ids of whole texts, for word-level BPE tokenizers.

Such a tokenizer lower-cases a text, drops its white space, cuts it into letter
runs, digits and symbol runs, and merges characters inside each of these. A
text's ids are therefore those of its words, one after the other. Words repeat,
so only the distinct words of a few megabytes of text are spelled out, and each
worker process remembers the ids of the parts it has met. Words with rarer
letters, and texts with the tokenizer's control strings, go through the whole
tokenizer.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from packline.llm.words import SLICE_BYTES, find_words, text_slices

END_ID = 1
MAX_WORDS = 500_000  # word parts a worker remembers; beyond it the memory starts afresh, results stay the same

# How the tokenizer cuts a lower-cased word into parts.
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
LATIN = re.compile("[\t\n\r -~\u00a0-\u024f]*")
CONTROL = r"<\|(start|end)oftext\|>"


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class ByteLetters(dict):
    """Code point to the letters that stand for its UTF-8 bytes in the vocabulary."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel

        self.level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self.level.pre_tokenize_str(chr(code))[0][0]
        return self[code]


def packed(ids: list[int]) -> bytes:
    """Ids as unsigned 16-bit integers."""
    return array("H", ids).tobytes()


class WordEncoder:
    """Token ids of texts, by their words between white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids are kept in 16 bits; this vocabulary is larger")
        self.model = self.tokenizer.model
        self.letters = ByteLetters()
        self.known: dict[str, bytes] = {}

    def part_ids(self, part: str) -> bytes:
        """Ids of one letter run, digit or symbol run, two bytes each, which takes far less memory than a tuple."""
        found = self.known.get(part)
        if found is None:
            if len(self.known) >= MAX_WORDS:
                self.known.clear()
            spelled = part if part.isascii() else part.translate(self.letters)
            found = self.known[part] = packed([t.id for t in self.model.tokenize(spelled)])
        return found

    def word_ids(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.part_ids(word)
        if not LATIN.fullmatch(word):
            return packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        word = word.lower()
        if word.isalpha():
            return self.part_ids(word)
        parts = WORD_PARTS.findall(word)
        if len(parts) == 2:
            return self.part_ids(parts[0]) + self.part_ids(parts[1])
        return b"".join([self.part_ids(part) for part in parts])

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text of a null-free large-string array, the ids that the tokenizer gives it."""
        words = find_words(texts)
        _, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        found = [self.word_ids(w) for w in words.strings(sample)]
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 2
        ids = np.frombuffer(b"".join(found), dtype=np.uint16)
        length = size[which]
        ends = np.cumsum(length)
        all_ids = ids[np.arange(length.sum()) + np.repeat((np.cumsum(size) - size)[which] - ends + length, length)]
        cuts = np.concatenate([[0], ends])[words.first]
        out = [all_ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        for i in np.flatnonzero(pc.match_substring_regex(texts, CONTROL).to_numpy(zero_copy_only=False)):
            out[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, dtype=np.uint16)
        return out


@functools.cache
def encoder(path: str) -> WordEncoder:
    """This worker process's encoder of a tokenizer file."""
    return WordEncoder(path)


def encode_documents(texts: pa.Array, path: str):
    """Per text (null: empty), its ids and the end id, as unsigned 16-bit integers, in order."""
    own = encoder(path)
    end = np.array([END_ID], dtype=np.uint16)
    for _, rows in text_slices(texts, SLICE_BYTES // 2):
        for ids in own.encode_all(rows):
            yield np.concatenate([ids, end])
