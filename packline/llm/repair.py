"""Re-Pair grammar compression of 16-bit id sequences, with random access.

Each round finds the frequent neighbouring pairs of symbols and replaces them by
new symbols (nonterminals), many pairs at a time. The rules and how many ids each
nonterminal expands to are kept, so any range of ids can be decoded on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLOTS = 20  # pairs are counted in 2^20 slots; of pairs that meet in a slot, one is counted
LEAST = 8  # occurrences that make a pair worth a rule


@dataclass
class Grammar:
    """A compressed sequence: symbols under ``first_rule`` are ids, the others are rules."""

    first_rule: int
    rounds: np.ndarray  # number of rules after each round
    rules: np.ndarray  # rule to its two symbols
    sizes: np.ndarray  # rule to the number of ids it stands for
    symbols: np.ndarray

    def lengths(self) -> np.ndarray:
        """How many ids each symbol of the sequence stands for."""
        every = np.concatenate([np.ones(self.first_rule, dtype=np.int64), self.sizes])
        return every[self.symbols]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids behind some symbols, undoing the latest round first."""
        ends = self.rounds.tolist()
        for before in reversed([0, *ends[:-1]]):
            from_rule = self.first_rule + before
            at = np.flatnonzero(symbols >= from_rule)
            if not len(at):
                continue
            width = np.ones(len(symbols), dtype=np.int64)
            width[at] = 2
            out = np.repeat(symbols, width)
            to = at + np.arange(len(at))
            pair = self.rules[symbols[at] - self.first_rule]
            out[to], out[to + 1] = pair[:, 0], pair[:, 1]
            symbols = out
        return symbols

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the original sequence."""
        ends = np.cumsum(self.lengths())
        lo, hi = np.searchsorted(ends, [start, stop - 1], side="right")
        before = int(ends[lo - 1]) if lo else 0
        return self.expand(self.symbols[lo : hi + 1])[start - before : stop - before]


def frequent_pairs(keys: np.ndarray, slots: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """A table of one pair per slot, and the slots of the ``most`` frequent pairs."""
    held = np.zeros(1 << SLOTS, dtype=np.uint32)
    held[slots] = keys
    count = np.bincount(slots[held[slots] == keys], minlength=1 << SLOTS)
    chosen = np.flatnonzero(count >= LEAST)
    if len(chosen) > most:
        chosen = chosen[np.argsort(-count[chosen], kind="stable")[:most]]
    return held, chosen


def compress(ids: np.ndarray, vocabulary: int, rounds: int = 3) -> Grammar:
    """Replace frequent pairs in ``rounds`` rounds; all symbols stay within 16 bits."""
    symbols = ids.astype(np.uint16)
    room = (1 << 16) - vocabulary
    rules, sizes, ends = [], np.ones(vocabulary, dtype=np.int64), []
    for r in range(rounds):
        if len(symbols) < 2:
            break
        keys = symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:]
        slots = (keys * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS)
        held, chosen = frequent_pairs(keys, slots, (room - len(sizes) + vocabulary) // (rounds - r))
        if not len(chosen):
            break
        rule = np.zeros(1 << SLOTS, dtype=np.uint16)
        rule[chosen] = len(sizes) + np.arange(len(chosen))
        hit = (rule[slots] > 0) & (held[slots] == keys)
        # Pairs that overlap: in each run of neighbouring hits, take every other one from the left.
        at = np.flatnonzero(hit)
        fresh = np.ones(len(at), dtype=bool)
        fresh[1:] = np.diff(at) > 1
        run = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        at = at[(at - run) % 2 == 0]
        symbols[at] = rule[slots[at]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        pairs = np.stack([held[chosen] >> np.uint32(16), held[chosen] & np.uint32(0xFFFF)], axis=1)
        rules.append(pairs.astype(np.uint16))
        sizes = np.concatenate([sizes, sizes[pairs[:, 0]] + sizes[pairs[:, 1]]])
        ends.append(len(sizes) - vocabulary)
    all_rules = np.concatenate(rules) if rules else np.empty((0, 2), dtype=np.uint16)
    return Grammar(vocabulary, np.array(ends, dtype=np.int64), all_rules, sizes[vocabulary:], symbols)
