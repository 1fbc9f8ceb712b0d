"""Re-Pair grammar compression of token ids, in numpy.

A block of ids is shortened by replacing frequent neighbouring pairs with new
symbols, again and again, until no pair is frequent.  Each new symbol is a rule
(left, right) over ids and earlier symbols.  With the number of ids that every
symbol stands for, any range of ids can be read without expanding the rest.

In one pass every frequent pair is replaced wherever no more frequent pair
overlaps it, so a few dozen passes do the work of thousands of single rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

LEAST_COUNT = 4  # a pair is frequent if a pass can replace it in so many places; a rule costs as much as two ids
SLOT_BITS = 20   # pairs are counted in so many slots first; those that end up too rare are found by exact counts


@dataclass(frozen=True)
class Grammar:
    """``rules[i]`` is the pair that symbol ``first + i`` stands for."""
    first: int
    rules: np.ndarray     # (n, 2) int32
    lengths: np.ndarray   # int64 per rule: ids that it expands to
    sequence: np.ndarray  # int32: ids and symbols

    def _widths(self, symbols: np.ndarray) -> np.ndarray:
        own = np.ones(len(symbols), dtype=np.int64)
        new = symbols >= self.first
        own[new] = self.lengths[symbols[new] - self.first]
        return own

    @cached_property
    def _expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that each id and symbol stands for, one after the other, and
        where each begins."""
        symbols = np.arange(self.first + len(self.rules), dtype=np.int32)
        starts = np.cumsum(self._widths(symbols)) - self._widths(symbols)
        while (new := symbols >= self.first).any():  # each pass opens every symbol
            ends = np.cumsum(1 + new)
            out = np.empty(int(ends[-1]), dtype=np.int32)
            out[ends[~new] - 1] = symbols[~new]
            pairs = self.rules[symbols[new] - self.first]
            out[ends[new] - 2], out[ends[new] - 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols, starts

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        flat, starts = self._expansions
        widths = self._widths(symbols)
        ends = np.cumsum(widths)
        return flat[np.repeat(starts[symbols] - ends + widths, widths) + np.arange(widths.sum())]

    def ids(self) -> np.ndarray:
        return self.expand(self.sequence)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block; only the symbols that cover
        them are expanded."""
        ends = np.cumsum(self._widths(self.sequence))
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        before = int(ends[a - 1]) if a else 0
        return self.expand(self.sequence[a:b])[start - before:stop - before]


def _best_places(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``places`` hold frequent pairs, and which of those to replace now:
    no two that overlap.  A pair gives way to a more frequent one that overlaps it."""
    slots = ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
    counts = np.bincount(slots, minlength=1 << SLOT_BITS)  # never too low
    frequent = np.flatnonzero((counts >= LEAST_COUNT)[slots])
    if not len(frequent):
        return frequent, frequent
    slots, places = slots[frequent], places[frequent]
    weight = (counts[slots] << SLOT_BITS) + slots  # the slot decides between pairs of equal count
    touching = np.diff(places) == 1
    less = np.full(1, False)
    beaten = np.concatenate([less, touching & (weight[:-1] > weight[1:])]) | np.concatenate([touching & (weight[1:] > weight[:-1]), less])
    tied = np.concatenate([less, touching & (weight[1:] == weight[:-1])])
    if tied.any():  # a symbol repeated over and over: every other place, if none is beaten before it
        index = np.arange(len(places))
        first = np.maximum.accumulate(np.where(tied, 0, index))
        beaten |= beaten[first] | ((index - first) % 2 == 1)
    return frequent, frequent[~beaten]


def compress(ids: np.ndarray, vocabulary: int) -> Grammar:
    """The grammar of a block of ids, all below ``vocabulary``.  An empty block,
    or one without frequent pairs, has no rules."""
    seq, rules, width = ids.astype(np.int64), [np.empty((0, 2), dtype=np.int32)], np.ones(vocabulary, dtype=np.int64)
    places = np.arange(max(0, len(seq) - 1))  # where frequent pairs can start: rare ones never become frequent
    while len(places):
        pairs = seq[places] << 32 | seq[places + 1]
        frequent, best = _best_places(pairs, places)
        found, which, counts = np.unique(pairs[best], return_inverse=True, return_counts=True)
        often = counts >= LEAST_COUNT
        if not often.any():
            break
        symbol = np.where(often, len(width) + np.cumsum(often) - 1, -1)[which]
        at = places[best][symbol >= 0]
        seq[at] = symbol[symbol >= 0]
        keep, near = np.ones(len(seq), dtype=bool), np.zeros(len(seq), dtype=bool)
        keep[at + 1] = False
        near[places[frequent]] = near[at] = near[np.maximum(at - 1, 0)] = True
        seq = seq[keep]
        places = np.flatnonzero(near[keep][:-1])
        left, right = found[often] >> 32, found[often] & 0xFFFFFFFF
        rules.append(np.stack([left, right], axis=1).astype(np.int32))
        width = np.concatenate([width, width[left] + width[right]])
    return Grammar(vocabulary, np.concatenate(rules), width[vocabulary:], seq.astype(np.int32))
