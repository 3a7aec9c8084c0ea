"""A word-level suffix array over one shard of training texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd

from barrelwise.llm.batches import RaggedArray, ranges


class Matches(NamedTuple):
    """Suffix array ranges [`low`, `high`) matching `length` words at query offsets `starts`."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array with a unique sentinel after each text, so matches never span texts."""

    def __init__(self, words: RaggedArray):
        codes, vocabulary = pd.factorize(words.values)
        text_indices = np.arange(len(words.sizes))
        self._vocabulary = pd.Index(vocabulary)
        self._symbols = np.insert(
            codes, words.offsets[1:], len(vocabulary) + text_indices
        )
        self._text_starts = words.offsets[:-1] + text_indices
        self._suffixes = sort_suffixes(self._symbols)

    def search(self, queries: RaggedArray) -> Iterator[Matches]:
        """Binary-search all query suffixes at once, extending the matches by one word per step."""
        symbols = self._vocabulary.get_indexer(queries.values)
        ends = np.repeat(queries.offsets[1:], queries.sizes)
        starts = np.flatnonzero(symbols >= 0)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self._suffixes))
        for depth in count():
            targets = symbols[starts + depth]
            low = self._first_slot(low, high, depth, targets)
            high = self._first_slot(low, high, depth, targets + 1)
            found = low < high
            if not found.any():
                return
            yield Matches(depth + 1, starts[found], low[found], high[found])
            can_extend = found & (starts + depth + 1 < ends[starts])
            starts = starts[can_extend]
            low = low[can_extend]
            high = high[can_extend]

    def locate(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset of each suffix in the ranges [`low`, `high`)."""
        positions = self._suffixes[ranges(low, high - low)]
        text_indices = np.searchsorted(self._text_starts, positions, side="right") - 1
        return text_indices, positions - self._text_starts[text_indices]

    def _first_slot(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return each range's lower bound: the first index whose symbol at `depth` is >= target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._symbols[self._suffixes[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    size = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    width = 63 // bits
    padded = np.pad(symbols, (0, width))
    keys = np.zeros(size, np.int64)
    for offset in range(width):
        keys = keys << bits | padded[offset : offset + size]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied[order]], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + width]
        width *= 2
    return suffixes
