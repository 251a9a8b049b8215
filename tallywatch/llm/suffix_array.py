"""A word-level suffix array over a shard of documents, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallywatch.llm.words import TokenizedTexts

# Sentinel that never matches. Marks an out-of-vocabulary word or the end of a pattern.
NO_WORD = -1


class SuffixArray:
    """A suffix array for one shard, with the sorted suffix positions in ``order``.

    ``symbols`` holds the word codes, with a unique separator after each document so that matches
    cannot cross document boundaries.
    """

    def __init__(self, words: TokenizedTexts) -> None:
        separators = len(words.vocabulary) + np.arange(len(words.counts))
        self.symbols = np.insert(words.codes, words.offsets[1:], separators)
        self.order = _sort_suffixes(self.symbols)
        self._doc_starts = words.offsets + np.arange(len(words.offsets))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's document index and its word offset within that document."""
        doc_indices = np.searchsorted(self._doc_starts, positions, side="right") - 1
        return doc_indices, positions - self._doc_starts[doc_indices]

    def search(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search every suffix of ``patterns``, which must end in :data:`NO_WORD`, word by word.

        Yields (length, suffixes, low, high) for length 1, 2 and so on: the suffixes whose first ``length``
        words occur in the shard, and for each the range ``order[low:high]`` of its occurrences.
        """
        suffixes = np.flatnonzero(patterns != NO_WORD)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            targets = patterns[suffixes + length]
            low, high = self._first(low, high, length, targets), self._first(
                low, high, length, targets + 1
            )
            has_match = low < high
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            length += 1
            yield length, suffixes, low, high

    def _first(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose symbol at ``depth`` is at least the target."""
        while (is_active := low < high).any():
            middle = (low + high) // 2
            below_target = (
                self.symbols.take(
                    self.order.take(middle, mode="clip") + depth, mode="clip"
                )
                < targets
            )
            low = np.where(is_active & below_target, middle + 1, low)
            high = np.where(below_target, high, middle)
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied in each pass."""
    size = len(symbols)
    bits_per_symbol = int(symbols.max(initial=1)).bit_length()
    depth = 63 // bits_per_symbol
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    order = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = order[tied][sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1, append=-1) != 0
        ranks[order[tied]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        # Tied suffixes have not reached their unique separators, so indexing at this depth stays in bounds.
        keys = ranks[order[tied]] * size + ranks[order[tied] + depth]
        depth *= 2
    return order
