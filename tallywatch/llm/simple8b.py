"""Simple-8b encoding of 32-bit token ids (Anh and Moffat, 2010), with escapes and independent blocks.

The top four bits of a 64-bit word select how many ids are packed into the other sixty. An id that is too
wide for its slot is escaped: the slot is set to all ones and the id is stored in a separate array, so one
rare token does not force its neighbours into wide slots. Words never cross block boundaries, so encoding
is vectorized across blocks and any range of ids can be decoded using the block offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallywatch.llm.arrays import lengths_to_offsets

IDS_PER_BLOCK = 512

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)

_SELECTOR_SHIFT = 60
_MASKS = (np.uint64(1) << SELECTOR_BITS) - 1
# The smallest id that does not fit in a slot. Also the escape marker for slots of non-zero width.
_LIMITS = np.maximum(_MASKS, 1)


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids. Block ``i`` begins at ``words[word_offsets[i]]`` and ``escapes[escape_offsets[i]]``."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> PackedIds:
        """Encode unsigned 32-bit ids, choosing the selector with the fewest bits per id for each word."""
        best_selectors = _choose_selectors(ids)
        word_starts = _find_word_starts(
            SELECTOR_COUNTS.astype(np.uint8)[best_selectors]
        )
        selectors = best_selectors[word_starts]
        limits = np.repeat(_LIMITS[selectors], SELECTOR_COUNTS[selectors])
        escape_indices = np.flatnonzero(ids >= limits)
        payloads = np.bitwise_or.reduceat(
            np.minimum(ids, limits) << _compute_bit_shifts(selectors), word_starts
        )
        block_boundaries = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
        return cls(
            (payloads | selectors.astype(np.uint64) << _SELECTOR_SHIFT).astype("<u8"),
            ids[escape_indices].astype("<u4"),
            np.searchsorted(word_starts, block_boundaries),
            np.searchsorted(escape_indices, block_boundaries),
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
        n_blocks = len(self.word_offsets) - 1
        stop = n_blocks * IDS_PER_BLOCK if stop is None else stop
        start_block = min(start // IDS_PER_BLOCK, n_blocks)
        stop_block = min(-(-stop // IDS_PER_BLOCK), n_blocks)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[stop_block]
        ]
        selectors = (words >> _SELECTOR_SHIFT).astype(np.intp)
        counts = SELECTOR_COUNTS[selectors]
        slots = np.repeat(words, counts) >> _compute_bit_shifts(selectors) & np.repeat(
            _MASKS[selectors], counts
        )
        escapes = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        slots[slots == np.repeat(_LIMITS[selectors], counts)] = escapes
        return slots[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ].astype("<u4")


def _compute_bit_shifts(selectors: np.ndarray) -> np.ndarray:
    """Return the bit offset of each id's slot within its word."""
    counts = SELECTOR_COUNTS[selectors]
    offsets = lengths_to_offsets(counts)
    # A word holds fewer than 256 ids, so slot indices are correct despite uint8 wraparound.
    slot_indices = np.arange(offsets[-1]).astype(np.uint8) - np.repeat(
        offsets[:-1].astype(np.uint8), counts
    )
    return slot_indices * np.repeat(SELECTOR_BITS[selectors], counts)


def _choose_selectors(ids: np.ndarray) -> np.ndarray:
    """Return the cheapest selector for a word starting at each position. An escape costs half a word."""
    n_full_blocks, remainder = divmod(len(ids), IDS_PER_BLOCK)
    countdown = np.arange(IDS_PER_BLOCK, 0, -1, dtype=np.uint16)
    remaining_in_block = np.concatenate(
        [np.tile(countdown, n_full_blocks), countdown[IDS_PER_BLOCK - remainder :]]
    )
    counts_lcm = int(np.lcm.reduce(SELECTOR_COUNTS))
    max_cost = np.uint16(0xFFFF)
    best = np.full(len(ids), max_cost)
    for selector, (count, bits, limit) in enumerate(
        zip(SELECTOR_COUNTS.tolist(), SELECTOR_BITS.tolist(), _LIMITS.tolist())
    ):
        escape_counts = _count_flags_in_window(ids >= limit, count)
        is_invalid = (
            remaining_in_block < count
            if bits
            else (remaining_in_block < count) | (escape_counts > 0)
        )
        cost_and_selector = (escape_counts + np.uint16(2)) * (
            counts_lcm // count * 16
        ) + selector
        np.minimum(best, cost_and_selector | is_invalid * max_cost, out=best)
    return (best & 15).astype(np.uint8)


def _count_flags_in_window(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the set flags in ``flags[i : i + width]`` for each ``i``, using sums over power-of-two spans."""
    span_sums = np.concatenate([flags.view(np.uint8), np.zeros(2 * width, np.uint8)])
    counts = np.zeros(len(flags), np.uint8)
    for bit in range(width.bit_length()):
        span = 1 << bit
        if width & span:
            counts += span_sums[width & (span - 1) :][: len(flags)]
        span_sums = span_sums[:-span] + span_sums[span:]
    return counts


def _find_word_starts(steps: np.ndarray) -> np.ndarray:
    """Return the start position of each word by following ``steps`` from the start of every block."""
    is_word_start = np.zeros(len(steps), bool)
    positions = np.arange(0, len(steps), IDS_PER_BLOCK)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + steps[positions]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(steps))
        ]
    return np.flatnonzero(is_word_start)
