"""An interpolated Kneser-Ney character model (Chen and Goodman, 1999), stored in sorted hash arrays.

Each n-gram is a row of code points, where the last is predicted from the preceding context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallywatch.llm.arrays import splitmix64

# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16
# Fallback for orders with too few rare n-grams to estimate a discount.
DEFAULT_DISCOUNT = 0.75


def hash_rows(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = splitmix64(hashes ^ column)
    return hashes


@dataclass(frozen=True)
class HashArray:
    """A lookup table from sorted hashes to numeric values, queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash in ``keys``, or ``default`` if it is missing."""
        if not len(self.hashes):
            return np.full(len(keys), default, self.values.dtype)
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class NgramLevel:
    """The distinct n-grams of one order, sorted by hash, and the suffix index of each n-gram one order higher."""

    hashes: np.ndarray
    context_hashes: np.ndarray
    from_above: np.ndarray


def build_ngram_levels(ngrams: np.ndarray) -> list[NgramLevel]:
    """Build one level per order from the n-grams and their suffixes, from the highest order down to unigrams."""
    levels = []
    while ngrams.shape[1]:
        hashes, first_indices, inverse_indices = np.unique(
            hash_rows(ngrams), return_index=True, return_inverse=True
        )
        levels.append(
            NgramLevel(hashes, hash_rows(ngrams[first_indices, :-1]), inverse_indices)
        )
        ngrams = ngrams[first_indices, 1:]
    return levels


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, highest order first."""

    discounted: Sequence[HashArray]
    backoff: Sequence[HashArray]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit the model from highest-order n-gram counts. Lower orders use continuation counts."""
        discounted, backoff = [], []
        for level in build_ngram_levels(ngrams):
            counts = np.bincount(level.from_above, counts)
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else DEFAULT_DISCOUNT
            contexts, context_indices = np.unique(
                level.context_hashes, return_inverse=True
            )
            context_totals = np.bincount(context_indices, counts)
            discounted.append(
                HashArray(
                    level.hashes,
                    ((counts - discount) / context_totals[context_indices]).astype(
                        np.float32
                    ),
                )
            )
            backoff.append(
                HashArray(
                    contexts,
                    (discount * np.bincount(context_indices) / context_totals).astype(
                        np.float32
                    ),
                )
            )
            counts = np.ones(len(counts))
        return cls(discounted, backoff)

    @property
    def guessing_bits(self) -> float:
        """The cross-entropy, in bits, of a uniform distribution over the characters seen in training."""
        return float(np.log2(len(self.discounted[-1].hashes)))

    def bits(self, levels: Sequence[NgramLevel]) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram passed to :func:`build_ngram_levels`."""
        probabilities = np.float64(1 / ALPHABET_SIZE)
        for level, discounted, backoff in reversed(
            list(zip(levels, self.discounted, self.backoff))
        ):
            interpolated = (
                discounted.get(level.hashes, 0)
                + backoff.get(level.context_hashes, 1) * probabilities
            )
            probabilities = interpolated[level.from_above]
        return -np.log2(probabilities)
