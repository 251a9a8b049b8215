"""Min-max hash signatures and exact Jaccard similarity of word shingle sets, computed within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    factorize,
    splitmix64,
    lengths_to_offsets,
    sums,
    hash_windows,
)
from tallywatch.llm.tasks import Columns
from tallywatch.llm.words import TokenizedTexts

SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)
SHINGLE_SET_SCHEMA = pa.schema({"shingles": pa.list_(pa.int64())})

_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased; a
    shorter text yields one shingle. Two sets are similar if their Jaccard similarity is at least ``percent``
    percent. With the default banding, the probability that a pair shares no bucket is 1 in 130,000 at exactly
    80% similarity, and 1 in 250 million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 50
    rows_per_band: int = 7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows_per_band) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive and percent between 1 and 100")
        if self.bands % 2:
            raise ValueError("bands come in pairs: one of minima and one of maxima")

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each shingle set's size, 128-bit digest and one LSH bucket per band (no buckets if it is empty)."""
        hashes, set_sizes = self._hashed_sets(texts)
        offsets = lengths_to_offsets(set_sizes)
        digests = np.column_stack(
            [sums(hashes, offsets), sums(splitmix64(hashes), offsets)]
        )

        signatures = compute_min_max_signatures(
            hashes, offsets[:-1][set_sizes > 0], self.bands * self.rows_per_band // 2
        )
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None] << 32
        for row in signatures.reshape(self.bands, self.rows_per_band, -1).swapaxes(
            0, 1
        ):
            buckets = splitmix64(buckets ^ row)
        return {
            "n_shingles": set_sizes,
            "digest": to_binary_array(digests.ravel(), 2 * np.arange(len(texts) + 1)),
            "buckets": to_list_array(
                buckets.T.astype(np.int64).ravel(),
                lengths_to_offsets((set_sizes > 0) * self.bands),
            ),
        }

    def hashed_set(self, texts: pa.Array) -> Columns:
        """Return each text's distinct 64-bit shingle hashes in the ``shingles`` column."""
        hashes, set_sizes = self._hashed_sets(texts)
        return {
            "shingles": to_list_array(
                hashes.view(np.int64), lengths_to_offsets(set_sizes)
            )
        }

    def compare_pairs(self, left: pa.Array, right: pa.Array) -> Columns:
        """Return a ``similar`` column indicating whether each pair of texts meets the Jaccard threshold."""
        n_pairs = len(left)
        doc_indices, shingles = self._sets(pa.concat_arrays([left, right]))
        _, unique_indices = factorize(doc_indices % n_pairs << 32 | shingles)
        size_sums = np.bincount(doc_indices % n_pairs, minlength=n_pairs)
        return {
            "similar": self._similar(
                size_sums
                - np.bincount(doc_indices[unique_indices] % n_pairs, minlength=n_pairs),
                size_sums,
            )
        }

    def connect(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Return the minimum group id in each text's connected component of the similarity graph.

        Intended for at most a few thousand texts. Only texts that share enough shingles with other groups
        are compared, using a matrix product over those shared shingles.
        """
        doc_indices, shingles = self._sets(texts)
        set_sizes = np.bincount(doc_indices, minlength=len(texts))
        representative_group = np.zeros(
            len(shingles) and shingles.max() + 1, group_ids.dtype
        )
        representative_group[shingles] = group_ids[doc_indices]
        is_shared = np.isin(
            shingles,
            shingles[representative_group[shingles] != group_ids[doc_indices]],
            kind="table",
        )
        is_candidate = (
            100 * np.bincount(doc_indices[is_shared], minlength=len(texts))
            >= self.percent * set_sizes
        )
        is_shared &= is_candidate[doc_indices]

        intersection_sizes = _compute_intersection_sizes(
            (np.cumsum(is_candidate) - 1)[doc_indices[is_shared]],
            shingles[is_shared],
            int(is_candidate.sum()),
        )
        is_similar = self._similar(
            intersection_sizes,
            np.add.outer(set_sizes[is_candidate], set_sizes[is_candidate]),
        )
        edges = np.flatnonzero(is_candidate)[np.argwhere(is_similar)]
        component_ids = group_ids.copy()
        while (component_ids[edges[:, 0]] != component_ids[edges[:, 1]]).any():
            np.minimum.at(component_ids, edges[:, 0], component_ids[edges[:, 1]])
        return component_ids

    def _similar(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return (intersection_sizes > 0) & (
            100 * intersection_sizes >= self.percent * (size_sums - intersection_sizes)
        )

    def _shingles(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        words = TokenizedTexts.of(pc.ascii_lower(texts)).padded(self.shingle_words)
        return words, words.window_starts(self.shingle_words)

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated hashes of all shingle sets, and the size of each set."""
        words, starts = self._shingles(texts)
        hashes = hash_windows(words.hashes, starts, self.shingle_words)
        doc_indices = words.owners[starts]
        _, unique_indices = factorize(hashes + splitmix64(doc_indices))
        return hashes[unique_indices], np.bincount(
            doc_indices[unique_indices], minlength=len(texts)
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all distinct (text index, shingle id) pairs as two arrays, using exact ids instead of hashes."""
        words, starts = self._shingles(texts)
        doc_indices = words.owners[starts]
        shingles = words.window_codes(starts, self.shingle_words)
        _, unique_indices = factorize(doc_indices << 32 | shingles)
        return doc_indices[unique_indices], shingles[unique_indices]


def compute_min_max_signatures(
    hashes: np.ndarray, set_starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute min-max hash signatures (Ji et al., 2013): one column per set, with minima followed by maxima.

    Under a permutation, two sets are as likely to share their maximum as their minimum, so each permutation
    yields two values. The two are negatively correlated, which lowers the variance of the similarity estimate.
    """
    values = (hashes >> 32).astype(np.uint32)
    signatures = np.empty((2, n_permutations, len(set_starts)), np.uint32)
    # The values are already well mixed, so odd multipliers suffice as permutations of the 32-bit range.
    for i, multiplier in enumerate(
        splitmix64(np.arange(n_permutations)).astype(np.uint32) | 1
    ):
        permuted = values * multiplier
        np.minimum.reduceat(permuted, set_starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, set_starts, out=signatures[1, i])
    return signatures.reshape(2 * n_permutations, -1)


def _compute_intersection_sizes(
    set_indices: np.ndarray, shingles: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for ``n_sets`` sets."""
    column_indices, unique_indices = factorize(shingles)
    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    for block_start in range(0, len(unique_indices), _SHINGLES_PER_PRODUCT):
        block_width = min(_SHINGLES_PER_PRODUCT, len(unique_indices) - block_start)
        in_block = (column_indices >= block_start) & (
            column_indices < block_start + block_width
        )
        incidence_matrix = np.zeros((n_sets, block_width), np.float32)
        incidence_matrix[
            set_indices[in_block], column_indices[in_block] - block_start
        ] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    return intersection_sizes
