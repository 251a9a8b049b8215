"""Vectorized tokenization of a text column that avoids creating a Python object per token."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallywatch.llm.arrays import (
    to_binary_array,
    factorize,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
)


def _byte_mask_excluding(separators: str) -> np.ndarray:
    return ~np.isin(np.arange(256), list(separators.encode("ascii")))


# Masks of the bytes allowed in a token. All non-ASCII bytes are treated alike, so UTF-8 sequences are never split.
NON_SPACE = _byte_mask_excluding(string.whitespace)
ALPHANUMERIC = _byte_mask_excluding(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)
ALPHABETIC = _byte_mask_excluding(
    "".join(char for char in map(chr, range(128)) if not char.isalpha())
)
PUNCTUATION = ~_byte_mask_excluding(string.punctuation)
WHOLE_LINE = _byte_mask_excluding("\n")

# Spark regex that matches the same tokens as NON_SPACE.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets, treating nulls as empty strings."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") for text in to_python_bytes(texts.fill_null(""))
    ]


def to_python_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to a Python ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and per-text offsets."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        lengths
    )


def find_word_boundaries(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of word bytes. Runs never cross text boundaries."""
    padded_mask = np.concatenate([[False], is_word_byte, [False]])
    is_boundary = padded_mask[1:] != padded_mask[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & padded_mask[1:]), np.flatnonzero(
        is_boundary & padded_mask[:-1]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, byte_mask: np.ndarray = NON_SPACE) -> TokenizedTexts:
        """Tokenize texts into maximal runs of the bytes allowed by ``byte_mask``. Null texts have no tokens."""
        data, offsets = to_utf8_bytes(texts)
        is_word_byte = np.frombuffer(
            data.tobytes().translate(byte_mask.tobytes()), bool
        )
        starts, stops = find_word_boundaries(is_word_byte, offsets)
        tokens = to_binary_array(
            data[is_word_byte], lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        return cls(
            tokens.indices.to_numpy(),
            np.searchsorted(starts, offsets),
            tokens.dictionary.view(pa.large_string()),
        )

    @classmethod
    def terms(
        cls, texts: pa.Array, byte_mask: np.ndarray = ALPHANUMERIC
    ) -> TokenizedTexts:
        """Tokenize texts into lowercase terms without ASCII punctuation, for search indexing or model input."""
        return cls.of(
            pa.array(
                [text.lower() for text in to_python_strings(texts)], pa.large_string()
            ),
            byte_mask,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each token's parent text."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry, stable across processes."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_bytes(self.vocabulary)), np.uint64
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token."""
        return self.vocabulary_hashes[self.codes]

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as (text indices, token codes, counts), sorted by text index."""
        pairs, counts = np.unique(self.owners << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` tokens that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_codes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Encode n-grams as collision-free codes below 2**31: two codes match if and only if their n-grams do."""
        codes = self.codes[starts]
        for position in range(1, width):
            codes, _ = factorize(
                codes.astype(np.int64) << 32 | self.codes[starts + position]
            )
        return codes

    def stems(self, prefix_length: int) -> TokenizedTexts:
        """Truncate tokens to ``prefix_length`` characters, dropping shorter tokens."""
        is_long_enough = (pc.utf8_length(self.vocabulary).to_numpy() >= prefix_length)[
            self.codes
        ]
        stems = pc.utf8_slice_codeunits(
            self.vocabulary, 0, prefix_length
        ).dictionary_encode()
        return TokenizedTexts(
            stems.indices.to_numpy()[self.codes[is_long_enough]],
            lengths_to_offsets(sums(is_long_enough, self.offsets)),
            stems.dictionary,
        )

    def padded(self, width: int) -> TokenizedTexts:
        """Right-pad texts to at least ``width`` tokens with empty tokens. Texts without tokens stay empty."""
        pad_lengths = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        codes = np.insert(
            self.codes, np.repeat(self.offsets[1:], pad_lengths), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return TokenizedTexts(
            codes, lengths_to_offsets(self.counts + pad_lengths), vocabulary
        )
