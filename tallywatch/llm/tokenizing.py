"""Encode texts as token ids, using a cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallywatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    slice_by_weight,
    from_list_array,
)
from tallywatch.llm.words import to_python_strings, to_utf8_bytes

_CACHED_PIECES = 400_000
_CACHED_PIECE_BYTES = 32
_BYTES_PER_CALL = 32 << 10
_WORDS_PER_RUN = 64
_IDS = pa.list_(pa.uint32())
_CACHE = pa.schema({"piece": pa.large_binary(), "ids": _IDS})
# Texts are only split into pieces if the tokenizer gives the same ids for this synthetic text, whole or split.
_PROBE = "It's 12 o'clock.\n\n  New York,\tcafé -- of the  end!\nNo. \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Wraps a tokenizer from the ``tokenizers`` library and appends ``end_id`` to every text.

    If the tokenizer already splits on word boundaries, texts are pre-split there and the ids of each piece
    are cached. Other tokenizers receive whole texts. The tokenizer file is read once, on construction.
    Broadcast the encoder so that each worker keeps a single cache.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = pa.RecordBatch.from_pylist([], _CACHE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Masks, indexed by id, of the tokens with a leading space and those with the end-of-word suffix."""
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        tokens = [self._tokenizer.id_to_token(token_id) or "" for token_id in ids]
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        is_word_start, is_word_end = np.array(
            [(token.startswith("Ġ"), token.endswith(suffix)) for token in tokens]
        ).T
        return is_word_start, is_word_end

    @cached_property
    def _splits_on_words(self) -> bool:
        probe = pa.array([_PROBE])
        return np.array_equal(
            self._encode(probe, cut=True)[0], self._encode(probe, cut=False)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the little-endian 32-bit ids of all texts and their offsets. Null texts are treated as empty."""
        ids, offsets = self._encode(texts, self._splits_on_words)
        return np.insert(ids, offsets[1:], self.end_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))

    def _encode(self, texts: pa.Array, cut: bool) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_bytes(texts)
        is_boundary = _mark_word_ends(data) if cut else np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = from_list_array(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        """Return the ids of the distinct ``pieces``, tokenizing cache misses and updating the cache."""
        hits = pc.index_in(self._cache["piece"], pieces)
        misses = pieces.filter(
            ~np.isin(np.arange(len(pieces)), hits.drop_null().to_numpy(), kind="table")
        )
        is_word = pc.match_substring_regex(misses.view(pa.large_string()), r"^ \pL+$")
        words = misses.filter(is_word)
        other_pieces = misses.filter(pc.invert(is_word))
        new_entries = [
            pa.record_batch([words, self._tokenize_joined(words)], _CACHE),
            pa.record_batch([other_pieces, self._tokenize(other_pieces)], _CACHE),
        ]
        used_entries = pa.concat_batches(
            [self._cache.filter(hits.is_valid()), *new_entries]
        )
        # LRU eviction: move the most recently used pieces to the front and truncate the tail.
        cacheable_entries = used_entries.filter(
            pc.less_equal(pc.binary_length(used_entries["piece"]), _CACHED_PIECE_BYTES)
        )
        self._cache = pa.concat_batches(
            [cacheable_entries, self._cache.filter(hits.is_null())]
        )[:_CACHED_PIECES]
        return used_entries["ids"].take(pc.index_in(pieces, used_entries["piece"]))

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _IDS)]
        for row_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                to_python_strings(texts[row_slice]), add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)

    def _tokenize_joined(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in concatenated batches (twice as fast), or one by one if tokens lack word boundary markers."""
        if not len(words):
            return self._tokenize(words)
        data, offsets = to_utf8_bytes(words)
        ids, _ = from_list_array(
            self._tokenize(
                to_binary_array(
                    data, np.append(offsets[:-1:_WORDS_PER_RUN], offsets[-1])
                )
            )
        )
        is_word_start, is_word_end = self._word_marks
        starts = np.flatnonzero(
            np.append(True, is_word_start[ids[1:]] | is_word_end[ids[:-1]])
        )
        return (
            to_list_array(ids, np.append(starts, len(ids)))
            if len(starts) == len(words)
            else self._tokenize(words)
        )


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed after a known non-whitespace character, and punctuation after an ASCII letter.

    In UTF-8, non-ASCII whitespace is always two bytes with lead byte C2, or three with lead byte E1 to E3.
    """
    is_word_end = np.append((data == 0x20) | (data == 0x0A), False)
    is_word_end[1:] &= data > 0x20
    is_word_end[2:] &= data[:-1] != 0xC2
    is_word_end[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_word_end[1:-1] |= (
        is_letter[:-1] & (data[1:] >= ord("!")) & (data[1:] <= ord("/"))
    )
    return is_word_end
