"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo its period. Wherever two
copies of a window start, both therefore reach a cover position at the same offset, smaller than the period.
A shorter n-gram, the *anchor*, is hashed at cover positions only (three in seven for 13-word windows), and
every duplicate window still shares an anchor with its copy. Anchors that occur in multiple documents are then
extended to the full windows around them, and only those windows are compared.

Both passes pre-aggregate each slice of text to one fingerprint per distinct n-gram, which is shuffled to a
bucket of bounded size. A window has a 64-bit key within a bucket chosen by a second hash, so its false
positive probability stays near 1e-13 as the corpus grows. Anchors need only 32 bits, since a collision just
adds a candidate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, octet_length, when

from tallywatch.functions.amounts import total
from tallywatch.llm import arrays
from tallywatch.llm.columns import make_unique_column_name
from tallywatch.llm.tasks import Columns, per_group, make_struct_udf, map_arrow_slices
from tallywatch.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    to_utf8_bytes,
    find_word_boundaries,
)
from tallywatch.session import get_shuffle_partitions

# Minimal difference covers (perfect difference sets), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_TEXT_BYTES_PER_BUCKET = 16 << 20
_BUCKET_SEED = 1
_SPAN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64()})
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class AnchorSampler:
    """Selects anchor positions and width for windows of ``window`` words. An anchor is at least half a window."""

    window: int

    @property
    def period(self) -> int:
        """The period of the difference cover."""
        return max(
            period for period in DIFFERENCE_COVERS if period <= (self.window + 1) // 2
        )

    @property
    def width(self) -> int:
        """The anchor length in words: the longest that still fits in a window at offset ``period - 1``."""
        return self.window - self.period + 1

    def anchors(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start positions of all anchors, with residues relative to the start of each text."""
        starts = words.window_starts(self.width)
        residues = (starts - words.offsets[words.owners[starts]]) % self.period
        return starts[np.isin(residues, DIFFERENCE_COVERS[self.period])]

    def extended(self, words: TokenizedTexts, anchor_starts: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows that contain any of the given anchors."""
        starts = words.window_starts(self.window)
        contains_anchor = arrays.build_interval_mask(
            np.maximum(anchor_starts - self.period + 1, 0),
            anchor_starts + 1,
            len(words.codes),
        )
        return starts[contains_anchor[starts]]


@dataclass(frozen=True)
class _SharedNgramSearch:
    """Finds n-grams of ``width`` words that occur in multiple documents.

    Matches are reported for every such document or, with ``later_only``, all but the one with the lowest id.
    """

    width: int
    key_type: type[np.integer]
    buckets: int
    later_only: bool

    def keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each n-gram."""
        return arrays.hash_windows(words.hashes, starts, self.width).astype(
            self.key_type
        )

    def offers(
        self, words: TokenizedTexts, starts: np.ndarray, doc_ids: pa.Array
    ) -> Columns:
        """Pre-aggregate one slice's n-grams into one row per bucket and ``settled`` value.

        Each distinct n-gram is emitted once as a candidate, with its lowest document id. Matches found within
        the slice are marked ``settled`` and bucketed by document id, so frequent n-grams do not cause skew.
        """
        keys = self.keys(words, starts)
        ngram_doc_ids = doc_ids.fill_null(0).to_numpy()[words.owners[starts]]
        bucket_hashes = arrays.hash_windows(
            words.hashes, starts, self.width, _BUCKET_SEED
        )
        is_match, first_indices, min_doc_ids = self._judge(bucket_hashes, ngram_doc_ids)
        group_ids = np.concatenate(
            [
                bucket_hashes[first_indices] % self.buckets * 2,
                arrays.splitmix64(ngram_doc_ids[is_match]) % self.buckets * 2 + 1,
            ]
        )
        sorted_pairs = np.sort(
            group_ids.astype(np.int64) << 32 | np.arange(len(group_ids))
        )
        group_ids = sorted_pairs >> 32
        order = sorted_pairs & 0xFFFFFFFF
        group_offsets = np.append(
            np.flatnonzero(np.diff(group_ids, prepend=-1)), len(group_ids)
        )
        return {
            "bucket": group_ids[group_offsets[:-1]] // 2,
            "settled": group_ids[group_offsets[:-1]] % 2 == 1,
            "keys": arrays.to_list_array(
                np.concatenate([keys[first_indices], keys[is_match]])[order],
                group_offsets,
            ),
            "doc_ids": arrays.to_list_array(
                np.concatenate([min_doc_ids, ngram_doc_ids[is_match]])[order],
                group_offsets,
            ),
        }

    def findings(
        self, df: DataFrame, emit_candidates: partial[Columns], output_col: str
    ) -> DataFrame:
        """Return one row per ``doc_id`` with matches, with the keys of its matching n-grams in ``output_col``."""
        key_type = pa.from_numpy_dtype(self.key_type)
        candidate_fields = {
            "bucket": pa.int64(),
            "settled": pa.bool_(),
            "keys": pa.list_(key_type),
            "doc_ids": pa.list_(pa.int64()),
        }
        candidates = map_arrow_slices(df, emit_candidates, pa.schema(candidate_fields))
        matches = per_group(
            candidates,
            ["bucket"],
            self._settle,
            pa.schema({"doc_id": pa.int64(), "key": key_type}),
        )
        return matches.groupBy("doc_id").agg(collect_list("key").alias(output_col))

    def found(
        self, words: TokenizedTexts, starts: np.ndarray, matched_keys: pa.ListArray
    ) -> np.ndarray:
        """Filter ``starts`` to the n-grams whose key is in ``matched_keys`` for their text."""
        keys, offsets = arrays.from_list_array(matched_keys)
        match_hashes = keys.astype(np.uint64) + arrays.splitmix64(
            arrays.offsets_to_parent_indices(offsets)
        )
        ngram_hashes = self.keys(words, starts).astype(np.uint64) + arrays.splitmix64(
            words.owners[starts]
        )
        return starts[
            pc.is_in(ngram_hashes, pa.array(match_hashes)).to_numpy(
                zero_copy_only=False
            )
        ]

    def _judge(
        self, keys: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of matching entries, plus the first index and lowest document id of each distinct key."""
        codes, first_indices = arrays.factorize(keys)
        min_doc_ids = doc_ids[first_indices]
        np.minimum.at(min_doc_ids, codes, doc_ids)
        is_later = doc_ids > min_doc_ids[codes]
        is_shared = np.bincount(codes[is_later], minlength=len(first_indices)) > 0
        return (
            is_later if self.later_only else is_shared[codes],
            first_indices,
            min_doc_ids,
        )

    def _settle(self, bucket: pa.RecordBatch) -> Columns:
        (keys, offsets), (doc_ids, _) = arrays.from_list_array(
            bucket["keys"]
        ), arrays.from_list_array(bucket["doc_ids"])
        is_match = np.repeat(
            bucket["settled"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        is_candidate = ~is_match
        is_match[is_candidate], _, _ = self._judge(
            keys[is_candidate], doc_ids[is_candidate]
        )
        return {"doc_id": doc_ids[is_match], "key": keys[is_match]}


def remove_duplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly; windows are matched against the original input.
    Each word is removed with its trailing whitespace, and the rest of the text is preserved. ``n_removed``
    counts the removed words, and ``removed_spans`` lists them as (start, length) with zero-based word indices.

    Null texts and texts shorter than a window are unchanged, and long texts are not truncated. Duplicates
    within a document, or between rows with the same ``doc_id``, are kept. Rows with a null ``doc_id`` are
    excluded from matching and left unchanged. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    sampler = AnchorSampler(window)
    (total_bytes,) = docs.agg(total(octet_length("text"))).first()
    n_buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET, 3 * get_shuffle_partitions(spark)
    )
    anchor_search = _SharedNgramSearch(
        sampler.width, np.int32, n_buckets, later_only=False
    )
    window_search = _SharedNgramSearch(window, np.int64, n_buckets, later_only=True)

    doc_id = col("doc_id").cast("long").alias("doc_id")
    keys_col = make_unique_column_name(docs, "keys")
    # Null out texts instead of filtering rows, so both joins below reuse one shuffle of the documents.
    affected_text = when(col(keys_col).isNotNull(), col("text")).alias("text")
    searchable_docs = docs.select(
        doc_id, when(col("doc_id").isNotNull(), col("text")).alias("text")
    )
    shared_anchors = anchor_search.findings(
        searchable_docs,
        partial(_emit_anchor_candidates, sampler, anchor_search),
        keys_col,
    )
    candidates = docs.join(shared_anchors, "doc_id", "left").select(
        doc_id, affected_text, keys_col
    )
    duplicate_windows = window_search.findings(
        candidates,
        partial(_emit_window_candidates, sampler, anchor_search, window_search),
        keys_col,
    )

    dedup_result = make_struct_udf(
        spark, partial(_remove_duplicate_spans, window_search), _DEDUP_RESULT_SCHEMA
    )(affected_text, keys_col)
    output_columns = {
        "text": when(col(keys_col).isNull(), col("text")).otherwise(
            dedup_result["text"]
        )
    }
    output_columns |= {
        name: dedup_result[name] for name in ("n_removed", "removed_spans")
    }
    return (
        docs.join(duplicate_windows, "doc_id", "left")
        .withColumns(output_columns)
        .drop(keys_col)
    )


def _emit_anchor_candidates(
    sampler: AnchorSampler,
    anchor_search: _SharedNgramSearch,
    doc_ids: pa.Array,
    texts: pa.Array,
) -> Columns:
    words = TokenizedTexts.of(texts)
    return anchor_search.offers(words, sampler.anchors(words), doc_ids)


def _emit_window_candidates(
    sampler: AnchorSampler,
    anchor_search: _SharedNgramSearch,
    window_search: _SharedNgramSearch,
    doc_ids: pa.Array,
    texts: pa.Array,
    keys: pa.Array,
) -> Columns:
    words = TokenizedTexts.of(texts)
    shared_anchor_starts = anchor_search.found(words, sampler.anchors(words), keys)
    return window_search.offers(
        words, sampler.extended(words, shared_anchor_starts), doc_ids
    )


def _remove_duplicate_spans(
    window_search: _SharedNgramSearch, texts: pa.Array, keys: pa.Array
) -> Columns:
    words = TokenizedTexts.of(texts)
    starts = window_search.found(words, words.window_starts(window_search.width), keys)
    is_removed = arrays.build_interval_mask(
        starts, starts + window_search.width, len(words.codes)
    )
    span_starts, span_stops = find_word_boundaries(is_removed, words.offsets)
    doc_indices = words.owners[span_starts]
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[doc_indices], span_stops - span_starts],
        type=_SPAN_TYPE,
    )

    data, offsets = to_utf8_bytes(texts)
    word_starts = np.append(
        find_word_boundaries(NON_SPACE[data], offsets)[0], len(data)
    )
    keep_mask = ~arrays.build_interval_mask(
        word_starts[span_starts],
        np.minimum(word_starts[span_stops], offsets[doc_indices + 1]),
        len(data),
    )
    return {
        "text": arrays.to_binary_array(
            data[keep_mask], arrays.lengths_to_offsets(arrays.sums(keep_mask, offsets))
        ).view(pa.large_string()),
        "n_removed": arrays.sums(is_removed, words.offsets),
        "removed_spans": arrays.to_list_array(
            spans, np.searchsorted(span_starts, words.offsets)
        ),
    }
