"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a suffix array per document shard and binary-searches it for every suffix of every
benchmark item. Documents are never shuffled, and matching compares words rather than hashes. The benchmark
is broadcast in blocks sized in bytes, with one pass over the documents per block.

Words are runs of digits, lowercased ASCII letters and non-ASCII characters. Positions are 0-based word offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallywatch.functions.amounts import total
from tallywatch.llm.arrays import (
    to_list_array,
    slice_by_weight,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallywatch.llm.columns import make_unique_column_name
from tallywatch.llm.suffix_array import NO_WORD, SuffixArray
from tallywatch.llm.tasks import Columns, make_struct_udf, map_arrow_slices
from tallywatch.llm.words import ALPHANUMERIC, TokenizedTexts
from tallywatch.session import checkpoint

BLOCK_BYTES = 16 << 20

_OCCURRENCE_BATCH_SIZE = 1 << 20


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts), ALPHANUMERIC)


class _BenchmarkBlock:
    """A block of benchmark items concatenated into one word sequence, with a separator after each item."""

    def __init__(self, items: pa.Table) -> None:
        self.ids = items["item_id"].combine_chunks()
        self.words = _tokenize(items["text"].combine_chunks())
        self.starts = lengths_to_offsets(self.words.counts + 1)
        self.owners = offsets_to_parent_indices(self.starts)

    def patterns(self, shard: TokenizedTexts) -> np.ndarray:
        """Encode the word sequence using the vocabulary of ``shard``."""
        codes = (
            pc.index_in(self.words.vocabulary, shard.vocabulary)
            .fill_null(NO_WORD)
            .to_numpy()
        )
        return np.insert(codes[self.words.codes], self.words.offsets[1:], NO_WORD)


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast[_BenchmarkBlock]]:
    """Broadcast the distinct items in blocks of about ``block_bytes``, one block at a time."""
    items = checkpoint(
        benchmark.select("item_id", "text").where(col("text") != "").distinct()
    )
    (total_bytes,) = items.agg(total(octet_length("text") + 16)).first()
    num_blocks = total_bytes // block_bytes + 1
    for block_idx in range(num_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(block.toArrow())
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the spans that also occur in a benchmark item (``item_id``, ``text``).

    A span matches if it has at least ``window`` words or covers an entire item. Adds these columns:

    - ``matches``: all maximal matches, as a sorted array of (start, length, item_id, item_start);
    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by any match;
    - ``item_ids`` and ``contaminated``: the sorted, distinct matched item ids and whether anything matched.

    Null or empty documents and items have no words and never match; long texts are not truncated.
    Rows are processed independently, regardless of ``doc_id``. Items are deduplicated, and an item with a null
    id still matches but is omitted from ``item_ids``. An empty benchmark flags nothing; empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    result_col = make_unique_column_name(docs, "found")
    for block_idx, block_bc in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        match_type = pa.struct(
            {
                "start": pa.int64(),
                "length": pa.int64(),
                "item_id": block_bc.value.ids.type,
                "item_start": pa.int64(),
            }
        )
        schema = pa.schema({"n_words": pa.int64(), "matches": pa.list_(match_type)})
        search_udf = make_struct_udf(
            docs.sparkSession, partial(_find_maximal_matches, block_bc, window), schema
        )
        matches = col(result_col)["matches"]
        if block_idx:
            # Checkpoint to truncate the lineage so that workers hold only one block at a time.
            docs = checkpoint(docs)
            matches = concat("matches", matches)
        docs = docs.withColumn(result_col, search_udf("text"))
        docs = docs.withColumns(
            {"n_words": col(result_col)["n_words"], "matches": sort_array(matches)}
        ).drop(result_col)
    return docs.withColumns(
        {
            "n_hit": _count_matched_words(col("matches")),
            "item_ids": sort_array(array_distinct(array_compact("matches.item_id"))),
            "contaminated": size("matches") > 0,
        }
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination` and return the rest unchanged."""
    packed_df = docs.select("text", struct("*").alias("row"))
    return (
        find_contamination(packed_df, benchmark, window)
        .where(~col("contaminated"))
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Measure leakage by finding each item's longest verbatim match in the corpus, with no minimum length.

    Returns ``item_id``, ``length``, ``item_start``, ``doc_id`` and ``start``. Ties on length go to the lowest
    values in that column order. Items that share no word with the corpus are omitted.
    """
    block_dfs = []
    for block_bc in _broadcast_benchmark_blocks(benchmark, block_bytes):
        int_fields = dict.fromkeys(
            ["length", "item_start", "doc_id", "start"], pa.int64()
        )
        schema = pa.schema({"item_id": block_bc.value.ids.type, **int_fields})
        block_dfs.append(
            map_arrow_slices(
                docs.select("doc_id", "text"),
                partial(_find_longest_matches_in_shard, block_bc),
                schema,
            )
        )
    best_match = F.min(
        struct(
            (-col("length")).alias("rank"), "length", "item_start", "doc_id", "start"
        )
    )
    per_item_df = (
        reduce(DataFrame.unionByName, block_dfs)
        .groupBy("item_id")
        .agg(best_match.alias("best"))
    )
    return per_item_df.select("item_id", "best.*").drop("rank")


def _find_maximal_matches(
    block_bc: Broadcast[_BenchmarkBlock], window: int, texts: pa.Array
) -> Columns:
    items, words = block_bc.value, _tokenize(texts)
    index = SuffixArray(words)
    patterns = items.patterns(words)
    min_lengths = np.minimum(items.words.counts, window)[items.owners]

    match_starts = [np.empty((2, 0), np.int64)]
    for length, suffixes, low, high in index.search(patterns):
        at_min_length = min_lengths[suffixes] == length
        match_starts.extend(
            _iter_match_starts(
                index,
                patterns,
                suffixes[at_min_length],
                low[at_min_length],
                high[at_min_length],
            )
        )
        if length == window:
            break
    suffixes, positions = np.concatenate(match_starts, axis=1)
    sort_indices = np.argsort(positions)
    suffixes = suffixes[sort_indices]
    positions = positions[sort_indices]

    lengths = min_lengths[suffixes]
    active = np.arange(len(suffixes))
    while len(active):
        offsets = lengths[active]
        active = active[
            patterns[suffixes[active] + offsets]
            == index.symbols[positions[active] + offsets]
        ]
        lengths[active] += 1

    doc_indices, starts = index.locate(positions)
    item_indices = items.owners[suffixes]
    matches = pa.StructArray.from_arrays(
        [
            starts,
            lengths,
            items.ids.take(item_indices),
            suffixes - items.starts[item_indices],
        ],
        ["start", "length", "item_id", "item_start"],
    )
    return {
        "n_words": words.counts,
        "matches": to_list_array(
            matches, lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        ),
    }


def _iter_match_starts(
    index: SuffixArray,
    patterns: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of (suffix, position) pairs for the occurrences that cannot be extended to the left."""
    counts = high - low
    for batch in slice_by_weight(counts, _OCCURRENCE_BATCH_SIZE):
        pairs = np.stack(
            [
                np.repeat(suffixes[batch], counts[batch]),
                index.order[concat_ranges(low[batch], counts[batch])],
            ]
        )
        # Both arrays end in a sentinel that never matches, so wrapping to index -1 at the first word is safe.
        yield pairs[:, patterns[pairs[0] - 1] != index.symbols[pairs[1] - 1]]


def _find_longest_matches_in_shard(
    block_bc: Broadcast[_BenchmarkBlock], doc_ids: pa.Array, texts: pa.Array
) -> Columns:
    sort_indices = pc.array_sort_indices(doc_ids, null_placement="at_start")
    items = block_bc.value
    words = _tokenize(texts.take(sort_indices))
    index = SuffixArray(words)
    best_matches = np.zeros((4, len(items.ids)), np.int64)
    for length, suffixes, low, high in index.search(items.patterns(words)):
        item_indices, first = np.unique(items.owners[suffixes], return_index=True)
        best_matches[:, item_indices] = (
            np.full_like(first, length),
            suffixes[first],
            low[first],
            high[first],
        )
    item_indices = np.flatnonzero(best_matches[0])
    lengths, suffixes, low, high = best_matches[:, item_indices]
    doc_indices, starts = index.locate(
        np.array([index.order[lo:hi].min() for lo, hi in zip(low, high)], np.int64)
    )
    return {
        "item_id": items.ids.take(item_indices),
        "length": lengths,
        "item_start": suffixes - items.starts[item_indices],
        "doc_id": doc_ids.take(sort_indices).take(doc_indices),
        "start": starts,
    }


def _count_matched_words(matches: Column) -> Column:
    """Count the words covered by ``matches``, counting overlaps once. Matches must be sorted by start."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"),
            max_end.cast("long").alias("reached"),
        )

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reached"], match["start"] + match["length"])
        return make_state(
            acc["words"] + max_end - greatest(acc["reached"], match["start"]), max_end
        )

    return F.reduce(matches, make_state(lit(0), lit(0)), merge_match)["words"]
