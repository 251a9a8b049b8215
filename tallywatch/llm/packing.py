"""Sequence packing that places documents with similar vocabulary in the same training sequence.

The corpus is partitioned into fixed-size shards, and each shard gets a BM25 inverted index that uses corpus-wide
statistics. The first document of a sequence is its seed: the shard's remaining documents are ranked against it
and appended in that order. A document that overflows the sequence is split, and its remainder seeds the next one,
so only the last sequence of a shard needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    reduce,
    struct,
    xxhash64,
)

from tallywatch.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tallywatch.llm.tasks import Columns, per_group, map_arrow_slices, iter_text_slices
from tallywatch.llm.tokenizing import TextEncoder
from tallywatch.llm.words import TokenizedTexts

# Terms and groups are counted by hash slot to bound the size of the collected and broadcast data.
TERM_SLOTS = 1 << 20
_GROUP_SLOTS = 1 << 12
# Two extra slots after the term slots hold the total document and word counts.
_DOCUMENTS_SLOT = TERM_SLOTS
_WORDS_SLOT = TERM_SLOTS + 1

_SLOT_COUNTS_SCHEMA = pa.schema({"slot": pa.int32(), "count": pa.int64()})
_CHUNKS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"],
            pa.int64(),
        ),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics for BM25 scoring."""

    documents: int
    mean_words: float
    document_frequencies: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusStatistics:
        """Compute the statistics over all texts in ``docs``."""
        partial_counts = map_arrow_slices(
            docs.select("text"), _count_slots, _SLOT_COUNTS_SCHEMA
        )
        slot_counts = (
            partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(TERM_SLOTS + 2, np.int64)
        counts[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
        num_docs = int(counts[_DOCUMENTS_SLOT])
        return cls(
            num_docs,
            max(counts[_WORDS_SLOT], 1) / max(num_docs, 1),
            counts[:TERM_SLOTS],
        )

    def idf(self, words: TokenizedTexts) -> np.ndarray:
        """Return the inverse document frequency of each distinct word."""
        doc_freqs = np.minimum(
            self.document_frequencies[words.vocabulary_hashes % TERM_SLOTS],
            self.documents,
        )
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


def _count_slots(texts: pa.Array) -> Columns:
    words = TokenizedTexts.terms(texts)
    _, codes, _ = words.frequencies()
    return {
        "slot": np.append(
            (words.vocabulary_hashes % TERM_SLOTS).astype(np.int32),
            [_DOCUMENTS_SLOT, _WORDS_SLOT],
        ),
        "count": np.append(np.bincount(codes), [len(texts), len(words.codes)]),
    }


class Bm25Index:
    """An inverted index over one shard, queried with documents from the same shard."""

    K1 = 1.2
    B = 0.75

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics) -> None:
        words = TokenizedTexts.terms(texts)
        docs, terms, term_freqs = words.frequencies()
        # Skip terms that occur in only one document, since they cannot match any other.
        is_shared = np.bincount(terms)[terms] > 1
        docs = docs[is_shared]
        terms = terms[is_shared]
        term_freqs = term_freqs[is_shared]
        length_norm = self.K1 * (
            1 - self.B + self.B * words.counts / statistics.mean_words
        )
        weights = (
            statistics.idf(words)[terms]
            * term_freqs
            * (self.K1 + 1)
            / (term_freqs + length_norm[docs])
        )

        self.size = len(texts)
        self._doc_offsets = lengths_to_offsets(np.bincount(docs, minlength=self.size))
        self._terms, self._term_weights = terms, weights
        term_order = np.sort(terms << 32 | np.arange(len(terms))) & 0xFFFFFFFF
        self._posting_offsets = lengths_to_offsets(np.bincount(terms))
        self._postings = docs[term_order]
        self._posting_weights = weights[term_order]

    def scores(self, seed_doc: int, query_terms: int) -> np.ndarray:
        """Return each document's BM25 score against the ``query_terms`` highest-weighted terms of ``seed_doc``."""
        seed_slice = slice(self._doc_offsets[seed_doc], self._doc_offsets[seed_doc + 1])
        query = self._terms[seed_slice][
            np.argsort(-self._term_weights[seed_slice], kind="stable")[:query_terms]
        ]
        starts = self._posting_offsets[query]
        postings = concat_ranges(starts, self._posting_offsets[query + 1] - starts)
        return np.bincount(
            self._postings[postings], self._posting_weights[postings], self.size
        )


def fill_sequences(
    index: Bm25Index, token_counts: Sequence[int], capacity: int, query_terms: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily pack documents into sequences, yielding (document, start, length, sequence, offset) per chunk."""
    is_pending = np.ones(index.size, bool)
    scores = np.zeros(index.size)
    sequence = offset = 0
    for _ in range(index.size):
        doc = int(np.argmax(np.where(is_pending, scores, -1)))
        is_pending[doc] = False
        if offset == 0 or offset + token_counts[doc] > capacity:
            scores = index.scores(doc, query_terms)
        start = 0
        while start < token_counts[doc]:
            length = min(token_counts[doc] - start, capacity - offset)
            yield doc, start, length, sequence, offset
            start += length
            num_filled, offset = divmod(offset + length, capacity)
            sequence += num_filled


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    together: Sequence[str] = (),
    shard_bytes: int = 6 << 20,
    query_terms: int = 64,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens and return one row per chunk.

    Each chunk has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and ``ids`` (little-endian unsigned 32-bit integers). Sequence
    ids are unique but not consecutive. Documents with equal values in the ``together`` columns, such as language,
    are assigned to as many adjacent shards as needed; null is treated as a regular value.

    Null or empty texts produce only the end-of-text token, and long texts span consecutive sequences. Every
    row is packed, even if its ``doc_id`` is null or duplicated. Score ties are broken by lowest ``doc_id``.
    Other columns are ignored. Empty input produces empty output.
    """
    if min(capacity, shard_bytes, query_terms) < 1:
        raise ValueError("capacity, shard_bytes and query_terms must be positive")
    sc = docs.sparkSession.sparkContext
    broadcast_encoder = sc.broadcast(encoder)
    broadcast_stats = sc.broadcast(CorpusStatistics.of(docs))

    def pack_shard(shard: pa.RecordBatch) -> Columns:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded = [
            broadcast_encoder.value.encode(shard["text"][row_slice])
            for row_slice in iter_text_slices(shard.columns)
        ]
        token_counts = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        # Release the tokenizer's freed buffers, which Arrow would otherwise retain while NumPy allocates the index.
        pa.default_memory_pool().release_unused()
        chunks = fill_sequences(
            Bm25Index(shard["text"], broadcast_stats.value),
            token_counts.tolist(),
            capacity,
            query_terms,
        )
        # Sort by document so that the chunks line up with the concatenated token ids.
        doc, start, length, sequence, offset = np.array(sorted(chunks)).T
        return {
            "doc_id": shard["doc_id"].take(doc),
            "start": start,
            "length": length,
            "doc_tokens": token_counts[doc],
            "sequence_id": shard["shard"][0].as_py() << 32 | sequence,
            "offset": offset,
            "ids": to_binary_array(
                np.concatenate([ids for ids, _ in encoded]), lengths_to_offsets(length)
            ),
        }

    return per_group(
        _partition_by_shard(docs, together, shard_bytes),
        ["shard"],
        pack_shard,
        _CHUNKS_SCHEMA,
    )


def assemble_training_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with its token ``ids`` and document ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))
    return chunks.groupBy("sequence_id").agg(
        reduce(sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        sorted_chunks["offset"].alias("offsets"),
    )


def _partition_by_shard(
    docs: DataFrame, together: Sequence[str], shard_bytes: int
) -> DataFrame:
    """Assign each document a ``shard`` and repartition to one partition per shard.

    Groups get consecutive byte ranges according to their size. Each document is hashed to an offset within its
    group's range, so large groups span many shards and small groups share one.
    """
    slot = pmod(xxhash64(lit(0), *together), lit(_GROUP_SLOTS))
    docs_with_slot = docs.select("doc_id", "text", slot.alias("slot"))
    # Every document in a shard adds to the ranking cost, so even empty ones count for a minimum size.
    doc_bytes = greatest(octet_length("text"), lit(256))
    group_sizes = (
        docs_with_slot.groupBy("slot")
        .agg(F.sum(doc_bytes).alias("bytes"))
        .toArrow()
        .sort_by("slot")
    )
    group_offsets = lengths_to_offsets(group_sizes["bytes"].to_numpy())
    group_ranges = docs.sparkSession.createDataFrame(
        group_sizes.append_column("first", pa.array(group_offsets[:-1]))
    )
    num_shards = max(1, -(-int(group_offsets[-1]) // shard_bytes))
    byte_offset = col("first") + pmod(xxhash64("doc_id", "text"), col("bytes"))
    return (
        docs_with_slot.join(broadcast(group_ranges), "slot")
        .select(
            "doc_id",
            "text",
            floor(byte_offset / (int(group_offsets[-1]) // num_shards + 1))
            .cast("int")
            .alias("shard"),
        )
        .repartitionById(num_shards, "shard")
    )
