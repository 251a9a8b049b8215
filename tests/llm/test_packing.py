"""Test that sequence packing emits each token once, fills sequences and groups related documents."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallywatch.llm.packing import (
    Bm25Index,
    CorpusStatistics,
    pack_documents,
    assemble_training_sequences,
)
from tallywatch.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, frame, generate_words


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1)


def test_packs_each_token_once_and_fills_all_but_last_sequence_per_shard(
    large_spark, encoder, chance
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_words(chance, length))
            for length in [3000, *chance.choices(range(200), k=40)]
        ),
    ]
    docs_df = frame(
        large_spark,
        [
            (doc_id, text, chance.choice(["aa", "aa", None]))
            for doc_id, text in enumerate(texts)
        ],
    )
    docs_df = docs_df.withColumns(
        {"slot": lit("mine"), "shard": lit("mine"), "offset": lit(9)}
    )
    packed_df = pack_documents(
        docs_df, encoder, capacity=128, together=["lang"], shard_bytes=16_000
    ).cache()

    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for segment in sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.start, segment.offset) == (
            len(tokens_by_doc[segment.doc_id]),
            len(tokens_by_sequence[segment.sequence_id]),
        )
        assert segment.length == len(segment.ids) // 4 > 0
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
        tokens_by_sequence[segment.sequence_id] += np.frombuffer(
            segment.ids, "<u4"
        ).tolist()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in enumerate(texts)
    }
    assert len({sequence_id >> 32 for sequence_id in tokens_by_sequence}) > 2
    assert all(
        len(ids) == 128 if sequence_id + 1 in tokens_by_sequence else len(ids) <= 128
        for sequence_id, ids in tokens_by_sequence.items()
    )
    sequences = assemble_training_sequences(packed_df).collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    } == tokens_by_sequence


def test_scores_match_bm25_formula(spark, chance):
    docs = [generate_words(chance, chance.randrange(5, 40)) for _ in range(20)]
    texts = [" ".join(words) for words in docs]
    index = Bm25Index(
        pa.array(texts[:12]), CorpusStatistics.of(documents(spark, texts))
    )

    def score_term(term: str, words: list[str]) -> float:
        doc_freq = sum(term in doc for doc in docs)
        term_freq = words.count(term)
        length_norm = 1.2 * (
            0.25 + 0.75 * len(words) / np.mean([len(doc) for doc in docs])
        )
        return (
            math.log(1 + (20 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
        )

    expected = [
        sum(score_term(term, words) for term in set(docs[0])) for words in docs[1:12]
    ]
    assert index.scores(0, query_terms=100)[1:] == pytest.approx(expected)


def test_adjacent_packed_documents_share_topic(spark, encoder, chance):
    topics = [[f"topic{topic}word{word}" for word in range(15)] for topic in range(6)]
    texts = [
        " ".join(chance.choices(topics[doc_id % 6], k=12) + generate_words(chance, 5))
        for doc_id in range(120)
    ]
    segments = (
        pack_documents(documents(spark, texts), encoder, capacity=150)
        .where("start = 0")
        .collect()
    )
    topic_order = [
        segment.doc_id % 6
        for segment in sorted(
            segments, key=lambda segment: (segment.sequence_id, segment.offset)
        )
    ]
    assert (
        np.mean([previous == current for previous, current in pairwise(topic_order)])
        > 0.85
    )


def test_packs_duplicate_and_null_id_rows_in_id_order(spark, encoder):
    segments = pack_documents(
        frame(spark, [(2, "a"), (1, "a"), (1, "a"), (None, "a")]), encoder
    ).collect()
    assert Counter((segment.doc_id, segment.offset) for segment in segments) == Counter(
        [(1, 0), (1, 2), (2, 4), (None, 6)]
    )


def test_empty_input_returns_no_segments(spark, encoder):
    assert pack_documents(frame(spark, []), encoder).collect() == []
