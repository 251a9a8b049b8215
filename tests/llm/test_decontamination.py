"""Test suffix-array decontamination against a brute-force reference implementation."""

import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallywatch.llm.decontamination import (
    BLOCK_BYTES,
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from tallywatch.llm.suffix_array import SuffixArray
from tallywatch.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_doc_id,
    documents,
    frame,
)

BENCHMARK_ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_maximal_matches(
    text: str | None, item: str | None
) -> list[tuple[int, int, int]]:
    """Return (start, length, item_start) for every maximal matching word sequence."""
    doc_words = reference_tokenize(text)
    item_words = reference_tokenize(item)
    matches = []
    for start, item_start in product(range(len(doc_words)), range(len(item_words))):
        pairs = [*zip(doc_words[start:], item_words[item_start:]), (0, 1)]
        length = next(offset for offset, (a, b) in enumerate(pairs) if a != b)
        if length and not (
            start and item_start and doc_words[start - 1] == item_words[item_start - 1]
        ):
            matches.append((start, length, item_start))
    return matches


@pytest.fixture
def corpus(chance) -> tuple[list, list]:
    def generate_text(length_limit: int) -> str:
        return " ".join(
            chance.choices(
                ["a", "A,", "b", "É", "é", "c-d"], k=chance.randrange(length_limit)
            )
        )

    items = [
        *(generate_text(14) for _ in range(12)),
        None,
        "",
        "?!",
        "ONE",
        "la " * 12,
        "unknown words",
    ]
    return [*(generate_text(60) for _ in range(40)), *EDGE_CASE_TEXTS], items


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), max_size=80).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_suffixes_are_sorted(texts):
    index = SuffixArray(TokenizedTexts.of(pa.array(texts * 2)))
    symbols = index.symbols.tolist()
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 250])
def test_matches_equal_brute_force(spark, corpus, block_bytes):
    texts, items = corpus
    benchmark_df = frame(spark, [*enumerate(items)] * 2, BENCHMARK_ITEMS_SCHEMA)
    actual = index_by_doc_id(
        find_contamination(
            documents(spark, texts), benchmark_df, window=5, block_bytes=block_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        expected = sorted(
            (start, length, item_id, item_start)
            for item_id, item in enumerate(items)
            for start, length, item_start in find_maximal_matches(text, item)
            if length >= min(5, len(reference_tokenize(item)))
        )
        matched_positions = {
            start + offset
            for start, length, _, _ in expected
            for offset in range(length)
        }
        row = actual[doc_id]
        assert [tuple(match) for match in row.matches] == expected
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(reference_tokenize(text)),
            len(matched_positions),
            bool(matched_positions),
        )
        assert row.item_ids == sorted({match[2] for match in expected})


def test_longest_matches_equal_brute_force(spark, corpus):
    texts, items = corpus
    expected = {}
    for item_id, item in enumerate(items):
        matches = [
            (-n, item_start, doc_id, start)
            for doc_id, text in enumerate(texts)
            for start, n, item_start in find_maximal_matches(text, item)
        ]
        if matches:
            expected[item_id] = min(matches)
    actual = find_longest_matches(
        documents(spark, texts), frame(spark, enumerate(items), BENCHMARK_ITEMS_SCHEMA)
    ).collect()
    assert {
        row.item_id: (-row.length, row.item_start, row.doc_id, row.start)
        for row in actual
    } == expected


def test_remove_contaminated_preserves_clean_rows_and_scans_full_text(spark):
    rows = [
        (1, "x y " * 600_000 + "the leak"),
        (2, "the"),
        (2, "the"),
        (None, "leak"),
        (None, "The leak!"),
        (3, None),
    ]
    docs_df = frame(spark, rows).withColumns(
        {"matches": lit("mine"), "row": lit(1), "found": lit(2)}
    )
    clean_df = remove_contaminated(
        docs_df, frame(spark, [(None, "the leak")], BENCHMARK_ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert [(row.doc_id, row.text, row.matches) for row in clean_df.collect()] == [
        (*rows[n], "mine") for n in (1, 2, 3, 5)
    ]


def test_empty_tables(spark):
    assert (
        remove_contaminated(
            documents(spark, ["a b"]), frame(spark, [], BENCHMARK_ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            frame(spark, []), frame(spark, [(1, "a")], BENCHMARK_ITEMS_SCHEMA)
        ).collect()
        == []
    )
