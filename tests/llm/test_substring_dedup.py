"""Anchor-based substring deduplication matches a brute-force comparison of all windows."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

from tallywatch.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    AnchorSampler,
    remove_duplicate_substrings,
)
from tallywatch.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    frame,
    generate_words,
    split_words,
)


def reference_removed_positions(
    texts: dict[int, str | None], window: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed[doc_id] = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
    return removed


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_only_cover_positions_are_hashed():
    assert AnchorSampler(13).anchors(
        TokenizedTexts.of(pa.array(["w " * 20]))
    ).tolist() == [0, 1, 3, 7, 8, 10]


@pytest.mark.parametrize("window", [2, 13, 50])
def test_dedup_matches_brute_force_at_every_alignment(large_spark, chance, window):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(chance.choices("ab", k=60)) for _ in range(20)),
    ]
    for first_prefix_len in range(8):
        for second_prefix_len in range(8):
            passage = generate_words(
                chance, window + chance.choice([-1, 0, 0, 0, 1, 20])
            )
            for prefix_len in (first_prefix_len, second_prefix_len):
                texts.append(
                    " ".join(
                        generate_words(chance, prefix_len)
                        + passage
                        + generate_words(chance, prefix_len % 3)
                    )
                )
    texts_by_id = dict(zip(chance.sample(range(-100, 2**40), len(texts)), texts))

    cleaned = index_by_doc_id(
        remove_duplicate_substrings(
            frame(large_spark, texts_by_id.items()).repartition(3, "doc_id"), window
        )
    )
    for doc_id, removed in reference_removed_positions(texts_by_id, window).items():
        row = cleaned[doc_id]
        assert {
            span.start + offset
            for span in row.removed_spans
            for offset in range(span.length)
        } == removed
        assert row.n_removed == len(removed)
        assert split_words(row.text) == [
            word
            for i, word in enumerate(split_words(texts_by_id[doc_id]))
            if i not in removed
        ]
        assert removed or row.text == texts_by_id[doc_id]


def test_preserves_whitespace_ids_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x\n\na b\tc  y\n"),
        (2, "z a b"),
        (3, "x a b c"),
    ]
    docs = frame(spark, rows).withColumns(
        {"keys": lit("mine"), "n_removed": lit("old")}
    )
    cleaned = (
        remove_duplicate_substrings(docs, window=3)
        .select("doc_id", "text", "n_removed", "keys")
        .collect()
    )
    expected = [
        (1, "a b c", 0),
        (1, "a b c", 0),
        (None, "a b c", 0),
        (2, "x\n\ny\n", 3),
        (2, "z a b", 0),
        (3, "", 4),
    ]
    assert sorted(map(tuple, cleaned), key=str) == sorted(
        ((*row, "mine") for row in expected), key=str
    )


def test_removes_duplicate_at_end_of_long_text(spark, chance):
    passage = " ".join(generate_words(chance, 13))
    cleaned = remove_duplicate_substrings(
        documents(spark, [passage, "filler " * 400_000 + passage])
    )
    assert sorted(cleaned.select("n_removed", length("text")).collect()) == [
        (0, len(passage)),
        (13, 2_800_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(frame(spark, [])).collect() == []
