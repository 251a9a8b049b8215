"""Test that quality counts are exact and distribution distances separate low-quality text from prose."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallywatch.llm.quality import (
    Tolerance,
    jensen_shannon,
    evaluate_quality,
    build_language_references,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_words,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(generate_words(rng, 200, lang)), lang)
        for n, lang in enumerate(["aa", "bb"] * 30 + ["cc"])
    ]
    return build_language_references(
        frame(spark, [*rows, (None, "spam " * 9000, "aa"), (None, None, None)]),
        common_words=10,
    )


def test_metrics_match_python_reference(spark, chance):
    fragments = ["a", "b", "é", "😀#", "<c>", " ", " ", " ", "\n", "\n", "\r", " "]
    repeated_phrase = " ".join(f"w{n}" for n in range(25))
    boundary_texts = [" ".join(f"w{n}" for n in range(count)) for count in (49, 50)]
    boundary_texts += [
        f"{repeated_phrase} {repeated_phrase} "
        + " ".join(f"x{n}" for n in range(count))
        for count in (49, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *("".join(chance.choices(fragments, k=n)) for n in [*range(150), 200_000]),
    ]
    actual = evaluate_quality(documents(spark, texts), {}).collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in actual] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert all(
        row.kept != row.base_failed and row.char_distance is None for row in actual
    )


def test_jensen_shannon_distances_of_known_histograms():
    distances = jensen_shannon(np.array([[3, 0], [0, 5], [1, 1]]), np.array([7, 0]))
    assert distances == pytest.approx([0, 1, 0.557923])


def test_tolerance_widens_for_small_samples_and_skips_below_min_observations():
    histograms = np.array([[5, 4], [5, 5], [50, 50], [5000, 5000]])
    allowed = Tolerance(distance=0.1, min_observations=10).allows(
        np.array([1, 1, 0.11, 0.11]), histograms
    )
    assert allowed.tolist() == [True, False, True, False]


def test_references_exclude_failed_texts_and_low_resource_languages(references):
    assert sorted(references) == ["aa", "bb"]
    assert sorted(references["aa"].common_words) == sorted(
        "ka ki ku ta te to na ni mo ra".split()
    )


def test_rejects_low_quality_text_and_keeps_prose(spark, references, chance):
    clean_rows = [
        (" ".join(generate_words(chance, length)), lang)
        for length in range(55, 400, 9)
        for lang in ("aa", None, "zz")
    ]
    words = generate_words(chance, 200)
    low_quality_texts = [
        " | ".join(words),
        " ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(w for w in words if len(w) > 2),
    ]
    rows = [
        *clean_rows,
        *((text, "aa") for text in low_quality_texts),
        (" ".join(words), "bb"),
    ]
    docs_df = frame(spark, [(None, *row) for row in rows]).withColumns(
        {"kept": lit("old"), "result": lit(1)}
    )
    actual = evaluate_quality(docs_df, references).collect()
    assert [row.kept for row in actual] == [True] * len(clean_rows) + [False] * 5
    assert not any(row.base_failed for row in actual) and actual[0].result == 1


def test_empty_input_returns_no_references_and_no_rows(spark):
    assert build_language_references(frame(spark, [])) == {}
    assert evaluate_quality(frame(spark, []), {}).collect() == []
