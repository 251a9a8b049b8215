"""Test that character models are valid probability distributions and classify or reject held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallywatch.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, build_ngram_levels
from tallywatch.llm.language_id import LanguageModels, identify_language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_doc_id,
    documents,
    frame,
    generate_words,
)


def generate_samples(
    rng, count: int, languages=("aa", "bb")
) -> list[tuple[int, str, str]]:
    sampled_langs = (rng.choice(languages) for _ in range(count))
    return [
        (n, " ".join(generate_words(rng, rng.randrange(8, 25), lang)), lang)
        for n, lang in enumerate(sampled_langs)
    ]


def reference_kneser_ney_probability(counts: Counter, ngram: tuple) -> float:
    """Compute the interpolated Kneser-Ney probability directly from its recursive definition."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    singletons, doubletons = (list(counts.values()).count(n) for n in (1, 2))
    discount = (
        singletons / (singletons + 2 * doubletons)
        if singletons and doubletons
        else 0.75
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one(chance):
    counts = Counter(
        tuple(chance.choices(range(1, 7), [9, 5, 3, 1, 1, 1], k=3)) for _ in range(150)
    )
    model = CharacterModel.fit(
        np.array(list(counts), np.uint32), np.array(list(counts.values()))
    )
    query_ngrams = [tuple(chance.choices(range(1, 9), k=3)) for _ in range(100)]
    actual = 2 ** -model.bits(build_ngram_levels(np.array(query_ngrams, np.uint32)))
    assert actual == pytest.approx(
        [reference_kneser_ney_probability(counts, ngram) for ngram in query_ngrams],
        rel=1e-5,
    )
    all_continuations = np.array(
        [(1, 2, symbol) for symbol in range(ALPHABET_SIZE)], np.uint32
    )
    assert np.sum(
        2 ** -model.bits(build_ngram_levels(all_continuations))
    ) == pytest.approx(1, rel=1e-5)
    assert all(
        np.all(table.hashes[:-1] < table.hashes[1:])
        for table in [*model.discounted, *model.backoff]
    )


def test_identifies_held_out_texts_and_rejects_unknown_languages(large_spark, chance):
    training_rows = [
        *generate_samples(chance, 3000),
        (None, None, "aa"),
        (None, "unlabelled", None),
        (None, "123", "zz"),
    ]
    models = LanguageModels.fit(frame(large_spark, training_rows), rejection_rate=0.02)
    assert models.languages == ["aa", "bb"]
    predictions = identify_language(
        frame(large_spark, generate_samples(chance, 600, list(SYLLABLES))), models
    ).collect()
    known_lang_rows = [row for row in predictions if row.lang != "cc"]
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in known_lang_rows
    )
    assert np.mean([row.rejected for row in known_lang_rows]) < 0.06
    assert all(
        row.rejected and row.lang_pred in models.languages
        for row in predictions
        if row.lang == "cc"
    )

    edge_cases = [
        None,
        "",
        "12 + 😀",
        "漢字",
        "KAKI, tate!",
        "ka " * 10 + "einber " * 400_000,
    ]
    docs_df = frame(large_spark, [(None, text) for text in edge_cases]).withColumns(
        {"score": lit("old"), "result": lit(1)}
    )
    predictions = identify_language(docs_df, models).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0, True)
    ] * 3
    assert predictions[3].rejected and predictions[3].lang_pred in models.languages
    assert [(row.lang_pred, row.result) for row in predictions[4:]] == [
        ("aa", 1),
        ("bb", 1),
    ]


def test_size_limited_model_keeps_low_resource_languages_and_picks_first_on_tie(
    spark, chance
):
    tied_rows = [(0, "ção lhe nha", lang) for lang in ("d2", "d1")]
    models = LanguageModels.fit(
        frame(spark, generate_samples(chance, 200) + tied_rows), max_grams=200
    )
    assert sum(len(model.discounted[0].hashes) for model in models.models) <= 200
    predictions = models.predict(pa.array(["kita ra", "einber au", "ção lhe"]))
    assert list(predictions["lang_pred"]) == ["aa", "bb", "d1"]
    assert predictions["score"][2] == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(("order", "max_grams"), [(4, 300), (2, 1)])
def test_broadcast_limit_does_not_affect_results(large_spark, chance, order, max_grams):
    training_df = frame(
        large_spark,
        [
            *generate_samples(chance, 300) * 2,
            (None, "𐐨𐐩 漢字 e\u0301", "dd"),
            (None, "123", "zz"),
        ],
    )
    full_models = LanguageModels.fit(training_df, order, rejection_rate=0.2)
    capped_models = LanguageModels.fit(
        training_df, order, max_grams, rejection_rate=0.2
    )
    assert (capped_models.languages, capped_models.sharpness) == (
        full_models.languages,
        full_models.sharpness,
    )
    assert capped_models.limits == pytest.approx(full_models.limits, rel=1e-12)
    assert (
        sum(
            len(table.hashes)
            for model in capped_models.models
            for table in [*model.discounted, *model.backoff]
        )
        <= max_grams
    )

    texts = [
        *EDGE_CASE_TEXTS,
        "𐐨𐐩𐐨 字",
        *(text for _, text, _ in generate_samples(chance, 60, list(SYLLABLES))),
    ]
    docs_df = documents(large_spark, texts + ["kita einber"] * 200 + [None] * 50)
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("score", "digest", "verdict")}
    )
    expected = index_by_doc_id(identify_language(docs_df, full_models))
    actual = identify_language(docs_df, capped_models).collect()
    assert sorted(row.doc_id for row in actual) == sorted(expected)
    for row in actual:
        expected_row = expected[row.doc_id].asDict()
        approx_floats = {
            name: pytest.approx(value, rel=1e-9)
            for name, value in expected_row.items()
            if isinstance(value, float)
        }
        assert row.asDict() == expected_row | approx_floats


def test_learns_language_with_only_rare_ngrams(spark, chance):
    # A synthetic language with an alphabet large enough that n-grams rarely repeat.
    texts = [
        "".join(chr(0x4E00 + chance.randrange(300)) for _ in range(40))
        for _ in range(60)
    ]
    training_rows = generate_samples(chance, 200) + [
        (None, text, "zz") for text in texts[10:]
    ]
    models = LanguageModels.fit(frame(spark, training_rows), max_grams=200)
    assert models.languages == ["aa", "bb", "zz"]
    assert [
        row.lang_pred
        for row in identify_language(documents(spark, texts[:10]), models).collect()
    ] == ["zz"] * 10
    assert [
        row.lang_pred
        for row in identify_language(documents(spark, [None, "12"]), models).collect()
    ] == ["und"] * 2
    assert identify_language(frame(spark, []), models).collect() == []


def test_empty_tables(spark):
    models = LanguageModels.fit(frame(spark, []))
    assert (
        identify_language(documents(spark, ["text"]), models).first().lang_pred == "und"
    )
    assert identify_language(frame(spark, []), models).collect() == []
