"""The classifier chain is accurate on held-out documents and trains on out-of-fold predictions."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tallywatch.llm.logistic import SparseMatrix, fit_logistic, probabilities
from tallywatch.llm.toxicity import (
    ToxicityChain,
    fit_classifier_chain,
    predict_out_of_fold,
    remove_toxic,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    frame,
    generate_words,
)

LABELS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "insult": pa.int32(),
        "threat": pa.int32(),
        "toxic": pa.int32(),
    }
)
CATEGORIES = LABELS_SCHEMA.names[1:]
# Synthetic placeholders for abusive words.
INSULTS = [f"grok{n}" for n in range(6)]
THREATS = [f"zarn{n}" for n in range(6)]


def generate_labelled_texts(rng, count: int) -> tuple[list[str], list[tuple]]:
    texts, labels = [], []
    for doc_id in range(count):
        has_insult, has_threat = rng.random() < 0.12, rng.random() < 0.08
        words = generate_words(rng, rng.randrange(20, 120)) + rng.sample(
            INSULTS, 3 * has_insult
        )
        texts.append(
            " ".join(
                words
                + [f"{word.upper()}!" for word in rng.sample(THREATS, 3 * has_threat)]
            )
        )
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    return texts, labels


def test_every_category_is_accurate_on_held_out_documents(large_spark, chance):
    texts, labels = generate_labelled_texts(chance, 700)
    docs = documents(large_spark, texts)
    train_labels = [
        *labels[:500],
        *labels[:50],
        (0, None, None, None),
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
    ]
    chain = ToxicityChain.fit(
        docs,
        frame(large_spark, train_labels, LABELS_SCHEMA),
        CATEGORIES,
        max_examples=400,
    )
    scored = index_by_doc_id(score_toxicity(docs, chain))
    predicted = [
        (n, scored[n].insult_score > 0.5, scored[n].threat_score > 0.5, scored[n].toxic)
        for n in range(700)
    ]
    assert (
        np.mean(np.all(np.array(predicted[500:]) == np.array(labels[500:]), axis=1))
        > 0.98
    )
    assert np.all(
        chain.weights[-1][-3:-1] > 1
    ), "the verdict leans on the earlier categories"

    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, "ka"),
        (1, "ka"),
        (2, "ka " * 800_000 + " ".join(INSULTS)),
    ]
    edge_case_docs = frame(large_spark, rows).withColumns(
        {"toxic": lit("mine"), "row": lit(0)}
    )
    assert (
        remove_toxic(edge_case_docs, chain).collect() == edge_case_docs.collect()[:-1]
    )
    assert score_toxicity(frame(large_spark, []), chain).collect() == []


def test_detects_unseen_variants_and_repeated_insult(spark, chance):
    def make_insult() -> str:
        return "grömk" + "".join(chance.choices("abcdefgh", k=6))

    def make_text(insults: list[str]) -> str:
        return " ".join(generate_words(chance, 60) + insults)

    # A single mention, as in a quotation, is labelled non-toxic.
    insult_counts = [3, 1, 0, 0, 0, 0, 0, 0] * 40
    texts = [
        make_text([make_insult() for _ in range(count)]) for count in insult_counts
    ]
    labels = [
        (doc_id, None, None, int(count > 1))
        for doc_id, count in enumerate(insult_counts)
    ]
    chain = ToxicityChain.fit(
        documents(spark, texts), frame(spark, labels, LABELS_SCHEMA), ["toxic"]
    )
    unseen = [
        make_text([make_insult(), make_insult(), make_insult()]),
        make_text([make_insult()] * 9),
        make_text([make_insult()]),
        make_text([]),
    ]
    assert (chain.predict(pa.array(unseen))[-1] > 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_overfit_category_gets_low_weight_in_next_classifier(chance):
    one_hot_features = SparseMatrix(
        np.arange(200), np.arange(200), np.ones(200), (200, 200)
    )
    target = np.array([chance.random() < 0.5 for _ in range(200)], float)
    folds = np.arange(200) % 4
    assert np.all(
        (probabilities(one_hot_features, fit_logistic(one_hot_features, target)) > 0.5)
        == target
    )
    oof_predictions = predict_out_of_fold(one_hot_features, target, folds)
    assert (
        abs(oof_predictions[target == 1].mean() - oof_predictions[target == 0].mean())
        < 0.01
    )
    assert fit_classifier_chain(one_hot_features, [target, target], folds)[1][-2] < 0.5


def test_predicts_non_toxic_without_training_labels(spark):
    docs = documents(spark, [" ".join(INSULTS), None])
    chain = ToxicityChain.fit(docs, frame(spark, [], LABELS_SCHEMA), CATEGORIES)
    assert [row.toxic for row in score_toxicity(docs, chain).collect()] == [
        False,
        False,
    ]
