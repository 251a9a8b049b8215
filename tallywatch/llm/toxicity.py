"""Toxicity scoring with a classifier chain (Read et al., 2011) of logistic models over words, stems and punctuation.

Categories are predicted in sequence, and each model uses the probabilities of the preceding categories as
features. Training uses out-of-fold predictions for these features, so label leakage does not make them
look more reliable than they are on unseen documents.

Spark reads the labelled texts and performs feature selection. Only each example's selected terms are collected
to the driver to fit the weights, and the fitted chain is broadcast to score the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallywatch.llm.arrays import (
    to_list_array,
    from_list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tallywatch.llm.columns import with_struct_fields
from tallywatch.llm.logistic import SparseMatrix, fit_logistic, probabilities
from tallywatch.llm.tasks import Columns, make_struct_udf
from tallywatch.llm.words import PUNCTUATION, TokenizedTexts
from tallywatch.session import checkpoint

# Length normalization adds this many words to each text, so a single word cannot dominate a short one.
_PRIOR_WORDS = 50
# Word prefixes of this length are separate terms, so the model generalizes to word forms unseen in training.
_STEM_LENGTH = 5
# Term frequencies are capped at this value.
_TERM_FREQUENCY_SATURATION = 3

_TERMS_SCHEMA = pa.schema(
    {"size": pa.int64(), "terms": pa.list_(pa.int64()), "uses": pa.list_(pa.int8())}
)


@dataclass(frozen=True)
class ToxicityChain:
    """One weight vector per category: over the ``terms``, then the earlier categories, then a bias."""

    categories: Sequence[str]
    terms: np.ndarray
    weights: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_examples: int = 50_000,
        terms_per_category: int = 2_000,
        n_folds: int = 4,
    ) -> ToxicityChain:
        """Fit the ``categories`` (0/1 columns of ``labels``) in order. The last is the overall toxicity label.

        At most ``max_examples`` labelled documents are used, sampled by the hash of their ``doc_id``. Identical
        texts are deduplicated. A null label is ignored for its own category only, and conflicting labels
        resolve to positive. A category without positive examples is never predicted.
        """
        if not categories or n_folds < 2:
            raise ValueError("a chain needs a category and at least two folds")
        label_cols = [f"label_{index}" for index in range(len(categories))]
        examples = _sample_training_examples(
            docs,
            labels.select("doc_id", *categories).toDF("doc_id", *label_cols),
            max_examples,
        )
        terms = _select_discriminative_terms(examples, label_cols, terms_per_category)

        vocabulary = pa.table(
            {"term": terms, "column": np.arange(len(terms), dtype=np.int32)}
        )
        example_terms = examples.select(
            "example", inline(arrays_zip("terms", "uses")).alias("term", "uses")
        )
        example_terms = example_terms.join(
            broadcast(docs.sparkSession.createDataFrame(vocabulary)), "term"
        )
        entries = sort_array(collect_list(struct("column", "uses")))
        feature_rows = example_terms.groupBy("example").agg(
            entries["column"].alias("columns"), entries["uses"].alias("uses")
        )
        sample = (
            examples.select("example", "size", *label_cols)
            .join(feature_rows, "example", "left")
            .toArrow()
            .sort_by("example")
        )

        (columns, offsets), (term_counts, _) = (
            from_list_array(sample[name].combine_chunks())
            for name in ("columns", "uses")
        )
        features = _build_feature_matrix(
            offsets_to_parent_indices(offsets),
            columns,
            term_counts,
            sample["size"].to_numpy(),
            len(terms),
        )
        targets = [sample[name].cast(pa.float64()).to_numpy() for name in label_cols]
        return cls(
            list(categories),
            terms,
            fit_classifier_chain(
                features, targets, splitmix64(sample["example"].to_numpy()) % n_folds
            ),
        )

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted probabilities for ``texts``, one array per category."""
        doc_indices, terms, term_counts, doc_sizes = _terms(texts)
        columns = pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        in_vocabulary = columns >= 0
        features = _build_feature_matrix(
            doc_indices[in_vocabulary],
            columns[in_vocabulary],
            term_counts[in_vocabulary],
            doc_sizes,
            len(self.terms),
        )
        predictions = []
        for weights in self.weights:
            predictions.append(probabilities(features, weights))
            features = features.with_column(predictions[-1])
        return predictions


def fit_classifier_chain(
    features: SparseMatrix, targets: Sequence[np.ndarray], fold_ids: np.ndarray
) -> list[np.ndarray]:
    """Fit each model in the chain and return their weight vectors. NaN targets denote missing labels."""
    chain_weights = []
    for target in targets:
        chain_weights.append(fit_logistic(features, target))
        if len(chain_weights) < len(targets):
            features = features.with_column(
                predict_out_of_fold(features, target, fold_ids)
            )
    return chain_weights


def predict_out_of_fold(
    features: SparseMatrix, target: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each example's probability using a model fitted on the other folds."""
    predictions = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        weights = fit_logistic(features, np.where(fold_ids == fold, np.nan, target))
        predictions[fold_ids == fold] = probabilities(features, weights)[
            fold_ids == fold
        ]
    return predictions


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``<category>_score`` columns and a ``toxic`` flag, set when the last score is at least ``threshold``.

    Texts that are null or have no words get the chain's base rates and are never flagged. Long texts are not
    truncated. Rows are scored independently, regardless of ``doc_id``. Empty input produces empty output.
    """
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)
    score_cols = [f"{category}_score" for category in chain.categories]

    def score(texts: pa.Array) -> Columns:
        return dict(zip(score_cols, broadcast_chain.value.predict(texts)))

    score_udf = make_struct_udf(
        docs.sparkSession, score, pa.schema(dict.fromkeys(score_cols, pa.float64()))
    )
    has_words = coalesce(col("text").rlike(r"[\p{Alnum}\P{ASCII}]"), lit(False))
    return with_struct_fields(docs, score_udf("text")).withColumn(
        "toxic", has_words & (col(score_cols[-1]) >= threshold)
    )


def remove_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, leaving the others unchanged."""
    nested_docs = docs.select("text", struct("*").alias("row"))
    return (
        score_toxicity(nested_docs, chain, threshold)
        .where(~col("toxic"))
        .select("row.*")
    )


def _build_feature_matrix(
    rows: np.ndarray,
    columns: np.ndarray,
    term_counts: np.ndarray,
    doc_sizes: np.ndarray,
    n_features: int,
) -> SparseMatrix:
    """Build a term frequency matrix, normalized by the square root of each text's smoothed distinct word count."""
    scales = np.sqrt(_PRIOR_WORDS / (doc_sizes + _PRIOR_WORDS))
    return SparseMatrix(
        rows, columns, term_counts * scales[rows], (len(doc_sizes), n_features)
    )


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and capped frequency for each distinct term in each text.

    The fourth array holds each text's size: its number of distinct words and punctuation sequences.
    """

    def count_terms(
        tokens: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc_indices, codes, counts = tokens.frequencies()
        return (
            doc_indices,
            hashes.view(np.int64)[codes],
            np.minimum(counts, _TERM_FREQUENCY_SATURATION).astype(np.int8),
        )

    words = TokenizedTexts.terms(texts)
    punctuation = TokenizedTexts.of(texts, PUNCTUATION)
    stems = words.stems(_STEM_LENGTH)
    unstemmed_counts = [
        count_terms(words, words.vocabulary_hashes),
        count_terms(punctuation, punctuation.vocabulary_hashes),
    ]
    doc_sizes = sum(
        np.bincount(indices, minlength=len(texts)) for indices, _, _ in unstemmed_counts
    )
    # Rehash stems so they do not collide with identically spelled words.
    doc_indices, terms, term_counts = map(
        np.concatenate,
        zip(*unstemmed_counts, count_terms(stems, splitmix64(stems.vocabulary_hashes))),
    )
    return doc_indices, terms, term_counts, doc_sizes


def _extract_term_counts(texts: pa.Array) -> Columns:
    doc_indices, terms, term_counts, doc_sizes = _terms(texts)
    sort_indices = np.argsort(doc_indices, kind="stable")
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    return {
        "size": doc_sizes,
        "terms": to_list_array(terms[sort_indices], offsets),
        "uses": to_list_array(term_counts[sort_indices], offsets),
    }


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate labelled texts, returning each one's hash (``example``), size, term counts and labels."""
    label_cols = labels.columns[1:]
    max_label_exprs = [
        F.max(col(name).cast("boolean").cast("int")).alias(name) for name in label_cols
    ]
    doc_labels = (
        labels.dropna(subset="doc_id")
        .dropna("all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*max_label_exprs)
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = (
        docs.select("doc_id", "text")
        .where(col("text") != "")
        .join(broadcast(sample), "doc_id")
    )
    term_counts_udf = make_struct_udf(
        docs.sparkSession, _extract_term_counts, _TERMS_SCHEMA
    )
    examples = texts.select(
        xxhash64("text").alias("example"),
        term_counts_udf("text").alias("counted"),
        *label_cols,
    )
    distinct_examples = examples.groupBy("example").agg(
        first("counted").alias("counted"), *max_label_exprs
    )
    return checkpoint(distinct_examples.select("example", "counted.*", *label_cols))


def _select_discriminative_terms(
    examples: DataFrame, label_cols: Sequence[str], terms_per_category: int
) -> np.ndarray:
    """Select each category's most statistically significant terms among those that at least double its odds."""

    def score_association(label_col: str, base_rate: float) -> Column:
        doubles_odds = avg(label_col) >= 2 * base_rate / (1 + base_rate)
        return when(
            doubles_odds,
            (F.sum(label_col) - count(label_col) * base_rate)
            / sqrt(count(label_col) + 1),
        ).alias(label_col)

    base_rates = examples.agg(
        *(coalesce(avg(name), lit(0.0)) for name in label_cols)
    ).first()
    term_labels = examples.select(explode("terms").alias("term"), *label_cols)
    scores = term_labels.groupBy("term").agg(
        count("*").alias("uses"), *map(score_association, label_cols, base_rates)
    )
    scores = checkpoint(scores.where(col("uses") > 1).dropna("all", subset=label_cols))
    top_term_dfs = (
        scores.where(col(name) > 0)
        .orderBy(desc(name), "term")
        .limit(terms_per_category)
        for name in label_cols
    )
    return np.unique(
        np.concatenate(
            [df.select("term").toArrow()["term"].to_numpy() for df in top_term_dfs]
        )
    )
