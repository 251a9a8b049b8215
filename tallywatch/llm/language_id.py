"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per character). Only lowercased
letters are modelled and the context resets at every word, so each distinct word is counted and scored once per
batch. Spark aggregates n-gram counts over all labelled texts, with no pruning. Small models are broadcast, which
avoids shuffling the texts. Larger models stay in Spark tables: the weights of their most frequent n-grams are
broadcast and the remaining n-grams are scored by joins, with the same result.

Scores and rejection thresholds are calibrated on a 10% holdout of the labelled texts, using models fit without it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
    zip_with,
)

from tallywatch.llm.arrays import (
    to_list_array,
    factorize,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
    hash_windows,
)
from tallywatch.llm.columns import make_unique_column_name, with_struct_fields
from tallywatch.llm.kneser_ney import CharacterModel, build_ngram_levels
from tallywatch.llm.kneser_ney_tables import ModelTables
from tallywatch.llm.tasks import Columns, make_struct_udf, map_arrow_slices
from tallywatch.llm.words import (
    ALPHABETIC,
    TokenizedTexts,
    to_code_points,
    to_python_strings,
)
from tallywatch.operators.joins import lookup_join, salted_join
from tallywatch.session import checkpoint

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_CALIBRATION_FOLDS = 10
# Length class boundaries, in characters. Rejection thresholds are calibrated separately for each class.
_LENGTH_CLASS_BOUNDS = np.array([30, 300])
_STEPS_PER_BIT = 50
# Candidate scale factors (inverse temperatures) for converting cross-entropy differences to log-odds.
_SHARPNESS_GRID = 2.0 ** np.arange(-3, 4, 0.5)

_NGRAM_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "gram": pa.string(),
        "count": pa.int64(),
        "reserved": pa.int64(),
    }
)
_CALIBRATION_SCHEMA = pa.schema(
    {
        "language": pa.int64(),
        "length_class": pa.int64(),
        "step": pa.int64(),
        "losses": pa.list_(pa.float64()),
    }
)
_PREDICTIONS_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)
_PARTIAL_SCORES_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "letterless": pa.bool_(),
        "length": pa.float64(),
        "bits": pa.list_(pa.float64()),
        "rest": pa.list_(pa.struct({"gram": pa.string(), "count": pa.int64()})),
    }
)


class _NgramBatch:
    """The ``distinct`` character n-grams of a batch of texts, mapped to the distinct words that contain them."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        self.words = TokenizedTexts.terms(texts, ALPHABETIC)
        padding = " " * (order - 1)
        letters = pc.replace_substring_regex(
            self.words.vocabulary, r"[^\pL\pM]+", padding
        )
        code_points, offsets = to_code_points(
            [f"{padding}{word} " for word in to_python_strings(letters)]
        )
        # The first space after a word is also predicted; subsequent spaces only serve as context.
        ends = (
            np.flatnonzero(
                (code_points[1:] != ord(" ")) | (code_points[:-1] != ord(" "))
            )
            + 1
        )
        self.word_of = offsets_to_parent_indices(offsets)[ends]
        self.gram_of, first_indices = factorize(
            hash_windows(splitmix64(code_points), ends - order + 1, order)
        )
        self.distinct = code_points[ends[first_indices, None] + np.arange(1 - order, 1)]

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each distinct n-gram in the texts selected by ``text_mask``."""
        word_counts = np.bincount(
            self.words.codes[text_mask[self.words.owners]],
            minlength=len(self.words.vocabulary),
        )
        return np.bincount(
            self.gram_of, word_counts[self.word_of], len(self.distinct)
        ).astype(np.int64)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the n-grams of each text."""
        per_word = np.bincount(
            self.word_of, values[self.gram_of], len(self.words.vocabulary)
        )
        return sums(per_word[self.words.codes], self.words.offsets)

    def strings(self) -> pa.Array:
        """Return the distinct n-grams as strings."""
        return pa.array(
            self.distinct.view(f"<U{self.distinct.shape[1]}").ravel(), pa.string()
        )

    def listed(self, ngram_mask: np.ndarray) -> pa.ListArray:
        """Return each text's (``gram``, ``count``) entries for the n-grams selected by ``ngram_mask``."""
        positions = np.flatnonzero(ngram_mask[self.gram_of])
        codes = self.words.codes
        sizes = np.bincount(
            self.word_of[positions], minlength=len(self.words.vocabulary)
        )
        ngram_ids = self.gram_of[positions][
            concat_ranges(lengths_to_offsets(sizes)[codes], sizes[codes])
        ]
        pairs, counts = np.unique(
            np.repeat(self.words.owners, sizes[codes]) << 32 | ngram_ids,
            return_counts=True,
        )
        entries = pa.table(
            {"gram": self.strings().take(pairs & 0xFFFFFFFF), "count": counts}
        ).to_struct_array()
        return to_list_array(
            entries.combine_chunks(),
            np.searchsorted(pairs >> 32, np.arange(len(self.words.offsets))),
        )


@dataclass(frozen=True)
class LanguageModels:
    """Character models for ``languages``, in alphabetical order, with their calibration parameters.

    ``limits`` holds the cross-entropy threshold above which a text is rejected, by language and length class.
    If ``tables`` is set, it holds the full models and ``models`` covers only the most frequent n-grams.
    """

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    order: int
    limits: np.ndarray
    sharpness: float = 1.0
    tables: ModelTables | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        max_grams: int = 1_000_000,
        rejection_rate: float = 0.005,
    ) -> LanguageModels:
        """Fit models on the ``text`` of all rows with a non-null ``lang``, including duplicate rows.

        At most ``max_grams`` n-grams are collected and broadcast. Larger models stay in Spark tables, which
        changes the query plan but not the results. About ``rejection_rate`` of in-distribution texts are rejected.
        """
        if order < 2:
            raise ValueError("the order must be at least 2")
        is_holdout = (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias(
            "reserved"
        )
        labelled = docs.select("text", "lang").dropna()
        ngram_counts = map_arrow_slices(
            labelled.select("*", is_holdout),
            partial(_count_ngrams, order),
            _NGRAM_COUNTS_SCHEMA,
        )
        ngram_counts = ngram_counts.groupBy("lang", "gram").agg(
            *(F.sum(name).alias(name) for name in ("count", "reserved"))
        )
        ngram_counts = checkpoint(ngram_counts)

        if ngram_counts.count() <= max_grams:
            counts = ngram_counts.toArrow()
            total_counts = counts["count"].to_numpy()
            final_models = cls._estimate(counts, total_counts, order)
            calibration_models = cls._estimate(
                counts, total_counts - counts["reserved"].to_numpy(), order
            )
        else:
            train_counts = ngram_counts.withColumn(
                "count", col("count") - col("reserved")
            ).where(col("count") > 0)
            final_models, calibration_models = (
                cls._estimate_in_spark(counts, order, max_grams)
                for counts in (ngram_counts, train_counts)
            )
        return _calibrate_models(
            final_models,
            calibration_models,
            labelled.where(is_holdout & col("lang").isin(calibration_models.languages)),
            rejection_rate,
        )

    @classmethod
    def _estimate(
        cls, table: pa.Table, counts: np.ndarray, order: int
    ) -> LanguageModels:
        table, counts = table.filter(counts > 0), counts[counts > 0]
        ngrams = to_code_points(table["gram"].to_pylist())[0].reshape(-1, order)
        languages = sorted(table["lang"].unique().to_pylist())
        language_masks = (
            pc.equal(table["lang"], language).to_numpy() for language in languages
        )
        models = [
            CharacterModel.fit(ngrams[mask], counts[mask]) for mask in language_masks
        ]
        limits = np.outer(
            [model.guessing_bits for model in models],
            np.ones(len(_LENGTH_CLASS_BOUNDS) + 1),
        )
        return cls(languages, models, order, limits)

    @classmethod
    def _estimate_in_spark(
        cls, counts: DataFrame, order: int, max_grams: int
    ) -> LanguageModels:
        tables = ModelTables.fit(counts, order)
        limits = np.outer(
            np.log2(tables.alphabet_sizes), np.ones(len(_LENGTH_CLASS_BOUNDS) + 1)
        )
        return cls(
            tables.languages,
            tables.excerpts(_rank_by_frequency(counts), max_grams),
            order,
            limits,
            tables=tables,
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy (bits per character) under each model, and its character count."""
        if self.tables:
            spark = self.tables.discounted.sparkSession
            docs = spark.createDataFrame(
                pa.table({"place": np.arange(len(texts)), "text": texts})
            )
            scored = docs.select("place", _text_digest()).join(
                _score_by_joins(docs, self), "digest"
            )
            scores = scored.toArrow().sort_by("place")
            return _to_cross_entropies(
                scores["bits"], scores["length"], len(self.languages)
            )
        ngrams = _NgramBatch(texts, self.order)
        levels = build_ngram_levels(ngrams.distinct)
        lengths = ngrams.per_text(np.ones(len(ngrams.distinct)))
        bits = np.column_stack(
            [ngrams.per_text(model.bits(levels)) for model in self.models]
        )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def predict(self, texts: pa.Array) -> Columns:
        """Return the prediction columns described in :func:`identify_language`."""
        if not self.models:
            return dict(
                zip(
                    _PREDICTIONS_SCHEMA.names,
                    ([value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)),
                )
            )
        return self.verdicts(*self.cross_entropies(texts), _has_no_letters(texts))

    def verdicts(
        self, entropies: np.ndarray, lengths: np.ndarray, letterless: np.ndarray
    ) -> Columns:
        """Convert the output of :meth:`cross_entropies` to the prediction columns of :func:`identify_language`."""
        best_language = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        return {
            "lang_pred": np.where(
                letterless,
                UNDETERMINED,
                np.array(self.languages, object)[best_language],
            ),
            "score": np.where(
                letterless,
                0,
                np.exp(_log_posteriors(entropies, lengths, self.sharpness).max(axis=1)),
            ),
            "cross_entropy": pa.array(min_entropy, mask=letterless),
            "rejected": letterless
            | (
                min_entropy
                > self.limits[
                    best_language, np.searchsorted(_LENGTH_CLASS_BOUNDS, lengths)
                ]
            ),
        }


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the predicted language (``lang_pred``), its probability (``score``), ``cross_entropy`` and ``rejected``.

    A text is rejected if its lowest cross-entropy exceeds that of nearly all in-distribution texts of similar
    length, as happens with an unseen language; ``lang_pred`` still holds the closest match. Where there was too
    little calibration data, the threshold falls back to the cross-entropy of guessing letters uniformly.

    Null texts and texts without letters are labelled ``und`` with score 0 and rejected, as are all texts if no
    language was trained. Long texts are not truncated. Ties are broken alphabetically by language. Only ``text``
    is read, so duplicate rows get identical results. Empty input produces empty output.
    """
    if models.tables:
        return _identify_by_joins(docs, models)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    predict_udf = make_struct_udf(
        docs.sparkSession,
        lambda texts: broadcast_models.value.predict(texts),
        _PREDICTIONS_SCHEMA,
    )
    return with_struct_fields(docs, predict_udf("text"))


def _identify_by_joins(docs: DataFrame, models: LanguageModels) -> DataFrame:
    calibration = replace(models, models=(), tables=None)

    def predict_batch(
        digests: pa.Array, letterless: pa.Array, bits: pa.Array, lengths: pa.Array
    ) -> Columns:
        entropies_and_lengths = _to_cross_entropies(
            bits, lengths, len(calibration.languages)
        )
        return {
            "digest": digests,
            **calibration.verdicts(
                *entropies_and_lengths, letterless.to_numpy(zero_copy_only=False)
            ),
        }

    predictions = map_arrow_slices(
        _score_by_joins(docs, models),
        predict_batch,
        _PREDICTIONS_SCHEMA.append(_PARTIAL_SCORES_SCHEMA.field("digest")),
    )
    join_key = make_unique_column_name(docs, "digest")
    prediction_col = make_unique_column_name(docs, "verdict")
    predictions = checkpoint(
        predictions.select(
            col("digest").alias(join_key),
            struct(*_PREDICTIONS_SCHEMA.names).alias(prediction_col),
        )
    )
    return with_struct_fields(
        lookup_join(docs.withColumn(join_key, _text_digest()), predictions, [join_key]),
        col(prediction_col),
    ).drop(join_key, prediction_col)


def _score_by_joins(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``digest``, ``letterless``, per-language ``bits`` and ``length`` for each distinct text.

    N-grams in the broadcast models are scored map-side. Only the rest are shuffled and joined to the model tables.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models.models)
    order = models.order

    def score_frequent_ngrams(digests: pa.Array, texts: pa.Array) -> Columns:
        ngrams = _NgramBatch(texts, order)
        levels = build_ngram_levels(ngrams.distinct)
        is_frequent = np.any(
            [
                model.discounted[0].get(levels[0].hashes, 0) > 0
                for model in broadcast_models.value
            ],
            axis=0,
        )
        is_frequent = is_frequent[levels[0].from_above]
        bits = np.column_stack(
            [
                ngrams.per_text(model.bits(levels) * is_frequent)
                for model in broadcast_models.value
            ]
        )
        return {
            "digest": digests,
            "letterless": _has_no_letters(texts),
            "length": ngrams.per_text(np.ones(len(is_frequent))),
            "bits": list(bits),
            "rest": ngrams.listed(~is_frequent),
        }

    scores = map_arrow_slices(
        docs.select(_text_digest(), "text"),
        score_frequent_ngrams,
        _PARTIAL_SCORES_SCHEMA,
    ).dropDuplicates(["digest"])
    scores = checkpoint(scores.withColumn("number", monotonically_increasing_id()))
    rare_ngrams = scores.select("number", inline("rest"))
    rare_ngrams = salted_join(
        rare_ngrams, models.tables.bits(rare_ngrams), ["gram"], spread=["number"]
    )
    totals = (
        F.sum(col("count") * col("bits")[language_index])
        for language_index in range(len(models.languages))
    )
    scores = scores.join(
        rare_ngrams.groupBy("number").agg(array(*totals).alias("rest_bits")),
        "number",
        "left",
    )
    bits = coalesce(
        zip_with("bits", "rest_bits", lambda frequent, rare: frequent + rare), "bits"
    )
    return scores.select("digest", "letterless", bits.alias("bits"), "length")


def _text_digest() -> Column:
    return sha2(coalesce("text", lit("")), 256).alias("digest")


def _has_no_letters(texts: pa.Array) -> np.ndarray:
    return np.array(
        [_LETTER.search(text) is None for text in to_python_strings(texts)], bool
    )


def _to_cross_entropies(
    bits: pa.Array, lengths: pa.Array, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert :func:`_score_by_joins` columns to the format returned by :meth:`LanguageModels.cross_entropies`."""
    lengths = lengths.to_numpy()
    return (
        pc.list_flatten(bits).to_numpy().reshape(-1, num_languages)
        / np.maximum(lengths, 1)[:, None],
        lengths,
    )


def _count_ngrams(
    order: int, texts: pa.Array, languages: pa.Array, reserved: pa.Array
) -> Columns:
    ngrams = _NgramBatch(texts, order)
    languages = languages.dictionary_encode()
    language_masks = (
        languages.indices.to_numpy() == np.arange(len(languages.dictionary))[:, None]
    )
    counts = np.array([ngrams.counts(mask) for mask in language_masks])
    holdout_counts = np.array(
        [
            ngrams.counts(mask)
            for mask in language_masks & reserved.to_numpy(zero_copy_only=False)
        ]
    )
    language_ids, ngram_ids = np.nonzero(counts)
    return {
        "lang": languages.dictionary.take(language_ids),
        "gram": ngrams.strings().take(ngram_ids),
        "count": counts[language_ids, ngram_ids],
        "reserved": holdout_counts[language_ids, ngram_ids],
    }


def _rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Rank n-grams by relative frequency within each language; a lower ``rank`` means more frequent."""
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    rank = floor(4 * log2(col("total") / col("count")))
    return lookup_join(counts, totals, ["lang"], spread=["gram"]).select(
        "gram", rank.alias("rank")
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return per-language log posteriors. Logits scale with sqrt(length) because characters are not independent."""
    logits = -sharpness * np.sqrt(lengths)[:, None] * entropies
    return np.minimum(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True), 0)


def _calibrate_models(
    final_models: LanguageModels,
    calibration_models: LanguageModels,
    holdout: DataFrame,
    rejection_rate: float,
) -> LanguageModels:
    """Return ``final_models`` with sharpness and limits tuned by evaluating ``calibration_models`` on ``holdout``."""
    trained_languages = calibration_models.languages
    if not trained_languages:
        return final_models

    def evaluate_batch(
        languages: pa.Array, entropies: np.ndarray, lengths: np.ndarray
    ) -> Columns:
        label_indices = (
            np.arange(len(languages)),
            pc.index_in(languages, pa.array(trained_languages)).to_numpy(),
        )
        losses = [
            -_log_posteriors(entropies, lengths, sharpness)[label_indices]
            for sharpness in _SHARPNESS_GRID
        ]
        return {
            "language": label_indices[1],
            "length_class": np.searchsorted(_LENGTH_CLASS_BOUNDS, lengths),
            "step": np.ceil(entropies[label_indices] * _STEPS_PER_BIT).astype(np.int64),
            # Clip the loss so that a few mislabelled texts cannot flatten all scores.
            "losses": list(np.minimum(np.column_stack(losses), 10)),
        }

    if calibration_models.tables:
        scored = salted_join(
            holdout.select("lang", _text_digest()),
            _score_by_joins(holdout, calibration_models),
            ["digest"],
        )
        scores = scored.select("lang", "bits", "length")
        metrics = map_arrow_slices(
            scores,
            lambda langs, *totals: evaluate_batch(
                langs, *_to_cross_entropies(*totals, len(trained_languages))
            ),
            _CALIBRATION_SCHEMA,
        )
    else:
        broadcast_models = holdout.sparkSession.sparkContext.broadcast(
            calibration_models
        )
        metrics = map_arrow_slices(
            holdout,
            lambda texts, langs: evaluate_batch(
                langs, *broadcast_models.value.cross_entropies(texts)
            ),
            _CALIBRATION_SCHEMA,
        )

    losses = array(
        *(F.sum(col("losses")[i]) for i in range(len(_SHARPNESS_GRID)))
    ).alias("losses")
    bins = metrics.groupBy("language", "length_class", "step").agg(count("*"), losses)
    histograms = defaultdict(list)
    total_losses = np.zeros(len(_SHARPNESS_GRID))
    for language_index, length_class, step, text_counts, bin_losses in sorted(
        bins.collect()
    ):
        histograms[
            final_models.languages.index(calibration_models.languages[language_index]),
            length_class,
        ].append((step, text_counts))
        total_losses += bin_losses

    limits = final_models.limits.copy()
    for key, histogram in histograms.items():
        steps, text_counts = np.array(histogram).T
        quantile_index = np.searchsorted(
            np.cumsum(text_counts), (1 - rejection_rate) * (text_counts.sum() + 1)
        )
        bits = steps / _STEPS_PER_BIT
        limits[key] = (
            bits[quantile_index]
            if quantile_index < len(bits)
            else max(limits[key], bits[-1])
        )
    sharpness = (
        float(_SHARPNESS_GRID[total_losses.round(6).argmin()])
        if histograms
        else final_models.sharpness
    )
    return replace(final_models, limits=limits, sharpness=sharpness)
