"""Quality filtering using count-based rules and each text's divergence from a per-language reference.

Two histograms per text are compared with the reference by Jensen-Shannon distance: one of character classes,
and one of the language's most common words plus a bin for all other words. The first detects lists, all-caps
text and symbol noise; the second detects keyword stuffing and text without function words.

Short texts diverge because of sampling noise, so the distance threshold increases as a text gets shorter.
A histogram check is skipped if the text or language has too little data.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from tallywatch.llm.arrays import (
    build_interval_mask,
    factorize,
    offsets_to_parent_indices,
    sums,
)
from tallywatch.llm.columns import with_struct_fields
from tallywatch.llm.tasks import Columns, make_struct_udf, map_arrow_slices
from tallywatch.llm.words import (
    NON_SPACE,
    WHOLE_LINE,
    TokenizedTexts,
    to_code_points,
    to_python_strings,
    to_utf8_bytes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "control",
)

_REPEAT_WINDOW = 3
_SHARE_STEPS = 500
_WORDS_HISTOGRAM = "words"
# Keyed by Unicode general category, or by its first letter as a fallback.
_CLASS_BY_UNICODE_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_BIN_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "histogram": pa.string(),
        "bin": pa.string(),
        "count": pa.int64(),
    }
)
_QUALITY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            pa.int64(),
        ),
        **dict.fromkeys(["base_failed", "kept"], pa.bool_()),
        **dict.fromkeys(["char_distance", "word_distance"], pa.float64()),
    }
)


@dataclass(frozen=True)
class Tolerance:
    """A histogram's maximum distance from its reference, and the minimum sample size for the check to apply.

    ``run_length`` observations count as one independent sample, since e.g. characters within a word are correlated.
    """

    distance: float
    min_observations: int
    run_length: int = 1

    def allows(self, distances: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        """Return a mask of the histograms that are within tolerance or have too few observations to check.

        Sampling noise adds about ``(bins - 1) / (8 n ln 2)`` to a squared distance; the threshold allows twice that.
        """
        n_observations = histograms.sum(axis=1)
        noise_margin = (
            (histograms.shape[1] - 1)
            * self.run_length
            / (4 * np.log(2) * np.maximum(n_observations, 1))
        )
        return (n_observations < self.min_observations) | (
            distances**2 <= self.distance**2 + noise_margin
        )


@dataclass(frozen=True)
class LanguageReference:
    """A language's median character class shares, and its counts of ``common_words`` followed by all other words."""

    class_shares: np.ndarray
    common_words: Sequence[str]
    word_counts: np.ndarray


def jensen_shannon(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of counts and the reference counts."""
    observed_probs = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    reference_probs = reference / reference.sum()

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((observed_probs + reference_probs) / 2)
            - (entropy(observed_probs) + entropy(reference_probs)) / 2,
            0,
            1,
        )
    )


def build_language_references(
    docs: DataFrame, common_words: int = 20, min_words: int = 2_000
) -> dict[str | None, LanguageReference]:
    """Build a reference for each ``lang`` from all of its texts that pass the base rules.

    Character class shares are medians across texts, so that low-quality documents do not skew the reference.
    Languages with fewer than ``min_words`` words are skipped. Texts with a null ``lang`` form a reference only if no
    language has one. Duplicate rows are counted each time, and word frequency ties are broken alphabetically.
    """
    counts_df = map_arrow_slices(
        docs.select("text", "lang"), _count_bins, _BIN_COUNTS_SCHEMA
    )
    counts_df = counts_df.groupBy("lang", "histogram", "bin").agg(
        F.sum("count").alias("count")
    )
    # Spark applies the rank limit per partition before the shuffle. Each share bin is ranked alone, so none is dropped.
    rank_window = Window.partitionBy(
        "lang", "histogram", when(col("histogram") != _WORDS_HISTOGRAM, col("bin"))
    )
    rank = row_number().over(rank_window.orderBy(desc("count"), "bin"))
    top_bins_df = counts_df.withColumn("rank", rank).where(
        col("rank") <= common_words + 1
    )
    bin_counts: dict[tuple[str | None, str], dict[str | None, int]] = defaultdict(dict)
    for row in sorted(top_bins_df.collect(), key=lambda row: row["rank"]):
        bin_counts[row["lang"], row["histogram"]][row["bin"]] = row["count"]

    references = {}
    for language in sorted({language for language, _ in bin_counts}, key=str):
        top_word_counts = bin_counts[language, _WORDS_HISTOGRAM]
        if (total_words := top_word_counts.pop(None, 0)) >= max(min_words, 1):
            references[language] = LanguageReference(
                np.array(
                    [
                        _median_share(bin_counts[language, class_name])
                        for class_name in CHARACTER_CLASSES
                    ]
                ),
                list(top_word_counts),
                np.array(
                    [
                        *top_word_counts.values(),
                        total_words - sum(top_word_counts.values()),
                    ]
                ),
            )
    return {
        language: reference
        for language, reference in references.items()
        if language is not None
    } or references


def evaluate_quality(
    docs: DataFrame,
    references: Mapping[str | None, LanguageReference],
    char_tolerance: Tolerance = Tolerance(
        distance=0.15, min_observations=200, run_length=4
    ),
    word_tolerance: Tolerance = Tolerance(distance=0.25, min_observations=MIN_WORDS),
) -> DataFrame:
    """Add the count metrics, both distances and the ``kept`` flag to each row, without a shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated
    trigrams). ``base_failed`` marks texts with fewer than 50 words or more than half of their words repeated; these
    are always rejected. Other texts are kept if ``char_distance`` and ``word_distance`` are within tolerance.

    A text whose ``lang`` is null or has no reference is compared with the nearest reference. If there are no
    references, only the base rules apply and the distances are null. Null or empty texts get zero counts and null
    distances, and are rejected. Long texts are not truncated. Rows are evaluated independently, and empty input
    produces empty output.
    """
    broadcast_references = docs.sparkSession.sparkContext.broadcast(dict(references))

    def evaluate_batch(texts: pa.Array, languages: pa.Array) -> Columns:
        metrics = _compute_base_metrics(texts)
        distances, within_tolerance = _compute_divergence(
            texts,
            languages.to_pylist(),
            broadcast_references.value,
            (char_tolerance, word_tolerance),
        )
        null_mask = np.isinf(distances[0]) | (metrics["n_words"] == 0)
        return {
            **metrics,
            "kept": within_tolerance & ~metrics["base_failed"],
            "char_distance": pa.array(distances[0], mask=null_mask),
            "word_distance": pa.array(distances[1], mask=null_mask),
        }

    return with_struct_fields(
        docs,
        make_struct_udf(docs.sparkSession, evaluate_batch, _QUALITY_SCHEMA)(
            "text", "lang"
        ),
    )


def _compute_repetition_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    starts = words.window_starts(_REPEAT_WINDOW)
    ngram_ids, _ = factorize(
        words.owners[starts] << 32 | words.window_codes(starts, _REPEAT_WINDOW)
    )
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    n_repeat_words = sums(
        build_interval_mask(starts, starts + _REPEAT_WINDOW, len(words.codes)),
        words.offsets,
    )
    base_failed = (words.counts < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
    }


def _compute_base_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes, offsets = to_utf8_bytes(texts)
    lines = TokenizedTexts.of(texts, WHOLE_LINE)
    line_bytes, line_offsets = to_utf8_bytes(lines.vocabulary)
    has_word = sums(NON_SPACE[line_bytes], line_offsets) > 0
    doc_indices, line_codes, line_counts = lines.frequencies()
    is_char_start = text_bytes & 0xC0 != 0x80
    return {
        **_compute_repetition_metrics(texts),
        "word_chars": sums(NON_SPACE[text_bytes] & is_char_start, offsets),
        "n_symbols": sums(np.isin(np.arange(256), list(SYMBOLS))[text_bytes], offsets),
        "n_dup_lines": np.bincount(
            doc_indices, (line_counts - 1) * has_word[line_codes], len(texts)
        ).astype(np.int64),
    }


def _classify_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))
    if chr(code_point).isspace():
        return CHARACTER_CLASSES.index("space")
    if code_point < 128 and code_point in SYMBOLS:
        return CHARACTER_CLASSES.index("symbol")
    return CHARACTER_CLASSES.index(
        _CLASS_BY_UNICODE_CATEGORY.get(category)
        or _CLASS_BY_UNICODE_CATEGORY.get(category[0], "control")
    )


def _build_histograms(
    doc_indices: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        doc_indices * shape[1] + bins, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _build_class_histograms(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(to_python_strings(texts))
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_code_point(code_point) for code_point in distinct_code_points.tolist()
    ]
    return _build_histograms(
        offsets_to_parent_indices(offsets),
        class_lookup.astype(np.uint8)[code_points],
        (len(texts), len(CHARACTER_CLASSES)),
    )


def _median_share(doc_counts_by_bin: Mapping[str, int]) -> float:
    share_bins, doc_counts = np.array(
        sorted(
            (int(share_bin), count) for share_bin, count in doc_counts_by_bin.items()
        )
    ).T
    return (
        share_bins[np.searchsorted(np.cumsum(doc_counts), doc_counts.sum() / 2)]
        / _SHARE_STEPS
    )


def _count_bins(texts: pa.Array, languages: pa.Array) -> Columns:
    """Per language, count word occurrences (total in the null bin) and texts by their share of each character class."""
    base_passed = ~_compute_repetition_metrics(texts)["base_failed"]
    texts = texts.filter(base_passed)
    languages = languages.filter(base_passed).dictionary_encode(null_encoding="encode")
    words = TokenizedTexts.terms(texts)
    class_histograms = _build_class_histograms(texts)
    share_bins = np.rint(
        class_histograms * _SHARE_STEPS / class_histograms.sum(axis=1, keepdims=True)
    ).astype(np.int64)
    share_labels = pa.array(range(_SHARE_STEPS + 1)).cast(pa.string())
    word_labels = pa.concat_arrays(
        [pa.array([None], pa.string()), words.vocabulary.cast(pa.string())]
    )
    tables = [_BIN_COUNTS_SCHEMA.empty_table()]

    def append_histogram(
        language: pa.Scalar,
        histogram_name: str,
        bin_labels: pa.Array,
        counts: np.ndarray,
    ) -> None:
        nonzero_bins = np.flatnonzero(counts)
        key_columns = pa.repeat(language, len(nonzero_bins)), pa.repeat(
            histogram_name, len(nonzero_bins)
        )
        tables.append(
            pa.table(
                [*key_columns, bin_labels.take(nonzero_bins), counts[nonzero_bins]],
                schema=_BIN_COUNTS_SCHEMA,
            )
        )

    for language_index, language in enumerate(languages.dictionary):
        language_mask = languages.indices.to_numpy() == language_index
        word_counts = np.bincount(words.codes[language_mask[words.owners]])
        append_histogram(
            language,
            _WORDS_HISTOGRAM,
            word_labels,
            np.append(word_counts.sum(), word_counts),
        )
        for class_name, class_bins in zip(
            CHARACTER_CLASSES, share_bins[language_mask].T
        ):
            append_histogram(
                language, class_name, share_labels, np.bincount(class_bins)
            )
    table = pa.concat_tables(tables)
    return {name: table[name].combine_chunks() for name in table.column_names}


def _compute_divergence(
    texts: pa.Array,
    languages: Sequence[str | None],
    references: Mapping[str | None, LanguageReference],
    tolerances: tuple[Tolerance, Tolerance],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's character and word distances, and whether both are within tolerance.

    Uses the reference for the text's language, falling back to the nearest reference.
    """
    words = TokenizedTexts.terms(texts)
    class_histograms = _build_class_histograms(texts)
    best_distances = np.full((2, len(texts)), np.inf)
    within_tolerance = np.ones(len(texts), bool)
    for language, reference in references.items():
        is_applicable = np.array(
            [
                doc_language == language or doc_language not in references
                for doc_language in languages
            ],
            bool,
        )
        if not is_applicable.any():
            continue
        other_bin = len(reference.common_words)
        word_bins = pc.index_in(
            words.vocabulary, pa.array(reference.common_words, pa.large_string())
        ).fill_null(other_bin)
        histograms = class_histograms, _build_histograms(
            words.owners, word_bins.to_numpy()[words.codes], (len(texts), other_bin + 1)
        )
        distances = np.array(
            list(
                map(
                    jensen_shannon,
                    histograms,
                    (reference.class_shares, reference.word_counts),
                )
            )
        )
        is_closer = is_applicable & (distances.sum(axis=0) < best_distances.sum(axis=0))
        best_distances[:, is_closer] = distances[:, is_closer]
        within_tolerance[is_closer] = np.all(
            list(map(Tolerance.allows, tolerances, distances, histograms)), axis=0
        )[is_closer]
    return best_distances, within_tolerance
