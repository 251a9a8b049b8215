"""Per-language Kneser-Ney models stored as Spark tables, for models that are too large to broadcast.

The weights match :class:`~tallywatch.llm.kneser_ney.CharacterModel`, but n-grams are stored as strings. Each order
is joined only to the adjacent order, which limits skew: rows per join key are bounded by the alphabet size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    left,
    lit,
    log2,
    posexplode,
    right,
    transform,
    when,
)

from tallywatch.llm.kneser_ney import (
    ALPHABET_SIZE,
    DEFAULT_DISCOUNT,
    CharacterModel,
    HashArray,
    hash_rows,
)
from tallywatch.llm.words import to_code_points
from tallywatch.session import checkpoint


@dataclass(frozen=True)
class ModelTables:
    """Models for the alphabetically sorted ``languages``, with distinct character counts in ``alphabet_sizes``.

    Both tables map a ``gram`` of any order to per-language ``weights``, null where a language lacks it.
    ``discounted`` holds discounted n-gram probabilities, and ``backoff`` holds context backoff weights.
    """

    languages: Sequence[str]
    alphabet_sizes: Sequence[int]
    order: int
    discounted: DataFrame
    backoff: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, order: int) -> ModelTables:
        """Fit the models from a positive ``count`` per ``lang`` and highest-order ``gram``."""
        levels = [counts.select("lang", "gram", "count")]
        while len(levels) < order:
            levels.append(
                levels[-1].groupBy("lang", _ngram_suffix().alias("gram")).count()
            )
        ngrams = checkpoint(
            reduce(DataFrame.union, levels).withColumn("order", F.length("gram"))
        )
        alphabet_rows = sorted(
            ngrams.where(col("order") == 1).groupBy("lang").count().collect()
        )
        languages = [language for language, _ in alphabet_rows]
        alphabet_sizes = [size for _, size in alphabet_rows]

        n1, n2 = (count_if(col("count") == frequency) for frequency in (1, 2))
        discount = when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(
            DEFAULT_DISCOUNT
        )
        discounts = ngrams.groupBy("lang", "order").agg(discount.alias("discount"))
        ngrams = ngrams.join(broadcast(discounts), ["lang", "order"]).withColumn(
            "context", _ngram_context()
        )

        lang_weights = (
            F.max(when(col("lang") == language, col("weight").cast("float")))
            for language in languages
        )
        weights = array(*lang_weights).cast("array<float>").alias("weights")
        context_total = F.sum("count").over(Window.partitionBy("context", "lang"))
        discounted = ngrams.repartition("context").withColumn(
            "weight", (col("count") - col("discount")) / context_total
        )
        discounted = discounted.groupBy("context", "gram").agg(weights).drop("context")
        backoff_weight = (F.max("discount") * count("*") / F.sum("count")).alias(
            "weight"
        )
        backoff = (
            ngrams.groupBy("lang", col("context").alias("gram"))
            .agg(backoff_weight)
            .groupBy("gram")
            .agg(weights)
        )
        return cls(
            languages,
            alphabet_sizes,
            order,
            checkpoint(discounted),
            checkpoint(backoff),
        )

    def bits(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct ``gram``, including unseen ones, with its per-language surprisal as ``bits``."""
        probs_df = self._probabilities(
            checkpoint(ngrams.select("gram").distinct()), self.order
        )
        return probs_df.select(
            "gram", transform("probabilities", lambda prob: -log2(prob)).alias("bits")
        )

    def _probabilities(self, ngrams: DataFrame, order: int) -> DataFrame:
        discounted = self.discounted.where(F.length("gram") == order).toDF(
            "gram", "discounted"
        )
        backoff = self.backoff.where(F.length("gram") == order - 1).toDF(
            "context", "backoff"
        )
        joined_df = (
            ngrams.join(discounted, "gram", "left")
            .withColumn("context", _ngram_context())
            .join(backoff, "context", "left")
        )
        if order == 1:
            joined_df = joined_df.withColumn(
                "lower", array_repeat(lit(1 / ALPHABET_SIZE), len(self.languages))
            )
        else:
            suffix_probs_df = self._probabilities(
                ngrams.select(_ngram_suffix().alias("gram")).distinct(), order - 1
            )
            joined_df = joined_df.withColumn("ending", _ngram_suffix()).join(
                suffix_probs_df.toDF("ending", "lower"), "ending"
            )
        interpolated = (
            coalesce(col("discounted")[lang_idx], lit(0.0))
            + coalesce(col("backoff")[lang_idx], lit(1.0)) * col("lower")[lang_idx]
            for lang_idx in range(len(self.languages))
        )
        return joined_df.select("gram", array(*interpolated).alias("probabilities"))

    def excerpts(
        self, ranked_ngrams: DataFrame, max_weights: int
    ) -> list[CharacterModel]:
        """Build a pruned model per language for the lowest-``rank`` n-grams, with at most ``max_weights`` in total.

        If any pruned model contains a highest-order n-gram, all of them score it as the full tables do. Use
        :meth:`bits` for other n-grams. ``rank`` must have low cardinality, and no rank is partially included.
        """
        suffixes = explode(
            array(*(right("gram", lit(order + 1)) for order in range(self.order)))
        )
        min_rank = F.min("rank").alias("rank")
        candidates_df = _take_ranks_within_limit(ranked_ngrams, lit(1), max_weights)
        ngrams = checkpoint(
            candidates_df.select(suffixes.alias("gram"), "rank")
            .groupBy("gram")
            .agg(min_rank)
        )
        contexts = ngrams.groupBy(_ngram_context().alias("gram")).agg(min_rank)
        discounted = self.discounted.join(ngrams, "gram").withColumn(
            "is_context", lit(False)
        )
        weights_df = checkpoint(
            discounted.union(
                self.backoff.join(contexts, "gram").withColumn("is_context", lit(True))
            )
        )
        weights_df = _take_ranks_within_limit(
            weights_df, F.size(array_compact("weights")), max_weights
        )
        weights_df = weights_df.select(
            "gram", "is_context", posexplode("weights").alias("lang", "weight")
        )
        weights = weights_df.dropna().toArrow()
        return [
            _build_model(weights.filter(pc.field("lang") == lang_idx), self.order)
            for lang_idx in range(len(self.languages))
        ]


def _ngram_context() -> Column:
    return left("gram", F.length("gram") - 1)


def _ngram_suffix() -> Column:
    return right("gram", F.length("gram") - 1)


def _take_ranks_within_limit(df: DataFrame, row_size: Column, limit: int) -> DataFrame:
    """Keep whole ranks in ascending order while the cumulative ``row_size`` stays within ``limit``."""
    remaining = limit
    for rank, rank_size in sorted(df.groupBy("rank").agg(F.sum(row_size)).collect()):
        remaining -= rank_size
        if remaining < 0:
            return df.where(col("rank") < rank)
    return df


def _build_model(weights: pa.Table, order: int) -> CharacterModel:
    def build_hash_array(is_context: bool, length: int) -> HashArray:
        level_weights = weights.filter(
            (pc.field("is_context") == is_context)
            & (pc.utf8_length(pc.field("gram")) == length)
        )
        hashes = hash_rows(
            to_code_points(level_weights["gram"].to_pylist())[0].reshape(
                len(level_weights), length
            )
        )
        sort_indices = np.argsort(hashes)
        return HashArray(
            hashes[sort_indices], level_weights["weight"].to_numpy()[sort_indices]
        )

    lengths = range(order, 0, -1)
    discounted = [build_hash_array(False, length) for length in lengths]
    return CharacterModel(
        discounted, [build_hash_array(True, length - 1) for length in lengths]
    )
