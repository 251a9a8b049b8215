"""Isolation forest (Liu, Ting and Zhou, 2008) on transaction amount and its ratio to the account mean.

Trees are fitted without subsampling. Spark bins transactions on a fixed logarithmic grid and the trees split
between bins, so node ranges and leaf counts reflect the whole ledger. The amount data types limit the grid to
under a million bins, of which a ledger typically populates a few thousand. The trees are fitted on this
histogram, and the bin scores are broadcast-joined back to avoid shuffling the transactions.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, log

from tallywatch.operators.ledger import POSTING_KEY
from tallywatch.session import checkpoint


def average_path_length(sample_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits to isolate one of n points: 2 * (harmonic(n) - 1)."""
    harmonic = (
        np.log(sample_sizes)
        + np.euler_gamma
        + 0.5 / sample_sizes
        - 1 / (12.0 * sample_sizes * sample_sizes)
    )
    return np.where(sample_sizes > 1, 2 * (harmonic - 1), 0)


def compute_path_lengths(
    points: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit one tree on distinct ``points`` weighted by ``counts`` and return each point's path length.

    All nodes at a given depth are split at once. A node is a leaf if it has one point or is at the maximum depth.
    """
    max_depth = math.ceil(math.log2(counts.sum()))
    path_lengths = np.zeros(len(points))
    # Indices of points not yet in a leaf, stored contiguously by node, and each node's start offset.
    active = np.arange(len(points))
    node_starts = np.zeros(1, int)
    for depth in range(max_depth + 1):
        node_sizes = np.diff(node_starts, append=len(active))
        path_lengths[active] = np.repeat(
            depth + average_path_length(np.add.reduceat(counts[active], node_starts)),
            node_sizes,
        )
        active = active[np.repeat(node_sizes > 1, node_sizes)]
        node_sizes = node_sizes[node_sizes > 1]
        node_starts = np.cumsum(node_sizes) - node_sizes
        node_ids = np.arange(len(node_sizes))
        active_points = points.take(active, axis=0)
        node_min = np.minimum.reduceat(active_points, node_starts)
        node_max = np.maximum.reduceat(active_points, node_starts)
        split_axes = np.argmax(
            (node_min < node_max) + rng.random(node_min.shape), axis=1
        )
        split_values = rng.uniform(
            node_min[node_ids, split_axes], node_max[node_ids, split_axes]
        )
        is_right = active_points[
            np.arange(len(active)), np.repeat(split_axes, node_sizes)
        ] > np.repeat(split_values, node_sizes)
        child_ids = np.repeat(2 * node_ids, node_sizes) + is_right
        sort_order = np.argsort(is_right, kind="stable")
        active = active[sort_order]
        node_starts = np.flatnonzero(np.diff(child_ids[sort_order], prepend=-1))
    return path_lengths


def compute_anomaly_scores(
    points: np.ndarray, counts: np.ndarray, trees: int, seed: int
) -> np.ndarray:
    """Return each point's anomaly score in (0, 1]; higher means more anomalous."""
    if len(points) < 2:
        return np.full(len(points), 0.5)
    rng = np.random.default_rng(seed)
    mean_path_lengths = (
        sum(compute_path_lengths(points, counts, rng) for _ in range(trees)) / trees
    )
    return np.exp2(-mean_path_lengths / average_path_length(counts.sum()))


def score_transactions(
    scored_df: DataFrame,
    trees: int = 100,
    seed: int = 42,
    contamination: float = 0.02,
    bin_width: float = 1 / 16,
) -> DataFrame:
    """Score all transactions and flag the top ``contamination`` fraction as outliers, including ties.

    ``bin_width`` is on the natural log scale: by default, values within about 6% of each other may share a score.
    """
    amount = col("amount").cast("double")
    features_df = checkpoint(
        scored_df.select(*POSTING_KEY, (amount / col("avg_amount")).alias("ratio"))
    )
    bin_columns = {
        "ratio_step": floor(log("ratio") / bin_width),
        "amount_step": floor(log(amount) / bin_width),
    }
    features_df = features_df.withColumns(bin_columns)
    histogram = (
        features_df.groupBy(*bin_columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in bin_columns])
    )
    ratio_bins, amount_bins, counts = (
        column.to_numpy() for column in histogram.columns
    )
    points = np.column_stack([np.exp(ratio_bins * bin_width), amount_bins * bin_width])
    scores = compute_anomaly_scores(points, counts, trees, seed)

    sort_order = np.argsort(-scores)
    preceding_counts = np.cumsum(counts[sort_order]) - counts[sort_order]
    outlier_scores = scores[sort_order][
        preceding_counts < math.ceil(int(counts.sum()) * Fraction(str(contamination)))
    ]
    predictions = {
        "score": scores,
        "is_outlier": scores >= outlier_scores.min(initial=np.inf),
    }
    bin_scores_df = features_df.sparkSession.createDataFrame(
        pa.table({name: histogram[name] for name in bin_columns} | predictions)
    )
    return features_df.join(broadcast(bin_scores_df), list(bin_columns)).drop(
        *bin_columns
    )
