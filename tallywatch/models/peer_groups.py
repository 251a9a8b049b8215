"""Peer groups: k-means clusters of accounts by size, activity and volatility."""

from __future__ import annotations

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, stddev_pop, struct

from tallywatch.functions.amounts import mean_from_sum
from tallywatch.operators.detection import population_variance, dispersion_aggregates
from tallywatch.operators.ledger import Ledger
from tallywatch.session import checkpoint

log = logging.getLogger(__name__)

# K-means initialization is seeded per partition. Deriving the partition count from the number of accounts,
# rather than the size of the cluster or the input files, keeps the groups reproducible.
_ACCOUNTS_PER_TASK = 500_000
_MIN_TASKS = 4
# Features are rounded because the low-order bits of floating-point sums vary between runs.
_ROUNDING_DIGITS = 9


def assign_peer_groups(
    transactions: Ledger,
    groups: int = 8,
    seed: int = 42,
    tolerance: float = 0.02,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each account's transaction count, mean, coefficient of variation and assigned ``peer_group``.

    K-means converges when no centroid moves by more than ``tolerance`` standard deviations. A warning is logged
    if it reaches ``max_iterations``.
    """
    accounts_df = checkpoint(
        transactions.totals(**dispersion_aggregates()).select(
            "accountid",
            "count_transactions",
            mean_from_sum().alias("avg_amount"),
            (sqrt(population_variance()) / mean_from_sum()).alias("variation"),
        )
    )
    raw_features = [col("variation"), F.log("avg_amount"), F.log("count_transactions")]
    num_accounts, *feature_stats = accounts_df.agg(
        count("*"),
        *(
            struct(avg(feature), F.round(stddev_pop(feature), _ROUNDING_DIGITS))
            for feature in raw_features
        ),
    ).first()
    scaled_features = [
        F.round((feature - mean) / stddev, _ROUNDING_DIGITS)
        for feature, (mean, stddev) in zip(raw_features, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return accounts_df.withColumn("peer_group", lit(0))

    features_df = accounts_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    num_partitions = max(_MIN_TASKS, math.ceil(num_accounts / _ACCOUNTS_PER_TASK))
    partitioned_df = features_df.repartition(
        num_partitions, "accountid"
    ).sortWithinPartitions("accountid")
    k_means = KMeans(
        k=groups,
        seed=seed,
        maxIter=max_iterations,
        tol=tolerance,
        predictionCol="peer_group",
    )
    model = k_means.fit(partitioned_df)
    if model.summary.numIter >= max_iterations:
        log.warning(
            "the peer groups reached the limit of %d iterations and may not have settled",
            max_iterations,
        )
    return model.transform(features_df).drop("features")
