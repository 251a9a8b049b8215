"""Sketch-based approximate queries, and ML models that complement rule-based detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.models.expected_amount import predict_expected_amounts
from tallywatch.models.isolation_forest import score_transactions
from tallywatch.models.peer_groups import assign_peer_groups
from tallywatch.models.triage import rank_for_review
from tallywatch.operators import sketches
from tallywatch.queries import example
from tallywatch.queries.example import RUN, THRESHOLD
from tallywatch.sources.dataset import Dataset
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable

# The two supervised models train on the data before these cutoffs and score the rest.
TRIAGED_SINCE = datetime(2024, 2, 15)
PREDICTED_SINCE = datetime(2024, 2, 1)


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall load profiles from stored, mergeable summaries without rescanning the ledger."""
    summaries = sketches.build_monthly_summaries(example.transactions(spark, data_dir))
    summary_table = BatchTable(Folder.scratch(spark), summaries.schema)
    summary_table.append(summaries, RUN.label)
    return sketches.build_profile_from_summaries(summary_table.read())


def approx_account_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's p50, p90 and p99 amounts, for use as limits alongside its mean."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_account_quantiles(
        example.transactions(spark, data_dir), quantiles
    )


def approx_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly deviation quantiles, to check for drift relative to a fixed threshold."""
    return sketches.estimate_deviation_quantiles(
        example.load_flagged_transactions(spark, data_dir), [500, 750, 900, 980, 999]
    )


def approx_frequent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that each make up at least 0.5% of history rows and may need their own threshold."""
    return sketches.find_frequent_accounts(
        Dataset(spark, data_dir)["anomaly_history"], 5
    )


APPROX_FREQUENT_ACCOUNTS_SQL = """
SELECT accountid, count(*) AS stored_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM anomaly_history GROUP BY accountid QUALIFY stored_rows * 200 >= total_rows"""


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with an isolation forest and flag the most anomalous 2% as outliers."""
    return score_transactions(
        example.load_flagged_transactions(spark, data_dir),
        trees=100,
        seed=42,
        contamination=0.02,
    )


def account_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight peer groups by size, activity and volatility, to tune thresholds per group."""
    return assign_peer_groups(example.transactions(spark, data_dir), groups=8)


def review_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recently stored anomaly is a real error, training on earlier verdicts."""
    dataset = Dataset(spark, data_dir)
    return rank_for_review(
        dataset["anomaly_history"], dataset["anomaly_reviews"], TRIAGED_SINCE
    )


def expected_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent transactions against account- and calendar-based predictions, to avoid flagging month-end peaks."""
    return predict_expected_amounts(
        example.transactions(spark, data_dir), PREDICTED_SINCE, THRESHOLD
    )
