"""Rule-based anomaly detection: flag transactions that are at least a given percentage above their account mean.

The mean covers all the account's transactions in the window, including the one being scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, var_pop, when

from tallywatch.config import Run
from tallywatch.functions.amounts import mean_from_sum, percent_deviation
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.ledger import TRANSACTION_COLUMNS, Ledger
from tallywatch.schemas import ANOMALIES_SCHEMA

STATISTICS_COLUMNS = (
    "avg_amount",
    "std_amount",
    "min_amount",
    "max_amount",
    "count_transactions",
)

# Tolerance that stops the pre-filter from dropping qualifying rows because of floating-point rounding.
_ROUNDING_MARGIN = 1e-9


def dispersion_aggregates() -> dict[str, Column]:
    """Return the aggregates that :func:`finalize_statistics` needs in addition to count and sum."""
    return {
        "variance": var_pop("amount"),
        "min_amount": F.min("amount"),
        "max_amount": F.max("amount"),
    }


def population_variance() -> Column:
    """Return the ``variance`` from :func:`dispersion_aggregates`, or exactly zero if all amounts are equal."""
    return when(col("min_amount") == col("max_amount"), 0.0).otherwise(col("variance"))


def finalize_statistics(totals_df: DataFrame) -> DataFrame:
    """Add the mean and the sample standard deviation, which is null for a single transaction."""
    count = col("count_transactions")
    stddev = sqrt(try_divide(population_variance() * count, count - 1))
    return totals_df.withColumns({"avg_amount": mean_from_sum(), "std_amount": stddev})


def compute_account_statistics(transactions: Ledger) -> DataFrame:
    """Compute each account's baseline: mean, standard deviation, minimum, maximum and count."""
    totals_df = transactions.baseline_totals(**dispersion_aggregates())
    return finalize_statistics(totals_df).select("accountid", *STATISTICS_COLUMNS)


def with_deviation(df: DataFrame) -> DataFrame:
    """Add ``pct_diff_from_avg``, the percentage by which ``amount`` exceeds ``avg_amount``."""
    return df.withColumn("pct_diff_from_avg", percent_deviation("amount", "avg_amount"))


def meets_threshold(threshold: float | Column) -> Column:
    """Return the anomaly predicate: an inclusive, one-sided comparison of the unrounded deviation."""
    return col("pct_diff_from_avg") >= threshold


def may_meet_threshold(threshold: float, min_mean: Column) -> Column:
    """Return a conservative pre-filter that keeps every row meeting ``threshold`` for a mean of ``min_mean`` or more."""
    return percent_deviation("amount", min_mean * (1 - _ROUNDING_MARGIN)) >= threshold


def _score_against_baselines(df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    baseline_columns = [name for name in baselines_df.columns if name != "accountid"]
    return with_deviation(df.select(*TRANSACTION_COLUMNS, *baseline_columns))


def score(transactions: Ledger, baselines_df: DataFrame | None = None) -> DataFrame:
    """Join each transaction to its account baseline and add its deviation from the mean.

    ``baselines_df`` must have one row per account and at least the columns returned by :meth:`Ledger.means`.
    """
    baselines_df = transactions.means() if baselines_df is None else baselines_df
    return _score_against_baselines(transactions.rows(baselines_df), baselines_df)


def flag_anomalies(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add ``is_anomaly`` to scored transactions."""
    return scored_df.withColumn("is_anomaly", meets_threshold(threshold))


def _score_anomalies(
    transactions: Ledger, threshold: float, baselines_df: DataFrame
) -> DataFrame:
    """Return the rows of :func:`score` that meet the threshold, applying the filter as early as possible."""
    is_anomaly = percent_deviation("amount", "avg_amount") >= threshold
    return _score_against_baselines(
        transactions.rows_meeting(is_anomaly, baselines_df), baselines_df
    )


def find_anomalies(
    transactions: Ledger, threshold: float, baselines_df: DataFrame | None = None
) -> DataFrame:
    """Return the transactions that meet the threshold, with their account mean and deviation."""
    baselines_df = transactions.means() if baselines_df is None else baselines_df
    return _score_anomalies(transactions, threshold, baselines_df).select(
        *ANOMALIES_SCHEMA.names
    )


def with_run_metadata(anomalies_df: DataFrame, run: Run, threshold: float) -> DataFrame:
    """Add the detection run's timestamp, threshold and company to each anomaly."""
    return anomalies_df.withColumns(
        {
            "detection_date": timestamp_literal(run.as_of),
            "threshold_used": lit(float(threshold)),
            "company": lit(run.company),
        }
    )


def detect(ledger: Ledger, run: Run, threshold: float) -> DataFrame:
    """Return a run's anomalous transactions with their account statistics and run metadata."""
    transactions = ledger.transactions(run.since)
    anomalies_df = _score_anomalies(
        transactions, threshold, compute_account_statistics(transactions)
    )
    return with_run_metadata(flag_anomalies(anomalies_df, threshold), run, threshold)
