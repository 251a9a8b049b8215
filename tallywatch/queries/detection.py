"""Queries for daily anomaly detection: transactions, baselines, anomalies and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import detection, summaries
from tallywatch.operators.ledger import TRANSACTION_COLUMNS
from tallywatch.queries import example
from tallywatch.queries.example import (
    LISTING_ORDER_SQL,
    MEAN_SQL,
    RUN,
    STAMPS_SQL,
    THRESHOLD,
    TRANSACTION_SQL,
    WITH_LEDGER,
)
from tallywatch.session import checkpoint
from tallywatch.sources.exports import write_listing
from tallywatch.sources.folder import Folder


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detection input: net debits from the last 365 days, with their account names."""
    return example.transactions(spark, data_dir).rows().select(*TRANSACTION_COLUMNS)


LOAD_TRANSACTIONS_SQL = f"{WITH_LEDGER} SELECT {TRANSACTION_SQL} FROM transactions"


def ordered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the transactions as a numbered audit listing, sorted by account and time."""
    return write_listing(
        example.transactions(spark, data_dir).rows(), Folder.scratch(spark) / "listing"
    )


ORDERED_TRANSACTIONS_SQL = f"""{WITH_LEDGER}
SELECT row_number() OVER (ORDER BY {LISTING_ORDER_SQL}) AS row_no, {TRANSACTION_SQL} FROM transactions"""


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, account count and date range of a run's input."""
    return summaries.load_profile(example.transactions(spark, data_dir))


LOAD_PROFILE_SQL = f"""{WITH_LEDGER}
SELECT count(*) AS transactions, count(DISTINCT accountid) AS accounts,
       min(dtmdate)::DATE AS first_date, max(dtmdate)::DATE AS last_date
FROM transactions"""


def account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's baseline: mean, standard deviation, minimum, maximum and count."""
    return detection.compute_account_statistics(example.transactions(spark, data_dir))


ACCOUNT_STATS_SQL = f"{WITH_LEDGER} SELECT * FROM statistics"


def account_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction, flagged or not, scored against its account's baseline."""
    transactions = example.transactions(spark, data_dir)
    return detection.flag_anomalies(
        detection.score(
            transactions, detection.compute_account_statistics(transactions)
        ),
        THRESHOLD,
    )


ACCOUNT_BASELINE_SQL = f"""{WITH_LEDGER}
SELECT {TRANSACTION_SQL}, statistics.* EXCLUDE (accountid), pct_diff_from_avg,
       pct_diff_from_avg >= {THRESHOLD} AS is_anomaly
FROM scored JOIN statistics USING (accountid)"""


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions at least 50% above their account's mean, with account statistics and run metadata."""
    return detection.detect(example.ledger(spark, data_dir), RUN, THRESHOLD)


DETECT_ANOMALIES_SQL = (
    f"SELECT *, {STAMPS_SQL} FROM ({ACCOUNT_BASELINE_SQL}) WHERE is_anomaly"
)


def anomaly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a run's summary metrics: anomaly count, rate, total amount and mean deviation."""
    return summaries.compute_anomaly_totals(
        example.load_flagged_transactions(spark, data_dir)
    )


ANOMALY_TOTALS_SQL = f"""{WITH_LEDGER}, loaded AS (SELECT count(*) AS n FROM transactions)
SELECT (FROM loaded) AS transactions, count(*) AS anomalies,
       count(*) / nullif((FROM loaded), 0) * 100 AS rate_pct,
       coalesce(sum(amount), 0)::DECIMAL(29,2) AS total_amount, avg(pct_diff_from_avg) AS mean_pct_diff
FROM anomalies"""


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a run's anomalies by account number and name."""
    return summaries.summarize_by_account(example.anomalies(spark, data_dir))


ACCOUNT_SUMMARY_SQL = f"""{WITH_LEDGER}
SELECT accountnumber, account, count(*) AS anomalies, sum(amount)::DECIMAL(29,2) AS total_amount,
       round_even({MEAN_SQL} * 100, 0) / 100 AS mean_amount,
       round_even(avg(pct_diff_from_avg) * 100, 0) / 100 AS mean_pct_diff
FROM anomalies WHERE accountnumber IS NOT NULL AND account IS NOT NULL GROUP BY accountnumber, account"""


def monthly_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly anomaly counts per account, with month-over-month change and consecutive-month streaks."""
    return summaries.compute_monthly_trend(
        example.load_flagged_transactions(spark, data_dir)
    )


MONTHLY_ANOMALY_TREND_SQL = f"""{WITH_LEDGER},
months AS (
    SELECT accountid, date_trunc('month', dtmdate)::DATE AS month_start, count(*) AS transactions,
           count(*) FILTER (pct_diff_from_avg >= {THRESHOLD}) AS anomalies,
           coalesce(sum(amount) FILTER (pct_diff_from_avg >= {THRESHOLD}), 0)::DECIMAL(29,2) AS total_amount
    FROM scored GROUP BY ALL),
islands AS (
    SELECT *, year(month_start) * 12 + month(month_start)
              - row_number() OVER (PARTITION BY accountid, anomalies > 0 ORDER BY month_start) AS island
    FROM months)
SELECT m.* EXCLUDE (island), m.anomalies - previous.anomalies AS anomalies_change,
       (count(*) FILTER (m.anomalies > 0)
        OVER (PARTITION BY m.accountid, m.anomalies > 0, island ORDER BY m.month_start))::INT AS streak_months
FROM islands m LEFT JOIN months previous
     ON previous.accountid = m.accountid AND previous.month_start = m.month_start - INTERVAL 1 MONTH"""


def top_anomalies_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's three largest anomalies and their share of its total flagged amount."""
    return summaries.get_top_n_per_account(
        checkpoint(example.anomalies(spark, data_dir)), 3
    )


TOP_ANOMALIES_PER_ACCOUNT_SQL = f"""{WITH_LEDGER}
SELECT accountid,
       (row_number() OVER (PARTITION BY accountid ORDER BY amount DESC, {LISTING_ORDER_SQL}))::INT AS rank_no,
       accountnumber, account, dtmdate, amount, pct_diff_from_avg,
       amount / sum(amount) OVER (PARTITION BY accountid) * 100 AS share_pct
FROM anomalies QUALIFY rank_no <= 3"""
