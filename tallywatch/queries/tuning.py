"""Queries for tuning the threshold and lookback window and explaining flag changes between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywatch.config import DEFAULT_LOOKBACK_DAYS, Coverage, days_before
from tallywatch.operators import reviews, tuning
from tallywatch.queries import example
from tallywatch.queries.example import (
    AS_OF,
    CLOCK_SQL,
    LAST_WEEK,
    RUN,
    THRESHOLD,
    WITH_LEDGER,
    scored_sql,
)
from tallywatch.sources.dataset import Dataset

_LOOKBACKS = [30, 90, 180, 365, 730]
_BUDGETS_PER_MILLE = [1, 5, 10, 20, 50, 100]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly count, account count and total amount flagged at each threshold from 25 to 500."""
    return tuning.sweep_thresholds(
        example.load_flagged_transactions(spark, data_dir), range(25, 501, 25)
    )


THRESHOLD_SWEEP_SQL = f"""{WITH_LEDGER}
SELECT threshold::INT AS threshold, count(amount) AS anomalies, count(DISTINCT accountid) AS flagged_accounts,
       coalesce(sum(amount), 0)::DECIMAL(29,2) AS total_amount,
       count(amount) / (SELECT nullif(count(*), 0) FROM transactions) * 100 AS rate_pct
FROM generate_series(25, 500, 25) candidates(threshold) LEFT JOIN scored ON pct_diff_from_avg >= threshold
GROUP BY threshold"""


def threshold_for_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact minimum threshold that flags at most a given fraction of transactions."""
    return tuning.find_thresholds_for_budgets(
        example.load_flagged_transactions(spark, data_dir), _BUDGETS_PER_MILLE
    )


THRESHOLD_FOR_BUDGET_SQL = f"""{WITH_LEDGER},
budgets AS (
    SELECT per_mille, (SELECT count(*) FROM transactions) * per_mille // 1000 AS allowed
    FROM unnest({_BUDGETS_PER_MILLE}) shares(per_mille)),
ranked AS (SELECT pct_diff_from_avg, count(*) OVER (ORDER BY pct_diff_from_avg DESC) AS reaching FROM scored)
SELECT per_mille, allowed, min(pct_diff_from_avg) AS threshold, coalesce(max(reaching), 0) AS anomalies
FROM budgets LEFT JOIN ranked ON reaching <= allowed GROUP BY per_mille, allowed"""


def lookback_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the anomalies flagged by each lookback window with those of the 365-day default."""
    ledger = example.ledger(spark, data_dir)
    return tuning.compare_lookbacks(
        ledger, AS_OF, _LOOKBACKS, DEFAULT_LOOKBACK_DAYS, THRESHOLD
    )


LOOKBACK_COMPARISON_SQL = f"""{WITH_LEDGER},
lookbacks(lookback_days) AS (FROM unnest({_LOOKBACKS})),
loaded AS (SELECT * FROM lookbacks JOIN debits ON dtmdate >= {CLOCK_SQL} - to_days(lookback_days)),
judged AS (
    SELECT *, pct_diff_from_avg >= {THRESHOLD} AS here FROM {scored_sql("loaded", "lookback_days,")}
    LEFT JOIN (SELECT DISTINCT accountid, dtmdate, amount, true AS by_default FROM anomalies)
    USING (accountid, dtmdate, amount))
SELECT lookback_days, count(amount) AS transactions, count(DISTINCT accountid) AS accounts,
       count(*) FILTER (here) AS anomalies, count(*) FILTER (here AND by_default) AS also_default,
       count(*) FILTER (NOT here AND by_default) AS only_default
FROM lookbacks LEFT JOIN judged USING (lookback_days) GROUP BY lookback_days"""


def run_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flag changes between two runs a week apart as arrived, expired, raised or cleared."""
    previous_coverage = Coverage(
        days_before(LAST_WEEK, DEFAULT_LOOKBACK_DAYS), LAST_WEEK
    )
    return tuning.find_flag_changes(
        example.ledger(spark, data_dir),
        previous_coverage,
        Coverage(RUN.since),
        THRESHOLD,
    )


RUN_FLAG_CHANGES_SQL = f"""{WITH_LEDGER},
last_week AS (
    FROM debits
    WHERE loaded_at <= TIMESTAMP '{LAST_WEEK}' AND dtmdate >= TIMESTAMP '{LAST_WEEK}' - INTERVAL 365 DAY),
old_run AS (
    SELECT DISTINCT accountid, dtmdate, amount, pct_diff_from_avg AS old_pct FROM {scored_sql("last_week")}),
new_run AS (SELECT DISTINCT accountid, dtmdate, amount, pct_diff_from_avg AS new_pct FROM scored)
SELECT *, CASE WHEN old_pct IS NULL THEN 'arrived' WHEN new_pct IS NULL THEN 'expired'
               WHEN new_pct >= {THRESHOLD} THEN 'raised' ELSE 'cleared' END AS outcome
FROM old_run FULL JOIN new_run USING (accountid, dtmdate, amount)
WHERE ((old_pct >= {THRESHOLD}) IS TRUE) <> ((new_pct >= {THRESHOLD}) IS TRUE)"""


def review_precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each candidate threshold, using review verdicts as labels."""
    dataset = Dataset(spark, data_dir)
    return reviews.compute_precision_by_threshold(
        dataset["anomaly_history"], dataset["anomaly_reviews"], range(50, 501, 50)
    )


REVIEW_PRECISION_BY_THRESHOLD_SQL = """
WITH verdicts AS (
    SELECT anomaly_id, last(lower(trim(verdict, ' ')) ORDER BY reviewed_at, review_id) AS verdict
    FROM anomaly_reviews GROUP BY anomaly_id),
labelled AS (
    SELECT pct_diff_from_avg, verdict = 'confirmed' AS is_error
    FROM anomaly_history JOIN verdicts USING (anomaly_id) WHERE verdict IN ('confirmed', 'dismissed')),
counts AS (
    SELECT threshold::INT AS threshold, count(is_error) AS reviewed, count(*) FILTER (is_error) AS confirmed
    FROM generate_series(50, 500, 50) candidates(threshold) LEFT JOIN labelled ON pct_diff_from_avg >= threshold
    GROUP BY threshold)
SELECT *, confirmed / nullif(reviewed, 0) * 100 AS precision_pct,
       confirmed / (SELECT nullif(count(*), 0) FROM labelled WHERE is_error) * 100 AS recall_pct
FROM counts"""
