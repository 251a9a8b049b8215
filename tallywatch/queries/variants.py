"""Anomaly detection queries that use alternatives to the simple mean baseline."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallywatch.config import DEFAULT_LOOKBACK_DAYS, days_before
from tallywatch.operators import variants
from tallywatch.operators.clipping import compute_clipped_baselines
from tallywatch.operators.detection import find_anomalies
from tallywatch.operators.families import compute_family_baselines
from tallywatch.queries import example
from tallywatch.queries.example import (
    AS_OF,
    CLOCK_SQL,
    MEAN_SQL,
    RUN,
    SINCE_SQL,
    THRESHOLD,
    TRANSACTION_SQL,
    WITH_LEDGER,
    to_double_sql,
    percent_above_sql,
    scored_sql,
)

_WITH_RECURSIVE_LEDGER = WITH_LEDGER.replace("WITH", "WITH RECURSIVE", 1)


def credit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily detection rule to the net credits it normally excludes, such as unusually large refunds."""
    return find_anomalies(
        example.ledger(spark, data_dir).mirrored().transactions(RUN.since), THRESHOLD
    )


CREDIT_ANOMALIES_SQL = f"""{WITH_LEDGER},
credits AS (SELECT * REPLACE (-amount AS amount) FROM joined WHERE amount < 0 AND dtmdate >= {SINCE_SQL})
SELECT {TRANSACTION_SQL}, avg_amount, pct_diff_from_avg
FROM {scored_sql("credits")} WHERE pct_diff_from_avg >= {THRESHOLD}"""


def daily_total_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous daily totals to catch large amounts split across normal-sized postings."""
    return variants.detect_daily_total_anomalies(
        example.transactions(spark, data_dir), THRESHOLD
    )


DAILY_TOTAL_ANOMALIES_SQL = f"""{WITH_LEDGER},
days AS (
    SELECT accountid, dtmdate::DATE AS posting_day, count(*) AS transactions,
           sum(amount)::DECIMAL(29,2) AS amount, max(amount) AS largest_amount
    FROM transactions GROUP BY ALL)
SELECT * RENAME (amount AS day_amount, avg_amount AS avg_day_amount, pct_diff_from_avg AS pct_diff)
FROM {scored_sql("days")} WHERE pct_diff_from_avg >= {THRESHOLD}"""


def trailing_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against each account's trailing 365-day mean, so later transactions never change a score."""
    ledger = example.ledger(spark, data_dir)
    return variants.detect_trailing_anomalies(
        ledger, RUN.since, DEFAULT_LOOKBACK_DAYS, THRESHOLD
    )


TRAILING_BASELINE_ANOMALIES_SQL = f"""{WITH_LEDGER},
baselines AS (
    SELECT accountid, dtmdate, amount, count(*) OVER year AS prior_count,
           {to_double_sql("sum(amount) OVER year")} / count(*) OVER year AS avg_amount
    FROM debits WHERE dtmdate IS NOT NULL
    WINDOW year AS (PARTITION BY accountid ORDER BY dtmdate
                    RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT *, {percent_above_sql("amount", "avg_amount")} AS pct_diff_from_avg
FROM baselines WHERE dtmdate >= {SINCE_SQL} AND pct_diff_from_avg >= {THRESHOLD}"""


def leave_one_out_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against a leave-one-out mean to catch outliers that inflate their own baseline."""
    return variants.detect_leave_one_out_anomalies(
        example.transactions(spark, data_dir), THRESHOLD
    )


LEAVE_ONE_OUT_ANOMALIES_SQL = f"""{WITH_LEDGER},
compared AS (
    SELECT *, {to_double_sql("sum(amount) OVER same - amount")} / nullif(count(*) OVER same - 1, 0) AS others_avg
    FROM scored WINDOW same AS (PARTITION BY accountid))
SELECT accountid, dtmdate, amount, others_avg, {percent_above_sql("amount", "others_avg")} AS pct_diff,
       pct_diff_from_avg < {THRESHOLD} AS was_hidden
FROM compared WHERE pct_diff >= {THRESHOLD}"""


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts with a per-account z-score of at least 3, which reduces alerts on volatile accounts."""
    return variants.detect_zscore_anomalies(example.transactions(spark, data_dir), 3)


ZSCORE_ANOMALIES_SQL = f"""{WITH_LEDGER},
spreads AS (
    SELECT accountid, stddev_samp(amount - min_amount) AS std_amount
    FROM transactions JOIN statistics USING (accountid) GROUP BY accountid)
SELECT accountid, dtmdate, amount, avg_amount, std_amount,
       ({to_double_sql("amount")} - avg_amount) / nullif(std_amount, 0) AS z_score, pct_diff_from_avg
FROM scored JOIN spreads USING (accountid) WHERE z_score >= 3"""


def median_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts far above the account median, a baseline that is robust to outliers."""
    return variants.detect_median_anomalies(
        example.transactions(spark, data_dir), Decimal("3.5")
    )


MEDIAN_BASELINE_ANOMALIES_SQL = f"""{WITH_LEDGER},
centred AS (
    SELECT *, median(amount::DECIMAL(24,4)) OVER (PARTITION BY accountid) AS middle FROM transactions),
spread AS (SELECT *, median(abs(amount - middle)) OVER (PARTITION BY accountid) AS distance FROM centred)
SELECT accountid, dtmdate, amount, middle::DOUBLE AS median_amount, distance::DOUBLE AS mad,
       0.6745 * (amount - middle) / distance AS robust_z
FROM spread WHERE distance > 0 AND 0.6745 * (amount - middle) >= 3.5 * distance"""


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts whose mean amount drifted in the last 90 days, making the one-year baseline unreliable."""
    return variants.compute_baseline_drift(
        example.transactions(spark, data_dir), days_before(AS_OF, 90), THRESHOLD
    )


BASELINE_DRIFT_SQL = f"""{WITH_LEDGER},
periods AS (
    SELECT accountid, count(*) FILTER (NOT recent) AS earlier_count, count(*) FILTER (recent) AS recent_count,
           {to_double_sql("sum(amount) FILTER (NOT recent)")} / earlier_count AS earlier_avg,
           {to_double_sql("sum(amount) FILTER (recent)")} / recent_count AS recent_avg
    FROM (SELECT *, dtmdate >= {CLOCK_SQL} - INTERVAL 90 DAY AS recent FROM transactions) GROUP BY accountid)
SELECT *, {percent_above_sql("recent_avg", "earlier_avg")} AS change_pct,
       (abs(change_pct) >= {THRESHOLD}) IS TRUE AS drifted
FROM periods"""


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines with iterative sigma clipping so large outliers do not mask smaller ones."""
    return compute_clipped_baselines(example.transactions(spark, data_dir))


CLIPPED_BASELINE_SQL = f"""{_WITH_RECURSIVE_LEDGER},
stages(accountid, step, amount) AS (
    SELECT accountid, 0, amount FROM transactions
    UNION ALL
    SELECT accountid, step + 1, amount
    FROM (SELECT *, excess > avg(excess) OVER same + 3 * stddev_samp(excess) OVER same AS extreme
          FROM (SELECT *, amount - min(amount) OVER (PARTITION BY accountid) AS excess FROM stages)
          WINDOW same AS (PARTITION BY accountid))
    QUALIFY bool_or(extreme) OVER (PARTITION BY accountid) AND NOT extreme),
remaining AS (FROM stages QUALIFY step = max(step) OVER (PARTITION BY accountid))
SELECT accountid, step AS rounds, count(*) AS kept, count_transactions - count(*) AS removed,
       {MEAN_SQL} AS avg_amount, stddev_samp(amount - min_amount) AS std_amount, max(amount) AS max_amount
FROM remaining JOIN statistics USING (accountid) GROUP BY accountid, step, count_transactions"""


def linked_account_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled baselines for accounts reopened under new IDs, linked by shared account numbers."""
    ledger = example.ledger(spark, data_dir)
    return compute_family_baselines(ledger.postings, ledger.transactions(RUN.since))


LINKED_ACCOUNT_BASELINES_SQL = f"""{_WITH_RECURSIVE_LEDGER},
uses AS (
    SELECT DISTINCT accountid, nullif(translate(
        trim(accountnumber, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS number
    FROM ledger_postings WHERE accountid IS NOT NULL),
links AS (SELECT DISTINCT a.accountid AS origin, b.accountid AS target FROM uses a JOIN uses b USING (number)),
reached(accountid, relative) AS (
    SELECT accountid, accountid FROM uses
    UNION SELECT accountid, target FROM reached JOIN links ON origin = relative),
members AS (SELECT accountid, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY accountid),
pooled AS (
    SELECT family_id, count(*) AS n, {MEAN_SQL} AS avg_amount
    FROM members JOIN transactions USING (accountid) GROUP BY family_id)
SELECT accountid, family_id, family_size, coalesce(n, 0) AS count_transactions, avg_amount
FROM members LEFT JOIN pooled USING (family_id)"""
