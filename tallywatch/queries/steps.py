"""Queries for each step of the detection pipeline, used to trace how a value is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywatch.functions import amounts
from tallywatch.functions.times import timestamp_literal, truncate_to_day, days
from tallywatch.operators import detection, rollup
from tallywatch.operators.extract import FIELDS, parse_lines
from tallywatch.operators.ledger import POSTING_KEY, TRANSACTION_COLUMNS
from tallywatch.queries import example
from tallywatch.queries.example import (
    AS_OF,
    CLOCK_SQL,
    RUN,
    SINCE_SQL,
    STAMPS_SQL,
    THRESHOLD,
    TRANSACTION_SQL,
    WITH_LEDGER,
)
from tallywatch.queries.loading import LEDGER_FILE_INGEST_SQL
from tallywatch.queries.rollups import ROLLUP_VIEW_SQL
from tallywatch.sources.dataset import Dataset

_FIELDS_SQL = ", ".join(FIELDS)
_POSTING_KEY_SQL = ", ".join(POSTING_KEY)


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five ledger columns used by detection."""
    return Dataset(spark, data_dir)["ledger_postings"].select(*FIELDS)


LEDGER_SCAN_SQL = f"SELECT {_FIELDS_SQL} FROM ledger_postings"


def account_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts table."""
    return Dataset(spark, data_dir)["ledger_accounts"]


ACCOUNT_SCAN_SQL = "SELECT accountid, description FROM ledger_accounts"


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export line's posting timestamp; null if it is missing or the line is rejected."""
    return parse_lines(Dataset(spark, data_dir)["ledger_extract"]).select(
        "line_id", "dtmdate"
    )


PARSE_TIMESTAMP_SQL = f"SELECT line_id, dtmdate FROM ({LEDGER_FILE_INGEST_SQL})"


def null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null debit and credit amounts with zero."""
    filled_columns = {
        col_name: amounts.zero_if_null(col_name)
        for col_name in ("curdebit", "curcredit")
    }
    return ledger_scan(spark, data_dir).withColumns(filled_columns)


NULL_TO_ZERO_SQL = f"""
SELECT * REPLACE (coalesce(curdebit, 0) AS curdebit, coalesce(curcredit, 0) AS curcredit)
FROM ({LEDGER_SCAN_SQL})"""


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its net amount (debit minus credit)."""
    return example.ledger(spark, data_dir).postings.select(*FIELDS, "amount")


NET_AMOUNT_SQL = f"{WITH_LEDGER} SELECT {_FIELDS_SQL}, amount FROM postings"


def net_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with a positive net amount."""
    return example.ledger(spark, data_dir).debits().postings.select(*FIELDS, "amount")


NET_DEBITS_SQL = f"{NET_AMOUNT_SQL} WHERE amount > 0"


def lookback_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter postings to the 365-day lookback window used by detection."""
    return example.ledger(spark, data_dir).since(RUN.since).postings.select(*FIELDS)


LOOKBACK_DAYS_SQL = f"{LEDGER_SCAN_SQL} WHERE dtmdate >= {SINCE_SQL}"


def lookback_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter postings to the rollup's trailing calendar year, which is 366 days if it spans a leap day."""
    return rollup.filter_last_year(
        example.ledger(spark, data_dir), AS_OF
    ).postings.select(*FIELDS)


LOOKBACK_YEAR_SQL = f"{LEDGER_SCAN_SQL} WHERE dtmdate >= {CLOCK_SQL} - INTERVAL 1 YEAR"


def join_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join postings to accounts; each posting appears once per matching account row."""
    return example.ledger(spark, data_dir).rows().select(*FIELDS, "account")


JOIN_ACCOUNTS_SQL = f"{WITH_LEDGER} SELECT {_FIELDS_SQL}, account FROM joined"


def transaction_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project joined postings to the transaction schema without filtering by date or sign."""
    return example.ledger(spark, data_dir).rows().select(*TRANSACTION_COLUMNS)


TRANSACTION_COLUMNS_SQL = f"{WITH_LEDGER} SELECT {TRANSACTION_SQL} FROM joined"


def ledger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net amounts by account and timestamp, as in the rollup view."""
    return rollup.roll_up(
        rollup.filter_last_year(example.ledger(spark, data_dir), AS_OF)
    )


LEDGER_ROLLUP_SQL = ROLLUP_VIEW_SQL


def run_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's as-of time and a post-dated flag; post-dated transactions are not excluded."""
    post_dated = (col("dtmdate") > timestamp_literal(AS_OF)).alias("post_dated")
    return (
        example.transactions(spark, data_dir)
        .rows()
        .select(*POSTING_KEY, timestamp_literal(AS_OF).alias("as_of"), post_dated)
    )


RUN_CLOCK_SQL = f"""{WITH_LEDGER}
SELECT {_POSTING_KEY_SQL}, {CLOCK_SQL} AS as_of, dtmdate > as_of AS post_dated FROM transactions"""


def date_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest as-of time at which each transaction is still within the lookback window."""
    seen_until = (col("dtmdate") + days(RUN.lookback_days)).alias("seen_until")
    return example.transactions(spark, data_dir).rows().select(*POSTING_KEY, seen_until)


DATE_SHIFT_SQL = f"""{WITH_LEDGER}
SELECT {_POSTING_KEY_SQL}, dtmdate + INTERVAL 365 DAY AS seen_until FROM transactions"""


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each transaction's posting date from its timestamp."""
    posting_day = truncate_to_day("dtmdate").alias("posting_day")
    return (
        example.transactions(spark, data_dir).rows().select(*POSTING_KEY, posting_day)
    )


TIMESTAMP_TO_DATE_SQL = f"{WITH_LEDGER} SELECT {_POSTING_KEY_SQL}, dtmdate::DATE AS posting_day FROM transactions"


def join_account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its account's mean, standard deviation, min, max and count."""
    transactions = example.transactions(spark, data_dir)
    joined_df = transactions.rows(detection.compute_account_statistics(transactions))
    return joined_df.select(*TRANSACTION_COLUMNS, *detection.STATISTICS_COLUMNS)


JOIN_ACCOUNT_STATS_SQL = f"""{WITH_LEDGER}
SELECT {TRANSACTION_SQL}, statistics.* EXCLUDE (accountid)
FROM transactions JOIN statistics USING (accountid)"""


def amount_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's percent deviation and its inputs: the account's exact sum, count and mean."""
    transactions = example.transactions(spark, data_dir)
    baselines_df = transactions.totals().withColumn(
        "avg_amount", amounts.mean_from_sum()
    )
    return detection.score(transactions, baselines_df).drop("accountnumber", "account")


AMOUNT_ARITHMETIC_SQL = f"""{WITH_LEDGER}
SELECT {_POSTING_KEY_SQL}, count(*) OVER same AS count_transactions,
       (sum(amount) OVER same)::DECIMAL(29,2) AS total_amount, avg_amount, pct_diff_from_avg
FROM scored WINDOW same AS (PARTITION BY accountid)"""


def pct_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's signed percent deviation from its account's mean."""
    scored_df = detection.score(example.transactions(spark, data_dir))
    return scored_df.select(*POSTING_KEY, "avg_amount", "pct_diff_from_avg")


PCT_DEVIATION_SQL = f"{WITH_LEDGER} SELECT {_POSTING_KEY_SQL}, avg_amount, pct_diff_from_avg FROM scored"


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's percent deviation and whether it meets or exceeds the threshold."""
    return example.load_flagged_transactions(spark, data_dir).select(
        *POSTING_KEY, "pct_diff_from_avg", "is_anomaly"
    )


THRESHOLD_FLAG_SQL = f"""{WITH_LEDGER}
SELECT {_POSTING_KEY_SQL}, pct_diff_from_avg, pct_diff_from_avg >= {THRESHOLD} AS is_anomaly FROM scored"""


def anomaly_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the transactions flagged as anomalies."""
    return example.anomalies(spark, data_dir)


ANOMALY_FILTER_SQL = f"""{WITH_LEDGER}
SELECT {TRANSACTION_SQL}, avg_amount, pct_diff_from_avg FROM anomalies"""


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's anomalies with the detection time, threshold and company."""
    return example.load_anomalies_with_metadata(spark, data_dir)


RUN_METADATA_SQL = f"SELECT *, {STAMPS_SQL} FROM ({ANOMALY_FILTER_SQL})"
