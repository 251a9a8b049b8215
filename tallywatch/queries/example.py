"""Example run configuration, helpers and SQL CTEs shared by the built-in queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.config import DEFAULT_THRESHOLD, Run
from tallywatch.operators.detection import (
    find_anomalies,
    flag_anomalies,
    score,
    with_run_metadata,
)
from tallywatch.operators.ledger import Ledger
from tallywatch.plans.daily import DailyJob, Outputs
from tallywatch.sources.dataset import Dataset
from tallywatch.sources.folder import Folder
from tallywatch.sources.history import History
from tallywatch.sources.settings import Settings

AS_OF = datetime(2024, 3, 1, 9)
RUN_END_TIME = datetime(2024, 3, 1, 9, 5)
LAST_WEEK = datetime(2024, 2, 23, 9)
LAST_MONTH = datetime(2024, 2, 1, 9)
RUN = Run("Example Co", AS_OF, recipients=("audit@ledger.example",))
THRESHOLD = DEFAULT_THRESHOLD


def ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Load the dataset's unfiltered ledger."""
    return Dataset(spark, data_dir).ledger()


def transactions(spark: SparkSession, data_dir: str) -> Ledger:
    """Load the net debits within the run's lookback window."""
    return ledger(spark, data_dir).transactions(RUN.since)


def load_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's transactions with their percent deviation and anomaly flag."""
    return flag_anomalies(score(transactions(spark, data_dir)), THRESHOLD)


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies detected by the example run."""
    return find_anomalies(transactions(spark, data_dir), THRESHOLD)


def load_anomalies_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's anomalies with the detection time, threshold and company."""
    return with_run_metadata(anomalies(spark, data_dir), RUN, THRESHOLD)


def copy_history(dataset: Dataset) -> History:
    """Create a writable scratch copy of the dataset's anomaly history."""
    return History.copy_of(dataset["anomaly_history"], Folder.scratch(dataset.spark))


def copy_settings(dataset: Dataset) -> Settings:
    """Create a writable scratch copy of the dataset's settings."""
    return Settings.copy_of(dataset["app_settings"], Folder.scratch(dataset.spark))


def outputs(dataset: Dataset) -> Outputs:
    """Create scratch output locations for a run, including a copy of the dataset's history."""
    return Outputs(copy_history(dataset), Folder.scratch(dataset.spark))


def run_job_and_read_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job with the clock fixed at :data:`RUN_END_TIME` and return its journal."""
    dataset = Dataset(spark, data_dir)
    job = DailyJob(RUN, outputs(dataset), clock=lambda: RUN_END_TIME)
    job.detect_and_alert(dataset)
    return job.outputs.journal.read()


CLOCK_SQL = f"TIMESTAMP '{AS_OF}'"
SINCE_SQL = f"TIMESTAMP '{RUN.since}'"
STAMPS_SQL = f"{CLOCK_SQL} AS detection_date, {THRESHOLD}::DOUBLE AS threshold_used, '{RUN.company}' AS company"
HIGHEST_ID_SQL = "(SELECT coalesce(max(anomaly_id), 0) FROM anomaly_history)"
NET_SQL = (
    "(coalesce(curdebit, 0)::DECIMAL(19,2) - coalesce(curcredit, 0))::DECIMAL(19,2)"
)
LISTING_ORDER_SQL = (
    "accountid, dtmdate, amount, accountnumber NULLS FIRST, account NULLS FIRST"
)
TRANSACTION_SQL = "accountid, accountnumber, account, dtmdate, amount"


def to_double_sql(expr: str) -> str:
    """Build SQL that casts a decimal to the nearest double.

    Casts via VARCHAR because DuckDB's direct cast can be slightly inaccurate for large values.
    """
    return f"({expr})::VARCHAR::DOUBLE"


def to_decimal_sql(expr: str, precision: int) -> str:
    """Build SQL that casts a double to a decimal, or null on overflow.

    The double's shortest string representation is rounded half up to two decimal places.
    """
    return f"TRY_CAST(({expr})::VARCHAR AS DECIMAL({precision},2))"


def format_money_sql(expr: str) -> str:
    """Build SQL that formats a decimal as currency, e.g. ``$-1,234.50``, without casting to double."""
    integer_part = f"format('{{:,}}', trunc(abs({expr}))::BIGINT)"
    return f"'$' || if({expr} < 0, '-', '') || {integer_part} || right(({expr})::VARCHAR, 3)"


def percent_above_sql(value: str, baseline: str) -> str:
    """Build SQL for the detection score: the percent deviation of ``value`` from ``baseline``."""
    return f"(({to_double_sql(value)} - {baseline}) / {baseline}) * 100"


def scored_sql(relation: str, run_columns: str = "") -> str:
    """Build a subquery that adds the account mean and percent deviation to ``relation``.

    The window is partitioned by ``run_columns`` (empty or ending in a comma) and account.
    """
    return f"""(
        SELECT *, {percent_above_sql("amount", "avg_amount")} AS pct_diff_from_avg
        FROM (SELECT *, {to_double_sql("sum(amount) OVER same")} / count(*) OVER same AS avg_amount
              FROM {relation} WINDOW same AS (PARTITION BY {run_columns} accountid)))"""


def is_rejected_sql(threshold: str) -> str:
    """Build a SQL predicate that is true when an anomaly violates the history table's constraints."""
    return f"""(
        accountnumber IS NULL OR length(accountnumber) > 50 OR account IS NULL OR length(account) > 255
        OR amount >= 10000000000000000 OR {to_decimal_sql("avg_amount", 18)} IS NULL
        OR {to_decimal_sql("pct_diff_from_avg", 10)} IS NULL OR {to_decimal_sql(threshold, 10)} IS NULL)"""


MEAN_SQL = f"{to_double_sql('sum(amount)')} / count(*)"

WITH_LEDGER = f"""
WITH postings AS (SELECT *, {NET_SQL} AS amount FROM ledger_postings),
joined AS (SELECT postings.*, description AS account FROM postings JOIN ledger_accounts USING (accountid)),
debits AS (SELECT * FROM joined WHERE amount > 0),
transactions AS (SELECT * FROM debits WHERE dtmdate >= {SINCE_SQL}),
statistics AS (
    SELECT accountid, {MEAN_SQL} AS avg_amount,
           CASE WHEN count(*) > 1 AND min(amount) = max(amount) THEN 0 ELSE stddev_samp(amount) END AS std_amount,
           min(amount) AS min_amount, max(amount) AS max_amount, count(*) AS count_transactions
    FROM transactions GROUP BY accountid),
scored AS {scored_sql("transactions")},
anomalies AS (SELECT * FROM scored WHERE pct_diff_from_avg >= {THRESHOLD})"""


def thresholds_sql(settings_table: str) -> str:
    """Build CTEs that parse setting values as finite numbers and resolve each key's threshold."""
    return rf"""
setting_numbers AS (
    SELECT settingkey,
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM (SELECT settingkey, trim(settingvalue, ' ') AS text FROM {settings_table})),
thresholds AS (
    SELECT settingkey, min(number) AS threshold FROM setting_numbers
    GROUP BY settingkey HAVING count(number) = count(*) AND min(number) = max(number))"""


THRESHOLD_CTES = thresholds_sql("app_settings")
