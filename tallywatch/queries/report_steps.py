"""Queries for the individual metrics and formatted fields used in reports and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, count, lit

from tallywatch.functions import text
from tallywatch.functions.amounts import to_hundredths
from tallywatch.operators import report, rollup, summaries
from tallywatch.operators.history import RUN_KEY, build_run_digests
from tallywatch.plans.daily import SUMMARY
from tallywatch.queries import example
from tallywatch.queries.detection import ANOMALY_TOTALS_SQL
from tallywatch.queries.example import (
    CLOCK_SQL,
    RUN_END_TIME,
    RUN,
    WITH_LEDGER,
    format_money_sql,
)
from tallywatch.queries.rollups import ROLLUP_VIEW_SQL, rollup_view
from tallywatch.queries.runs import DETECT_AND_ALERT_SQL
from tallywatch.sources.dataset import Dataset

_RUN_SIZES_SQL = "(SELECT company, detection_date, count(*) AS anomalies FROM anomaly_history GROUP BY ALL)"


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's transaction count, anomaly count and anomaly rate."""
    totals_df = summaries.compute_anomaly_totals(
        example.load_flagged_transactions(spark, data_dir)
    )
    return totals_df.select("transactions", "anomalies", "rate_pct")


ANOMALY_RATE_SQL = (
    f"SELECT transactions, anomalies, rate_pct FROM ({ANOMALY_TOTALS_SQL})"
)


def alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert's summary metrics: anomaly count, total amount and mean percent deviation."""
    return report.compute_alert_totals(example.anomalies(spark, data_dir))


ALERT_TOTALS_SQL = (
    f"SELECT anomalies, total_amount, mean_pct_diff FROM ({ANOMALY_TOTALS_SQL})"
)


def alert_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether to send an alert, which requires alerts enabled, a recipient and at least one anomaly."""
    should_alert = lit(report.should_send_alert(RUN)) & (col("anomalies") > 0)
    return alert_totals(spark, data_dir).select(
        "anomalies", should_alert.alias("alerts")
    )


ALERT_GATE_SQL = (
    f"SELECT anomalies, anomalies > 0 AS alerts FROM ({ANOMALY_TOTALS_SQL})"
)


def report_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the run's anomalies beyond the report's 50-row limit."""
    overflow_count = report.count_overflow(col("anomalies")).alias("more_anomalies")
    return alert_totals(spark, data_dir).select("anomalies", overflow_count)


REPORT_OVERFLOW_SQL = f"""
SELECT anomalies, greatest(anomalies - 50, 0) AS more_anomalies FROM ({ANOMALY_TOTALS_SQL})"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return its summary: detected and saved counts, alert status, start and end times."""
    return example.run_job_and_read_journal(spark, data_dir).select(
        *SUMMARY.names, "company", "started_at", "ended_at"
    )


RUN_SUMMARY_SQL = f"""
SELECT *, '{RUN.company}' AS company, {CLOCK_SQL} AS started_at, TIMESTAMP '{RUN_END_TIME}' AS ended_at
FROM ({DETECT_AND_ALERT_SQL})"""


def rollup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the rollup view."""
    return rollup_view(spark, data_dir).agg(count("*").alias("total_rows"))


ROLLUP_COUNT_SQL = f"SELECT count(*) AS total_rows FROM ({ROLLUP_VIEW_SQL})"


def round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each account's mean to two decimal places for summaries, using half-even rounding."""
    rounded_mean = to_hundredths(col("avg_amount")).alias("mean_amount")
    return (
        example.transactions(spark, data_dir).means().select("accountid", rounded_mean)
    )


ROUND_SUMMARY_SQL = f"""{WITH_LEDGER}
SELECT accountid, round_even(avg_amount * 100, 0) / 100 AS mean_amount FROM statistics"""


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each anomaly's amount and account mean as currency for reports."""
    return example.anomalies(spark, data_dir).select(
        "accountid",
        text.money_text(col("amount")).alias("amount_text"),
        text.money_text(col("avg_amount")).alias("avg_text"),
    )


FORMAT_MONEY_SQL = f"""{WITH_LEDGER}
SELECT accountid, {format_money_sql("amount")} AS amount_text, format('${{:,.2f}}', avg_amount) AS avg_text
FROM anomalies"""


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each anomaly's deviation as a percentage for reports."""
    pct_text = text.percent_text(col("pct_diff_from_avg")).alias("pct_text")
    return example.anomalies(spark, data_dir).select("accountid", pct_text)


FORMAT_PERCENT_SQL = f"""{WITH_LEDGER}
SELECT accountid, printf('%.2f%%', pct_diff_from_avg) AS pct_text FROM anomalies"""


def format_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each account's transaction count with thousands separators."""
    count_text = text.count_text(col("count_transactions")).alias("count_text")
    return (
        example.transactions(spark, data_dir).totals().select("accountid", count_text)
    )


FORMAT_COUNT_SQL = f"""{WITH_LEDGER}
SELECT accountid, format('{{:,}}', count_transactions) AS count_text FROM statistics"""


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored anomaly's posting date, run timestamp and export file name for reports."""
    return Dataset(spark, data_dir)["anomaly_history"].select(
        "anomaly_id",
        text.date_text(col("dtmdate")).alias("date_text"),
        text.format_timestamp(col("detection_date")).alias("run_text"),
        text.export_name(col("detection_date")).alias("export_name"),
    )


FORMAT_DATES_SQL = """
SELECT anomaly_id, strftime(dtmdate, '%Y-%m-%d') AS date_text,
       strftime(detection_date, '%Y-%m-%d %H:%M:%S') AS run_text,
       strftime(detection_date, 'anomalies_%Y%m%d_%H%M%S.csv') AS export_name
FROM anomaly_history"""


def pad_account_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate or pad each account name to the health check's column width."""
    account_text = text.to_fixed_width(
        col("description"), rollup.ACCOUNT_NAME_WIDTH
    ).alias("account_text")
    return Dataset(spark, data_dir)["ledger_accounts"].select("accountid", account_text)


PAD_ACCOUNT_NAME_SQL = (
    "SELECT accountid, rpad(description, 30, ' ') AS account_text FROM ledger_accounts"
)


def recipient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipient count and ``To`` header for each run profile."""
    headers = report.build_recipient_headers(array_compact("recipients"))
    return (
        Dataset(spark, data_dir)["run_profiles"]
        .withColumns(headers)
        .select("profile_id", *headers)
    )


RECIPIENT_LIST_SQL = """
SELECT profile_id, list_count(recipients)::INT AS recipient_count,
       if(recipient_count = 0, '', array_to_string(recipients, ', ')) AS to_header
FROM run_profiles"""


def alert_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert sender, subject and export file name for each stored run."""
    subject = report.subject(col("company"), col("anomalies")).alias("subject")
    digests_df = build_run_digests(Dataset(spark, data_dir)["anomaly_history"])
    return digests_df.select(
        *RUN_KEY, lit(RUN.sender).alias("sender"), subject, "export_name"
    )


ALERT_HEADERS_SQL = f"""
SELECT company, detection_date, '{RUN.sender}' AS sender,
       company || ': ' || anomalies || ' unusual ledger postings to check' AS subject,
       strftime(detection_date, 'anomalies_%Y%m%d_%H%M%S.csv') AS export_name
FROM {_RUN_SIZES_SQL}"""


def display_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of anomalies displayed in each stored run's report."""
    digests_df = build_run_digests(Dataset(spark, data_dir)["anomaly_history"])
    return digests_df.select(
        *RUN_KEY, "anomalies", report.shown(col("anomalies")).alias("shown")
    )


DISPLAY_LIMIT_SQL = (
    f"SELECT *, least(anomalies, 50)::INT AS shown FROM {_RUN_SIZES_SQL}"
)
