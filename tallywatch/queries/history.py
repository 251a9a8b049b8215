"""Queries that look up, deduplicate, archive and reconcile the anomaly history."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywatch.functions.times import timestamp_literal
from tallywatch.operators import history
from tallywatch.plans.archive import Archive
from tallywatch.plans.cases import CaseStore, ReportedPostings
from tallywatch.queries import example
from tallywatch.queries.example import RUN, TRANSACTION_SQL, WITH_LEDGER
from tallywatch.sources.dataset import Dataset
from tallywatch.sources.folder import Folder
from tallywatch.sources.history import History


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["anomaly_history"]


def latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 stored anomalies, ordered by latest run and then largest deviation."""
    return history.latest(_read_history(spark, data_dir), 100)


LATEST_ANOMALIES_SQL = """
SELECT (row_number() OVER (ORDER BY detection_date DESC, pct_diff_from_avg DESC, anomaly_id))::INT AS row_no, *
FROM anomaly_history QUALIFY row_no <= 100"""


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a history table in two batches, then query it by run date, transaction date and account."""
    history_df = _read_history(spark, data_dir)
    history_table = History(Folder.scratch(spark))
    is_before_cutoff = col("detection_date") < timestamp_literal(
        datetime(2024, 2, 1, 12)
    )
    history_table.load(history_df.where(is_before_cutoff), "earlier")
    history_table.load(history_df.where(~is_before_cutoff), "later")
    results = {
        "run_date": history_table.by_run_date(date(2024, 1, 29), date(2024, 2, 1)),
        "transaction_date": history_table.by_transaction_date(
            date(2023, 12, 1), date(2023, 12, 31)
        ),
    }
    if top_anomaly := history.latest(history_table.read(), 1).first():
        results["account"] = history_table.by_account(top_anomaly.accountid)
    return reduce(
        DataFrame.union,
        (df.select(lit(key).alias("lookup_by"), "*") for key, df in results.items()),
    )


HISTORY_LOOKUP_SQL = f"""
SELECT 'run_date' AS lookup_by, * FROM anomaly_history WHERE detection_date::DATE BETWEEN '2024-01-29' AND '2024-02-01'
UNION ALL SELECT 'transaction_date', * FROM anomaly_history WHERE dtmdate::DATE BETWEEN '2023-12-01' AND '2023-12-31'
UNION ALL SELECT 'account', * FROM anomaly_history
          WHERE accountid = (SELECT accountid FROM ({LATEST_ANOMALIES_SQL}) WHERE row_no = 1)"""


def history_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's totals, its previous run, and counts of findings added and removed since."""
    return history.compute_run_trend(_read_history(spark, data_dir))


HISTORY_RUN_TREND_SQL = """
WITH findings AS (SELECT DISTINCT company, detection_date, accountid, dtmdate, amount FROM anomaly_history),
runs AS (
    SELECT company, detection_date, count(*) AS stored_rows, sum(amount)::DECIMAL(28,2) AS total_amount,
           count(DISTINCT (accountid, dtmdate, amount)) AS findings,
           lag(detection_date) OVER (PARTITION BY company ORDER BY detection_date) AS previous_run
    FROM anomaly_history GROUP BY company, detection_date),
inherited AS (
    SELECT r.company, r.detection_date, accountid, dtmdate, amount
    FROM runs r JOIN findings f ON f.company = r.company AND f.detection_date = r.previous_run),
gains AS (SELECT company, detection_date, count(*) AS n FROM (FROM findings EXCEPT FROM inherited) GROUP BY ALL),
losses AS (SELECT company, detection_date, count(*) AS n FROM (FROM inherited EXCEPT FROM findings) GROUP BY ALL)
SELECT runs.*, coalesce(gains.n, 0) AS gained, coalesce(losses.n, 0) AS lost
FROM runs LEFT JOIN gains USING (company, detection_date) LEFT JOIN losses USING (company, detection_date)"""


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored anomalies with the current ledger to find postings that were edited or deleted."""
    return history.reconcile(
        _read_history(spark, data_dir), example.ledger(spark, data_dir)
    )


HISTORY_RECONCILIATION_SQL = f"""{WITH_LEDGER},
matches AS (SELECT accountid, dtmdate, amount, count(*) AS n FROM postings GROUP BY ALL)
SELECT anomaly_id, coalesce(n, 0) AS matching_postings,
       CASE WHEN NOT EXISTS (FROM ledger_accounts a WHERE a.accountid = h.accountid) THEN 'account_gone'
            WHEN n IS NULL THEN 'posting_gone'
            WHEN NOT EXISTS (FROM ledger_accounts a WHERE a.accountid = h.accountid AND description = account)
                THEN 'renamed'
            ELSE 'ok' END AS status
FROM anomaly_history h LEFT JOIN matches USING (accountid, dtmdate, amount)"""


def history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive history partitioned by run date for fast lookups, and return the archive's daily totals."""
    archive = Archive(Folder.scratch(spark))
    archive.rewrite(_read_history(spark, data_dir))
    return history.compute_daily_totals(archive.read())


HISTORY_ARCHIVE_SQL = """
SELECT detection_date::DATE AS run_date, count(DISTINCT (company, detection_date)) AS runs,
       count(*) AS stored_rows, count(DISTINCT accountid) AS accounts, min(anomaly_id) AS first_id,
       max(anomaly_id) AS last_id, sum(amount)::DECIMAL(28,2) AS total_amount
FROM anomaly_history GROUP BY run_date"""


def anomaly_case_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one case per flagged posting from January's runs, then upsert the later runs."""
    history_df = _read_history(spark, data_dir)
    case_store = CaseStore(Folder.scratch(spark))
    is_before_cutoff = col("detection_date") < timestamp_literal(datetime(2024, 2, 1))
    case_store.merge(history_df.where(is_before_cutoff))
    case_store.merge(history_df.where(~is_before_cutoff))
    return case_store.read()


ANOMALY_CASE_MERGE_SQL = """
SELECT company, accountid, dtmdate, amount, min(detection_date) AS first_detected,
       max(detection_date) AS last_detected, count(DISTINCT detection_date) AS runs, count(*) AS stored_rows,
       last(anomaly_id ORDER BY detection_date, anomaly_id) AS latest_id,
       last(account ORDER BY detection_date, anomaly_id) AS account,
       last(pct_diff_from_avg ORDER BY detection_date, anomaly_id) AS pct_diff_from_avg,
       max(detection_date) = max(max(detection_date)) OVER (PARTITION BY company) AS is_current
FROM anomaly_history GROUP BY company, accountid, dtmdate, amount"""


def unreported_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalies not stored by an earlier run, to avoid reporting the same postings every day."""
    reported = ReportedPostings(Folder.scratch(spark))
    reported.start_from(_read_history(spark, data_dir))
    return reported.report_new(example.anomalies(spark, data_dir), RUN.company)


UNREPORTED_ANOMALIES_SQL = f"""{WITH_LEDGER}
SELECT {TRANSACTION_SQL}, avg_amount, pct_diff_from_avg
FROM anomalies
ANTI JOIN (FROM anomaly_history WHERE company = '{RUN.company}') USING (accountid, dtmdate, amount)"""
