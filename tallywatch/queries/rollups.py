"""Queries for the rollup view and the incrementally refreshed rollup and baseline tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywatch.config import DEFAULT_LOOKBACK_DAYS, Coverage, days_before, year_before
from tallywatch.operators import rollup
from tallywatch.plans import incremental, views
from tallywatch.queries import example
from tallywatch.queries.example import (
    AS_OF,
    CLOCK_SQL,
    LAST_MONTH,
    LAST_WEEK,
    RUN,
    SINCE_SQL,
    WITH_LEDGER,
    to_double_sql,
    format_money_sql,
)
from tallywatch.sources.folder import Folder

VIEW_NAME = "ledger_rollup"

_YEAR_AGO_SQL = f"{CLOCK_SQL} - INTERVAL 1 YEAR"
_LATEST_FIRST_SQL = (
    "ORDER BY dtmdate DESC, accountid, accountnumber NULLS FIRST, account NULLS FIRST"
)


def rollup_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and query a view of net amounts by account and timestamp for the trailing calendar year."""
    views.define_rollup_view(example.ledger(spark, data_dir), AS_OF, VIEW_NAME)
    return spark.table(VIEW_NAME)


ROLLUP_VIEW_SQL = f"""{WITH_LEDGER}
SELECT accountid, accountnumber, account, dtmdate, sum(amount)::DECIMAL(29,2) AS amount
FROM joined WHERE dtmdate >= {_YEAR_AGO_SQL} GROUP BY ALL"""


def latest_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest rollup rows."""
    return rollup.latest(
        rollup.roll_up(rollup.filter_last_year(example.ledger(spark, data_dir), AS_OF)),
        10,
    )


LATEST_ROLLUP_SQL = f"""
SELECT (row_number() OVER ({_LATEST_FIRST_SQL}))::INT AS row_no, * FROM ({ROLLUP_VIEW_SQL}) QUALIFY row_no <= 10"""


def rollup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the rollup view exists and return its row count and five latest rows, formatted for display."""
    views.define_rollup_view(example.ledger(spark, data_dir), AS_OF, VIEW_NAME)
    return views.check_rollup_view(spark, VIEW_NAME)


ROLLUP_HEALTH_SQL = f"""
SELECT (row_number() OVER ({_LATEST_FIRST_SQL}))::INT AS row_no, count(*) OVER () AS total_rows,
       format('{{:,}}', count(*) OVER ()) AS total_text, accountid, accountnumber,
       rpad(account, 30, ' ') AS account_text, dtmdate, {format_money_sql("amount")} AS amount_text
FROM ({ROLLUP_VIEW_SQL}) QUALIFY row_no <= 5"""


def rollup_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a month-old rollup table and return each row's merge outcome."""
    ledger = example.ledger(spark, data_dir)
    table = incremental.rollup_table(Folder.scratch(spark))
    incremental.refresh_rollup(
        table, ledger, Coverage(year_before(LAST_MONTH), LAST_MONTH)
    )
    return incremental.refresh_rollup(table, ledger, Coverage(year_before(AS_OF)))


ROLLUP_INCREMENTAL_MERGE_SQL = f"""{WITH_LEDGER},
marked AS (
    SELECT *, dtmdate >= {_YEAR_AGO_SQL} AS is_new,
           loaded_at <= TIMESTAMP '{LAST_MONTH}' AND dtmdate >= TIMESTAMP '{year_before(LAST_MONTH)}' AS is_old
    FROM joined)
SELECT accountid, accountnumber, account, dtmdate, (sum(amount) FILTER (is_old))::DECIMAL(29,2) AS old_amount,
       (sum(amount) FILTER (is_new))::DECIMAL(29,2) AS amount,
       CASE WHEN NOT bool_or(is_old) THEN 'inserted' WHEN NOT bool_or(is_new) THEN 'expired'
            WHEN bool_and(is_old) THEN 'kept' ELSE 'updated' END AS outcome
FROM marked WHERE is_old OR is_new GROUP BY accountid, accountnumber, account, dtmdate"""


def baseline_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh week-old baselines, adding new transactions and removing expired ones."""
    ledger = example.ledger(spark, data_dir)
    table = incremental.baseline_table(Folder.scratch(spark))
    previous_coverage = Coverage(
        days_before(LAST_WEEK, DEFAULT_LOOKBACK_DAYS), LAST_WEEK
    )
    incremental.refresh_baselines(table, ledger, previous_coverage)
    return incremental.refresh_baselines(table, ledger, Coverage(RUN.since))


BASELINE_INCREMENTAL_MERGE_SQL = f"""{WITH_LEDGER},
marked AS (
    SELECT *, dtmdate >= {SINCE_SQL} AS is_new,
           loaded_at <= TIMESTAMP '{LAST_WEEK}' AND dtmdate >= TIMESTAMP '{LAST_WEEK}' - INTERVAL 365 DAY AS is_old
    FROM debits)
SELECT accountid, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS added,
       count(*) FILTER (NOT is_new) AS expired, count(*) FILTER (is_new) AS count_transactions,
       coalesce(sum(amount) FILTER (is_new), 0)::DECIMAL(29,2) AS total_amount,
       {to_double_sql("sum(amount) FILTER (is_new)")} / count_transactions AS avg_amount
FROM marked WHERE is_old OR is_new GROUP BY accountid"""
