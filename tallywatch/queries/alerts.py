"""Queries for a run's alert outputs: the report, the CSV export and the alert message."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import report
from tallywatch.plans.daily import Outputs, queue_alert
from tallywatch.queries import example
from tallywatch.queries.example import (
    CLOCK_SQL,
    LISTING_ORDER_SQL,
    RUN,
    THRESHOLD,
    WITH_LEDGER,
    format_money_sql,
)
from tallywatch.session import checkpoint
from tallywatch.sources.exports import as_listing, read_export, write_export
from tallywatch.sources.folder import Folder
from tallywatch.sources.history import History


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first 50 anomalies in account order for the alert table, with a count of those omitted."""
    return report.build_detail_rows(checkpoint(example.anomalies(spark, data_dir)))


REPORT_ROWS_SQL = f"""{WITH_LEDGER}
SELECT (row_number() OVER (ORDER BY {LISTING_ORDER_SQL}))::INT AS row_no, accountnumber, account,
       strftime(dtmdate, '%Y-%m-%d') AS date_text, {format_money_sql("amount")} AS amount_text,
       format('${{:,.2f}}', avg_amount) AS avg_text, printf('%.2f%%', pct_diff_from_avg) AS pct_text,
       greatest(count(*) OVER () - 50, 0) AS more_anomalies
FROM anomalies QUALIFY row_no <= 50"""


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a run's HTML report with its totals, first 50 anomalies and a note on those omitted."""
    return report.render_report(
        checkpoint(example.anomalies(spark, data_dir)), RUN, THRESHOLD
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all of a run's anomalies to CSV for analysts and read the export back."""
    export_folder = Folder.scratch(spark) / RUN.export_name
    write_export(
        as_listing(example.load_anomalies_with_metadata(spark, data_dir)), export_folder
    )
    return read_export(export_folder)


CSV_EXPORT_SQL = f"""{WITH_LEDGER}
SELECT accountid, nullif(accountnumber, '') AS accountnumber, nullif(account, '') AS account, dtmdate, amount,
       avg_amount, pct_diff_from_avg, {THRESHOLD}::DOUBLE AS threshold_used, {CLOCK_SQL} AS detection_date
FROM anomalies"""


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a run's alert with the export it references and return the outbox. No email is sent."""
    run = replace(RUN, recipients=("audit@ledger.example", "books@ledger.example"))
    folder = Folder.scratch(spark)
    outputs = Outputs(History(folder / "history"), folder)
    queue_alert(
        as_listing(example.load_anomalies_with_metadata(spark, data_dir)),
        run,
        THRESHOLD,
        outputs,
    )
    return outputs.outbox.read().drop("export_path")
