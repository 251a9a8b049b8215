"""Build a run's alert: the HTML report and the outbox row consumed by a mailer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    col,
    collect_list,
    count,
    format_string,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tallywatch.config import REPORT_ROWS, Run
from tallywatch.functions.amounts import total
from tallywatch.functions.text import (
    date_text,
    export_name,
    html_text,
    money_text,
    percent_text,
    format_timestamp,
)
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.ledger import LISTING_ORDER
from tallywatch.operators.ordering import get_top_n_rows

_TABLE_COLUMNS = (
    "accountnumber",
    "account",
    "date_text",
    "amount_text",
    "avg_text",
    "pct_text",
)
_TABLE_ROW_TEMPLATE = "<tr>" + "<td>%s</td>" * len(_TABLE_COLUMNS) + "</tr>"
_OVERFLOW_NOTE_TEMPLATE = "<p>%d more are listed only in the export.</p>\n"
_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>Unusual postings</title></head>
<body>
<h1>Unusual postings at %s</h1>
<dl>
<dt>Checked at</dt><dd>%s</dd>
<dt>Flagged from</dt><dd>%s%% above the account's mean</dd>
<dt>Postings flagged</dt><dd>%d</dd>
<dt>Their sum</dt><dd>%s</dd>
<dt>Their mean excess</dt><dd>%s</dd>
</dl>
<table>
<thead>
<tr><th>Number</th><th>Account</th><th>Day</th><th>Amount</th><th>Mean</th><th>Excess</th></tr>
</thead>
<tbody>
%s
</tbody>
</table>
%s</body>
</html>
"""


def shown(anomaly_count: Column) -> Column:
    """Return the number of anomalies displayed in the report."""
    return least(anomaly_count, lit(REPORT_ROWS)).cast("int")


def count_overflow(anomaly_count: Column) -> Column:
    """Return the number of anomalies beyond the report's row limit, which appear only in the export."""
    return greatest(anomaly_count - REPORT_ROWS, lit(0))


def build_recipient_headers(recipients: Column) -> dict[str, Column]:
    """Build the recipient count and ``To`` header columns."""
    return {
        "recipient_count": array_size(recipients),
        "to_header": array_join(recipients, ", "),
    }


def subject(company: Column, anomaly_count: Column) -> Column:
    """Format the subject line of an alert."""
    return format_string(
        "%s: %d unusual ledger postings to check", company, anomaly_count
    )


def should_send_alert(run: Run) -> bool:
    """Return whether the run has alerts enabled and at least one recipient."""
    return run.alerts_enabled and bool(run.recipients)


def compute_alert_totals(anomalies: DataFrame) -> DataFrame:
    """Return one row with the count, total amount and unweighted mean deviation of all anomalies."""
    return anomalies.agg(
        count("*").alias("anomalies"),
        total("amount").alias("total_amount"),
        avg("pct_diff_from_avg").alias("mean_pct_diff"),
    )


def build_detail_rows(anomalies: DataFrame) -> DataFrame:
    """Format the first anomalies in listing order for the report table, and add the overflow count."""
    return get_top_n_rows(anomalies, REPORT_ROWS, ascending=LISTING_ORDER).select(
        "row_no",
        "accountnumber",
        "account",
        date_text(col("dtmdate")).alias("date_text"),
        money_text(col("amount")).alias("amount_text"),
        money_text(col("avg_amount")).alias("avg_text"),
        percent_text(col("pct_diff_from_avg")).alias("pct_text"),
        anomalies.agg(count_overflow(count("*"))).scalar().alias("more_anomalies"),
    )


def render_report(anomalies: DataFrame, run: Run, threshold: float) -> DataFrame:
    """Return one row with the run's summary metrics and HTML ``body``, or no rows if there are no anomalies."""
    row_html = format_string(
        _TABLE_ROW_TEMPLATE, *(html_text(col(name)) for name in _TABLE_COLUMNS)
    )
    sorted_rows = sort_array(collect_list(struct("row_no", row_html.alias("html"))))
    table_html = build_detail_rows(anomalies).agg(array_join(sorted_rows["html"], "\n"))
    anomaly_count = col("anomalies")
    overflow_count = col("more_anomalies")
    body = format_string(
        _PAGE_TEMPLATE,
        html_text(lit(run.company)),
        format_timestamp(timestamp_literal(run.as_of)),
        lit(f"{threshold:.15g}"),
        anomaly_count,
        "total_text",
        "deviation_text",
        table_html.scalar(),
        when(
            overflow_count > 0, format_string(_OVERFLOW_NOTE_TEMPLATE, overflow_count)
        ).otherwise(""),
    )
    return (
        compute_alert_totals(anomalies)
        .where(anomaly_count > 0)
        .select(
            anomaly_count,
            shown(anomaly_count).alias("shown"),
            count_overflow(anomaly_count).alias("more_anomalies"),
            money_text(col("total_amount")).alias("total_text"),
            percent_text(col("mean_pct_diff")).alias("deviation_text"),
        )
        .withColumn("body", body)
    )


def build_alert_message(anomalies: DataFrame, run: Run, threshold: float) -> DataFrame:
    """Build the outbox row for the run's alert email. Return no rows if there are no anomalies."""
    company = lit(run.company)
    recipients = lit(list(run.recipients)).cast("array<string>")
    return render_report(anomalies, run, threshold).select(
        company.alias("company"),
        timestamp_literal(run.as_of).alias("detection_date"),
        lit(run.sender).alias("sender"),
        recipients.alias("recipients"),
        *(
            header.alias(name)
            for name, header in build_recipient_headers(recipients).items()
        ),
        "anomalies",
        export_name(timestamp_literal(run.as_of)).alias("export_name"),
        subject(company, col("anomalies")).alias("subject"),
        "body",
    )
