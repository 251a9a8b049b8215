"""Tests for the HTML report, the outbox row and the human-readable exports."""

import csv
import html
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tallywatch.operators import report
from tallywatch.operators.detection import find_anomalies, with_run_metadata
from tallywatch.queries import alerts
from tallywatch.queries.detection import ANOMALY_TOTALS_SQL
from tests.builders import RUN_TIMESTAMP, RUN, make_ledger, make_postings_with_anomalies
from tests.compare import run_sql, to_sorted_tuples
from tests.datasets import EDGE_CASE_TEXTS


def make_anomalies_for_accounts(spark, account_names):
    ledger = make_ledger(
        spark,
        make_postings_with_anomalies(len(account_names))[::-1],
        enumerate(account_names, start=1),
    )
    return with_run_metadata(find_anomalies(ledger, 50), RUN, 50)


def parse_table_cells(body):
    rows = re.findall(r"<tr>(<td>.*?)</tr>", body, re.DOTALL)
    return [
        [html.unescape(cell) for cell in re.findall(r"<td>([^<>]*)</td>", row)]
        for row in rows
    ]


@pytest.mark.parametrize("count, more", [(50, 0), (51, 1)])
def test_report_truncates_to_fifty_rows_and_shows_omitted_count(spark, count, more):
    [report_row] = report.render_report(
        make_anomalies_for_accounts(spark, ["Cash"] * count), RUN, 62.5
    ).collect()
    assert report_row[:5] == (count, 50, more, f"${90 * count:,}.00", "80.00%")
    assert parse_table_cells(report_row.body) == [
        [f"{account}000", "Cash", "2024-01-10", "$90.00", "$50.00", "80.00%"]
        for account in range(1, 51)
    ]
    for expected_text in (
        RUN.company,
        "2024-03-01 09:00:00",
        "62.5%",
        f">{count}<",
        report_row.total_text,
    ):
        assert expected_text in report_row.body
    assert re.findall(r"(\d+) more", report_row.body) == ["1"] * more


def test_report_escapes_all_text(spark):
    anomalies = make_anomalies_for_accounts(spark, [*EDGE_CASE_TEXTS, None])
    [report_row] = report.render_report(
        anomalies, replace(RUN, company="<b>R&D"), 50
    ).collect()
    assert [cells[1] for cells in parse_table_cells(report_row.body)] == [
        *EDGE_CASE_TEXTS,
        "",
    ]
    assert "&lt;b&gt;R&amp;D" in report_row.body


def test_no_alert_message_without_anomalies(spark):
    assert report.build_alert_message(
        make_anomalies_for_accounts(spark, []), RUN, 50
    ).isEmpty()


def test_alert_message_has_required_email_fields(spark):
    recipients = ["a@ledger.example", "b@ledger.example"]
    run = replace(RUN, recipients=tuple(recipients))
    [message] = report.build_alert_message(
        make_anomalies_for_accounts(spark, ["Cash"] * 1001), run, 50
    ).collect()
    assert message[:7] == (
        run.company,
        RUN_TIMESTAMP,
        run.sender,
        recipients,
        2,
        ", ".join(recipients),
        1001,
    )
    assert message.export_name == run.export_name == "anomalies_20240301_090000.csv"
    assert run.company in message.subject and "1001" in message.subject


def test_report_and_outbox_match_sql_on_edge_case_data(large_spark, dataset_dir):
    data_dir = dataset_dir("awkward")
    [totals] = run_sql(ANOMALY_TOTALS_SQL, data_dir).to_pylist()
    expected_rows = sorted(to_sorted_tuples(run_sql(alerts.REPORT_ROWS_SQL, data_dir)))
    [report_row] = alerts.alert_report(large_spark, data_dir).collect()
    assert report_row[:3] == (totals["anomalies"], 50, totals["anomalies"] - 50)
    assert report_row[3:5] == (
        f"${totals['total_amount']:,.2f}",
        f"{totals['mean_pct_diff']:.2f}%",
    )
    assert parse_table_cells(report_row.body) == [
        [cell or "" for cell in row[1:-1]] for row in expected_rows
    ]

    [message] = alerts.alert_outbox(large_spark, data_dir).collect()
    assert (message.anomalies, message.recipient_count, message.body) == (
        report_row.anomalies,
        2,
        report_row.body,
    )
