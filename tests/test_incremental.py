"""Incremental merges match a full rebuild, even when interrupted or repeated."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col, month

from tallywatch import Coverage, schemas
from tallywatch.operators.detection import find_anomalies
from tallywatch.operators.rollup import roll_up
from tallywatch.plans.cases import CaseStore, ReportedPostings
from tallywatch.plans.incremental import (
    baseline_table,
    refresh_baselines,
    refresh_rollup,
    rollup_table,
)
from tallywatch.queries.history import ANOMALY_CASE_MERGE_SQL
from tallywatch.sources.folder import Folder
from tests import datasets
from tests.builders import (
    RUN,
    make_ledger,
    make_postings_with_anomalies,
    make_posting,
    stopped_before,
    make_history_row,
    table,
    values,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    find_plan_nodes,
    get_physical_plan,
    to_sorted_tuples,
)

PREVIOUS_COVERAGE = Coverage(datetime(2022, 6, 1), datetime(2023, 12, 1))
CURRENT_COVERAGE = Coverage(RUN.since)

for_both_tables = pytest.mark.parametrize(
    "open_table, refresh, rebuild",
    [
        (rollup_table, refresh_rollup, roll_up),
        (baseline_table, refresh_baselines, lambda ledger: ledger.debits().totals()),
    ],
    ids=["rollup", "baselines"],
)


@for_both_tables
def test_incremental_refresh_matches_full_rebuild(
    spark, folder, open_table, refresh, rebuild
):
    ledger = make_ledger(
        spark,
        [*datasets.awkward()["ledger_postings"], make_posting(77, 5, "2022-07-01")],
    )
    target = open_table(folder)
    refresh(target, ledger, PREVIOUS_COVERAGE)
    with stopped_before("version="):
        refresh(target, ledger, CURRENT_COVERAGE)
    for _ in range(2):
        refresh(target, ledger, CURRENT_COVERAGE)
    assert_same_rows(target.read(), rebuild(ledger.since(CURRENT_COVERAGE.since)))
    with pytest.raises(ValueError, match="move back"):
        refresh(target, ledger, PREVIOUS_COVERAGE)


@for_both_tables
def test_late_postings_at_high_watermark_are_counted_once(
    spark, folder, open_table, refresh, rebuild
):
    target = open_table(folder)
    postings = [make_posting(1, 5), make_posting(1, 10)]
    for new_postings, coverage in [
        ([], CURRENT_COVERAGE),
        ([make_posting(1, 10), make_posting(1, 90)], CURRENT_COVERAGE),
        (
            [make_posting(1, 7), make_posting(1, 3, "2024-01-10 12:00")],
            Coverage(datetime(2024, 1, 10, 6)),
        ),
    ]:
        postings += new_postings
        refresh(target, make_ledger(spark, postings), coverage)
        assert_same_rows(
            target.read(), rebuild(make_ledger(spark, postings).since(coverage.since))
        )


@pytest.mark.parametrize(
    "open_table, refresh, passes",
    [(rollup_table, refresh_rollup, 1), (baseline_table, refresh_baselines, 2)],
)
def test_refresh_avoids_redundant_ledger_scans(
    large_spark, tmp_path, open_table, refresh, passes
):
    ledger = make_ledger(
        large_spark,
        [make_posting(1, 5, "2023-06-01"), make_posting(1, 7), make_posting(2, 9)],
    )
    target = open_table(Folder(large_spark, str(tmp_path)))
    refresh(target, ledger, PREVIOUS_COVERAGE)
    postings, rows_read = with_read_counter(ledger.postings)
    refresh(target, replace(ledger, postings=postings), CURRENT_COVERAGE).collect()
    assert rows_read.value == 3 * passes


@pytest.mark.parametrize("max_versions", [1, 16])
def test_refresh_outcomes_use_only_previous_and_upserted_rows(
    spark, folder, max_versions
):
    late_arrival = {"loaded_at": "2024-01-10"}
    postings = [
        make_posting(1, 1, "2022-07-01"),
        make_posting(1, 2, "2023-03-02 08:00"),
        make_posting(1, 3, "2023-03-02 10:00"),
        *[make_posting(2, 4, "2023-06-01", accountnumber=None)] * 2,
        make_posting(2, 5, "2023-06-01", accountnumber=None, **late_arrival),
        make_posting(1, 6, "2023-07-01"),
        make_posting(1, None, "2023-07-01", **late_arrival),
        make_posting(2, 7, "2023-06-01", accountnumber="", **late_arrival),
        make_posting(None, 8),
        make_posting(1, 9, None),
    ]
    ledger = make_ledger(
        spark, postings, [(1, "Cash"), (2, None), (2, None), (None, "No id")]
    )
    target = replace(rollup_table(folder), max_versions=max_versions)
    assert (
        values(refresh_rollup(target, ledger, PREVIOUS_COVERAGE), "outcome")
        == ["inserted"] * 5
    )

    outcomes = refresh_rollup(target, ledger, CURRENT_COVERAGE)
    plan = get_physical_plan(outcomes)
    assert len(find_plan_nodes(plan, "Scan")) == 2 and not find_plan_nodes(
        plan, "Window"
    )
    assert outcomes.orderBy("dtmdate", "accountnumber").select(
        "old_amount", "amount", "outcome"
    ).collect() == [
        (1, None, "expired"),
        (2, None, "expired"),
        (3, 3, "kept"),
        (16, 26, "updated"),
        (None, 14, "inserted"),
        (6, 6, "updated"),
    ]
    assert_same_rows(
        outcomes.where("outcome <> 'expired'").drop("old_amount", "outcome"),
        target.read(),
    )
    assert (
        values(refresh_rollup(target, ledger, CURRENT_COVERAGE), "outcome")
        == ["kept"] * 4
    )


def test_case_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, folder, dataset_dir
):
    history = table(
        spark, schemas.HISTORY_SCHEMA, datasets.awkward()["anomaly_history"]
    )
    store = CaseStore(folder)
    store.merge(
        history.where((month("detection_date") == 2) & (col("anomaly_id") % 2 == 0))
    )
    with stopped_before("merged/batch"):
        store.merge(history)
    store.merge(history)
    assert_matches_sql(store.read(), ANOMALY_CASE_MERGE_SQL, dataset_dir("awkward"))


def test_cases_include_rows_appended_to_existing_run(spark, folder):
    rows = [make_history_row(1), make_history_row(2), make_history_row(3, accountid=2)]
    store = CaseStore(folder)
    for row_count in (1, 3, 3):
        store.follow(table(spark, schemas.HISTORY_SCHEMA, rows[:row_count]))
    assert to_sorted_tuples(
        store.read().select("accountid", "runs", "stored_rows", "latest_id")
    ) == [(1, 1, 2, 2), (2, 1, 1, 3)]


def test_report_new_skips_postings_added_to_history_after_initialization(spark, folder):
    rows = [make_history_row(1), make_history_row(2, accountid=2)]
    reported = ReportedPostings(folder)
    for row_count in (0, 1, 2, 2):
        reported.start_from(table(spark, schemas.HISTORY_SCHEMA, rows[:row_count]))
    anomalies = find_anomalies(make_ledger(spark, make_postings_with_anomalies(3)), 50)
    assert values(reported.report_new(anomalies, RUN.company), "accountid") == [3]


def test_posting_is_reported_once_per_company(spark, folder):
    reported = ReportedPostings(folder)
    reported.start_from(
        table(
            spark,
            schemas.HISTORY_SCHEMA,
            [make_history_row(1), make_history_row(2, accountid=2, company="B")],
        )
    )
    anomalies = find_anomalies(
        make_ledger(spark, make_postings_with_anomalies(3) * 2), 50
    )
    assert values(reported.report_new(anomalies, RUN.company), "accountid") == [
        2,
        2,
        3,
        3,
    ]
    assert reported.report_new(anomalies, RUN.company).isEmpty()
    assert reported.postings.read().count() == 4
