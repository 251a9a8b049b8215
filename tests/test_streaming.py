"""Streaming jobs neither lose nor double-count rows when a micro-batch is replayed."""

from dataclasses import replace
from datetime import timedelta
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import hour

from tallywatch import Coverage, schemas
from tallywatch.functions.times import to_whole_seconds
from tallywatch.operators.detection import compute_account_statistics
from tallywatch.operators.history import build_run_digests
from tallywatch.operators.rollup import roll_up
from tallywatch.session import get_shuffle_partitions
from tallywatch.sources.folder import Folder
from tallywatch.sources.history import History
from tallywatch.sources.text_files import stream_lines
from tallywatch.streaming.alerts import AlertDigestStream
from tallywatch.streaming.detection import (
    RunningMeanDetection,
    FrozenBaselineDetection,
    RecurringDetection,
)
from tallywatch.streaming.ingest import IngestStream
from tallywatch.streaming.job import read_parquet_stream
from tallywatch.streaming.replay import MicroBatchReplay
from tallywatch.streaming.totals import (
    DailyTotalsStream,
    RollupStream,
    StatisticsStream,
)
from tests.builders import (
    RUN_TIMESTAMP,
    RUN,
    make_ledger,
    make_posting,
    make_threshold_settings,
    make_history_row,
    table,
    values,
)
from tests.compare import assert_same_rows, to_sorted_tuples

FIRST = [make_posting(1, 10), make_posting(1, 90), make_posting(2, 20)]
LATE_POSTINGS = [
    make_posting(account, debit, loaded_at="2024-02-10")
    for account, debit in ((1, 200), (2, 20), (3, 7))
]


@pytest.fixture
def ledger(spark):
    return make_ledger(spark, FIRST + LATE_POSTINGS)


@pytest.fixture
def replay(spark, folder):
    postings = table(spark, schemas.POSTINGS_SCHEMA, FIRST + LATE_POSTINGS)
    return MicroBatchReplay(
        postings, to_whole_seconds("loaded_at"), folder / "replay", deliveries=2
    )


def inject_crash_before_commit(job, stream):
    """Fail the job after it writes a micro-batch's output but before Spark commits the batch to the checkpoint."""
    process_batch = job.take

    def process_batch_then_fail(batch_df, label):
        process_batch(batch_df, label)
        raise RuntimeError("made-up crash")

    with patch.object(job, "take", process_batch_then_fail), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        job.catch_up(stream)


def run_with_crash(job, replay):
    assert replay.remaining() == 2
    replay.deliver()
    job.catch_up(replay.stream)
    replay.deliver()
    inject_crash_before_commit(job, replay.stream)
    job.catch_up(replay.stream)
    return job


def test_rollup_stream_matches_batch_result_after_crash(folder, ledger, replay):
    job = run_with_crash(RollupStream(folder, ledger.catalogue, RUN.since), replay)
    assert_same_rows(job.rollup.read(), roll_up(ledger))


def test_rollup_stream_reads_each_micro_batch_once(large_spark, tmp_path):
    expired = [make_posting(1, 5, "2020-01-01")] * 2
    edge_cases = [
        make_posting(2, 4, accountnumber=None),
        make_posting(1, None),
        make_posting(None, 8),
        make_posting(1, 9, None),
        make_posting(7, 1),
    ]
    batches = [
        expired,
        edge_cases * 2,
        [],
        [*edge_cases, make_posting(2, 3, "2024-01-11")],
    ]
    accounts = [(1, "Cash"), (1, "Till"), (2, None), (2, None), (None, "No id")]
    ledger = make_ledger(
        large_spark, [row for rows in batches for row in rows], accounts
    )
    job = RollupStream(
        Folder(large_spark, str(tmp_path / "job")), ledger.catalogue, RUN.since
    )
    input_dir, rows_read = str(tmp_path / "inbox"), []
    for rows in batches:
        table(large_spark, schemas.POSTINGS_SCHEMA, rows).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        query = job.start(
            read_parquet_stream(large_spark, input_dir, schemas.POSTINGS_SCHEMA)
        )
        query.awaitTermination()
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert_same_rows(job.rollup.read(), roll_up(ledger.since(RUN.since)))
    assert rows_read == [len(rows) for rows in batches]


def test_statistics_stream_matches_batch_result_after_crash(folder, ledger, replay):
    job = run_with_crash(StatisticsStream(folder, ledger.catalogue, RUN.since), replay)
    assert_same_rows(
        job.statistics.read().drop("last_loaded"), compute_account_statistics(ledger)
    )


def test_running_stream_processes_micro_batches_as_they_arrive(
    spark, folder, ledger, replay
):
    job = StatisticsStream(folder, ledger.catalogue, RUN.since)
    original_partitions = get_shuffle_partitions(spark)
    query = job.start(replay.stream, every="100 milliseconds")
    try:
        while replay.remaining():
            replay.deliver()
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == job.state_partitions()
        != original_partitions
    )
    assert get_shuffle_partitions(spark) == original_partitions
    assert values(job.statistics.read(), "count_transactions") == [1, 2, 3]


def test_daily_totals_track_late_postings_separately(folder, replay):
    job = run_with_crash(DailyTotalsStream(folder), replay)
    assert to_sorted_tuples(job.totals.read().drop("posting_day")) == [
        (1, 2, 100, 1, 200),
        (2, 1, 20, 1, 20),
        (3, 0, 0, 1, 7),
    ]
    assert values(job.late_postings.read(), "curdebit") == [7, 20, 200]


def test_running_mean_detection_preserves_earlier_flags_and_means(
    folder, ledger, replay
):
    job = run_with_crash(
        RunningMeanDetection(folder, ledger.catalogue, RUN.since, 50), replay
    )
    findings = job.findings.read().select("count_transactions", "amount", "avg_amount")
    assert to_sorted_tuples(findings) == [(2, 90, 50), (3, 200, 100)]


def test_frozen_baseline_detection_flags_outliers_and_missing_baselines(
    folder, ledger, replay
):
    baseline_coverage = Coverage(RUN.since, RUN_TIMESTAMP - timedelta(days=30))
    job = run_with_crash(
        FrozenBaselineDetection(folder, ledger, baseline_coverage, 50), replay
    )
    findings = job.findings.read().select("accountid", "avg_amount", "reason")
    assert to_sorted_tuples(findings) == [
        (1, 50, "above_mean"),
        (3, None, "no_baseline"),
    ]


def test_recurring_detection_reloads_threshold_and_reuses_run_timestamp_on_retry(
    spark, folder, replay
):
    history = History(folder / "history")
    hours = count()
    thresholds = count(50, 10)
    job = RecurringDetection(
        folder,
        history,
        read_accounts=lambda: table(spark, schemas.ACCOUNTS_SCHEMA, [(1, "Cash")]),
        read_settings=lambda: make_threshold_settings(spark, str(next(thresholds))),
        next_run=lambda: replace(
            RUN,
            as_of=RUN_TIMESTAMP + timedelta(hours=next(hours)),
            alerts_enabled=False,
        ),
    )
    run_with_crash(job, replay)
    stored = history.read().select(
        "anomaly_id", "amount", "threshold_used", hour("detection_date")
    )
    assert to_sorted_tuples(stored) == [(1, 90, 50, 9), (2, 200, 60, 10)]
    assert job.landed.read().count() == 6


def test_text_files_are_ingested_as_they_arrive(spark, folder, tmp_path):
    input_dir = tmp_path / "files"
    job = IngestStream(folder / "job")
    input_dir.mkdir()
    # Synthetic input with intentionally malformed lines.
    (input_dir / "a.txt").write_text("1|A|2024-01-10|5|\n\nbroken\n")
    inject_crash_before_commit(job, stream_lines(spark, str(input_dir)))
    (input_dir / "b.txt").write_text("1|A|||2\n1|A|||2\n")
    job.catch_up(stream_lines(spark, str(input_dir)))
    assert to_sorted_tuples(job.control_totals.read()) == [
        ("a.txt", 1, 2, 5),
        ("b.txt", 2, 0, -4),
    ]
    assert values(job.landing.quarantine.read(), "line_text") == ["", "broken"]
    assert job.landing.ledger.read().count() == 3


def test_run_spanning_micro_batches_produces_one_digest(spark, folder):
    history = History((folder / "history").create())
    job = AlertDigestStream(folder / "job")
    stream = read_parquet_stream(spark, history.folder.path, schemas.HISTORY_SCHEMA)
    history.append(
        table(
            spark,
            schemas.HISTORY_SCHEMA,
            [make_history_row(2), make_history_row(3, company="B")],
        ),
        "a",
        RUN_TIMESTAMP,
    )
    inject_crash_before_commit(job, stream)
    history.append(
        table(spark, schemas.HISTORY_SCHEMA, [make_history_row(1)]), "b", RUN_TIMESTAMP
    )
    job.catch_up(stream)
    assert_same_rows(job.outbox.read(), build_run_digests(history.read()))
    assert to_sorted_tuples(job.outbox.read().select("anomalies", "worst_id")) == [
        (1, 3),
        (2, 1),
    ]
