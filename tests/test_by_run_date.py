"""Tests for the backfill and the archive, whose run-date partitions can be rewritten independently."""

from datetime import date, time
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallywatch import schemas
from tallywatch.plans.archive import Archive, ArchiveMismatchError
from tallywatch.plans.backfill import Backfill, get_daily_run_times
from tallywatch.sources.tables import BatchTable
from tests.builders import (
    make_ledger,
    make_posting,
    stopped_before,
    make_history_row,
    table,
)
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_tuples

RUN_TIMESTAMPS = get_daily_run_times(date(2024, 1, 9), date(2024, 1, 11), time(9))


def list_partition_files(tmp_path, run_date):
    return sorted(tmp_path.glob(f"run_date={run_date}/part-*"))


@pytest.fixture
def history(spark):
    rows = [
        make_history_row(
            n, accountid=n * 7 % 11, detection_date=f"2024-02-0{n % 2 + 1} 09:00"
        )
        for n in range(40)
    ]
    return table(spark, schemas.HISTORY_SCHEMA, rows)


def test_backfill_resumes_and_reprocesses_single_partitions(spark, folder, tmp_path):
    ledger = make_ledger(
        spark,
        [
            make_posting(1, 10),
            make_posting(1, 90),
            make_posting(1, 95, loaded_at="2024-01-11 09:00"),
        ],
    )
    backfill = Backfill(folder)
    with stopped_before("run_date=2024-01-11"):
        backfill.replay(ledger, RUN_TIMESTAMPS, 30)
    assert backfill.runs.labels() == ["2024-01-09", "2024-01-10"]
    original_files = list_partition_files(tmp_path, "2024-01-10")

    assert backfill.replay(ledger, RUN_TIMESTAMPS, 30) == RUN_TIMESTAMPS[2:]
    summary = backfill.summary(RUN_TIMESTAMPS).orderBy("run_at").collect()
    assert [row[1:] for row in summary] == [(0, 0, 0, 0), (2, 1, 1, 90), (3, 2, 1, 185)]

    for threshold, lookback_days in ((500, 365), (30, 7)):
        with pytest.raises(ValueError, match="other parameters"):
            backfill.replay(ledger, RUN_TIMESTAMPS, threshold, lookback_days)
    backfill.replay(ledger, RUN_TIMESTAMPS[2:], 500, redo=True)
    assert to_sorted_tuples(backfill.summary(RUN_TIMESTAMPS[2:])) == [
        (RUN_TIMESTAMPS[2], 3, 0, 0, 0)
    ]
    assert list_partition_files(tmp_path, "2024-01-10") == original_files


def test_backfill_rejects_reversed_date_range():
    with pytest.raises(ValueError, match="before"):
        get_daily_run_times(date(2024, 1, 2), date(2024, 1, 1), time(9))


def test_archive_is_complete_sorted_and_rewritable_by_partition(
    history, folder, tmp_path
):
    archive = Archive(folder)
    archive.rewrite(history)
    day1_files = list_partition_files(tmp_path, "2024-02-01")
    day2_files = list_partition_files(tmp_path, "2024-02-02")
    archive.rewrite(history, only=[date(2024, 2, 2)])
    assert (
        list_partition_files(tmp_path, "2024-02-01") == day1_files
        and list_partition_files(tmp_path, "2024-02-02") != day2_files
    )
    assert_same_rows(archive.read().drop("run_date"), history)
    for part_file in list_partition_files(tmp_path, "*"):
        account_ids = pq.ParquetFile(part_file).read()["accountid"].to_pylist()
        assert account_ids == sorted(account_ids)
    assert "PartitionFilters: [isnotnull(run_date" in get_physical_plan(
        archive.read().where("run_date = DATE '2024-02-01'")
    )


def test_mismatched_archive_is_not_published(history, folder):
    original_write = BatchTable.write_partitioned
    archive = Archive(folder)
    with patch.object(
        BatchTable,
        "write_partitioned",
        lambda self, df: original_write(self, df.replace("1000", "1")),
    ):
        with pytest.raises(ArchiveMismatchError, match="2024-02-01"):
            archive.rewrite(history)
    assert archive.days.labels() == []
