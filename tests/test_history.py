"""History appends and lookups do not read the partitions of unrelated runs."""

from datetime import date

from tallywatch import schemas
from tallywatch.sources.history import History
from tests.builders import RUN_TIMESTAMP, make_history_row, table, values

FIRST, SECOND = date(2024, 2, 1), date(2024, 2, 2)


def rows(spark, **ids_by_boundary: int):
    """Build a history DataFrame with one row per ID, detected at the boundary timestamp its keyword names."""
    timestamps = {
        "before": "2024-01-31 23:59:59.999999",
        "opening": "2024-02-01",
        "closing": "2024-02-02 23:59:59.999999",
    }
    records = [
        make_history_row(n, accountid=n % 2, detection_date=timestamps[name])
        for name, n in ids_by_boundary.items()
    ]
    return table(spark, schemas.HISTORY_SCHEMA, records)


def test_prunes_partitions_of_other_run_dates(spark, folder, tmp_path):
    history = History(folder)
    history.load(rows(spark, before=9, opening=2), "one")
    assert values(history.by_account(1), "anomaly_id") == [9]
    assert (
        history.by_transaction_date(date(2024, 1, 10), date(2024, 1, 10)).count() == 2
    )
    # Corrupt the file so that any attempt to read it fails.
    [pruned_file] = tmp_path.glob("batch=one/run_date=2024-01-31/part-*")
    pruned_file.write_bytes(b"made-up damage")

    assert history.highest_id() == 9
    history.append(rows(spark, closing=10), "two", RUN_TIMESTAMP)
    assert values(history.by_run_date(FIRST, SECOND), "anomaly_id") == [2, 10]
    assert history.highest_id() == 10


def test_includes_files_from_external_writers(spark, folder):
    history = History(folder)
    history.load(rows(spark, opening=1), "one")
    rows(spark, before=8, closing=7).write.mode("append").parquet(folder.path)
    assert history.highest_id() == 8
    assert values(history.by_run_date(FIRST, SECOND), "anomaly_id") == [1, 7]
