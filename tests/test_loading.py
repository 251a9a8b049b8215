"""Tests for ingesting export files and unvalidated anomalies, and for quarantining invalid records."""

import math
from datetime import date, datetime

from tallywatch import schemas
from tallywatch.operators.feed import summarize_daily_arrivals
from tallywatch.plans.ingest import FolderLoadResult, LandingZone
from tallywatch.plans.quarantine import detect_with_quarantine, import_staged
from tallywatch.sources.dataset import read_table
from tallywatch.sources.history import History
from tallywatch.sources.text_files import read_lines
from tests.builders import (
    RUN_TIMESTAMP,
    RUN,
    make_ledger,
    make_postings_with_anomalies,
    make_posting,
    stopped_before,
    make_history_row,
    table,
    values,
)
from tests.compare import to_sorted_tuples


def test_text_files_are_loaded_once(spark, folder, tmp_path):
    input_dir = tmp_path / "files"
    landing = LandingZone(folder / "landing")
    input_dir.mkdir()
    # Synthetic input with intentionally malformed lines.
    (input_dir / "a +1.txt").write_text(
        "accountid|n|d|x|y\n1|A|2024-01-10|5|\r\n1|A|2024-01-10|5|\n1|A|soon|5|\n"
    )
    with stopped_before("quarantine/batch"):
        landing.ingest_folder(str(input_dir), RUN_TIMESTAMP)
    (input_dir / "b.txt").write_text("2|B|||7.5")
    for _ in range(2):
        landing.ingest_folder(str(input_dir), RUN_TIMESTAMP)
    landing.ingest(read_lines(spark, [str(input_dir)]), RUN_TIMESTAMP)

    postings = read_table(spark, landing.ledger.folder.path, schemas.POSTINGS_SCHEMA)
    assert to_sorted_tuples(postings.select("accountid", "loaded_at")) == [
        (1, RUN_TIMESTAMP),
        (1, RUN_TIMESTAMP),
        (2, RUN_TIMESTAMP),
    ]
    assert to_sorted_tuples(landing.quarantine.read().drop("line_id")) == [
        ("a +1.txt", "1|A|soon|5|", "bad_date"),
        ("a +1.txt", "accountid|n|d|x|y", "header"),
    ]


def test_special_character_and_duplicate_file_names_load_once_with_unique_ids(
    folder, tmp_path
):
    landing = LandingZone(folder / "landing")
    names = [
        "jan/gl[1].txt",
        "jan/gl1.txt",
        "jan/{a,b}.txt",
        "jan/*.txt",
        "jan/gl?%20.txt",
        "feb[2]/gl1.txt",
    ]
    for account, name in enumerate(names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{account}|A|2024-01-10|5|\nmade-up bad line\n")
    results = [
        landing.ingest_folder(str(tmp_path / month), RUN_TIMESTAMP)
        for month in ("jan", "feb[2]", "jan")
    ]
    assert results == [
        FolderLoadResult(5, 0),
        FolderLoadResult(1, 0),
        FolderLoadResult(0, 5),
    ]
    assert values(landing.ledger.read(), "accountid") == list(range(6))
    assert len(set(values(landing.outcomes(), "line_id"))) == 12


def test_restarted_import_assigns_next_available_ids(spark, folder):
    staged_rows = [
        make_history_row(0, stage_id=1, company=None, amount=math.nan),
        make_history_row(0, stage_id=2),
    ]
    staged = table(spark, schemas.STAGED_SCHEMA, staged_rows)
    history = History(folder / "history")
    with stopped_before("history/batch"):
        import_staged(staged, history, folder, "feed", "Default Co", RUN_TIMESTAMP)
    history.append(
        table(spark, schemas.HISTORY_SCHEMA, [make_history_row(1)]),
        "meanwhile",
        RUN_TIMESTAMP,
    )
    for _ in range(2):
        outcomes = import_staged(
            staged, history, folder, "feed", "Default Co", RUN_TIMESTAMP
        )

    assert [row[:3] for row in to_sorted_tuples(outcomes)] == [
        (1, "amount", None),
        (2, None, 2),
    ]
    assert values(history.read(), "anomaly_id") == [1, 2]
    [rejected] = spark.read.parquet((folder / "quarantine").path).collect()
    assert rejected.company is None and math.isnan(rejected.amount)


def test_every_anomaly_is_stored_or_quarantined(spark, folder):
    ledger = make_ledger(
        spark,
        make_postings_with_anomalies(3),
        [(1, "Cash"), (2, "n" * 3000), (3, "Bank")],
    )
    history = History(folder / "history")
    for _ in range(2):
        assert detect_with_quarantine(ledger, RUN, 50, history, folder).count() == 3
    assert to_sorted_tuples(history.read().select("anomaly_id", "accountid")) == [
        (1, 1),
        (2, 3),
    ]
    quarantined = spark.read.parquet((folder / "quarantine").path)
    assert to_sorted_tuples(quarantined.select("account", "rejected_for")) == [
        ("n" * 3000, "account")
    ]


def test_daily_arrivals_flag_days_with_half_or_zero_volume(spark):
    daily_counts = {
        "2024-01-08": 3,
        "2024-01-15": 5,
        "2024-01-22": 90,
        "2024-01-29": 2,
        "2024-01-31": 1,
    }
    postings = table(
        spark,
        schemas.POSTINGS_SCHEMA,
        [
            make_posting(1, 5, day)
            for day, count in daily_counts.items()
            for _ in range(count)
        ],
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            summarize_daily_arrivals(postings, date(2024, 1, 29), date(2024, 1, 31))
        )
    ] == [
        (2, 1, datetime(2024, 1, 29), 4, "thin"),
        (0, 0, datetime(2024, 1, 29), 0, "silent"),
        (1, 1, datetime(2024, 1, 31), 0, "ok"),
    ]
