"""CLI tests covering installation, the daily job and the supporting jobs."""

import json
import shutil

import pytest

from tallywatch import schemas
from tallywatch.cli import build_parser, main
from tallywatch.config import DEFAULT_SETTING_KEY
from tests.builders import make_postings_with_anomalies, make_history_row, table, values

LEDGER_ARGS = "--postings {0}/postings --accounts {0}/accounts"
AS_OF_ARGS = "--as-of 2024-03-01T09:00"
STORAGE_ARGS = "--history {0}/history --output {0}/out"
DETECT_COMMAND = f"detect {LEDGER_ARGS} {STORAGE_ARGS} --settings {{0}}/settings --company Acme --recipient a@ledger.example"
INBOX_ARGS = "--inbox {0}/postings --accounts {0}/accounts --output {0}/out"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    tables = {
        "postings": (schemas.POSTINGS_SCHEMA, make_postings_with_anomalies(2)),
        "accounts": (schemas.ACCOUNTS_SCHEMA, [(1, "Cash"), (2, "Bank")]),
        "fixed_settings": (schemas.SETTINGS_SCHEMA, [(DEFAULT_SETTING_KEY, "50")]),
        "profiles": (schemas.PROFILES_SCHEMA, [(1, "Acme", DEFAULT_SETTING_KEY)]),
        "staged": (schemas.STAGED_SCHEMA, [make_history_row(0, stage_id=1)]),
        "old_history": (schemas.HISTORY_SCHEMA, [make_history_row(1)]),
        "changes": (
            schemas.SETTING_CHANGES_SCHEMA,
            [("limit retail", "60", None, 1, "insert", "2024-02-01")],
        ),
        "lines": (schemas.EXTRACT_SCHEMA, [(1, "a.txt", "1|A|2024-01-10|5|")]),
    }
    for name, (schema, rows) in tables.items():
        table(spark, schema, rows).write.parquet(str(input_dir / name))
    (input_dir / "files").mkdir()
    (input_dir / "files" / "a.txt").write_text("1|A|2024-01-10|5|\n")
    return input_dir


@pytest.fixture
def command(spark, inputs, tmp_path):
    for source in inputs.iterdir():
        shutil.copytree(source, tmp_path / source.name)
    return lambda line: main([arg.format(tmp_path) for arg in line.split()], spark)


def test_install_set_threshold_and_detect(spark, command, tmp_path, capsys):
    table(spark, schemas.SETTINGS_SCHEMA, [("locale", "es")]).write.parquet(
        str(tmp_path / "settings")
    )
    assert command(f"{DETECT_COMMAND} {AS_OF_ARGS}") == 1
    assert json.loads(capsys.readouterr().out)["status"] == "bad_threshold"

    assert command("set-setting --settings {0}/settings --value 75") == 1
    assert (
        command(
            "install --history {0}/history --name installed --company Acme --settings {0}/settings"
        )
        == 0
    )
    assert command("set-setting --settings {0}/settings --value 75") == 0
    (tmp_path / "arguments").write_text("--as-of=2024-03-01 09:00\n")
    assert command(f"{DETECT_COMMAND} @{{0}}/arguments") == 0
    summary = json.loads(capsys.readouterr().out)
    assert (
        summary["threshold_used"],
        summary["records_saved"],
        summary["alert_queued"],
    ) == (75, 2, True)
    assert values(spark.table("installed"), "anomaly_id") == [1, 2]


@pytest.mark.parametrize(
    "line, written, rows",
    [
        (
            f"detect-profiles {LEDGER_ARGS} {STORAGE_ARGS} {AS_OF_ARGS} --profiles {{0}}/profiles --settings {{0}}/fixed_settings",
            "history",
            2,
        ),
        (
            f"detect-leniently {LEDGER_ARGS} {STORAGE_ARGS} {AS_OF_ARGS} --company Acme",
            "history",
            2,
        ),
        (
            f"detect-unreported {LEDGER_ARGS} {STORAGE_ARGS} {AS_OF_ARGS} --company Acme",
            "out/deliveries",
            2,
        ),
        (
            f"backfill {LEDGER_ARGS} --output {{0}}/out --first-day 2024-01-09 --last-day 2024-01-11",
            "out",
            4,
        ),
        ("ingest --lines {0}/lines --output {0}/out", "out/ledger", 1),
        ("ingest --files {0}/files --output {0}/out", "out/ledger", 1),
        ("stream-ingest --files {0}/files --output {0}/out", "out/ledger", 1),
        (
            "merge-settings --settings {0}/fixed_settings --changes {0}/changes",
            "fixed_settings/version=*",
            2,
        ),
        (
            f"import-history --staged {{0}}/staged {STORAGE_ARGS} --name feed --company Acme",
            "history",
            1,
        ),
        ("merge-cases --history {0}/old_history --output {0}/out", "out/cases", 1),
        (
            "look-up --history {0}/old_history --output {0}/out --run-dates 2024-02-01 2024-02-01",
            "out",
            1,
        ),
        (
            "archive --history {0}/old_history --output {0}/out --day 2024-02-01",
            "out",
            1,
        ),
        (f"refresh-rollup {LEDGER_ARGS} {AS_OF_ARGS} --output {{0}}/out", "out", 2),
        (f"refresh-baselines {LEDGER_ARGS} {AS_OF_ARGS} --output {{0}}/out", "out", 2),
        (
            f"stream-detect {INBOX_ARGS} --history {{0}}/history --settings {{0}}/fixed_settings --company Acme "
            "--lookback-days 40000",
            "history",
            2,
        ),
        (
            f"stream-frozen {INBOX_ARGS} --postings {{0}}/postings --as-of 2024-01-01",
            "out/findings",
            4,
        ),
        (f"stream-arrivals {INBOX_ARGS} {AS_OF_ARGS}", "out/findings", 2),
        (f"stream-statistics {INBOX_ARGS} {AS_OF_ARGS}", "out/statistics", 2),
        (f"stream-rollup {INBOX_ARGS} {AS_OF_ARGS}", "out/rollup", 2),
        ("stream-day-totals --inbox {0}/postings --output {0}/out", "out/totals", 2),
        ("stream-digests --history {0}/old_history --output {0}/out", "out/outbox", 1),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_writes_output_table(spark, command, tmp_path, line, written, rows):
    assert command(line) == 0
    assert spark.read.parquet(str(tmp_path / written)).count() == rows


def test_query_runs_by_name(command, data_root, capsys):
    assert command(f"query --name load_profile --data {data_root}/sf0.001") == 0
    assert "first_date" in capsys.readouterr().out


@pytest.mark.parametrize(
    "option", ["--lookback-days=-1", "--lookback-days=1.5", "--as-of=2024-03-01T09:00Z"]
)
def test_rejects_invalid_arguments(option):
    with pytest.raises(SystemExit):
        build_parser().parse_args([*DETECT_COMMAND.split(), option])
