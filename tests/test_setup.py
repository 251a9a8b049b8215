"""Tests for installation, settings updates and the rollup view."""

import os
from datetime import datetime, timedelta

import pytest

from tallywatch import schemas
from tallywatch.config import DEFAULT_SETTING_KEY
from tallywatch.plans import setup, views
from tallywatch.sources.folder import Folder
from tallywatch.sources.history import COLUMN_COMMENTS, TABLE_COMMENT, History
from tallywatch.sources.settings import Settings
from tests import datasets
from tests.builders import (
    make_posting,
    make_threshold_settings,
    stopped_before,
    table,
    values,
)
from tests.compare import sort_rows, to_sorted_tuples

INSERT = """INSERT INTO described (anomaly_id, accountid, accountnumber, account, dtmdate, amount, avg_amount,
    pct_diff_from_avg, threshold_used) VALUES (7, 1, '{number}', 'Cash', TIMESTAMP_NTZ '2024-01-10', 9, 5, 80, 50)"""


def keys(spark, *names):
    return table(spark, schemas.SETTINGS_SCHEMA, [(name,) for name in names]).select(
        "settingkey"
    )


def test_install_creates_history_with_types_and_comments_when_settings_are_missing(
    spark, folder, caplog
):
    # The catalog would resolve a relative path against its warehouse directory.
    history = History(Folder(spark, os.path.relpath(folder.path)) / "the history")
    missing_settings = Settings(folder / "settings")
    assert setup.install(
        history, "described", "O'Neil \\ Co", missing_settings, keys(spark)
    ).isEmpty()
    assert "no settings table" in caplog.text
    assert spark.catalog.getTable("described").description == TABLE_COMMENT
    assert {
        column.name: column.description
        for column in spark.catalog.listColumns("described")
    } == COLUMN_COMMENTS

    spark.sql(INSERT.format(number="1000"))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(INSERT.format(number="9" * 51))
    setup.install(
        History(folder / "elsewhere"),
        "described",
        "Other",
        missing_settings,
        keys(spark),
    )
    [row] = spark.table("described").collect()
    assert row.company == "O'Neil \\ Co" and abs(
        row.created_at - datetime.now()
    ) < timedelta(days=1)
    assert history.highest_id() == 7


def test_seed_settings_inserts_only_missing_keys(spark, folder):
    settings = Settings.copy_of(make_threshold_settings(spark, None), folder)
    seed_keys = keys(spark, "retail", "retail")
    assert values(setup.seed_settings(settings, seed_keys), "settingkey") == ["retail"]
    assert setup.seed_settings(settings, seed_keys).isEmpty()
    assert {row[:2] for row in settings.read().collect()} == {
        (DEFAULT_SETTING_KEY, None),
        ("retail", "50"),
    }


def test_interrupted_update_preserves_previous_version(spark, folder):
    settings = Settings(folder / "plain")
    make_threshold_settings(spark, "50").write.parquet(settings.folder.path)
    with stopped_before("version="):
        setup.update_setting(settings, DEFAULT_SETTING_KEY, "75")
    assert values(settings.read(), "settingvalue") == ["50"]
    setup.update_setting(settings, DEFAULT_SETTING_KEY, "75")
    assert not setup.update_setting(settings, "absent", "1")
    assert values(settings.read(), "settingvalue") == ["75"]


def test_merge_matches_applying_changes_sequentially(spark, folder):
    tables = datasets.awkward()
    expected = [[*row.values(), None] for row in tables["app_settings"]]
    for change in sorted(
        tables["setting_changes"], key=lambda row: (row["changed_at"], row["change_id"])
    ):
        kind = change["change_kind"].strip().lower()
        matching = [row for row in expected if row[0] == change["settingkey"]]
        if kind == "insert" and not matching:
            expected.append(
                [change[name] for name in (*schemas.SETTINGS_SCHEMA.names, "change_id")]
            )
        for row in matching if kind == "update" else ():
            row[1], row[3] = change["settingvalue"], change["change_id"]

    settings = Settings.copy_of(
        table(spark, schemas.SETTINGS_SCHEMA, tables["app_settings"]), folder
    )
    setup.merge_changes(
        settings,
        table(spark, schemas.SETTING_CHANGES_SCHEMA, tables["setting_changes"]),
    )
    assert to_sorted_tuples(settings.read()) == sort_rows(expected)


def test_rollup_view_filters_relative_to_current_time(spark):
    recent, expired = (datetime.now() - timedelta(days=age) for age in (300, 400))
    postings = [
        make_posting(1, 1000, recent),
        make_posting(1, None, recent, curcredit=2234.5),
        make_posting(1, 5, expired),
    ]
    table(spark, schemas.POSTINGS_SCHEMA, postings).write.saveAsTable("viewed_postings")
    table(spark, schemas.ACCOUNTS_SCHEMA, [(1, "Cash")]).write.saveAsTable(
        "viewed_accounts"
    )
    for _ in range(2):
        views.store_rollup_view(
            spark, "stored_rollup", "viewed_postings", "viewed_accounts"
        )
    [row] = views.check_rollup_view(spark, "stored_rollup").collect()
    assert (row.total_text, row.account_text, row.amount_text) == (
        "1",
        "Cash".ljust(30),
        "$-1,234.50",
    )


def test_missing_view_logs_warning(spark, caplog):
    assert views.check_rollup_view(spark, "no_such_view").isEmpty()
    assert "no_such_view" in caplog.text


def test_sql_injection_in_view_name_is_rejected(spark):
    with pytest.raises(ValueError, match="plain"):
        views.store_rollup_view(spark, "v AS SELECT 1 --", "postings", "accounts")
