"""Tests for atomic, idempotent appends and upserts."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from tallywatch.schemas import DATE, LONG, STRING, schema
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable, KeyedTable, ingest_exactly_once
from tests.builders import stopped_before, table
from tests.compare import (
    sort_rows,
    find_plan_nodes,
    get_physical_plan,
    to_sorted_tuples,
)

KEY_VALUE_SCHEMA = schema(key=STRING, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: table(spark, KEY_VALUE_SCHEMA, rows)


def test_batch_append_is_atomic_and_idempotent(folder, pairs):
    batches = BatchTable(folder, KEY_VALUE_SCHEMA)
    with stopped_before("batch=one"):
        batches.append(pairs(("a", 0)), "one")
    assert batches.labels() == [] and batches.read().isEmpty()

    batches.append(pairs(("a", 1)), "one", {"by": "ñ"})
    batches.append(pairs(("a", 2)), "one")
    assert to_sorted_tuples(folder.spark.read.parquet(folder.path)) == [("a", 1, "one")]
    assert batches.batch("one").read_note() == {"by": "ñ"}


def test_path_traversal_in_batch_label_is_rejected(folder, pairs):
    with pytest.raises(ValueError, match="label"):
        BatchTable(folder, KEY_VALUE_SCHEMA).append(pairs(), "x/../../elsewhere")


def test_replaced_batches_are_archived_and_excluded_from_reads(folder, pairs, tmp_path):
    batches = BatchTable(folder, KEY_VALUE_SCHEMA)
    batches.append(pairs(("a", 1)), "one")
    batches.append(pairs(("b", 2)), "two")
    with batches.replacing() as staged:
        staged.append(pairs(("c", 3)), "two")
    assert to_sorted_tuples(batches.read()) == [("a", 1), ("c", 3)]
    assert list(tmp_path.glob("_replaced/*/batch=two/*.parquet"))


def test_merge_is_null_safe_and_idempotent_across_snapshots(folder, pairs):
    totals = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], max_versions=2)
    for label in ("one", "two", "two", "three", "one"):
        totals.merge(pairs((None, 1), (label, 10)), totals.sums(), label)
    assert dict(totals.read().collect()) == {None: 3, "one": 10, "two": 10, "three": 10}
    assert all("snapshot" in name for name in totals.read().inputFiles())

    for name in folder.children():
        if name.startswith("version=") and "snapshot" not in name:
            folder.set_aside(name)
    totals.merge(pairs((None, 1), ("three", 10)), totals.sums(), "three")
    assert dict(totals.read().collect())[None] == 3


def test_merge_reads_and_rewrites_only_affected_days(large_spark, tmp_path):
    table_schema = schema(posted=DATE, value=LONG)
    days = [date(2024, 1, day) for day in range(1, 21)]
    totals = KeyedTable(
        Folder(large_spark, str(tmp_path)),
        table_schema,
        ["posted"],
        max_versions=1,
        dated_by="posted",
    )
    totals.merge(
        table(large_spark, table_schema, [(day, 1) for day in [*days, None]]),
        totals.sums(),
        "load",
    )

    # Temporarily corrupt the unaffected files so that any attempt to read them fails.
    file_contents = {path: path.read_bytes() for path in tmp_path.glob("*/part-*")}
    unaffected = [
        path
        for path in file_contents
        if days[10] not in pq.ParquetFile(path).read()["posted"].to_pylist()
    ]
    assert len(unaffected) == len(file_contents) - 1 > 1
    for path in unaffected:
        path.write_bytes(b"made-up damage")
    totals.merge(
        table(large_spark, table_schema, [(days[10], 5)]), totals.sums(), "delivery"
    )
    for path in unaffected:
        path.write_bytes(file_contents[path])
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("*delivery*/part-*")
        )
        == 2
    )

    totals.upsert(table(large_spark, table_schema, []), "expiry", first_day=days[10])
    assert to_sorted_tuples(totals.read()) == sort_rows(
        [(None, 1), (days[10], 6), *((day, 1) for day in days[11:])]
    )


def test_only_overlapping_days_are_reaggregated_and_deduplicated(spark, folder):
    table_schema, (unchanged, updated, new) = schema(posted=DATE, value=LONG), (
        date(2024, 1, day) for day in (1, 2, 3)
    )
    totals = KeyedTable(folder, table_schema, ["posted"], dated_by="posted")
    totals.merge(
        table(spark, table_schema, [(unchanged, 10), (updated, 20)]),
        totals.sums(),
        "load",
    )
    batch_df = table(spark, table_schema, [(updated, 5), (new, 6), (None, 7)])
    combined = totals.combined(batch_df, [count("*").alias("value")])
    assert dict(combined.collect()) == {updated: 2, new: 6, None: 7}

    totals.merge(batch_df, totals.sums(), "first")
    plan = get_physical_plan(totals.read())
    dedup_scan, passthrough_scan = find_plan_nodes(plan, "Scan")
    [window] = find_plan_nodes(plan, "Window")
    assert plan.index(dedup_scan) < plan.index(window) < plan.index(passthrough_scan)
    assert [str(day) in dedup_scan for day in (unchanged, updated, new)] == [
        False,
        True,
        False,
    ]

    totals.merge(batch_df, totals.sums(), "second")
    assert to_sorted_tuples(totals.read()) == sort_rows(
        [(unchanged, 10), (updated, 30), (new, 12), (None, 14)]
    )


def test_merge_after_delete_ignores_previous_value(folder, pairs):
    totals = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    totals.upsert(pairs(("a", 1), ("b", 2)), "load")
    totals.upsert(
        pairs(("a", 1), ("b", 2)).selectExpr("*", "true AS deleted"),
        "purge",
        reason="test",
    )
    assert totals.note()["reason"] == "test"
    totals.merge(pairs(("a", 5)), totals.sums(), "reload")
    assert to_sorted_tuples(totals.read()) == [("a", 5)]


@pytest.mark.parametrize("place", ["_claimed/batch", "target/batch", "register/batch"])
def test_ingest_is_exactly_once_after_failure_at_any_step(folder, pairs, place):
    registry = BatchTable(folder / "register", schema(key=STRING))
    target = BatchTable(folder / "target", KEY_VALUE_SCHEMA)
    with stopped_before(place):
        ingest_exactly_once(pairs(("a", 1), ("a", 1)), registry, target.append)
    for _ in range(2):
        ingest_exactly_once(
            pairs(("a", 1), ("a", 1), ("b", 2)), registry, target.append
        )
    assert to_sorted_tuples(target.read()) == [("a", 1), ("a", 1), ("b", 2)]


def test_resuming_incomplete_load_fails_without_original_rows(folder, pairs):
    registry = BatchTable(folder / "register", schema(key=STRING))
    target = BatchTable(folder / "target", KEY_VALUE_SCHEMA)
    with stopped_before("target/batch"):
        ingest_exactly_once(pairs(("a", 1)), registry, target.append)
    with pytest.raises(ValueError, match="unfinished"):
        ingest_exactly_once(pairs(("b", 2)), registry, target.append)
