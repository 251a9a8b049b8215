"""Tests for distributed row numbering and running aggregates against window functions and brute-force results."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, row_number, when

from tallywatch.operators.ordering import (
    as_of,
    add_cumulative_sum,
    get_top_n_rows,
    add_global_row_number,
    compute_running_aggregates,
)
from tallywatch.schemas import LONG, schema
from tests.builders import table, values
from tests.compare import (
    assert_same_rows,
    sort_rows,
    largest_partition_share,
    to_sorted_tuples,
)


@pytest.fixture
def rows(large_spark):
    """Return a skewed DataFrame with two thirds of its rows in group 7."""
    group = when(col("id") % 3 > 0, 7).otherwise(col("id") % 17)
    return large_spark.range(0, 3000, numPartitions=12).select(
        "id", group.alias("group"), (F.hash("id") % 100).cast("long").alias("value")
    )


def test_row_numbers_are_consecutive_and_ordered_across_partitions(rows):
    numbered = add_global_row_number(
        rows.select("group").coalesce(1), ["group"], "number", after=2**40
    )
    assert [tuple(row) for row in numbered.collect()] == list(
        enumerate(values(rows, "group"), start=2**40 + 1)
    )
    assert largest_partition_share(numbered) < 0.35


def test_row_numbers_are_stable_across_task_retries(rows):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise RuntimeError("made-up loss of a task")

    numbered = add_global_row_number(
        rows.mapInArrow(fail_once, rows.schema), ["value", "id"], "number"
    )
    expected = rows.select(row_number().over(Window.orderBy("value", "id")), "*")
    assert_same_rows(numbered.mapInArrow(fail_once, numbered.schema), expected)


def test_row_numbering_handles_empty_input(rows):
    assert add_global_row_number(rows.where("id < 0"), ["id"], "number").isEmpty()


def test_top_n_respects_mixed_sort_directions_and_null_ordering(rows):
    rows = rows.withColumns(
        {name: nullif(col(name) % 3, lit(0)) for name in ("group", "value")}
    ).where("id < 40")
    row_no = (
        row_number().over(Window.orderBy(desc("group"), "value", "id")).alias("row_no")
    )
    top_rows = get_top_n_rows(rows, 38, descending=["group"], ascending=["value", "id"])
    assert_same_rows(top_rows, rows.select(row_no, "*").where("row_no <= 38"))


def test_cumulative_sum_matches_window_sum(rows):
    order = [desc("group"), "id"]
    actual, total = add_cumulative_sum(rows, order, "value", "sum")
    assert total == sum(values(rows, "value"))
    assert_same_rows(
        actual, rows.withColumn("sum", F.sum("value").over(Window.orderBy(*order)))
    )


def test_running_aggregates_carry_across_partitions(rows):
    window = Window.partitionBy("group").orderBy("id")
    expected = rows.select(
        "id", "group", F.sum("value").over(window), F.min("value").over(window)
    )
    df = rows.withColumn("lowest", col("value"))
    assert_same_rows(
        compute_running_aggregates(
            df, ["group"], ["id"], {"value": F.sum, "lowest": F.min}
        ),
        expected,
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_matches_range_join(large_spark, inclusive):
    rng = random.Random(3)
    probes = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(12)) for _ in range(200)]
    events = [
        (rng.choice([1, 1, 1, 2, 4]), rng.randrange(12), rng.randrange(9))
        for _ in range(200)
    ]

    def compute_expected_row(group, time):
        matches = [
            value
            for key, event_time, value in events
            if key == group and event_time < time + inclusive
        ]
        return group, time, sum(matches) if matches else None

    probes_df = table(large_spark, schema(group=LONG, time=LONG), probes)
    events_df = table(large_spark, schema(group=LONG, time=LONG, value=LONG), events)
    actual = as_of(probes_df, events_df, ["group"], "time", {"value": F.sum}, inclusive)
    assert to_sorted_tuples(actual) == sort_rows(
        compute_expected_row(*probe) for probe in probes
    )
