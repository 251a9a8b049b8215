"""Tests for broadcast size checks and salted joins."""

import pytest
from pyspark.sql.functions import col, lit, when

from tallywatch.operators.joins import (
    ROW_BYTES,
    TableSize,
    get_broadcast_threshold,
    lookup_join,
    salted_join,
)
from tests.compare import (
    assert_same_rows,
    largest_partition_share,
    find_plan_nodes,
    get_physical_plan,
)


@pytest.fixture
def facts(large_spark):
    """Return a skewed fact table: two thirds of the rows are identical with key 0, and some keys are null."""
    key = when(col("id") % 3 > 0, 0).when(col("id") % 50 > 0, col("id"))
    return large_spark.range(0, 6000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def dimension(large_spark):
    """Return a dimension table of even keys, with a narrower join key type than the fact table."""
    return large_spark.range(0, 6000, 2).select(
        col("id").cast("int").alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, how):
    with_duplicates = dimension.union(dimension.where("key < 10"))
    assert_same_rows(
        salted_join(facts, with_duplicates, ["key"], how),
        facts.join(with_duplicates, "key", how),
    )


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(facts, dimension):
    assert largest_partition_share(facts.join(dimension, "key", "left")) > 0.66
    assert (
        largest_partition_share(salted_join(facts, dimension, ["key"], "left")) < 0.45
    )


def test_salted_join_rejects_outer_join_on_replicated_side(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, dimension, ["key"], "full")


def test_lookup_table_is_broadcast_only_within_threshold(large_spark, facts, dimension):
    lookup = dimension.withColumn("name", lit("ñ" * 10))
    assert TableSize.of(lookup) == TableSize(rows=3000, text_bytes=60000)
    for threshold, expected in (
        (3000 * ROW_BYTES + 60000, True),
        (3000 * ROW_BYTES + 59999, False),
    ):
        large_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        broadcasts = find_plan_nodes(
            get_physical_plan(lookup_join(facts, lookup, ["key"])), "BroadcastExchange"
        )
        assert (
            any("value" in node and "_salt" not in node for node in broadcasts)
            is expected
        )


@pytest.mark.parametrize(
    "setting, size",
    [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_parses_size_units(large_spark, setting, size):
    large_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(large_spark) == size
