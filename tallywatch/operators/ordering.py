"""Row numbers, running totals and as-of lookups that avoid moving a whole table or large group into one task.

Rows are split into range partitions of roughly equal size. Each partition is processed independently and
then adjusted by an offset from the preceding partitions, which requires at most two summary rows per partition.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode,
    signum,
    spark_partition_id,
    split,
    struct,
    when,
)

from tallywatch.operators.joins import HotKeys
from tallywatch.session import checkpoint

SortOrder = Sequence[Column | str]
Aggregates = Mapping[str, Callable[[str], Column]]

SLICE_COL = "_slice"
POSITION_COL = "_position"
# monotonically_increasing_id() keeps a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1
# Histogram buckets per natural log unit. All doubles fit in at most 180,000 buckets.
_BUCKETS_PER_LOG = 128


def range_partition_with_positions(
    materialized: DataFrame, order_by: SortOrder
) -> DataFrame:
    """Range-partition and sort a materialized DataFrame, adding :data:`SLICE_COL` and :data:`POSITION_COL`.

    A row's position in storage breaks ties, so duplicate rows are distributed across partitions, deterministically
    on retries. Each action recomputes the range boundaries, so the result must also be materialized.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return (
        materialized.withColumn("_id", monotonically_increasing_id())
        .repartitionByRange(*order_by, "_id")
        .sortWithinPartitions(*order_by)
        .select(
            *materialized.columns,
            spark_partition_id().alias(SLICE_COL),
            position.alias(POSITION_COL),
        )
    )


def _materialize_range_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and checkpoint ``df``. The input is checkpointed too, so range sampling does not recompute it."""
    return checkpoint(range_partition_with_positions(checkpoint(df), order_by))


def _compute_partition_offsets(
    partitioned: DataFrame, weight: Column
) -> tuple[Column, int | Decimal]:
    """Return a column with the total weight of all preceding partitions, and the total weight of the table."""
    partition_totals = partitioned.groupBy(SLICE_COL).agg(F.sum(weight).alias("weight"))
    weights = dict(partition_totals.collect())
    ordered_weights = (
        weights.get(partition_id, 0)
        for partition_id in range(max(weights, default=0) + 1)
    )
    offsets = list(accumulate(ordered_weights, initial=0))
    dtype = partition_totals.schema["weight"].dataType.simpleString()
    offset_array = split(lit(" ".join(map(str, offsets))), " ").cast(f"array<{dtype}>")
    return offset_array[col(SLICE_COL)], offsets[-1]


def assign_row_numbers_from_positions(
    partitioned: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Number the rows of a materialized :func:`range_partition_with_positions` result, starting at ``after + 1``."""
    offset, _ = _compute_partition_offsets(partitioned, lit(1))
    return partitioned.select(
        (offset + col(POSITION_COL) + (after + 1)).alias(output_col), "*"
    ).drop(SLICE_COL, POSITION_COL)


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``.

    The result's partitions follow the sort order, as do the files written from it.
    """
    return assign_row_numbers_from_positions(
        _materialize_range_partitions(df, order_by), output_col, after
    )


def rank_top_values(
    values: DataFrame, top_fractions: Sequence[Fraction]
) -> tuple[DataFrame, int]:
    """Rank a column of doubles with just enough resolution to find the cutoff for each of ``top_fractions``.

    Returns a DataFrame and the total value count. Each row has a ``value`` and the count of values at or above it
    (``reaching``); the values on both sides of every cutoff are included. Values are counted in a histogram, and
    only buckets that contain a cutoff are expanded and sorted.
    """
    value = col("value")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG)
    values = checkpoint(values.toDF("value"))
    histogram = sorted(values.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = list(accumulate(count for _, count in histogram))
    cutoff_indices = (
        bisect_right(cumulative_counts, math.floor(cumulative_counts[-1] * fraction))
        for fraction in top_fractions
        if cumulative_counts
    )
    cutoff_buckets = [
        histogram[index][0] for index in cutoff_indices if index < len(histogram)
    ]
    groups = values.groupBy(bucket, when(bucket.isin(cutoff_buckets), value)).agg(
        F.min(value), F.count("*")
    )
    return add_cumulative_sum(
        groups.toDF("bucket", "part", "value", "count"),
        [desc("value")],
        "count",
        "reaching",
    )


def add_cumulative_sum(
    df: DataFrame, order_by: SortOrder, weight_col: str, output_col: str
) -> tuple[DataFrame, int | Decimal]:
    """Add the running sum of a non-null ``weight_col`` over the whole table; also return the grand total."""
    partitioned = _materialize_range_partitions(df, order_by)
    offset, grand_total = _compute_partition_offsets(partitioned, col(weight_col))
    running_window = (
        Window.partitionBy(SLICE_COL)
        .orderBy(POSITION_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.select(
            *df.columns,
            (offset + F.sum(weight_col).over(running_window)).alias(output_col),
        ),
        grand_total,
    )


def compute_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    aggregates: Aggregates,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running sum, minimum or maximum within its group.

    Skewed groups are split across range partitions; the others use a plain window, which saves a
    shuffle. The ``group_cols`` must not contain nulls.
    """
    df = checkpoint(df)
    hot_groups = HotKeys.of(df, group_cols)
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_exprs = {
        name: agg_func(name).over(running_window)
        for name, agg_func in aggregates.items()
    }
    if not hot_groups.pieces:
        return df.withColumns(window_exprs)
    is_hot = hot_groups.bucket.isin(list(hot_groups.pieces))
    hot_results = _compute_partitioned_running_aggregates(
        df.where(is_hot), group_cols, order_by, aggregates
    )
    return df.where(~is_hot).withColumns(window_exprs).union(hot_results)


def _compute_partitioned_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    aggregates: Aggregates,
) -> DataFrame:
    partitioned = checkpoint(
        range_partition_with_positions(df, [*group_cols, *order_by])
    )
    boundary_groups = partitioned.where(col(POSITION_COL) == 0).select(*group_cols)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_rows = (
        partitioned.join(broadcast(boundary_groups), list(group_cols), "left_semi")
        .groupBy(SLICE_COL, *group_cols)
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
        .withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, agg_func in aggregates.items()
            }
        )
        .withColumn(POSITION_COL, lit(-1))
    )
    running_window = (
        Window.partitionBy(SLICE_COL, *group_cols)
        .orderBy(POSITION_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in aggregates.items()
            }
        )
        .where(col(POSITION_COL) >= 0)
        .select(*df.columns)
    )


def as_of(
    probes: DataFrame,
    events: DataFrame,
    group_cols: Sequence[str],
    time_col: Column | str,
    aggregates: Aggregates,
    inclusive: bool = True,
) -> DataFrame:
    """For each probe row, compute ``aggregates`` over its group's events up to the probe's ``time_col``.

    Both sides are unioned and sorted, which avoids the row explosion of a range join. Pass a descending
    ``time_col`` to look ahead. ``inclusive`` controls whether events at exactly the probe's time are included.
    """
    combined = probes.withColumn("_probe", lit(True)).unionByName(
        events.withColumn("_probe", lit(False)), allowMissingColumns=True
    )
    order_by = [time_col, asc("_probe") if inclusive else desc("_probe")]
    return (
        compute_running_aggregates(combined, group_cols, order_by, aggregates)
        .where("_probe")
        .select(*probes.columns, *aggregates)
    )


def get_top_n_rows(
    df: DataFrame,
    limit: int,
    descending: Sequence[str] = (),
    ascending: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows with a ``row_no``, sorted by the ``descending`` and then ``ascending`` columns.

    Each task emits only its local top rows, and only the final ``limit`` rows are collected for numbering.
    """

    def build_sort_key(row: Column, other: Column) -> Column:
        values = [
            *(other[name] for name in descending),
            *(row[name] for name in ascending),
        ]
        return struct(
            *(value.alias(f"key{index}") for index, value in enumerate(values))
        )

    def compare(left: Column, right: Column) -> Column:
        return (
            when(build_sort_key(left, right) < build_sort_key(right, left), -1)
            .when(build_sort_key(left, right) > build_sort_key(right, left), 1)
            .otherwise(0)
        )

    return (
        df.drop("row_no")
        .orderBy(*map(desc, descending), *ascending)
        .limit(limit)
        .agg(collect_list(struct("*")).alias("rows"))
        .select(posexplode(array_sort("rows", compare)))
        .select((col("pos") + 1).alias("row_no"), "col.*")
    )
