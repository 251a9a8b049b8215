"""Helpers for running vectorized code in Spark tasks, a few megabytes of text at a time.

Slicing makes a task's memory use depend on the longest text, not on Spark's batch or partition size.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.llm.arrays import slice_by_weight

SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]


def ensure_importable_on_workers(spark: SparkSession) -> None:
    """Add this package's driver-side location to the workers' ``PYTHONPATH``. Remote workers need ``--py-files``."""
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_text_slices(columns: Iterable[pa.Array]) -> Iterator[slice]:
    """Iterate over row slices that each hold about :data:`SLICE_BYTES` across the string columns."""
    text_columns = (
        column
        for column in columns
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
    )
    return slice_by_weight(
        sum(
            pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns
        ),
        SLICE_BYTES,
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert columns given as lists, NumPy arrays or Arrow arrays to a record batch matching ``schema``."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def make_struct_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: pa.Schema
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that returns a struct. It must produce one result per input row."""
    ensure_importable_on_workers(spark)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns)
        )
        return pa.concat_arrays(
            [to_record_batch(result, schema).to_struct_array() for result in results]
        )

    return arrow_udf(apply_to_slices, from_arrow_schema(schema))


def map_arrow_slices(
    df: DataFrame, func: Callable[..., Columns], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to the Arrow columns of each slice of ``df``. It may return any number of rows."""
    ensure_importable_on_workers(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.columns):
                yield to_record_batch(func(*batch[row_slice].columns), schema)

    return df.mapInArrow(apply_to_slices, from_arrow_schema(schema))


def per_group(
    df: DataFrame, keys: list[str], func: Callable[..., Columns], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each group as a single record batch. The caller must keep the groups small."""
    ensure_importable_on_workers(df.sparkSession)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(func(pa.concat_batches(group.to_batches())), schema)]
        )

    return df.groupBy(*keys).applyInArrow(apply_to_group, from_arrow_schema(schema))
