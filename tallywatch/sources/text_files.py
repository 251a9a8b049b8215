"""Line-based readers for ledger export files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode


def _decode_metadata_column(name: str) -> Column:
    # File names and paths are URI-encoded, so "+" is literal and must not be decoded as a space.
    return url_decode(replace(f"_metadata.{name}", lit("+"), lit("%2B"))).alias(name)


def _file_columns() -> list[Column]:
    return [
        _decode_metadata_column("file_path"),
        col("_metadata.file_size").alias("file_size"),
    ]


def _line_columns() -> list[Column]:
    return [_decode_metadata_column("file_name"), col("value").alias("line_text")]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``file_path`` and ``file_size`` of each file in ``input_dir`` without opening any files."""
    return (
        spark.read.format("binaryFile")
        .load(_escape_glob(input_dir))
        .select(*_file_columns())
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line of the given files as ``line_text``, with its ``file_name``, ``file_path`` and ``file_size``."""
    return spark.read.text([_escape_glob(path) for path in paths]).select(
        *_line_columns(), *_file_columns()
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from files as they arrive in ``input_dir``. ``line_id`` is always null."""
    return spark.readStream.text(input_dir).select(
        lit(None).cast("long").alias("line_id"), *_line_columns()
    )
