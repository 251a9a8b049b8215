"""Validation for the history table. Parquet enforces neither nullability nor length, so both are checked here."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from tallywatch.functions.times import timestamp_literal
from tallywatch.schemas import HISTORY_SCHEMA, MAX_STRING_LENGTHS

# Columns supplied by the writer; the ID and creation timestamp are generated on insert.
SUPPLIED_COLUMNS = tuple(
    name for name in HISTORY_SCHEMA.names if name not in ("anomaly_id", "created_at")
)


def cast_to_history_type(column_name: str) -> Column:
    """Cast a column to its history schema type, or null if the cast fails. Doubles round half away from zero."""
    return col(column_name).try_cast(HISTORY_SCHEMA[column_name].dataType)


def is_invalid_for_history(column_name: str) -> Column:
    """Check whether a value violates the history table's constraints: null, non-finite, out of range or too long."""
    if column_name in MAX_STRING_LENGTHS:
        return col(column_name).isNull() | (
            length(column_name) > MAX_STRING_LENGTHS[column_name]
        )
    return cast_to_history_type(column_name).isNull()


def rejected_for() -> Column:
    """Return the name of each row's first invalid column, or null if the row is valid."""
    return coalesce(
        *(when(is_invalid_for_history(name), name) for name in SUPPLIED_COLUMNS)
    )


def with_defaults(df: DataFrame, company: str, as_of: datetime) -> DataFrame:
    """Fill ``detection_date`` and ``company`` with defaults where the value is null or the column is missing."""
    defaults = {"detection_date": timestamp_literal(as_of), "company": lit(company)}
    return df.withColumns(
        {
            name: coalesce(name, value) if name in df.columns else value
            for name, value in defaults.items()
        }
    )


def to_history_schema(df: DataFrame, created_at: datetime) -> DataFrame:
    """Cast the supplied columns to the history schema types, rounding as needed, and add ``created_at``."""
    cast_columns = {name: cast_to_history_type(name) for name in SUPPLIED_COLUMNS}
    return df.withColumns({**cast_columns, "created_at": timestamp_literal(created_at)})
