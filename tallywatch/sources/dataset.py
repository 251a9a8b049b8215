"""Read input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch import schemas
from tallywatch.operators.ledger import Ledger

CATALOG_PREFIX = "table:"
# Spark's hidden metadata column for a row's index within its Parquet file.
PARQUET_ROW_INDEX = "_metadata.row_index"

TABLE_SCHEMAS = {
    "ledger_postings": schemas.POSTINGS_SCHEMA,
    "ledger_accounts": schemas.ACCOUNTS_SCHEMA,
    "ledger_extract": schemas.EXTRACT_SCHEMA,
    "anomaly_history": schemas.HISTORY_SCHEMA,
    "staged_anomalies": schemas.STAGED_SCHEMA,
    "anomaly_reviews": schemas.REVIEWS_SCHEMA,
    "app_settings": schemas.SETTINGS_SCHEMA,
    "setting_changes": schemas.SETTING_CHANGES_SCHEMA,
    "run_profiles": schemas.PROFILES_SCHEMA,
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns in ``schema``, matching its order, name casing and types."""
    return df.select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the optimizer knows its size and no task is launched."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_small_df(spark, [], schema)


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, or a catalog table specified as ``table:NAME``."""
    if location.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(location.removeprefix(CATALOG_PREFIX)), schema
        )
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def read_ledger(
    spark: SparkSession, postings_location: str, accounts_location: str
) -> Ledger:
    """Read a ledger from postings and accounts locations in any form accepted by :func:`read_table`."""
    ledger = Ledger.of(
        read_table(spark, postings_location, schemas.POSTINGS_SCHEMA),
        read_table(spark, accounts_location, schemas.ACCOUNTS_SCHEMA),
    )
    return (
        ledger
        if postings_location.startswith(CATALOG_PREFIX)
        else replace(ledger, index_column=PARQUET_ROW_INDEX)
    )


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table in :data:`TABLE_SCHEMAS` as ``NAME.parquet``."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self._location(name), TABLE_SCHEMAS[name])

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def settings(self) -> DataFrame:
        """Read the key/value settings table."""
        return self["app_settings"]

    def ledger(self) -> Ledger:
        """Read the postings and accounts tables as a ledger."""
        return read_ledger(
            self.spark,
            self._location("ledger_postings"),
            self._location("ledger_accounts"),
        )
