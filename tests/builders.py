"""Test data builders and fault injection helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from typing import Any
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from tallywatch import Ledger, Run, schemas
from tallywatch.config import DEFAULT_SETTING_KEY
from tallywatch.sources.dataset import create_small_df
from tallywatch.sources.folder import Folder

RUN_TIMESTAMP = datetime(2024, 3, 1, 9)
RUN = Run("Example Co", RUN_TIMESTAMP, recipients=("audit@ledger.example",))


def coerce_to_schema(row: Mapping[str, Any], schema: StructType) -> dict[str, Any]:
    """Copy ``row``, converting numbers to decimals and strings to timestamps where ``schema`` requires."""
    converted = dict(row)
    for field in schema:
        value = row.get(field.name)
        if isinstance(field.dataType, DecimalType) and value is not None:
            converted[field.name] = Decimal(str(value))
        elif isinstance(field.dataType, TimestampNTZType) and isinstance(value, str):
            converted[field.name] = datetime.fromisoformat(value)
    return converted


def table(
    spark: SparkSession,
    schema: StructType,
    rows: Iterable[Mapping[str, Any] | Sequence[Any]],
) -> DataFrame:
    """Create a DataFrame from mappings or sequences of leading column values. Missing columns are null."""
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return create_small_df(
        spark, [coerce_to_schema(row, schema) for row in records], schema
    )


def make_posting(
    account: int | None, debit: Any, dtmdate: Any = "2024-01-10", **overrides: Any
) -> dict[str, Any]:
    """Build a posting whose ``loaded_at`` defaults to its posting date."""
    defaults = {"accountnumber": f"{account}000", "loaded_at": dtmdate or RUN_TIMESTAMP}
    return {
        "accountid": account,
        "curdebit": debit,
        "dtmdate": dtmdate,
        **defaults,
        **overrides,
    }


def make_history_row(anomaly_id: int, **overrides: Any) -> dict[str, Any]:
    """Build a valid history row."""
    return {
        "anomaly_id": anomaly_id,
        "accountid": 1,
        "accountnumber": "1000",
        "account": "Account 1",
        "dtmdate": "2024-01-10",
        "amount": 90,
        "avg_amount": 50,
        "pct_diff_from_avg": 80,
        "threshold_used": 50,
        "detection_date": "2024-02-01 09:00",
        "company": RUN.company,
        "created_at": "2024-02-01 09:00",
        **overrides,
    }


def make_ledger(
    spark: SparkSession,
    postings: Sequence[Mapping[str, Any]],
    accounts: Iterable[tuple] | None = None,
) -> Ledger:
    """Build a ledger. ``accounts`` defaults to one row per distinct account in ``postings``."""
    if accounts is None:
        accounts = [
            (account_id, f"Account {account_id}")
            for account_id in {row["accountid"] for row in postings}
        ]
    return Ledger.of(
        table(spark, schemas.POSTINGS_SCHEMA, postings),
        table(spark, schemas.ACCOUNTS_SCHEMA, accounts),
    )


def make_postings_with_anomalies(num_accounts: int) -> list[dict[str, Any]]:
    """Build postings of 10 and 90 for accounts 1 to ``num_accounts``; the larger is 80% above the mean."""
    return [
        make_posting(account, debit)
        for account in range(1, num_accounts + 1)
        for debit in (10, 90)
    ]


def make_threshold_settings(spark: SparkSession, *values: str | None) -> DataFrame:
    """Build a settings DataFrame with one row per value under the threshold key."""
    return table(
        spark,
        schemas.SETTINGS_SCHEMA,
        [(DEFAULT_SETTING_KEY, value) for value in values],
    )


def values(df: DataFrame, column: str) -> list[Any]:
    """Collect a column's values in ascending order."""
    return sorted(row[0] for row in df.select(column).collect())


class SimulatedCrash(BaseException):
    """Simulates a process crash, bypassing a job's exception handlers."""


@contextmanager
def failing_to_publish(path_fragment: str, error: BaseException) -> Iterator[None]:
    """Patch ``Folder.move_to`` to raise ``error`` whenever the target path contains ``path_fragment``."""
    original_move_to = Folder.move_to

    def move_or_fail(source: Folder, target: Folder) -> None:
        if path_fragment in target.path:
            raise error
        original_move_to(source, target)

    with patch.object(Folder, "move_to", move_or_fail):
        yield


@contextmanager
def stopped_before(path_fragment: str) -> Iterator[None]:
    """Inject and expect a crash just before the block publishes to a path containing ``path_fragment``."""
    with pytest.raises(SimulatedCrash), failing_to_publish(
        path_fragment, SimulatedCrash()
    ):
        yield
