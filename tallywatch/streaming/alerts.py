"""Alerting that streams from the history table, so it recovers from failures independently of detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywatch.operators.history import RUN_KEY, build_run_digests
from tallywatch.schemas import LONG, MONEY_TOTAL, DOUBLE, STRING, TIMESTAMP, schema
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import KeyedTable
from tallywatch.streaming.job import AggregatingStreamJob

# The state holds one row per run, and tasks pre-aggregate by run before the shuffle.
_STATE_PARTITIONS = 4

DIGESTS_SCHEMA = schema(
    company=STRING,
    detection_date=TIMESTAMP,
    anomalies=LONG,
    total_amount=MONEY_TOTAL,
    mean_pct_diff=DOUBLE,
    worst_id=LONG,
    more_anomalies=LONG,
    export_name=STRING,
)


class AlertDigestStream(AggregatingStreamJob):
    """Maintains one ``outbox`` row per stored run, updating it if more rows for that run arrive later."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.outbox = KeyedTable(folder / "outbox", DIGESTS_SCHEMA, RUN_KEY)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return build_run_digests(stream_df)

    def state_partitions(self) -> int:
        return _STATE_PARTITIONS

    def take(self, batch_df: DataFrame, label: str) -> None:
        self.outbox.upsert(batch_df, label)
