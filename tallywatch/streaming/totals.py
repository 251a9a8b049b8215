"""Aggregate tables updated incrementally from a stream of postings.

Postings count no matter how late they arrive, so a watermark could never finalize a group. Aggregates whose key
cardinality approaches the ledger's row count are therefore kept in their tables, not in Spark's state store.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff

from tallywatch.functions.amounts import net_amount, total
from tallywatch.functions.times import truncate_to_day
from tallywatch.operators.detection import finalize_statistics, dispersion_aggregates
from tallywatch.operators.ledger import (
    Catalogue,
    Ledger,
    join_totals_to_catalogue,
    partial_totals,
)
from tallywatch.operators.rollup import roll_up
from tallywatch.plans.incremental import rollup_table
from tallywatch.schemas import (
    DATE,
    LONG,
    NET,
    NET_TOTAL,
    POSTINGS_SCHEMA,
    DOUBLE,
    TIMESTAMP,
    schema,
)
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable, KeyedTable
from tallywatch.streaming.job import AggregatingStreamJob, StreamJob

# Keep state partitions small to leave headroom as the catalogue grows.
_ACCOUNTS_PER_STATE_PARTITION = 500_000
_MIN_STATE_PARTITIONS = 8

STATISTICS_SCHEMA = schema(
    accountid=LONG,
    avg_amount=DOUBLE,
    std_amount=DOUBLE,
    min_amount=NET,
    max_amount=NET,
    count_transactions=LONG,
    last_loaded=TIMESTAMP,
)
DAILY_TOTALS_SCHEMA = schema(
    accountid=LONG,
    posting_day=DATE,
    postings=LONG,
    net_amount=NET_TOTAL,
    late_postings=LONG,
    late_amount=NET_TOTAL,
)


class RollupStream(StreamJob):
    """Upserts the totals changed by each micro-batch into ``rollup``."""

    def __init__(self, folder: Folder, catalogue: Catalogue, since: datetime) -> None:
        super().__init__(folder)
        self.catalogue = catalogue
        self.since = since
        self.rollup = rollup_table(folder / "rollup")

    def take(self, batch_df: DataFrame, label: str) -> None:
        if label not in self.rollup:
            # Spark does not prune columns from a micro-batch, so every pass would rescan it in full.
            ledger = Ledger.of(batch_df, self.catalogue).since(self.since)
            self.rollup.merge(
                roll_up(ledger, read_once=True), self.rollup.sums(), label
            )


class StatisticsStream(AggregatingStreamJob):
    """Upserts the baselines changed by each micro-batch into ``statistics``. The state holds one row per account."""

    def __init__(self, folder: Folder, catalogue: Catalogue, since: datetime) -> None:
        super().__init__(folder)
        self.catalogue = catalogue
        self.since = since
        self.statistics = KeyedTable(
            folder / "statistics", STATISTICS_SCHEMA, ["accountid"]
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        debits_df = (
            Ledger.of(stream_df, self.catalogue).transactions(self.since).postings
        )
        extra_aggregates = {
            **dispersion_aggregates(),
            "last_loaded": F.max("loaded_at"),
        }
        return debits_df.groupBy("accountid").agg(
            *partial_totals(),
            *(expr.alias(name) for name, expr in extra_aggregates.items()),
        )

    def state_partitions(self) -> int:
        return max(
            _MIN_STATE_PARTITIONS,
            self.catalogue.size.rows // _ACCOUNTS_PER_STATE_PARTITION,
        )

    def take(self, batch_df: DataFrame, label: str) -> None:
        self.statistics.upsert(
            finalize_statistics(join_totals_to_catalogue(batch_df, self.catalogue)),
            label,
        )


class DailyTotalsStream(StreamJob):
    """Maintains daily totals per account. Postings loaded after their day closes are summed and stored separately."""

    def __init__(self, folder: Folder, open_days: int = 7) -> None:
        super().__init__(folder)
        self.open_days = open_days
        self.totals = KeyedTable(
            folder / "totals",
            DAILY_TOTALS_SCHEMA,
            ["accountid", "posting_day"],
            dated_by="posting_day",
        )
        self.late_postings = BatchTable(folder / "late_postings", POSTINGS_SCHEMA)

    def take(self, batch_df: DataFrame, label: str) -> None:
        postings_df = batch_df.dropna(subset=["accountid", "dtmdate"])
        is_late = (
            datediff(truncate_to_day("loaded_at"), truncate_to_day("dtmdate"))
            > self.open_days
        )
        self.late_postings.append(postings_df.where(is_late), label)
        daily_totals_df = postings_df.groupBy(
            "accountid", truncate_to_day("dtmdate").alias("posting_day")
        ).agg(
            count_if(~is_late).alias("postings"),
            total(net_amount(), ~is_late).alias("net_amount"),
            count_if(is_late).alias("late_postings"),
            total(net_amount(), is_late).alias("late_amount"),
        )
        self.totals.merge(daily_totals_df, self.totals.sums(), label)
