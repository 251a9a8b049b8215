"""Incremental refresh of the stored rollup and baseline tables.

Each table records its coverage in its metadata. A refresh reads only the postings that have entered or left that
coverage, and updates the metadata in the same write, which makes it idempotent. This assumes that postings
arrive in ``loaded_at`` order and that neither they nor the catalogue are modified afterwards.

Many postings share a ``loaded_at``, so more may arrive at the watermark after a refresh. Each refresh therefore
snapshots the postings at its watermark (the *boundary rows*), and the next one picks up any not in the snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallywatch.config import Coverage
from tallywatch.functions.amounts import mean_from_sum, total
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.ledger import Ledger, is_within_coverage
from tallywatch.operators.rollup import ROLLUP_SCHEMA, ROLLUP_KEY, roll_up
from tallywatch.schemas import LONG, NET, NET_TOTAL, STRING, TIMESTAMP, schema
from tallywatch.session import checkpoint
from tallywatch.sources.dataset import conform_to_schema
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable, KeyedTable

BASELINES_SCHEMA = schema(
    accountid=LONG, count_transactions=LONG, total_amount=NET_TOTAL
)
_BOUNDARY_ROWS_SCHEMA = schema(
    accountid=LONG,
    accountnumber=STRING,
    dtmdate=TIMESTAMP,
    amount=NET,
    loaded_at=TIMESTAMP,
)


def rollup_table(folder: Folder) -> KeyedTable:
    """Return the rollup table, partitioned by posting date."""
    return KeyedTable(folder, ROLLUP_SCHEMA, ROLLUP_KEY, dated_by="dtmdate")


def baseline_table(folder: Folder) -> KeyedTable:
    """Return the baseline table, which stores the count and exact sum used to derive each account's mean."""
    return KeyedTable(folder, BASELINES_SCHEMA, ["accountid"])


class _CoverageDelta:
    """The difference between a table's current coverage and its target coverage."""

    def __init__(self, table: KeyedTable, ledger: Ledger, target: Coverage) -> None:
        metadata = table.note()
        self.table = table
        self.ledger = ledger
        self.old = metadata and Coverage(
            *map(datetime.fromisoformat, metadata["coverage"])
        )
        watermark = target.loaded_through
        self._recent = (
            self._landed_since_last_refresh(watermark) if self.old else ledger.postings
        )
        if watermark is None:
            old_watermark = self.old.loaded_through if self.old else datetime.min
            new_postings = self._recent.where(
                col("loaded_at") > timestamp_literal(old_watermark)
            )
            watermark = new_postings.agg(F.max("loaded_at")).first()[0] or old_watermark
        self.new = Coverage(target.since, watermark)
        if self.old and (
            self.new.since < self.old.since or watermark < self.old.loaded_through
        ):
            raise ValueError(
                f"a stored table cannot move back from {self.old} to {self.new}"
            )

        boundary_table = BatchTable(table.folder / "_edges", _BOUNDARY_ROWS_SCHEMA)
        self.label = boundary_table.next_label()
        boundary_table.append(
            self._recent.where(col("loaded_at") == timestamp_literal(watermark)),
            self.label,
        )
        self._old_edge, self._new_edge = metadata and boundary_table.read(
            metadata["label"]
        ), boundary_table.read(self.label)

    def _landed(self, condition: Column) -> DataFrame:
        return conform_to_schema(
            self.ledger.postings.where(condition), _BOUNDARY_ROWS_SCHEMA
        )

    def _landed_since_last_refresh(self, new_watermark: datetime | None) -> DataFrame:
        """Checkpoint the postings loaded at or after the previous watermark.

        One scan then provides the new watermark, its boundary rows and the newly covered postings.
        """
        is_recent = col("loaded_at") >= timestamp_literal(self.old.loaded_through)
        if new_watermark is not None:
            is_recent &= col("loaded_at") <= timestamp_literal(new_watermark)
        return checkpoint(self._landed(is_recent))

    def _seen(self, coverage: Coverage, boundary_rows: DataFrame) -> DataFrame:
        """Return the postings that were visible when the refresh to ``coverage`` saved ``boundary_rows``."""
        return self._landed(
            col("loaded_at") < timestamp_literal(coverage.loaded_through)
        ).union(boundary_rows)

    def entering(self) -> DataFrame:
        """Return the postings in the new coverage but not the old."""
        if not self.old:
            return self._seen(self.new, self._new_edge).where(
                is_within_coverage(self.new)
            )
        old_watermark = timestamp_literal(self.old.loaded_through)
        late_arrivals = self._recent.where(col("loaded_at") == old_watermark).exceptAll(
            self._old_edge
        )
        return (
            self._recent.where(col("loaded_at") > old_watermark)
            .union(late_arrivals)
            .where(is_within_coverage(self.new))
        )

    def leaving(self) -> DataFrame:
        """Return the postings in the old coverage but not the new."""
        if not self.old:
            return self._landed(lit(False))
        return self._seen(self.old, self._old_edge).where(
            is_within_coverage(self.old) & ~is_within_coverage(Coverage(self.new.since))
        )

    def computed_once(self, changes: DataFrame) -> DataFrame:
        """Checkpoint ``changes`` for a merge, which reads them twice. An initial load writes them directly."""
        return checkpoint(changes) if self.old else changes

    def commit(self, changed_rows: DataFrame) -> None:
        """Upsert the changed rows and record the new coverage in the same write."""
        bounds = [
            bound.isoformat() for bound in (self.new.since, self.new.loaded_through)
        ]
        self.table.upsert(
            changed_rows, self.label, self.new.since.date(), coverage=bounds
        )


def refresh_rollup(table: KeyedTable, ledger: Ledger, coverage: Coverage) -> DataFrame:
    """Merge newly loaded postings into the rollup and delete expired rows.

    Returns one row per key present before or after the refresh, with the old and new sums and the ``outcome``.
    """
    delta = _CoverageDelta(table, ledger, coverage)
    previous_rollup = table.read()
    increments = delta.computed_once(
        roll_up(Ledger(delta.entering(), ledger.catalogue))
    )
    is_expired = col("dtmdate") < timestamp_literal(coverage.since)
    # Earlier days expire in full, so only the cutoff day needs to be read.
    expired_rows = table.read_day(coverage.since.date()).where(is_expired)
    delta.commit(
        table.combined(increments, table.sums())
        .unionByName(expired_rows)
        .withColumn("deleted", is_expired)
    )

    old_amount = col("old_amount")
    merged_amount = col("merged")
    outcome = (
        when(is_expired, "expired")
        .when(old_amount.isNull(), "inserted")
        .when(merged_amount.isNotNull(), "updated")
        .otherwise("kept")
    )
    # Rows that were neither upserted nor expired are unchanged, so there is no need to re-read the table.
    amount = when(~is_expired, coalesce(merged_amount, old_amount))
    old = previous_rollup.withColumnRenamed("amount", "old_amount")
    new = table.upserted(delta.label).withColumnRenamed("amount", "merged")
    return (
        old.join(new, [old[key].eqNullSafe(new[key]) for key in ROLLUP_KEY], "full")
        .select(
            *(coalesce(old[key], new[key]).alias(key) for key in ROLLUP_KEY),
            old_amount,
            merged_amount,
        )
        .select(
            *ROLLUP_KEY, old_amount, amount.alias("amount"), outcome.alias("outcome")
        )
    )


def refresh_baselines(
    table: KeyedTable, ledger: Ledger, coverage: Coverage
) -> DataFrame:
    """Add new transactions to the baselines, subtract expired ones and delete accounts with none left.

    Returns one row per account present before or after the refresh, with its count changes and new baseline.
    """
    delta = _CoverageDelta(table, ledger, coverage)
    previous_baselines = table.read()
    changes = (
        delta.entering()
        .withColumn("entering", lit(True))
        .union(delta.leaving().select("*", lit(False)))
    )
    is_added = col("entering")
    sign = when(is_added, 1).otherwise(-1)
    account_deltas = delta.computed_once(
        Ledger(changes, ledger.catalogue)
        .debits()
        .totals(is_added)
        .groupBy("accountid")
        .agg(
            total("count_transactions", is_added).alias("added"),
            total("count_transactions", ~is_added).alias("expired"),
            F.sum(sign * col("count_transactions")).alias("count_transactions"),
            F.sum(sign * col("total_amount")).alias("total_amount"),
        )
    )
    changed_rows = table.combined(account_deltas, table.sums())
    delta.commit(changed_rows.withColumn("deleted", col("count_transactions") == 0))

    count_columns = ("old_count", "added", "expired", "count_transactions")
    return (
        previous_baselines.select(
            "accountid", col("count_transactions").alias("old_count")
        )
        .unionByName(
            account_deltas.select("accountid", "added", "expired"),
            allowMissingColumns=True,
        )
        .unionByName(table.read(), allowMissingColumns=True)
        .groupBy("accountid")
        .agg(
            *(total(name).alias(name) for name in count_columns),
            total("total_amount").alias("total_amount"),
        )
        .withColumns(
            {
                "total_amount": col("total_amount").cast(NET_TOTAL),
                "avg_amount": mean_from_sum(),
            }
        )
    )
