"""A history archive optimized for lookups: partitioned by run date and sorted by account and time.

Partition pruning skips other run dates; sorting lets Parquet min/max statistics skip other accounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tallywatch.functions.times import timestamp_literal, truncate_to_day
from tallywatch.schemas import DATE, HISTORY_SCHEMA
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable


class ArchiveMismatchError(RuntimeError):
    """Raised when the rewritten rows differ from their source."""


def _is_detected_on(day: date) -> Column:
    """Match ``day`` with a range predicate on the stored column, so it can be pushed down to the scan."""
    return col("detection_date").between(
        timestamp_literal(datetime.combine(day, time.min)),
        timestamp_literal(datetime.combine(day, time.max)),
    )


def _compute_control_totals(df: DataFrame) -> set[tuple]:
    """Return the row count, total amount and a checksum over all columns for each run date."""
    checksum = F.sum(xxhash64(*HISTORY_SCHEMA.names).cast("decimal(20,0)"))
    return set(
        map(
            tuple,
            df.groupBy("run_date").agg(count("*"), F.sum("amount"), checksum).collect(),
        )
    )


@dataclass(frozen=True)
class Archive:
    """A history archive stored under ``folder``."""

    folder: Folder

    @property
    def days(self) -> BatchTable:
        """The archive table, with one partition per run date."""
        return BatchTable(self.folder, HISTORY_SCHEMA, "run_date")

    def rewrite(self, history: DataFrame, only: Sequence[date] = ()) -> None:
        """Archive all of ``history``, or the dates in ``only``, validating the staged copy before overwriting."""
        source_df = history.withColumn("run_date", truncate_to_day("detection_date"))
        if only:
            source_df = source_df.where(reduce(or_, map(_is_detected_on, only)))
        sort_cols = ("run_date", "accountid", "dtmdate", "anomaly_id")
        with self.days.replacing() as staging_table:
            staging_table.write_partitioned(
                source_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                    *sort_cols
                )
            )
            for day in only:
                # A date that is no longer in history is overwritten with an empty partition.
                staging_table.batch(day.isoformat()).create()
            mismatches = _compute_control_totals(source_df) ^ _compute_control_totals(
                Archive(staging_table.folder).read()
            )
            if mismatches:
                raise ArchiveMismatchError(
                    f"the copy differs on {sorted({str(totals[0]) for totals in mismatches})}"
                )

    def read(self) -> DataFrame:
        """Return all archived rows with their ``run_date``."""
        return self.days.read_labelled(self.days.labels()).withColumn(
            "run_date", col("run_date").cast(DATE)
        )
