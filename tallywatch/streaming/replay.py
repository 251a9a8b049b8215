"""Replay a stored table as a stream to test a streaming job or backfill its tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from tallywatch.functions.bands import bucketize
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable
from tallywatch.streaming.job import StreamJob, read_parquet_stream


class MicroBatchReplay:
    """Splits a table into similarly sized micro-batches by a numeric column. Equal values share a batch."""

    def __init__(
        self, table: DataFrame, order_col: Column, folder: Folder, deliveries: int = 3
    ) -> None:
        order_col = order_col.cast("double")
        quantiles = [i / deliveries for i in range(1, deliveries)]
        boundaries = (
            table.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
            if quantiles
            else None
        )
        lower_bounds = [
            math.nextafter(boundary, math.inf) for boundary in boundaries or ()
        ]
        self._waiting = BatchTable(folder / "waiting", table.schema, "delivery")
        self._waiting.write_partitioned(
            table.withColumn("delivery", bucketize(order_col, lower_bounds))
        )
        self._inbox = (folder / "inbox").create()
        self.stream = read_parquet_stream(folder.spark, self._inbox.path, table.schema)

    def remaining(self) -> int:
        """Return the number of pending batches."""
        return len(self._waiting.labels())

    def deliver(self) -> None:
        """Move the next pending batch into the stream's source directory."""
        label = min(self._waiting.labels(), key=int)
        self._waiting.batch(label).move_to(self._inbox / label)

    def through(self, job: StreamJob) -> None:
        """Replay all pending batches, restarting ``job`` for each one as a scheduler would."""
        while self.remaining():
            self.deliver()
            job.catch_up(self.stream)
