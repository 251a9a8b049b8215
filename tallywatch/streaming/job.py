"""A streaming file source and base classes for jobs that process each micro-batch idempotently."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallywatch.operators.ledger import ROW_INDEX
from tallywatch.session import SHUFFLE_PARTITIONS_KEY, checkpoint
from tallywatch.sources.dataset import PARQUET_ROW_INDEX
from tallywatch.sources.folder import Folder


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files under ``path``, adding each row's index within its file."""
    stream_df = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
    return stream_df.withColumn(ROW_INDEX, col(PARQUET_ROW_INDEX))


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in one directory.

    On restart, Spark replays the last micro-batch under the same label. Table writes are idempotent per
    label, so no rows are lost or duplicated.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def take(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with an ``availableNow`` trigger by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._take_batch)
            .outputMode("update")
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.take(batch_df, f"delivery{batch_id:010d}")


class AggregatingStreamJob(StreamJob):
    """A job that keeps running aggregates in Spark's state store. :meth:`take` receives the updated rows."""

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def state_partitions(self) -> int:
        """Return the number of state store partitions. Spark fixes this permanently when the query first starts."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # The query copies the session config on start, so the original value can be restored afterwards.
        conf = stream_df.sparkSession.conf
        original_partitions = conf.get(SHUFFLE_PARTITIONS_KEY)
        conf.set(SHUFFLE_PARTITIONS_KEY, self.state_partitions())
        try:
            return super().start(self.aggregate(stream_df), every)
        finally:
            conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The state store commits as the batch is computed, so fully materialize it exactly once, even on a replay.
        super()._take_batch(checkpoint(batch_df), batch_id)
