"""Streaming ingestion of ledger export lines."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tallywatch.functions.amounts import net_amount, total
from tallywatch.operators.extract import parse_lines
from tallywatch.plans.ingest import LandingZone
from tallywatch.schemas import LONG, NET_TOTAL, STRING, schema
from tallywatch.session import cached
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import KeyedTable
from tallywatch.streaming.job import StreamJob

CONTROL_TOTALS_SCHEMA = schema(
    file_name=STRING, accepted=LONG, refused=LONG, net_total=NET_TOTAL
)


class IngestStream(StreamJob):
    """Appends lines to the ``landing`` ledger or its quarantine, and maintains ``control_totals`` per file."""

    def __init__(
        self, folder: Folder, clock: Callable[[], datetime] = datetime.now
    ) -> None:
        super().__init__(folder)
        self.clock = clock
        self.landing = LandingZone(folder)
        self.control_totals = KeyedTable(
            folder / "control_totals", CONTROL_TOTALS_SCHEMA, ["file_name"]
        )

    def take(self, batch_df: DataFrame, label: str) -> None:
        is_valid = col("status") == "ok"
        with cached(parse_lines(batch_df)) as parsed_df:
            self.landing.store(parsed_df, label, self.clock())
            file_totals_df = parsed_df.groupBy("file_name").agg(
                count_if(is_valid).alias("accepted"),
                count_if(~is_valid).alias("refused"),
                total(net_amount()).alias("net_total"),
            )
            self.control_totals.merge(file_totals_df, self.control_totals.sums(), label)
