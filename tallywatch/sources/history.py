"""The history table, which stores every run's anomalies with IDs that increase across runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when

from tallywatch.config import Run
from tallywatch.functions.times import timestamp_literal, truncate_to_day
from tallywatch.operators.admission import to_history_schema, rejected_for
from tallywatch.operators.ledger import LISTING_ORDER
from tallywatch.operators.ordering import SortOrder, add_global_row_number
from tallywatch.schemas import HISTORY_SCHEMA, MAX_STRING_LENGTHS
from tallywatch.sources.dataset import conform_to_schema, create_empty_df
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable

TABLE_COMMENT = (
    "Postings that a detection run found far above their account's mean, once per run"
)
COLUMN_COMMENTS = {
    "anomaly_id": "Key of the row; rises from run to run",
    "accountid": "Account that the posting was made to",
    "accountnumber": "Account number as written on the posting",
    "account": "Name of the account at the time of the run",
    "dtmdate": "Accounting time of the posting",
    "amount": "Debit less credit",
    "avg_amount": "Mean of the account's net debits in the run's window",
    "pct_diff_from_avg": "Percent by which the amount exceeds that mean",
    "threshold_used": "Percent from which the run flagged postings",
    "detection_date": "Clock of the run",
    "company": "Company that the run was made for",
    "created_at": "When the row was stored",
}

_RUN_DATE_COLUMN = "run_date"


def _quote_sql_string(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, since DDL comments and defaults cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_in_date_range(col_name: str, start: date, end: date) -> Column:
    return col(col_name).between(
        timestamp_literal(datetime.combine(start, time.min)),
        timestamp_literal(datetime.combine(end, time.max)),
    )


@dataclass(frozen=True)
class History:
    """A Parquet-backed anomaly history. Each run or load is committed atomically as a batch subdirectory.

    Each batch is partitioned by run date and records its maximum ID in a metadata file, so appends and
    lookups by run date do not scan the data files of other runs.
    """

    folder: Folder

    @classmethod
    def copy_of(cls, df: DataFrame, folder: Folder) -> History:
        """Create a history for trial runs, seeded with an unpartitioned copy of ``df`` that preserves its IDs."""
        history = cls(folder)
        history._add(conform_to_schema(df, HISTORY_SCHEMA).write, "initial")
        return history

    @property
    def batches(self) -> BatchTable:
        """The appended batches."""
        return BatchTable(self.folder, HISTORY_SCHEMA)

    def read(self) -> DataFrame:
        """Read all rows, including files that other writers added directly to the table directory."""
        return self._read([self.folder] if self.folder.exists() else [])

    def by_run_date(self, start: date, end: date) -> DataFrame:
        """Return rows with a detection date between ``start`` and ``end``, inclusive."""
        locations = []
        for entry in self._entries():
            partitions = BatchTable(entry, HISTORY_SCHEMA, _RUN_DATE_COLUMN)
            run_dates = partitions.labels()
            locations += (
                [
                    partitions.batch(day)
                    for day in run_dates
                    if str(start) <= day <= str(end)
                ]
                if run_dates
                else [entry]
            )
        return self._read(locations).where(
            _is_in_date_range("detection_date", start, end)
        )

    def by_transaction_date(self, start: date, end: date) -> DataFrame:
        """Return rows with a posting date between ``start`` and ``end``, inclusive."""
        return self.read().where(_is_in_date_range("dtmdate", start, end))

    def by_account(self, account_id: int) -> DataFrame:
        """Return one account's rows. Files are sorted by account, so Parquet statistics let Spark skip most data."""
        return self.read().where(col("accountid") == account_id)

    def highest_id(self) -> int:
        """Return the maximum stored ID, or 0 if empty. Only entries without a metadata file are scanned."""
        entry_metadata = [(entry, entry.read_note()) for entry in self._entries()]
        max_scanned_id = self._highest_in(
            [entry for entry, metadata in entry_metadata if not metadata]
        )
        return max(
            [
                max_scanned_id,
                *(metadata["highest_id"] for _, metadata in entry_metadata if metadata),
            ]
        )

    def with_ids(self, df: DataFrame, order: SortOrder = LISTING_ORDER) -> DataFrame:
        """Assign consecutive IDs to ``df`` in ``order``, starting immediately after the maximum stored ID."""
        return add_global_row_number(df, order, "anomaly_id", after=self.highest_id())

    def load(self, df: DataFrame, label: str) -> None:
        """Write complete history rows from any number of runs without validation. Idempotent per ``label``."""
        dated_df = conform_to_schema(df, HISTORY_SCHEMA).withColumn(
            _RUN_DATE_COLUMN, truncate_to_day("detection_date")
        )
        self._add(
            dated_df.sortWithinPartitions(
                _RUN_DATE_COLUMN, "accountid", "dtmdate"
            ).write.partitionBy(_RUN_DATE_COLUMN),
            label,
        )

    def append(self, df: DataFrame, label: str, created_at: datetime) -> None:
        """Validate and append rows that already have IDs. Any invalid row fails the write and nothing is committed."""
        validation_error = raise_error(
            concat(lit("history refuses a value of "), rejected_for())
        )
        validated_id = when(rejected_for().isNull(), col("anomaly_id")).otherwise(
            validation_error
        )
        self.load(
            to_history_schema(df.withColumn("anomaly_id", validated_id), created_at),
            label,
        )

    def _add(self, writer: DataFrameWriter, label: str) -> None:
        if label not in self.batches:
            with self.batches.batch(label).publishing() as staging_dir:
                writer.parquet(staging_dir.path)
                staging_dir.write_note({"highest_id": self._highest_in([staging_dir])})

    def _entries(self) -> list[Folder]:
        return [
            self.folder / name
            for name in self.folder.children()
            if not name.startswith(("_", "."))
        ]

    def _read(self, locations: Sequence[Folder]) -> DataFrame:
        reader = self.folder.spark.read.schema(HISTORY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*(location.path for location in locations))
            if locations
            else create_empty_df(self.folder.spark, HISTORY_SCHEMA)
        )

    def _highest_in(self, locations: Sequence[Folder]) -> int:
        return (
            (self._read(locations).agg(F.max("anomaly_id")).first()[0] or 0)
            if locations
            else 0
        )

    def read_run(self, run: Run) -> DataFrame:
        """Read the rows stored for ``run``."""
        return self.batches.read(run.label)

    def has_run(self, run: Run) -> bool:
        """Return whether ``run`` has been committed."""
        return run.label in self.batches

    def append_run(self, listing_df: DataFrame, run: Run) -> None:
        """Append a run's anomaly listing, assigning the next available IDs in ``row_no`` order."""
        self.append(
            listing_df.withColumn("anomaly_id", col("row_no") + self.highest_id()),
            run.label,
            run.as_of,
        )

    def register(self, table_name: str, default_company: str) -> None:
        """Register an external table with column types, constraints and defaults, unless it already exists."""
        defaults = {
            "detection_date": "localtimestamp()",
            "company": _quote_sql_string(default_company),
            "created_at": "localtimestamp()",
        }

        def build_column_ddl(name: str) -> str:
            sql_type = (
                f"varchar({MAX_STRING_LENGTHS[name]})"
                if name in MAX_STRING_LENGTHS
                else HISTORY_SCHEMA[name].dataType.simpleString()
            )
            default_clause = f" DEFAULT {defaults[name]}" if name in defaults else ""
            return f"{name} {sql_type} NOT NULL{default_clause} COMMENT {_quote_sql_string(COLUMN_COMMENTS[name])}"

        self.folder.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER({_quote_sql_string(table_name)}) "
            f"({', '.join(map(build_column_ddl, HISTORY_SCHEMA.names))}) "
            "USING parquet OPTIONS (recursiveFileLookup 'true') "
            f"COMMENT {_quote_sql_string(TABLE_COMMENT)} LOCATION {_quote_sql_string(self.folder.create().uri)}"
        )
