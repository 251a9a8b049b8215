"""Ingestion of ledger export lines into a typed ledger table, with a quarantine for invalid lines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, monotonically_increasing_id

from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.extract import FIELDS, parse_lines
from tallywatch.schemas import EXTRACT_SCHEMA, LONG, POSTINGS_SCHEMA, STRING, schema
from tallywatch.session import cached, checkpoint
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable, ingest_exactly_once
from tallywatch.sources.text_files import list_files, read_lines

_FILES_SCHEMA = schema(file_path=STRING, file_size=LONG)


@dataclass(frozen=True)
class FolderLoadResult:
    """Counts of the files loaded from a folder and of those skipped as already ingested."""

    loaded: int
    skipped: int


@dataclass(frozen=True)
class LandingZone:
    """The destination folder for ingested export files."""

    folder: Folder

    @property
    def ledger(self) -> BatchTable:
        """The table of valid postings, each with its source file name and line ID."""
        return BatchTable(
            self.folder / "ledger",
            schema(*POSTINGS_SCHEMA, file_name=STRING, line_id=LONG),
        )

    @property
    def quarantine(self) -> BatchTable:
        """The table of rejected raw lines, each with its parse status."""
        return BatchTable(
            self.folder / "quarantine", schema(*EXTRACT_SCHEMA, status=STRING)
        )

    @property
    def files(self) -> BatchTable:
        """The manifest of files loaded by :meth:`ingest`."""
        return BatchTable(self.folder / "files", _FILES_SCHEMA)

    def store(
        self, parsed: DataFrame, label: str, loaded_at: datetime, **metadata: int
    ) -> None:
        """Append valid lines to the ledger and quarantine the rest. Idempotent per ``label``."""
        is_valid = col("status") == "ok"
        self.ledger.append(
            parsed.where(is_valid).withColumn(
                "loaded_at", timestamp_literal(loaded_at)
            ),
            label,
            metadata,
        )
        self.quarantine.append(parsed.where(~is_valid), label, metadata)

    def ingest(self, lines: DataFrame, loaded_at: datetime) -> None:
        """Ingest the lines of all files that have not been loaded yet.

        Files are identified by ``file_path`` and ``file_size`` if those columns are present, and otherwise by
        ``file_name``. If there is no ``line_id`` column, increasing IDs are generated above the stored maximum.
        """
        if "file_path" not in lines.columns:
            lines = lines.withColumns(
                {"file_path": col("file_name"), "file_size": lit(-1).cast(LONG)}
            )

        def write_batch(new_lines: DataFrame, label: str) -> None:
            max_id = self._highest_line_id()
            if "line_id" not in new_lines.columns:
                new_lines = checkpoint(
                    new_lines.withColumn(
                        "line_id", monotonically_increasing_id() + max_id + 1
                    )
                )
            with cached(parse_lines(new_lines)) as parsed:
                (max_id,) = parsed.agg(greatest(F.max("line_id"), lit(max_id))).first()
                self.store(parsed, label, loaded_at, highest_line_id=max_id)

        ingest_exactly_once(lines, self.files, write_batch)

    def ingest_folder(self, source_dir: str, loaded_at: datetime) -> FolderLoadResult:
        """Ingest the new text files in ``source_dir`` without opening those already loaded.

        A file whose size has changed is treated as new, so files must be fully written when they appear.
        """
        spark = self.folder.spark
        source_files = list_files(spark, source_dir)
        new_paths = [
            file.file_path
            for file in source_files.join(
                self.files.read(), _FILES_SCHEMA.names, "left_anti"
            ).collect()
        ]
        if new_paths:
            self.ingest(read_lines(spark, new_paths), loaded_at)
        return FolderLoadResult(
            loaded=len(new_paths), skipped=source_files.count() - len(new_paths)
        )

    def _highest_line_id(self) -> int:
        last_batches = (
            table.batch(label)
            for table in (self.ledger, self.quarantine)
            for label in table.labels()[-1:]
        )
        return max(
            (batch.read_note().get("highest_line_id", 0) for batch in last_batches),
            default=0,
        )

    def outcomes(self) -> DataFrame:
        """Return the status of every ingested line, with typed fields for the valid ones."""
        valid_lines = self.ledger.read().select(
            "line_id", lit("ok").alias("status"), *FIELDS
        )
        return valid_lines.unionByName(
            self.quarantine.read().select("line_id", "status"), allowMissingColumns=True
        )
