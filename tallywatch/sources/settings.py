"""The settings table. Each change writes a full snapshot, so an interruption leaves the old or new version intact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallywatch.schemas import LONG, SETTINGS_SCHEMA, schema
from tallywatch.sources.dataset import read_table
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable

STORED_SETTINGS_SCHEMA = schema(*SETTINGS_SCHEMA, last_change_id=LONG)


@dataclass(frozen=True)
class Settings:
    """A versioned settings table. Reads fall back to top-level Parquet files until the first version is written."""

    folder: Folder

    @classmethod
    def copy_of(cls, df: DataFrame, folder: Folder) -> Settings:
        """Create a settings table seeded with ``df``."""
        settings = cls(folder)
        settings.write(df)
        return settings

    @property
    def _versions(self) -> BatchTable:
        return BatchTable(self.folder, STORED_SETTINGS_SCHEMA, "version")

    def read(self) -> DataFrame:
        """Read the latest version."""
        versions = self._versions.labels()
        latest_dir = self._versions.batch(versions[-1]) if versions else self.folder
        return read_table(self.folder.spark, latest_dir.path, STORED_SETTINGS_SCHEMA)

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as the new latest version."""
        if "last_change_id" not in df.columns:
            df = df.withColumn("last_change_id", lit(None))
        self._versions.append(df, self._versions.next_label())
