"""Parquet tables with idempotent appends and upserts, so a job can restart without creating duplicates.

Each write is committed atomically as a labeled subdirectory, and each label is written only once. Concurrent
writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallywatch.functions.times import truncate_to_day
from tallywatch.operators.joins import lookup_join
from tallywatch.schemas import BOOLEAN, STRING, schema, select_fields
from tallywatch.session import checkpoint
from tallywatch.sources.dataset import conform_to_schema, create_empty_df
from tallywatch.sources.folder import Folder

_SNAPSHOT_SUFFIX = ".snapshot"
_DAY_COLUMN = "day"
_UNDATED_PARTITION = "undated"

# Maps partition -> active version label -> names of the files containing the partition's rows.
_PartitionIndex = dict[str, dict[str, list[str]]]


@dataclass(frozen=True)
class BatchTable:
    """A table appended to one batch at a time, with each batch in a ``<column>=<label>`` partition directory."""

    folder: Folder
    schema: StructType
    column: str = "batch"

    def __contains__(self, label: str) -> bool:
        return self.batch(label).exists()

    def batch(self, label: str) -> Folder:
        """Return the partition directory for a batch."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, dots and dashes, not {label!r}"
            )
        return self.folder / f"{self.column}={label}"

    def labels(self) -> list[str]:
        """Return the stored batch labels in ascending order."""
        prefix = f"{self.column}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.children()
            if name.startswith(prefix)
        ]

    def next_label(self) -> str:
        """Return the next sequence number. All existing labels must start with a sequence number."""
        last_label = max(self.labels(), default="0")
        return f"{int(last_label.partition('-')[0]) + 1:010d}"

    def append(
        self, df: DataFrame, label: str, metadata: dict[str, Any] | None = None
    ) -> None:
        """Write ``df`` as batch ``label``, skipping the write if the batch already exists."""
        if label in self:
            return
        with self.batch(label).publishing() as staging_dir:
            conform_to_schema(df, self.schema).write.parquet(staging_dir.path)
            if metadata:
                staging_dir.write_note(metadata)

    def read(self, *labels: str) -> DataFrame:
        """Read the given batches, or all batches if no labels are given."""
        existing_labels = (
            [label for label in labels if label in self] if labels else self.labels()
        )
        return self.read_labelled(existing_labels).drop(self.column)

    def read_labelled(self, labels: Sequence[str]) -> DataFrame:
        """Read the given batches, including the batch label as a column."""
        read_schema = schema(*self.schema, **{self.column: STRING})
        if not labels:
            return create_empty_df(self.folder.spark, read_schema)
        reader = self.folder.spark.read.schema(read_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(self.batch(label).path for label in labels)).select(
            *read_schema.names
        )

    def write_partitioned(self, df: DataFrame) -> None:
        """Write a new table in a single job, partitioned by the label column."""
        df.select(*self.schema.names, self.column).write.partitionBy(
            self.column
        ).parquet(self.folder.path)

    @contextmanager
    def replacing(self) -> Iterator[BatchTable]:
        """Yield a staging table to write and validate; on exit, its batches overwrite those with the same labels."""
        staging_table = replace(self, folder=self.folder.staging())
        yield staging_table
        for label in staging_table.labels():
            if label in self:
                self.folder.set_aside(f"{self.column}={label}")
            staging_table.batch(label).move_to(self.batch(label))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only changed rows; reads return the latest per key.

    If ``dated_by`` names a key column, the table has one logical partition per calendar day; otherwise it has a
    single partition. Large days get their own files, while small days share a file sorted by day. Each version's
    metadata lists the active files of every partition, so a merge reads only the affected days, and a day can be
    expired without being read.

    A partition with more than ``max_versions`` versions is compacted into a snapshot. The snapshot carries the last
    upsert's label, so that label is still recognized after older versions are cleaned up.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    max_versions: int = 16
    dated_by: str | None = None

    @property
    def _versions(self) -> BatchTable:
        return BatchTable(
            self.folder,
            schema(*self.schema, deleted=BOOLEAN, **{_DAY_COLUMN: STRING}),
            "version",
        )

    def __contains__(self, label: str) -> bool:
        return any(
            version.partition("-")[2].removesuffix(_SNAPSHOT_SUFFIX) == label
            for version in self._versions.labels()
        )

    def note(self) -> dict[str, Any] | None:
        """Return the metadata of the latest upsert, or None if the table has never been written."""
        versions = self._versions.labels()
        return self._versions.batch(versions[-1]).read_note() if versions else None

    def _live(self) -> _PartitionIndex:
        return (self.note() or {"parts": {}})["parts"]

    def _part_of_row(self) -> Column:
        undated = lit(_UNDATED_PARTITION)
        return (
            coalesce(truncate_to_day(self.dated_by).cast(STRING), undated)
            if self.dated_by
            else undated
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read all current rows or, if ``matching`` is given, at least those whose keys appear in it.

        Partitions referenced by ``matching`` are filtered with a semi join on a hash of the key. The hash is null-safe
        and small enough to broadcast for a typical batch, so the stored rows are scanned but not shuffled.
        """
        index = self._live()
        multi_version = {
            partition: versions
            for partition, versions in index.items()
            if len(versions) > 1
        }
        if matching is None and 0 < len(multi_version) < len(index):
            # Single-version partitions already have unique keys, so only the others need a shuffle to deduplicate.
            single_version = {
                partition: versions
                for partition, versions in index.items()
                if partition not in multi_version
            }
            return self._current(multi_version).union(self._current(single_version))
        if matching is not None and self.dated_by and index:
            affected_partitions = {
                row[0]
                for row in matching.select(self._part_of_row()).distinct().collect()
            }
            index = {
                partition: versions
                for partition, versions in index.items()
                if partition in affected_partitions
            }
        return self._current(index, matching)

    def read_day(self, day: date) -> DataFrame:
        """Read the current rows for one day."""
        return self._current(
            {
                partition: versions
                for partition, versions in self._live().items()
                if partition == day.isoformat()
            }
        )

    def upserted(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by upsert ``label``. Its version must not have been cleaned up."""
        version_by_label = {
            version.partition("-")[2]: version for version in self._versions.labels()
        }
        return (
            self._versions.read(version_by_label[label])
            .where(~col("deleted"))
            .select(*self.schema.names)
        )

    def _current(
        self, index: _PartitionIndex, matching: DataFrame | None = None
    ) -> DataFrame:
        if not index:
            return create_empty_df(self.folder.spark, self.schema)
        version_table = self._versions
        paths = set()
        by_oldest_version = defaultdict(list)
        for partition, versions in index.items():
            paths.update(
                (version_table.batch(label) / name).path
                for label, names in versions.items()
                for name in names
            )
            by_oldest_version[min(versions)].append(partition)
        reader = self.folder.spark.read.schema(
            schema(*version_table.schema, version=STRING)
        )
        filters = (
            col(_DAY_COLUMN).isin(days) & (col("version") >= oldest)
            for oldest, days in by_oldest_version.items()
        )
        df = (
            reader.option("basePath", self.folder.path)
            .parquet(*sorted(paths))
            .where(reduce(or_, filters))
        )
        if matching is not None:
            key_hash = xxhash64(*self.keys)
            hashes_df = conform_to_schema(
                matching, select_fields(self.schema, self.keys)
            ).select(key_hash.alias("_wanted"))
            df = df.join(hashes_df, key_hash == col("_wanted"), "left_semi")
        if any(len(versions) > 1 for versions in index.values()):
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("version"))
            )
            df = df.withColumn("_age", version_rank).where(col("_age") == 1)
        return df.where(~col("deleted")).select(*self.schema.names)

    def upsert(
        self, df: DataFrame, label: str, first_day: date = date.min, **metadata: Any
    ) -> None:
        """Upsert the rows of ``df`` and delete those flagged ``deleted``. Idempotent per ``label``.

        Partitions before ``first_day`` are expired in the same commit.
        """
        if label in self:
            return
        metadata = {"label": label, **metadata}
        index = {
            partition: versions
            for partition, versions in self._live().items()
            if partition >= first_day.isoformat()
        }
        index = self._add_version(df, label, metadata, index)
        to_compact = {
            partition: index.pop(partition)
            for partition in list(index)
            if len(index[partition]) > self.max_versions
        }
        if to_compact:
            self._add_version(
                self._current(to_compact), f"{label}{_SNAPSHOT_SUFFIX}", metadata, index
            )

    def _add_version(
        self, df: DataFrame, name: str, metadata: dict[str, Any], index: _PartitionIndex
    ) -> _PartitionIndex:
        """Write ``df`` as a new version on top of those in ``index`` and return the updated index."""
        version = f"{self._versions.next_label()}-{name}"
        output_df = (
            df if "deleted" in df.columns else df.withColumn("deleted", lit(False))
        )
        output_df = conform_to_schema(
            output_df.withColumn(_DAY_COLUMN, self._part_of_row()),
            self._versions.schema,
        )
        if self.dated_by:
            output_df = output_df.hint("rebalance", _DAY_COLUMN).sortWithinPartitions(
                _DAY_COLUMN
            )
        with self._versions.batch(version).publishing() as staging_dir:
            output_df.write.parquet(staging_dir.path)
            new_files = self._files_by_part(staging_dir)
            index = index | {
                partition: {**index.get(partition, {}), version: names}
                for partition, names in new_files.items()
            }
            staging_dir.write_note({**metadata, "parts": index})
        return index

    def _files_by_part(self, version_dir: Folder) -> dict[str, list[str]]:
        if not self.dated_by:
            return {_UNDATED_PARTITION: ["part-*"]}
        df = self.folder.spark.read.schema(self._versions.schema).parquet(
            version_dir.path
        )
        return dict(
            df.groupBy(_DAY_COLUMN).agg(collect_set("_metadata.file_name")).collect()
        )

    def combined(
        self, partial_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Combine the partial aggregates in ``partial_df`` with the stored values and return the rows to upsert.

        ``partial_df`` has one row per key, so rows in new partitions need no further aggregation.
        """
        partial_df = conform_to_schema(partial_df, self.schema)
        index = self._live()
        if not index:
            return partial_df
        in_existing_partition = self._part_of_row().isin(list(index))
        overlapping_df = partial_df.where(in_existing_partition)
        merged_df = (
            self.read(matching=overlapping_df)
            .union(overlapping_df)
            .groupBy(*self.keys)
            .agg(*aggregates)
        )
        return conform_to_schema(merged_df, self.schema).union(
            partial_df.where(~in_existing_partition)
        )

    def merge(
        self, partial_df: DataFrame, aggregates: Sequence[Column], label: str
    ) -> None:
        """Merge partial aggregates (one row per key) into the table. Idempotent per ``label``."""
        if label not in self:
            self.upsert(
                self.combined(
                    checkpoint(partial_df) if self._live() else partial_df, aggregates
                ),
                label,
            )

    def sums(self) -> list[Column]:
        """Return a sum expression for each non-key column, for tables whose measures are all additive."""
        return [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]


def ingest_exactly_once(
    df: DataFrame,
    registry: BatchTable,
    write_batch: Callable[[DataFrame, str], None],
    among: Column | None = None,
) -> None:
    """Call ``write_batch`` with the rows of every input unit (e.g. a file) not yet recorded in ``registry``.

    The registry's columns form the unit's key. New units are marked as pending under a label, written under
    that label, and then committed to the registry. ``write_batch`` must be idempotent per label, so that a failure
    at any point can be recovered by retrying with the same rows. ``among`` is a predicate that every unit in
    ``df`` satisfies; it avoids scanning the rest of the registry.
    """
    key_cols = registry.schema.names
    pending = BatchTable(registry.folder / "_claimed", registry.schema)

    def write_and_commit(label: str) -> None:
        write_batch(
            lookup_join(
                df, pending.read(label), key_cols, "left_semi", spread=df.columns
            ),
            label,
        )
        pending.batch(label).move_to(registry.batch(label))

    for label in pending.labels():
        if (
            not pending.read(label)
            .join(df.select(*key_cols).distinct(), key_cols, "left_anti")
            .isEmpty()
        ):
            raise ValueError(
                f"the unfinished load in {pending.batch(label).path} needs its input again"
            )
        write_and_commit(label)
    ingested_df = registry.read() if among is None else registry.read().where(among)
    new_units_df = checkpoint(
        df.select(*key_cols).distinct().join(ingested_df, key_cols, "left_anti")
    )
    if not new_units_df.isEmpty():
        label = registry.next_label()
        pending.append(new_units_df, label)
        write_and_commit(label)
