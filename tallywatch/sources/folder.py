"""Directory operations on any Hadoop-compatible file system.

Output is written to a hidden staging directory and then renamed, so readers never see a partial write. This
requires a file system with atomic renames, such as HDFS. Only temporary directories are ever deleted, and only by
the context manager that created them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from tallywatch.session import get_shared_folder

# Spark's readers skip names that start with an underscore.
_STAGING_DIR = "_staging"
_REPLACED_DIR = "_replaced"
_METADATA_FILE = "_note.json"


@dataclass(frozen=True)
class Folder:
    """A directory path and the Spark session used to access it."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Return a unique scratch path under the application's shared directory."""
        return cls(spark, get_shared_folder(spark)) / f"work-{uuid.uuid4().hex}"

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Folder]:
        """Yield a new scratch directory and delete it on exit."""
        folder = cls.scratch(spark)
        try:
            yield folder
        finally:
            folder._files.delete(folder._location, True)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme, for use by other programs."""
        return self._files.makeQualified(self._location).toString()

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")
        return self

    def move_to(self, target: Folder) -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def staging(self) -> Folder:
        """Return a unique staging path inside this directory, hidden from its readers."""
        return self / _STAGING_DIR / uuid.uuid4().hex

    def set_aside(self, name: str) -> None:
        """Archive the child ``name`` under ``_replaced``, hiding it from readers but keeping an audit trail."""
        (self / name).move_to(self / _REPLACED_DIR / uuid.uuid4().hex / name)

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a hidden staging directory and rename it to this path if the block succeeds."""
        staging_dir = self.parent.staging()
        yield staging_dir
        staging_dir.move_to(self)

    def write_note(self, metadata: dict[str, Any]) -> None:
        """Write ``metadata`` to a JSON sidecar file in this directory."""
        stream = self._files.create((self / _METADATA_FILE)._location, False)
        try:
            stream.write(bytearray(json.dumps(metadata), "ascii"))
        finally:
            stream.close()

    def read_note(self) -> dict[str, Any]:
        """Return the metadata written by :meth:`write_note`, or an empty dict if there is none."""
        if not (self / _METADATA_FILE).exists():
            return {}
        stream = self._files.open((self / _METADATA_FILE)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
