"""Versioned Parquet tables that remain readable while they are updated."""

import math
import re
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from homeledger.errors import check_row_count
from homeledger.sources.filesystem import FileSystem, escape_glob

COMPACT_FILE_BYTES = 256 * 2**20

_PART = "part"

# Version folders written by this process. These are the only ones it may delete.
_owned_folders: set[str] = set()


class _Version(NamedTuple):
    """A table version. A compacted version contains the rows of all versions up to its number."""

    number: int
    is_compacted: bool = False

    @property
    def name(self) -> str:
        return f"v{self.number:06d}" + "-compacted" * self.is_compacted

    @property
    def marker(self) -> str:
        return "_CHECKED" if self.is_compacted else "_SUCCESS"


@dataclass(frozen=True)
class VersionedTable:
    """A folder of numbered Parquet versions, supporting a single writer and concurrent readers.

    A version is committed once its marker file is written, and is immutable from then on. Versions
    are either snapshots (read with :meth:`latest`) or increments (read with :meth:`combined`).

    Attributes:
        partition_by: The partition column. Its values must be simple labels, such as months.
        schema: The table schema. Required for partitioned tables, whose empty versions have no
            data files.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    schema: StructType | None = None

    def versions(self, before: int | None = None) -> list[int]:
        """List the committed version numbers in order, optionally only those below ``before``."""
        return [version.number for version in self._current(before)]

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest committed version, or return ``None`` if there is none."""
        return self._read(self._current(before)[-1:])

    def combined(
        self,
        before: int | None = None,
        merge_schemas: bool = False,
        partitions: Collection[str] | None = None,
    ) -> DataFrame | None:
        """Read all committed versions, optionally pruned to ``partitions``; ``None`` if none exist."""
        return self._read(self._current(before), merge_schemas, partitions)

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (by default the next one) and return the stored data.

        Committed versions are never overwritten, so replaying a write is idempotent.
        """
        active_versions = self._current()
        if version is None:
            version = active_versions[-1].number + 1 if active_versions else 0
        target = _Version(version)
        if (
            active_versions
            and active_versions[0].is_compacted
            and version <= active_versions[0].number
        ):
            raise ValueError(f"version {version} of {self.path} is already compacted")
        if target not in active_versions:
            self._store(df, target)
        return self._scan([self._folder(target)], df.schema)

    def compact(
        self, before: int | None = None, file_bytes: int = COMPACT_FILE_BYTES
    ) -> dict:
        """Compact the increments below ``before`` into fewer, larger files and return statistics.

        The new version is committed only after its row count is validated, so an interrupted
        compaction leaves the table unchanged. See :meth:`drop_old_snapshots` for how superseded
        versions are cleaned up.
        """
        old_versions = self._current(before)
        files_before, bytes_before = self._measure(old_versions)
        df = self._read(old_versions, merge_schemas=True)
        n_rows = df.count() if old_versions else 0
        if old_versions and not old_versions[-1].is_compacted:
            target = _Version(old_versions[-1].number, is_compacted=True)
            self._store(
                df.coalesce(max(1, math.ceil(bytes_before / file_bytes))), target
            )
            check_row_count(
                f"compacting {self.path}", n_rows, self._read([target]).count()
            )
            self._files.write_line(f"{self._folder(target)}/{target.marker}", "")
        new_versions = self._current(before)
        files_after, bytes_after = self._measure(new_versions)
        return {
            "n_rows": n_rows,
            "files_before": files_before,
            "files_after": files_after,
            "bytes_before": bytes_before,
            "bytes_after": bytes_after,
            "obsolete_folders": self._retire(
                [v for v in self._finished(before) if v not in new_versions]
            ),
        }

    def drop_old_snapshots(self, keep: int = 2) -> list[str]:
        """Delete versions older than the latest ``keep``, provided this process wrote them.

        Obsolete versions from earlier runs are no longer read either, but their folders are
        returned instead of deleted.
        """
        return self._retire(self._finished()[:-keep])

    @property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{version.name}"

    def _finished(self, before: int | None = None) -> list[_Version]:
        fs = self._files
        matches = (
            re.fullmatch(r"v(\d+)(-compacted)?", e.name) for e in fs.children(self.path)
        )
        return sorted(
            version
            for version in (
                _Version(int(match[1]), bool(match[2])) for match in matches if match
            )
            if before is None or version.number < before
            if fs.exists(f"{self._folder(version)}/{version.marker}")
        )

    def _current(self, before: int | None = None) -> list[_Version]:
        """Return the latest compacted version, if any, and all committed versions after it."""
        committed = self._finished(before)
        start = max(
            (i for i, version in enumerate(committed) if version.is_compacted),
            default=0,
        )
        return committed[start:]

    def _store(self, df: DataFrame, version: _Version) -> None:
        writer = df.write
        if self.partition_by:
            writer = df.withColumn(_PART, col(self.partition_by)).write.partitionBy(
                _PART
            )
        writer.mode("overwrite").parquet(self._folder(version))
        _owned_folders.add(self._folder(version))

    def _retire(self, versions: list[_Version]) -> list[str]:
        folders = list(map(self._folder, versions))
        unowned_folders = [folder for folder in folders if folder not in _owned_folders]
        for folder in _owned_folders.intersection(folders):
            self._files.remove(folder)
            _owned_folders.discard(folder)
        return unowned_folders

    def _measure(self, versions: list[_Version]) -> tuple[int, int]:
        """Return the number of data files in ``versions`` and their total size in bytes."""
        pattern = "/*" * bool(self.partition_by) + "/part-*"
        folders = [escape_glob(self._folder(version)) for version in versions]
        sizes = [
            file.size
            for folder in folders
            for file in self._files.matches(folder + pattern)
        ]
        return len(sizes), sum(sizes)

    def _read(
        self,
        versions: list[_Version],
        merge_schemas: bool = False,
        partitions: Collection[str] | None = None,
    ) -> DataFrame | None:
        folders = list(map(self._folder, versions))
        if partitions is not None:
            partition_paths = (
                f"{folder}/{_PART}={value}"
                for folder in folders
                for value in partitions
            )
            folders = list(filter(self._files.exists, partition_paths))
        return self._scan(folders, self.schema, merge_schemas) if versions else None

    def _scan(
        self, folders: list[str], schema: StructType | None, merge_schemas: bool = False
    ) -> DataFrame:
        reader = self.spark.read.options(
            mergeSchema=merge_schemas, recursiveFileLookup=True
        )
        return (reader.schema(schema) if schema else reader).parquet(
            *map(escape_glob, folders)
        )
