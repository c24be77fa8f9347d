"""Versioned output tables on plain Parquet with safe overwrites, retries and upserts.

Every write goes to a new directory, `<table>/<version>-<attempt>-from-<first version it covers>`,
and is committed once Spark writes its `_SUCCESS` marker. An append covers only its own version,
while an overwrite covers all versions from 0. Readers select the newest directories that together
cover every version. As a result, partial writes are invisible, a retry supersedes the earlier
attempt, and a rerun never destroys output that readers are using.

This module never deletes data: `expired_folders` lists what a retention job may remove. Each table
supports a single writer.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playhead.files import Folder
from playhead.operators.dedup import last_per_key
from playhead.runtime import resolve_output_dir, write_parquet

# Number of directories merged into one at each compaction tier.
MERGE_FACTOR = 16

# Number of versions a slow reader can lag behind before the directories it reads expire.
RETAINED_VERSIONS = 32


class _TableWrite(NamedTuple):
    version: int
    attempt: int
    covers_from: int

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.attempt}-from-{self.covers_from}"


class Table:
    """A versioned table supporting overwrites and appends. Given a `schema`, it starts out empty.

    Writes default to the next version. Compaction is tiered: every `merge_factor` appends are
    merged into one directory, every `merge_factor` of those into one, and so on. This limits both
    read and write amplification. `shrink(rows, versions)` may drop obsolete rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        merge_factor: int = MERGE_FACTOR,
        shrink: Callable[[DataFrame, range], DataFrame] = lambda rows, _: rows,
    ):
        if merge_factor < 2:
            raise ValueError("merge_factor must be at least 2")
        self._merge_factor = merge_factor
        self._shrink = shrink
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if nothing has been committed."""
        return next(
            (write.version + 1 for write in self._writes() if self._is_complete(write)),
            0,
        )

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, self.new_folder(version), partition_by)

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append `rows`. Reusing a version replaces that version's rows."""
        version = self.next_version() if version is None else version
        self._write(rows, self.new_folder(version, covers_from=version), partition_by)
        self._merge_folders(version + 1, partition_by)

    def read(
        self, before: int | None = None, partition: str | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one `before` a version, optionally for one `partition`."""
        paths = self.current_folders(before)
        if partition:
            partition_dirs = (
                Folder(self._spark, f"{path}/{partition}") for path in paths
            )
            paths = [folder.path for folder in partition_dirs if folder.exists()]
        return self._scan(paths)

    def appended(self, version: int) -> DataFrame:
        """Return the rows appended in `version`, even if since compacted or overwritten."""
        for write in self._writes():
            if write.version == write.covers_from == version and self._is_complete(
                write
            ):
                return self._scan([self._path(write)])
        return self._scan([])

    def history(self) -> DataFrame:
        """Return all appended rows with their `version`, even if since compacted or overwritten."""
        appends = (
            write
            for write in reversed(self._writes())
            if write.version == write.covers_from
        )
        path_by_version = {
            write.version: self._path(write)
            for write in appends
            if self._is_complete(write)
        }
        version = F.regexp_extract("_metadata.file_path", r".*/(\d+)-\d+-from-\d+/", 1)
        if not path_by_version:
            return self._scan([]).withColumn("version", F.lit(None).cast("bigint"))
        return self._scan(list(path_by_version.values())).withColumn(
            "version", version.cast("bigint")
        )

    def current_folders(self, before: int | None = None) -> list[str]:
        """List the snapshot's directories, newest first, for use with any Parquet reader."""
        return [self._path(write) for write in self._current(before)]

    def expired_folders(self, keep_versions: int = RETAINED_VERSIONS) -> list[str]:
        """List directories that can be deleted while retaining the last `keep_versions` snapshots.

        A retry reads the previous version, so at least two versions must be retained.
        """
        if keep_versions < 2:
            raise ValueError("keep_versions must be at least 2")
        end = self.next_version()
        cutoff = max(end - keep_versions, 0)
        retained_writes = {
            write
            for version in range(cutoff, end)
            for write in self._current(version + 1)
        }
        old_writes = (write for write in self._writes() if write.version < cutoff)
        return [
            self._path(write) for write in old_writes if write not in retained_writes
        ]

    def new_folder(self, version: int | None = None, covers_from: int = 0) -> str:
        """Return an unused directory path for a write, which by default overwrites the table."""
        version = self.next_version() if version is None else version
        attempt = next(
            (write.attempt + 1 for write in self._writes() if write.version == version),
            0,
        )
        return self._path(_TableWrite(version, attempt, covers_from))

    def _merge_folders(self, num_versions: int, partition_by: Sequence[str]) -> None:
        span = 1
        while num_versions % (span * self._merge_factor) == 0:
            span *= self._merge_factor
        if span == 1:
            return
        writes = [
            write
            for write in self._current(num_versions)
            if write.version >= num_versions - span
        ]
        versions = range(writes[-1].covers_from, num_versions)
        # Partition discovery supports only one root path, so scan each write separately.
        rows = reduce(
            DataFrame.unionByName, (self._scan([self._path(write)]) for write in writes)
        )
        folder = self.new_folder(num_versions - 1, versions.start)
        self._write(
            self._in_few_files(self._shrink(rows, versions)), folder, partition_by
        )

    def _in_few_files(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance")

    def _write(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        write_parquet(rows, folder, partition_by)
        self._schema = rows.schema

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        if paths:
            return reader.parquet(*paths)
        if self._schema is None:
            raise FileNotFoundError(f"no complete write in {self._folder.path}")
        return reader.parquet().limit(0)

    def _path(self, write: _TableWrite) -> str:
        return f"{self._folder.path}/{write.name}"

    def _current(self, before: int | None) -> Iterator[_TableWrite]:
        for write in self._writes():
            if (before is None or write.version < before) and self._is_complete(write):
                yield write
                before = write.covers_from

    def _writes(self) -> list[_TableWrite]:
        matches = (
            re.fullmatch(r"(\d+)-(\d+)-from-(\d+)", name)
            for name in self._folder.names()
        )
        return sorted(
            (_TableWrite(*map(int, match.groups())) for match in matches if match),
            reverse=True,
        )

    def _is_complete(self, write: _TableWrite) -> bool:
        return self._folder.exists(f"{write.name}/_SUCCESS")


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Writes store only the changed rows, and reads return the latest row per key. Filters on key
    columns are pushed down to the Parquet scan. Compaction drops superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        merge_factor: int = MERGE_FACTOR,
    ):
        self.keys = list(keys)
        changelog_schema = schema and f"{schema}, _version bigint, _live boolean"
        self._log = Table(spark, path, changelog_schema, merge_factor, self._shrink)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        deleting: DataFrame | None = None,
        live_flag: str | None = None,
    ) -> None:
        """Delete the keys in `deleting`, then upsert `rows`, in one atomic write.

        Deletes can also be included in `rows` to avoid a second pass over the source. In that
        case, `live_flag` names a column that is false for deletes and true for upserts.
        """
        version = self._log.next_version() if version is None else version
        changes = self._stamped(rows, version)
        if live_flag:
            changes = changes.withColumn("_live", F.col(live_flag)).drop(live_flag)
        if deleting is not None:
            tombstones = self._stamped(deleting.select(self.keys), version, live=False)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._log.append(changes, version)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        version = self._log.next_version()
        self._log.replace(self._stamped(rows, version), version)

    def read(
        self, before: int | None = None, partitions: int | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally from the snapshot `before` a version.

        Rows are deduplicated both before and after the shuffle, which costs a sort each time. If
        few rows are superseded, set `partitions` to shuffle into that many partitions and skip
        the first sort.
        """
        changes = self._log.read(before)
        if len(self._log.current_folders(before)) > 1:
            if partitions:
                changes = changes.repartition(partitions, *self.keys)
            changes = self._latest(changes)
        return changes.filter("_live").drop("_version", "_live")

    def changes(self, version: int) -> DataFrame:
        """Return the keys changed in `version`, each with its new row or flagged as `deleted`."""
        latest = self._latest(self._log.appended(version))
        return latest.withColumn("deleted", ~F.col("_live")).drop("_version", "_live")

    def _latest(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, self.keys, ["_version", "_live"])

    def _shrink(self, changes: DataFrame, versions: range) -> DataFrame:
        # Retain tombstones as long as an older directory may still contain their keys.
        latest = self._latest(changes)
        return latest if versions.start else latest.filter("_live")

    @staticmethod
    def _stamped(rows: DataFrame, version: int, live: bool = True) -> DataFrame:
        return rows.withColumns(
            {"_version": F.lit(version).cast("bigint"), "_live": F.lit(live)}
        )


def publish(rows: DataFrame, target: str | None, name: str) -> DataFrame:
    """Overwrite the table `name` under `target` with `rows`, and read it back."""
    spark = rows.sparkSession
    table = Table(spark, f"{resolve_output_dir(spark, target)}/{name}")
    table.replace(rows)
    return table.read()
