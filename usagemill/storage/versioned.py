"""Versioned Parquet tables that incremental and streaming jobs can update safely.

Each write goes to its own folder and becomes visible only once its commit marker exists, so
partial writes are never read. Versions increase monotonically and writes of an already committed
version are skipped, which makes micro-batch replays idempotent. Upserts are merge-on-read: only
changed keys are written, and readers take each key from its latest version.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from usagemill.storage import files
from usagemill.storage.commit_log import NO_VERSION, CommitLog

VERSION_COLUMN = "_version"


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    folder: str
    n_bytes: int


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored in `folder` with the given DDL `schema`.

    With a `key`, newer rows replace all older rows with the same key, and key matching is
    null-safe. Without one, the table is append-only. Once there are `min_deltas` deltas and their
    total size reaches that of the last snapshot, the next upsert compacts the table into a new
    snapshot. This keeps reads cheap at a cost proportional to the changes. If two writers race to
    commit the same version, the later one fails.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    min_deltas: int = 16
    _own: files.ManagedFolders = field(
        default_factory=files.ManagedFolders, init=False, compare=False
    )

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def version(self) -> int:
        """Return the latest committed version, or `NO_VERSION`."""
        return self._log.latest()

    def folders(self) -> list[str]:
        """Return the data folders that make up the current version."""
        return [commit.folder for commit in self._commits()]

    def remove_own_superseded(self) -> list[str]:
        """Delete unused folders written by this instance and return the remaining unused ones."""
        live_folders = set(self.folders())
        self._own.remove_all_but(self.spark, live_folders)
        names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name[0].isdigit()
        )
        return sorted({f"{self.folder}/{name}" for name in names} - live_folders)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of version `as_of`, by default the latest."""
        commits = self._commits(as_of)
        df = self._scan(commits)
        return (self._newest(df) if self.key and len(commits) > 1 else df).drop(
            VERSION_COLUMN
        )

    def history(self, after: int = NO_VERSION) -> DataFrame:
        """Return rows written after version `after`, back to the last snapshot, with `_version`."""
        return self._scan(
            [commit for commit in self._commits() if commit.version > after]
        )

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows`. As in `replace` and `upsert`, `version` defaults to the next version."""
        self._commit_once(rows, version, whole=False)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._commit_once(rows, version, whole=True)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows for each key in `rows`, leaving other keys unchanged."""
        commits = self._commits()
        delta_sizes = [commit.n_bytes for commit in commits if not commit.is_snapshot]
        snapshot_size = sum(commit.n_bytes for commit in commits if commit.is_snapshot)
        if len(delta_sizes) < self.min_deltas or sum(delta_sizes) < snapshot_size:
            self.append(rows, version)
        else:
            updates_df = self._stamped(rows, commits[-1].version + 1)
            self.replace(
                self._newest(self._scan(commits).unionByName(updates_df)), version
            )

    def commit(self, rows: DataFrame, version: int, whole: bool) -> None:
        """Write `version` as a snapshot if `whole`, else as a delta. Fails if it already exists."""
        kind = "snapshot" if whole else "delta"
        folder = self._own.new(f"{self.folder}/{version:012d}-{kind}-")
        self._stamped(rows, version).write.parquet(folder)
        name = folder.rpartition("/")[2]
        n_bytes = files.get_total_size(self.spark, folder)
        self._log.commit(version, kind=kind, name=name, n_bytes=n_bytes)

    def plus(self, increments_df: DataFrame) -> DataFrame:
        """Return the keys in `increments_df` with its non-key values added to the stored totals."""
        value_cols = [name for name in increments_df.columns if name not in self.key]
        stored_df = self.read().select(
            *increments_df.columns, lit(False).alias("_changed")
        )
        return (
            stored_df.unionByName(increments_df.withColumn("_changed", lit(True)))
            .groupBy(*self.key)
            .agg(
                *(F.sum(name).alias(name) for name in value_cols),
                F.max("_changed").alias("_changed"),
            )
            .filter("_changed")
            .drop("_changed")
        )

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    def _commit_once(self, rows: DataFrame, version: int | None, whole: bool) -> None:
        latest_version = self.version()
        if version is None or version > latest_version:
            self.commit(rows, latest_version + 1 if version is None else version, whole)

    def _commits(self, as_of: int | None = None) -> list[_Commit]:
        """Return the last snapshot and all subsequent deltas up to `as_of`, oldest first."""
        live_commits = []
        for version in self._log.versions():
            if as_of is None or version <= as_of:
                entry = self._log.entry(version)
                is_snapshot = entry["kind"] == "snapshot"
                folder = f"{self.folder}/{entry['name']}"
                live_commits.append(
                    _Commit(version, is_snapshot, folder, entry["n_bytes"])
                )
                if is_snapshot:
                    break
        return live_commits[::-1]

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, {VERSION_COLUMN} long")
        if not commits:
            null_cols = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(commit.folder for commit in commits)
        )

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        conformed_df = rows.select(*self.columns).to(StructType.fromDDL(self.schema))
        return conformed_df.withColumn(VERSION_COLUMN, lit(version).cast("long"))

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc(VERSION_COLUMN))
        )
        return (
            rows.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
        )
