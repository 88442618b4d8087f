"""Published tables that any process can look up by location and name, without a metastore."""

import uuid
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from usagemill.storage.commit_log import NO_VERSION, CommitLog, ConcurrentWriteError


class NotPublishedError(LookupError):
    """Raised when the requested table has never been published at this location."""


@dataclass(frozen=True)
class Warehouse:
    """A collection of published tables under `location`.

    Each table version has its own folder. The commit marker recording that folder and its schema
    is written last, so an interrupted run always leaves the previous version readable.
    """

    spark: SparkSession
    location: str

    def publish(self, df: DataFrame, name: str, replacing: int | None = None) -> int:
        """Overwrite the table with `df` and return the new version.

        If `df` is derived from the table itself, pass the version it was read from as `replacing`.
        The commit then fails if another version has been published since (optimistic concurrency
        control). Without `replacing`, the last writer wins.
        """
        commit_log = self._log(name)
        entry = {
            "folder": uuid.uuid4().hex,
            "schema": df.schema.toNullable().jsonValue(),
        }
        df.write.parquet(f"{commit_log.folder}/{entry['folder']}")
        if replacing is not None:
            return commit_log.commit(replacing + 1, **entry)
        while True:
            with suppress(ConcurrentWriteError):
                return commit_log.commit(commit_log.latest() + 1, **entry)

    def version(self, name: str) -> int:
        """Return the current version of a table."""
        if (version := self._log(name).latest()) == NO_VERSION:
            raise NotPublishedError(
                f"No table {name} has been published at {self.location}"
            )
        return version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table version, by default the current one."""
        folder, schema = self.describe(name, version)
        return self.spark.read.schema(schema).parquet(folder)

    def describe(self, name: str, version: int | None = None) -> tuple[str, StructType]:
        """Return the data folder and schema of a table version, by default the current one."""
        entry = self._log(name).entry(
            self.version(name) if version is None else version
        )
        return f"{self.location}/{name}/{entry['folder']}", StructType.fromJson(
            entry["schema"]
        )

    def _log(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.location}/{name}")
