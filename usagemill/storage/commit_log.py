"""A log of commit markers that track committed data folders. Each version commits only once."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from usagemill.storage import files

# Version numbers start at 0.
NO_VERSION = -1

# Markers are paged into subfolders so finding the latest stays fast for long-running streams.
_VERSIONS_PER_PAGE = 100


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed the version first. The failed write is never visible."""


@dataclass(frozen=True)
class CommitLog:
    """The commit log of the table in `folder`."""

    spark: SparkSession
    folder: str

    def versions(self) -> Iterator[int]:
        """Yield the committed versions, newest first."""
        for page in reversed(files.list_names(self.spark, f"{self.folder}/_commits")):
            names = files.list_names(self.spark, f"{self.folder}/_commits/{page}")
            yield from map(int, filter(str.isdigit, reversed(names)))

    def latest(self) -> int:
        """Return the latest version, or `NO_VERSION` if the log is empty."""
        return next(self.versions(), NO_VERSION)

    def entry(self, version: int) -> dict[str, Any]:
        """Return the commit metadata for `version`."""
        return json.loads(files.read_file(self.spark, self._marker(version)))

    def commit(self, version: int, **entry: Any) -> int:
        """Commit and return `version`. Raises `ConcurrentWriteError` if it already exists."""
        if not files.create_file_if_absent(
            self.spark, self._marker(version), json.dumps(entry).encode()
        ):
            raise ConcurrentWriteError(
                f"Another job wrote version {version} of {self.folder}"
            )
        return version

    def _marker(self, version: int) -> str:
        return f"{self.folder}/_commits/{version // _VERSIONS_PER_PAGE:010d}/{version:012d}"
