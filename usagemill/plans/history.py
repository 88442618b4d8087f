"""Base class for aggregate tables maintained incrementally from per-member history."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, coalesce, col, lit

from usagemill.storage.commit_log import NO_VERSION
from usagemill.storage.versioned import VersionedTable

# Maximum number of history folders before they are compacted into one.
MAX_FOLDERS = 16

# For batches of at most this many rows, the history scan is filtered by member ID.
SMALL_LOAD_ROWS = 5_000


class HistoryStore(ABC):
    """A `table` of distinct counts, maintained from a `history` of per-member bitmasks.

    A merge appends only new bits and updates the table incrementally from them. Periodically, the
    history is compacted and the table fully recomputed. The history is committed first, then the
    table under the same version, so the next call recovers from a failure between the two writes.
    If two runs start from the same version, the later one fails without changing anything.
    """

    def __init__(self, table: VersionedTable, history: VersionedTable):
        self.table, self.history = table, history

    def erase(self, members: DataFrame) -> list[str]:
        """Delete every `member_id` in `members` from the history and recompute the table.

        Returns the superseded folders that may still contain those members. This instance deletes
        the folders it wrote itself; those from earlier runs are left for their owner to delete.
        """
        base_version = self.history.version()
        remaining = self.history.read(base_version).join(
            members.select("member_id"), "member_id", "left_anti"
        )
        self._write(self._folded(remaining), base_version + 1, whole=True)
        return self.history.remove_own_superseded()

    @abstractmethod
    def _folded(self, rows: DataFrame) -> DataFrame:
        """Compact history rows into one row per key."""

    @abstractmethod
    def _counted(self, rows: DataFrame) -> DataFrame:
        """Compute the aggregate table from a compacted history."""

    @abstractmethod
    def _adjusted(self, new_rows: DataFrame) -> DataFrame:
        """Return the table rows to upsert for newly appended history rows."""

    def _known(self, load: DataFrame, as_of: int) -> DataFrame:
        """Read the history at version `as_of`, covering at least the members in `load`.

        The history is sorted by member ID, and a small batch's IDs are pushed down to the scan.
        """
        existing = self.history.read(as_of)
        if as_of == NO_VERSION:
            return existing
        member_ids = load.select("member_id").limit(SMALL_LOAD_ROWS + 1).collect()
        if len(member_ids) > SMALL_LOAD_ROWS:
            return existing
        id_literals = ", ".join(
            f"{member_id or 0}L" for (member_id,) in {*member_ids, (0,)}
        )
        return existing.filter(f"member_id IN ({id_literals}) OR member_id IS NULL")

    def _merge(
        self,
        load: DataFrame,
        find_new_rows: Callable[[DataFrame], DataFrame],
        version: int | None = None,
        recount: bool = False,
    ) -> None:
        """Merge the rows that are missing from the history of the members in `load`.

        `find_new_rows` takes the existing history and returns the missing rows, compacted. An
        already committed `version` is skipped, so replaying a micro-batch is idempotent.
        """
        self._catch_up()
        base_version = self.history.version()
        version = base_version + 1 if version is None else version
        if version <= base_version:
            return
        new_rows = find_new_rows(self._known(load, base_version))
        if base_version != NO_VERSION and (
            recount or len(self.history.folders()) >= MAX_FOLDERS
        ):
            full_history = self.history.read(base_version).unionByName(
                new_rows, allowMissingColumns=True
            )
            self._write(self._folded(full_history), version, whole=True)
        else:
            self._write(new_rows, version, whole=base_version == NO_VERSION)

    def _write(self, rows: DataFrame, version: int, whole: bool) -> None:
        self.history.commit(rows.sortWithinPartitions("member_id"), version, whole)
        self._catch_up()

    def _catch_up(self) -> None:
        table_version = self.table.version()
        history_version = self.history.version()
        if table_version == history_version:
            return
        if len(self.history.folders()) == 1:
            self.table.replace(self._counted(self.history.read()), history_version)
        else:
            self.table.upsert(
                self._adjusted(self.history.history(table_version)), history_version
            )


def find_new_bits(
    load: DataFrame, existing: DataFrame, key: Sequence[str], mask_col: str
) -> DataFrame:
    """Return the bits of `mask_col` set in `load` but not in `existing`, per null-safe `key`."""
    combined = load.withColumnRenamed(mask_col, "_loaded").unionByName(
        existing, allowMissingColumns=True
    )
    unset_bits = bitwise_not(coalesce(bit_or(mask_col), lit(0)))
    new_masks = combined.groupBy(*key).agg(
        bit_or("_loaded").bitwiseAND(unset_bits).alias(mask_col)
    )
    return new_masks.filter(col(mask_col) != 0)
