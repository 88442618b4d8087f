"""Write a stream to stored tables with exactly-once micro-batch semantics."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from usagemill.storage.commit_log import NO_VERSION
from usagemill.storage.versioned import VersionedTable

# Late rows are always accepted, so state never expires. RocksDB keeps state off-heap and
# checkpoints it incrementally. Values set on the session take precedence over these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Every open state store holds write buffers, so a catch-up run with more partitions than cores
# unloads each store when its task ends, unless the session overrides this setting.
UNLOAD_ON_COMMIT_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and its output `table`.

    `apply` receives a micro-batch and its version, starting at 1. It must write all outputs under
    that version and commit `table` last, so a micro-batch replayed after a restart completes any
    missing writes without creating duplicates. `initial_rows` is written as version 0, before any
    data arrives. Checkpoints and state are stored in `folder`, which all executors must share.
    """

    updates: DataFrame
    folder: str
    apply: Callable[[DataFrame, int], None]
    table: VersionedTable | None = None
    initial_rows: DataFrame | None = None

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute', or `availableNow` if unset.

        The number of state `partitions` cannot change after the first run. It defaults to the
        session's `spark.sql.shuffle.partitions`.
        """
        if self.initial_rows is not None:
            self.table.replace(self.initial_rows, version=0)
        spark = self.updates.sparkSession
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
            if not interval and partitions > spark.sparkContext.defaultParallelism:
                settings[UNLOAD_ON_COMMIT_SETTING] = spark.conf.get(
                    UNLOAD_ON_COMMIT_SETTING, "true"
                )
        with _settings_lock, _override_settings(spark, settings):
            return (
                self.updates.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/progress")
                .foreachBatch(self._apply_once)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(partitions=partitions).awaitTermination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        committed_version = self.table.version() if self.table else NO_VERSION
        if committed_version > version:
            raise RuntimeError(
                f"The table in {self.folder} is ahead of the stream's progress"
            )
        if committed_version == version:
            # This micro-batch is already committed, but Spark must still run it to update its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, version)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
