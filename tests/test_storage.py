"""Tests that table writes are atomic and idempotent."""

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, raise_error, when

from tests.compare import assert_same_rows, collect_rows
from usagemill.storage.catalog import publish_table
from usagemill.storage.commit_log import NO_VERSION, ConcurrentWriteError
from usagemill.storage.versioned import VersionedTable
from usagemill.storage.warehouse import NotPublishedError, Warehouse
from usagemill.storage.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)


def counts(spark, *rows):
    values = ", ".join(
        f"({'NULL' if name is None else repr(name)}, {n}L)" for name, n in rows
    )
    return spark.sql(
        f"SELECT string(name) AS name, n FROM VALUES {values} AS counts(name, n)"
    )


def create_failing_df(spark):
    """Create a DataFrame that raises an error when its last partition is evaluated."""
    n = when(col("id") < 99, col("id")).otherwise(
        raise_error("the write was cut short")
    )
    return spark.range(0, 100, numPartitions=4).select(
        lit("x").alias("name"), n.alias("n")
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), "name string, n long", ["name"], min_deltas=2
    )


def test_publish_replaces_table_atomically(spark):
    first_df = publish_table(counts(spark, ("a", 1), ("b", 2)), "totals", "publishing")
    publish_table(counts(spark, ("c", 3)), "totals", "publishing")
    with pytest.raises(Exception, match="cut short"):
        publish_table(create_failing_df(spark), "totals", "publishing")

    assert collect_rows(spark.table("publishing.totals")) == [("c", 3)]
    assert_same_rows(first_df, [("a", 1), ("b", 2)])


def test_publish_handles_column_changes_and_uses_schema_location(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA placed LOCATION '{tmp_path}/my tables'")
    publish_table(counts(spark, ("a", 1)), "totals", "placed")
    published_df = publish_table(spark.range(1), "totals", "placed")

    assert (published_df.columns, collect_rows(published_df)) == (["id"], [(0,)])
    assert [path.name for path in tmp_path.iterdir()] == ["my tables"]


def test_publish_refuses_to_overwrite_managed_table(spark):
    spark.range(3).write.saveAsTable("default.owned_by_others")
    with pytest.raises(ValueError, match="managed table"):
        publish_table(counts(spark, ("a", 1)), "owned_by_others", "default")
    assert spark.table("default.owned_by_others").count() == 3


def test_failed_rebuild_with_new_schema_preserves_warehouse_table(spark, tmp_path):
    with pytest.raises(NotPublishedError):
        Warehouse(spark, str(tmp_path)).read("totals")
    Warehouse(spark, str(tmp_path)).publish(spark.range(1), "totals")
    with pytest.raises(Exception, match="cut short"):
        Warehouse(spark, str(tmp_path)).publish(create_failing_df(spark), "totals")

    assert collect_rows(
        Warehouse(spark.newSession(), str(tmp_path)).read("totals")
    ) == [(0,)]


def test_concurrent_write_to_same_version_fails(spark, table, tmp_path):
    table.append(counts(spark, ("a", 1)))
    with mock.patch.object(VersionedTable, "version", return_value=NO_VERSION):
        with pytest.raises(ConcurrentWriteError):
            table.append(counts(spark, ("a", 2)))
    assert collect_rows(table.read()) == [("a", 1)]

    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        warehouse.publish(spark.range(1), "totals")
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(spark.range(2), "totals", replacing=0)


def test_upsert_replaces_all_rows_with_matching_keys(spark, table):
    assert (table.version(), collect_rows(table.read())) == (NO_VERSION, [])
    table.upsert(counts(spark, ("a", 1), ("a", 2), (None, 3), ("b", 4)))
    table.upsert(counts(spark, ("a", 5), (None, 6)))

    assert_same_rows(table.read(), [("a", 5), (None, 6), ("b", 4)])
    assert_same_rows(table.read(as_of=0), [("a", 1), ("a", 2), (None, 3), ("b", 4)])


def test_upserts_are_compacted_into_snapshot(spark, table):
    for n in range(3):
        table.upsert(table.plus(counts(spark, ("always", 1), (f"once {n}", 1))))

    assert_same_rows(
        table.read(), [("always", 3), ("once 0", 1), ("once 1", 1), ("once 2", 1)]
    )
    assert table.history().count() == 4


def test_small_upserts_do_not_rewrite_large_table(spark, table):
    table.replace(spark.range(10_000).select(md5(F.hex("id")), "id").toDF("name", "n"))
    for version in (1, 99, 100, 1000):
        table.upsert(counts(spark, ("a", version)), version)

    assert table.version() == 1000
    assert table.history(after=0).count() == 4
    assert collect_rows(table.read(as_of=999).filter("name = 'a'")) == [("a", 100)]


def test_append_is_atomic_and_idempotent(spark, table):
    with pytest.raises(Exception, match="cut short"):
        table.append(create_failing_df(spark), version=0)
    table.append(counts(spark, ("a", 1)), version=0)
    table.append(counts(spark, ("b", 2)), version=0)
    assert collect_rows(table.read()) == [("a", 1)]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


def test_shared_folder_is_required_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)
