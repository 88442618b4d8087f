"""Split raw tables into clean staging tables and a quarantine table of rejected rows."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from usagemill.functions.columns import all_not_null
from usagemill.functions.dates import week_start
from usagemill.members import SEGMENT_COLUMNS, get_known_signups
from usagemill.operators.skew import ROWS_PER_SALT
from usagemill.parallel import run_concurrently
from usagemill.sources.schemas import DAILY_METRICS, FEATURE_EVENTS, MEMBERS, RawTable
from usagemill.storage.warehouse import Warehouse
from usagemill.storage.workspace import materialize

QUARANTINE_TABLE = "quarantine"

# Columns that must be non-null in addition to member_id and the table's date column.
REQUIRED_FIELDS = {
    MEMBERS: SEGMENT_COLUMNS,
    FEATURE_EVENTS: ("feature",),
    DAILY_METRICS: (),
}

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def stage_sources(
    raw_tables: Mapping[RawTable, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Publish each table's valid rows under its name, and all rejected rows to `quarantine`.

    Rejection statuses are `missing_field`, `future_date` (dated after its load date),
    `before_signup` and `repeat` (duplicate of a row loaded earlier or at the same time). Returns
    row and member counts of the published tables per `source`, week and `status`.
    """
    signups = materialize(
        get_known_signups(raw_tables[MEMBERS]).toDF("member_id", "_signup"), "signups"
    )
    tasks = (
        partial(_stage_table, table, df, signups, warehouse)
        for table, df in raw_tables.items()
    )
    warehouse.publish(
        _union_all(run_concurrently(warehouse.spark, *tasks)), QUARANTINE_TABLE
    )

    valid_dfs = (
        _with_source_and_status(warehouse.read(table.name), table, "kept")
        for table in raw_tables
    )
    week = week_start(coalesce(*(table.own_date for table in raw_tables))).alias(
        "week_start"
    )
    return (
        _union_all([warehouse.read(QUARANTINE_TABLE), *valid_dfs])
        .groupBy("source", week, "status")
        .agg(count("*").alias("n_rows"), count_distinct("member_id").alias("n_members"))
    )


def _stage_table(
    table: RawTable, rows: DataFrame, signups: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish the valid rows and return the rejected rows."""
    classified = materialize(_classify_rows_salted(table, rows, signups), "judged")
    # Each salt bucket keeps its own first copy of a row, so deduplicate those few across buckets.
    needs_dedup = (col("status") == "kept") & (col("_n_parts") > 1)
    dedup_status = _deduplication_status(*rows.drop("loaded_at").columns)
    resolved = classified.filter(~needs_dedup).union(
        classified.filter(needs_dedup).withColumn("status", dedup_status)
    )
    warehouse.publish(
        resolved.filter("status = 'kept'").select(rows.columns), table.name
    )
    source = lit(table.name).alias("source")
    return resolved.filter("status != 'kept'").select(source, "status", *rows.columns)


def _classify_rows_salted(
    table: RawTable, rows: DataFrame, signups: DataFrame
) -> DataFrame:
    """Add `status`, using a single shuffle for both deduplication and the signup join.

    Rows of skewed members are salted into `_n_parts` buckets that are deduplicated separately,
    so no single task receives all of a member's rows, even if they are all duplicates.
    """
    n_salts = ceil(count("*") / ROWS_PER_SALT).cast("int").alias("_n_parts")
    salt_counts = rows.groupBy(col("member_id").alias("_busy")).agg(n_salts)
    skewed_members = broadcast(
        materialize(salt_counts.filter("_n_parts > 1"), "busy-members")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            skewed_members, col("member_id").eqNullSafe(col("_busy")), "left"
        )
        return joined.drop("_busy").fillna(1, "_n_parts").withColumn("_part", salt)

    row_salt = pmod(F.hash("loaded_at", spark_partition_id()), "_n_parts")
    all_salts = explode(sequence(lit(0), col("_n_parts") - 1))
    salted_key = ["member_id", "_part"]
    row_date = col(table.own_date)
    reject_reason = when(
        ~all_not_null("member_id", row_date, *REQUIRED_FIELDS[table]), "missing_field"
    )
    reject_reason = reject_reason.when(
        row_date > col("loaded_at").cast("date"), "future_date"
    )
    payload_cols = rows.drop("member_id", "loaded_at").columns
    status = coalesce(
        "_fault", when(row_date < col("_signup"), "before_signup"), "_verdict"
    )
    return (
        with_salt(rows, row_salt)
        .repartition(*salted_key)
        .withColumn("_fault", reject_reason)
        .withColumn(
            "_verdict", _deduplication_status(*salted_key, *payload_cols, "_fault")
        )
        .join(with_salt(signups, all_salts).drop("_n_parts"), salted_key, "left")
        .select(*rows.columns, status.alias("status"), "_n_parts")
    )


def _deduplication_status(*key_cols: str) -> Column:
    dedup_window = Window.partitionBy(*key_cols).orderBy(asc_nulls_last("loaded_at"))
    return when(row_number().over(dedup_window) == 1, "kept").otherwise("repeat")


def _with_source_and_status(rows: DataFrame, table: RawTable, status: str) -> DataFrame:
    return rows.select(
        lit(table.name).alias("source"), lit(status).alias("status"), "*"
    )
