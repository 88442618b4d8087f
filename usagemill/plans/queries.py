"""Queries that build and write tables from the raw tables at a source location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from usagemill.adoption.rollups import with_stickiness
from usagemill.adoption.weekly import ADOPTION_COUNT_COLUMNS, compute_weekly_adoption
from usagemill.parallel import run_concurrently
from usagemill.plans import build, loads, report
from usagemill.plans.adoption_store import AdoptionStore
from usagemill.plans.backfill import backfill_adoption, backfill_cohorts, in_week_range
from usagemill.plans.cohort_store import CohortStore
from usagemill.plans.erasure import erase_members
from usagemill.plans.member_store import MemberStore
from usagemill.retention.cohorts import COHORT_COUNT_COLUMNS, build_retention_cohorts
from usagemill.sources.raw import get_last_load_date, read_raw
from usagemill.sources.schemas import (
    DAILY_METRICS,
    ERASURE_REQUESTS,
    FEATURE_EVENTS,
    MEMBERS,
)
from usagemill.storage.catalog import (
    DEFAULT_SCHEMA,
    publish_table,
    open_schema_warehouse,
)
from usagemill.storage.warehouse import Warehouse
from usagemill.storage.workspace import new_folder_path


def fct_feature_adoption(
    spark: SparkSession, source: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Build, publish and return the weekly unique, new and repeat users per feature."""
    return publish_table(
        build.build_adoption_from_raw(spark, source), build.ADOPTION_TABLE, schema
    )


def fct_retention_cohorts(
    spark: SparkSession, source: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Build, publish and return day 7, 30 and 90 retention per plan, channel and signup week."""
    return publish_table(
        build.build_cohorts_from_raw(spark, source), build.COHORT_TABLE, schema
    )


def publish_feature_stickiness(
    spark: SparkSession, source: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Overwrite and return the table of weekly stickiness per feature."""
    stickiness = with_stickiness(build.build_adoption_from_raw(spark, source))
    return publish_table(stickiness, "feature_stickiness", schema)


def build_and_check_models(
    spark: SparkSession, source: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish both fact tables and return the results of their nine data quality checks."""
    return build.run_build(spark, source, schema).checks


def model_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of rows a build would produce for each fact table."""
    adoption = build.build_adoption_from_raw(spark, source)
    return report.count_table_rows(
        adoption, build.build_cohorts_from_raw(spark, source)
    )


def usage_summary_report(
    spark: SparkSession, source: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write the chart data, and return row counts, the top five features and overall retention."""
    return report.run_report(spark, source, folder)


def adoption_incremental_merge(spark: SparkSession, source: str) -> DataFrame:
    """Merge the latest month's events into a table built from earlier loads, labelling changes."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    earlier_events, new_events = loads.split_by_load_date(
        events, _get_latest_load_month(events)
    )
    store = AdoptionStore(spark, new_folder_path(spark, "adoption-store"))
    store.merge(earlier_events)
    base_version = store.table.version()
    store.merge(new_events)
    return loads.with_changes_since(store.table, base_version, ADOPTION_COUNT_COLUMNS)


def retention_incremental_merge(spark: SparkSession, source: str) -> DataFrame:
    """Merge the latest month's members and activity into the cohort table, labelling changes."""
    activity = read_raw(spark, source, DAILY_METRICS)
    cutoff_date = _get_latest_load_month(activity)
    earlier_members, new_members = loads.split_by_load_date(
        read_raw(spark, source, MEMBERS), cutoff_date
    )
    earlier_activity, new_activity = loads.split_by_load_date(activity, cutoff_date)
    store = CohortStore(spark, new_folder_path(spark, "cohort-store"))
    store.merge(earlier_members, earlier_activity)
    base_version = store.table.version()
    store.merge(new_members, new_activity)
    return loads.with_changes_since(store.table, base_version, COHORT_COUNT_COLUMNS)


def adoption_backfill_weeks(
    spark: SparkSession,
    source: str,
    first_week: date = date(2024, 11, 4),
    last_week: date = date(2025, 1, 27),
    stale_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Publish adoption from events loaded before `stale_from`, then backfill a range of weeks."""
    events = read_raw(spark, source, FEATURE_EVENTS)
    earlier_events, _ = loads.split_by_load_date(events, stale_from)
    warehouse = Warehouse(spark, new_folder_path(spark, "backfill"))
    warehouse.publish(compute_weekly_adoption(earlier_events), build.ADOPTION_TABLE)
    backfill_adoption(warehouse, events, first_week, last_week)
    is_rebuilt = in_week_range("week_start", first_week, last_week)
    return warehouse.read(build.ADOPTION_TABLE).withColumn("rebuilt", is_rebuilt)


def retention_backfill_cohorts(
    spark: SparkSession,
    source: str,
    first_week: date = date(2024, 11, 4),
    last_week: date = date(2025, 1, 27),
    stale_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Publish cohorts from rows loaded before `stale_from`, then backfill a signup week range."""
    raw_dfs = read_raw(spark, source, MEMBERS), read_raw(spark, source, DAILY_METRICS)
    earlier_dfs = (loads.split_by_load_date(df, stale_from)[0] for df in raw_dfs)
    warehouse = Warehouse(spark, new_folder_path(spark, "backfill"))
    warehouse.publish(build_retention_cohorts(*earlier_dfs), build.COHORT_TABLE)
    backfill_cohorts(warehouse, *raw_dfs, first_week, last_week)
    is_rebuilt = in_week_range("cohort_week", first_week, last_week)
    return warehouse.read(build.COHORT_TABLE).withColumn("rebuilt", is_rebuilt)


def warehouse_publish_and_report(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Publish both fact tables to a persistent location and summarise the published data."""
    build.run_build(spark, source, location=location)
    return report.format_published_summary(
        open_schema_warehouse(spark, location=location)
    )


def member_erasure(spark: SparkSession, source: str) -> DataFrame:
    """Build both fact tables from all rows, then apply the member erasure requests."""
    folder = new_folder_path(spark, "erasure")
    adoption = AdoptionStore(spark, folder)
    cohorts = CohortStore(spark, folder)
    events, members, activity, requests = (
        read_raw(spark, source, table)
        for table in (FEATURE_EVENTS, MEMBERS, DAILY_METRICS, ERASURE_REQUESTS)
    )
    run_concurrently(
        spark, lambda: adoption.merge(events), lambda: cohorts.merge(members, activity)
    )
    return erase_members(adoption, cohorts, requests).tables


def members_latest_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert member records in quarterly batches into a table with one row per member."""
    store = MemberStore(spark, new_folder_path(spark, "member-store"))
    for batch in loads.split_by_load_quarter(read_raw(spark, source, MEMBERS)):
        store.upsert(batch)
    return store.table.read()


def _get_latest_load_month(df: DataFrame) -> date:
    """Return the first day of the latest load month, or a far-future date if `df` is empty."""
    return (get_last_load_date(df) or date.max).replace(day=1)
