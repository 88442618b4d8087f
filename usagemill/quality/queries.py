"""Data quality queries over the raw tables at a source location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from usagemill.quality import audits, checks, staging
from usagemill.sources.raw import read_raw
from usagemill.sources.schemas import (
    CHANNELS,
    DAILY_METRICS,
    EXPERIMENT_ASSIGNMENTS,
    FEATURE_EVENTS,
    MEMBERS,
    PLANS,
    SESSIONS,
    SUBSCRIPTIONS,
    RawTable,
)
from usagemill.storage.catalog import open_schema_warehouse

STAGED_SCHEMA = "staged"

# Each table's unique key is member_id plus the date column given here, if any.
_KEY_DATE_COLUMNS = {
    MEMBERS: None,
    DAILY_METRICS: "metric_date",
    SUBSCRIPTIONS: "start_date",
}

_ACCEPTED_VALUES = {
    MEMBERS: {"plan_type": PLANS, "acquisition_channel": CHANNELS},
    SUBSCRIPTIONS: {"plan_type": PLANS},
}


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return row and null counts for every column required to build the fact tables."""
    null_counts = {
        table.name: checks.count_nulls(df, table.required)
        for table, df in _read_raw_tables(
            spark, source, MEMBERS, DAILY_METRICS, FEATURE_EVENTS
        ).items()
    }
    return checks.union_with_labels("source", null_counts).withColumn(
        "passed", col("null_count") == 0
    )


def check_unique_key(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in the raw tables, whether redeliveries or conflicting versions."""

    def find_duplicates(table: RawTable, date_col: str | None) -> DataFrame:
        key_cols = ["member_id", date_col] if date_col else ["member_id"]
        key_date = col(date_col) if date_col else lit(None).cast("date")
        duplicates = checks.find_duplicate_keys(
            read_raw(spark, source, table).drop("loaded_at"), key_cols
        )
        return duplicates.select(
            "member_id", key_date.alias("key_date"), "n_rows", "n_versions"
        )

    return checks.union_with_labels(
        "source",
        {
            table.name: find_duplicates(table, date_col)
            for table, date_col in _KEY_DATE_COLUMNS.items()
        },
    )


def check_member_references(spark: SparkSession, source: str) -> DataFrame:
    """Check each raw table for rows that reference an unknown member or predate their signup."""
    tables = (
        FEATURE_EVENTS,
        DAILY_METRICS,
        SESSIONS,
        SUBSCRIPTIONS,
        EXPERIMENT_ASSIGNMENTS,
    )
    return audits.audit_member_references(
        read_raw(spark, source, MEMBERS), _read_raw_tables(spark, source, *tables)
    )


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Find plans and channels outside the accepted values, which would silently split cohorts."""
    violations = {
        table.name: checks.find_unexpected_values(
            read_raw(spark, source, table), accepted_values
        )
        for table, accepted_values in _ACCEPTED_VALUES.items()
    }
    return checks.union_with_labels("source", violations)


def check_feature_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Find spelling variants of feature names, which would be reported as separate features."""
    return checks.find_spelling_variants(
        read_raw(spark, source, FEATURE_EVENTS), "feature"
    )


def source_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Measure the arrival delay of raw rows, which determines the lookback a refresh needs."""
    return audits.audit_arrival_delay(
        _read_raw_tables(spark, source, FEATURE_EVENTS, DAILY_METRICS, MEMBERS)
    )


def stage_clean_sources(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Publish clean copies of the three main raw tables and count valid and quarantined rows."""
    raw_tables = _read_raw_tables(spark, source, *staging.REQUIRED_FIELDS)
    return staging.stage_sources(
        raw_tables, open_schema_warehouse(spark, STAGED_SCHEMA, location)
    )


def _read_raw_tables(
    spark: SparkSession, source: str, *tables: RawTable
) -> dict[RawTable, DataFrame]:
    return {table: read_raw(spark, source, table) for table in tables}
