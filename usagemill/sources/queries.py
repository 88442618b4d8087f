"""Queries that read directly from a source and return a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from usagemill.members import MEMBER_COLUMNS, with_cohort_week
from usagemill.sources import database
from usagemill.sources.raw import read_raw
from usagemill.sources.schemas import EVENT_CSV_LINES, FEATURE_EVENTS, MEMBERS
from usagemill.storage.workspace import materialize, new_folder_path


def raw_feature_events(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw feature events, cast to their declared types."""
    return read_raw(spark, source, FEATURE_EVENTS)


def database_member_cohorts(spark: SparkSession, url: str | None = None) -> DataFrame:
    """Read all member records over JDBC and add the cohort week (Monday of the signup week)."""
    query = (
        f"SELECT {', '.join(MEMBER_COLUMNS)} FROM {database.RAW_SCHEMA}.{MEMBERS.name}"
    )
    members_df = database.read_query(spark, url, query, split_on="signup_date")
    return with_cohort_week(MEMBERS.conform(members_df))


def database_daily_signups(spark: SparkSession, url: str | None = None) -> DataFrame:
    """Count distinct members per signup date, using a partitioned JDBC read."""
    query = f"SELECT member_id, signup_date FROM {database.RAW_SCHEMA}.{MEMBERS.name}"
    signups_df = database.read_query(spark, url, query, split_on="signup_date")
    by_day = signups_df.toDF("member_id", "signup_date").groupBy("signup_date")
    return by_day.agg(count_distinct("member_id").alias("signups"))
