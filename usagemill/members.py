"""Views of the members table, which may contain duplicate and conflicting rows for a member."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagemill.functions.columns import all_not_null
from usagemill.functions.dates import week_start

SEGMENT_COLUMNS = ("plan_type", "acquisition_channel")
MEMBER_COLUMNS = ("member_id", *SEGMENT_COLUMNS, "signup_date")

# A member's first week is the signup date and the following six days.
FIRST_WEEK_DAYS = 7


def with_cohort_week(members: DataFrame) -> DataFrame:
    """Add `cohort_week`, the Monday of the signup week."""
    return members.withColumn("cohort_week", week_start("signup_date"))


def get_member_segments(
    members: DataFrame, segment_columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return one row per member and distinct combination of `segment_columns`."""
    return (
        members.filter(all_not_null("member_id"))
        .select("member_id", *segment_columns)
        .distinct()
    )


def get_earliest_signups(members: DataFrame) -> DataFrame:
    """Return one row per member with their earliest `signup_date`, or null if they have none."""
    valid_members = members.filter(all_not_null("member_id"))
    return valid_members.groupBy("member_id").agg(
        F.min("signup_date").alias("signup_date")
    )


def get_known_signups(
    members: DataFrame, segment_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest `signup_date` for each member who has one.

    If `segment_columns` is given, return one row per member and distinct combination of those
    columns, including combinations that only appear in rows with a null signup date.
    """
    if not segment_columns:
        return get_earliest_signups(members.filter(all_not_null("signup_date")))
    return (
        members.filter(all_not_null("member_id"))
        .groupBy("member_id", *segment_columns)
        .agg(F.min("signup_date").alias("signup_date"))
        .withColumn(
            "signup_date", F.min("signup_date").over(Window.partitionBy("member_id"))
        )
        .filter(all_not_null("signup_date"))
    )
