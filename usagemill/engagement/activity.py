"""Metrics based on active days, the dates on which a member has any daily metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    desc,
    inline,
    max_by,
    struct,
    unix_date,
    when,
)

from usagemill.functions.columns import all_not_null, is_true
from usagemill.functions.dates import date_literal, month_start, week_start
from usagemill.functions.day_bits import single_bit
from usagemill.operators.date_sets import (
    collect_member_dates,
    runs,
    explode_with_adjacent_days,
)

# Active days at most this many days apart belong to the same engagement spell.
SPELL_STEP_DAYS = 14
SPELL_SCHEMA = "member_id long, spell_start date, spell_end date, active_days long, is_comeback boolean"


def compute_growth_accounting(
    df: DataFrame, date_column: str, as_of_date: date | None, *group_by: str
) -> DataFrame:
    """Count active, new, retained, resurrected and churned members per week.

    A member is active in a week if `df` has a row for them whose `date_column` is in that week and
    not after `as_of_date`. Each `group_by` group, such as a feature, is computed separately.
    """
    week, movement = col("day"), col("movement")
    active_status = (
        when(col("previous_day").isNull(), "new_members")
        .when(col("previous_day") == week - 7, "retained")
        .otherwise("resurrected")
    )
    churn_status = when(~is_true(col("next_day") == week + 7), "churned")
    movements = array(
        struct(week.alias("week_start"), active_status.alias("movement")),
        struct((week + 7).alias("week_start"), churn_status.alias("movement")),
    )
    activity_to_date = df.filter(col(date_column) <= date_literal(as_of_date))
    return (
        explode_with_adjacent_days(
            collect_member_dates(activity_to_date, week_start(date_column), *group_by)
        )
        .select(*group_by, inline(movements))
        .filter(movement.isNotNull() & (col("week_start") <= date_literal(as_of_date)))
        .groupBy(*group_by, "week_start")
        .agg(
            count_if(movement != "churned").alias("active_members"),
            *(
                count_if(movement == name).alias(name)
                for name in ("new_members", "retained", "resurrected", "churned")
            ),
        )
    )


def compute_monthly_frequency(daily_metrics: DataFrame) -> DataFrame:
    """Count the members active on exactly N days and on at least N days of each month."""
    active_days_mask = bit_or(single_bit(dayofmonth("metric_date")))
    month_window = Window.partitionBy("month_start")
    return (
        daily_metrics.filter(all_not_null("member_id", "metric_date"))
        .groupBy("member_id", month_start("metric_date").alias("month_start"))
        .agg(bit_count(active_days_mask).alias("active_days"))
        .groupBy("month_start", "active_days")
        .agg(count("*").alias("members"))
        .withColumn(
            "members_at_least",
            F.sum("members").over(month_window.orderBy(desc("active_days"))),
        )
        .withColumn("share", col("members") / F.sum("members").over(month_window))
    )


def compute_streaks(daily_metrics: DataFrame) -> DataFrame:
    """Summarize each member's streaks of consecutive active days and longest gap between them."""
    # Rank streaks by length, breaking ties by earliest start date.
    sort_key = col("n_days").cast("long") * 2**32 - unix_date("first_day")
    return (
        runs(collect_member_dates(daily_metrics, "metric_date"), max_step=1)
        .groupBy("member_id")
        .agg(
            count("*").alias("n_streaks"),
            F.max("n_days").alias("longest_streak"),
            max_by("first_day", sort_key).alias("longest_start"),
            F.max(datediff("first_day", "previous_day") - 1).alias("longest_gap"),
        )
    )


def spells(date_sets: DataFrame, max_step: int = SPELL_STEP_DAYS) -> DataFrame:
    """Sessionize each member's active days into engagement spells."""
    return runs(date_sets, max_step).select(
        "member_id",
        col("first_day").alias("spell_start"),
        col("last_day").alias("spell_end"),
        col("n_days").cast("long").alias("active_days"),
        col("previous_day").isNotNull().alias("is_comeback"),
    )
