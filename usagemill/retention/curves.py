"""Retention curves by member tenure, measured from each member's earliest signup.

`as_of_date` is the last date with complete data. Activity dated after it is caused by clock skew
and is ignored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    product,
    struct,
    transform,
)

from usagemill.functions.columns import integer_divide
from usagemill.functions.dates import date_literal, week_start
from usagemill.functions.ratios import ratio
from usagemill.members import get_known_signups, with_cohort_week
from usagemill.operators.date_sets import collect_member_dates
from usagemill.operators.gaps import fill_gaps
from usagemill.retention.windows import DAY_90

# A member is considered churned after more than this many days of inactivity.
CHURN_AFTER_DAYS = 30


def compute_daily_curve(
    members: DataFrame,
    daily_metrics: DataFrame,
    as_of_date: date | None,
    last_day: int = DAY_90.last,
) -> DataFrame:
    """Compute N-day (active on day N) and rolling (on or after day N) retention per plan.

    The denominator is the members whose tenure has reached day N. To avoid exploding members to
    one row per day, the curves are built from histograms of tenure, last active day and active
    days, using cumulative sums.
    """
    tenure_days = datediff(date_literal(as_of_date), "signup_date")

    def make_histogram_entry(kind: str, day_no: Column) -> Column:
        clamped_day = least(coalesce(day_no, lit(-1)), lit(last_day))
        return struct(lit(kind).alias("kind"), clamped_day.alias("day_no"))

    active_days_in_range = F.filter("active_days", lambda day_no: day_no <= last_day)
    histogram_entries = concat(
        array(
            make_histogram_entry("age", tenure_days),
            make_histogram_entry("last", array_max("active_days")),
        ),
        transform(
            active_days_in_range, lambda day_no: make_histogram_entry("active", day_no)
        ),
    )
    histograms = (
        _with_active_days(
            get_known_signups(members, ["plan_type"]), daily_metrics, as_of_date
        )
        .select("plan_type", inline(histogram_entries))
        .groupBy("plan_type", "day_no")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("age", "last", "active")
            )
        )
    )
    reverse_cumulative_window = Window.partitionBy("plan_type").orderBy(desc("day_no"))
    return (
        fill_gaps(histograms, ["plan_type"], "day_no", lit(0), lit(last_day))
        .select(
            "plan_type",
            "day_no",
            F.sum("age").over(reverse_cumulative_window).alias("eligible"),
            col("active").alias("active_on"),
            F.sum("last").over(reverse_cumulative_window).alias("active_since"),
        )
        .withColumn("retention_on", ratio("active_on", "eligible"))
        .withColumn("retention_since", ratio("active_since", "eligible"))
    )


def compute_weekly_triangle(
    members: DataFrame, daily_metrics: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Compute the share of each weekly cohort that is active in each calendar week since signup."""
    weekday = F.weekday("signup_date")
    active_weeks = transform(
        "active_days", lambda day_no: _days_to_weeks(day_no + weekday)
    )
    # Count every member in sentinel week -1 to get the cohort size.
    weeks = array_prepend(array_distinct(active_weeks), -1)
    counts = (
        _with_active_days(
            with_cohort_week(get_known_signups(members)), daily_metrics, as_of_date
        )
        .select("cohort_week", explode(weeks).alias("week_no"))
        .groupBy("cohort_week", "week_no")
        .agg(count("*").alias("active"))
    )
    current_week = _days_to_weeks(
        datediff(week_start(date_literal(as_of_date)), "cohort_week")
    )
    cohort_size = first("active").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return (
        fill_gaps(counts, ["cohort_week"], "week_no", lit(-1), current_week)
        .select("cohort_week", "week_no", cohort_size.alias("cohort_size"), "active")
        .filter(col("week_no") >= 0)
        .withColumn("retention", ratio("active", "cohort_size"))
    )


def count_lifetimes(
    members: DataFrame,
    daily_metrics: DataFrame,
    as_of_date: date | None,
    segment: str,
    churn_after_days: int = CHURN_AFTER_DAYS,
) -> DataFrame:
    """Count `churned` and `censored` members per `segment` and `lifetime_days`.

    A lifetime runs from signup through the last active day. It is right-censored (not known to
    have ended) if that day is within `churn_after_days` of `as_of_date`.
    """
    cutoff_date = date_literal(as_of_date)
    last_seen = (
        daily_metrics.filter(col("metric_date") <= cutoff_date)
        .groupBy("member_id")
        .agg(F.max("metric_date").alias("last_seen"))
    )
    last_active_date = greatest("last_seen", "signup_date")
    is_churned = datediff(cutoff_date, last_active_date) > churn_after_days
    return (
        get_known_signups(members, [segment])
        .filter(col("signup_date") <= cutoff_date)
        .join(last_seen, "member_id", "left")
        .groupBy(
            segment,
            (datediff(last_active_date, "signup_date") + 1).alias("lifetime_days"),
        )
        .agg(
            count_if(is_churned).alias("churned"),
            count_if(~is_churned).alias("censored"),
        )
    )


def estimate_survival_curve(lifetimes: DataFrame, segment: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve from the output of `count_lifetimes`."""
    segment_window = Window.partitionBy(segment)
    n_exits = col("churned") + col("censored")
    conditional_survival = 1 - col("churned") / col("at_risk")
    return lifetimes.select(
        segment,
        "lifetime_days",
        F.sum(n_exits)
        .over(segment_window.orderBy(desc("lifetime_days")))
        .alias("at_risk"),
        "churned",
        "censored",
    ).withColumn(
        "survival",
        product(conditional_survival).over(segment_window.orderBy("lifetime_days")),
    )


def _with_active_days(
    signups: DataFrame, daily_metrics: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Add `active_days`: the member's active dates up to `as_of_date`, as days since signup."""
    metrics_to_date = daily_metrics.filter(
        col("metric_date") <= date_literal(as_of_date)
    )
    active_dates = coalesce("days", array())
    day_numbers = transform(active_dates, lambda day: datediff(day, "signup_date"))
    return (
        signups.join(
            collect_member_dates(metrics_to_date, "metric_date"), "member_id", "left"
        )
        .withColumn("active_days", F.filter(day_numbers, lambda day_no: day_no >= 0))
        .drop("days")
    )


def _days_to_weeks(days: Column) -> Column:
    return integer_divide(days, 7).cast("int")
