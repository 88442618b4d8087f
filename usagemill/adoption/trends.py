"""Adoption trends as gap-filled weekly time series."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lag, when

from usagemill.adoption.weekly import dated_events, first_use, compute_weekly_adoption
from usagemill.functions.columns import coalesce_zero
from usagemill.functions.dates import date_literal, week_start
from usagemill.functions.ratios import ratio
from usagemill.members import get_known_signups
from usagemill.operators.gaps import fill_gaps

BASELINE_WEEKS = 4
ALERT_MIN_USERS = 10
ALERT_FACTOR = 2


def compute_cumulative_adoption(
    events: DataFrame,
    members: DataFrame,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Compute cumulative adopters and their share of all signups per feature and week.

    The output covers the week of `start_date` through the week of `end_date`, inclusive. Earlier
    adoptions and signups are included in the running totals.
    """
    first_week, last_week = (
        week_start(date_literal(day)) for day in (start_date, end_date)
    )
    adoptions = first_use(dated_events(events)).withColumnRenamed(
        "first_week", "week_start"
    )
    signups = get_known_signups(members).select(
        week_start("signup_date").alias("week_start")
    )
    adoption_totals = _compute_running_totals(
        adoptions, ["feature"], first_week, last_week
    ).withColumnsRenamed({"count": "new_adopters", "total": "cumulative_adopters"})
    signup_totals = _compute_running_totals(signups, [], first_week, last_week)
    return (
        adoption_totals.join(signup_totals, "week_start", "left")
        .select(*adoption_totals.columns, coalesce_zero("total").alias("signed_up"))
        .withColumn("adoption_rate", ratio("cumulative_adopters", "signed_up"))
    )


def build_weekly_user_series(
    events: DataFrame, first_week: Column, last_week: Column
) -> DataFrame:
    """Return each feature's weekly `unique_users` over a range, filling missing weeks with 0."""
    counts = compute_weekly_adoption(dated_events(events)).select(
        "feature", "week_start", "unique_users"
    )
    return fill_gaps(counts, ["feature"], "week_start", first_week, last_week, step=7)


def detect_trend_alerts(
    events: DataFrame,
    start_date: date | None,
    end_date: date | None,
    baseline_weeks: int = BASELINE_WEEKS,
    min_users: int = ALERT_MIN_USERS,
    factor: float = ALERT_FACTOR,
) -> DataFrame:
    """Compare each feature's weekly users with the moving average of the preceding weeks.

    `alert` is `drop` or `spike` if the two differ by more than a factor of `factor` and the larger
    is at least `min_users`. The first `baseline_weeks` weeks from `start_date` are only used for
    the baseline, and the week of `end_date` is excluded as incomplete.
    """
    first_week, incomplete_week = (
        week_start(date_literal(day)) for day in (start_date, end_date)
    )
    feature_window = Window.partitionBy("feature").orderBy("week_start")
    users = col("unique_users")
    baseline = col("baseline")
    alert = (
        when((baseline >= min_users) & (users * factor < baseline), "drop")
        .when((users >= min_users) & (users > baseline * factor), "spike")
        .otherwise("none")
    )
    return (
        build_weekly_user_series(events, first_week, incomplete_week - 7)
        .withColumn("previous_users", lag(users).over(feature_window))
        .withColumn(
            "baseline", avg(users).over(feature_window.rowsBetween(-baseline_weeks, -1))
        )
        .filter(col("week_start") >= first_week + 7 * baseline_weeks)
        .withColumn("alert", alert)
    )


def _compute_running_totals(
    df: DataFrame, group_cols: list[str], first_week: Column, last_week: Column
) -> DataFrame:
    """Compute the weekly row `count` and running `total` from `first_week` through `last_week`."""
    opening_balance_week = first_week - 7
    counts = df.groupBy(
        *group_cols, greatest("week_start", opening_balance_week).alias("week_start")
    ).count()
    return (
        fill_gaps(
            counts, group_cols, "week_start", opening_balance_week, last_week, step=7
        )
        .withColumn(
            "total",
            F.sum("count").over(Window.partitionBy(*group_cols).orderBy("week_start")),
        )
        .filter(col("week_start") >= first_week)
    )
