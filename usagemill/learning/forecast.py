"""Forecast each feature's weekly users by exponential smoothing with a damped trend."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    lit,
    named_struct,
    posexplode,
    size,
    sort_array,
    struct,
)

from usagemill.adoption.weekly import dated_events, compute_weekly_adoption
from usagemill.functions.dates import date_literal, week_start
from usagemill.operators.gaps import fill_gaps

HORIZON_WEEKS = 4

# Weights of the one-step forecast error in the level and trend updates, and the weekly trend
# damping factor. With these values, campaign spikes decay quickly and do not distort the forecast.
LEVEL_SMOOTHING = 0.5
TREND_SMOOTHING = 0.05
TREND_DAMPING = 0.8


def backtest_forecast(
    events: DataFrame, today: date | None, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Hold out the last `horizon` full weeks and return their forecasts alongside the actuals."""
    return forecast_weekly_users(
        events, week_start(date_literal(today)) - 7 * horizon, horizon
    )


def forecast_weekly_users(
    events: DataFrame, first_week: Column, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Return `forecast_users` and `actual_users` for `horizon` weeks starting at `first_week`.

    Each forecast uses all weeks since the feature's first use, and no events from `first_week` on.
    """
    launch_week = F.min("week_start").over(Window.partitionBy("feature"))
    weekly_counts = (
        compute_weekly_adoption(dated_events(events))
        .withColumn("launched", launch_week)
        .filter(col("launched") < first_week)
        .select("feature", "launched", "week_start", "unique_users")
    )
    week_bounds = col("launched"), first_week + 7 * (horizon - 1)
    series = sort_array(collect_list(struct("week_start", "unique_users")))
    history = F.slice("series.unique_users", 1, size("series") - horizon)
    holdout = F.slice("series", -horizon, horizon)

    state = aggregate(
        history,
        _build_smoothing_state(history[0].cast("double"), lit(0.0)),
        _update_smoothing_state,
    )
    weeks_ahead = col("position") + 1
    trend_multiplier = (
        TREND_DAMPING * (1 - F.pow(TREND_DAMPING, weeks_ahead)) / (1 - TREND_DAMPING)
    )
    forecast = col("state.level") + trend_multiplier * col("state.trend")
    return (
        fill_gaps(
            weekly_counts, ["feature", "launched"], "week_start", *week_bounds, step=7
        )
        .groupBy("feature")
        .agg(series.alias("series"))
        .select(
            "feature",
            state.alias("state"),
            posexplode(holdout).alias("position", "week"),
        )
        .select(
            "feature",
            "week.week_start",
            col("week.unique_users").alias("actual_users"),
            greatest(forecast, lit(0.0)).alias("forecast_users"),
        )
    )


def _update_smoothing_state(state: Column, users: Column) -> Column:
    trend = TREND_DAMPING * state["trend"]
    predicted = state["level"] + trend
    error = users - predicted
    return _build_smoothing_state(
        predicted + LEVEL_SMOOTHING * error, trend + TREND_SMOOTHING * error
    )


def _build_smoothing_state(level: Column, trend: Column) -> Column:
    return named_struct(lit("level"), level, lit("trend"), trend)
