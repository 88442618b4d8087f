"""Fit Weibull distributions to member lifetimes, accounting for right-censoring.

Spark aggregates members into a histogram of lifetimes in days, which is a sufficient statistic
for the likelihood. Each fit then processes at most one row per day of history.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_DISTINCT_LIFETIMES = 10

# The shape parameter is found by bisection in log space between these bounds.
_SHAPE_BOUNDS = (1e-3, 1e6)
_SEARCH_STEPS = 64


def fit_lifetimes(
    lifetimes: DataFrame,
    segment: str,
    min_distinct_lifetimes: int = MIN_DISTINCT_LIFETIMES,
) -> DataFrame:
    """Fit a Weibull distribution per `segment` to the output of `retention.curves.count_lifetimes`.

    Segments with fewer than `min_distinct_lifetimes` distinct uncensored lifetimes are omitted.
    """

    def fit_segment(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("lifetime_days")
        churned = histogram["churned"].to_numpy()
        members = churned + histogram["censored"].to_numpy()
        if np.count_nonzero(churned) < min_distinct_lifetimes:
            return pd.DataFrame()
        shape, scale = fit_weibull(
            histogram["lifetime_days"].to_numpy(), churned, members
        )
        median = scale * np.log(2) ** (1 / shape)
        row = [
            histogram[segment].iloc[0],
            members.sum(),
            churned.sum(),
            shape,
            scale,
            median,
        ]
        return pd.DataFrame([row])

    schema = (
        f"{segment} string, members long, churned long,"
        " shape double, scale_days double, median_days double"
    )
    return lifetimes.groupBy(segment).applyInPandas(fit_segment, schema)


def fit_weibull(
    days: np.ndarray, churned: np.ndarray, members: np.ndarray
) -> tuple[float, float]:
    """Return the maximum-likelihood Weibull shape and scale for a histogram of lifetimes.

    For each value in `days`, `members` is the total count and `churned` the uncensored count.
    The optimal scale for a given shape has a closed form, and the derivative of the profile
    log-likelihood decreases as the shape grows, so bisection finds its unique root.
    """
    max_days = float(days.max())
    log_days = np.log(days / max_days)
    mean_churned_log = np.average(log_days, weights=churned)
    low, high = _SHAPE_BOUNDS
    for _ in range(_SEARCH_STEPS):
        shape = np.sqrt(low * high)
        exposure = members * np.exp(shape * log_days)
        gradient = 1 / shape + mean_churned_log - np.average(log_days, weights=exposure)
        low, high = (shape, high) if gradient > 0 else (low, shape)
    return float(shape), float(
        max_days * (exposure.sum() / churned.sum()) ** (1 / shape)
    )
