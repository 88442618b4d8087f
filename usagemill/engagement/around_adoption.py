"""Member activity before and after first use of a feature, compared with the signup cohort."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    count,
    lit,
    posexplode,
    unix_date,
)

from usagemill.adoption.weekly import first_use
from usagemill.functions.columns import coalesce_zero
from usagemill.functions.dates import date_literal
from usagemill.functions.day_bits import BLOCK_DAYS, extract_day_mask
from usagemill.members import get_known_signups, with_cohort_week
from usagemill.retention.windows import build_activity_masks
from usagemill.storage.workspace import materialize

SPAN_DAYS = 28


def compute_activity_around_first_use(
    events: DataFrame,
    members: DataFrame,
    daily_metrics: DataFrame,
    as_of_date: date | None,
) -> DataFrame:
    """Compute the active share of adopters and peers per feature and `day_offset` from first use.

    Only adoptions whose full observation window lies between signup and `as_of_date` are included.
    Adopters are aggregated by feature, cohort week and first-use date before the window is
    exploded, which avoids creating a row per member and day.
    """
    signups = with_cohort_week(get_known_signups(members))
    masks = materialize(
        signups.join(build_activity_masks(daily_metrics), "member_id", "left"), "masks"
    )
    adoption_date = col("first_event_date")
    n_days = 2 * SPAN_DAYS + 1
    has_full_window = adoption_date.between(
        col("signup_date") + SPAN_DAYS, date_literal(as_of_date) - SPAN_DAYS
    )
    window_mask = extract_day_mask("block", "days", adoption_date - SPAN_DAYS, n_days)
    group_keys = ["feature", "cohort_week", "first_event_date"]
    adopter_groups = (
        first_use(events)
        .join(masks, "member_id")
        .filter(has_full_window)
        .groupBy("member_id", *group_keys)
        .agg(coalesce_zero(bit_or(window_mask)).alias("days"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("adopters"),
            _count_set_bits_by_position(n_days).alias("counts"),
        )
    )
    n_adopters = F.sum("adopters")
    return (
        adopter_groups.select(
            *group_keys, "adopters", posexplode("counts").alias("place", "active")
        )
        .withColumn("day_offset", col("place") - SPAN_DAYS)
        .withColumn("day_no", unix_date(adoption_date) + col("day_offset"))
        .join(
            _compute_cohort_active_shares(signups, masks),
            ["cohort_week", "day_no"],
            "left",
        )
        .groupBy("feature", "day_offset")
        .agg(
            n_adopters.alias("adopters"),
            F.sum("active").alias("active"),
            (F.sum("active") / n_adopters).alias("active_share"),
            (F.sum(col("adopters") * coalesce_zero("share")) / n_adopters).alias(
                "peer_share"
            ),
        )
    )


def _compute_cohort_active_shares(signups: DataFrame, masks: DataFrame) -> DataFrame:
    """Compute the `share` of each weekly signup cohort that is active on each day."""
    return (
        masks.groupBy("cohort_week", "block")
        .agg(_count_set_bits_by_position(BLOCK_DAYS).alias("counts"))
        .join(signups.groupBy("cohort_week").count(), "cohort_week")
        .select("*", posexplode("counts").alias("place", "active"))
        .select(
            "cohort_week",
            (col("block") * BLOCK_DAYS + col("place")).alias("day_no"),
            (col("active") / col("count")).alias("share"),
        )
    )


def _count_set_bits_by_position(n_bits: int) -> Column:
    """Return an array counting the rows with each of the lowest `n_bits` bits of `days` set."""
    return array(*(F.sum(bit_get("days", lit(position))) for position in range(n_bits)))
