"""Deterministic stratified sampling of a member panel, and retention estimates based on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from usagemill.functions.columns import integer_divide
from usagemill.members import get_known_signups
from usagemill.operators.numbering import number_rows
from usagemill.retention.windows import WINDOWS, build_activity_masks, flag_windows

PANEL_SAMPLING_DIVISOR = 10
PANEL_SEED = 2024

# The high bits of the sampling hash split each plan into 4,096 evenly sized chunks.
_CHUNK_BITS = 12

# Members of very small plans can be sampled with any hash value. The prefilter lists this many
# of the highest hashes explicitly, so that these outliers do not raise the threshold for everyone.
_MAX_LISTED_MEMBERS = 200


def sample_panel(
    members: DataFrame,
    sampling_divisor: int = PANEL_SAMPLING_DIVISOR,
    seed: int = PANEL_SEED,
) -> DataFrame:
    """Sample exactly 1 / `sampling_divisor` of each plan's members, rounded up.

    Members are ranked by a seeded hash of their id and the lowest hashes are selected, so the
    sample is unaffected by duplicate rows or partitioning. Rows include the plan's `population`.
    """
    member_hash = _sampling_hash(seed)
    candidates = get_known_signups(members, ["plan_type"]).withColumns(
        {
            "stratum": struct("plan_type"),
            "lottery": member_hash,
            "chunk": shiftright(member_hash, 64 - _CHUNK_BITS),
        }
    )
    population = col("group_size")
    return (
        number_rows(candidates, "stratum", "chunk", ["lottery", "member_id"])
        .filter(
            col("row_no")
            <= integer_divide(population + (sampling_divisor - 1), sampling_divisor)
        )
        .select("member_id", "plan_type", "signup_date", population.alias("population"))
    )


def build_panel_prefilter(panel: DataFrame, seed: int = PANEL_SEED) -> Column:
    """Build a `member_id` predicate that matches every panel member.

    False positives are rare if the panel was sampled with `seed`. The predicate needs no join,
    so it reduces other tables to roughly the sampling fraction before they are shuffled.
    """
    member_hash = _sampling_hash(seed)
    hashes = panel.select(member_hash.alias("number")).orderBy(desc("number"))
    top_hashes = [row.number for row in hashes.take(_MAX_LISTED_MEMBERS)]
    return (
        (member_hash < top_hashes[-1]) | member_hash.isin(top_hashes)
        if top_hashes
        else lit(False)
    )


def compute_panel_retention(
    panel: DataFrame, daily_metrics: DataFrame, seed: int = PANEL_SEED
) -> DataFrame:
    """Return the fraction of panel members active in each retention window, per plan."""
    group_columns = ["plan_type", "population"]
    estimates = (
        avg(col(window.flag).cast("int")).alias(f"estimate_d{window.day}")
        for window in WINDOWS
    )
    masks = build_activity_masks(
        daily_metrics.filter(build_panel_prefilter(panel, seed))
    )
    flags = flag_windows(panel, masks, group_columns)
    return flags.groupBy(*group_columns).agg(
        count("*").alias("sample_size"), *estimates
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), col("member_id").cast("long"))
