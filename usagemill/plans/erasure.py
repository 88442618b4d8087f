"""Erase members from the incremental fact tables and report the impact on each row."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from usagemill.members import SEGMENT_COLUMNS
from usagemill.parallel import run_concurrently
from usagemill.plans.adoption_store import AdoptionStore
from usagemill.plans.build import ADOPTION_TABLE, COHORT_TABLE
from usagemill.plans.cohort_store import CohortStore
from usagemill.storage.versioned import VersionedTable


@dataclass(frozen=True)
class ErasureResult:
    """Both tables after erasure, and the folders from earlier runs that still need deleting."""

    tables: DataFrame
    folders_to_delete: list[str]


def erase_members(
    adoption: AdoptionStore, cohorts: CohortStore, requests: DataFrame
) -> ErasureResult:
    """Erase every `member_id` in `requests`. Rerunning is safe and completes an interrupted run.

    Each report row has the remaining member count (`n_members`) and the number erased by this run
    (`n_erased`). The stores keep no tombstones, so later batches must exclude erased members.
    """
    adoption_version = adoption.table.version()
    cohorts_version = cohorts.table.version()
    erase_actions = (partial(store.erase, requests) for store in (adoption, cohorts))
    superseded_folders = run_concurrently(requests.sparkSession, *erase_actions)

    adoption_report = _build_erasure_report(
        adoption.table, adoption_version, "unique_users", ADOPTION_TABLE
    )
    cohort_report = _build_erasure_report(
        cohorts.table, cohorts_version, "cohort_size", COHORT_TABLE
    )
    cohort_report = cohort_report.withColumnRenamed("cohort_week", "week_start")
    report = adoption_report.unionByName(cohort_report, allowMissingColumns=True)
    leading_cols = [
        "model",
        "week_start",
        "feature",
        *SEGMENT_COLUMNS,
        "n_members",
        "n_erased",
    ]
    return ErasureResult(
        report.select(*leading_cols, *report.drop(*leading_cols).columns),
        sum(superseded_folders, []),
    )


def _build_erasure_report(
    table: VersionedTable, base_version: int, count_col: str, model: str
) -> DataFrame:
    join_key = struct(*table.key).alias("_key")
    previous = table.read(as_of=base_version).select(
        join_key, col(count_col).alias("_earlier")
    )
    n_erased = (col("_earlier") - col(count_col)).alias("n_erased")
    joined = table.read().select("*", join_key).join(previous, "_key", "left")
    report = joined.select(lit(model).alias("model"), *table.columns, n_erased)
    return report.withColumnRenamed(count_col, "n_members")
