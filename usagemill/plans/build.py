"""Production build: compute both fact tables from the raw tables, publish them and run checks."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from usagemill.adoption.weekly import ADOPTION_KEY, compute_weekly_adoption
from usagemill.parallel import run_concurrently
from usagemill.quality.checks import union_with_labels, run_table_checks
from usagemill.retention.cohorts import COHORT_KEY, build_retention_cohorts
from usagemill.sources.raw import read_raw
from usagemill.sources.schemas import DAILY_METRICS, FEATURE_EVENTS, MEMBERS
from usagemill.storage.catalog import (
    DEFAULT_SCHEMA,
    publish_table,
    open_schema_warehouse,
)

ADOPTION_TABLE = "fct_feature_adoption"
COHORT_TABLE = "fct_retention_cohorts"
CHECKS_TABLE = "build_checks"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """Data quality results (one row per check) and whether all checks passed."""

    checks: DataFrame
    succeeded: bool


def build_adoption_from_raw(spark: SparkSession, source: str | None) -> DataFrame:
    """Compute the adoption table from the raw events."""
    return compute_weekly_adoption(read_raw(spark, source, FEATURE_EVENTS))


def build_cohorts_from_raw(spark: SparkSession, source: str | None) -> DataFrame:
    """Compute the cohort table from the raw members and daily metrics."""
    members = read_raw(spark, source, MEMBERS)
    return build_retention_cohorts(members, read_raw(spark, source, DAILY_METRICS))


def run_build(
    spark: SparkSession,
    source: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    location: str | None = None,
) -> BuildResult:
    """Overwrite both fact tables in `schema` and at `location`, then run data quality checks.

    All sources are validated before anything is written. A failed check marks the build as failed,
    both in the result and in the `build_checks` table, but the tables are kept for inspection.
    """
    adoption = build_adoption_from_raw(spark, source)
    cohorts = build_cohorts_from_raw(spark, source)
    warehouse = open_schema_warehouse(spark, schema, location)
    publish = partial(publish_table, schema=schema, warehouse=warehouse)
    published_adoption, published_cohorts = run_concurrently(
        spark,
        partial(publish, adoption, ADOPTION_TABLE),
        partial(publish, cohorts, COHORT_TABLE),
    )
    checks = check_fact_tables(published_adoption, published_cohorts).toArrow()
    succeeded = all(checks["passed"].to_pylist())
    if not succeeded:
        logger.error("The build failed its checks; see %s.%s", schema, CHECKS_TABLE)

    status = lit("succeeded" if succeeded else "failed")
    checks_df = (
        spark.createDataFrame(checks).withColumn("build_status", status).coalesce(1)
    )
    return BuildResult(publish(checks_df, CHECKS_TABLE).drop("build_status"), succeeded)


def check_fact_tables(adoption: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Run nine checks: not-null on each table's key columns and main count, and key uniqueness."""
    return union_with_labels(
        "model",
        {
            ADOPTION_TABLE: run_table_checks(
                adoption, [*ADOPTION_KEY, "unique_users"], ADOPTION_KEY
            ),
            COHORT_TABLE: run_table_checks(
                cohorts, [*COHORT_KEY, "cohort_size"], COHORT_KEY
            ),
        },
    )
