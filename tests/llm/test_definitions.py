"""Check corpus queries against their reference SQL definitions, where one exists."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from usagemill.llm import definitions, queries


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION),
        (queries.repetition_quality, definitions.REPETITION_COUNTS),
    ],
    ids=["contamination", "repetition"],
)
def test_query_matches_reference_sql(spark, medium_source, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{medium_source}/{table}.parquet'"
            )
        expected = conn.sql(statement)
        assert_same_rows(
            query(spark, medium_source).select(*expected.columns), expected.fetchall()
        )
