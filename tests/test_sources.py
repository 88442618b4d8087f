"""Test reading raw tables from directories, the catalog and JDBC, and reading CSV files."""

import gzip
import uuid
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.compare import assert_same_rows, collect_rows
from tests.tables import day, create_raw_df
from usagemill.members import MEMBER_COLUMNS
from usagemill.sources import database, queries, raw
from usagemill.sources.schemas import DAILY_METRICS, MEMBERS, MissingColumnError

MEMBER_ROWS = [
    (2**63 - 1, "", " é🎉 ", day(3)),
    (2**63 - 1, "", " é🎉 ", day(3)),
    (None, None, "x" * 40_000, None),
    (1, "Pro", None, day(-9000)),
    *((member, "free", "paid", day(member)) for member in range(40)),
]


@pytest.fixture(scope="module")
def database_url(spark):
    """Return the URL of an in-memory database in the test JVM with `MEMBER_ROWS` in raw.members."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    members_df = (
        create_raw_df(spark, MEMBERS, MEMBER_ROWS)
        .select(*MEMBER_COLUMNS)
        .toDF(*map(str.upper, MEMBER_COLUMNS))
    )
    members_df.write.jdbc(f"{url};create=true", "raw.members")
    timestamp_col = col("SIGNUP_DATE").cast("timestamp_ntz") + expr("INTERVAL 5 HOURS")
    members_df.select(timestamp_col.alias("MOMENT")).write.jdbc(url, "raw.moments")
    members_df.select("MEMBER_ID").write.jdbc(url, "raw.daily_metrics")
    return url


def test_read_casts_to_schema_and_drops_extra_columns(spark, tmp_path):
    input_df = spark.sql(
        "SELECT 'x' AS note, '2024-01-02' AS METRIC_DATE, 7 AS member_id"
    )
    input_df.write.parquet(str(tmp_path / "daily_metrics.parquet"))
    result_df = raw.read_raw(spark, str(tmp_path), DAILY_METRICS)

    assert result_df.dtypes == [("member_id", "bigint"), ("metric_date", "date")]
    assert collect_rows(result_df) == [(7, day(1))]


def test_missing_column_raises_error(spark, tmp_path, database_url):
    spark.sql("SELECT 7 AS member_id").write.parquet(
        str(tmp_path / "daily_metrics.parquet")
    )
    for source in (str(tmp_path), database_url):
        with pytest.raises(MissingColumnError, match="daily_metrics .* metric_date"):
            raw.read_raw(spark, source, DAILY_METRICS)


@pytest.mark.parametrize(
    ("resolve", "variable", "default"),
    [
        (raw.resolve_source, raw.SOURCE_ENV_VAR, raw.DEFAULT_SOURCE),
        (database.resolve_url, database.DATABASE_URL_ENV_VAR, database.DEFAULT_URL),
    ],
)
def test_argument_overrides_env_var_and_default(
    monkeypatch, resolve, variable, default
):
    monkeypatch.delenv(variable, raising=False)
    assert resolve(None) == default
    monkeypatch.setenv(variable, "from the environment")
    assert resolve(None) == "from the environment"
    assert resolve("given") == "given"


def test_reads_tables_from_catalog(spark, awkward_source):
    spark.sql("CREATE SCHEMA landing")
    spark.catalog.createTable(
        "landing.members", raw.parquet_path(awkward_source, MEMBERS)
    )
    expected = collect_rows(raw.read_raw(spark, awkward_source, MEMBERS))
    assert_same_rows(raw.read_raw(spark, "catalog:landing", MEMBERS), expected)


def test_jdbc_read_returns_all_rows_in_balanced_partitions(spark, database_url):
    members_df = raw.read_raw(spark, database_url, MEMBERS)
    partition_sizes = [
        n for _, n in collect_rows(members_df.groupBy(spark_partition_id()).count())
    ]

    assert_same_rows(members_df, MEMBER_ROWS)
    assert len(partition_sizes) == database.DEFAULT_NUM_CONNECTIONS
    assert (
        max(partition_sizes) <= 2 * len(MEMBER_ROWS) / database.DEFAULT_NUM_CONNECTIONS
    )


def test_timestamp_partition_predicates_use_column_without_cast(spark, database_url):
    original_jdbc = DataFrameReader.jdbc
    with mock.patch.object(
        DataFrameReader, "jdbc", autospec=True, side_effect=original_jdbc
    ) as jdbc_spy:
        timestamps_df = database.read_query(
            spark, database_url, "SELECT * FROM raw.moments", "moment"
        )

    predicates = jdbc_spy.call_args.kwargs["predicates"]
    assert (
        timestamps_df.count() == len(MEMBER_ROWS)
        and len(predicates) == database.DEFAULT_NUM_CONNECTIONS
    )
    assert all(predicate.startswith("moment ") for predicate in predicates)


def test_database_queries_read_url_from_env_var(spark, database_url, monkeypatch):
    monkeypatch.setenv(database.DATABASE_URL_ENV_VAR, database_url)
    expected_cohorts = [
        (*row, row[3] and day(-row[3].weekday(), row[3])) for row in MEMBER_ROWS
    ]
    signups = dict(collect_rows(queries.database_daily_signups(spark)))

    assert_same_rows(queries.database_member_cohorts(spark), expected_cohorts)
    assert (signups[day(3)], signups[day(4)], signups[None]) == (2, 1, 0)
