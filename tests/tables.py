"""Build small raw tables from plain tuples."""

from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from usagemill.sources.schemas import RAW_TABLES, RawTable

MONDAY = date(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int, start: date = MONDAY) -> date:
    """Return the date `offset` days after `start`."""
    return start + timedelta(days=offset)


def create_arrow_table(table: RawTable, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from `rows` using the raw table's schema.

    Dates and timestamps may be ISO strings. Omitted trailing columns default to null,
    except `loaded_at`, which defaults to 2024-12-31.
    """
    records = [
        {"loaded_at": "2024-12-31"} | dict(zip(table.types, row)) for row in rows
    ]

    def build_column(name: str) -> pa.Array:
        values = (record.get(name) for record in records)
        strings = pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        return strings.cast(_ARROW_TYPES[table.types[name]])

    return pa.table({name: build_column(name) for name in table.types})


def create_raw_df(
    spark: SparkSession, table: RawTable, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from `rows` using the raw table's schema."""
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def write_source(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every raw table to `folder` as Parquet. Tables with no rows given are written empty."""
    folder.mkdir(exist_ok=True)
    for table in RAW_TABLES:
        arrow_table = create_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def build_csv_line_rows(**lines_by_file: list[str]) -> list[tuple]:
    """Build `event_csv_lines` rows from a mapping of file stem to CSV lines."""
    return [
        (f"{name}.csv", line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
