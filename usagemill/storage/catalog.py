"""Publish results as catalog tables without exposing partial writes to readers."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from usagemill.storage.files import qualify_uri
from usagemill.storage.warehouse import Warehouse

DEFAULT_SCHEMA = "analytics"


def open_schema_warehouse(
    spark: SparkSession, schema: str = DEFAULT_SCHEMA, location: str | None = None
) -> Warehouse:
    """Return the warehouse at `location`, defaulting to the location of `schema`.

    A missing schema is created at `location` if given, otherwise in `spark.sql.warehouse.dir`.
    """
    quoted_schema = _quote_identifier(schema)
    location = location and unquote(qualify_uri(spark, location))
    if not spark.catalog.databaseExists(quoted_schema):
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted_schema} {location_clause}")
    return Warehouse(
        spark, location or unquote(spark.catalog.getDatabase(quoted_schema).locationUri)
    )


def publish_table(
    rows: DataFrame,
    name: str,
    schema: str = DEFAULT_SCHEMA,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replace table `schema.name` with `rows` and return the stored table.

    The data is published to `warehouse` (by default the schema's) before the table location is
    updated in the catalog. A run that fails before then leaves the previous table intact, and
    in-flight queries can still read their files. The table is never dropped, even on schema changes.
    """
    warehouse = warehouse or open_schema_warehouse(rows.sparkSession, schema)
    _resolve_owned_table(warehouse.spark, schema, name)
    return register_table(warehouse, name, schema, warehouse.publish(rows, name))


def register_table(
    warehouse: Warehouse,
    name: str,
    schema: str = DEFAULT_SCHEMA,
    version: int | None = None,
) -> DataFrame:
    """Point table `schema.name` at a published version, by default the current one."""
    spark = warehouse.spark
    table = _resolve_owned_table(warehouse.spark, schema, name)
    folder, table_schema = warehouse.describe(name, version)
    location_clause = f"LOCATION {_quote_literal(folder)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({table_schema.toDDL()}) USING parquet {location_clause}"
    )
    spark.sql(f"ALTER TABLE {table} SET {location_clause}")
    if (
        table_df := spark.table(table)
    ).schema.simpleString() == table_schema.simpleString():
        return table_df
    # Use the external catalog: SQL can add columns to a Parquet table, but not drop or retype them.
    external_catalog = spark._jsparkSession.sharedState().externalCatalog()
    jvm_schema = warehouse.read(name, version)._jdf.schema()
    external_catalog.alterTableDataSchema(schema.lower(), name.lower(), jvm_schema)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _resolve_owned_table(spark: SparkSession, schema: str, name: str) -> str:
    table = f"{_quote_identifier(schema)}.{_quote_identifier(name)}"
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} is a view or a managed table; drop it or use another schema"
        )
    return table


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
