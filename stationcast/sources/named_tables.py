"""Helpers for reading and writing Spark catalog tables.

Wherever an input path is accepted, ``catalog:<name>`` can be used instead to refer to a table or namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationcast.schemas import conform_to_schema
from stationcast.sources.files import escape_glob, path_exists

_CATALOG_PREFIX = "catalog:"


def parse_catalog_name(source: str) -> str | None:
    """Return the catalog identifier in ``source``, or None if ``source`` is a path."""
    return (
        source.removeprefix(_CATALOG_PREFIX)
        if source.startswith(_CATALOG_PREFIX)
        else None
    )


def resolve_source(location: str, name: str) -> str:
    """Return the path or catalog reference of the input ``name`` in a directory or namespace."""
    return (
        f"{location}.{name}"
        if parse_catalog_name(location)
        else f"{location}/{name}.parquet"
    )


def location_exists(spark: SparkSession, location: str) -> bool:
    """Return whether the directory or namespace exists."""
    namespace = parse_catalog_name(location)
    return (
        spark.catalog.databaseExists(namespace)
        if namespace
        else path_exists(spark, location)
    )


def source_exists(spark: SparkSession, source: str) -> bool:
    """Return whether the Parquet path or catalog table exists."""
    table_name = parse_catalog_name(source)
    return (
        spark.catalog.tableExists(table_name)
        if table_name
        else path_exists(spark, source)
    )


def read_source(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by name. A catalog table may have any format, and is refreshed before reading."""
    if not (table_name := parse_catalog_name(source)):
        return spark.read.schema(schema).parquet(escape_glob(source))
    spark.catalog.refreshTable(table_name)
    return conform_to_schema(spark.table(table_name), schema)


def append_by_name(df: DataFrame, table_name: str) -> None:
    """Append to a catalog table by column name, creating the table if it does not exist.

    Unlike ``saveAsTable``, this preserves the table's format and partitioning, and leaves its other columns null.
    """
    df.limit(0).write.mode("ignore").saveAsTable(table_name)
    df.sparkSession.sql(
        "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}",
        {"name": table_name},
        rows=df,
    )
