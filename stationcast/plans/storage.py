"""Creation and compaction of the warehouse tables."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.integrity import deduplicate_forecasts
from stationcast.session import map_in_parallel
from stationcast.sources.table import Table
from stationcast.sources.warehouse import Warehouse

__all__ = ["create_tables", "compact_forecast_log", "compact_tables"]


def create_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create the service's five tables and load the historical station, snapshot and weather data.

    Existing tables are left unchanged. Returns one row per stored column, with its type and null count.
    """
    warehouse = Warehouse(spark, data_dir, location)
    tables = [
        warehouse.snapshots,
        warehouse.stations,
        warehouse.weather,
        warehouse.forward_board,
        warehouse.now_board,
    ]
    map_in_parallel(spark, Table.create, tables, at_once=len(tables))
    return reduce(DataFrame.unionByName, map(_describe_table, tables))


def compact_forecast_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the forecast log, removing the duplicates appended by reruns.

    Returns the deduplicated log, with each forecast's original row count and number of distinct results.
    """
    forecast_log = Warehouse(spark, data_dir, location).forecasts
    compacted_df = forecast_log.replace(deduplicate_forecasts(forecast_log.read()))
    return compacted_df.select(
        "station_id", "horizon", "time", "result", "copies", "distinct_results"
    )


def compact_tables(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Compact the small appends written by cycles and streams, so that reads open fewer files.

    Only data appended since the last compaction is rewritten, and the service can keep running concurrently.
    Returns the number of appends compacted in each table.
    """
    tables = Warehouse(spark, data_dir, location).tables
    summary = {
        "table_name": [table.name for table in tables],
        "appends": map_in_parallel(spark, Table.compact, tables),
    }
    return spark.createDataFrame(pa.table(summary))


def _describe_table(table: Table) -> DataFrame:
    df = table.read()
    column_stats = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
