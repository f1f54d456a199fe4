"""Read and write weather history CSV files: two index columns, then the observation with an encoded condition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import time_of_day
from stationcast.functions.text import has_cast_failure, empty_as_null, cast_fields
from stationcast.functions.weather import encode_condition
from stationcast.schemas import LONG, WEATHER_MEASURES, WEATHER_HISTORY, columns
from stationcast.sources.lines import TextFiles

_CSV_SCHEMA = columns(columns(index=LONG, id=LONG), WEATHER_HISTORY)
_OBSERVATION_COLUMNS = ("date", "main", *WEATHER_MEASURES)
_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def split_date_time(observations: DataFrame) -> DataFrame:
    """Add ``date_only`` and ``time_only`` columns derived from the ``date`` timestamp."""
    return observations.withColumns(
        {"date_only": F.to_date("date"), "time_only": time_of_day(F.col("date"))}
    )


def validate_history_lines(files: TextFiles) -> DataFrame:
    """Parse each data line into a typed row with a rejection ``reason``, which is null for valid rows.

    ``file_id``, ``file_name``, ``line_no`` and ``line`` identify the source line. The index fields are dropped,
    and ``date_only`` and ``time_only`` are recomputed.
    """
    fields = F.col("fields")
    raw_columns = [
        empty_as_null(F.get(fields, _CSV_SCHEMA.names.index(name))).alias(name)
        for name in _OBSERVATION_COLUMNS
    ]
    raw_df = (
        files.data_lines()
        .withColumn("fields", F.split("line", ","))
        .withColumn("raw", F.struct(*raw_columns))
    )
    typed_df = raw_df.select(
        "*",
        *cast_fields(
            F.col("raw"), (_CSV_SCHEMA[name] for name in _OBSERVATION_COLUMNS)
        ),
    )
    rejection_reason = (
        F.when(F.size(fields) != len(_CSV_SCHEMA), "field_count")
        .when(F.col("date").isNull(), "bad_date")
        .when(has_cast_failure(F.col("raw"), _OBSERVATION_COLUMNS), "bad_number")
    )
    return split_date_time(typed_df.withColumn("reason", rejection_reason)).drop(
        "fields", "raw"
    )


def write_history(
    weather: DataFrame, path: str, condition_codes: Mapping[str, int]
) -> None:
    """Write observations as history CSV files to a new directory at ``path``. Both index fields hold the row's id."""
    encoded_df = weather.withColumns(
        {"index": F.col("id"), "main": encode_condition(F.col("main"), condition_codes)}
    )
    split_date_time(encoded_df).select(*_CSV_SCHEMA.names).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files written by ``write_history``, failing on malformed lines."""
    return (
        spark.read.schema(_CSV_SCHEMA)
        .options(**_CSV_OPTIONS, mode="FAILFAST")
        .csv(path)
        .drop("index")
    )
