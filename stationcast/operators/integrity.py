"""Integrity checks for key constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.skew import (
    collapse_duplicates,
    join_dimension,
    estimate_partition_count,
)


def count_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct ``key`` value with its row count (``copies``) and a ``has_null`` flag."""
    has_null = F.array_contains(F.array(*(F.col(name).isNull() for name in key)), True)
    return collapse_duplicates(rows.select(*key)).withColumn("has_null", has_null)


def summarize_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row counting all rows, rows with a null in ``key``, and duplicates among the non-null keys."""
    copies = F.col("copies")
    has_null = F.col("has_null")
    totals = count_by_key(rows, key).agg(
        F.sum(copies).alias("row_count"),
        F.sum(F.when(has_null, copies)).alias("null_key_rows"),
        F.count_if(~has_null & (copies > 1)).alias("repeated_keys"),
        F.sum(F.when(~has_null, copies - 1)).alias("surplus_rows"),
    )
    return totals.fillna(0)


def find_orphan_snapshots(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the snapshots whose ``station_id`` is not in the catalogue, ignoring null ids."""
    non_null_snapshots = snapshots.filter(F.col("station_id").isNotNull())
    return join_dimension(
        non_null_snapshots,
        stations.select("station_id"),
        ["station_id"],
        "left_anti",
        ["id"],
    )


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one forecast per station, horizon and time, with counts of its ``copies`` and ``distinct_results``.

    The log has no arrival order, so the maximum result is kept to make the choice deterministic.

    Duplicates are rare, so the log is shuffled once without pre-aggregation, into time-range partitions of bounded size.
    """
    rows = forecasts.select("station_id", "horizon", "time", "result")
    distinct_rows = collapse_duplicates(
        rows.repartitionByRange(
            estimate_partition_count(rows), "time", "horizon", "station_id"
        )
    )
    return distinct_rows.groupBy("station_id", "horizon", "time").agg(
        F.max("result").alias("result"),
        F.sum("copies").alias("copies"),
        F.count("result").alias("distinct_results"),
    )
