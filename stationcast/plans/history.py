"""Jobs that maintain the per-minute snapshot history and import or export weather history files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.weather import CONDITION_CODES
from stationcast.operators.readings import (
    get_first_per_minute,
    filter_valid_snapshots,
    with_slot,
)
from stationcast.operators.skew import estimate_partition_count
from stationcast.operators.spans import TimeSpan, compute_time_span
from stationcast.schemas import (
    ENTRY_KEY,
    LINE_KEY,
    MERGE_WATERMARK,
    READING_COLUMNS,
    STATION_MINUTE,
    TIME,
)
from stationcast.session import checkpoint_dataframe
from stationcast.sources.landings import get_page_triggers, find_pending_responses
from stationcast.sources.quarantine import accepted, quarantine_rejected_rows, refused
from stationcast.sources.status_feed import check_entries
from stationcast.sources.warehouse import Warehouse
from stationcast.sources.weather_csv import (
    validate_history_lines,
    read_history,
    write_history,
)

__all__ = [
    "dedup_station_minute",
    "merge_polls",
    "import_weather_history",
    "validate_weather_files",
    "export_weather_history",
]


def dedup_station_minute(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate snapshots by station and minute, keeping the first to arrive and counting the readings."""
    return get_first_per_minute(Warehouse(spark, data_dir, location).snapshots.read())


def merge_polls(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge new, late and re-sent polls into ``station_minutes``, which holds one reading per station and minute.

    Stored snapshots take precedence over feed entries, regardless of arrival order: each run upserts new snapshots
    into their day partitions, then inserts only the missing minutes from unprocessed pages. Snapshots are read
    incrementally, using the highest id of the previous run as a watermark. All days are reconciled only if stored
    snapshots were rewritten, or if the row count shows inserts below the watermark. Returns the full table.
    """
    warehouse = Warehouse(spark, data_dir, location)
    table = warehouse.station_minutes
    stations = warehouse.stations.read()
    landed_pages = warehouse.landed("status_pages")
    _merge_stored_snapshots(warehouse)

    pages, pending_triggers = find_pending_responses(
        landed_pages,
        get_page_triggers(landed_pages, stations, warehouse.unmerged_entries),
        warehouse.merged_pages,
    )
    entries = checkpoint_dataframe(check_entries(pages, stations))
    arrival_order = F.struct(*ENTRY_KEY.names, *READING_COLUMNS)
    first_entries = (
        with_slot(accepted(entries))
        .groupBy(*STATION_MINUTE.names)
        .agg(F.min(arrival_order).alias("first"))
    )
    feed_minutes = checkpoint_dataframe(
        first_entries.select(
            *STATION_MINUTE.names, "first.*", F.lit("feed").alias("origin")
        )
    )
    table.append(table.unseen(feed_minutes, STATION_MINUTE.names))
    quarantine_rejected_rows(entries, warehouse.unmerged_entries, ENTRY_KEY.names)
    warehouse.merged_pages.append(pending_triggers)
    return table.read()


def import_weather_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Read weather history CSV files into the typed table ``weather_history``, and return that table.

    Invalid lines are quarantined in ``refused_weather_lines``, and previously imported lines are skipped.
    ``files`` is a path or glob pattern of CSV files to read instead of the landed ones.
    """
    warehouse = Warehouse(spark, data_dir, location)
    table = warehouse.weather_history
    table.append(
        table.unseen(accepted(_check_weather_files(warehouse, files)), LINE_KEY.names)
    )
    return table.read().drop("file_name")


def validate_weather_files(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Quarantine and return the lines that ``import_weather_history`` would reject, without importing any.

    The rejection reason is ``field_count``, ``bad_date`` or ``bad_number``.
    """
    lines = _check_weather_files(Warehouse(spark, data_dir, location), files)
    return refused(lines).select("file_id", "line_no", "reason")


def export_weather_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    folder: str | None = None,
    codes: Mapping[str, int] = CONDITION_CODES,
) -> DataFrame:
    """Export the stored weather to history CSV files, then read them back and return the result.

    Conditions are encoded using ``codes``. ``folder`` must not exist yet; it defaults to a new directory under
    ``exports`` in the warehouse.
    """
    warehouse = Warehouse(spark, data_dir, location)
    folder = folder or f"{warehouse.location}/exports/weather-{uuid.uuid4().hex}"
    write_history(warehouse.weather.read(), folder, codes)
    return read_history(spark, folder)


def _check_weather_files(warehouse: Warehouse, files: str | None) -> DataFrame:
    lines = checkpoint_dataframe(
        validate_history_lines(warehouse.text_files("weather_files", files))
    )
    quarantine_rejected_rows(lines, warehouse.refused_weather_lines, LINE_KEY.names)
    return lines


def _merge_stored_snapshots(warehouse: Warehouse) -> None:
    """Merge the stored snapshots into ``station_minutes`` and advance the watermark.

    The new watermark is computed first and committed last, so an interruption or a concurrent write only
    causes rows to be merged again.
    """
    table = warehouse.station_minutes
    watermark = warehouse.merge_mark.read().first()
    rewrite_batch_numbers = (
        batch.number
        for batch in warehouse.snapshots.journal.recent()
        if batch.days or batch.mode == "replace"
    )
    snapshots = warehouse.snapshots.read()
    last_merged_id = watermark and watermark.snapshot_id
    new_snapshots = (
        snapshots
        if last_merged_id is None
        else snapshots.filter(F.col("id") > last_merged_id)
    )
    max_id, new_count = new_snapshots.agg(
        F.coalesce(F.max("id"), F.lit(last_merged_id)), F.count("*")
    ).first()
    # This count uses the row counts in the Parquet metadata, so it scans no rows.
    total_count = snapshots.count()
    last_rewrite = max(rewrite_batch_numbers, default=0)

    if not table.exists():
        table.append(_get_stored_minutes(snapshots))
    elif watermark and (watermark.snapshots + new_count, watermark.rewrite) == (
        total_count,
        last_rewrite,
    ):
        new_minutes = checkpoint_dataframe(_get_stored_minutes(new_snapshots))
        days = compute_time_span(new_minutes, "slot").whole_days()
        table.replace_days(
            _upsert_minutes(table.read(days, extras=True), new_minutes), days
        )
    else:
        days = _find_changed_days(warehouse).whole_days()
        feed_minutes = table.read(days, extras=True).filter(F.col("origin") == "feed")
        table.replace_days(
            _upsert_minutes(
                feed_minutes,
                checkpoint_dataframe(
                    _get_stored_minutes(warehouse.snapshots.read(days))
                ),
            ),
            days,
        )
    new_watermark = warehouse.spark.range(1, numPartitions=1).select(
        *map(F.lit, (max_id, total_count, last_rewrite))
    )
    warehouse.merge_mark.replace(new_watermark.toDF(*MERGE_WATERMARK.names))


def _get_stored_minutes(snapshots: DataFrame) -> DataFrame:
    return (
        get_first_per_minute(snapshots)
        .drop("id", "date")
        .withColumn("origin", F.lit("stored"))
    )


def _upsert_minutes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, overwriting readings from the feed but not those from stored snapshots."""
    priority = F.when(F.col("origin") == "stored", 0).otherwise(2)
    combined = existing.withColumn("turn", priority).unionByName(
        updates.withColumn("turn", F.lit(1))
    )
    preferred_values = (
        F.min_by(name, "turn").alias(name) for name in (*READING_COLUMNS, "origin")
    )
    repartitioned = combined.repartitionByRange(
        estimate_partition_count(combined), "slot", "station_id"
    )
    return repartitioned.groupBy(*STATION_MINUTE.names).agg(
        *preferred_values, F.sum("readings").alias("readings")
    )


def _find_changed_days(warehouse: Warehouse) -> TimeSpan:
    """Return the span of days on which the snapshots and ``station_minutes`` differ in readings per station.

    Comparing daily checksums avoids shuffling the rows of either table.
    """
    station_hash = F.hash("station_id").cast("long") * 2 + 1
    source_hashes = filter_valid_snapshots(warehouse.snapshots.read()).select(
        F.col("date").alias("slot"), station_hash.alias("balance")
    )
    target_hashes = warehouse.station_minutes.read(extras=True).select(
        "slot", -station_hash * F.col("readings")
    )
    checksum_diffs = (
        source_hashes.union(target_hashes)
        .groupBy(F.to_date("slot").cast(TIME).alias("day"))
        .sum("balance")
    )
    return compute_time_span(checksum_diffs.filter(F.col("sum(balance)") != 0), "day")
