"""Detection of outages, reporting gaps, empty periods and late arrivals in the snapshot history.

Each station is reduced to at most one row per minute before any window function is applied. A window partition is
therefore bounded by the number of minutes in the history, however skewed the snapshots are towards that station.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import period_index, period_start, seconds_between
from stationcast.horizons import POLL_MINUTES
from stationcast.operators.ordering import max_before
from stationcast.operators.periods import with_period_start
from stationcast.operators.readings import filter_valid_snapshots


def find_outages(snapshots: DataFrame) -> DataFrame:
    """Find runs of consecutive poll slots in which no station reported, bounded on both sides by slots with reports."""
    poll_counts = filter_valid_snapshots(snapshots).groupBy("date").count()
    periods = poll_counts.groupBy(
        period_index(F.col("date"), POLL_MINUTES).alias("period")
    ).agg(
        F.sum("count").alias("rows"),
        F.bool_or(F.minute("date") % POLL_MINUTES == 0).alias("on_time"),
    )
    on_time = F.col("on_time")
    observed_df = periods.withColumn("observed", F.when(on_time, F.col("period")))
    by_previous_observed = max_before(
        observed_df, "period", "observed", "previous"
    ).groupBy("previous")
    intervals = by_previous_observed.agg(
        F.max("observed").alias("next"),
        F.sum(F.when(on_time, 0).otherwise(F.col("rows"))).alias("off_grid_rows"),
    )
    missing_slots = F.col("next") - F.col("previous") - 1
    return intervals.filter(missing_slots > 0).select(
        period_start(F.col("previous") + 1, POLL_MINUTES).alias("first_slot"),
        period_start(F.col("next") - 1, POLL_MINUTES).alias("last_slot"),
        missing_slots.alias("slots"),
        "off_grid_rows",
    )


def find_gaps(
    snapshots: DataFrame, stations: DataFrame, threshold: timedelta
) -> DataFrame:
    """Find reporting gaps longer than ``threshold`` for catalogued stations, including ``ongoing`` gaps."""
    # Such a gap cannot fit inside a period of that length, so only each period's first and last report are needed.
    by_period = with_period_start(
        filter_valid_snapshots(snapshots), "date", threshold
    ).groupBy("station_id", "period")
    next_report_date = F.lead("first_date").over(
        Window.partitionBy("station_id").orderBy("first_date")
    )
    period_bounds = by_period.agg(
        F.min("date").alias("first_date"), F.max("date").alias("gap_start")
    )

    station_ids = stations.select("station_id")
    last_reports = (
        snapshots.groupBy("station_id")
        .agg(F.max("date").alias("date"))
        .join(station_ids, "station_id")
    )
    gaps = (
        period_bounds.withColumn("resumed", next_report_date)
        .join(station_ids, "station_id")
        .select(
            "station_id",
            "gap_start",
            F.coalesce("resumed", last_reports.agg(F.max("date")).scalar()).alias(
                "gap_end"
            ),
            F.col("resumed").isNull().alias("ongoing"),
        )
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return gaps.filter(end > start + threshold).select(
        "station_id",
        start,
        end,
        seconds_between(start, end).alias("gap_seconds"),
        "ongoing",
    )


def find_empty_spells(counts: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive readings with no bikes, along with the slot in which it was refilled."""
    is_empty = F.col("bikes") <= 0
    slot = F.col("slot")
    station_window = Window.partitionBy("station_id").orderBy("slot")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    # Gaps and islands: an empty run and the reading that ends it have the same number of preceding non-empty readings.
    labeled_df = counts.withColumns(
        {
            "spell": F.count_if(~is_empty).over(preceding_window),
            "was_empty": F.lag(is_empty).over(station_window),
        }
    )
    spells = (
        labeled_df.filter(is_empty | F.col("was_empty"))
        .groupBy("station_id", "spell")
        .agg(
            F.min(F.when(is_empty, slot)).alias("first_slot"),
            F.max(F.when(is_empty, slot)).alias("last_slot"),
            F.count_if(is_empty).alias("readings"),
            F.min(F.when(~is_empty, slot)).alias("refilled_slot"),
        )
    )
    return spells.filter(F.col("readings") > 0).drop("spell")


def find_late_snapshots(snapshots: DataFrame, max_delay: timedelta) -> DataFrame:
    """Find late-arriving snapshots, dated more than ``max_delay`` before the latest ``date`` already received."""
    dated_df = snapshots.filter(F.col("date").isNotNull()).select(
        "id", "station_id", "date"
    )
    date = F.col("date")
    high_watermark = F.col("newest_before")
    late_df = max_before(dated_df, "id", "date", "newest_before").filter(
        date + max_delay < high_watermark
    )
    return late_df.withColumn("delay_seconds", seconds_between(date, high_watermark))
