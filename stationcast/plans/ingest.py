"""Jobs that ingest landed feed responses into the snapshot and weather tables.

Each stored row records its source response, and only rows that are not stored yet are appended. The jobs are
therefore idempotent and can safely be rerun on the same responses or on late-arriving duplicates. Responses
that were already processed are filtered out by id before any payload is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators.ordering import assign_row_ids
from stationcast.schemas import ENTRY_KEY, RESPONSE_KEY, SNAPSHOTS, WEATHER
from stationcast.session import checkpoint_dataframe, run_in_parallel
from stationcast.sources.landings import (
    get_landing_triggers,
    get_page_triggers,
    find_pending_responses,
)
from stationcast.sources.quarantine import accepted, quarantine_rejected_rows, refused
from stationcast.sources.status_feed import check_entries
from stationcast.sources.table import Table
from stationcast.sources.warehouse import Warehouse
from stationcast.sources.weather_feed import check_responses

__all__ = [
    "ingest_bike",
    "ingest_weather",
    "validate_status_pages",
    "validate_weather_responses",
]


def ingest_bike(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the entries of the landed status pages to the snapshots, and return the appended rows.

    Malformed pages and entries with an unknown station or an invalid number are quarantined in ``refused_entries``.
    """
    warehouse = Warehouse(spark, data_dir, location)
    return ingest_status_pages(warehouse, warehouse.landed("status_pages")).select(
        *ENTRY_KEY.names, *SNAPSHOTS.names
    )


def ingest_weather(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the landed weather responses to the stored observations, and return the appended rows.

    Responses without a valid condition or with an invalid number are quarantined in ``refused_weather``.
    """
    warehouse = Warehouse(spark, data_dir, location)
    return ingest_weather_responses(
        warehouse, warehouse.landed("weather_responses")
    ).select(*RESPONSE_KEY.names, *WEATHER.names, "place")


def validate_status_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine and return the entries that ``ingest_bike`` would reject, without storing any snapshots.

    The rejection reason is ``bad_page`` (at position 0), ``unknown_station`` or ``bad_count``.
    """
    warehouse = Warehouse(spark, data_dir, location)
    rejected_entries = checkpoint_dataframe(
        refused(
            check_entries(warehouse.landed("status_pages"), warehouse.stations.read())
        )
    )
    quarantine_rejected_rows(
        rejected_entries, warehouse.refused_entries, ENTRY_KEY.names
    )
    return rejected_entries.select(*ENTRY_KEY.names, "page", "station_id", "reason")


def validate_weather_responses(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine and return the responses that ``ingest_weather`` would reject, without storing any observations.

    The rejection reason is ``bad_response``, ``no_condition``, ``too_long`` or ``bad_number``.
    """
    warehouse = Warehouse(spark, data_dir, location)
    responses = checkpoint_dataframe(
        check_responses(warehouse.landed("weather_responses"))
    )
    quarantine_rejected_rows(responses, warehouse.refused_weather, RESPONSE_KEY.names)
    return refused(responses).select(*RESPONSE_KEY.names, "date", "reason")


def ingest_status_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Ingest the given status pages and return the newly appended snapshots.

    A page is parsed once, and reprocessed when a previously unknown station on it is added to the catalogue.
    """
    stations = warehouse.stations.read()
    triggers = get_page_triggers(pages, stations, warehouse.refused_entries)
    validate = partial(check_entries, stations=stations)
    return _ingest_responses(
        pages,
        triggers,
        validate,
        ENTRY_KEY.names,
        warehouse.snapshots,
        warehouse.refused_entries,
        warehouse.handled_pages,
    )


def ingest_weather_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Ingest the given weather responses and return the newly appended observations."""
    tables = warehouse.weather, warehouse.refused_weather, warehouse.handled_weather
    return _ingest_responses(
        responses,
        get_landing_triggers(responses),
        check_responses,
        RESPONSE_KEY.names,
        *tables,
    )


def _ingest_responses(
    responses: DataFrame,
    triggers: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    origin: Sequence[str],
    table: Table,
    quarantine_table: Table,
    processed_table: Table,
) -> DataFrame:
    responses, pending_triggers = find_pending_responses(
        responses, triggers, processed_table
    )
    validated, max_id = run_in_parallel(
        table.spark,
        lambda: checkpoint_dataframe(validate(responses)),
        lambda: table.highest("id"),
    )
    appended, _ = run_in_parallel(
        table.spark,
        lambda: table.append(
            assign_row_ids(
                table.unseen(accepted(validated), origin), origin, above=max_id
            )
        ),
        lambda: quarantine_rejected_rows(validated, quarantine_table, origin),
    )
    processed_table.append(pending_triggers)
    return appended
