"""Incremental processing of landed responses, using only their ids to separate pending from processed ones.

A response is parsed once per *trigger*, recorded in the ``occasion`` column. Every response is triggered on landing.
A status page is triggered again when a station that was rejected from it as unknown is added to the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import local_second
from stationcast.operators.skew import semi_join_keys, join_dimension
from stationcast.operators.spans import compute_time_span
from stationcast.schemas import ENTRY_KEY, PROCESSED_RESPONSES
from stationcast.session import checkpoint_dataframe
from stationcast.sources.table import Table


def get_landing_triggers(responses_df: DataFrame) -> DataFrame:
    """Return one ``landed`` trigger per response."""
    return responses_df.select(
        "response_id", local_second(F.col("fetched_at")), F.lit("landed")
    ).toDF(*PROCESSED_RESPONSES.names)


def get_page_triggers(
    pages_df: DataFrame, stations: DataFrame, rejected_table: Table
) -> DataFrame:
    """Return the landing triggers of status pages, plus retries for rejected stations that are now in the catalogue."""
    triggers_df = get_landing_triggers(pages_df)
    if not rejected_table.exists():
        return triggers_df
    unknown_df = rejected_table.read(compute_time_span(triggers_df, "date")).filter(
        F.col("reason") == "unknown_station"
    )
    catalogued_df = join_dimension(
        unknown_df,
        stations.select("station_id"),
        ["station_id"],
        "left_semi",
        ENTRY_KEY.names,
    )
    retries_df = catalogued_df.withColumn(
        "occasion", F.concat(F.lit("catalogued "), "station_id")
    ).select(*PROCESSED_RESPONSES.names)
    return triggers_df.union(retries_df.join(triggers_df, "response_id", "left_semi"))


def find_pending_responses(
    responses_df: DataFrame, triggers_df: DataFrame, processed_table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the responses with unprocessed triggers, and those triggers to append to ``processed_table`` afterwards."""
    if not processed_table.exists():
        return responses_df, triggers_df.distinct()
    pending_df = checkpoint_dataframe(
        processed_table.unseen(triggers_df.distinct(), ["response_id", "occasion"])
    )
    # Ids increase in landing order, so this range filter lets the scan skip files from earlier runs.
    min_id, max_id = pending_df.agg(F.min("response_id"), F.max("response_id")).first()
    return (
        semi_join_keys(
            responses_df.filter(F.col("response_id").between(min_id, max_id)),
            pending_df.select("response_id"),
        ),
        pending_df,
    )
