"""Apply changes to the station catalogue, enforcing its primary key and the foreign key from snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.skew import join_dimension
from stationcast.schemas import MAX_STATION_TEXT_LENGTH, STATIONS
from stationcast.session import checkpoint_dataframe

_RECORD_KEY = ["file_id", "line_no"]
_MAX_IN_LIST_IDS = 1000


def flag_known_stations(
    df: DataFrame, stations: DataFrame, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``known`` flag indicating whether ``station_id`` is in the catalogue.

    For freshly parsed input, which may be heavily skewed towards one station, pass ``spread_by``: columns that
    distinguish the rows of a hot key.
    """
    catalogue = stations.select("station_id", F.lit(True).alias("known"))
    if spread_by:
        joined = join_dimension(
            df, catalogue, ["station_id"], "left", spread_by, costly_facts=True
        )
    else:
        joined = df.join(catalogue, "station_id", "left")
    return joined.withColumn("known", F.col("known").isNotNull())


def with_snapshot_totals(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each station's snapshot count (``snapshots``) and lowest snapshot id (``first_id``)."""
    totals = snapshots.groupBy("station_id").agg(
        F.count("*").alias("snapshots"), F.min("id").alias("first_id")
    )
    return df.join(totals, "station_id", "left").fillna({"snapshots": 0})


def check_primary_key(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Reject otherwise valid records whose id is already stored (``known_id``) or appeared earlier (``repeated_id``)."""
    valid = records.filter(F.col("reason").isNull())
    earliest = valid.groupBy("station_id").agg(
        F.min(F.struct(*_RECORD_KEY)).alias("record")
    )
    # Join back on the record key rather than the station to avoid hot keys.
    marked = records.join(
        earliest.select("record.*", F.lit(True).alias("earliest")), _RECORD_KEY, "left"
    )
    key_violation = F.when(F.col("known"), "known_id").when(
        F.col("earliest").isNull(), "repeated_id"
    )
    flagged = flag_known_stations(marked, stations, spread_by=_RECORD_KEY)
    return flagged.withColumn("reason", F.coalesce("reason", key_violation)).select(
        *records.columns
    )


def upsert_records(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Upsert each station's last valid record and return the resulting catalogue with an ``outcome`` column."""
    values = F.struct(*STATIONS.names[1:])
    valid = records.filter(F.col("reason").isNull())
    latest = valid.groupBy("station_id").agg(
        F.max_by(values, F.struct(*_RECORD_KEY)).alias("new")
    )
    joined = stations.select("station_id", values.alias("old")).join(
        latest, "station_id", "full"
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(
            F.col("new").isNull() | F.col("new").eqNullSafe(F.col("old")), "unchanged"
        )
        .otherwise("updated")
    )
    return joined.withColumn("row", F.coalesce("new", "old")).select(
        "station_id", "row.*", outcome.alias("outcome")
    )


def get_latest_rekeys(changes: DataFrame) -> DataFrame:
    """Return each station's latest rekey request with a non-null new id."""
    requests = changes.filter(
        (F.col("kind") == "rekey") & F.col("new_station_id").isNotNull()
    )
    return requests.groupBy("station_id").agg(
        F.max("change_id").alias("change_id"),
        F.max_by("new_station_id", "change_id").alias("new_station_id"),
    )


def validate_rekeys(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every rekey request with its rejection ``reason``, which is null for valid requests.

    The reasons, in order of precedence: ``no_new_id``; ``superseded`` by a later request; ``unknown_station``;
    ``too_long``; ``contested`` by another station's request; ``taken`` by an existing station.
    """
    latest_rekeys = get_latest_rekeys(changes)
    target_ids = latest_rekeys.groupBy(F.col("new_station_id").alias("station_id")).agg(
        F.min("change_id").alias("change_id"), F.count("*").alias("requests")
    )
    uncontested = flag_known_stations(
        target_ids.filter(F.col("requests") == 1), stations
    )
    flagged = (
        changes.filter(F.col("kind") == "rekey")
        .join(
            flag_known_stations(latest_rekeys, stations).select("change_id", "known"),
            "change_id",
            "left",
        )
        .join(
            uncontested.select("change_id", F.col("known").alias("taken")),
            "change_id",
            "left",
        )
    )
    reason = (
        F.when(F.col("new_station_id").isNull(), "no_new_id")
        .when(F.col("known").isNull(), "superseded")
        .when(~F.col("known"), "unknown_station")
        .when(F.length("new_station_id") > MAX_STATION_TEXT_LENGTH, "too_long")
        .when(F.col("taken").isNull(), "contested")
        .when(F.col("taken"), "taken")
    )
    return flagged.select(
        "change_id", "station_id", "new_station_id", reason.alias("reason")
    )


def filter_by_stations(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter snapshots to the given stations. Short id lists use an IN predicate so that the scan can skip row groups."""
    ids = stations.select("station_id")
    if len(id_rows := ids.take(_MAX_IN_LIST_IDS + 1)) <= _MAX_IN_LIST_IDS:
        return snapshots.filter(
            F.col("station_id").isin([station_id for (station_id,) in id_rows])
        )
    return join_dimension(snapshots, ids, ["station_id"], "left_semi", ["id"])


def remap_station_ids(
    df: DataFrame, mapping: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Replace ``station_id`` with its ``new_station_id`` from ``mapping``, leaving unmapped ids unchanged."""
    joined = join_dimension(
        df,
        mapping.select("station_id", "new_station_id"),
        ["station_id"],
        "left",
        spread_by,
    )
    return joined.withColumn(
        "station_id", F.coalesce("new_station_id", "station_id")
    ).drop("new_station_id")


def validate_deletes(
    changes: DataFrame, stations: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the ``outcome`` for each station with a delete request: ``unknown``, ``blocked`` or ``deleted``."""
    requested = (
        changes.filter(F.col("kind") == "delete").select("station_id").distinct()
    )
    flagged = with_snapshot_totals(flag_known_stations(requested, stations), snapshots)
    outcome = (
        F.when(~F.col("known"), "unknown")
        .when(F.col("snapshots") > 0, "blocked")
        .otherwise("deleted")
    )
    return flagged.select("station_id", outcome.alias("outcome"), "snapshots")


def resolve_changes(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every request with its ``outcome`` and its station's ``snapshots`` count, which ``stations`` must provide.

    A rekey is ``renumbered``, or rejected with a reason from ``validate_rekeys``. Deletes are evaluated after all
    rekeys, as ``deleted``, ``blocked`` by snapshots, or ``unknown_station``. Any other request is ``unknown_kind``.
    """

    def with_snapshot_counts(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
        return join_dimension(
            requests, catalogue, ["station_id"], "left", ["change_id"]
        )

    stations, rekeys = stations.select("station_id", "snapshots"), checkpoint_dataframe(
        validate_rekeys(changes, stations)
    )
    rekeyed_stations = remap_station_ids(
        stations, rekeys.filter(F.col("reason").isNull()), ["station_id"]
    )
    rekey_requests = with_snapshot_counts(
        rekeys.withColumn("kind", F.lit("rekey")), stations
    )
    other_requests = with_snapshot_counts(
        changes.filter(F.col("kind") != "rekey").drop("new_station_id"),
        rekeyed_stations,
    )
    outcome = (
        F.when(F.col("kind") == "rekey", F.coalesce("reason", F.lit("renumbered")))
        .when(F.col("kind") != "delete", "unknown_kind")
        .when(F.col("snapshots").isNull(), "unknown_station")
        .when(F.col("snapshots") > 0, "blocked")
        .otherwise("deleted")
    )
    resolved = rekey_requests.unionByName(
        other_requests, allowMissingColumns=True
    ).withColumn("outcome", outcome)
    return resolved.fillna({"snapshots": 0}).select(
        "change_id", "kind", "station_id", "new_station_id", "outcome", "snapshots"
    )
