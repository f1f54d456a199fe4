"""Resolve chains of station rekeys to their final ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stationcast.operators.skew import join_dimension
from stationcast.session import checkpoint_dataframe

# Per-row overhead of a broadcast hash table, excluding string data.
_ROW_OVERHEAD_BYTES = 64


def resolve_rekey_chains(edges: DataFrame) -> DataFrame:
    """Follow edges from ``station_id`` to ``new_station_id``, one per station, to an id with no outgoing edge.

    Returns that ``final_station_id`` and the number of ``hops``, both null where the path runs into a cycle.
    Uses pointer jumping: each iteration self-joins the paths and doubles their length, so a chain of a million edges
    takes about twenty iterations. If an iteration resolves no path, no later one would, so the rest lead into cycles.
    """
    paths, stats = _checkpoint_paths(
        edges.selectExpr(
            "station_id", "new_station_id AS tip", "1L AS hops", "false AS ended"
        )
    )
    while stats["open"]:
        # The tip of a resolved path has no outgoing edge, so the join finds no match and the path is unchanged.
        successors = paths.select(
            F.col("station_id").alias("tip"),
            F.struct("tip", "hops", "ended").alias("onward"),
        )
        joined = join_dimension(
            paths,
            successors,
            ["tip"],
            "left",
            ["station_id"],
            dimension_bytes=stats["bytes"],
        )
        extended = joined.select(
            "station_id",
            F.coalesce("onward.tip", "tip").alias("tip"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.ended", F.lit(True)).alias("ended"),
        )
        previous_open_count = stats["open"]
        paths, stats = _checkpoint_paths(extended)
        if stats["open"] == previous_open_count:
            break
    is_resolved = F.col("ended")
    return paths.select(
        "station_id",
        F.when(is_resolved, F.col("tip")).alias("final_station_id"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def _checkpoint_paths(paths: DataFrame) -> tuple[DataFrame, Row]:
    """Truncate the lineage and return the paths with their unresolved count (``open``) and total size (``bytes``)."""
    checkpointed = checkpoint_dataframe(paths)
    row_bytes = (
        F.octet_length("station_id") + F.octet_length("tip") + _ROW_OVERHEAD_BYTES
    )
    return (
        checkpointed,
        checkpointed.agg(
            F.count_if(~F.col("ended")).alias("open"), F.sum(row_bytes).alias("bytes")
        ).first(),
    )
