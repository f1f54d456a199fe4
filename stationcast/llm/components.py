"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is one shuffle by node. The few
high-degree nodes (*hubs*) that would skew a task are detected up front and salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stationcast.llm.tables import stored

# A hub's degree exceeds both _HUB_EDGES and 1 / _HUB_PARTS of all edges, so there are at most 2 * _HUB_PARTS hubs.
_HUB_EDGES = 256
_HUB_PARTS = 2000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest id in its component, given a two-column edge list.

    Roots themselves are omitted. Self-loops, duplicate edges and edges with a null endpoint do not affect the result.
    No step increases the edge count or collects a hub's neighbours in one task, and the number of steps is roughly
    logarithmic in the length of the longest path.
    """
    endpoints = F.greatest(*edge_list.columns).alias("node"), F.least(
        *edge_list.columns
    ).alias("root")
    edges = edge_list.select(*endpoints).filter("node != root")
    while True:
        # Salts are derived from the edge number, so heavily duplicated edges are spread across tasks too.
        edges = stored(
            edges.withColumn("number", F.monotonically_increasing_id()), "components"
        )
        converged, hubs = _check_convergence_and_find_hubs(edges)
        if converged:
            return edges.groupBy("node").agg(F.min("root").alias("root"))
        edges = _small_star(_large_star(edges, hubs), hubs)


def _large_star(edges: DataFrame, hubs: list[Row]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_with_salt(_symmetrize_edges(edges), hubs), hubs)
    return neighbours.filter("other > centre").select("other", "root", "number")


def _small_star(edges: DataFrame, hubs: list[Row]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    salted_edges = _with_salt(edges.toDF("centre", "other", "number"), hubs).drop(
        "number"
    )
    neighbours = _with_min_neighbour(
        salted_edges.repartition("centre", "salt").distinct(), hubs
    )
    return neighbours.selectExpr("IF(other = root, centre, other) AS node", "root")


def _with_min_neighbour(edges: DataFrame, hubs: list[Row]) -> DataFrame:
    """Add ``root``, the minimum of each ``centre`` and its neighbours.

    A salted hub's window covers only one salt, so the minimum from ``_check_convergence_and_find_hubs`` is included.
    """
    window_min = F.min("other").over(Window.partitionBy("centre", "salt"))
    return edges.withColumn(
        "root", F.least("centre", window_min, _lookup_hub_field(hubs, "lowest"))
    )


def _check_convergence_and_find_hubs(edges: DataFrame) -> tuple[bool, list[Row]]:
    """Return whether every non-root node is adjacent only to its root, and the hubs, largest first."""
    degree_threshold = max(_HUB_EDGES, edges.count() // _HUB_PARTS)
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(
            F.least("centre", F.min("other")).alias("lowest"),
            F.max("other").alias("highest"),
            F.ceil(F.count("*") / degree_threshold).alias("salts"),
        )
    )
    unconverged_count = F.count_if(F.expr("lowest < centre AND lowest < highest"))
    hubs = F.collect_list(
        F.when(F.col("salts") > 1, F.struct("salts", "centre", "lowest"))
    )
    return node_stats.agg(unconverged_count == 0, F.sort_array(hubs, asc=False)).first()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node", "number")).toDF(
        "centre", "other", "number"
    )


def _with_salt(edges: DataFrame, hubs: list[Row]) -> DataFrame:
    return edges.withColumn(
        "salt",
        F.pmod(
            F.xxhash64("other"), F.coalesce(_lookup_hub_field(hubs, "salts"), F.lit(1))
        ),
    )


def _lookup_hub_field(hubs: list[Row], field: str) -> Column:
    """Return ``field`` of the hub matching ``centre``, or null if ``centre`` is not a hub."""
    if not hubs:
        return F.lit(None).cast("long")
    hub_ids, values = (
        ", ".join(f"{hub[name]}L" for hub in hubs) for name in ("centre", field)
    )
    return F.expr(
        f"IF(centre IN ({hub_ids}), map_from_arrays(array({hub_ids}), array({values}))[centre], NULL)"
    )
