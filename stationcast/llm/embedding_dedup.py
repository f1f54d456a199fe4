"""Group near-duplicate embeddings with an exact metric range join.

Each vector is a *native* of its nearest pivot's cell, and is replicated as a *visitor* to every other cell where the
triangle inequality cannot rule out a match. Cells are then joined independently. Every replica is shuffled, so cells
are as large as a task allows, and oversized cells are split into *tiles* of bounded size. Each task partitions its
tile further by the same rules, and returns per-vector link counts and a spanning forest rather than the pairs.

Two kinds of large group are counted without pairwise comparison: exact duplicates, and the *core* of a cell, whose
vectors are so close to the pivot that they are all linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    run_offsets,
    iter_sorted_groups,
)
from stationcast.llm.components import connected_components
from stationcast.llm.groups import join_salted, with_group_totals
from stationcast.llm.range_join import (
    COSINE_BATCH_SIZE,
    Cell,
    choose_pivots,
    is_in_core,
    join_tile,
    place,
    normalize_vectors,
)
from stationcast.llm.tables import deduplicate_by_key, stored
from stationcast.llm.vectors import as_matrix, is_finite
from stationcast.operators.skew import join_dimension, get_cluster_parallelism

# Pivots keyed by space, where a space is the set of vectors with the same label and dimensionality.
Pivots = dict[int, np.ndarray]
# Values of the ``ring`` column: a vector's role in a cell, from innermost to outermost.
_CORE, _NATIVE, _VISITOR = range(3)
_CELL_ASSIGNMENT_SCHEMA = "core boolean, home int, pivots array<int>"


@dataclass(frozen=True)
class RangeJoinConfig:
    """Range join settings. Vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.

    The other settings affect only performance. One in ``cell_vectors`` distinct vectors is sampled, up to
    ``pivot_values`` components in total, and the broadcast pivots are chosen from that sample. Each side of a tile
    holds up to roughly ``tile_vectors`` vectors and ``tile_values`` components; the host side is also capped at
    ``tile_hosts`` vectors.
    """

    min_cosine: float = 0.98
    cell_vectors: int = 2048
    tile_vectors: int = 1 << 18
    tile_hosts: int = 1 << 18
    tile_values: int = 1 << 24
    pivot_values: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.cell_vectors, self.tile_vectors, self.tile_hosts, self.tile_values
        if not -1 <= self.min_cosine <= 1 or min(sizes) < 1:
            raise ValueError(
                f"A cosine lies from -1 to 1, and sizes must be positive: {self}."
            )

    def shared_among(self, num_tasks: int, num_vectors: int) -> RangeJoinConfig:
        """Return a copy with tiles small enough to spread the vectors across all tasks."""
        return replace(
            self,
            tile_hosts=min(
                self.tile_hosts, max(4 * self.cell_vectors, num_vectors // num_tasks)
            ),
        )

    def pivot_stride(self, dimensions: int) -> int:
        """Return the stride for picking pivots from samples outside dense clusters, so natives fill half a tile."""
        max_hosts = min(
            self.tile_vectors, self.tile_hosts, self.tile_values // dimensions
        )
        return max(max_hosts // (2 * self.cell_vectors), 1)


def group_near_duplicate_vectors(
    vectors: DataFrame,
    settings: RangeJoinConfig = RangeJoinConfig(),
    *,
    within: str | None = None,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true only for that id.

    Rows are compared if they have the same ``embedding`` length and the same value in the ``within`` column. A row has
    no links if that value is null, or if its vector is null, empty or zero or has a null or non-finite component.
    Exact duplicates are linked and count towards ``n_links``, but only one of them is compared. Null and duplicate ids
    are handled by ``deduplicate_by_key``, and other columns are ignored.
    """
    embedding = F.col("embedding")
    label = F.col(within) if within else F.lit(0)
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        embedding.alias("embedding"),
        label.alias("label"),
    )
    df = deduplicate_by_key(df, "vec_id", "embedding")
    valid_vectors = df.filter(
        F.col("label").isNotNull()
        & is_finite(embedding)
        & F.exists(embedding, lambda value: value != 0)
    )
    valid_vectors = valid_vectors.select(
        "vec_id", F.xxhash64("label", F.size(embedding)).alias("space"), "embedding"
    )

    duplicates = stored(_find_duplicate_vectors(valid_vectors), "equal-vectors")
    representatives = valid_vectors.join(duplicates, "vec_id", "left").filter(
        "original IS NULL OR original = vec_id"
    )
    distinct_vectors = representatives.drop("original").fillna({"copies": 1})
    settings = settings.shared_among(get_cluster_parallelism(df), df.count())
    pivots = broadcast_pivots(distinct_vectors, settings)
    members = replicate_to_cells(distinct_vectors, pivots, settings)
    # This sort order puts the host before the guest in every pair of natives that still needs comparing.
    tiles = (
        partition_into_tiles(members, settings)
        .repartition("tile")
        .sortWithinPartitions("tile", "ring", "vec_id")
    )
    join_fn = partial(_join_tiles, pivots=pivots, min_cosine=settings.min_cosine)
    links = map_batches(tiles, join_fn, "vec_id long, n_links long, root long").union(
        _link_core_vectors(members)
    )
    return _aggregate_per_vector(
        df.select("vec_id"), duplicates, stored(links, "vector-links")
    )


def broadcast_pivots(
    vectors: DataFrame, settings: RangeJoinConfig
) -> Broadcast[Pivots]:
    """Broadcast pivots from a hash-based sample, so each ``space`` and dense region gets a proportional share."""
    sample_hash = F.xxhash64("vec_id", F.lit(settings.seed))
    candidates = stored(
        vectors.filter(F.pmod(sample_hash, settings.cell_vectors) == 0), "pivots"
    )
    max_dimensions = candidates.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = (
        candidates.orderBy(sample_hash, "vec_id")
        .limit(settings.pivot_values // max_dimensions)
        .toArrow()
    )
    pivots = {}
    for group in iter_sorted_groups(sample.sort_by("space").to_batches(), "space"):
        space = group["space"][0].as_py()
        unit_vectors = normalize_vectors(as_matrix(group["embedding"]))
        pivots[space] = choose_pivots(
            unit_vectors,
            settings.min_cosine,
            settings.pivot_stride(unit_vectors.shape[1]),
        )
    return vectors.sparkSession.sparkContext.broadcast(pivots)


def replicate_to_cells(
    vectors: DataFrame, pivots: Broadcast[Pivots], settings: RangeJoinConfig
) -> DataFrame:
    """Replicate each vector to its home ``cell`` and every cell it visits, with its ``ring`` in that cell.

    ``pivot`` is the index of that cell within the vector's ``space``, and ``home`` is the index of its home cell.
    """
    vectors = vectors.withColumn("dimensions", F.size("embedding"))
    schema = ", ".join([*map(" ".join, vectors.dtypes), _CELL_ASSIGNMENT_SCHEMA])
    assigned = map_batches(
        vectors,
        partial(_assign_cells, pivots=pivots, min_cosine=settings.min_cosine),
        schema,
    )
    members = stored(assigned, "placed-vectors").withColumn(
        "pivot", F.explode("pivots")
    )
    ring = (
        F.when(F.col("pivot") != F.col("home"), _VISITOR)
        .when(F.col("core"), _CORE)
        .otherwise(_NATIVE)
    )
    return members.withColumns(
        {"cell": F.xxhash64("space", "pivot"), "ring": ring}
    ).drop("pivots", "core")


def partition_into_tiles(members: DataFrame, settings: RangeJoinConfig) -> DataFrame:
    """Replicate each cell's members to every ``tile`` where they are a ``host``, a ``guest`` or both.

    A cell's tiles form a grid. Its natives are hash-partitioned across the rows as hosts, and all its non-core members
    across the columns as guests.
    """
    is_host = F.col("ring") != _VISITOR
    is_guest = F.col("ring") != _CORE
    capacity = F.least(
        F.lit(settings.tile_vectors), F.ceil(settings.tile_values / F.max("dimensions"))
    )
    host_capacity = F.least(capacity, F.lit(settings.tile_hosts))
    axis_sizes = {
        "rows": F.count_if(is_host) / host_capacity,
        "columns": F.count_if(is_guest) / capacity,
    }
    grid_shape = [
        F.greatest(F.ceil(size), F.lit(1)).alias(axis)
        for axis, size in axis_sizes.items()
    ]
    large_cells = stored(
        members.groupBy("cell").agg(*grid_shape).filter("rows > 1 OR columns > 1"),
        "large-cells",
    )
    with_grid = join_dimension(
        members, large_cells, ["cell"], "left", ["vec_id"]
    ).fillna(1, list(axis_sizes))
    host_row, guest_column = (
        F.pmod(F.xxhash64("vec_id", F.lit(axis)), F.col(axis)) for axis in axis_sizes
    )

    def assign_tile(row: Column, column: Column) -> Column:
        roles = (is_host & (row == host_row)).alias("host"), (
            is_guest & (column == guest_column)
        ).alias("guest")
        return F.struct(F.xxhash64("cell", row, column).alias("tile"), *roles)

    def get_axis_indices(axis: str, condition: Column) -> Column:
        return F.when(condition, F.expr(f"sequence(0L, {axis} - 1)")).otherwise(
            F.array()
        )

    guest_tiles = F.transform(
        get_axis_indices("rows", is_guest), lambda row: assign_tile(row, guest_column)
    )
    host_tiles = F.transform(
        get_axis_indices("columns", is_host),
        lambda column: assign_tile(host_row, column),
    )
    assignments = F.concat(
        guest_tiles, F.filter(host_tiles, lambda assignment: ~assignment.guest)
    )
    return with_grid.select(
        *members.drop("cell", "dimensions").columns, F.inline(assignments)
    )


def _link_core_vectors(members: DataFrame) -> DataFrame:
    core = members.filter(F.col("ring") == _CORE).select("vec_id", "copies", "cell")
    aggregates = F.sum("copies").alias("size"), F.min("vec_id").alias("root")
    return with_group_totals(core, "cell", *aggregates, spread_by="vec_id").selectExpr(
        "vec_id", "size - copies", "root"
    )


def _find_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ids of exact duplicates, each with its group's smallest id (``original``) and size (``copies``)."""
    digest_parts = (
        F.xxhash64(F.lit(part), "space", "embedding").alias(part)
        for part in ("high", "low")
    )
    digests = stored(
        vectors.select("vec_id", F.struct(*digest_parts).alias("digest")),
        "vector-digests",
    )
    aggregates = F.min("vec_id").alias("original"), F.count("*").alias("copies")
    return with_group_totals(
        digests, "digest", *aggregates, spread_by="vec_id", having="copies > 1"
    ).drop("digest")


def _assign_cells(
    batches: Batches, pivots: Broadcast[Pivots], min_cosine: float
) -> Iterator[dict]:
    """Add each vector's home cell and the pivot indices of all its cells. A space without pivots is a single cell."""
    for batch in batches:
        has_pivots = np.isin(
            batch["space"].to_numpy(), np.fromiter(pivots.value, np.int64)
        )
        single_cell = batch.filter(~has_pivots)
        multi_cell = batch.filter(has_pivots).sort_by("space")
        zeros = np.zeros(len(single_cell), np.int32)
        yield _with_cell_assignments(single_cell, zeros, zeros[:, None] > 0, zeros > 0)
        for start, end in pairwise(run_offsets(multi_cell["space"].to_numpy())):
            space_pivots = pivots.value[multi_cell["space"][start].as_py()]
            chunk_size = max(COSINE_BATCH_SIZE // len(space_pivots), 1)
            for offset in range(start, end, chunk_size):
                chunk = multi_cell[offset : min(offset + chunk_size, end)]
                unit_vectors = normalize_vectors(as_matrix(chunk["embedding"]))
                home_cells, visitor_mask = place(unit_vectors, space_pivots, min_cosine)
                yield _with_cell_assignments(
                    chunk,
                    home_cells,
                    visitor_mask,
                    is_in_core(unit_vectors, space_pivots[home_cells], min_cosine),
                )


def _with_cell_assignments(
    batch: pa.RecordBatch,
    home_cells: np.ndarray,
    visitor_mask: np.ndarray,
    is_core: np.ndarray,
) -> dict:
    cell_mask = visitor_mask | (np.arange(visitor_mask.shape[1]) == home_cells[:, None])
    cells = pa.ListArray.from_arrays(
        lengths_to_offsets(cell_mask.sum(axis=1)).astype(np.int32),
        np.nonzero(cell_mask)[1].astype(np.int32),
    )
    return {
        **dict(zip(batch.schema.names, batch.columns)),
        "core": is_core,
        "home": home_cells,
        "pivots": cells,
    }


def _join_tiles(
    batches: Batches, pivots: Broadcast[Pivots], min_cosine: float
) -> Iterator[dict]:
    for tile in iter_sorted_groups(batches, "tile"):
        hosts, guests = (
            np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
            for role in ("host", "guest")
        )
        if len(tile) > 1 and len(hosts) and len(guests):
            ids, copy_counts, home_cells = (
                tile[name].to_numpy() for name in ("vec_id", "copies", "home")
            )
            space_pivots = pivots.value.get(tile["space"][0].as_py())
            cell = (
                None
                if space_pivots is None
                else Cell(space_pivots, tile["pivot"][0].as_py(), home_cells)
            )
            link_counts, roots = join_tile(
                as_matrix(tile["embedding"], None),
                copy_counts,
                hosts,
                guests,
                min_cosine,
                cell,
            )
            if len(linked := np.flatnonzero(link_counts)):
                yield {
                    "vec_id": ids[linked],
                    "n_links": link_counts[linked],
                    "root": ids[roots[linked]],
                }


def _aggregate_per_vector(
    ids: DataFrame, duplicates: DataFrame, tile_results: DataFrame
) -> DataFrame:
    """Aggregate the per-tile results and propagate each representative's result to its exact duplicates."""
    roots = connected_components(tile_results.select("vec_id", "root")).toDF(
        "original", "root"
    )
    link_counts = tile_results.groupBy(F.col("vec_id").alias("original")).agg(
        F.sum("n_links").alias("n_links")
    )
    members = ids.join(duplicates, "vec_id", "left").withColumn(
        "original", F.coalesce("original", "vec_id")
    )
    joined = join_salted(
        members,
        link_counts.join(roots, "original", "left"),
        "original",
        spread_by="vec_id",
        how="left",
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(root, original) AS component_id",
        "coalesce(root, original) = vec_id AS kept",
    )
