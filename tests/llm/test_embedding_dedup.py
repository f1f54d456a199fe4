"""Tests for the embedding range join, checked against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.embedding_dedup import (
    RangeJoinConfig,
    partition_into_tiles,
    group_near_duplicate_vectors,
    replicate_to_cells,
    broadcast_pivots,
)
from stationcast.llm.queries_sql import NEAR_EMBEDDINGS_SQL
from stationcast.llm.range_join import (
    Cell,
    split_into_inner_cells,
    join_tile,
    place,
    normalize_vectors,
)
from tests.duck import assert_matches_sql
from tests.llm.support import write_data_folder, embeddings

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]


def reference_vector_groups(table, min_cosine=0.98):
    rows = [tuple(row.values()) for row in table.to_pylist()]
    valid_rows = [
        (vec_id, vector, (label, len(vector)), math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    ]
    neighbors = {vec_id: set() for vec_id, _, _ in rows}
    for x_id, x, x_space, x_norm in valid_rows:
        for y_id, y, y_space, y_norm in valid_rows:
            if (
                x_id != y_id
                and y_space == x_space
                and sum(a * b for a, b in zip(x, y)) / x_norm / y_norm >= min_cosine
            ):
                neighbors[x_id].add(y_id)
    roots = {}
    for root in sorted(neighbors):
        frontier = {root} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, root)
            frontier = set().union(*map(neighbors.get, frontier)) - roots.keys()
    return sorted(
        (vec_id, len(neighbor_ids), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, neighbor_ids in neighbors.items()
    )


def collect_vector_groups(vectors_df, settings=RangeJoinConfig(), within="label"):
    return sorted(
        map(
            tuple,
            group_near_duplicate_vectors(vectors_df, settings, within=within).collect(),
        )
    )


def assign_cell_members(spark, points, settings):
    vectors_df = spark.createDataFrame(
        embeddings([(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())])
    )
    vectors_df = vectors_df.withColumn("space", F.lit(0).cast("long"))
    return replicate_to_cells(
        vectors_df, broadcast_pivots(vectors_df, settings), settings
    )


def make_mixed_vectors():
    """Mix 3-D vectors dense enough to link transitively, near-threshold clusters, many duplicates and invalid rows."""
    rng = np.random.default_rng(0)
    clustered_vectors = np.repeat(rng.normal(size=(4, 64)), 50, axis=0) + rng.normal(
        0, 0.15, (200, 64)
    )
    vectors_3d = rng.normal(size=(400, 3)).tolist()
    clustered_vectors[:30] = clustered_vectors[30] + rng.normal(0, 0.02, (30, 64))
    vectors = [
        *vectors_3d,
        *clustered_vectors.tolist(),
        *[vectors_3d[0]] * 300,
        *vectors_3d[:30],
        *INVALID_VECTORS * 6,
    ]
    labels = [(0, 0, 0, 0, 1, None)[i] for i in rng.integers(6, size=len(vectors))]
    return embeddings(
        list(zip((rng.permutation(len(vectors)) - 40).tolist(), vectors, labels))
    )


@pytest.mark.parametrize(
    "settings",
    [
        RangeJoinConfig(cell_vectors=8),
        RangeJoinConfig(cell_vectors=1, tile_vectors=16, pivot_values=64 * 8),
        RangeJoinConfig(cell_vectors=1, tile_values=64 * 10),
    ],
    ids=[
        "many cells",
        "few pivots and many tiles",
        "few cells and small tiles for long vectors",
    ],
)
def test_counts_each_similar_pair_once_regardless_of_partitioning(
    spark, no_broadcast, settings
):
    table = make_mixed_vectors()
    assert collect_vector_groups(
        spark.createDataFrame(table).repartition(3), settings
    ) == reference_vector_groups(table)


@given(st.integers(0, 10**6), st.integers(1, 5), st.integers(1, 30), st.floats(-1, 1))
def test_exactly_one_cell_contains_and_owns_each_similar_pair(
    seed, dimensions, num_pivots, min_cosine
):
    # Use few distinct values so that many vectors and midpoints fall exactly on a cell boundary.
    vectors = np.random.default_rng(seed).choice(
        [-3.0, -2.0, -1.0, 1.0, 2.0, 3.0], (80, dimensions)
    )
    unit_vectors = normalize_vectors(vectors)
    owner_counts = np.zeros((80, 80), int)
    primary_cells, replica_mask = place(
        unit_vectors, unit_vectors[:num_pivots], min_cosine
    )
    for cell_id in range(num_pivots):
        is_primary = primary_cells == cell_id
        is_member = (primary_cells == cell_id) | replica_mask[:, cell_id]
        pairs = np.nonzero(
            np.outer(is_primary, is_member) | np.outer(is_member, is_primary)
        )
        owner_counts[pairs] += Cell(
            unit_vectors[:num_pivots], cell_id, primary_cells
        ).owns(vectors, *pairs)
    assert (owner_counts[unit_vectors @ unit_vectors.T >= min_cosine] == 1).all()


@pytest.mark.parametrize("dimensions", [2, 4, 6])
def test_join_tile_counts_each_similar_pair_once_across_inner_cells(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.choice(np.float32([-9, -7, -4, -1, 1, 4, 7, 9]), (4000, dimensions))
    weights = rng.integers(1, 9, 4000)
    indices = np.arange(4000)
    unit_vectors = normalize_vectors(vectors)
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= 0.95001, 1) & np.outer(
        indices < 3000, indices >= 500
    )
    neighbor_counts, roots = join_tile(
        vectors, weights, indices[:3000], indices[500:], 0.95001
    )
    assert neighbor_counts.tolist() == ((adjacency | adjacency.T) @ weights).tolist()
    assert adjacency.any() and np.equal(*roots[np.array(np.nonzero(adjacency))]).all()


def test_replication_is_linear_for_tight_clusters_and_tile_size_is_bounded_for_loose_cluster(
    spark,
):
    rng = np.random.default_rng(1)
    settings = RangeJoinConfig(cell_vectors=50, tile_vectors=100)

    def make_cell_members(num_clusters, cluster_size, stddev):
        points = np.repeat(rng.normal(size=(num_clusters, 64)), cluster_size, axis=0)
        return assign_cell_members(
            spark, points + rng.normal(0, stddev, points.shape), settings
        )

    assert make_cell_members(80, 200, 0.1).count() < 2 * 16_000
    assert (
        partition_into_tiles(make_cell_members(1, 16_000, 0.05), settings).count()
        == 16_000
    )
    tile_sizes_df = (
        partition_into_tiles(make_cell_members(1, 2000, 0.2), settings)
        .groupBy("tile")
        .count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 260


def test_replication_of_random_vectors_grows_sublinearly_with_cell_count(spark):
    points = np.random.default_rng(2).normal(size=(3072, 64))

    def measure_replication(tile_hosts):
        members_df = assign_cell_members(
            spark, points, RangeJoinConfig(cell_vectors=1, tile_hosts=tile_hosts)
        )
        return members_df.agg(
            F.count_distinct("cell"), F.count("*") / len(points)
        ).first()

    cell_counts, replication_factors = zip(*map(measure_replication, [2048, 256, 32]))
    assert (
        cell_counts == (3, 24, 192)
        and (np.array(replication_factors) < [2.1, 6, 15]).all()
    )


def test_large_tile_of_random_vectors_prunes_most_pairs():
    vectors = np.random.default_rng(4).normal(size=(100_000, 64))
    indices = np.arange(100_000)
    inner_cells = split_into_inner_cells(
        vectors, indices[:50_000], indices[50_000:], 0.98
    )
    assert sum(len(left) * len(right) for _, left, right in inner_cells) < 50_000**2 / 7


@pytest.mark.parametrize(
    "varying",
    [slice(None), slice(16), slice(16, None)],
    ids=["all", "leading", "other"],
)
def test_prefilter_keeps_pairs_at_threshold_regardless_of_which_components_vary(
    varying,
):
    rng = np.random.default_rng(3)
    base, random_vectors = np.zeros((2, 700, 64))
    base[:, varying], random_vectors[:, varying] = rng.normal(
        size=(2, *base[:, varying].shape)
    )
    base = normalize_vectors(base)
    orthogonal = normalize_vectors(
        random_vectors - (base * random_vectors).sum(axis=1, keepdims=True) * base
    )
    cosines = 0.98 + rng.choice([-1e-12, 1e-12], (700, 1))
    vectors = rng.permutation(
        np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    )
    neighbor_counts, _ = join_tile(
        vectors, np.ones(1400, np.int64), np.arange(1400), np.arange(1400), 0.98
    )
    assert (
        neighbor_counts.tolist()
        == ((vectors @ vectors.T >= 0.98).sum(axis=1) - 1).tolist()
    )
    assert neighbor_counts.sum() == 2 * (cosines > 0.98).sum()


def test_handles_threshold_ties_extreme_sizes_null_or_duplicate_ids_and_column_conflicts(
    spark,
):
    # The first two vectors have a cosine similarity of exactly 49/50, the threshold.
    rows = [
        (1, [7, 1, 0]),
        (2, [7, 0, 1]),
        (3, [7, 0, -1.000001]),
        (4, [1e300, 1e300]),
        (5, [1e-300, 1e-300]),
    ]
    rows += [
        (None, [1, 1]),
        (6, None),
        (6, [-1]),
        (6, [1]),
        (7, [2]),
        (7, [2]),
        (8, [1.0] * 100_000),
    ]
    vectors_df = spark.createDataFrame(embeddings(rows, pa.float64()))
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["copies", "space", "KEPT", "n_links", "a.b"], F.lit("mine"))
    )
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 6),
        (8, 0, 8),
    ]
    assert [
        row[:3]
        for row in collect_vector_groups(
            vectors_df, RangeJoinConfig(cell_vectors=1), within=None
        )
    ] == expected
    assert collect_vector_groups(vectors_df.limit(0)) == []


def test_report_matches_brute_force_and_sql(spark, tmp_path, medium_dir):
    data_dir = write_data_folder(tmp_path, embeddings=make_mixed_vectors())
    report = queries.near_embeddings(spark, data_dir)
    assert sorted(map(tuple, report.collect())) == reference_vector_groups(
        make_mixed_vectors()
    )
    assert_matches_sql(report, data_dir, NEAR_EMBEDDINGS_SQL)
    assert (
        assert_matches_sql(
            queries.near_embeddings(spark, medium_dir), medium_dir, NEAR_EMBEDDINGS_SQL
        )
        > 0
    )
