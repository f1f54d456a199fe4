"""Tests for clustering on dictionary-encoded subvectors, checked against a pure-Python integer k-means."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from stationcast.llm import queries
from stationcast.llm.clustering import KMeansConfig, EncodedPage, cluster_vectors
from stationcast.llm.queries_sql import EMBEDDING_CLUSTERS_SQL
from tests.duck import assert_matches_sql
from tests.llm.support import write_data_folder, embeddings


def reference_k_means(table, settings):
    points = [
        (row["vec_id"], [math.floor(settings.scale * x) for x in row["embedding"]])
        for row in table.to_pylist()
        if row["vec_id"] is not None
        and len(row["embedding"] or ()) == settings.dimensions
        if all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    points_by_hash = sorted(
        (sha256(f"{settings.seed}:{vec_id}".encode()).hexdigest(), point)
        for vec_id, point in points
    )
    centroids = [point for _, point in points_by_hash[: settings.clusters]]

    def find_nearest_centroid(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(settings.rounds):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return (
        sorted((vec_id, *find_nearest_centroid(point)) for vec_id, point in points),
        centroids,
    )


def make_edge_case_rows(dimensions):
    ones = [1.0] * (dimensions - 1)
    invalid_vectors = [
        None,
        [],
        ones,
        [*ones, 1, 1],
        *([*ones, last] for last in (None, math.nan, math.inf, -math.inf)),
    ]
    valid_vectors = [[0.0] * dimensions, [*ones, -1e-30], [*ones, 2e5]]
    return [
        (-i, vector, None)
        for i, vector in enumerate([*invalid_vectors, *valid_vectors], 1)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        KMeansConfig(
            dimensions=7,
            clusters=5,
            rounds=4,
            scale=2,
            block_dimensions=3,
            page_vectors=16,
        ),
        KMeansConfig(dimensions=2, clusters=40, rounds=2, scale=1, block_dimensions=1),
        KMeansConfig(dimensions=3, clusters=1000, rounds=1, block_dimensions=8),
    ],
    ids=[
        "uneven blocks and small pages",
        "ties and empty clusters",
        "more clusters than vectors",
    ],
)
def test_clusters_match_reference_k_means(spark, settings):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.gauss(0, 1) for _ in range(settings.dimensions)], 0)
        for vec_id in range(300)
    ]
    table = embeddings(
        [
            *rows,
            *rows[:9],
            (None, rows[0][1], 0),
            (5, rows[6][1], 0),
            *make_edge_case_rows(settings.dimensions),
        ]
    )
    conflicting_cols_df = spark.createDataFrame(table).selectExpr(
        "*", "'mine' AS cluster", "0 AS draw", "0 AS `a.b`"
    )
    clustering = cluster_vectors(conflicting_cols_df.repartition(3), settings)
    assignments, centroids = reference_k_means(table, settings)
    assert sorted(map(tuple, clustering.assignments.collect())) == assignments
    distances_by_cluster = [
        [distance for _, label, distance in assignments if label == cluster]
        for cluster in range(len(centroids))
    ]
    expected = [
        (cluster, centroids[cluster], len(distances), sum(distances))
        for cluster, distances in enumerate(distances_by_cluster)
    ]
    assert sorted(map(tuple, clustering.clusters.collect())) == expected


@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 40), st.just(5)), elements=st.integers(-3, 3)
    ),
    st.integers(1, 6),
)
def test_page_encoding_is_lossless_and_deduplicates_subvectors(
    vectors, block_dimensions
):
    settings = KMeansConfig(dimensions=5, block_dimensions=block_dimensions)
    page = EncodedPage.encode(settings.blocks(vectors))
    assert (page.decode() == vectors).all()
    assert all(
        len(np.unique(dictionary, axis=0)) == len(dictionary)
        for dictionary in page.dictionaries
    )
    assert (
        page.distances(settings.blocks(-vectors))
        == ((vectors[:, None] + vectors) ** 2).sum(axis=2)
    ).all()


def test_report_includes_inertia_and_centroid_digests(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.gauss(0, 0.1) for _ in range(64)], 0) for vec_id in range(100)
    ]
    table = embeddings(
        [
            *rows,
            *((vec_id, rows[0][1], 1) for vec_id in range(100, 160)),
            *make_edge_case_rows(64),
        ]
    )
    assignments, centroids = reference_k_means(table, KMeansConfig())
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    inertia = [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(16)
    ]
    report = queries.embedding_clusters(
        spark, write_data_folder(tmp_path, embeddings=table)
    )
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments
    ]
    assert sorted(map(tuple, report.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_report_is_empty_without_valid_vectors(spark, tmp_path, rows):
    assert (
        queries.embedding_clusters(
            spark, write_data_folder(tmp_path, embeddings=embeddings(rows))
        ).collect()
        == []
    )


def test_quantise_raises_if_distances_could_overflow():
    with pytest.raises(OverflowError, match="64-bit"):
        KMeansConfig().quantise(np.full((1, 64), 1e7))


def test_report_matches_sql(spark, medium_dir):
    assert (
        assert_matches_sql(
            queries.embedding_clusters(spark, medium_dir),
            medium_dir,
            EMBEDDING_CLUSTERS_SQL,
        )
        > 0
    )
