"""Exact k-means on quantised embeddings, using dictionary-encoded subvectors.

The dimensions are split into blocks. A *page* of vectors stores each block's distinct subvectors in a dictionary and
losslessly encodes each vector as one code per block. Each iteration computes every subvector-to-centroid distance once,
then sums table lookups to get each vector's distances. Dictionaries are local to a page, so they stay small for any
data and the vectors are never shuffled. Only the centroids are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import Batches, map_batches
from stationcast.llm.tables import stored
from stationcast.llm.vectors import as_matrix, is_finite

_CODE_TYPE = np.dtype("<u2")
_PAGE_SCHEMA = "vec_ids array<long>, dictionaries array<array<long>>, codes binary"
_DISTANCE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class KMeansConfig:
    """K-means settings. Vectors of length ``dimensions`` are quantised to the integers ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order. Each of
    the ``rounds`` updates every non-empty cluster's centroid to its mean, rounded down. Block and page sizes do not
    affect the result; the lower a block's cardinality, the more computation its dictionary saves.
    """

    dimensions: int = 64
    clusters: int = 16
    rounds: int = 3
    scale: int = 64
    seed: int = 1
    block_dimensions: int = 2
    page_vectors: int = 1 << 14

    def __post_init__(self) -> None:
        if (
            min(
                self.dimensions,
                self.clusters,
                self.scale,
                self.block_dimensions,
                self.page_vectors,
            )
            < 1
        ):
            raise ValueError(f"Sizes must be positive: {self}.")
        if self.page_vectors > np.iinfo(_CODE_TYPE).max:
            raise ValueError(
                f"A page holds at most {np.iinfo(_CODE_TYPE).max} vectors."
            )

    def quantise(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise finite vectors to 64-bit integers."""
        # Leave headroom, because rounding down can make a centroid's norm slightly larger than those of its vectors.
        max_norm = math.isqrt(np.iinfo(np.int64).max) // 2 - self.dimensions
        quantised = np.floor(self.scale * vectors)
        if (np.linalg.norm(quantised, axis=1) > max_norm).any():
            raise OverflowError(
                f"A vector longer than {max_norm // self.scale} could overflow a 64-bit distance."
            )
        return quantised.astype(np.int64)

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Split ``vectors`` column-wise into blocks. The last block may be narrower."""
        return np.hsplit(
            vectors,
            range(self.block_dimensions, self.dimensions, self.block_dimensions),
        )


@dataclass(frozen=True)
class ClusteringResult:
    """K-means output. ``assignments`` has each ``vec_id``, its ``cluster`` and squared ``distance`` to the centroid.

    ``clusters`` has one row per cluster, including empty ones, with its ``centroid``, ``size`` and ``inertia``: the sum
    of squared distances, or null on 64-bit overflow.
    """

    assignments: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class EncodedPage:
    """Dictionary-encoded vectors. ``codes[block, vector]`` is a row index into that block's dictionary."""

    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def encode(cls, blocks: list[np.ndarray]) -> EncodedPage:
        """Dictionary-encode vectors that have been split into ``blocks``."""
        dictionaries, codes = [], []
        for block in map(np.ascontiguousarray, blocks):
            subvectors = pa.Array.from_buffers(
                pa.binary(block[0].nbytes), len(block), [None, pa.py_buffer(block)]
            )
            encoded = subvectors.dictionary_encode()
            codes.append(encoded.indices.to_numpy())
            dictionaries.append(
                np.empty((len(encoded.dictionary), block.shape[1]), np.int64)
            )
            dictionaries[-1][codes[-1]] = block
        return cls(dictionaries, np.array(codes, _CODE_TYPE))

    def decode(self) -> np.ndarray:
        """Reconstruct the quantised vectors."""
        return np.hstack(
            [
                dictionary[codes]
                for dictionary, codes in zip(self.dictionaries, self.codes)
            ]
        )

    def distances(self, centroid_blocks: list[np.ndarray]) -> np.ndarray:
        """Return the matrix of squared distances, with one row per vector and one column per centroid."""
        totals = np.zeros((self.codes.shape[1], len(centroid_blocks[0])), np.int64)
        for dictionary, codes, centroids in zip(
            self.dictionaries, self.codes, centroid_blocks
        ):
            distance_table = sum(
                np.subtract.outer(x, y) ** 2 for x, y in zip(dictionary.T, centroids.T)
            )
            totals += distance_table[codes]
        return totals


def cluster_vectors(
    vectors_df: DataFrame, settings: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run k-means on rows of ``vec_id`` and ``embedding``. Distance ties go to the lowest cluster index.

    Rows are dropped if the id or vector is null, or if the vector has the wrong length or a null or non-finite element.
    Duplicate rows and ids are kept, and other columns are ignored. With fewer vectors than clusters, each vector seeds
    one cluster, and empty input yields none. A vector whose norm could overflow a distance raises an error.
    """
    embedding = F.col("embedding")
    valid_df = vectors_df.filter(
        F.col("vec_id").isNotNull()
        & (F.size(embedding) == settings.dimensions)
        & is_finite(embedding)
    )
    valid_df = valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")
    )
    pages_df = stored(
        map_batches(valid_df, partial(_encode_pages, settings=settings), _PAGE_SCHEMA),
        "vector-pages",
    )

    centroids = _init_centroids(valid_df, settings)
    for _ in range(settings.rounds):
        centroids = _update_centroids(centroids, pages_df, settings)
    assign_fn = partial(_assign_clusters, centroids=centroids, settings=settings)
    assignments_df = stored(
        map_batches(pages_df, assign_fn, "vec_id long, cluster int, distance long"),
        "assignments",
    )

    centroid_columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
    }
    stats_df = assignments_df.groupBy("cluster").agg(
        F.count("*").alias("size"), F.try_sum("distance").alias("inertia")
    )
    clusters_df = vectors_df.sparkSession.createDataFrame(
        pa.table(centroid_columns)
    ).join(stats_df, "cluster", "left")
    zero_if_empty = {
        name: F.when(F.col("size").isNull(), 0).otherwise(F.col(name))
        for name in ("size", "inertia")
    }
    return ClusteringResult(assignments_df, clusters_df.withColumns(zero_if_empty))


def _init_centroids(vectors_df: DataFrame, settings: KMeansConfig) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sample_df = (
        vectors_df.select(sample_key.alias("draw"), "embedding")
        .orderBy("draw", "embedding")
        .limit(settings.clusters)
    )
    return settings.quantise(
        np.array([row.embedding for row in sample_df.collect()]).reshape(
            -1, settings.dimensions
        )
    )


def _update_centroids(
    centroids: np.ndarray, pages_df: DataFrame, settings: KMeansConfig
) -> np.ndarray:
    sum_fn = partial(_sum_by_cluster, centroids=centroids, settings=settings)
    partial_sums_df = map_batches(
        pages_df, sum_fn, "cluster int, size long, sums array<long>"
    )
    exploded_df = partial_sums_df.select(
        "cluster", "size", F.posexplode("sums").alias("dimension", "sum")
    )
    new_centroids = centroids.copy()
    for cluster, dimension, total, size in (
        exploded_df.groupBy("cluster", "dimension").sum("sum", "size").collect()
    ):
        new_centroids[cluster, dimension] = total // size
    return new_centroids


def _encode_pages(batches: Batches, settings: KMeansConfig) -> Iterator[dict]:
    for batch in _rebatch(batches, settings.page_vectors):
        page = EncodedPage.encode(
            settings.blocks(settings.quantise(as_matrix(batch["embedding"])))
        )
        yield {
            "vec_ids": [batch["vec_id"].to_numpy()],
            "dictionaries": [[dictionary.ravel() for dictionary in page.dictionaries]],
            "codes": [page.codes.tobytes()],
        }


def _rebatch(batches: Batches, batch_size: int) -> Batches:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        remainder_start = len(combined) - len(combined) % batch_size
        yield from (
            combined[start : start + batch_size]
            for start in range(0, remainder_start, batch_size)
        )
        pending = [combined[remainder_start:]]
    yield from filter(len, pending)


def _read_pages(
    batches: Batches, settings: KMeansConfig
) -> Iterator[tuple[pa.Array, EncodedPage]]:
    widths = [len(block) for block in settings.blocks(np.arange(settings.dimensions))]
    for batch in batches:
        for ids, flat_dictionaries, codes in zip(*batch.columns):
            dictionaries = [
                flat.values.to_numpy().reshape(-1, width)
                for flat, width in zip(flat_dictionaries, widths)
            ]
            yield ids.values, EncodedPage(
                dictionaries,
                np.frombuffer(codes.as_buffer(), _CODE_TYPE).reshape(len(widths), -1),
            )


def _find_nearest_centroids(
    page: EncodedPage, centroids: np.ndarray, settings: KMeansConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid and squared distance to it. Centroids are batched to bound memory."""
    num_vectors = page.codes.shape[1]
    nearest = np.zeros(num_vectors, np.int32)
    min_distances = np.full(num_vectors, np.iinfo(np.int64).max)
    batch_size = _DISTANCE_BATCH_SIZE // num_vectors
    for start in range(0, len(centroids), batch_size):
        distances = page.distances(
            settings.blocks(centroids[start : start + batch_size])
        )
        is_closer = distances.min(axis=1) < min_distances
        nearest[is_closer], min_distances[is_closer] = start + distances[
            is_closer
        ].argmin(axis=1), distances[is_closer].min(axis=1)
    return nearest, min_distances


def _sum_by_cluster(
    batches: Batches, centroids: np.ndarray, settings: KMeansConfig
) -> Iterator[dict]:
    sizes = np.zeros(len(centroids), np.int64)
    sums = np.zeros_like(centroids)
    for _, page in _read_pages(batches, settings):
        nearest, _ = _find_nearest_centroids(page, centroids, settings)
        sizes += np.bincount(nearest, minlength=len(sizes))
        for dimension_sums, values in zip(sums.T, page.decode().T):
            np.add.at(dimension_sums, nearest, values)
    non_empty_clusters = np.flatnonzero(sizes)
    yield {
        "cluster": non_empty_clusters,
        "size": sizes[non_empty_clusters],
        "sums": list(sums[non_empty_clusters]),
    }


def _assign_clusters(
    batches: Batches, centroids: np.ndarray, settings: KMeansConfig
) -> Iterator[dict]:
    for ids, page in _read_pages(batches, settings):
        nearest, distances = _find_nearest_centroids(page, centroids, settings)
        yield {"vec_id": ids, "cluster": nearest, "distance": distances}
