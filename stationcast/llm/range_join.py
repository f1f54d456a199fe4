"""Voronoi partitioning and per-tile matching for an exact cosine similarity range join.

Cosine similarities are compared as Euclidean distances between unit vectors, which form a metric. Each vector has a
home cell and is replicated to nearby cells, as in Das Sarma, He and Chaudhuri, "ClusterJoin: A Similarity Joins
Framework using Map-Reduce" (2014). Here a pair that crosses a boundary is owned by the cell on its midpoint's side,
which halves the distance from the boundary within which vectors must be replicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

# Well above the floating-point error of a cosine and of the distance derived from it.
_COSINE_TOLERANCE = 1e-10
_DISTANCE_TOLERANCE = 1e-5
COSINE_BATCH_SIZE = 1 << 19
_BLOCK_VECTORS = 512
_LEADING_COMPONENTS = 16
_MIN_INNER_CELL_SIZE = 128


@dataclass(frozen=True)
class Cell:
    """The Voronoi cell of ``pivots[number]``. ``homes`` holds the home cell index of each row."""

    pivots: np.ndarray
    number: int
    homes: np.ndarray

    def owns(
        self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs this cell owns. At least one row of each pair must have this cell as its home.

        Both cells compute the same two values for a pair, so exactly one owns it regardless of rounding.
        """
        is_cross_cell = self.homes[left] != self.homes[right]
        cross_left = left[is_cross_cell]
        cross_right = right[is_cross_cell]
        home_rows, replica_rows = np.where(
            self.homes[cross_left] == self.number,
            (cross_left, cross_right),
            (cross_right, cross_left),
        )
        other_cells = self.homes[replica_rows]
        depth_diff = self._depths(vectors, home_rows, other_cells) - self._depths(
            vectors, replica_rows, self.number
        )
        is_owned = ~is_cross_cell
        is_owned[is_cross_cell] = (depth_diff > 0) | (
            (depth_diff == 0) & (self.number < other_cells)
        )
        return is_owned

    def _depths(
        self, vectors: np.ndarray, rows: np.ndarray, other_cells: np.ndarray | int
    ) -> np.ndarray:
        """Return each row's distance to its home cell's boundary with another cell, times the inter-pivot distance."""
        row_cell_keys, inverse = np.unique(
            rows * len(self.pivots) + other_cells, return_inverse=True
        )
        depths = [
            (
                normalize_vectors(vectors[batch_rows])
                * (self.pivots[self.homes[batch_rows]] - self.pivots[batch_cells])
            ).sum(axis=1)
            for batch_rows, batch_cells in (
                np.divmod(batch, len(self.pivots))
                for batch in _split_into_batches(row_cell_keys, vectors.shape[1])
            )
        ]
        return np.concatenate(depths)[inverse]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, which must be finite and non-zero."""
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def choose_pivots(
    unit_vectors: np.ndarray, min_cosine: float, stride: int = 1
) -> np.ndarray:
    """Select pivots from a sample: one per dense group, plus every ``stride``-th remaining vector.

    Vectors with the same first match form a group. Its mean is used as a single pivot, because separate cells would
    replicate their rows to each other.
    """
    # Floor the threshold, since dissimilar vectors could cancel out in the mean.
    threshold = max(min_cosine, 0.5) - _COSINE_TOLERANCE
    first_matches = np.concatenate(
        [
            (batch @ unit_vectors.T >= threshold).argmax(axis=1)
            for batch in _split_into_batches(unit_vectors, len(unit_vectors))
        ]
    )
    sums = np.zeros_like(unit_vectors)
    np.add.at(sums, first_matches, unit_vectors)
    groups, sizes = np.unique(first_matches, return_counts=True)
    return normalize_vectors(
        sums[np.append(groups[sizes > 1], groups[sizes == 1][::stride])]
    )


def is_in_core(
    unit_vectors: np.ndarray, home_pivots: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return whether each vector is within half the join radius of its pivot.

    By the triangle inequality, all such vectors in a cell match each other.
    """
    return (
        _cosine_to_distance((unit_vectors * home_pivots).sum(axis=1))
        <= _cosine_to_distance(min_cosine) / 2 - _DISTANCE_TOLERANCE
    )


def place(
    unit_vectors: np.ndarray, pivots: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell (nearest pivot) and a vector-by-pivot mask of other cells to replicate it to.

    A vector is within half the join radius of the midpoint of any of its matching pairs. If that midpoint is closer to
    another pivot, then by the triangle inequality that pivot is at most one radius farther from the vector than its
    home pivot. The vector also lies within half the radius of the hyperplane bisecting the two pivots.
    """
    radius = _cosine_to_distance(min_cosine)
    cosines = unit_vectors @ pivots.T
    homes = cosines.argmax(axis=1)
    home_cosines = np.take_along_axis(cosines, homes[:, None], axis=1)
    max_distances = _cosine_to_distance(home_cosines) + radius + _DISTANCE_TOLERANCE
    unique_homes, inverse = np.unique(homes, return_inverse=True)
    max_depths = (
        radius / 2 * _cosine_to_distance(pivots[unique_homes] @ pivots.T)
        + _DISTANCE_TOLERANCE
    )
    replica_mask = (cosines >= 1 - max_distances**2 / 2) & (
        cosines + max_depths[inverse] >= home_cosines
    )
    replica_mask[np.arange(len(unit_vectors)), homes] = False
    return homes, replica_mask


def join_tile(
    vectors: np.ndarray,
    weights: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    min_cosine: float,
    cell: Cell | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Match each of ``left_rows`` against the ``right_rows`` with a higher index. Both must be sorted ascending.

    Returns, for each row, the total weight of its neighbours and the lowest row index in its connected component. If
    ``cell`` is given, only the pairs it owns are counted. The full set of pairs is never held in memory.
    """
    neighbour_weights = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    sketches = np.concatenate(
        [
            _compute_bounding_sketches(normalize_vectors(batch))
            for batch in _split_into_batches(vectors, vectors.shape[1])
        ]
    )
    for inner_cell, *join_sides in split_into_inner_cells(
        vectors, left_rows, right_rows, min_cosine
    ):
        for block in _find_candidate_blocks(sketches, *join_sides, min_cosine):
            left, right = _find_similar_pairs(vectors, *block, min_cosine)
            for owner in filter(None, (inner_cell, cell)):
                is_owned = owner.owns(vectors, left, right)
                left, right = left[is_owned], right[is_owned]
            np.add.at(neighbour_weights, left, weights[right])
            np.add.at(neighbour_weights, right, weights[left])
            _union_components(roots, left, right)
    return neighbour_weights, roots


def split_into_inner_cells(
    vectors: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[Cell, np.ndarray, np.ndarray]]:
    """Partition a tile by local pivots and yield each inner cell with the left and right rows to compare in it.

    Replication needs no shuffle here, so these cells are small. Two replicas are never compared with each other.
    """
    smaller_side = min(left_rows, right_rows, key=len)
    sample = smaller_side[:: max(math.isqrt(len(smaller_side)), _MIN_INNER_CELL_SIZE)]
    pivots = choose_pivots(normalize_vectors(vectors[sample]), min_cosine)
    homes = np.empty(len(vectors), np.int32)
    replica_bits = np.empty((-(-len(pivots) // 8), len(vectors)), np.uint8)
    for rows in _split_into_batches(np.arange(len(vectors)), max(pivots.shape)):
        homes[rows], replica_mask = place(
            normalize_vectors(vectors[rows]), pivots, min_cosine
        )
        replica_bits[:, rows] = np.packbits(replica_mask, axis=1, bitorder="little").T

    is_left, is_right = (
        np.bincount(rows, minlength=len(vectors)) > 0
        for rows in (left_rows, right_rows)
    )
    for cell_index in range(len(pivots)):
        cell = Cell(pivots, cell_index, homes)
        is_home = homes == cell_index
        rows = np.flatnonzero(
            is_home | (replica_bits[cell_index // 8] & (1 << cell_index % 8) != 0)
        )
        home_rows = rows[is_home[rows]]
        replica_rows = rows[~is_home[rows]]
        yield cell, home_rows[is_left[home_rows]], rows[is_right[rows]]
        yield cell, replica_rows[is_left[replica_rows]], home_rows[is_right[home_rows]]


def _compute_bounding_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Return each vector's leading components followed by the norm of the remaining ones.

    By the Cauchy-Schwarz inequality, the dot product of two sketches is an upper bound on the cosine similarity, and in
    single precision it is much cheaper to compute.
    """
    n_leading = max(_LEADING_COMPONENTS, unit_vectors.shape[1] // 4)
    return np.column_stack(
        [
            unit_vectors[:, :n_leading],
            np.linalg.norm(unit_vectors[:, n_leading:], axis=1),
        ]
    ).astype(np.float32)


def _find_candidate_blocks(
    sketches: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of left and right rows such that each matching pair with left < right appears in exactly one."""
    threshold = min_cosine - (sketches.shape[1] + 3) * float(np.finfo(np.float32).eps)

    def split_into_blocks(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        blocks = (
            rows[start : start + _BLOCK_VECTORS]
            for start in range(0, len(rows), _BLOCK_VECTORS)
        )
        return [(block, sketches[block]) for block in blocks]

    for (left_block, left_sketches), (right_block, right_sketches) in product(
        split_into_blocks(left_rows), split_into_blocks(right_rows)
    ):
        if (
            left_block[0] < right_block[-1]
            and (upper_bounds := left_sketches @ right_sketches.T).max() >= threshold
        ):
            yield left_block[upper_bounds.max(axis=1) >= threshold], right_block[
                upper_bounds.max(axis=0) >= threshold
            ]


def _find_similar_pairs(
    vectors: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs with left < right whose cosine similarity is at least ``min_cosine``."""
    cosines = (
        normalize_vectors(vectors[left_rows]) @ normalize_vectors(vectors[right_rows]).T
    )
    candidates = np.flatnonzero(cosines >= min_cosine - _COSINE_TOLERANCE)
    rows, columns = np.divmod(candidates, len(right_rows))
    left, right = left_rows[rows], right_rows[columns]
    is_match = left < right
    borderline = np.flatnonzero(
        is_match & (cosines.ravel()[candidates] < min_cosine + _COSINE_TOLERANCE)
    )
    for batch in _split_into_batches(borderline, vectors.shape[1]):
        is_match[batch] = (
            _rowwise_cosine(vectors[left[batch]], vectors[right[batch]]) >= min_cosine
        )
    return left[is_match], right[is_match]


def _split_into_batches(rows: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    """Split ``rows`` into memory-bounded batches, given that each row needs ``values_per_row`` working values."""
    return np.array_split(rows, len(rows) * values_per_row // COSINE_BATCH_SIZE + 1)


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the endpoints of every edge, updating ``roots`` in place to each component's lowest row index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _rowwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity row by row. Unlike a matrix product, this rounds a pair identically in every tile."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that its squares neither overflow nor underflow."""
    vectors = np.asarray(vectors, np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
