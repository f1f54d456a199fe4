"""Shingling, MinHash signatures, and Jaccard comparison of a bounded number of shingle sets within one task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.batches import distinct, flatten_bytes
from stationcast.llm.words import combine, ngram_hashes, split_words

# Maximum false-negative probability of signature verification for a pair exactly at the similarity threshold.
_VERIFICATION_MISS_PROBABILITY = 1e-9
_SHINGLE_BATCH_SIZE = 512
_PARITY_BATCH_WORDS = 1 << 17


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. Signatures have ``bands * rows`` MinHash values. A pair with similarity ``s`` shares no
    band with probability ``(1 - s ** rows) ** bands``: by default 3 in a million at 0.8, and 7 in a billion at 0.85.

    Candidates are compared in blocks of about ``block_shingles`` shingles, and their parity bitmaps in groups of
    ``shelf_blocks`` blocks. This bounds task memory without capping the matches per document. A bucket with more than
    ``crowd`` documents outside its main group is pruned first, which does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows: int = 5
    block_shingles: int = 1 << 18
    shelf_blocks: int = 16
    crowd: int = 32
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words produces a single shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_size = self.shingle_words
        ngrams = ngram_hashes(word_hashes, shingle_size)
        return [
            (
                distinct(ngrams[start : end - shingle_size + 1])
                if end - start >= shingle_size
                else ngram_hashes(word_hashes[start:end], end - start)
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using the multiply-add-shift universal hash family."""
        rng = np.random.RandomState(self.seed)
        multipliers, addends = rng.randint(
            0, 1 << 64, (2, self.bands * self.rows, 1), np.uint64
        ) | np.uint64(1)
        min_hashes = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                hashes += addends
                np.minimum(signature, hashes.min(axis=1), out=signature)
        return min_hashes >> np.uint64(16)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each signature."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = combine(keys, signatures[:, row :: self.rows])
        return keys.view(np.int64)

    def min_agreement(self) -> int:
        """Return how many MinHash values two signatures must share before their sets are compared exactly."""
        num_hashes = self.bands * self.rows
        p = self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(num_hashes, k) * p**k * (1 - p) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        )
        return sum(
            probability <= _VERIFICATION_MISS_PROBABILITY
            for probability in binomial_cdf
        )


def parity(shingles: np.ndarray) -> bytes:
    """Build a parity (XOR) bitmap with two to four bits per shingle, in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference. See Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
    Operations" (2017).
    """
    num_bits = max(2 << len(shingles).bit_length(), 64)
    return np.packbits(
        np.bincount(shingles.view(np.int64) & num_bits - 1, minlength=num_bits) & 1 > 0
    ).tobytes()


def find_candidate_pairs(
    parities: pa.Array,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (``left``, ``right``) row pairs that pass the set size and parity bitmap filters."""
    widths = pc.binary_length(parities).to_numpy() // 8

    def fold_bitmaps(rows: np.ndarray, num_words: int) -> np.ndarray:
        bitmaps = (
            flatten_bytes(parities.take(rows))[0]
            .view(np.uint64)
            .reshape(len(rows), -1, num_words)
        )
        return np.ascontiguousarray(np.bitwise_xor.reduce(bitmaps, axis=1).T)

    for left_width, right_width in product(
        np.unique(widths[left]), np.unique(widths[right])
    ):
        left_rows, right_rows = (
            left[widths[left] == left_width],
            right[widths[right] == right_width],
        )
        left_sizes = sizes[left_rows]
        right_sizes = sizes[right_rows]
        if 100 * min(left_sizes.max(), right_sizes.max()) < min_percent * max(
            left_sizes.min(), right_sizes.min()
        ):
            continue
        left_bits, right_bits = (
            fold_bitmaps(side, min(left_width, right_width))
            for side in (left_rows, right_rows)
        )
        batch_size = max(_PARITY_BATCH_WORDS // right_bits.size, 1)
        for start in range(0, len(left_rows), batch_size):
            batch = slice(start, start + batch_size)
            hamming_distances = np.bitwise_count(
                left_bits[:, batch, None] ^ right_bits[:, None]
            ).sum(axis=0, dtype=np.int64)
            candidates = np.nonzero(
                (100 + min_percent) * hamming_distances
                <= (100 - min_percent) * (left_sizes[batch, None] + right_sizes)
            )
            yield left_rows[batch][candidates[0]], right_rows[candidates[1]]


def merge_similar(
    labels: np.ndarray,
    shingle_sets: list[np.ndarray],
    sketches: np.ndarray,
    min_agreement: int,
    min_percent: int,
) -> None:
    """Merge the component ``labels`` of matching documents in place, keeping the smallest label.

    ``sketches`` holds one byte of each MinHash value. Documents that already share a label are not compared, so a
    clique takes linear time.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitsets = _build_shared_shingle_bitsets(shingle_sets)
    for row in range(len(labels) - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        candidates = candidates[
            (sketches[candidates] == sketches[row]).sum(axis=1) >= min_agreement
        ]
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= min_percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


def _build_shared_shingle_bitsets(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset, with one bit per shingle that occurs in more than one set."""
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    is_shared_occurrence = is_shared[shingle_ids]
    word_index, bit_index = np.divmod(
        np.cumsum(is_shared)[shingle_ids[is_shared_occurrence]] - 1, 64
    )
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (set_indices[is_shared_occurrence], word_index),
        np.uint64(1) << bit_index.astype(np.uint64),
    )
    return bitsets
