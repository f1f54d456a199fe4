"""Blockwise suffix sorting with a difference cover.

See Karkkainen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). A sample of the suffixes is ranked first.
For any two suffixes there is a common offset, smaller than the period, at which both reach sampled positions. If their
first ``PERIOD`` bytes are equal, comparing two sample ranks therefore orders them, however long their common prefix is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stationcast.llm.batches import distinct, run_offsets

PERIOD = 64
# A minimum difference cover: every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
# Suffixes that share a prefix of this many bytes are assigned to the same bucket.
BUCKET_KEY_BYTES = 8

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_INDEX_IN_COVER = np.cumsum(_IN_COVER) - 1
_SAMPLED_AFTER = _IN_COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_STEPS_TO_COVER = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None]).argmax(axis=2)
_SPLITTER_OVERSAMPLING = 32


def sorted_suffix_buckets(
    data: np.ndarray, starts: np.ndarray, bucket_size: int = 1 << 15
) -> Iterator[np.ndarray]:
    """Yield the suffix array of ``data``, restricted to ``starts``, in consecutive buckets of about ``bucket_size``.

    Only one bucket's sort keys are held in memory at a time.
    """
    padded = np.pad(data, (0, 3 * PERIOD))
    ranks = _rank_sampled_suffixes(padded, periods=len(data) // PERIOD + 2)
    prefix_keys = _prefix_keys(padded, starts)
    stride = max(bucket_size // _SPLITTER_OVERSAMPLING, 1)
    bucket_ids = np.searchsorted(
        np.sort(prefix_keys[::stride])[:: bucket_size // stride], prefix_keys
    )
    for bucket_id in distinct(bucket_ids):
        suffixes = starts[bucket_ids == bucket_id]
        order, prefixes = _sort_by_first_period(padded, suffixes)
        yield _break_ties(suffixes[order], prefixes, ranks)


def strings_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the ``length`` bytes at each start offset as fixed-width strings, which NumPy compares bytewise."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)[starts]


def _prefix_keys(padded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return strings_at(padded, starts, BUCKET_KEY_BYTES).view(">u8").astype(np.uint64)


def _sort_by_first_period(
    padded: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``PERIOD`` bytes and return the sort order and the sorted prefixes.

    Presorting on integer keys does most of the work.
    """
    presort_order = np.argsort(_prefix_keys(padded, starts))
    prefixes = strings_at(padded, starts[presort_order], PERIOD)
    refined_order = np.argsort(prefixes, kind="stable")
    return presort_order[refined_order], prefixes[refined_order]


def _rank_sampled_suffixes(padded: np.ndarray, periods: int) -> np.ndarray:
    """Rank the sampled suffixes by their first ``PERIOD`` bytes, then resolve ties by prefix doubling."""
    order, keys = _sort_by_first_period(
        padded, np.add.outer(PERIOD * np.arange(periods), DIFFERENCE_COVER).ravel()
    )
    n_samples = len(order)
    lookahead = len(DIFFERENCE_COVER)
    ranks = np.empty(n_samples, np.int64)
    unresolved = np.arange(n_samples)
    while len(unresolved):
        run_starts, run_lengths = _find_equal_runs(keys)
        ranks[order] = unresolved[run_starts]
        order = order[run_lengths > 1]
        unresolved = unresolved[run_lengths > 1]
        next_indices = order + lookahead
        # When the lookahead runs past the end, the shorter suffix sorts first.
        next_ranks = np.where(
            next_indices < n_samples,
            n_samples + ranks[next_indices % n_samples],
            n_samples - 1 - order,
        )
        keys = ranks[order] * 2 * n_samples + next_ranks
        refined_order = np.argsort(keys)
        order = order[refined_order]
        keys = keys[refined_order]
        lookahead = 2 * lookahead
    return ranks


def _break_ties(
    suffixes: np.ndarray, keys: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Quicksort all runs of equal ``keys`` at once, comparing each suffix with its run's pivot by sample ranks."""
    unresolved = np.arange(len(suffixes))
    while len(unresolved):
        run_starts, run_lengths = _find_equal_runs(keys)
        is_tied = run_lengths > 1
        pivots = suffixes[unresolved[(run_starts + run_lengths // 2)[is_tied]]]
        unresolved = unresolved[is_tied]
        tied_suffixes = suffixes[unresolved]
        steps = _STEPS_TO_COVER[tied_suffixes % PERIOD, pivots % PERIOD]
        keys = 3 * run_starts[is_tied] + np.sign(
            ranks[_sample_index(tied_suffixes + steps)]
            - ranks[_sample_index(pivots + steps)]
        )
        order = np.argsort(keys, kind="stable")
        suffixes[unresolved], keys = tied_suffixes[order], keys[order]
    return suffixes


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _INDEX_IN_COVER[positions % PERIOD]
    )


def _find_equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each key, the start index and length of its run of equal keys."""
    offsets = run_offsets(keys)
    run_lengths = np.diff(offsets)
    return np.repeat(offsets[:-1], run_lengths), np.repeat(run_lengths, run_lengths)
