"""Content-defined keys (minimizers) for matching identical byte windows.

A window's *anchor* is the minimum hash of its n-grams, where n is a third of the window size, so identical windows have
the same anchor. Adjacent windows usually share an anchor and form a *run*, so one key covers tens of windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from stationcast.llm.batches import run_offsets
from stationcast.llm.words import combine

# Process windows in chunks small enough for the working arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Periodic text has the same anchor throughout, so its runs are split at roughly this interval.
_MAX_DRIFT = 256


class AnchorRuns(NamedTuple):
    """Per-run arrays: anchor hash, text index, start offset in that text, window count and whether the anchor recurs."""

    anchor: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[AnchorRuns]:
    """Group the windows of each text in ``data``, delimited by ``offsets``, into anchor runs, yielded in order."""
    ngram_size = window // 3
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1].astype(
            np.uint64
        )
        hashes = combine(_sliding_reduce(chunk, ngram_size, combine), np.uint64(0))
        hashes_with_pos = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchor_pos = (
            _sliding_reduce(hashes_with_pos, window - ngram_size + 1, np.minimum)
            & _POSITION_MASK
        ).view(np.int64)

        pos_changes = run_offsets(anchor_pos)[:-1]
        anchor_changes = pos_changes[
            run_offsets(
                combine(
                    hashes[anchor_pos[pos_changes]],
                    (anchor_pos[pos_changes] // _MAX_DRIFT).view(np.uint64),
                )
            )[:-1]
        ]
        local_offsets = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [chunk_start, chunk_start + len(chunk)])
                )
            ]
            - chunk_start
        )
        splits = np.union1d(
            anchor_changes,
            np.clip(
                [*local_offsets, *(local_offsets - window + 1), len(anchor_pos)],
                0,
                len(anchor_pos),
            ),
        )
        text_indices = (
            np.searchsorted(offsets, chunk_start + splits[:-1], side="right") - 1
        )
        in_bounds = chunk_start + splits[:-1] + window <= offsets[text_indices + 1]
        starts = splits[:-1][in_bounds]
        ends = splits[1:][in_bounds]
        text_indices = text_indices[in_bounds]
        anchors = hashes[anchor_pos[starts]].view(np.int64)
        yield AnchorRuns(
            anchors,
            text_indices,
            chunk_start + starts - offsets[text_indices],
            ends - starts,
            anchor_pos[starts] != anchor_pos[ends - 1],
        )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``reduce_fn``, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reduce_fn(values[:-step], values[step:])
        covered = covered + step
    return values
