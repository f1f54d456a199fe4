"""Approximate passage search under word-level edit distance: CGK embedding, bit sampling and verification.

The embedding follows Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime" (2016). At each step, a random walk emits the current word and advances if a
random bit, determined by the step and the word, is set. Two walks misaligned by an edit realign by chance, so after a
few edits the outputs still agree at many positions, and a few sampled positions form a locality-sensitive hash (LSH)
key. Words are represented as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

_KEYS_PER_WALK = 4
_POSITIONS_PER_KEY = 4
# Cap the walk length: the longer two walks stay misaligned, the less likely they are to realign.
_WALK_WORDS = 64
_WALK_COUNTS = (1, 2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_CALIBRATION_TRIALS = 500
_OUTPUT_BATCH_SIZE = 1 << 19


def window_width(words: int) -> int:
    """Return a passage's size class: its word count rounded down to three significant bits."""
    dropped_bits = max(words.bit_length() - 3, 0)
    return words >> dropped_bits << dropped_bits


class WindowHasher:
    """Computes LSH keys for the windows and passages of one size class, with walks spread over the window ``width``.

    The number of walks is increased until the keys reach ``recall`` on trial copies with the maximum number of random
    edits. Recall is higher in a real scan, which also checks neighbouring windows.

    A match has at most ``most_edits`` edits and is at most ``reach`` words long. It preserves at least
    ``intact_grams`` of its passage's n-grams of size ``gram_words``: bigrams, or unigrams if the edits could break
    every bigram.
    """

    def __init__(self, width: int, edit_percent: int, recall: float, seed: int) -> None:
        lengths = np.arange(width, width + (1 << max(width.bit_length() - 3, 0)))
        max_edits = lengths * edit_percent // 100
        self.width = width
        self.most_edits = int(max_edits[-1])
        self.reach = int(lengths[-1] + max_edits[-1])
        self.gram_words = 2 if (lengths - 1 - 2 * max_edits).min() > 0 else 1
        self.intact_grams = int(
            (lengths - self.gram_words + 1 - self.gram_words * max_edits).min()
        )

        rng = np.random.RandomState(seed)
        walk_length = min(width, _WALK_WORDS)
        trial_length = min(lengths[np.argmax(max_edits / lengths)], 2 * walk_length)
        originals = _random_words(rng, (_CALIBRATION_TRIALS, trial_length))
        edited = np.array(
            [
                _apply_random_edits(original, trial_length * edit_percent // 100, rng)[
                    :walk_length
                ]
                for original in originals
            ]
        )
        trials = np.concatenate([originals[:, :walk_length], edited]).ravel()
        starts = walk_length * np.arange(2 * _CALIBRATION_TRIALS)
        for num_walks in _WALK_COUNTS:
            self._offsets = np.zeros((num_walks, 1), np.int64)
            self._coins = _random_words(rng, (2 * walk_length, num_walks, 1))
            self._places = rng.randint(
                2 * walk_length, size=(_POSITIONS_PER_KEY, _KEYS_PER_WALK, num_walks)
            )
            self._factors = _random_words(rng, (*self._places.shape, 1))
            keys = np.concatenate([keys for _, keys in self.of_windows(trials, starts)])
            if (keys[:_CALIBRATION_TRIALS] == keys[_CALIBRATION_TRIALS:]).any(
                axis=1
            ).mean() >= recall:
                break
        else:
            raise ValueError(
                f"A recall of {recall} is out of reach with so many edits."
            )
        self._offsets = np.linspace([0], [width - walk_length], num_walks).astype(
            np.int64
        )

    def of_windows(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``starts``, with one row of keys for the window of ``words`` at each start."""
        batch_size = _OUTPUT_BATCH_SIZE // self._coins.size
        walk_indices = np.arange(len(self._offsets))
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            sampled = cgk_embed(words, batch_starts + self._offsets, self._coins)[
                self._places, walk_indices
            ]
            yield batch_starts, (sampled * self._factors).sum(
                axis=0, initial=self.width
            ).reshape(-1, len(batch_starts)).T


get_window_hasher = cache(WindowHasher)


def cgk_embed(
    words: np.ndarray, starts: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the CGK embeddings, indexed by (step, walk, window).

    ``starts`` is indexed by (walk, window). The hash ``multipliers`` must be odd and are indexed by (step, walk).
    A walk covers at most half as many words as it has steps, and then repeats the last word.
    """
    positions = starts.copy()
    last_positions = starts + len(multipliers) // 2 - 1
    outputs = np.empty((len(multipliers), *positions.shape), np.uint64)
    for output, multiplier in zip(outputs, multipliers):
        words.take(positions, out=output, mode="clip")
        positions += ((output * multiplier).view(np.int64) < 0) & (
            positions < last_positions
        )
    return outputs


def closest_match(passage: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``passage`` to any span of ``words``, and where the first such span ends.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the edit-distance matrix is encoded as two bit
    vectors, with one bit per passage word, that mark its positive and negative vertical deltas.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(passage):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(passage)) - 1
    last_bit = len(passage) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(passage)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _apply_random_edits(
    passage: np.ndarray, num_edits: int, rng: np.random.RandomState
) -> list[np.uint64]:
    """Apply random insertions, deletions and substitutions to ``passage``, then pad with ``num_edits`` random words."""
    words = list(passage)
    for word in _random_words(rng, num_edits):
        position, (num_deleted, num_inserted) = (
            rng.randint(len(words)),
            ((0, 1), (1, 0), (1, 1))[rng.randint(3)],
        )
        words[position : position + num_deleted] = [word] * num_inserted
    return words + list(_random_words(rng, num_edits))


def _random_words(
    rng: np.random.RandomState, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.randint(0, 1 << 64, shape, np.uint64) | np.uint64(1)
