"""Two-stage passage search within a task: filter candidate windows by hash key, then verify the hits.

Texts and passages are stored as flat arrays of word hashes, with offsets marking their boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
    run_offsets,
)
from stationcast.llm.edit_search import WindowHasher, closest_match, window_width
from stationcast.llm.words import HashFilter, ngram_hashes, split_normalized_words

# Scripts written without spaces between words. Each character is treated as a word.
_UNSPACED = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
)
WORD_BYTES = 8

WindowHasherFactory = Callable[[int], WindowHasher]


class HashedTexts(NamedTuple):
    """Word hashes for a batch of texts, where text ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> HashedTexts:
        """Split strings into words and hash them, ignoring case and punctuation."""
        words = split_normalized_words(
            pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
        )
        return cls(words.hashes(), words.bounds)

    @classmethod
    def unpack(cls, packed: pa.Array) -> HashedTexts:
        """Deserialize the output of ``pack``."""
        data, byte_offsets = flatten_bytes(packed)
        return cls(data.copy().view(np.uint64), byte_offsets // WORD_BYTES)

    def pack(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Serialize the given word ranges as binary values."""
        return to_binary_array(
            self.words[ranges(starts, ends - starts)],
            WORD_BYTES * lengths_to_offsets(ends - starts),
        )

    def owners(self, places: np.ndarray) -> np.ndarray:
        """Return the text index for each word position, clamping out-of-range positions to the nearest word."""
        return (
            np.searchsorted(
                self.bounds, np.clip(places, 0, len(self.words) - 1), side="right"
            )
            - 1
        )

    def widths(self) -> np.ndarray:
        """Return the window width (size class) of each text."""
        return np.fromiter(map(window_width, np.diff(self.bounds).tolist()), np.int64)


class Spans(NamedTuple):
    """Labelled ranges in a flat word array, each within a single text."""

    labels: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merged(cls, parts: Iterable[Spans]) -> Spans:
        """Merge overlapping ranges that have the same label. Labels must be small integers."""
        labels, starts, ends = map(
            np.concatenate, zip([np.empty(0, np.int64)] * 3, *parts)
        )
        order = np.lexsort([starts, labels])
        labels = labels[order]
        starts = starts[order]
        ends = ends[order]
        offsets = labels * ends.max(initial=0)
        run_starts = np.flatnonzero(
            starts + offsets >= np.append(0, np.maximum.accumulate(ends + offsets))[:-1]
        )
        return cls(
            labels[run_starts],
            starts[run_starts],
            np.maximum.reduceat(ends, run_starts),
        )


def passage_keys(
    passages: HashedTexts, hasher_factory: WindowHasherFactory
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of hash keys, along with the passage index of each key."""
    widths = passages.widths()
    for width in np.unique(widths).tolist():
        for starts, keys in hasher_factory(width).of_windows(
            passages.words, passages.bounds[:-1][widths == width]
        ):
            yield keys.ravel(), np.repeat(passages.owners(starts), keys.shape[1])


def passage_ngrams(
    passages: HashedTexts, hasher_factory: WindowHasherFactory
) -> np.ndarray:
    """Return the bigram hashes of all passages, plus the word hashes of those whose hasher uses unigrams."""
    lengths = np.diff(passages.bounds)
    uses_unigrams = np.array(
        [hasher_factory(width).gram_words == 1 for width in passages.widths().tolist()],
        bool,
    )
    bigrams = ngram_hashes(passages.words, 2)[ranges(passages.bounds[:-1], lengths - 1)]
    return np.concatenate([bigrams, passages.words[np.repeat(uses_unigrams, lengths)]])


@dataclass(frozen=True)
class CandidateFilter:
    """Prefilter for windows that may share a key with a passage. Its size is bounded for any number of passages."""

    sizes: Sequence[WindowHasher]
    grams: HashFilter
    keys: HashFilter

    def hits(self, texts: HashedTexts) -> Iterator[Spans]:
        """Yield the spans around candidate windows, labelled by key, in batches that are each ordered by position.

        A window with too few known n-grams cannot contain a match, so it is skipped without being embedded.
        """
        ngram_sizes = {hasher.gram_words for hasher in self.sizes}
        prefix_sums = {
            n: lengths_to_offsets(self.grams.may_hold(ngram_hashes(texts.words, n)))
            for n in ngram_sizes
        }
        for hasher in self.sizes:
            # With deletions, the window aligned with the end of a match starts before the match does.
            padded = np.pad(
                prefix_sums[hasher.gram_words],
                (hasher.most_edits, hasher.reach),
                "edge",
            )
            starts = (
                np.flatnonzero(
                    padded[hasher.reach :] - padded[: -hasher.reach]
                    >= hasher.intact_grams
                )
                - hasher.most_edits
            )
            for batch_starts, keys in hasher.of_windows(texts.words, starts):
                if (is_hit := self.keys.may_hold(keys)).any():
                    text_indices = texts.owners(batch_starts + hasher.width // 2)
                    hit_counts = is_hit.sum(axis=1)
                    span_starts = np.maximum(
                        batch_starts - hasher.reach, texts.bounds[text_indices]
                    )
                    span_ends = np.minimum(
                        batch_starts + 2 * hasher.reach, texts.bounds[text_indices + 1]
                    )
                    yield Spans(
                        keys[is_hit],
                        np.repeat(span_starts, hit_counts),
                        np.repeat(span_ends, hit_counts),
                    )


class PassageIndex:
    """Inverted index from keys to passages. Keys with the same posting list share a bucket, which is expanded once."""

    def __init__(
        self,
        passages: HashedTexts,
        hasher_factory: WindowHasherFactory,
        edit_percent: int,
    ) -> None:
        self._passages = passages
        self._lengths = np.diff(passages.bounds)
        self._allowed = self._lengths * edit_percent // 100
        keys, passage_ids = map(
            np.concatenate, zip(*passage_keys(passages, hasher_factory))
        )
        order = np.argsort(keys)
        keys = keys[order]
        passage_ids = passage_ids[order]
        offsets = run_offsets(keys)
        id_hashes = np.random.RandomState(0).randint(
            0, 1 << 64, len(self._lengths), np.uint64
        )
        _, first_indices, buckets = np.unique(
            np.add.reduceat(id_hashes[passage_ids], offsets[:-1]),
            return_index=True,
            return_inverse=True,
        )
        self.keys = keys[offsets[:-1]]
        self._buckets = buckets.astype(np.int32)
        sizes = np.diff(offsets)[first_indices]
        self._members = passage_ids[ranges(offsets[first_indices], sizes)]
        self._member_bounds = lengths_to_offsets(sizes)

    def verify(
        self, texts: HashedTexts, hits: Iterable[Spans]
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Return the best match for each (text, passage) pair that is within the passage's edit limit.

        Each value is the minimum edit distance and the word offset in the text at which that match ends.
        """
        by_bucket = Spans.merged(map(self._look_up, hits))
        by_passage = Spans.merged(self._open(texts, *span) for span in zip(*by_bucket))
        matches = {}
        rows = texts.owners(by_passage.starts)
        for row, passage_id, start, end in zip(
            *(column.tolist() for column in (rows, *by_passage))
        ):
            min_edits, _ = matches.get(
                (row, passage_id), (self._allowed[passage_id] + 1, None)
            )
            if min_edits:
                passage = self._passages.words[
                    self._passages.bounds[passage_id] : self._passages.bounds[
                        passage_id + 1
                    ]
                ]
                edits, match_end = closest_match(
                    passage.tolist(), texts.words[start:end].tolist()
                )
                if edits < min_edits:
                    matches[row, passage_id] = edits, int(
                        start + match_end - texts.bounds[row]
                    )
        return matches

    def _look_up(self, hits: Spans) -> Spans:
        indices = np.searchsorted(self.keys, hits.labels).clip(max=len(self.keys) - 1)
        found = self.keys[indices] == hits.labels
        return Spans.merged(
            [Spans(self._buckets[indices[found]], hits.starts[found], hits.ends[found])]
        )

    def _open(self, texts: HashedTexts, bucket: int, start: int, end: int) -> Spans:
        """Expand a bucket hit into one span per passage.

        If the bucket has several passages, skip those with too many words missing from the span.
        """
        passage_ids = self._members[
            self._member_bounds[bucket] : self._member_bounds[bucket + 1]
        ]
        if len(passage_ids) > 1:
            lengths = self._lengths[passage_ids]
            passage_words = self._passages.words[
                ranges(self._passages.bounds[passage_ids], lengths)
            ]
            missing_cumsum = lengths_to_offsets(
                ~HashFilter(texts.words[start:end]).may_hold(passage_words)
            )
            passage_ids = passage_ids[
                np.diff(missing_cumsum[lengths_to_offsets(lengths)])
                <= self._allowed[passage_ids]
            ]
        return Spans(
            passage_ids,
            np.full(len(passage_ids), start),
            np.full(len(passage_ids), end),
        )
