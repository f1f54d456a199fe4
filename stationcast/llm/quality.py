"""Text quality heuristics based on word counts, repetition and compression ratio."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import flatten_bytes, apply_text_udf, ranges, run_offsets
from stationcast.llm.words import TokenizedTexts, combine, ngram_hashes, split_words

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_TYPES = {
    **dict.fromkeys(_COUNT_COLUMNS, "long"),
    **dict.fromkeys(("ratio", "min_ratio", "max_ratio"), "double"),
    **dict.fromkeys(
        ("n_chunks", "n_repetitive_chunks", "n_incompressible_chunks"), "long"
    ),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``.

    Each entry in ``bands`` is a length in bytes with the minimum and maximum accepted compression ratio (compressed
    size / original size). Longer prose compresses better, to about 0.55 at 1 KB and 0.4 at 64 KB, while random base64
    stays at 0.75. Thresholds are interpolated over log length and clamped at both ends.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.55, 1.30),
        (256, 0.42, 0.98),
        (1_024, 0.33, 0.75),
        (4_096, 0.28, 0.68),
        (65_536, 0.22, 0.60),
        (1_048_576, 0.15, 0.56),
    )

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratios for the given lengths."""
        breakpoints, low, high = zip(*self.bands)
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(breakpoints), low), np.interp(
            log_lengths, np.log(breakpoints), high
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each text, the first rejection ``reason`` (null if none) and a ``kept`` flag.

    - ``n_words``, ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an n-gram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``ratio``: the zstandard compression ratio of the whole text, which must be in ``[min_ratio, max_ratio]``.
    - ``n_chunks``, ``n_repetitive_chunks``, ``n_incompressible_chunks``: the number of fixed-size chunks, and how many
      fall below or above the accepted ratio range. These catch texts whose padding and noise cancel out in the overall
      ratio. The last chunk is aligned to the end of the text, and a text shorter than one chunk has none.

    A null text is treated as empty: all counts are 0, the ratio is 1 and it is rejected for too few words. Each row is
    evaluated independently and in full, so null and duplicate ids pass through. Each text must fit in task memory, at
    tens of bytes per input byte.
    """
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _METRIC_TYPES.items())
    metrics = apply_text_udf(
        partial(_compute_metrics, rules=rules), f"struct<{fields}>"
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    n_bad_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_few_words")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            100 * n_bad_chunks > rules.max_bad_chunk_percent * F.col("n_chunks"),
            "bad_chunks",
        )
    )
    with_metrics = docs.withColumns({name: metrics[name] for name in _METRIC_TYPES})
    return with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words, (data, offsets) = split_words(texts), flatten_bytes(texts)
    metrics = {
        "n_words": words.counts(),
        "word_chars": words.sum_by_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        **_compute_compression_metrics(data, offsets, rules),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in _METRIC_TYPES], list(_METRIC_TYPES)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    n_distinct = len(lines.dictionary)
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    keys = np.sort(
        (pc.list_parent_indices(line_lists).to_numpy() * n_distinct + codes)[
            is_non_blank[codes]
        ]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // n_distinct, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts, window: int) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= window)
    keys = combine(
        ngram_hashes(words.hashes(), window)[starts],
        words.owners()[starts].astype(np.uint64),
    )
    order = np.argsort(keys)
    ngram_counts = np.diff(run_offsets(keys[order]))
    repeated_starts = starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(window):
        is_repeated[repeated_starts + offset] = True
    return words.sum_by_text(is_repeated)


def _compute_compression_metrics(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress

    def compute_ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        segments = (
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return np.fromiter(
            (
                len(compress(segment)) / len(segment) if len(segment) else 1
                for segment in segments
            ),
            float,
        )

    lengths = np.diff(offsets)
    chunk_size = rules.chunk_bytes
    n_chunks = np.where(lengths >= chunk_size, -(-lengths // chunk_size), 0)
    text_indices = np.repeat(np.arange(len(lengths)), n_chunks)
    ends = np.minimum(
        offsets[text_indices] + chunk_size * ranges(np.ones_like(n_chunks), n_chunks),
        offsets[text_indices + 1],
    )
    chunk_ratios, (chunk_low, chunk_high), (low, high) = (
        compute_ratios(ends - chunk_size, ends),
        rules.band(chunk_size),
        rules.band(lengths),
    )
    return {
        "ratio": compute_ratios(offsets[:-1], offsets[1:]),
        "min_ratio": low,
        "max_ratio": high,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": np.bincount(
            text_indices[chunk_ratios < chunk_low], minlength=len(lengths)
        ),
        "n_incompressible_chunks": np.bincount(
            text_indices[chunk_ratios > chunk_high], minlength=len(lengths)
        ),
    }
