"""Vectorized tokenization and hashing of text batches, stored as flat arrays."""

from __future__ import annotations

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stationcast.llm.batches import lengths_to_offsets, flatten_bytes, to_utf8_bytes

# 2**64 divided by the golden ratio, the usual odd multiplier of multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        return np.fromiter(
            map(xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)), np.uint64
        )[self.codes]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])


class HashFilter:
    """A single-hash Bloom filter of at most 32 MB that rules out most hashes not in ``known_hashes`` without a search."""

    def __init__(self, known_hashes: np.ndarray, room: int = 0) -> None:
        index_bits = min(max(len(known_hashes), room).bit_length() + 6, 28)
        self._shift = np.uint64(64 - index_bits)
        self._bitmap = np.zeros(1 << index_bits - 3, np.uint8)
        np.bitwise_or.at(self._bitmap, *self._places(known_hashes))

    @classmethod
    def of_column(cls, df: DataFrame, column: str, expected_count: int) -> HashFilter:
        """Build a filter from a column of about ``expected_count`` hashes. Only the bitmap is collected to the driver."""
        hash_filter = cls(np.empty(0, np.uint64), room=expected_count)
        bit_indices = df.select(
            F.shiftrightunsigned(column, int(hash_filter._shift)).alias("slot")
        )
        blocks = (
            bit_indices.groupBy(F.expr("slot DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
        )
        hash_filter._bitmap.view("<i8")[blocks[0].to_numpy()] = blocks[1].to_numpy()
        return hash_filter

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test membership, with no false negatives and about 1 in 64 false positives below four million entries."""
        byte_indices, bit_masks = self._places(hashes)
        return self._bitmap[byte_indices] & bit_masks > 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (hashes >> self._shift).view(np.int64)
        return bit_indices >> 3, np.uint8(1) << (bit_indices & 7).astype(np.uint8)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace: the space and the characters from tab to carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return _drop_empty_words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and punctuation, and keep only each word's letters and digits, case-folded."""
    data, offsets = flatten_bytes(texts)
    unpunctuated = data.tobytes().translate(_PUNCTUATION_TO_SPACE)
    words = split_words(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(unpunctuated)
        )
    )
    # One pass over the joined vocabulary is much faster than one per word.
    joined = b"\n".join(to_utf8_bytes(words.vocabulary)).decode(errors="ignore")
    casefolded = pa.array(
        [unicodedata.normalize("NFKC", joined).casefold()], pa.large_string()
    )
    normalized = pc.split_pattern(
        pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN\n]+", ""), "\n"
    ).flatten()
    return _drop_empty_words(normalized, words.codes, words.bounds)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return (left ^ (left >> np.uint64(29))) * _GOLDEN_RATIO_64 + right


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` consecutive values."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:num_ngrams]
    for offset in range(1, size):
        ngrams = combine(ngrams, hashes[offset : offset + num_ngrams])
    return ngrams


def _drop_empty_words(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        vocabulary, codes[is_non_empty], lengths_to_offsets(is_non_empty)[offsets]
    )
