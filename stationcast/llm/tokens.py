"""Tokenize texts with a Hugging Face ``tokenizers`` file. Token IDs are serialized as little-endian uint32."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stationcast.llm.batches import flatten_bytes, to_utf8_bytes
from stationcast.llm.words import split_words

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_KNOWN_WORDS = 1_000_000
_MAX_KNOWN_WORD_BYTES = 32
_WORDS_PER_CALL = 64
_SEPARATOR = b" ~ "
# A tokenizer is considered whitespace-insensitive if it encodes this string the same whole as word by word.
_SPACING_PROBE = b" It's  2024,\tisn't it?\r\n\n'of the' \x0b- -\x0cend. "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a tokenizer file. A bare file name is resolved against ``TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a JSON tokenizer definition, cached across tasks in each Python worker."""
    return TextEncoder(Tokenizer.from_str(definition))


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation.

    If the tokenizer ignores whitespace, a text's token IDs are the concatenation of its words' token IDs. Each
    distinct word is then encoded once and stored in a bounded cache, which is several times faster and gives the
    same result.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Disable tokenizer multithreading by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._known_words = self._known_ids = pa.array([], pa.binary())
        self._separator_ids = self._ids(_SEPARATOR)
        per_word_ids = b"".join(map(self._ids, _SPACING_PROBE.split()))
        self._ignores_spacing = self._ids(_SPACING_PROBE) == per_word_ids and bool(
            self._separator_ids
        )

    def highest_id(self) -> int:
        """Return the maximum token ID in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and the offsets delimiting the texts."""
        if self._ignores_spacing:
            words = split_words(texts)
            data, word_offsets = flatten_bytes(
                self._encode_words(words.vocabulary).take(words.codes)
            )
            byte_offsets = word_offsets[words.bounds]
        else:
            data, byte_offsets = flatten_bytes(
                pa.array(map(self._ids, to_utf8_bytes(texts)), pa.large_binary())
            )
        offsets = byte_offsets // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.cast(pa.binary())
        vocab_indices = pc.index_in(self._known_words, words)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(self._encode_together(to_utf8_bytes(new_words)), pa.binary())
        encoded = pa.concat_arrays(
            [self._known_ids.filter(vocab_indices.is_valid()), new_ids]
        )
        self._remember(new_words, new_ids)
        return encoded.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache short words, evicting the newest entries first because frequent words tend to appear early."""
        cacheable_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_KNOWN_WORD_BYTES
        )[:_KNOWN_WORDS]
        max_retained = _KNOWN_WORDS - len(cacheable_indices)
        self._known_words = pa.concat_arrays(
            [self._known_words[:max_retained], words.take(cacheable_indices)]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids[:max_retained], ids.take(cacheable_indices)]
        )

    def _encode_together(self, words: np.ndarray) -> Iterator[bytes]:
        """Yield each word's token IDs, batching words because a call's overhead is as costly as encoding a word.

        Falls back to one call per word for any batch in which a word contains the separator's token IDs.
        """
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            parts = self._ids(_SEPARATOR.join(batch)).split(self._separator_ids)
            is_valid_split = len(parts) == len(batch) and not any(
                len(part) % ID_TYPE.itemsize for part in parts
            )
            yield from parts if is_valid_split else map(self._ids, batch)

    def _ids(self, text: bytes) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()
