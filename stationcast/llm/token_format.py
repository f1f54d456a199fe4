"""A binary file format for token IDs, bit-packed to the minimum width that the vocabulary requires.

All numbers are little-endian. A file consists of:

1. Data: blocks of ``block_tokens`` token IDs, of which the last may be shorter. Token ``i`` of a block starts at
   bit ``i * bits``, least significant bit first.
2. Index, as 64-bit integers: the byte offset of each block, then the end offset of the data; the document IDs in
   ascending order; and the token offset of each document, then the total token count.
3. Trailer: ``bits``, ``block_tokens``, the block count and the document count as 64-bit integers, then the magic
   bytes ``TOKBITS1``.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

from stationcast.llm.batches import lengths_to_offsets
from stationcast.llm.tokens import ID_TYPE

_MAGIC = b"TOKBITS1"
_TRAILER = struct.Struct("<4q8s")
_INDEX_TYPE = np.dtype("<i8")
# Eight IDs always fill a whole number of bytes, so every eighth ID has the same bit offset within its byte.
_LANES = 8
_BLOCK_TOKENS = 512 * _LANES


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack ``token_ids`` into ``bits`` bits each, zero-padded to a multiple of eight IDs."""
    if len(token_ids) and int(token_ids.max()) >> bits:
        raise ValueError(f"The id {token_ids.max()} needs more than {bits} bits.")
    lanes = np.pad(token_ids, (0, -len(token_ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((bits, len(lanes)), np.uint8)
    for lane in range(_LANES):
        first_byte, shift = divmod(lane * bits, 8)
        values = lanes[:, lane].astype(np.uint64) << np.uint64(shift)
        for byte in range((shift + bits + 7) // 8):
            packed[first_byte + byte] |= (values >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.T.tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Unpack the output of ``pack_bits``, using one strided read, shift and mask per lane."""
    token_ids = np.empty((len(data) // bits, _LANES), ID_TYPE)
    padded = data + bytes(8 + bits)
    for lane in range(_LANES):
        first_byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(token_ids), "<u8", padded, first_byte, strides=bits)
        token_ids[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return token_ids.ravel()


class TokenWriter:
    """Streaming writer for one token file. Buffers only the index and less than one block of tokens."""

    def __init__(self, stream: BinaryIO, bits: int) -> None:
        self._stream, self._bits = stream, bits
        self._held = np.empty(0, ID_TYPE)
        self._lengths: list[np.ndarray] = []
        self._doc_ids: list[np.ndarray] = []
        self.n_tokens = 0

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` and the ``offsets`` that delimit them."""
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(token_ids)
        pending = np.concatenate([self._held, token_ids])
        full_blocks, self._held = np.split(
            pending, [len(pending) - len(pending) % _BLOCK_TOKENS]
        )
        self._stream.write(pack_bits(full_blocks, self._bits))

    def finish(self) -> np.ndarray:
        """Flush the last block, write the index and trailer, and return all document IDs."""
        self._stream.write(pack_bits(self._held, self._bits))
        block_starts = np.append(
            np.arange(0, self.n_tokens, _BLOCK_TOKENS), self.n_tokens
        )
        offsets = -(-block_starts // _LANES) * self._bits
        doc_ids = np.concatenate(self._doc_ids)
        index = np.concatenate(
            [offsets, doc_ids, lengths_to_offsets(np.concatenate(self._lengths))],
            dtype=_INDEX_TYPE,
        )
        self._stream.write(index.tobytes())
        self._stream.write(
            _TRAILER.pack(
                self._bits, _BLOCK_TOKENS, len(offsets) - 1, len(doc_ids), _MAGIC
            )
        )
        return doc_ids


class TokenReader:
    """Random-access reader over a seekable stream. Document ``doc_ids[i]`` starts at token offset ``bounds[i]``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        trailer_offset = stream.seek(0, 2) - _TRAILER.size
        trailer = self._read(max(trailer_offset, 0), trailer_offset + _TRAILER.size)
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        self.bits, self._block_tokens, n_blocks, n_documents, _ = _TRAILER.unpack(
            trailer
        )
        index_bytes = _INDEX_TYPE.itemsize * (n_blocks + 2 * n_documents + 2)
        index = np.frombuffer(
            self._read(trailer_offset - index_bytes, trailer_offset), _INDEX_TYPE
        )
        self._offsets, self.doc_ids, self.bounds = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_documents]
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs at offsets ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(
                f"The file has {self.bounds[-1]} ids, so none from {start} to {end}."
            )
        first_block, offset_in_block = divmod(start, self._block_tokens)
        data = self._read(
            self._offsets[first_block], self._offsets[-(-end // self._block_tokens)]
        )
        return unpack_bits(data, self.bits)[
            offset_in_block : offset_in_block + end - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token IDs of one document."""
        idx = np.searchsorted(self.doc_ids, doc_id)
        if idx == len(self.doc_ids) or self.doc_ids[idx] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.bounds[idx], self.bounds[idx + 1])

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)
