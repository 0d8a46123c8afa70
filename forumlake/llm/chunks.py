"""Chunk-level text encoding, with caching to avoid re-encoding repeated chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

from forumlake.llm.arrays import RaggedArray, to_numpy
from forumlake.llm.words import to_binary_array, concat_parts, text_bytes

# Larger slices contain a higher share of duplicate chunks.
CHUNKED_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 130


def split_into_chunks(
    texts: RaggedArray, is_boundary: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each flagged byte. Return the dictionary-encoded chunks and per-text chunk offsets."""
    is_boundary = np.append(is_boundary, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(
        RaggedArray(texts.values, boundaries)
    ).dictionary_encode(), np.searchsorted(boundaries, texts.offsets)


class ChunkEncoder:
    """Tokenize texts chunk by chunk, caching the token IDs that ``encode`` returns as packed 32-bit integers.

    Texts are split between bytes ``a`` and ``b`` wherever ``split_table[a, b]`` is true. When the cache is
    full, its newer half is evicted: frequent chunks tend to appear early, so they stay cached.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode: Callable[[list[bytes]], Iterable[bytes]],
        cache_bytes: int = _CACHE_BYTES,
    ):
        self._cuts = split_table.ravel()
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._room = cache_bytes

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data = text_bytes(texts)
        is_boundary = np.ones(len(data.values), bool)
        is_boundary[1:] = self._cuts.take(
            data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
        )
        chunks, chunk_offsets = split_into_chunks(data, is_boundary)
        encoded = pa.array(
            self._look_up(to_numpy(chunks.dictionary).tolist()), pa.large_binary()
        )
        packed_ids, byte_offsets = concat_parts(
            encoded.take(chunks.indices), chunk_offsets
        )
        return RaggedArray(packed_ids.view(np.int32), byte_offsets // 4)

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, chunks))
        cache_misses = [i for i, token_ids in enumerate(encoded) if token_ids is None]
        for i, token_ids in zip(
            cache_misses, self._encode([chunks[i] for i in cache_misses]), strict=True
        ):
            encoded[i] = self._known[chunks[i]] = token_ids
            self._room -= _CACHE_ENTRY_BYTES + len(chunks[i]) + len(token_ids)
        while self._room < 0:
            for chunk in list(islice(self._known, len(self._known) // 2, None)):
                self._room += (
                    _CACHE_ENTRY_BYTES + len(chunk) + len(self._known.pop(chunk))
                )
        return encoded
