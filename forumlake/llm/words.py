"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from forumlake.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix, concat_ranges

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each text, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(texts: RaggedArray) -> pa.Array:
    """Convert ragged bytes to an Arrow binary array; the inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(texts.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(texts.offsets) - 1, buffers)


def concat_parts(parts: pa.Array, offsets: np.ndarray) -> RaggedArray:
    """Concatenate the bytes of ``parts[offsets[i]:offsets[i + 1]]`` for every ``i``."""
    data, part_offsets = text_bytes(parts)
    return RaggedArray(data, part_offsets[offsets])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return whether each byte is a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """A batch of texts split on ASCII whitespace. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = text_bytes(texts)
        is_word_byte = ~is_space(self.data)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def _eights(self) -> np.ndarray:
        """The eight bytes starting at each position, as a little-endian uint64."""
        return np.ndarray(
            len(self.data) + 1,
            "<u8",
            np.concatenate([self.data, np.zeros(8, np.uint8)]),
            strides=(1,),
        )

    @cached_property
    def _heads(self) -> np.ndarray:
        return (
            self._eights[self.starts]
            & _LOW_BYTE_MASKS[(self.ends - self.starts).clip(max=8)]
        )

    def heads(self, size: int) -> np.ndarray:
        """Return each word's prefix of up to ``size`` bytes (at most eight), packed into an integer."""
        return self._heads & _LOW_BYTE_MASKS[size]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte chunks."""
        sizes = self.ends - self.starts
        hashes = mix(self.heads(8)) + sizes.view(np.uint64) * GOLDEN_RATIO_64
        long_word_idx = np.flatnonzero(sizes > 8)
        extra_chunk_counts = (sizes[long_word_idx] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        chunks = (
            self._eights[self.starts[word_idx] + chunk_offsets]
            & _LOW_BYTE_MASKS[(sizes[word_idx] - chunk_offsets).clip(max=8)]
        )
        hashes[long_word_idx] += RaggedArray.of_sizes(
            mix(mix(chunks) + chunk_offsets.view(np.uint64)), extra_chunk_counts
        ).sums()
        return mix(hashes)

    def gram_hashes(self, size: int) -> RaggedArray:
        """Return the hashes of each text's n-grams of ``size`` words, in order."""
        word_hashes = self.hashes()
        ngrams = word_hashes[: max(len(word_hashes) - size + 1, 0)].copy()
        for shift in range(1, size):
            ngrams *= GOLDEN_RATIO_64
            ngrams += word_hashes[shift : shift + len(ngrams)]
        counts = (self.counts - size + 1).clip(min=0)
        return RaggedArray.of_sizes(
            mix(ngrams[concat_ranges(self.offsets[:-1], counts)]), counts
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each word range ``starts[i]:ends[i]`` with its original whitespace. Ranges must be non-empty."""
        spans = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return pa.array(
            [self.data[start:end].tobytes() for start, end in spans], pa.binary()
        )
