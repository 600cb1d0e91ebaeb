"""Vectorized word tokenization and n-gram hashing for batches of texts, using NumPy."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import (
    sizes_to_offsets,
    from_utf8_buffers,
    to_list_array,
    concat_ranges,
    to_utf8_buffers,
)

# Lookup tables that flag word bytes. All separators are ASCII, so UTF-8 can be split without decoding it.
NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(
    byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)
)

# The odd constants of the SplitMix64 generator.
_GAMMA, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. ``data`` must extend eight bytes past the last span."""
    sizes = ends - starts
    key = mix64(np.array([seed], np.uint64))
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)] ^ key)
        + sizes.view(np.uint64) * _GAMMA
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
        ^ key
    )
    np.add.at(hashes, span_ids, mix64(mix64(tail_blocks) + offsets.view(np.uint64)))
    return hashes


class Words:
    """A tokenized batch of non-null texts. Text ``i`` has word indices ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE_TABLE, lower: bool = False
    ) -> None:
        # Padding separates the texts and makes an eight-byte read safe at any offset in a word.
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
        self._data, text_offsets = to_utf8_buffers(
            pc.ascii_lower(padded) if lower else padded
        )
        is_word_byte = np.frombuffer(self._data.tobytes().translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.bounds = np.searchsorted(self._edges, text_offsets) // 2
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self._data, self._edges[::2], self._edges[1::2])

    def window_hashes(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash each sliding window of ``length`` words. Only windows at ``window_starts`` stay within one text."""
        hashes = mix64(self.hashes + np.uint64(seed))
        window_size = 1
        while window_size < length:
            step = min(window_size, length - window_size)
            hashes = mix64(hashes[:-step] * _GAMMA + hashes[step:])
            window_size += step
        return hashes

    def window_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every window of ``length`` words."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        words_and_separators = from_utf8_buffers(
            self._data, np.append(self._edges, len(self._data))
        )
        return words_and_separators.take(2 * indices)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the list of words in each half-open range ``[start, end)``."""
        return to_list_array(
            sizes_to_offsets(ends - starts),
            self.spelled(concat_ranges(starts, ends - starts)),
        )
