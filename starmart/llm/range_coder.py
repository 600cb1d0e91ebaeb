"""An adaptive context-mixing range coder for blocks of token ids.

The probability of an id is a weighted sum of three predictions: the observed frequencies (order 0),
the predicted successor of the previous id (order 1), and that of the previous two ids (order 2).
Weights are learned for each combination of order-1 and order-2 confidence. The model is reset for
every block, so blocks can be decoded independently and in parallel.

A block is split into lanes of consecutive ids. Each lane has its own 64-bit range coder. Lanes
share the model and advance in lockstep, so each step is vectorized across all lanes.

Block layout, little-endian::

    magic | CRC-32 of the remaining bytes | number of ids | CRC-32 of the ids | bitmap size in bytes
    bitmap of the ids present | 32-bit digit count per lane, as uint16 | digits, ordered by lane
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from starmart.llm.batches import sizes_to_offsets

MAGIC = b"CMR1"
MAX_ID = (1 << 19) - 1
IDS_PER_LANE = 500

_CHECKSUM_PREFIX = struct.Struct("<4sI")
_HEADER = struct.Struct("<QII")
_WEIGHT_BITS = 8
_ORDER_2_SLOTS = 1 << 18
_STEPS_PER_REFRESH = 32
_RADIX = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _AdaptiveModel:
    """Probability model updated identically by the encoder and decoder. Symbols are ids remapped to a dense range.

    Each context entry is packed as ``4 * predicted_symbol + confidence``, with confidence from 0 to 3.
    A hit increments the confidence, a miss decrements it, and a miss at 0 replaces the prediction.
    """

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self._frequency_bits = min(max(n_symbols.bit_length() + 4, 12), 20)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._tables = np.zeros(n_symbols, np.int32), np.zeros(_ORDER_2_SLOTS, np.int32)
        self._contexts = np.zeros(n_lanes, np.intp), np.zeros(n_lanes, np.intp)
        self._counts = np.ones(n_symbols, np.int64)
        # Per-state counts of which prediction was correct: neither, order 1 only, order 2 only, or both.
        self._outcomes = np.tile([6, 1, 1, 0], (32, 1))
        self._recent_symbols = []
        self._recent_outcomes = []
        self._steps = 0
        self._refresh()
        self._predict()

    def find(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``, for each lane."""
        (pred_1, pred_2), (weight_0, weight_1, weight_2) = self._guesses, self._weights
        offset_1 = (
            target - weight_0 * self._starts.take(pred_1) - weight_2 * (pred_2 < pred_1)
        )
        offset_2 = (
            target
            - weight_0 * self._starts.take(pred_2)
            - weight_1 * (pred_1 <= pred_2)
        )
        target_0 = (
            target
            - np.minimum(np.maximum(offset_1, 0), weight_1)
            - np.minimum(np.maximum(offset_2, 0), weight_2)
        )
        return self._symbol_at.take((target_0 / weight_0).astype(np.intp))

    def advance(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval out of ``2**bits``, updating the model afterwards."""
        (pred_1, pred_2), (weight_0, weight_1, weight_2) = self._guesses, self._weights
        index = symbol.astype(np.intp)
        hits = pred_1 == symbol, pred_2 == symbol
        start = (
            weight_0 * self._starts.take(index)
            + weight_1 * (pred_1 < symbol)
            + weight_2 * (pred_2 < symbol)
        )
        size = (
            weight_0 * self._frequencies.take(index)
            + weight_1 * hits[0]
            + weight_2 * hits[1]
        )

        new_entry = symbol << 2
        for table, context, entry, hit in zip(
            self._tables, self._contexts, self._entries, hits
        ):
            confidence = entry.astype(np.int8) & 3
            delta = (hit & (confidence < 3)).view(np.int8) - (
                ~hit & (confidence > 0)
            ).view(np.int8)
            # When several lanes share a context, the last write wins.
            table[context] = (
                entry + delta + (new_entry - entry) * (~hit & (confidence == 0))
            )
        self._contexts = index, (self._contexts[0] * 40_503 + index) & (
            _ORDER_2_SLOTS - 1
        )
        self._recent_symbols.append(index)
        self._recent_outcomes.append(
            self._state * 4 + hits[0] + hits[1].view(np.int8) * 2
        )
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_PER_REFRESH == 0:
            self._refresh()
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _predict(self) -> None:
        entry_1, entry_2 = self._entries = [
            table.take(context) for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = entry_1 >> 2, entry_2 >> 2
        preds_agree = (self._guesses[0] == self._guesses[1]).view(np.int8)
        self._state = (
            (entry_1.astype(np.int8) & 3)
            + (entry_2.astype(np.int8) & 3) * 4
            + preds_agree * 16
        )
        packed_shares = self._shares.take(self._state)
        share_1 = packed_shares >> _WEIGHT_BITS
        share_2 = packed_shares & ((1 << _WEIGHT_BITS) - 1)
        share_0 = (1 << _WEIGHT_BITS) - share_1 - share_2
        self._weights = (
            share_0,
            share_1 << self._frequency_bits,
            share_2 << self._frequency_bits,
        )

    def _refresh(self) -> None:
        """Recompute frequencies and weights from the counts, using integer math for cross-platform determinism."""
        n_symbols = len(self._counts)
        if self._recent_symbols:
            self._counts += np.bincount(
                np.concatenate(self._recent_symbols), minlength=n_symbols
            )
            self._outcomes += np.bincount(
                np.concatenate(self._recent_outcomes), minlength=128
            ).reshape(32, 4)
            self._recent_symbols, self._recent_outcomes = [], []
        frequency_budget = (1 << self._frequency_bits) - n_symbols
        self._frequencies = (
            1 + self._counts * frequency_budget // self._counts.sum()
        ).astype(np.int32)
        self._starts = sizes_to_offsets(self._frequencies).astype(np.int32)
        self._symbol_at = np.repeat(
            np.arange(n_symbols, dtype=np.int32), self._frequencies
        )
        _, only_1, only_2, both = (
            self._outcomes.T * ((1 << _WEIGHT_BITS) - 1) // self._outcomes.sum(axis=1)
        )
        self._shares = (only_1 << _WEIGHT_BITS | only_2 + both).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids in the range 0 to ``MAX_ID`` into a block."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"Token ids must be from 0 to {MAX_ID}.")
    ids = np.ascontiguousarray(ids, "<i4")
    is_present = np.zeros(ids.max(initial=0) + 1, bool)
    is_present[ids] = is_present[0] = True
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]

    model = _AdaptiveModel(int(is_present.sum()), n_lanes)
    capacity = n_steps + 2
    digits = np.zeros(n_lanes * capacity, "<u4")
    cursor = np.arange(n_lanes) * capacity
    low, width = np.zeros(n_lanes, np.uint64), np.full(n_lanes, 2**64 - 1, np.uint64)

    def emit_digits(lanes: np.ndarray) -> None:
        lane_low, offsets = low[lanes], cursor[lanes]
        digits[offsets] = lane_low >> 32
        cursor[lanes], low[lanes] = offsets + 1, lane_low << 32
        width[lanes] <<= 32

    for symbol in np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T):
        start, size = model.advance(symbol)
        width >>= model.bits
        start *= width
        low += start
        carry_offsets = cursor[np.flatnonzero(low < start)]
        while len(carry_offsets):
            carry_offsets -= 1
            digits[carry_offsets] += 1
            carry_offsets = carry_offsets[digits[carry_offsets] == 0]
        width *= size
        emit_digits(np.flatnonzero(width < _RADIX))
    emit_digits(np.arange(n_lanes))
    emit_digits(np.arange(n_lanes))

    lengths = cursor - np.arange(n_lanes) * capacity
    bitmap = np.packbits(is_present)
    header = _HEADER.pack(len(ids), zlib.crc32(ids), len(bitmap))
    body = b"".join(
        [
            header,
            bitmap,
            lengths.astype("<u2"),
            digits.reshape(n_lanes, capacity)[np.arange(capacity) < lengths[:, None]],
        ]
    )
    return _CHECKSUM_PREFIX.pack(MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids, verifying the byte checksum before decoding and the id checksum after."""
    body = memoryview(block)[_CHECKSUM_PREFIX.size :]
    if len(body) < _HEADER.size or _CHECKSUM_PREFIX.unpack_from(block) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum."
        )
    n_ids, checksum, bitmap_bytes = _HEADER.unpack_from(body)
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(body, np.uint8, bitmap_bytes, _HEADER.size))
    ).astype("<u4")
    lengths = np.frombuffer(body, "<u2", n_lanes, _HEADER.size + bitmap_bytes)
    digits = np.frombuffer(
        body, "<u4", offset=_HEADER.size + bitmap_bytes + lengths.nbytes
    ).copy()

    model = _AdaptiveModel(len(alphabet), n_lanes)
    cursor = sizes_to_offsets(lengths)[:-1] + 2
    code = digits[cursor - 2].astype(np.uint64) << 32 | digits[cursor - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    ids_by_step = np.empty((n_steps, n_lanes), "<u4")
    for row in ids_by_step:
        width >>= model.bits
        symbol = model.find((code // width).astype(np.int32))
        row[:] = alphabet.take(symbol)
        start, size = model.advance(symbol)
        code -= start * width
        width *= size
        renorm_lanes = np.flatnonzero(width < _RADIX)
        offsets = cursor[renorm_lanes]
        cursor[renorm_lanes], code[renorm_lanes] = (
            offsets + 1,
            code[renorm_lanes] << 32 | digits[offsets],
        )
        width[renorm_lanes] <<= 32

    ids = ids_by_step.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum.")
    return ids


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(-(-n_ids // IDS_PER_LANE), 1)
    return n_lanes, -(-n_ids // n_lanes)
