"""Batch tokenization with a cache, so each distinct piece of text is encoded only once.

A tokenizer first splits text into pre-tokens and never merges across them. A text can therefore be split
into *pieces* at guaranteed pre-token boundaries, and its token ids are the concatenated ids of its pieces.
Pieces repeat so often that cache lookups are several times faster than encoding the text.
"""

from __future__ import annotations

import os
import string
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.batches import (
    WORKER_CACHE,
    sizes_to_offsets,
    from_utf8_buffers,
    concat_ranges,
    to_utf8_buffers,
)
from starmart.llm.words import hash_spans

# A Python worker's cache is cleared when half its slots are used or its id pool is full, at about 100 MB.
CACHE_SLOTS = 1 << 22
CACHE_IDS = 10_000_000
_LOOKUP_BATCH_PIECES = 1 << 18
_ENCODE_BATCH_PIECES = 1 << 11
# Half the cost of encoding a short text is fixed overhead, so uncached pieces are concatenated into runs. When the
# token ids do not mark where a piece ends, a rare separator is appended to each piece.
_PIECES_PER_RUN = 64
_PIECE_SEPARATOR = " ~"

_SPACE, _SOLID, _LETTER, _MARK = 1, 2, 4, 8
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's 2024, no?\nYes.\n\n  Two  spaces\tand a_b (x) http://a.b/c-d é,\xa0 　漢字。 1,234.5 end.\r\nA\n"


class EncodedTexts(NamedTuple):
    """The concatenated token ``ids`` of a batch of texts. The other arrays are offsets, each ending with the total."""

    ids: np.ndarray
    text_pieces: np.ndarray
    piece_bytes: np.ndarray
    piece_ids: np.ndarray

    @property
    def text_ids(self) -> np.ndarray:
        """The offsets of each text in ``ids``."""
        return self.piece_ids[self.text_pieces]


class PieceEncoder:
    """Caching encoder that produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    Pieces start at the last whitespace character before a word and at punctuation that follows a letter.
    If splitting this way changes how a probe text is tokenized, it falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, slots: int = CACHE_SLOTS) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._kinds = bytes(_classify_byte(byte, added_tokens) for byte in range(256))
        self._divider_ids = self._tokenizer.encode(
            _PIECE_SEPARATOR, add_special_tokens=False
        ).ids
        self._ends_word = _build_word_end_mask(self._tokenizer)
        self._slots = slots
        self._clear()
        probe = " ".join(
            [_PROBE_TEXT, *(f"a{token}b {token} c" for token in added_tokens)]
        )
        if (
            self.encode(pa.array([probe])).ids.tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            self._kinds = bytes(256)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode non-null texts."""
        data, text_offsets = to_utf8_buffers(texts)
        flags = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        # Within each text, flag whitespace followed by non-whitespace, and letters followed by punctuation.
        transitions = flags[:-1] & (flags[1:] >> 1) * ~is_boundary[1:-1]
        is_boundary[: len(transitions)] |= (transitions & _SPACE) > 0
        is_boundary[1:-1] |= (transitions & _LETTER) > 0
        offsets = np.flatnonzero(is_boundary)
        data = np.concatenate([data, np.zeros(8, np.uint8)])
        step = min(_LOOKUP_BATCH_PIECES, self._slots // 4)
        chunks = [
            self._look_up(data, offsets[start : start + step + 1])
            for start in range(0, len(offsets), step)
        ]
        ids, counts = map(np.concatenate, zip(*chunks))
        return EncodedTexts(
            ids,
            np.searchsorted(offsets, text_offsets),
            offsets,
            sizes_to_offsets(counts),
        )

    def _clear(self) -> None:
        self._checks = np.zeros(self._slots, np.uint64)
        self._places = np.zeros(self._slots, np.int32)
        # Each cached piece is stored as its token count followed by its token ids.
        self._pool = np.empty(CACHE_IDS, np.int32)
        self._n_pieces = self._n_pooled = 0

    def _look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if 2 * self._n_pieces > self._slots or self._n_pooled >= CACHE_IDS:
            self._clear()
        slots, misses = self._claim_slots(data, offsets)
        pieces = from_utf8_buffers(data, offsets)
        flags = np.frombuffer(self._kinds, np.uint8)
        starts = offsets[misses]
        # Whitespace followed by non-whitespace always starts a new piece, so such pieces are safe to concatenate.
        can_concat = (
            flags[data[starts]] & flags[data[starts + 1]] >> 1 & _SPACE > 0
        ) & (offsets[misses + 1] > starts + 1)
        is_alpha = pc.utf8_is_alpha(
            pc.utf8_slice_codeunits(pieces.take(misses), 1)
        ).to_numpy(zero_copy_only=False)
        is_word = can_concat & is_alpha & self._ends_word.any()
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[can_concat & ~is_word], self._encode_in_runs),
            (misses[~can_concat], self._encode_each),
        ):
            for start in range(0, len(indices), _ENCODE_BATCH_PIECES):
                chunk = indices[start : start + _ENCODE_BATCH_PIECES]
                self._remember(
                    slots[chunk],
                    *encode(pieces.take(chunk).to_numpy(zero_copy_only=False).tolist()),
                )
        pool_offsets = self._places[slots].astype(np.int64)
        counts = self._pool[pool_offsets]
        return self._pool[concat_ranges(pool_offsets + 1, counts)], counts

    def _claim_slots(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache slot, found by linear probing, and one piece index per newly allocated slot.

        The slot and fingerprint come from independent hashes, so the chance of a false match is 1 in 2**63.
        """
        slots = (
            hash_spans(data, offsets[:-1], offsets[1:]) & np.uint64(self._slots - 1)
        ).view(np.int64)
        fingerprints = hash_spans(data, offsets[:-1], offsets[1:], seed=1) | np.uint64(
            1
        )
        pending = np.flatnonzero(self._checks[slots] != fingerprints)
        misses = [pending[:0]]
        while len(pending):
            candidates = pending[self._checks[slots[pending]] == 0]
            self._places[slots[candidates]] = candidates
            inserted = candidates[self._places[slots[candidates]] == candidates]
            self._checks[slots[inserted]] = fingerprints[inserted]
            misses.append(inserted)
            pending = pending[self._checks[slots[pending]] != fingerprints[pending]]
            slots[pending] = (slots[pending] + 1) & (self._slots - 1)
        return slots, np.concatenate(misses)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the concatenated token ids and per-text token counts."""
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_words(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_in_runs``, but split on end-of-word tokens instead of separators.

        Every piece has at least one such token, so a matching total confirms that each has exactly one.
        """
        ids, _ = self._encode_each(_join_piece_runs(pieces, ""))
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(pieces)
            else self._encode_in_runs(pieces)
        )

    def _encode_in_runs(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces in delimited runs, falling back to ``_encode_each`` if the separators are ambiguous."""
        ids, _ = self._encode_each(_join_piece_runs(pieces, _PIECE_SEPARATOR))
        is_separator = np.isin(ids, self._divider_ids)
        if len(self._divider_ids) != 1 or is_separator.sum() != len(pieces):
            return self._encode_each(pieces)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _remember(self, slots: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        offsets = self._n_pooled + sizes_to_offsets(counts + 1)
        if offsets[-1] > len(self._pool):
            self._pool = np.concatenate(
                [
                    self._pool,
                    np.empty(offsets[-1] - len(self._pool) + CACHE_IDS // 4, np.int32),
                ]
            )
        self._pool[offsets[0] : offsets[-1]] = np.insert(
            ids, sizes_to_offsets(counts)[:-1], counts
        )
        self._places[slots] = offsets[:-1]
        self._n_pieces, self._n_pooled = self._n_pieces + len(slots), offsets[-1]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so executors do not need a local copy."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def get_worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """Return this Python worker's encoder, cached across tasks. Parallelism defaults to off, as a task has one core."""
    if tokenizer_json not in WORKER_CACHE:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        WORKER_CACHE.clear()
        WORKER_CACHE[tokenizer_json] = PieceEncoder(tokenizer_json)
    return WORKER_CACHE[tokenizer_json]


def _join_piece_runs(pieces: list[str], separator: str) -> list[str]:
    return [
        separator.join(pieces[i : i + _PIECES_PER_RUN]) + separator
        for i in range(0, len(pieces), _PIECES_PER_RUN)
    ]


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of end-of-word token ids. It is all false unless every byte has an end-of-word token."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix and all(symbol + suffix in vocabulary for symbol in ByteLevel.alphabet()):
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return is_word_end


def _classify_byte(byte: int, added_tokens: list[str]) -> int:
    """Return a byte's class flags. Added tokens are split off first, so no piece may start in or just before one."""
    character = chr(byte)
    starts_added_token = any(token.encode()[0] == byte for token in added_tokens)
    return (
        _SPACE * (character in string.whitespace)
        | _SOLID
        * (
            byte > 0x20
            and byte not in _UNICODE_SPACE_LEAD_BYTES
            and not starts_added_token
        )
        | _LETTER * (character in string.ascii_letters)
        | _MARK
        * (character in string.punctuation and character not in "".join(added_tokens))
    )
