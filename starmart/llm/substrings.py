"""Substring deduplication: find repeated passages by doubling the window length, and remove them.

A window of words can only repeat if both its halves do, so only the first, shortest level scans
the whole corpus. Each later level doubles the length and compares only the windows whose halves
both repeat, in the documents that contain them, until no candidates remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
)

from starmart.llm.batches import to_list_array, map_texts
from starmart.llm.frames import ROW_KEY, row_key, staged, total, text_or_empty
from starmart.llm.repeats import Keys, find_repeated_positions
from starmart.llm.words import Words

# Shorter windows repeat by chance so often that they would prune few candidates.
MIN_LEVEL_WORDS = 8
_BYTES_PER_WORD = 6
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"


class RepeatLevel(NamedTuple):
    """A window length and its repeats: each text's ``ROW_KEY`` and the start ``positions`` of repeated windows."""

    length: int
    repeats: DataFrame


def iter_doubling_levels(docs: DataFrame, window: int) -> Iterator[RepeatLevel]:
    """Yield the repeated windows of ``window`` words, then double the length until no candidates remain.

    Levels are computed lazily. Levels shorter than ``window`` are only used to prune candidates.
    """
    length, *next_lengths = _doubling_window_lengths(window)
    owner, text_hash = row_key()
    texts = docs.select(owner, text_hash, text_or_empty()).withColumn(
        "slot", col("owner")
    )
    n_candidates = total(texts, octet_length("text")) // _BYTES_PER_WORD + 1
    while n_candidates:
        screening = bool(next_lengths)
        key_fn = partial(_compute_window_keys, length=length, screening=screening)
        repeats = staged(
            find_repeated_positions(
                texts.drop(*ROW_KEY), key_fn, n_candidates, screening
            )
        )
        repeats = repeats.withColumnRenamed("owner", "slot")
        if not screening:
            yield RepeatLevel(
                length,
                texts.join(repeats, "slot")
                .select(*ROW_KEY, "positions")
                .dropDuplicates(ROW_KEY),
            )
        next_length = next_lengths.pop(0) if next_lengths else 2 * length
        next_starts = expr(
            f"array_intersect(positions, transform(positions, start -> start - {next_length - length}))"
        )
        candidates = staged(repeats.select("slot", next_starts.alias("starts"))).filter(
            "size(starts) > 0"
        )
        # From here on, ``slot`` is unique per row, even for rows with duplicate ids.
        next_texts = (
            texts.drop("starts")
            .join(candidates, "slot")
            .withColumn("slot", monotonically_increasing_id())
        )
        texts = staged(next_texts)
        n_candidates = total(candidates, size("starts"))
        length = next_length


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including repeats
    within one document. Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (zero-based word indices, end exclusive), and the remaining words joined by single spaces as ``text``.

    A null or empty text has no words, and no words are removed from a text shorter than the window. Texts
    are never truncated. Each row counts as an occurrence, so duplicate rows match each other; rows with a
    null or duplicate id are evaluated on their own text. Other columns are ignored, and empty input
    produces an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty(), *row_key())
    # A longer repeat consists of repeats of this length, so later levels would remove nothing more.
    level = next(iter_doubling_levels(docs, window), None)
    if level:
        with_positions = texts.join(staged(level.repeats), ROW_KEY, "left")
    else:
        with_positions = texts.withColumn("positions", lit(None).cast("array<int>"))
    return map_texts(
        with_positions.drop(*ROW_KEY),
        partial(_remove_spans, window=window),
        _CLEANED_SCHEMA,
    )


def _doubling_window_lengths(window: int) -> list[int]:
    """Return at least two lengths, each double the previous or one less than double, e.g. 9, 18, 35 for 35."""
    lengths = [(window + 1) // 2, window]
    while (half := (lengths[0] + 1) // 2) >= MIN_LEVEL_WORDS:
        lengths.insert(0, half)
    return lengths


def _window_starts_at(
    words: Words, positions: pa.ListArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``Words.window_starts``, but restricted to windows that start at the given positions."""
    rows = np.repeat(
        np.arange(len(positions)),
        pc.list_value_length(positions).fill_null(0).to_numpy(),
    )
    flat_positions = pc.list_flatten(positions).to_numpy()
    in_bounds = flat_positions + length <= words.counts[rows]
    return rows[in_bounds], words.bounds[rows[in_bounds]] + flat_positions[in_bounds]


def _compute_window_keys(batch: pa.RecordBatch, length: int, screening: bool) -> Keys:
    words = Words(batch["text"])
    is_first_level = "starts" not in batch.schema.names
    rows, starts = (
        words.window_starts(length)
        if is_first_level
        else _window_starts_at(words, batch["starts"], length)
    )
    routing_hashes = words.window_hashes(length)[starts]
    check_hashes = (
        routing_hashes if screening else words.window_hashes(length, seed=1)[starts]
    )
    return Keys(
        routing_hashes,
        check_hashes,
        batch["slot"].to_numpy()[rows],
        starts - words.bounds[rows],
    )


def _remove_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(batch["text"])
    rows, starts = _window_starts_at(words, batch["positions"], window)
    is_span_start = np.ones(len(starts) + 1, bool)
    is_span_start[1:-1] = (np.diff(starts) > window) | (np.diff(rows) > 0)
    rows, starts, ends = (
        rows[is_span_start[:-1]],
        starts[is_span_start[:-1]],
        starts[is_span_start[1:]] + window,
    )
    depth_deltas = np.zeros(words.bounds[-1] + 1, np.int8)
    depth_deltas[starts] += 1
    depth_deltas[ends] -= 1
    retained_indices = np.flatnonzero(np.cumsum(depth_deltas[:-1], dtype=np.int8) == 0)
    retained_offsets = np.searchsorted(retained_indices, words.bounds)
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(retained_offsets),
            "spans": to_list_array(
                np.searchsorted(rows, np.arange(len(batch) + 1)), spans
            ),
            "text": pc.binary_join(
                to_list_array(retained_offsets, words.spelled(retained_indices)), " "
            ),
        }
    )
