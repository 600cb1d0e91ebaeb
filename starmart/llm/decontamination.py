"""Detect benchmark contamination in training text using winnowing.

Follows Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(SIGMOD 2003). In each window of words, the k-gram with the minimum hash is selected as a fingerprint.
Identical windows select the same k-gram, so joining on fingerprints finds every shared window. Each
candidate match is then extended word by word in both directions, which makes the result exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, inline, lit, pmod

from starmart.llm.batches import to_list_array, map_texts, find_run_offsets
from starmart.llm.frames import (
    ROW_KEY,
    row_key,
    staged,
    text_or_empty,
    exclude_documents,
)
from starmart.llm.words import ALPHANUMERIC_TABLE, Words
from starmart.operators.combining import union_all

# Benchmark fingerprints looked up per pass over the corpus. This limits the broadcast to 32 MB.
FINGERPRINTS_PER_PASS = 4_000_000

_ANCHORS_SCHEMA = """n_words long, anchors array<struct<fingerprint: long, length: long, position: long,
    gram: array<string>, before: array<string>, after: array<string>>>"""
_SPANS_SQL = """
    zip_with(filter(hit, (word, i) -> NOT (get(hit, i - 1) <=> word - 1)),
             filter(hit, (word, i) -> NOT (get(hit, i + 1) <=> word + 1)),
             (first, last) -> named_struct('start', first, 'end', last + 1))"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    fingerprints_per_pass: int = FINGERPRINTS_PER_PASS,
) -> DataFrame:
    """Find spans in ``docs`` that share at least ``window`` consecutive words with a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter
    than ``window`` must match in full. For each row, returns ``doc_id``, ``n_words``, ``n_hit``, the
    matched ``spans`` (zero-based word indices, end exclusive), the sorted ``item_ids`` and the ``ROW_KEY``.

    Null or empty text has no words and never matches; long texts are not truncated. Each row is matched
    on its own text, so duplicate rows get the same result and null or duplicate ids are safe. Item ids
    are deduplicated, and items with a null id still match but are omitted from ``item_ids``. Hash ties
    resolve to the leftmost k-gram. Other columns are ignored, and an empty input produces no matches.
    """
    items = benchmark.select("item_id", text_or_empty())
    id_type = items.schema["item_id"].dataType.simpleString()
    item_anchors = staged(
        map_texts(
            items,
            partial(_extract_benchmark_anchors, window=window),
            f"item_id {id_type}, {_ANCHORS_SCHEMA}",
        )
        .select("item_id", inline("anchors"))
        .selectExpr(
            "item_id",
            "fingerprint",
            "length",
            "gram",
            "before AS item_before",
            "after AS item_after",
        )
        .distinct()
    )
    texts = docs.select(col("doc_id").cast("long"), *row_key(), text_or_empty())
    scans = _scan_corpus_anchors(texts, item_anchors, fingerprints_per_pass)
    matches = _extend_matches(
        union_all(scans).select(*ROW_KEY, inline("anchors")), item_anchors
    )
    hits = matches.groupBy(*ROW_KEY).agg(
        expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(first, last))))) AS hit"
        ),
        expr("sort_array(collect_set(item_id)) AS item_ids"),
    )
    hit_summary = staged(
        hits.selectExpr(
            *ROW_KEY, "size(hit) AS n_hit", f"{_SPANS_SQL} AS spans", "item_ids"
        )
    )
    return (
        scans[0]
        .join(hit_summary, ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "nvl(n_hit, 0L) AS n_hit",
            "nvl(spans, array()) AS spans",
            "nvl(item_ids, array()) AS item_ids",
            *ROW_KEY,
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window).filter("n_hit > 0")
    )


def choose_kgram_length(window: int) -> int:
    """Choose k large enough that k-grams are rare, but small enough that winnowing discards most of them."""
    return window // 2 + 1


def winnow(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of each k-gram that has the minimum hash in some window."""
    hashes = words.window_hashes(choose_kgram_length(window), seed=window).view(
        np.int64
    )
    _, starts = words.window_starts(window)
    n_windows = max(words.bounds[-1] - window + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for step in range(1, window - choose_kgram_length(window) + 1):
        candidate_hashes = hashes[step : step + n_windows]
        np.maximum(
            min_offsets,
            (candidate_hashes < min_hashes) * np.int32(step),
            out=min_offsets,
        )
        np.minimum(min_hashes, candidate_hashes, out=min_hashes)
    kgram_starts = starts + min_offsets[starts]
    kgram_starts = kgram_starts[find_run_offsets(kgram_starts)[:-1]]
    return kgram_starts, hashes[kgram_starts]


def _scan_corpus_anchors(
    texts: DataFrame, item_anchors: DataFrame, fingerprints_per_pass: int
) -> list[DataFrame]:
    """Winnow the corpus, filtering to fingerprints present in the benchmark before any shuffle."""
    n_anchors, lengths = item_anchors.agg(count("*"), collect_set("length")).first()
    n_passes = max(math.ceil(n_anchors / fingerprints_per_pass), 1)
    schema = f"doc_id long, owner long, text_hash long, {_ANCHORS_SCHEMA}"
    scans = []
    for shard_id in range(n_passes):
        shard = (
            item_anchors.select("fingerprint")
            .filter(pmod("fingerprint", lit(n_passes)) == shard_id)
            .distinct()
        )
        shard_bc = texts.sparkSession.sparkContext.broadcast(
            np.sort(shard.toArrow()["fingerprint"].to_numpy())
        )
        extract_anchors = partial(
            _extract_document_anchors, lengths=lengths or [1], wanted=shard_bc
        )
        scans.append(staged(map_texts(texts, extract_anchors, schema)))
        shard_bc.destroy()
    return scans


def _extend_matches(doc_anchors: DataFrame, item_anchors: DataFrame) -> DataFrame:
    """Extend anchor matches to their ``first`` and ``last`` word, keeping those that span a full window."""

    def common_prefix_length_sql(left: str, right: str) -> str:
        return f"array_position(zip_with({left}, {right}, (a, b) -> nvl(a = b, false)) || array(false), false) - 1"

    return (
        doc_anchors.join(item_anchors, ["fingerprint", "length", "gram"])
        .withColumn(
            "first",
            expr(
                f"position - ({common_prefix_length_sql('reverse(before)', 'reverse(item_before)')})"
            ),
        )
        .withColumn(
            "last",
            expr(
                f"position + size(gram) - 1 + {common_prefix_length_sql('after', 'item_after')}"
            ),
        )
        .filter("last - first + 1 >= length")
    )


def _extract_benchmark_anchors(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(batch["text"], ALPHANUMERIC_TABLE, lower=True)
    item_window_lengths = np.minimum(words.counts, window)
    anchors_by_length = {}
    for length in {window, *item_window_lengths.tolist()} - {0}:
        starts, fingerprints = winnow(words, length)
        length_mask = (
            item_window_lengths[np.searchsorted(words.bounds, starts, "right") - 1]
            == length
        )
        anchors_by_length[length] = starts[length_mask], fingerprints[length_mask]
    return _with_anchors(batch, words, anchors_by_length)


def _extract_document_anchors(
    batch: pa.RecordBatch, lengths: Sequence[int], wanted: Broadcast
) -> pa.RecordBatch:
    words = Words(batch["text"], ALPHANUMERIC_TABLE, lower=True)
    benchmark_fingerprints = wanted.value
    anchors_by_length = {}
    for length in lengths:
        starts, fingerprints = winnow(words, length)
        insertion_points = np.searchsorted(benchmark_fingerprints, fingerprints)
        in_bounds = np.flatnonzero(insertion_points < len(benchmark_fingerprints))
        match_indices = in_bounds[
            benchmark_fingerprints[insertion_points[in_bounds]]
            == fingerprints[in_bounds]
        ]
        anchors_by_length[length] = starts[match_indices], fingerprints[match_indices]
    return _with_anchors(batch, words, anchors_by_length)


def _with_anchors(
    batch: pa.RecordBatch,
    words: Words,
    anchors_by_length: dict[int, tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Replace ``text`` with ``n_words`` and ``anchors``: each fingerprint plus the words that can share its window."""
    starts, fingerprints = map(np.concatenate, zip(*anchors_by_length.values()))
    lengths = np.repeat(
        list(anchors_by_length),
        [len(positions) for positions, _ in anchors_by_length.values()],
    )
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    ends = starts + choose_kgram_length(lengths)
    fields = {
        "fingerprint": fingerprints,
        "length": lengths,
        "position": starts - words.bounds[row_indices],
        "gram": words.phrases(starts, ends),
        "before": words.phrases(
            np.maximum(ends - lengths, words.bounds[row_indices]), starts
        ),
        "after": words.phrases(
            ends, np.minimum(starts + lengths, words.bounds[row_indices + 1])
        ),
    }
    order = np.argsort(row_indices, kind="stable")
    anchors = pc.take(pa.record_batch(fields).to_struct_array(), order)
    offsets = np.searchsorted(row_indices[order], np.arange(len(batch) + 1))
    batch_with_counts = batch.drop_columns("text").append_column(
        "n_words", pa.array(words.counts)
    )
    return batch_with_counts.append_column("anchors", to_list_array(offsets, anchors))
