"""Build word shingle sets for documents and select candidates for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, size, struct

from starmart.llm.batches import (
    sizes_to_offsets,
    from_utf8_buffers,
    to_list_array,
    map_texts,
)
from starmart.llm.frames import ROW_KEY, row_key, staged, total, text_or_empty
from starmart.llm.repeats import Keys, find_repeated_positions
from starmart.llm.words import Words, mix64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles reaches ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    @property
    def screened_share(self) -> float:
        """Fraction of the hash space to screen, well above the fraction of unshared shingles a match allows."""
        return min(1.0, 0.05 + 1.5 * (100 - self.percent) / 100)


def summarize_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``ROW_KEY``, ``n_shingles``, ``n_screened`` and shingle set ``digest``."""
    texts = docs.select(col("doc_id").cast("long"), *row_key(), text_or_empty())
    schema = "doc_id long, owner long, text_hash long, n_shingles long, n_screened long, digest binary"
    return staged(
        map_texts(texts, partial(_summarize_batch, similarity=similarity), schema)
    )


def find_candidate_sets(
    docs: DataFrame, summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a ``node`` id, the ``digest`` and the ``shingles`` of each distinct set that might match another.

    A set cannot match if too many of its shingles occur nowhere else. Screening only the lowest
    hashes is enough to prune most documents, so their remaining shingles are never shuffled.
    """
    texts = docs.select(*row_key(), text_or_empty())
    key_fn = partial(_extract_screened_keys, similarity=similarity)
    shared = find_repeated_positions(
        texts, key_fn, total(summaries, "n_screened"), screening=True
    )
    counts = summaries.join(
        staged(shared.select("owner", size("positions").alias("n_shared"))),
        "owner",
        "left",
    )
    candidates = counts.filter(
        f"n_shingles > 0 AND 100 * (n_screened - nvl(n_shared, 0)) <= {100 - similarity.percent} * n_shingles"
    )
    min_keys = (
        candidates.groupBy("digest")
        .agg(F.min(struct(*ROW_KEY)).alias("key"))
        .select("digest", "key.*")
    )
    deduped = (
        texts.join(min_keys, ROW_KEY)
        .select("digest", "text")
        .dropDuplicates(["digest"])
    )
    sets = map_texts(
        deduped,
        partial(_list_shingles, similarity=similarity),
        "digest binary, shingles array<long>",
    )
    return staged(sets.withColumn("node", monotonically_increasing_id()))


def compute_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with per-text offsets."""
    words = Words(texts, lower=True)
    offsets = sizes_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts - length + 1, 1), 0)
    )
    hashes = np.empty(offsets[-1], np.uint64)
    rows, starts = words.window_starts(length)
    hashes[starts + (offsets - words.bounds)[rows]] = words.window_hashes(length)[
        starts
    ]
    for count in range(1, length):
        if len(short_rows := np.flatnonzero(words.counts == count)):
            hashes[offsets[short_rows]] = Words(
                texts.take(short_rows), lower=True
            ).window_hashes(count, seed=count)[::count]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _select_screened_indices(
    hashes: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    return np.flatnonzero(
        hashes <= np.uint64(int(similarity.screened_share * 2**64) - 1)
    )


def _summarize_batch(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    hashes, offsets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    has_shingles = np.diff(offsets) > 0
    digests = np.zeros((len(batch), 2), "<u8")
    for i, values in enumerate((hashes, mix64(hashes))):
        digests[has_shingles, i] = np.add.reduceat(values, offsets[:-1][has_shingles])
    return (
        batch.drop_columns("text")
        .append_column("n_shingles", pa.array(np.diff(offsets)))
        .append_column(
            "n_screened",
            pa.array(
                np.diff(
                    np.searchsorted(
                        _select_screened_indices(hashes, similarity), offsets
                    )
                )
            ),
        )
        .append_column(
            "digest",
            from_utf8_buffers(digests, 16 * np.arange(len(batch) + 1), pa.binary()),
        )
    )


def _extract_screened_keys(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Keys:
    hashes, offsets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    screened_indices = _select_screened_indices(hashes, similarity)
    rows = np.searchsorted(offsets, screened_indices, "right") - 1
    mixed_hashes = mix64(hashes[screened_indices])
    return Keys(
        mixed_hashes,
        mixed_hashes,
        batch["owner"].to_numpy()[rows],
        screened_indices - offsets[rows],
    )


def _list_shingles(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    hashes, offsets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    return pa.record_batch(
        {
            "digest": batch["digest"],
            "shingles": to_list_array(offsets, hashes.view(np.int64)),
        }
    )
