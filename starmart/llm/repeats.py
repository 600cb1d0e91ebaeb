"""Find duplicate hashes across a corpus with one hash per word.

Shuffling one row per hash would move several times the size of the text. Instead, hashes are packed
into one array per input batch and hash bucket, and each task sorts one bucket at a time. Hashes are
deduplicated within each batch before the shuffle, so even a passage shared by a third of all
documents does not skew its buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.batches import to_list_array, map_batches, map_texts, find_run_offsets
from starmart.llm.words import mix64

KEYS_PER_BUCKET = 1_000_000
# Maximum number of shuffle destinations per input batch, to avoid producing many small arrays.
FAN_OUT = 8192


class Keys(NamedTuple):
    """Key occurrences. ``route`` determines a key's bucket, and ``check`` is its fingerprint within that bucket."""

    route: np.ndarray
    check: np.ndarray
    owner: np.ndarray
    position: np.ndarray


def find_repeated_positions(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Keys],
    expected_keys: int,
    screening: bool,
) -> DataFrame:
    """Return each ``owner`` with the sorted ``positions`` of its keys that occur more than once in the corpus.

    There are no false negatives. The false positive rate is about 1 in 2**44, regardless of corpus
    size. With ``screening``, only half of each fingerprint is shuffled and the rate is 1 in 4,000.
    A retried task must see its rows in the same order, as it does when ``texts`` is read from files.
    """
    n_buckets = max(
        math.ceil(expected_keys / KEYS_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    partitioner = _BucketPartitioner(
        n_buckets, math.ceil(n_buckets / FAN_OUT), np.int32 if screening else np.int64
    )
    position_schema = (
        "bucket int, target array<int>, owner array<long>, position array<int>"
    )
    check_field = f"check array<{'int' if screening else 'long'}>"
    bucketed_keys = map_texts(
        texts,
        lambda batch: partitioner.send(extract_keys(batch)),
        f"{position_schema}, {check_field}",
    )
    duplicates = map_batches(
        partitioner.exchange(bucketed_keys), partitioner.compare, position_schema
    )
    return map_batches(
        partitioner.exchange(duplicates),
        _group_by_owner,
        "owner long, positions array<int>",
    )


@dataclass(frozen=True)
class _BucketPartitioner:
    """Partitions values into ``buckets``. Above ``FAN_OUT``, values first go to groups of ``stride`` buckets."""

    buckets: int
    stride: int
    check_type: type

    def send(self, keys: Keys) -> pa.RecordBatch:
        """Bucket the distinct keys. Positions of duplicates within the batch are included with a null ``check``."""
        is_duplicate, is_distinct = _find_duplicates(keys.check)
        owner = keys.owner
        position = keys.position.astype(np.int32)
        check = keys.check.astype(self.check_type)
        candidates = self._deal(
            keys.route[is_distinct],
            owner=owner[is_distinct],
            position=position[is_distinct],
            check=check[is_distinct],
        )
        local_duplicates = self._deal_by_owner(
            owner[is_duplicate], position[is_duplicate]
        )
        return pa.concat_batches(
            [candidates, _with_null_checks(local_duplicates, like=candidates)]
        )

    def exchange(self, rows: DataFrame) -> DataFrame:
        """Shuffle rows so that each bucket is contiguous within a single partition."""
        if self.stride > 1:
            rows = map_batches(
                rows.hint("rebalance", "bucket"),
                _split_bucket_groups,
                rows.drop("target").schema.toDDL(),
            )
        n_partitions = min(
            self.buckets,
            max(
                FAN_OUT, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            ),
        )
        partitioned = rows.drop("target").repartitionById(n_partitions, "bucket")
        return (
            partitioned
            if n_partitions == self.buckets
            else partitioned.sortWithinPartitions("bucket")
        )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the duplicate keys in each bucket and re-bucket their positions by owner."""
        for bucket in _iter_buckets(batches):
            candidates = [batch.filter(batch["check"].is_valid()) for batch in bucket]
            is_duplicate, _ = _find_duplicates(_flatten_column(candidates, "check"))
            yield self._deal_by_owner(
                _flatten_column(candidates, "owner")[is_duplicate],
                _flatten_column(candidates, "position")[is_duplicate],
            )
            local_duplicates = [
                batch.filter(batch["check"].is_null()) for batch in bucket
            ]
            yield self._deal_by_owner(
                _flatten_column(local_duplicates, "owner"),
                _flatten_column(local_duplicates, "position"),
            )

    def _deal_by_owner(self, owner: np.ndarray, position: np.ndarray) -> pa.RecordBatch:
        return self._deal(mix64(owner.view(np.uint64)), owner=owner, position=position)

    def _deal(
        self, partition_hash: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        bucket = (((partition_hash >> 32) * self.buckets) >> 32).astype(np.int32)
        if self.stride > 1:
            return _pack_buckets(bucket // self.stride, target=bucket, **columns)
        packed = _pack_buckets(bucket, **columns)
        return packed.add_column(
            1, "target", pa.nulls(len(packed), pa.list_(pa.int32()))
        )


def _split_bucket_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the values of each bucket group into their target buckets."""

    def repack(rows: pa.RecordBatch) -> pa.RecordBatch:
        return _pack_buckets(
            _flatten_column([rows], "target"),
            **{name: _flatten_column([rows], name) for name in rows.schema.names[2:]},
        )

    for batch in batches:
        if "check" in batch.schema.names:
            yield repack(batch.filter(batch["check"].is_valid()))
            yield _with_null_checks(
                repack(batch.filter(batch["check"].is_null()).drop_columns("check")),
                like=batch,
            )
        else:
            yield repack(batch)


def _group_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket in _iter_buckets(batches):
        owners, owner_index = np.unique(
            _flatten_column(bucket, "owner"), return_inverse=True
        )
        packed = np.sort(owner_index << 32 | _flatten_column(bucket, "position"))
        packed = packed[find_run_offsets(packed)[:-1]]
        yield pa.record_batch(
            {
                "owner": owners,
                "positions": to_list_array(
                    find_run_offsets(packed >> 32), packed.astype(np.int32)
                ),
            }
        )


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch["bucket"].to_numpy()))
    )
    return (
        list(bucket)
        for _, bucket in groupby(runs, lambda run: run["bucket"][0].as_py())
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: all occurrences of duplicated values, and one occurrence of each distinct value."""
    order = np.argsort(values)
    sorted_values = values[order]
    match_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[match_indices + 1]] = True
    is_distinct = ~is_duplicate
    is_duplicate[order[match_indices]] = True
    return is_duplicate, is_distinct


def _pack_buckets(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of arrays per bucket, preserving input order because it compresses well."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket = bucket[order]
    offsets = find_run_offsets(bucket)
    arrays = {
        name: to_list_array(offsets, values[order]) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[offsets[:-1]], **arrays})


def _with_null_checks(batch: pa.RecordBatch, like: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("check", pa.nulls(len(batch), like["check"].type))


def _flatten_column(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate(
        [pc.list_flatten(batch[name]).to_numpy() for batch in batches]
    )
