"""Idempotent merges into stored tables that write only the affected rows or partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starmart.operators.combining import (
    bloom_prefilter,
    semi_join,
    bloom_anti_join,
    union_all,
)
from starmart.operators.history import get_latest_records
from starmart.runtime import materialize
from starmart.sources.tables import Table, TableVersion


class MergeOnReadTable(Table):
    """A merge-on-read table with one row per ``key``, for updates that touch too many partitions to rewrite.

    ``revise`` only appends the changed rows, and reads return the latest row per key. Compaction merges
    these deltas into the base data. If ``combine`` is given, it reduces each key's rows instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key, self.combine = key, combine

    def revise(self, rows: DataFrame, **marks: int) -> None:
        """Upsert ``rows``, which must be unique by key, by appending them as a delta."""
        staged_write = self.draft(rows)
        staged_write.append(
            revised_from=staged_write.base.marks.get("revised_from")
            or len(staged_write.base.folders),
            **marks,
        )

    def publish(
        self,
        base: TableVersion,
        schema: StructType,
        data_dirs: list[str],
        marks: Mapping[str, int],
    ) -> None:
        # Index of the first directory that may supersede earlier ones, or 0 if there is none.
        delta_start = min(
            {**base.marks, **marks}.get("revised_from", 0), max(len(data_dirs) - 1, 0)
        )
        super().publish(base, schema, data_dirs, {**marks, "revised_from": delta_start})

    def _rows(
        self, version: TableVersion, start_index: int, predicate: Column | None = None
    ) -> DataFrame:
        if not version.marks.get("revised_from"):
            return super()._rows(version, start_index, predicate)
        delta_start = max(version.marks["revised_from"], start_index)
        base_df = self.scan(version.folders[start_index:delta_start], self.schema)
        delta_dirs = version.folders[delta_start:]
        write_order = expr(f"find_in_set('write=' || write, '{','.join(delta_dirs)}')")
        delta_df = self._open(delta_dirs, self.schema).withColumn("write", write_order)
        delta_keys_df = delta_df.select(self.key)
        if self.combine:
            upserts_df = self.combine(
                union_all([semi_join(base_df, delta_keys_df), delta_df.drop("write")])
            )
        else:
            upserts_df = (
                get_latest_records(delta_df, [self.key], ["write"])
                if len(delta_dirs) > 1
                else delta_df
            )
        merged_df = bloom_anti_join(base_df, delta_keys_df).unionByName(
            upserts_df.select(*base_df.columns)
        )
        return merged_df if predicate is None else merged_df.filter(predicate)


def filter_new_rows(table: Table, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not yet in the partitioned table.

    ``rows`` must be unique by key. A key must always map to the same partition, because existing
    keys are read only from the partitions of the incoming rows.
    """
    incoming_df = materialize(rows)
    if not table.is_loaded():
        return incoming_df
    existing_keys_df = table.read(
        table.in_partitions(table.partitions_of(incoming_df))
    ).select(*key)
    return bloom_anti_join(
        incoming_df, bloom_prefilter(existing_keys_df, incoming_df.select(*key))
    )


def replace_rows_by_key(
    table: Table,
    partitions: Collection[str],
    keys_df: DataFrame,
    rows: DataFrame,
    **marks: int,
) -> None:
    """Replace the existing rows that match ``keys_df`` with ``rows`` in a single commit.

    This covers inserts, updates, deletes and moves between partitions. Only ``partitions`` are read
    and rewritten, so they must contain both the old and the new rows.
    """
    unchanged_df = bloom_anti_join(table.read(table.in_partitions(partitions)), keys_df)
    table.draft(
        unchanged_df.unionByName(rows.select(*unchanged_df.columns))
    ).replace_partitions(partitions, **marks)


def get_changed_partitions(table: Table, since: int) -> set[str]:
    """Return the partitions whose files differ from version ``since``, using only metadata."""
    previous_dirs = set(table.version(since).folders)
    current_dirs = set(table.version().folders)
    removed = {
        partition_dir
        for data_dir in previous_dirs - current_dirs
        for partition_dir in table.partition_folders(data_dir)
    }
    added = {
        partition_dir
        for data_dir in current_dirs - previous_dirs
        for partition_dir in table.partition_folders(data_dir)
    }
    return {partition_dir.split("/", 1)[1] for partition_dir in removed ^ added}
