"""Incremental, file-based ingestion of source tables, so that recurring loads read only new data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from datetime import datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from starmart.functions.dates import in_time_range
from starmart.operators.combining import union_all
from starmart.operators.history import get_latest_records
from starmart.sources.export import Sources
from starmart.sources.schemas import SOURCE_TABLES, ARRIVAL_TIME_COLUMNS
from starmart.sources.tables import Table

FILE_LEDGER_SCHEMA = """consumer string, source_name string, path string, length bigint, modified_ms bigint,
    taken_before timestamp_ntz"""

# New rows by source table name. Tables with nothing to process are omitted.
SourceBatch = dict[str, DataFrame]

# Snapshot tables. If a key appears in several new files, the row from the latest file is used.
_EXTRACT_TABLES = (
    "raw_customers",
    "raw_sellers",
    "raw_products",
    "raw_category_translation",
)
_FILE_KEY = ["source_name", "path", "length", "modified_ms"]


class IncrementalFileReader:
    """Reads the rows of the given source tables that a ``consumer`` has not yet processed.

    The ``ledger`` tracks each file's size and modification time, so a rewritten file counts as new.
    With a ``cutoff``, rows that arrive later are deferred and the ledger stores a watermark per
    file. No value in the data can therefore cause another row to be skipped.

    DataFrame overrides in ``sources`` are passed through unchanged. Delivery is at least once: the
    same files are returned until ``commit`` is called, so consumers must be idempotent.
    """

    def __init__(
        self,
        ledger: Table,
        consumer: str,
        sources: Sources,
        table_names: Collection[str],
        cutoff: datetime | None = None,
    ) -> None:
        self.ledger = ledger
        self.consumer = consumer
        self.sources = sources
        self.names = table_names
        self.cutoff = cutoff
        self._due = self._due_files()

    @cached_property
    def delivery(self) -> SourceBatch:
        """The batch of unprocessed rows, keyed by table name."""
        paths_by_table = defaultdict(lambda: defaultdict(list))
        for file in self._due:
            paths_by_table[file.source_name][file.since].append(file.path)
        batch = {
            name: self._read(name, paths_by_watermark)
            for name, paths_by_watermark in paths_by_table.items()
        }
        for name in self.sources.given.keys() & set(self.names):
            if not self.sources[name].isEmpty():
                batch[name] = self.sources[name]
        return batch

    def commit(self) -> None:
        """Mark the pending files as processed. Call this only after their rows have been written."""
        if self._due:
            arrow_table = pa.Table.from_pylist(
                [{**file.asDict(), "consumer": self.consumer} for file in self._due]
            )
            entries_df = self.sources.spark.createDataFrame(
                arrow_table.select(self.ledger.schema.names), self.ledger.schema
            )
            self.ledger.append(entries_df.coalesce(1))

    def _due_files(self) -> list[Row]:
        """Compare the file listing with the ledger in Spark and collect only the pending files to the driver."""
        reader = self.sources.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        cutoff_by_table = dict.fromkeys(ARRIVAL_TIME_COLUMNS, self.cutoff)
        listing_dfs = [
            reader.load(paths).selectExpr(
                f"'{name}' AS source_name",
                "path",
                "length",
                "unix_millis(modificationTime) AS modified_ms",
                f"TIMESTAMP_NTZ '{cutoff_by_table.get(name) or datetime.max}' AS taken_before",
            )
            for name in self.names
            if name not in self.sources.given and (paths := self.sources.paths(name))
        ]
        if not listing_dfs:
            return []
        processed_df = self.ledger.read(
            col("consumer") == self.consumer
        ).withColumnRenamed("taken_before", "since")
        files_df = (
            union_all([*listing_dfs, processed_df])
            .groupBy(*_FILE_KEY)
            .agg(
                F.max("taken_before").alias("taken_before"),
                F.max("since").alias("since"),
            )
        )
        return files_df.filter(
            "taken_before IS NOT NULL AND (since IS NULL OR since < taken_before)"
        ).collect()

    def _read(
        self, name: str, paths_by_watermark: dict[datetime | None, list[str]]
    ) -> DataFrame:
        table = SOURCE_TABLES[name]
        reader = self.sources.spark.read.schema(table.ddl).option(
            "basePath", self.sources.folder.path
        )
        columns = [*table.columns, "_metadata.file_modification_time"]
        df = union_all(
            self._visible(name, reader.parquet(*paths).selectExpr(*columns), watermark)
            for watermark, paths in paths_by_watermark.items()
        )
        if name in _EXTRACT_TABLES and len(paths_by_watermark[None]) > 1:
            df = get_latest_records(df, table.key, ["file_modification_time"])
        return df.selectExpr(*table.columns)

    def _visible(
        self, name: str, df: DataFrame, watermark: datetime | None
    ) -> DataFrame:
        """Keep rows between ``watermark`` and the cutoff. Null arrival times are deferred to a run with no cutoff."""
        if name not in ARRIVAL_TIME_COLUMNS:
            return df
        is_in_range = in_time_range(ARRIVAL_TIME_COLUMNS[name], watermark, self.cutoff)
        return df.filter(
            is_in_range
            if self.cutoff
            else is_in_range | isnull(ARRIVAL_TIME_COLUMNS[name])
        )
