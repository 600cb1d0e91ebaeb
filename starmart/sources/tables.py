"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a folder it is reading, and a failed write must not corrupt a table. So
every write is staged in a new folder, where it can be validated before it is committed.
A commit adds one small manifest file that lists the table's current folders::

    fact_orders/write=3f9c.../year=2023/month=4/part-....parquet
    fact_orders/_versions/0000000002.json

Files are never deleted or modified in place. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import find_in_set, lit, month, when, year
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starmart.functions.dates import in_calendar
from starmart.operators.combining import create_empty_df
from starmart.runtime import PARQUET_OPTIONS
from starmart.sources.files import Folder

# Maps each integer partition column to the expression that computes it.
Partitioning = Mapping[str, Column]

# The partition that ``partition_by_month`` uses for null or out-of-calendar dates.
UNDATED_PARTITION = "year=0/month=0"

# Small writes are compacted when an append leaves a table with more writes than this.
MAX_WRITES = 16


def partition_by_month(timestamp_col: str) -> Partitioning:
    """Partition by year and month. Null or out-of-calendar dates go to year 0, month 0."""
    has_valid_date = in_calendar(timestamp_col)
    return {
        "year": when(has_valid_date, year(timestamp_col)).otherwise(0),
        "month": when(has_valid_date, month(timestamp_col)).otherwise(0),
    }


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one committed table version."""

    number: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table.

    With a declared ``schema`` (a DDL string), writes are cast to it and fail on a null in a
    ``NOT NULL`` column. Otherwise the table uses the schema of the written DataFrame.

    Writes can include high-water *marks*: named counters, such as the last surrogate key or run
    number, that are committed atomically with the rows. A restarted job reads them to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if schema else None
        self.partitioning = dict(partitioning or {})
        self._latest = TableVersion()

    def version(self, number: int | None = None) -> TableVersion:
        """Return a committed version, defaulting to the latest."""
        if number is not None:
            return (
                TableVersion(**json.loads(self.folder.read(_version_file(number))))
                if number
                else TableVersion()
            )
        # Version numbers are contiguous, so exponential search finds the latest without a directory listing.
        number, step = self._latest.number, 1
        while self.folder.has(_version_file(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self.folder.has(_version_file(number + step))
        if number > self._latest.number:
            self._latest = self.version(number)
        return self._latest

    def is_loaded(self) -> bool:
        """Return whether the latest version contains any writes."""
        return bool(self.version().folders)

    def mark(self, name: str, default: int = 0) -> int:
        """Return the last committed value of a high-water mark."""
        return self.version().marks.get(name, default)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read a snapshot of the table; later commits do not affect the result.

        ``where`` may reference the partition columns, which are excluded from the result.
        """
        return self._rows(self.version(), 0, where)

    def _rows(
        self, version: TableVersion, start_index: int, where: Column | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema) if version.schema else self.schema
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}.")
        if version.marks.get("revised_from"):
            raise ValueError(
                f"{self.folder.path} holds superseded rows; open it as a RevisedTable."
            )
        return self.scan(version.folders[start_index:], schema, where)

    def read_change(self, number: int) -> DataFrame:
        """Read only the rows written by the given version."""
        version = self.version(number)
        return self.scan(version.folders[-1:], StructType.fromJson(version.schema))

    def scan(
        self, folders: Collection[str], schema: StructType, where: Column | None = None
    ) -> DataFrame:
        """Read the given table folders, whether staged or committed."""
        if not folders:
            return create_empty_df(self.spark, schema)
        df = self._open(folders, schema)
        return (df if where is None else df.filter(where)).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def _open(self, folders: Collection[str], schema: StructType) -> DataFrame:
        partition_fields = [
            StructField("write", StringType()),
            *(StructField(name, IntegerType()) for name in self.partitioning),
        ]
        reader = self.spark.read.schema(
            StructType(schema.fields + partition_fields)
        ).option("basePath", self.folder.path)
        return reader.parquet(*(f"{self.folder.path}/{name}" for name in folders))

    def _partition_name(self) -> Column:
        segment_exprs = ", ".join(
            f"concat('{name}=', {name})" for name in self.partitioning
        )
        return F.expr(f"concat_ws('/', {segment_exprs})")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition names of ``rows``. The calendar's months bound the result size."""
        partitions_df = rows.select(
            *(expr.alias(name) for name, expr in self.partitioning.items())
        ).distinct()
        return [
            name for (name,) in partitions_df.select(self._partition_name()).collect()
        ]

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Build a predicate for ``read`` that prunes the scan to the given partitions."""
        return find_in_set(self._partition_name(), lit(",".join(partitions))) > 0

    def partition_folders(self, folder: str) -> list[str]:
        """Expand a folder listed in a manifest into its partition folders."""
        return (
            [folder]
            if "/" in folder
            else self.folder.matching(folder + "/*=*" * len(self.partitioning))
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        base_version = self.version()
        if base_version.number == 0:
            self.publish(base_version, self.schema, [], {})

    def draft(self, rows: DataFrame, clustered: bool = False) -> PendingWrite:
        """Stage ``rows`` in a new folder that is not yet visible to readers.

        Unless they are already ``clustered`` by partition, the rows are rebalanced first. This
        splits large partitions across tasks and avoids fragmenting small ones into many files.
        """
        base_version = self.version()
        if base_version.folders and base_version.partition_by != list(
            self.partitioning
        ):
            raise ValueError(
                f"To write to {self.folder.path}, open it with its partitioning by {base_version.partition_by}."
            )
        if self.schema:
            rows = rows.selectExpr(*map(_build_cast_expr, self.schema))
        pending_write = PendingWrite(
            self, base_version, f"write={uuid.uuid4().hex}", self.schema or rows.schema
        )
        if self.partitioning:
            rows = rows.withColumns(self.partitioning)
            if not clustered:
                rows = rows.hint("rebalance", *self.partitioning)
        writer = rows.write.options(**PARQUET_OPTIONS).partitionBy(*self.partitioning)
        writer.parquet(f"{self.folder.path}/{pending_write.name}")
        return pending_write

    def append(self, rows: DataFrame, **marks: int) -> Table:
        """Append rows without modifying existing files."""
        self.draft(rows).append(**marks)
        return self

    def replace(self, rows: DataFrame, **marks: int) -> Table:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.draft(rows).replace(**marks)
        return self

    def truncate(self) -> None:
        """Commit an empty version with the declared schema and reset all marks to 0."""
        base_version = self.version()
        self.publish(
            base_version, self.schema, [], dict.fromkeys(base_version.marks, 0)
        )

    def compact(self, start_index: int = 0) -> Table:
        """Compact the folders from ``start_index`` onward (all by default) into a single write."""
        base_version = self.version()
        df = self._rows(base_version, start_index)
        pending_write = self.draft(df if self.partitioning else df.hint("rebalance"))
        self.publish(
            base_version,
            pending_write.schema,
            [*base_version.folders[:start_index], pending_write.name],
            {},
        )
        return self

    def merge_small_writes(self) -> None:
        """Above ``MAX_WRITES``, compact from the first write that is no larger than all later ones combined.

        Each rewrite then at least doubles the size of a row's write, which limits write amplification.
        """
        writes = [
            list(folders)
            for _, folders in groupby(
                self.version().folders, lambda name: name.split("/")[0]
            )
        ]
        if len(writes) > MAX_WRITES:
            sizes = [sum(map(self.folder.size, folders)) for folders in writes]
            start = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            self.compact(sum(map(len, writes[:start])))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted write folders for an external retention process to delete."""
        referenced = {name.split("/")[0] for name in self.version().folders}
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.matching("write=*")
            if name not in referenced
        ]

    def publish(
        self,
        base_version: TableVersion,
        schema: StructType,
        folders: list[str],
        marks: Mapping[str, int],
    ) -> None:
        """Commit the version after ``base_version``; fail if a concurrent writer has already committed it."""
        marks = {**base_version.marks, **marks}
        version = TableVersion(
            base_version.number + 1,
            schema.jsonValue(),
            list(self.partitioning),
            folders,
            marks,
        )
        self.folder.create(_version_file(version.number), json.dumps(asdict(version)))


@dataclass(frozen=True)
class PendingWrite:
    """A staged write that has not been committed to its table."""

    table: Table
    base: TableVersion
    name: str
    schema: StructType

    @cached_property
    def rows(self) -> DataFrame:
        """The staged rows, read back from storage."""
        return self.table.scan([self.name], self.schema)

    def append(self, **marks: int) -> None:
        """Commit the staged rows as an append."""
        self._publish(self.base.folders, marks)
        self.table.merge_small_writes()

    def replace(self, **marks: int) -> None:
        """Commit the staged rows as a full overwrite."""
        self._publish([], marks)

    def replace_partitions(self, partitions: Collection[str], **marks: int) -> None:
        """Overwrite the given partitions with the staged rows; all other partitions keep their files."""
        retained_folders = []
        for folder in self.base.folders:
            partition_paths = self.table.partition_folders(folder)
            remaining = [
                path
                for path in partition_paths
                if path.split("/", 1)[1] not in partitions
            ]
            retained_folders += (
                [folder]
                if partition_paths and remaining == partition_paths
                else remaining
            )
        self._publish(retained_folders, marks)

    def _publish(self, retained_folders: list[str], marks: Mapping[str, int]) -> None:
        self.table.publish(
            self.base, self.schema, [*retained_folders, self.name], marks
        )


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _build_cast_expr(column: StructField) -> str:
    expr = f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
    if not column.nullable:
        expr = (
            f"coalesce({expr}, raise_error('Column {column.name} must not be null.'))"
        )
    return f"{expr} AS `{column.name}`"
