"""Ingestion of CSV files into typed source tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from starmart.operators.combining import union_all
from starmart.operators.profiling import compute_column_counts
from starmart.runtime import checkpoint, run_concurrently, resolve_output_dir
from starmart.sources.csv_files import (
    get_valid_records,
    get_quarantined_records,
    read_records,
    write_records,
)
from starmart.sources.export import Sources
from starmart.sources.files import Folder
from starmart.sources.schemas import FEEDS, RAW_TABLES, SOURCE_TABLES
from starmart.sources.tables import Table

QUARANTINE_SCHEMA = "source_name string NOT NULL, file_path string, record_text string, reason string NOT NULL"


def get_quarantine_table(spark: SparkSession, target_dir: str) -> Table:
    """Return the table of records quarantined during ingestion into ``target_dir``."""
    return Table(spark, f"{target_dir}/quarantine", QUARANTINE_SCHEMA)


def ingest_csv_files(
    spark: SparkSession,
    paths: Mapping[str, str | None],
    target_dir: str,
    multi_line: Collection[str] = ("raw_order_reviews",),
    line_end: str = "\n",
) -> Sources:
    """Read CSV files into typed tables and a quarantine. Raw tables are overwritten; update feeds are appended.

    ``paths`` maps each table to its file or directory, or to ``None`` for a raw table with no rows.
    Only the tables in ``multi_line`` may have line breaks inside quoted fields.
    """

    def ingest_table(name: str, path: str | None) -> list[DataFrame]:
        table = Table(spark, f"{target_dir}/{name}", SOURCE_TABLES[name].ddl)
        if path is None:
            table.truncate()
            return []
        records = checkpoint(
            read_records(
                spark.read, path, SOURCE_TABLES[name], name in multi_line, line_end
            )
        )
        (table.append if name in FEEDS else table.replace)(get_valid_records(records))
        return [get_quarantined_records(records).withColumn("source_name", lit(name))]

    bad_records = run_concurrently(
        spark, *(partial(ingest_table, name, path) for name, path in paths.items())
    )
    quarantine = get_quarantine_table(spark, target_dir)
    retained_records = quarantine.read(
        ~col("source_name").isin(list(paths.keys() - FEEDS))
    )
    quarantine.replace(
        union_all([retained_records, *(df for dfs in bad_records for df in dfs)])
    )
    return Sources(spark, target_dir)


def build_ingestion_report(
    sources: Sources, source_names: Collection[str] = tuple(RAW_TABLES)
) -> DataFrame:
    """Report loaded, quarantined, null and distinct counts for each column of every source that had records."""
    quarantine = get_quarantine_table(sources.spark, sources.folder.path).read()
    quarantine_counts = quarantine.groupBy("source_name").agg(
        count("*").alias("quarantined_records")
    )
    column_counts = union_all(
        compute_column_counts(sources[name]).withColumn("source_name", lit(name))
        for name in source_names
    )
    return (
        # Safe to broadcast: one row per source.
        column_counts.join(broadcast(quarantine_counts), "source_name", "left")
        .selectExpr(
            "source_name",
            "column_name",
            "row_count AS loaded_records",
            "nvl(quarantined_records, 0) AS quarantined_records",
            "null_count AS null_values",
            "distinct_count AS distinct_values",
        )
        .filter("loaded_records + quarantined_records > 0")
    )


def find_csv_paths(spark: SparkSession, drop_dir: str) -> dict[str, str]:
    """Map each raw table in a drop to its path: ``<name>.csv``, ``<name>/`` or ``source_name=<name>/``."""
    drop_folder = Folder(spark, drop_dir)
    entries = {
        entry.removesuffix(".csv").removeprefix("source_name="): entry
        for entry in drop_folder.matching("*")
    }
    return {
        name: f"{drop_folder.path}/{entries[name]}"
        for name in RAW_TABLES
        if name in entries
    }


def write_csv_drop(
    landing_records: DataFrame, source_names: Collection[str], in_order: bool = False
) -> tuple[str, list[str]]:
    """Write the landed records of the given sources as a CSV file drop, sorted by record id if ``in_order``.

    Returns the drop directory and the sources with multiline records. All others can be read line by line.
    """
    spark = landing_records.sparkSession
    records = landing_records.filter(col("source_name").isin(*source_names))
    multi_line_sources = (
        records.filter(col("record_text").rlike("[\r\n]"))
        .select("source_name")
        .distinct()
    )
    output_df = records.orderBy("source_name", "record_id") if in_order else records
    drop_dir = resolve_output_dir(spark)
    multi_line_rows, _ = run_concurrently(
        spark,
        multi_line_sources.collect,
        lambda: write_records(output_df, drop_dir, "source_name"),
    )
    return drop_dir, [name for (name,) in multi_line_rows]


def _ingest_landing_records(
    spark: SparkSession, source_dir: str, source_names: Collection[str], target_dir: str
) -> Sources:
    drop_dir, multi_line = write_csv_drop(
        Sources(spark, source_dir).landing_records, source_names
    )
    return ingest_csv_files(
        spark,
        dict.fromkeys(source_names) | find_csv_paths(spark, drop_dir),
        target_dir,
        multi_line,
    )


def ingest_source_csv(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest the landed CSV records of all nine sources and return a per-column ingestion report."""
    return build_ingestion_report(
        _ingest_landing_records(
            spark, source_dir, RAW_TABLES, resolve_output_dir(spark, target_dir)
        )
    )


def ingest_review_csv(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest the landed review records, preserving their comments verbatim."""
    return _ingest_landing_records(
        spark, source_dir, ["raw_order_reviews"], resolve_output_dir(spark, target_dir)
    ).reviews
