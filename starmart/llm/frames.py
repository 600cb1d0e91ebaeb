"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from starmart.runtime import NO_SUCCESS_FILE, materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["owner", "text_hash"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's defaults suit narrow rows. With full documents they use hundreds of megabytes off-heap per executor:
# several copies of each Arrow batch, plus a copy of a whole column chunk in every read-ahead thread.
_BUFFER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1500k",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def limit_buffer_sizes(spark: SparkSession) -> None:
    """Configure small buffers for text workloads without overriding existing session settings."""
    for name, value in _BUFFER_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def text_or_empty(text_col: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, keeping the column name."""
    return coalesce(col(text_col), lit("")).alias(text_col)


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns, which are never null and distinguish different texts with the same id."""
    text_hash = xxhash64(text_or_empty())
    return [
        coalesce(col("doc_id").cast("long"), text_hash).alias("owner"),
        text_hash.alias("text_hash"),
    ]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add the ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``ROW_KEY``, preserving all document columns."""
    return (
        wrap_with_row_key(docs)
        .join(staged(excluded.select(*ROW_KEY).distinct()), ROW_KEY, "left_anti")
        .select("row.*")
    )


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back.

    The staged data survives executor loss, so Spark is configured to delete its shuffle files immediately
    instead of waiting for garbage collection. A job then needs disk space for only one step at a time.
    """
    limit_buffer_sizes(df.sparkSession)
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, NO_SUCCESS_FILE)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0
