"""Integrity constraint checks. Parquet does not enforce constraints, so each check queries for violations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from starmart.functions.labels import key_text
from starmart.operators.combining import union_all


class DataQualityError(Exception):
    """Raised when data fails a quality check required for publishing."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if there are any violations."""
    # Sorting makes this a single job. Otherwise, take() would scan an empty result in successively larger jobs.
    examples = violations.orderBy(*violations.columns).take(3)
    if examples:
        raise DataQualityError(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


def _key_violation_sql(key_cols: Sequence[str]) -> str:
    return " OR ".join(["row_count > 1", *(f"{name} IS NULL" for name in key_cols)])


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the null or duplicate values of a single or composite key, with their row counts."""
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    return key_counts.filter(_key_violation_sql(key_cols)).select(
        key_text(key_cols).alias("key_text"), "row_count"
    )


def explain_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Like ``find_key_violations``, but add ``distinct_rows`` to distinguish exact duplicates from conflicting rows."""
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    key_counts = distinct_df.groupBy(*key_cols).agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter(_key_violation_sql(key_cols)).select(
        key_text(key_cols).alias("key_text"), "row_count", "distinct_rows"
    )


def require_unique(df: DataFrame, *keys: Sequence[str]) -> None:
    """Raise ``DataQualityError`` unless every key is unique and non-null."""
    violations = union_all(
        find_key_violations(df, key).withColumn("key", lit(", ".join(key)))
        for key in keys
    )
    require_no_violations(violations, "Keys are null or repeated")


def find_missing_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_col: str
) -> DataFrame:
    """Return the non-null ``foreign_key`` values missing from the parent, with their counts in ``child_rows``.

    Both sides are reduced to one row per value before the join, so either may be skewed.
    """
    key_counts = (
        child_df.filter(isnotnull(foreign_key))
        .groupBy(foreign_key)
        .agg(count("*").alias("child_rows"))
    )
    return key_counts.join(
        parent_df.select(col(parent_col).alias(foreign_key)).distinct(),
        foreign_key,
        "left_anti",
    )


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null ``foreign_key`` has no match in the parent's unique key."""
    return child_df.filter(isnotnull(foreign_key)).join(
        parent_df.select(col(parent_key).alias(foreign_key)), foreign_key, "left_anti"
    )


class ColumnRule(NamedTuple):
    """A validation rule for one column; ``failure`` is the SQL predicate that matches invalid rows."""

    column: str
    name: str
    failure: str


def not_null(column: str) -> ColumnRule:
    """Build a rule that rejects null values."""
    return ColumnRule(column, "not_null", f"{column} IS NULL")


def max_length(column: str, max_chars: int) -> ColumnRule:
    """Build a rule that rejects strings longer than ``max_chars`` characters."""
    return ColumnRule(column, "max_length", f"char_length({column}) > {max_chars}")


def tinyint_range(column: str) -> ColumnRule:
    """Build a rule that rejects values outside the unsigned byte range (0 to 255)."""
    return ColumnRule(column, "tinyint_range", f"{column} NOT BETWEEN 0 AND 255")


def count_rule_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Count the rows that violate each rule in a single pass."""
    results_sql = ", ".join(
        f"struct('{rule.column}', '{rule.name}', count(*), count_if({rule.failure}))"
        for rule in rules
    )
    return df.selectExpr(
        f"inline(array({results_sql})) AS (column_name, rule_name, rows_checked, violations)"
    )
