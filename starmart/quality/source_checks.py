"""Profiling and constraint checks for the raw tables before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import constraints
from starmart.operators.combining import union_all
from starmart.operators.profiling import profile_columns
from starmart.sources.export import Sources
from starmart.sources.schemas import FOREIGN_KEYS, RAW_TABLES

# The warehouse's column constraints: NOT NULL, TINYINT range and maximum string length.
REQUIRED_COLUMNS = {
    "raw_orders": ("customer_id",),
    "raw_order_items": ("product_id", "seller_id"),
}
SMALL_INTEGER_COLUMNS = (
    "order_item_id",
    "payment_sequential",
    "payment_installments",
    "review_score",
)
MAX_TEXT_LENGTH = 50
UNLIMITED_TEXT_COLUMNS = (
    "customer_unique_id",
    "review_comment_title",
    "review_comment_message",
)

# Tables for which the marketplace sends duplicate rows.
TABLES_WITH_DUPLICATES = (
    "raw_orders",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
)


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"'{name}' AS table_name", "*")


def _select_deduplicated(sources: Sources, name: str, columns: list[str]) -> DataFrame:
    """Select a table's primary key and ``columns``, deduplicating tables known to contain duplicates."""
    df = sources[name].select(*dict.fromkeys(RAW_TABLES[name].key + columns))
    return df.distinct() if name in TABLES_WITH_DUPLICATES else df


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values of every raw column, and flag candidate keys."""
    sources = Sources(spark, source_dir)
    return union_all(
        _with_table_name(name, profile_columns(sources[name])) for name in RAW_TABLES
    )


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the null and duplicate primary key values of the nine raw tables."""
    sources = Sources(spark, source_dir)
    return union_all(
        _with_table_name(
            name, constraints.explain_key_violations(sources[name], table.key)
        )
        for name, table in RAW_TABLES.items()
    )


def check_source_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the foreign key values with no parent row, across all nine relationships of the raw tables."""
    sources = Sources(spark, source_dir)
    violations = []
    for fk in FOREIGN_KEYS:
        child = _select_deduplicated(sources, fk.child, [fk.column])
        violations.append(
            constraints.find_missing_keys(
                child, fk.column, sources[fk.parent], fk.parent_column
            ).selectExpr(
                f"'{fk.child}' AS child_table",
                f"'{fk.column}' AS child_column",
                f"string({fk.column}) AS missing_key",
                "child_rows",
            )
        )
    return union_all(violations)


def get_column_rules(name: str) -> list[constraints.ColumnRule]:
    """Return the warehouse's column rules for a raw table."""
    rules = [constraints.not_null(column) for column in REQUIRED_COLUMNS.get(name, ())]
    for column, data_type in RAW_TABLES[name].columns.items():
        if data_type == "string" and column not in UNLIMITED_TEXT_COLUMNS:
            rules.append(constraints.max_length(column, MAX_TEXT_LENGTH))
        if column in SMALL_INTEGER_COLUMNS:
            rules.append(constraints.tinyint_range(column))
    return rules


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values that are null, too long or out of range for the warehouse's columns.

    Geolocation points are skipped because only their mean coordinates are loaded into the star schema.
    """
    sources = Sources(spark, source_dir)
    rules_by_table = {
        name: get_column_rules(name) for name in RAW_TABLES if name != "raw_geolocation"
    }
    return union_all(
        _with_table_name(
            name,
            constraints.count_rule_violations(
                _select_deduplicated(sources, name, [rule.column for rule in rules]),
                rules,
            ),
        )
        for name, rules in rules_by_table.items()
    )
