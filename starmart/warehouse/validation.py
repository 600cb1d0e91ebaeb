"""Primary and foreign key validation for the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright

from starmart.functions.dates import SECONDS_PER_DAY
from starmart.operators.combining import semi_join, anti_join, union_all
from starmart.operators.constraints import (
    DataQualityError,
    find_key_violations,
    require_no_violations,
)
from starmart.runtime import materialize
from starmart.warehouse.schema import RELATIONSHIPS, STAR_TABLES
from starmart.warehouse.storage import Warehouse


def get_surrogate_keys(warehouse: Warehouse, table_names: list[str]) -> DataFrame:
    """Return the ``table_name`` and surrogate ``key`` of every row in the given tables."""
    return union_all(
        warehouse[name]
        .read()
        .selectExpr(
            f"'{name}' AS table_name", f"bigint({STAR_TABLES[name].key}) AS key"
        )
        for name in table_names
    )


def find_primary_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return null or duplicate surrogate keys in all eight tables, and duplicate times of day in ``dim_time``."""
    violations = find_key_violations(
        get_surrogate_keys(warehouse, list(STAR_TABLES)), ["table_name", "key"]
    )
    return violations.unionByName(
        find_key_violations(
            warehouse.dim_time.read(), STAR_TABLES["dim_time"].business_key
        )
    )


def find_foreign_key_violations(warehouse: Warehouse) -> DataFrame:
    """Count non-null foreign keys with no dimension row, for each affected ``fact_name`` and ``relationship``.

    The keys of all 17 relationships and of the dimensions are aggregated into bitmaps of 64 consecutive
    keys, so only the bitmaps are shuffled. The facts are scanned a second time only if a key is missing.
    """
    foreign_key_dfs = []
    for fact_name, relationships in RELATIONSHIPS.items():
        stack_args = ", ".join(
            f"'{name}', '{dimension}', bigint({name}_fk)"
            for name, dimension in relationships.items()
        )
        stack_expr = f"stack({len(relationships)}, {stack_args}) AS (relationship, table_name, key)"
        foreign_key_dfs.append(
            warehouse[fact_name]
            .read()
            .selectExpr(f"'{fact_name}' AS fact_name", stack_expr)
        )
    foreign_keys = _encode_key_bitmap(union_all(foreign_key_dfs), "used")
    dimension_keys = _encode_key_bitmap(
        get_surrogate_keys(
            warehouse, [name for name in STAR_TABLES if name not in RELATIONSHIPS]
        ),
        "held",
    )
    blocks = union_all([foreign_keys, dimension_keys]).groupBy("table_name", "block")
    missing_key_bitmaps = materialize(
        blocks.agg(expr("bit_or(used) & ~nvl(bit_or(held), 0) AS missing")).filter(
            "missing != 0"
        )
    )
    candidate_keys = (
        foreign_keys.limit(0) if missing_key_bitmaps.isEmpty() else foreign_keys
    )
    violations = candidate_keys.join(
        missing_key_bitmaps, ["table_name", "block"]
    ).filter("(used & missing) != 0")
    return violations.groupBy("fact_name", "relationship").agg(
        count("*").alias("violations")
    )


def _encode_key_bitmap(keys: DataFrame, bitmask_column: str) -> DataFrame:
    """Encode each non-null ``key`` as a 64-key ``block`` index and a single-bit mask in ``bitmask_column``."""
    bitmap_columns = {
        "block": shiftright("key", 6),
        bitmask_column: expr("shiftleft(1L, int(key & 63))"),
    }
    return keys.filter("key IS NOT NULL").withColumns(bitmap_columns)


def validate_fact_keys(
    warehouse: Warehouse, fact_name: str, df: DataFrame, last_key: int = 0
) -> None:
    """Raise unless the new fact rows have unique surrogate keys above ``last_key`` and valid foreign keys.

    The stored fact is not read, and each dimension is read only for the key range that the rows reference.
    If ``dim_time`` is unchanged since it was generated, time keys are range-checked and never shuffled.
    """
    key_columns = [
        (fact_name, STAR_TABLES[fact_name].key),
        *((table, f"{name}_fk") for name, table in RELATIONSHIPS[fact_name].items()),
    ]
    stack_args = ", ".join(
        f"'{table}', bigint({column})" for table, column in key_columns
    )
    stacked_keys = df.selectExpr(
        f"stack({len(key_columns)}, {stack_args}) AS (table_name, key)"
    ).filter("key IS NOT NULL")
    if (
        0
        < warehouse.dim_time.mark("generated_in")
        == warehouse.dim_time.version().number
    ):
        stacked_keys = stacked_keys.filter(
            f"table_name != 'dim_time' OR key NOT BETWEEN 1 AND {SECONDS_PER_DAY}"
        )
    key_counts = materialize(stacked_keys.groupBy("table_name", "key").count())
    key_stats = (
        key_counts.groupBy("table_name")
        .agg(F.min("key"), F.max("key"), count("*"), F.max("count"))
        .collect()
    )
    key_ranges, expected_matches = {}, 0
    for table, min_key, max_key, distinct_count, max_rows_per_key in key_stats:
        if table == fact_name:
            if min_key <= last_key or max_rows_per_key > 1:
                raise DataQualityError(f"New rows of {fact_name} repeat a primary key.")
        else:
            key_ranges[table], expected_matches = (
                min_key,
                max_key,
            ), expected_matches + distinct_count
    if key_ranges:
        dimension_keys = union_all(
            get_surrogate_keys(warehouse, [table]).filter(
                col("key").between(*key_range)
            )
            for table, key_range in key_ranges.items()
        )
        foreign_keys = key_counts.filter(col("table_name").isin(*key_ranges)).drop(
            "count"
        )
        if semi_join(dimension_keys, foreign_keys).count() != expected_matches:
            require_no_violations(
                anti_join(foreign_keys, dimension_keys),
                f"New rows of {fact_name} point to missing dimension rows",
            )
            raise DataQualityError(
                f"New rows of {fact_name} point to repeated dimension keys."
            )
