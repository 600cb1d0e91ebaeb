"""Jobs that clean the raw export into the source database and validate its keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from starmart.functions.labels import key_text
from starmart.operators.combining import union_all
from starmart.operators.constraints import find_key_violations, find_orphans
from starmart.runtime import run_concurrently, resolve_output_dir
from starmart.sources.export import Sources
from starmart.sources.schemas import FOREIGN_KEYS, MILESTONES, RAW_TABLES
from starmart.sources.tables import Table
from starmart.warehouse import cleaning

# Predicates that distinguish placeholder rows added during cleaning from source rows.
PLACEHOLDER_CONDITIONS = {
    "raw_geolocation": f"origin != '{cleaning.ORIGIN_POINTS}'",
    "raw_category_translation": "is_placeholder",
}


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the products with null categories set to 'unknown' and null measurements set to 0."""
    return cleaning.fill_product_nulls(Sources(spark, source_dir).products)


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the reviews and fill missing titles and messages with default text."""
    return cleaning.fill_review_comments(Sources(spark, source_dir).reviews.distinct())


def impute_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the orders and impute missing milestones by status, falling back to the sentinel."""
    orders = Sources(spark, source_dir).orders.select(
        "order_id", "order_status", *MILESTONES.values()
    )
    return cleaning.impute_milestones(orders.distinct())


def clean_geolocation(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write one location per zip code, then append placeholders for unmatched seller and customer zip codes."""
    sources = Sources(spark, source_dir)
    locations = Table(spark, f"{resolve_output_dir(spark, target_dir)}/geolocation")
    locations.replace(cleaning.aggregate_locations_by_zip(sources.geolocation))
    locations.append(
        cleaning.build_placeholder_zips(locations.read(), sources.sellers, "seller")
    )
    locations.append(
        cleaning.build_placeholder_zips(locations.read(), sources.customers, "customer")
    )
    return locations.read()


def backfill_categories(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the translations plus placeholders for untranslated categories, and return them with product counts."""
    sources = Sources(spark, source_dir)
    categories = Table(spark, f"{resolve_output_dir(spark, target_dir)}/categories")
    categories.replace(cleaning.mark_source_translations(sources.translations))
    categories.append(
        cleaning.build_placeholder_categories(categories.read(), sources.products)
    )
    products = cleaning.fill_product_nulls(sources.products)
    counts = products.groupBy("product_category_name").agg(
        count("*").alias("product_count")
    )
    return (
        categories.read()
        .join(counts, "product_category_name", "left")
        .fillna({"product_count": 0})
    )


def source_violations(tables: Sources) -> DataFrame:
    """Return the primary key violations (per key) and foreign key violations (per row) of the nine source tables."""
    violations = []
    for name, table in RAW_TABLES.items():
        invalid_keys = find_key_violations(tables[name], table.key)
        violations.append(
            invalid_keys.select(
                lit(name).alias("table_name"),
                lit("primary_key").alias("rule"),
                "key_text",
            )
        )
    for fk in FOREIGN_KEYS:
        violations.append(
            find_orphans(
                tables[fk.child], fk.column, tables[fk.parent], fk.parent_column
            ).select(
                lit(fk.child).alias("table_name"),
                lit("foreign_key").alias("rule"),
                key_text(RAW_TABLES[fk.child].key).alias("key_text"),
                lit(fk.column).alias("column_name"),
                key_text([fk.column]).alias("missing_key"),
            )
        )
    return union_all(violations)


def prepare_source_database(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the nine cleaned tables and their key violations, and return a row count summary per table.

    Orphan rows are kept in their tables and listed in ``violations``.
    """
    raw, target_dir = Sources(spark, source_dir), resolve_output_dir(spark, target_dir)
    cleaned = cleaning.clean_sources(raw)
    run_concurrently(
        spark,
        *(
            partial(Table(spark, f"{target_dir}/{name}").replace, cleaned[name])
            for name in RAW_TABLES
        ),
    )
    written = Sources(spark, target_dir)
    violations = (
        Table(spark, f"{target_dir}/violations")
        .replace(source_violations(written))
        .read()
    )

    orphan_keys = (
        violations.filter("rule = 'foreign_key'")
        .select("table_name", "key_text")
        .distinct()
    )
    counts = [orphan_keys.groupBy("table_name").agg(count("*").alias("orphan_rows"))]
    for name in RAW_TABLES:
        placeholder_count = (
            f"count_if({PLACEHOLDER_CONDITIONS.get(name, 'false')}) AS placeholders"
        )
        counts.append(
            raw[name].selectExpr(f"'{name}' AS table_name", "count(*) AS rows_in")
        )
        counts.append(
            written[name].selectExpr(
                f"'{name}' AS table_name", "count(*) AS rows_out", placeholder_count
            )
        )
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            F.sum("rows_in").alias("rows_in"),
            expr("sum(rows_in) + sum(placeholders) - sum(rows_out)").alias(
                "rows_removed"
            ),
            F.sum("placeholders").alias("placeholders"),
            F.sum("rows_out").alias("rows_out"),
            expr("nvl(sum(orphan_rows), 0)").alias("orphan_rows"),
        )
    )
