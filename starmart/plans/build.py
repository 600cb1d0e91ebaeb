"""The initial full load, from the raw export to a validated star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from starmart.functions.amounts import zero_if_null, total
from starmart.operators.combining import union_all
from starmart.operators.constraints import require_no_violations
from starmart.plans.arrivals import LINE_SOURCES, get_pending_star_intake
from starmart.plans.refresh import advance_watermark
from starmart.plans.reviews import create_review_reader
from starmart.runtime import checkpoint, run_concurrently
from starmart.sources.export import Sources
from starmart.warehouse.cleaning import clean_sources
from starmart.warehouse.dimensions import load_entity_dimensions
from starmart.warehouse.facts import (
    reset_incremental_state,
    replace_orders_fact,
    replace_reviews_fact,
)
from starmart.warehouse.schema import STAR_TABLES
from starmart.warehouse.staging import StagingArea
from starmart.warehouse.storage import Warehouse
from starmart.warehouse.validation import (
    find_foreign_key_violations,
    find_primary_key_violations,
)

# The column of each fact table that is summed as a control total to check the load is complete.
CONTROL_MEASURES = {"fact_orders": "price", "fact_reviews": "review_score"}


def build_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Clean the sources, load six dimensions and two facts, validate them, and summarise each table.

    The initial watermark is stored only after validation passes. Until then a rerun completes the
    dimensions and overwrites the facts. After that a rerun only validates, so it cannot undo later
    refreshes. Refreshes start from the files that arrive after those the build processed.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    if warehouse.watermark.is_loaded():
        return _build_summary(warehouse, _validate(warehouse))

    # List the files before reading them, so the next refresh picks up any that land during the build.
    *readers, _ = run_concurrently(
        spark,
        lambda: get_pending_star_intake(warehouse, sources, LINE_SOURCES),
        lambda: create_review_reader(warehouse, sources),
        sources.check_schemas,
    )
    for name in STAR_TABLES:
        warehouse[name].create()

    def load_cleaned_entities() -> None:
        # Products stay raw, since their label in reports depends on whether the category was missing.
        cleaned = clean_sources(sources).replacing(raw_products=sources.products)
        warehouse.locations.replace(cleaned.geolocation)
        load_entity_dimensions(warehouse, cleaned)

    run_concurrently(
        spark,
        load_cleaned_entities,
        lambda: warehouse.translations.replace(sources.translations),
    )
    reset_incremental_state(warehouse)
    staging = StagingArea(warehouse)
    batch, _, staged_orders = run_concurrently(
        spark,
        lambda: replace_orders_fact(warehouse, sources),
        lambda: replace_reviews_fact(warehouse, sources),
        lambda: staging.gather(
            {name: sources[name] for name in ("raw_orders", "raw_order_items")},
            load_no=1,
        ),
    )
    fk_violations, pending_draft = run_concurrently(
        spark,
        lambda: _validate(warehouse),
        lambda: staging.draft_leftovers(staged_orders, batch),
    )
    staging.keep(pending_draft, full_load=batch.run_no)
    for reader in readers:
        reader.commit()
    advance_watermark(warehouse)
    return _build_summary(warehouse, fk_violations)


def _validate(warehouse: Warehouse) -> DataFrame:
    fk_violations, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(find_foreign_key_violations(warehouse)),
        lambda: require_no_violations(
            find_primary_key_violations(warehouse), "Primary keys are null or repeated"
        ),
    )
    require_no_violations(fk_violations, "Facts point to missing dimension rows")
    return fk_violations


def _build_summary(warehouse: Warehouse, fk_violations: DataFrame) -> DataFrame:
    table_dfs = [
        warehouse[name]
        .read()
        .selectExpr(
            f"'{name}' AS table_name",
            f"bigint({table.key}) AS key",
            f"CAST({CONTROL_MEASURES.get(name, 0)} AS decimal(18,2)) AS measure",
        )
        for name, table in STAR_TABLES.items()
    ]
    table_names = warehouse.spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(STAR_TABLES))).alias("table_name")
    )
    rejects = warehouse.rejected_items.read().selectExpr(
        "'fact_orders' AS table_name", "true AS is_rejected"
    )
    violations = fk_violations.selectExpr("fact_name AS table_name", "violations")
    return (
        union_all([*table_dfs, table_names, rejects, violations])
        .groupBy("table_name")
        .agg(
            count("key").alias("row_count"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
            count("is_rejected").alias("rejected_rows"),
            zero_if_null(F.sum("violations")).alias("broken_references"),
            total("measure").alias("measure_total"),
        )
    )
