"""Customer analytics: identity resolution, cohort retention and point-in-time revenue by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, isnull, when

from starmart.functions.amounts import zero_if_null, percent, sum_columns, total
from starmart.functions.dates import month_index, month_from_index
from starmart.functions.labels import label
from starmart.operators.combining import prepare_lookup_table, union_all
from starmart.operators.components import connected_components
from starmart.operators.history import get_latest_records
from starmart.operators.timelines import as_of_join
from starmart.runtime import checkpoint
from starmart.sources.export import Sources
from starmart.warehouse.customers import deduplicate_customer_updates
from starmart.warehouse.star import SourceStar


def repeat_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month.

    A person may have several accounts; an account without a person id counts as its own person. Lines
    are pre-aggregated by person and month, so window partitions are bounded by the calendar length.
    """
    lines = SourceStar(Sources(spark, source_dir)).lines(
        "customer_id", "customer_unique_id"
    )
    person_key = ["person_id", "is_lone_account"]
    active_months = (
        lines.withColumns(
            {
                "person_id": coalesce("customer_unique_id", "customer_id"),
                "is_lone_account": isnull("customer_unique_id"),
                "month": month_index("purchased_at"),
            }
        )
        .groupBy("order_id", *person_key, "month")
        .agg(F.sum("price").alias("revenue"))
        .groupBy(*person_key, "month")
        .agg(count("*").alias("order_count"), *sum_columns("revenue"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy(*person_key)))
    )
    cohort_activity = active_months.groupBy(
        month_from_index("first_month").alias("cohort_month"),
        expr("month - first_month").alias("months_since"),
    ).agg(
        count("*").alias("active_persons"),
        *sum_columns("order_count"),
        total("revenue").alias("revenue"),
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_persons").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_persons",
        "order_count",
        "revenue",
    ).withColumn("retention_percent", percent("active_persons", "cohort_size"))


def revenue_by_state_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate line counts and revenue by customer state at purchase time and by current state.

    Only purchases made before a customer's latest update need a point-in-time lookup. All others
    belong to the current state and are aggregated before the as-of join.
    """
    sources = Sources(spark, source_dir)
    updates = deduplicate_customer_updates(sources.customer_updates).select(
        "customer_id",
        col("start_date").alias("moment"),
        label("customer_state").alias("updated_state"),
    )
    latest_updates = get_latest_records(updates, ["customer_id"], ["moment"]).toDF(
        "customer_id", "last_update", "last_state"
    )
    initial_states = sources.customers.select("customer_id", "customer_state")
    customers = prepare_lookup_table(
        initial_states.join(latest_updates, "customer_id", "left")
    )
    star = SourceStar(sources.replacing(raw_customers=customers))
    initial_state = label("customer_state")
    current_state = coalesce("last_state", initial_state)
    needs_lookup = col("purchased_at") < col("last_update")
    sales = (
        star.lines("customer_id", "customer_state", "last_update", "last_state")
        .groupBy(
            when(needs_lookup, col("customer_id")).alias("customer_id"),
            when(needs_lookup, col("purchased_at")).alias("moment"),
            when(needs_lookup, initial_state)
            .otherwise(current_state)
            .alias("default_state"),
            current_state.alias("now"),
        )
        .agg(count("*").alias("lines"), F.sum("price").alias("revenue"))
    )
    unpivoted_sales = (
        as_of_join(sales, updates, "customer_id", "moment", "updated_state")
        .withColumn("then", coalesce("updated_state", "default_state"))
        .unpivot(["lines", "revenue"], ["then", "now"], "view", "customer_state")
    )
    agg_exprs = []
    for view in ("then", "now"):
        in_view = col("view") == view
        agg_exprs.append(
            zero_if_null(F.sum(when(in_view, col("lines")))).alias(f"lines_{view}")
        )
        agg_exprs.append(total(when(in_view, col("revenue"))).alias(f"revenue_{view}"))
    return unpivoted_sales.groupBy("customer_state").agg(*agg_exprs)


def build_account_links(account_identities: DataFrame) -> DataFrame:
    """Build an edge list of accounts that share a person id.

    Each account is linked only to the lowest account id for that person id, so a heavily shared
    id produces one edge per account instead of all pairs.
    """
    known_identities = account_identities.filter(isnotnull("customer_unique_id"))
    shared_ids = (
        known_identities.groupBy("customer_unique_id")
        .agg(
            F.min("customer_id").alias("first_account"),
            F.max("customer_id").alias("last_account"),
        )
        .filter("first_account != last_account")
        .drop("last_account")
    )
    return known_identities.join(
        prepare_lookup_table(shared_ids), "customer_unique_id"
    ).select("customer_id", "first_account")


def resolve_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts by person using connected components over current and historical person ids."""
    sources = Sources(spark, source_dir)
    account_identities = union_all(
        [sources.customers, sources.customer_updates]
    ).select("customer_id", "customer_unique_id")
    components = checkpoint(
        connected_components(build_account_links(account_identities)).withColumnRenamed(
            "node", "customer_id"
        )
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        account_identities.select("customer_id")
        .distinct()
        .join(
            components.join(prepare_lookup_table(groups), "component"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "nvl(group_id, customer_id) AS group_id",
            "nvl(group_size, 1) AS group_size",
        )
    )
