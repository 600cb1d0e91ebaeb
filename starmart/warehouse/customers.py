"""SCD Type 2 customer history, built from out-of-order updates and full extracts.

A late-arriving update can split a version, move its start date, or turn a previous no-op update into
a real change. Every reported address is therefore logged, and a merge rebuilds the versions of the
affected customers only. Only new or changed versions are written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, to_date

from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.combining import (
    bloom_semi_join,
    semi_join,
    anti_join,
    union_all,
)
from starmart.operators.constraints import require_no_violations
from starmart.operators.history import Scd2History, get_latest_records
from starmart.operators.ordering import assign_keys
from starmart.runtime import run_concurrently, materialize
from starmart.warehouse.dimensions import ADDRESS, HISTORY_START, with_coordinates
from starmart.warehouse.schema import SCD2_COLUMNS
from starmart.warehouse.storage import Warehouse

CUSTOMER_HISTORY = Scd2History("customer_id", tracked=ADDRESS)


def deduplicate_customer_updates(updates: DataFrame) -> DataFrame:
    """Return one address per customer and extract time, keeping the row with the highest ``update_id``."""
    states = updates.select(
        "customer_id", col("extracted_at").alias("start_date"), "update_id", *ADDRESS
    )
    return get_latest_records(states, ["customer_id", "start_date"], ["update_id"])


def merge_customer_updates(
    warehouse: Warehouse, updates: DataFrame, start: datetime = HISTORY_START
) -> None:
    """Merge the updates extracted after ``start``. The merge is idempotent and independent of batching."""
    _merge_states(
        warehouse,
        materialize(
            deduplicate_customer_updates(
                updates.filter(col("extracted_at") > timestamp_ntz_literal(start))
            )
        ),
    )


def merge_customer_extract(
    warehouse: Warehouse,
    customers: DataFrame,
    extracted_at: datetime,
    may_be_stale: bool = False,
) -> None:
    """Merge an extract without change timestamps: new and changed customers start a version at ``extracted_at``.

    Customers missing from the extract stay current, and conflicting addresses for a customer raise an error.
    If the extract ``may_be_stale`` (e.g. a re-copied file), it is compared with each customer's
    previous extract instead of the dimension, so that it cannot revert updates merged since then.
    """
    extract_ts = timestamp_ntz_literal(extracted_at)
    address_expr = f"struct({', '.join(ADDRESS)})"
    extract_states = warehouse.customer_states.read(
        lit(may_be_stale) & isnull("update_id")
    )
    prior_states = union_all([warehouse.customer_history(), extract_states]).filter(
        col("start_date") <= extract_ts
    )
    incoming = customers.select("customer_id", *ADDRESS, lit(True).alias("is_offered"))
    previous_extract_expr = f"max_by({address_expr}, struct(start_date, entry)) FILTER (WHERE entry IS NOT NULL)"
    version_expr = (
        f"{'min_by' if may_be_stale else 'max_by'}({address_expr}, start_date)"
    )
    changed = materialize(
        union_all([semi_join(prior_states, incoming.select("customer_id")), incoming])
        .groupBy("customer_id")
        .agg(
            expr(f"max({address_expr}) FILTER (WHERE is_offered) AS new"),
            expr(f"min({address_expr}) FILTER (WHERE is_offered) AS rival"),
            expr(f"coalesce({previous_extract_expr}, {version_expr}) AS old"),
        )
        .filter("NOT (new <=> old AND new <=> rival)")
    )
    require_no_violations(
        changed.filter("NOT new <=> rival").select("customer_id"),
        "The extract gives customers two addresses",
    )
    null_update_id = lit(None).cast("long").alias("update_id")
    _merge_states(
        warehouse,
        changed.select(
            "customer_id", extract_ts.alias("start_date"), null_update_id, "new.*"
        ),
    )


def validate_customer_history(versions: DataFrame) -> None:
    """Raise unless each customer's versions have no gaps or overlaps and end in exactly one current version."""
    require_no_violations(
        CUSTOMER_HISTORY.broken_chains(versions),
        "Customers have overlapping or no current versions",
    )


def _merge_states(warehouse: Warehouse, states: DataFrame) -> None:
    """Merge states into the dimension, logging them first so that an interrupted merge can be retried."""
    dimension = warehouse.dim_customer
    state_log = warehouse.customer_states
    (min_start_date,), customer_ids = run_concurrently(
        warehouse.spark,
        states.agg(F.min("start_date")).first,
        lambda: materialize(states.select("customer_id").distinct()),
    )
    if min_start_date is None:
        return
    states = states.withColumns(
        {
            "entry": lit(state_log.version().number + 1),
            "start_day": to_date("start_date"),
        }
    )
    versions = warehouse.customer_history().select(
        "customer_sk", "customer_id", *ADDRESS, *SCD2_COLUMNS
    )
    # History before the earliest incoming state cannot change, so skip older log entries.
    history = union_all(
        [
            versions,
            state_log.read(
                col("start_day") >= timestamp_ntz_literal(min_start_date).cast("date")
            ),
        ]
    )
    affected = materialize(bloom_semi_join(history, customer_ids))
    existing_versions = affected.filter("entry IS NULL")
    logged_states = affected.filter("entry IS NOT NULL")
    rebuilt, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            CUSTOMER_HISTORY.rebuild(
                existing_versions,
                union_all([logged_states, states]),
                "customer_sk",
                ["update_id", "entry"],
            )
        ),
        lambda: state_log.append(
            anti_join(states, logged_states.select("customer_id", "update_id"))
        ),
    )
    changes = CUSTOMER_HISTORY.changes(existing_versions, rebuilt, "customer_sk")
    geocoded = with_coordinates(changes, "customer", warehouse.locations.read())
    previous_last_key = dimension.mark("last_key")
    (keyed, last_key), _ = run_concurrently(
        warehouse.spark,
        lambda: assign_keys(
            geocoded,
            "customer_sk",
            ["customer_id", "start_date"],
            previous_last_key,
            isnull("customer_sk"),
        ),
        lambda: validate_customer_history(rebuilt),
    )
    if last_key > previous_last_key or not keyed.isEmpty():
        dimension.revise(keyed, last_key=last_key)
