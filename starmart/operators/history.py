"""Slowly changing dimension (SCD) Type 2 history: one row per validity period of a member's tracked attributes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starmart.operators.combining import union_all
from starmart.operators.timelines import with_next, with_previous


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key. Partial aggregation reduces skewed keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*key_cols)
        .agg(latest.alias("_latest"))
        .select(*key_cols, "_latest.*")
    )


@dataclass(frozen=True)
class Scd2History:
    """SCD Type 2 versioning for dimension members identified by the business key ``key``.

    A *snapshot* is a row with the key, the ``tracked`` attributes and the ``start_date`` on which
    they take effect. A *version* adds ``end_date`` and ``is_current``; it is valid in
    ``[start_date, end_date)``. Attributes are compared using exact, null-safe equality.
    """

    key: str
    tracked: tuple[str, ...]

    def classify(self, snapshots: DataFrame) -> DataFrame:
        """Add each snapshot's change type as ``route`` ('new', 'changed' or 'unchanged') and ``previous`` attributes."""
        attributes = struct(*self.tracked)
        change_type = (
            when(isnull("previous"), "new")
            .when(attributes.eqNullSafe(col("previous")), "unchanged")
            .otherwise("changed")
        )
        return with_previous(
            snapshots, self.key, "start_date", attributes, "previous"
        ).withColumn("route", change_type)

    def versions(self, snapshots: DataFrame) -> DataFrame:
        """Build versions from snapshots that are unique per key and start date. Extra columns are preserved."""
        return self._closed(self.classify(snapshots))

    def rebuild(
        self,
        existing_df: DataFrame,
        snapshots: DataFrame,
        surrogate_key: str,
        order_by: Sequence[str],
    ) -> DataFrame:
        """Rebuild members' history from their existing versions and incoming, possibly late-arriving, ``snapshots``.

        Snapshots are deduplicated per member and start date, keeping the last by ``order_by``. ``snapshots`` must
        include previously unchanged ones that follow a late arrival. Existing versions keep their surrogate
        key, even if a late arrival backdates them; new versions have a null surrogate key.
        """
        attributes = max_by(
            struct(*self.tracked), struct(isnull(surrogate_key), *order_by)
        )
        deduplicated_df = (
            union_all([existing_df, snapshots])
            .groupBy(self.key, "start_date")
            .agg(
                F.max(surrogate_key).alias(surrogate_key), attributes.alias("_tracked")
            )
            .select(surrogate_key, self.key, "start_date", "_tracked.*")
        )
        classified_df = self.classify(deduplicated_df).filter(
            f"route != 'unchanged' OR {surrogate_key} IS NOT NULL"
        )
        reusable_key = expr(f"IF(route = 'unchanged', {surrogate_key}, NULL)")
        with_reusable_key_df = with_next(
            classified_df, self.key, "start_date", reusable_key, "_freed"
        )
        return self._closed(
            with_reusable_key_df.withColumn(
                surrogate_key, coalesce(surrogate_key, "_freed")
            ).drop("_freed")
        )

    def changes(
        self, existing_df: DataFrame, rebuilt_df: DataFrame, surrogate_key: str
    ) -> DataFrame:
        """Return the versions to upsert: new or changed ones, plus existing ones missing from ``rebuilt_df``.

        The latter are soft-deleted by setting ``end_date`` to ``start_date``, so facts that reference them stay valid.
        """
        keyed_df = rebuilt_df.filter(isnotnull(surrogate_key)).select(
            surrogate_key, struct(*rebuilt_df.columns).alias("_new")
        )
        old_df = existing_df.withColumn("_old", struct(*rebuilt_df.columns))
        soft_deleted_df = old_df.withColumns(
            {"end_date": col("start_date"), "is_current": lit(False)}
        )
        changed_df = soft_deleted_df.join(keyed_df, surrogate_key, "left").filter(
            "NOT _old <=> _new"
        )
        updates = changed_df.select(
            coalesce("_new", struct(*rebuilt_df.columns)).alias("_row")
        ).select("_row.*")
        return updates.unionByName(rebuilt_df.filter(isnull(surrogate_key)))

    def _closed(self, classified_df: DataFrame) -> DataFrame:
        version_starts = classified_df.filter("route != 'unchanged'").drop(
            "route", "previous"
        )
        versions = with_next(
            version_starts, self.key, "start_date", col("start_date"), "end_date"
        )
        return versions.withColumn("is_current", isnull("end_date"))

    def broken_chains(self, versions: DataFrame) -> DataFrame:
        """Return the keys whose versions overlap, have gaps or do not end in exactly one current version.

        No sorting is needed: a history is valid if each end date matches the start date of exactly
        one later version and exactly one version is open-ended.
        """
        boundaries = versions.selectExpr(
            self.key,
            "is_current <=> (end_date IS NULL) AND coalesce(start_date < end_date, true) AS is_sound",
            "stack(2, start_date, 1, 0, end_date, 0, 1) AS (moment, starts, ends)",
        )
        boundary_counts = boundaries.groupBy(self.key, "moment").agg(
            F.sum("starts").alias("starts"),
            F.sum("ends").alias("ends"),
            every("is_sound").alias("is_sound"),
        )
        is_valid_sql = "is_sound AND IF(moment IS NULL, starts = 0 AND ends = 1, starts = 1 AND ends <= 1)"
        members = boundary_counts.groupBy(self.key).agg(
            expr(f"every({is_valid_sql}) AND any(moment IS NULL)").alias("is_sound")
        )
        return members.filter("NOT is_sound").select(self.key)
