"""Mix sources to target weights with capped water-filling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from starmart.llm.frames import WORD_PATTERN, staged, total, text_or_empty
from starmart.operators.combining import broadcast_if_small
from starmart.operators.ordering import assign_keys, with_running_totals


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    indexed = assign_keys(sources, "place", ["is_null", "source"], after=-1).rows
    weights = array(*(lit(float(weight)) for weight in cycle))
    return indexed.select(
        "source", get(weights, (col("place") % len(cycle)).cast("int")).alias("weight")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    The budget is allocated in proportion to weight. Each source is capped at ``max_epochs`` times
    its size, and the excess is redistributed until no source exceeds its cap. If the caps sum to
    less than the budget, every source with a positive weight gets its cap.
    """
    cap = col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * level >= cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = max(level, (budget - (capped_total or 0.0)) / uncapped_weight)
        prev_n_capped = n_capped


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines the number of copies of each document. Created by ``plan_mix``."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return sampling statistics for each row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled),
        ``copies`` and ``source``.
        """
        return self._with_copies(self.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy of each document, preserving all input columns."""
        df = self._with_copies(
            self.docs.select(
                "source", _sampling_hash(self.seed), struct("*").alias("row")
            )
        )
        return df.select(inline(array_repeat("row", col("copies"))))

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = expr("CAST(epochs + IF(draw <= last_draw, 1, 0) AS int)")
        return _join_on_source(df, self.sources).withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the word count of ``docs``, using the ``weight`` of each ``source``.

    Each source's target consists of full epochs plus a fractional epoch. For the fractional epoch,
    documents are sampled in seeded random order until the running word count is closest to the
    target, so the error is at most half a document. Running totals are computed per range partition,
    never in a single task. The result is deterministic for the same rows and seed.

    Null sources and ids are treated as regular values. Sources without a positive weight are excluded,
    and multiple weights for a source are summed. A null or empty text has size 0, and long texts are
    not truncated. Rows with the same id and text are counted individually but sampled together. Other
    columns pass through ``MixPlan.documents`` unchanged, and empty input produces an empty mix.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = staged(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash(seed))
    )
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = staged(
        combined.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    targets = water_fill(
        sources, volume * total(sources, "source_size"), max_epochs
    ).withColumn("epochs", expr("nvl(floor(try_divide(target, source_size)), 0)"))
    return MixPlan(
        docs,
        sizes,
        staged(_join_on_source(targets, _compute_sampling_thresholds(sizes, targets))),
        seed,
    )


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the highest sampling hash included in each source's fractional epoch."""
    sizes_by_hash = staged(
        sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    cumulative = with_running_totals(
        sizes_by_hash, ["source", "draw"], {"words": col("size")}
    )
    quotas = with_running_totals(
        targets, ["source"], {"words": col("source_size")}
    ).selectExpr(
        "source",
        "running_words - source_size AS earlier_words",
        "target - epochs * source_size AS fraction_words",
    )
    sampled = _join_on_source(cumulative, quotas).filter(
        "running_words - earlier_words - size / 2 < fraction_words"
    )
    return staged(sampled.groupBy("source").agg(F.max("draw").alias("last_draw")))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(per_source.withColumnRenamed("source", "of_source"))
    return df.join(lookup, expr("source <=> of_source"), "left").drop("of_source")
