"""Cutoffs that split a backfill into runs."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from starmart.functions.dates import in_time_range
from starmart.sources.export import Sources

# A run reads the data that arrived before its cutoff; ``None`` means no upper bound.
Cutoff = datetime | None

# The default for backfill jobs: a run at the end of each half year, then one for the remaining data.
CUTOFFS: tuple[Cutoff, ...] = (
    datetime(2023, 1, 1),
    datetime(2023, 7, 1),
    datetime(2024, 1, 1),
    None,
)


def filter_sources_by_cutoff(sources: Sources, cutoff: Cutoff) -> Sources:
    """Return the sources with orders filtered to those that arrived before ``cutoff``."""
    return sources.replacing(
        raw_orders=sources.orders.filter(in_time_range("arrived_at", None, cutoff))
    )


def deliveries(
    df: DataFrame, sequence_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` of roughly equal size, by ascending range of the numeric ``sequence_col``."""
    quantiles = df.agg(
        percentile_approx(
            sequence_col, [i / num_batches for i in range(1, num_batches + 1)], 100
        )
    ).first()[0]
    boundaries = (quantiles or [0] * num_batches)[:-1]
    return [
        df.filter((sequence_col > low) & (sequence_col <= high))
        for low, high in pairwise([-math.inf, *boundaries, math.inf])
    ]
