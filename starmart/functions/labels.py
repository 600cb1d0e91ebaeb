"""Labels for missing dimension values and total rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit

UNKNOWN = "unknown"
TOTAL_LABEL = "ALL"


def label(name: str) -> Column:
    """Cast a column to string and replace nulls with 'unknown', keeping the column name."""
    return coalesce(col(name).cast("string"), lit(UNKNOWN)).alias(name)


def key_text(columns: Sequence[str]) -> Column:
    """Format a single or composite key as a readable string, such as ``a1|2`` or ``<null>``."""
    return concat_ws(
        "|", *(expr(f"coalesce(string({name}), '<null>')") for name in columns)
    )
