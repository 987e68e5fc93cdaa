"""Small shared building blocks: checked broadcasts and scalar aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables (stress lookup, sector scores, venue countries) are a few
# hundred rows; anything under this many rows is broadcast to the join.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Past the bound the table is returned as is and Spark plans a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_row(df: DataFrame, *aggs) -> dict:
    """Evaluate global aggregates to a dict of Python scalars (one row reaches the driver)."""
    row = df.agg(*aggs).first()
    return row.asDict() if row is not None else {}
