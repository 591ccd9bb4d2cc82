"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, weight: Column | None = None, max_weight: int | None = None
) -> DataFrame:
    """``broadcast(df)`` when ``df`` is within the bounds, else ``df`` unchanged.

    The check is one small aggregation over the side: its row count, and
    optionally the sum of a per-row ``weight`` (for rows that carry arrays,
    such as edge lists) against ``max_weight``.  Above the bounds the planner
    falls back to a shuffle join, where adaptive execution splits skewed keys.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if weight is not None:
        aggs.append(F.coalesce(F.sum(weight), F.lit(0)).alias("w"))
    stats = df.agg(*aggs).first()
    fits = stats["n"] <= max_rows and (weight is None or max_weight is None or stats["w"] <= max_weight)
    return F.broadcast(df) if fits else df
