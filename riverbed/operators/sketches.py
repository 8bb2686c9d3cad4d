"""Bounded-memory estimates: distinct counts and heavy hitters.

Both are ordinary Spark aggregates with a fixed-size buffer, so they combine
map-side and never hold a group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts.  At 1% a
# 5% error is five standard deviations away.
DISTINCT_RSD = 0.01

# Counters kept by the frequent-items sketch.  Its count error is at most
# 3.5 / (0.75 * capacity) of the input, below 0.05% at this capacity.
HEAVY_HITTER_CAPACITY = 16384


def approx_distinct(col, rsd: float = DISTINCT_RSD) -> Column:
    """Approximate number of distinct non-null values (HyperLogLog++)."""
    return F.approx_count_distinct(col, rsd)


def approx_top_k(df: DataFrame, col: str, k: int = 10, *,
                 capacity: int = HEAVY_HITTER_CAPACITY, name: str = "cnt_approx") -> DataFrame:
    """Approximate ``k`` commonest non-null values of ``col`` with estimated counts.

    Uses Spark's frequent-items sketch aggregate; each estimate lies within
    about ``3.5 / (0.75 * capacity)`` of the row count of its true count.
    Rows are ordered by estimate descending, then value ascending.
    """
    top = df.select(F.expr(f"approx_top_k({col}, {k}, {capacity})").alias("_top"))
    return (top.select(F.explode("_top").alias("_e"))
            .select(F.col("_e.item").alias(col), F.col("_e.count").cast("long").alias(name))
            .orderBy(F.col(name).desc(), F.col(col).asc()))
