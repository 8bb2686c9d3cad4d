"""Grouped counts, top-k and per-group winners.

Every ordering that picks a limited number of rows ends with a key column so
that ties resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Rows per key; partial counts are combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def int_avg_by(df: DataFrame, keys: list[str], col: str, name: str = "int_mean") -> DataFrame:
    """Mean of ``col`` per key as an integer truncated toward zero."""
    mean = F.sum(col) / F.count(col)
    return df.groupBy(*keys).agg(F.when(F.count(col) > 0, mean.try_cast("long")).alias(name))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows of an ordering (planned as a per-partition top-k, no full sort)."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int = 1) -> DataFrame:
    """At most ``n`` rows per group by ``order``; Spark limits each group while sorting."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def top_per_group_with_ties(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum of its group."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def most_frequent_by(counts: DataFrame, keys: list[str], value: str, cnt: str = "cnt") -> DataFrame:
    """For pre-counted rows, the commonest ``value`` of each group (ties to the
    smallest value) with its count, as one aggregate with no window."""
    best = F.min_by(F.struct(F.col(value), F.col(cnt)),
                    F.struct((-F.col(cnt)).alias("neg"), F.col(value).alias("v")))
    return (counts.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, F.col(f"_best.{value}").alias(value), F.col(f"_best.{cnt}").alias(cnt)))
