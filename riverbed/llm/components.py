"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import scratch_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder, without its lineage."""
    context = df.sparkSession.sparkContext
    root = scratch_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def _to_least(links: DataFrame) -> DataFrame:
    """Link every ``b`` of an ``a``, and ``a`` itself, to the least of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b")))
            .where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the least node that it can reach.

    ``links`` has two columns of one orderable type, a row per link in either
    direction; null ends, loops and repeated links are ignored.  Returns
    ``node, component`` for every node that has a link to another one.

    Each round turns neighbourhoods into stars around their least node, first
    among the larger neighbours and then among the smaller ones, so the number
    of rounds grows with the logarithm of the longest path.  No node's links
    are gathered: minima are aggregated before the shuffle and joined back.
    """
    first, second = links.columns
    links = checkpointed(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second)))
        .distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        links = checkpointed(_to_least(larger))
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
