"""Sessions: runs of a key's events with no long silence between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, time: str, gap: int, first: Column) -> DataFrame:
    """One row per session: ``key``, ``start``, ``end``, ``events`` and the smallest ``first``.

    A session ends where the next event of the key is more than ``gap`` seconds
    later.  Events in the same ``gap``-long slot of the clock always belong
    together, so each slot is first combined into one row.  Ordering a key's
    slots then costs a few rows per hour, however many events the key has.
    """
    slots = events.groupBy(key, F.floor(F.unix_seconds(time) / gap).alias("_slot")).agg(
        F.min(time).alias("start"), F.max(time).alias("end"), F.count(F.lit(1)).alias("events"),
        F.min(first).alias("first"))
    in_order = Window.partitionBy(key).orderBy("_slot")
    silence = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    numbered = (slots.withColumn("_opens", F.coalesce(silence > gap * 1_000_000, F.lit(True)).cast("long"))
                .withColumn("_session", F.sum("_opens").over(in_order)))
    return (numbered.groupBy(key, "_session")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"),
                 F.min("first").alias("first"))
            .drop("_session"))
