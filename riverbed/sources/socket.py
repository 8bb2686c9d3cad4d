"""Line streams from a TCP peer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_socket(spark: SparkSession, host: str, port: int, *,
                  with_arrival_time: bool = True) -> DataFrame:
    """Stream of text lines (``line``) read from ``host:port``.

    With ``with_arrival_time`` each line carries ``arrived_at``, the time of
    the trigger that read it, so arrival-time windows can be applied.
    """
    lines = (spark.readStream.format("socket")
             .option("host", host).option("port", port).load()
             .withColumnRenamed("value", "line"))
    if with_arrival_time:
        lines = lines.withColumn("arrived_at", F.current_timestamp())
    return lines
