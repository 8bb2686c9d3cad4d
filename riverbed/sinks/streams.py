"""Streaming sinks: Kafka, console and per-batch callbacks."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def write_kafka(stream: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Append ``key, value`` string rows to a Kafka topic."""
    return (stream.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .outputMode("append"))


def write_console(stream: DataFrame, mode: str = "complete", rows: int = 20,
                  truncate: bool = False) -> DataStreamWriter:
    """Show each trigger's result on the console."""
    return (stream.writeStream.format("console").outputMode(mode)
            .option("numRows", rows).option("truncate", truncate))


def write_batches(stream: DataFrame, fn: Callable[[DataFrame, datetime], None], *,
                  mode: str = "update") -> DataStreamWriter:
    """Pass every micro-batch that has rows to ``fn``, with the time at which its trigger started.

    A trigger that is repeated after a failure keeps its time.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        timed = batch.select("_batch_time").first()
        if timed is not None:
            fn(batch.drop("_batch_time"), timed[0])

    return stream.withColumn("_batch_time", F.current_timestamp()).writeStream.outputMode(mode).foreachBatch(handle)
