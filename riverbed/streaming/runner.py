"""Running streaming jobs and reading their results.

Four output styles cover every streaming job in the library:

* **snapshot** – a running aggregate (complete or update mode) whose current
  view is written after every trigger into ``<output>/batch=<id>``.  A replayed
  trigger rewrites its own folder, so recovery never duplicates output; the
  latest folder is the current answer.
* **changes** – a running aggregate (update mode) of which every trigger writes
  only the rows that changed.  The current view is merged when it is read, and
  now and then a trigger stores it whole, so that reading stays cheap.
* **per_batch** – a stateless job whose trigger results are written to
  ``<output>/batch=<id>``; the answer is the union (or a re-aggregation) of all.
* **append** – rows appended to Spark's file sink, whose commit log makes the
  output exactly-once across restarts.

Checkpoints always live under the session's shared scratch folder unless the
caller names one, so a restarted job continues from the last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import scratch_path

#: Triggers between two whole copies of a view that is written as changes.
WHOLE_EVERY = 50


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and output."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamRun:
        base = scratch_path(spark, f"stream-{name}")
        return cls(os.path.join(base, "checkpoint"), os.path.join(base, "output"))


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


@contextmanager
def _at_most_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Lower the session's number of shuffle partitions for a while; a query that starts then keeps it."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, min(int(usual), most))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def _run(writer, trigger: str | None, wait: bool, until_read: bool = False,
         starting: AbstractContextManager = nullcontext()):
    """Start a query and, if asked to, wait for its end.

    ``until_read`` stops a query that a clock triggers once it has taken in all
    that its sources hold.  ``starting`` holds settings for the start alone.
    """
    with starting:
        query = _trigger(writer, trigger).start()
    if until_read:
        query.processAllAvailable()
        query.stop()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_snapshot(stream: DataFrame, run: StreamRun, *, mode: str = "complete",
                 publish: Callable[[DataFrame], DataFrame] | None = None,
                 reused: bool = False, trigger: str | None = None, wait: bool = True, until_read: bool = False,
                 state_partitions: int | None = None):
    """Run a running aggregate and write its published view after every trigger.

    ``publish`` turns the trigger's rows (the whole state in complete mode)
    into the view to store, for example a top-k or a filter.  Set ``reused`` if
    it also runs jobs of its own on them, so that they are computed once.

    ``state_partitions`` is the most parts to keep the state in, for triggers too
    small to pay for the session's usual number.  A checkpoint keeps its first number.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if reused:
            batch.persist()
        view = publish(batch) if publish else batch
        view.write.mode("overwrite").parquet(os.path.join(run.output, f"batch={batch_id}"))
        if reused:
            batch.unpersist()

    writer = (stream.writeStream.outputMode(mode).foreachBatch(write)
              .option("checkpointLocation", run.checkpoint))
    starting = nullcontext() if state_partitions is None else _at_most_partitions(stream.sparkSession, state_partitions)
    return _run(writer, trigger, wait, until_read, starting)


def run_changes(stream: DataFrame, run: StreamRun, keys: list[str], *, whole_every: int = WHOLE_EVERY,
                trigger: str | None = None, wait: bool = True):
    """Run a running aggregate and write the rows that each trigger changed.

    ``keys`` tell its rows apart.  Every ``whole_every`` triggers the merged view
    is stored as well; what is older isn't read again and can be deleted.
    """
    spark, schema = stream.sparkSession, stream.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(run.output, f"batch={batch_id}"))
        if (batch_id + 1) % whole_every == 0:
            current_view(spark, run, schema, keys).write.mode("overwrite").parquet(
                os.path.join(_whole(run), f"batch={batch_id}"))

    writer = (stream.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", run.checkpoint))
    return _run(writer, trigger, wait)


def _whole(run: StreamRun) -> str:
    return f"{run.output}-whole"


def current_view(spark: SparkSession, run: StreamRun, schema, keys: list[str]) -> DataFrame:
    """The newest row of every key that :func:`run_changes` has written."""
    parts = _batch_folders(spark, _whole(run))[-1:]
    since = parts[0][0] if parts else -1
    parts += [(batch, path) for batch, path in _batch_folders(spark, run.output) if batch > since]
    if not parts:
        return spark.createDataFrame([], schema)
    if len(parts) == 1:
        return spark.read.schema(schema).parquet(parts[0][1])
    # folders outside a common base keep their number only in their names
    rows = spark.read.schema(schema).parquet(*(path for _, path in parts))
    batch = F.regexp_extract(F.col("_metadata.file_path"), "batch=([0-9]+)/[^/]*$", 1).cast("long")
    newest = rows.select(F.struct(*rows.columns).alias("row"), batch.alias("batch")).groupBy(
        *(F.col("row")[key].alias(f"key_{key}") for key in keys)).agg(F.max_by("row", "batch").alias("row"))
    return newest.select("row.*")


def run_per_batch(stream: DataFrame, run: StreamRun, transform: Callable[[DataFrame], DataFrame], *,
                  after: Callable[[DataFrame, int], None] | None = None,
                  trigger: str | None = None, skip_empty: bool = True, wait: bool = True):
    """Apply a batch ``transform`` to every micro-batch alone and store each result.

    ``after`` runs once the batch's output is written (for example to store
    consumed offsets), so a failure between the two replays the batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        if after is not None:
            batch.persist()
        transform(batch).write.mode("overwrite").parquet(
            os.path.join(run.output, f"batch={batch_id}"))
        if after is not None:
            after(batch, batch_id)
            batch.unpersist()

    writer = (stream.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", run.checkpoint))
    return _run(writer, trigger, wait)


def run_append(stream: DataFrame, run: StreamRun, *, trigger: str | None = None, wait: bool = True):
    """Append the stream's rows to Parquet files with exactly-once commits."""
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("path", run.output).option("checkpointLocation", run.checkpoint))
    return _run(writer, trigger, wait)


def _batch_folders(spark: SparkSession, output: str) -> list[tuple[int, str]]:
    """Folders of completed triggers, by trigger; one whose write was cut short has no success marker.

    Relies on ``mapreduce.fileoutputcommitter.marksuccessfuljobs``, which is on by default.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("batch=") and fs.exists(marker):
            out.append((int(name[len("batch="):]), status.getPath().toString()))
    return sorted(out)


def latest_snapshot(spark: SparkSession, run: StreamRun, schema) -> DataFrame:
    """The view written by the last completed trigger (empty before the first)."""
    folders = _batch_folders(spark, run.output)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders[-1][1])


def all_batches(spark: SparkSession, run: StreamRun, schema) -> DataFrame:
    """Every per-batch result, with its trigger id in ``batch``."""
    folders = [path for _, path in _batch_folders(spark, run.output)]
    if not folders:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
    return spark.read.schema(schema).option("basePath", run.output).parquet(*folders).withColumn("batch", F.col("batch").cast("long"))


def open_windows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Groups of a stopped windowed job whose window hasn't closed, with their counts so far.

    They are read from the job's state: the columns it groups by, and ``cnt``.
    A later run goes on with them and appends each once it has closed.
    """
    state = spark.read.format("statestore").load(run.checkpoint)
    return state.select("key.*", F.col("value.count").alias("cnt"))


def appended(spark: SparkSession, run: StreamRun, schema) -> DataFrame:
    """All rows committed by an append-mode job."""
    return spark.read.schema(schema).parquet(run.output)
