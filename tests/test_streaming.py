"""Streams equal their batch twins, survive restarts and respect intake limits."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F
from riverbed.session import scratch_path
from riverbed.sources.files import stream_table
from riverbed.streaming import jobs
from riverbed.streaming.runner import StreamRun, appended, latest_snapshot, run_append, run_snapshot

LINE_SCHEMA = "line_id long, arrived_at timestamp, line string"


def write_lines(spark, folder, name, rows):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(path)
    time.sleep(1.1)  # files are taken in modification-time order


def ts(sec):
    return datetime.fromtimestamp(1772409600 + sec, tz=timezone.utc)


def test_running_count_resumes_without_double_counting(spark):
    landing = scratch_path(spark, "landing")
    run = StreamRun.fresh(spark, "restart")
    schema = spark.createDataFrame([], LINE_SCHEMA).schema

    def once():
        lines = stream_table(spark, landing + "/*", schema=schema, files_per_trigger=1)
        run_snapshot(jobs.running_word_count_stream(lines), run)
        return {r.word: r.cnt for r in latest_snapshot(spark, run, "word string, cnt long").collect()}

    write_lines(spark, landing, "a", [(1, ts(0), "x y"), (2, ts(1), "x")])
    write_lines(spark, landing, "b", [(3, ts(2), "y  z"), (4, ts(3), None)])
    assert once() == {"x": 2, "y": 2, "": 1, "z": 1}
    write_lines(spark, landing, "c", [(5, ts(4), "x")])
    assert once() == {"x": 3, "y": 2, "": 1, "z": 1}


def test_per_batch_counts_sum_back_when_a_batch_spans_files(spark):
    landing = scratch_path(spark, "landing")
    write_lines(spark, landing, "a", [(1, ts(0), "x"), (2, ts(1), "x y")])
    write_lines(spark, landing, "b", [(3, ts(1), "x"), (4, ts(2), "y")])
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    run = StreamRun.fresh(spark, "per-batch")
    lines = stream_table(spark, landing + "/*", schema=schema, files_per_trigger=1)
    from riverbed.streaming.runner import all_batches, run_per_batch
    run_per_batch(lines, run, jobs.batch_word_counts)
    got = (all_batches(spark, run, "batch_time timestamp, word string, cnt long")
           .groupBy("batch_time", "word").agg(F.sum("cnt").alias("cnt")).collect())
    assert {(r.word, r.cnt) for r in got} == {("x", 3), ("y", 1)} | {("y", 1)}
    assert sum(r.cnt for r in got) == 5


def test_hot_word_picks_smallest_on_ties(spark):
    landing = scratch_path(spark, "landing")
    write_lines(spark, landing, "a", [(1, ts(0), "b a"), (2, ts(3), ""), (3, ts(4), "z z q")])
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    run = StreamRun.fresh(spark, "hot")
    lines = stream_table(spark, landing + "/*", schema=schema)
    run_snapshot(jobs.windowed_token_counts_stream(lines), run, publish=jobs.hot_word_per_window)
    got = sorted((r.window_start, r.word, r.cnt) for r in latest_snapshot(
        spark, run, "window_start timestamp, window_end timestamp, word string, cnt long").collect())
    assert [(w, c) for _, w, c in got] == [("", 1), ("z", 2)]


def test_watermark_drops_records_that_arrive_too_late(spark):
    landing = scratch_path(spark, "landing")
    rec = "topic string, partition int, offset long, ts timestamp, key binary, value binary"

    def put(name, rows):
        spark.createDataFrame(rows, rec).coalesce(1).write.parquet(os.path.join(landing, name))
        time.sleep(1.1)  # files are taken in modification-time order

    # a record counts as late once the watermark of the trigger before it has passed it
    put("a", [("timed_words", 0, 0, ts(0), None, b"2026-03-02 00:00:00,cat")])
    put("b", [("timed_words", 0, 1, ts(1), None, b"2026-03-02 01:00:00,dog")])
    put("c", [("timed_words", 0, 2, ts(2), None, b"2026-03-02 01:00:05,owl"),
              ("timed_words", 0, 1, ts(1), None, b"2026-03-02 01:00:00,dog")])
    put("d", [("timed_words", 0, 3, ts(3), None, b"2026-03-02 00:00:01,late")])
    schema = spark.read.parquet(landing + "/*").schema
    records = stream_table(spark, landing + "/*", schema=schema, files_per_trigger=1)
    run = StreamRun.fresh(spark, "watermark")
    run_append(jobs.sliding_word_counts_stream(jobs.timed_words_stream(records, watermark="1 minute")), run)
    words = {r.word for r in appended(spark, run, "window_start timestamp, window_end timestamp, "
                                                  "word string, cnt long").collect()}
    assert "cat" in words and "late" not in words
    assert appended(spark, run, "window_start timestamp, window_end timestamp, word string, cnt long"
                    ).where("word = 'cat'").count() == 2
