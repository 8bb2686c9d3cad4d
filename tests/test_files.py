"""Plain file readers, the console sink, time formatting and numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riverbed import session
from riverbed.functions import parse as P
from riverbed.operators.numbering import numbered
from riverbed.plans.common import materialize
from riverbed.session import scratch_path
from riverbed.sinks import write_console
from riverbed.sources import from_rows, read_json, read_lines, stream_json_dir


def test_lines_and_rows(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\n\n two \n")
    assert [r.value for r in read_lines(spark, str(tmp_path)).collect()] == ["one", "", " two "]
    rows = from_rows(spark, [(1, "a"), (2, None)], "n int, s string", partitions=3)
    assert rows.rdd.getNumPartitions() == 3 and sorted(map(tuple, rows.collect())) == [(1, "a"), (2, None)]


def test_json_files_and_streams(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"n":1,"s":"x"}\n{"n":2}\n')
    schema = "n long, s string"
    for read in (read_json(spark, str(tmp_path)), read_json(spark, str(tmp_path), schema)):
        assert sorted(map(tuple, read.select("n", "s").collect())) == [(1, "x"), (2, None)]
    stream = stream_json_dir(spark, str(tmp_path), schema)
    query = write_console(stream.groupBy("s").agg(F.sum("n").alias("total"))).option(
        "checkpointLocation", scratch_path(spark, "console")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.exception() is None
    shown = [(p["sink"]["description"].split("$")[0], p["sink"]["numOutputRows"]) for p in query.recentProgress if p["numInputRows"]]
    assert shown == [("org.apache.spark.sql.execution.streaming.ConsoleTable", 2)], shown


def test_numbers_have_no_gaps(spark):
    rows = [(f"v{i}",) for i in random.Random(1).sample(range(1000), 200)]
    stored = materialize(spark, spark.createDataFrame(rows, "v string").repartition(7).withColumn(
        "at", F.monotonically_increasing_id()), "ids")
    found = numbered(stored, "at", "n")
    assert found.columns == ["v", "n"]
    assert sorted(r.n for r in found.collect()) == list(range(1, 201))
    assert numbered(stored.limit(0), "at", "n").collect() == []


def test_times_are_written_in_the_session_zone(spark):
    text = "2024-02-29 23:59:59"
    df = spark.createDataFrame([(text,)], "t string").select(F.unix_millis(P.parse_time("t")).alias("at"))
    df = materialize(spark, df, "times")
    assert df.select(P.format_time("at")).first()[0] == text
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert df.select(P.format_time("at")).first()[0] == "2024-03-01 07:59:59"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_scratch_paths_from_a_file_uri_have_one_leading_slash(monkeypatch):
    for root in ("file:///shared/scratch", "file:/shared/scratch", "/shared/scratch"):
        monkeypatch.setattr(session, "scratch_root", lambda spark, root=root: root)
        assert session.scratch_path(None, "words").startswith("/shared/scratch/words-")
