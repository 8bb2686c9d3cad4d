"""Reports on hand-made rows: sessions, searches, consumer lag, very large amounts, device state."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from riverbed.functions import parse_time
from riverbed.operators import approx_distinct, approx_top_k, sessionize
from riverbed.session import scratch_path

RECORDS = "topic string, partition int, offset long, ts timestamp, key binary, value binary"


def at(seconds):
    return datetime.fromtimestamp(1772409600 + seconds, tz=timezone.utc)


def test_session_ends_only_after_more_than_the_gap(spark):
    rows = [("a", at(s), i) for i, s in enumerate([1799, 0, 3599, 5400, 5400, 9000])] + [(None, at(5), 9)]
    got = sessionize(spark.createDataFrame(rows, "who string, ts timestamp, id int"), "who", "ts", 1800,
                     F.struct("ts", "id"))
    sessions = {(r.who, r.start.timestamp() - at(0).timestamp(), r.events, r.first.id) for r in got.collect()}
    assert sessions == {("a", 0, 3, 1), ("a", 5400, 2, 3), ("a", 9000, 1, 5), (None, 5, 1, 9)}


def test_sessions_equal_a_walk_over_sorted_times(spark):
    rng = random.Random(5)
    times = sorted(rng.randrange(400_000) for _ in range(600))
    want, last = [], None
    for t in times:
        if last is None or t - last > 1800:
            want.append(0)
        want[-1] += 1
        last = t
    df = spark.createDataFrame([("v", at(t)) for t in times], "who string, ts timestamp")
    got = sessionize(df, "who", "ts", 1800, F.col("ts")).orderBy("start").collect()
    assert [r.events for r in got] == want


def test_approximate_counts_stay_within_their_error_over_many_values(spark):
    n = 200_000
    values = spark.range(n).select(F.concat(F.lit("v"), "id").alias("v"))
    estimate = values.agg(approx_distinct(F.col("v")).alias("n")).first().n
    assert estimate != n and abs(estimate - n) < 0.05 * n
    # ten common values among far more rare ones than the sketch has counters
    common = spark.range(10).select(F.explode(F.array_repeat(F.concat(F.lit("top"), "id"),
                                                             (4000 + F.col("id") * 100).cast("int"))).alias("v"))
    got = {r.v: r.cnt_approx for r in approx_top_k(values.union(common), "v", 10).collect()}
    assert set(got) == {f"top{i}" for i in range(10)}
    assert all(abs(got[f"top{i}"] - (4000 + 100 * i)) <= 0.001 * (n + 44_500) for i in range(10))
