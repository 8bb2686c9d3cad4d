"""Streaming versions of the jobs.

Each ``*_stream`` function takes a streaming DataFrame (lines, JSON payloads
or broker records) and returns the running aggregate; a ``publish`` function,
where needed, turns the aggregate's state into the view emitted after every
trigger.  ``run_*`` functions read a table of a folder as a stream, run the
job until the input is consumed, and return the final view.  On a live
source (socket, Kafka, a landing folder) the same functions run with a
processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions import first_field, piece, split_keep_inner, strip_control
from riverbed.functions import exact_decimal, finite_double
from riverbed.operators import approx_distinct
from riverbed.plans import devices as devices_plan
from riverbed.plans import geoip, members as members_plan, orders as orders_plan
from riverbed.plans import ratings as ratings_plan
from riverbed.plans import weblog
from riverbed.plans.records import TIMED_WORDS_TOPIC, timed_word_fields
from riverbed.plans.text import tokens
from riverbed.session import table_path
from riverbed.sources.files import stream_table
from riverbed.sources.records import RECORD_COLUMNS, RECORD_KEY, distinct_records, topic, utf8_value
from riverbed.sources.replay import stream_replay
from riverbed.streaming.runner import (
    StreamRun,
    appended,
    current_view,
    latest_snapshot,
    open_windows,
    run_append,
    run_changes,
    run_snapshot,
)


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir`` read as a stream of its rows."""
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    # a glob lets the file source accept a single-file table as well as a folder
    return stream_table(spark, path + "*", files_per_trigger=files_per_trigger, schema=schema)


# --- words --------------------------------------------------------------------

def running_word_count_stream(lines: DataFrame, line: str = "line", preset: str = "raw") -> DataFrame:
    """Cumulative token counts (state: one row per distinct word)."""
    return tokens(lines, line, preset).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def batch_word_counts(batch: DataFrame, line: str = "line", time: str = "arrived_at",
                      seconds: int = 2) -> DataFrame:
    """Raw token counts per arrival batch (``time`` floored to ``seconds``) of one micro-batch."""
    t = tokens(batch, line, "raw", carry=[time])
    return (t.groupBy(F.window(time, f"{seconds} seconds").start.alias("batch_time"), "word")
            .agg(F.count(F.lit(1)).alias("cnt")))


def closed_batch_counts_stream(lines: DataFrame, line: str = "line", time: str = "arrived_at",
                               seconds: int = 2, delay: str = "2 seconds") -> DataFrame:
    """Raw token counts per arrival batch, each given out once: when a line ``delay`` past its end has arrived.

    State holds the batches that are still open.
    """
    counts = windowed_token_counts_stream(lines.where(F.col(line).isNotNull()), line, time, f"{seconds} seconds", delay)
    return counts.select(F.col("window.start").alias("batch_time"), "word", "cnt")


def windowed_token_counts_stream(lines: DataFrame, line: str = "line", time: str = "arrived_at",
                                 size: str = "4 seconds", watermark: str | None = None) -> DataFrame:
    """Raw token counts per tumbling ``size`` window of ``time``."""
    if watermark:
        lines = lines.withWatermark(time, watermark)
    t = tokens(lines, line, "raw", carry=[time])
    return t.groupBy(F.window(time, size).alias("window"), "word").agg(F.count(F.lit(1)).alias("cnt"))


def hot_word_per_window(window_counts: DataFrame) -> DataFrame:
    """The commonest word of every window (ties to the smallest word)."""
    best = F.min_by(F.struct("word", "cnt"), F.struct((-F.col("cnt")).alias("n"), F.col("word")))
    return (window_counts.groupBy("window").agg(best.alias("_b"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    F.col("_b.word").alias("word"), F.col("_b.cnt").alias("cnt")))


def closed_hot_words_stream(lines: DataFrame, line: str = "line", time: str = "arrived_at",
                            size: str = "4 seconds", delay: str = "4 seconds") -> DataFrame:
    """The commonest word of every window, once a line ``delay`` past the window has arrived.

    State holds open windows only.
    """
    counts = windowed_token_counts_stream(lines.where(F.col(line).isNotNull()), line, time, size, watermark=delay)
    timed = counts.select(F.window_time("window").alias("_at"), "word", "cnt")
    return hot_word_per_window(timed.withColumn("window", F.window("_at", size)))


def timed_words_stream(records: DataFrame, *, watermark: str | None = None) -> DataFrame:
    """(event_time, word) rows of the ``timed_words`` topic, each record once.

    With ``watermark`` the copies are removed after the event-time watermark
    is set, keyed by record and event time, so the removal state is dropped
    once the watermark passes and records later than the watermark are dropped.
    """
    ok, event_time, words = timed_word_fields(utf8_value())
    key = ["topic", "partition", "offset"]
    if watermark:
        parsed = (topic(records, TIMED_WORDS_TOPIC)
                  .select(*key, ok.alias("ok"), event_time.alias("event_time"), words.alias("_w"))
                  .where("ok").withWatermark("event_time", watermark)
                  .dropDuplicates(key + ["event_time"]))
    else:
        parsed = (distinct_records(topic(records, TIMED_WORDS_TOPIC))
                  .select(ok.alias("ok"), event_time.alias("event_time"), words.alias("_w"))
                  .where("ok"))
    return parsed.select("event_time", F.explode("_w").alias("word"))


def sliding_word_counts_stream(words: DataFrame, size: str = "3 seconds",
                               slide: str = "2 seconds") -> DataFrame:
    """Counts per sliding event-time window ``[start, start + size)`` and word.

    Windows are finalised by a watermark set on ``words`` (see
    :func:`timed_words_stream`); without one, every window stays open.
    """
    return (words.groupBy(F.window("event_time", size, slide).alias("window"), "word")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "word", "cnt"))


# --- ratings, referrers, traffic ---------------------------------------------------

def leaderboard_stream(lines: DataFrame, line: str = "line") -> DataFrame:
    return ratings_plan.item_rating_stats(ratings_plan.ratings_only(lines, line))


def publish_leaderboard(min_count: int = 2000, k: int = 10):
    def publish(stats: DataFrame) -> DataFrame:
        return (stats.where(F.col("cnt_num") > min_count).select("item_id", "score", "cnt_num")
                .orderBy(*ratings_plan.leaderboard_order()).limit(k))
    return publish


def referrer_counts_stream(log: DataFrame, line: str = "line") -> DataFrame:
    return weblog.referrers(log, line).groupBy("referrer").agg(F.count(F.lit(1)).alias("cnt"))


def publish_top(key: str, k: int = 10):
    def publish(counts: DataFrame) -> DataFrame:
        return counts.orderBy(F.col("cnt").desc(), F.col(key).asc()).limit(k)
    return publish


def visitor_counts_stream(log: DataFrame, line: str = "line") -> DataFrame:
    """Lines per visitor (null for space-only lines); the state behind exact traffic."""
    return (log.where(F.col(line).isNotNull())
            .groupBy(first_field(F.col(line)).alias("visitor")).agg(F.count(F.lit(1)).alias("lines")))


def publish_traffic(counts: DataFrame) -> DataFrame:
    return counts.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("pv"),
                      F.count("visitor").alias("uv"))


def approx_traffic_stream(log: DataFrame, line: str = "line") -> DataFrame:
    """Exact page views and approximate unique visitors in a fixed-size state."""
    return log.agg(F.count(line).alias("pv"),
                   approx_distinct(first_field(F.col(line))).alias("uv_approx"))


# --- orders -------------------------------------------------------------------------

def _csv_orders(records: DataFrame, province: Column, exact: Column, amount: Column, ok: Column,
                dedup_within: str | None) -> DataFrame:
    """Valid CSV orders, each record once; only numbers and keys are shuffled for that."""
    orders = topic(records, orders_plan.CSV_TOPIC).select(
        *RECORD_KEY, "ts", province.alias("province"), exact.alias("exact"), amount.alias("amount"), ok.alias("ok"))
    return distinct_records(orders.where("ok").drop("ok"), within=dedup_within)


def province_revenue_stream(records: DataFrame, *, dedup_within: str | None = None) -> DataFrame:
    """Running exact revenue per province written as text, untrimmed."""
    parts = split_keep_inner(utf8_value(), ",")
    amount = finite_double(piece(parts, 2))
    ok = (F.size(split_keep_inner(strip_control(utf8_value()), ",")) == 3) & amount.isNotNull()
    orders = _csv_orders(records, piece(parts, 1), exact_decimal(piece(parts, 2)), amount, ok, dedup_within)
    return (orders.groupBy("province").agg(*orders_plan.money_sums())
            .select("province", orders_plan.money_total().alias("total")))


def _integer_province_orders(records: DataFrame, dedup_within: str | None) -> DataFrame:
    f = orders_plan.csv_order_fields(utf8_value())
    return _csv_orders(records, f["province"], f["amount_exact"], f["amount"], f["ok"], dedup_within)


def province_revenue_int_stream(records: DataFrame, *, dedup_within: str | None = None) -> DataFrame:
    """Running exact revenue per integer province of well-formed CSV orders."""
    return (_integer_province_orders(records, dedup_within).groupBy("province").agg(*orders_plan.money_sums())
            .select("province", orders_plan.money_total().alias("total")))


def revenue_per_batch_stream(records: DataFrame, seconds: int = 5, *, dedup_within: str | None = None) -> DataFrame:
    """Revenue per province and ``seconds``-long batch of record time, named by the batch's end."""
    return (_integer_province_orders(records, dedup_within)
            .groupBy(F.window("ts", f"{seconds} seconds").alias("window"), "province")
            .agg(*orders_plan.money_sums()))


def publish_revenue_history(batches: DataFrame) -> DataFrame:
    """Each province's total up to and including every batch that brought it orders."""
    so_far = Window.partitionBy("province").orderBy("window").rowsBetween(Window.unboundedPreceding, 0)
    total = orders_plan.money_total(F.sum("_exact").over(so_far), F.sum("_large").over(so_far))
    return batches.select(F.col("window.end").alias("batch_time"), "province", total.alias("total"))


def publish_above(above: int = 10):
    def publish(totals: DataFrame) -> DataFrame:
        return totals.where(F.col("province") > above)
    return publish


def order_filter_stream(records: DataFrame, max_province: float = 10, min_price: float = 50, *,
                        dedup_within: str | None = None) -> DataFrame:
    recs = distinct_records(topic(records, orders_plan.JSON_TOPIC), within=dedup_within)
    return orders_plan.order_filter(recs, max_province, min_price)


# --- members, devices, geo ------------------------------------------------------------

def hobby_ranking_stream(payloads: DataFrame, below: int = 25) -> DataFrame:
    return members_plan.hobby_counts(members_plan.members(payloads), below)


def publish_hobby_ranking(counts: DataFrame) -> DataFrame:
    return counts.orderBy(*members_plan.hobby_order())


def device_stats_stream(payloads: DataFrame, threshold: float = 10) -> DataFrame:
    return devices_plan.strong_device_stats(devices_plan.devices(payloads), threshold)


def ip_hotspots_stream(hit_lines: DataFrame) -> DataFrame:
    """Running hits per address, to be located once per trigger by ``located_hits``."""
    return geoip.parse_http_hits(hit_lines).groupBy("ip_num").agg(F.count(F.lit(1)).alias("_n"))


def located_hits(per_address: DataFrame, ranges: DataFrame) -> DataFrame:
    """Hits per coordinate pair from hits per address."""
    located = geoip.locate_counts(per_address, ranges)
    return located.groupBy("longitude", "latitude").agg(F.sum("_n").alias("cnt"))


# --- jobs over a folder of tables --------------------------------------------------------
#
# ``earlier`` names the checkpoint and output of a stopped run, which then goes on
# with the input that it hasn't read.

def run_stream_running_word_count(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    """Cumulative counts; every trigger writes the words whose count it changed."""
    run = earlier or StreamRun.fresh(spark, "running-word-count")
    run_changes(running_word_count_stream(table_stream(spark, base_dir, "text_lines")), run, ["word"])
    return current_view(spark, run, "word string, cnt long", ["word"])


def run_stream_batch_word_count(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    """Counts of the arrival batches that have closed, and those of the last ones as far as they were read."""
    run = earlier or StreamRun.fresh(spark, "batch-word-count")
    lines = table_stream(spark, base_dir, "text_lines").select("arrived_at", "line")
    run_append(closed_batch_counts_stream(lines), run)
    unfinished = open_windows(spark, run).select(F.col("window.start").alias("batch_time"), "word", "cnt")
    return appended(spark, run, "batch_time timestamp, word string, cnt long").union(unfinished)


def run_stream_hot_word(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "hot-word")
    counts = windowed_token_counts_stream(table_stream(spark, base_dir, "text_lines"))
    run_snapshot(counts, run, publish=hot_word_per_window)
    return latest_snapshot(
        spark, run, "window_start timestamp, window_end timestamp, word string, cnt long")


def run_stream_hot_word_watermark(spark: SparkSession, base_dir: str, delay: str = "4 seconds", *,
                                  earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "hot-word-watermark")
    run_append(closed_hot_words_stream(table_stream(spark, base_dir, "text_lines"), delay=delay), run)
    return appended(spark, run, "window_start timestamp, window_end timestamp, word string, cnt long")


def run_stream_windowed_word_count(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "windowed-word-count")
    counts = sliding_word_counts_stream(timed_words_stream(table_stream(spark, base_dir, "topic_records")))
    run_snapshot(counts, run, publish=lambda df: df.orderBy("window_start", "word"))
    return latest_snapshot(
        spark, run, "window_start timestamp, window_end timestamp, word string, cnt long"
    ).orderBy("window_start", "word")


def run_stream_windowed_word_count_watermark(spark: SparkSession, base_dir: str,
                                             watermark: str = "5 minutes", *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "windowed-word-count-watermark")
    words = timed_words_stream(table_stream(spark, base_dir, "topic_records"), watermark=watermark)
    run_append(sliding_word_counts_stream(words), run)
    return appended(spark, run, "window_start timestamp, window_end timestamp, word string, cnt long")


def run_stream_rating_leaderboard(spark: SparkSession, base_dir: str, min_count: int = 2000,
                                  k: int = 10, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "rating-leaderboard")
    stats = leaderboard_stream(table_stream(spark, base_dir, "rating_lines"))
    run_snapshot(stats, run, publish=publish_leaderboard(min_count, k))
    return latest_snapshot(spark, run, "item_id string, score double, cnt_num long").orderBy(
        *ratings_plan.leaderboard_order())


def run_stream_top_referrers(spark: SparkSession, base_dir: str, k: int = 10, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "top-referrers")
    counts = referrer_counts_stream(table_stream(spark, base_dir, "access_log"))
    run_snapshot(counts, run, publish=publish_top("referrer", k))
    return latest_snapshot(spark, run, "referrer string, cnt long").orderBy(
        F.col("cnt").desc(), F.col("referrer").asc())


def run_stream_site_traffic(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "site-traffic")
    run_snapshot(visitor_counts_stream(table_stream(spark, base_dir, "access_log")), run,
                 publish=publish_traffic)
    return latest_snapshot(spark, run, "pv long, uv long")


def run_stream_unique_visitors_approx(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "unique-visitors-approx")
    run_snapshot(approx_traffic_stream(table_stream(spark, base_dir, "access_log")), run)
    return latest_snapshot(spark, run, "pv long, uv_approx long")


def run_stream_province_revenue(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "province-revenue")
    run_snapshot(province_revenue_stream(table_stream(spark, base_dir, "topic_records")), run)
    return latest_snapshot(spark, run, "province string, total double")


def run_stream_province_revenue_above(spark: SparkSession, base_dir: str, above: int = 10, max_per_partition: int = 50,
                                      trigger: str = "5 seconds", *, state_partitions: int = 8,
                                      earlier: StreamRun | None = None) -> DataFrame:
    """Revenue of provinces above a number, from the recorded order topic at the pace of a live one.

    A trigger takes at most ``max_per_partition`` records of each partition.  So few
    don't pay for many ``state_partitions``, with which triggers would fall behind
    the clock; raise both together.
    """
    run = earlier or StreamRun.fresh(spark, "province-revenue-above")
    records = stream_replay(spark, table_path(base_dir, "topic_records"), orders_plan.CSV_TOPIC, max_per_partition)
    run_snapshot(province_revenue_int_stream(records), run, publish=publish_above(above), trigger=trigger, until_read=True,
                 state_partitions=state_partitions)
    return latest_snapshot(spark, run, "province int, total double")


def run_stream_revenue_history(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    """Running totals per batch.  A trigger writes the batches that it brought orders, also late ones."""
    run = earlier or StreamRun.fresh(spark, "revenue-history")
    batches = revenue_per_batch_stream(table_stream(spark, base_dir, "topic_records"))
    keys = ["window", "province"]
    run_changes(batches, run, keys)
    return publish_revenue_history(current_view(spark, run, batches.schema, keys))


def run_stream_topic_archive(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    """Every record of every topic once, appended to an archive as it first arrives."""
    run = earlier or StreamRun.fresh(spark, "topic-archive")
    records = table_stream(spark, base_dir, "topic_records").select(*RECORD_COLUMNS)
    run_append(distinct_records(records), run)
    return appended(spark, run, records.schema)


def run_stream_order_filter(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "order-filter")
    run_append(order_filter_stream(table_stream(spark, base_dir, "topic_records")), run)
    return appended(spark, run, "key string, value string")


def run_stream_hobby_ranking(spark: SparkSession, base_dir: str, below: int = 25, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "hobby-ranking")
    payloads = table_stream(spark, base_dir, "member_json").select("payload")
    run_snapshot(hobby_ranking_stream(payloads, below), run, publish=publish_hobby_ranking)
    return latest_snapshot(spark, run, "hobby string, cnt long").orderBy(*members_plan.hobby_order())


def run_stream_device_stats(spark: SparkSession, base_dir: str, threshold: float = 10, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "device-stats")
    payloads = table_stream(spark, base_dir, "device_json").select("payload")
    run_snapshot(device_stats_stream(payloads, threshold), run)
    return latest_snapshot(spark, run, "device_type string, cnt long, avg_signal double")


def run_stream_ip_hotspots(spark: SparkSession, base_dir: str, *, earlier: StreamRun | None = None) -> DataFrame:
    run = earlier or StreamRun.fresh(spark, "ip-hotspots")
    hits = table_stream(spark, base_dir, "http_hits").select("line")
    ranges = geoip.load_ranges(spark, base_dir)
    run_snapshot(ip_hotspots_stream(hits), run, publish=lambda counts: located_hits(counts, ranges))
    return latest_snapshot(spark, run, "longitude string, latitude string, cnt long")
