"""Exact unique visitors of any period, from one stored set of visitors per day.

Visitors are numbered once, and a day's set is a bitmap over their numbers.
Sets of several days combine by a bitwise "or", so a period's visitors are
counted without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.numbering import numbered
from riverbed.plans.common import load, materialize
from riverbed.plans.weblog import DAILY_VISITS_SQL, daily_visits


def daily_visitor_sets(spark: SparkSession, log: DataFrame, line: str = "line") -> DataFrame:
    """Store the visitors of every day: ``day, bucket, visitors``, a bitmap of 32,768 visitors in each row.

    A day takes one bit per visitor of the whole log at most, whatever the
    number of its lines.
    """
    visits = materialize(spark, daily_visits(log, line).distinct(), "daily-visits")
    numbers = numbered(materialize(spark, visits.select("visitor").distinct().withColumn(
        "at", F.monotonically_increasing_id()), "visitors"), "at", "number")
    sets = (visits.join(numbers, "visitor").groupBy("day", F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors")))
    return materialize(spark, sets, "visitor-sets")


def period_unique_visitors(sets: DataFrame) -> DataFrame:
    """Distinct visitors from each day to the same or each later day that has a set.

    For every first day the sets of the days after it are added one by one, and
    the visitors that each day brings are summed up.
    """
    days = [r.day for r in sets.select("day").distinct().collect()]  # one value per calendar day
    starts = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda first: first <= F.col("day"))
    so_far = Window.partitionBy("first_day", "bucket").orderBy("day")
    counted = sets.withColumn("first_day", F.explode(starts)).withColumn("n", F.bitmap_count(
        F.bitmap_or_agg("visitors").over(so_far.rowsBetween(Window.unboundedPreceding, 0))))
    gained = counted.withColumn("gained", F.col("n") - F.lag("n", 1, 0).over(so_far))
    per_day = gained.groupBy("first_day", F.col("day").alias("last_day")).agg(F.sum("gained").alias("gained"))
    total = F.sum("gained").over(Window.partitionBy("first_day").orderBy("last_day"))
    return per_day.select("first_day", "last_day", total.alias("visitors"))


def run_period_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique visitors of the access log for every period of whole days."""
    return period_unique_visitors(daily_visitor_sets(spark, load(spark, base_dir, "access_log", ["line"])))


# --- reference SQL (DuckDB) used by the tests -----------------------------------

PERIOD_UNIQUE_VISITORS_SQL = (
    f"WITH v AS (SELECT DISTINCT day, visitor FROM {DAILY_VISITS_SQL} WHERE day IS NOT NULL), "
    "d AS (SELECT DISTINCT day FROM v) "
    "SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT v.visitor) AS visitors "
    "FROM d a JOIN d b ON a.day <= b.day JOIN v ON v.day BETWEEN a.day AND b.day GROUP BY ALL")
