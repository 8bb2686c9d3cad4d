"""Ratings: parse ``user::item::rating::epoch`` lines, rank items, average users.

The leaderboard is the mean rating of items with more than ``min_count``
ratings.  Counting and averaging are one grouped aggregate with map-side
partial aggregation, so an item that holds a third of all ratings costs a
single combined row per task before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import finite_double, integer_of, piece, split_keep_inner
from riverbed.operators import int_avg_by, top_k
from riverbed.plans import reference_sql as R
from riverbed.plans.common import Outcomes, load, materialize
from riverbed.session import scratch_path
from riverbed.sinks import write_csv

RATING_COLUMNS = ["line_id", "user_id", "item_id", "rate", "time"]


def rating_fields(line: Column) -> dict[str, Column]:
    """Typed fields of one rating line and its well-formedness flag ``ok``."""
    parts = split_keep_inner(line, "::")
    return _fields_of(parts, line.isNotNull())


def _fields_of(parts: Column, present: Column) -> dict[str, Column]:
    rate = finite_double(piece(parts, 2))
    time = integer_of(piece(parts, 3), "long")
    ok = F.coalesce(present & (F.size(parts) == 4) & rate.isNotNull() & time.isNotNull(),
                    F.lit(False))
    return {"user_id": piece(parts, 0), "item_id": piece(parts, 1), "rate": rate,
            "time": time, "ok": ok}


def _split_once(lines: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """The ``::`` split of every line, computed once in a projection of its own."""
    return lines.select(*keep, F.col(line), split_keep_inner(F.col(line), "::").alias("_p"))


def parse_ratings(lines: DataFrame, line: str = "line") -> Outcomes:
    """(ratings, rejected): typed rows of well-formed lines, and the other lines."""
    keep = [c for c in lines.columns if c != line]
    f = _fields_of(F.col("_p"), F.col(line).isNotNull())
    staged = _split_once(lines, line, keep).select(
        *keep, F.col(line), *[v.alias(k) for k, v in f.items()])
    good = keep + ["user_id", "item_id", "rate", "time"]
    return Outcomes(staged, good, keep + [line])


def ratings_only(lines: DataFrame, line: str = "line") -> DataFrame:
    """Well-formed ratings (user_id, item_id, rate, time); other lines dropped."""
    f = _fields_of(F.col("_p"), F.col(line).isNotNull())
    return (_split_once(lines, line, []).select(*[v.alias(k) for k, v in f.items()])
            .where("ok").select("user_id", "item_id", "rate", "time"))


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per item: cnt_num (ratings) and score (mean rating)."""
    return ratings.groupBy("item_id").agg(F.count("rate").alias("cnt_num"),
                                          F.avg("rate").alias("score"))


def leaderboard_order() -> list[Column]:
    """Score descending, then count descending, then item id ascending."""
    return [F.col("score").desc(), F.col("cnt_num").desc(), F.col("item_id").asc()]


def top_rated(ratings: DataFrame, min_count: int = 2000, k: int = 10) -> DataFrame:
    """The ``k`` best-rated items with more than ``min_count`` ratings."""
    stats = item_rating_stats(ratings).where(F.col("cnt_num") > min_count)
    return top_k(stats.select("item_id", "score", "cnt_num"), leaderboard_order(), k)


def user_int_mean_rating(ratings: DataFrame) -> DataFrame:
    """Each user's mean rating truncated toward zero."""
    return int_avg_by(ratings, ["user_id"], "rate", "int_mean")


# --- jobs over a folder of tables -------------------------------------------

def run_ratings_parse(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parse rating_lines; malformed lines are written to a quarantine folder."""
    good = parse_ratings(load(spark, base_dir, "rating_lines", ["line_id", "line"])).stored(spark, "ratings", quarantine)
    return good.select(*RATING_COLUMNS)


def run_top_rated(spark: SparkSession, base_dir: str, min_count: int = 2000, k: int = 10,
                  csv_path: str | None = None) -> DataFrame:
    """The leaderboard, also written as headerless CSV with scores at two decimals."""
    ratings = ratings_only(load(spark, base_dir, "rating_lines", ["line"]))
    board = materialize(spark, top_rated(ratings, min_count, k), "top-rated")
    write_csv(board, csv_path or os.path.join(scratch_path(spark, "top-rated-csv")),
              round_cols={"score": 2})
    return board.orderBy(*leaderboard_order())


def run_item_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = ratings_only(load(spark, base_dir, "rating_lines", ["line"]))
    return item_rating_stats(ratings).select("item_id", "cnt_num", "score")


def run_user_int_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = ratings_only(load(spark, base_dir, "rating_lines", ["line"]))
    return user_int_mean_rating(ratings)


# --- reference SQL (DuckDB) used by the tests -----------------------------------

def _ratings_sql() -> str:
    p = R.jsplit_multi("line", "::")
    return (f"(SELECT line_id, p[1] AS user_id, p[2] AS item_id, {R.number('p[3]')} AS rate, "
            f"{R.integer('p[4]', 'BIGINT')} AS time, len(p) AS n FROM "
            f"(SELECT line_id, line, {p} AS p FROM rating_lines WHERE line IS NOT NULL))")


_WELL_FORMED = f"(SELECT * FROM {_ratings_sql()} WHERE n = 4 AND rate IS NOT NULL AND time IS NOT NULL)"

RATINGS_PARSE_SQL = f"SELECT line_id, user_id, item_id, rate, time FROM {_WELL_FORMED}"

ITEM_RATING_STATS_SQL = (f"SELECT item_id, count(*) AS cnt_num, avg(rate) AS score "
                         f"FROM {_WELL_FORMED} GROUP BY item_id")

TOP_RATED_SQL = (f"SELECT item_id, avg(rate) AS score, count(*) AS cnt_num FROM {_WELL_FORMED} "
                 f"GROUP BY item_id HAVING count(*) > 2000 "
                 f"ORDER BY score DESC, cnt_num DESC, item_id LIMIT 10")

USER_INT_MEAN_RATING_SQL = (f"SELECT user_id, CAST(trunc(sum(rate) / count(*)) AS BIGINT) AS int_mean "
                            f"FROM {_WELL_FORMED} GROUP BY user_id")
