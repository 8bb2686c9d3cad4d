"""Course popularity: visits per course and teacher from visited course URLs.

The visit counts are one aggregate on (course, name); the winners per course
are picked from that small aggregated table, so the window never sees raw
visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import url_course_and_name
from riverbed.operators import count_by, top_n_per_group, top_per_group_with_ties
from riverbed.plans import reference_sql as R
from riverbed.plans.common import load


def course_urls(urls: DataFrame, line: str = "line") -> DataFrame:
    """(carried columns..., course, name) of the URLs that name a course and teacher."""
    kept, course, name = url_course_and_name(F.col(line))
    carry = [c for c in urls.columns if c != line]
    return (urls.select(*carry, kept.alias("_kept"), course.alias("course"), name.alias("name"))
            .where(F.coalesce(F.col("_kept"), F.lit(False))).drop("_kept"))


def course_teacher_counts(urls: DataFrame, line: str = "line") -> DataFrame:
    """Visits per course and teacher name."""
    return count_by(course_urls(urls.select(line), line), ["course", "name"])


def top_teacher(urls: DataFrame, line: str = "line") -> DataFrame:
    """The most visited name over all courses; ties go to the smallest name."""
    counts = count_by(course_urls(urls.select(line), line).select("name"), ["name"])
    return counts.orderBy(F.col("cnt").desc(), F.col("name").asc()).limit(1)


def top_teacher_per_course(urls: DataFrame, line: str = "line") -> DataFrame:
    """One winner per course; ties go to the smallest name."""
    counts = course_teacher_counts(urls, line)
    return top_n_per_group(counts, ["course"], [F.col("cnt").desc(), F.col("name").asc()], 1)


def top_teachers_with_ties(urls: DataFrame, line: str = "line") -> DataFrame:
    """Every teacher reaching the highest count of their course."""
    counts = course_teacher_counts(urls, line)
    return top_per_group_with_ties(counts, ["course"], "cnt").select("course", "cnt", "name")


# --- jobs over a folder of tables -------------------------------------------

def _urls(spark: SparkSession, base_dir: str, columns=("line",)) -> DataFrame:
    return load(spark, base_dir, "course_urls", list(columns))


def run_course_url_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return course_urls(_urls(spark, base_dir, ("line_id", "line"))).select("line_id", "course", "name")


def run_course_teacher_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return course_teacher_counts(_urls(spark, base_dir))


def run_top_teacher(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_teacher(_urls(spark, base_dir))


def run_top_teacher_per_course(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_teacher_per_course(_urls(spark, base_dir)).select("course", "name", "cnt")


def run_top_teachers_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_teachers_with_ties(_urls(spark, base_dir))


# --- reference SQL (DuckDB) used by the tests -----------------------------------

_PARTS = R.jsplit("substr(line, strpos(line, '//') + 2)", "/")
_COURSE_URLS = (f"(SELECT line_id, split_part(p[1], '.', 1) AS course, p[2] AS name FROM "
                f"(SELECT line_id, line, {_PARTS} AS p FROM course_urls WHERE line IS NOT NULL "
                f"AND contains(line, '/') AND contains(line, '//') AND contains(line, '.')) "
                f"WHERE len(p) >= 2)")

COURSE_URL_PARSE_SQL = f"SELECT line_id, course, name FROM {_COURSE_URLS}"

COURSE_TEACHER_COUNTS_SQL = f"SELECT course, name, count(*) AS cnt FROM {_COURSE_URLS} GROUP BY ALL"

TOP_TEACHER_SQL = (f"SELECT name, count(*) AS cnt FROM {_COURSE_URLS} GROUP BY name "
                   f"ORDER BY cnt DESC, name LIMIT 1")

TOP_TEACHER_PER_COURSE_SQL = (
    f"SELECT course, name, cnt FROM (SELECT *, row_number() OVER (PARTITION BY course ORDER BY cnt DESC, name) AS rn "
    f"FROM ({COURSE_TEACHER_COUNTS_SQL})) WHERE rn = 1")

TOP_TEACHERS_WITH_TIES_SQL = (
    f"SELECT course, cnt, name FROM (SELECT *, max(cnt) OVER (PARTITION BY course) AS m "
    f"FROM ({COURSE_TEACHER_COUNTS_SQL})) WHERE cnt = m")
