"""Web access logs: parsing, page views, unique visitors and referrers.

The log is the largest input and one crawler may write a large share of its
lines.  Every report here is a grouped aggregate with map-side combining, so
the crawler's lines collapse inside each task before any shuffle; exact
distinct counts first aggregate by visitor (one row per visitor per task),
and the approximate forms keep a fixed-size sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import MONTHS, first_field, parse_zoned_time, piece, split_keep_inner, utc_day
from riverbed.operators import approx_distinct, approx_top_k, sessionize
from riverbed.plans import reference_sql as R
from riverbed.plans.common import Outcomes, load

_MONTH = "(?:" + "|".join(MONTHS) + ")"
# address - - [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD path protocol" status bytes "referrer" "agent"
COMBINED_LOG = (
    r'^([^ ]+) - - \[([0-9]{2}/' + _MONTH + r'/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\] '
    r'"([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+) "([^"]*)" "([^"]*)"\z')
ACCESS_COLUMNS = ["line_id", "visitor", "ts", "method", "path", "status", "bytes",
                  "referrer", "agent"]


def parse_access_log(log: DataFrame, line: str = "line") -> Outcomes:
    """(requests, rejected) for combined-format lines.

    One regex pass rewrites a matching line into its ten fields joined by
    U+0001 and one split takes them apart, in a projection of its own so the
    fields are computed once per line.  Only a line whose fields hold that
    character falls back to extracting each field with its own regex pass.
    """
    c = F.col(line)
    keep = [x for x in log.columns if x != line]
    joined = F.regexp_replace(c, COMBINED_LOG, "\u0001".join(f"${i}" for i in range(1, 11)))
    split_once = log.select(*keep, c, c.rlike(COMBINED_LOG).alias("_shape"),
                            F.split(joined, "\u0001", -1).alias("_f"))
    fields = F.col("_f")

    def g(i):
        return F.when(F.size(fields) == 10, F.get(fields, F.lit(i - 1))).otherwise(
            F.regexp_extract(c, COMBINED_LOG, i))

    typed = split_once.select(
        *keep, c, "_shape",
        g(1).alias("visitor"), parse_zoned_time(g(2), g(3)).alias("ts"), g(4).alias("method"),
        g(5).alias("path"), g(7).try_cast("int").alias("status"), g(8).try_cast("long").alias("bytes"),
        g(9).alias("referrer"), g(10).alias("agent"))
    staged = typed.withColumn("ok", F.coalesce(
        F.col("_shape") & F.col("ts").isNotNull() & F.col("bytes").isNotNull(), F.lit(False)))
    good = keep + [x for x in ACCESS_COLUMNS if x not in keep]
    return Outcomes(staged, good, keep + [line])


def site_traffic(log: DataFrame, line: str = "line") -> DataFrame:
    """Page views (non-null lines) and unique visitors (distinct first fields), one pass."""
    return log.agg(F.count(line).alias("pv"),
                   F.count_distinct(first_field(F.col(line))).alias("uv"))


def referrers(log: DataFrame, line: str = "line") -> DataFrame:
    """Referrer field (piece 10 of the space split) of lines that have one longer than 3."""
    parts = split_keep_inner(F.col(line), " ")
    ref = piece(parts, 10)
    return (log.where(F.col(line).isNotNull())
            .select(ref.alias("referrer"))
            .where(F.length("referrer") > 3))


def top_referrers(log: DataFrame, line: str = "line", k: int = 10) -> DataFrame:
    """The ``k`` commonest referrers, ties by referrer."""
    counts = referrers(log, line).groupBy("referrer").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(F.col("cnt").desc(), F.col("referrer").asc()).limit(k)


def top_referrers_approx(log: DataFrame, line: str = "line", k: int = 10) -> DataFrame:
    """Approximate ``k`` commonest referrers from a bounded-memory sketch."""
    return approx_top_k(referrers(log, line), "referrer", k)


def request_time(parts: Column) -> Column:
    """Instant of a space-split line's bracketed time and zone, null where either is malformed."""
    time_piece, zone_piece = piece(parts, 3), piece(parts, 4)
    time_ok = time_piece.rlike(r"^\[[0-9]{2}/" + _MONTH + r"/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    zone_ok = zone_piece.rlike(r"^[+-][0-9]{4}\]\z")
    ts = parse_zoned_time(F.substr(time_piece, F.lit(2)), F.substr(zone_piece, F.lit(1), F.lit(5)))
    return F.when(time_ok & zone_ok, ts)


def daily_visits(log: DataFrame, line: str = "line") -> DataFrame:
    """(day, visitor) of every line whose bracketed time and zone parse."""
    parts = F.split(F.col(line), " ", -1)
    return (log.where(F.col(line).isNotNull())
            .select(piece(parts, 0).alias("visitor"), utc_day(request_time(parts)).alias("day"))
            .where(F.col("day").isNotNull()))


def daily_site_traffic(log: DataFrame, line: str = "line") -> DataFrame:
    """Page views and exact unique visitors per UTC day of the request time."""
    return daily_visits(log, line).groupBy("day").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("visitor").alias("uv"))


def daily_unique_visitors_approx(log: DataFrame, line: str = "line") -> DataFrame:
    """Exact page views and HyperLogLog++ unique visitors per UTC day."""
    return daily_visits(log, line).groupBy("day").agg(
        F.count(F.lit(1)).alias("pv"), approx_distinct(F.col("visitor")).alias("uv_approx"))


def visitor_sessions(log: DataFrame, line: str = "line", gap: int = 1800) -> DataFrame:
    """Visits: each visitor's requests up to a silence of more than ``gap`` seconds.

    The entry page is the path of the first request, the smallest ``line_id``
    deciding between equal times.
    """
    parts = split_keep_inner(F.col(line), " ")
    requests = (log.where(F.col(line).isNotNull())
                .select("line_id", piece(parts, 0).alias("visitor"), request_time(parts).alias("ts"),
                        piece(parts, 6).alias("page"))
                .where(F.col("ts").isNotNull()))
    visits = sessionize(requests, "visitor", "ts", gap, F.struct("ts", "line_id", "page"))
    return visits.select("visitor", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                         F.col("events").alias("views"), F.col("first.page").alias("entry_page"))


def windowed_referrers(log: DataFrame, line: str = "line") -> DataFrame:
    """Lines per referrer (longer than 3 characters) and UTC hour of the request time."""
    parts = split_keep_inner(F.col(line), " ")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(request_time(parts)) / 3600) * 3600)
    return (log.where(F.col(line).isNotNull())
            .select(hour.alias("hour_start"), piece(parts, 10).alias("referrer"))
            .where((F.length("referrer") > 3) & F.col("hour_start").isNotNull())
            .groupBy("hour_start", "referrer").agg(F.count(F.lit(1)).alias("cnt")))


# --- jobs over a folder of tables -------------------------------------------

def run_access_log_parse(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    good = parse_access_log(load(spark, base_dir, "access_log", ["line_id", "line"])).stored(spark, "access-log", quarantine)
    return good.select(*ACCESS_COLUMNS)


def run_site_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_traffic(load(spark, base_dir, "access_log", ["line"]))


def run_top_referrers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return top_referrers(load(spark, base_dir, "access_log", ["line"]), k=k)


def run_top_referrers_approx(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return top_referrers_approx(load(spark, base_dir, "access_log", ["line"]), k=k)


def run_daily_site_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_site_traffic(load(spark, base_dir, "access_log", ["line"]))


def run_daily_unique_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_unique_visitors_approx(load(spark, base_dir, "access_log", ["line"]))


def run_visitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitor_sessions(load(spark, base_dir, "access_log", ["line_id", "line"]))


def run_windowed_referrers(spark: SparkSession, base_dir: str) -> DataFrame:
    return windowed_referrers(load(spark, base_dir, "access_log", ["line"]))


# --- reference SQL (DuckDB) used by the tests -----------------------------------

_MONTH_ALT = "|".join(MONTHS)
_LOG_RE = ("^([^ ]+) - - \\[([0-9]{2}/(?:" + _MONTH_ALT + ")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\\] "
           "\"([^ ]+) ([^ ]+) ([^ ]+)\" ([0-9]{3}) ([0-9]+) \"([^\"]*)\" \"([^\"]*)\"$")
_LOG_FIELDS = "['visitor', 'time', 'zone', 'method', 'path', 'protocol', 'status', 'bytes', 'referrer', 'agent']"

ACCESS_LOG_PARSE_SQL = (
    "SELECT * FROM (SELECT line_id, m.visitor, "
    "try_strptime(m.time || ' ' || m.zone, '%d/%b/%Y:%H:%M:%S %z') AS ts, m.method, m.path, "
    "CAST(m.status AS INTEGER) AS status, TRY_CAST(m.bytes AS BIGINT) AS bytes, m.referrer, m.agent "
    f"FROM (SELECT line_id, regexp_extract(line, '{_LOG_RE}', {_LOG_FIELDS}) AS m FROM access_log "
    f"WHERE regexp_matches(line, '{_LOG_RE}'))) WHERE ts IS NOT NULL AND bytes IS NOT NULL")

SITE_TRAFFIC_SQL = (f"SELECT count(line) AS pv, count(DISTINCT {R.first_field('line')}) AS uv "
                    f"FROM access_log")

_REFERRERS = (f"(SELECT p[11] AS referrer FROM (SELECT {R.jsplit('line', ' ')} AS p FROM access_log "
              f"WHERE line IS NOT NULL) WHERE len(p) > 10 AND length(p[11]) > 3)")

TOP_REFERRERS_SQL = (f"SELECT referrer, count(*) AS cnt FROM {_REFERRERS} GROUP BY referrer "
                     f"ORDER BY cnt DESC, referrer LIMIT 10")

DAILY_VISITS_SQL = (
    "(SELECT p[1] AS visitor, CAST(timezone('UTC', try_strptime(substr(p[4], 2) || ' ' || substr(p[5], 1, 5), "
    "'%d/%b/%Y:%H:%M:%S %z')) AS DATE) AS day FROM "
    "(SELECT string_split(line, ' ') AS p FROM access_log WHERE line IS NOT NULL) "
    "WHERE regexp_full_match(p[4], '\\[[0-9]{2}/(" + _MONTH_ALT + ")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND regexp_full_match(p[5], '[+-][0-9]{4}\\]'))")

DAILY_SITE_TRAFFIC_SQL = (f"SELECT day, count(*) AS pv, count(DISTINCT visitor) AS uv FROM {DAILY_VISITS_SQL} "
                          f"WHERE day IS NOT NULL GROUP BY day")

_TIMED = (
    "(SELECT * FROM (SELECT line_id, p, try_strptime(substr(p[4], 2) || ' ' || substr(p[5], 1, 5), "
    f"'%d/%b/%Y:%H:%M:%S %z') AS ts FROM (SELECT line_id, {R.jsplit('line', ' ')} AS p FROM access_log "
    "WHERE line IS NOT NULL) WHERE regexp_full_match(p[4], '\\[[0-9]{2}/(" + _MONTH_ALT
    + ")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}') AND regexp_full_match(p[5], '[+-][0-9]{4}\\]')) "
    "WHERE ts IS NOT NULL)")

VISITOR_SESSIONS_SQL = (
    "SELECT visitor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views, "
    "first(page ORDER BY ts, line_id) AS entry_page FROM "
    "(SELECT *, sum(opens) OVER (PARTITION BY visitor ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS n FROM "
    "(SELECT line_id, p[1] AS visitor, p[7] AS page, ts, CASE WHEN epoch(ts) - epoch(lag(ts) OVER "
    f"(PARTITION BY p[1] ORDER BY ts, line_id)) <= 1800 THEN 0 ELSE 1 END AS opens FROM {_TIMED})) "
    "GROUP BY visitor, n")

WINDOWED_REFERRERS_SQL = (
    "SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, p[11] AS referrer, count(*) AS cnt "
    f"FROM {_TIMED} WHERE len(p) > 10 AND length(p[11]) > 3 GROUP BY ALL")
