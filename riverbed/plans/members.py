"""Members: JSON parsing, lower-cased names and hobby rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import json_integer, json_object_ok, json_string
from riverbed.plans import reference_sql as R
from riverbed.plans.common import Outcomes, load

MEMBER_COLUMNS = ["record_id", "name", "age", "hobby"]


def parse_members(records: DataFrame, payload: str = "payload") -> Outcomes:
    """(members, rejected): name and hobby when JSON strings, age when a JSON
    integer in int range; payloads that are not one JSON object are rejected."""
    keep = [c for c in records.columns if c != payload]
    ok = json_object_ok(F.col(payload))
    v = F.try_parse_json(F.col(payload))
    staged = records.select(
        *keep, F.col(payload), ok.alias("ok"),
        F.when(ok, json_string(v, "$.name")).alias("name"),
        F.when(ok, json_integer(v, "$.age")).alias("age"),
        F.when(ok, json_string(v, "$.hobby")).alias("hobby"))
    return Outcomes(staged, keep + ["name", "age", "hobby"], keep + [payload])


def members(records: DataFrame, payload: str = "payload") -> DataFrame:
    return parse_members(records, payload).good


def lowercase_names(people: DataFrame) -> DataFrame:
    """Each name beside its locale-independent lower-case form."""
    return people.select("name", F.lower("name").alias("lwname"))


def hobby_counts(people: DataFrame, below: int = 25) -> DataFrame:
    """Per hobby among members younger than ``below``: members with that hobby."""
    return (people.where(F.col("age") < below).groupBy("hobby")
            .agg(F.count("hobby").alias("cnt")))


def hobby_order():
    return [F.col("cnt").desc(), F.col("hobby").asc_nulls_last()]


# --- jobs over a folder of tables -------------------------------------------

def run_members_parse(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    good = parse_members(load(spark, base_dir, "member_json", ["record_id", "payload"])).stored(spark, "members", quarantine)
    return good.select(*MEMBER_COLUMNS)


def run_lowercase_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return lowercase_names(members(load(spark, base_dir, "member_json", ["payload"])))


# --- reference SQL (DuckDB) used by the tests -----------------------------------

_MEMBERS = (f"(SELECT record_id, {R.json_str('payload', '$.name')} AS name, "
            f"{R.json_int('payload', '$.age')} AS age, {R.json_str('payload', '$.hobby')} AS hobby "
            f"FROM (SELECT record_id, {R.valid_json('payload')} AS payload FROM member_json) "
            f"WHERE {R.json_object('payload')})")

MEMBERS_PARSE_SQL = f"SELECT * FROM {_MEMBERS}"

LOWERCASE_NAMES_SQL = f"SELECT name, lower(name) AS lwname FROM {_MEMBERS}"

HOBBY_RANKING_SQL = (f"SELECT hobby, count(hobby) AS cnt FROM {_MEMBERS} WHERE age < 25 "
                     f"GROUP BY hobby ORDER BY cnt DESC, hobby NULLS LAST")
