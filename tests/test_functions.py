"""Column expressions: Java-style splitting, trimming, strict parsing."""

from __future__ import annotations

import ipaddress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbed.functions import (
    clean_token,
    finite_double,
    first_field,
    integer_of,
    ipv4_to_long,
    json_integer,
    json_number,
    json_object_ok,
    json_string,
    keep_line,
    line_tokens,
    parse_time_with_fraction,
    split_keep_inner,
    strip_control,
    url_course_and_name,
)


def java_split(s: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty pieces dropped."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("sep", [" ", "_", ",", "|", "::"])
@pytest.mark.parametrize("text", ["", " ", "a", "a b", " a", "a ", "a  b  ", "1,2,", "1,2,3,",
                                  "a::b::", "::::", "a:::", "_x__", "|a||b|", "  ", "x::y::z::w"])
def test_split_matches_java(spark, sep, text):
    got = one(spark, lambda c: split_keep_inner(c, sep), text)
    assert got == java_split(text, sep)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "", ":", "::", " "]), max_size=6))
def test_split_double_colon_property(spark, pieces):
    text = "".join(pieces)
    assert one(spark, lambda c: split_keep_inner(c, "::"), text) == java_split(text, "::")


def test_whitespace_runs_keep_leading_empty(spark):
    got = one(spark, lambda c: split_keep_inner(c, r"\s+", regex=True), " cat\tdog  ")
    assert got == ["", "cat", "dog"]


def test_strip_control_removes_tabs_and_controls(spark):
    assert one(spark, strip_control, "\t\x01 a b \x1f") == "a b"


def test_first_field_rules(spark):
    assert one(spark, first_field, "1.2.3.4 - -") == "1.2.3.4"
    assert one(spark, first_field, "") == ""
    assert one(spark, first_field, "   ") is None
    assert one(spark, first_field, "\t") == "\t"
    assert one(spark, first_field, " x") == ""


@pytest.mark.parametrize("text,want", [("4.5", 4.5), (" 3", 3.0), ("-1", -1.0), ("1e3", 1000.0),
                                       ("NaN", None), ("five", None), ("", None), ("Infinity", None),
                                       ("1e400", None), (".5", 0.5)])
def test_finite_double(spark, text, want):
    assert one(spark, finite_double, text) == want


@pytest.mark.parametrize("text,want", [("07", 7), ("+3", 3), ("-2", -2), (" 7", None), ("p7", None),
                                       ("99999999999", None), ("", None)])
def test_integer_of(spark, text, want):
    assert one(spark, lambda c: integer_of(c, "int"), text) == want


@given(st.integers(min_value=0, max_value=2**32 - 1))
@settings(max_examples=30, deadline=None)
def test_ipv4_agrees_with_ipaddress(spark, n):
    text = str(ipaddress.IPv4Address(n))
    assert one(spark, ipv4_to_long, text) == n


@pytest.mark.parametrize("text", ["256.1.2.3", "10.0.0", "1.2.3.4.5", " 100.20.30.40", "", "a.b.c.d",
                                  "-1.2.3.4", "1.2.3.4 "])
def test_ipv4_rejects_invalid(spark, text):
    assert one(spark, ipv4_to_long, text) is None


def test_ipv4_edges(spark):
    assert one(spark, ipv4_to_long, "0.0.0.0") == 0
    assert one(spark, ipv4_to_long, "255.255.255.255") == 2**32 - 1


@pytest.mark.parametrize("text,ok", [('{"a":1}', True), (' {"a":1} ', True), ('{"a":1} x', False),
                                     ('{"a":1}{"b":2}', False), ('{"a":', False), ("", False),
                                     ("[1]", False), ('"s"', False), (None, False)])
def test_json_object_ok(spark, text, ok):
    assert one(spark, json_object_ok, text) is ok


def test_json_typed_fields(spark):
    rows = [('{"age":23,"signal":"11","name":"Zoë"}',), ('{"age":"24","signal":10.5,"name":5}',),
            ('{"age":24.5,"signal":"n/a"}',), ('{"age":3000000000,"signal":null}',), ('{"signal":12e0}',)]
    df = spark.createDataFrame(rows, "p string").select(F.try_parse_json("p").alias("v"))
    out = df.select(json_integer(F.col("v"), "$.age").alias("age"),
                    json_number(F.col("v"), "$.signal").alias("signal"),
                    json_string(F.col("v"), "$.name").alias("name")).collect()
    assert [r.age for r in out] == [23, None, None, None, None]
    assert [r.signal for r in out] == [11.0, 10.5, None, None, 12.0]
    assert [r.name for r in out] == ["Zoë", None, None, None, None]


def test_time_with_optional_fraction(spark):
    got = one(spark, parse_time_with_fraction, "2026-03-02 07:05:21.452")
    assert got.microsecond == 452000
    assert one(spark, parse_time_with_fraction, "2026-3-02 07:05:21") is None


@pytest.mark.parametrize("line,want", [
    ("http://course.learn.example/ann", ("course", "ann")),
    ("https://course.learn.example/ann?from=x", ("course", "ann?from=x")),
    ("http://course.learn.example/Ann/deeper/path", ("course", "Ann")),
    ("http://course.learn.example/", None),
    ("http://course.learn.example", None),
    ("course.learn.example/ann", None),
    (" http://c.learn.example/ann ", ("c", "ann ")),
])
def test_url_course_and_name(spark, line, want):
    df = spark.createDataFrame([(line,)], "l string")
    kept, course, name = url_course_and_name(F.col("l"))
    r = df.select(kept.alias("k"), course.alias("c"), name.alias("n")).first()
    if want is None:
        assert not r.k
    else:
        assert r.k and (r.c, r.n) == want


@pytest.mark.parametrize("preset,line,want", [
    ("alnum", "  Spark, hive!  ", ["Spark", "hive"]),
    ("alnum", "\t", [""]),
    ("alnum", "a  café", ["a", "", "caf"]),
    ("alpha", " a1 b ", ["", "a", "b"]),
    ("raw", "", [""]),
    ("raw", "   ", []),
    ("raw", " x  y ", ["", "x", "", "y"]),
    ("trimmed", "\tx y\t", ["x", "y"]),
])
def test_tokenizer_presets(spark, preset, line, want):
    df = spark.createDataFrame([(line,)], "l string").where(keep_line(F.col("l"), preset))
    toks = df.select(F.explode(line_tokens(F.col("l"), preset)).alias("t"))
    got = [r.t for r in toks.select(clean_token(F.col("t"), preset).alias("t")).collect()]
    assert got == want


@pytest.mark.parametrize("preset,line", [("alnum", "   "), ("alpha", ""), ("raw", None), ("trimmed", " \t ")])
def test_tokenizer_drops_lines(spark, preset, line):
    df = spark.createDataFrame([(line,)], "l string")
    assert df.where(keep_line(F.col("l"), preset)).count() == 0
