"""Inputs that look nearly right, full-length texts in stores, and offsets out of order.

All records here are made up for the tests.
"""

from __future__ import annotations

import uuid

import pytest

from riverbed.functions.parse import exact_decimal, integer_of, ipv4_to_long, json_object_ok
from riverbed.functions.text import split_keep_inner
from riverbed.session import scratch_path
from riverbed.sinks import write_pairs_text


def test_a_final_line_break_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("7\n", "1.2.3.4\n"), ("7", "1.2.3.4")], "n string, ip string")
    found = rows.select(integer_of("n"), exact_decimal("n", strip=False), ipv4_to_long("ip")).collect()
    assert tuple(found[0]) == (None, None, None) and None not in tuple(found[1])


def test_a_final_carriage_return_stays_a_piece(spark):
    row = spark.createDataFrame([("x \r",)], "line string").select(split_keep_inner("line", " ").alias("p")).first()
    assert row.p == ["x", "\r"]


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":{"b":[1]}} ', True), ("{'a':1}", False), ('{"a":1}],[{"b":2}', False),
    ('{"a":1},"b":{"c":2}', False), ('{"a":1', False), ("[1]", False), ("", False), (None, False),
])
def test_json_objects_are_strict(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(json_object_ok("t")).first()[0] is valid


def test_pairs_are_written_in_brackets(spark, tmp_path):
    rows = spark.createDataFrame([("hive", 24), (None, 1)], "word string, cnt long")
    write_pairs_text(rows, str(tmp_path / "out"), "word", "cnt")
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == ["(,1)", "(hive,24)"]


@pytest.fixture()
def database(spark) -> str:
    return f"jdbc:derby:{scratch_path(spark, 'db').removeprefix('file:')}{uuid.uuid4().hex[:6]};create=true"
