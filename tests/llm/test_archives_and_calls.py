"""WARC archives, tool calls and connected components, on rows made up for the tests."""

from __future__ import annotations

import gzip
import random
import zlib

import pytest

from riverbed.llm.components import connected_components
from riverbed.llm.tool_calls import Parameter, link_tool_calls
from riverbed.llm.warc import MAGIC, archive_report, read_warc


def test_archive_round_trip(spark, tmp_path):
    page = "<p>é</p>" * 30
    rows = [(3, "u", page), (1, None, page), (2, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
            (None, "u", "x" * 200), (7, "u", "long " * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in archive_report(pages, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), None: ("response", None),
        **{i: ("response", None) for i in (4, 5, 6, 7)}}
    assert found[2].payload_bytes == len(page.encode()) and found[2].payload_digest == found[1].payload_digest
    assert archive_report(pages.limit(0), str(tmp_path / "b")).collect() == []


@pytest.mark.parametrize("size", ["1k", "3k", "50m"])
def test_magic_inside_members(spark, tmp_path, size):
    rng = random.Random(3)
    payloads = [b"".join(rng.randbytes(700) + MAGIC for _ in range(rng.randint(1, 8))) for _ in range(40)]
    (tmp_path / "part.warc").write_bytes(b"".join(gzip.compress(
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(p) + p + b"\r\n\r\n") for p in payloads))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        found = [bytes(r.payload) for r in read_warc(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == sorted(payloads)


def _member_with_early_magic(place: int, name: str) -> bytes:
    """A member, made up by hand, whose bytes hold a gzip magic from ``place`` on, before or in its record's head."""
    record = f"WARC/1.0\r\nWARC-Type: resource\r\nName: {name}\r\nContent-Length: 4\r\n\r\ntext\r\n\r\n".encode()
    plain = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = plain.compress(record) + plain.flush()
    extra = bytes(100)
    head = bytearray(b"\x1f\x8b\x08\x04" + bytes(6) + len(extra).to_bytes(2, "little") + extra)
    head[place:place + 3] = MAGIC
    if 7 < place < 12:  # there the magic would change the length of the extra field
        head[4:12] = bytes(6) + len(extra).to_bytes(2, "little")
    return bytes(head) + data + zlib.crc32(record).to_bytes(4, "little") + len(record).to_bytes(4, "little")


@pytest.mark.parametrize("size", ["150", "50m"])
def test_magic_before_the_first_output(spark, tmp_path, size):
    names = [str(place) for place in range(4, 100)]
    (tmp_path / "part.warc").write_bytes(b"".join(_member_with_early_magic(int(name), name) for name in names))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        found = [r.headers["Name"] for r in read_warc(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == sorted(names)


def test_damaged_members_leave_the_others(spark, tmp_path):
    members = [_member_with_early_magic(40, str(i)) for i in range(9)]
    members[2] = members[2][:150]
    members[5] = members[5][:130] + b"\xff" * 9 + members[5][139:]
    (tmp_path / "part.warc").write_bytes(b"".join(members))
    found = sorted(int(r.headers["Name"]) for r in read_warc(spark, str(tmp_path)).collect())
    assert found == [0, 1, 3, 4, 6, 7, 8]


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 50), (50, 70), (5, 5), (None, 3), (50, 100)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 70: 50, 100: 50}


def test_tool_calls(spark):
    schemas = {"search": {"query": Parameter("string"), "limit": Parameter("integer", required=False)}}
    rows = [
        ("c", 1, "assistant", None, "a", "search", '{"query":"x","z":{"b":1.50,"a":[2, 1]}}', "b"),
        ("c", 2, "tool", "r1", "a", None, None, None), ("c", 3, "assistant", None, "b", "search", '{"query":1}', None),
        ("c", 0, "tool", "r2", "b", None, None, None), ("c", 5, "assistant", None, "x", "search", "[1]", "y"),
        ("c", 6, "assistant", None, "y", "zap", "{}", "x"), ("c", 9, "assistant", None, "b", "search", "{}", None),
        (None, 7, "tool", "", None, None, None, None), ("c", 8, "user", "hello", None, None, None, None),
    ]
    schema = "conv_id string, turn long, role string, text string, call_id string, name string, arguments string, after string"
    found = {r.turn: r for r in link_tool_calls(spark.createDataFrame(rows, schema), schemas).collect()}
    assert {turn: (r.status, r.step) for turn, r in found.items()} == {
        3: ("linked", 0), 0: ("linked", 1), 1: ("linked", 2), 2: ("linked", 3), 9: ("repeated", 0),
        5: ("unanswered", None), 6: ("unanswered", None), 7: ("orphan", None)}
    assert found[1].line == (
        '{"arguments":{"query":"x","z":{"a":[2,1],"b":1.5}},"id":"a","name":"search","role":"assistant"}')
    assert found[1].errors == ["unexpected z"] and found[3].errors == ["query is no string"]
    assert found[5].errors == ["arguments are no JSON object"] and found[6].errors == ["unknown tool"]


def test_equal_calls_and_results_are_linked_once(spark):
    # made-up turns
    rows = [("c", 1, "assistant", None, "k", "add", "{}", None)] * 3 + [("c", 2, "tool", "4", "k", None, None, None)] * 2
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, call_id string, "
                                           "name string, arguments string, after string")
    found = sorted((r.kind, r.status) for r in link_tool_calls(messages, {"add": {}}).collect())
    assert found == [("call", "linked"), ("call", "repeated"), ("call", "repeated"),
                     ("result", "linked"), ("result", "repeated")]
