"""WARC archives: a writer and a splittable reader for record-compressed files."""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import scratch_root, table_path

#: How every gzip member begins.
MAGIC = b"\x1f\x8b\x08"
#: Payloads below this many bytes are stored again rather than referred to.
REVISIT_BYTES = 100
#: Output of a candidate that shows whether it is a record.
HEAD = b"WARC/"

RECORDS = "headers map<string, string>, payload binary"
FRAGMENTS = "path string, block long, place long, data binary"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _member(identity: object, url: str | None, payload: bytes, digest: str, first: object) -> bytes:
    """One record as a gzip member, without its last byte, which is zero."""
    revisit = first is not None
    block = _HTTP if revisit else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{'' if identity is None else identity}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:record:{first}>"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    data = gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)
    if data[-1]:  # the length's highest byte: 16 MB or more; an empty member follows
        data += gzip.compress(b"", mtime=0)
    return data[:-1]


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per page into the new folder ``path``.

    Of pages with the same payload of 100 bytes or more, the one with the least
    id is stored as a response, and the others as revisits that refer to it.  A
    null text is an empty payload.  Rows that repeat the least id are all
    responses, and so is a row without an id.

    Each record is a gzip member of its own.  Members end in a zero byte, so
    Spark's text sink can write them with that byte as line separator, in any
    store and with its protection against lost and repeated tasks.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    all_pages = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), payload.alias("html"),
                             F.sha2(payload, 256).alias("digest"))
    firsts = (all_pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    linked = all_pages.join(firsts, "digest", "left").withColumn("first", F.when(F.col("id") != F.col("first"), F.col("first")))

    def members(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for ids, urls, texts, digests, others in batches:
            yield pd.Series([_member(i, u, t.encode(), d, o) for i, u, t, d, o in zip(ids, urls, texts, digests, others)],
                            dtype=object)

    record = F.pandas_udf(members, "binary")(F.col("id").cast("string"), "url", "html", "digest", F.col("first").cast("string"))
    linked.select(record.cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def _record(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[:int(headers.get("Content-Length", len(rest)))]
    if headers.get("Content-Type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return headers, block


def _joined(fragments: Iterator[tuple[str, int, int, bytes]]) -> Iterator[tuple]:
    """Records from fragments in file order, and the fragments that belong to none here."""
    for _, of_range in groupby(fragments, key=lambda fragment: fragment[:2]):
        yield from _joined_range(of_range)


def _joined_range(fragments: Iterator[tuple[str, int, int, bytes]]) -> Iterator[tuple]:
    """The same for the fragments of one byte range.

    A fragment starts at a gzip magic.  It is a candidate member, which goes on
    in the fragments after it until its stream ends.  Once its first output
    turns out not to be a record's head, or its stream breaks, the magic was
    chance or the member is damaged: the fragments after it are tried anew.

    Fragments before the first record may belong to a member that an earlier
    range owns, and those of a member without an end to one that goes on in the
    next range.  Both are given out to be put together later.
    """
    decoder, output, parts = None, b"", []
    again: deque = deque()
    outside = True
    while True:
        fragment = again.popleft() if again else next(fragments, None)
        if fragment is None:
            if decoder is None:
                return
            if output.startswith(HEAD):
                yield from ((None, part) for part in parts)
                return
            broken = outside = True  # too little output to tell: the next range may hold the rest
        else:
            decoder = decoder or zlib.decompressobj(31)
            parts.append(fragment)
            try:
                output += decoder.decompress(fragment[3])
                broken = output[:len(HEAD)] != HEAD[:len(output)] or decoder.eof and len(output) < len(HEAD)
            except zlib.error:
                broken = True
        if broken:
            if outside and not decoder.eof and not output.startswith(HEAD):
                yield None, parts[0]
            again.extendleft(reversed(parts[1:]))
        elif output.startswith(HEAD):
            outside = False
            if decoder.eof:
                yield _record(output), None
        if broken or decoder.eof:
            decoder, output, parts = None, b"", []


_BOTH = f"{RECORDS}, {FRAGMENTS}"


def _rows(fragments: Iterator[tuple[str, int, int, bytes]]) -> Iterator[pd.DataFrame]:
    rows, size = [], 0
    for record, rest in _joined(fragments):
        rows.append((*(record or (None, None)), *(rest or (None, None, None, None))))
        size += len(rows[-1][1] or b"")
        if size > 8_000_000:
            yield pd.DataFrame(rows, columns=["headers", "payload", "path", "block", "place", "data"])
            rows, size = [], 0
    yield pd.DataFrame(rows, columns=["headers", "payload", "path", "block", "place", "data"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Headers and payload of every record in record-compressed WARC files.

    Spark cuts the files into byte ranges.  A task looks for the magic of gzip
    members in its range and owns the members that start there, reading the
    last one to its end beyond the range.  Where the magic also occurs by
    chance inside a member at the end of a range, the pieces are put together
    afterwards, file by file.  Damaged members are left out; an empty folder
    gives no rows.
    """
    lines = spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
    pieces = lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _rows((file, block, place, MAGIC + data)
                         for start, batch in enumerate(batches)
                         for place, (file, block, data) in enumerate(batch.itertuples(index=False), start << 32) if data)

    def rest(key: tuple, fragments: pd.DataFrame) -> pd.DataFrame:
        ordered = fragments.sort_values(["block", "place"])
        return pd.concat(_rows((file, 0, place, data) for file, _, place, data in ordered.itertuples(index=False)))[
            ["headers", "payload"]].dropna(subset="headers")

    found = pieces.mapInPandas(members, _BOTH)
    split = found.where("path is not null").select("path", "block", "place", "data")
    return found.where("headers is not null").select("headers", "payload").union(
        split.groupBy("path").applyInPandas(rest, RECORDS))


def archive_report(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to WARC files in ``path`` and describe the records read back.

    Length and digest are those of the full payload: measured on responses,
    and on revisits as recorded.
    """
    write_warc(pages, path)
    records = read_warc(pages.sparkSession, path)
    header = F.col("headers")
    number = lambda name: F.nullif(F.regexp_extract(header[name], r"<urn:record:(.*)>", 1), F.lit("")).cast("long")
    response = header["WARC-Type"] == "response"
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(header["X-Payload-Length"]).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index(header["WARC-Payload-Digest"], ":", -1))
        .alias("payload_digest"),
        header["WARC-Type"].alias("record_type"), number("WARC-Refers-To").alias("refers_to"))


def run_archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive ``pages`` under the shared checkpoint folder and read the records back."""
    path = f"{scratch_root(spark)}/warc-{uuid.uuid4().hex}"
    return archive_report(spark.read.parquet(table_path(base_dir, "pages")), path)
