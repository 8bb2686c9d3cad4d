"""Benchmark decontamination: verbatim benchmark passages in documents, by suffix arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.words import ALPHANUMERIC, hashed_words
from riverbed.session import table_path

#: Consecutive words that must agree; a shorter item must agree as a whole.
WINDOW_WORDS = 10
#: Bytes of benchmark text that a task holds at once; more is searched block by block.
BLOCK_TEXT_BYTES = 64_000_000

MATCHES = "n_words long, matches array<struct<start: int, words: int, item: string>>"


class Suffixes:
    """The windows of some benchmark items, ready to be looked up in suffix arrays.

    Words become numbers in the order of their hashes, written as four bytes
    with the highest first, so that byte strings compare as word sequences do.
    """

    def __init__(self, items: list[str], texts: list[str | None], window: int = WINDOW_WORDS):
        lists = [hashes[a:b] for hashes, bounds in hashed_words(texts, ALPHANUMERIC)
                 for a, b in zip(bounds[:-1], bounds[1:])]
        self.window, self.items = window, items
        self.vocabulary = np.unique(np.concatenate([*lists, np.empty(0, np.uint64)]))
        self.known = np.zeros(1 << 20, bool)
        self.known[self.vocabulary >> np.uint64(44)] = True
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for item, words in enumerate(lists):
            if len(words):
                length = min(window, len(words))
                windows = np.lib.stride_tricks.sliding_window_view(self.numbers(words), length)
                by_length.setdefault(length, []).append((windows, np.full(len(windows), item)))
        self.tests = [(length, *map(np.concatenate, zip(*found))) for length, found in sorted(by_length.items())]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number from 1, or 0 for a word that no item has."""
        numbers = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        at = np.searchsorted(self.vocabulary, hashes[maybe])
        at[at == len(self.vocabulary)] = 0
        numbers[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at + 1, 0)
        return numbers

    def find(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, start and item of every window that occurs in a shard of words.

        The shard's suffixes are sorted by their first words; suffixes that
        reach a word of no item within a window's length can't match and are
        left out.  Each test window is then found by binary search.
        """
        if not self.tests:
            return
        numbers = self.numbers(hashes)
        breaks = np.flatnonzero(np.append(numbers, 0) == 0)
        runs = breaks[np.searchsorted(breaks, np.arange(len(numbers)))] - np.arange(len(numbers))
        for length, windows, items in self.tests:
            starts = np.flatnonzero(runs >= length)
            if not len(starts):
                continue
            suffixes = _keys(numbers[starts[:, None] + np.arange(length)])
            order = np.argsort(suffixes, kind="stable")
            ordered, wanted = suffixes[order], _keys(windows)
            low = np.searchsorted(ordered, wanted, "left")
            counts = np.searchsorted(ordered, wanted, "right") - low
            places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield length, starts[order[places]], np.repeat(items, counts)


def _keys(windows: np.ndarray) -> np.ndarray:
    """Word numbers, a row per window, as byte strings that sort alike."""
    return np.ascontiguousarray(windows, ">u4").view(f"S{4 * windows.shape[1]}").ravel()


def _matcher(suffixes: Callable[[], Suffixes]) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tests = suffixes()
        for texts in batches:
            rows = []
            for hashes, bounds in hashed_words(texts, ALPHANUMERIC):
                found: list[dict] = [{} for _ in bounds[1:]]
                for length, starts, items in tests.find(hashes):
                    owners = np.searchsorted(bounds, starts, "right") - 1
                    inside = starts + length <= bounds[owners + 1]
                    for owner, start, item in sorted(zip(
                            owners[inside].tolist(), starts[inside].tolist(), items[inside].tolist())):
                        _extend(found[owner], item, start - int(bounds[owner]), length)
                rows += [(int(n), [(start, words, tests.items[item])
                                   for item, spans in spans_of.items() for start, words in spans])
                         for n, spans_of in zip(np.diff(bounds), found)]
            yield pd.DataFrame(rows, columns=["n_words", "matches"])
    return match


def _extend(found: dict[int, list[list[int]]], item: int, start: int, length: int) -> None:
    """Add a window to an item's passages, lengthening the last one if they touch."""
    spans = found.setdefault(item, [])
    if spans and start <= sum(spans[-1]):
        spans[-1][1] = max(spans[-1][1], start + length - spans[-1][0])
    else:
        spans.append([start, length])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", into: str = "found") -> DataFrame:
    """Add a column with each document's word count and verbatim benchmark passages.

    Words are runs of ASCII letters, digits and characters beyond ASCII,
    without regard to the case of A-Z.  A passage is a stretch of a document
    in which every word lies in ten consecutive words that also stand in one
    item; a shorter item must occur as a whole.  ``into`` (replaced if the
    table has it) holds ``n_words`` and ``matches``: start word, number of
    words and item id of each passage.

    Null texts have no words.  Items without words or without an id are never
    found; items that repeat an id count as that one item.  Each Arrow batch of
    documents is a shard with its own suffix array.  A benchmark beyond
    ``BLOCK_TEXT_BYTES`` is searched in blocks, one pass over the text each.
    """
    spark = docs.sparkSession
    named = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_TEXT_BYTES + 1
    columns = []
    for block in range(blocks):
        items = named.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toPandas()
        held = spark.sparkContext.broadcast(Suffixes(items["item"].tolist(), items["text"].tolist()))
        columns.append(F.pandas_udf(_matcher(lambda held=held: held.value), MATCHES)(F.col(text)))
    found = docs.withColumn(into, F.array(*columns))
    return found.withColumn(into, F.struct(
        F.col(into)[0]["n_words"].alias("n_words"), F.flatten(F.col(into)["matches"]).alias("matches")))


def hit_words(matches: str) -> F.Column:
    """How many words of a document lie in at least one of the passages."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda state, span: F.struct(
        (state["n"] + F.greatest(F.lit(0), span["b"] - F.greatest(span["a"], state["end"]))).alias("n"),
        F.greatest(state["end"], span["b"]).alias("end")))["n"]


def contamination_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Per document: words, words in benchmark passages, and a digest of the items found."""
    found = benchmark_matches(docs.select(doc_id, text), benchmark, text)
    items = F.array_sort(F.array_distinct(F.col("found.matches.item")))
    return found.select(
        doc_id, F.col("found.n_words").alias("n_words"), hit_words("found.matches").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("found.matches") > 0).alias("contaminated"), F.col("found.matches").alias("matches"))


def run_contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table."""
    return contamination_report(spark.read.parquet(table_path(base_dir, "documents")),
                                spark.read.parquet(table_path(base_dir, "benchmark")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents without any benchmark passage, with all their columns."""
    found = benchmark_matches(docs, benchmark, text, into="_found")
    return found.where(F.size("_found.matches") == 0).select(docs.columns)
