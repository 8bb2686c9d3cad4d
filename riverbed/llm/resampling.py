"""Importance resampling: draw the documents whose words are distributed like those of a target."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import checkpointed
from riverbed.llm.words import ALPHANUMERIC, BLOCK_BYTES
from riverbed.session import table_path

#: Buckets that features are counted in.
BUCKETS = 10_000
#: Words in the longest feature.
LONGEST = 1
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Words that a worker's dictionary holds, and the bytes of the longest of them.
DICTIONARY_WORDS, DICTIONARY_BYTES = 1 << 17, 32

FEATURES = "n_words long, n_features long, weight long"


class WordCodes:
    """CRC-32 and length of every word of a text, by an automaton over known words.

    The automaton's entries are words with a blank on either side, so it finds
    whole words only.  It learns as it goes: words that it doesn't know yet are
    computed one by one, and once those of a text outnumber its entries they are
    added to it.  What it holds never changes a result.
    """

    def __init__(self) -> None:
        from ahocorasick import Automaton

        self.automaton = Automaton()
        self.new: dict[bytes, int] = {}

    def of(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, CRC-32 and length of each word of ``data``, which begins and ends with a blank."""
        letters = np.frombuffer(data, np.uint8) != 32
        edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        payloads = np.full(len(starts), -1, np.int64)
        if len(self.automaton):
            found = np.fromiter(chain.from_iterable(self.automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
            payloads[np.searchsorted(ends, found[:, 0])] = found[:, 1]
        unknown = np.flatnonzero(payloads < 0)
        payloads[unknown] = [self._learn(data[a:b]) for a, b in zip(starts[unknown].tolist(), ends[unknown].tolist())]
        self._extend()
        return starts, payloads & 0xFFFFFFFF, payloads >> 32

    def _learn(self, word: bytes) -> int:
        payload = self.new.get(word)
        if payload is None:
            payload = len(word) << 32 | crc32(word)
            if len(word) <= DICTIONARY_BYTES and len(self.new) + len(self.automaton) < DICTIONARY_WORDS:
                self.new[word] = payload
        return payload

    def _extend(self) -> None:
        full = len(self.new) + len(self.automaton) >= DICTIONARY_WORDS
        if self.new and (full or len(self.new) > len(self.automaton)):
            for word, payload in self.new.items():
                self.automaton.add_word(f" {word.decode('latin-1')} ", payload)
            self.automaton.make_automaton()
            self.new = {}


@cache
def _known_words() -> WordCodes:
    """One dictionary for all tasks of a worker process."""
    return WordCodes()


@cache
def _zero_bytes() -> list[np.ndarray]:
    """For each k, what 2**k zero bytes after a text do to each byte of its CRC-32."""
    single = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    values = np.arange(256, dtype=np.uint32)
    tables = [np.stack([single, *(values << np.uint32(8 * place - 8) for place in (1, 2, 3))])]
    while len(tables) < 31:
        tables.append(_through(tables[-1], tables[-1]))
    return tables


def _through(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (table[0][codes & 255] ^ table[1][codes >> np.uint32(8) & 255]
            ^ table[2][codes >> np.uint32(16) & 255] ^ table[3][codes >> np.uint32(24)])


def joined_codes(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of two strings in a row, from that of each and the second's length."""
    codes = first.astype(np.uint32)
    for k in range(int(length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(length >> k & 1)
        codes[longer] = _through(_zero_bytes()[k], codes[longer])
    return codes ^ second.astype(np.uint32)


def features(texts: Sequence[str | None], longest: int = LONGEST) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """CRC-32 of every run of 1 to ``longest`` words, for consecutive groups of texts.

    Text ``i`` of a group has the words ``bounds[i]`` to ``bounds[i + 1]``, and
    its runs of ``k`` words are those that start there and end before the next
    text.  Later places of a list hold runs that reach into the next text.
    """
    group: list[bytes] = []
    size = 0
    for at, text in enumerate(texts, 1):
        group.append((text or "").encode().translate(ALPHANUMERIC))
        size += len(group[-1]) + 1
        if size >= BLOCK_BYTES or at == len(texts):
            starts, codes, lengths = _known_words().of(b" " + b" ".join(group) + b" ")
            bounds = np.searchsorted(starts, np.cumsum([0, *(len(data) + 1 for data in group)]))
            runs = [codes]
            for words in range(1, longest):
                blank = np.ones(max(0, len(codes) - words), np.int64)
                spaced = joined_codes(runs[-1][:len(blank)], blank * crc32(b" "), blank)
                runs.append(joined_codes(spaced, codes[words:], lengths[words:]))
            yield bounds, runs
            group, size = [], 0


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task sends one row per bucket at most, whatever it has read.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for bounds, runs in features(batch[text], longest):
                for words, codes in enumerate(runs):
                    inside = np.repeat(bounds[1:], np.diff(bounds))[:len(codes)] - np.arange(len(codes)) > words
                    total += np.bincount(codes[inside] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = texts.select(text).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier the target has each bucket than the source: thousandths of the logarithm."""
    wholes = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * wholes[0] / ((s + 1) * wholes[1])))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigher(gains: np.ndarray, longest: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [np.empty((0, 3), np.int64)]
            for bounds, runs in features(texts, longest):
                row = np.zeros((len(bounds) - 1, 3), np.int64)
                row[:, 0] = np.diff(bounds)
                for words, codes in enumerate(runs):
                    sums = np.append(0, np.cumsum(gains[codes % len(gains)]))
                    ends = np.maximum(bounds[1:] - words, bounds[:-1])
                    some = np.flatnonzero(ends > bounds[:-1])
                    row[some, 1] += ends[some] - bounds[some]
                    row[some, 2] += sums[ends[some]] - sums[bounds[some]]
                rows.append(row)
            yield pd.DataFrame(np.concatenate(rows), columns=["n_words", "n_features", "weight"])
    return weigh


def importance_weights(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text",
                       into: str = "found", longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """Add each document's words, features and log importance weight towards ``target``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case; features are all runs of 1 to ``longest`` words.  The
    weight is the sum over its features of how much likelier the target has
    them than ``docs``, in thousandths of the natural logarithm.  Null texts and
    texts without words have none and weigh 0.  An empty target is one in which
    all buckets are equally likely.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    return docs.withColumn(into, F.pandas_udf(_weigher(gains, longest), FEATURES)(text))


def resample(docs: DataFrame, target: DataFrame, percent: float = 10, doc_id: str = "doc_id", text: str = "text",
             target_text: str = "text", seed: int = 2024, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, in proportion to their importance.

    Returns per row of ``docs`` its id, ``n_features``, ``weight`` (see
    :func:`importance_weights`), ``score`` and ``rank``.  The score is the weight
    plus Gumbel noise from a hash of the seed and the id; the highest scores are
    drawn and numbered from 1, ties by id, and all others have a null rank.
    Documents of fewer than ``least_words`` words are never drawn.

    A row without an id gets no noise and no score, and comes after all others
    in the draw; rows that repeat an id repeat its noise.  Rows are numbered
    from the sizes of sorted ranges, so no task sees more than one range.
    """
    weighed = importance_weights(docs.select(doc_id, text), target, text, target_text, "_f", longest, buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = checkpointed(weighed.select(
        doc_id, "_f.n_features", "_f.weight", (F.col("_f.weight") + noise).alias("score"),
        (F.col("_f.n_words") >= least_words).alias("_fit")))
    order = [F.desc("_fit"), F.desc_nulls_last("score"), F.asc_nulls_last(doc_id)]
    ordered = checkpointed(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()))
    # the upper bits of _at are the range's number, the lower 33 the place in it
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = sorted(ordered.where("_fit").groupBy(part.alias("part")).count().collect())
    offsets, fit = [], 0
    for number, size in sizes:
        offsets.append((number, fit))
        fit += size
    offset = docs.sparkSession.createDataFrame(offsets, "_part long, _before long")
    rank = F.col("_before") + place + 1
    drawn = F.col("_fit") & (rank <= math.floor(percent * fit / 100))
    return ordered.join(F.broadcast(offset), part == F.col("_part"), "left").select(
        doc_id, "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def run_resample_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of ``documents`` towards the words of ``benchmark``."""
    return resample(spark.read.parquet(table_path(base_dir, "documents")),
                    spark.read.parquet(table_path(base_dir, "benchmark")))
