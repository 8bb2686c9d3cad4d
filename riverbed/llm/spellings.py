"""Spelling variants: words one edit apart, and the commoner form that each belongs to."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import checkpointed
from riverbed.llm.words import mix, powers_of_base

#: Letters are reduced to so many symbols.  More of them make longer
#: neighbourhoods, fewer make more words look alike.
SYMBOLS = 12
#: Words with fewer letters or occurrences aren't compared.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A form is at least so many times as common as its variant.
FORM_RATIO = 2
#: Neighbours made at once; a longer word's are made on their own.
BLOCK_NEIGHBOURS = 1 << 20
#: Bits of a hash that tell whether a reduced word may exist, before anything is shuffled.
SLOT_BITS = 27

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, text: str = "text", into: str = "word") -> DataFrame:
    """A row for every run of Latin letters in a text, with A-Z in lower case, in place of the text.

    Null texts and texts without letters give no rows.
    """
    runs = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({LETTERS})"))
    # a plain explode would make Spark filter by the size of the list, and search each text once more for that
    found = docs.withColumn(into, F.explode_outer(runs)).where(F.col(into).isNotNull())
    return found.select(*[c for c in found.columns if c != text or c == into])


def _symbols(words: list[str], length: int) -> np.ndarray:
    """The reduced letters, from 1, of words of one length, a row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)
    return mix(codes.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    lengths = words.str.len().to_numpy()
    order = np.argsort(lengths, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(places):
            yield int(lengths[places[0]]), places


def _reduced(words: pd.Series) -> np.ndarray:
    """A number for each reduced word."""
    keys = np.empty(len(words), np.uint64)
    for length, places in _by_length(words):
        keys[places] = (_symbols(words.iloc[places].tolist(), length) * powers_of_base(length)[0]).sum(axis=1)
    return mix(keys).view(np.int64)


def _neighbourhoods(symbols: np.ndarray) -> np.ndarray:
    """Numbers of all reduced words within one edit of each row, itself included.

    A word's number comes from the sum of its symbols times the powers of their
    places, so that an edit changes it without going over the word again.
    """
    count, length = symbols.shape
    powers, inverse = powers_of_base(length + 2)
    base, back = powers[1], inverse[1]
    terms = symbols * powers[:length]
    before = np.zeros((count, length + 1), np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    found = [whole, before[:, :-1] + (whole - before[:, 1:]) * back]
    for symbol in range(1, SYMBOLS + 1):
        placed = np.uint64(symbol) * powers[:length + 1]
        found.append(whole - terms + placed[:-1])
        found.append(before + placed + (whole - before) * base)
    return mix(np.concatenate(found, axis=1))


def _present(reduced: DataFrame) -> np.ndarray:
    """A table of 2**SLOT_BITS bits, set where ``key`` of a reduced word falls; its size is fixed.

    Keys that share a bit are told apart later by the join.
    """
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS)
    bits = (reduced.groupBy(F.shiftright(slot, 5).cast("int").alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - SLOT_BITS}) & 31 AS int))")).alias("bits"))
            .toPandas())
    table = np.zeros(1 << SLOT_BITS - 5, np.uint32)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return table


def _neighbours(present: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``key`` and ``other``: each reduced word with those within an edit of it that may be present."""
    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = present.value
        for batch in batches:
            for length, places in _by_length(batch["word"]):
                step = max(1, BLOCK_NEIGHBOURS // (2 * SYMBOLS * (length + 1)))
                for start in range(0, len(places), step):
                    rows = batch.iloc[places[start:start + step]]
                    found = _neighbourhoods(_symbols(rows["word"].tolist(), length))
                    slots = found >> np.uint64(64 - SLOT_BITS)
                    row, column = np.nonzero(table[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32) & 1)
                    pairs = pd.DataFrame({"key": rows["key"].to_numpy()[row], "other": found[row, column].view(np.int64)})
                    yield pairs.drop_duplicates()
    return neighbours


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of distinct words of ``vocabulary`` (``word``, ``n``) that one edit turns into each other.

    Returns ``word``, ``near`` and ``near_n``, each pair in both directions.
    Letters are reduced to a few symbols.  The full neighbourhood of each
    reduced word is looked up among the reduced words, and what meets there is
    verified on the words themselves.
    """
    key = F.pandas_udf(lambda words: pd.Series(_reduced(words)), "long")
    reduced = checkpointed(vocabulary.select("word", "n", key("word").alias("key")))
    present = reduced.sparkSession.sparkContext.broadcast(_present(reduced))
    posts = reduced.groupBy("key").agg(F.min("word").alias("word")).mapInPandas(
        _neighbours(present), "key long, other long")
    others = reduced.select(F.col("key").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = posts.join(others, "other").join(reduced.select("key", "word"), "key")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """Follow ``word`` to ``form`` until a form has none; paths have at most ``longest`` steps.

    Every round joins the paths found so far to themselves, which doubles them.
    """
    paths = checkpointed(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        paths = checkpointed(paths.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")))
    return paths


def spelling_variants(words: DataFrame, word: str = "word") -> DataFrame:
    """Group the spellings of a table with a row per occurrence of a word.

    Words of at least five letters that occur three times or more are compared.
    Two are near if they differ by one inserted, deleted or replaced letter.
    Returns a row per word: its ``form``, the commonest near word (ties: the
    smallest) if that is at least twice as common, else null; ``root``, the last
    word that forms lead to, or the word itself; the occurrences ``n``; the
    number of near words, ``n_near``; and the form's occurrences, ``form_n``.

    Null words are left out, and an empty table gives no rows.  Words of any
    length are compared.
    """
    vocabulary = checkpointed(
        words.select(F.col(word).alias("word")).where(F.length("word") >= LEAST_LETTERS)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best.form_n") >= FORM_RATIO * F.col("n")
    found = checkpointed(vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.form_n")).alias("form_n")))
    most = found.agg(F.max("n")).first()[0] or LEAST_COUNT
    # each form is at least twice as common as the one before it
    roots = _roots(found.where("form is not null"), int(math.log(most / LEAST_COUNT, FORM_RATIO)) + 1)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
