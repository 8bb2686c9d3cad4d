"""Near-duplicate documents, found through an inverted index of MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import checkpointed, connected_components
from riverbed.llm.words import SPACED, hashed_words, mix, shingle_sets
from riverbed.session import table_path

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Two documents are linked from this resemblance on, in hundredths.
LEAST_PERCENT = 85
#: Coordinates of a signature, and how many of them are posted together.
COORDINATES, PREFIX = 126, 6
#: Signatures with fewer equal coordinates aren't compared in full.  A pair at
#: the least resemblance has 107 on average, with a standard deviation of 4.
LEAST_MATCHES = 86
#: Shingles, over all members, that one task compares with as many others.
BLOCK_SHINGLES = 1_000_000

FEATURES = "size long, content long, posts array<long>"
SETS = "content long, shingles binary"


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    factors, offsets = rng.integers(0, 2**32, (2, COORDINATES, 1), dtype=np.uint32)
    return factors | np.uint32(1), offsets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each of the random permutations."""
    factors, offsets = _permutations()
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 4096):
        np.minimum(least, (factors * values[start:start + 4096] + offsets).min(axis=1), out=least)
    return least


def _posts(coordinates: np.ndarray) -> np.ndarray:
    """A number for each group of coordinates, with the values they have."""
    places = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((coordinates * places).reshape(-1, PREFIX).sum(axis=1)).view(np.int64)


def _content(shingles: np.ndarray) -> int:
    """Names a set of shingles: equal for equal sets only, but for hash collisions."""
    return int(mix(mix(shingles * np.uint64(3)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Set size, content number and posts of each text."""
    for texts in batches:
        rows = []
        for hashes, bounds in hashed_words(texts, SPACED):
            for shingles in shingle_sets(hashes, bounds, SHINGLE_WORDS):
                rows.append((len(shingles), _content(shingles), _posts(signature(shingles)))
                            if len(shingles) else (0, 0, None))
        yield pd.DataFrame(rows, columns=["size", "content", "posts"])


def _sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = [(_content(shingles), shingles.tobytes())
                for hashes, bounds in hashed_words(texts, SPACED)
                for shingles in shingle_sets(hashes, bounds, SHINGLE_WORDS)]
        yield pd.DataFrame(rows, columns=["content", "shingles"])


def _linked(one: np.ndarray, other: np.ndarray) -> bool:
    if len(one) > len(other):
        one, other = other, one
    if 100 * len(one) < LEAST_PERCENT * len(other):
        return False
    at = np.searchsorted(other, one)
    shared = int(np.count_nonzero(other[np.minimum(at, len(other) - 1)] == one))
    return 100 * shared >= LEAST_PERCENT * (len(one) + len(other) - shared)


def _posted(posts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The lists that each row of ``posts`` is on, and the rows on each list."""
    _, lists = np.unique(posts, return_inverse=True)
    lists = lists.reshape(posts.shape)
    order = np.argsort(lists, axis=None, kind="stable")
    starts = np.flatnonzero(np.diff(lists.ravel()[order])) + 1
    return lists, np.split(order // posts.shape[1], starts)


def _joined(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Places of sets that links lead to, each with the place where its search began.

    A search takes what is linked with a set off all lists, then goes on from
    there.  So lists shrink as sets are joined, and a group of near copies costs
    one comparison for each of them.  Only sets that share a list, but aren't
    joined yet, are compared: first by their equal coordinates, then in full.
    """
    signatures = np.array([signature(shingles) for shingles in sets])
    lists, members = _posted(np.array([_posts(coordinates) for coordinates in signatures]))
    left = np.array([len(rows) for rows in members])
    waiting = np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start] = False
        left[lists[start]] -= 1
        reached = [start]
        while reached:
            at = reached.pop()
            shared = lists[at][left[lists[at]] > 0]
            if not len(shared):
                continue
            for number in shared:
                members[number] = members[number][waiting[members[number]]]
            others = np.unique(np.concatenate([members[number] for number in shared]))
            matches = np.count_nonzero(signatures[others] == signatures[at], axis=1)
            for other in others[matches >= LEAST_MATCHES]:
                if _linked(sets[at], sets[other]):
                    waiting[other] = False
                    left[lists[other]] -= 1
                    reached.append(other)
                    yield start, other


def _confirm(members: pd.DataFrame) -> pd.DataFrame:
    """Links that join what one or two blocks of a family hold."""
    members = members.drop_duplicates("content")
    contents = members["content"].to_numpy()
    found = [(contents[a], contents[b])
             for a, b in _joined([np.frombuffer(data, np.uint64) for data in members["shingles"]])]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links(sets: DataFrame) -> DataFrame:
    """Confirmed links within each ``family`` of ``sets``.

    A family larger than a block is cut into blocks, and each pair of blocks is
    a group of its own, so no task holds more than two blocks.
    """
    blocks = (F.sum(F.length("shingles") / 8) / BLOCK_SHINGLES).cast("int") + 1
    sized = sets.join(sets.groupBy("family").agg(blocks.alias("blocks")), "family")
    pairs = sized.withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int")).select(
        "family", "content", "shingles", "block", "blocks",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    # two blocks together are searched within each of them, too
    return (pairs.where("blocks = 1 or block != other")
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .groupBy("family", "low", "high").applyInPandas(_confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that share at least 85 % of their five-word shingles.

    Words are what ASCII white space separates, compared without regard to the
    case of A-Z.  Returns a row per row of ``docs``: the id, ``n_shingles``
    (distinct shingles), ``component_id`` (the least id that links lead to,
    itself included) and ``kept`` (true for the document with that id).

    A text of fewer than five words has all of them as its one shingle.  Null
    texts and texts without words have no shingles and no links.  Repeated rows
    each count as a document.  A row without an id takes part in links; its
    component is null, and it is kept, only if no linked row has an id.

    Every document has a signature of 126 coordinates, the least shingle under
    as many permutations, and is posted under six coordinate values at a time:
    a passage that thousands of documents share fills the lists of single
    coordinates, but seldom six of them.  Documents that meet in a list belong
    to a family.  Within a family each search goes along the lists, from which
    joined documents are taken off; those that remain are compared by their
    equal coordinates and, from the match threshold on, by their full sets.  A
    pair at exactly 85 % misses all 21 lists in one case of 20,000, a closer one
    far less often.
    """
    found = checkpointed(docs.select(F.col(doc_id).alias("id"), F.pandas_udf(_features, FEATURES)(text).alias("f"))
                         .select("id", "f.size", F.when(F.col("f.size") > 0, F.col("f.content")).alias("content"), "f.posts"))
    posts = found.where("size > 0").select(F.explode("posts").alias("post"), "content").distinct()
    lists = (posts.groupBy("post").agg(F.min("content").alias("first"), F.max("content").alias("last"))
             .where("first != last"))
    families = connected_components(posts.join(lists, "post").select("content", "first"))
    members = (found.groupBy("content").agg(F.min("id").alias("id"))
               .join(families, F.col("content") == F.col("node")).select("id", "content", F.col("component").alias("family")))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # a join's filter on the content would otherwise run the function a second time, in a process of its own
    sets = F.pandas_udf(_sets, SETS).asNondeterministic()("text").alias("s")
    named = texts.join(members.select("id", "family"), "id").select("family", sets).select("family", "s.*")
    # texts that only rows without an id have are found by their content
    unnamed = (texts.where("id is null").select(sets).select("s.*")
               .join(members.where("id is null").select("content", "family"), "content").select("family", "content", "shingles"))
    groups = connected_components(_links(checkpointed(named.union(unnamed))))
    grouped = found.join(groups, found["content"] == groups["node"], "left").withColumn(
        "group", F.coalesce("component", "content"))
    least = (grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("least")))
    component = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("least"))
    return (grouped.join(least, "group", "left").withColumn("component_id", component)
            .select(F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of every near-duplicate group, and one row of every repeated id.

    All columns stay.  Rows without an id can't be told apart afterwards and stay.
    """
    kept = near_duplicates(docs, doc_id, text).where("kept").select(doc_id).distinct()
    return docs.join(kept, doc_id).dropDuplicates([doc_id]).select(docs.columns).union(
        docs.where(F.col(doc_id).isNull()))
