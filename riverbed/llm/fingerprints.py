"""Document fingerprints: the smallest shingle hashes of a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.session import table_path

SHINGLE_WORDS = 5
#: Hashes that a fingerprint keeps; likeness has a standard error of 0.044 at most.
HASHES = 128


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the 128 smallest distinct hashes of a text's five-word shingles, in order.

    Words are what white space separates, in lower case.  A text of fewer words
    has all of them as its one shingle; a null text or one without words has an
    empty fingerprint.  Equal texts have equal fingerprints.  ``into`` is
    replaced if the table has it.
    """
    spaces = r"[\x20\x09-\x0D]+"
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), spaces), "")
    hashes = docs.withColumn("_words", F.transform(words, lambda word: F.xxhash64(word)))
    shingles = F.transform("_words", lambda word, at: F.xxhash64(
        word, *(F.get("_words", at + place) for place in range(1, SHINGLE_WORDS))))
    whole = F.slice(shingles, 1, F.greatest(F.lit(1), F.size("_words") - SHINGLE_WORDS + 1))
    return hashes.withColumn(into, _smallest(F.array_distinct(whole))).drop("_words")


def _smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, HASHES)


def merged(first: str | Column, second: str | Column) -> Column:
    """The fingerprint of two parts taken together."""
    return _smallest(F.array_union(first, second))


def distinct_shingles(fingerprint: str | Column) -> Column:
    """How many distinct shingles a text has: exact below 128, estimated from there on."""
    column = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    share = (F.element_at(column, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(column) < HASHES, F.size(column).cast("double")).otherwise((HASHES - 1) / share)


def resemblance(first: str | Column, second: str | Column) -> Column:
    """Estimated share of the shingles of two texts that both have.

    Two texts without words are alike (1); one without words is like no other (0).
    """
    both = merged(first, second)
    shared = F.size(F.array_intersect(both, F.array_intersect(first, second)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.greatest(F.size(both), F.lit(1)))


def containment(first: str | Column, second: str | Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    shared = resemblance(first, second) * distinct_shingles(merged(first, second))
    return F.when(F.size(first) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), shared / F.greatest(distinct_shingles(first), F.lit(1.0))))


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row that follows by ``order``, round to the first.

    The values of ``order`` are cut into even ranges, four for each shuffle
    partition, and each range is sorted by itself.  The first row of a range is
    copied to the range before it, so that its last row sees it too.  Rows that
    repeat a value follow each other; rows without one have no next row.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, high = docs.agg(F.min(order).cast("double"), F.max(order).cast("double")).first()
    width = max(1.0, ((high or 0.0) - (low or 0.0)) / ranges)
    place = F.floor((F.col(order).cast("double") - (low or 0.0)) / width).cast("int")
    firsts = docs.where(F.col(order).isNotNull()).groupBy(place.alias("_range")).agg(F.min(order).alias("_first"))
    before = Window.orderBy("_range")  # a row per range, so never more than a few per partition
    ends = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("_first", F.coalesce(
        F.lag("_range").over(before), F.max("_range").over(ends)).alias("_before"))
    salt = -1 - F.pmod(F.xxhash64(columns[0]), F.lit(ranges)).cast("int")
    own = F.struct(F.coalesce(place, salt).alias("_to"), F.lit(False).alias("_copy"))
    copy = F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("_to"), F.lit(True).alias("_copy")))
    placed = (docs.join(F.broadcast(firsts), F.col(order) == F.col("_first"), "left")
              .select(*docs.columns, F.inline(F.array_compact(F.array(own, copy)))))
    following = Window.partitionBy("_to").orderBy("_copy", order, columns[0])
    values = {f"next_{c}": F.when(F.col(order).isNotNull(), F.lead(c).over(following)) for c in columns}
    return placed.withColumns(values).where("not _copy").drop("_to", "_copy")


def edit_likeness(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, and the text with its second half taken from the next document.

    Returns both fingerprints as text, and how alike the text is to its edited
    form and to the next document: a check of how fingerprints follow edits.
    A null text counts as empty, and so does the next text of a row without an id.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    paired = with_next(with_fingerprint(texts), "id", ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(
        F.substr("text", F.lit(1), F.length("text") - half),
        F.substr(F.coalesce("next_text", F.lit("")), F.lit(1), half)))
    found = with_fingerprint(edited, "edited", "edited_fingerprint")
    following = F.coalesce("next_fingerprint", F.array().cast("array<bigint>"))
    return found.select(
        F.col("id").alias(doc_id), F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), _written("fingerprint").alias("fingerprint"),
        _written("edited_fingerprint").alias("edited_fingerprint"),
        resemblance("fingerprint", "edited_fingerprint").alias("near_edited"),
        resemblance("fingerprint", following).alias("near_next"))


def _written(fingerprint: str) -> Column:
    return F.array_join(F.transform(fingerprint, lambda value: F.hex(value)), ",")


def run_edit_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and of their edited texts."""
    return edit_likeness(spark.read.parquet(table_path(base_dir, "documents")))
