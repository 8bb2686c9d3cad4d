"""Credentials in texts, told apart by how widely each one is copied."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import checkpointed
from riverbed.session import table_path


class Kind(NamedTuple):
    """A form of credential: texts without any of ``hints`` (in lower case) can't hold one.

    Its value is a group of the pattern, with ``after`` characters behind it,
    and counts from a length of ``least``.
    """

    name: str
    hints: tuple[str, ...]
    pattern: str
    group: int = 0
    least: int = 1
    after: int = 0


#: A key from its first line to its last.  If the last line is missing, the key
#: ends with its lines of base64; without any below it, the first line is all.
#: Repeats are possessive, which keeps long keys off the regex engine's stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?=[\s\S]{0,300}?[A-Za-z0-9+/]{16})[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+(?:(?:\\[nrt]|[\s\"'>#*,;]){1,40}+[A-Za-z0-9+/]{20,}+={0,2}+)++"
    r"(?:(?:\\[nrt]|[\s\"'>#*,;]){1,40}+[A-Za-z0-9+/]{1,19}+={0,2}+(?=[\r\n\"'\\]|$))?+)?+")

#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", ("passw", "secret", "token", "apikey", "api_key"),
         r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", ("akia",), r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", (), r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Kind("private_key", ("private key-----",), PRIVATE_KEY),
    Kind("code_host", ("ghp_", "gho_", "ghs_", "ghu_", "ghr_"), r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Kind("chat", ("xox",), r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Kind("web_token", ("eyj",), r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Kind("url_login", ("://",), r"[a-z][a-z0-9+]{1,14}://[^\s/:@]*+:([^\s/:@]++)@", 1, after=1),
)
BASE_KINDS = ("assign", "access", "hex")
#: A value that so many owners publish is a copied example, not one owner's credential.
WIDE_OWNERS = 5
#: Letters and digits in turns: a value with such a run is no ordinary word, wherever it stands.
UNMISTAKABLE = r"(?=[A-Za-z]*+[0-9]++[A-Za-z]++[0-9])[A-Za-z0-9]{12}"

SPANS = "array<struct<start: int, place: int, stop: int, kind: string, value: string, value_at: int>>"


def _spans(kind: Kind, place: int, text: str, lower: str) -> Column:
    """The matches of one kind with their places in characters, from left to right."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        stop = at + F.length(pair["match"])
        value = F.regexp_extract(pair["match"], kind.pattern, kind.group) if kind.group else pair["match"]
        span = F.struct(at.alias("start"), F.lit(place).alias("place"), stop.alias("stop"),
                        F.lit(kind.name).alias("kind"), value.alias("value"),
                        (stop - kind.after - F.length(value)).alias("value_at"))
        return F.struct(stop.alias("at"), F.when(F.length(value) >= kind.least, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    located = F.aggregate(pairs, start, add)["spans"]
    hinted = F.lit(False) if kind.hints else F.col(text).rlike(kind.pattern)
    for hint in kind.hints:
        hinted |= F.contains(F.col(lower), F.lit(hint))
    return F.when(hinted, located).otherwise(F.array().cast(SPANS))


def secret_spans(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add every span of a text that looks like a credential, in order.

    Matches of one kind don't overlap and are taken from the left; those of
    different kinds may.  Places count characters from 0, the stop excluded;
    ``value_at`` is where the credential itself starts.
    A null text has no spans.  ``into`` is replaced if the table has it.
    """
    lowered = docs.withColumns({"_text": F.coalesce(F.col(text), F.lit("")), "_lower": F.lower(F.coalesce(text, F.lit("")))})
    found = F.concat(*(_spans(kind, place, "_text", "_lower") for place, kind in enumerate(KINDS)))
    return lowered.withColumn(into, F.array_sort(found)).drop("_text", "_lower")


def ownership(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """How many repositories and owners publish each value of ``hashes``, a column of lists."""
    hits = found.select(F.explode("hashes").alias("hash"), repository, owner)
    return hits.groupBy("hash").agg(F.count_distinct(repository).alias("repositories"),
                                    F.count_distinct(owner).alias("owners"))


def _found(docs: DataFrame, doc_id: str, text: str, owner: str) -> DataFrame:
    """Ids, owners and spans without their values, which are kept as hashes only."""
    spans = secret_spans(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(owner).alias("owner")))
    return checkpointed(spans.select(
        "id", "owner", F.transform("secrets", lambda s: F.sha2(s["value"], 256)).alias("hashes"),
        F.transform("secrets", lambda s: s["kind"]).alias("kinds"),
        F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])).alias("spans")))


def _judged(found: DataFrame) -> DataFrame:
    """Each id's hashes of credentials that few owners have, and of widely copied ones."""
    hits = found.where(F.col("id").isNotNull()).select("id", F.explode("hashes").alias("hash")).distinct()
    live = F.col("owners") < WIDE_OWNERS
    return (hits.join(ownership(found, "id", "owner"), "hash").groupBy("id")
            .agg(F.collect_set(F.when(live, F.col("hash"))).alias("live"),
                 F.count_if(~live).alias("n_copied")))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("kinds", lambda found: found == kind)).cast("long")


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """Credentials per document, and how many of them are one owner's own.

    Every value is counted over the whole table by distinct documents and
    owners.  One that ``WIDE_OWNERS`` or more owners publish is a copied
    example (``n_copied``), any other looks live (``n_live``).  A null owner
    counts as no owner, so its credentials look live.  Rows that repeat an id
    share both numbers; rows without an id have none (null).
    """
    found = _found(docs, doc_id, text, owner)
    base = F.filter("spans", lambda span: F.substring_index(span, ":", 1).isin(*BASE_KINDS))
    judged = _judged(found).select("id", F.size("live").cast("long").alias("n_live"), "n_copied")
    return found.join(judged, "id", "left").select(
        F.col("id").alias(doc_id), *(_count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"),
        *(F.when(F.col("id").isNotNull(), F.coalesce(c, F.lit(0))).alias(c) for c in ("n_live", "n_copied")))


def _masked(text: str, spans: Column, mask: str) -> Column:
    """The text with ``mask`` in place of the value of each span; values that overlap share one."""
    places = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["value_at"].alias("start"), (s["value_at"] + F.length(s["value"])).alias("stop"))))

    def add(state: Column, place: Column) -> Column:
        gap = F.substr(F.col(text), state["at"] + 1, place["start"] - state["at"])
        return F.struct(F.greatest(state["at"], place["stop"]).alias("at"), F.when(
            place["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mask))).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(places, start, add, lambda state: F.concat(state["text"], F.substr(F.col(text), state["at"] + 1)))


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 mask: str = "[secret]") -> DataFrame:
    """Replace credentials that look live by ``mask``; copied examples and all other text stay.

    A credential is masked where it was found.  If it can't be an ordinary word
    it is masked wherever else the text repeats it, too.  All rows and columns
    stay.  In rows without an id every credential is masked.
    """
    judged = _judged(_found(docs, doc_id, text, owner)).where(F.size("live") > 0).select(
        F.col("id").alias("_id"), F.col("live").alias("_live"))
    marked = docs.join(judged, F.col(doc_id) == F.col("_id"), "left")
    # spans are looked for again only where something is to be masked
    suspect = F.when(F.col("_live").isNotNull() | F.col(doc_id).isNull(), F.col(text))
    spans = secret_spans(marked.withColumn("_suspect", suspect), "_suspect", "_secrets").withColumn(
        "_secrets", F.filter("_secrets", lambda s: F.col("_live").isNull() | F.array_contains(
            "_live", F.sha2(s["value"], 256))))
    values = F.array_distinct(F.transform(F.filter("_secrets", lambda s: s["value"].rlike(UNMISTAKABLE)), lambda s: s["value"]))
    longest_first = F.reverse(F.array_sort(F.transform(values, lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    masked = F.aggregate(longest_first, _masked(text, F.col("_secrets"), mask),
                         lambda so_far, value: F.replace(so_far, value["v"], F.lit(mask)))
    return spans.withColumn(text, F.when(F.size("_secrets") > 0, masked).otherwise(F.col(text))).select(docs.columns)


def run_secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in ``documents``, whose ``source`` counts as the owner."""
    return secret_report(spark.read.parquet(table_path(base_dir, "documents")))
