"""License notices in texts, by ordered rules over normalised words."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import table_path

#: Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class License(NamedTuple):
    """A label, the words that name the license, and a word that every such name holds."""

    label: str
    name: str
    keyword: str


def _gnu(names: str, version: str) -> str:
    """A GNU license of one version, which standard headers put behind the publisher or before the name."""
    published = r"(?: as published by the free software foundation(?: either)?)?"
    return rf"(?:(?:{names}){published}(?: version| v)? ?{version}|version {version} of the (?:{names}))"


#: Names are patterns over lower-case words with one space between them.
LICENSES = (
    License("0bsd", r"(?:0bsd|zero clause bsd)", "bsd"),
    License("afl-3", r"academic free license(?: version| v)? ?3(?: 0)?", "academic"),
    License("agpl-3", _gnu("gnu affero general public license|agpl", "3(?: 0)?"), "a"),
    License("apache-1", r"apache(?: software)? license(?: version)? 1(?: [01])?", "apache"),
    License("apache-2", r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?", "apache"),
    License("artistic-2", r"artistic license(?: version)? 2(?: 0)?", "artistic"),
    License("bsd-2", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", "bsd"),
    License("bsd-3", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)", "bsd"),
    License("bsd-4", r"(?:bsd 4 clause|4 clause bsd|original bsd)", "bsd"),
    License("boost-1", r"boost software license(?: version 1(?: 0)?)?", "boost"),
    License("cc0", r"(?:cc0|creative commons zero)", "c"),
    License("cc-by", r"(?:cc by|creative commons attribution)(?! (?:nc|nd|sa|non|no|share))", "c"),
    License("cc-by-nc", r"(?:cc by nc|creative commons attribution non ?commercial)(?! (?:nd|sa|no|share))", "nc"),
    License("cc-by-nc-nd", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\w*)", "nc"),
    License("cc-by-nc-sa", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)", "nc"),
    License("cc-by-nd", r"(?:cc by nd|creative commons attribution no ?deriv\w*)", "c"),
    License("cc-by-sa", r"(?:cc by sa|creative commons attribution share ?alike)", "c"),
    License("cddl-1", r"(?:common development and distribution license|cddl)", "cddl"),
    License("cecill-2", r"cecill(?: 2(?: [01])?)?", "cecill"),
    License("cpl-1", r"common public license", "common public"),
    License("ecl-2", r"educational community license", "educational"),
    License("epl-1", r"(?:eclipse public license|epl)(?: version| v)? ?1(?: 0)?", "epl"),
    License("epl-2", r"(?:eclipse public license|epl)(?: version| v)? ?2(?: 0)?", "e"),
    License("eupl-1", r"(?:european union public licen[cs]e|eupl)", "eu"),
    License("gfdl", r"(?:gnu free documentation license|gfdl)", "g"),
    License("gpl-2", _gnu("gnu general public license|gnu gpl|gpl", "2(?: 0)?"), "g"),
    License("gpl-3", _gnu("gnu general public license|gnu gpl|gpl", "3(?: 0)?"), "g"),
    License("isc", r"isc", "isc"),
    License("lgpl-2", _gnu("gnu (?:lesser|library) general public license|lgpl", "2(?: [01])?"), "l"),
    License("lgpl-3", _gnu("gnu lesser general public license|lgpl", "3(?: 0)?"), "l"),
    License("lppl-1", r"latex project public license", "latex"),
    License("mit", r"(?:mit|expat)", "t"),
    License("mit-0", r"mit no attribution", "mit"),
    License("mpl-1", r"(?:mozilla public license|mpl)(?: version| v)? ?1(?: [01])?", "m"),
    License("mpl-2", r"(?:mozilla public license|mpl)(?: version| v)? ?2(?: 0)?", "m"),
    License("ms-pl", r"microsoft public license", "microsoft"),
    License("ncsa", r"university of illinois(?: ncsa)? open source license", "illinois"),
    License("odbl-1", r"(?:open database license|odbl)", "o"),
    License("ofl-1", r"(?:sil )?open font license", "font"),
    License("openssl", r"openssl", "openssl"),
    License("osl-3", r"open software license", "open software"),
    License("php-3", r"php license", "php"),
    License("postgresql", r"postgresql", "postgresql"),
    License("psf-2", r"python software foundation license", "python"),
    License("unlicense", r"unlicense", "unlicense"),
    License("vim", r"vim license", "vim"),
    License("w3c", r"w3c software(?: notice and)? license", "w3c"),
    License("wtfpl", r"wtfpl", "wtfpl"),
    License("zlib", r"zlib", "zlib"),
)
#: Ways to state a license, best evidence first: pattern around the name, a word that it needs, and its weight.
FORMS = (
    (r"spdx license identifier {name}(?: only| or later)?", "spdx", 1.0),
    (r"(?:licen[cs]ed|released|distributed|available|published|provided|redistributed) under (?:the )?"
     r"(?:terms of (?:the )?)?(?:an? )?{name}(?: (?:international|public))?(?: licen[cs]e)?", "under", 0.95),
    (r"(?:under|subject to|terms of|covered by|see) (?:the )?{name} licen[cs]e", "licen", 0.9),
    (r"licen[cs]e {name}", "licen", 0.8),
    (r"(?:the )?{name} licen[cs]e(?: version \d(?: \d)?)?", "licen", 0.7),
)
#: A name that says itself that it is a license's, as in titles and standard headers, and its weight.
TITLE = (r"(?={name})(?=(?:version \d(?: \d)? of )?(?:[a-z]\w* ){{1,7}}licen[cs]e){name}", "licen", 0.75)
_MIT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
_NAMES = "(?:neither the names? of|names? of .{1,120}? may not be used to endorse)"
#: Sentences that license texts are known by, without their titles: label, a word that they need, and pattern.
#: One that goes on to tell a variant apart covers the plain one, so it comes first.
SENTENCES = (
    ("mit-0", "hereby granted", rf"{_MIT} .{{1,400}}?furnished to do so the software is provided"),
    ("ncsa", "hereby granted", rf"{_MIT} .{{1,200}}?to deal with the software without restriction"),
    ("mit", "hereby granted", _MIT),
    ("boost-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl-1", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby granted", rf"{_ISC} provided that the above copyright notice"),
    ("0bsd", "hereby granted", _ISC),
    ("bsd-4", "binary forms", rf"{_BSD} .{{1,900}}?all advertising materials mentioning .{{1,500}}?{_NAMES}"),
    ("bsd-3", "binary forms", rf"{_BSD} .{{1,900}}?{_NAMES}"),
    ("bsd-2", "binary forms", _BSD),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors? be held liable"),
)
SENTENCE_WEIGHT = 0.95
#: Weight of a phrase that no rule covers.
PHRASE_WEIGHT = 0.9
_SPANS = "array<struct<start: int, inverse: int, rule: int, label: string, weight: double>>"


def _rules() -> Column:
    """Every sentence, form and title of every license, in order of priority."""
    rules = [(pattern, need, License(label, pattern, need), SENTENCE_WEIGHT) for label, need, pattern in SENTENCES]
    rules += [(form.format(name=known.name), need, known, weight) for form, need, weight in (*FORMS, TITLE)
              for known in LICENSES if form != TITLE[0] or "licen" in known.name]
    return F.array(*(F.struct(
        F.lit(place).alias("rule"), F.lit(known.label).alias("label"), F.lit(known.keyword).alias("keyword"),
        F.lit(need).alias("need"), F.lit(rf"(?<= ){pattern}(?= )").alias("pattern"), F.lit(weight).alias("weight"),
    ) for place, (pattern, need, known, weight) in enumerate(rules)))


def _matches(rule: Column) -> Column:
    """Where a rule matches ``_words``, with the stop negated so that longer spans sort first."""
    found = F.regexp_extract_all("_words", rule["pattern"], F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        stop = at + F.length(pair["match"])
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(F.struct(
            at.alias("start"), (-stop).alias("inverse"), rule["rule"], rule["label"], rule["weight"]))).alias("spans"))

    pairs = F.arrays_zip(F.slice(F.split("_words", rule["pattern"], -1), 1, F.size(found)).alias("gap"), found.alias("match"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add)["spans"]).otherwise(F.array().cast(_SPANS))


def _uncovered(spans: Column) -> Column:
    """Spans that no earlier one contains; of equal spans the rule of higher priority stays."""
    start = F.struct(F.lit(0).alias("reach"), F.array().cast(_SPANS).alias("kept"))
    return F.aggregate(F.array_sort(spans), start, lambda state, span: F.struct(
        F.greatest(state["reach"], -span["inverse"]).alias("reach"),
        F.when(-span["inverse"] > state["reach"], F.concat(state["kept"], F.array(span)))
        .otherwise(state["kept"]).alias("kept")))["kept"]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def find_licenses(docs: DataFrame, text: str = "text", into: str = "license") -> DataFrame:
    """Add the licenses that a text names.

    Words are runs of ASCII letters, digits and characters beyond ASCII,
    without regard to the case of A-Z.  ``into`` (replaced if the table has it)
    holds the number of words, all places of the fixed phrases with the first
    and last word at which one starts (null without any), their labels, the
    labels of phrases and rules together, and the best rule's weight from 0 to 1.

    Rules are tried only on texts that hold a word of theirs.  Of overlapping
    matches one that lies within another is dropped.  Null and empty texts have
    no words and no labels.
    """
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    separated = F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    words = docs.withColumn("_words", F.concat(F.lit(" "), F.trim(separated), F.lit(" ")))
    count = F.when(F.length("_words") == 2, 0).otherwise(_spaces(F.col("_words")) - 1)
    # each phrase: places, first and last start; the pieces between places hold the words before and after
    phrases = []
    for phrase, label in PHRASES.items():
        pieces = F.split("_words", rf"(?<= ){phrase}(?= )", -1)
        last = count - _spaces(F.element_at(pieces, -1)) + 1 - len(phrase.split())
        phrases.append(F.when(F.contains("_words", F.lit(f" {phrase} ")), F.struct(
            (F.size(pieces) - 1).alias("places"), (_spaces(pieces[0]) - 1).alias("first"),
            last.alias("last"), F.lit(label).alias("label"))))
    found = words.withColumn("_phrases", F.array_compact(F.array(*phrases)))
    hinted = F.lit(False)
    for hint in sorted({" under ", "licen", "spdx", *(need for _, need, _ in SENTENCES)}):
        hinted |= F.contains("_words", F.lit(hint))
    fitting = F.filter(_rules(), lambda rule: F.contains("_words", rule["keyword"]) & F.contains("_words", rule["need"]))
    spans = F.when(hinted, _uncovered(F.flatten(F.transform(fitting, _matches)))).otherwise(F.array().cast(_SPANS))
    found = found.withColumn("_spans", spans)
    named = F.col("_phrases.label")
    weights = F.concat(F.col("_spans.weight"), F.transform(named, lambda _: F.lit(PHRASE_WEIGHT)))
    places = F.aggregate("_phrases", F.lit(0), lambda total, phrase: total + phrase["places"])
    return found.withColumn(into, F.struct(
        count.cast("long").alias("n_words"), places.cast("long").alias("n_base"),
        F.array_min("_phrases.first").cast("long").alias("first_word"),
        F.array_max("_phrases.last").cast("long").alias("last_word"), F.array_sort(named).alias("base_labels"),
        F.array_sort(F.array_union(named, F.col("_spans.label"))).alias("labels"),
        F.coalesce(F.array_max(weights), F.lit(0.0)).alias("score"))).drop("_words", "_phrases", "_spans")


def run_find_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named in the texts of ``documents``."""
    found = find_licenses(spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text"))
    return found.select("doc_id", "license.*").withColumns(
        {labels: F.array_join(labels, ",") for labels in ("base_labels", "labels")})
