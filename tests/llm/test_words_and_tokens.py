"""Byte-pair ids, spelling variants and resampling against plain versions of what they compute.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from riverbed.llm import byte_pairs, resampling, spellings

ODD = [None, "", " \n\t", "one", "a" * 3_000, "ab" * 2_000 + " x", "é ü 日本 😀", "it's 'twas we'll  'll ''s", " end "]


def table(spark, texts):
    """Documents with those texts, and columns whose names operators also use."""
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, word string, n int")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE)


def test_byte_pairs_equal_the_library(spark, tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    parts = list("aabcdest  '''\n\t\r .,!123éßÀ日本😀\x1c\x85") + ["'s", "'ll", " '", "<|endoftext|>", "the", " in", " "]
    texts = [*ODD, *("".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(2_000)),
             *("".join(map(chr, range(start, start + 400))) for start in (*range(0, 0xD000, 400), *range(0x10000, 0x20000, 400)))]
    encoded = byte_pairs.encode_byte_pairs(table(spark, texts), tokenizer, decoded="at_once")
    found = {r.doc_id: r for r in byte_pairs.decode_byte_pairs(encoded, tokenizer, into="decoded").collect()}
    library = Tokenizer.from_file(tokenizer)
    for i, wanted in enumerate(library.encode_batch([text or "" for text in texts], add_special_tokens=False)):
        assert np.frombuffer(found[i].tokens, "<u4").tolist() == wanted.ids
        assert found[i].decoded == found[i].at_once == (texts[i] or "")


def test_byte_pairs_of_any_ids(spark, tokenizer):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(2)
    ids = [rng.integers(0, 50_257, 40) for _ in range(50)]
    rows = [(i, bytearray(some.astype("<u4").tobytes())) for i, some in enumerate(ids)] + [(50, None)]
    found = dict(byte_pairs.decode_byte_pairs(spark.createDataFrame(rows, "id int, tokens binary"), tokenizer)
                 .select("id", "text").collect())
    library = Tokenizer.from_file(tokenizer)
    assert [found[i] for i in range(50)] == [library.decode(some.tolist(), skip_special_tokens=False) for some in ids]
    assert found[50] is None


def near(one: str, other: str) -> bool:
    if len(one) > len(other):
        one, other = other, one
    if one == other or len(other) - len(one) > 1:
        return False
    at = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), len(one))
    return one[at + (len(one) == len(other)):] == other[at + 1:]


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 7))) for _ in range(150)] + ["long" * 300, "long" * 300 + "x"]
    counts = Counter({word: rng.choice([1, 2, 3, 4, 9, 30, 200]) for word in words} | {"long" * 300: 9})
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = {r.word: r for r in spellings.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    known = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    assert found.keys() == known.keys()
    forms = {}
    for word, n in known.items():
        others = [other for other in known if near(word, other)]
        best = min(others, key=lambda other: (-known[other], other), default=None)
        forms[word] = best if best and known[best] >= 2 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(others), forms[word])
        assert found[word].form_n == known.get(forms[word])
    for word in known:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert spellings.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_of_texts(spark):
    found = spellings.text_words(table(spark, [None, "", "12", "The É-cole, thE end"])).collect()
    assert [(r.doc_id, r.word) for r in found] == [(3, "the"), (3, "É"), (3, "cole"), (3, "the"), (3, "end")]


def feature_buckets(text: str | None, longest: int) -> tuple[int, list[int]]:
    found = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return len(found), [crc32(" ".join(found[i:i + n]).encode()) % 500
                        for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_the_formula(spark, longest, monkeypatch):
    monkeypatch.setattr(resampling, "DICTIONARY_WORDS", 300)
    rng = random.Random(longest)
    words = ["".join(rng.choice("abcdEF1é") for _ in range(rng.randint(1, 40))) for _ in range(400)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300)] + [" ".join(words * 20)]
    target = [None, "", " ".join(words[:50]), " ".join(words[:20])]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in resampling.resample(docs, table(spark, target), 20, longest=longest, buckets=500).collect()}
    lists = [feature_buckets(text, longest) for text in texts]
    source = Counter(b for _, buckets in lists for b in buckets)
    wanted = Counter(b for text in target for b in feature_buckets(text, longest)[1])
    s, t = source.total() + 500, wanted.total() + 500
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(500)]
    scores = []
    for i, (n, buckets) in enumerate(lists):
        weight = sum(gains[b] for b in buckets)
        part = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(part)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(buckets), weight, score)
        if n >= 20:
            scores.append((-score, i))
    drawn = {i: rank for rank, (_, i) in enumerate(sorted(scores)[:20 * len(scores) // 100], 1)}
    assert {i: r.rank for i, r in found.items() if r.rank} == drawn


def test_resampling_odd_tables(spark):
    docs = table(spark, ["word " * 30] * 4)
    repeated = docs.union(docs).selectExpr("nullif(doc_id, 3) AS doc_id", "text", "n")
    rows = resampling.resample(repeated, docs.limit(0), 100).collect()
    assert sorted(r.rank for r in rows) == list(range(1, 9))
    assert {r.rank for r in rows if r.doc_id is None} == {7, 8} and all(r.score is None for r in rows if r.doc_id is None)
    assert resampling.resample(docs.limit(0), docs).collect() == []
