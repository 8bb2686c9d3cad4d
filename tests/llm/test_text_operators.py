"""The text operators against plain versions of what they compute, on small and odd tables.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import decontamination, fingerprints, languages, licenses, near_duplicates, pieces, quality, secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, content int"
COLUMNS = SCHEMA.replace(" string", "").replace(" long", "").replace(" int", "").split(", ")


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(count)]


def table(spark, texts):
    """Documents with those texts, and columns whose names operators also use."""
    rows = [(i, text, "en", f"s{i % 3}", 0, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    base = words(rng, 120)
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (5, 40, 80, 119)]
    far = [" ".join(base[:60] + words(rng, 60)) for _ in range(3)]
    return [None, "", " \n\t", "one", "One", "two words", " ".join(base), " ".join(base).upper(), *near, *far,
            " ".join(words(rng, 30_000)), "é ü 日本 😀", " ".join(["again"] * 500)]


def shingles(text: str | None) -> frozenset:
    found = [w for w in re.split("[\x20\x09-\x0D]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def linked_groups(texts: list[str | None]) -> list[int]:
    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(spark, odd_texts):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, odd_texts)).collect()}
    assert [found[i].component_id for i in range(len(odd_texts))] == linked_groups(odd_texts)
    assert [found[i].n_shingles for i in range(len(odd_texts))] == [len(shingles(t)) for t in odd_texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_large_family_is_joined_across_blocks(spark, monkeypatch):
    rng = random.Random(8)
    base = words(rng, 150)
    texts = []
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(150)] = "edit" + str(rng.random())
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_000)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [found[i] for i in range(60)] == linked_groups(texts)


def test_near_copies_are_compared_once_each(monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 150, dtype=np.uint64)
    copies = np.tile(base, (2_000, 1))
    copies[np.arange(2_000), rng.integers(0, 150, 2_000)] = rng.integers(0, 2**64, 2_000, dtype=np.uint64)
    compared = []
    linked = near_duplicates._linked
    monkeypatch.setattr(near_duplicates, "_linked", lambda *pair: compared.append(1) or linked(*pair))
    assert len(list(near_duplicates._joined([np.unique(copy) for copy in copies]))) == 1_999
    assert len(compared) < 2_100


def test_near_copies_without_an_id_are_linked(spark):
    base = words(random.Random(2), 100)
    texts = [" ".join(base), " ".join([*base[:-1], "end"]), " ".join(["start", *base[1:]]), "alone " * 9]
    docs = table(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") == 1, F.col("doc_id")))
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.component_id or 0, r.kept) for r in found) == [(0, True), (1, False), (1, False), (1, True)]


def test_shingles_of_a_text_are_computed_once(spark, monkeypatch):
    docs = table(spark, ["a b c d e f", "a b c d e f", "a b c d e f g"]).withColumn(
        "doc_id", F.when(F.col("doc_id") != 1, F.col("doc_id")))
    plans, checkpointed = [], near_duplicates.checkpointed

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(near_duplicates, "checkpointed", noted)
    near_duplicates.near_duplicates(docs)
    # once for the rows with an id, and once for those without
    assert sum(plan.count("ArrowEvalPython [_sets(") for plan in plans) == 2


def test_repeated_rows_and_missing_ids(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", "other words stand here now"])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 2]
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_benchmark_passages(spark):
    rng = random.Random(5)
    item, short = words(rng, 14), ["tiny", "item"]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "Tiny, item!"), (9, None), (10, " - "), (None, "one two")],
                                  "item_id long, text string")
    docs = table(spark, [None, "", " ".join(item), "x " + " ".join(item[:10]) + " y", " ".join(item[:9]),
                         "a tiny item and a tiny item", " ".join(words(rng, 5_000) + item[2:13] + short)])
    found = {r.doc_id: r for r in decontamination.contamination_report(docs, items).collect()}
    assert [found[i].n_hit for i in range(7)] == [0, 0, 14, 10, 0, 4, 13]
    assert [found[i].n_items for i in range(7)] == [0, 0, 1, 1, 0, 1, 2]
    assert found[6].items_sha256 == hashlib.sha256(b"7,8").hexdigest()
    assert found[3].matches[0].asDict() == {"start": 1, "words": 10, "item": "7"}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [0, 1, 4]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 7


def test_benchmark_blocks_find_the_same(spark, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(words(rng, 20)) for _ in range(12)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = table(spark, [" ".join(texts[:3]), texts[5], "nothing"])
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"]
    whole = sorted(decontamination.contamination_report(docs, items).select(columns).collect())
    monkeypatch.setattr(decontamination, "BLOCK_TEXT_BYTES", 300)
    assert sorted(decontamination.contamination_report(docs, items).select(columns).collect()) == whole


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_pieces_equal_the_library(spark, odd_texts, model):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(1)
    parts = ["  ", "a", "the", "ing", " ", "\n", "é", "日本", "😀", "1", "..", "\t", "²", ".", "_", "\x00", "http://"]
    texts = odd_texts + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)] + [
        "abcab" * 2_000, " " * 700]
    found = {r.doc_id: r.pieces for r in pieces.encode_pieces(table(spark, texts), model).collect()}
    library = SentencePieceProcessor(model_file=model)
    assert [found[i].ids for i in range(len(texts))] == [library.encode(text or "") for text in texts]
    assert all(r.restored for r in found.values())


def test_pieces_decode(spark, model):
    docs = pieces.encode_pieces(table(spark, [" a  b\n", None]), model).select("doc_id", "pieces.ids")
    docs = docs.union(spark.createDataFrame([(5, None)], "doc_id long, ids array<int>"))
    assert dict(pieces.decode_pieces(docs, model).select("doc_id", "text").collect()) == {0: " a  b\n", 1: "", 5: None}


def test_languages_on_texts_left_out(spark, small_dir):
    found = languages.run_identify_languages(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] >= 0.95
    assert found.where("accepted").count() >= 0.99 * docs.count()


def test_unknown_languages(spark):
    known = languages.fit_language_model(["the house and the garden"] * 20 + ["das haus und der garten"] * 20,
                                         ["en"] * 20 + ["de"] * 20)
    found = languages.identify_languages(table(spark, [None, "", "12 !?", "the garden", "haus " * 9_000]), known)
    codes = [r.language.code for r in found.orderBy("doc_id").collect()]
    assert codes == ["und", "und", "und", "en", "de"]
    nobody = languages.fit_language_model([], [])
    assert nobody.predict("text") == ("und", 0.0, False)


def test_languages_that_were_not_learned(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text", "lang")
    model = languages.learned_languages(docs.where("lang != 'es'"))
    found = languages.identify_languages(docs, model).select("lang", F.length("text").alias("n"), "language.accepted").toPandas()
    known = found.lang != "es"
    assert found.accepted[known].mean() >= 0.999 and found.accepted[known & (found.n < 60)].mean() >= 0.98
    assert found.accepted[~known & (found.n >= 400)].mean() <= 0.05
    rng = random.Random(2)
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=200)) for _ in range(20)]
    assert not any(model.predict(text)[2] for text in [*noise, "Сегодня хорошая погода, и мы идём гулять"])


def test_quality_on_texts_left_out(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    found = quality.run_score_quality(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (found.score[found.quality == label].to_numpy() for label in (1, 0))
    assert np.mean(good[:, None] > bad[None, :]) >= 0.95


def test_quality_of_empty_tables(spark):
    docs = table(spark, [None, "", "some words"])
    untaught = quality.learned_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r.quality for r in quality.score_quality(docs, untaught).collect()]
    assert scores == [0.5] * 3


def test_quality_depends_on_the_text_alone(odd_texts):
    rng = np.random.default_rng(1)
    texts = [*odd_texts, "one two", "two three", "THE END", "END of it"]
    vectors = rng.normal(size=(quality.BUCKETS, quality.SIZE)).astype(np.float32)
    model = quality.fit_quality_model(vectors, quality.pooled(texts, vectors), rng.integers(0, 2, len(texts)))
    alone = [float(model.predict([text])[0]) for text in texts]
    assert model.predict(texts).tolist() == alone
    assert model.predict(texts[::-1]).tolist() == alone[::-1]


def test_fingerprints_follow_resemblance(spark, odd_texts):
    texts = [t or "" for t in odd_texts]
    found = {r.doc_id: r for r in fingerprints.edit_likeness(table(spark, odd_texts)).collect()}
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, found[i].near_edited), (following, found[i].near_next)):
            one, two = (frozenset(map(str, shingles(t.lower()))) for t in (text, other))
            assert near == pytest.approx(len(one & two) / len(one | two) if one | two else 1.0, abs=0.2)


def test_fingerprints_of_parts_merge(spark):
    rng = random.Random(9)
    first, second = (" ".join(words(rng, 3_000)) for _ in range(2))
    docs = spark.createDataFrame([(first, second, first)], "a string, b string, c string")
    for name in "abc":
        docs = fingerprints.with_fingerprint(docs, name, f"f{name}")
    row = docs.select(fingerprints.distinct_shingles(fingerprints.merged("fa", "fb")).alias("n"),
                      fingerprints.containment("fa", fingerprints.merged("fa", "fb")).alias("inside"),
                      (F.col("fa") == F.col("fc")).alias("equal")).first()
    assert row.n == pytest.approx(5_992, rel=0.3) and row.inside == pytest.approx(1, abs=0.2) and row.equal


def base_spans(text: str | None) -> str:
    found = []
    for place, (kind, pattern, fits) in enumerate((
            ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             lambda m: len(m.group(2)) >= 6),
            ("access", r"AKIA[A-Z0-9]+", lambda m: len(m.group()) >= 20),
            ("hex", r"[0-9a-f]+", lambda m: len(m.group()) >= 24))):
        found += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if fits(m)]
    return ",".join(span for _, _, span in sorted(found))


def test_secret_spans(spark):
    key = "AKIA" + "ABCD" * 4
    texts = [None, "", f"😀 password = 'abcdef12' {key} token=ab token=token: abcdefgh", "ab12" * 7 + "g" + "ab12" * 5,
             f'API_KEY:"{key}" secret=x.y.z.w', "xAKIAAKIA" + "A" * 30, ("token=abcdefg " * 400)]
    found = {r.doc_id: r for r in secrets.secret_report(table(spark, texts)).collect()}
    assert [found[i].base_sha256 for i in range(7)] == [hashlib.sha256(base_spans(t).encode()).hexdigest() for t in texts]


def test_widely_copied_secrets_stay(spark):
    rows = [(i, "token=copied-example-1" + (" secret=only-mine-77" if i == 3 else ""), f"owner{i}") for i in range(8)]
    docs = spark.createDataFrame([*rows, (None, "token=nobody-knows", None)], "doc_id long, text string, source string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[3] == "token=copied-example-1 secret=[secret]" and masked[1] == "token=copied-example-1"
    assert masked[None] == "token=[secret]" and len(masked) == 9
    report = {r.doc_id: (r.n_live, r.n_copied) for r in secrets.secret_report(docs).collect()}
    assert report[3] == (1, 1) and report[0] == (0, 1) and report[None] == (None, None)


def test_private_keys_are_masked_whole(spark):
    # made-up keys: random base64 below the usual first line
    rng = random.Random(3)
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    bodies = ["\n".join("".join(rng.choices("ABCxyz0189+/", k=64)) for _ in range(n)) for n in (25, 25, 25, 25, 25, 2_000)]
    keys = [f"{head}\n{body}\nQ0x=\n{end}" for body in bodies]
    keys += [keys[0].replace("\n", "\\n"), f"{head}\n{bodies[1]}\nQ0x="]
    rows = [(i, f"before {key}\nafter it", f"owner{i}") for i, key in enumerate(keys)]
    rows.append((len(keys), f"a file that starts with {head} holds a key", "owner0"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = [r.text for r in secrets.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == ["before [secret]\nafter it"] * len(keys) + ["a file that starts with [secret] holds a key"]


def test_logins_in_urls_of_any_length(spark):
    # made-up logins
    token = "github_pat_" + "1aB2" * 21
    texts = [f"git clone https://me:{token}@host/x", "redis://:pass-word@host:1", f"ftp://{'u' * 70}:abc@host", "http://host:80/a@b"]
    masked = [r.text for r in secrets.mask_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked == ["git clone https://me:[secret]@host/x", "redis://:[secret]@host:1", f"ftp://{'u' * 70}:[secret]@host", texts[3]]


def test_only_the_credential_itself_is_masked(spark):
    # made-up credentials, some of them plain words
    key = "k3Jd82Hfq0Zm41"
    texts = ["😀 password: string; a string, two strings; secret: always", f"token={key} and again {key}, x{key}",
             f'token = "{"ab12" * 8}" end', "http://string:string@string secret=abcdef", "nothing", None]
    docs = table(spark, texts)
    masked = [r.text for r in secrets.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == ["😀 password: [secret]; a string, two strings; secret: [secret]",
                      "token=[secret] and again [secret], x[secret]", 'token = "[secret]" end',
                      "http://string:[secret]@string secret=[secret]", "nothing", None]


def test_licenses(spark):
    texts = {
        "Under the MIT license, under the mit LICENSE! Apache License, Version 2.0": (3, 0, 8, ["apache-2", "mit"]),
        "SPDX-License-Identifier: BSD-3-Clause": (0, None, None, ["bsd-3"]),
        "licensed under CC BY-NC-SA 4.0": (1, 2, 2, ["cc-by-nc", "cc-by-nc-sa"]),
        "under the mit licensed": (0, None, None, []),
        "": (0, None, None, []),
    }
    rows = licenses.find_licenses(table(spark, [*texts, None])).orderBy("doc_id").collect()
    found = [(r.license.n_base, r.license.first_word, r.license.last_word, r.license.labels) for r in rows]
    assert found == [*texts.values(), (0, None, None, [])]
    assert all(0 <= r.license.score <= 1 for r in rows)


def test_usual_license_notices(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including the rights to use it, and "
           "to permit persons to whom the Software is furnished to do so")
    bsd = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the "
           "following conditions are met: 1. Redistributions of source code must retain the above copyright notice.")
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        gnu.format("General Public", 3): ["gpl-3"],
        gnu.format("General Public", 2).replace(", either", "; either"): ["gpl-2"],
        gnu.format("Lesser General Public", "2.1"): ["lgpl-2"],
        gnu.format("Affero General Public", 3): ["agpl-3"],
        "under the terms of version 2 of the GNU General Public License": ["gpl-2"],
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": ["gpl-3"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2"],
        "Eclipse Public License - v 2.0": ["epl-2"],
        "Apache License v2.0": ["apache-2"],
        f"{mit}, subject to the following conditions: ...": ["mit"],
        f'{mit}. THE SOFTWARE IS PROVIDED "AS IS"': ["mit-0"],
        bsd: ["bsd-2"],
        f"{bsd} 3. Neither the name of the holder nor ...": ["bsd-3"],
        f"{bsd} 3. All advertising materials mentioning features ... 4. Neither the name of the holder nor ...": ["bsd-4"],
        f"{isc}, provided that the above copyright notice and this permission notice appear in all copies.": ["isc"],
        f"{isc}.": ["0bsd"],
        "the general public has no license to enter; version 3 of the plan is under way": [],
    }
    rows = licenses.find_licenses(table(spark, list(texts))).orderBy("doc_id").collect()
    assert {text: row.license.labels for text, row in zip(texts, rows)} == texts
