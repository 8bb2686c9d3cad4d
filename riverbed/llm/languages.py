"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.training import is_held_out, sampled, softmax, temperature
from riverbed.session import table_path

#: Lengths of the subwords in bytes, the number of embeddings that they share by hash, and their size.
SUBWORDS, BUCKETS, SIZE = (2, 3), 1 << 14, 16
#: Labelled texts that a model is fitted on, at most.
TRAINING_ROWS = 4_000
EPOCHS, RATE = 12, 0.5
#: Share of known-language texts of each length that may be turned away as unlike their language.
REJECTED_SHARE = 0.0005
#: Lengths in characters for which that is calibrated, and the passages taken for each.
LENGTHS, PASSAGES = (8, 16, 32, 64, 128, 256, 512, 1024, 4096), 2_000
#: How much less usual a text may be than the passages: a few hundred texts don't show the rarest ones.
MARGIN = 0.5
UNKNOWN = "und"
#: Bytes whose subwords are counted at once.
BLOCK_BYTES = 1 << 14

_ONES = np.ones(BLOCK_BYTES, np.float32)
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def subwords(text: str) -> Iterator[np.ndarray]:
    """The embedding number of every subword of a text, in blocks.

    Subwords are runs of bytes of the lower-cased text, with everything that
    isn't a letter read as a space.
    """
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
    for start in range(0, len(data), BLOCK_BYTES):
        codes = np.frombuffer(data, np.uint8)[start:start + BLOCK_BYTES + max(SUBWORDS) - 1].astype(np.uint32)
        value = np.zeros(len(codes), np.uint32)
        for length in range(1, max(SUBWORDS) + 1):
            value = value[:len(codes) - length + 1] * np.uint32(257) + codes[length - 1:] + np.uint32(1)
            if length in SUBWORDS:
                yield (value[:BLOCK_BYTES] * np.uint32(2654435761)) >> np.uint32(18)


@dataclass
class LanguageModel:
    """Class scores of every embedding, and the calibration of their mean.

    The softmax layer is linear, so the score of an averaged embedding is the
    average of its subwords' scores; the product of both layers is kept.  Next
    to the scores stand the logarithms of how common the embedding is in each
    language: their mean tells a language's own texts from those of a language
    that was never learned, which a softmax can't.  ``least`` is the least mean
    that is accepted, by the logarithm of the number of subwords (``sizes``).
    """

    languages: list[str]
    scores: np.ndarray
    sizes: np.ndarray
    least: np.ndarray

    def measure(self, text: str) -> tuple[int, float, float, int]:
        """Number of the likeliest language, its probability, how usual the text is in it, and its subwords."""
        total, count = np.zeros(self.scores.shape[1], np.float64), 0
        for found in subwords(text):
            total += _ONES[:len(found)] @ self.scores.take(found, axis=0, mode="clip")
            count += len(found)
        scores, usual = np.split(total / count, 2)
        chances = softmax(scores)
        best = int(np.argmax(chances))
        return best, float(chances[best]), float(usual[best]), count

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability, and whether the text is like those of that language."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0, False
        best, chance, usual, count = self.measure(text)
        return self.languages[best], chance, bool(usual >= np.interp(np.log(count), self.sizes, self.least))


def fit_language_model(texts: Sequence[str], languages: Sequence[str], seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent.

    A fifth of the texts is kept back to set the temperature of the
    probabilities and how usual a text must be to be accepted.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(1), np.zeros(1))
    rng = np.random.default_rng(seed)
    labels = np.searchsorted(names, languages)
    order = rng.permutation(len(labels))
    tuning, training = np.split(order, [len(order) // 5])
    embeddings = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    layer = np.zeros((SIZE, len(names)), np.float32)
    found = [_shares(text) for text in texts]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for at in rng.permutation(training):
            places, shares = found[at]
            pooled = shares @ embeddings[places]
            error = softmax(pooled @ layer)
            error[labels[at]] -= 1
            change = layer @ error
            layer -= rate * np.outer(pooled, error)
            embeddings[places] -= rate * len(places) ** 0.5 * np.outer(shares, change)
    scores = embeddings @ layer
    tuned = np.array([shares @ scores[places] for places, shares in (found[at] for at in tuning)]).reshape(-1, len(names))
    factor = temperature(tuned, labels[tuning])
    common = np.full((BUCKETS, len(names)), 0.5)
    for at in training:
        places, shares = found[at]
        common[places, labels[at]] += shares * min(len(texts[at]), LENGTHS[-1])
    usual = np.log(common / common.sum(axis=0)).astype(np.float32)
    model = LanguageModel(names, np.hstack([scores * np.float32(factor), usual]), np.zeros(1), np.full(1, -np.inf))
    model.sizes, model.least = _calibrated(model, [texts[at] for at in tuning], rng)
    return model


def _calibrated(model: LanguageModel, texts: Sequence[str], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """How usual a text of each length must be, with the logarithms of those lengths in subwords."""
    sizes, least = [], []
    for length in LENGTHS:
        long_enough = [text for text in texts if len(text) >= length]
        passages = [text for text in texts if length // 2 <= len(text) < length]
        for at in rng.integers(len(long_enough), size=PASSAGES) if long_enough else ():
            start = rng.integers(len(long_enough[at]) - length + 1)
            passages.append(long_enough[at][start:start + length])
        measured = [model.measure(passage)[2:] for passage in passages if any(map(str.isalpha, passage))]
        if measured:
            usual, counts = np.array(measured).T
            sizes.append(np.log(np.median(counts)))
            least.append(np.sort(usual)[int(len(usual) * REJECTED_SHARE)] - MARGIN)
    return (np.array(sizes), np.array(least)) if sizes else (np.zeros(1), np.full(1, -np.inf))


def _shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The embeddings that occur in a text, and their shares of its subwords."""
    counts = sum(np.bincount(found, minlength=BUCKETS) for found in subwords(text))
    places = np.flatnonzero(counts)
    return places, (counts[places] / counts.sum()).astype(np.float32)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add each text's language, its probability and whether it is accepted.

    ``into`` (replaced if the table has it) holds ``code``, ``score`` and
    ``accepted``.  A null text, or one without letters, is ``und`` with score 0
    and not accepted; so is everything under a model without languages.  A
    text that is less like its best language than nearly all known passages of
    its length are keeps that language but isn't accepted: it is noise, or in a
    language that the model doesn't know.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(map(held.value.predict, texts), columns=["code", "score", "accepted"])

    return docs.withColumn(into, F.pandas_udf(identify, "code string, score double, accepted boolean")(text))


def learned_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang",
                      rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on at most ``rows`` texts of known language, leaving out a quarter of the ids."""
    known = docs.where(~is_held_out(doc_id, 4, 2) & F.col(text).isNotNull() & F.col(language).isNotNull())
    sample = sampled(known.select(F.col(text).alias("text"), F.col(language).alias("label")), "label", rows)
    return fit_language_model(sample["text"].tolist(), sample["label"].tolist())


def run_identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every text of ``documents``, by a model fitted on three quarters of the ids."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    found = identify_languages(docs.select("doc_id", "text"), learned_languages(docs))
    return found.select("doc_id", is_held_out("doc_id", 4, 2).alias("held_out"),
                        F.col("language.code").alias("lang_pred"), "language.score", "language.accepted")


def keep_identified(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Keep the documents whose language is recognised, with all their columns."""
    found = identify_languages(docs, learned_languages(docs, doc_id, text, language), text, "_language")
    return found.where("_language.accepted").select(docs.columns)
