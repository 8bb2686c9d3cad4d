"""Text quality from random-indexing word vectors and a small network."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.training import is_held_out, softmax, temperature
from riverbed.llm.words import mix, token_spans
from riverbed.session import table_path

#: Word vectors, which words share by hash, and their size.
BUCKETS, SIZE = 1 << 12, 32
#: Neighbours on each side whose index vectors a word's vector adds up.
WINDOW = 2
#: Labelled texts that the network is fitted on, at most.
TRAINING_ROWS = 6_000
HIDDEN, STEPS, RATE = 16, 600, 0.02
#: Texts are read in groups of about this many bytes.
BLOCK_BYTES = 1 << 18

# Tokens are runs of capitals, of other letters, of digits, or of other visible characters.
_KINDS = np.array([0 if c <= 32 or c == 127 else 1 if chr(c).isupper() and c < 128 else 2 if c >= 128 or chr(c).isalpha()
                   else 3 if chr(c).isdigit() else 4 for c in range(256)], np.uint8)
_CAPITALS, _REPEATED = 0, 1


def tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every token of some texts, and each text's bounds in them.

    A run of two capitals or more, and a token that also stands one or two
    places earlier in its text, have buckets of their own instead of their word's.
    """
    data = b" ".join(texts)
    hashes, starts, ends = token_spans(data, _KINDS)
    buckets = (2 + hashes % np.uint64(BUCKETS - 2)).astype(np.int64)
    capitals = (_KINDS[np.frombuffer(data, np.uint8)[starts]] == 1) & (ends - starts > 1)
    repeated = np.zeros(len(hashes), bool)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    for back in (1, 2):
        repeated[back:] |= (hashes[back:] == hashes[:-back]) & _together(bounds, back)
    buckets[capitals] = _CAPITALS
    buckets[repeated] = _REPEATED
    return buckets, bounds


def _together(bounds: np.ndarray, apart: int) -> np.ndarray:
    """Whether each token but the last ``apart`` is in the same text as the one so many places on."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return text[apart:] == text[:-apart]


def _groups(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of consecutive groups of texts, with each text's bounds in them."""
    group: list[bytes] = []
    size = 0
    for at, text in enumerate(texts, 1):
        group.append((text or "").encode("utf-8", "replace"))
        size += len(group[-1])
        if size >= BLOCK_BYTES or at == len(texts):
            yield tokens(group)
            group, size = [], 0


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The one place of each bucket's index vector that isn't zero, and its sign."""
    drawn = mix(np.arange(1, BUCKETS + 1, dtype=np.uint64))
    return (drawn % np.uint64(SIZE)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each bucket's summed index vectors of neighbours, over a partition."""
    places, signs = _index_vectors()
    sums = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for buckets, bounds in _groups(batch.iloc[:, 0]):
            for apart in range(1, WINDOW + 1):
                together = _together(bounds, apart)
                one, other = buckets[:-apart][together], buckets[apart:][together]
                for word, near in ((one, other), (other, one)):
                    sums += np.bincount(word * SIZE + places[near], signs[near], BUCKETS * SIZE)
    table = pd.DataFrame(sums.reshape(BUCKETS, SIZE), columns=[f"v{i}" for i in range(SIZE)])
    yield table.assign(bucket=np.arange(BUCKETS))[sums.reshape(BUCKETS, SIZE).any(axis=1)]


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Random-indexing vectors of unit length, from the neighbours of every word of every text.

    Each partition sends one row per bucket, so the table brought together here
    has a fixed size.
    """
    columns = [f"v{i}" for i in range(SIZE)]
    schema = ", ".join([*(f"{c} double" for c in columns), "bucket long"])
    summed = (docs.select(text).mapInPandas(_contexts, schema)
              .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    vectors[summed["bucket"].to_numpy(np.int64)] = summed[columns].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: Sequence[str | None], vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text, and the shares of its two special tokens."""
    rows = []
    for buckets, bounds in _groups(texts):
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = buckets[start:end]
            count = max(1, len(own))
            total = np.zeros(SIZE, np.float32)
            for at in range(0, len(own), 4096):
                total += vectors.take(own[at:at + 4096], axis=0, mode="clip").sum(axis=0)
            rows.append([*(total / count), np.count_nonzero(own == _CAPITALS) / count,
                         np.count_nonzero(own == _REPEATED) / count])
    return np.array(rows, np.float32).reshape(-1, SIZE + 2)


@dataclass
class QualityModel:
    """Word vectors and a two-layer network over their mean."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    factor: float = 1.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores of labels 0 and 1 before the softmax."""
        first, offset, second, last = self.layers
        # unlike a matrix product, einsum adds up each row alike, however many there are
        hidden = np.tanh(np.einsum("ij,jk->ik", (features - self.centre) / self.spread, first) + offset)
        return np.einsum("ij,jk->ik", hidden, second) + last

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability of label 1 for each text."""
        return softmax(self.scores(pooled(texts, self.vectors)) * self.factor)[:, 1]


def fit_quality_model(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, seed: int = 5) -> QualityModel:
    """Fit the network on pooled vectors; a fifth of them sets the temperature.

    Without any labelled text every score is one half.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    tuning, training = np.split(order, [len(order) // 5])
    layers = [rng.normal(0, 0.2, (SIZE + 2, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 2)), np.zeros(2)]
    if not len(labels):
        return QualityModel(vectors, np.zeros(SIZE + 2), np.ones(SIZE + 2), layers)
    model = QualityModel(vectors, features.mean(axis=0), features.std(axis=0) + 1e-3, layers)
    inputs = (features[training] - model.centre) / model.spread
    wanted = np.eye(2)[labels[training]]
    means = [np.zeros_like(layer) for layer in layers]
    squares = [np.zeros_like(layer) for layer in layers]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(inputs @ layers[0] + layers[1])
        error = (softmax(hidden @ layers[2] + layers[3]) - wanted) / len(wanted)
        back = error @ layers[2].T * (1 - hidden**2)
        for i, change in enumerate((inputs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
            change = change + 1e-4 * layers[i]
            means[i] = 0.9 * means[i] + 0.1 * change
            squares[i] = 0.999 * squares[i] + 0.001 * change**2
            layers[i] -= RATE * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    model.factor = temperature(model.scores(features[tuning]), labels[tuning])
    return model


def learned_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Word vectors from all texts, and a network fitted on at most ``rows`` labelled ones.

    A third of the ids is left out of the labelled texts.  Labels other than 0
    and 1 are ignored.
    """
    spark = docs.sparkSession
    vectors = word_vectors(docs, text)
    held = spark.sparkContext.broadcast(vectors)
    chosen = (labels.where(~is_held_out(doc_id, 3, 1) & F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
              .select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(rows))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "features": list(pooled(batch["text"], held.value))})

    known = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = known.select("label", "text").mapInPandas(pool, "label int, features array<float>").limit(2 * rows).toPandas()
    features = np.array(found["features"].tolist(), np.float32).reshape(-1, SIZE + 2)
    return fit_quality_model(vectors, features, found["label"].to_numpy(np.int64))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the probability that a text is good; ``into`` is replaced if the table has it.

    Null and empty texts are scored as texts without words.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(held.value.predict(texts), dtype="float64")

    return docs.withColumn(into, F.pandas_udf(score, "double")(text))


def run_score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every text of ``documents``, as ``labels`` marks it on two thirds of the ids."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = learned_quality(docs, spark.read.parquet(table_path(base_dir, "labels")))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out("doc_id", 3, 1).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.5).cast("int").alias("predicted"))
