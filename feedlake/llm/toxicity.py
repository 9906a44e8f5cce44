"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.labelled import held_out, training_sample

WORD = re.compile(r"\w+")
SPACE_BITS = 22
#: Training documents per label, and passes over them.
TRAINING_ROWS, EPOCHS = 6000, 3
THRESHOLD = 0.3


def features(text: str | None) -> np.ndarray:
    """Places of a text's words, word pairs and pairs with one word between them in the hashed space, each once."""
    words = np.array([zlib.crc32(w.encode("utf-8")) for w in WORD.findall((text or "").lower())], dtype=np.uint64)

    def mixed(value: np.ndarray, kind: int) -> np.ndarray:
        value = (value + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        return value >> np.uint64(64 - SPACE_BITS)

    pairs, skips = words[:-1] * np.uint64(31) + words[1:], words[:-2] * np.uint64(31) + words[2:]
    return np.unique(np.concatenate([mixed(words, 1), mixed(pairs, 2), mixed(skips, 3)])).astype(np.int32)


@dataclass
class Ftrl:
    """Follow the regularised leader: a learning rate for each coordinate, and weights that stay zero until they matter."""

    rate: float = 0.5
    smoothing: float = 1.0
    sparsity: float = 3.0
    decay: float = 1.0

    def fit(self, rows: Sequence[np.ndarray], labels: Sequence[int], epochs: int = EPOCHS) -> SparseModel:
        pull, squares = np.zeros(1 << SPACE_BITS), np.zeros(1 << SPACE_BITS)
        bias_pull = bias_squares = 0.0
        order = np.random.default_rng(3)

        def weight(z, n):
            shrunk = np.sign(z) * np.maximum(np.abs(z) - self.sparsity, 0)
            return -shrunk / ((self.smoothing + np.sqrt(n)) / self.rate + self.decay)

        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                at = rows[i]
                z, n = pull[at], squares[at]
                w = weight(z, n)
                bias = -bias_pull / ((self.smoothing + bias_squares ** 0.5) / self.rate)
                error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - labels[i]
                square = error * error
                pull[at] = z + error - (np.sqrt(n + square) - np.sqrt(n)) / self.rate * w
                squares[at] = n + square
                bias_pull += error - ((bias_squares + square) ** 0.5 - bias_squares ** 0.5) / self.rate * bias
                bias_squares += square
        weights = weight(pull, squares)
        places = np.flatnonzero(weights)
        return SparseModel(places.astype(np.int32), weights[places].astype(np.float32), -bias_pull / ((self.smoothing + bias_squares ** 0.5) / self.rate))


@dataclass
class SparseModel:
    """The weights that are not zero."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from text to probability; the hashed space is filled once per task."""
        space = np.zeros(1 << SPACE_BITS, np.float32)
        space[self.places] = self.weights

        def score(text: str | None) -> float:
            total = float(space[features(text)].sum(dtype=np.float64)) + self.bias
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return score


def train_on(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> SparseModel | None:
    """Learn from about ``training_rows`` documents per label, none of them held out; None without labelled rows.

    ``labels`` holds ``doc_id, toxic``, ``docs`` the texts.
    """
    sample = training_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), training_rows)
    return Ftrl().fit([features(t) for t in sample["text"]], sample["label"].to_numpy()) if len(sample) else None


def toxicity_score(model: SparseModel | None, text: Column) -> Column:
    """The probability that a text is toxic; 0 without a model."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = model.scorer() if model else lambda _: 0.0
        for texts in batches:
            yield pa.array([one(t.as_py()) for t in texts], pa.float64())
    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    A bounded sample of the documents in ``labels`` trains the model,
    held-out rows and null labels excepted.  A score sees the whole text and
    nothing else.  ``predicted`` is 1 from a score of 0.3.

    Null, empty and wordless texts get the score of a text without any known
    word.  Without labelled rows every score is 0.  Repeated rows each get a
    row; no rows give no rows.  Other columns are ignored.
    """
    score = toxicity_score(train_on(docs, labels, training_rows), F.col("text"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
