"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.labelled import held_out, training_sample

UNDETERMINED = "und"
#: Bytes per window, and filters for each width.
WINDOW, WIDTHS, FILTERS, EMBEDDING = 128, (2, 3, 4, 5), 8, 8
REACH = max(WIDTHS)
#: Training documents per language, steps and windows per step.
TRAINING_ROWS, STEPS, BATCH = 1000, 500, 192
WINDOWS_AT_ONCE = 64


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def windows(text: str) -> np.ndarray:
    """The whole text in windows of ``WINDOW`` bytes, each with the bytes after it that the widest filter reaches."""
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    count = -(-len(data) // WINDOW)
    padded = np.zeros(count * WINDOW + REACH - 1, dtype=np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + REACH - 1)[::WINDOW]


@dataclass
class ByteNetwork:
    """Byte embedding, filters of several widths, the largest response per filter, softmax."""

    languages: Sequence[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    prior: np.ndarray

    @classmethod
    def new(cls, languages: Sequence[str], rng: np.random.Generator) -> ByteNetwork:
        def draw(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        count = len(WIDTHS) * FILTERS
        net = cls(languages, draw(256, EMBEDDING, scale=1.0), draw(REACH * EMBEDDING, count, scale=0.2),
                  np.zeros(count, np.float32), draw(count, len(languages), scale=0.1), np.zeros(len(languages), np.float32))
        net.embedding[0] = 0
        net.filters *= net.mask()
        return net

    @staticmethod
    def mask() -> np.ndarray:
        """A filter of width w sees only the first w of the bytes in reach."""
        seen = np.repeat(np.arange(REACH), EMBEDDING)[:, None] < np.repeat(WIDTHS, FILTERS)
        return seen.astype(np.float32)

    def _patches(self, part: np.ndarray) -> np.ndarray:
        bytes_ = self.embedding[part].reshape(len(part), -1)
        return np.lib.stride_tricks.sliding_window_view(bytes_, REACH * EMBEDDING, axis=1)[:, ::EMBEDDING].reshape(-1, REACH * EMBEDDING)

    def probabilities(self, part: np.ndarray) -> np.ndarray:
        """One row per window."""
        found = []
        for at in range(0, len(part), WINDOWS_AT_ONCE):
            rows = part[at:at + WINDOWS_AT_ONCE]
            peaks = (self._patches(rows) @ self.filters).reshape(len(rows), WINDOW, -1).max(axis=1)
            found.append(np.maximum(peaks + self.bias, 0) @ self.output + self.prior)
        return _softmax(np.concatenate(found))

    def gradients(self, part: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        count = len(part)
        patches = self._patches(part)
        responses = (patches @ self.filters).reshape(count, WINDOW, -1)
        at = responses.argmax(axis=1)
        peaks = np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + self.bias
        hidden = np.maximum(peaks, 0)
        error = _softmax(hidden @ self.output + self.prior)
        error[np.arange(count), wanted] -= 1
        error /= count
        back = (error @ self.output.T) * (peaks > 0)
        # Only the window position with the largest response passes an error on.
        best = patches.reshape(count, WINDOW, -1)[np.arange(count)[:, None], at]
        filters = np.einsum("nfk,nf->kf", best, back) * self.mask()
        to_bytes = np.einsum("nf,kf->nfk", back, self.filters).reshape(-1, EMBEDDING)
        seen = part[np.arange(count)[:, None, None], at[:, :, None] + np.arange(REACH)].ravel()
        embedding = np.stack([np.bincount(seen, to_bytes[:, i], 256) for i in range(EMBEDDING)], axis=1).astype(np.float32)
        embedding[0] = 0
        return [embedding, filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and the mean confidence of its windows."""
        if not text or not any(c.isalpha() for c in text):
            return UNDETERMINED, 0.0
        part = windows(text)
        filled = np.full(len(part), float(WINDOW))
        filled[-1] = (len(text.encode("utf-8")) - 1) % WINDOW + 1
        mean = np.average(self.probabilities(part), axis=0, weights=filled)
        best = int(mean.argmax())
        return self.languages[best], min(1.0, float(mean[best]))


def train(texts: Sequence[str], labels: Sequence[str], seed: int = 5) -> ByteNetwork | None:
    """Fit the network with Adam on random windows, short ones among them; None without any labelled text."""
    known = [(t.encode("utf-8"), label) for t, label in zip(texts, labels) if t and any(c.isalpha() for c in t)]
    languages = sorted({label for _, label in known})
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    net = ByteNetwork.new(languages, rng)
    by_language = [[t for t, label in known if label == language] for language in languages]
    weights = [net.embedding, net.filters, net.bias, net.output, net.prior]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        part, wanted = np.zeros((BATCH, WINDOW + REACH - 1), np.uint8), rng.integers(len(languages), size=BATCH)
        for row, language in zip(part, wanted):
            text = by_language[language][rng.integers(len(by_language[language]))]
            length = int(min(len(text), rng.choice([12, 40, len(row)])))
            start = int(rng.integers(len(text) - length + 1))
            row[:length] = np.frombuffer(text, np.uint8, length, start)
        rate = 0.01 * (1 - step / (STEPS + 1))
        for w, g, m, v in zip(weights, net.gradients(part, wanted), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def train_on(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """Learn from about ``training_rows`` documents per language of ``labelled`` (``doc_id, text, lang``), none of them held out."""
    sample = training_sample(labelled, labelled.select("doc_id", F.col("lang").alias("label")), training_rows)
    return train(sample["text"], sample["label"])


def predicted_language(net: ByteNetwork | None, text: Column) -> Column:
    """``lang`` and ``score`` of a text column; everything is undetermined without a network."""
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [net.predict(t.as_py()) if net else (UNDETERMINED, 0.0) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])
    return predict(text)


def identify_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs`` (``doc_id, text, lang``).

    A bounded sample of the rows with a language trains the network, held-out
    rows excepted.  A prediction sees the whole text and nothing else.
    ``score`` is the mean confidence of the text's windows.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there was nothing to learn from.  Repeated rows each get
    a row; no rows give no rows.  Other columns are ignored.
    """
    found = predicted_language(train_on(docs, training_rows), F.col("text"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
