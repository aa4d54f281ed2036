"""Language identification with a small convolutional network over bytes.

Each filter spans two, three or four bytes. With one-hot bytes, a filter's response
is a sum of table entries, one per byte, so the network needs no embedding. The
largest response of each filter in a window feeds a softmax over the languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.sampling import labelled_sample
from tessera.llm.texts import map_texts
from tessera.llm.words import LOWER
from tessera.session import ship_package

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
#: Windows that go through the network at once.
BATCH = 512
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def windows_of(text: str) -> np.ndarray:
    """A text's bytes in rows of WINDOW, A-Z lower-cased, the last row filled with zeros."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``filters[w][k]`` has a row of responses for each value of a window's k-th byte."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each window, and where it lies."""
        tops, places = [], []
        for tables in self.filters:
            span = WINDOW - len(tables) + 1
            total = tables[0][windows[:, :span]]
            for k in range(1, len(tables)):
                total += tables[k][windows[:, k : k + span]]
            places.append(total.argmax(axis=1))
            tops.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(tops, axis=1), np.concatenate(places, axis=1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        tops = np.concatenate([self._tops(windows[a : a + BATCH]) for a in range(0, len(windows), BATCH)])
        return _log_softmax(np.maximum(tops, 0) @ self.output + self.bias)

    def _tops(self, windows: np.ndarray) -> np.ndarray:
        tops = []
        for tables in self.filters:
            span = WINDOW - len(tables) + 1
            total = tables[0][windows[:, :span]]
            for k in range(1, len(tables)):
                total += tables[k][windows[:, k : k + span]]
            tops.append(total.max(axis=1))
        return np.concatenate(tops, axis=1)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def fit(sample: pd.DataFrame, epochs: int = 6, windows_per_text: int = 4, seed: int = 11) -> ByteNetwork:
    """Train with Adam on the columns ``text`` and ``label``, a few windows of each text."""
    languages, rng = sorted(sample["label"].unique()), np.random.default_rng(seed)
    rows, targets = [], []
    for text, label in zip(sample["text"], sample["label"], strict=True):
        if LETTER.search(text):
            own = windows_of(text)
            own = own[rng.permutation(len(own))[:windows_per_text]]
            rows.append(own)
            targets += [languages.index(label)] * len(own)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, filters, rng.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if not rows:
        return net
    x, y = np.concatenate(rows), np.array(targets)
    weights = [*net.filters, net.output, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    turn = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for a in range(0, len(x), 64):
            part = order[a : a + 64]
            tops, places = net.pooled(x[part])
            hidden = np.maximum(tops, 0)
            error = np.exp(_log_softmax(hidden @ net.output + net.bias))
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = (error @ net.output.T) * (tops > 0)
            slopes = []
            for w, tables in enumerate(net.filters):
                at, own = places[:, w * FILTERS : (w + 1) * FILTERS], back[:, w * FILTERS : (w + 1) * FILTERS]
                slope = np.zeros_like(tables)
                for k in range(len(tables)):
                    np.add.at(slope[k], (x[part][np.arange(len(part))[:, None], at + k], np.arange(FILTERS)), own)
                slopes.append(slope)
            turn += 1
            for w, g, (m, v) in zip(weights, [*slopes, hidden.T @ error, error.sum(axis=0)], moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    return net


def fit_languages(docs: DataFrame, rows_per_language: int = 600) -> ByteNetwork:
    """Fit on up to ``rows_per_language`` texts of each language of ``docs`` (columns text, label)."""
    return fit(labelled_sample(docs, rows_per_language))


def predict(net: ByteNetwork, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and probability of each text, from the mean log probability over all its windows."""
    known = [bool(net.languages) and t is not None and LETTER.search(t) is not None for t in texts]
    labels, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    rows = [windows_of(t) for t, k in zip(texts, known, strict=True) if k]
    if rows:
        logs = net.log_probabilities(np.concatenate(rows))
        counts = np.array([len(r) for r in rows])
        means = np.add.reduceat(logs, np.cumsum(counts) - counts, axis=0) / counts[:, None]
        odds = np.exp(_log_softmax(means))
        for i, best, p in zip(np.flatnonzero(known), odds.argmax(axis=1), odds.max(axis=1), strict=True):
            labels[i], scores[i] = net.languages[best], min(1.0, float(p))
    return labels, scores


def identify_languages(spark: SparkSession, docs: DataFrame, net: ByteNetwork, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``lang_score``.

    A null text or one without a letter is ``und`` with score 0. ``keep`` names the
    columns to return, all by default; those that already have these names are replaced.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(net)

    def make():
        return lambda texts: predict(shared.value, texts.to_pylist())

    return map_texts(docs, text, make, "lang_pred string, lang_score double", keep)
