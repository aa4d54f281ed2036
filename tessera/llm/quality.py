"""Document quality from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables over binned text features: one per feature and
one per chosen pair of features. Boosting visits the features in turn and fits a
shallow tree to the remaining error; as each tree looks at one feature (or pair), its
leaves add up in that table. A score is an intercept plus one entry of each table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.sampling import labelled_sample
from tessera.llm.texts import map_texts
from tessera.session import ship_package

FEATURES = ("log_words", "word_length", "distinct_words", "distinct_lines", "line_words", "capitals", "digits", "symbols", "punctuation", "top_line_words")

_PUNCTUATION = {ord(c) for c in ".,;:!?'\"()-"}


def _kind(code: int) -> int:
    """1 capital, 2 digit, 3 ordinary punctuation, 4 other ASCII sign, 0 the rest."""
    c = chr(code)
    if code >= 128 or c.isspace() or c.islower():
        return 0
    return 1 if c.isupper() else 2 if c.isdigit() else 3 if code in _PUNCTUATION else 4


_KINDS = np.array([_kind(c) for c in range(256)], dtype=np.uint8)


def text_features(text: str | None) -> list[float]:
    """The FEATURES of one whole text; all are 0 for a null or blank text."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    data = text.encode()
    _, capitals, digits, punctuation, signs = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=5) / len(data)
    lines = [line for line in text.split("\n") if line.strip()]
    letters = sum(map(len, words))
    longest = max(line.count(" ") + 1 for line in lines) if lines else 0
    return [
        float(np.log(len(words))), letters / len(words), len(set(words)) / len(words), len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)), capitals, digits, signs, punctuation, longest / len(words),
    ]


@dataclass
class AdditiveModel:
    """Bin edges per feature, and tables by feature or pair of features."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T, strict=True)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for table, at in zip(self.single, self.bins(x, self.edges), strict=True):
            total += table[at]
        coarse = self.bins(x, self.coarse)
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _best_split(error: np.ndarray, weight: np.ndarray, least: float = 2.0) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins, by the sums of errors and curvatures in each."""
    e, w = np.cumsum(error), np.cumsum(weight)
    left, right = w[:-1], w[-1] - w[:-1]
    gain = e[:-1] ** 2 / (left + 1) + (e[-1] - e[:-1]) ** 2 / (right + 1) - e[-1] ** 2 / (w[-1] + 1)
    gain[(left * 4 < least) | (right * 4 < least)] = -1
    k = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[k]), k + 1) if len(gain) else (-1.0, 0)


def _tree(error: np.ndarray, weight: np.ndarray, leaves: int = 4) -> np.ndarray:
    """Leaf values of a small tree over one feature, written out per bin."""
    parts = [(0, len(error))]
    while len(parts) < leaves:
        found = [(*_best_split(error[a:b], weight[a:b]), a, b) for a, b in parts]
        gain, k, a, b = max(found)
        if gain <= 0:
            break
        parts.remove((a, b))
        parts += [(a, a + k), (a + k, b)]
    out = np.zeros(len(error))
    for a, b in parts:
        out[a:b] = error[a:b].sum() / (weight[a:b].sum() + 1)
    return out


def _pair_tree(error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts one feature of a pair and then the other on each side; the better order wins."""
    best = (-1.0, np.zeros(error.shape))
    for turned in (False, True):
        e, w = (error.T, weight.T) if turned else (error, weight)
        _, k = _best_split(e.sum(axis=1), w.sum(axis=1))
        out, gain = np.zeros(e.shape), 0.0
        for rows in (slice(0, k), slice(k, None)):
            own = _tree(e[rows].sum(axis=0), w[rows].sum(axis=0), leaves=2)
            out[rows] = own
            gain += float((own * e[rows].sum(axis=0)).sum())
        if gain > best[0]:
            best = (gain, out.T if turned else out)
    return best


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 60, pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
    """Boost the single tables first, then the ``pairs`` pairs that explain most of what is left."""
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, 65)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    coarse = [np.unique(np.quantile(c, np.linspace(0, 1, 13)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, coarse, float(np.log(share / (1 - share))), np.zeros((x.shape[1], 64)))
    if not len(y):
        return model
    total, fine, rough = np.full(len(y), model.intercept), model.bins(x, edges), model.bins(x, coarse)
    for _ in range(rounds):
        for k, at in enumerate(fine):
            p = 1 / (1 + np.exp(-total))
            step = rate * _tree(np.bincount(at, y - p, 64), np.bincount(at, p * (1 - p), 64))
            model.single[k] += step
            total += step[at]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        p, at = 1 / (1 + np.exp(-total)), rough[i] * 13 + rough[j]
        return np.bincount(at, y - p, 169).reshape(13, 13), np.bincount(at, p * (1 - p), 169).reshape(13, 13)

    chosen = sorted(combinations(range(x.shape[1]), 2), key=lambda ij: -_pair_tree(*grid(*ij))[0])[:pairs]
    model.pairs = {ij: np.zeros((13, 13)) for ij in chosen}
    for _ in range(pair_rounds):
        for i, j in chosen:
            step = rate * _pair_tree(*grid(i, j))[1]
            model.pairs[i, j] += step
            total += step[rough[i], rough[j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = 5000) -> AdditiveModel:
    """Fit on up to ``rows_per_label`` texts of each label: ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1)."""
    sample = labelled_sample(docs, rows_per_label, labels)
    x = np.array([text_features(t) for t in sample["text"]]).reshape(-1, len(FEATURES))
    return fit(x, sample["label"].to_numpy(dtype=float))


def score_quality(spark: SparkSession, docs: DataFrame, model: AdditiveModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the double column ``quality_score``, the probability of label 1.

    Null, empty and blank texts have all features 0 and get the score of that point.
    ``keep`` names the columns to return, all by default; one already named
    ``quality_score`` is replaced.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def make():
        return lambda texts: [shared.value.score(np.array([text_features(t.as_py()) for t in texts]))]

    return map_texts(docs, text, make, "quality_score double", keep)
