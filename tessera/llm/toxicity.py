"""Toxic spans and document scores from a linear-chain conditional random field.

Training needs labelled tokens, while labels are usually given for documents. So
tokens are labelled first: a word or word beginning marks a toxic token when it
occurs almost only in toxic documents, too often for chance. A two-state chain is
then trained on windows of these tokens, the short last one of each text included.
Scoring runs forward-backward over each whole text; tokens whose marginal probability
reaches 0.5 are the toxic spans.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.sampling import labelled_sample
from tessera.llm.texts import map_texts
from tessera.session import ship_package

WORD = re.compile(r"\w+")
#: Word beginnings of these lengths are features beside the word itself.
BEGINNINGS = (3, 4, 5, 6)
BUCKETS = 1 << 18
#: Log odds of any word before its features count; never trained, so a word never seen is clean.
BIAS = -6.0
WINDOW = 32
#: A word beginning speaks for toxicity only if so many different words have it.
LEAST_FORMS = 4
#: Training weighs so many steps of the chain at a time, to need little memory.
STEPS_AT_ONCE = 100_000
#: Words whose score a task remembers.
REMEMBERED = 1_000_000


def _parts(word: str) -> list[str]:
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]


def _features(word: str) -> list[int]:
    """One bucket per feature; short words repeat their own, so that all have as many."""
    found = [zlib.crc32(p.encode()) % BUCKETS for p in _parts(word)]
    return found + [BUCKETS] * (1 + len(BEGINNINGS) - len(found))


def _part_id(word: str, length: int | None, ids: dict[str, int]) -> int:
    """Number of the word, or of its beginning of that length, in ``ids``, where new ones are added; -1 if the word is no longer than that."""
    if length is None:
        return ids.setdefault(word, len(ids))
    return ids.setdefault(word[:length] + "*", len(ids)) if len(word) > length else -1


def _first(keys: np.ndarray) -> np.ndarray:
    """True where a key comes up for the first time."""
    found = np.zeros(len(keys), dtype=bool)
    found[np.unique(keys, return_index=True)[1]] = True
    return found


def toxic_markers(words: list[str], tokens: np.ndarray, texts: np.ndarray, toxic: np.ndarray, least: float = 14.0) -> set[str]:
    """Words and word beginnings (``stem*``, four letters or more) typical of toxic texts.

    ``tokens`` numbers the words of all texts in order, ``texts`` says which text
    each belongs to and ``toxic`` labels the texts. A text counts for a word only
    if it has it between neighbours not seen with it before, so the words of a
    much-copied toxic text are no markers. A marker's texts are toxic at least nine
    times out of ten, and its log likelihood ratio against the overall share of
    toxic texts is ``least`` or more.
    """
    size = len(words) + 1
    new = np.flatnonzero(_first(np.roll(tokens, 1) * size + tokens) & _first(np.roll(tokens, -1) * size + tokens))
    tokens, texts = tokens[new], texts[new]
    share = min(max(float(np.mean(toxic)), 1e-6), 1 - 1e-6)
    markers = set()
    # One kind of part at a time, since there are several times as many parts as words.
    for length in (None, *BEGINNINGS):
        ids: dict[str, int] = {}
        of_word = np.array([_part_id(w, length, ids) for w in words], dtype=np.int64)
        part = of_word[tokens]
        once = np.flatnonzero(part >= 0)
        once = once[_first(texts[once] * len(ids) + part[once])]
        clean, bad = (np.bincount(part[once[toxic[texts[once]] == k]], minlength=len(ids)) for k in (0, 1))
        forms = np.bincount(of_word[of_word >= 0], minlength=len(ids))
        likely = bad >= np.maximum(1, 9 * clean)
        if length is not None:
            likely &= (length >= 4) & (forms >= LEAST_FORMS)
        p = (bad + 0.01) / (bad + clean + 0.02)
        likely &= bad * np.log(p / share) + clean * np.log((1 - p) / (1 - share)) >= least
        markers.update(part for part, chosen in zip(ids, likely.tolist(), strict=True) if chosen)
    return markers


@dataclass
class ToxicityModel:
    """Feature weights, and the log weight of each step between the states 0 (clean) and 1 (toxic)."""

    weights: np.ndarray
    steps: np.ndarray

    def word_score(self, word: str) -> float:
        return float(self.weights[_features(word)].sum() + self.weights[BUCKETS + 1])


def _carry(x: np.ndarray, off: float, on: float, off_then: float, on_then: float) -> np.ndarray:
    """Log odds after one step of the chain, from log odds ``x`` before it."""
    return np.logaddexp(on, on_then + x) - np.logaddexp(off, off_then + x)


def forward_backward(scores: np.ndarray, bounds: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of state 1 for each token of many texts.

    ``scores`` holds the tokens' own log odds, text after text; text i spans
    ``bounds[i]`` to ``bounds[i + 1]``. The loop runs over positions and takes all
    texts that are long enough in one step. Their sum is the marginal log odds.
    """
    (t00, t01), (t10, t11) = steps
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = bounds[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")
    forward, backward = scores.astype(np.float64).copy(), np.zeros(len(scores))
    for k in range(1, longest):
        at = first[: active[k]] + k
        forward[at] += _carry(forward[at - 1], t00, t01, t10, t11)
    for k in range(longest - 1, 0, -1):
        at = first[: active[k]] + k
        backward[at - 1] = _carry(scores[at] + backward[at], t00, t10, t01, t11)
    return forward, backward


def _expected_steps(before: np.ndarray, after: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How often each step is expected, from the log odds of the tokens before and after it."""
    logs = np.stack([steps[i, j] + i * before + j * after for i in (0, 1) for j in (0, 1)])
    odds = np.exp(logs - logs.max(axis=0))
    return (odds / odds.sum(axis=0)).sum(axis=1).reshape(2, 2)


def fit(sample: pd.DataFrame, rounds: int = 40, seed: int = 7) -> ToxicityModel:
    """Train on the columns ``text`` and ``label`` (1: toxic). Without both labels every token scores clean."""
    weights, steps = np.zeros(BUCKETS + 2), np.array([[0.0, -3.0], [-1.0, -1.0]])
    weights[BUCKETS + 1] = BIAS
    toxic = sample["label"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return ToxicityModel(weights, steps)
    ids: dict[str, int] = {}
    coded = [np.array([ids.setdefault(w, len(ids)) for w in WORD.findall(t.lower())], dtype=np.int64) for t in sample["text"]]
    markers = toxic_markers(list(ids), np.concatenate(coded), np.repeat(np.arange(len(coded)), [len(c) for c in coded]), toxic)
    marks = np.array([any(p in markers for p in _parts(w)) for w in ids], dtype=bool)
    windows, rng = [], np.random.default_rng(seed)
    for tokens, label in zip(coded, toxic, strict=True):
        marked = marks[tokens]
        if marked.any() != label:
            continue  # no marker shows why it is toxic, or it is clean in spite of one
        for a in range(0, len(tokens), WINDOW):
            if marked[a : a + WINDOW].any() or rng.random() < 0.5:
                windows.append(tokens[a : a + WINDOW])
    if not windows:
        return ToxicityModel(weights, steps)
    tokens = np.concatenate(windows)
    wanted = marks[tokens].astype(float)
    features = np.empty((len(ids), 1 + len(BEGINNINGS)), dtype=np.int64)
    for row, word in zip(features, ids, strict=True):
        row[:] = _features(word)
    # Otherwise one toxic word would taint the harmless words that begin like it.
    speaks = np.zeros(len(weights), dtype=bool)
    speaks[features[:, 0]] = True
    speaks[[zlib.crc32(p.encode()) % BUCKETS for p in markers]] = True
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in windows])])
    inner = np.delete(np.arange(len(tokens)), bounds[1:] - 1)
    pairs = np.array([[np.sum((wanted[inner] == i) & (wanted[inner + 1] == j)) for j in (0, 1)] for i in (0, 1)], dtype=float)
    scale = max(wanted.sum(), 1.0)
    state = [(np.zeros_like(x), np.zeros_like(x)) for x in (weights, steps)]
    for turn in range(1, rounds + 1):
        own = (weights[features].sum(axis=1) + weights[BUCKETS + 1])[tokens]
        f, b = forward_backward(own, bounds, steps)
        error = 1 / (1 + np.exp(-np.clip(f + b, -50, 50))) - wanted
        by_word = np.bincount(tokens, error, len(ids))
        slope = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), BUCKETS + 2)
        own += b
        expected = sum(_expected_steps(f[at], own[at + 1], steps) for at in np.array_split(inner, 1 + len(inner) // STEPS_AT_ONCE))
        for x, g, (m, v) in zip((weights, steps), (slope / scale + 1e-5 * weights, (expected - pairs) / scale + 0.05 * steps), state, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= 0.3 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
        np.minimum(weights, 0.0, out=weights, where=~speaks)
        weights[BUCKETS:] = 0.0, BIAS
    return ToxicityModel(weights, steps)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = 3000) -> ToxicityModel:
    """Fit on up to ``rows_per_label`` toxic and as many clean texts: ``docs`` has doc_id and text, ``labels`` doc_id and label."""
    return fit(labelled_sample(docs, rows_per_label, labels))


class _Scores(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = score = self.model.word_score(word)
        return score


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity`` (double, 0 to 1) and ``toxic_spans`` (start and end in characters, end excluded).

    The score is the largest marginal probability of any token; neighbouring toxic
    tokens form one span. Null texts and texts without words score 0. ``keep`` names the
    columns to return, all by default; those that already have these names are replaced.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def make():
        scores = _Scores(shared.value)
        return lambda texts: tag([t.as_py() or "" for t in texts], scores)

    return map_texts(docs, text, make, "toxicity double, toxic_spans array<struct<start:int,end:int>>", keep)


def tag(texts: list[str], scores: _Scores) -> tuple[list[float], list[list[dict]]]:
    """Score and toxic spans of each text."""
    words = [WORD.findall(t.lower()) for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    own = np.fromiter((scores[w] for ws in words for w in ws), dtype=np.float64, count=bounds[-1])
    f, b = forward_backward(own, bounds, scores.model.steps)
    marginals = 1 / (1 + np.exp(-np.clip(f + b, -50, 50)))
    tops, spans = [], []
    for text, a, z in zip(texts, bounds[:-1], bounds[1:], strict=True):
        tops.append(float(marginals[a:z].max()) if z > a else 0.0)
        spans.append(_spans(text, marginals[a:z]) if tops[-1] >= 0.5 else [])
    return tops, spans


def _spans(text: str, marginals: np.ndarray) -> list[dict]:
    """Character ranges of the runs of toxic tokens.

    Words are found in the text as written; where lower-casing changes their
    number (a rare sign such as a dotted capital I), the whole text is one span.
    """
    found = list(WORD.finditer(text))
    if len(found) != len(marginals):
        return [{"start": 0, "end": len(text)}]
    spans: list[dict] = []
    last = -2
    for k in np.flatnonzero(marginals >= 0.5):
        if k == last + 1:
            spans[-1]["end"] = found[k].end()
        else:
            spans.append({"start": found[k].start(), "end": found[k].end()})
        last = k
    return spans
