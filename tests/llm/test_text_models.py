"""Held-out accuracy and odd rows of the models that score texts. All texts are made up for the tests."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tessera.llm import language, quality, sampling, toxicity
from tessera.llm.sampling import labelled_sample

ODD = [None, "", " \n ", "123 456", "x" * 100_000]


def _prose(rng, words, n):
    return " ".join(rng.choice(words, n)).capitalize() + "."


def test_quality_tells_symbol_noise_from_prose(spark):
    rng = np.random.default_rng(1)
    words = np.array(["river", "stone", "quiet", "morning", "walked", "under", "the", "bridge", "and", "slowly"])
    good = [_prose(rng, words, 30) for _ in range(120)]
    bad = [_prose(rng, words, 30).replace(" ", "### ") for _ in range(120)]
    x = np.array([quality.text_features(t) for t in good + bad])
    y = np.repeat([1.0, 0.0], 120)
    held_out = np.arange(240) % 3 == 0
    model = quality.fit(x[~held_out], y[~held_out])
    assert ((model.score(x[held_out]) >= 0.5) == y[held_out]).mean() > 0.95
    docs = spark.createDataFrame([(i, t, -1.0) for i, t in enumerate(ODD)], "id int, text string, quality_score double")
    scored = quality.score_quality(spark, docs, model).collect()
    assert [r.id for r in scored] == list(range(len(ODD)))
    assert all(0 <= r.quality_score <= 1 for r in scored)


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(2)
    known = {"aa": np.array(["thing", "whether", "ought", "their"]), "bb": np.array(["größe", "schön", "nicht", "über"])}
    sample = pd.DataFrame([(_prose(rng, w, 40), name) for name, w in known.items() for _ in range(60)], columns=["text", "label"])
    net = language.fit(sample)
    fresh = [_prose(rng, known[name], 25) for name in ("aa", "bb") * 10]
    assert language.predict(net, fresh)[0] == ["aa", "bb"] * 10
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "id int, text string")
    found = {r.id: (r.lang_pred, r.lang_score) for r in language.identify_languages(spark, docs, net).collect()}
    assert [found[i] for i in range(4)] == [("und", 0.0)] * 4
    assert found[4][0] in known


def test_forward_backward_equals_enumeration():
    scores, steps = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.1, -0.7], [-0.4, 0.9]])
    states = np.array([[(k >> i) & 1 for i in range(4)] for k in range(16)])
    weight = np.exp(states @ scores + np.array([sum(steps[a, b] for a, b in zip(s[:-1], s[1:], strict=True)) for s in states]))
    want = (weight[:, None] * states).sum(axis=0) / weight.sum()
    doubled = np.concatenate([scores, scores[:1], scores])
    f, b = toxicity.forward_backward(doubled, np.array([0, 4, 5, 5, 9]), steps)
    got = 1 / (1 + np.exp(-(f + b)))
    assert np.allclose(got[:4], want)
    assert np.allclose(got[5:], want)


def test_toxic_spans_point_at_the_words(spark):
    rng = np.random.default_rng(3)
    parts = ("lo", "mi", "ra", "te", "na", "po", "su", "ki")
    words = np.array([a + b + c for a in parts for b in parts for c in parts])

    def text(toxic):
        tokens = list(rng.choice(words, 60))
        if toxic:
            tokens[rng.integers(60)] = "vileword"
        return " ".join(tokens)

    sample = pd.DataFrame([(text(k % 2), k % 2) for k in range(200)], columns=["text", "label"])
    model = toxicity.fit(sample)
    rows = [(0, "lona Vileword mipo"), (1, "lona mipo rasu"), *[(i + 2, t) for i, t in enumerate(ODD)]]
    found = {r.id: r for r in toxicity.score_toxicity(spark, spark.createDataFrame(rows, "id int, text string"), model).collect()}
    assert len(found) == len(rows)
    assert found[0].toxicity >= 0.5 and [tuple(s) for s in found[0].toxic_spans] == [(5, 13)]
    assert all(found[i].toxicity < 0.5 and not found[i].toxic_spans for i in range(1, len(rows)))


@pytest.mark.parametrize(("size", "first"), [(12, 0), (45, 32)])
def test_toxic_words_of_short_texts_and_last_parts_are_learned(size, first):
    rng = np.random.default_rng(4)
    words = np.array([a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "prstvz"])

    def text(toxic):
        tokens = list(rng.choice(words, size))
        if toxic:
            tokens[rng.integers(first, size)] = "vileword"
        return " ".join(tokens)

    model = toxicity.fit(pd.DataFrame([(text(k % 2), k % 2) for k in range(200)], columns=["text", "label"]))
    scores, _ = toxicity.tag([text(k % 2) for k in range(40)], toxicity._Scores(model))
    assert [s >= 0.5 for s in scores] == [k % 2 == 1 for k in range(40)]


def test_toxicity_is_learned_in_bounded_memory():
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{w:x}" for w in rng.integers(1 << 30, 1 << 34, 2000)) + " vileword" * (k % 2) for k in range(60)]
    sample = pd.DataFrame({"text": texts, "label": [k % 2 for k in range(60)]})
    tracemalloc.start()
    toxicity.fit(sample, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # 120,000 different words: less than 500 bytes for each, their beginnings included.
    assert peak < 60e6


def test_only_letters_have_a_language():
    assert [bool(language.LETTER.search(t)) for t in ("½ ² Ⅷ _ 7", "é", "日", "")] == [False, True, True, False]


def test_sample_holds_each_text_once_whatever_the_storage(spark):
    rows = [(i, f"text {i % 400}") for i in range(1200)] + [(None, "no id"), (5, None), (6, "text 6 " + "x" * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1200)] + [(3, None), (9999, 1)], "doc_id long, label int")
    whole = labelled_sample(docs, 1000, labels)
    assert sorted(whole["text"]) == sorted([f"text {i}" for i in range(400)] + ["text 6 " + "x" * 30_000])
    assert all(int(t.split()[1]) % 2 == label for t, label in whole.itertuples(index=False))
    few = labelled_sample(docs, 20, labels)
    assert few["label"].value_counts().to_dict() == {0: 20, 1: 20}
    assert few.equals(labelled_sample(docs.repartition(5), 20, labels.repartition(3)))
    assert labelled_sample(docs.limit(0), 20, labels).empty


def test_long_texts_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(sampling, "CHARS_PER_LABEL", 100_000)
    docs = spark.createDataFrame([(f"{i} " + "word " * 10_000, i % 2) for i in range(12)], "text string, label int")
    sample = sampling.labelled_sample(docs, 5)
    assert sample.groupby("label").size().to_dict() == {0: 2, 1: 2}  # a third text would begin beyond the bound
