"""Word pieces, spelling variants and conversation repair against a library or brute force. All rows are made up for the tests."""

import os
import random
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm import pieces, repair, spelling


def test_pieces_equal_the_sentencepiece_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    texts = [None, "", " ", "   ", " a", "It's  <s> déjà vu</s> \n\n日本 \U0001f600\x00 ▁x <0x0A>", "x" * 3000, " " * 77 + "b", "".join(rng.choices("ab é▁\n", k=4000))]
    texts += ["".join(rng.choices("theinr gsao,.1 ", k=60)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, decoded string")
    rows = pieces.decode(spark, pieces.encode(spark, docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == library.decode(r.ids)


def test_ids_of_broken_characters_decode_as_in_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = [[3 + 0xE3, 3 + 0x81, 300, 3 + 0xFF], [1, 300, 2], [0, 300], [], None]
    rows = pieces.decode(spark, spark.createDataFrame([(i,) for i in ids], "ids array<int>"), path).collect()
    library = SentencePieceProcessor(model_file=path)
    assert [r.decoded for r in rows] == [library.decode(i or []) for i in ids]


def _one_edit(a, b):
    """Every word one edit from ``a`` is tried."""
    letters = sorted(set(a + b))
    made = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    made |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    return a != b and b in made


def test_spelling_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 5)
    monkeypatch.setattr(spelling, "VERIFIED", 3)
    rng = random.Random(2)
    counts = {"planet": 700, "plant": 50, "plaet": 140, "plaét": 6, "plat": 7, "zzzzzz": 9}
    while len(counts) < 150:
        word = list(rng.choice(list(counts)))
        for _ in range(rng.randint(1, 2)):
            word[rng.randrange(len(word))] = rng.choice(["", "a", "r", "t", "é", "xo"])
        if len(word := "".join(word)) > 1:
            counts[word] = rng.choice([5, 6, 25, 30, 125, 900, 900])
    want = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if _one_edit(word, other))
        form = near[0] if near and -near[0][0] >= 5 * n else None
        want[word] = [form and form[1], None, n, len(near), form and -form[0]]
    for word, row in want.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        row[1] = root
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r[0]: list(r[1:]) for r in spelling.spelling_variants(spark, words).collect()}
    assert got == want


def test_words_are_counted_in_whole_texts(spark):
    docs = spark.createDataFrame([("Garden, gardEn\ngarden2garden ÀGARDEN",), ("garden-short",), (None,), ("",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(docs, spelling.letter_runs(), min_count=1).collect()} == {("garden", 5), ("Àgarden", 1)}
    assert spelling.spelling_variants(spark, spelling.word_counts(docs.filter("text is null"), spelling.letter_runs())).collect() == []


def _brute_repair(rows):
    """The least (cost, edits) over every choice of edits with up to one insertion in each gap."""
    best = None
    for edits in product("DKR", repeat=len(rows)):
        for inserted in product((0, 1), repeat=len(rows) + 1):
            cost, audit, kept = 0, "", []
            for k, edit in enumerate([*edits, ""]):
                cost, audit = cost + 5 * inserted[k], audit + "I" * inserted[k] + edit
                kept += "?" * inserted[k]
                if edit in ("K", "R"):
                    initial, must_go, truncated = rows[k]
                    cost += 5 * truncated + (edit == "R") + 1000 * must_go
                    kept.append(initial if edit == "K" else "?")
                cost += 2 * (edit == "D")
            pairs = kept[1:] if kept[:1] == ["s"] else kept
            fits = len(pairs) % 2 == 0 and all(c in ("?", "ua"[i % 2]) for i, c in enumerate(pairs))
            if fits and not (kept[:1] == ["s"] and not pairs) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


@pytest.mark.parametrize("block", [500, 2])
def test_repairs_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(3)
    for _ in range(150):
        rows = [(rng.choice("suaa uu"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randrange(6))]
        rows = [(i, go, cut and not go) for i, go, cut in rows]
        assert repair.cheapest_edits(rows) == _brute_repair(rows)


def test_faults_are_counted_and_repaired(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes"), (1, 5, "assistant", " \t")]
    rows += [(2, None, None, None), (3, None, "user", "Well?"), (None, 7, "user", None), (4, 1, "user", "A."), (4, 2, "user", "B!")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.turns]) for r in repair.repair_conversations(spark, frame).collect()}
    assert got == {
        1: (2, 1, 1, 1, 2, 8, "RRDDD", [("user", "Be brief."), ("assistant", "Hi.")]),
        2: (0, 0, 0, 0, 0, 0, "", []),
        3: (0, 0, 0, 0, 0, 2, "D", []),
        None: (0, 1, 0, 0, 0, 2, "D", []),
        4: (0, 0, 0, 0, 1, 1, "KR", [("user", "A."), ("assistant", "B!")]),
    }
    assert repair.repair_conversations(spark, frame.limit(0)).collect() == []
