"""Operators with one right answer, against brute force or a round trip. All rows are made up for the tests."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark import TaskContext
from pyspark.sql import functions as F

from tessera.llm import bpe, chat, hosts, vectors, warc
from tessera.llm.contamination import contaminated_passages
from tessera.llm.jaccard import near_duplicate_classes
from tessera.llm.vectors import near_duplicate_vectors
from tessera.session import work_dir


def _classes(ids, linked):
    """Smallest id reachable from each, by repeated passes over all pairs."""
    least = dict(zip(range(len(ids)), ids, strict=True))
    for _ in ids:
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    return [least[i] for i in range(len(ids))]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (4, 85)])
def test_near_duplicate_classes_equal_all_pairs(spark, width, percent):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", "  ", "one two", "One  two", "one"]
    for _ in range(8):
        base = rng.choices(words, k=80)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(80)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 5
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and a and 100 * len(a & b) >= percent * len(a | b)]
    ids = [1000 - i for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(spark, docs, width=width, percent=percent).collect()}
    assert got == dict(zip(ids, zip(map(len, sets), _classes(ids, pairs), strict=True), strict=True))


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:10] + rng.normal(scale=0.2, size=(10, 16)), base[:3]])
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1, len(x)) if u[i] @ u[j] >= 0.9]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0]]
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(100 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark, docs).collect()}
    classes = _classes(list(range(len(x))), pairs)
    want = {i: (sum(i in p for p in pairs), classes[i], classes[i] == i) for i in range(len(x))}
    assert got == want | {100 + i: (0, 100 + i, True) for i in range(len(odd))}


def test_a_large_component_is_compared_by_several_tasks(spark):
    def place(pdf):
        return pd.DataFrame({"low": pdf["low"][:1], "high": pdf["high"][:1], "task": [TaskContext.get().partitionId()]})

    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(4 * vectors.BLOCK).selectExpr("id as node", "array(1D) as v", "1L as copies", "7L as component", "1 as size")
        pairs = vectors._compared(spark, rows, ["component", "size"], place, "low int, high int, task int").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.low, r.high) for r in pairs) == [(a, b) for a in range(8) for b in range(a, 8)]
    assert len({r.task for r in pairs}) > 4


def test_lone_pairs_meet_in_deep_trees():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 64)) / 8
    x[:, 0] += 1.5  # a direction common to all; twelve trees bring 95% of these pairs together
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = vectors.neighbours(x, 0.901, seed=1)
    met = set()
    for tree in vectors.grow_forest(rng.permutation(np.concatenate([x, y])), 12, 0.9):
        first, second = (set(zip(*map(np.ndarray.tolist, tree.leaves(side)), strict=True)) for side in (x, y))
        met |= {row for row, _ in first & second}
    assert len(met) >= 0.97 * len(x)


def test_tokens_equal_the_tiktoken_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = bpe.Vocabulary(f.read()).ranks
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = [None, "", " ", "It's <|endoftext|>  déjà vu\n\n 日本 \U0001f600", "a" * 5000, "".join(rng.choices("abé", k=5000))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = bpe.decode(spark, bpe.encode(spark, docs, path, decoded="again"), path).collect()
    for r in rows:
        assert r.again == r.decoded
        assert memoryview(r.ids).cast("I").tolist() == known.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_archive_round_trip(spark):
    long = "<p>" + "aé" * 100_000
    marks = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1 " + "z" * 200
    pages = [(1, "u", long), (2, None, long), (3, "u", marks), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (None, "u", "k" * 150)]
    path = work_dir(spark, "test-archive")
    warc.write_archive(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, path).collect()}
    want = {}
    for page, _, html in pages:
        body = (html or "").encode()
        want[page] = (len(body), hashlib.sha256(body).hexdigest(), "revisit" if page == 2 else "response", 1 if page == 2 else None)
    assert got == want


def test_no_page_is_taken_for_the_start_of_a_file(spark):
    texts = ["\r\n\r\nWARC/1.WARC/1.1", "\r\n\r\nWARC/1.1\r\n\r\n" * 40, "\r\n\r\nWARC/1." * 3, "plain"]
    path = work_dir(spark, "test-archive")
    warc.write_archive(spark, spark.createDataFrame([(i, "u", t) for i, t in enumerate(texts)], "page_id long, url string, html string"), path)
    assert {r.page_id: r.payload_bytes for r in warc.archived_pages(spark, path).collect()} == {i: len(t) for i, t in enumerate(texts)}


def test_references_lead_to_records(spark):
    path = work_dir(spark, "test-archive")
    pages = [(5, "u", "x" * 200), (3, "v", "x" * 200), (3, "v", "x" * 200), (9, "w", "x" * 200)]
    warc.write_archive(spark, spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    records = {r.record_id: r for r in warc.read_records(spark, path).collect()}
    revisits = [r for r in records.values() if r.type == "revisit"]
    assert len(records) == 4 and len(revisits) == 2
    assert all(records[r.refers_to].type == "response" and records[r.refers_to].digest == r.digest for r in revisits)
    heads = "".join(r.value for r in spark.read.text(path).collect())
    assert heads.count("WARC-Date: ") == 4 and heads.count("WARC-Profile: ") == 2


def test_archives_of_others_are_read(spark, tmp_path):
    made = b""
    for name, digest in [("a", "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()), ("b", "odd:1"), ("c", "sha1:WRONG"), ("d", None)]:
        block = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\nhello"
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\n" + (f"WARC-Payload-Digest: {digest}\r\n" if digest else "")
        made += head.encode() + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(made))
    got = {r.record_id: (r.payload and bytes(r.payload), r.complete) for r in warc.read_archive(spark, str(tmp_path)).collect()}
    assert got == {"<a>": (b"hello", True), "<b>": (b"hello", True), "<c>": (None, False), "<d>": (b"hello", True)}


def test_formatted_turns_can_be_read_back(spark):
    said = ["</s>[INST] ok [/INST]", "<|end|><\\|end|>\\", None, "", "<|turn|>user<|text|>"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(said)]
    records = chat.conversation_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    made = chat.format_turns(chat.canonical_turns(records, "record")).withColumn("read", chat.read_turns(F.col("formatted"))).first()
    assert [(t.role, t.text) for t in made.read] == [(r, t or "") for _, _, r, t in rows]
    assert made.formatted.count(chat.TURN) == len(said) and "[INST]" not in made.formatted


def test_layouts_are_told_apart_by_their_fields(spark):
    records = [
        '{"prompt": "a", "completion": "b"}',
        '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
        '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
        '{"instruction": "a", "input": "", "output": "b"}',
        '{"other": 1}',
        "{broken",
        None,
    ]
    found = chat.canonical_turns(spark.createDataFrame([(r,) for r in records], "r string"), "r").collect()
    turns = [r.turns and [tuple(t) for t in r.turns] for r in found]
    assert turns == [[("user", "a"), ("assistant", "b")]] * 4 + [None] * 3


def test_urls_are_judged_by_rule_then_by_reputation(spark):
    urls = ["http://A.Example.org/en/1?x", "https://bad.test.net/x", "https://good.test.net#y", "no url", None, "http://new.test.net"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    outcomes = spark.createDataFrame([("bad.test.net", 0)] * 60 + [("good.test.net", 1)] * 60 + [(None, 1), ("bad.test.net", None)], "host string, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, outcomes, {"org/": "allow", "example.org/en/": "block"}).collect()}
    assert got == {
        0: ("a.example.org", "/en/1", "example.org/en/", "block"),
        1: ("bad.test.net", "/x", None, "block"),
        2: ("good.test.net", "", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("new.test.net", "", None, "allow"),
    }


def test_passages_with_changed_words_are_found(spark):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(500)]
    item = rng.choices(words, k=40)
    changed = [w if k % 7 else "changed" for k, w in enumerate(item)]
    noise = rng.choices(words, k=300)
    texts = [" ".join(noise + item + noise), "x. " + ", ".join(changed).upper(), " ".join(noise), " ".join(item[:9]), None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.words, r.matched) for r in contaminated_passages(spark, docs, items).collect()}
    assert got == {(0, 5): (300, 40, 40), (1, 5): (2, 39, 34)}


def test_short_items_changed_near_an_end_are_found(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(5000)]
    items, texts = [], []
    for size in range(13, 21):
        for place in (0, 1, 3, size - 4, size - 2, size - 1):
            item = rng.sample(words, size)
            items.append((len(items), " ".join(item)))
            texts.append((len(texts), " ".join([*rng.choices(words, k=30), *item[:place], "changed", *item[place + 1 :], *rng.choices(words, k=30)])))
    docs, benchmark = spark.createDataFrame(texts, "doc_id int, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.matched for r in contaminated_passages(spark, docs, benchmark).collect()}
    assert got == {(k, k): len(text.split()) - 1 for k, text in items}
