"""Group the spelling variants of words.

Two words that differ by one inserted, deleted or replaced letter have letter counts at a
squared distance of at most two. Words are cut into blocks; one NumPy product of the count
matrices of two blocks gives all squared distances between them, and only the pairs that
pass are compared letter by letter. One edit changes a word's length, and its number of
letters from a group, by one at most, so only neighbouring blocks are multiplied.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import saved
from tessera.session import ship_package

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Blocks hold words of one length and one number of letters from each of these groups.
GROUPS = ("aeiou", "lmnr", "dst")
#: About so many words are in a block at most.
BLOCK_WORDS = 2000
#: Pairs are compared letter by letter in parts of so many.
VERIFIED = 100_000
#: Letters are counted in this many columns, by code point; sharing one only lets more pairs pass.
COLUMNS = 96


def letter_runs(text: str = "text", letters: str = "A-Za-zÀ-ÿ") -> Column:
    """The maximal runs of ``letters`` in a text, A-Z lower-cased; null for a null text."""
    return F.regexp_extract_all(F.translate(F.col(text).cast("string"), CAPITALS, CAPITALS.lower()), F.lit(f"[{letters}]+"), F.lit(0))


def word_counts(docs: DataFrame, runs: Column, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in the arrays ``runs`` of all documents, for words that are long and common enough."""
    words = docs.select(F.explode(runs).alias("word")).filter(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _neighbouring() -> list[tuple[int, ...]]:
    """Steps from a block to itself and to half of its neighbours; the others have it as theirs."""
    found = []
    for longer, *groups in product((-1, 0, 1), repeat=1 + len(GROUPS)):
        gained, lost = groups.count(1), groups.count(-1)
        # A letter comes, goes, or takes another's place; those outside all groups show in the length alone.
        if gained <= 1 and lost <= 1 and not (longer == 1 and lost) and not (longer == -1 and gained):
            found.append((longer, *groups))
    return [step for step in found if step >= (0,) * len(step)]


def letter_counts(words: list[str]) -> np.ndarray:
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32) % COLUMNS
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(rows * COLUMNS + letters, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def _spelled(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' lengths, and their letters as rows of ``width`` places, from the left and from the right."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    lengths, place = np.array([len(w) for w in words]), np.arange(width)
    left, right = np.zeros((2, len(words), width), dtype=np.uint32)
    left[place < lengths[:, None]] = right[place >= width - lengths[:, None]] = letters
    return lengths, left, right[:, ::-1]


def near_pairs(a: list[str], b: list[str]) -> np.ndarray:
    """Places (i, j) of the words of two blocks that are one edit apart."""
    x, y = letter_counts(a), letter_counts(b)
    squared = x @ (-2 * y.T)
    squared += (x * x).sum(axis=1)[:, None]
    squared += (y * y).sum(axis=1)
    pairs = np.argwhere(squared < 2.5)
    width = max(map(len, a + b)) + 1
    (size, left, right), (size_b, left_b, right_b) = _spelled(a, width), _spelled(b, width)
    near = [np.zeros((0, 2), dtype=np.int64)]
    for some in np.array_split(pairs, len(pairs) // VERIFIED + 1):
        i, j = some.T
        # Two different words are one edit apart if what they share at both ends leaves one letter of the longer.
        shared = (left[i] != left_b[j]).argmax(axis=1) + (right[i] != right_b[j]).argmax(axis=1)
        near.append(some[shared >= np.maximum(size[i], size_b[j]) - 1])
    return np.concatenate(near)


def _compare(batches):
    """(word, near word and its count) in both directions for each pair of blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            a, b = row["words"], row["others"]
            pairs = near_pairs([w["word"] for w in a], [w["word"] for w in b])
            pairs = (pairs[pairs[:, 0] < pairs[:, 1]] if row["same"] else pairs).tolist()
            both = [(a[i], b[j]) for i, j in pairs] + [(b[j], a[i]) for i, j in pairs]
            columns = [[w["word"] for w, _ in both], [v["word"] for _, v in both], [v["n"] for _, v in both]]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())], names=["word", "near", "near_n"])


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (``word``, ``n``) one edit apart, in both directions."""
    place = [F.length("word"), *(F.length("word") - F.length(F.translate("word", g, "")) for g in GROUPS)]
    names = [f"c{k}" for k in range(len(place))]
    words = words.select("word", "n", *(c.alias(name) for c, name in zip(place, names, strict=True)))
    sizes = words.groupBy(names).agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).alias("part")
    blocks = words.join(sizes, names).select("word", "n", *names, part).groupBy(*names, "part").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    blocks = saved(spark, blocks.withColumn("block", F.concat_ws(",", *names, "part")), "word-blocks")

    steps = F.explode(F.array(*(F.struct(*(F.lit(s).alias(n) for s, n in zip(step, names, strict=True))) for step in _neighbouring()))).alias("step")
    ids = blocks.select("block", *names)
    reach = ids.select(F.col("block").alias("a"), *names, steps).select("a", *((F.col(n) + F.col("step")[n]).alias(n) for n in names), F.expr(" and ".join(f"step.{n} = 0" for n in names)).alias("here"))
    pairs = reach.join(ids.withColumnRenamed("block", "b"), names).filter("not here or a <= b").select("a", "b")
    # The list of pairs is small, but each of them is work for a task.
    pairs = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    sides = pairs.join(blocks.select(F.col("block").alias("a"), "words"), "a").join(blocks.select(F.col("block").alias("b"), F.col("words").alias("others")), "b")
    ship_package(spark)
    return sides.select("words", "others", F.expr("a = b").alias("same")).mapInArrow(_compare, "word string, near string, near_n bigint")


def spelling_variants(spark: SparkSession, words: DataFrame, dominance: int = 5) -> DataFrame:
    """Each word's usual form, and the root that a chain of forms leads to.

    ``words`` has one row for each ``word`` with its count ``n``. A word's form is the
    most frequent word one edit away (of equals, the first in code-point order), if that
    is at least ``dominance`` times as frequent. Returns ``word``, ``form``, ``root`` (the
    word itself if it has no form), ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    words = saved(spark, words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(spark, words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= dominance * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    found = saved(spark, found, "forms")

    roots, moved = found.filter("form is not null").select("word", F.col("form").alias("root")), True
    while moved:  # every round doubles the steps behind a root, and counts grow with each step
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = saved(spark, roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.expr("above is not null").alias("moved")), "roots")
        moved = not roots.filter("moved").isEmpty()
        roots = roots.select("word", "root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
