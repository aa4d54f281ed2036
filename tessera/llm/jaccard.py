"""Near-duplicate classes of documents by the exact Jaccard similarity of their word shingles.

A grouped prefix join. Shingles have one global order, rare ones first, so two
similar sets share one of the first few shingles of each: their prefixes.
Documents with equal sets become one row, sets with equal prefixes and sizes
become one group, and only groups that share a prefix shingle are expanded into
members and verified.

A class of thousands of near copies would give millions of pairs. As a class is
wanted and not its pairs, members are first compared with a few pivots. The pairs
left then are those whose ends are still in different classes; all of them are
verified, so no link between classes is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import words
from tessera.llm.components import connected_components, saved
from tessera.llm.frequency import BITS, shingle_levels
from tessera.session import ship_package

#: Rounds in which members are compared with pivots, and pivots per shingle list and round.
PIVOT_ROUNDS = 2
PIVOTS = 4
#: Bits of a set's bitmap.
BITMAP = 2048
#: Ids of at most 32 MB are sent to every task.
BROADCAST_IDS = 2_000_000


def near_duplicate_classes(
    spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The class of each document under links of similar shingle sets.

    A text's set holds its distinct runs of ``width`` words, A-Z lower-cased; a
    shorter text's whole word sequence is its only member. Two documents link when
    the sets' intersection has at least ``percent`` hundredths of their union.

    Returns, per row of ``docs``, ``key``, ``n_shingles`` (bigint, size of the set)
    and ``component_id`` (the smallest key reachable by links, itself included).
    Null, empty and blank texts have an empty set and link with nothing. Rows with
    a null key link with nothing and have a null class. Repeated keys stay separate
    rows. Other columns are ignored.
    """
    ship_package(spark)
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    levels = spark.sparkContext.broadcast(shingle_levels(docs, "text", width))
    rows = saved(spark, docs.mapInArrow(_signatures(levels, width, percent), "id bigint, n int, f1 bigint, f2 bigint, bits array<bigint>, prefix array<bigint>").withColumn("group", F.xxhash64("n", "prefix")), "signatures")

    sets = rows.filter("n > 0 and id is not null").groupBy("f1", "f2", "n", "group").agg(F.min("id").alias("set_id"), F.first("bits").alias("bits"))
    sets = saved(spark, sets, "sets")
    lists = _shared_lists(spark, rows, sets, percent)

    links, classes = None, None
    for turn in range(PIVOT_ROUNDS + 1):
        now = _with_class(lists, classes)
        pairs = _pivot_pairs(now, turn) if turn < PIVOT_ROUNDS else _open_pairs(now)
        pairs = saved(spark, _close_pairs(pairs, sets, percent), "pairs")
        found = saved(spark, _verified(pairs, _whole(spark, docs, sets, pairs, width), percent), "links")
        links = found if links is None else links.union(found)
        classes = connected_components(spark, links)

    labelled = sets.join(classes, F.col("set_id") == F.col("node"), "left")
    labelled = labelled.select("f1", "f2", "n", F.coalesce("component", "set_id").alias("component_id"))
    out = rows.select("id", "n", "f1", "f2").join(labelled, ["f1", "f2", "n"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(key), F.col("n").cast("bigint").alias("n_shingles"), component.alias("component_id"))


def _fingerprints(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums over a set's members."""
    return words.mix(shingles).sum(dtype=np.uint64).astype(np.int64), words.mix(~shingles).sum(dtype=np.uint64).astype(np.int64)


def _signatures(levels, width: int, percent: int):
    def run(batches):
        common = levels.value
        for batch in batches:
            for first, part in words.slices(batch.column(1)):
                n, f1, f2, bits, prefixes = [], [], [], [], []
                for s in words.shingle_sets(part, width):
                    a, b = _fingerprints(s)
                    n.append(len(s))
                    f1.append(a)
                    f2.append(b)
                    seen = np.zeros(BITMAP, dtype=np.uint8)
                    seen[(s & np.uint64(BITMAP - 1)).astype(np.int64)] = 1
                    bits.append(np.packbits(seen).view(np.int64))
                    need = len(s) + (-percent * len(s)) // 100 + (len(s) > 0)
                    order = (common[s >> np.uint64(64 - BITS)].astype(np.uint64) << np.uint64(56)) | (s >> np.uint64(8))
                    rare = np.argpartition(order, need - 1)[:need] if need < len(s) else np.arange(len(s))
                    prefixes.append(s[rare[np.argsort(order[rare])]])
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                flat = pa.array(np.concatenate(prefixes).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array(n, pa.int32()), pa.array(f1, pa.int64()), pa.array(f2, pa.int64()), pa.array(bits, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(ends), flat)],
                    names=["id", "n", "f1", "f2", "bits", "prefix"],
                )

    return run


def _whole_sets(width: int):
    def run(batches):
        for batch in batches:
            for first, part in words.slices(batch.column(1)):
                sets = list(words.shingle_sets(part, width))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(part)),
                        pa.array([len(s) for s in sets], pa.int32()),
                        pa.array([_fingerprints(s)[0] for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64))),
                    ],
                    names=["id", "n", "f1", "shingles"],
                )

    return run


def _shared_lists(spark: SparkSession, rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(token, set_id, n, place, reach) for the prefix shingles that several groups have, and for groups of several sets.

    One set of each group brings the prefix, and each shingle's groups meet in one
    shuffle; most shingles are in one group only and go no further.

    ``place`` is the shingle's place in the prefix, and ``reach`` the size of the
    largest set that can link with this one if the shingle is the first they share:
    the further back it stands, the fewer shingles are left to share. The first shared shingle of two sets that link
    is within both reaches.
    """
    groups = sets.groupBy("group").agg(F.min("set_id").alias("id"), F.count("*").alias("members"))
    postings = rows.join(groups, ["id", "group"]).select(F.posexplode("prefix").alias("place", "token"), "group")
    token = Window.partitionBy("token")
    shared = postings.withColumns({"low": F.min("group").over(token), "high": F.max("group").over(token)}).filter("low < high")
    own = groups.filter("members > 1").select(F.col("group").alias("token"), "group", F.lit(0))
    lists = shared.select("token", "group", "place").union(own).join(sets.select("group", "set_id", "n"), "group")
    reach = F.floor((F.col("n") * 100 - F.col("place") * (100 + percent)) / percent).cast("int")
    return saved(spark, lists.select("token", "set_id", "n", "place", reach.alias("reach")), "lists")


def _with_class(lists: DataFrame, classes: DataFrame | None) -> DataFrame:
    if classes is None:
        return lists.withColumn("class", F.col("set_id"))
    named = lists.join(classes, F.col("set_id") == F.col("node"), "left")
    return named.select("token", "set_id", "n", "place", "reach", F.coalesce("component", "set_id").alias("class"))


def _within_reach(n: str, reach: str, other_n: str, other_reach: str) -> Column:
    return (F.col(n) <= F.col(other_reach)) & (F.col(other_n) <= F.col(reach))


def _pivot_pairs(lists: DataFrame, turn: int) -> DataFrame:
    """Each set beside a pivot of each of its lists; lists are dealt to PIVOTS orders, so it meets several.

    The first pivots are the sets with the fewest rarer shingles before the shared
    one. Among copies with different changes these are the least changed, which link
    with the most others. Later pivots are drawn by hash.
    """
    drawn = F.xxhash64(F.col("set_id"), F.pmod("token", F.lit(PIVOTS)), F.lit(turn))
    rank = F.struct(F.col("place") if turn == 0 else F.lit(0), drawn)
    best = lists.groupBy("token").agg(F.min(F.struct(rank.alias("rank"), "set_id", "n", "reach", "class")).alias("p"))
    pairs = lists.join(best, "token").filter(F.col("class") != F.col("p.class")).filter(_within_reach("n", "reach", "p.n", "p.reach"))
    return pairs.select(F.least("set_id", "p.set_id").alias("a"), F.greatest("set_id", "p.set_id").alias("b")).distinct()


def _open_pairs(lists: DataFrame) -> DataFrame:
    """All pairs that are in different classes and share a list within both reaches.

    Classes that meet in a list are paired first, by their smallest size and longest
    reach, and then expanded; pairs within a class never come up.
    """
    met = lists.groupBy("token", "class").agg(F.min("n").alias("low"), F.max("reach").alias("far"))
    bounds = met.groupBy("token").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.min("low").alias("least"), F.max("far").alias("most"))
    # Classes that reach no set of the list, and classes that none reaches, are not paired.
    met = met.join(bounds.filter("x < y"), "token").filter("least <= far and low <= most").select("token", "class", "low", "far")
    other = met.select("token", F.col("class").alias("class_b"), F.col("low").alias("low_b"), F.col("far").alias("far_b"))
    classes = met.join(other, "token").filter("class < class_b").filter(_within_reach("low", "far", "low_b", "far_b"))
    a = lists.select("token", "class", F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("reach").alias("reach_a"))
    b = lists.select("token", F.col("class").alias("class_b"), F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("reach").alias("reach_b"))
    # A member that reaches nothing of the other class is not expanded further.
    ends = classes.select("token", "class", "class_b", "low_b", "far_b").join(a, ["token", "class"])
    pairs = ends.filter(_within_reach("n_a", "reach_a", "low_b", "far_b")).join(b, ["token", "class_b"])
    return pairs.filter(_within_reach("n_a", "reach_a", "n_b", "reach_b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bitmaps do not rule out a link.

    Each bit that differs stands for a shingle that only one of the sets has. This
    spares most pairs the comparison of whole sets and never drops a link.
    """
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}")), end)
    differ = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, k: total + k)
    return pairs.filter(differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b")


def _whole(spark: SparkSession, docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles) for the sets that come up in ``pairs``, made anew from their texts."""
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().join(sets.select(F.col("set_id").alias("id"), "f1"), "id")
    wanted = saved(spark, wanted, "wanted")
    # A short list of ids goes to the texts; beyond that, texts and ids meet in a shuffle.
    ids = wanted.select("id").distinct()
    few = wanted.count() <= BROADCAST_IDS
    texts = docs.join(F.broadcast(ids) if few else ids, "id")
    made = texts.mapInArrow(_whole_sets(width), "id bigint, n int, f1 bigint, shingles array<bigint>")
    # A repeated id brings several texts; the fingerprint tells which of them is meant.
    made = made.join(F.broadcast(wanted) if few else wanted, ["id", "f1"], "left_semi")
    return saved(spark, made.select(F.col("id").alias("set_id"), "shingles"), "shingles")


def _verified(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    both = pairs.join(whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("s")), "a")
    both = both.join(whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("t")), "b")
    shared = F.size(F.array_intersect("s", "t"))
    return both.filter(shared * 100 >= (F.size("s") + F.size("t") - shared) * percent).select("a", "b")
