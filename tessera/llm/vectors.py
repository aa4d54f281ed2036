"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree cuts the vectors again and again along random directions, and vectors near
a cut go to both sides. Vectors that are close share a leaf in at least one of many
trees almost surely, so only vectors of one leaf are compared. The links found join
vectors into components; each component is then compared as a whole, which also gives
the links that no leaf showed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, saved
from tessera.session import ship_package

#: A forest has at least TREES trees, and more until this share of pairs at the least cosine meet in a leaf.
TREES = 12
RECALL = 0.99
#: Where so many trees do not reach it, leaves are made larger.
MOST_TREES = 64
#: Pairs that a forest is tried on.
PROBES = 4000
#: Vectors wanted in a leaf; a group of more than BLOCK is compared in blocks, by several tasks.
LEAF = 256
BLOCK = 1024
#: A vector this near to a cut, in standard deviations, goes to both sides.
SPILL = 0.1
#: Vectors that the cuts are fitted to, and the fewest that may decide one.
SAMPLE = 20_000
LEAST_POINTS = 16


def unit(vectors) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Tree:
    """Cuts of one tree, fitted to a sample.

    All nodes of a level are cut along the same direction, each at its own median.
    Where the sample has become too thin, the levels below use the medians of the
    last node that had enough points, so a tree may be deeper than its sample.
    """

    def __init__(self, points: np.ndarray, depth: int, seed: int):
        self.directions = np.random.default_rng(seed).normal(size=(points.shape[1], depth))
        sides = points @ self.directions
        self.margin = SPILL * sides.std(axis=0)
        self.own = min(depth, max(0, int(np.log2(max(1, len(points)) / LEAST_POINTS))))
        nodes, self.cuts = np.zeros(len(points), dtype=np.int64), []
        for level in range(self.own):
            cut = _medians(sides[:, level : level + 1], nodes, 1 << level)[:, 0]
            self.cuts.append(cut)
            nodes = nodes * 2 + (sides[:, level] > cut[nodes])
        self.below = _medians(sides[:, self.own :], nodes, 1 << self.own)

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves; a row near a cut comes up more than once."""
        sides = x @ self.directions
        rows, nodes, tops = np.arange(len(x)), np.zeros(len(x), dtype=np.int64), np.zeros(len(x), dtype=np.int64)
        for level in range(sides.shape[1]):
            cut = self.cuts[level][nodes] if level < self.own else self.below[tops, level - self.own]
            gap = sides[rows, level] - cut
            near = np.abs(gap) < self.margin[level]
            right = np.concatenate([gap > 0, gap[near] <= 0])
            rows, nodes, tops = (np.concatenate([v, v[near]]) for v in (rows, nodes, tops))
            nodes = nodes * 2 + right
            if level < self.own:
                tops = nodes
        return rows, nodes


def _medians(sides: np.ndarray, nodes: np.ndarray, count: int) -> np.ndarray:
    """Median of each column per node; of all points for a node without any."""
    whole = np.median(sides, axis=0) if len(sides) else np.zeros(sides.shape[1])
    out = np.tile(whole, (count, 1))
    order = np.argsort(nodes, kind="stable")
    borders = np.searchsorted(nodes[order], np.arange(count + 1))
    for node, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
        if b > a:
            out[node] = np.median(sides[order[a:b]], axis=0)
    return out


def neighbours(x: np.ndarray, cosine: float, seed: int = 0) -> np.ndarray:
    """For each unit vector another one in a random direction from it, at the given cosine."""
    away = np.random.default_rng(seed).normal(size=x.shape)
    away -= np.sum(away * x, axis=1, keepdims=True) * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return cosine * x + np.sqrt(max(0.0, 1 - cosine**2)) * away


def grow_forest(points: np.ndarray, depth: int, least: float, trees: int = TREES) -> list[Tree]:
    """Trees in which RECALL of the pairs with cosine ``least`` share a leaf, ``trees`` of them or more.

    How often a tree parts such a pair depends on its depth and on how the vectors are
    spread, so it is measured: on points of the sample and made-up neighbours of them.
    """
    x = points[:PROBES]
    y = neighbours(x, least)
    for levels in range(depth, 0, -1):
        forest, apart = [], np.ones(len(x), dtype=bool)
        while len(forest) < trees or apart.mean() > 1 - RECALL and len(forest) < MOST_TREES:
            tree = Tree(points, levels, len(forest))
            (a, leaf), (b, other) = tree.leaves(x), tree.leaves(y)
            apart[a[np.isin(a << levels | leaf, b << levels | other)]] = False
            forest.append(tree)
        if apart.mean() <= 1 - RECALL:
            return forest
    return [Tree(points, 0, 0)]


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, key: str = "vec_id", column: str = "embedding", least: float = 0.9, trees: int = TREES) -> DataFrame:
    """Links between vectors whose cosine is ``least`` or more.

    Returns, per row, ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest key reachable by links, itself included) and ``kept``
    (the row whose key that is). A vector that is null, empty, zero or holds a null or
    non-finite component links with nothing, nor do vectors of different lengths. Rows
    with a null key have a null component and are not kept. Other columns are ignored.

    Equal vectors are compared once, whatever their number. The cuts come from a sample
    of SAMPLE vectors; all vectors are put into leaves. ``trees`` is the smallest number
    of trees; larger tables and less evenly spread vectors get more. A component of many different
    vectors costs the square of its size in comparisons, spread over tasks in blocks.
    """
    ship_package(spark)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(column).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    sound = F.coalesce(sound & F.col("id").isNotNull(), F.lit(False))
    own = rows.filter(sound).groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    own = saved(spark, own.withColumn("size", F.size("v")), "vectors")

    spread = saved(spark, _in_leaves(spark, own, least, trees), "leaves")
    edges = _compared(spark, spread, ["tree", "size", "leaf"], _joined(least), "a bigint, b bigint")
    parts = connected_components(spark, edges)
    members = own.join(parts, "node").select("node", "v", "copies", "component", "size")
    counts = _compared(spark, saved(spark, members, "members"), ["component", "size"], _counted(least), "node bigint, others bigint")
    counts = counts.groupBy("node").agg(F.sum("others").alias("others"))

    facts = own.join(parts, "node", "left").join(counts, "node", "left")
    facts = facts.select("v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("component"))
    linked = rows.filter(sound).join(facts, "v").select("id", "links", "component")
    alone = rows.filter(~sound).select("id", F.lit(0).cast("bigint"), F.col("id"))
    out = linked.union(alone)
    return out.select(F.col("id").alias(key), F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def _in_leaves(spark: SparkSession, own: DataFrame, least: float, trees: int) -> DataFrame:
    sample = own.orderBy(F.xxhash64("v"), "node").limit(SAMPLE).select("v", "size").toPandas()
    depth = max(0, int(np.ceil(np.log2(max(1, own.count()) / LEAF))))
    forests = {int(size): grow_forest(unit(part["v"]), depth, least, trees) for size, part in sample.groupby("size")}
    shared = spark.sparkContext.broadcast(forests)

    def run(batches):
        for batch in batches:
            sizes = batch.column(3).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = unit(part.column(1).to_pylist())
                for number, tree in enumerate(shared.value.get(int(size), [None])):
                    at, leaf = tree.leaves(x) if tree else (np.arange(len(x)), np.zeros(len(x), dtype=np.int64))
                    taken = part.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.full(len(at), number, np.int32)), pa.array(leaf)], names=["node", "v", "copies", "size", "tree", "leaf"])

    return own.select("node", "v", "copies", "size").mapInArrow(run, "node bigint, v array<double>, copies bigint, size int, tree int, leaf bigint")


def _compared(spark: SparkSession, rows: DataFrame, group: list[str], compare: Callable, schema: str) -> DataFrame:
    """Run ``compare`` on every pair of blocks of every group.

    A group of up to BLOCK rows is one block and meets itself. The rows of a larger one
    are dealt to blocks, and each pair of blocks is a task's work of its own.
    """
    # Written down, so that Spark knows its size and need not shuffle the rows where it is small.
    large = rows.groupBy(*group).count().filter(F.col("count") > BLOCK).withColumn("blocks", F.ceil(F.col("count") / (BLOCK // 2)).cast("int"))
    dealt = rows.join(saved(spark, large.drop("count"), "large"), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    # Rows that the join has put together by group would otherwise stay together, with all pairs of blocks in one task.
    dealt = dealt.select(*group, "low", "high", "block", "node", "v", "copies").repartition(*group, "low", "high")
    return dealt.groupBy(*group, "low", "high").applyInPandas(compare, schema)


def _sides(pdf: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the two blocks, and which of them are linked; a block that meets itself is both."""
    low, high = pdf["low"].iloc[0], pdf["high"].iloc[0]
    x, block = unit(pdf["v"]), pdf["block"].to_numpy()
    a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
    linked = x[a] @ x[b].T >= least
    if low == high:
        np.fill_diagonal(linked, False)
    return a, b, linked


def _joined(least: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        """Edges from each linked row to the first row of its part of the two blocks."""
        a, b, linked = _sides(pdf, least)
        label = np.arange(len(pdf))
        i, j = (side[k] for side, k in zip((a, b), np.nonzero(linked), strict=True))
        while len(i):
            before = label.copy()
            np.minimum.at(label, i, before[j])
            np.minimum.at(label, j, before[i])
            label = label[label]
            if (label == before).all():
                break
        node, moved = pdf["node"].to_numpy(), np.flatnonzero(label != np.arange(len(pdf)))
        return pd.DataFrame({"a": node[moved], "b": node[label[moved]]})

    return run


def _counted(least: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        """Per row, the number of rows of the other block that it is linked to, copies included."""
        a, b, linked = _sides(pdf, least)
        node, copies = pdf["node"].to_numpy(), pdf["copies"].to_numpy()
        out = pd.DataFrame({"node": node[a], "others": linked @ copies[b]})
        if pdf["low"].iloc[0] != pdf["high"].iloc[0]:
            out = pd.concat([out, pd.DataFrame({"node": node[b], "others": copies[a] @ linked})])
        return out

    return run
