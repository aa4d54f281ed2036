"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage.

    A lost executor then costs the tasks that read the table, not the ones that made it.
    """
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node it is connected to.

    ``edges`` has the bigint columns ``a`` and ``b``. Rounds of large-star and
    small-star (Kiveris et al., 2014) rewire the graph until every component is
    a star around its smallest node. Each star takes an aggregation that
    combines before its shuffle and a join, in which Spark splits a hot node's
    rows. Returns ``node`` and ``component`` for the nodes that have an edge to
    another node; null ends and loops are ignored.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = saved(spark, edges.distinct(), "edges")
    while not _all_stars(now):
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("k")).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        small = large.join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(spark, small.union(least.select("k", "m")).filter("a <> b").distinct(), "edges")
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(now.select("b", "b").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """True when every node has one edge to a smaller node, or only edges from larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.filter("up + down > 1").isEmpty()
