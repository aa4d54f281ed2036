"""Judge page URLs by explicit rules and by the reputation of their hosts.

Few pages are labelled, and most hosts have few of those. So a host's share of good
pages is shrunk towards its registered domain's, that towards its suffix's, and that
towards the share of all pages. How strongly follows from the data: the more alike
the members of a level are, the more weight their parent has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import saved

#: Suffixes of two labels under which the public registers names.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")

_LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty for a null or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty where the host is missing altogether."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the beginning of a path, such as ``example.org/en/``; it
    fits that host and its subdomains. The rules become one expression, so keep
    them to a few hundred.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _names(df: DataFrame) -> DataFrame:
    """Add the columns domain and suffix for ``host``."""
    parts = F.substring_index(F.regexp_replace("host", r":\d*$", ""), ".", -2)
    two = parts.isin(*TWO_PART_SUFFIXES)
    bare = F.regexp_replace("host", r":\d*$", "")
    return df.withColumns(
        {
            "domain": F.when(two, F.substring_index(bare, ".", -3)).otherwise(parts),
            "suffix": F.when(two, parts).otherwise(F.substring_index(bare, ".", -1)),
        }
    )


def host_reputation(hosts: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of good pages for each distinct ``host`` of ``hosts``.

    ``outcomes`` has one row per labelled page: ``host`` and ``good`` (0 or 1); rows
    with a null in either are ignored. Returns host, ``good_share`` (posterior mean)
    and ``good_bound`` (mean plus ``z`` posterior deviations). A host without
    outcomes has its domain's posterior mean and wide bounds; with no outcomes at all
    the share is a half.
    """
    counts = outcomes.filter("host is not null and good is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("k"))
    # Hosts to judge that have no outcome take part with zero counts.
    counts = counts.union(hosts.select("host", F.lit(0), F.lit(0)).filter("host is not null").distinct())
    spark = hosts.sparkSession
    # Each level below reads these tables twice.
    table = saved(spark, _names(counts.groupBy("host").agg(F.sum("n").cast("double").alias("n"), F.sum("k").cast("double").alias("k"))), "hosts")
    total = table.agg(F.sum("k").alias("k"), F.sum("n").alias("n")).select(((F.coalesce("k", F.lit(0.0)) + 0.5) / (F.coalesce("n", F.lit(0.0)) + 1)).alias("mean"))
    above, parent = total, None
    for level in _LEVELS:
        keys = [level] if parent is None else [level, parent]
        own = table.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        own = own.crossJoin(F.broadcast(above)) if parent is None else own.join(above.select(parent, "mean"), parent)
        strength = own.agg(_strength()).select("strength")  # one row
        own = own.crossJoin(F.broadcast(strength))
        a, b = F.col("strength") * F.col("mean") + F.col("k"), F.col("strength") * (1 - F.col("mean")) + F.col("n") - F.col("k")
        own = own.select(level, a.alias("a"), b.alias("b")).withColumn("mean", F.col("a") / (F.col("a") + F.col("b")))
        own = saved(spark, own, level)
        above, parent = own, level
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("a") + F.col("b") + 1))
    return above.select("host", F.col("mean").alias("good_share"), F.least(F.lit(1.0), F.col("mean") + z * spread).alias("good_bound"))


def _strength() -> Column:
    """Weight of a level's prior in pages, by moments of the beta-binomial distribution.

    Members whose shares spread no wider than chance allows are much alike, and the
    prior is strong; the correlation within members is kept between 0.001 and 0.9.
    """
    chance = F.greatest(F.col("mean") * (1 - F.col("mean")), F.lit(1e-6))
    excess = F.when(F.col("n") > 0, F.col("n") * F.pow(F.col("k") / F.col("n") - F.col("mean"), 2) / chance - 1)
    within = F.sum(excess) / F.greatest(F.sum(F.when(F.col("n") > 0, F.col("n") - 1)), F.lit(1.0))
    within = F.least(F.greatest(F.coalesce(within, F.lit(0.5)), F.lit(0.001)), F.lit(0.9))
    return (1 / within - 1).alias("strength")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], url: str = "url", least_good: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, verdict, good_share and good_bound.

    A fitting rule decides. Otherwise a page is blocked when its host's share of good
    pages is below ``least_good`` even at the upper posterior bound, so a host with no
    record is not blocked for that. Null URLs and URLs without ``://`` count as the
    host ``""``. Columns that already have these names are replaced.
    """
    pages = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    pages = pages.drop("good_share", "good_bound").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    pages = pages.join(host_reputation(pages.select("host"), outcomes), "host", "left")
    ruled = F.element_at(F.create_map(*[F.lit(x) for item in rules.items() for x in item]), F.col("rule")) if rules else F.lit(None)
    learned = F.when(F.col("good_bound") < least_good, "block").otherwise("allow")
    return pages.withColumn("verdict", F.coalesce(ruled, learned))
