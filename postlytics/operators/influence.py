"""Influence of re-posted accounts: PageRank over who passes on whose posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.common import checkpoint_in_place

DAMPING = 0.85
# Steps planned as one job before their result is stored.
STEPS = 4


def repost_links(posts: DataFrame, pattern: str) -> DataFrame:
    """Who passes on whom: distinct ``user_id, source, name``, where either user_id or source is set.

    The names that ``pattern`` finds in a post form a chain from its author to the first
    name and on from each name to the next. A name's links to itself are left out.
    """
    names = F.regexp_extract_all("content", F.lit(pattern), 1)
    chain = posts.select("user_id", names.alias("names")).select("user_id", "names", F.posexplode("names").alias("i", "name"))
    links = chain.select(
        F.when(F.col("i") == 0, F.col("user_id")).alias("user_id"),
        F.when(F.col("i") > 0, F.get("names", F.col("i") - 1)).alias("source"),
        "name",
    )
    return links.where("source IS NULL OR source <> name").distinct()


def name_influence(links: DataFrame, error: float = 1e-7) -> DataFrame:
    """PageRank of every name: ``name, n_reposters, influence``, within the relative ``error``.

    ``links`` come from :func:`repost_links`, stored. Authors are nobody's source, so all of them
    have the same influence b; all others are multiples of b, and only names take part in
    the steps. Accounts that pass nobody on spread their influence evenly, which changes b
    alone: it is solved for at the end.
    """
    by_user, by_name = links.where("user_id IS NOT NULL"), links.where("source IS NOT NULL")
    n_users = by_user.select("user_id").distinct().count()

    def weighted(part: DataFrame, source: str) -> DataFrame:
        degrees = part.groupBy(source).agg((DAMPING / F.count(F.lit(1))).alias("weight"))
        return part.join(degrees, source)

    of_users = weighted(by_user, "user_id").select("name", "weight", F.lit(1).alias("n"))
    edges = weighted(by_name, "source").select("source", "name", "weight")
    edges = checkpoint_in_place(edges.repartition("source").sortWithinPartitions("source"))
    of_names = edges.select("name", F.lit(0.0).alias("weight"), F.lit(1).alias("n"))
    sources = edges.select(F.col("source").alias("name"), F.lit(0.0).alias("weight"), F.lit(0).alias("n"))
    every_name = of_users.unionByName(of_names).unionByName(sources)
    base = checkpoint_in_place(every_name.groupBy("name").agg((1 + F.sum("weight")).alias("x"), F.sum("n").alias("n_reposters")))

    # Each step only adds, so the growth of the sum bounds what all later steps can add.
    x, total = base.select("name", "x"), base.agg(F.sum("x")).first()[0] or 0.0
    while True:
        for _ in range(STEPS):
            passed = edges.join(x.withColumnRenamed("name", "source"), "source").select("name", (F.col("x") * F.col("weight")).alias("x"))
            x = base.select("name", "x").unionByName(passed).groupBy("name").agg(F.sum("x").alias("x"))
        x = checkpoint_in_place(x)
        before, total = total, x.agg(F.sum("x")).first()[0] or 0.0
        # Sums of doubles are not exact: growth below their own precision is none.
        if (total - before) * DAMPING / (1 - DAMPING) <= max(error, total * 1e-14):
            break
    silent = x.join(edges.select(F.col("source").alias("name")).distinct(), "name", "left_anti")
    spread = silent.agg(F.sum("x")).first()[0] or 0.0
    n_accounts = n_users + x.count()
    b = (1 - DAMPING) / (1 - DAMPING * spread / max(n_accounts, 1))
    return x.join(base.select("name", "n_reposters"), "name").select("name", "n_reposters", (F.col("x") * b).alias("influence"))
