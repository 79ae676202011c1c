"""Audiences: small daily summaries of who posts on a topic, merged for any range of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.sources import sinks

# A sketch keeps up to 2^15 hashes (256 KB): a standard error of 0.6% of the accounts on either topic.
LOG_ENTRIES = 15
SCHEMA = "topic string, accounts binary, post_date date"


def store_daily_audiences(posts: DataFrame, path: str) -> None:
    """Write one sketch of the accounts for each post date and topic of ``posts`` to the table at ``path``.

    The dates in ``posts`` are added to the table or replaced in it; others stay as they are.
    """
    # Sketches pass over empty text, but an empty account name counts.
    account = F.concat(F.lit("@"), "user_id")
    daily = posts.groupBy("topic", "post_date").agg(F.theta_sketch_agg(account, LOG_ENTRIES).alias("accounts"))
    sinks.overwrite_partitions(daily, path, ["post_date"])


def read_daily_audiences(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`store_daily_audiences` writes: ``topic, accounts, post_date``."""
    return sinks.read_table(spark, path, SCHEMA)


def merged(daily: DataFrame, *by: str) -> DataFrame:
    """The accounts of each topic over all dates of ``daily``, or for each group ``by``."""
    return daily.groupBy(*by, "topic").agg(F.theta_union_agg("accounts", LOG_ENTRIES).alias("accounts"))


def overlaps(audiences: DataFrame, *by: str) -> DataFrame:
    """Pairs of topics with their estimated accounts: ``by + (topic_a, topic_b, n_either, n_both)``.

    ``audiences`` are :func:`merged`. A topic is also paired with itself. There is a row for
    each topic and group, so the topics of a group are gathered in one row.
    """

    def estimate(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    topics = audiences.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("topic", "accounts"))).alias("topics"))
    firsts = topics.select(*by, "topics", F.posexplode("topics").alias("i", "a"))
    pairs = firsts.select(*by, "a", F.explode(F.slice("topics", F.col("i") + 1, F.size("topics"))).alias("b"))
    return pairs.select(
        *by,
        F.col("a.topic").alias("topic_a"),
        F.col("b.topic").alias("topic_b"),
        estimate(F.theta_union("a.accounts", "b.accounts", LOG_ENTRIES)).alias("n_either"),
        estimate(F.theta_intersection("a.accounts", "b.accounts")).alias("n_both"),
    )


def trailing_overlaps(daily: DataFrame, days: int = 7) -> DataFrame:
    """:func:`overlaps` for each date of ``daily`` over the ``days`` calendar days that end on it."""
    dates = daily.select("post_date").distinct()
    later = F.explode(F.sequence("post_date", F.date_add("post_date", days - 1), F.expr("INTERVAL 1 DAY")))
    windows = daily.select("topic", "accounts", later.alias("post_date")).join(F.broadcast(dates), "post_date")  # a row for each date
    return overlaps(merged(windows, "post_date"), "post_date")
