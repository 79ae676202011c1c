"""When posts happen: hour-of-day histograms, daily counts and crawl lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import columns as C

from postlytics.operators.common import share


def share_of_total(counts: DataFrame, n: str = "n", partition: list[str] | None = None) -> DataFrame:
    """Add ``total`` and ``share`` = n / total, over all rows or per ``partition``.

    Meant for already aggregated rows (one per group), so the total window is
    small even without a partition.
    """
    w = Window.partitionBy(*(partition or []))
    return counts.withColumn("total", F.sum(n).over(w)).withColumn("share", share(n, "total"))


def hourly_distribution(parsed: DataFrame) -> DataFrame:
    """Lines per hour of day, dates pooled: ``(hour, hour_label, n, share, percent, bar)``.

    Lines without an hour are left out. The bar has one '#' per started percent.
    """
    counts = (
        parsed.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    shared = share_of_total(counts)
    bar_len = F.expr("(100 * n + total - 1) div total").cast("int")
    return shared.select(
        "hour",
        hour_label("hour").alias("hour_label"),
        "n",
        "share",
        (F.col("share") * 100.0).alias("percent"),
        F.repeat(F.lit("#"), bar_len).alias("bar"),
    ).orderBy("hour")


def hour_label(hour: str = "hour") -> F.Column:
    """The hour as text, zero-padded to at least two characters, a minus sign included."""
    return F.format_string("%02d", F.col(hour).cast("bigint"))


def daily_hourly_counts(parsed: DataFrame) -> DataFrame:
    """Lines per date and hour of ``posted_at``: ``(post_date, hour, n, share_of_day)``."""
    counts = (
        parsed.where(F.col("posted_at").isNotNull())
        .groupBy(F.to_date("posted_at").alias("post_date"), F.hour("posted_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    shared = share_of_total(counts, partition=["post_date"])
    return shared.select("post_date", "hour", "n", F.col("share").alias("share_of_day"))


def crawl_latency(valid: DataFrame) -> DataFrame:
    """Whole hours from the post hour to the crawl hour: ``(lag_hours, n, cum_share)``."""
    lag = ((C.epoch_seconds("crawled_at") - C.epoch_seconds(C.hour_start("posted_at"))) / 3600).cast("bigint")
    counts = valid.groupBy(lag.alias("lag_hours")).agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy("lag_hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("cum_n", F.sum("n").over(running))
        .withColumn("total", F.sum("n").over(Window.partitionBy()))
        .select("lag_hours", "n", share("cum_n", "total").alias("cum_share"))
        .orderBy("lag_hours")
    )


def user_sessions(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each account's posts in sessions: ``user_id, session_start, session_end, n_posts, n_topics``.

    A post belongs to the session of the account's previous post if it comes at most
    ``gap_minutes`` after it. Posts within one slot of that length always do, so they are
    combined first, before the shuffle: a very active account is then a row for each slot.
    """
    gap = gap_minutes * 60
    slots = posts.groupBy("user_id", F.floor(C.epoch_seconds("posted_at") / gap).alias("slot")).agg(
        F.min("posted_at").alias("first"),
        F.max("posted_at").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.collect_set("topic").alias("topics"),
    )
    in_time = Window.partitionBy("user_id").orderBy("slot")
    pause = C.epoch_seconds("first") - C.epoch_seconds(F.lag("last").over(in_time))
    sessions = slots.withColumn("opens", F.when(pause > gap, 1).otherwise(0)).withColumn("session", F.sum("opens").over(in_time))
    return sessions.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("n_posts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("topics")))).cast("bigint").alias("n_topics"),
    ).drop("session")


def engagement_at_ages(valid: DataFrame, ages: list[int]) -> DataFrame:
    """Each post's engagement as last crawled at each of ``ages``, in hours after posting.

    Returns ``message_id, topic, posted_at`` and a ``score_<age>h`` for each age, null without a
    crawl by then. Lines are reduced to one for each post and crawl hour before a post's hours
    are gathered, so copies and repeated crawls add nothing to a group.
    """
    best = F.min(F.struct((-F.col("counter_sum")).alias("k"), "value", "topic", "posted_at")).alias("best")
    crawls = valid.groupBy("message_id", "crawled_at").agg(best)
    hour = C.epoch_seconds("crawled_at")
    posts = crawls.groupBy("message_id").agg(
        F.min(F.struct(F.isnull("crawled_at").alias("k"), (-hour).alias("hour"), "best")).alias("latest"),
        F.collect_list(F.when(hour.isNotNull(), F.struct(hour.alias("hour"), (-F.col("best.k")).alias("score")))).alias("crawls"),
    )
    posts = posts.select("message_id", "latest.best.topic", "latest.best.posted_at", "crawls")

    def score(age: int):
        limit = C.epoch_seconds("posted_at") + age * 3600
        return F.array_max(F.filter("crawls", lambda c: c["hour"] <= limit))["score"].try_cast("bigint").alias(f"score_{age}h")

    return posts.select("message_id", "topic", "posted_at", *[score(age) for age in ages])
