"""Reports on the posts table (one row per post, latest crawl): topics, users, clients, days.

Grouped aggregates with map-side partial aggregation throughout, so a hot
topic or a very active account (one user may write a tenth of all posts)
costs one partial row per map task, never a hot reduce task. Distinct counts
aggregate ``(group, value)`` pairs first for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.functions import columns as C
from postlytics.operators.common import bounded_broadcast, ranked_top, ranked_top_per_group, share
from postlytics.plans.ingest import CHECKED_LINES_CTE
from postlytics.plans.ingest import posts as ingested
from postlytics.session import shared_dir
from postlytics.sources.tables import read_topics

# The account whose post is passed on.
REPOST_MARK = r"//@([^:/@\p{IsWhite_Space}]+):"

# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the same tables: what each report returns.

_POSTS = "WITH " + CHECKED_LINES_CTE + ",\nposts AS (SELECT *, CAST(forward_count AS HUGEINT) + comment_count + favorite_count AS score FROM latest)\n"

TOPIC_HOUR_MATRIX_SQL = (
    _POSTS
    + """, c AS (SELECT topic, CAST(hour(posted_at) AS INTEGER) AS hour, count(*) AS n FROM posts GROUP BY ALL)
SELECT topic, hour, n, n / sum(n) OVER (PARTITION BY topic) AS share_of_topic FROM c"""
)

DAILY_TOPIC_TREND_SQL = (
    _POSTS
    + """, span AS (SELECT min(post_date) AS lo, max(post_date) AS hi FROM posts),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS post_date FROM span WHERE lo IS NOT NULL),
grid AS (SELECT post_date, topic FROM days CROSS JOIN topic_classes),
c AS (SELECT post_date, topic, count(*) AS n FROM posts GROUP BY ALL),
filled AS (SELECT g.post_date, g.topic, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN c USING (post_date, topic))
SELECT post_date, topic, n, n - lag(n) OVER (PARTITION BY topic ORDER BY post_date) AS change FROM filled"""
)

TOPIC_ENGAGEMENT_SQL = (
    _POSTS
    + """, t AS (
  SELECT topic, count(*) AS n_posts, count(DISTINCT user_id) AS n_users, CAST(sum(score) AS BIGINT) AS total_score,
         CAST(max(score) AS BIGINT) AS max_score
  FROM posts GROUP BY topic)
SELECT topic, n_posts, n_users, total_score, total_score / n_posts AS mean_score, max_score,
       n_posts / sum(n_posts) OVER () AS share_of_posts FROM t"""
)

TOP_POSTS_PER_TOPIC_SQL = (
    _POSTS
    + """, r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY score DESC, message_id) - 1 AS rank FROM posts)
SELECT topic, CAST(rank AS INTEGER) AS rank, message_id, user_id, CAST(score AS BIGINT) AS score, content FROM r WHERE rank < 3"""
)

_USER_PROFILES = """, per_topic AS (SELECT user_id, topic, count(*) AS n FROM posts GROUP BY ALL),
main AS (SELECT user_id, topic AS main_topic FROM per_topic
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, topic) = 1),
profiles AS (
  SELECT user_id, count(*) AS n_posts, min(posted_at) AS first_post_at, max(posted_at) AS last_post_at,
         CAST(sum(score) AS BIGINT) AS total_score, count(DISTINCT topic) AS n_topics
  FROM posts GROUP BY user_id)"""

USER_ACTIVITY_SQL = (
    _POSTS
    + _USER_PROFILES
    + """
SELECT user_id, n_posts, first_post_at, last_post_at, total_score, main_topic, n_topics
FROM profiles JOIN main USING (user_id)"""
)

TOP_USERS_SQL = (
    _POSTS
    + _USER_PROFILES
    + """
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, user_id) - 1 AS INTEGER) AS rank, user_id, n_posts, n_topics,
       total_score, n_posts / (SELECT count(*) FROM posts) AS share_of_posts
FROM profiles ORDER BY n_posts DESC, user_id LIMIT 10"""
)

CLIENT_USAGE_SQL = (
    _POSTS
    + """, c AS (SELECT topic, client, count(*) AS n FROM posts GROUP BY ALL)
SELECT topic, client, n, n / sum(n) OVER (PARTITION BY topic) AS share FROM c"""
)

USER_TOPIC_AFFINITY_SQL = (
    _POSTS
    + """, c AS (SELECT user_id, topic, count(*) AS n FROM posts GROUP BY ALL),
s AS (
  SELECT user_id, topic, n, CAST(sum(n) OVER (PARTITION BY user_id) AS BIGINT) AS n_posts,
         sum(n) OVER (PARTITION BY topic) / sum(n) OVER () AS topic_share
  FROM c)
SELECT user_id, topic, n, n_posts, n / n_posts AS share, topic_share, n / n_posts / topic_share AS lift FROM s"""
)

CLIENT_SHARE_TREND_SQL = (
    _POSTS
    + """, days AS (SELECT post_date, count(*) AS posts FROM posts GROUP BY ALL),
c AS (SELECT post_date, client, count(*) AS n FROM posts GROUP BY ALL),
grid AS (
  SELECT d.post_date, k.client, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / d.posts AS share
  FROM days d CROSS JOIN (SELECT DISTINCT client FROM posts) k
  LEFT JOIN c ON c.post_date = d.post_date AND c.client = k.client)
SELECT g.post_date, g.client, g.n, g.share, g.share - b.share AS change
FROM grid g LEFT JOIN grid b ON b.client = g.client AND b.post_date = g.post_date - 1"""
)

_MARKED = """, marked AS (SELECT *, unnest(list_distinct(regexp_extract_all(content, '{pattern}', 1))) AS mark FROM posts)"""

HASHTAG_REPORT_SQL = (
    _POSTS
    + _MARKED.replace("{pattern}", "#([^#]+)#")
    + """, t AS (SELECT mark, topic, count(*) AS n FROM marked GROUP BY ALL),
main AS (SELECT mark, topic FROM t QUALIFY row_number() OVER (PARTITION BY mark ORDER BY n DESC, topic) = 1)
SELECT mark AS hashtag, count(*) AS n_posts, count(DISTINCT user_id) AS n_users, CAST(sum(score) AS BIGINT) AS total_score,
       any_value(main.topic) AS main_topic
FROM marked JOIN main USING (mark) GROUP BY mark"""
)

REPOST_SOURCES_SQL = (
    _POSTS
    + _MARKED.replace(
        "{pattern}", r"//@([^:/@\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+):"
    )
    + """
SELECT mark AS name, count(*) AS n_posts, count(DISTINCT user_id) AS n_users, CAST(sum(score) AS BIGINT) AS total_score
FROM marked GROUP BY mark"""
)


def _with_score(df: DataFrame) -> DataFrame:
    return df.withColumn("score", C.counter_sum("forward_count", "comment_count", "favorite_count"))


def topic_hour_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per topic and hour of day, with each hour's share of the topic."""
    counts = ingested(spark, tables).groupBy("topic", F.hour("posted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("topic"))
    return counts.select("topic", "hour", "n", share(F.col("n"), total).alias("share_of_topic"))


def daily_topic_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per day and topic over the full date range (zeros included), with day-over-day change."""
    shared_dir(spark)
    # The daily counts are at most days x topics rows: checkpoint them and read the
    # date span from that table instead of ingesting the lines a second time.
    counts = (
        ingested(spark, tables).groupBy("post_date", "topic").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    )
    span = counts.agg(F.min("post_date").alias("lo"), F.max("post_date").alias("hi")).first()
    topics = read_topics(spark, tables).select("topic")
    if span["lo"] is None:
        grid = topics.select(F.lit(None).cast("date").alias("post_date"), "topic").where(F.lit(False))
    else:
        days = F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 1 DAY"))
        grid = topics.select(F.explode(days).alias("post_date"), "topic")
    filled = grid.join(counts, ["post_date", "topic"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    prev = F.lag("n").over(Window.partitionBy("topic").orderBy("post_date"))
    return filled.select("post_date", "topic", "n", (F.col("n") - prev).alias("change"))


def topic_engagement_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: posts, distinct users, total / mean / max engagement and share of posts."""
    posts = _with_score(ingested(spark, tables))
    per_user = posts.groupBy("topic", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.max("score").alias("m")
    )
    per_topic = per_user.groupBy("topic").agg(
        F.sum("n").alias("n_posts"),
        F.count("user_id").alias("n_users"),
        F.sum("s").alias("total_score"),
        F.max("m").alias("max_score"),
    )
    total = F.sum("n_posts").over(Window.partitionBy())
    return per_topic.select(
        "topic",
        "n_posts",
        "n_users",
        "total_score",
        share(F.col("total_score"), F.col("n_posts")).alias("mean_score"),
        "max_score",
        share(F.col("n_posts"), total).alias("share_of_posts"),
    )


def top_posts_per_topic(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The k most engaging posts of every topic (ties by message id)."""
    posts = _with_score(ingested(spark, tables))
    top = ranked_top_per_group(posts, ["topic"], k, [F.col("score").desc(), F.col("message_id").asc()])
    return top.select("topic", "rank", "message_id", "user_id", "score", "content")


def _user_profiles(posts: DataFrame) -> DataFrame:
    """Per user: posts, first/last post time, total engagement, main topic, distinct topics."""
    per_topic = posts.groupBy("user_id", "topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("posted_at").alias("first_post_at"),
        F.max("posted_at").alias("last_post_at"),
        F.sum("score").alias("s"),
    )
    return per_topic.groupBy("user_id").agg(
        F.sum("n").alias("n_posts"),
        F.min("first_post_at").alias("first_post_at"),
        F.max("last_post_at").alias("last_post_at"),
        F.sum("s").alias("total_score"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("topic"))).alias("_main"),
        F.count("topic").alias("n_topics"),
    )


def user_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One activity profile per user: volume, time range, engagement, main topic."""
    profiles = _user_profiles(_with_score(ingested(spark, tables)))
    return profiles.select(
        "user_id",
        "n_posts",
        "first_post_at",
        "last_post_at",
        "total_score",
        F.col("_main.topic").alias("main_topic"),
        "n_topics",
    )


def top_users_by_posts(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k accounts with the most posts (ties by user id), with topic spread and engagement."""
    shared_dir(spark)
    # One profile row per user, checkpointed: the total post count is summed
    # from it, so the lines are ingested once.
    profiles = _user_profiles(_with_score(ingested(spark, tables))).checkpoint(eager=True)
    total = profiles.agg(F.sum("n_posts").alias("t")).first()["t"] or 0
    top = ranked_top(profiles, k, [F.col("n_posts").desc(), F.col("user_id").asc()])
    return top.select(
        "rank",
        "user_id",
        "n_posts",
        "n_topics",
        "total_score",
        share(F.col("n_posts"), F.lit(total)).alias("share_of_posts"),
    )


def client_usage_by_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per topic and client (taken as is), with the client's share of the topic."""
    counts = ingested(spark, tables).groupBy("topic", "client").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("topic"))
    return counts.select("topic", "client", "n", share(F.col("n"), total).alias("share"))


def user_topic_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each account's posts on each of its topics, against the topic's share of all posts.

    Returns ``user_id, topic, n, n_posts, share, topic_share, lift``. A lift far above 1
    with a share near 1 marks an account that promotes one topic. Posts are counted by
    account and topic first; all totals come from those counts.
    """
    shared_dir(spark)
    counts = ingested(spark, tables).groupBy("user_id", "topic").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    per_topic = counts.groupBy("topic").agg(F.sum("n").alias("topic_n"))
    shares = per_topic.select("topic", share("topic_n", F.sum("topic_n").over(Window.partitionBy())).alias("topic_share"))
    per_user = counts.withColumn("n_posts", F.sum("n").over(Window.partitionBy("user_id")))
    return (
        per_user.join(bounded_broadcast(shares), "topic")
        .withColumn("share", share("n", "n_posts"))
        .select("user_id", "topic", "n", "n_posts", "share", "topic_share", share("share", "topic_share").alias("lift"))
    )


def client_share_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each day's posts that each client sent, and its change from the day before.

    Returns ``post_date, client, n, share, change`` for every date with posts and every
    client seen on any date; ``change`` is null if the day before has no posts. Only daily
    counts are combined, and the dates are few.
    """
    shared_dir(spark)
    counts = ingested(spark, tables).groupBy("post_date", "client").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    days = counts.groupBy("post_date").agg(F.sum("n").alias("day_n")).orderBy("post_date").collect()  # a row for each date
    if not days:
        return counts.select("post_date", "client", "n", F.lit(0.0).alias("share"), F.lit(0.0).alias("change"))
    dates = F.array(*[F.struct(F.lit(d["post_date"]).alias("post_date"), F.lit(d["day_n"]).alias("day_n")) for d in days])
    daily = (
        counts.select("client").distinct().select("client", F.inline(dates))
        .join(counts, ["post_date", "client"], "left")
        .select("post_date", "client", F.coalesce("n", F.lit(0)).alias("n"), share(F.coalesce("n", F.lit(0)), "day_n").alias("share"))
    )
    by_day = Window.partitionBy("client").orderBy("post_date")
    follows = F.lag("post_date").over(by_day) == F.date_sub("post_date", 1)
    return daily.withColumn("change", F.when(follows, F.col("share") - F.lag("share").over(by_day)))


def _marks(spark: SparkSession, tables: str, pattern: str, name: str) -> DataFrame:
    """``name, user_id, topic, n, score``: posts whose text holds a mark, each mark once for each post."""
    found = F.array_distinct(F.regexp_extract_all("content", F.lit(pattern), 1))
    posts = _with_score(ingested(spark, tables)).select("user_id", "topic", "score", F.explode(found).alias(name))
    return posts.groupBy(name, "user_id", "topic").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))


def _mark_totals(marks: DataFrame, name: str) -> DataFrame:
    """Posts, distinct users and engagement of each mark; a hot mark's users are combined before it is."""
    per_user = marks.groupBy(name, "user_id").agg(F.sum("n").alias("n"), F.sum("score").alias("score"))
    return per_user.groupBy(name).agg(
        F.sum("n").alias("n_posts"), F.count("user_id").alias("n_users"), F.sum("score").alias("total_score")
    )


def hashtag_report(spark: SparkSession, tables: str) -> DataFrame:
    """Posts, users and engagement of each ``#hashtag#``, and the topic most of its posts are on.

    Returns ``hashtag, n_posts, n_users, total_score, main_topic``. Text is read from left to
    right and a ``#`` belongs to one hashtag at most.
    """
    shared_dir(spark)
    marks = _marks(spark, tables, "#([^#]+)#", "hashtag").checkpoint()
    per_topic = marks.groupBy("hashtag", "topic").agg(F.sum("n").alias("n"))
    main = per_topic.groupBy("hashtag").agg(F.min(F.struct(-F.col("n"), "topic")).alias("main"))
    return _mark_totals(marks, "hashtag").join(main, "hashtag").select(
        "hashtag", "n_posts", "n_users", "total_score", F.col("main.topic").alias("main_topic")
    )


def repost_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Whose posts are passed on: posts, users and engagement for each name in a ``//@name:`` mark.

    Returns ``name, n_posts, n_users, total_score``. Every name of a repost chain counts.
    """
    return _mark_totals(_marks(spark, tables, REPOST_MARK, "name"), "name")
