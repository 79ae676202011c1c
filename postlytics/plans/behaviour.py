"""How accounts and topics behave over time: sessions, bursts, audiences, influence and engagement by age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions import columns as C
from postlytics.operators import activity, audiences, bursts, influence
from postlytics.plans.ingest import CHECKED_LINES_CTE, posts, valid_post_lines
from postlytics.plans.posts import REPOST_MARK
from postlytics.session import new_run_dir, shared_dir

# ---------------------------------------------------------------- DuckDB statements

USER_SESSIONS_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
steps AS (
  SELECT *, coalesce(posted_at - lag(posted_at) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM latest
  WINDOW w AS (PARTITION BY user_id ORDER BY posted_at, message_id)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY posted_at, message_id) AS session FROM steps)
SELECT user_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS n_posts, count(DISTINCT topic) AS n_topics
FROM numbered GROUP BY user_id, session"""
)

ENGAGEMENT_AT_AGES_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
aged AS (
  SELECT message_id, a.age, v.counter_sum FROM latest l CROSS JOIN (SELECT unnest([1, 6, 24]) AS age) a JOIN valid v USING (message_id)
  WHERE v.crawled_at <= l.posted_at + a.age * INTERVAL 1 HOUR
  QUALIFY row_number() OVER (PARTITION BY message_id, a.age ORDER BY v.crawled_at DESC, v.counter_sum DESC, v.value) = 1
)
SELECT message_id, any_value(topic) AS topic, any_value(posted_at) AS posted_at,
       try_cast(max(a.counter_sum) FILTER (WHERE age = 1) AS BIGINT) AS score_1h,
       try_cast(max(a.counter_sum) FILTER (WHERE age = 6) AS BIGINT) AS score_6h,
       try_cast(max(a.counter_sum) FILTER (WHERE age = 24) AS BIGINT) AS score_24h
FROM latest LEFT JOIN aged a USING (message_id) GROUP BY message_id"""
)

# ---------------------------------------------------------------- jobs


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of continuous posting: ``user_id, session_start, session_end, n_posts, n_topics``.

    A pause of more than 30 minutes ends a session.
    """
    return activity.user_sessions(posts(spark, tables))


def engagement_at_ages(spark: SparkSession, tables: str) -> DataFrame:
    """Engagement that each post had reached 1, 6 and 24 hours after posting, as far as crawls show.

    Returns ``message_id, topic, posted_at, score_1h, score_6h, score_24h``.
    """
    return activity.engagement_at_ages(valid_post_lines(spark, tables), [1, 6, 24])


def topic_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Hours in which a topic draws unusually many of all posts: ``topic, hour_start, n, expected, in_burst``."""
    shared_dir(spark)
    hourly = posts(spark, tables).groupBy("topic", C.hour_start("posted_at").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    return bursts.topic_bursts(hourly.checkpoint())


def repost_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Influence of re-posted accounts, ``name, n_reposters, influence``; 1 is the average of all accounts.

    Being passed on by accounts that are themselves passed on counts more.
    """
    shared_dir(spark)
    return influence.name_influence(influence.repost_links(posts(spark, tables), REPOST_MARK).checkpoint())


def topic_audience_overlap(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Estimated accounts on either and on both of two topics in the week up to each date.

    Returns ``post_date, topic_a, topic_b, n_either, n_both``. Daily summaries are written to
    ``out`` (default: a fresh folder) and answer every week; dates can be added to that table later.
    """
    folder = out or new_run_dir(spark, "audiences")
    audiences.store_daily_audiences(posts(spark, tables), folder)
    return audiences.trailing_overlaps(audiences.read_daily_audiences(spark, folder))
