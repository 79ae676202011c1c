"""Ingestion: validation, quarantine, the posts table, data-quality and crawl reports.

The posts table holds one row per message id, the latest crawl's line, and is
written partitioned by ``post_date``. Re-running on the same input, or on
input with files repeated, gives the same rows: the choice of the kept line
depends only on the line contents and crawl hours.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions import columns as C
from postlytics.operators import activity
from postlytics.operators.common import share
from postlytics.operators.parse import parse_lines
from postlytics.plans.lines import parsed_lines_cte
from postlytics.operators.validate import (
    POST_COLUMNS,
    latest_posts,
    rejected_lines,
    rejected_of,
    valid_lines,
    valid_of,
    with_reasons,
)
from postlytics.session import new_run_dir, shared_dir
from postlytics.sources import sinks
from postlytics.sources.tables import read_post_lines, read_topics
from postlytics.streaming.engagement import apply_crawl_hours, hourly_engagement, read_engagement, seconds


# ---------------------------------------------------------------- DuckDB statements

# Parsed lines with class, reasons, crawl hour and counter sum (DuckDB).
CHECKED_LINES_CTE = (
    parsed_lines_cte()
    + """,
checked AS (
  SELECT p.*, t.class_id,
    concat_ws(',',
      CASE WHEN n_fields <> 9 THEN 'field_count' END,
      CASE WHEN NOT coalesce(regexp_full_match(message_id, '[0-9]{16}'), false) THEN 'message_id' END,
      CASE WHEN posted_at IS NULL THEN 'time' END,
      CASE WHEN forward_count IS NULL OR comment_count IS NULL OR favorite_count IS NULL
             OR forward_count < 0 OR comment_count < 0 OR favorite_count < 0 THEN 'counter' END,
      CASE WHEN t.class_id IS NULL THEN 'topic' END) AS reasons,
    try_cast(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) || ' '
      || regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 3) || ':00:00' AS TIMESTAMP) AS crawled_at,
    try_cast(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/', 2) AS DATE) AS crawl_date
  FROM parsed p LEFT JOIN topic_classes t ON p.topic = t.topic
),
valid AS (
  SELECT *, CAST(posted_at AS DATE) AS post_date,
         CAST(forward_count AS HUGEINT) + comment_count + favorite_count AS counter_sum
  FROM checked WHERE reasons = ''
),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY crawled_at DESC NULLS LAST, counter_sum DESC, value) = 1
)"""
)

INGEST_POSTS_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + """
SELECT message_id, posted_at, post_date, hour, content, client, forward_count, comment_count,
       favorite_count, user_id, topic, class_id, crawled_at
FROM latest"""
)

QUARANTINE_SQL = "WITH " + CHECKED_LINES_CTE + "\nSELECT value, source_file, reasons FROM checked WHERE reasons <> ''"

REJECTED_SUMMARY_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
per_date AS (SELECT crawl_date, count(*) AS lines FROM checked GROUP BY crawl_date),
per_reason AS (
  SELECT crawl_date, reason, count(*) AS n
  FROM (SELECT crawl_date, unnest(string_split(reasons, ',')) AS reason FROM checked WHERE reasons <> '')
  GROUP BY ALL
)
SELECT r.crawl_date, reason, n, n / lines AS share
FROM per_reason r LEFT JOIN per_date d ON r.crawl_date IS NOT DISTINCT FROM d.crawl_date"""
)

CRAWL_LATENCY_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
lags AS (
  SELECT CAST(date_diff('hour', date_trunc('hour', posted_at), crawled_at) AS BIGINT) AS lag_hours, count(*) AS n
  FROM valid GROUP BY ALL
)
SELECT lag_hours, n, sum(n) OVER (ORDER BY lag_hours) / sum(n) OVER () AS cum_share FROM lags ORDER BY lag_hours"""
)

RECRAWL_GROWTH_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
firsts AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY crawled_at NULLS LAST, counter_sum, value) = 1
),
hours AS (SELECT message_id, count(DISTINCT crawled_at) AS n_crawls FROM valid GROUP BY message_id)
SELECT l.message_id, l.topic, f.crawled_at AS first_crawled_at, l.crawled_at AS last_crawled_at,
       CAST(f.counter_sum AS BIGINT) AS first_score, CAST(l.counter_sum AS BIGINT) AS last_score,
       CAST(l.counter_sum - f.counter_sum AS BIGINT) AS growth
FROM latest l JOIN firsts f USING (message_id) JOIN hours h USING (message_id)
WHERE h.n_crawls >= 2"""
)

UPSERT_ENGAGEMENT_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
hist AS (
  SELECT message_id, min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at,
         CAST(count(DISTINCT crawled_at) AS INTEGER) AS n_crawls
  FROM valid GROUP BY message_id
)
SELECT message_id, forward_count, comment_count, favorite_count, first_crawled_at, last_crawled_at, n_crawls
FROM latest JOIN hist USING (message_id)"""
)


#: Schema of the stored posts table, so that a table without rows can be read too.
POSTS_SCHEMA = (
    "message_id string, posted_at timestamp_ntz, hour int, content string, client string, forward_count bigint, "
    "comment_count bigint, favorite_count bigint, user_id string, topic string, class_id bigint, "
    "crawled_at timestamp_ntz, post_date date"
)


def valid_post_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines (copies and re-crawls kept) with class, crawl hour, post date and counter sum."""
    parsed = parse_lines(read_post_lines(spark, tables))
    return valid_lines(parsed, read_topics(spark, tables))


def posts(spark: SparkSession, tables: str) -> DataFrame:
    """The posts table as a lazy DataFrame: one row per message id, latest crawl kept."""
    return latest_posts(valid_post_lines(spark, tables))


def quarantine_rejected_lines(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write every line that fails validation to a quarantine table, with all its reasons joined by ','.

    ``out`` is the folder of the new table, by default a fresh one under the
    session's shared folder. Returns the table as written.
    """
    parsed = parse_lines(read_post_lines(spark, tables))
    rejected = rejected_lines(parsed, read_topics(spark, tables))
    target = out or new_run_dir(spark, "quarantine")
    sinks.write_table(rejected, target)
    return sinks.read_table(spark, target, rejected.schema)


def write_ingest(spark: SparkSession, tables: str, out: str) -> tuple[str, str]:
    """Write the quarantine table and the posts table (partitioned by post_date) under ``out``.

    Each output reads and parses the lines itself: parsing needs no shuffle, so that costs
    less than storing all parsed lines for both. Each run writes
    tables of its own in a new folder under ``out`` and returns their paths, so a
    repeated run gives the same table again and never removes an older one.
    """
    out = os.path.join(out, f"run-{uuid.uuid4().hex[:12]}")
    parsed = parse_lines(read_post_lines(spark, tables))
    checked = with_reasons(parsed, read_topics(spark, tables))
    quarantine_path = os.path.join(out, "quarantine")
    posts_path = os.path.join(out, "posts")
    sinks.write_table(rejected_of(checked), quarantine_path)
    sinks.write_table(latest_posts(valid_of(checked)), posts_path, partition_by=["post_date"])
    return posts_path, quarantine_path


def read_posts_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a posts table written by :func:`write_ingest`, columns in table order."""
    return spark.read.schema(POSTS_SCHEMA).parquet(path).select(*POST_COLUMNS)


def ingest_posts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Validate all lines, write quarantine and posts tables, and return the posts table.

    ``out`` defaults to a fresh folder under the session's shared folder.
    """
    posts_path, _ = write_ingest(spark, tables, out or new_run_dir(spark, "ingest_posts"))
    return read_posts_table(spark, posts_path)


def rejected_lines_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines per crawl date and reason, with their share of that date's lines."""
    parsed = parse_lines(read_post_lines(spark, tables))
    checked = with_reasons(parsed, read_topics(spark, tables)).withColumn("crawl_date", C.crawl_date("source_file"))
    per_date = checked.groupBy("crawl_date").agg(F.count(F.lit(1)).alias("lines"))
    per_reason = (
        checked.where(F.col("reasons") != "")
        .select("crawl_date", F.explode(F.split("reasons", ",")).alias("reason"))
        .groupBy("crawl_date", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_reason.join(per_date, "crawl_date", "left").select(
        "crawl_date", "reason", "n", share("n", "lines").alias("share")
    )


def crawl_latency_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of whole hours between a post's hour and its crawl hour."""
    return activity.crawl_latency(valid_post_lines(spark, tables))


def recrawl_engagement_growth(spark: SparkSession, tables: str) -> DataFrame:
    """For posts with valid lines in two or more crawl hours: engagement at first and last crawl.

    One grouped aggregate per message id, with map-side partial aggregation:
    the first line is the smallest ``(crawl hour, counter sum, line)`` struct,
    the last the smallest ``(-crawl hour, -counter sum, line)`` struct, and the
    crawl hours are counted distinct. A line without a crawl hour is neither, if
    there is another. A post crawled very often costs one
    partial row per map task, not one hot window.
    """
    valid = valid_post_lines(spark, tables)
    picked = valid.groupBy("message_id").agg(
        F.countDistinct("crawled_at").alias("n_crawls"),
        F.min(
            F.struct(
                F.isnull("crawled_at").alias("k0"),
                seconds("crawled_at").alias("k1"),
                F.col("counter_sum").alias("k2"),
                F.col("value").alias("k3"),
                "crawled_at",
                "counter_sum",
            )
        ).alias("f"),
        F.min(
            F.struct(
                F.isnull("crawled_at").alias("k0"),
                (-seconds("crawled_at")).alias("k1"),
                (-F.col("counter_sum")).alias("k2"),
                F.col("value").alias("k3"),
                "crawled_at",
                "counter_sum",
                "topic",
            )
        ).alias("l"),
    )
    return picked.where(F.col("n_crawls") >= 2).select(
        "message_id",
        F.col("l.topic").alias("topic"),
        F.col("f.crawled_at").alias("first_crawled_at"),
        F.col("l.crawled_at").alias("last_crawled_at"),
        F.col("f.counter_sum").try_cast("bigint").alias("first_score"),
        F.col("l.counter_sum").try_cast("bigint").alias("last_score"),
        (F.col("l.counter_sum") - F.col("f.counter_sum")).try_cast("bigint").alias("growth"),
    )


def reprocess_post_date(
    spark: SparkSession, tables: str, post_date: str = "2024-03-06", posts_path: str | None = None
) -> DataFrame:
    """Rebuild one post date of the posts table from all lines and replace only that partition.

    With no ``posts_path`` a posts table is first written to a fresh folder
    under the shared folder. Lines of every crawl date are read, because
    posts of date d can be crawled days later. Each post's line is picked before
    the date is looked at, since its lines can name several dates. Only partition
    ``post_date=d`` is overwritten, also when no valid post is left for it.
    """
    if posts_path is None:
        posts_path, _ = write_ingest(spark, tables, new_run_dir(spark, "reprocess_post_date"))
    day = F.lit(post_date).cast("date")
    rebuilt = posts(spark, tables).where(F.col("post_date") == day)
    sinks.overwrite_partition(rebuilt, posts_path, "post_date", post_date)
    return read_posts_table(spark, posts_path)


def upsert_latest_engagement(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge the crawl hours, oldest first, into a stored table with each post's latest counters.

    ``out`` is the table's folder, by default a fresh one; with a folder that has a table,
    only crawl hours after its last one are applied. The lines are reduced to one row for each
    post and crawl hour once, stored by crawl date, and merged date by date.
    """
    folder = out or new_run_dir(spark, "engagement")
    hourly = hourly_engagement(valid_post_lines(spark, tables)).withColumn("crawl_date", F.to_date("last_crawled_at"))
    staged = new_run_dir(spark, "engagement-by-date")
    sinks.write_table(hourly, staged, partition_by=["crawl_date"])
    hourly = sinks.read_table(spark, staged, hourly.schema)
    dates = hourly.select("crawl_date").distinct().orderBy(F.col("crawl_date").asc_nulls_first()).collect()
    for row in dates:
        same_date = F.col("crawl_date").eqNullSafe(F.lit(row["crawl_date"]).cast("date"))
        apply_crawl_hours(spark, folder, hourly.where(same_date).drop("crawl_date"))
    return read_engagement(spark, folder)
