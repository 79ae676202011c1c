"""Per-post engagement: a stored table with the latest crawl's counters and the crawl history.

Crawl files come hour by hour. Each batch of hours is merged into the table by
message id, and the last hour applied is recorded with the table's new version,
so a restart resumes after it and a batch that comes twice changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.columns import epoch_seconds
from postlytics.streaming.batchlog import read_batches, write_batch

COUNTERS = ["forward_count", "comment_count", "favorite_count"]
ENGAGEMENT_SCHEMA = (
    "message_id string, forward_count bigint, comment_count bigint, favorite_count bigint, "
    "first_crawled_at timestamp_ntz, last_crawled_at timestamp_ntz, n_crawls int"
)


def seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a timestamp_ntz (an ordering key)."""
    return epoch_seconds(ts)


def hourly_engagement(valid: DataFrame) -> DataFrame:
    """One row, in the form of the table, for each post and crawl hour of valid lines.

    Of several lines of one hour the one with the largest counter sum counts, then the smallest line.
    """
    best = F.min(F.struct(-F.col("counter_sum"), F.col("value"), *COUNTERS)).alias("best")
    return valid.groupBy("message_id", "crawled_at").agg(best).select(
        "message_id",
        *[F.col(f"best.{c}").alias(c) for c in COUNTERS],
        F.col("crawled_at").alias("first_crawled_at"),
        F.col("crawled_at").alias("last_crawled_at"),
        F.col("crawled_at").isNotNull().cast("int").alias("n_crawls"),
    )


def merge_engagement(rows: DataFrame) -> DataFrame:
    """One row per message id from rows of different crawl hours; the newest crawl's counters stay."""
    newest = F.max(F.struct("last_crawled_at", *COUNTERS)).alias("newest")
    merged = rows.groupBy("message_id").agg(
        newest, F.min("first_crawled_at").alias("first_crawled_at"), F.sum("n_crawls").cast("int").alias("n_crawls")
    )
    return merged.select(
        "message_id", *[f"newest.{c}" for c in COUNTERS], "first_crawled_at", "newest.last_crawled_at", "n_crawls"
    )


def _last_version(spark: SparkSession, folder: str):
    """The newest progress row (``batch_id, until, version``), or None before the first batch."""
    progress = read_batches(spark, os.path.join(folder, "progress"), "until bigint, version string")
    return progress.orderBy(F.col("batch_id").desc()).first()


def read_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after the last batch applied; without rows before the first."""
    last = _last_version(spark, folder)
    if last is None:
        return spark.createDataFrame([], ENGAGEMENT_SCHEMA)
    return spark.read.schema(ENGAGEMENT_SCHEMA).parquet(os.path.join(folder, last["version"]))


def apply_crawl_hours(spark: SparkSession, folder: str, hourly: DataFrame) -> None:
    """Merge the crawl hours of ``hourly`` that are newer than the last one applied into the table.

    ``hourly`` comes from :func:`hourly_engagement` and holds whole crawl hours. The merged
    table is written as a new version first and recorded then, so a batch that stops half-way
    leaves the table as it was. Lines without a crawl hour count as the oldest.
    """
    last = _last_version(spark, folder)
    hour = F.coalesce(seconds("last_crawled_at"), F.lit(0))
    new = hourly if last is None else hourly.where(hour > last["until"])
    until = new.agg(F.max(hour)).first()[0]
    if until is None:
        return
    version = f"version-{uuid.uuid4().hex[:12]}"
    merged = merge_engagement(read_engagement(spark, folder).unionByName(new.select(*hourly.columns)))
    merged.write.parquet(os.path.join(folder, version))
    done = spark.createDataFrame([(until, version)], "until bigint, version string")
    write_batch(done, os.path.join(folder, "progress"), 0 if last is None else last["batch_id"] + 1)
