"""Approximate statistics with stated error bounds, from Spark's built-in sketches.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, so the 5% bound holds with a wide margin;
* quantiles: ``percentile_approx`` (Greenwald-Khanna) with accuracy 10,000,
  a rank error of at most 1/10,000 of the group, and answers drawn from the data;
* heavy hitters: frequent-items summaries (``approx_top_k``) of a fixed size,
  whose counts are never too low and too high by at most a set share of all words.

All sketches merge map-side, so a hot group costs one sketch per map task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions import columns as C
from postlytics.plans import words as W
from postlytics.plans.ingest import posts as ingested

POST_KEYS = ["message_id", "post_id"]
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Groups in which the summaries of single tasks are merged before the last merge.
MERGE_GROUPS = 256


def _tokens(spark: SparkSession, tables: str) -> DataFrame:
    posts = W.parsed_posts(spark, tables)
    return W.stop_filtered_rows(spark, tables, posts, POST_KEYS).where(F.col("term").isNotNull())


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """``(n_terms, n_tokens)``: estimated distinct words and the exact token count."""
    return _tokens(spark, tables).agg(
        F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("n_terms"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def approx_distinct_users_per_topic(spark: SparkSession, tables: str) -> DataFrame:
    """``(topic, n_users, n_posts)``: estimated distinct accounts and exact posts per topic."""
    return ingested(spark, tables).groupBy("topic").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("n_users"),
        F.count(F.lit(1)).alias("n_posts"),
    )


def approx_score_quantiles_per_topic(spark: SparkSession, tables: str) -> DataFrame:
    """``(topic, n_posts, p50, p90, p99)`` of engagement per topic."""
    score = C.counter_sum("forward_count", "comment_count", "favorite_count")
    q = F.percentile_approx(score, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = ingested(spark, tables).groupBy("topic").agg(F.count(F.lit(1)).alias("n_posts"), q.alias("q"))
    return agg.select(
        "topic",
        "n_posts",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters(values: DataFrame, column: str, phi: float, eps: float) -> DataFrame:
    """Values of ``column`` that make up at least ``phi`` of its rows: ``value, n_estimate``, in one pass.

    An estimate is never below the true count and at most ``eps`` of all rows above it, so no
    value below ``phi - eps`` is returned. Each task keeps a summary of at most ``7 / eps``
    counters, however many distinct values there are; only summaries are shuffled. Nulls are left out.
    """
    # A summary with room for m counters errs by at most 3.5 / m; Spark fills three quarters of a power of two.
    room = 2 ** math.ceil(math.log2(3.5 / eps))
    tracked, most = room * 3 // 4, math.ceil(1 / (phi - eps))
    own = values.where(F.col(column).isNotNull()).select(
        F.col(column).alias("value"), F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part")
    )
    parts = own.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(value, {tracked})").alias("summary"), F.count(F.lit(1)).alias("n"))
    whole = parts.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"), F.sum("n").alias("total"))
    found = whole.select("total", F.expr(f"inline(approx_top_k_estimate(summary, {most}))").alias("value", "n_estimate"))
    return found.where(F.col("n_estimate") >= F.lit(phi) * F.col("total")).select("value", "n_estimate")


def approx_top_terms(spark: SparkSession, tables: str, phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    """Words with at least ``phi`` of all token occurrences: ``(term, n_estimate)``, as :func:`heavy_hitters` finds them."""
    return heavy_hitters(_tokens(spark, tables), "term", phi, eps).withColumnRenamed("value", "term")
