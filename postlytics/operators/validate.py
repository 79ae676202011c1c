"""Validation, quarantine and the one-row-per-post table.

A line is valid when it has nine fields, a 16-digit message id, a clean post
time, three non-negative counters and a topic from the topic dictionary.
Every failing check is recorded, in a fixed order, so the quarantine table
explains each rejected line completely. Valid and rejected lines partition
the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import columns as C
from postlytics.operators.common import bounded_broadcast

# Validation checks in reporting order.
REASONS = ["field_count", "message_id", "time", "counter", "topic"]

POST_COLUMNS = [
    "message_id",
    "posted_at",
    "post_date",
    "hour",
    "content",
    "client",
    "forward_count",
    "comment_count",
    "favorite_count",
    "user_id",
    "topic",
    "class_id",
    "crawled_at",
]

_MESSAGE_ID_SHAPE = r"^[0-9]{16}\z"
_COUNTERS = ["forward_count", "comment_count", "favorite_count"]


def with_topic_class(parsed: DataFrame, topics: DataFrame) -> DataFrame:
    """Add ``class_id`` by exact topic lookup (null for an unknown topic)."""
    lookup = bounded_broadcast(topics.select("topic", "class_id"))
    return parsed.join(lookup, "topic", "left")


def with_reasons(parsed: DataFrame, topics: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``reasons``: failing checks joined by ',' ('' when valid)."""
    df = with_topic_class(parsed, topics)
    bad_counter = F.lit(False)
    for c in _COUNTERS:
        bad_counter = bad_counter | F.col(c).isNull() | (F.col(c) < 0)
    checks = {
        "field_count": F.col("n_fields") != C.N_FIELDS,
        "message_id": ~F.coalesce(F.col("message_id").rlike(_MESSAGE_ID_SHAPE), F.lit(False)),
        "time": F.col("posted_at").isNull(),
        "counter": bad_counter,
        "topic": F.col("class_id").isNull(),
    }
    reasons = F.concat_ws(",", *[F.when(checks[r], F.lit(r)) for r in REASONS])
    return df.withColumn("reasons", reasons)


def rejected_lines(parsed: DataFrame, topics: DataFrame) -> DataFrame:
    """Every line that fails at least one check: ``(value, source_file, reasons)``, copies kept."""
    return rejected_of(with_reasons(parsed, topics))


def rejected_of(checked: DataFrame) -> DataFrame:
    """The rejected rows of a :func:`with_reasons` table."""
    return checked.where(F.col("reasons") != "").select("value", "source_file", "reasons")


def valid_lines(parsed: DataFrame, topics: DataFrame) -> DataFrame:
    """Valid lines with ``class_id``, ``crawled_at``, ``post_date`` and ``counter_sum``, copies kept."""
    return valid_of(with_reasons(parsed, topics))


def valid_of(checked: DataFrame) -> DataFrame:
    """The valid rows of a :func:`with_reasons` table, with crawl hour, post date and counter sum."""
    return (
        checked.where(F.col("reasons") == "")
        .drop("reasons")
        .withColumn("crawled_at", C.crawl_hour("source_file"))
        .withColumn("post_date", F.to_date("posted_at"))
        .withColumn("counter_sum", _exact_sum())
    )


def latest_posts(valid: DataFrame) -> DataFrame:
    """One row per message id: the latest crawl hour, then the largest counter sum, then the smallest line.

    ``row_number() = 1`` plans with a map-side ``WindowGroupLimit``, so copies and
    re-crawls of a post are cut to one row per map task before the shuffle by
    message id. The result is hash-partitioned by ``message_id``.
    """
    w = Window.partitionBy("message_id").orderBy(
        F.col("crawled_at").desc_nulls_last(), F.col("counter_sum").desc(), F.col("value")
    )
    return (
        valid.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(*POST_COLUMNS)
    )


def _exact_sum():
    """Counter sum without overflow (valid counters are non-negative 64-bit values)."""
    return (
        F.col("forward_count").cast("decimal(21,0)")
        + F.col("comment_count").cast("decimal(21,0)")
        + F.col("favorite_count").cast("decimal(21,0)")
    )
