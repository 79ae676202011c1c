"""Idempotent micro-batch output: one partition per batch id, latest row per key on read.

Stateful streaming aggregates run in update mode: every micro-batch emits
the new state of the keys it touched. ``write_batch`` stores those rows
under ``batch_id=<n>`` with Spark's dynamic partition overwrite, so a batch
that is retried after a failure replaces its own earlier attempt and never
doubles. ``read_latest`` turns the stored updates into the current state:
for every key the row of the largest batch id, chosen by a grouped
``max_by`` (map-side partial aggregation, no global sort).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
#: What Spark reports for a folder that is missing or that only empty batches were written to.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``batch_id=<batch_id>``, replacing an earlier attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that stores each micro-batch (after ``transform``) at ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All stored rows with their ``batch_id``; an empty frame when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in NOTHING_STORED:
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Current state: for every key, the columns of its row with the largest batch id."""
    stored = read_batches(spark, path, schema)
    values = [c for c in stored.columns if c not in keys and c != BATCH_COLUMN]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
