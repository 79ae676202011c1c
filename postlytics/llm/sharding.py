"""Sharding by weighted rendezvous hashing of record keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.batches import written
from postlytics.sources.tables import read_table


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record key.

    Each shard draws a number in (0, 1) from a hash of key and shard, and the
    shard with the largest ``-weight / ln(u)`` takes the record. Shards get
    records in proportion to their weights; adding a shard moves records only
    into it, and removing one only spreads its own. A null key has a shard too.
    """
    draws = []
    for shard, weight in enumerate(weights):
        high = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11).cast("double")
        score = F.lit(-float(weight)) / F.log((high + 0.5) / F.lit(2.0**53))
        draws.append(F.struct(score.alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are numbered within the input partition they came from, and each
    partition's numbers start where the ones before it end, so no task holds a
    whole shard. The row positions are written first, to stay the same if a task
    runs again.
    """
    placed = written(rows.withColumn("_at", F.monotonically_increasing_id()), "shard-rows")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    sizes = placed.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    nth = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_at"))
    return (
        placed.join(offsets, [shard, "_part"])
        .withColumn(slot, (F.col("_offset") + nth - 1).cast("long"))
        .drop("_at", "_part", "_offset")
    )


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; ``size`` is the UTF-8 bytes of the text plus 1.

    A null text counts as empty. Rows with the same ``doc_id`` share a shard but
    not a slot. An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return with_slots(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            shard_of(F.col("doc_id"), weights).alias("shard"),
        )
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over eight equal shards, placed by ``doc_id`` alone.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; the last
    is the shard if there were nine.
    """
    placed = shard_documents(read_table(spark, sf_dir, "documents"), [1.0] * 8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), [1.0] * 9).alias("grown_shard"),
    )
