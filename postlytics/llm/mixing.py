"""Mixing sources to target weights with histograms over hash buckets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.batches import free_name, numbered, unnumbered, with_row, word_counts, written
from postlytics.operators.common import bounded_broadcast
from postlytics.sources.tables import read_table

#: Bits of the hash that one histogram looks at, and how often a boundary bucket can be refined.
LEVEL_BITS, LEVELS = 12, 5


def sized_documents(docs: DataFrame) -> DataFrame:
    """``_row, doc_id, source, size, ticket`` of every row: its number of words and its place in the draw.

    The ticket has 60 bits: 36 from a hash of ``doc_id`` and 24 from one of the
    row's position, which parts rows that share an id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array(word_counts(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), sizes, batch.column("_row")],
                ["doc_id", "source", "size", "_row"],
            )

    rows = with_row(docs).select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("text").cast("string"),
        "_row",
    ).mapInArrow(run, "doc_id long, source string, size long, _row long")
    drawn = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.lit("draw"), "doc_id"), 28), 24)
    parted = F.shiftrightunsigned(F.xxhash64(F.lit("row"), "_row"), 40)
    return rows.select("_row", "doc_id", "source", "size", drawn.bitwiseOR(parted).alias("ticket"))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """``source, source_size, target``: how many words each source gives to the mix.

    The sources, by code point and null last, take the weights in turn. They share
    ``budget`` times all words by weight; a target stops at ``most`` times the
    source's size and its excess is shared by the others. Ordered by the level at
    which they stop, the sources that do are a prefix, so one running sum finds
    the final share. The windows run over one row for each source.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", "nth").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return (
        totals.withColumn("nth", nth)
        .withColumn("weight", F.get(table, F.col("nth") % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("open", F.lit(float(budget)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_level), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0)))
        .withColumn("share", F.when(F.col("level") * F.col("open_weight") >= F.col("open"), F.col("open") / F.col("open_weight")))
        .withColumn("share", F.max("share").over(everything))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("share") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def mix(docs: DataFrame, weights: Sequence[float], budget: float = 1.5, most: int = 2) -> DataFrame:
    """How often each document enters the mix: ``_row, doc_id, source, size, source_size, target, copies``.

    A source gives whole rounds of all its documents as long as they fit its
    target; the rest is drawn by hash: documents below a threshold are taken once
    more. A histogram of words by source and hash bucket shows in which bucket the
    budget ends, and only that bucket is refined, until it holds one document,
    which is taken if that brings the source nearer to its target. Thresholds are
    nested: a larger budget keeps what a smaller one took.

    Null texts and texts without words have size 0; a null source is a source of
    its own. Runs over the same files agree. An empty table gives an empty result;
    other columns are ignored.
    """
    sizes = written(sized_documents(docs), "document-sizes")
    targets = written(source_targets(sizes, weights, budget, most), "source-targets")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ends = targets.select(
        "source",
        F.lit(0).cast("long").alias("prefix"),
        (F.col("target") - rounds * F.col("source_size")).alias("left"),
        F.lit(None).cast("long").alias("held"),
        F.lit(None).cast("long").alias("rows"),
    )
    for level in range(1, LEVELS + 1):
        rest = LEVEL_BITS * (LEVELS - level)
        end = bounded_broadcast(ends.withColumnRenamed("source", "of"))
        at_end = F.shiftright("ticket", rest + LEVEL_BITS) == F.col("prefix")
        histogram = (
            sizes.join(end, _same(F.col("source"), F.col("of")) & at_end)
            .groupBy("source", "left", F.shiftright("ticket", rest).alias("bucket"))
            .agg(F.sum("size").alias("held"), F.count(F.when(F.col("size") > 0, 1)).alias("rows"))
        )
        upto = Window.partitionBy("source").orderBy("bucket")
        crossed = (
            histogram.withColumn("upto", F.sum("held").over(upto))
            .where("upto > left")
            .withColumn("first", F.row_number().over(upto))
            .where("first = 1")
        )
        ends = written(
            crossed.select("source", F.col("bucket").alias("prefix"), (F.col("left") - F.col("upto") + F.col("held")).alias("left"), "held", "rows"),
            "mix-thresholds",
        )
        if ends.where("rows > 1").isEmpty():
            break
    # The last bucket itself is taken if less of it lies beyond the budget than within.
    limit = F.shiftleft(F.col("prefix") + F.when(F.col("left") * 2 > F.col("held"), 1).otherwise(0), rest)
    limits = bounded_broadcast(
        targets.join(ends.select(F.col("source").alias("of"), limit.alias("limit")), _same(F.col("source"), F.col("of")), "left").select(
            F.col("source").alias("of"), "source_size", "target", rounds.cast("int").alias("rounds"), F.coalesce("limit", F.lit(0)).alias("limit")
        )
    )
    return sizes.join(limits, _same(F.col("source"), F.col("of"))).select(
        "_row",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.least(F.col("rounds") + (F.col("ticket") < F.col("limit")).cast("int"), F.lit(most)).alias("copies"),
    )


def mixed(docs: DataFrame, weights: Sequence[float], budget: float = 1.5, most: int = 2) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix` takes it."""
    docs = numbered(docs)
    times, copy = free_name(docs, "times"), free_name(docs, "copy")
    copies = mix(docs, weights, budget, most).where("copies <> 1").select("_row", F.col("copies").alias(times))
    repeated = docs.join(bounded_broadcast(copies), "_row", "left").withColumn(
        copy, F.explode(F.array_repeat(F.lit(0), F.coalesce(times, F.lit(1))))
    )
    return unnumbered(repeated.drop(times, copy))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The share of every document in a mix of one and a half times all words, sources weighing 5, 2, 1 in turn.

    Returns ``doc_id, size, source_size, target, taken``; ``taken`` counts the
    words the mix takes from the document, repeats included.
    """
    return mix(read_table(spark, sf_dir, "documents"), [5, 2, 1]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
