"""Exact deduplication: counting quotient filters find repeated fingerprints, whole texts decide."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.batches import numbered, whole_runs, with_row, without_rows, written
from postlytics.operators.common import bounded_broadcast
from postlytics.sources.tables import read_table

#: Bytes left out when texts are compared.
WHITE = b" \t\n\x0b\x0c\r"
#: High bits of a fingerprint that name its slot; the rest is the remainder.
QUOTIENT_BITS = 16


def text_digests(docs: DataFrame) -> DataFrame:
    """``_row, doc_id, n_points, sha`` of every row: code points of the text, SHA-256 of its normalised UTF-8."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            shas = [hashlib.sha256(t.as_py().translate(None, WHITE)).digest() for t in texts.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pc.utf8_length(texts).cast(pa.int64()), pa.array(shas, pa.binary())],
                ["_row", "doc_id", "n_points", "sha"],
            )

    return (
        with_row(docs)
        .select("_row", F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(run, "_row long, doc_id long, n_points long, sha binary")
    )


def _count_sorted(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with the sum of their counts."""
    if not len(prints):
        return prints, counts
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    firsts = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
    return prints[firsts], np.add.reduceat(counts, firsts)


def quotient_filters(digests: DataFrame) -> DataFrame:
    """One counting quotient filter for each partition, as a row for each occupied slot.

    A row holds the slot's ``quotient``, its sorted ``remainders`` (unsigned 64
    bits each, the quotient's bits cleared) and their ``counts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            heads = b"".join(s.as_py()[:8] for s in batch.column("sha"))
            new = np.frombuffer(heads, ">u8").astype(np.uint64)
            prints, counts = _count_sorted(np.r_[prints, new], np.r_[counts, np.ones(len(new), np.int64)])
        shift = np.uint64(64 - QUOTIENT_BITS)
        quotients, rest = (prints >> shift).astype(np.int32), prints & ((np.uint64(1) << shift) - np.uint64(1))
        firsts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(prints) else []
        ends = [*firsts[1:], len(prints)] if len(prints) else []
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(quotients[firsts] if len(prints) else [], pa.int32()),
                pa.array([rest[a:b].tobytes() for a, b in zip(firsts, ends)], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(firsts, ends)], pa.binary()),
            ],
            ["quotient", "remainders", "counts"],
        )

    return digests.select("sha").mapInArrow(run, "quotient int, remainders binary, counts binary")


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """Fingerprints (``print``, signed long) with a count above one after all filters are merged.

    Rows of one slot meet in one task and their sorted remainders are merged, which
    loses nothing; a slot holds one entry for each partition and distinct text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["quotient"]):
            rest = np.frombuffer(b"".join(table["remainders"].to_pylist()), np.uint64)
            counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)
            sizes = pc.binary_length(table["remainders"]).to_numpy() // 8
            high = np.repeat(table["quotient"].to_numpy().astype(np.uint64), sizes) << np.uint64(64 - QUOTIENT_BITS)
            prints, counts = _count_sorted(high | rest, counts)
            yield pa.RecordBatch.from_arrays([pa.array(prints[counts > 1].view(np.int64))], ["print"])

    return filters.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(run, "print long")


def fingerprint_of(sha: F.Column) -> F.Column:
    """The first 64 bits of a binary digest as a signed long."""
    high = F.conv(F.hex(F.substring(sha, 1, 4)), 16, 10).cast("long")
    low = F.conv(F.hex(F.substring(sha, 5, 4)), 16, 10).cast("long")
    return F.shiftleft(high, 32).bitwiseOR(low)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: ``_row, doc_id, keep_id, group_size, kept, sha``, one row per document.

    Texts are equal when identical without ASCII white space; null counts as
    empty. The row with the most code points stays, then the smallest
    ``doc_id`` (null last), then the first in the files. Other columns are
    ignored, and an empty table gives an empty result.

    Each partition builds a counting quotient filter; merged, they tell which
    fingerprints occur more than once. Only texts with such a fingerprint are
    moved, to be compared byte by byte: copies within a task collapse before the
    shuffle, so a text that fills much of the table costs a row for each task.
    """
    digests = written(text_digests(docs), "text-digests")
    repeated = written(repeated_fingerprints(quotient_filters(digests)), "repeated-fingerprints")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().translate(None, WHITE) for t in batch.column("text").fill_null(b"")]
            heads = b"".join(hashlib.sha256(t).digest()[:8] for t in texts)
            prints = np.frombuffer(heads, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(texts, pa.binary())], ["print", "body"])

    bodies = docs.select(F.col("text").cast("binary")).mapInArrow(run, "print long, body binary")
    equal = (
        bodies.join(bounded_broadcast(repeated), "print", "left_semi")
        .groupBy("print", "body")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("body", 256)).alias("sha"), "group_size")
    )
    order = F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id", "_row")
    keepers = (
        digests.join(bounded_broadcast(repeated), fingerprint_of(F.col("sha")) == repeated["print"], "left_semi")
        .groupBy("sha")
        .agg(F.min(order).alias("best"))
    )
    groups = equal.join(keepers, "sha").select("sha", "group_size", "best.doc_id", "best._row").toDF(
        "sha", "group_size", "best_id", "best_row"
    )
    alone = F.col("group_size").isNull()
    return digests.join(groups, "sha", "left").select(
        "_row",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.coalesce(F.col("_row") == F.col("best_row"), F.lit(False))).alias("kept"),
        "sha",
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps."""
    docs = numbered(docs)
    return without_rows(docs, exact_duplicates(docs).where("NOT kept"))


def exact_document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents, one row per document.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` (lowercase hex of the normalised text).
    """
    found = exact_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256"))
