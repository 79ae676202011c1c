"""SimHash fingerprints and their near-duplicate classes through a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.batches import LOWER, numbered, run_starts, whole_runs, with_row, without_rows, written
from postlytics.llm.components import connected_components, join_up
from postlytics.sources.tables import read_table

#: Children of an index node.
FANOUT = 8
#: Fingerprints compared in one piece; a larger bucket is split into pairs of parts.
BUCKET_ROWS = 8192


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of ``text`` (UTF-8).

    A-Z is lower-cased; words are runs of bytes other than space and 0x09-0x0D;
    shingles are joined by one space and count as often as they occur. A text
    with fewer words is one shingle, a text without words has fingerprint 0. A
    bit is set if it is set in more than half of the XXH64 hashes.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    ends = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``_row, doc_id, print`` (the fingerprint as a signed long) of every row of ``docs``; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null(b"")
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            columns = [*batch.columns[:2], pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["_row", "doc_id", "print"])

    return (
        with_row(docs)
        .select("_row", F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .mapInArrow(run, "_row long, doc_id long, print long")
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_classes(codes: np.ndarray, bucket: np.ndarray, distance: int) -> np.ndarray:
    """First row of each row's class, linking rows of one bucket that differ in ``distance`` bits or fewer.

    ``bucket`` is sorted, and ``codes`` are in Gray order within it, so that
    neighbours share most bits. Every ``FANOUT`` neighbours form a node that
    holds the bits they all share as a mask and a pattern; nodes form larger
    nodes up to one for each bucket. Pairs of nodes are followed downwards, and
    a pair whose shared bits already differ too often is dropped with all that
    is below it.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), None, bucket)]
    while True:
        pattern, mask, _, own = levels[-1]
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        if len(starts) == len(own) and len(levels) > 1:
            break
        sizes = np.diff(np.r_[starts, len(own)])
        place = np.arange(len(own)) - np.repeat(starts, sizes)
        firsts = np.flatnonzero(place % FANOUT == 0)
        differs = np.bitwise_or.reduceat(pattern, firsts) ^ np.bitwise_and.reduceat(pattern, firsts)
        shared = np.bitwise_and.reduceat(mask, firsts) & ~differs
        levels.append((pattern[firsts] & shared, shared, np.r_[firsts, len(own)], own[firsts]))

    label = np.arange(len(codes))
    roots = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > 20_000:
            todo += [(level, a[i : i + 20_000], b[i : i + 20_000]) for i in range(0, len(a), 20_000)]
            continue
        pattern, mask, _, _ = levels[level - 1]
        children = levels[level][2]
        i = children[a][:, None, None] + np.arange(FANOUT)[None, :, None]
        j = children[b][:, None, None] + np.arange(FANOUT)[None, None, :]
        real = (i < children[a + 1][:, None, None]) & (j < children[b + 1][:, None, None]) & ((i < j) | ((i == j) & (level > 1)))
        i, j = np.broadcast_to(i, real.shape)[real], np.broadcast_to(j, real.shape)[real]
        near = np.bitwise_count((pattern[i] ^ pattern[j]) & mask[i] & mask[j]) <= distance
        if level == 1:
            join_up(label, i[near], j[near])
        elif near.any():
            todo.append((level - 1, i[near], j[near]))
    return label


def _blocks(distance: int) -> list[int]:
    """Widths of ``distance + 2`` bit blocks: codes within ``distance`` bits agree on two of them at least."""
    n = distance + 2
    return [64 // n + (i < 64 % n) for i in range(n)]


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` that join every pair of codes within ``distance`` bits, directly or through other links.

    ``prints`` has one column, ``print``, of distinct codes. The upper
    nodes of the index are the values of two of ``distance + 2`` bit blocks:
    codes that are close enough share at least one such node, so each code goes
    to one node for each choice of blocks and is compared only there. A node
    with more than ``BUCKET_ROWS`` codes is split into parts, and each pair of
    parts is compared on its own, so that no task needs all of it.
    """
    widths = _blocks(distance)
    offsets = [sum(widths[:i]) for i in range(len(widths))]
    keys = []
    for n, (i, j) in enumerate(combinations(range(len(widths)), 2)):
        bits = [
            F.shiftrightunsigned("print", offsets[k]).bitwiseAND(F.lit((1 << widths[k]) - 1)) for k in (i, j)
        ]
        keys.append(F.shiftleft(F.lit(n).cast("long"), 56).bitwiseOR(F.shiftleft(bits[0], 26)).bitwiseOR(bits[1]))
    parts = F.ceil(F.col("n") / (BUCKET_ROWS // 2)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    routed = (
        prints.select("print", F.explode(F.array(*keys)).alias("bucket"))
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
        .where("n > 1")
        .withColumn("parts", F.when(F.col("n") <= BUCKET_ROWS, 1).otherwise(parts))
        .withColumn("own", own)
        .select(
            "print",
            "bucket",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda other: F.greatest(other, F.col("own")) * F.col("parts") + F.least(other, F.col("own")),
                )
            ).alias("part"),
        )
    )
    routed = routed.repartition("bucket", "part").sortWithinPartitions("bucket", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["bucket", "part"]):
            starts = run_starts(table, ["bucket", "part"])
            bucket = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, table.num_rows]))
            codes = table["print"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(codes), bucket))
            codes = codes[order]
            first = codes[close_classes(codes, bucket, distance)]
            linked = first != codes
            ends = [pa.array(x[linked].view(np.int64)) for x in (codes, first)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return routed.select("bucket", "part", "print").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``_row, doc_id, print, component_id, kept`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` reachable, and its first
    row is the one ``kept``. Null and empty
    texts have fingerprint 0 and are linked like others. Rows with the same
    ``doc_id`` all stay; a null ``doc_id`` names a component only if all of it
    has none. An empty table gives an empty result; other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row"))
    nodes = prints.groupBy("print").agg(best.alias("best"))
    classes = connected_components(near_links(nodes.select("print"), distance))
    member = nodes.join(classes, nodes["print"] == classes["node"], "left").select(
        "print", "best", F.coalesce("component", "print").alias("class")
    )
    first = member.groupBy("class").agg(F.min("best").alias("first"))
    return prints.join(member.join(first, "class").select("print", "first"), "print").select(
        "_row",
        "doc_id",
        "print",
        F.col("first.doc_id").alias("component_id"),
        (F.col("_row") == F.col("first._row")).alias("kept"),
    )


def without_near_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps."""
    docs = numbered(docs)
    return without_rows(docs, near_duplicates(docs, shingle_words, distance).where("NOT kept"))


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents by 4-word SimHash within 4 bits.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``.
    """
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
