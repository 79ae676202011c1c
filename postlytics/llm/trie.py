"""Prefix trie of conversations, from bitmaps that say which conversations have a turn at a place.

Conversations are cut into pieces of at most ``PIECE`` turns, and pieces that share a
task are walked together: the conversations below a node and those with a certain
next turn are bitsets, whose intersection is the child. A node is known across tasks
by the exclusive or of its turns' fingerprints, which cover their places.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.batches import run_starts, slices, written

#: Turns in a piece, and turns and pieces together that are walked at once.
PIECE, SHARD = 256, 16_384

NODE = "node binary, parent binary, depth long, n_convs long, conv_id long, points long, leaves long, saved long, ends array<long>"


def placed_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, a, b, points``: place of each turn from 0, two fingerprints that cover it, code points.

    Sorted ranges are numbered on their own and shifted by what precedes them, so a
    conversation may span many tasks. Texts stay where they are; only fingerprints move.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    prints = [F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b")]
    rows = turns.select(F.col("conv_id").cast("long"), "turn", *prints, F.length(text).alias("points"))
    order = ["conv_id", "turn", "a", "b", "scan"]
    ranges = rows.withColumn("scan", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    at = [F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")]
    rows = written(ranges.select("conv_id", "a", "b", "points", *at), "ordered-turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    place = (F.col("at") + F.col("shift")).alias("place")
    rows = rows.join(parts, ["conv_id", "part"]).select("conv_id", place, "a", "b", "points")
    return rows.withColumns({c: F.xxhash64("place", c) for c in ("a", "b")})


def conversation_pieces(turns: DataFrame, conversations: DataFrame | None, size: int) -> DataFrame:
    """``part, conv_id, piece, a, b, turns``: the ``size`` turns of each piece, and the fingerprints of all turns before it.

    A piece that is full is followed by another one, if only an empty one, so a
    conversation ends in its last piece. Rows of a ``part`` are in order of piece and conversation.
    """
    piece = F.floor(F.col("place") / size).alias("piece")
    pieces = (
        placed_turns(turns)
        .groupBy("conv_id", piece)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "a", "b", "points"))).alias("turns"),
            F.bit_xor("a").alias("own_a"),
            F.bit_xor("b").alias("own_b"),
        )
    )
    pieces = written(pieces, "conversation-pieces")
    ids = pieces.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")))
    nothing = F.lit(0).cast("long")
    starts = ids.distinct().select("conv_id", nothing.alias("piece"), nothing.alias("a"), nothing.alias("b"))
    so_far = Window.partitionBy("conv_id").orderBy("piece")
    full = pieces.where(F.size("turns") == size).select(
        "conv_id", F.col("piece") + 1, F.bit_xor("own_a").over(so_far), F.bit_xor("own_b").over(so_far)
    )
    joined = starts.union(full).join(pieces.drop("own_a", "own_b"), ["conv_id", "piece"], "left")
    joined = joined.repartitionByRange("piece", "conv_id").sortWithinPartitions("piece", "conv_id")
    return written(joined.select(F.spark_partition_id().alias("part"), "*"), "ordered-pieces")


def _keys(a: pa.Array, b: pa.Array) -> list[int]:
    """Two columns of 64 bits as one number each."""
    a, b = (x.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64).tolist() for x in (a, b))
    return [x << 64 | y for x, y in zip(a, b)]


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def walk(shard: pa.Table, size: int) -> pa.RecordBatch:
    """The nodes that pieces of ``size`` turns pass or end at, with this shard's part of their figures."""
    ids, pieces = shard["conv_id"].to_pylist(), shard["piece"].to_pylist()
    leaves, saved = shard["leaves"].to_pylist(), shard["saved"].to_pylist()
    starts = _keys(shard["a"].combine_chunks(), shard["b"].combine_chunks())
    lists = shard["turns"].combine_chunks()
    flat, bounds = lists.flatten(), np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())].tolist()
    turns, points = _keys(flat.field("a"), flat.field("b")), flat.field("points").to_pylist()

    postings: dict[int, int] = defaultdict(int)  # turn at a place -> conversations
    ended: dict[int, int] = defaultdict(int)  # depth -> conversations whose piece has no further turn
    roots: dict[tuple[int, int], int] = defaultdict(int)
    for i, (start, piece) in enumerate(zip(starts, pieces)):
        bit = 1 << i
        for turn in turns[bounds[i] : bounds[i + 1]]:
            postings[turn] |= bit
        ended[piece * size + bounds[i + 1] - bounds[i]] |= bit
        roots[piece * size, start] |= bit

    nodes, up = [], []
    stack = [(key, None, depth, depth, None, members) for (depth, key), members in roots.items()]
    while stack:
        key, above, top, depth, length, members = stack.pop()
        here, done = len(nodes), members & ended[depth]
        last = list(_members(done))
        first = ids[(members & -members).bit_length() - 1]
        parent = None if above is None else nodes[above][0]
        sums = [sum(leaves[i] for i in last), sum(saved[i] for i in last)]
        ends = [ids[i] for i in last] if done and depth < top + size else None
        nodes.append([key.to_bytes(16), parent, depth, members.bit_count(), first, length, *sums, ends])
        up.append(above)
        rest = members ^ done
        while rest:
            at = bounds[(rest & -rest).bit_length() - 1] + depth - top
            child = members & postings[turns[at]]
            stack.append((key ^ turns[at], here, top, depth + 1, points[at], child))
            rest ^= child
    for node, above in zip(reversed(nodes), reversed(up)):
        if above is not None:
            nodes[above][6] += node[6]
            nodes[above][7] += node[7]
        elif node[2]:  # the start of a later piece: the piece before counts this node
            node[3:8] = 0, None, None, 0, 0
    names = [part.split()[0] for part in NODE.split(", ")]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*nodes), kinds)], names)


def walked(pieces: DataFrame, size: int, shard: int) -> DataFrame:
    """:func:`walk` over all ``pieces``, ``shard`` turns and pieces at a time; no shard spans two of their parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            bounds = [*run_starts(table, ["part"]).tolist(), table.num_rows]
            for a, b in zip(bounds, bounds[1:]):
                part = table.slice(a, b - a)
                sizes = part["turns"].combine_chunks().value_lengths().fill_null(0).to_numpy() + 1
                for c, d in slices(np.r_[0, np.cumsum(sizes)], shard):
                    yield walk(part.slice(c, d - c), size)

    return pieces.mapInArrow(run, NODE)


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, size: int = PIECE, shard: int = SHARD
) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations: its nodes, and the conversations that end at them.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may add ``conv_id`` of
    conversations without turns. Two turns are equal if role and text are, and null counts
    as empty. Turns are read in order of ``turn``, null first, those with the same number
    in a fixed order; repeated rows are turns of their own. Other columns are ignored,
    and empty tables give empty results.

    Nodes: ``node`` and ``parent``, their keys; ``depth``; ``n_convs`` conversations start
    with the node's turns, ``conv_id`` is the smallest; ``n_children``; ``n_leaves`` below or at
    the node; ``saved`` code points if every turn below or at it were stored once. Ends:
    ``node, ends``, the ids in ascending order, cut into ranges that do not overlap.

    Sums over whole subtrees take no climbing. Each node belongs to its smallest
    conversation, which therefore owns one stretch at the end of its own path. A second
    walk adds up what the conversations below each node own; what the node's own
    conversation owns above it is taken off again.
    """
    pieces = conversation_pieces(turns, conversations, size)
    none = F.lit(0).cast("long")
    seen = written(walked(pieces.withColumns({"leaves": none, "saved": none}), size, shard), "trie-parts")
    nodes = seen.groupBy("node").agg(
        F.max("parent").alias("parent"),
        F.max("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.coalesce(F.max("points"), F.lit(0)).alias("points"),
    )
    nodes = written(nodes, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    cost = (F.col("n_convs") - 1) * F.col("points")
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn("cost", cost)
    nodes = written(nodes, "trie-nodes-with-children")
    owned = nodes.groupBy("conv_id").agg(F.max((F.col("n_children") == 0).cast("long")).alias("leaves"), F.sum("cost").alias("saved"))
    sums = (
        walked(pieces.join(owned, "conv_id", "left").fillna(0, ["leaves", "saved"]).withColumn("part", F.lit(0)), size, shard)
        .groupBy("node")
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("below"))
    )
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    shared = nodes.where("n_convs > 1").select("node", F.coalesce(F.sum("cost").over(above), F.lit(0)).alias("above"))
    saved = F.coalesce(F.col("below") - F.col("above"), F.lit(0)).alias("saved")  # a node of one conversation saves nothing
    nodes = nodes.join(sums, "node").join(shared, "node", "left")
    nodes = nodes.select("node", "parent", "depth", "n_convs", "conv_id", "n_children", "n_leaves", saved)
    return nodes, seen.where("ends IS NOT NULL").select("node", "ends")


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, sha``: SHA-256 of the ids that end at each node, as decimals in ascending order with commas between.

    Ranges of one node meet in one task, which a running digest asks for, and are read as a stream.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                text = ",".join(map(str, ids)).encode()
                if key == node:
                    digest.update(b"," + text)
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "sha"])
            done = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "sha"])

    first = ends.withColumn("first", F.get("ends", F.lit(0)))
    return first.repartition("node").sortWithinPartitions("node", "first").select("node", "ends").mapInArrow(run, "node binary, sha string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, size: int = PIECE, shard: int = SHARD) -> DataFrame:
    """One row for each node of :func:`conversation_trie`, named by its smallest conversation and its depth.

    Returns ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256``, the last one as in :func:`end_digests`.
    """
    nodes, ends = conversation_trie(turns, conversations, size, shard)
    nodes = written(nodes, "trie-report")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return nodes.join(parents, "parent", "left").join(end_digests(ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("sha", F.lit(nothing)).alias("ends_sha256"),
    )
