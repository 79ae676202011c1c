"""Near-duplicate embeddings through an index of pivot permutations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.batches import run_starts, whole_runs, written
from postlytics.llm.components import connected_components, join_up
from postlytics.sources.tables import read_table

#: Nearest pivots that describe a vector, and how many of them two near vectors share at least.
NEAREST, SHARED = 8, 3
#: Largest cosine between two pivots.
APART = 0.7
#: Vectors compared in one piece; a longer pivot list is split into pairs of parts.
LIST_ROWS = 4096


def unit_vectors(rows: DataFrame, vector: str, id_: str) -> DataFrame:
    """``id, unit`` of each usable vector: doubles of length one, as bytes.

    Null, empty and zero vectors, and those with a null or non-finite component,
    are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, units = [], []
            for i, v in zip(batch.column("id").to_pylist(), batch.column("v")):
                x = np.asarray(v.values.to_numpy(zero_copy_only=False), np.float64)
                top = np.abs(x).max(initial=0.0)  # scaled first, so that squares neither vanish nor overflow
                if np.isfinite(top) and top > 0:
                    x = x / top
                    ids.append(i)
                    units.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], ["id", "unit"])

    usable = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    return (
        rows.where(usable)
        .select(F.col(id_).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        .mapInArrow(run, "id long, unit binary")
    )


def choose_pivots(units: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` vectors drawn by hash, the reference points of the index.

    One that lies near another is left out: many pivots within a dense cluster would
    order each of its members differently, and near vectors would share none.
    """
    drawn = units.orderBy(F.xxhash64("unit"), "unit").limit(count).toArrow()["unit"].to_pylist()
    points = np.array([np.frombuffer(u) for u in drawn])
    kept: list[int] = []
    for i, point in enumerate(points):
        if not kept or (points[kept] @ point).max() < APART:
            kept.append(i)
    return points[kept]


def pivot_lists(units: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The inverted lists: a row ``pivot, near, node, weight, unit`` for each of a vector's nearest pivots.

    ``near`` holds all of them, sorted by number.
    """
    sent = units.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = sent.value
        k = min(NEAREST, len(points))
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                x = np.frombuffer(b"".join(batch.column("unit").to_pylist())).reshape(batch.num_rows, -1)
                near = np.sort(np.argpartition(-(x @ points.T), k - 1, axis=1)[:, :k], axis=1).astype(np.int32)
                rows = np.repeat(np.arange(batch.num_rows), k)
                packed = pa.array([n.tobytes() for n in near], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near.ravel()), packed.take(rows), *[c.take(pa.array(rows)) for c in batch.columns]],
                    ["pivot", "near", *batch.schema.names],
                )

    return units.select("node", "weight", "unit").mapInArrow(
        run, "pivot int, near binary, node long, weight long, unit binary"
    )


def compare_lists(lists: DataFrame, cosine: float) -> DataFrame:
    """Verified pairs, summed up: ``node, other, links`` for each vector of each list with a near one.

    ``links`` counts the rows behind the near vectors met in this list, and ``other``
    is the first vector of its class there. Two vectors are compared if they share
    ``SHARED`` pivots, in the list of the smallest of them, so each pair counts once.
    A list with more than ``LIST_ROWS`` vectors is split into parts, and each pair of
    parts is compared on its own.
    """
    sizes = lists.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / (LIST_ROWS // 2)).cast("int").alias("parts"))
    parts = F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.greatest(other, F.col("own")) * F.col("parts") + F.least(other, F.col("own")),
    )
    routed = (
        lists.join(F.broadcast(sizes.select("pivot", parts.alias("parts"))), "pivot")
        .withColumn("own", own)
        .withColumn("part", F.explode(pieces))
        .select("pivot", "part", "own", "parts", "near", "node", "weight", "unit")
        .repartition("pivot", "part")
        .sortWithinPartitions("pivot", "part")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["pivot", "part"], 1000):
            starts = run_starts(table, ["pivot", "part"])
            for a, b in zip(starts, [*starts[1:], table.num_rows]):
                piece = table.slice(a, b - a)
                own = piece["own"].to_numpy()
                part, parts, pivot = piece["part"][0].as_py(), piece["parts"][0].as_py(), piece["pivot"][0].as_py()
                node, weight = piece["node"].to_numpy(), piece["weight"].to_numpy()
                x = np.frombuffer(b"".join(piece["unit"].to_pylist())).reshape(len(node), -1)
                near = np.frombuffer(b"".join(piece["near"].to_pylist()), np.int32).reshape(len(node), -1)
                known, column = np.unique(near, return_inverse=True)
                has = np.zeros((len(node), len(known)), np.float32)
                np.put_along_axis(has, column.reshape(near.shape), 1, axis=1)
                before = has[:, known < pivot]
                links, label = np.zeros(len(node), np.int64), np.arange(len(node))
                for i in range(0, len(node), 512):
                    rows = slice(i, i + 512)
                    # Pairs of one part belong to the piece of that part alone.
                    fits = (own[rows, None] != own) | (part // parts == part % parts)
                    fits &= has[rows] @ has.T >= min(SHARED, near.shape[1])
                    fits &= before[rows] @ before.T == 0
                    p, q = np.nonzero(fits)
                    p += i
                    p, q = p[p < q], q[p < q]
                    for c in range(0, len(p), 1 << 17):
                        s, t = p[c : c + (1 << 17)], q[c : c + (1 << 17)]
                        close = np.einsum("ij,ij->i", x[s], x[t]) >= cosine
                        s, t = s[close], t[close]
                        np.add.at(links, s, weight[t])
                        np.add.at(links, t, weight[s])
                        join_up(label, s, t)
                met = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[met]), pa.array(node[label[met]]), pa.array(links[met])], ["node", "other", "links"]
                )

    return routed.mapInArrow(run, "node long, other long, links long")


def near_vectors(rows: DataFrame, vector: str, id_: str, cosine: float = 0.95) -> DataFrame:
    """``id, n_links, component_id`` for every row: directly linked vectors and the smallest id reachable.

    Vectors are linked at a cosine of ``cosine`` or more. Null and zero vectors and
    those with null or non-finite components have no links. Equal vectors are
    compared once and counted as often as they occur. Vectors must have one length.
    Rows that share an id are vectors of their own; a null id never names a
    component that has another. An empty table gives an empty result.

    The number of pivots grows with the square root of the number of vectors, so
    that lists grow no faster; it is all that is sent to every task.
    """
    units = written(unit_vectors(rows, vector, id_), "unit-vectors")
    distinct = units.groupBy("unit").agg(F.count(F.lit(1)).alias("weight"), F.min("id").alias("smallest"))
    distinct = written(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    pivots = choose_pivots(distinct, int(2 * distinct.count() ** 0.5) + NEAREST)
    if len(pivots):
        found = written(compare_lists(pivot_lists(distinct, pivots), cosine), "vector-links")
    else:
        found = rows.sparkSession.createDataFrame([], "node long, other long, links long")
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    member = (
        distinct.join(links, "node", "left")
        .join(classes, "node", "left")
        .select(
            "unit",
            "smallest",
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("class"),
        )
    )
    named = member.groupBy("class").agg(F.min("smallest").alias("component_id"))
    linked = units.join(member.join(named, "class").select("unit", "n_links", "component_id"), "unit").select(
        "id", "n_links", "component_id"
    )
    unusable = rows.where(
        F.col(vector).isNull()
        | F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        | F.forall(vector, lambda x: x == 0)
    ).select(F.col(id_).cast("long").alias("id"), F.lit(0).cast("long"), F.col(id_).cast("long"))
    return linked.union(unusable)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings, whatever their labels, at a cosine of 0.95 or more.

    Returns ``vec_id, n_links, component_id, kept``; the smallest id of a class is kept.
    """
    found = near_vectors(read_table(spark, sf_dir, "embeddings"), "embedding", "vec_id")
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
