"""Small helpers shared by the operators: size-checked broadcast and ranking."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.session import new_run_dir

# Largest lookup table (rows) we ship to every executor; above it, joins shuffle.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check scans at most ``max_rows + 1`` rows, so it stays cheap for a large
    input; beyond the bound Spark plans a shuffle (sort-merge) join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def once(udf: Callable[..., Column]) -> Callable[..., Column]:
    """``udf`` for results that are exploded: Spark calls it a single time for each row.

    An explode first leaves out rows with empty arrays. Spark moves that filter below the
    function's column, and calls the function again for it, unless it may give other results then.
    """
    return udf.asNondeterministic()


def checkpoint_in_place(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that later plans know how its rows are spread and sorted.

    Spark forgets both for a plan that it adapts while it runs, and then shuffles and
    sorts again for every window or grouping. For tables that many steps read by the same key.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh table in the shared folder and read back, for results that many steps read."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``max(k, 0)`` rows by ``order`` with a 0-based ``rank``.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition
    keeps its best k rows and only those reach the final merge, so there is no
    global sort. The rank window then runs over at most k rows.
    """
    k = max(int(k), 0)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def ranked_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 0-based ``rank`` in ``order``.

    For already aggregated rows with a small, bounded count (one per topic,
    per hour): the ranking window runs in one task.
    """
    return df.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def ranked_top_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``max(k, 0)`` rows of every group with a 0-based ``rank``.

    ``row_number() <= k`` lets Spark insert a map-side ``WindowGroupLimit`` that
    keeps only k rows per group and partition before the shuffle, so a hot
    group never moves more than k rows per map task.
    """
    k = max(int(k), 0)
    w = Window.partitionBy(*group).orderBy(*order)
    # The filter must be on the row number itself for Spark to plan the group limit.
    return (
        df.withColumn("_row", F.row_number().over(w))
        .where(F.col("_row") <= k)
        .withColumn(rank_col, (F.col("_row") - 1).cast("int"))
        .drop("_row")
    )


def share(n: Column | str, total: Column | str) -> Column:
    """``n / total`` as a double, null when the total is 0."""
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(n.cast("double"), total.cast("double"))


def global_row_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """Add a 0-based position in the total order ``order`` without a single-task sort.

    The rows are range-partitioned and sorted within partitions; a row's index
    is its place inside its partition plus the number of rows in all earlier
    partitions. Only one count per partition (bounded by the partition count)
    is combined, through a broadcast of that tiny table.

    The range bounds are drawn from a sample, so the partitioned rows are written
    once and both the places and the counts are read from that copy.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    )
    path = new_run_dir(df.sparkSession, "row-index")
    local.write.parquet(path)
    local = df.sparkSession.read.schema(local.schema).parquet(path)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
