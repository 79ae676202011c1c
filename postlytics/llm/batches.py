"""Arrow helpers shared by the corpus operators: text buffers, word counts and whole runs of sorted keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators.common import bounded_broadcast
from postlytics.session import new_run_dir

#: Bytes that separate words: space and 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: ``bytes.translate`` table that lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def written(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where several later steps read the same small result of a pass over
    the texts: it cuts the lineage and survives lost executors.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


#: Marks the column that :func:`numbered` adds, and the name that a column of the table's own gives way to.
NUMBERED, OWN_ROW = {"row_number": True}, "_row of the table"


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number that tells its rows apart; documents that :func:`numbered` wrote keep theirs.

    Numbers given here hold for one scan only: the next one may split the files
    otherwise, as that depends on the cores registered when it starts. A column
    ``_row`` of the table's own is replaced.
    """
    if any(f.name == "_row" and f.metadata == NUMBERED for f in docs.schema.fields):
        return docs
    return docs.withColumn("_row", F.monotonically_increasing_id())


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, written to the shared folder, so that every scan reads the same numbers.

    A column ``_row`` of the table's own is set aside; :func:`unnumbered` puts it back.
    """
    number = F.monotonically_increasing_id().alias("_row", metadata=NUMBERED)
    return written(docs.withColumnRenamed("_row", OWN_ROW).select("*", number), "numbered-documents")


def unnumbered(docs: DataFrame) -> DataFrame:
    """Undo :func:`numbered`: the columns of the table as they were."""
    return docs.drop("_row").withColumnRenamed(OWN_ROW, "_row")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, as :func:`numbered` returns them, without the rows whose ``_row`` is in ``dropped``."""
    rows = written(dropped.select("_row"), "dropped-rows")
    return unnumbered(docs.join(bounded_broadcast(rows), "_row", "left_anti"))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``n + 1`` offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return text[ends[0] : ends[-1]], ends - ends[0]


def slices(ends: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer row gets a range of its own."""
    at, n = 0, len(ends) - 1
    while at < n:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
        yield at, stop
        at = stop


def word_starts(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions at which a word begins; a row's end also ends its last word."""
    if not len(text):
        return np.empty(0, np.int64)
    space = SPACE[text]
    before = np.empty(len(text), bool)
    before[0] = True
    before[1:] = space[:-1]
    firsts = ends[:-1]
    before[firsts[firsts < len(text)]] = True
    return np.flatnonzero(before & ~space)


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of maximal runs of non-space characters in each row."""
    text, ends = utf8(column)
    counts = np.zeros(len(column), np.int64)
    for a, b in slices(ends):
        own = ends[a : b + 1] - ends[a]
        starts = word_starts(text[ends[a] : ends[b]], own)
        counts[a:b] = np.diff(np.searchsorted(starts, own))
    return counts


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str], least: int = 100_000) -> Iterator[pa.Table]:
    """Regroup a stream sorted by ``keys`` so that no run of equal keys is cut.

    Each table has about ``least`` rows or more; memory is bounded by that and
    the longest run.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least:
            continue
        table = pa.Table.from_batches(held)
        cut = run_starts(table, keys)[-1]
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
        # Copy the tail so that it does not keep the whole table in memory.
        held = rest.take(np.arange(rest.num_rows)).to_batches() if cut else table.to_batches()
        rows = rest.num_rows if cut else 0  # a run longer than ``least``: wait for as many rows again
    if held:
        yield pa.Table.from_batches(held)


def run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each run of equal keys (integer columns without nulls)."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
