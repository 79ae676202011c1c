"""Shared test setup: one local Spark session, the table folders and small made-up tables."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from postlytics.session import local_session
from postlytics.sources.tables import SCHEMAS


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="postlytics-tests-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=os.path.join(work, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def make_tables(tmp_path):
    """Write small tables as ``<folder>/<name>.parquet`` and return the folder.

    Usage: ``make_tables(post_lines=[(value, source_file), ...], topic_classes=[...], ...)``.
    """

    def write(spark: SparkSession, **rows) -> str:
        folder = tmp_path / "tables"
        folder.mkdir(exist_ok=True)
        for name, data in rows.items():
            df = spark.createDataFrame(data, SCHEMAS[name])
            df.coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return write


def norm(v):
    """Comparable form of a value: floats and decimals to 6 places, sequences as tuples."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[: -len('.parquet')]} AS SELECT * FROM read_parquet('{folder}/{f}/**/*.parquet')"
                        if os.path.isdir(os.path.join(folder, f))
                        else f"CREATE VIEW {f[: -len('.parquet')]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
