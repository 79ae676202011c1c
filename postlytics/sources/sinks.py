"""Sinks: text files of raw lines and Parquet tables (optionally partitioned).

Writers never delete anything they did not create: callers pass a path, and
the only replacement is Spark's own partition overwrite, used where a job
replaces one partition by design (reprocessing a date, retrying a micro-batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_text_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a single string column as text files, one line per row, bytes unchanged.

    Columns named in ``partition_by`` become folders and are not part of the lines.
    """
    folders = partition_by or []
    if len(df.columns) != 1 + len(folders):
        raise ValueError("write_text_lines needs exactly one string column beside the partition columns")
    df.write.mode("errorifexists").partitionBy(*folders).text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a Parquet table, partitioned by ``partition_by`` when given."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for (dynamic overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace the partition ``column=value`` of ``path`` by ``df``, also when ``df`` has no rows."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back a Parquet table written by this package."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
