"""Readers for crawl lines and the lookup tables the text and model jobs use.

Every reader applies an explicit schema, so nothing is inferred at scale, and
returns a lazy DataFrame: projections and filters of later steps reach the
Parquet scan (column pruning, pushed filters).

Lookup tables arrive raw (repeated rows, trailing spaces, nulls); the readers
clean them the way every job expects, once, here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("source_file", T.StringType())]
)
TOPICS_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("class_id", T.LongType())]
)
STOP_SCHEMA = T.StructType([T.StructField("term", T.StringType())])
DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("freq", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)
IDF_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("idf", T.DoubleType())])
LEXICON_SCHEMA = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("polarity", T.IntegerType())]
)

SCHEMAS = {
    "post_lines": LINES_SCHEMA,
    "fresh_lines": LINES_SCHEMA,
    "topic_classes": TOPICS_SCHEMA,
    "stop_terms": STOP_SCHEMA,
    "segment_dictionary": DICTIONARY_SCHEMA,
    "keyword_idf": IDF_SCHEMA,
    "polarity_lexicon": LEXICON_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named Parquet table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_post_lines(spark: SparkSession, root: str, name: str = "post_lines") -> DataFrame:
    """Crawl lines stored as a table ``(value, source_file)``."""
    return read_table(spark, root, name)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Crawl line files read as text: one row per line, with the file it came from.

    ``path`` may be a folder, a glob or a list of files on any Hadoop file system.
    Only a line feed ends a line, so a carriage return stays part of the text.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("value"), F.input_file_name().alias("source_file")
    )


def read_topics(spark: SparkSession, root: str) -> DataFrame:
    """The topic dictionary ``(topic, class_id)``."""
    return read_table(spark, root, "topic_classes").where(F.col("topic").isNotNull())


def read_stop_terms(spark: SparkSession, root: str) -> DataFrame:
    """The stop list as distinct exact terms (no trimming: ``'the '`` matches no token)."""
    return read_table(spark, root, "stop_terms").where(F.col("term").isNotNull()).distinct()


def read_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The segmentation dictionary as distinct terms."""
    return (
        read_table(spark, root, "segment_dictionary")
        .where(F.col("term").isNotNull())
        .select("term")
        .distinct()
    )


def read_keyword_idf(spark: SparkSession, root: str) -> DataFrame:
    """External keyword weights, one row per term with its largest listed idf."""
    return (
        read_table(spark, root, "keyword_idf")
        .where(F.col("term").isNotNull() & F.col("idf").isNotNull())
        .groupBy("term")
        .agg(F.max("idf").alias("idf"))
    )


def read_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Polarity lexicon ``(term, polarity)``: the sum of the distinct polarities listed per term."""
    return (
        read_table(spark, root, "polarity_lexicon")
        .where(F.col("term").isNotNull() & F.col("polarity").isNotNull())
        .select("term", "polarity")
        .distinct()
        .groupBy("term")
        .agg(F.sum("polarity").cast("int").alias("polarity"))
    )


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """A stop list kept as a text file, one word per line: distinct exact terms ``(term)``."""
    return spark.read.text(path).select(F.col("value").alias("term")).where(F.col("term") != "").distinct()


def read_idf_text(spark: SparkSession, path: str) -> DataFrame:
    """Keyword weights kept as text, one ``term weight`` pair per line separated by a space.

    Lines that do not parse are skipped; a term listed twice keeps its largest weight.
    """
    parts = F.split(F.col("value"), " ", 2)
    pairs = spark.read.text(path).select(F.get(parts, 0).alias("term"), F.get(parts, 1).try_cast("double").alias("idf"))
    return pairs.where(F.col("term").isNotNull() & (F.col("term") != "") & F.col("idf").isNotNull()).groupBy("term").agg(
        F.max("idf").alias("idf")
    )
