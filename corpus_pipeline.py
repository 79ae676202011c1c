"""The corpus pipeline: reject junk, drop exact and near copies, mix the sources, encode what is left.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
and read again as the ``docs`` of the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlytics.llm import bpe, exact, mixing, quality, simhash
from postlytics.llm.batches import numbered, without_rows
from postlytics.session import new_run_dir
from postlytics.sources.tables import read_table


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps."""
    docs = numbered(docs)
    return without_rows(docs, quality.quality_scores(docs).where("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the longest."""
    return exact.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, by 4-word SimHash within 4 bits."""
    return simhash.without_near_copies(docs, shingle_words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them: sources weigh 5, 2, 1 in turn."""
    return mixing.mixed(docs, [5, 2, 1])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the encoded documents."""
    return bpe.token_digests(docs, bpe.word_vocabulary())


STAGES = [
    ("quality classifier", reject_junk),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each one returns is a table in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
