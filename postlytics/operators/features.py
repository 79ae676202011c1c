"""Hashed term frequencies, IDF, TF-IDF, labels and the train/test split.

A post's features are a *vector*: an array ``x`` of structs ``feature, value`` in the post's
own row, empty for a post without terms. Steps on single posts (weighting, scores, margins)
work on whole vectors and never group or sort rows again. Sums over posts read the *long*
form ``keys + (feature, tf)`` or ``keys + (feature, value)``, one row per post and bucket.

Bucketing and splitting use the first 8 hex digits of an MD5, read as an
unsigned integer: the same value in every engine and under any partitioning.
"""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import columns as C
from postlytics.operators.common import once
from postlytics.operators.text import Cutter, counted, marked_runs

# Hash buckets of the term-frequency vectors (2^20).
NUM_FEATURES = 1 << 20
VECTOR = "array<struct<feature:bigint,value:double>>"


def bucket(term: Column | str, num_features: int = NUM_FEATURES) -> Column:
    """Hash bucket of a term: MD5 prefix hash modulo ``num_features``."""
    return F.pmod(C.md5_prefix_hash(term), F.lit(num_features).cast("bigint"))


@functools.lru_cache(1 << 18)
def _bucket_of(term: str, num_features: int) -> int:
    """:func:`bucket` of a single term."""
    return int.from_bytes(hashlib.md5(term.encode()).digest()[:4], "big") % num_features


def _hashed(posts: np.ndarray, term: np.ndarray, terms: list[str], n_posts: int, num_features: int) -> pa.Array:
    """Vectors of ``n_posts`` from the post of every word and its place in ``terms``."""
    buckets = np.array([_bucket_of(t, num_features) for t in terms], "i8")
    posts, features, k = counted(posts, buckets[term])
    return vectors_of(np.bincount(posts, minlength=n_posts), features, k.astype("f8"))


def hashed_tf(posts: DataFrame, terms: Column, num_features: int = NUM_FEATURES) -> DataFrame:
    """``posts`` with the counts of each hash bucket as the vector ``x``; ``terms`` is an array of a post's terms."""

    @F.arrow_udf(VECTOR)
    def hashed(terms: pa.Array) -> pa.Array:
        found = terms.flatten().dictionary_encode()
        owners = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
        return _hashed(owners, found.indices.to_numpy(), found.dictionary.to_pylist(), len(terms), num_features)

    return posts.withColumn("x", once(hashed)(terms))


def hashed_words(posts: DataFrame, cutter: Cutter, num_features: int = NUM_FEATURES, content: str = "content") -> DataFrame:
    """``posts`` with the counts of each hash bucket of their words as the vector ``x``, made while the words are cut."""

    @F.arrow_udf(VECTOR)
    def hashed(runs: pa.Array) -> pa.Array:
        return _hashed(*cutter.cut(runs), len(runs), num_features)

    return posts.withColumn("x", once(hashed)(marked_runs(content)))


def hashed_rows(rows: DataFrame, keys: list[str], num_features: int = NUM_FEATURES) -> DataFrame:
    """Term counts per hash bucket: ``keys + (feature, tf)``.

    ``rows`` is a long token table ``keys + (term)``; null terms only mark a
    post. A post without terms keeps a single marker row (null feature and
    tf). Grouping by the post keys keeps the input partitioning.
    """
    hashed = rows.withColumn("feature", F.when(F.col("term").isNotNull(), bucket("term", num_features)))
    counted = hashed.groupBy(*keys, "feature").agg(F.count("term").cast("double").alias("tf"))
    has_terms = F.max(F.col("feature").isNotNull()).over(Window.partitionBy(*keys))
    return (
        counted.withColumn("_has", has_terms)
        .where(F.col("feature").isNotNull() | ~F.col("_has"))
        .withColumn("tf", F.when(F.col("feature").isNotNull(), F.col("tf")))
        .drop("_has")
    )


def vectors_of(sizes: np.ndarray, features: np.ndarray, values: np.ndarray) -> pa.Array:
    """Vectors of the given ``sizes`` from the features and values of all posts, one after another."""
    pairs = pa.StructArray.from_arrays([pa.array(features), pa.array(values)], ["feature", "value"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype("i4")), pairs)


def parts_of(x: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes, features and values of a batch of vectors, the reverse of :func:`vectors_of`."""
    pairs = x.flatten()
    sizes = np.diff(x.offsets.to_numpy())
    return sizes, pairs.field("feature").to_numpy(), pairs.field("value").to_numpy()


def vectors(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys + (x)``: long rows ``keys + (feature, value)`` as vectors; rows that have an ``x`` keep it."""
    if "x" in rows.columns:
        return rows.select(*keys, "x")
    pair = F.when(F.col("feature").isNotNull(), F.struct(F.col("feature").cast("bigint"), F.col("value").cast("double")))
    return rows.groupBy(*keys).agg(F.collect_list(pair).cast(VECTOR).alias("x"))


def weighted(posts: DataFrame, idf: DataFrame, unseen_idf: float) -> DataFrame:
    """``posts`` with the counts in ``x`` times the IDF of their bucket; a bucket missing from ``idf`` weighs ``unseen_idf``."""
    listed = idf.select("feature", "idf").toPandas()  # a row for each bucket at most
    weights = np.full(NUM_FEATURES, float(unseen_idf))
    weights[listed["feature"].to_numpy("i8")] = listed["idf"].to_numpy("f8")

    @F.arrow_udf(VECTOR)
    def times_idf(x: pa.Array) -> pa.Array:
        sizes, features, values = parts_of(x)
        return vectors_of(sizes, features, values * weights[features])

    return posts.withColumn("x", once(times_idf)("x"))


def fit_idf(tf: DataFrame, n_docs: int, weight: str | None = None) -> DataFrame:
    """Smoothed IDF per bucket: ``(feature, df, idf)`` with idf = ln((N + 1) / (df + 1)).

    One aggregate over the feature rows (each row is one post and bucket, or
    ``weight`` posts when given), with map-side partial counts.
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    return (
        tf.where(F.col("feature").isNotNull())
        .groupBy("feature")
        .agg(F.sum(w).cast("bigint").alias("df"))
        .withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)))
    )


def tfidf(tf: DataFrame, idf: DataFrame, unseen_idf: float) -> DataFrame:
    """``keys + (feature, value)`` with value = tf * idf; a bucket missing from ``idf`` weighs ``unseen_idf``."""
    lookup = F.broadcast(idf.select("feature", "idf"))  # a row for each bucket at most
    return (
        tf.join(lookup, "feature", "left")
        .withColumn("value", F.col("tf") * F.coalesce(F.col("idf"), F.lit(float(unseen_idf))))
        .drop("tf", "idf")
    )


def unseen_bucket_idf(n_docs: int) -> float:
    """IDF of a bucket no fitted document has: ln(N + 1)."""
    return math.log(n_docs + 1.0)


def is_test(post_id: Column | str, seed: int = 0, test_percent: int = 10) -> Column:
    """True for the test side: MD5 prefix hash of ``'<seed>:<post_id>'`` mod 100 >= 100 - test_percent."""
    pid = F.col(post_id) if isinstance(post_id, str) else post_id
    h = C.md5_prefix_hash(F.concat(F.lit(f"{seed}:"), pid))
    return F.pmod(h, F.lit(100).cast("bigint")) >= (100 - test_percent)


def binary_label(class_id: Column | str, target: int) -> Column:
    """1.0 when the class equals ``target``, 0.0 for another class, null for no class."""
    c = F.col(class_id) if isinstance(class_id, str) else class_id
    return F.when(c.isNotNull(), (c == F.lit(target)).cast("double"))
