"""Heavy hitters against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlytics.plans import sketches


def test_heavy_hitters_keep_their_bounds_with_far_more_values_than_counters(spark):
    phi, eps = 0.01, 0.002
    # A long tail of single values around ten frequent ones of different size, and some nulls.
    rows = spark.range(0, 300_000, 1, 24).select(
        F.when(F.col("id") % 97 == 0, None)
        .when(F.col("id") % 3 == 0, F.concat(F.lit("often"), F.floor(F.sqrt(F.pmod(F.xxhash64("id"), F.lit(100))))))
        .otherwise(F.col("id").cast("string"))
        .alias("word")
    )
    exact = {r["word"]: r["count"] for r in rows.where("word IS NOT NULL").groupBy("word").count().where("count > 1").collect()}
    total = rows.where("word IS NOT NULL").count()
    found = {r["value"]: r["n_estimate"] for r in sketches.heavy_hitters(rows, "word", phi, eps).collect()}
    assert {w for w, n in exact.items() if n >= phi * total} <= set(found)
    assert len(found) >= 8
    for word, estimate in found.items():
        assert exact[word] <= estimate <= exact[word] + eps * total
        assert exact[word] >= (phi - eps) * total


def test_no_heavy_hitters_without_rows(spark):
    nothing = spark.createDataFrame([(None,)], "word string")
    assert sketches.heavy_hitters(nothing, "word", 0.01, 0.002).collect() == []
    assert sketches.heavy_hitters(nothing.limit(0), "word", 0.01, 0.002).collect() == []
