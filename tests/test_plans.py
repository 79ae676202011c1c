"""Plan shape: no Python in the hot path, top-k without a global sort, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlytics.operators import models
from postlytics.operators.common import checkpoint_in_place
from postlytics.plans import classify, words

from .conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_per_group_limits_rows_before_the_shuffle(spark):
    from postlytics.plans import posts

    text = plan_text(posts.top_posts_per_topic(spark, tables("sf0.001")))
    assert "WindowGroupLimit [topic" in text


def test_rows_checkpointed_in_place_need_no_shuffle_or_sort_by_their_key(spark):
    rows = spark.range(1000).select((F.col("id") % 50).alias("k"), "id")
    kept = checkpoint_in_place(rows.repartition("k").sortWithinPartitions("k"))
    sums = kept.withColumn("s", F.sum("id").over(Window.partitionBy("k")))
    plan = plan_text(sums)
    assert "Exchange" not in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_posts_are_scored_where_they_are_read(spark):
    weights = spark.createDataFrame([(1, 7, 0.5)], "target bigint, feature bigint, weight double")
    posts = spark.range(3).selectExpr("id", "array(named_struct('feature', 7L, 'value', 2D)) AS x")
    margins = models.svm_margins(weights, posts, ["id"], [1])
    assert "Exchange" not in plan_text(margins)
    assert [r["margin"] for r in margins.collect()] == [1.0, 1.0, 1.0]


@pytest.mark.parametrize(
    "job", [words.vocabulary_size, words.label_vocabulary, words.topic_keyword_profile, classify.fit_idf], ids=lambda f: f.__name__
)
def test_posts_are_cut_into_words_once(spark, job):
    assert plan_text(job(spark, tables("sf0.001"))).count("ArrowEvalPython") == 1
