"""The same topic classifiers through ``pyspark.ml``, for callers who want vectors.

Token lists (stop-filtered words) become ``HashingTF`` vectors of 2^20
buckets, weighted by a fitted ``IDF``, and feed ``NaiveBayes`` or
``LinearSVC`` in one ``Pipeline``. Spark's own hashing and optimiser differ
from the table-form jobs (``postlytics.operators.models``), so scores differ
slightly; the split and labels are the same, and the held-out accuracy is
reported next to the majority-class baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import features as FT
from postlytics.operators import text
from postlytics.operators.validate import with_topic_class
from postlytics.plans import words as W
from postlytics.sources.tables import read_topics

KEYS = ["message_id", "post_id"]


def labelled_token_lists(spark: SparkSession, tables: str, target: int = 10) -> DataFrame:
    """``(post_id, tokens, label, is_test)`` for posts whose topic is listed."""
    posts = with_topic_class(W.parsed_posts(spark, tables), read_topics(spark, tables)).where(F.col("class_id").isNotNull())
    rows = W.stop_filtered_rows(spark, tables, posts, KEYS + ["class_id"])
    lists = text.collect_tokens(rows, KEYS + ["class_id"])
    return lists.select(
        "post_id",
        "tokens",
        FT.binary_label("class_id", target).alias("label"),
        FT.is_test("post_id").alias("is_test"),
    )


def pipeline(model: str = "naive_bayes", num_features: int = FT.NUM_FEATURES) -> Pipeline:
    """HashingTF -> IDF -> classifier (``'naive_bayes'`` or ``'linear_svc'``)."""
    stages = [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
    ]
    if model == "naive_bayes":
        stages.append(NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"))
    elif model == "linear_svc":
        stages.append(
            LinearSVC(featuresCol="features", labelCol="label", maxIter=10, regParam=0.01, fitIntercept=False, standardization=False)
        )
    else:
        raise ValueError("model must be 'naive_bayes' or 'linear_svc'")
    return Pipeline(stages=stages)


def ml_topic_accuracy(spark: SparkSession, tables: str, target: int = 10) -> DataFrame:
    """Held-out accuracy of both ``pyspark.ml`` pipelines for one target topic, with the majority baseline.

    One row per model: ``model, n_train, n_test, n_correct, accuracy, majority_accuracy``.
    """
    data = labelled_token_lists(spark, tables, target).cache()
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    rows = []
    for name in ("naive_bayes", "linear_svc"):
        fitted = pipeline(name).fit(train)
        scored = fitted.transform(test).agg(
            F.count(F.lit(1)).alias("n_test"),
            F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
            F.count_if(F.col("label") == 0.0).alias("n_negative"),
        )
        rows.append(scored.select(F.lit(name).alias("model"), "*"))
    result = rows[0].unionByName(rows[1])
    n_train = train.count()
    data.unpersist()
    return result.select(
        "model",
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
        F.try_divide(F.greatest("n_negative", F.col("n_test") - F.col("n_negative")).cast("double"), F.col("n_test").cast("double")).alias(
            "majority_accuracy"
        ),
    )
