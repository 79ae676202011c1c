"""Naive Bayes and linear SVM as Spark jobs over the posts' feature vectors.

Models are tables, so they save as Parquet and can be checked by SQL:

* Naive Bayes: ``(label, feature, theta, prior)`` plus one ``feature = -1`` row
  per label holding theta for every bucket the label never saw.
* Linear SVM: ``(target, feature, weight)`` for one or many one-against-rest
  targets, trained together in a single pass per gradient step.

Scoring is one routine for both: for every target (class) ``t``

    score[t] = bias[t] + base[t] * sum_j x_j + sum_j x_j * w[t, j]

where ``w`` lists only buckets the model stores. Naive Bayes uses
``bias = prior``, ``base = theta of an unseen bucket`` and ``w = theta - base``;
the SVM has ``bias = base = 0``. Every task holds the weights of all targets, which
never have more rows than there are buckets, and scores whole batches of posts with
them: a post's vector is read once for all targets and nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.operators.common import global_row_index, share, stored
from postlytics.operators.features import NUM_FEATURES, parts_of, vectors


@dataclass(frozen=True)
class TargetParams:
    """Per-target constants of a linear score."""

    target: int
    bias: float
    base: float


class Weights:
    """Weights of all ``targets`` for each listed bucket: a row of ``w`` for each, and one of zeros for all others."""

    def __init__(self, features: np.ndarray, w: np.ndarray):
        self.place = np.full(int(features.max(initial=-1)) + 2, len(features), "i4")
        self.place[features] = np.arange(len(features))
        self.w = np.vstack([w, np.zeros((1, w.shape[1]))])

    def places(self, features: np.ndarray) -> np.ndarray:
        return self.place[np.minimum(features, len(self.place) - 1)]

    def dots(self, sizes: np.ndarray, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Dot product of each vector with each target's weights."""
        found = np.zeros((len(sizes), self.w.shape[1]))
        if len(at):
            starts = np.cumsum(sizes) - sizes
            found[sizes > 0] = np.add.reduceat(values[:, None] * self.w[at], starts[sizes > 0], axis=0)
        return found


def _collected(weights: DataFrame, targets: list[int]) -> Weights:
    """The table ``target, feature, w`` as an array; it has a row for each bucket at most."""
    columns = [F.coalesce(F.sum(F.when(F.col("target") == t, F.col("w"))), F.lit(0.0)).alias(f"w{i}") for i, t in enumerate(targets)]
    table = weights.groupBy("feature").agg(*columns).toPandas()
    return Weights(table["feature"].to_numpy("i8"), table.drop(columns="feature").to_numpy("f8"))


def score_lists(rows: DataFrame, keys: list[str], weights: DataFrame, params: list[TargetParams]) -> DataFrame:
    """``keys + (scores)``: for every post an array with its score for each of ``params``, in that order."""
    if not params:
        return rows.select(*keys, F.array().cast("array<double>").alias("scores"))
    held = _collected(weights, [p.target for p in params])
    bias, base = np.array([p.bias for p in params], "f8"), np.array([p.base for p in params], "f8")

    @F.arrow_udf("array<double>")
    def scores(x: pa.Array) -> pa.Array:
        sizes, features, values = parts_of(x)
        mass = np.bincount(np.repeat(np.arange(len(sizes)), sizes), values, len(sizes))
        found = bias + base * mass[:, None] + held.dots(sizes, held.places(features), values)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * len(bias), "i4"), pa.array(found.ravel()))

    return vectors(rows, keys).select(*keys, scores("x").alias("scores"))


def linear_scores(
    rows: DataFrame, keys: list[str], weights: DataFrame, params: list[TargetParams]
) -> DataFrame:
    """``keys + (target, score)`` for every post in ``rows`` and every target in ``params``.

    ``rows``: ``keys`` with a vector ``x``, or ``keys + (feature, value)`` with null features
    marking posts without any. ``weights``: ``(target, feature, w)``. Without targets there are no rows.
    """
    if not params:
        return rows.select(*keys, F.lit(0).cast("bigint").alias("target"), F.lit(0.0).alias("score")).where(F.lit(False))
    targets = F.array(*[F.lit(int(p.target)).cast("bigint") for p in params])
    pairs = F.arrays_zip(targets.alias("target"), F.col("scores").alias("score"))
    return score_lists(rows, keys, weights, params).select(*keys, F.inline(pairs).alias("target", "score"))


def best_targets(rows: DataFrame, keys: list[str], weights: DataFrame, params: list[TargetParams]) -> DataFrame:
    """``keys + (prediction, best_score)``: the target with the largest score, ties to the smallest."""
    params = sorted(params, key=lambda p: p.target)
    if not params:
        return linear_scores(rows, keys, weights, params).withColumnsRenamed({"target": "prediction", "score": "best_score"})
    best = F.array_max("scores")
    targets = F.array(*[F.lit(int(p.target)).cast("bigint") for p in params])
    prediction = F.get(targets, F.array_position("scores", best) - 1)
    return score_lists(rows, keys, weights, params).select(*keys, prediction.alias("prediction"), best.alias("best_score"))


# ---------------------------------------------------------------- Naive Bayes


def fit_naive_bayes(
    train_rows: DataFrame,
    train_posts: DataFrame,
    num_features: int = NUM_FEATURES,
    smoothing: float = 1.0,
    by: list[str] | None = None,
) -> DataFrame:
    """Multinomial Naive Bayes with additive smoothing: ``by + (label, feature, theta, prior)``.

    ``train_rows``: ``by + (label, feature, value)`` of training posts (null
    features ignored). ``train_posts``: one row per training post and model
    with its ``label`` (posts without features count in the priors); with a
    column ``n`` a row stands for that many posts, and ``n = 0`` names a label
    that takes part without any. ``by`` names extra model keys, so many models
    (for example one per target topic) fit in the same two aggregates.

    prior[c] = ln((n[c] + l) / (N + C l)); theta[c, j] = ln((S[c, j] + l) / (T[c] + V l)),
    C = labels in ``train_posts``. Rows with ``feature = -1`` hold theta of unseen buckets.
    """
    by = list(by or [])
    lam = float(smoothing)
    n = F.col("n") if "n" in train_posts.columns else F.lit(1)
    counts = train_posts.groupBy(*by, "label").agg(F.sum(n).alias("n_c"))
    sums = (
        train_rows.where(F.col("feature").isNotNull())
        .groupBy(*by, "label", "feature")
        .agg(F.sum("value").alias("s"))
        .where(F.col("s") > 0)
    )
    totals = sums.groupBy(*by, "label").agg(F.sum("s").alias("t_c"))
    per_model = Window.partitionBy(*by)
    stats = (
        counts.join(totals, [*by, "label"], "left")
        .withColumn("t_c", F.coalesce(F.col("t_c"), F.lit(0.0)))
        .withColumn("n_all", F.sum("n_c").over(per_model))
        .withColumn("n_classes", F.count(F.lit(1)).over(per_model))
        .withColumn("prior", F.log((F.col("n_c") + lam) / (F.col("n_all") + F.col("n_classes") * lam)))
        .withColumn("denominator", F.col("t_c") + float(num_features) * lam)
    )
    # One row per model and label: bounded by the number of models times classes.
    stats = F.broadcast(stats.select(*by, "label", "prior", "denominator"))
    listed = sums.join(stats, [*by, "label"]).select(
        *by, "label", "feature", F.log((F.col("s") + lam) / F.col("denominator")).alias("theta"), "prior"
    )
    unseen = stats.select(
        *by,
        "label",
        F.lit(-1).cast("bigint").alias("feature"),
        F.log(lam / F.col("denominator")).alias("theta"),
        "prior",
    )
    return listed.unionByName(unseen)


def naive_bayes_params(model: DataFrame, by: list[str] | None = None) -> tuple[DataFrame, list[TargetParams]]:
    """Split a Naive Bayes table into scoring weights and per-class constants.

    Each (model, label) pair becomes one scoring target. With ``by = ['target']``
    the pair is numbered ``2 * target + label`` (binary models). The per-class
    rows are collected; their number is the model and class count, not the data size.
    """
    by = list(by or [])
    code = _class_code(by)
    classes = model.where(F.col("feature") == -1).select(code.alias("code"), "prior", "theta").collect()
    params = [TargetParams(int(r["code"]), r["prior"], r["theta"]) for r in classes]
    base = F.create_map(*[x for p in params for x in (F.lit(p.target).cast("bigint"), F.lit(p.base))])
    weights = model.where(F.col("feature") != -1).select(
        code.alias("target"),
        "feature",
        (F.col("theta") - F.element_at(base, code)).alias("w"),
    )
    return weights, params


def predict_naive_bayes(model: DataFrame, rows: DataFrame, keys: list[str], by: list[str] | None = None) -> DataFrame:
    """``keys + by + (prediction)``: the most probable label (a double), ties to the smallest.

    With ``by = ['target']`` (binary one-against-rest models) every post gets
    one prediction per target.
    """
    if by:
        won = F.coalesce(F.col("own") > F.col("rest"), F.col("own").isNotNull())
        return naive_bayes_sides(model, rows, keys).select(*keys, "target", won.cast("double").alias("prediction"))
    weights, params = naive_bayes_params(model)
    return best_targets(rows, keys, weights, params).select(*keys, F.col("prediction").cast("double").alias("prediction"))


def naive_bayes_sides(model: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys + (target, own, rest)``: both scores of every post for each binary model.

    ``own`` is the score of label 1 and ``rest`` that of label 0, null for a label without training posts.
    """
    weights, params = naive_bayes_params(model, ["target"])
    place = {p.target: i for i, p in enumerate(params)}

    def score(code: int) -> Column:
        return F.get("scores", F.lit(place[code])) if code in place else F.lit(None).cast("double")

    sides = [
        F.struct(F.lit(t).cast("bigint").alias("target"), score(2 * t + 1).alias("own"), score(2 * t).alias("rest"))
        for t in sorted({code // 2 for code in place})
    ]
    none = F.array().cast("array<struct<target:bigint,own:double,rest:double>>")
    return score_lists(rows, keys, weights, params).select(*keys, F.inline(F.array(*sides) if sides else none))


def _class_code(by: list[str]):
    if not by:
        return F.col("label").cast("bigint")
    if by != ["target"]:
        raise ValueError("only by=['target'] is supported for several models")
    return (F.col("target") * 2 + F.col("label").cast("bigint")).cast("bigint")


def accuracy(predictions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``by + (n, n_correct, accuracy)``: share of rows whose prediction equals the label (null when empty)."""
    by = list(by or [])
    agg = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ]
    grouped = predictions.groupBy(*by).agg(*agg) if by else predictions.agg(*agg)
    return grouped.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n").cast("double")))


def ranking_quality(scored: DataFrame, by: list[str]) -> DataFrame:
    """How well scores and predictions find the positives: ``by + (n_positive, n_negative, auc, precision, recall)``.

    ``scored``: ``by + (score, label, prediction)``, both labels 0 or 1. The area under the ROC
    curve comes from the positives' places among all scores, equal ones sharing their mean
    place. Scores compare after rounding to 9 places. A share of nothing is null.
    """
    rounded = scored.select(*by, F.round("score", 9).alias("score"), "label", "prediction")
    placed = global_row_index(rounded, [F.col(c).asc() for c in [*by, "score"]], "place")
    positive, predicted = F.col("label") == 1, F.col("prediction") == 1
    ties = placed.groupBy(*by, "score").agg(
        F.min("place").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(positive).alias("positive"),
        F.count_if(predicted).alias("predicted"),
        F.count_if(positive & predicted).alias("hits"),
    )
    totals = ties.groupBy(*by).agg(
        F.sum("positive").alias("n_positive"),
        F.sum(F.col("n") - F.col("positive")).alias("n_negative"),
        F.sum("predicted").alias("predicted"),
        F.sum("hits").alias("hits"),
        F.min("first").alias("start"),
        F.sum(F.col("positive") * (F.col("first") + (F.col("n") - 1) / 2)).alias("places"),
    )
    # Places of the positives beyond those that they would have as the lowest scores.
    wins = F.col("places") - F.col("n_positive") * (F.col("start") + (F.col("n_positive") - 1) / 2)
    return totals.select(
        *by,
        "n_positive",
        "n_negative",
        share(wins, F.col("n_positive").cast("double") * F.col("n_negative")).alias("auc"),
        share("hits", "predicted").alias("precision"),
        share("hits", "n_positive").alias("recall"),
    )


# ---------------------------------------------------------------- linear SVM


def fit_linear_svm(
    spark: SparkSession,
    train_rows: DataFrame,
    keys: list[str],
    targets: list[int],
    n_train: int,
    iterations: int = 10,
    step: float = 1.0,
    reg: float = 0.01,
) -> DataFrame:
    """One-against-rest linear SVMs without intercept: ``(target, feature, weight)``.

    ``train_rows``: ``keys + (class_id)`` of the training posts with their vector ``x``, or one
    row for each ``feature`` and ``value``. For each target t, y = +1 when class_id = t, else -1.
    Starting from w = 0, every step t = 1..iterations applies

        eta = step / sqrt(t)
        w <- (1 - eta reg) w + (eta / N) * sum of y x over rows with y (w . x) < 1

    with the full training set as the batch. The vectors are stored once. In each step every
    task adds up the gradients of its posts for all targets, and only those sums, at most a
    row for each bucket and task, are shuffled.
    """
    rows = stored(vectors(train_rows, [*keys, "class_id"]).select("class_id", "x"), "svm-rows")
    features = rows.select(F.explode("x.feature").alias("feature")).distinct().toPandas()["feature"].to_numpy("i8")
    w, classes = np.zeros((len(features), len(targets))), np.array(targets, "i8")
    sums = [F.sum(F.get("g", F.lit(i))).alias(f"g{i}") for i in range(len(targets))]
    for t in range(1, iterations + 1):
        eta = step / math.sqrt(t)
        gradient = rows.mapInArrow(_gradients(Weights(features, w), features, classes), "place int, g array<double>")
        found = gradient.groupBy("place").agg(*sums).toPandas()
        w = w * (1.0 - eta * reg)
        w[found["place"].to_numpy("i8")] += found.drop(columns="place").to_numpy("f8") * (eta / n_train)
    listed = pa.table({"target": np.tile(classes, len(features)), "feature": np.repeat(features, len(classes)), "weight": w.ravel()})
    return spark.createDataFrame(listed, "target bigint, feature bigint, weight double").where("weight <> 0")


def _gradients(held: Weights, features: np.ndarray, classes: np.ndarray):
    """Sums y x over a task's posts on the wrong side of each target's margin, for each place in ``features``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = np.zeros((len(features), len(classes)))
        for batch in batches:
            sizes, found, values = parts_of(batch.column("x"))
            at = held.places(found)
            y = np.where(batch.column("class_id").to_numpy(zero_copy_only=False)[:, None] == classes, 1.0, -1.0)
            y[y * held.dots(sizes, at, values) >= 1.0] = 0.0
            for i in range(len(classes)):
                own = np.repeat(y[:, i], sizes)
                wrong = own != 0
                g[:, i] += np.bincount(at[wrong], (own * values)[wrong], len(features))
        moved = np.flatnonzero(g.any(axis=1))
        for part in np.array_split(moved, len(moved) // 10_000 + 1):
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * len(classes), "i4"), pa.array(g[part].ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(part, "i4"), lists], ["place", "g"])

    return summed


def svm_margins(weights: DataFrame, rows: DataFrame, keys: list[str], targets: list[int]) -> DataFrame:
    """``keys + (target, margin)`` = dot product of each post's features with each target's weights."""
    w = weights.select("target", "feature", F.col("weight").alias("w"))
    return linear_scores(rows, keys, w, svm_params(targets)).withColumnRenamed("score", "margin")


def svm_params(targets: list[int]) -> list[TargetParams]:
    """An SVM's score is the dot product alone."""
    return [TargetParams(int(t), 0.0, 0.0) for t in targets]
