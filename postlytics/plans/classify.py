"""Topic classification jobs: features, split, Naive Bayes, linear SVM, labelling new posts.

Corpus: every crawl line is a post (copies kept). Labels come from the topic
dictionary; posts with an unlisted topic count as documents for the IDF but
take no part in training or testing. The split is a hash of the post id, so
it does not depend on partitioning.

Two feature sets, both hashed to 2^20 buckets and weighted by a fitted IDF:

* keywords: each post's top-10 keywords (external IDF), each once -- Naive Bayes;
* words: each post's stop-filtered segmentation, repeats counted -- linear SVM.

The hashed term counts are stored once per job, one row with a vector for each post: IDF
fitting, training and prediction all read that one copy, and scoring needs no shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.operators import features as FT
from postlytics.operators import models as M
from postlytics.operators import text
from postlytics.operators.common import bounded_broadcast, ranked_all, share, stored
from postlytics.operators.parse import expand_copies, parse_lines
from postlytics.operators.validate import with_topic_class
from postlytics.plans import lines as L
from postlytics.plans import words as W
from postlytics.session import new_run_dir
from postlytics.sources import sinks
from postlytics.sources.tables import read_post_lines, read_topics

KEYS = ["message_id", "post_id", "class_id", "is_test"]
DEFAULT_TARGET = 10

# ---------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the same tables, built on the text CTEs of
# ``postlytics.plans.words``: features, split, both classifiers and their
# accuracy, written out as plain aggregates and joins.

_BUCKET_SQL = "CAST('0x' || substr(md5({t}), 1, 8) AS BIGINT) % 1048576"
_IS_TEST_SQL = "CAST('0x' || substr(md5('0:' || {p}), 1, 8) AS BIGINT) % 100 >= 90"

_FEATURES = (
    W._LINE_TEXT
    + """,
n_all AS (SELECT count(*) AS n FROM parsed),
wtf AS (SELECT post_id, __BUCKET_TERM__ AS feature, CAST(count(*) AS DOUBLE) AS tf FROM kept GROUP BY ALL),
widf AS (SELECT feature, count(*) AS df, ln(((SELECT n FROM n_all) + 1.0) / (count(*) + 1.0)) AS idf FROM wtf GROUP BY feature),
wx AS (SELECT post_id, feature, tf * idf AS value FROM wtf JOIN widf USING (feature)),
ktf AS (SELECT post_id, __BUCKET_TERM__ AS feature, CAST(count(*) AS DOUBLE) AS tf FROM keywords GROUP BY ALL),
kidf AS (SELECT feature, ln(((SELECT n FROM n_all) + 1.0) / (count(*) + 1.0)) AS idf FROM ktf GROUP BY feature),
kx AS (SELECT post_id, feature, tf * idf AS value FROM ktf JOIN kidf USING (feature)),
labelled AS (
  SELECT p.post_id, t.class_id, __IS_TEST__ AS is_test
  FROM parsed p JOIN topic_classes t ON p.topic = t.topic
)""".replace("__BUCKET_TERM__", _BUCKET_SQL.format(t="term")).replace("__IS_TEST__", _IS_TEST_SQL.format(p="p.post_id"))
)

HASHED_TF_SQL = _FEATURES + "\nSELECT post_id, feature, tf FROM wtf"
FIT_IDF_SQL = _FEATURES + "\nSELECT feature, df, idf FROM widf"
TFIDF_SQL = _FEATURES + "\nSELECT post_id, feature, value FROM wx"
TRAIN_TEST_SPLIT_SQL = (
    "WITH " + L.parsed_lines_cte() + "\nSELECT post_id, " + _IS_TEST_SQL.format(p="post_id") + " AS is_test FROM parsed"
)

# Binary keyword Naive Bayes for target 10: model, test scores, predictions.
_NB = (
    _FEATURES
    + """,
nb_train AS (SELECT post_id, CASE WHEN class_id = 10 THEN 1.0 ELSE 0.0 END AS label FROM labelled WHERE NOT is_test),
nb_test AS (SELECT post_id, CASE WHEN class_id = 10 THEN 1.0 ELSE 0.0 END AS label FROM labelled WHERE is_test),
nb_counts AS (SELECT label, count(*) AS n_c FROM nb_train GROUP BY label),
nb_sums AS (
  SELECT label, feature, sum(value) AS s FROM kx JOIN nb_train USING (post_id) GROUP BY ALL HAVING sum(value) > 0
),
nb_classes AS (
  SELECT label, ln((n_c + 1.0) / ((SELECT sum(n_c) FROM nb_counts) + (SELECT count(*) FROM nb_counts))) AS prior,
         coalesce((SELECT sum(s) FROM nb_sums x WHERE x.label = c.label), 0) + 1048576.0 AS denom
  FROM nb_counts c
),
nb_model AS (
  SELECT label, feature, ln((s + 1.0) / denom) AS theta, prior FROM nb_sums JOIN nb_classes USING (label)
  UNION ALL SELECT label, -1 AS feature, ln(1.0 / denom) AS theta, prior FROM nb_classes
),
nb_scores AS (
  SELECT t.post_id, c.label AS c, c.prior + coalesce(sum(x.value * coalesce(m.theta, d.theta)), 0) AS score
  FROM nb_test t CROSS JOIN nb_classes c
  JOIN nb_model d ON d.label = c.label AND d.feature = -1
  LEFT JOIN kx x ON x.post_id = t.post_id
  LEFT JOIN nb_model m ON m.label = c.label AND m.feature = x.feature
  GROUP BY t.post_id, c.label, c.prior
),
nb_pred AS (
  SELECT t.post_id, t.label, p.c AS prediction FROM nb_test t JOIN (
    SELECT post_id, c FROM nb_scores QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY score DESC, c) = 1
  ) p USING (post_id)
)"""
)

FIT_NAIVE_BAYES_SQL = _NB + "\nSELECT label, feature, theta, prior FROM nb_model"
PREDICT_NAIVE_BAYES_SQL = _NB + "\nSELECT post_id, label, prediction FROM nb_pred"
NB_ACCURACY_SQL = (
    _NB
    + """
SELECT CAST(10 AS BIGINT) AS target, (SELECT count(*) FROM nb_train) AS n_train, (SELECT count(*) FROM nb_test) AS n_test,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
FROM nb_pred"""
)


def _svm_steps(iterations: int = 10, step: float = 1.0, reg: float = 0.01) -> str:
    """Unrolled full-batch subgradient steps of the binary SVM for target 10, as CTEs svm_w0..svm_wN."""
    parts = [
        """,
svm_train AS (SELECT post_id, CASE WHEN class_id = 10 THEN 1.0 ELSE -1.0 END AS y FROM labelled WHERE NOT is_test),
svm_rows AS (SELECT post_id, y, feature, value FROM wx JOIN svm_train USING (post_id)),
svm_w0 AS (SELECT CAST(NULL AS BIGINT) AS feature, CAST(NULL AS DOUBLE) AS w WHERE false)"""
    ]
    for t in range(1, iterations + 1):
        eta = step / (t**0.5)
        parts.append(
            f""",
svm_m{t} AS (
  SELECT r.post_id, any_value(r.y) AS y, sum(r.value * coalesce(w.w, 0.0)) AS margin
  FROM svm_rows r LEFT JOIN svm_w{t - 1} w USING (feature) GROUP BY r.post_id
),
svm_g{t} AS (
  SELECT feature, sum(r.y * r.value) AS g FROM svm_rows r JOIN svm_m{t} m USING (post_id)
  WHERE m.y * m.margin < 1 GROUP BY feature
),
svm_w{t} AS (
  SELECT feature, sum(part) AS w FROM (
    SELECT feature, w * (1.0 - {eta!r} * {reg!r}) AS part FROM svm_w{t - 1}
    UNION ALL SELECT feature, g * ({eta!r} / (SELECT count(*) FROM svm_train)) AS part FROM svm_g{t}
  ) GROUP BY feature
)"""
        )
    return "".join(parts)


_SVM = (
    _FEATURES
    + _svm_steps()
    + """,
svm_test AS (SELECT post_id, CASE WHEN class_id = 10 THEN 1.0 ELSE 0.0 END AS label FROM labelled WHERE is_test),
svm_pred AS (
  SELECT t.post_id, t.label, coalesce(sum(x.value * coalesce(w.w, 0.0)), 0.0) AS margin
  FROM svm_test t LEFT JOIN wx x USING (post_id) LEFT JOIN svm_w10 w ON w.feature = x.feature
  GROUP BY t.post_id, t.label
)"""
)

FIT_LINEAR_SVM_SQL = _SVM + "\nSELECT feature, w AS weight FROM svm_w10 WHERE w <> 0"
PREDICT_LINEAR_SVM_SQL = (
    _SVM + "\nSELECT post_id, label, margin, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM svm_pred"
)
SVM_ACCURACY_SQL = (
    _SVM
    + """
SELECT CAST(10 AS BIGINT) AS target, (SELECT count(*) FROM svm_train) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE (margin > 0) = (label = 1.0)) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (margin > 0) = (label = 1.0)) / count(*) END AS accuracy
FROM svm_pred"""
)


def _nb_targets_sql(features: str) -> str:
    """Binary Naive Bayes for every class id as target on feature table ``features``; CTE ``mt_pred``."""
    return """,
targets AS (SELECT class_id AS target FROM topic_classes),
mt_train AS (
  SELECT t.target, l.post_id, CASE WHEN l.class_id = t.target THEN 1.0 ELSE 0.0 END AS label
  FROM labelled l JOIN targets t ON true WHERE NOT l.is_test
),
mt_test AS (
  SELECT t.target, l.post_id, CASE WHEN l.class_id = t.target THEN 1.0 ELSE 0.0 END AS label
  FROM labelled l JOIN targets t ON true WHERE l.is_test
),
mt_counts AS (SELECT target, label, count(*) AS n_c FROM mt_train GROUP BY ALL),
mt_sums AS (
  SELECT target, label, feature, sum(value) AS s FROM __X__ JOIN mt_train USING (post_id)
  GROUP BY ALL HAVING sum(value) > 0
),
mt_classes AS (
  SELECT c.target, c.label,
         ln((n_c + 1.0) / (sum(n_c) OVER (PARTITION BY c.target) + count(*) OVER (PARTITION BY c.target))) AS prior,
         coalesce((SELECT sum(s) FROM mt_sums x WHERE x.target = c.target AND x.label = c.label), 0) + 1048576.0 AS denom
  FROM mt_counts c
),
mt_scores AS (
  SELECT t.target, t.post_id, c.label AS c,
         c.prior + coalesce(sum(x.value * coalesce(ln((m.s + 1.0) / c.denom), ln(1.0 / c.denom))), 0) AS score
  FROM mt_test t JOIN mt_classes c ON c.target = t.target
  LEFT JOIN __X__ x ON x.post_id = t.post_id
  LEFT JOIN mt_sums m ON m.target = c.target AND m.label = c.label AND m.feature = x.feature
  GROUP BY t.target, t.post_id, c.label, c.prior
),
mt_pred AS (
  SELECT t.target, t.post_id, t.label, p.c AS prediction FROM mt_test t JOIN (
    SELECT target, post_id, c FROM mt_scores
    QUALIFY row_number() OVER (PARTITION BY target, post_id ORDER BY score DESC, c) = 1
  ) p USING (target, post_id)
)""".replace("__X__", features)


_ACCURACY_BY_TARGET = """
SELECT CAST(tc.class_id AS BIGINT) AS target, tc.topic,
       (SELECT count(*) FROM labelled WHERE NOT is_test) AS n_train,
       (SELECT count(*) FROM labelled WHERE is_test) AS n_test,
       count(p.post_id) FILTER (WHERE p.prediction = p.label) AS n_correct,
       CASE WHEN (SELECT count(*) FROM labelled WHERE is_test) > 0
            THEN count(p.post_id) FILTER (WHERE p.prediction = p.label) / (SELECT count(*) FROM labelled WHERE is_test) END AS accuracy
FROM topic_classes tc LEFT JOIN __PRED__ p ON p.target = tc.class_id
GROUP BY tc.class_id, tc.topic"""

NB_ACCURACY_ALL_TOPICS_SQL = _FEATURES + _nb_targets_sql("kx") + _ACCURACY_BY_TARGET.replace("__PRED__", "mt_pred")

NB_ACCURACY_TRAIN_IDF_SQL = (
    _FEATURES
    + """,
n_tr AS (SELECT count(*) AS n FROM labelled WHERE NOT is_test),
kidf_tr AS (
  SELECT feature, ln(((SELECT n FROM n_tr) + 1.0) / (count(*) + 1.0)) AS idf
  FROM ktf JOIN labelled USING (post_id) WHERE NOT is_test GROUP BY feature
),
kx_tr AS (
  SELECT post_id, feature, tf * coalesce(i.idf, ln((SELECT n FROM n_tr) + 1.0)) AS value FROM ktf LEFT JOIN kidf_tr i USING (feature)
)"""
    + _nb_targets_sql("kx_tr")
    + """
SELECT target, n_train, n_test, n_correct, accuracy FROM ("""
    + _ACCURACY_BY_TARGET.replace("__PRED__", "mt_pred")
    + ") WHERE target = 10"
)


def _svm_targets_sql(iterations: int = 10, step: float = 1.0, reg: float = 0.01) -> str:
    """One-against-rest SVMs for every class id, trained together; CTEs ``svm_w<iterations>`` and ``mc_margins``."""
    parts = [
        """,
targets AS (SELECT class_id AS target FROM topic_classes),
svm_train AS (
  SELECT t.target, l.post_id, CASE WHEN l.class_id = t.target THEN 1.0 ELSE -1.0 END AS y
  FROM labelled l JOIN targets t ON true WHERE NOT l.is_test
),
svm_n AS (SELECT count(*) AS n FROM labelled WHERE NOT is_test),
svm_rows AS (SELECT target, post_id, y, feature, value FROM wx JOIN svm_train USING (post_id)),
svm_w0 AS (SELECT CAST(NULL AS BIGINT) AS target, CAST(NULL AS BIGINT) AS feature, CAST(NULL AS DOUBLE) AS w WHERE false)"""
    ]
    for t in range(1, iterations + 1):
        eta = step / (t**0.5)
        parts.append(
            f""",
svm_m{t} AS (
  SELECT r.target, r.post_id, any_value(r.y) AS y, sum(r.value * coalesce(w.w, 0.0)) AS margin
  FROM svm_rows r LEFT JOIN svm_w{t - 1} w ON w.target = r.target AND w.feature = r.feature
  GROUP BY r.target, r.post_id
),
svm_g{t} AS (
  SELECT r.target, r.feature, sum(r.y * r.value) AS g
  FROM svm_rows r JOIN svm_m{t} m ON m.target = r.target AND m.post_id = r.post_id
  WHERE m.y * m.margin < 1 GROUP BY ALL
),
svm_w{t} AS (
  SELECT target, feature, sum(part) AS w FROM (
    SELECT target, feature, w * (1.0 - {eta!r} * {reg!r}) AS part FROM svm_w{t - 1}
    UNION ALL SELECT target, feature, g * ({eta!r} / (SELECT n FROM svm_n)) AS part FROM svm_g{t}
  ) GROUP BY ALL
)"""
        )
    parts.append(
        f""",
mc_test AS (SELECT post_id, class_id FROM labelled WHERE is_test),
mc_margins AS (
  SELECT t.post_id, t.class_id, c.target, coalesce(sum(x.value * w.w), 0.0) AS margin
  FROM mc_test t JOIN targets c ON true
  LEFT JOIN wx x ON x.post_id = t.post_id
  LEFT JOIN svm_w{iterations} w ON w.target = c.target AND w.feature = x.feature
  GROUP BY t.post_id, t.class_id, c.target
)"""
    )
    return "".join(parts)


_SVM_ALL = _FEATURES + _svm_targets_sql()

SVM_ACCURACY_ALL_TOPICS_SQL = (
    _SVM_ALL
    + """,
svm_pred AS (
  SELECT target, post_id, CASE WHEN class_id = target THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM mc_margins
)"""
    + _ACCURACY_BY_TARGET.replace("__PRED__", "svm_pred")
)

ONE_VS_REST_SQL = _SVM_ALL + "\nSELECT CAST(target AS BIGINT) AS class_id, feature, w AS weight FROM svm_w10 WHERE w <> 0"

_MULTICLASS = (
    _SVM_ALL
    + """,
mc_best AS (
  SELECT post_id, class_id, target AS predicted_class_id, margin FROM mc_margins
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY margin DESC, target) = 1
),
mc_labels AS (
  SELECT b.post_id, t.topic, b.class_id, CAST(b.predicted_class_id AS BIGINT) AS predicted_class_id,
         p.topic AS predicted_topic, b.margin
  FROM mc_best b JOIN topic_classes t ON t.class_id = b.class_id JOIN topic_classes p ON p.class_id = b.predicted_class_id
)"""
)

MULTICLASS_LABELS_SQL = _MULTICLASS + "\nSELECT * FROM mc_labels"
CONFUSION_MATRIX_SQL = _MULTICLASS + "\nSELECT topic, predicted_topic, count(*) AS n FROM mc_labels GROUP BY ALL"

_LABEL_NEW = (
    "WITH "
    + L.parsed_lines_cte()
    + ","
    + L.parsed_lines_cte("fresh_lines", "fresh_")
    + ","
    + W.text_ctes(
        "SELECT 'p' || post_id AS post_id, content FROM parsed UNION ALL SELECT 'f' || post_id, content FROM fresh_parsed"
    )
    + """,
ln_train AS (SELECT 'p' || p.post_id AS post_id, t.class_id FROM parsed p JOIN topic_classes t ON p.topic = t.topic),
ln_tf AS (SELECT post_id, __BUCKET_TERM__ AS feature, CAST(count(*) AS DOUBLE) AS tf FROM keywords GROUP BY ALL),
ln_idf AS (
  SELECT feature, ln(((SELECT count(*) FROM ln_train) + 1.0) / (count(*) + 1.0)) AS idf
  FROM ln_tf JOIN ln_train USING (post_id) GROUP BY feature
),
ln_x AS (SELECT post_id, feature, tf * coalesce(i.idf, 0.0) AS value FROM ln_tf LEFT JOIN ln_idf i USING (feature)),
ln_counts AS (SELECT t.class_id AS c, count(l.post_id) AS n_c FROM topic_classes t LEFT JOIN ln_train l USING (class_id) GROUP BY ALL),
ln_sums AS (
  SELECT class_id AS c, feature, sum(value) AS s FROM ln_x JOIN ln_train USING (post_id) GROUP BY ALL HAVING sum(value) > 0
),
ln_classes AS (
  SELECT c, ln((n_c + 1.0) / ((SELECT sum(n_c) FROM ln_counts) + (SELECT count(*) FROM ln_counts))) AS prior,
         coalesce((SELECT sum(s) FROM ln_sums x WHERE x.c = k.c), 0) + 1048576.0 AS denom
  FROM ln_counts k
),
ln_new AS (SELECT 'f' || post_id AS key, post_id, message_id FROM fresh_parsed),
ln_scores AS (
  SELECT n.key, k.c, k.prior + coalesce(sum(x.value * coalesce(ln((m.s + 1.0) / k.denom), ln(1.0 / k.denom))), 0) AS score
  FROM ln_new n JOIN ln_classes k ON true
  LEFT JOIN ln_x x ON x.post_id = n.key
  LEFT JOIN ln_sums m ON m.c = k.c AND m.feature = x.feature
  GROUP BY n.key, k.c, k.prior
),
ln_pred AS (SELECT key, c FROM ln_scores QUALIFY row_number() OVER (PARTITION BY key ORDER BY score DESC, c) = 1),
ln_labels AS (
  SELECT n.post_id, n.message_id, CAST(p.c AS BIGINT) AS predicted_class_id, t.topic AS predicted_topic
  FROM ln_new n JOIN ln_pred p ON p.key = n.key JOIN topic_classes t ON t.class_id = p.c
)""".replace("__BUCKET_TERM__", _BUCKET_SQL.format(t="term"))
)

LABEL_NEW_POSTS_SQL = _LABEL_NEW + "\nSELECT * FROM ln_labels"
NEW_POST_TOPIC_COUNTS_SQL = (
    _LABEL_NEW
    + """,
c AS (SELECT predicted_topic AS topic, count(*) AS n FROM ln_labels GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, topic) - 1 AS INTEGER) AS rank, topic, n, n / sum(n) OVER () AS share FROM c"""
)

NB_MULTICLASS_ACCURACY_SQL = (
    _FEATURES
    + """,
tr AS (SELECT post_id, class_id FROM labelled WHERE NOT is_test),
te AS (SELECT post_id, class_id FROM labelled WHERE is_test),
tr_idf AS (
  SELECT feature, ln(((SELECT count(*) FROM tr) + 1.0) / (count(*) + 1.0)) AS idf FROM ktf JOIN tr USING (post_id) GROUP BY feature
),
tr_x AS (SELECT post_id, feature, tf * idf AS value FROM ktf JOIN tr_idf USING (feature)),
sums AS (SELECT class_id AS c, feature, sum(value) AS s FROM tr_x JOIN tr USING (post_id) GROUP BY ALL),
classes AS (
  SELECT t.class_id AS c, ln((count(tr.post_id) + 1.0) / ((SELECT count(*) FROM tr) + (SELECT count(*) FROM topic_classes))) AS prior,
         coalesce((SELECT sum(s) FROM sums x WHERE x.c = t.class_id), 0) + 1048576.0 AS denom
  FROM topic_classes t LEFT JOIN tr ON tr.class_id = t.class_id GROUP BY t.class_id
),
scores AS (
  SELECT te.post_id, te.class_id, k.c, k.prior + coalesce(sum(x.value * ln((coalesce(m.s, 0) + 1.0) / k.denom)), 0) AS score
  FROM te JOIN classes k ON true LEFT JOIN tr_x x ON x.post_id = te.post_id
  LEFT JOIN sums m ON m.c = k.c AND m.feature = x.feature GROUP BY te.post_id, te.class_id, k.c, k.prior
),
best AS (SELECT class_id, c FROM scores QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY score DESC, c) = 1),
pairs AS (SELECT class_id, c, count(*) AS n FROM best GROUP BY ALL)
SELECT t.topic, p.topic AS predicted_topic, n, CAST(sum(n) OVER () AS BIGINT) AS n_test,
       CAST(coalesce(sum(n) FILTER (WHERE pairs.class_id = c) OVER (), 0) AS BIGINT) AS n_correct,
       coalesce(sum(n) FILTER (WHERE pairs.class_id = c) OVER (), 0) / sum(n) OVER () AS accuracy
FROM pairs JOIN topic_classes t ON t.class_id = pairs.class_id JOIN topic_classes p ON p.class_id = c"""
)

# ---------------------------------------------------------------- corpus


# Keys of a distinct line in the feature tables: copies counted, class attached.
LINE_FEATURE_KEYS = ["message_id", "line_id", "first", "n_copies", "class_id"]


def labelled_lines(spark: SparkSession, tables: str, name: str = "post_lines") -> DataFrame:
    """Distinct lines (copies counted) with ``class_id``, null for unlisted topics."""
    return with_topic_class(W.distinct_lines(spark, tables, name), read_topics(spark, tables))


def keyword_vectors(spark: SparkSession, tables: str, posts: DataFrame) -> DataFrame:
    """``posts`` with the hashed extract_keywords terms, each once, as the vector ``x``."""
    return FT.hashed_tf(W.with_keywords(spark, tables, posts), F.col("keywords.term"))


def word_vectors(spark: SparkSession, tables: str, posts: DataFrame) -> DataFrame:
    """``posts`` with the hashed counts of their stop-filtered words as the vector ``x``."""
    return FT.hashed_words(posts, W.cutter(spark, tables))


def per_post_features(lines: DataFrame, seed: int = 0) -> DataFrame:
    """``KEYS + (x)`` of every post, stored, from the vectors of distinct lines.

    Copies of a line shared the segmentation and hashing; here each copy gets
    its post id and split side.
    """
    expanded = expand_copies(lines.select(*LINE_FEATURE_KEYS, "x")).withColumn("is_test", FT.is_test("post_id", seed))
    return stored(expanded.select(*KEYS, "x"), "term-frequencies")


def term_frequencies(spark: SparkSession, tables: str, kind: str, lines: DataFrame, seed: int = 0) -> DataFrame:
    """Hashed term counts per post for ``kind`` = 'keywords' or 'words', stored.

    ``lines`` are labelled distinct lines (:func:`labelled_lines`); each is
    segmented once.
    """
    kinds = {"keywords": keyword_vectors, "words": word_vectors}
    if kind not in kinds:
        raise ValueError("kind must be 'keywords' or 'words'")
    return per_post_features(kinds[kind](spark, tables, lines), seed)


def corpus_features(
    spark: SparkSession, tables: str, kind: str, idf_scope: str = "all"
) -> tuple[DataFrame, DataFrame]:
    """TF-IDF vectors ``KEYS + (x)`` and the fitted IDF table.

    ``idf_scope='all'`` fits the IDF on every post; ``'train'`` on labelled
    training posts only (test posts are then weighted with it, unseen buckets
    at ln(N + 1)).
    """
    tf = term_frequencies(spark, tables, kind, labelled_lines(spark, tables))
    if idf_scope == "all":
        fit_on = tf
    elif idf_scope == "train":
        fit_on = tf.where(F.col("class_id").isNotNull() & ~F.col("is_test"))
    else:
        raise ValueError("idf_scope must be 'all' or 'train'")
    n_docs = fit_on.count()
    idf = stored(FT.fit_idf(fit_on.select(F.inline("x")), n_docs), "idf")
    return FT.weighted(tf, idf, FT.unseen_bucket_idf(n_docs)), idf


# ---------------------------------------------------------------- features and split


def hashed_term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """``(post_id, feature, tf)``: stop-filtered words counted per hash bucket."""
    lines = word_vectors(spark, tables, W.distinct_lines(spark, tables))
    return expand_copies(lines.select(*W.LINE_KEYS, "x")).select("post_id", F.inline("x").alias("feature", "tf"))


def fit_idf(spark: SparkSession, tables: str) -> DataFrame:
    """``(feature, df, idf)`` of hash buckets over all posts (every line is a post)."""
    lines = read_post_lines(spark, tables)
    return FT.fit_idf(word_vectors(spark, tables, parse_lines(lines)).select(F.inline("x")), lines.count())


def tfidf_features(spark: SparkSession, tables: str) -> DataFrame:
    """``(post_id, feature, value)``: bucket counts weighted by the fitted IDF."""
    n_docs = read_post_lines(spark, tables).count()
    terms = W.stop_filtered_rows(spark, tables, W.distinct_lines(spark, tables), W.LINE_KEYS).select(*W.LINE_KEYS, "term")
    tf = stored(FT.hashed_rows(terms, W.LINE_KEYS), "term-frequencies")
    x = FT.tfidf(tf, FT.fit_idf(tf, n_docs, weight="n_copies"), FT.unseen_bucket_idf(n_docs))
    return expand_copies(x.where(F.col("feature").isNotNull())).select("post_id", "feature", "value")


def train_test_split(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """``(post_id, is_test)`` for every post, about 90/10, reproducible."""
    posts = W.parsed_posts(spark, tables)
    return posts.select("post_id", FT.is_test("post_id", seed).alias("is_test"))


# ---------------------------------------------------------------- Naive Bayes


def _nb_binary(x: DataFrame, targets: list[int], folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit one binary keyword Naive Bayes per target and predict the test posts.

    Returns the model table ``(target, label, feature, theta, prior)``, written to
    ``folder`` (default: a fresh one) and read back, and the predictions
    ``KEYS + (target, label, prediction)``. The feature rows are summed once per
    class; the sums of "this class" and "the others" come from those.
    """
    labelled = x.where(F.col("class_id").isNotNull())
    train = labelled.where(~F.col("is_test"))
    target_array = F.array(*[F.lit(int(t)).cast("bigint") for t in targets])
    label = (F.col("class_id") == F.col("target")).cast("double")

    def per_target(by_class: DataFrame) -> DataFrame:
        return by_class.withColumn("target", F.explode(target_array)).withColumn("label", label)

    sums = train.select("class_id", F.inline("x")).groupBy("class_id", "feature").agg(F.sum("value").alias("value"))
    counts = train.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
    fitted = M.fit_naive_bayes(
        per_target(sums).select("target", "label", "feature", "value"),
        per_target(counts).select("target", "label", "n"),
        by=["target"],
    )
    folder = folder or new_run_dir(x.sparkSession, "naive-bayes")
    sinks.write_table(fitted, folder)
    model = sinks.read_table(x.sparkSession, folder, fitted.schema)
    test = labelled.where(F.col("is_test"))
    predicted = M.predict_naive_bayes(model, test, KEYS, by=["target"])
    return model, predicted.withColumn("label", label)


def _split_counts(x: DataFrame) -> DataFrame:
    """``(n_train, n_test)``: labelled posts on each side."""
    return x.where(F.col("class_id").isNotNull()).agg(
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if(F.col("is_test")).alias("n_test"),
    )


def _accuracy_rows(predicted: DataFrame, x: DataFrame, targets: list[int]) -> DataFrame:
    """``(target, n_train, n_test, n_correct, accuracy)`` for every target."""
    acc = M.accuracy(predicted, by=["target"]).select("target", "n_correct")
    counts = _split_counts(x).first()
    listed = predicted.sparkSession.createDataFrame([(int(t),) for t in targets], "target bigint")
    return (
        listed.join(F.broadcast(acc), "target", "left")
        .select(
            "target",
            F.lit(counts["n_train"]).cast("bigint").alias("n_train"),
            F.lit(counts["n_test"]).cast("bigint").alias("n_test"),
            F.coalesce(F.col("n_correct"), F.lit(0)).cast("bigint").alias("n_correct"),
        )
        .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")))
    )


def nb_keyword_topic_accuracy(
    spark: SparkSession, tables: str, target: int = DEFAULT_TARGET, out: str | None = None
) -> DataFrame:
    """Held-out accuracy of keyword Naive Bayes for one target topic.

    Also writes, under ``out`` (default: a fresh folder under the shared
    folder), the fitted model, the keyword vocabulary size and the top 20
    keywords, the figures the classifier reports alongside its accuracy. The
    keyword table is computed once and stored; the reports, the IDF
    and the features all read it.
    """
    found = W.with_keywords(spark, tables, labelled_lines(spark, tables))
    lines = stored(found.select(*LINE_FEATURE_KEYS, F.col("keywords.term").alias("terms")), "keywords")
    tf = per_post_features(FT.hashed_tf(lines, F.col("terms")))
    n_docs = tf.count()
    x = FT.weighted(tf, FT.fit_idf(tf.select(F.inline("x")), n_docs), FT.unseen_bucket_idf(n_docs))
    folder = out or new_run_dir(spark, "nb_keyword_topic_accuracy")
    _, predicted = _nb_binary(x, [target], os.path.join(folder, "model"))
    keywords = lines.select("n_copies", F.explode("terms").alias("term"))
    per_term = keywords.groupBy("term").agg(F.sum("n_copies").alias("n"))
    sinks.write_table(
        per_term.agg(F.count(F.lit(1)).alias("n_terms"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_keywords")),
        os.path.join(folder, "vocabulary_size"),
    )
    sinks.write_table(text.top_terms_by_posts(keywords, 20, weight="n_copies"), os.path.join(folder, "top_terms"))
    return _accuracy_rows(predicted, x, [target])


def nb_accuracy_all_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy of keyword Naive Bayes with each topic in turn as the target."""
    x, _ = corpus_features(spark, tables, "keywords")
    targets = _class_ids(spark, tables)
    _, predicted = _nb_binary(x, targets)
    rows = _accuracy_rows(predicted, x, targets)
    return _with_topic_name(spark, tables, rows, "target").select(
        "target", "topic", "n_train", "n_test", "n_correct", "accuracy"
    )


def nb_accuracy_train_idf(spark: SparkSession, tables: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """As :func:`nb_keyword_topic_accuracy` with the IDF fitted on training posts only."""
    x, _ = corpus_features(spark, tables, "keywords", idf_scope="train")
    _, predicted = _nb_binary(x, [target])
    return _accuracy_rows(predicted, x, [target])


def fit_naive_bayes(spark: SparkSession, tables: str, target: int = DEFAULT_TARGET, out: str | None = None) -> DataFrame:
    """The keyword Naive Bayes model for ``target``, saved as a table: ``(label, feature, theta, prior)``."""
    x, _ = corpus_features(spark, tables, "keywords")
    model, _ = _nb_binary(x, [target])
    folder = out or new_run_dir(spark, "fit_naive_bayes")
    sinks.write_table(model.drop("target"), folder)
    return spark.read.parquet(folder).select("label", "feature", "theta", "prior")


def predict_naive_bayes(spark: SparkSession, tables: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """``(post_id, label, prediction)`` for labelled test posts."""
    x, _ = corpus_features(spark, tables, "keywords")
    _, predicted = _nb_binary(x, [target])
    return predicted.select("post_id", "label", "prediction")


# ---------------------------------------------------------------- linear SVM


def _svm_fit(spark: SparkSession, x: DataFrame, targets: list[int]) -> DataFrame:
    """One-against-rest SVM weights ``(target, feature, weight)`` on labelled training posts."""
    train = x.where(F.col("class_id").isNotNull() & ~F.col("is_test"))
    n_train = train.count()
    return M.fit_linear_svm(spark, train, KEYS, targets, max(n_train, 1))


def _svm_test_margins(x: DataFrame, weights: DataFrame, targets: list[int]) -> DataFrame:
    test = x.where(F.col("class_id").isNotNull() & F.col("is_test"))
    return M.svm_margins(weights, test, KEYS, targets)


def fit_linear_svm(spark: SparkSession, tables: str, target: int = DEFAULT_TARGET, out: str | None = None) -> DataFrame:
    """Linear SVM weights for ``target`` after ten full-batch steps, saved as a table: ``(feature, weight)``."""
    x, _ = corpus_features(spark, tables, "words")
    weights = _svm_fit(spark, x, [target])
    folder = out or new_run_dir(spark, "fit_linear_svm")
    sinks.write_table(weights.select("feature", "weight"), folder)
    return spark.read.parquet(folder)


def predict_linear_svm(spark: SparkSession, tables: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """``(post_id, label, margin, prediction)`` for labelled test posts."""
    x, _ = corpus_features(spark, tables, "words")
    weights = _svm_fit(spark, x, [target])
    margins = _svm_test_margins(x, weights, [target])
    return margins.select(
        "post_id",
        FT.binary_label("class_id", target).alias("label"),
        "margin",
        (F.col("margin") > 0).cast("double").alias("prediction"),
    )


def _svm_predictions(x: DataFrame, weights: DataFrame, targets: list[int]) -> DataFrame:
    margins = _svm_test_margins(x, weights, targets)
    return margins.select(
        *KEYS,
        "target",
        (F.col("class_id") == F.col("target")).cast("double").alias("label"),
        (F.col("margin") > 0).cast("double").alias("prediction"),
    )


def svm_word_topic_accuracy(spark: SparkSession, tables: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Held-out accuracy of the word-level linear SVM for one target topic."""
    x, _ = corpus_features(spark, tables, "words")
    weights = _svm_fit(spark, x, [target])
    return _accuracy_rows(_svm_predictions(x, weights, [target]), x, [target])


def svm_accuracy_all_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy of the word-level linear SVM with each topic as the target (trained together)."""
    x, _ = corpus_features(spark, tables, "words")
    targets = _class_ids(spark, tables)
    weights = _svm_fit(spark, x, targets)
    rows = _accuracy_rows(_svm_predictions(x, weights, targets), x, targets)
    return _with_topic_name(spark, tables, rows, "target").select(
        "target", "topic", "n_train", "n_test", "n_correct", "accuracy"
    )


def one_vs_rest_svm_training(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One linear SVM per topic against all others, saved as one table ``(class_id, feature, weight)``."""
    x, _ = corpus_features(spark, tables, "words")
    weights = _svm_fit(spark, x, _class_ids(spark, tables))
    folder = out or new_run_dir(spark, "one_vs_rest_svm")
    sinks.write_table(weights.select(F.col("target").alias("class_id"), "feature", "weight"), folder)
    return spark.read.parquet(folder)


def multiclass_topic_labels(spark: SparkSession, tables: str) -> DataFrame:
    """For each labelled test post, the topic whose one-against-rest SVM gives the largest margin."""
    x, _ = corpus_features(spark, tables, "words")
    targets = _class_ids(spark, tables)
    weights = _svm_fit(spark, x, targets)
    test = x.where(F.col("class_id").isNotNull() & F.col("is_test"))
    best = M.best_targets(test, KEYS, weights.withColumnRenamed("weight", "w"), M.svm_params(targets))
    topics = bounded_broadcast(read_topics(spark, tables))
    named = best.join(topics, "class_id", "left").join(
        topics.select(F.col("class_id").alias("prediction"), F.col("topic").alias("predicted_topic")),
        "prediction",
        "left",
    )
    return named.select(
        "post_id",
        "topic",
        "class_id",
        F.col("prediction").alias("predicted_class_id"),
        "predicted_topic",
        F.col("best_score").alias("margin"),
    )


def multiclass_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Test posts counted by true and predicted topic."""
    labels = multiclass_topic_labels(spark, tables)
    return labels.groupBy("topic", "predicted_topic").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- labelling new posts


def topic_model(tf: DataFrame, topics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyword Naive Bayes over all classes of ``topics``, also those without a post: (model, IDF).

    ``tf`` holds the hashed keyword counts of the labelled training posts as vectors. Buckets
    that they lack weigh 0 when other posts are scored with the IDF.
    """
    idf = FT.fit_idf(tf.select(F.inline("x")), tf.count())
    label = F.col("class_id").cast("double").alias("label")
    every_class = topics.select(label, F.lit(0).alias("n"))
    model = M.fit_naive_bayes(
        FT.weighted(tf, idf, 0.0).select(label, F.inline("x")),
        tf.select(label, F.lit(1).alias("n")).unionByName(every_class),
    )
    return model, idf


def write_topic_model(spark: SparkSession, tf: DataFrame, topics: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """:func:`topic_model`, computed once into the tables ``model`` and ``idf`` under ``folder`` and read back."""
    found = []
    for name, table in zip(("model", "idf"), topic_model(tf, topics)):
        sinks.write_table(table, os.path.join(folder, name))
        found.append(sinks.read_table(spark, os.path.join(folder, name), table.schema))
    return found[0], found[1]


def nb_multiclass_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out check of the model that labels new posts: its confusion matrix and accuracy.

    The model and its IDF are fitted on the training side of the split only. Returns
    ``topic, predicted_topic, n`` for each pair among the test posts, with the totals
    ``n_test, n_correct, accuracy`` in every row.
    """
    topics = read_topics(spark, tables)
    tf = term_frequencies(spark, tables, "keywords", labelled_lines(spark, tables).where(F.col("class_id").isNotNull()))
    folder = new_run_dir(spark, "nb-multiclass")
    model, idf = write_topic_model(spark, tf.where(~F.col("is_test")), topics, folder)
    test = FT.weighted(tf.where("is_test"), idf, 0.0)
    pairs = M.predict_naive_bayes(model, test, KEYS).groupBy("class_id", "prediction").agg(F.count(F.lit(1)).alias("n"))
    names = bounded_broadcast(topics)
    everything = Window.partitionBy()  # one row for each pair of classes
    return (
        pairs.join(names, "class_id")
        .join(names.select(F.col("class_id").cast("double").alias("prediction"), F.col("topic").alias("predicted_topic")), "prediction")
        .withColumn("n_test", F.sum("n").over(everything))
        .withColumn("n_correct", F.sum(F.when(F.col("class_id") == F.col("prediction"), F.col("n")).otherwise(0)).over(everything))
        .select("topic", "predicted_topic", "n", "n_test", "n_correct", share("n_correct", "n_test").alias("accuracy"))
    )


def label_new_posts_svm(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Label every new post with the topic whose linear SVM gives the largest margin.

    One SVM for each topic is trained on all labelled posts. Writes the ``weights`` and
    the ``predictions`` as tables under ``out`` (default: a fresh folder) and returns the
    predictions: ``post_id, message_id, predicted_class_id, predicted_topic, margin``.
    """
    folder = out or new_run_dir(spark, "label_new_posts_svm")
    x, idf = corpus_features(spark, tables, "words")
    train = x.where(F.col("class_id").isNotNull())
    targets = _class_ids(spark, tables)
    fitted = M.fit_linear_svm(spark, train, KEYS, targets, max(train.count(), 1))
    weights_path, labels_path = os.path.join(folder, "weights"), os.path.join(folder, "predictions")
    sinks.write_table(fitted.withColumnRenamed("target", "class_id"), weights_path)
    weights = spark.read.parquet(weights_path).withColumnRenamed("class_id", "target")
    fresh = W.distinct_lines(spark, tables, "fresh_lines")
    # A bucket that the corpus lacks has no weight either.
    new = FT.weighted(word_vectors(spark, tables, fresh), idf, 0.0)
    best = M.best_targets(new, W.LINE_KEYS, weights.withColumnRenamed("weight", "w"), M.svm_params(targets))
    best = best.withColumnsRenamed({"prediction": "predicted_class_id", "best_score": "margin"})
    labelled = _with_topic_name(spark, tables, best, "predicted_class_id").withColumnRenamed("topic", "predicted_topic")
    labelled = expand_copies(labelled).select("post_id", "message_id", "predicted_class_id", "predicted_topic", "margin")
    sinks.write_table(labelled, labels_path)
    return sinks.read_table(spark, labels_path, labelled.schema)


def score_new_posts(
    spark: SparkSession, tables: str, posts: DataFrame, model: DataFrame, idf: DataFrame, keys: list[str]
) -> DataFrame:
    """``keys + (predicted_class_id, predicted_topic)`` for parsed posts, with a stored model and IDF."""
    x = FT.weighted(keyword_vectors(spark, tables, posts), idf, 0.0)
    predicted = M.predict_naive_bayes(model, x, keys)
    topics = bounded_broadcast(read_topics(spark, tables))
    return predicted.join(
        topics.select(F.col("class_id").alias("predicted_class_id"), F.col("topic").alias("predicted_topic")),
        F.col("prediction").cast("bigint") == F.col("predicted_class_id"),
        "left",
    ).select(*keys, "predicted_class_id", "predicted_topic")


def label_new_posts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Train the twelve-class topic model on labelled posts and label every new post.

    Writes the model, its IDF and the predictions as tables under ``out``
    (default: a fresh folder under the shared folder).
    """
    folder = out or new_run_dir(spark, "label_new_posts")
    lines = labelled_lines(spark, tables).where(F.col("class_id").isNotNull())
    tf = term_frequencies(spark, tables, "keywords", lines)
    model, idf = write_topic_model(spark, tf, read_topics(spark, tables), folder)
    fresh = W.distinct_lines(spark, tables, "fresh_lines")
    per_line = score_new_posts(spark, tables, fresh, model, idf, W.LINE_KEYS)
    labelled = expand_copies(per_line).select("post_id", "message_id", "predicted_class_id", "predicted_topic")
    sinks.write_table(labelled, os.path.join(folder, "predictions"))
    return spark.read.parquet(os.path.join(folder, "predictions"))


def new_post_topic_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Topics ranked by how many new posts the model assigns to them, with shares."""
    labelled = label_new_posts(spark, tables)
    counts = labelled.groupBy(F.col("predicted_topic").alias("topic")).agg(F.count(F.lit(1)).alias("n"))
    ranked = ranked_all(counts, [F.col("n").desc(), F.col("topic").asc()])
    total = F.sum("n").over(Window.partitionBy())
    return ranked.select("rank", "topic", "n", share(F.col("n"), total).alias("share")).orderBy("rank")


# ---------------------------------------------------------------- helpers


def _class_ids(spark: SparkSession, tables: str) -> list[int]:
    """The class ids of the topic dictionary (a model parameter: one model per class)."""
    return sorted(int(r["class_id"]) for r in read_topics(spark, tables).select("class_id").distinct().collect())


def _with_topic_name(spark: SparkSession, tables: str, df: DataFrame, column: str) -> DataFrame:
    topics = bounded_broadcast(read_topics(spark, tables))
    return df.join(topics.withColumnRenamed("class_id", column), column, "left")
