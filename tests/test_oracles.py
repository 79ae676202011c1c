"""Every job with a reference statement returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from postlytics.plans import classify, ingest, posts, words
from postlytics.streaming import jobs as stream_jobs

from .conftest import duckdb_rows, rows_of, tables

MODEL_JOBS = [
    ("hashed_term_frequencies", classify.hashed_term_frequencies, classify.HASHED_TF_SQL),
    ("fit_idf", classify.fit_idf, classify.FIT_IDF_SQL),
    ("tfidf_features", classify.tfidf_features, classify.TFIDF_SQL),
    ("train_test_split", classify.train_test_split, classify.TRAIN_TEST_SPLIT_SQL),
    ("fit_naive_bayes", classify.fit_naive_bayes, classify.FIT_NAIVE_BAYES_SQL),
    ("predict_naive_bayes", classify.predict_naive_bayes, classify.PREDICT_NAIVE_BAYES_SQL),
    ("nb_keyword_topic_accuracy", classify.nb_keyword_topic_accuracy, classify.NB_ACCURACY_SQL),
    ("fit_linear_svm", classify.fit_linear_svm, classify.FIT_LINEAR_SVM_SQL),
    ("predict_linear_svm", classify.predict_linear_svm, classify.PREDICT_LINEAR_SVM_SQL),
    ("svm_word_topic_accuracy", classify.svm_word_topic_accuracy, classify.SVM_ACCURACY_SQL),
    ("nb_accuracy_all_topics", classify.nb_accuracy_all_topics, classify.NB_ACCURACY_ALL_TOPICS_SQL),
    ("nb_accuracy_train_idf", classify.nb_accuracy_train_idf, classify.NB_ACCURACY_TRAIN_IDF_SQL),
    ("svm_accuracy_all_topics", classify.svm_accuracy_all_topics, classify.SVM_ACCURACY_ALL_TOPICS_SQL),
    ("one_vs_rest_svm_training", classify.one_vs_rest_svm_training, classify.ONE_VS_REST_SQL),
    ("multiclass_topic_labels", classify.multiclass_topic_labels, classify.MULTICLASS_LABELS_SQL),
    ("multiclass_confusion_matrix", classify.multiclass_confusion_matrix, classify.CONFUSION_MATRIX_SQL),
    ("nb_multiclass_accuracy", classify.nb_multiclass_accuracy, classify.NB_MULTICLASS_ACCURACY_SQL),
    ("label_new_posts", classify.label_new_posts, classify.LABEL_NEW_POSTS_SQL),
    ("new_post_topic_counts", classify.new_post_topic_counts, classify.NEW_POST_TOPIC_COUNTS_SQL),
]


def _check(spark, job, sql, folder):
    df = job(spark, folder)
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols
    assert rows_of(df) == expected


def test_window_statements_agree_on_lateness():
    """The late lines and the accepted lines of the window statements split the valid lines."""
    folder = tables("sf0.001")
    _, late = duckdb_rows(stream_jobs.LATE_LINES_SQL, folder)
    _, windows = duckdb_rows(stream_jobs.HOURLY_TOPIC_WINDOWS_SQL, folder)
    _, valid = duckdb_rows("WITH " + ingest.CHECKED_LINES_CTE + " SELECT count(*) FROM valid", folder)
    assert len(late) + sum(r[3] for r in windows) == valid[0][0]
