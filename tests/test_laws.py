"""Laws the jobs promise, checked on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from postlytics.plans import classify, ingest, posts, sketches, words
from postlytics.sources.tables import read_post_lines

from .conftest import rows_of, tables

SMALL = "sf0.001"


def test_valid_and_rejected_lines_partition_the_input(spark):
    folder = tables("odd")
    total = read_post_lines(spark, folder).count()
    rejected = ingest.quarantine_rejected_lines(spark, folder).count()
    valid = ingest.valid_post_lines(spark, folder).count()
    assert rejected + valid == total


def test_posts_table_has_one_row_per_message_and_is_rerunnable(spark):
    folder = tables("odd")
    first = ingest.ingest_posts(spark, folder)
    assert first.count() == first.select("message_id").distinct().count()
    assert rows_of(first) == rows_of(ingest.ingest_posts(spark, folder))


def test_split_does_not_depend_on_partitioning(spark):
    folder = tables(SMALL)
    a = rows_of(classify.train_test_split(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of(classify.train_test_split(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    share = sum(1 for _, t in a if t) / len(a)
    assert 0.05 < share < 0.15


def test_vocabulary_is_numbered_without_gaps(spark):
    vocab = words.build_vocabulary(spark, tables(SMALL)).collect()
    ordered = sorted(vocab, key=lambda r: r["term_index"])
    assert [r["term_index"] for r in ordered] == list(range(len(vocab)))
    keys = [(-r["n"], r["term"].encode("utf-8")) for r in ordered]
    assert keys == sorted(keys)


def test_term_counts_bound_document_frequency(spark):
    counts = words.term_counts(spark, tables(SMALL))
    assert counts.where((F.col("n") < F.col("df")) | (F.col("df") < 1)).count() == 0


def test_approximate_distinct_counts_stay_within_five_percent(spark):
    folder = tables(SMALL)
    exact = words.term_counts(spark, folder).count()
    approx = sketches.approx_vocabulary_size(spark, folder).first()
    assert abs(approx["n_terms"] - exact) <= 0.05 * exact
    users = {r["topic"]: r["n_users"] for r in sketches.approx_distinct_users_per_topic(spark, folder).collect()}
    exact_users = posts.topic_engagement_summary(spark, folder).select("topic", "n_users").collect()
    for r in exact_users:
        assert abs(users[r["topic"]] - r["n_users"]) <= 0.05 * r["n_users"]


def test_approximate_quantiles_respect_the_rank_error(spark):
    folder = tables(SMALL)
    scores = {}
    for r in posts.top_posts_per_topic(spark, folder, 10**6).collect():
        scores.setdefault(r["topic"], []).append(r["score"])
    for r in sketches.approx_score_quantiles_per_topic(spark, folder).collect():
        values = scores[r["topic"]]
        n = len(values)
        assert r["n_posts"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n


def test_heavy_hitters_are_complete_and_bounded(spark):
    folder = tables(SMALL)
    counts = {r["term"]: r["n"] for r in words.term_counts(spark, folder).collect()}
    total = sum(counts.values())
    got = {r["term"]: r["n_estimate"] for r in sketches.approx_top_terms(spark, folder).collect()}
    for term, n in counts.items():
        if n >= 0.001 * total:
            assert term in got
    for term, est in got.items():
        assert counts[term] >= (0.001 - 0.0002) * total
        assert counts[term] <= est <= counts[term] + 0.0002 * total


def test_daily_trend_is_a_full_grid(spark):
    folder = tables(SMALL)
    trend = posts.daily_topic_trend(spark, folder)
    n_days = trend.select("post_date").distinct().count()
    n_topics = spark.read.parquet(f"{folder}/topic_classes.parquet").count()
    assert trend.count() == n_days * n_topics
    assert trend.agg(F.sum("n")).first()[0] == ingest.ingest_posts(spark, folder).count()


def test_all_topic_accuracies_agree_with_the_single_target_job(spark):
    folder = tables(SMALL)
    nb_all = {r["target"]: r for r in classify.nb_accuracy_all_topics(spark, folder).collect()}
    nb_one = classify.nb_keyword_topic_accuracy(spark, folder).first()
    assert len(nb_all) == 12
    assert {(r["n_train"], r["n_test"]) for r in nb_all.values()} == {(nb_one["n_train"], nb_one["n_test"])}
    assert nb_all[10]["n_correct"] == nb_one["n_correct"]
    svm_all = {r["target"]: r for r in classify.svm_accuracy_all_topics(spark, folder).collect()}
    svm_one = classify.svm_word_topic_accuracy(spark, folder).first()
    assert svm_all[10]["n_correct"] == svm_one["n_correct"]


def test_multiclass_labels_cover_every_test_post(spark):
    folder = tables(SMALL)
    labels = classify.multiclass_topic_labels(spark, folder)
    matrix = classify.multiclass_confusion_matrix(spark, folder)
    n_test = classify.svm_word_topic_accuracy(spark, folder).first()["n_test"]
    assert labels.count() == n_test
    assert matrix.agg(F.sum("n")).first()[0] == n_test
    weights = classify.one_vs_rest_svm_training(spark, folder)
    assert weights.select("class_id").distinct().count() == 12


def test_new_posts_are_all_labelled(spark):
    folder = tables(SMALL)
    labelled = classify.label_new_posts(spark, folder)
    n_fresh = read_post_lines(spark, folder, "fresh_lines").count()
    assert labelled.count() == n_fresh
    assert labelled.where(F.col("predicted_topic").isNull()).count() == 0
    counts = classify.new_post_topic_counts(spark, folder)
    assert counts.agg(F.sum("n")).first()[0] == n_fresh


def test_ml_pipelines_report_held_out_accuracy(spark):
    from postlytics.plans import mlroute

    rows = {r["model"]: r for r in mlroute.ml_topic_accuracy(spark, tables(SMALL)).collect()}
    n_test = classify.svm_word_topic_accuracy(spark, tables(SMALL)).first()["n_test"]
    assert set(rows) == {"naive_bayes", "linear_svc"}
    for r in rows.values():
        assert r["n_test"] == n_test
        assert 0.0 <= r["accuracy"] <= 1.0
    assert rows["linear_svc"]["accuracy"] >= rows["linear_svc"]["majority_accuracy"]


def test_text_file_readers(spark, tmp_path):
    from postlytics.sources.tables import read_idf_text, read_stop_words_text

    # Made-up lookup files.
    (tmp_path / "stop.txt").write_text("的\nthe\nthe\nThe\n\n", encoding="utf-8")
    (tmp_path / "idf.txt").write_text("小米 2.5\n手机 1.0\n小米 3.0\nbroken\n", encoding="utf-8")
    stop = sorted(r["term"] for r in read_stop_words_text(spark, str(tmp_path / "stop.txt")).collect())
    assert stop == ["The", "the", "的"]
    idf = {r["term"]: r["idf"] for r in read_idf_text(spark, str(tmp_path / "idf.txt")).collect()}
    assert idf == {"小米": 3.0, "手机": 1.0}


def test_exact_median_matches_python(spark):
    import statistics

    from postlytics.operators.text import exact_median

    for values in ([3.0], [1.0, 2.0], [5.0, 1.0, 4.0, 2.0, 3.0], [2.0, 2.0, 9.0, 1.0], []):
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "idf double").repartition(3)
        expected = statistics.median(values) if values else None
        assert exact_median(df, "idf") == expected


def test_vocabulary_neither_numbers_nor_sorts_posts(spark):
    plan = words.label_vocabulary(spark, tables(SMALL))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan
