"""Small hand-checked inputs: every row below is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlytics.operators import features as FT
from postlytics.operators import models as M
from postlytics.plans import words

SEP = ";;;;"


def line(*fields: str) -> str:
    return SEP.join(fields)


def crawl(hour: str = "08", day: str = "2014-05-09") -> str:
    return f"crawl/{day}/{hour}/shard-0000.txt"


# Made-up posts: id, time, content, client, counters, user, topic.
WELL_FORMED = [
    line("9", "2014-05-09 08:05:00", '"小米手机发布会"', "web", "10", "5", "5", "101", '"小米"'),
    line("10", "2014-05-09 08:40:00", '"小米的手机很好"', "app", "12", "4", "4", "102", '"小米"'),
    line("11", "2014-05-09 08:59:59", '"雾霾很严重"', "app", "30", "10", "2", "103", '"雾霾"'),
    line("12", "2014-05-09 12:00:00", '"房价 up up"', "web", "0", "0", "0", "101", '"房价"'),
    line("13", "2014-05-09 12:30:00", '""', "web", "1", "0", "0", "104", '"小米"'),
    line("14", "2014-05-09 23:10:00", '"雾霾http://t.cn/x1"', "app", "3", "3", "1", "105", '"雾霾"'),
    line("15", "2014-05-09 00:00:01", '"房价很高"', "web", "2", "1", "0", "106", '"房价"'),
    line("16", "2014-05-10 08:15:00", '"恒大赢了"', "app", "4", "4", "0", "107", '"恒大"'),
]

# Made-up malformed lines.
MALFORMED = [
    line("20", "2014-05-09 09:00:00", '"x"', "web", "n/a", "1", "1", "108", '"小米"'),
    line("21", "2014-05-09", '"x"', "web", "1", "1", "1", "108", '"小米"'),
    line("22", "2014-05-09 09:00:00", '"a;;;;b"', "web", "1", "1", "1", "108", '"小米"'),
    line("23", "2014-05-09 25:00:00", '"x"', "web", "-5", " 1 ", "+1", "108", '  "小米"'),
    line("24", "2014-05-09 09:00:00", '"x"', "web", "1", "1", "1", "108", '"其他"'),
    "stray",
]

TOPICS = [("小米", 0), ("雾霾", 1), ("房价", 2), ("恒大", 3)]
DICTIONARY = [(t, 1, None) for t in ["小米", "手机", "小米手机", "发布", "发布会", "雾霾", "严重", "房价", "恒大"]]
STOP = [(t,) for t in ["的", "了", "http", "t", "cn"]]
IDF = [("手机", 1.0), ("小米", 2.0), ("房价", 3.0), ("发布会", 4.0), ("小米手机", 5.0)]
LEXICON = [("好", 1), ("赢", 1), ("严重", -1), ("高", -1)]


@pytest.fixture()
def f1(spark, make_tables):
    return make_tables(
        spark,
        post_lines=[(v, crawl()) for v in WELL_FORMED],
        topic_classes=TOPICS,
        segment_dictionary=DICTIONARY,
        stop_terms=STOP,
        keyword_idf=IDF,
        polarity_lexicon=LEXICON,
    )


def test_segmentation_takes_every_dictionary_word(spark, f1):
    got = {r["post_id"]: list(r["tokens"]) for r in words.segment_posts(spark, f1).collect()}
    assert got["9#1"] == ["小米", "小米手机", "手机", "发布", "发布会"]
    assert got["10#1"] == ["小米", "的", "手机", "很", "好"]
    assert got["12#1"] == ["房价", "up", "up"]
    assert got["13#1"] == []
    assert got["14#1"] == ["雾霾", "http", "t", "cn", "x1"]


def test_keywords_rank_by_weight_then_term(spark, f1):
    rows = words.extract_keywords(spark, f1, 2).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["post_id"], r["rank"])):
        got.setdefault(r["post_id"], []).append((r["term"], round(r["weight"], 6)))
    assert got == {
        "9#1": [("小米手机", 1.0), ("发布会", 0.8)],
        "10#1": [("小米", 1.0), ("手机", 0.5)],
        "11#1": [("严重", 1.5), ("雾霾", 1.5)],
        "12#1": [("up", 2.0), ("房价", 1.0)],
        "14#1": [("x1", 1.5), ("雾霾", 1.5)],
        "15#1": [("房价", 3.0)],
        "16#1": [("恒大", 3.0)],
    }


# Made-up term counts over three features, with labels.
F4 = [("a", 1, [2, 1, 0]), ("b", 1, [1, 0, 0]), ("c", 0, [0, 1, 2]), ("d", 0, [0, 0, 1]), ("e", 0, [0, 1, 1])]


@pytest.fixture()
def f4_tfidf(spark):
    tf = spark.createDataFrame(
        [(pid, label, j, float(c)) for pid, label, counts in F4 for j, c in enumerate(counts) if c],
        "post_id string, class_id bigint, feature bigint, tf double",
    )
    idf = FT.fit_idf(tf, len(F4))
    return FT.tfidf(tf, idf, FT.unseen_bucket_idf(len(F4))), idf


def test_idf_is_smoothed(f4_tfidf):
    _, idf = f4_tfidf
    got = {r["feature"]: round(r["idf"], 6) for r in idf.collect()}
    assert got == {0: 0.693147, 1: 0.405465, 2: 0.405465}


def test_naive_bayes_matches_hand_computation(spark, f4_tfidf):
    x, _ = f4_tfidf
    rows = x.withColumn("label", F.col("class_id").cast("double"))
    posts = spark.createDataFrame([(float(label),) for _, label, _ in F4], "label double")
    model = M.fit_naive_bayes(rows.select("label", "feature", "value"), posts, num_features=3)
    got = {(r["label"], r["feature"]): (round(r["theta"], 6), round(r["prior"], 6)) for r in model.collect()}
    assert {k[0]: v[1] for k, v in got.items()} == {0.0: -0.559616, 1.0: -0.847298}

    def theta(c, j):
        # Buckets a class never saw take the class's feature -1 row.
        return got.get((c, j), got[(c, -1)])[0]

    assert [theta(0.0, j) for j in range(3)] == [-1.692453, -1.098612, -0.728569]
    assert [theta(1.0, j) for j in range(3)] == [-0.577252, -1.361632, -1.702]
    pred = M.predict_naive_bayes(model, x.select("post_id", "feature", "value"), ["post_id"])
    assert {r["post_id"]: r["prediction"] for r in pred.collect()} == {"a": 1.0, "b": 1.0, "c": 0.0, "d": 0.0, "e": 0.0}


def test_svm_ten_full_batch_steps(spark, f4_tfidf):
    x, _ = f4_tfidf
    weights = M.fit_linear_svm(spark, x, ["post_id"], [1], n_train=len(F4))
    got = {r["feature"]: round(r["weight"], 6) for r in weights.collect()}
    assert got == {0: 1.292511, 1: -0.50617, 2: -1.370162}
    margins = M.svm_margins(weights, x.select("post_id", "feature", "value"), ["post_id"], [1])
    assert {r["post_id"]: r["margin"] > 0 for r in margins.collect()} == {
        "a": True,
        "b": True,
        "c": False,
        "d": False,
        "e": False,
    }


def test_split_hash_matches_md5_prefix(spark):
    import hashlib

    ids = ["9#1", "10#1", "a", "雾霾#2", ""]
    df = spark.createDataFrame([(i,) for i in ids], "post_id string")
    got = {r["post_id"]: r["t"] for r in df.select("post_id", FT.is_test("post_id").alias("t")).collect()}
    expected = {i: int(hashlib.md5(f"0:{i}".encode()).hexdigest()[:8], 16) % 100 >= 90 for i in ids}
    assert got == expected
