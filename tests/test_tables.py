"""Stored tables, global numbering, session time zones and the reports on accounts and clients."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlytics.functions import columns as C
from postlytics.operators import activity
from postlytics.operators.common import global_row_index
from postlytics.operators.text import Cutter, segment_rows
from postlytics.plans import classify, ingest, posts, words
from postlytics.sources.tables import read_text_lines
from postlytics.streaming import engagement

from .conftest import rows_of, tables


def line(message_id, posted_at, topic="t1", counters="1;;;;1;;;;1"):
    """A made-up crawl line."""
    return f'{message_id};;;;{posted_at};;;;"text";;;;app;;;;{counters};;;;2000000001;;;;"{topic}"'


A, B = "1" * 16, "2" * 16
HOUR_5, HOUR_6 = "crawl/2024-03-05/10/shard-0000.txt", "crawl/2024-03-06/10/shard-0000.txt"


def test_numbers_run_without_gaps_over_many_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        numbered = global_row_index(spark.range(600_000).select((F.xxhash64("id") % 100_000).alias("v"), "id"), [F.col("v"), F.col("id")])
        found = numbered.agg(F.min("row_index"), F.max("row_index"), F.count_distinct("row_index")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert tuple(found) == (0, 599_999, 600_000)


def test_ingest_can_be_repeated_and_takes_lines_without_any_valid_one(spark, make_tables, tmp_path):
    folder = make_tables(spark, post_lines=[(line(A, "2024-03-05 09:00:00"), HOUR_5), ("bad", HOUR_5)], topic_classes=[("t1", 0)])
    first = rows_of(ingest.ingest_posts(spark, folder, str(tmp_path / "out")))
    assert len(first) == 1 and rows_of(ingest.ingest_posts(spark, folder, str(tmp_path / "out"))) == first
    written = ingest.quarantine_rejected_lines(spark, folder, str(tmp_path / "quarantine"))
    assert [r["value"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == ["bad"] == [
        r["value"] for r in written.collect()
    ]
    folder = make_tables(spark, post_lines=[("bad", HOUR_5)], topic_classes=[("t1", 0)])
    assert ingest.ingest_posts(spark, folder).count() == 0


def test_reprocessing_a_date_picks_lines_first_and_clears_what_is_gone(spark, make_tables, tmp_path):
    both = [(line(A, "2024-03-05 09:00:00"), HOUR_5), (line(A, "2024-03-06 09:00:00"), HOUR_6), (line(B, "2024-03-05 08:00:00"), HOUR_5)]
    folder = make_tables(spark, post_lines=both, topic_classes=[("t1", 0)])
    path, _ = ingest.write_ingest(spark, folder, str(tmp_path / "out"))
    again = ingest.reprocess_post_date(spark, folder, "2024-03-05", path)
    assert rows_of(again) == rows_of(ingest.posts(spark, folder)) and again.count() == 2
    folder = make_tables(spark, post_lines=both[:2], topic_classes=[("t1", 0)])
    left = ingest.reprocess_post_date(spark, folder, "2024-03-05", path).collect()
    assert [r["message_id"] for r in left] == [A]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_do_not_depend_on_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' posted_at, TIMESTAMP_NTZ'2024-03-10 03:00:00' crawled_at")
        assert rows.select(C.hour_start("posted_at")).first()[0] == dt.datetime(2024, 3, 10, 2)
        assert activity.crawl_latency(rows).first()["lag_hours"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_words_across_the_chunks_of_a_long_run(spark):
    text = "甲" * 62 + "天地玄黄" * 40
    terms = spark.createDataFrame([("天地",), ("天地玄黄",), ("黄天",)], "term string")
    found = segment_rows(spark.createDataFrame([(1, text)], "k int, content string"), terms, ["k"]).collect()
    want = {(i, w) for w in ("天地", "天地玄黄", "黄天") for i in range(len(text)) if text.startswith(w, i)}
    assert {(r["pos"], r["term"]) for r in found if r["len"] > 1} == want
    assert {(r["pos"], r["term"]) for r in found if r["len"] == 1} == {(i, "甲") for i in range(62)}


def test_topic_affinity_and_client_trend_add_up(spark):
    folder = tables("sf0.001")
    posted = ingest.posts(spark, folder).select("user_id", "topic", "client", "post_date").toPandas()
    found = posts.user_topic_affinity(spark, folder).toPandas()
    assert found.n.sum() == len(posted) and not found.duplicated(["user_id", "topic"]).any()
    assert found.groupby("user_id").share.sum().to_numpy() == pytest.approx(1)
    shares = posted.topic.value_counts(normalize=True)
    assert found.topic_share.to_numpy() == pytest.approx(found.topic.map(shares).to_numpy())
    assert found.lift.to_numpy() == pytest.approx((found.share / found.topic_share).to_numpy())
    trend = posts.client_share_trend(spark, folder).toPandas()
    assert len(trend) == posted.post_date.nunique() * posted.client.nunique() and trend.n.sum() == len(posted)
    assert trend.groupby("post_date").share.sum().to_numpy() == pytest.approx(1)
    assert trend[trend.change.notna()].groupby("post_date").change.sum().to_numpy() == pytest.approx(0, abs=1e-9)
    assert trend[trend.post_date == trend.post_date.min()].change.isna().all()


def test_engagement_table_resumes_and_ignores_repeated_hours(spark, tmp_path):
    def hour(h, *counts):
        at = dt.datetime(2024, 3, 5, h)
        rows = [(post, n, 0, 0, at, at, 1) for post, n in counts]
        return spark.createDataFrame(rows, engagement.ENGAGEMENT_SCHEMA)

    folder = str(tmp_path / "engagement")
    assert engagement.read_engagement(spark, folder).count() == 0
    engagement.apply_crawl_hours(spark, folder, hour(1, ("a", 1), ("b", 5)))
    engagement.apply_crawl_hours(spark, folder, hour(3, ("a", 4)))
    once = rows_of(engagement.read_engagement(spark, folder))
    # The last hour again, and an older one that was applied before.
    engagement.apply_crawl_hours(spark, folder, hour(3, ("a", 4)))
    engagement.apply_crawl_hours(spark, folder, hour(1, ("a", 1), ("b", 5)))
    assert rows_of(engagement.read_engagement(spark, folder)) == once
    assert [(r[0], r[1], r[4].hour, r[5].hour, r[6]) for r in once] == [("a", 4, 1, 3, 2), ("b", 5, 1, 1, 1)]


def test_svm_labels_of_new_posts_follow_their_words(spark):
    """Labels are topics of the dictionary, one for each new line, and copies of a text agree."""
    labelled = classify.label_new_posts_svm(spark, tables("sf0.001"))
    fresh = words.parsed_posts(spark, tables("sf0.001"), "fresh_lines")
    assert labelled.count() == fresh.count()
    joined = labelled.join(fresh.select("post_id", "content"), "post_id")
    assert joined.groupBy("content").agg(F.countDistinct("predicted_topic").alias("n")).where("n > 1").isEmpty()
    assert labelled.where("predicted_topic IS NULL").isEmpty()


def test_long_terms_are_found_at_every_offset(spark):
    """A made-up term longer than a chunk, after runs of other characters."""
    term = "长" * 35 + "词" * 35
    posts_ = spark.createDataFrame([(n, "甲" * n + term + "乙") for n in range(0, 140, 7)], "id int, content string")
    dictionary = spark.createDataFrame([(term,), ("词乙",)], "term string")
    found = segment_rows(posts_, dictionary, ["id"]).where("len > 1").groupBy("id").agg(F.collect_set(F.struct("pos", "len")).alias("w"))
    assert {r["id"]: {tuple(w) for w in r["w"]} for r in found.collect()} == {n: {(n, 70), (n + 69, 2)} for n in range(0, 140, 7)}


def test_hours_below_zero_keep_two_characters(spark):
    hours = spark.createDataFrame([(-15,), (-5,), (0,), (7,), (123,)], "hour int")
    assert [r[0] for r in hours.select(activity.hour_label("hour")).collect()] == ["-15", "-5", "00", "07", "123"]


def test_only_a_line_feed_ends_a_line_of_text(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes("a\rb\r\nc\n".encode())
    assert sorted(r["value"] for r in read_text_lines(spark, str(tmp_path)).collect()) == ["a\rb\r", "c"]


def test_lines_without_a_crawl_hour_are_neither_first_nor_last(spark, make_tables):
    counted = [("1;;;;0;;;;0", HOUR_5), ("5;;;;0;;;;0", HOUR_6), ("9;;;;0;;;;0", "crawl/unknown.txt")]
    rows = [(line(A, "2024-03-05 09:00:00", counters=c), source) for c, source in counted]
    folder = make_tables(spark, post_lines=rows, topic_classes=[("t1", 0)])
    found = ingest.recrawl_engagement_growth(spark, folder).select("first_score", "last_score", "growth").collect()
    assert [tuple(r) for r in found] == [(1, 5, 4)]


def test_posts_of_a_batch_are_cut_together_and_share_no_word(spark):
    """Made-up posts in the form of marked runs: the end of one and the start of the next would make a word."""
    cutter = Cutter(spark.createDataFrame([("天地",), ("天地玄",), ("ab",)], "term string"), spark.createDataFrame([("玄",)], "term string"))
    post, term, terms = cutter.cut(pa.array(["天地玄天- ", "地-ab 玄- ", "- ", "-ab - 天地- "]))
    found = [(p, terms[t]) for p, t in zip(post.tolist(), term.tolist())]
    assert found == [(0, "天地"), (0, "天地玄"), (0, "天"), (1, "地"), (1, "ab"), (3, "ab"), (3, "天地")]
