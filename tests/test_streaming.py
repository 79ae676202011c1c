"""Streaming jobs: restart without loss or doubles, and the same results as the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from postlytics.functions.columns import crawl_hour
from postlytics.plans import ingest
from postlytics.sources.tables import read_post_lines
from postlytics.streaming import jobs
from postlytics.streaming.batchlog import read_batches

from .conftest import rows_of, tables


def write_hour_files(spark, lines_df, folder, first_mtime=1_000_000):
    """Write lines as one file per crawl hour, modification times in crawl-hour order."""
    keyed = lines_df.withColumn("crawl_key", F.date_format(crawl_hour("source_file"), "yyyyMMddHH"))
    keys = sorted(r["crawl_key"] for r in keyed.select("crawl_key").distinct().collect())
    for i, key in enumerate(keys):
        target = os.path.join(folder, f"hour={key}")
        keyed.where(F.col("crawl_key") == key).drop("crawl_key").coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            if name.endswith(".parquet"):
                os.utime(os.path.join(target, name), (first_mtime + 10 * i, first_mtime + 10 * i))
    return keys


def test_ingest_resumes_and_ignores_a_repeated_batch(spark, tmp_path):
    folder = tables("sf0.001")
    all_lines = read_post_lines(spark, folder)
    day = F.regexp_extract("source_file", r"crawl/([0-9-]+)/", 1)
    first_days = all_lines.where(day <= "2024-03-06")
    later_days = all_lines.where(day > "2024-03-06")
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    write_hour_files(spark, first_days, source)
    jobs.run_ingest(spark, source, folder, out, files_per_batch=12)
    write_hour_files(spark, later_days, source, first_mtime=2_000_000)
    posts, quarantine = jobs.run_ingest(spark, source, folder, out, files_per_batch=12)
    assert rows_of(posts) == rows_of(ingest.ingest_posts(spark, folder))
    assert rows_of(quarantine) == rows_of(ingest.quarantine_rejected_lines(spark, folder))
    # The last crawl hour arrives a second time: nothing changes.
    last = all_lines.where(F.col("source_file") == all_lines.agg(F.max("source_file")).first()[0])
    last.coalesce(1).write.parquet(os.path.join(source, "hour=9999999999"))
    for name in os.listdir(os.path.join(source, "hour=9999999999")):
        os.utime(os.path.join(source, "hour=9999999999", name), (3_000_000, 3_000_000))
    posts2, quarantine2 = jobs.run_ingest(spark, source, folder, out, files_per_batch=12)
    assert rows_of(posts2) == rows_of(posts)
    assert rows_of(quarantine2) == rows_of(quarantine)


def test_window_jobs_do_not_depend_on_batch_grouping(spark, tmp_path):
    folder = tables("sf0.001")
    source = str(tmp_path / "source")
    write_hour_files(spark, read_post_lines(spark, folder), source)
    one = jobs.run_hourly_topic_windows(spark, source, folder, str(tmp_path / "one"), files_per_batch=4)
    many = jobs.run_hourly_topic_windows(spark, source, folder, str(tmp_path / "many"), files_per_batch=50)
    assert rows_of(one) == rows_of(many)
    late = jobs.run_late_lines(spark, source, folder, str(tmp_path / "late"), files_per_batch=7)
    accepted = one.agg(F.sum("n_lines")).first()[0]
    assert accepted + late.count() == ingest.valid_post_lines(spark, folder).count()


def test_a_crawl_hour_in_two_files_is_one_hour(spark, make_tables, tmp_path):
    """Made-up lines: the second file of an hour is not late because of the first."""
    crawled = [("10", "09:00:00"), ("15", "14:30:00"), ("15", "10:10:00")]
    folder = make_tables(spark, topic_classes=[("t1", 0)])
    source = str(tmp_path / "source")
    for i, (hour, posted) in enumerate(crawled):
        value = f'{i:016d};;;;2024-03-05 {posted};;;;"text";;;;app;;;;1;;;;1;;;;1;;;;2000000001;;;;"t1"'
        target = os.path.join(source, f"file={i}")
        row = (value, f"crawl/2024-03-05/{hour}/shard-{i:04d}.txt")
        spark.createDataFrame([row], "value string, source_file string").coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (1_000_000 + 10 * i, 1_000_000 + 10 * i))
    for files in (1, 3):
        late = jobs.run_late_lines(spark, source, folder, str(tmp_path / f"late{files}"), files_per_batch=files)
        assert late.count() == 0


def test_quarantine_counts_do_not_depend_on_batch_grouping(spark, make_tables, tmp_path):
    """Made-up bad lines: two copies in one file, of which one arrives again in another file."""
    folder = make_tables(spark, topic_classes=[("t1", 0)])
    source = str(tmp_path / "source")
    for i, copies in enumerate((2, 1)):
        target = os.path.join(source, f"file={i}")
        rows = [("bad", "crawl/2024-03-05/10/shard-0000.txt")] * copies
        spark.createDataFrame(rows, "value string, source_file string").coalesce(1).write.parquet(target)
    for files in (1, 2):
        _, quarantine = jobs.run_ingest(spark, source, folder, str(tmp_path / f"out{files}"), files_per_batch=files)
        assert quarantine.count() == 2


def test_first_sightings_and_final_windows_are_emitted_once(spark, tmp_path):
    folder = tables("sf0.001")
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    write_hour_files(spark, read_post_lines(spark, folder), source)
    posts = jobs.run_dedupe(spark, source, folder, out, files_per_batch=40)
    stored = read_batches(spark, os.path.join(out, "dedupe"))
    assert stored.select("batch_id").distinct().count() > 1
    assert posts.count() == stored.select("message_id").distinct().count()
    windows = jobs.run_hourly_topic_windows(spark, source, folder, out, files_per_batch=40)
    final = read_batches(spark, os.path.join(out, "hourly_windows_final"))
    assert final.select("batch_id").distinct().count() > 1
    keys = ["window_start", "topic"]
    assert final.count() == final.select(*keys).distinct().count()
    # Only the last hours are still open at the end; emitted rows are not revised.
    assert 0 < windows.count() - final.count() < final.count()
    assert final.drop("batch_id").exceptAll(windows).count() == 0
