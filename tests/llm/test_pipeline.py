"""The corpus pipeline from end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from postlytics.sources.tables import read_table

from ..conftest import tables


def test_stages_do_not_depend_on_how_scans_split_the_files(spark, tmp_path):
    folder = tables("sf0.001")
    read_table(spark, folder, "documents").repartition(6).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    # Made-up copies, so that every stage has rows to drop or repeat.
    docs.union(docs.limit(20)).repartition(6).write.parquet(str(tmp_path / "copied"))
    docs = spark.read.parquet(str(tmp_path / "copied"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        want = sorted(r["doc_id"] for r in stage(spark, docs, folder).collect())
        left = stage(spark, docs, folder)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        try:
            assert sorted(r["doc_id"] for r in left.collect()) == want != sorted(r["doc_id"] for r in docs.collect()), name
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")


def test_each_stage_hands_documents_on(spark, tmp_path):
    folder = tables("sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == columns
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() == docs.count() and {r["doc_id"] for r in encoded.collect()} == ids
