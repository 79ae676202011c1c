"""Spark-native analytics for crawled microblog posts.

The package turns raw crawl lines (nine fields joined by ``;;;;``) into typed
tables, reports on topics, engagement and activity, segments unspaced Chinese
text against a dictionary, builds TF-IDF features, trains Naive Bayes and
linear SVM topic classifiers as Spark jobs, and scores lexicon sentiment.

Layout:

* ``sources``   -- readers for line files, Parquet tables and lookup tables; sinks.
* ``functions`` -- column expressions (field access, parsing, hashing).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs that read named tables from a folder.
* ``streaming`` -- Structured Streaming versions of the ingest and window jobs.
"""

__version__ = "0.1.0"
