"""Text jobs: segmentation, stop-word filtering, term statistics, keywords, vocabulary.

Posts are cut into words in the task that reads them. Jobs that return posts by their id
number the lines first (one shuffle by ``message_id``). Term statistics need no ids: every
line is a post, and only the counts shuffle, by term, after map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import sentiment, text
from postlytics.operators.common import bounded_broadcast, ranked_top, ranked_top_per_group, share
from postlytics.operators.parse import expand_copies, parse_distinct_lines, parse_lines, parse_post_lines
from postlytics.plans.ingest import CHECKED_LINES_CTE
from postlytics.plans.lines import parsed_lines_cte
from postlytics.sources import sinks
from postlytics.session import new_run_dir, shared_dir
from postlytics.sources.tables import (
    read_dictionary,
    read_keyword_idf,
    read_lexicon,
    read_post_lines,
    read_stop_terms,
    read_topics,
)

POST_KEYS = ["message_id", "post_id"]
# Keys of a distinct line: its first post id and the number of copies it stands for.
LINE_KEYS = ["message_id", "line_id", "first", "n_copies"]

# ---------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over the same tables. ``text_ctes(source)`` segments the
# ``content`` of the relation ``source`` (columns ``post_id, content``) and
# builds the long token tables every text statement starts from:
# ``tokens`` (all words), ``kept`` (stop words removed), ``cand`` (keyword
# candidates) and ``keywords`` (top 10 per post by external IDF).

# Han runs, or runs of other letters and digits (RE2 classes).
_RUNS_SQL = r"\p{Han}+|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+"

_TEXT_CTES = r"""
src AS ({source}),
dict AS (SELECT DISTINCT term FROM segment_dictionary WHERE length(term) >= 2),
lens AS (SELECT DISTINCT length(term) AS len FROM dict),
runs AS (
  SELECT post_id, unnest(r) AS run, generate_subscripts(r, 1) AS ri
  FROM (SELECT post_id, regexp_extract_all(coalesce(content, ''), '__RUNS__') AS r FROM src)
),
han AS (SELECT * FROM runs WHERE regexp_matches(run, '^\p{Han}')),
positions AS (SELECT post_id, ri, run, unnest(range(length(run))) AS pos FROM han),
cands AS (
  SELECT post_id, ri, pos, len, substr(run, pos + 1, len) AS term
  FROM positions CROSS JOIN lens WHERE pos + len <= length(run)
),
words AS (SELECT c.* FROM cands c WHERE c.term IN (SELECT term FROM dict)),
singles AS (
  SELECT post_id, ri, pos, 1 AS len, substr(run, pos + 1, 1) AS term FROM positions p
  WHERE NOT EXISTS (SELECT 1 FROM words w WHERE w.post_id = p.post_id AND w.ri = p.ri
                    AND w.pos <= p.pos AND p.pos < w.pos + w.len)
),
others AS (SELECT post_id, ri, 0 AS pos, length(run) AS len, run AS term FROM runs WHERE NOT regexp_matches(run, '^\p{Han}')),
tokens AS (SELECT * FROM words UNION ALL SELECT * FROM singles UNION ALL SELECT * FROM others),
kept AS (SELECT * FROM tokens t WHERE NOT EXISTS (SELECT 1 FROM stop_terms s WHERE s.term = t.term)),
cand AS (SELECT * FROM kept WHERE length(term) >= 2),
idf AS (SELECT term, max(idf) AS idf FROM keyword_idf GROUP BY term),
kc AS (SELECT post_id, term, count(*) AS k FROM cand GROUP BY ALL),
kw AS (
  SELECT post_id, term, CAST(k AS DOUBLE) / sum(k) OVER (PARTITION BY post_id)
         * coalesce(i.idf, (SELECT median(idf) FROM idf)) AS weight
  FROM kc LEFT JOIN idf i USING (term)
),
keywords AS (
  SELECT post_id, CAST(rank AS INTEGER) AS rank, term, weight
  FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY round(weight, 9) DESC, term) - 1 AS rank FROM kw)
  WHERE rank < 10
),
lexicon AS (SELECT term, CAST(sum(polarity) AS INTEGER) AS polarity FROM (SELECT DISTINCT term, polarity FROM polarity_lexicon) GROUP BY term),
sentiment AS (
  SELECT s.post_id, CAST(coalesce(sum(coalesce(l.polarity, 0)), 0) AS BIGINT) AS score,
         CAST(count(k.term) AS INTEGER) AS n_words,
         CAST(count(k.term) FILTER (WHERE coalesce(l.polarity, 0) <> 0) AS INTEGER) AS n_polar
  FROM src s LEFT JOIN kept k USING (post_id) LEFT JOIN lexicon l ON k.term = l.term
  GROUP BY s.post_id
)"""


def text_ctes(source: str) -> str:
    """The token CTEs over ``source``, a relation with ``post_id`` and ``content``."""
    return _TEXT_CTES.replace("{source}", source).replace("__RUNS__", _RUNS_SQL)


_LINE_TEXT = "WITH " + parsed_lines_cte() + "," + text_ctes("SELECT post_id, content FROM parsed")


def _token_lists(table: str) -> str:
    return (
        _LINE_TEXT
        + f"""
SELECT p.post_id, coalesce(list(t.term ORDER BY t.ri, t.pos, t.len) FILTER (WHERE t.term IS NOT NULL), []) AS tokens
FROM parsed p LEFT JOIN {table} t USING (post_id) GROUP BY p.post_id"""
    )


SEGMENT_POSTS_SQL = _token_lists("tokens")
STOP_FILTERED_TOKENS_SQL = _token_lists("kept")
KEYWORD_CANDIDATE_TOKENS_SQL = _token_lists("cand")

TERM_COUNTS_SQL = _LINE_TEXT + "\nSELECT term, count(*) AS n, count(DISTINCT post_id) AS df FROM kept GROUP BY term"

EXTRACT_KEYWORDS_SQL = _LINE_TEXT + "\nSELECT post_id, rank, term, weight FROM keywords"

VOCABULARY_SIZE_SQL = _LINE_TEXT + "\nSELECT count(DISTINCT term) AS n_terms, count(*) AS n_keywords FROM keywords"

TOP_TERMS_SQL = (
    _LINE_TEXT
    + """,
c AS (SELECT term, count(*) AS n FROM keywords GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS rank, term, n FROM c ORDER BY n DESC, term LIMIT 20"""
)

_VOCABULARY = """,
counts AS (SELECT term, count(*) AS n, count(DISTINCT post_id) AS df FROM kept GROUP BY term),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS term_index, term, n, df FROM counts)"""

BUILD_VOCABULARY_SQL = _LINE_TEXT + _VOCABULARY + "\nSELECT term_index, term, n, df FROM vocab"

LABEL_VOCABULARY_SQL = _LINE_TEXT + _VOCABULARY + "\nSELECT term, polarity, n FROM vocab JOIN lexicon USING (term)"

TOP_TERMS_PER_TOPIC_SQL = (
    _LINE_TEXT
    + """,
c AS (
  SELECT p.topic, term, count(*) AS n FROM cand JOIN parsed p USING (post_id)
  WHERE p.topic IN (SELECT topic FROM topic_classes) GROUP BY ALL
)
SELECT topic, CAST(rank AS INTEGER) AS rank, term, n
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, term) - 1 AS rank FROM c) WHERE rank < 20"""
)

BUILD_KEYWORD_IDF_SQL = (
    _LINE_TEXT
    + """
SELECT term, count(DISTINCT post_id) AS df, ln((SELECT count(*) FROM parsed) / count(DISTINCT post_id)) AS idf
FROM cand GROUP BY term"""
)

POST_SENTIMENT_SQL = _LINE_TEXT + "\nSELECT post_id, score, score > 0 AS is_positive, n_words, n_polar FROM sentiment"

TOPIC_KEYWORD_PROFILE_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + ","
    + text_ctes("SELECT message_id AS post_id, content FROM latest")
    + """,
profile AS (
  SELECT l.topic, k.term, sum(k.weight) AS total_weight, count(*) AS n_posts
  FROM keywords k JOIN latest l ON l.message_id = k.post_id GROUP BY ALL
)
SELECT topic, CAST(rank AS INTEGER) AS rank, term, total_weight, n_posts
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY round(total_weight, 9) DESC, term) - 1 AS rank FROM profile)
WHERE rank < 10"""
)

CORPUS_KEYWORDS_SQL = (
    _LINE_TEXT
    + """,
own_idf AS (SELECT term, ln((SELECT count(*) FROM parsed) / count(DISTINCT post_id)) AS idf FROM cand GROUP BY term),
weighted AS (
  SELECT post_id, term, CAST(k AS DOUBLE) / sum(k) OVER (PARTITION BY post_id) * idf AS weight FROM kc JOIN own_idf USING (term)
)
SELECT post_id, CAST(rank AS INTEGER) AS rank, term, weight
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY round(weight, 9) DESC, term) - 1 AS rank FROM weighted)
WHERE rank < 10"""
)

KEYWORD_TREND_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + ","
    + text_ctes("SELECT message_id AS post_id, content FROM latest")
    + """,
days AS (SELECT post_date, topic, count(*) AS posts FROM latest GROUP BY ALL),
having_term AS (SELECT post_date, topic, term, count(*) AS n FROM keywords k JOIN latest l ON l.message_id = k.post_id GROUP BY ALL),
rises AS (
  SELECT h.post_date, h.topic, h.term, h.n AS n_posts, h.n / d.posts AS share, coalesce(g.n, 0) / e.posts AS previous_share
  FROM having_term h JOIN days d USING (post_date, topic)
  JOIN days e ON e.topic = h.topic AND e.post_date = h.post_date - 1
  LEFT JOIN having_term g ON g.topic = h.topic AND g.term = h.term AND g.post_date = h.post_date - 1
)
SELECT post_date, topic, CAST(rank AS INTEGER) AS rank, term, n_posts, share, previous_share, share - previous_share AS rise
FROM (
  SELECT *, row_number() OVER (PARTITION BY post_date, topic ORDER BY round(share - previous_share, 9) DESC, term) - 1 AS rank
  FROM rises WHERE round(share - previous_share, 9) > 0
) WHERE rank < 10"""
)


def parsed_posts(spark: SparkSession, tables: str, name: str = "post_lines") -> DataFrame:
    """Every line parsed, with its unique post id (partitioned by message id)."""
    return parse_post_lines(read_post_lines(spark, tables, name))


def distinct_lines(spark: SparkSession, tables: str, name: str = "post_lines") -> DataFrame:
    """Distinct lines parsed once, keyed by :data:`LINE_KEYS` (copies counted, not repeated)."""
    return parse_distinct_lines(read_post_lines(spark, tables, name))


def token_rows(spark: SparkSession, tables: str, posts: DataFrame, keys: list[str]) -> DataFrame:
    """Long-form segmentation of ``posts.content`` against the dictionary."""
    return text.segment_rows(posts, read_dictionary(spark, tables), keys)


def stop_filtered_rows(spark: SparkSession, tables: str, posts: DataFrame, keys: list[str]) -> DataFrame:
    """Segmented tokens with stop words nulled out."""
    return text.drop_stop_words(token_rows(spark, tables, posts, keys), read_stop_terms(spark, tables))


def candidate_rows(
    spark: SparkSession, tables: str, posts: DataFrame, keys: list[str], min_len: int = 2
) -> DataFrame:
    """Keyword candidates: stop words and tokens shorter than ``min_len`` nulled out."""
    return text.drop_short_tokens(stop_filtered_rows(spark, tables, posts, keys), min_len)


def cutter(spark: SparkSession, tables: str, min_len: int = 1) -> text.Cutter:
    """Cuts posts into words with the dictionary and the stop list of ``tables``."""
    return text.Cutter(read_dictionary(spark, tables), read_stop_terms(spark, tables), min_len)


def with_keywords(spark: SparkSession, tables: str, posts: DataFrame, top_k: int = 10) -> DataFrame:
    """``posts`` with up to ``top_k`` ``keywords`` each, an array of ``term, weight`` by external IDF."""
    return text.top_keywords(posts, cutter(spark, tables, 2), read_keyword_idf(spark, tables), top_k)


def keyword_rows(
    spark: SparkSession, tables: str, posts: DataFrame, keys: list[str], top_k: int = 10
) -> DataFrame:
    """Up to ``top_k`` keywords per post (``keys + (rank, term, weight)``) by external IDF."""
    found = with_keywords(spark, tables, posts, top_k)
    # Outer, so that posts are not ranked a first time to leave out those without keywords.
    rows = found.select(*keys, F.posexplode_outer("keywords").alias("rank", "k")).where("rank IS NOT NULL")
    return rows.select(*keys, "rank", "k.term", "k.weight")


def _word_lists(spark: SparkSession, tables: str, cut: text.Cutter) -> DataFrame:
    """``(post_id, tokens)`` for every post; each distinct line is cut once, its copies share the list."""
    lists = text.word_lists(distinct_lines(spark, tables), cut).select(*LINE_KEYS, "tokens")
    return expand_copies(lists).select("post_id", "tokens")


def _keyword_posts(spark: SparkSession, tables: str) -> DataFrame:
    """``(term, n)``: how many posts have each keyword."""
    lines = with_keywords(spark, tables, parse_lines(read_post_lines(spark, tables)))
    terms = lines.select(F.explode_outer("keywords.term").alias("term")).where("term IS NOT NULL")
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- per-post lists


def segment_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Every post's content cut into words: ``(post_id, tokens)``."""
    return _word_lists(spark, tables, text.Cutter(read_dictionary(spark, tables)))


def stop_filtered_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every post's words without stop words: ``(post_id, tokens)``."""
    return _word_lists(spark, tables, cutter(spark, tables))


def keyword_candidate_tokens(spark: SparkSession, tables: str, min_len: int = 2) -> DataFrame:
    """Every post's words of at least ``min_len`` characters that are not stop words."""
    return _word_lists(spark, tables, cutter(spark, tables, min_len))


def extract_keywords(spark: SparkSession, tables: str, top_k: int = 10) -> DataFrame:
    """Up to ``top_k`` keywords per post, ranked by TF times external IDF."""
    lines = distinct_lines(spark, tables)
    rows = candidate_rows(spark, tables, lines, LINE_KEYS)
    keywords = text.extract_keywords(rows, read_keyword_idf(spark, tables), LINE_KEYS, top_k)
    return expand_copies(keywords).select("post_id", "rank", "term", "weight")


# ---------------------------------------------------------------- term statistics


def term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(term, n, df)`` over the stop-filtered words of all posts (copies count as posts)."""
    lines = distinct_lines(spark, tables)
    return text.term_counts(stop_filtered_rows(spark, tables, lines, LINE_KEYS), LINE_KEYS, weight="n_copies")


def vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct keyword terms and (post, term) keyword rows over all posts."""
    return _keyword_posts(spark, tables).agg(
        F.count(F.lit(1)).alias("n_terms"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_keywords")
    )


def top_terms(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k terms that are keywords of the most posts (stop-word candidates)."""
    return ranked_top(_keyword_posts(spark, tables), k, [F.col("n").desc(), F.col("term").asc()]).select("rank", "term", "n")


def _counts(spark: SparkSession, tables: str) -> DataFrame:
    """As :func:`term_counts`, read line by line: only the counts are shuffled."""
    return text.summed_counts(text.word_counts(parse_lines(read_post_lines(spark, tables)), cutter(spark, tables)))


def build_vocabulary(spark: SparkSession, tables: str, min_df: int = 1) -> DataFrame:
    """Numbered word dictionary, most frequent words first."""
    return text.vocabulary(_counts(spark, tables), min_df)


def label_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Vocabulary words the polarity lexicon lists: ``(term, polarity, n)``."""
    return sentiment.label_vocabulary(_counts(spark, tables), read_lexicon(spark, tables))


def top_terms_per_topic(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k most frequent keyword candidates of each listed topic's posts."""
    topics = bounded_broadcast(read_topics(spark, tables).select("topic"))
    listed = parse_lines(read_post_lines(spark, tables)).join(topics, "topic", "left_semi")
    counted = text.word_counts(listed, cutter(spark, tables, 2)).select("topic", F.inline("words"))
    counts = counted.groupBy("topic", "term").agg(F.sum("k").alias("n"))
    top = ranked_top_per_group(counts, ["topic"], k, [F.col("n").desc(), F.col("term").asc()])
    return top.select("topic", "rank", "term", "n")


def build_keyword_idf(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Keyword weights fitted on the corpus: ``(term, df, idf)`` with idf = ln(N / df); written as a table."""
    lines = read_post_lines(spark, tables)
    n_docs = lines.count()
    weights = text.summed_counts(text.word_counts(parse_lines(lines), cutter(spark, tables, 2))).select(
        "term", "df", F.log(F.lit(float(n_docs)) / F.col("df")).alias("idf")
    )
    target = out or new_run_dir(spark, "keyword_idf")
    sinks.write_table(weights, target)
    return spark.read.parquet(target).select("term", "df", "idf")


def topic_keyword_profile(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k keywords with the largest summed weight in each topic's posts (one row per post and topic)."""
    from postlytics.plans.ingest import posts as ingested

    posts = ingested(spark, tables)
    keywords = keyword_rows(spark, tables, posts, ["topic"])
    totals = keywords.groupBy("topic", "term").agg(
        F.sum("weight").alias("total_weight"), F.count(F.lit(1)).alias("n_posts")
    )
    order = [F.round("total_weight", 9).desc(), F.col("term").asc()]
    return ranked_top_per_group(totals, ["topic"], k, order).select("topic", "rank", "term", "total_weight", "n_posts")


def corpus_keywords(spark: SparkSession, tables: str, top_k: int = 10) -> DataFrame:
    """Up to ``top_k`` keywords per post with weights fitted on the posts themselves.

    As :func:`extract_keywords` with the table of :func:`build_keyword_idf`, for use where
    no external weights are at hand. The candidates are checkpointed, so that the weights
    and the ranking share one segmentation.
    """
    shared_dir(spark)
    lines = read_post_lines(spark, tables)
    rows = candidate_rows(spark, tables, parse_distinct_lines(lines), LINE_KEYS).select(*LINE_KEYS, "term").checkpoint()
    n_docs = F.lit(float(lines.count()))
    idf = text.term_counts(rows, LINE_KEYS, weight="n_copies").select("term", F.log(n_docs / F.col("df")).alias("idf"))
    keywords = text.extract_keywords(rows, idf, LINE_KEYS, top_k, default=0.0)
    return expand_copies(keywords).select("post_id", "rank", "term", "weight")


def keyword_trend_by_day(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` keywords of each topic and day whose share of posts rises most against the day before.

    Returns ``post_date, topic, rank, term, n_posts, share, previous_share, rise``. A day
    whose topic has no posts on the day before has no rows. Posts are counted by day, topic
    and term once; both days' shares come from those counts.
    """
    from postlytics.plans.ingest import posts as ingested

    shared_dir(spark)
    found = with_keywords(spark, tables, ingested(spark, tables))
    # Each post has one first row, also one without keywords.
    counts = (
        found.select("post_date", "topic", F.posexplode_outer("keywords.term").alias("rank", "term"))
        .groupBy("post_date", "topic", "term")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.coalesce("rank", F.lit(0)) == 0).alias("firsts"))
        .checkpoint()
    )
    days = counts.groupBy("post_date", "topic").agg(F.sum("firsts").alias("posts"))
    shares = (
        counts.where(F.col("term").isNotNull())
        .join(bounded_broadcast(days), ["post_date", "topic"])
        .select("post_date", "topic", "term", "n_posts", share("n_posts", "posts").alias("share"))
    )
    next_day = F.date_add("post_date", 1).alias("post_date")
    before = shares.select(next_day, "topic", "term", F.col("share").alias("previous_share"))
    rises = (
        shares.join(bounded_broadcast(days.select(next_day, "topic")), ["post_date", "topic"], "left_semi")
        .join(before, ["post_date", "topic", "term"], "left")
        .withColumn("previous_share", F.coalesce("previous_share", F.lit(0.0)))
        .withColumn("rise", F.col("share") - F.col("previous_share"))
        .where(F.round("rise", 9) > 0)
    )
    top = ranked_top_per_group(rises, ["post_date", "topic"], k, [F.round("rise", 9).desc(), F.col("term").asc()])
    return top.select("post_date", "topic", "rank", "term", "n_posts", "share", "previous_share", "rise")
