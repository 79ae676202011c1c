"""Structured Streaming jobs over crawl line files as they land.

Each job reads a folder of Parquet line files ``(value, source_file)`` as a
file stream with an explicit schema, keeps its progress (and, for stateful
jobs, Spark's state store) under ``<out>/_checkpoint/<job>``, and writes its
output under ``<out>``. Run it again with the same ``out`` and it resumes
after the last committed micro-batch: nothing is lost or counted twice.
``run_*`` functions process every file present (``availableNow``) and
return the job's current result, read back from its output.

Lookup tables (topics, dictionary, stop list, lexicon) are static
DataFrames joined to each micro-batch.

Event-time windows are one hour on ``posted_at`` with a two-hour watermark:
crawl files arrive in crawl-hour order, the watermark in force for a crawl
hour is the largest ``posted_at`` of valid lines of earlier crawl hours
minus two hours, and a line whose window ends at or before it is late.
Spark's own ``withWatermark`` filters late rows with the watermark of the
batch before the previous one and drops them without a trace, so the window
jobs evaluate this rule themselves inside ``foreachBatch``: per crawl hour,
from a small progress table with a row for each crawl hour. The rule is then exact for
any split of the crawl hours into micro-batches, and the dropped lines can be
written as a side output. Window state is a set of mergeable partials (line
counts, maxima, sums) stored per batch id next to the checkpoint.

Jobs without event time merge with min, max, set union or sums, so their
result does not depend on how files are grouped into micro-batches; they
take a day of crawl hours (24 files) per micro-batch by default.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.functions import columns as C
from postlytics.operators.common import ranked_top_per_group
from postlytics.operators.parse import number_lines, parse_lines
from postlytics.operators.validate import POST_COLUMNS, valid_of, with_reasons
from postlytics.plans import classify
from postlytics.plans import sentiment as S
from postlytics.plans import words as W
from postlytics.plans.ingest import CHECKED_LINES_CTE, POSTS_SCHEMA
from postlytics.sources.tables import LINES_SCHEMA, read_topics
from postlytics.streaming.batchlog import BATCH_COLUMN, batch_writer, read_batches, read_latest, write_batch
from postlytics.streaming.engagement import seconds

# Event-time window length and allowed lateness, in seconds.
WINDOW_SECONDS = 3600
LATENESS_SECONDS = 2 * 3600
# Longest pause between two posts of a session, in seconds.
SESSION_PAUSE = 30 * 60

FIRST_SIGHTINGS_SCHEMA = (
    "message_id string, posted_at timestamp_ntz, user_id string, topic string, forward_count bigint, "
    "comment_count bigint, favorite_count bigint, first_crawled_at timestamp_ntz"
)
PROGRESS_SCHEMA = "crawl_seconds bigint, max_seconds bigint"

def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def read_line_stream(spark: SparkSession, source: str, files_per_batch: int = 24) -> DataFrame:
    """Line files under ``source`` as a stream; each micro-batch takes ``files_per_batch`` new files."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .parquet(source)
        .select("value", "source_file", F.input_file_name().alias("stream_file"))
    )


def window_end_seconds(ts: str = "posted_at") -> Column:
    """End of the one-hour window holding ``ts``, in seconds since the epoch."""
    return (F.floor(seconds(ts) / WINDOW_SECONDS) + 1) * WINDOW_SECONDS


def _checkpoint(out: str, job: str) -> str:
    return os.path.join(out, "_checkpoint", job)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(stream: DataFrame, out: str, job: str, write_fn, mode: str = "update"):
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_fn)
        .option("checkpointLocation", _checkpoint(out, job))
        .trigger(availableNow=True)
        .start()
    )


def _valid_stream(spark: SparkSession, source: str, tables: str, files_per_batch: int) -> DataFrame:
    lines = read_line_stream(spark, source, files_per_batch)
    return valid_of(with_reasons(parse_lines(lines), read_topics(spark, tables)))


# ---------------------------------------------------------------- ingest


def _latest_key() -> Column:
    """Smallest for the line the posts table keeps, carrying the post columns."""
    return F.struct(
        F.isnull("crawled_at").alias("k_missing"),
        (-seconds("crawled_at")).alias("k_crawl"),
        (-F.col("counter_sum")).alias("k_sum"),
        F.col("value").alias("k_value"),
        *[F.col(c) for c in POST_COLUMNS if c != "message_id"],
    )


def _quarantine_rows(batch: DataFrame) -> DataFrame:
    """Rejected lines of one micro-batch, copies counted for each stream file."""
    rejected = batch.where(F.col("reasons") != "")
    return rejected.groupBy("value", "source_file", "reasons", "stream_file").agg(F.count(F.lit(1)).alias("n"))


def run_ingest(
    spark: SparkSession, source: str, tables: str, out: str, files_per_batch: int = 24
) -> tuple[DataFrame, DataFrame]:
    """Validate, quarantine and upsert posts as files land; returns ``(posts, quarantine)``.

    Two queries share the source. The quarantine query stores each batch's
    rejected lines with their copy counts. The posts query keeps one state row
    per message id in the state store, the smallest ``(-crawl hour, -counter
    sum, line)`` key, so an older crawl never replaces a newer one and a
    batch seen twice changes nothing; every micro-batch upserts the posts it
    touched.
    """
    lines = read_line_stream(spark, source, files_per_batch)
    checked = with_reasons(parse_lines(lines, ["stream_file"]), read_topics(spark, tables))
    quarantine_q = _start(
        checked, out, "quarantine", batch_writer(os.path.join(out, "quarantine"), _quarantine_rows), mode="append"
    )
    posts_state = valid_of(checked).groupBy("message_id").agg(F.min(_latest_key()).alias("_post"))
    posts_q = _start(posts_state, out, "posts", batch_writer(os.path.join(out, "posts")))
    _run(quarantine_q)
    _run(posts_q)
    return read_ingested_posts(spark, out), read_quarantine(spark, out)


def read_ingested_posts(spark: SparkSession, out: str) -> DataFrame:
    """The current posts table of :func:`run_ingest`: one row per message id."""
    schema = f"message_id string, _post struct<{POSTS_SCHEMA.removeprefix('message_id string, ')}>"
    latest = read_latest(spark, os.path.join(out, "posts"), ["message_id"], schema)
    return latest.select("message_id", *[F.col(f"_post.{c}").alias(c) for c in POST_COLUMNS if c != "message_id"])


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Every rejected line of :func:`run_ingest` with its reasons, copies kept.

    The copies of a line are those of the stream file that has most of them, so neither
    the grouping of files into micro-batches nor a file that arrives again changes the table.
    """
    stored = read_batches(spark, os.path.join(out, "quarantine"), "value string, source_file string, reasons string, n bigint")
    per_line = stored.groupBy("value", "source_file", "reasons").agg(F.max("n").alias("n"))
    return per_line.select("value", "source_file", "reasons", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy")).drop(
        "_copy"
    )


# ---------------------------------------------------------------- running topic counts


def run_topic_counts(spark: SparkSession, source: str, out: str, files_per_batch: int = 24) -> DataFrame:
    """Running line counts per unwrapped topic; every line counts. Returns the current counts."""
    counts = parse_lines(read_line_stream(spark, source, files_per_batch)).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n")
    )
    _run(_start(counts, out, "topic_counts", batch_writer(os.path.join(out, "topic_counts"))))
    return read_latest(spark, os.path.join(out, "topic_counts"), ["topic"], "topic string, n bigint")


# ---------------------------------------------------------------- first sightings


def run_dedupe(spark: SparkSession, source: str, tables: str, out: str, files_per_batch: int = 24) -> DataFrame:
    """Each post once, from its first valid line (earliest crawl hour, then smallest line).

    The state store keeps one row per message id with the times of the first and the last
    micro-batch that held it. They are equal only in the micro-batch of the first sighting,
    which is when the post is passed on; later copies and re-crawls emit nothing.
    """
    valid = _valid_stream(spark, source, tables, files_per_batch)
    first = F.struct(
        F.isnull("crawled_at").alias("k_missing"),
        seconds("crawled_at").alias("k_crawl"),
        F.col("value").alias("k_value"),
        "posted_at",
        "user_id",
        "topic",
        "forward_count",
        "comment_count",
        "favorite_count",
        F.col("crawled_at").alias("first_crawled_at"),
    )
    # In a stream, current_timestamp() is the time stored for the micro-batch, the same when it is retried.
    sightings = valid.withColumn("batch_time", F.current_timestamp()).groupBy("message_id").agg(
        F.min(first).alias("_first"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch")
    )
    new_posts = sightings.where(F.col("first_batch") == F.col("last_batch")).select("message_id", "_first.*").drop(
        "k_missing", "k_crawl", "k_value"
    )
    target = os.path.join(out, "dedupe")
    _run(_start(new_posts, out, "dedupe", batch_writer(target)))
    return read_batches(spark, target, FIRST_SIGHTINGS_SCHEMA).drop(BATCH_COLUMN)


# ---------------------------------------------------------------- tracked watermark (side outputs, batch scoring)


def _latest_by_crawl_hour(batch: DataFrame) -> DataFrame:
    """``crawl_seconds, max_seconds``: the largest ``posted_at`` of each crawl hour's lines."""
    return batch.groupBy(seconds("crawled_at").alias("crawl_seconds")).agg(F.max(seconds("posted_at")).alias("max_seconds"))


def _watermarks(hours: DataFrame) -> DataFrame:
    """``crawl_seconds, watermark``: what is in force for each crawl hour; the window runs over a row for each."""
    earlier = Window.orderBy("crawl_seconds").rowsBetween(Window.unboundedPreceding, -1)
    return (
        hours.groupBy("crawl_seconds")
        .agg(F.max("max_seconds").alias("m"))
        .select("crawl_seconds", (F.max("m").over(earlier) - LATENESS_SECONDS).alias("watermark"))
    )


def _with_watermark(spark: SparkSession, progress: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Add ``watermark`` (seconds, null before any data): the rule evaluated per crawl hour.

    A line's watermark is the largest ``posted_at`` of valid lines crawled in
    earlier crawl hours, minus the lateness. The progress table holds that maximum
    for each crawl hour, so an hour whose files come in several micro-batches is
    treated as one, and so are several hours in one micro-batch.
    """
    stored = read_batches(spark, progress, PROGRESS_SCHEMA).where(F.col(BATCH_COLUMN) < batch_id)
    marks = _watermarks(stored.select("crawl_seconds", "max_seconds").unionByName(_latest_by_crawl_hour(batch)))
    return batch.join(F.broadcast(marks), seconds("crawled_at").eqNullSafe(F.col("crawl_seconds")), "left").drop(
        "crawl_seconds"
    )


def _record_progress(progress: str, batch_id: int, batch: DataFrame) -> None:
    write_batch(_latest_by_crawl_hour(batch), progress, batch_id)


def _is_late() -> Column:
    return F.coalesce(window_end_seconds() <= F.col("watermark"), F.lit(False))


def _closed_until(spark: SparkSession, progress: str, batch_id: int | None = None) -> int | None:
    """Windows that end by this second are final after ``batch_id`` (default: the last micro-batch).

    It is the watermark of the latest crawl hour, of which more files may still come.
    """
    stored = read_batches(spark, progress, PROGRESS_SCHEMA)
    if batch_id is not None:
        stored = stored.where(F.col(BATCH_COLUMN) <= batch_id)
    latest = _watermarks(stored).orderBy(F.col("crawl_seconds").desc_nulls_last()).first()
    return latest["watermark"] if latest else None


def _ends_after(second: int | None) -> Column:
    """Whether a stored window ends after ``second`` (every window does when it is None)."""
    if second is None:
        return F.lit(True)
    # Compared as a plain column, so that the Parquet scan skips row groups of other hours.
    return F.col("window_start") > F.timestamp_add("SECOND", F.lit(second - WINDOW_SECONDS), _ntz_epoch())


def _window_job(
    spark: SparkSession,
    source: str,
    tables: str,
    out: str,
    job: str,
    files_per_batch: int,
    partial: Callable[[DataFrame], DataFrame],
    partial_schema: str,
    finish: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run an event-time job and return its windows, final and still open ones.

    Each micro-batch's accepted lines go through ``partial`` into ``<out>/<job>``.
    Windows that the watermark has then passed are emitted once: ``finish`` turns their
    partial rows into result rows, stored in ``<out>/<job>_final``. Files must arrive in
    crawl-hour order; a file of an earlier hour no longer changes windows that are final.
    """
    progress = os.path.join(out, f"{job}_progress")
    partials = os.path.join(out, job)
    final = os.path.join(out, f"{job}_final")
    closed: dict[int, int | None] = {}  # by micro-batch of this run, so that each reads the progress once

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # parsed once for the maxima, the windows and the progress
        accepted = _with_watermark(spark, progress, batch, batch_id).where(~_is_late())
        write_batch(partial(accepted), partials, batch_id)
        _record_progress(progress, batch_id, batch)
        batch.unpersist()
        before = closed.pop(batch_id - 1) if closed else _closed_until(spark, progress, batch_id - 1)
        closed[batch_id] = now = _closed_until(spark, progress, batch_id)
        if now != before:
            stored = read_batches(spark, partials, partial_schema)
            write_batch(finish(stored.where(_ends_after(before) & ~_ends_after(now))), final, batch_id)

    _run(_start(_valid_stream(spark, source, tables, files_per_batch), out, job, handle, mode="append"))
    still_open = finish(read_batches(spark, partials, partial_schema).where(_ends_after(_closed_until(spark, progress))))
    emitted = read_batches(spark, final, still_open.schema.simpleString()[len("struct<") : -1].replace(":", " "))
    return emitted.drop(BATCH_COLUMN).unionByName(still_open)


def _window_start() -> Column:
    return C.hour_start("posted_at").alias("window_start")


def run_hourly_topic_windows(
    spark: SparkSession, source: str, tables: str, out: str, files_per_batch: int = 24
) -> DataFrame:
    """Accepted lines per one-hour window and topic: ``(window_start, window_end, topic, n_lines, n_posts)``.

    Each micro-batch stores line counts per window, topic and post; the
    result adds them up per post and counts the posts, so distinct posts are
    exact without keeping every id of a window in one place.
    """

    def partial(accepted: DataFrame) -> DataFrame:
        return accepted.groupBy(_window_start(), "topic", "message_id").agg(F.count(F.lit(1)).alias("n"))

    def finish(stored: DataFrame) -> DataFrame:
        per_post = stored.groupBy("window_start", "topic", "message_id").agg(F.sum("n").alias("n"))
        return per_post.groupBy(
            "window_start", F.timestamp_add("HOUR", F.lit(1), "window_start").alias("window_end"), "topic"
        ).agg(F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_posts"))

    schema = "window_start timestamp_ntz, topic string, message_id string, n bigint"
    return _window_job(spark, source, tables, out, "hourly_windows", files_per_batch, partial, schema, finish)


def run_top_posts_per_hour(
    spark: SparkSession, source: str, tables: str, out: str, k: int = 3, files_per_batch: int = 24
) -> DataFrame:
    """The k most engaging posts of each one-hour window, from accepted lines only.

    A post's score in a window is its largest counter sum among accepted
    lines; each micro-batch stores per-window, per-post maxima, and the
    ranking keeps k rows per window with a map-side group limit.
    """

    def partial(accepted: DataFrame) -> DataFrame:
        return accepted.groupBy(_window_start(), "message_id").agg(
            F.max("counter_sum").cast("bigint").alias("score"), F.max("topic").alias("topic")
        )

    def finish(stored: DataFrame) -> DataFrame:
        per_post = stored.groupBy("window_start", "message_id").agg(
            F.max("score").alias("score"), F.max("topic").alias("topic")
        )
        top = ranked_top_per_group(per_post, ["window_start"], k, [F.col("score").desc(), F.col("message_id").asc()])
        return top.select("window_start", "rank", "message_id", "topic", "score")

    schema = "window_start timestamp_ntz, message_id string, score bigint, topic string"
    return _window_job(spark, source, tables, out, "top_posts_per_hour", files_per_batch, partial, schema, finish)


def run_late_lines(spark: SparkSession, source: str, tables: str, out: str, files_per_batch: int = 24) -> DataFrame:
    """Every valid line dropped as late, with the watermark it missed (the windows' side output)."""
    progress = os.path.join(out, "late_progress")
    late_path = os.path.join(out, "late_lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        marked = _with_watermark(spark, progress, batch, batch_id)
        late = marked.where(_is_late()).select(
            "value", "source_file", "posted_at", F.timestamp_add("SECOND", F.col("watermark"), _ntz_epoch()).alias("watermark")
        )
        write_batch(late, late_path, batch_id)
        _record_progress(progress, batch_id, batch)
        batch.unpersist()

    _run(_start(_valid_stream(spark, source, tables, files_per_batch), out, "late_lines", handle, mode="append"))
    stored = read_batches(
        spark, late_path, "value string, source_file string, posted_at timestamp_ntz, watermark timestamp_ntz"
    )
    return stored.select("value", "source_file", "posted_at", "watermark")


def run_sentiment_windows(
    spark: SparkSession, source: str, tables: str, out: str, files_per_batch: int = 24
) -> DataFrame:
    """Mean lexicon sentiment per one-hour window and topic, from accepted lines only.

    Each micro-batch scores its accepted lines with the batch text operators
    (segmentation, stop list, lexicon) in the tasks that read them, and stores
    additive partial sums per window and topic: only those are shuffled.
    """
    cutter, polarity = W.cutter(spark, tables), S.polarities(spark, tables)

    def partial(accepted: DataFrame) -> DataFrame:
        lines = accepted.select("topic", _window_start(), "content")
        scored = S.score_lines(lines, cutter, polarity, ["window_start", "topic"])
        return scored.groupBy("window_start", "topic").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum("score").alias("score_sum"), F.count_if(F.col("score") > 0).alias("n_positive")
        )

    def finish(stored: DataFrame) -> DataFrame:
        totals = stored.groupBy("window_start", "topic").agg(
            F.sum("n_lines").cast("bigint").alias("n_lines"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("n_positive").alias("n_positive"),
        )
        return totals.select(
            "window_start",
            "topic",
            "n_lines",
            (F.col("score_sum") / F.col("n_lines")).alias("mean_sentiment"),
            (F.col("n_positive") / F.col("n_lines")).alias("positive_share"),
        )

    schema = "window_start timestamp_ntz, topic string, n_lines bigint, score_sum bigint, n_positive bigint"
    return _window_job(spark, source, tables, out, "sentiment_windows", files_per_batch, partial, schema, finish)


# ---------------------------------------------------------------- sessions


def _with_sessions(lines: DataFrame) -> DataFrame:
    """Add ``session_start`` and ``session_end`` to lines with ``user_id, posted_at`` and ``reach``.

    ``reach`` is the earliest second that a line can be joined to. A session begins where
    neither that line nor any later one reaches back to the line before. Windows run over an
    account's distinct seconds, however many lines share one.
    """
    moments = lines.groupBy("user_id", "posted_at").agg(F.min("reach").alias("reach"))
    back = Window.partitionBy("user_id").orderBy(F.col("posted_at").desc())
    reached = F.min("reach").over(back.rowsBetween(Window.unboundedPreceding, 0))
    opens = F.coalesce(reached > F.lead(seconds("posted_at")).over(back), F.lit(True))
    onward = Window.partitionBy("user_id").orderBy("posted_at").rowsBetween(Window.unboundedPreceding, 0)
    started = moments.withColumn("opens", opens).withColumn("session_start", F.max(F.when(F.col("opens"), F.col("posted_at"))).over(onward))
    ended = started.withColumn("session_end", F.max("posted_at").over(Window.partitionBy("user_id", "session_start")))
    return lines.join(ended.drop("reach", "opens"), ["user_id", "posted_at"])


def _session_rows(lines: DataFrame) -> DataFrame:
    session = ["user_id", "session_start", "session_end"]
    per_post = lines.groupBy(*session, "message_id").agg(F.sum("n").alias("n"))
    return per_post.groupBy(*session).agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_posts"))


def run_user_sessions(spark: SparkSession, source: str, tables: str, out: str, files_per_batch: int = 24) -> DataFrame:
    """Each account's posting sessions: ``user_id, session_start, session_end, n_lines, n_posts``.

    A pause of more than 30 minutes ends a session. It is closed for good once the watermark is
    30 minutes past its end, and is then emitted once, to ``<out>/user_sessions``; a line that
    could only belong to closed sessions is late and dropped. The lines of open sessions, one row
    for each post and second, are carried from micro-batch to micro-batch in ``<out>/user_sessions_open``.
    The result holds the closed sessions and those still open after the last file.
    """
    progress, closed_path, open_path = (os.path.join(out, f"user_sessions{part}") for part in ("_progress", "", "_open"))
    keys = ["user_id", "posted_at", "message_id"]
    open_schema = "user_id string, posted_at timestamp_ntz, message_id string, n bigint, reach bigint"
    closed_schema = "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, n_lines bigint, n_posts bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        marked = _with_watermark(spark, progress, batch, batch_id)
        # Sessions that ended by ``gone`` were closed before the line's crawl hour.
        gone, posted = F.col("watermark") - SESSION_PAUSE, seconds("posted_at")
        timely = marked.where(F.coalesce(posted > gone, F.lit(True)))
        new = timely.select(*keys, F.lit(1).cast("bigint").alias("n"), F.greatest(posted - SESSION_PAUSE, gone + 1).alias("reach"))
        held = read_batches(spark, open_path, open_schema).where(F.col(BATCH_COLUMN) == batch_id - 1).drop(BATCH_COLUMN)
        lines = held.unionByName(new).groupBy(*keys).agg(F.sum("n").alias("n"), F.min("reach").alias("reach"))
        lines = _with_sessions(lines).persist()
        _record_progress(progress, batch_id, batch)
        now = _closed_until(spark, progress, batch_id)
        over = F.lit(False) if now is None else seconds("session_end") + SESSION_PAUSE <= now
        write_batch(_session_rows(lines.where(over)), closed_path, batch_id)
        write_batch(lines.where(~over).select(*keys, "n", "reach"), open_path, batch_id)
        lines.unpersist()
        batch.unpersist()

    _run(_start(_valid_stream(spark, source, tables, files_per_batch), out, "user_sessions", handle, mode="append"))
    closed, still_open = read_batches(spark, closed_path, closed_schema), read_batches(spark, open_path, open_schema)
    # A micro-batch that leaves no session open has closed some, unless there were none.
    last = closed.select(BATCH_COLUMN).unionByName(still_open.select(BATCH_COLUMN)).agg(F.max(BATCH_COLUMN)).first()[0]
    rest = _with_sessions(still_open.where(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN))
    return closed.drop(BATCH_COLUMN).unionByName(_session_rows(rest))


# ---------------------------------------------------------------- labelling new posts


def run_label_new_posts(
    spark: SparkSession, source: str, tables: str, model_dir: str, out: str, files_per_batch: int = 24
) -> DataFrame:
    """Label new lines as they land with the stored twelve-class model under ``model_dir``.

    The model and its IDF are read once, before the stream starts, and joined
    to every micro-batch. Each distinct line is scored once per batch with its
    copy count; post ids are numbered over all stored lines when the result is
    read, so they follow line order, not arrival order.
    """
    model = spark.read.parquet(os.path.join(model_dir, "model")).cache()
    idf = spark.read.parquet(os.path.join(model_dir, "idf")).cache()
    labelled_path = os.path.join(out, "labelled_lines")
    keys = ["message_id", "line", "source_file"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.groupBy("value", "source_file").agg(F.count(F.lit(1)).alias("n_copies"))
        parsed = parse_lines(lines.select("value", "source_file")).withColumnRenamed("value", "line")
        labelled = classify.score_new_posts(spark, tables, parsed, model, idf, keys)
        write_batch(
            labelled.withColumnRenamed("line", "value")
            .join(lines, ["value", "source_file"])
            .select("value", "source_file", "n_copies", "predicted_class_id", "predicted_topic"),
            labelled_path,
            batch_id,
        )

    _run(_start(read_line_stream(spark, source, files_per_batch), out, "label_new_posts", handle, mode="append"))
    stored = read_batches(
        spark, labelled_path, "value string, source_file string, n_copies bigint, predicted_class_id bigint, predicted_topic string"
    )
    copies = stored.select("value", "source_file", F.explode(F.sequence(F.lit(1), F.col("n_copies"))).alias("_c")).drop("_c")
    labels = stored.select("value", "source_file", "predicted_class_id", "predicted_topic").dropDuplicates(
        ["value", "source_file"]
    )
    return number_lines(copies).join(labels, ["value", "source_file"]).select(
        "post_id", "message_id", "predicted_class_id", "predicted_topic"
    )


# ---------------------------------------------------------------- DuckDB statements
#
# DuckDB statements for the final results of the event-time jobs, with the
# lateness rule evaluated per crawl hour over the whole line table.

_ACCEPTED = (
    "WITH "
    + CHECKED_LINES_CTE
    + """,
hour_max AS (SELECT crawled_at, max(posted_at) AS m FROM valid GROUP BY crawled_at),
marks AS (
  SELECT crawled_at,
         max(m) OVER (ORDER BY crawled_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark
  FROM hour_max
),
windowed AS (
  SELECT v.*, k.watermark, date_trunc('hour', v.posted_at) AS window_start,
         date_trunc('hour', v.posted_at) + INTERVAL 1 HOUR AS window_end
  FROM valid v JOIN marks k USING (crawled_at)
),
accepted AS (SELECT * FROM windowed WHERE watermark IS NULL OR window_end > watermark)"""
)

HOURLY_TOPIC_WINDOWS_SQL = (
    _ACCEPTED
    + """
SELECT window_start, window_end, topic, count(*) AS n_lines, count(DISTINCT message_id) AS n_posts
FROM accepted GROUP BY ALL"""
)

LATE_LINES_SQL = (
    _ACCEPTED
    + """
SELECT value, source_file, posted_at, watermark FROM windowed WHERE watermark IS NOT NULL AND window_end <= watermark"""
)

TOP_POSTS_PER_HOUR_SQL = (
    _ACCEPTED
    + """,
per_post AS (SELECT window_start, message_id, max(topic) AS topic, CAST(max(counter_sum) AS BIGINT) AS score FROM accepted GROUP BY ALL)
SELECT window_start, CAST(rank AS INTEGER) AS rank, message_id, topic, score
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, message_id) - 1 AS rank FROM per_post)
WHERE rank < 3"""
)

USER_SESSIONS_SQL = (
    _ACCEPTED
    + """,
timely AS (
  SELECT *, greatest(posted_at - INTERVAL 30 MINUTE, watermark - INTERVAL 30 MINUTE + INTERVAL 1 SECOND) AS reach
  FROM windowed WHERE watermark IS NULL OR posted_at + INTERVAL 30 MINUTE > watermark
),
steps AS (
  SELECT *, coalesce(min(reach) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) > lag(posted_at) OVER w, true) AS opens
  FROM timely WINDOW w AS (PARTITION BY user_id ORDER BY posted_at, value, source_file)
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY posted_at, value, source_file ROWS UNBOUNDED PRECEDING) AS session FROM steps
)
SELECT user_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS n_lines, count(DISTINCT message_id) AS n_posts
FROM numbered GROUP BY user_id, session"""
)

SENTIMENT_WINDOWS_SQL = (
    _ACCEPTED
    + """,
accepted_ids AS (SELECT *, CAST(row_number() OVER () AS VARCHAR) AS line_id FROM accepted),"""
    + W.text_ctes("SELECT line_id AS post_id, content FROM accepted_ids")
    + """
SELECT a.window_start, a.topic, count(*) AS n_lines, avg(s.score) AS mean_sentiment,
       count(*) FILTER (WHERE s.score > 0) / count(*) AS positive_share
FROM accepted_ids a JOIN sentiment s ON s.post_id = a.line_id GROUP BY ALL"""
)

DEDUPE_POSTS_SQL = (
    "WITH "
    + CHECKED_LINES_CTE
    + """
SELECT message_id, posted_at, user_id, topic, forward_count, comment_count, favorite_count, crawled_at AS first_crawled_at
FROM valid QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY crawled_at, value) = 1"""
)
