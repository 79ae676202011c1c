"""Parse crawl lines into typed post rows.

``parse_lines`` is a pure projection (no shuffle): every line becomes one row
with its fields picked by position and dirty values turned into nulls.

``number_lines`` gives every line a unique ``post_id`` = ``message_id#n``, where
lines sharing a message id are numbered 1, 2, ... by ascending
``(value, source_file)``. It first collapses exact copies with a partial
aggregate (a group of copies, however large, becomes one row before any
shuffle), numbers the collapsed rows with a running sum per message id and
expands the copies again. ``parse_distinct_lines`` stops before the
expansion: text jobs segment each distinct line once and expand its copies
only in their output. Both results are hash-partitioned by ``message_id``;
later per-line steps (segmentation, keyword ranking) group by keys that start
with ``message_id`` and reuse that partitioning without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import columns as C

PARSED_COLUMNS = [
    "post_id",
    "message_id",
    "posted_at",
    "hour",
    "content",
    "client",
    "forward_count",
    "comment_count",
    "favorite_count",
    "user_id",
    "topic_raw",
    "topic",
    "n_fields",
    "source_file",
]


def parsed_fields(value: str = "value") -> dict:
    """Typed columns of a crawl line by name, computed from its ``value`` alone."""
    parts = C.split_fields(value)
    time_text = C.field(parts, 1)
    topic_raw = C.strip_unicode(C.last_field(parts))
    return {
        "message_id": C.field(parts, 0),
        "posted_at": C.parse_post_time(time_text),
        "hour": C.post_hour(time_text),
        "content": C.unwrap(C.field(parts, 2)),
        "client": C.field(parts, 3),
        "forward_count": C.parse_counter(C.field(parts, 4)),
        "comment_count": C.parse_counter(C.field(parts, 5)),
        "favorite_count": C.parse_counter(C.field(parts, 6)),
        "user_id": C.field(parts, 7),
        "topic_raw": topic_raw,
        "topic": C.unwrap(topic_raw),
        "n_fields": F.size(parts).cast("int"),
    }


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per line, without a post id (a narrow projection, no shuffle).

    Columns: value, source_file, those named in ``keep`` and the fields of
    :data:`PARSED_COLUMNS` except ``post_id``.
    """
    fields = [c.alias(name) for name, c in parsed_fields("value").items()]
    return lines.select("value", "source_file", *keep, *fields)


def collapse_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line: ``(value, source_file, message_id, first, n_copies)``.

    Copies of a line get the post ids ``message_id#first`` ... ``#first + n_copies - 1``.
    Exact copies collapse in a map-side partial aggregate, so a hot group of
    copies, however large, is one row before the shuffle by message id; the
    numbering window then sees one row per distinct line of a message id.
    """
    groups = (
        lines.groupBy("value", "source_file")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .withColumn("message_id", C.field(C.split_fields("value"), 0))
    )
    w = (
        Window.partitionBy("message_id")
        .orderBy("value", "source_file")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return groups.withColumn("first", F.sum("n_copies").over(w) - F.col("n_copies") + 1)


def post_id_of(message_id: str = "message_id", occurrence: str = "occurrence") -> F.Column:
    """``message_id#occurrence``."""
    return F.concat(F.col(message_id), F.lit("#"), F.col(occurrence).cast("string"))


def expand_copies(df: DataFrame) -> DataFrame:
    """Replace ``first, n_copies`` by one row per copy with its ``post_id``.

    Used after the per-line work, so copies of a line share all the work done
    before and only the output rows multiply.
    """
    occurrences = F.sequence(F.col("first"), F.col("first") + F.col("n_copies") - 1)
    rest = [c for c in df.columns if c not in ("first", "n_copies")]
    return df.select(*rest, F.explode(occurrences).alias("occurrence")).select(
        *rest, post_id_of().alias("post_id")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``(value, source_file, message_id, post_id)`` for every line, copies kept."""
    return expand_copies(collapse_lines(lines)).select("value", "source_file", "message_id", "post_id")


def parse_distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines parsed once, with ``line_id`` (the post id of the first copy), ``first`` and ``n_copies``.

    The per-line text jobs run on this table and expand copies at the end.
    """
    collapsed = collapse_lines(lines)
    fields = [c.alias(name) for name, c in parsed_fields("value").items() if name != "message_id"]
    return collapsed.select(
        "message_id",
        post_id_of("message_id", "first").alias("line_id"),
        "first",
        "n_copies",
        "value",
        "source_file",
        *fields,
    )


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Every line as a typed post row with a unique ``post_id`` (columns :data:`PARSED_COLUMNS`)."""
    numbered = number_lines(lines)
    fields = [c.alias(name) for name, c in parsed_fields("value").items() if name != "message_id"]
    return numbered.select("post_id", "message_id", "value", "source_file", *fields).select(
        *PARSED_COLUMNS, "value"
    )
