"""Column expressions for the crawl line format.

A crawl line is nine fields joined by the literal ``;;;;`` with no quoting or
escape rule, so a delimiter inside the content shifts the later fields while
the topic stays the *last* field. Everything here is a built-in Spark
expression: it runs inside whole-stage code generation and never leaves the JVM.
Dirty values become nulls (``try_*`` functions) so that ANSI mode never aborts
a job on one bad line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the crawl line format (a literal, no escapes).
SEP = ";;;;"
# Number of fields in a well-formed line.
N_FIELDS = 9
# Format of a clean post time.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Shapes are anchored with \z: Java's $ would also accept a trailing line break.
# A clean post time, exactly 'yyyy-MM-dd HH:mm:ss' in ASCII digits.
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A counter: optional ASCII spaces, optional sign, ASCII digits, optional spaces.
_COUNTER_SHAPE = r"^ *[+-]?[0-9]+ *\z"
# An hour token: optional sign and ASCII digits.
_HOUR_SHAPE = r"^[+-]?[0-9]+\z"
# Leading or trailing Unicode white space (covers tabs and U+3000).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Crawl date and hour inside a source file path: crawl/<yyyy-MM-dd>/<HH>/...
_CRAWL_PATH = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/"


def split_fields(value: Column | str) -> Column:
    """All ``;;;;``-separated parts of a line, empty parts kept."""
    return F.split(_col(value), SEP, -1)


def field(fields: Column | str, i: int) -> Column:
    """Part ``i`` (0-based) of a split line, null when absent."""
    return F.get(_col(fields), i)


def last_field(fields: Column | str) -> Column:
    """The last part of a split line."""
    return F.try_element_at(_col(fields), F.lit(-1))


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def unwrap(c: Column | str) -> Column:
    """Drop the first and last character, whatever they are (empty below two)."""
    c = _col(c)
    return F.substring(c, 2, F.greatest(F.length(c) - 2, F.lit(0)))


def parse_counter(c: Column | str) -> Column:
    """A signed 64-bit counter, or null when the text is not a plain integer."""
    c = _col(c)
    return F.when(c.rlike(_COUNTER_SHAPE), F.trim(c).try_cast("bigint"))


def parse_post_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as timestamp_ntz, null for any other shape or an invalid date."""
    c = _col(c)
    return F.when(c.rlike(_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def post_hour(c: Column | str) -> Column:
    """Integer before the first ':' of the second space-separated token; no range check."""
    token = F.get(F.split(_col(c), " ", -1), 1)
    head = F.get(F.split(token, ":", -1), 0)
    return F.when(head.rlike(_HOUR_SHAPE), head.try_cast("int"))


def crawl_hour(source_file: Column | str) -> Column:
    """Start of the crawl hour named in ``crawl/<date>/<HH>/...`` as timestamp_ntz."""
    s = _col(source_file)
    day = F.regexp_extract(s, _CRAWL_PATH, 1)
    hh = F.regexp_extract(s, _CRAWL_PATH, 2)
    return F.when(day != "", F.concat(day, F.lit(" "), hh, F.lit(":00:00")).try_cast("timestamp_ntz"))


def crawl_date(source_file: Column | str) -> Column:
    """The crawl date named in the source file path."""
    s = _col(source_file)
    day = F.regexp_extract(s, _CRAWL_PATH, 1)
    return F.when(day != "", day.try_cast("date"))


def counter_sum(*counters: Column | str) -> Column:
    """Sum of counters; null when any is null or the sum leaves the 64-bit range."""
    cols = [_col(c) for c in counters]
    total = cols[0]
    for c in cols[1:]:
        total = F.try_add(total, c)
    return total


def md5_prefix_hash(c: Column | str) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 bytes, as an unsigned integer (bigint).

    The same value is ``cast('0x' || substr(md5(s), 1, 8) AS BIGINT)`` in DuckDB,
    so features and splits agree across engines and partitionings.
    """
    return F.conv(F.substring(F.md5(F.encode(_col(c), "UTF-8")), 1, 8), 16, 10).cast("bigint")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """The full hour at or before a timestamp_ntz, whatever the session's time zone."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp_ntz, whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second").cast("bigint")
