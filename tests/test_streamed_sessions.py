"""Streamed sessions against a replay of the lines, crawl hour by crawl hour."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from postlytics.streaming import jobs
from postlytics.streaming.batchlog import read_batches

from .conftest import duckdb_rows, rows_of

PAUSE, LATENESS = timedelta(minutes=30), timedelta(hours=2)


def _replay(hours):
    """Sessions of ``hours``, a list of the ``(user, posted, message)`` lines of each crawl hour."""
    closed, held, latest, late = [], [], None, 0
    for lines in hours:
        mark = latest - LATENESS if latest else datetime.min
        sessions = _cut(held)
        closed += [s for s in sessions if s[-1][1] + PAUSE <= mark]
        held = [line for s in sessions if s[-1][1] + PAUSE > mark for line in s]
        timely = [line for line in lines if line[1] + PAUSE > mark]
        late += len(lines) - len(timely)
        # Sessions that are closed stay apart: only open ones are cut anew.
        held += timely
        latest = max([line[1] for line in lines] + ([latest] if latest else []))
    closed += _cut(held)
    return sorted((s[0][0], s[0][1], s[-1][1], len(s), len({line[2] for line in s})) for s in closed), late


def _cut(lines):
    sessions = []
    for line in sorted(lines):
        if sessions and sessions[-1][-1][0] == line[0] and line[1] - sessions[-1][-1][1] <= PAUSE:
            sessions[-1].append(line)
        else:
            sessions.append([line])
    return sessions


@pytest.fixture(scope="module")
def crawl():
    """Made-up posts of three accounts, crawled up to four hours after posting."""
    draw, start = random.Random(3), datetime(2024, 3, 5, 6)
    hours = []
    for h in range(10):
        lines = []
        for _ in range(14):
            posted = start + timedelta(hours=h) - timedelta(minutes=10 * draw.randint(0, 24))
            lines.append((f"{draw.randint(1, 3):010}", posted, f"{draw.randint(0, 400):016}"))
        hours.append(lines + lines[:1])
    return start, hours


def test_sessions_equal_a_replay_for_any_grouping_of_files(spark, make_tables, tmp_path, crawl):
    start, hours = crawl
    source, rows = str(tmp_path / "source"), []
    for h, lines in enumerate(hours):
        file = f"crawl/{start + timedelta(hours=h):%Y-%m-%d/%H}/shard-0000.txt"
        own = [(f'{m};;;;{t};;;;"text";;;;app;;;;1;;;;1;;;;1;;;;{u};;;;"t1"', file) for u, t, m in lines]
        target = os.path.join(source, f"hour={h}")
        spark.createDataFrame(own, "value string, source_file string").coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (1_000_000 + 10 * h, 1_000_000 + 10 * h))
        rows += own
    folder = make_tables(spark, topic_classes=[("t1", 0)], post_lines=rows)
    expected, late = _replay(hours)
    joined = sorted(s for s in _cut([line for lines in hours for line in lines]))
    assert late > 0 and len(expected) > len(joined)  # some sessions closed before a neighbouring line came
    for files in (1, 4):
        out = str(tmp_path / f"out{files}")
        found = jobs.run_user_sessions(spark, source, folder, out, files_per_batch=files)
        assert sorted(map(tuple, found.collect())) == expected
        emitted = read_batches(spark, os.path.join(out, "user_sessions"))
        assert 0 < emitted.count() < len(expected)
    columns, stated = duckdb_rows(jobs.USER_SESSIONS_SQL, folder)
    assert found.columns == columns and rows_of(found) == stated
