"""Sessions and engagement by age against DuckDB; bursts, influence and audiences against their definitions."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.operators import audiences, bursts, influence
from postlytics.plans import behaviour
from postlytics.plans.ingest import posts

from .conftest import duckdb_rows, rows_of, tables

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [(behaviour.user_sessions, behaviour.USER_SESSIONS_SQL), (behaviour.engagement_at_ages, behaviour.ENGAGEMENT_AT_AGES_SQL)],
)
def test_matches_duckdb_statement(spark, job, sql, folder):
    df = job(spark, tables(folder))
    columns, expected = duckdb_rows(sql, tables(folder))
    assert df.columns == columns and expected
    assert rows_of(df) == expected


def test_chosen_hours_have_the_largest_total():
    draw = random.Random(3)
    for _ in range(150):
        gains = [draw.choice([-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 3.0]) for _ in range(draw.randint(1, 9))]
        cost = draw.choice([0.0, 0.5, 1.5])

        def rating(marks):
            runs = sum(m and not (i and marks[i - 1]) for i, m in enumerate(marks))
            return round(sum(g for g, m in zip(gains, marks) if m) - cost * runs, 6), -sum(marks)

        best = max(map(rating, itertools.product([False, True], repeat=len(gains))))
        assert rating([bool(m) for m in bursts.chosen_hours(np.array(gains), cost)]) == best


@pytest.mark.parametrize("folder", FOLDERS)
def test_bursts_cover_every_hour_of_every_topic(spark, folder):
    rows = behaviour.topic_bursts(spark, tables(folder)).collect()
    counts = defaultdict(int)
    for r in posts(spark, tables(folder)).select("topic", F.date_trunc("hour", "posted_at").cast("timestamp_ntz").alias("h")).collect():
        counts[r["topic"], r["h"]] += 1
    topics, hours = {t for t, _ in counts}, {h for _, h in counts}
    assert {(r["topic"], r["hour_start"]) for r in rows} == set(itertools.product(topics, hours)) and len(rows) == len(topics) * len(hours)
    assert all(r["n"] == counts.get((r["topic"], r["hour_start"]), 0) for r in rows)
    for topic in topics:
        own = [r for r in rows if r["topic"] == topic]
        assert math.isclose(sum(r["n"] for r in own), sum(r["expected"] for r in own))


def _dense_influence(links):
    """Influence of every account by solving the whole system; ``links`` are pairs of accounts."""
    accounts = sorted({a for link in links for a in link})
    place = {a: i for i, a in enumerate(accounts)}
    passed = np.zeros((len(accounts), len(accounts)))
    for source, name in links:
        passed[place[name], place[source]] = 1
    degree = passed.sum(axis=0)
    passed = np.where(degree > 0, passed / np.maximum(degree, 1), 1 / len(accounts))
    found = np.linalg.solve(np.eye(len(accounts)) - 0.85 * passed, np.full(len(accounts), 0.15))
    return dict(zip(accounts, found))


def test_influence_equals_a_dense_solution(spark):
    # Made-up posts: chains, a repeated link, a name that repeats itself and a circle of names.
    texts = {
        "u1": ["a//@x:b//@y:c//@z:", "//@x:again"],
        "u2": ["//@y://@y://@x:", "no mark"],
        "x": ["//@z://@x:"],
        "u3": ["//@lone:", "//@x:", "//@z://@w:"],
        "u4": [None, ""],
    }
    table = spark.createDataFrame([(u, t) for u, ts in texts.items() for t in ts], "user_id string, content string")
    links = influence.repost_links(table, behaviour.REPOST_MARK).checkpoint()
    pairs = {(("user", r["user_id"]) if r["user_id"] else ("name", r["source"]), ("name", r["name"])) for r in links.collect()}
    assert len(pairs) == links.count() == 11
    expected = _dense_influence(pairs)
    rows = influence.name_influence(links).collect()
    assert {("name", r["name"]) for r in rows} == {a for a in expected if a[0] == "name"}
    for r in rows:
        assert math.isclose(r["influence"], expected["name", r["name"]], rel_tol=1e-6)
        assert r["n_reposters"] == sum(name == ("name", r["name"]) for _, name in pairs)
    assert influence.name_influence(links.limit(0)).count() == 0


def _exact_overlaps(spark, folder):
    days = defaultdict(set)
    for r in posts(spark, folder).select("post_date", "topic", "user_id").collect():
        days[r["post_date"]].add((r["topic"], r["user_id"]))
    found = {}
    for day in days:
        users = defaultdict(set)
        for other, seen in days.items():
            if 0 <= (day - other).days < 7:
                for topic, user in seen:
                    users[topic].add(user)
        for a, b in itertools.combinations_with_replacement(sorted(users), 2):
            found[day, a, b] = len(users[a] | users[b]), len(users[a] & users[b])
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audiences_are_close_to_exact_counts(spark, folder):
    expected = _exact_overlaps(spark, tables(folder))
    rows = behaviour.topic_audience_overlap(spark, tables(folder)).collect()
    assert len(rows) == len(expected)
    for r in rows:
        either, both = expected[r["post_date"], r["topic_a"], r["topic_b"]]
        assert abs(r["n_either"] - either) <= 0.05 * either and abs(r["n_both"] - both) <= 0.05 * either


def test_dates_can_be_added_to_stored_audiences(spark, tmp_path):
    rows = [("2024-03-01", "t", "a"), ("2024-03-01", "t", ""), ("2024-03-02", "t", "a"), ("2024-03-02", "s", "b"), ("2024-03-09", "t", "c")]
    table = spark.createDataFrame(rows, "day string, topic string, user_id string").withColumn("post_date", F.col("day").cast("date"))
    folder = str(tmp_path / "audiences")
    for day in ["2024-03-02", "2024-03-01", "2024-03-09", "2024-03-02"]:
        audiences.store_daily_audiences(table.where(F.col("day") == day), folder)
    daily = audiences.read_daily_audiences(spark, folder)
    found = {(str(r["post_date"]), r["topic_a"], r["topic_b"]): (r["n_either"], r["n_both"]) for r in audiences.trailing_overlaps(daily).collect()}
    assert found == {
        ("2024-03-01", "t", "t"): (2, 2),
        ("2024-03-02", "s", "s"): (1, 1),
        ("2024-03-02", "s", "t"): (3, 0),
        ("2024-03-02", "t", "t"): (2, 2),
        ("2024-03-09", "t", "t"): (1, 1),
    }
    whole = audiences.overlaps(audiences.merged(daily)).where("topic_a = topic_b AND topic_a = 't'").first()
    assert whole["n_either"] == 3
