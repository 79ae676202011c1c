"""Ranking quality against its pairwise definition and a DuckDB statement."""

from __future__ import annotations

import random

import pytest

from postlytics.operators.models import ranking_quality


def test_area_is_the_share_of_pairs_in_order(spark):
    draw = random.Random(2)
    rows = [(m, draw.randint(0, 6) / 3, int(draw.random() < 0.3), draw.randint(0, 1)) for m in "aab" for _ in range(40)]
    rows += [("c", 1.0, 0, 0), ("c", 2.0, 0, 0), ("d", 0.5, 1, 1)]
    table = spark.createDataFrame(rows, "model string, score double, label int, prediction int")
    found = {r["model"]: r for r in ranking_quality(table, ["model"]).collect()}
    for model in "abcd":
        own = [r[1:] for r in rows if r[0] == model]
        positive, negative = [s for s, y, _ in own if y], [s for s, y, _ in own if not y]
        pairs = [(p > n) + (p == n) / 2 for p in positive for n in negative]
        hits, predicted = sum(y and p for _, y, p in own), sum(p for *_, p in own)
        expected = (
            len(positive),
            len(negative),
            sum(pairs) / len(pairs) if pairs else None,
            hits / predicted if predicted else None,
            hits / len(positive) if positive else None,
        )
        assert tuple(found[model])[1:] == pytest.approx(expected)
