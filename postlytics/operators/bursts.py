"""Bursts: runs of hours in which a topic draws far more than its usual share of posts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Totals closer than this count as equal; the choice with fewer hours then wins.
_EQUAL = 1e-9


def _better(a: tuple[float, int], b: tuple[float, int]) -> bool:
    """Whether ``a`` beats ``b``, both ``(total, hours)``: a larger total, then fewer hours."""
    return a[0] > b[0] + _EQUAL or (a[0] >= b[0] - _EQUAL and a[1] < b[1])


def chosen_hours(gains: np.ndarray, cost: float) -> np.ndarray:
    """Mark the hours of the separate runs with the largest sum of gains, each run costing ``cost``.

    The best choice up to each hour is kept for both states, inside and outside a run, and
    the states are then followed back from the last hour.
    """
    quiet, burst = (0.0, 0), (-math.inf, 0)
    came_from_burst = np.zeros((len(gains), 2), dtype=bool)
    for i, gain in enumerate(gains):
        opened = (quiet[0] - cost, quiet[1])
        stays, closes = not _better(opened, burst), _better(burst, quiet)
        came_from_burst[i] = closes, stays
        total, hours = burst if stays else opened
        quiet, burst = (burst if closes else quiet), (total + gain, hours + 1)
    inside = _better(burst, quiet)
    marks = np.zeros(len(gains), dtype=bool)
    for i in range(len(gains) - 1, -1, -1):
        marks[i] = inside
        inside = came_from_burst[i, int(inside)]
    return marks


def topic_bursts(hourly: DataFrame) -> DataFrame:
    """Every topic in every hour with posts: ``topic, hour_start, n, expected, in_burst``.

    ``hourly`` counts posts as ``topic, hour_start, n`` and is read three times, so store it
    first. A topic's hours form one group: a row for each hour of the crawl, some 9,000 a year.
    """
    totals = hourly.groupBy("topic").agg(F.sum("n").alias("topic_n")).orderBy("topic").collect()  # a row for each topic
    everything = sum(t["topic_n"] for t in totals)
    shares = [F.struct(F.lit(t["topic"]).alias("topic"), F.lit(t["topic_n"] / everything).alias("p")) for t in totals]
    schema = "topic string, hour_start timestamp_ntz, n bigint, expected double, in_burst boolean"
    if not totals:
        return hourly.sparkSession.createDataFrame([], schema)
    hours = hourly.groupBy("hour_start").agg(F.sum("n").alias("d"))
    grid = hours.select("hour_start", "d", F.inline(F.array(*shares))).join(hourly, ["topic", "hour_start"], "left")

    def mark(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour_start")
        gains = series["n"] * math.log(2) - series["d"] * np.log1p(series["p"])
        series["in_burst"] = chosen_hours(gains.to_numpy(), math.log(len(series)))
        series["expected"] = series["d"] * series["p"]
        return series[["topic", "hour_start", "n", "expected", "in_burst"]]

    return grid.fillna(0, ["n"]).groupBy("topic").applyInPandas(mark, schema)
