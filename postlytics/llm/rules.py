"""Quality rules whose cutoffs come from labelled documents, with a proven bound on the good ones they reject."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.batches import SPACE, slices, utf8, written
from postlytics.operators.common import bounded_broadcast
from postlytics.sources.tables import read_table

#: At most this share of the good documents of a stratum is rejected, with this probability for all strata together.
FALSE_REJECTION, CONFIDENCE = 0.05, 0.95
#: Good labelled documents from which a stratum has cutoffs of its own.
STRATUM_GOOD = 400
#: A cutoff is worth it if it rejects this many junk documents for each good one.
JUNK_FOR_GOOD = 10

#: What each rule looks at, in whole percent (characters a word for the last); high levels are bad.
RULES = {
    "symbols": "100 * n_symbols div greatest(word_chars, 1)",
    "repeated_words": "100 * n_repeat_words div greatest(n_words, 1)",
    "repeated_lines": "100 * n_dup_lines div greatest(n_lines, 1)",
    "long_words": "word_chars div greatest(n_words, 1)",
}
LEVELS = 101
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

SYMBOL = np.zeros(256, bool)
SYMBOL[[*b"#*$%&|<>"]] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """For each text, its words that lie in a window of five found twice or more in that text.

    Windows are compared exactly: numbers stand for words, then for pairs, fours and
    fives of them. Each text numbers its words apart, so windows of two texts never match.
    """
    codes, used = [], 0
    for text in words:
        own: dict[bytes, int] = {}
        codes.append(np.array([own.setdefault(w, len(own)) for w in text], np.int64) + used)
        used += len(own)
    ends = np.cumsum([0, *map(len, codes)])
    one = np.concatenate(codes) if codes else np.empty(0, np.int64)
    covered = np.zeros(len(one), np.int64)
    if len(one) >= 5:
        two = _joined(one[:-1], one[1:])
        five = _joined(_joined(two[:-2], two[2:])[:-1], one[4:])
        again = np.bincount(five)[five] > 1
        for shift in range(5):
            covered[shift : shift + len(again)] |= again
    return np.diff(np.r_[0, np.cumsum(covered)][ends])


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for each distinct pair ``a[i], b[i]``."""
    return pd.factorize(a * (int(b.max()) + 1) + b)[0]


def counts(texts: pa.Array) -> np.ndarray:
    """``COUNTS`` of each text, a column for each."""
    text, ends = utf8(texts)
    solid = ~SPACE[text]
    found = np.zeros((len(COUNTS), len(texts)), np.int64)
    for row, flags in ((1, solid & (text & 0xC0 != 0x80)), (2, SYMBOL[text])):
        found[row] = np.diff(np.r_[0, np.cumsum(flags)][ends])
    for a, b in slices(ends):
        bodies = [text[ends[i] : ends[i + 1]].tobytes() for i in range(a, b)]
        words = [body.split() for body in bodies]
        lines = [[line for line in body.split(b"\n") if line.strip()] for body in bodies]
        found[0, a:b] = [len(w) for w in words]
        found[3, a:b] = [len(n) for n in lines]
        found[4, a:b] = [len(n) - len(set(n)) for n in lines]
        found[5, a:b] = repeated_words(words)
    return found


def measured(docs: DataFrame, stratum: str) -> DataFrame:
    """``doc_id, stratum, side`` and ``COUNTS`` of every document; copies of a text share a side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[:3], *map(pa.array, counts(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "stratum", "side", *COUNTS])

    text = F.col("text").cast("string")
    side = F.pmod(F.xxhash64(text), F.lit(2)).cast("int")
    rows = docs.select(F.col("doc_id").cast("long"), F.col(stratum).cast("string").alias("stratum"), side.alias("side"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, stratum string, side int, " + ", ".join(f"{c} long" for c in COUNTS))


def proven(lost: int, good: int, limit: float, doubt: float) -> bool:
    """Whether ``lost`` of ``good`` documents prove a rejection rate of at most ``limit``.

    Exact binomial test: at a rate of ``limit``, so few losses have at most the probability ``doubt``.
    """
    if lost >= limit * good:
        return False
    ways = lgamma(good + 1) - lgamma(lost + 1) - lgamma(good - lost + 1)
    term = total = exp(ways + lost * log(limit) + (good - lost) * log1p(-limit))
    while lost > 0 and term > total * 1e-17:
        term *= lost / (good - lost + 1) * (1 - limit) / limit
        total += term
        lost -= 1
    return total <= doubt


def best_cutoff(good: np.ndarray, junk: np.ndarray) -> tuple[int, int]:
    """Gain and level of the cutoff that rejects the most junk for its losses, given documents by level.

    Of equal cutoffs the middle one is taken, to keep away from both kinds.
    """
    gain = np.cumsum((junk - JUNK_FOR_GOOD * good)[::-1])[::-1][1:]  # level 0 is never rejected
    best = np.flatnonzero(gain == gain.max())
    run = best[: np.argmax(np.diff(best, append=-1) != 1) + 1]
    return int(gain.max()), int(run[len(run) // 2]) + 1


def proposals(labelled: DataFrame) -> DataFrame:
    """``stratum``, and for each rule the level it rejects from and its place in the order of testing.

    Both come from the documents of side 0, by the junk that a cutoff catches for its
    losses. Only counts by stratum, rule and level reach the driver.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("level")) for rule in RULES]))
    seen = labelled.where("side = 0").select("stratum", "good", levels.alias("at"))
    shapes: dict[str | None, dict[str, np.ndarray]] = {}
    for r in seen.groupBy("stratum", "good", "at.rule", "at.level").count().collect():
        shape = shapes.setdefault(r["stratum"], {}).setdefault(r["rule"], np.zeros((2, LEVELS), np.int64))
        shape[int(r["good"]), r["level"]] = r["count"]
    rows = []
    for stratum, rules in shapes.items():
        found = {rule: best_cutoff(good, junk) for rule, (junk, good) in rules.items()}
        order = sorted((rule for rule, (gain, _) in found.items() if gain > 0), key=lambda rule: (-found[rule][0], rule))
        rows.append((stratum, *[(found[rule][1], order.index(rule)) if rule in order else None for rule in RULES]))
    schema = "stratum string, " + ", ".join(f"{rule}_from struct<level: long, step: int>" for rule in RULES)
    return labelled.sparkSession.createDataFrame(rows, schema)


def first_hit() -> Column:
    """The step of the first rule that rejects a document joined with its stratum's cutoffs, null if none does."""
    return F.least(*[F.when(F.col(rule) >= F.col(f"{rule}_from.level"), F.col(f"{rule}_from.step")) for rule in RULES])


def proven_steps(labelled: DataFrame, proposed: DataFrame) -> DataFrame:
    """``stratum, steps``: how many of its proposed rules, in their order, are proven to spare good documents.

    The good documents of side 1, which proposed nothing, test one rule, then two
    together, and so on up to the first failure. Such a fixed sequence needs no
    correction; the tests of the strata share the allowed doubt evenly.
    """
    held_out = labelled.where("side = 1 AND good").withColumnRenamed("stratum", "own")
    hits = held_out.join(F.broadcast(proposed), F.col("own").eqNullSafe(F.col("stratum"))).groupBy("stratum", first_hit().alias("step")).count()
    found: dict[str | None, dict[int | None, int]] = {}
    for r in hits.collect():
        found.setdefault(r["stratum"], {})[r["step"]] = r["count"]
    rows = []
    for stratum, lost_at in found.items():
        good, lost, steps = sum(lost_at.values()), 0, 0
        while steps < len(RULES):
            lost += lost_at.get(steps, 0)
            if not proven(lost, good, FALSE_REJECTION, (1 - CONFIDENCE) / len(found)):
                break
            steps += 1
        rows.append((stratum, steps))
    return labelled.sparkSession.createDataFrame(rows, "stratum string, steps int")


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the counts of each text, ``base_failed``, ``rejected_by`` and ``kept``, a row for each document.

    A document fails the base rules if it has fewer than ten words or repeats more than a
    fifth of them. The others are rejected by the cutoffs in force for their stratum, a
    column of ``docs``: of the good documents there that pass the base rules, at most
    ``FALSE_REJECTION`` are lost, with probability ``CONFIDENCE`` for all strata at once.
    ``labels`` holds ``doc_id, quality`` (1 good, 0 junk; others are not used). Strata with
    fewer than ``STRATUM_GOOD`` good labelled documents, and null, share their cutoffs.
    Where the labels prove nothing, only the base rules reject.

    A null text counts as empty. Repeated rows are documents of their own, other columns
    are ignored, and an empty table gives an empty result.
    """
    rows = measured(docs, stratum).withColumn("base_failed", F.expr(BASE_FAILED))
    rows = written(rows.select("*", *[F.expr(f"least({rule}, {LEVELS - 1})").alias(name) for name, rule in RULES.items()]), "measured-documents")
    marks = labels.where("quality IN (0, 1)").select(F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good"))
    labelled = rows.where("NOT base_failed").join(marks, "doc_id")
    large = labelled.where("good").groupBy(F.col("stratum").alias("large")).count().where(F.col("count") >= STRATUM_GOOD)
    large = bounded_broadcast(written(large.select("large"), "large-strata"))

    def pooled(df: DataFrame) -> DataFrame:
        return df.join(large, F.col("stratum") == F.col("large"), "left").withColumn("stratum", F.col("large")).drop("large")

    labelled = written(pooled(labelled), "labelled-documents")
    proposed = proposals(labelled)
    steps = proven_steps(labelled, proposed).withColumnRenamed("stratum", "tested")
    in_force = proposed.join(steps, F.col("stratum").eqNullSafe(F.col("tested"))).drop("tested").withColumnRenamed("stratum", "own")
    names = F.array(*[F.struct(F.col(f"{rule}_from.step").alias("step"), F.lit(rule).alias("rule")) for rule in RULES])
    judged = pooled(rows).join(F.broadcast(in_force), F.col("stratum").eqNullSafe(F.col("own")), "left")
    hit = F.when(~F.col("base_failed") & (first_hit() < F.col("steps")), first_hit())
    rule = F.get(F.filter(names, lambda at: at["step"] == hit), F.lit(0))["rule"]
    return judged.select("doc_id", *COUNTS, "base_failed", rule.alias("rejected_by")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs by language from the labelled ones."""
    return quality_verdicts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
