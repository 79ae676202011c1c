"""Document quality from overlapping heuristics: their accuracies are estimated, then a hashed scorer learns from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.batches import slices, utf8, with_row, word_starts
from postlytics.sources.tables import read_table

#: Buckets of the hashed scorer, and documents it is fitted on at most.
BUCKETS, FITTED_DOCUMENTS = 1024, 5000
#: Documents below this posterior quality are rejected.
REJECT_BELOW = 0.5

#: Each heuristic labeller: the share it looks at, good up to the first limit, bad from the second, else silent.
LABELLERS = {
    "capitals": (0.3, 0.5),  # ASCII letters that are capitals
    "symbols": (0.03, 0.08),  # bytes other than spaces that are symbols
    "repeats": (0.1, 0.3),  # words equal to the one before
    "loops": (0.1, 0.3),  # words equal to the one two before
    "wordless": (0.02, 0.15),  # words without a letter or digit
    "marked": (0.05, 0.3),  # words with two symbols or exclamation marks at their end, or more
}

# Byte classes: 0 space, 1 small letter, 2 capital, 3 digit, 4 sentence mark, 5 symbol, 6 beyond ASCII.
KIND = np.full(256, 5, np.uint8)
KIND[[*b" \t\n\x0b\x0c\r"]] = 0
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 1, 2, 3, 6
KIND[[*b".,;:?'\"()-"]] = 4
SYMBOL = KIND == 5


class Words:
    """Per-word measures of the texts in a buffer, for every row at once."""

    def __init__(self, text: np.ndarray, ends: np.ndarray):
        self.starts = starts = word_starts(text, ends)
        self.rows = np.searchsorted(starts, ends)  # words before each row
        kinds = KIND[text]
        solid = np.r_[0, np.cumsum(kinds != 0, dtype=np.int64)]
        bounds = np.r_[starts, len(text)]
        self.sizes = solid[bounds[1:]] - solid[starts]  # only spaces follow a word before the next begins
        hashes = np.empty(0, np.uint64)
        if len(starts):
            place = np.arange(starts[0], len(text)) - np.repeat(starts, np.diff(bounds))
            codes = (text[starts[0] :].astype(np.uint64) + np.uint64(1)) * _odd(place)
            codes[kinds[starts[0] :] == 0] = 0
            hashes = np.add.reduceat(codes, starts - starts[0])
        nth = np.arange(len(starts)) - np.repeat(self.rows[:-1], np.diff(self.rows))
        self.repeats, self.loops = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
        self.repeats[1:] = (hashes[1:] == hashes[:-1]) & (nth[1:] > 0)
        self.loops[2:] = (hashes[2:] == hashes[:-2]) & (nth[2:] > 1)
        last = starts + self.sizes - 1
        self.first, self.last = kinds[starts], kinds[last]
        self.before = np.where(self.sizes > 1, kinds[np.maximum(last - 1, 0)], 0)
        loud = np.r_[0, np.cumsum(kinds == 2, dtype=np.int64)]
        plain = np.r_[0, np.cumsum((kinds == 1) | (kinds == 3) | (kinds == 6), dtype=np.int64)]
        signs = np.r_[0, np.cumsum(kinds == 5, dtype=np.int64)]
        self.loud = loud[bounds[1:]] - loud[starts]
        self.plain = plain[bounds[1:]] - plain[starts]
        self.signs = signs[bounds[1:]] - signs[starts]

    def per_row(self, values: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(values, dtype=np.float64)]
        return total[self.rows[1:]] - total[self.rows[:-1]]

    def shares(self) -> np.ndarray:
        """The shares that the labellers look at, a row for each text."""
        n = np.maximum(np.diff(self.rows), 1)
        loud, plain, signs = self.per_row(self.loud), self.per_row(self.plain), self.per_row(self.signs)
        marked = (self.last == 5) & (self.before == 5)
        return np.column_stack(
            [
                loud / np.maximum(loud + plain, 1),
                signs / np.maximum(self.per_row(self.sizes), 1),
                self.per_row(self.repeats) / n,
                self.per_row(self.loops) / n,
                self.per_row(self.loud + self.plain == 0) / n,
                self.per_row(marked) / n,
            ]
        )

    def patterns(self) -> np.ndarray:
        """The votes on each row: a digit for each labeller, 0 silent, 1 good, 2 bad, as a number in base 3."""
        limits, shares = np.array(list(LABELLERS.values())), self.shares()
        vote = np.where(shares <= limits[:, 0], 1, np.where(shares >= limits[:, 1], 2, 0))
        vote[np.diff(self.rows) == 0] = 0  # nothing to go by
        return vote @ 3 ** np.arange(len(limits))

    def features(self) -> np.ndarray:
        """The bucket of each word, hashed from its shape and from whether it repeats one of the two before."""
        shape = self.first.astype(np.uint64)
        for part, size in (
            (self.last, 8),
            (self.before, 8),
            (np.minimum(self.sizes, 15), 16),
            (np.minimum(self.loud, 3), 4),
            (np.minimum(self.signs, 3), 4),
            (self.repeats, 2),
            (self.loops, 2),
        ):
            shape = shape * np.uint64(size) + part.astype(np.uint64)
        return ((shape * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % BUCKETS


def _odd(place: np.ndarray) -> np.ndarray:
    """A fixed odd multiplier for each place in a word."""
    return (place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD92)) ^ np.uint64(0xA0761D6478BD642F) | np.uint64(1)


def votes(docs: DataFrame) -> DataFrame:
    """``pattern`` of each row, see :meth:`Words.patterns`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, ends = utf8(batch.column("text"))
            found = []
            for a, b in slices(ends):
                found.append(Words(text[ends[a] : ends[b]], ends[a : b + 1] - ends[a]).patterns())
            patterns = np.concatenate(found) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(patterns)], ["pattern"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "pattern long")


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    Expectation-maximisation over the pattern counts: labellers are taken to err
    independently, and how each votes on good and on bad documents is estimated
    together with the documents' classes. It starts from the votes' majority, with a
    bad vote outweighing the good ones of labellers that look for something else.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = np.where((digits == 2).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.column_stack([1 - good, good]) * counts[:, None]
        score = np.log(weights.sum(axis=0) + 1)[None, :].repeat(len(patterns), axis=0)
        for labeller in range(digits.shape[1]):
            seen = np.array([weights[digits[:, labeller] == v].sum(axis=0) for v in range(3)]) + 0.1
            score += np.log(seen / seen.sum(axis=0))[digits[:, labeller]]
        new = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def fit_scorer(features: np.ndarray, good: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights of a logistic scorer over bucket shares, the last one its constant, for soft labels."""
    x = np.column_stack([features, np.ones(len(features), np.float32)])
    weights, seen = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-8, np.float32)
    good = good.astype(np.float32)
    balance = np.where(good >= 0.5, 0.5 / max((good >= 0.5).mean(), 0.01), 0.5 / max((good < 0.5).mean(), 0.01)).astype(np.float32)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - good) * balance
        slope = x.T @ error / max(len(x), 1) + 1e-5 * weights
        seen += slope * slope
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def bucket_shares(docs: DataFrame) -> DataFrame:
    """``_row, pattern, shares`` of every row: its votes, and the share of its words in each bucket as 32-bit floats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, ends = utf8(batch.column("text"))
            patterns, found = [], []
            for i in range(batch.num_rows):
                words = Words(text[ends[i] : ends[i + 1]], ends[i : i + 2] - ends[i])
                n = max(len(words.starts), 1)
                patterns.append(int(words.patterns()[0]))
                found.append((np.bincount(words.features(), minlength=BUCKETS) / n).astype(np.float32).tobytes())
            columns = [batch.column("_row"), pa.array(patterns, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_row", "pattern", "shares"])

    return docs.select("_row", F.col("text").cast("string")).mapInArrow(run, "_row long, pattern long, shares binary")


def quality_scores(docs: DataFrame) -> DataFrame:
    """``_row, doc_id, score, kept`` of every row of ``docs``; 1 is good.

    All documents are voted on, and the accuracies of the labellers are estimated
    from the counts of all vote patterns. The scorer is fitted on the posteriors of
    ``FITTED_DOCUMENTS`` documents drawn by hash, and scores every whole text. A drawn
    text is voted on again, so its label never depends on how another scan numbered it.
    Null texts and texts without words have nothing against them: they score by the
    constant alone and are kept. Other columns are ignored.
    """
    voted = votes(docs).where("pattern > 0")  # texts without words say nothing about the labellers
    table = voted.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).orderBy("pattern").toArrow()
    patterns, counts = table["pattern"].to_numpy(), table["n"].to_numpy()
    good = dict(zip(patterns.tolist(), posteriors(patterns, counts).tolist())) if len(patterns) else {}
    ticket = F.xxhash64(F.lit("fit"), "_row")
    enough = FITTED_DOCUMENTS + 6 * FITTED_DOCUMENTS**0.5  # tickets below the bound vary in number
    bound = min(int(enough / max(counts.sum(), 1) * 2**64), 2**64 - 1) - 2**63
    drawn = bucket_shares(with_row(docs).where(ticket <= F.lit(bound))).where("pattern > 0")
    sample = drawn.orderBy(ticket).limit(FITTED_DOCUMENTS).toArrow()
    if not sample.num_rows:
        return with_row(docs).select("_row", F.col("doc_id").cast("long"), F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    shares = np.frombuffer(b"".join(sample["shares"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    weights = fit_scorer(shares, np.array([good[p] for p in sample["pattern"].to_pylist()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, ends = utf8(batch.column("text"))
            found = []
            for a, b in slices(ends):
                words = Words(text[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
                sums = words.per_row(weights[words.features()])
                score = weights[-1] + sums / np.maximum(np.diff(words.rows), 1)
                score[np.diff(words.rows) == 0] = max(weights[-1], 0)
                found.append(1 / (1 + np.exp(-np.clip(score, -30, 30))))
            scores = np.concatenate(found) if found else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)], ["_row", "doc_id", "score"])

    return (
        with_row(docs)
        .select("_row", F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(run, "_row long, doc_id long, score double")
        .withColumn("kept", F.col("score") >= REJECT_BELOW)
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is kept: ``doc_id, score, kept``."""
    return quality_scores(read_table(spark, sf_dir, "documents")).drop("_row")
