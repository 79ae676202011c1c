"""Toxicity scores from a support vector machine over character subsequences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.sources.tables import read_table

#: Most letters of a subsequence, the longest stretch it may span, and the weight of each letter spanned.
LETTERS, SPAN, DECAY = 4, 6, 0.7
#: Weight of a subsequence for each letter it is short of the most: short ones are common, but all that short words have.
SHORT = 0.3
#: Buckets that subsequences are hashed into, as a power of two.
BUCKET_BITS = 22
#: Letters of a window; longer words are read in windows that overlap by half.
WINDOW = 16
#: Bounds of the training: labelled documents, the most frequent windows, the most telling ones, landmarks.
TRAINED_DOCUMENTS, TRAINED_WINDOWS, TELLING_WINDOWS, LANDMARKS = 8000, 40_000, 10_000, 512
#: A window is telling if toxic documents hold it so many standard deviations more often than chance explains.
TELLING = 2.0
#: How much more a window's toxic documents weigh than its clean ones, and the ridge of the fit.
TOXIC_WEIGHT, RIDGE = 3.0, 0.1
#: Words a task remembers the score of.
REMEMBERED = 500_000

#: Places of a subsequence's letters, from its first, and their weight.
GAPS = [
    ((0, *rest), DECAY ** (rest[-1] + 1) * SHORT ** (LETTERS - n))
    for n in range(2, LETTERS + 1)
    for rest in combinations(range(1, SPAN), n - 1)
]
#: Odd multipliers that hash the letters of a subsequence by their order.
MIX = [np.uint32(m) for m in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)]

#: Code of each character: its own for a letter of any script, 1 for the edge of a word, 0 for what is skipped.
CODES = np.array([c % 65521 if chr(c).isalpha() else 0 for c in range(0x33480)], np.uint16)
CODES[10] = 1

#: What a text's score depends on, see :func:`measures`.
MEASURES = ["peak", "density", "amount"]


class Model(NamedTuple):
    """The decision function in the space of subsequences, and the step from a text's :func:`measures` to its score."""

    weights: np.ndarray
    constant: float
    slopes: np.ndarray
    shift: float


def windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of each window, a row of ``WINDOW``, and the word each belongs to.

    Characters other than letters are skipped, so ``i.d-i0ot`` reads ``idiot``. A mark
    stands at both edges of a word, which tells its start from the same letters further
    in. A word without letters has no window.
    """
    text = "".join(f"\n{w.lower()}" for w in words) + "\n"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.cumsum(points == 10) - 1
    codes = CODES[np.minimum(points, len(CODES) - 1)]
    solid = codes > 0
    codes, word = codes[solid], word[solid]
    sizes = np.bincount(word, minlength=len(words) + 1)[: len(words)]
    firsts = np.cumsum(sizes) - sizes
    sizes = np.where(sizes > 1, sizes + 1, 0)  # the mark before the next word also ends this one
    half = WINDOW // 2
    counts = np.where(sizes > 0, np.maximum(1, -(-(sizes - half) // half)), 0)
    owner = np.repeat(np.arange(len(words)), counts)
    start = firsts[owner] + half * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = start[:, None] + np.arange(WINDOW)
    inside = at < (firsts + sizes)[owner][:, None]
    return np.where(inside, codes[np.minimum(at, len(codes) - 1)], 0), owner


def subsequences(rows: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to leave gaps: the bucket of the subsequence at each place of each window, 0 for none, and its weight."""
    mixed = [rows * m for m in MIX]
    for places, weight in GAPS:
        n = WINDOW - places[-1]
        value = np.full((len(rows), n), len(places), np.uint32)
        for letters, p in zip(mixed, places):
            value += letters[:, p : p + n]
        value = ((value ^ value >> np.uint32(15)) * MIX[0] >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
        yield np.where(rows[:, places[-1] : places[-1] + n] > 0, np.maximum(value, 1), 0), weight


def norms(rows: np.ndarray) -> np.ndarray:
    """Length of each window in the space of subsequences, each occurrence taken as its own direction."""
    total = np.zeros(len(rows))
    for value, weight in subsequences(rows):
        total += weight * weight * (value > 0).sum(axis=1)
    return np.sqrt(np.maximum(total, 1e-12))


def decide(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each window's subsequences, divided by its length."""
    found = np.zeros(len(rows))
    for i in range(0, len(rows), 8192):
        part = rows[i : i + 8192]
        total, square = np.zeros(len(part)), np.zeros(len(part))
        for value, weight in subsequences(part):
            total += weight * weights[value].sum(axis=1)
            square += weight * weight * (value > 0).sum(axis=1)
        found[i : i + 8192] = total / np.sqrt(np.maximum(square, 1e-12))
    return found


def spoken(text: str) -> list[str]:
    """Words of a text; letters that stand alone, three or more in a row, also count as one word."""
    words = text.split()
    alone = [i for i, w in enumerate(words) if len(w) == 1]
    if len(alone) > 2:
        run = [alone[0]]
        for i in [*alone[1:], -1]:
            if i == run[-1] + 1:
                run.append(i)
                continue
            if len(run) > 2:
                words.append("".join(words[j] for j in run))
            run = [i]
    return words


def fit_windows(rows: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, float]:
    """Support vector machine over windows seen in ``toxic`` and ``clean`` documents so many times.

    The kernel counts common subsequences, less for wide gaps. Nyström landmarks, half
    of them seen in toxic documents more often than chance explains and half drawn
    evenly, stand for the kernel's space; a squared hinge loss is minimised there. The result is carried back to a
    weight for each bucket of subsequences, which gives the same decisions without the landmarks.
    """
    share = toxic.sum() / (toxic.sum() + clean.sum())
    due = (toxic + clean) * share
    lift = (toxic - due) / np.sqrt(due * (1 - share) + 1)
    order = np.argsort(-lift, kind="stable")
    half = LANDMARKS // 2
    chosen = np.unique(np.r_[order[:half], order[half :: max(1, len(order) // half)][:half]])
    marks = rows[chosen]
    values = [(v, w) for v, w in subsequences(marks)]
    known = np.unique(np.concatenate([v.ravel() for v, _ in values]))
    known = known[known > 0]
    place = np.zeros(2**BUCKET_BITS, np.int32)
    place[known] = np.arange(1, len(known) + 1)
    table = np.zeros((len(known) + 1, len(marks)), np.float32)
    for value, weight in values:
        np.add.at(table, (place[value], np.arange(len(marks))[:, None]), weight)
    table[0] = 0
    table /= norms(marks).astype(np.float32)

    def kernel(part: np.ndarray) -> np.ndarray:
        total = np.zeros((len(part), len(marks)), np.float32)
        for value, weight in subsequences(part):
            spot = place[value]
            for column in range(spot.shape[1]):
                hit = np.flatnonzero(spot[:, column])
                total[hit] += weight * table[spot[hit, column]]
        return total / norms(part).astype(np.float32)[:, None]

    size, axes = np.linalg.eigh(kernel(marks).astype(np.float64))
    good = size > 1e-4 * size.max()
    root = (axes[:, good] / np.sqrt(size[good])).astype(np.float32)
    x = np.column_stack([np.concatenate([kernel(rows[i : i + 4096]) for i in range(0, len(rows), 4096)]) @ root, np.ones(len(rows), np.float32)])
    x = x.astype(np.float64)
    solution = np.zeros(x.shape[1])
    ridge = np.r_[np.full(x.shape[1] - 1, RIDGE), 1e-6]
    for _ in range(20):  # Newton steps: least squares over the rows inside the margin
        value = x @ solution
        up, down = TOXIC_WEIGHT * toxic * (value < 1), clean * (value > -1)
        new = np.linalg.solve((x.T * (up + down)) @ x + np.diag(ridge), x.T @ (up - down))
        if np.abs(new - solution).max() < 1e-6:
            break
        solution = new
    weights = np.zeros(2**BUCKET_BITS, np.float32)
    weights[known] = table[1:] @ (root @ solution[:-1])
    return weights, float(solution[-1])


def measures(texts: list[str], weights: np.ndarray, constant: float, known: dict[str, float]) -> np.ndarray:
    """What each text's score depends on, a row of ``MEASURES`` for each text.

    The highest decision value among its words, -3 at least; the sum of the values above
    0, as a share of its words; and that sum itself. So one word that chance brings into
    a long text weighs less than many.
    """
    spoken_by = [spoken(t) for t in texts]
    new = list(set().union(*spoken_by).difference(known))
    for i in range(0, len(new), 50_000):
        part = new[i : i + 50_000]
        rows, owner = windows(part)
        best = np.full(len(part), -10.0)
        np.maximum.at(best, owner, decide(rows, weights))
        known.update(zip(part, best.tolist()))
    found = np.zeros((len(texts), len(MEASURES)))
    for row, words in zip(found, spoken_by):
        value = np.fromiter(map(known.__getitem__, words), np.float64, len(words)) + constant
        toxic = np.clip(value, 0, 2).sum()
        row[:] = max(value.max(initial=-3.0), -3.0), np.log1p(100 * toxic / max(len(words), 1)), np.log1p(toxic)
    if len(known) > REMEMBERED:
        known.clear()
    return found


def measured(docs: DataFrame, weights: np.ndarray, constant: float, columns: list[str]) -> DataFrame:
    """``columns`` of every row with the ``MEASURES`` of its whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = measures([t or "" for t in part.column("text").to_pylist()], sent.value, constant, known)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *map(pa.array, found.T.copy())], [*columns, *MEASURES])

    rows = docs.select(F.col("text").cast("string").alias("text"), *columns)
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    return rows.mapInArrow(run, ", ".join([*kinds, *(f"{m} double" for m in MEASURES)]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on the texts of ``docs`` whose ``doc_id`` is in ``labels`` with ``toxic`` 0 or 1.

    At most ``TRAINED_DOCUMENTS`` labels, drawn by hash, are used, so only their texts
    are moved. Every distinct window of a document counts once for its label. Frequent
    windows are trained on, and rare ones that toxic documents alone bring up. Without
    documents of both labels the model scores every text alike.
    """
    drawn = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .select("doc_id", F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(TRAINED_DOCUMENTS)
    )
    sample = (
        docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
        .join(F.broadcast(drawn), "doc_id")
        .orderBy(F.xxhash64("text"), "doc_id")
        .limit(TRAINED_DOCUMENTS)
        .repartition("doc_id")
        .select("text", "toxic")
        .checkpoint()
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                rows = np.unique(windows(list(set(spoken(text.as_py()))))[0].view(f"V{2 * WINDOW}").ravel())
                flags = pa.array(np.full(len(rows), toxic.as_py()), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.binary()), flags], ["seen", "toxic"])

    counted = (
        sample.mapInArrow(run, "seen binary, toxic long")
        .groupBy("seen")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .withColumn("n", F.col("toxic") + F.col("clean"))
        .checkpoint()
    )
    share = F.lit(counted.agg(F.try_divide(F.sum("toxic"), F.sum("n"))).first()[0] or 0.0)
    lift = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    frequent = counted.orderBy(F.desc("n"), F.xxhash64("seen")).limit(TRAINED_WINDOWS)
    telling = counted.where(lift >= TELLING).orderBy(lift.desc(), F.xxhash64("seen")).limit(TELLING_WINDOWS)
    counted = frequent.union(telling).distinct().orderBy(F.desc("n"), F.xxhash64("seen")).toArrow()
    toxic, clean = counted["toxic"].to_numpy(), counted["clean"].to_numpy()
    if not toxic.sum() or not clean.sum():
        return Model(np.zeros(2**BUCKET_BITS, np.float32), 0.0, np.zeros(len(MEASURES)), -2.0 if not toxic.sum() else 2.0)
    rows = np.frombuffer(b"".join(counted["seen"].to_pylist()), np.uint16).reshape(-1, WINDOW)
    weights, constant = fit_windows(rows, toxic, clean)
    known = measured(sample, weights, constant, ["toxic"]).toArrow()
    slopes, shift = calibrate(np.column_stack([known[m].to_numpy() for m in MEASURES]), known["toxic"].to_numpy())
    return Model(weights, constant, slopes, shift)


def calibrate(values: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and shift of the logistic curve from the texts' measures to their scores.

    No slope is negative: a measure that would lower the score as it grows is left out.
    """
    used = np.ones(values.shape[1] + 1, bool)
    while True:
        x = np.column_stack([values, np.ones(len(values))])[:, used]
        solution = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ solution, -30, 30)))
            curve = (x.T * (p * (1 - p) + 1e-6)) @ x + np.eye(len(solution)) * 1e-2
            solution += np.linalg.solve(curve, x.T @ (label - p) - 1e-2 * solution)
        full = np.zeros(len(used))
        full[used] = solution
        if full[:-1].min() >= 0:
            return full[:-1], float(full[-1])
        used[np.argmin(full[:-1])] = False


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row: the probability that its text is toxic, by its most telling words.

    Null texts and texts without letters get the lowest score. Repeated rows all stay,
    and other columns are ignored.
    """
    value = sum((F.col(m) * F.lit(float(slope)) for m, slope in zip(MEASURES, model.slopes)), F.lit(model.shift))
    rows = measured(docs.select("text", F.col("doc_id").cast("long")), model.weights, model.constant, ["doc_id"])
    return rows.select("doc_id", (1 / (1 + F.exp(-value))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by a hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out.

    Returns ``doc_id, held_out, score, predicted``; 0.3 and more is predicted toxic.
    """
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = toxicity(docs, train(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
