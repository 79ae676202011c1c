"""Source divergence audit: how each source's vocabulary departs from its language and from the other sources.

Terms are never ranked one by one. Those with the same counts share one value, so
the audit works on cells of equal counts and looks at single terms only where a
cell reaches the report.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.batches import written
from postlytics.operators.common import bounded_broadcast
from postlytics.sources.tables import read_table

#: ``bytes.translate`` table: lower-cases A-Z and turns every other ASCII byte that is no letter into a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Entries that a task counts before it hands them on, and bytes of a text that it splits at once.
HELD_TERMS, PIECE = 500_000, 1 << 20
#: Probabilities are whole numbers of this many parts.
PARTS = 1_000_000_000


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of about ``PIECE`` bytes; no term is cut."""
    text, at = text.translate(LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def partial_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences and documents, a row or more for each term of a group."""

    def rows(groups: dict[tuple, list[Counter]]) -> pa.RecordBatch:
        columns: list[list] = [[], [], [], [], []]
        for (lang, source), (n, n_docs) in groups.items():
            columns[0] += [lang] * len(n)
            columns[1] += [source] * len(n)
            columns[2] += n.keys()
            columns[3] += n.values()
            columns[4] += [n_docs[term] for term in n]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "n_docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = defaultdict(lambda: [Counter(), Counter()]), 0
        for batch in batches:
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            for lang, source, text in zip(langs, sources, batch.column("text")):
                n, n_docs = groups[lang, source]
                before, seen = len(n), set()
                for terms in pieces(text.as_py()):
                    n.update(terms)
                    seen.update(terms)
                n_docs.update(seen)
                held += len(n) - before
                if held > HELD_TERMS:
                    yield rows(groups)
                    groups.clear()
                    held = 0
        yield rows(groups)

    texts = docs.select("lang", "source", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang, term, total, by``: terms in ``least_docs`` or more documents of a language.

    ``by`` holds the count of each source that uses the term, in order of source.
    Both groupings read one shuffle by language and term.
    """
    by_source = (
        partial_counts(docs)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("n").alias("total"), F.sum("n_docs").alias("n_docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("by"))
        .where(F.col("n_docs") >= least_docs)
        .drop("n_docs")
    )


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a count, in whole parts and above 0; decimals hold what would overflow a long."""
    parts = F.lit(PARTS).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.call_function("div", parts, (total + terms).cast("decimal(20,0)")) + 1


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """As :func:`share`, by long division in base 1000, so that 64 bits are enough."""
    sizes = np.maximum(sizes, 1)
    whole, rest = np.divmod(counts + 1, sizes)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, sizes)
        whole = whole * 1000 + more
    return whole + 1


def group_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang, source, size, lang_size, n_terms`` of every group that occurs, also of those without a kept term."""
    langs = kept.groupBy("lang").agg(F.sum("total").alias("lang_size"), F.count(F.lit(1)).alias("n_terms"))
    sizes = kept.select("lang", F.explode("by").alias("g")).groupBy("lang", "g.source").agg(F.sum("g.n").alias("size"))
    return (
        docs.select("lang", "source")
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["size", "lang_size", "n_terms"])
    )


def telling_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """``lang, source, item, value, rank``: the terms that a source uses more than its language does.

    Terms are counted by cell, (count in the source, count in the language), and each
    cell is valued once. Cells of equal value are merged and ranked by the terms
    before them; only cells that reach the first ``top`` ranks are looked up again as terms.
    """
    uses = kept.select("lang", "term", "total", F.explode("by").alias("g")).select("lang", "g.source", "term", "g.n", "total")
    p = share(F.col("n"), F.col("size"), F.col("n_terms"))
    q = share(F.col("total"), F.col("lang_size"), F.col("n_terms"))
    cells = (
        uses.groupBy("lang", "source", "n", "total")
        .agg(F.count(F.lit(1)).alias("terms"))
        .join(bounded_broadcast(groups), ["lang", "source"])
        .withColumns({"p": p, "q": q})
        .where("p > q")
        .selectExpr("lang", "source", "n", "total", "terms", "(p - q) * (p - q) div q AS value")
    )
    cells = written(cells, "divergence-cells")
    group = Window.partitionBy("lang", "source")
    falling = group.orderBy(F.desc("value"))
    reached = (
        cells.groupBy("lang", "source", "value")
        .agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(falling))
        .where(F.col("place") <= top)
        .withColumn("before", F.sum("terms").over(falling) - F.col("terms"))
        .where(F.col("before") < top)
        .select("lang", "source", "value")
    )
    cells = written(cells.join(reached, ["lang", "source", "value"]).drop("terms"), "divergence-top-cells")
    return (
        uses.join(bounded_broadcast(cells), ["lang", "source", "n", "total"])
        .withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "term")))
        .where(F.col("rank") <= top)
        .select("lang", "source", F.col("term").alias("item"), "value", "rank")
    )


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value, rank``: the distance of each source to every other one of its language.

    Terms that all sources use equally often form one cell, valued once. The sizes of
    the groups go to every task: the result itself has a row for every two of them.
    """
    cells = kept.groupBy("lang", "by").agg(F.count(F.lit(1)).alias("terms"))
    nothing = F.from_json(F.lit("[]"), cells.schema["by"].dataType)
    cells = cells.unionByName(groups.select("lang", nothing.alias("by"), F.lit(0).cast("long").alias("terms")).distinct())
    sizes: dict[str, dict[str, int]] = defaultdict(dict)
    for g in groups.orderBy("lang", "source").toLocalIterator():
        sizes[g["lang"]][g["source"]] = g["size"] + g["n_terms"]

    def add(lang: str, by: pa.Array, terms: np.ndarray, total: np.ndarray) -> None:
        """Add the values of some cells of ``lang`` to ``total``, a row for each source and a column for each other one."""
        names = {name: i for i, name in enumerate(sizes[lang])}
        used = by.flatten()
        counts = np.zeros((len(by), len(names)), np.int64)
        rows = np.repeat(np.arange(len(by)), by.value_lengths().to_numpy())
        counts[rows, [names[s] for s in used.field("source").to_pylist()]] = used.field("n").to_numpy()
        p = shares(counts, np.array(list(sizes[lang].values())))
        for i in range(len(names)):
            total[i] += terms @ ((p[:, i : i + 1] - p) ** 2 // p)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                n = len(sizes[lang])
                total = totals.setdefault(lang, np.zeros((n, n), np.int64))
                own = np.flatnonzero(langs == lang)
                step = max(1_000_000 // n, 1)
                for at in range(0, len(own), step):
                    some = batch.take(own[at : at + step])
                    add(lang, some.column("by"), some.column("terms").to_numpy(), total)
        for lang, total in totals.items():
            names = list(sizes[lang])
            for i, name in enumerate(names):
                columns = [[lang] * len(names), [name] * len(names), names, total[i]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "item", "value"])

    values = cells.mapInArrow(run, "lang string, source string, item string, value long").where("source <> item")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))


def source_audit(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every (lang, source) group of ``docs``.

    Part ``term`` lists the ``top`` terms that the group uses most above its language's
    rate, part ``pair`` the other sources of the language, the most distant first. With
    smoothed shares p of the group and q of what it is compared with, a term's value is
    (p - q)^2 / q, in whole numbers. Terms are runs of ASCII letters and characters
    beyond ASCII, with A-Z lower-cased; those in fewer than ``least_docs`` documents of
    the language are left out.

    Null text, lang and source count as empty. Repeated rows count as documents of their
    own, equal values rank by the UTF-8 bytes of the item, other columns are ignored, and
    an empty table gives an empty result. A group without kept terms has ``pair`` rows only.
    """
    docs = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    kept = written(kept_terms(docs, least_docs), "kept-terms")
    groups = written(group_sizes(docs, kept), "source-groups")
    parts = [("pair", source_distances(kept, groups)), ("term", telling_terms(kept, groups, top))]
    pairs, terms = (df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in parts)
    return pairs.unionByName(terms)


def document_source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents: the first 200 terms of each source, and its distance to every other source."""
    return source_audit(read_table(spark, sf_dir, "documents"))
