"""Segmentation, stop-word filtering, term statistics and keyword extraction.

A post is cut into words on its own, in the task that holds it: :func:`word_lists` and :func:`word_counts` add no shuffle and no sort, whatever the length
of the post. The dictionary, the stop list and the keyword weights are lookup tables that
every task holds whole. Jobs that only need how often a post has each word, or its
keywords, keep them as one array for each post, so that nothing has to be grouped again.

Jobs that join words to tables of any size use the *long* form, one row per token with
its place ``(ri, pos, len)``, keyed by the post key columns. A dropped token keeps its row
with a null term, so a post whose every token is removed still yields an empty list rather
than disappearing.

Segmentation ("all words" mode): content is cut into maximal runs of Han
characters and maximal runs of other letters or digits; everything else
separates runs. A non-Han run is one token. Inside a Han run every dictionary
term of two or more characters is emitted at every position where it occurs,
overlaps included, plus every character that no emitted term covers. Tokens
are ordered by run, start position and length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.operators.common import bounded_broadcast, global_row_index, once, ranked_top, ranked_top_per_group

# Runs of Han characters, or runs of other letters and digits (Java regex).
RUN_PATTERN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"
_HAN_START = r"^\p{IsHan}"

#: Stand before and after a run of other letters or digits, and together for everything between runs. No run contains them.
OTHER, END = "-", " "
_MARKED = r"([\p{L}\p{N}&&[^\p{IsHan}]]+)|[^\p{L}\p{N}\p{IsHan}]+"

TOKEN_FIELDS = ["ri", "pos", "len", "term"]


class Cutter:
    """Cuts posts into words, leaving out stop words and words below ``min_len`` characters.

    All places of a batch of posts are looked up together, a character further each time. The
    beginnings of the dictionary's terms are numbered; ``steps`` has the number of a beginning
    and the character after it, and ``longer`` the number of the beginning that they make.
    """

    def __init__(self, dictionary: DataFrame, stop: DataFrame | None = None, min_len: int = 1):
        self.terms = sorted(r["term"] for r in dictionary.where(F.length("term") >= 2).select("term").distinct().collect())
        self.known = {t: i for i, t in enumerate(self.terms)}
        numbers = {c: i for i, c in enumerate(sorted(set("".join(self.terms))), 1)}
        self.width = len(numbers) + 1
        self.letters = np.zeros(max(map(ord, numbers), default=0) + 2, "i8")
        self.letters[[ord(c) for c in numbers]] = list(numbers.values())
        steps = {}
        for term in self.terms:
            for n in range(2, len(term) + 1):
                if term[:n] not in numbers:
                    steps[numbers[term[: n - 1]] * self.width + numbers[term[n - 1]]] = numbers[term[:n]] = len(numbers) + 1
        self.steps = np.array(sorted(steps), "i8")
        self.longer = np.array([steps[s] for s in sorted(steps)], "i8")
        self.whole = np.full(len(numbers) + 1, -1)  # the term that a beginning is, if any
        self.whole[[numbers[t] for t in self.terms]] = np.arange(len(self.terms))
        self.stop = frozenset(r["term"] for r in stop.select("term").collect()) if stop is not None else frozenset()
        self.min_len = min_len

    def cut(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The post and the term of every kept word, in order, and the terms that are meant, from :func:`marked_runs`."""
        text = "".join(runs.to_pylist())
        chars = np.frombuffer(text.encode("utf-32-le"), "u4")
        opened, closed = chars == ord(OTHER), chars == ord(END)
        han = (np.cumsum(opened.view("i1") - closed.view("i1"), dtype="i1") == 0) & ~closed
        letters = np.where(han, self.letters[np.minimum(chars, len(self.letters) - 1)], 0)

        # Every post ends with marks, so no word reaches into the next one.
        at, n = np.flatnonzero(letters), 1
        begun, found = letters[at], []
        while len(at):
            step = begun * self.width + letters[at + n]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            there = self.steps[place] == step
            at, begun, n = at[there], self.longer[place[there]], n + 1
            ends = self.whole[begun] >= 0
            found.append((at[ends], np.full(np.count_nonzero(ends), n), self.whole[begun[ends]]))

        new: dict[str, int] = {}  # terms that the dictionary lacks

        def number(term: str) -> int:
            return self.known[term] if term in self.known else new.setdefault(term, len(self.terms) + len(new))

        if self.min_len <= 1:
            edges = np.zeros(len(chars) + 1, "i8")
            for start, length, _ in found:
                edges += np.bincount(start, minlength=len(edges)) - np.bincount(start + length, minlength=len(edges))
            single = np.flatnonzero(han & (np.cumsum(edges[:-1]) == 0))
            each, which = np.unique(chars[single], return_inverse=True)
            found.append((single, np.ones(len(single), "i8"), np.array([number(chr(c)) for c in each], "i8")[which]))
        start, end = np.flatnonzero(opened), np.flatnonzero(closed)
        start, end = start[end > start + 1], end[end > start + 1]
        others = [number(text[i + 1 : j]) for i, j in zip(start.tolist(), end.tolist())]
        found.append((start, np.ones(len(start), "i8"), np.array(others, "i8")))

        at, length, term = (np.concatenate(parts) for parts in zip(*found))
        order = np.argsort(at * (n + 1) + length, kind="stable")
        at, term = at[order], term[order]
        terms = [*self.terms, *new]
        used = np.zeros(len(terms), bool)
        used[term] = True
        for i in np.flatnonzero(used):
            used[i] = len(terms[i]) >= self.min_len and terms[i] not in self.stop
        at, term = at[used[term]], term[used[term]]
        post = np.repeat(np.arange(len(runs)), pc.utf8_length(runs).to_numpy(zero_copy_only=False))
        return post[at], (np.cumsum(used) - 1)[term], [terms[i] for i in np.flatnonzero(used)]


def marked_runs(content: str) -> Column:
    """The runs of a post one after another, those of other letters or digits between :data:`OTHER` and :data:`END`."""
    marked = F.regexp_replace(F.coalesce(content, F.lit("")), _MARKED, f"{OTHER}$1{END}")
    return F.concat(marked, F.lit(OTHER + END))


def counted(posts: np.ndarray, things: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each post with each of its ``things`` (numbers from 0), and how often it has it."""
    n = int(things.max(initial=0)) + 1
    pairs, k = np.unique(posts * n + things, return_counts=True)
    return pairs // n, pairs % n, k


def _lists(posts: np.ndarray, n_posts: int, values: pa.Array) -> pa.Array:
    """``values`` as one list for each of ``n_posts``; ``posts`` has the post of each value, in order."""
    ends = np.cumsum(np.bincount(posts, minlength=n_posts))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype("i4")), values)


#: Characters of a chunk of a long run, at least; a chunk also holds the longest term.
CHUNK = 64


def segment_rows(posts: DataFrame, dictionary: DataFrame, keys: list[str], content: str = "content") -> DataFrame:
    """Long-form segmentation: ``keys + (ri, pos, len, term)``, one row per token.

    A post without any token keeps one row with a null term. ``dictionary``
    holds the candidate terms in a ``term`` column (repeats are harmless).

    Each place of a Han run is looked up once, by its first two characters, which
    name all terms that can start there.
    """
    terms = dictionary.where(F.length("term") >= 2)
    longest = terms.agg(F.max(F.length("term"))).first()[0] or 1
    chunk = max(CHUNK, longest)
    runs = posts.select(
        *keys, F.posexplode_outer(F.regexp_extract_all(F.col(content), F.lit(RUN_PATTERN), 0)).alias("ri", "run")
    )
    # A long run is cut into chunks, each followed by the next one, so that
    # looking up a place in it takes the same time wherever it is.
    is_han = F.coalesce(F.col("run").rlike(_HAN_START), F.lit(False))
    cut = F.regexp_extract_all("run", F.lit(f"(?s).{{1,{chunk}}}"), 0)
    runs = runs.withColumn("han", is_han).withColumn("chunks", F.when(F.col("han"), cut).otherwise(F.array("run")))
    following = F.slice("chunks", F.lit(2), F.size("chunks"))
    pieces = runs.select(
        *keys, "ri", "han", F.posexplode(F.arrays_zip(F.col("chunks").alias("own"), following.alias("after"))).alias("ci", "c")
    ).select(*keys, "ri", "han", "ci", F.length("c.own").alias("n"), F.concat("c.own", F.coalesce("c.after", F.lit(""))).alias("run"))
    places = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda p: F.struct((F.col("ci") * chunk + p).alias("pos"), F.substring(F.col("run"), p + 1, F.lit(longest)).alias("ahead")),
    )
    whole_run = F.array(F.struct(F.lit(0).alias("pos"), F.col("run").alias("ahead")))
    places = pieces.select(*keys, "ri", "han", F.inline(F.when(F.col("han"), places).otherwise(whole_run)))

    head = F.substring("ahead", 1, 2)
    heads = terms.groupBy(F.substring("term", 1, 2).alias("head")).agg(F.collect_set("term").alias("terms"))
    found = places.join(bounded_broadcast(heads), F.col("han") & (head == F.col("head")), "left")
    matches = F.filter(F.coalesce("terms", F.array().cast("array<string>")), lambda t: F.startswith(F.col("ahead"), t))
    found = found.select(*keys, "ri", "han", "pos", "ahead", matches.alias("matches"))

    # A single character is covered when a word starting before it (or at it) reaches past it.
    before = Window.partitionBy(*keys, "ri").orderBy("pos").rangeBetween(-(longest - 1), 0)
    reach = F.max(F.col("pos") + F.array_max(F.transform("matches", F.length))).over(before)
    found = found.withColumn("covered", F.coalesce(reach > F.col("pos"), F.lit(False)))

    def tokens(of: F.Column) -> F.Column:
        return F.transform(of, lambda t: F.struct(F.length(t).alias("len"), t.alias("term")))

    single = F.when(~F.col("covered"), F.array(F.substring("ahead", 1, 1))).otherwise(F.array().cast("array<string>"))
    han = F.concat("matches", single)
    return found.select(*keys, "ri", "pos", F.inline(tokens(F.when(F.col("han"), han).otherwise(F.array("ahead")))))


def word_lists(posts: DataFrame, cutter: Cutter, name: str = "tokens", content: str = "content") -> DataFrame:
    """``posts`` with the words of each post in order, as an array ``name``."""

    @F.arrow_udf("array<string>")
    def words(runs: pa.Array) -> pa.Array:
        posts, term, terms = cutter.cut(runs)
        return _lists(posts, len(runs), pa.array(terms, "string").take(pa.array(term)))

    return posts.withColumn(name, once(words)(marked_runs(content)))


def word_counts(
    posts: DataFrame, cutter: Cutter, name: str = "words", weights: dict[str, float] | None = None, content: str = "content"
) -> DataFrame:
    """``posts`` with an array ``name`` of structs ``term, k, weight``: how often a post has each of its words.

    ``weight`` is the word's entry in ``weights``, or null.
    """
    weights = weights or {}

    @F.arrow_udf("array<struct<term:string,k:int,weight:double>>")
    def words(runs: pa.Array) -> pa.Array:
        posts, term, terms = cutter.cut(runs)
        posts, term, k = counted(posts, term)
        columns = [pa.array(terms, "string").take(pa.array(term)), pa.array(k.astype("i4")), pa.array(map(weights.get, terms), "f8").take(pa.array(term))]
        return _lists(posts, len(runs), pa.StructArray.from_arrays(columns, ["term", "k", "weight"]))

    return posts.withColumn(name, once(words)(marked_runs(content)))


def drop_stop_words(rows: DataFrame, stop: DataFrame) -> DataFrame:
    """Null every token equal to a stop term (exact, case-sensitive); rows stay."""
    stops = bounded_broadcast(stop.select("term").distinct().withColumn("_stop", F.lit(True)))
    return (
        rows.join(stops, "term", "left")
        .withColumn("term", F.when(F.col("_stop").isNull(), F.col("term")))
        .drop("_stop")
    )


def drop_short_tokens(rows: DataFrame, min_len: int = 2) -> DataFrame:
    """Null every token shorter than ``min_len`` code points; rows stay."""
    return rows.withColumn("term", F.when(F.length("term") >= min_len, F.col("term")))


def collect_tokens(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Regroup long-form tokens into ordered lists: ``keys + (tokens)``."""
    place = F.when(
        F.col("term").isNotNull(), F.struct(*[F.col(c) for c in TOKEN_FIELDS])
    )
    return rows.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(place)), lambda t: t["term"]).alias("tokens")
    )


def term_counts(rows: DataFrame, keys: list[str], weight: str | None = None) -> DataFrame:
    """``(term, n, df)``: occurrences and posts containing each term.

    Two aggregates: per post and term (no shuffle on partitioned posts), then
    per term (one shuffle with map-side partial sums; a hot term costs one
    partial row per map task). With ``weight`` (a key column such as a copy
    count) each row stands for that many posts.
    """
    per_post = (
        rows.where(F.col("term").isNotNull())
        .groupBy(*keys, "term")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    return per_post.groupBy("term").agg(
        F.sum(F.col("k") * w).cast("bigint").alias("n"), F.sum(w).cast("bigint").alias("df")
    )


def summed_counts(counted: DataFrame) -> DataFrame:
    """As :func:`term_counts`, from posts with the ``words`` of :func:`word_counts`: one shuffle, of partial sums."""
    return counted.select(F.inline("words")).groupBy("term").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("df"))


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median of ``column`` (mean of the middle two for an even count), None when empty.

    The values are numbered in sorted order by a distributed range sort, and
    only the one or two middle rows reach the driver, so no single task ever
    holds every value.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    middle = [(n - 1) // 2, n // 2]
    numbered = global_row_index(values, [F.col("v").asc()], "i")
    picked = numbered.where(F.col("i").isin(*middle)).agg(F.avg("v").alias("m")).first()
    return picked["m"]


def extract_keywords(
    rows: DataFrame, idf: DataFrame, keys: list[str], top_k: int = 10, keep_empty: bool = False, default: float | None = None
) -> DataFrame:
    """Up to ``top_k`` keywords per post: ``keys + (rank, term, weight)``.

    ``rows`` are keyword candidates (stop words and short tokens already
    nulled). weight = count in post / candidates in post * idf; a term missing
    from ``idf`` gets ``default``, or else its median. Order: weight rounded to 9 places descending,
    then term. Posts without candidates give no rows, unless ``keep_empty``:
    then each post also keeps one row with a null term, so that later per-post
    steps still see it (consumers drop null terms).
    """
    if default is None:
        default = exact_median(idf, "idf")
    lookup = bounded_broadcast(idf.select("term", "idf"))
    counted = rows.groupBy(*keys, "term").agg(F.count("term").alias("k"))
    if not keep_empty:
        counted = counted.where(F.col("term").isNotNull())
    per_post = Window.partitionBy(*keys)
    weighted = (
        counted.withColumn("n_candidates", F.sum("k").over(per_post))
        .join(lookup, "term", "left")
        .withColumn(
            "weight",
            F.when(
                F.col("term").isNotNull(),
                F.col("k").cast("double")
                / F.col("n_candidates")
                * F.coalesce(F.col("idf"), F.lit(default).cast("double")),
            ),
        )
    )
    order = [F.round("weight", 9).desc_nulls_last(), F.col("term").asc_nulls_last()]
    top = ranked_top_per_group(weighted, keys, top_k + (1 if keep_empty else 0), order)
    if keep_empty:
        top = top.where(
            (F.col("term").isNotNull() & (F.col("rank") < top_k)) | (F.col("term").isNull() & (F.col("rank") == 0))
        )
    return top.select(*keys, "rank", "term", "weight")


def top_keywords(posts: DataFrame, cutter: Cutter, idf: DataFrame, top_k: int = 10, content: str = "content") -> DataFrame:
    """``posts`` with an array ``keywords`` of up to ``top_k`` structs ``term, weight``, best first.

    The keywords of :func:`extract_keywords`, for weights that every task can hold: a post
    stays one row, so nothing is grouped or sorted across posts.
    """
    default = exact_median(idf, "idf")
    weights = {r["term"]: r["idf"] for r in idf.select("term", "idf").collect()}
    top_k = max(int(top_k), 0)

    @F.arrow_udf("array<struct<term:string,weight:double>>")
    def keywords(runs: pa.Array) -> pa.Array:
        posts, term, terms = cutter.cut(runs)
        total = np.bincount(posts, minlength=len(runs))
        posts, term, k = counted(posts, term)
        weight = k / total[posts] * np.array([weights.get(t, default or 0.0) for t in terms], "f8")[term]
        place = np.empty(len(terms), "i8")  # of a term among all, by code points
        place[sorted(range(len(terms)), key=terms.__getitem__)] = np.arange(len(terms))
        order = np.lexsort((place[term], -np.floor(weight * 1e9 + 0.5), posts))
        n_terms = np.bincount(posts, minlength=len(runs))
        rank = np.arange(len(posts)) - np.repeat(np.cumsum(n_terms) - n_terms, n_terms)
        order = order[rank < top_k]
        found = pa.array(weight[order], mask=np.full(len(order), default is None))
        columns = [pa.array(terms, "string").take(pa.array(term[order])), found]
        return _lists(posts[order], len(runs), pa.StructArray.from_arrays(columns, ["term", "weight"]))

    return posts.withColumn("keywords", once(keywords)(marked_runs(content)))


def top_terms_by_posts(keywords: DataFrame, k: int = 20, weight: str | None = None) -> DataFrame:
    """The k terms that are keywords of the most posts: ``(rank, term, n)``.

    With ``weight`` each keyword row stands for that many posts.
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    counts = keywords.groupBy("term").agg(F.sum(w).cast("bigint").alias("n"))
    return ranked_top(counts, k, [F.col("n").desc(), F.col("term").asc()]).select("rank", "term", "n")


def vocabulary(counts: DataFrame, min_df: int = 1) -> DataFrame:
    """Numbered dictionary ``(term_index, term, n, df)``: most frequent first, then by term.

    The numbering is a distributed global order (see :func:`global_row_index`),
    so a vocabulary of any size never passes through one task.
    """
    kept = counts.where(F.col("df") >= min_df)
    order = [F.col("n").desc(), F.col("term").asc()]
    indexed = global_row_index(kept, order, "term_index")
    return indexed.select(F.col("term_index").cast("int"), "term", "n", "df")
