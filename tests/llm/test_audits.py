"""Source audit, quality rules and conversation trie against brute force, on small and odd tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postlytics.llm import divergence, rules, trie
from postlytics.sources.tables import read_table

from ..conftest import tables

TEXTS = "doc_id long, text string, lang string, source string, total long, term string"


def expected_audit(docs, least_docs, top):
    """The audit of ``(text, lang, source)`` rows, term by term and pair by pair."""
    n, n_docs = defaultdict(Counter), defaultdict(Counter)
    groups = set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        n[lang, source].update(terms)
        n[lang].update(terms)
        n_docs[lang].update(set(terms))
    rows = set()
    for lang, source in groups:
        kept = [t for t, d in n_docs[lang].items() if d >= least_docs]

        def shares(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (size + len(kept)) for t in kept}

        p = shares(n[lang, source])
        pairs = []
        for other in {s for g, s in groups if g == lang} - {source}:
            q = shares(n[lang, other])
            pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
        q = shares(n[lang])
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if n[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            rows |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return rows


def test_source_audit_matches_brute_force(spark):
    texts = ["The cat, the hat", "the CAT sat", "Été été É", "cat été", "", None, "été the", "x1y2 x", "x", "x y", "hat the the"]
    rows = [(i, t, ["en", "fr", None][i % 3 if i > 5 else 0], ["a", "b", None, ""][i % 4], 1, "x") for i, t in enumerate(texts * 3)]
    rows += [(1, "unique", "de", "a", 1, "x"), (2, None, "de", "b", 1, "x")]  # a language without kept terms
    docs = spark.createDataFrame(rows, TEXTS).repartition(5)
    for top in (2, 200):
        found = {tuple(r) for r in divergence.source_audit(docs, 2, top).collect()}
        assert found == expected_audit([r[1:4] for r in rows], 2, top)
    assert divergence.source_audit(docs.limit(0)).count() == 0


def test_audit_of_documents_with_nulls_and_repeats(spark):
    docs = read_table(spark, tables("odd"), "documents").select("text", "lang", "source")
    found = [tuple(r) for r in divergence.document_source_audit(spark, tables("odd")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_audit([tuple(r) for r in docs.collect()], 3, 200)


def test_shares_are_exact_beyond_64_bits(spark):
    import numpy as np

    counts, size, terms = [0, 7, 10**12, 3 * 10**14], 9 * 10**14, 12345
    want = [1 + 10**9 * (c + 1) // (size + terms) for c in counts]
    assert divergence.shares(np.array(counts), np.array([size + terms] * 4)).tolist() == want
    df = spark.createDataFrame([(c, size, terms) for c in counts], "c long, s long, t long")
    assert [r[0] for r in df.select(divergence.share(df.c, df.s, df.t)).collect()] == want


def expected_counts(text):
    """The counts of one text, window by window."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_counts_of_texts_match_brute_force(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a ", "b ", "é\t", "a\n", "\r\n", "#", "\x1f", "\x85 ", "\u3000", " "], k=rng.randrange(80))) for _ in range(400)]
    texts += [None, "", " \n \n", "x " * 9, "a b c d e " * 2, "a b c d e a b c d", "w " * 300_000, "same\nsame \nsame\n"]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in enumerate(texts)], TEXTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in rules.quality_verdicts(docs, labels).collect()}
    for i, text in enumerate(texts):
        want = expected_counts(text)
        assert tuple(found[i][c] for c in rules.COUNTS) == want, text
        assert found[i]["base_failed"] == (want[0] < 10 or 100 * want[5] > 20 * want[0]) == (not found[i]["kept"])
    assert rules.quality_verdicts(docs.limit(0), labels).count() == 0


def test_binomial_proof_is_exact():
    for good in (1, 58, 59, 200, 1000):
        for lost in (0, 1, 3, 12, 40):
            tail = sum(math.comb(good, i) * 0.05**i * 0.95 ** (good - i) for i in range(min(lost, good) + 1))
            assert rules.proven(min(lost, good), good, 0.05, 0.05) == (tail <= 0.05)


def test_rules_catch_held_out_junk_and_spare_good_documents(spark):
    """Cutoffs learnt from half of the labels judge the other half."""
    docs, labels = (read_table(spark, tables("sf0.1"), name) for name in ("documents", "labels"))
    seen = labels.where("crc32(cast(doc_id AS string)) % 2 = 0")
    found = rules.quality_verdicts(docs, seen).join(labels.join(seen, "doc_id", "left_anti"), "doc_id").where("NOT base_failed")
    rates = {r["quality"]: r["kept"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.99 and rates[0] < 0.1


def expected_trie(conversations):
    """Rows of the trie report from ``{conv_id: [(role, text), ...]}``, node by node."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    rows = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(len(n) == len(m) + 1 and n[:-1] == m for n in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        children = sum(len(m) == len(node) + 1 for m in below)
        parent = members[node[:-1]][0] if node else None
        rows.add((ids[0], len(node), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_conversation_trie_matches_brute_force(spark):
    """Made-up chats that share openings, some longer than a piece, read in small shards."""
    rng = random.Random(6)
    chats = {c: [(rng.choice("ua"), rng.choice(["hi", "", "so é"])) for _ in range(rng.choice([1, 2, 3, 4, 5, 8, 9, 13]))] for c in range(-5, 90)}
    chats |= {c: chats[3] for c in range(100, 160)} | {c: chats[3] + [("u", "more")] * (c % 7) for c in range(200, 240)}
    rows = [(c, place if place else None, role, text or None, 0) for c, chat in chats.items() for place, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int").repartition(5)
    silent = [900, 901]
    ids = spark.createDataFrame([(c,) for c in [*silent, 3]], "conv_id long")
    found = [tuple(r) for r in trie.trie_report(turns, ids, size=4, shard=40).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_trie(chats | {c: [] for c in silent})
    assert trie.trie_report(turns.limit(0)).count() == 0
