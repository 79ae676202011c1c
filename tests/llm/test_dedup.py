"""Embedding, exact and SimHash deduplication against brute force, on small rows made for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash

from postlytics.llm import exact, mixing, pivots, quality, simhash
from postlytics.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, print string, _at int"


def documents(spark, tmp_path, texts):
    """A table of texts, read from files, with an extra column whose name the operators use themselves."""
    path = str(tmp_path / "docs")
    rows = [(i if i != 7 else None, t, "en", "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def classes(n, linked):
    """Smallest member reachable from each of ``n`` items."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_a_long_path_a_star_and_odd_links(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*path, *star, (5, 5), (None, 3), (101, 100)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
    assert connected_components(links.limit(0)).count() == 0


def test_exact_duplicates_match_brute_force(spark, tmp_path):
    texts = ["a b", "ab", " a\tb\r\n", None, "", " \x0b", "a b", "é", "é ", "A b", "x" * 50_000, "x " * 50_000, "ab"]
    found = exact.exact_duplicates(documents(spark, tmp_path, texts)).collect()
    bodies = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    assert len(found) == len(texts)
    assert sum(r["kept"] for r in found) == len(set(bodies))
    for r in found:
        if r["doc_id"] is None:
            continue
        same = [i for i, b in enumerate(bodies) if b == bodies[r["doc_id"]]]
        assert r["group_size"] == len(same)
        assert r["keep_id"] == min(same, key=lambda i: (-len(texts[i] or ""), i))
        assert bytes(r["sha"]) == hashlib.sha256(bodies[r["doc_id"]].encode()).digest()


def test_repeated_rows_leave_one(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.createDataFrame([(1, "same")] * 40 + [(2, "other")], "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    assert sorted(r["doc_id"] for r in exact.without_exact_copies(docs).collect()) == [1, 2]
    assert sorted(r["doc_id"] for r in simhash.without_near_copies(docs).collect()) == [1, 2]


def test_columns_named_as_ours_are_kept(spark, tmp_path):
    """A table with columns of its own that the operators use names of for themselves."""
    path = str(tmp_path / "rows")
    rows = [(1, "same", 7, 1, "a", 5), (2, "same", 7, 2, "b", 5), (3, "other", 7, 3, "c", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, _row int, times int, source string, copy int").write.parquet(path)
    docs = spark.read.parquet(path)
    for unique in (exact.without_exact_copies(docs), simhash.without_near_copies(docs)):
        assert unique.columns == docs.columns
        assert sorted(tuple(r) for r in unique.collect()) == [rows[0], rows[2]]
    mixed = mixing.mixed(docs, [1], budget=2.0)
    assert mixed.columns == docs.columns and sorted(tuple(r) for r in mixed.collect()) == sorted(rows * 2)
    assert sorted(r["kept"] for r in quality.quality_scores(docs).collect()) == [True] * 3


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "Straße A b c A b c A b c d"
    words = "straße a b c a b c a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == bits
    assert simhash.fingerprint(b" One\ttwo ") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_near_links_find_every_class_of_close_codes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 64)  # so that a small cluster is split into parts
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 64, 60, dtype=np.uint64)
    codes = {0, *centres.tolist()}
    for centre in [*centres.tolist(), *[int(centres[0])] * 300]:
        for flips in range(1, 7):
            codes.add(centre ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False)))
    codes = np.array(sorted(codes), np.uint64)
    near = np.argwhere(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4)
    want = classes(len(codes), near[near[:, 0] < near[:, 1]].tolist())
    prints = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "print long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_links(prints, 4)).collect()}
    got = [found.get(int(c), int(c)) for c in codes.view(np.int64)]
    assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_near_duplicate_texts(spark, tmp_path):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [base, base.replace("w200 ", "v200 "), base.upper(), None, "", "a b", "b a", base + " end"]
    found = simhash.near_duplicates(documents(spark, tmp_path, texts), 4, 4).collect()
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert component[0] == component[2] == 0 and component[3] == component[4] == 3
    assert component[5] == 5 and component[6] == 6
    assert len(found) == len(texts) and sum(r["kept"] for r in found) == len(set(component.values()))


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivots, "LIST_ROWS", 64)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(80, 32))
    cluster = centres[0] + rng.normal(size=(300, 32)) * 0.12
    rows = np.concatenate([centres, centres[:40] + rng.normal(size=(40, 32)) * 0.2, cluster, centres[1:2].repeat(30, 0)])
    vectors = [[float(x) for x in v] for v in rows.astype(np.float32)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in pivots.near_vectors(table, "embedding", "vec_id").collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert len(found) == len(vectors) + len(odd)
    assert all(found[i] == (0, i) for i in range(len(vectors), len(found)))
    total = sum(found[i][0] for i in range(len(vectors)))
    assert 0.98 * near.sum() <= total <= near.sum()
    assert all(found[i][0] <= near[i].sum() for i in range(len(vectors)))
    assert pivots.near_vectors(table.limit(0), "embedding", "vec_id").count() == 0
