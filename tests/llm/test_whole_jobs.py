"""The jobs on whole tables against plain Python: every column, with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from postlytics.llm import bpe, exact, licences, mixing, pivots, sharding, simhash, warc
from postlytics.sources.tables import read_table

from ..conftest import tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def _order(value):
    """Sorts nulls last."""
    return value is None, value if value is not None else 0


def _smallest_reachable(ids, linked):
    """The smallest id in the component of each row; ``linked`` is a matrix of booleans."""
    rank = np.array([sorted(set(ids), key=_order).index(i) for i in ids])
    while True:
        lower = np.array([rank[row].min() for row in linked | np.eye(len(ids), dtype=bool)])
        if (lower == rank).all():
            return [sorted(set(ids), key=_order)[r] for r in rank]
        rank = lower


def _same(found, columns, expected):
    assert found.columns[: len(columns)] == columns
    assert Counter(tuple(r)[: len(columns)] for r in found.collect()) == Counter(expected)


@pytest.fixture(scope="module")
def docs(spark):
    return [(r["doc_id"], r["text"] or "", r["source"]) for r in read_table(spark, tables("odd"), "documents").collect()]


def test_exact_duplicates(spark, docs):
    groups = defaultdict(list)
    for doc, text, _ in docs:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text).encode()).hexdigest()].append((-len(text), _order(doc), doc))
    expected = []
    for sha, rows in groups.items():
        rows.sort()
        expected += [(doc, rows[0][2], len(rows), i == 0, sha) for i, (_, _, doc) in enumerate(rows)]
    assert len(groups) < len(docs)
    found = exact.exact_document_duplicates(spark, tables("odd"))
    _same(found, ["doc_id", "keep_id", "group_size", "kept", "text_sha256"], expected)


def test_simhash_classes(spark, docs):
    codes = []
    for _, text, _ in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64)
        set_bits = [(hashes >> np.uint64(b) & np.uint64(1)).sum() * 2 > len(hashes) for b in range(64)]
        codes.append(sum(1 << b for b, is_set in enumerate(set_bits) if is_set))
    array = np.array(codes, np.uint64)
    linked = np.bitwise_count(array[:, None] ^ array[None, :]) <= 4
    lowest = _smallest_reachable([d[0] for d in docs], linked)
    expected = [(d[0], f"{code:016x}", low) for d, code, low in zip(docs, codes, lowest)]
    _same(simhash.simhash_near_duplicates(spark, tables("odd")), ["doc_id", "fingerprint", "component_id"], expected)


def test_source_mix(spark, docs):
    sizes = defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len(WORD.findall(text))
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}
    targets, left, free = {}, 1.5 * sum(sizes.values()), set(ordered)
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > 2 * sizes[s]}
        if not full:
            targets |= {s: share * weights[s] for s in free}
            break
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    found = mixing.mixed_documents(spark, tables("odd")).collect()
    taken, largest = defaultdict(int), defaultdict(int)
    expected = Counter((doc, len(WORD.findall(text)), sizes[source], round(targets[source], 3)) for doc, text, source in docs)
    assert Counter((r["doc_id"], r["size"], r["source_size"], round(r["target"], 3)) for r in found) == expected
    for r in found:
        key = r["source_size"], round(r["target"], 3)
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[key] += r["taken"]
        largest[key] = max(largest[key], r["size"])
    sources = Counter((sizes[s], round(targets[s], 3)) for s in ordered)
    for key, total in taken.items():
        assert abs(total - sources[key] * key[1]) <= sources[key] * largest[key]


def test_shards(spark, docs):
    found = sharding.document_shards(spark, tables("odd")).collect()
    expected = Counter((doc, len(text.encode()) + 1, zlib.crc32(text.encode()), "key") for doc, text, _ in docs)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"], r["law"]) for r in found) == expected
    slots, placed = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        placed[r["doc_id"]].add((r["shard"], r["grown_shard"]))
        assert 0 <= r["shard"] < 8 and r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in placed.values())


def test_encoding(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = []
    for doc, text, _ in docs:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        expected.append((doc, len(ids), digest, hashlib.sha256(decoded.encode()).hexdigest()))
    _same(bpe.encoded_documents(spark, tables("odd")), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], expected)


def test_licence_phrases(spark, docs):
    expected = []
    for doc, text, _ in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[i : i + len(phrase)]) == phrase]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected.append((doc, len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
    assert sum(e[2] > 0 for e in expected) > 3
    found = licences.document_licences(spark, tables("odd"))
    _same(found, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"], expected)
    for r in found.collect():
        labels = r["labels"].split(",") if r["labels"] else []
        assert labels == sorted(set(labels)) and set(filter(None, r["base_labels"].split(","))) <= set(labels)
        assert 0 <= r["score"] <= 1 and (r["score"] == 1 or not r["n_base"])


def test_archived_pages(spark):
    groups = defaultdict(list)
    for r in read_table(spark, tables("odd"), "pages").collect():
        groups[(r["html"] or "").encode()].append(r["page_id"])
    expected = []
    for payload, pages in groups.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        pages.sort(key=lambda p: (p is not None, p or 0), reverse=True)
        expected.append((pages[0], len(payload), digest, "response", None))
        expected += [(p, len(payload), digest, "revisit", pages[0]) for p in pages[1:]]
    found = warc.archived_pages(spark, tables("odd"))
    _same(found, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], expected)


def test_near_duplicate_embeddings(spark):
    rows = read_table(spark, tables("odd"), "embeddings").collect()
    length = max(len(r["embedding"] or []) for r in rows)
    vectors = np.array([[np.nan if x is None else x for x in r["embedding"] or [0.0] * length] for r in rows], float)
    norms = np.linalg.norm(vectors, axis=1)
    usable = np.isfinite(norms) & (norms > 0)
    unit = np.where(usable[:, None], vectors, 0) / np.where(usable, norms, 1)[:, None]
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    ids = [r["vec_id"] for r in rows]
    lowest = _smallest_reachable(ids, linked)
    others = [len({ids[j] for j in np.flatnonzero(row)} - {own}) for own, row in zip(ids, linked)]
    found = pivots.near_duplicate_embeddings(spark, tables("odd"))
    expected = [(own, n, low, own == low) for own, n, low in zip(ids, others, lowest)]
    _same(found, ["vec_id", "n_links", "component_id", "kept"], expected)
