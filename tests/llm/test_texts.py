"""Encoding, toxicity, quality, licences, archives, mixing and sharding on small rows made for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postlytics.llm import batches, bpe, licences, mixing, quality, sharding, toxicity, warc
from postlytics.sources.tables import read_table

from ..conftest import tables


def table(spark, tmp_path, rows, schema):
    path = str(tmp_path / "table")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_word_counts_and_whole_runs():
    texts = [None, "", " a  b", "c", "d\x1fe f \x0b", "g" * 100]
    assert batches.word_counts(pa.array(texts)).tolist() == [0, 0, 2, 1, 1, 1]
    keys = sorted(random.Random(1).choices(range(50), k=3000))
    stream = pa.table({"k": keys}).to_batches(max_chunksize=70)
    runs = [t["k"].to_pylist() for t in batches.whole_runs(iter(stream), ["k"], 100)]
    assert sum(runs, []) == keys
    assert all(a[-1] != b[0] for a, b in zip(runs, runs[1:]))


def test_encoding_matches_the_tokenizers_library():
    own = bpe.WordBpe(bpe.word_vocabulary())
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = "aAbéÉ \t\n\x1cΣσİ中　​'sLL01½<|>!?\U0001f642thing"
    rng = random.Random(2)
    texts = ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(3000)]
    texts += ["", "<|endoftext|>x <|startoftext|>", "ab" * 3000, "z" * 999, "don't WE'LL  stop.\n"]
    for text in texts:
        want = other.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == other.decode(want, skip_special_tokens=False)


def test_encoded_rows_keep_null_and_repeated_texts(spark, tmp_path):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (3, "a word", "x")]
    found = bpe.token_digests(table(spark, tmp_path, rows, "doc_id long, text string, ids string"), bpe.word_vocabulary())
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted((r["n_tokens"], r["ids_sha256"] == empty) for r in found.collect()) == [(0, True)] * 3 + [(2, False)]
    ids = bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), bpe.word_vocabulary())
    assert sorted(r["text"] for r in bpe.decode_ids(ids, bpe.word_vocabulary()).collect()) == ["", "", "", "a</w> word</w>"]


def test_toxicity_tells_held_out_documents_of_all_languages_apart(spark):
    folder = tables("sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    scored = scored.join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    for english in (True, False):
        own = scored[(scored.lang == "en") == english]
        toxic, clean = own[own.toxic == 1].score.to_numpy(), own[own.toxic == 0].score.to_numpy()
        ahead, level = toxic[:, None] > clean, toxic[:, None] == clean
        assert np.mean(ahead + level / 2) > 0.95  # area under the curve


def test_toxicity_tells_held_out_documents_apart(spark):
    folder = tables("sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = toxicity.held_out(labels["doc_id"])
    model = toxicity.train(docs, labels.where(~held))
    scored = toxicity.toxicity(docs, model).join(labels.where(held), "doc_id")
    scored = scored.join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    # This table has too few toxic documents in other languages to learn their insults from.
    toxic, clean = scored[(scored.toxic == 1) & (scored.lang == "en")].score, scored[scored.toxic == 0].score
    assert np.mean([[t > c for c in clean] for t in toxic]) > 0.95
    # Made-up spellings: other characters within an insult do not hide it.
    texts = ["you idiot", "you i.d-i*ot", "you student"]
    plain, broken, fair = toxicity.measures(texts, model.weights, model.constant, {})[:, 0]
    assert plain == pytest.approx(broken) and plain > fair
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (None, "q" * 5000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.toxicity(odd, model).collect())


def test_toxicity_learns_short_words_of_any_script(spark):
    # Made-up words: two of each alphabet stand for insults.
    rng = random.Random(7)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщ"):
        made = list(dict.fromkeys("".join(rng.choices(letters, k=rng.choice([2, 3, 3, 5, 6]))) for _ in range(800)))
        short = [w for w in made if len(w) < 4]
        insults, fair = short[:2], [w for w in made if w not in short[:2]]
        rows = [(i, " ".join([*rng.choices(fair, k=40), *insults[: 2 * (i % 5 == 0)]]), int(i % 5 == 0)) for i in range(1200)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        model = toxicity.train(docs, docs.where("doc_id < 900").select("doc_id", "toxic"))
        scored = toxicity.toxicity(docs.where("doc_id >= 900"), model).join(docs, "doc_id").toPandas()
        assert scored[scored.toxic == 1].score.min() > scored[scored.toxic == 0].score.max()


def test_toxicity_learns_rare_insults(spark, monkeypatch):
    """Made-up words: every tenth toxic document has one insult that no frequent window covers."""
    monkeypatch.setattr(toxicity, "TRAINED_WINDOWS", 60)
    rng = random.Random(9)
    fair = list(dict.fromkeys("".join(rng.choices("abcdefghijkl", k=6)) for _ in range(60)))
    insults = ["zozqyx", "xyvuwzz"]
    rows = [(i, " ".join([*rng.sample(fair, 40), *([insults[i // 5 % 2]] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 100").select("doc_id", "toxic"))
    scored = toxicity.toxicity(docs.where("doc_id >= 100"), model).join(docs, "doc_id").toPandas()
    assert scored[scored.toxic == 1].score.min() > scored[scored.toxic == 0].score.max()


def test_quality_rejects_junk_and_keeps_the_rest(spark):
    folder = tables("sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    found = quality.quality_scores(docs).join(labels, "doc_id").toPandas()
    assert (found.kept == (found.quality == 1)).mean() > 0.97
    assert found[found.quality == 1].kept.mean() > 0.99


def test_quality_does_not_depend_on_how_scans_split_the_files(spark, tmp_path, monkeypatch):
    folder = tables("sf0.01")
    read_table(spark, folder, "documents").repartition(6).write.parquet(str(tmp_path / "docs"))
    docs, labels = spark.read.parquet(str(tmp_path / "docs")), read_table(spark, folder, "labels")
    posteriors = quality.posteriors

    def resplit(*args):
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        return posteriors(*args)

    monkeypatch.setattr(quality, "posteriors", resplit)
    try:
        found = quality.quality_scores(docs).join(labels, "doc_id").toPandas()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert (found.kept == (found.quality == 1)).mean() > 0.97


def test_quality_rejects_two_words_in_turn(spark):
    # Made-up texts: every tenth repeats two ordinary words in turn.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randrange(2, 10))) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(words, k=2) * 30 if i % 10 == 0 else rng.choices(words, k=60))) for i in range(1000)]
    found = quality.quality_scores(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert (found.kept == (found.doc_id % 10 != 0)).all()


def test_quality_of_odd_texts(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One plain sentence."), (4, "One plain sentence.")]
    docs = table(spark, tmp_path, rows, "doc_id long, text string")
    assert all(r["kept"] for r in quality.quality_scores(docs).collect())
    assert quality.quality_scores(docs.limit(0)).count() == 0


@pytest.mark.parametrize("more", [{}, {"gnu": "gpl", "license": "any", "x": "x11"}])
def test_licence_phrases_match_a_plain_search(more):
    phrases = licences.PHRASES | more
    scan = licences.LicenceAutomaton(phrases, licences.TEMPLATES).scan
    pieces = ["MIT", "License", "the", "apache", "general", "public", "licensé", "of", "x", "GNU", "—", "license\n"]
    rng = random.Random(4)
    for _ in range(2000):
        text = rng.choice([" ", "-"]).join(rng.choices(pieces, k=rng.randrange(30)))
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = [
            (label, i)
            for phrase, label in phrases.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        found = scan(text.encode())
        assert found.n_words == len(words) and sorted(found.phrases) == sorted(want)


def test_licence_texts_are_found_whole_and_with_changes():
    scan = licences.LicenceAutomaton(licences.PHRASES, licences.TEMPLATES).scan
    for label, template in licences.TEMPLATES:
        assert (label, 2, 1.0) in [(s[0], s[1], s[3]) for s in scan(f"some words {template} more".encode()).spans]
    changed = licences.TEMPLATES[0][1].replace("free of charge", "at no cost").replace("merge,", "")
    assert [s[0] for s in scan(changed.encode()).spans] == ["mit"]
    for label, template in licences.TEMPLATES:
        words = template.split()
        if len(words) > 25:  # one word left out, one put in; no other licence's passage is taken for it
            edited = " ".join(words[:8] + words[9:18] + ["indeed"] + words[18:])
            assert {s[0] for s in scan(edited.encode()).spans} == {label}
    assert not scan(b"permission is hereby granted to leave").spans


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é\r\n\r\nWARC/1.1\r\n" * 20_000] + [f"<b>{i}</b>" * 50 for i in range(60)]
    rows = [(i, f"http://x/{i}\r\nA: b", h) for i, h in enumerate(html)] + [(None, None, "<i>no id</i>")]
    pages = table(spark, tmp_path, rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    found = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == len(rows)
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {0: 3, 1: 2}
    for i, _, h in rows:
        assert found[i]["payload_bytes"] == len((h or "").encode())
        assert found[i]["payload"] is None or bytes(found[i]["payload"]) == (h or "").encode()


def test_archives_are_cut_by_bytes(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, None, rng.randbytes(20_000).hex()) for i in range(40)]
    pages = table(spark, tmp_path, rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"), file_bytes=100_000)
    sizes = [f.stat().st_size for f in (tmp_path / "warc").glob("part-*")]
    assert len(sizes) >= 8 and max(sizes) < 100_000 + 25_000 + warc.DICTIONARY_BYTES
    found = warc.read_archives(spark, str(tmp_path / "warc")).select("page_id", "payload").collect()
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in found} == {i: h for i, _, h in rows}
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_mix_meets_targets_and_nests(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(0, "w " * 9, "a")] * 1000 + [(-1, None, "empty"), (-2, "", "empty")]
    docs = table(spark, tmp_path, rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, [5, 2, 1]).toPandas()
    sizes = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"))
    assert sizes.target.sum() == pytest.approx(1.5 * found["size"].sum())
    assert (sizes.target <= 2 * sizes["size"] + 1e-6).all()
    taken = (found.copies * found["size"]).groupby(found.source, dropna=False).sum()
    assert (taken - sizes.target).abs().max() <= 30
    assert found.copies.max() <= 2
    small = mixing.mix(docs, [5, 2, 1], 0.7).toPandas().set_index("_row").copies
    assert (found.set_index("_row").copies - small).min() >= 0
    assert mixing.mixed(docs, [5, 2, 1]).count() == found.copies.sum()
    assert mixing.mix(docs.limit(0), [1]).count() == 0


def test_shards_follow_weights_and_move_only_into_a_new_one(spark, tmp_path):
    rows = [(i, "t") for i in range(20_000)] + [(5, None)] * 500 + [(None, "")] * 3
    docs = table(spark, tmp_path, rows, "doc_id long, text string")
    found = sharding.shard_documents(docs, [1.0, 1.0, 2.0]).toPandas()
    assert found.shard.value_counts(normalize=True)[2] == pytest.approx(0.5, abs=0.03)
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    before, after = sharding.shard_of(docs["doc_id"], [1.0] * 4), sharding.shard_of(docs["doc_id"], [1.0] * 5)
    moved = docs.select(before.alias("a"), after.alias("b")).where("a <> b").toPandas()
    assert set(moved.b) == {4} and len(moved) < 0.25 * len(rows)
