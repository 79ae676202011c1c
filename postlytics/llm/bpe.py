"""Byte-pair encoding and decoding of whole texts with a given vocabulary of words and word ends."""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.batches import with_row
from postlytics.sources.tables import read_table

#: Chunks and pieces a task remembers; beyond that it starts over.
REMEMBERED = 150_000
#: Longest piece merged by scanning its ranks; longer ones use a heap.
SHORT = 200
#: Rank of a pair that does not merge.
NONE = 1 << 62
#: Characters that Python counts as white space and Unicode does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe(dict):
    """Encoder and decoder for a byte-level BPE vocabulary with word ends, from its JSON file.

    As a dict, it maps chunks without white space to their ids (little-endian
    unsigned 32-bit integers), computed when first asked for.
    """

    def __init__(self, spec: str):
        super().__init__()
        tokenizer = json.loads(spec)
        model, split = tokenizer["model"], tokenizer["pre_tokenizer"]["pretokenizers"][0]
        steps = [step["type"] for step in tokenizer["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or not split["invert"]:
            raise ValueError("this encoder takes a lower-cased word BPE vocabulary")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.ranks, self.merged = {}, []
        for rank, (a, b) in enumerate(model["merges"]):
            self.ranks[self.vocabulary[a], self.vocabulary[b]] = rank
            self.merged.append(self.vocabulary[a + b])
        letters = byte_letters()
        self.inner = [self.vocabulary.get(c) for c in letters]
        self.final = [self.vocabulary.get(c + model["end_of_word_suffix"]) for c in letters]
        self.pieces_of = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        self.special_in = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = {i: token for token, i in (self.vocabulary | self.special).items()}
        self.known: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        text = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        found = b"".join([self.known.get(p) or self._piece(p) for p in self.pieces_of(text.lower())])
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = found
        return found

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode()
        parts = [self.inner[b] for b in letters[:-1]]
        parts.append(self.final[letters[-1]])
        parts = [p for p in parts if p is not None]
        parts = self._merge(parts) if len(parts) <= SHORT else self._merge_long(parts)
        found = struct.pack(f"<{len(parts)}I", *parts)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[piece] = found
        return found

    def _merge(self, parts: list[int]) -> list[int]:
        """Merge the lowest-ranked neighbours, leftmost first, until none merge; ``ranks`` runs along the parts."""
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(pair, NONE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NONE:
            i = ranks.index(least)
            parts[i] = merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NONE)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long piece, in time that grows almost in proportion to it."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= n or self.ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = self.merged[rank], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (r := self.ranks.get((parts[a], parts[after[a]]))) is not None:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p is not None]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; special tokens written out in it keep their own ids."""
        if "<|" in text:
            parts = self.special_in.split(text)
            return b"".join(
                struct.pack("<I", self.special[p]) if p in self.special else self._plain(p) for p in parts
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        chunks = regex.split(r"\p{White_Space}+", text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, joined by spaces: the vocabulary has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, spec: str, back: bool = False) -> DataFrame:
    """``_row, doc_id, ids`` of every row; ``ids`` holds little-endian unsigned 32-bit integers.

    ``spec`` is the JSON text of the vocabulary file. ``back`` adds the ``text`` that
    the ids decode to, which spares a second pass of :func:`decode_ids`. Null and empty texts have no
    ids. Repeated rows all stay, and other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [bpe.encode(t.as_py() or "") for t in part.column("text")]
                columns = {"_row": part.column("_row"), "doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
                if back:
                    columns["text"] = pa.array(map(bpe.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = with_row(docs).select("_row", F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "_row long, doc_id long, ids binary" + ", text string" * back)


def decode_ids(rows: DataFrame, spec: str) -> DataFrame:
    """``rows``, as :func:`encode_texts` returns them, with the decoded ``text``."""
    sent = rows.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = WordBpe(sent.value).decode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = pa.array([decode(i.as_py()) for i in part.column("ids")], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])

    return rows.select("_row", "doc_id", "ids").mapInArrow(run, "_row long, doc_id long, ids binary, text string")


def word_vocabulary(folder: str | None = None) -> str:
    """The JSON text of the word vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row, after a round trip through its ids."""
    return encode_texts(docs, spec, back=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for all documents."""
    return token_digests(read_table(spark, sf_dir, "documents"), word_vocabulary())
