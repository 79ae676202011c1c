"""WARC archives compressed record by record with a Zstandard dictionary of their own."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.batches import written
from postlytics.operators.common import bounded_broadcast
from postlytics.session import new_run_dir
from postlytics.sources.tables import read_table

#: Pages the dictionary is built from, bytes taken into account of each, and its size.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 2000, 8192, 65536
#: First bytes of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
#: An empty skippable frame. All its bytes are ASCII, so that the text writer can end a file with it.
EMPTY_FRAME = (0x184D2A50).to_bytes(4, "little") + bytes(4)
#: Compressed bytes from which a file is full; files are read back whole, so only a record of 2 GB is too large.
FILE_BYTES = 32 << 20
FIELDS = re.compile(rb"^([A-Za-z-]+): *(.*?)\r$", re.MULTILINE)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, html: bytes, revisits: bool, refers_to: int | None) -> bytes:
    """A response record, or for ``revisits`` one that holds the HTTP header and points to ``refers_to``."""
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisits else 'response'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url or ""),
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if revisits:
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields.append(f"WARC-Refers-To: {record_id(refers_to)}")
    block = header if revisits else header + html
    fields.append(f"Content-Length: {len(block)}")
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on the records of ``SAMPLE_PAGES`` pages drawn by hash; empty if there are too few."""
    ids = pages.select("page_id").where("page_id IS NOT NULL").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    start = F.substring(F.col("html").cast("binary"), 1, SAMPLE_BYTES).alias("html")
    drawn = pages.join(F.broadcast(ids.distinct()), "page_id").select("page_id", start).limit(SAMPLE_PAGES).toArrow()
    records = [warc_record(i, None, h or b"", False, None) for i, h in zip(*[c.to_pylist() for c in drawn.columns])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, threads=1).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id, url, html``) into files under ``path``.

    Of rows with equal payloads, the one with the largest ``page_id`` (a null one is
    the smallest) is written in full and the others as revisits of it. A null html is
    an empty payload. Rows that share this page id and payload are all written in full.

    A file starts with the dictionary in a skippable frame; each record is a frame of
    its own, so a reader can start at any of them. An empty frame, which readers skip,
    ends the file. A file takes records up to ``file_bytes``, and the one that passes it.
    Only the digests of payloads are compared and moved, not the pages.

    An empty table gives no records, and other columns are ignored.
    """
    dictionary = build_dictionary(pages)
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")).withColumn(
        "payload", F.sha2("html", 256)
    )
    repeated = rows.groupBy("payload").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = written(repeated.select("payload", "first_id"), "repeated-payloads")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=True).compress
        head = DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary
        frames, size = [head], 0
        for batch in batches:
            for page_id, url, html, first_id in zip(*batch.columns):
                page_id, first_id = page_id.as_py(), first_id.as_py()
                frames.append(press(warc_record(page_id, url.as_py(), html.as_py(), page_id != first_id, first_id)))
                size += len(frames[-1])
                if size >= file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["file"])
                    frames, size = [head], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["file"])

    first_id = F.coalesce("first_id", "page_id").alias("first_id")
    rows = rows.join(bounded_broadcast(repeated), "payload", "left").select("page_id", "url", "html", first_id)
    files = rows.mapInArrow(run, "file binary").select(F.col("file").cast("string"))
    files.write.option("lineSep", EMPTY_FRAME.decode()).option("maxRecordsPerFile", 1).text(path)


def frames_of(data: bytes) -> Iterator[bytes]:
    """The records of an archive file, decompressed one by one."""
    unpack, at = zstandard.ZstdDecompressor(), 0
    view = memoryview(data)
    while at < len(data):
        if 0x50 <= data[at] <= 0x5F and data[at + 1 : at + 4] == EMPTY_FRAME[1:4]:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if data[at : at + 4] == DICTIONARY_FRAME and end > at + 8:
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[at + 8 : end]))
            at = end
            continue
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            piece = view[at : at + 65536]
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record under ``path``.

    ``page_id``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (base32 SHA-1)
    of the full payload, ``refers_to``, and the ``payload`` held (null for a revisit).
    """
    schema = (
        "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    )

    def page(urn: bytes | None) -> int | None:
        number = (urn or b"").removeprefix(b"<urn:page:").removesuffix(b">")
        return int(number) if number else None

    def row(record: bytes) -> tuple:
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(FIELDS.findall(head + b"\r"))
        http, _, payload = block[: int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
        kind = fields[b"WARC-Type"].decode()
        return (
            page(fields[b"WARC-Record-ID"]),
            kind,
            int(dict(FIELDS.findall(http + b"\r"))[b"Content-Length"]),
            fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:"),
            page(fields.get(b"WARC-Refers-To")),
            payload if kind == "response" else None,
        )

    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                rows = []
                for record in frames_of(data.as_py()):
                    rows.append(row(record))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages into the shared folder and list the records read back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    path = new_run_dir(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
