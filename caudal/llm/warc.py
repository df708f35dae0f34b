"""Web archives in seekable Zstandard bundles.

An archive is a run of WARC 1.1 records.  Records are grouped into frames that
decompress on their own, and a seek table in a skippable frame closes the file
(the public seekable format), so any frame is one ranged read away.  Writing returns
a record index: where each record lies within which frame.
"""

from __future__ import annotations

import hashlib
import struct
import time
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.steps import file_system, prepared, stored
from caudal.operators.ranking import checked_broadcast
from caudal.session import new_run_dir

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
BROADCAST_ROWS = 1_000_000


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    name = "none" if page_id is None else page_id
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or f'urn:page:{name}', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = int(headers["Content-Length"])
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 8 + size


class BundleWriter:
    def __init__(self, path: str) -> None:
        system, self.path = file_system(path)
        system.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(self.path, compression=None)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frame, self.at, self.table = bytearray(), 0, []

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Where the record lies: frame number, offset in the frame, length."""
        if self.frame and len(self.frame) + len(data) > FRAME_BYTES:
            self._flush()
        place = len(self.table), len(self.frame), len(data)
        self.frame += data
        return place

    def _flush(self) -> None:
        packed = self.compress(bytes(self.frame))
        self.out.write(packed)
        self.table.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self._flush()
        entries = b"".join(struct.pack("<II", *e) for e in self.table)
        footer = struct.pack("<IBI", len(self.table), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.out.close()


class Bundle:
    """Reads frames of one archive through its seek table."""

    def __init__(self, path: str) -> None:
        system, path = file_system(path)
        self.file = system.open_input_file(path)
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * n, size - 9 - 8 * n)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, i: int) -> bytes:
        at, packed, full = self.frames[i]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)

    def record(self, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
        """The record at a place that the index gives."""
        return next(parse_records(self.frame(frame)[offset : offset + length]))


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path = None, f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"  # a repeated task writes another file
        for batch in batches:
            places = []
            for row in zip(*[batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")], strict=True):
                page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                out = out or BundleWriter(path)
                places.append(out.add(record(page_id, url, html.encode(), digest, refers_to, date)))
            if places:
                columns = [pa.array(c, pa.int64()) for c in zip(*places, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array([path] * len(places)), *columns],
                                                 ["page_id", "path", "frame", "offset", "length"])
        if out:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str | None = None, date: str | None = None,
                   min_revisit_bytes: int = 1000) -> DataFrame:
    """Write one record for each row of ``pages(page_id, url, html)``; returns the record index.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the largest page_id
    holds the payload and the others revisit it; rows that repeat this page_id, and rows without one,
    hold it too.  A null html is an empty payload.  The index has a row a record: ``page_id``, ``path``, ``frame``,
    ``offset`` and ``length`` within the decompressed frame.  Only files in the index count: tasks that Spark ran
    again leave others behind.
    """
    prepared(pages.sparkSession)
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    date = date or time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary")))
    copied = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "holder"))
    rows = rows.join(checked_broadcast(copied, BROADCAST_ROWS), "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") < F.col("holder"), F.col("holder")))
    return stored(rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(
        _write(folder, date), "page_id bigint, path string, frame bigint, offset bigint, length bigint"), "record_index")


def _number(urn: str | None) -> int | None:
    name = urn and urn.rstrip(">").rpartition(":")[2]
    return int(name) if name and name != "none" else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            bundle = Bundle(path)
            for i in range(len(bundle.frames)):
                rows = []
                for headers, block in parse_records(bundle.frame(i)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"{path}: {headers['WARC-Record-ID']} is damaged")
                    rows.append((_number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, digest, kind,
                                 _number(headers.get("WARC-Refers-To"))))
                types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record of the archives in a record index and check the payloads.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (SHA-1) of the full payload,
    ``record_type`` (``response`` or ``revisit``) and ``refers_to``.
    """
    prepared(index.sparkSession)
    files = index.select("path").distinct()
    return files.repartition(max(1, files.count())).mapInArrow(
        _read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
