"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A table at the
end of each bundle gives the frames' sizes, and an index maps every record to
its frame and its place in it, so one record is read without the rest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import ARROW
from churnlens.session import materialize

# Numbers and layout of the seekable format: a skippable frame with two sizes per frame, then a footer of nine bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 512 << 20
INDEX = "id bigint, bundle string, frame int, offset bigint, length bigint"
RECORDS = "id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BundleWriter:
    """One archive file under ``folder``; its name is unique, so a repeated task never meets another's file."""

    def __init__(self, folder: str):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out, self.frames, self.pending, self.size = system.open_output_stream(f"{path}/{self.name}", compression=None), [], [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number, and offset within the decompressed frame."""
        place = len(self.frames), sum(map(len, self.pending))
        self.pending.append(record)
        if place[1] + len(record) >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.pending:
            data = b"".join(self.pending)
            packed = zstandard.ZstdCompressor(level=3).compress(data)
            self.out.write(packed)
            self.frames.append((len(packed), len(data)))
            self.pending, self.size = [], self.size + len(packed)

    def close(self) -> None:
        self.end_frame()
        table = b"".join(ENTRY.pack(*f) for f in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads frames of one archive by its seek table; keeps the last frame."""

    def __init__(self, folder: str, name: str):
        system, path = fs.FileSystem.from_uri(folder)
        self.name, self.file, self.frame = name, system.open_input_file(f"{path}/{name}"), (-1, b"")
        size = self.file.size()
        count, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size)
        self.places, start = [], 0
        for packed, unpacked in ENTRY.iter_unpack(table):
            self.places.append((start, packed, unpacked))
            start += packed

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if self.frame[0] != frame:
            start, packed, unpacked = self.places[frame]
            self.frame = frame, zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=unpacked)
        return self.frame[1][offset : offset + length]


def record_urn(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response with its payload, or a revisit that has the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_urn(page_id)}", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_urn(refers_to)}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Header fields in lower case, ``payload`` (None in a revisit) and ``payload_bytes``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return fields | {"payload": payload if fields["warc-type"] == "response" else None, "payload_bytes": length}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[kind]) for c, kind in zip(columns, kinds)], names)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every page under ``folder`` (shared by all executors) and return the index of records.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the smallest id holds the payload and the
    others refer to it.  A null page is an empty payload.  The index has the page's id, ``bundle``, ``frame``,
    ``offset`` and ``length`` (both in the decompressed frame); it lists what completed tasks wrote, so files
    that a lost executor left half-written are never read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    digest = F.sha1("html")
    groups = rows.where(F.octet_length("html") >= min_bytes).groupBy(digest.alias("digest"))
    shared = groups.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n")
    marked = rows.withColumn("digest", digest).join(materialize(shared, "warc-shared"), "digest", "left").drop("digest")
    marked = marked.withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            found = []
            for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle is None or bundle.size >= BUNDLE_BYTES:
                    if bundle is not None:
                        bundle.close()
                    bundle = BundleWriter(folder)
                record = make_record(page, url, html.encode("utf-8"), refers_to, date)
                found.append((page, bundle.name, *bundle.add(record), len(record)))
            yield _batch(found, INDEX)
        if bundle is not None:
            bundle.close()

    index = marked.select(F.col("id").cast("long"), "url", "html", F.col("refers_to").cast("long")).mapInArrow(run, INDEX)
    return materialize(index.withColumnRenamed("id", id_col), "warc-index")


def read_archives(index: DataFrame, folder: str, id_col: str = "page_id") -> DataFrame:
    """Read every record of ``index`` back: id, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Digests of responses are computed from the payload that was read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            found = []
            for name, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle is None or bundle.name != name:
                    bundle = BundleReader(folder, name)
                r = parse_record(bundle.read(frame, offset, length))
                ids = [re.fullmatch(r"<urn:page:(-?\d+)>", r.get(k, "")) for k in ("warc-record-id", "warc-refers-to")]
                digest = r["warc-payload-digest"].removeprefix("sha1:") if r["payload"] is None else digest_of(r["payload"])
                found.append((int(ids[0][1]) if ids[0] else None, r.get("warc-target-uri"), r["payload_bytes"], digest, r["warc-type"], int(ids[1][1]) if ids[1] else None))
            yield _batch(found, RECORDS)

    ordered = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return ordered.select("bundle", "frame", "offset", "length").mapInArrow(run, RECORDS).withColumnRenamed("id", id_col)
