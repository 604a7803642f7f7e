"""Web archives: WARC records in ZIP packages, written and range-read by Spark tasks.

A package follows the layout of web archive collections: ``archive/data.warc.gz``
holds one gzip member per record, ``indexes/index.cdxj`` says where each record
starts. Both are stored in the ZIP file without further compression, so a
record can be read from the package by its byte range alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.tables import stored
from fieldcast.session import new_output_dir, ship_package

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 1 << 30
SPAN_BYTES = 8 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                           ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("refers_to", pa.string())])
RECORDS = ("record_id string, record_type string, url string, payload binary, payload_bytes bigint, "
           "payload_digest string, refers_to string")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or a plain absolute path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, the usual digest of web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:record:{quote(record_id)}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:record:{quote(refers_to)}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class PackageWriter:
    """Writes one ZIP package; the index is kept until the data member is complete."""

    def __init__(self, folder: str):
        store, root = open_store(folder)
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        self.file = store.open_output_stream(f"{root}/{self.path.rpartition('/')[2]}", compression=None)
        self.package = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.data = self.package.open(DATA, "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, url: str | None, record: bytes) -> None:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.data.write(packed)
        self.index.append(json.dumps({"url": url, "offset": self.size, "length": len(packed)}))
        self.size += len(packed)

    def close(self) -> str:
        self.data.close()
        self.package.writestr(INDEX, "\n".join(self.index))
        self.package.close()
        self.file.close()
        return self.path


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write (record_id, url, payload, refers_to) rows into packages below ``folder``.

    Returns the stored table of package paths. Every task attempt writes files
    of its own, and only those of attempts that succeeded are in the table.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date, writer, paths = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), None, []
        for batch in batches:
            for record_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or PackageWriter(folder)
                writer.add(url, format_record(record_id or "", url, payload or b"", refers_to, date))
                if writer.size >= PACKAGE_BYTES:
                    paths.append(writer.close())
                    writer = None
        if writer:
            paths.append(writer.close())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    ship_package(records.sparkSession)
    store, root = open_store(folder)
    store.create_dir(root)
    rows = records.select("record_id", "url", F.col("payload").cast("binary"), "refers_to")
    return stored(rows.mapInArrow(write, "path string"), "packages")


def member_spans(file, span_bytes: int = SPAN_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges of a package that hold whole records of its data member.

    The central directory, in its ZIP64 form where needed, names the members;
    the local header before a member says where its bytes start. Without an
    index the whole data member is one range.
    """
    package = zipfile.ZipFile(file)
    start = {}
    for member in package.infolist():
        if member.compress_type == zipfile.ZIP_STORED:
            file.seek(member.header_offset + 26)
            start[member.filename] = member.header_offset + 30 + sum(struct.unpack("<HH", file.read(4)))
    if DATA not in start:
        return
    end = package.getinfo(DATA).compress_size
    first = 0
    if INDEX in start:
        file.seek(start[INDEX])
        for line in file.read(package.getinfo(INDEX).compress_size).splitlines():
            offset = json.loads(line)["offset"]
            if offset - first >= span_bytes:
                yield start[DATA] + first, offset - first
                first = offset
    if end > first:
        yield start[DATA] + first, end - first


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, at = open_store(path)
            with store.open_input_file(at) as file:
                spans = list(member_spans(file))
            yield pa.RecordBatch.from_pylist([{"path": path, "start": s, "length": n} for s, n in spans], pa.schema(
                [("path", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))


def unpacked_records(file, start: int, length: int) -> Iterator[bytes]:
    """The gzip members of a byte range, one after the other."""
    file.seek(start)
    packed, unpacker, parts = b"", zlib.decompressobj(31), []
    while length or packed:
        if not packed:
            packed = file.read(min(READ_BYTES, length))
            length -= len(packed)
            if not packed:
                raise EOFError("the package ends within a record")
        parts.append(unpacker.decompress(packed))
        packed = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(record: bytes) -> dict:
    """Columns of a record. A revisit has no payload, and its size comes from the HTTP headers it keeps."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {"record_id": fields["WARC-Record-ID"][12:-1], "record_type": fields["WARC-Type"],
            "url": fields.get("WARC-Target-URI"), "payload": None if revisit else payload,
            "payload_bytes": int(_fields(http)["Content-Length"]) if revisit else len(payload),
            "payload_digest": digest, "refers_to": fields["WARC-Refers-To"][12:-1] if revisit else None}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, length in zip(*(c.to_pylist() for c in batch.columns)):
            store, at = open_store(path)
            rows, size = [], 0
            with store.open_input_file(at) as file:
                for record in unpacked_records(file, start, length):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_packages(packages: DataFrame) -> DataFrame:
    """Records of the packages whose paths are in column ``path``.

    Packages are not extracted: one pass reads their directories and indexes,
    then ranges of whole records are spread over the tasks and read directly.
    Record ids are percent-encoded as in the archive. Columns: record_id,
    record_type, url, payload, payload_bytes, payload_digest, refers_to.
    """
    ship_package(packages.sparkSession)
    spans = packages.select("path").mapInArrow(_spans, "path string, start bigint, length bigint")
    # Rows of ranges are tiny but stand for megabytes; a fixed number keeps Spark from merging them into few tasks.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spans.repartition(tasks, "path", "start").mapInArrow(_records, RECORDS)


def with_first_copies(pages: DataFrame, id_col: Column, payload: Column, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest id with the same payload, null for that one itself.

    Payloads below ``min_bytes`` never refer to others.
    """
    keyed = pages.withColumn("digest", F.sha1(payload)).withColumn("size", F.octet_length(payload))
    first = keyed.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min(id_col).alias("first"))
    return (keyed.join(first, "digest", "left")
            .withColumn("refers_to", F.when((F.col("size") >= min_bytes) & ~id_col.eqNullSafe(F.col("first")),
                                            F.col("first"))))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive web pages (page_id, url, html) as WARC packages and list the archived records.

    Of pages with equal html the one with the smallest page_id becomes a
    response and the others revisit it. A null html is archived as an empty
    payload, a null url is left out. Pages without an id revisit a page that has one.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    records = with_first_copies(rows, F.col("page_id"), F.col("payload")).select(
        F.col("page_id").cast("string").alias("record_id"), "url", "payload",
        F.col("refers_to").cast("string").alias("refers_to"))
    read = read_packages(write_packages(records, new_output_dir(pages.sparkSession, "archive")))
    id_type = pages.schema["page_id"].dataType
    return read.select(F.expr("nullif(record_id, '')").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest",
                       "record_type", F.col("refers_to").cast(id_type).alias("refers_to"), "url")
