"""Write web pages to seekable WARC archives and read single records back.

An archive is a row of independent Zstandard frames, each with a group of
records, and ends with a table of the frames' sizes in a frame that ordinary
decoders skip. An index table maps each record to its archive, its frame and its
place within the frame, so that one record costs one small read. Pages with the
same content are stored once; the others refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import cached_property
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.sources.catalog import run_folder

#: Equal contents of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 1000
#: A frame is closed when its records have this many bytes, an archive when its frames have.
FRAME_BYTES = 256 << 10
ARCHIVE_BYTES = 512 << 20

# Constants of the seekable Zstandard format: a skippable frame, and the mark at the end of its table.
SKIPPABLE_FRAME, SEEK_TABLE_END = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_FIELDS = "page_id long, archive string, frame int, place long, size long"
RECORD_FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """page_id, url, payload, payload_digest and refers_to for each page.

    Of equal payloads of at least least_bytes the one with the largest page_id
    is stored; the others refer to it. A page without id refers to one that
    has an id. Repeated rows of the stored page are all stored. A null html is
    an empty payload.
    """
    read = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    read = read.withColumn("payload_digest", F.sha1("payload"))
    shared = (
        read.where(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    older = F.coalesce(F.col("page_id") < F.col("stored_id"), F.col("stored_id").isNotNull() & F.col("page_id").isNull())
    joined = read.join(shared.hint("merge"), "payload_digest", "left")
    return joined.select("page_id", "url", "payload", "payload_digest", F.when(older, F.col("stored_id")).alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of another page's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = http + payload if refers_to is None else http
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The values of RECORD_FIELDS; a stored payload has to agree with its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(text) if (text := fields.get(name, "<urn:page:>")[len("<urn:page:") : -1]) else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not agree with its digest")
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
        int(fields["Payload-Length"]), digest, payload,
    )


class ArchiveWriter:
    """Writes records to one archive in frames of their own."""

    def __init__(self, path: str, frame_bytes: int):
        self.path, self.frame_bytes, self.written = path, frame_bytes, 0
        store, inner = fs.FileSystem.from_uri(path)
        self.out = store.open_output_stream(inner, compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.open_frame = bytearray()

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame, place within it and size of the record."""
        if len(self.open_frame) >= self.frame_bytes:
            self.end_frame()
        place = len(self.open_frame)
        self.open_frame += record
        return len(self.sizes), place, len(record)

    def end_frame(self) -> None:
        frame = zstandard.ZstdCompressor().compress(bytes(self.open_frame))
        self.out.write(frame)
        self.sizes.append((len(frame), len(self.open_frame)))
        self.written += len(frame)
        self.open_frame = bytearray()

    def close(self) -> None:
        if self.open_frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEK_TABLE_END)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)
        self.out.close()


class ArchiveReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, path: str):
        self.path = path
        store, inner = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(inner)
        self.frame_number, self.frame = -1, b""

    @cached_property
    def frames(self) -> list[tuple[int, int, int]]:
        """Start, compressed size and full size of each frame."""
        end = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if mark != SEEK_TABLE_END:
            raise ValueError(f"{self.path} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count))
        found, start = [], 0
        for packed, full in sizes:
            found.append((start, packed, full))
            start += packed
        return found

    def record(self, frame: int, place: int, size: int) -> bytes:
        if frame != self.frame_number:
            start, packed, full = self.frames[frame]
            self.frame = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=full)
            self.frame_number = frame
        return self.frame[place : place + size]


def write_archives(records: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write marked pages to archives in folder and return the stored index (INDEX_FIELDS).

    folder is a URI of a file system that all executors share. Every task
    writes files of its own; those of a task that failed are not in the index.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for row in zip(*(batch[name] for name in ("page_id", "url", "payload", "payload_digest", "refers_to"))):
                page_id, *values = (value.as_py() for value in row)
                if writer is None:
                    writer = ArchiveWriter(f"{folder}/{uuid4().hex}.warc.zst", frame_bytes)
                places.append((page_id, writer.path, *writer.add(record_bytes(page_id, *values, date))))
                if writer.written >= archive_bytes:
                    writer.close()
                    writer = None
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*places) if places else [[]] * 5, (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                names=["page_id", "archive", "frame", "place", "size"],
            )
        if writer is not None:
            writer.close()

    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner)
    records.mapInArrow(write, INDEX_FIELDS).write.parquet(f"{folder}/index")
    return records.sparkSession.read.schema(INDEX_FIELDS).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index rows point to (RECORD_FIELDS); a revisit has no payload of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part, found = batch.slice(first, 1000), []
                for archive, frame, place, size in zip(*(part[name].to_pylist() for name in ("archive", "frame", "place", "size"))):
                    if reader is None or reader.path != archive:
                        reader = ArchiveReader(archive)
                    found.append(parse_record(reader.record(frame, place, size)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    return index.mapInArrow(read, RECORD_FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, then describe every record as read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    index = write_archives(mark_revisits(pages), run_folder(spark, "page-archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
