"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding some records,
and a seek table in a skippable frame at its end, so ordinary Zstandard tools
still read it from front to back.  The index written beside the bundles maps
each record to its bundle, its frame and its offset in the unpacked frame: one
record is read by unpacking one frame.

Tasks write bundles straight to shared storage, under names of their own.
Only bundles that the index names belong to an archive; what a lost task left
behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_corpus_table, stored
from wardflow.sources.snapshots import new_run_folder
from wardflow.sources.tables import open_store

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

# Numbers of the seekable format: a skippable frame's magic number, the footer's,
# and the layouts of a table entry and of the footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")

INDEX = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("bundle", pa.string()),
                   ("frame", pa.int32()), ("frame_offset", pa.int32()), ("length", pa.int32())])
RECORDS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.int64()), ("payload", pa.binary())])
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def digest_of(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def build_record(page_id: int | None, url: str | None, payload: bytes, newest: int | None,
                 date: str) -> bytes:
    """One record: a response, or a revisit of page ``newest`` that leaves the payload out."""
    revisit = newest is not None and newest != page_id
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {record_name(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
            f"X-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        head += [f"WARC-Refers-To: {record_name(newest)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORDS`` for one record; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    row = {"page_id": page_of(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
           "refers_to": page_of(fields.get("WARC-Refers-To"))}
    if row["record_type"] == "revisit":
        return row | {"payload": None, "payload_bytes": int(fields["X-Payload-Length"]),
                      "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
    payload = rest[len(HTTP_HEAD):int(fields["Content-Length"])]
    return row | {"payload": payload, "payload_bytes": len(payload),
                  "payload_digest": digest_of(payload)}


class BundleWriter:
    """Writes records to one bundle and keeps their places for the index."""

    def __init__(self, folder: str):
        import zstandard

        store, root = open_store(folder)
        name = f"bundle-{uuid.uuid4().hex}.warc.zst"
        self.path, self.size, self.places = f"{folder}/{name}", 0, []
        self._out = store.open_output_stream(f"{root}/{name}", compression=None)
        self._pack, self._frame, self._held, self._sizes = zstandard.ZstdCompressor(), [], 0, []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append((page_id, record_name(page_id), self.path, len(self._sizes),
                            self._held, len(record)))
        self._frame.append(record)
        self._held += len(record)
        if self._held >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = self._pack.compress(b"".join(self._frame))
        self._out.write(packed)
        self._sizes.append((len(packed), self._held))
        self.size += len(packed)
        self._frame, self._held = [], 0

    def close(self) -> pa.RecordBatch:
        """Write what is left and the seek table; returns the index rows."""
        if self._frame:
            self._end_frame()
        table = b"".join(ENTRY.pack(*sizes) for sizes in self._sizes)
        table += FOOTER.pack(len(self._sizes), 0, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self._out.close()
        columns = zip(*self.places)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, INDEX)], schema=INDEX)


class BundleReader:
    """Reads records of one bundle by frame and offset."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        self.path, self._file = path, store.open_input_file(inner)
        end = self._file.size()
        frames, _, magic = FOOTER.unpack(self._file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        start = end - FOOTER.size - frames * ENTRY.size
        at, self._frames = 0, []
        for packed, unpacked in ENTRY.iter_unpack(self._file.read_at(frames * ENTRY.size, start)):
            self._frames.append((at, packed, unpacked))
            at += packed
        self._number, self._data = None, b""

    def record(self, frame: int, offset: int, length: int) -> bytes:
        import zstandard

        if frame != self._number:
            at, packed, unpacked = self._frames[frame]
            self._data = zstandard.ZstdDecompressor().decompress(
                self._file.read_at(packed, at), max_output_size=unpacked)
            self._number = frame
        return self._data[offset:offset + length]


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page into bundles under ``folder``; returns the stored index.

    Of pages whose payloads are equal and have ``min_revisit_bytes`` or more,
    the one with the largest id is stored in full and the others as revisits of
    it.  Rows that repeat that id as well are stored in full too.  A missing
    html counts as empty.  Columns other than ``page_id``, ``url`` and ``html``
    are not read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digest = F.when(F.length("payload") >= min_revisit_bytes, F.sha1("payload"))
    # Stored before the join, so that Spark can split the rows of a frequent payload there.
    newest = stored(
        pages.groupBy(digest.alias("copied"))
        .agg(F.max("page_id").alias("newest"), F.count("*").alias("copies"))
        .filter("copies > 1 and copied is not null").select("copied", "newest"), "copied-pages")
    pages = pages.join(newest, digest == F.col("copied"), "left").drop("copied")
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page_id, url, data, newest_id in zip(*(c.to_pylist() for c in batch.columns)):
                bundle = bundle or BundleWriter(folder)
                bundle.add(page_id, build_record(page_id, url, data, newest_id, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    schema = "page_id long, record_id string, bundle string, frame int, frame_offset int, length int"
    return stored(pages.select("page_id", "url", "payload", "newest").mapInArrow(write, schema),
                  "archive-index")


def read_archive(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index`` names, read from their bundles.

    Rows of one frame lie together in the index as ``write_archive`` stores it,
    so each frame is unpacked once.  Without ``payloads`` that column is null.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for path, *place in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle is None or bundle.path != path:
                    bundle = BundleReader(path)
                row = parse_record(bundle.record(*place))
                rows.append(row if payloads else row | {"payload": None})
            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    return index.select("bundle", "frame", "frame_offset", "length").mapInArrow(
        read, "page_id long, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, payload binary")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page under the shared checkpoint folder and read the archive back."""
    index = write_archive(read_corpus_table(spark, data_dir, "pages"),
                          new_run_folder(spark, "page-archive"))
    return read_archive(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
