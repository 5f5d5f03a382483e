"""Web pages as WARC archives in seekable Zstandard files.

Records are grouped into frames that decompress independently. Each file
ends with the format's seek table (a skippable frame that lists the sizes
of all frames), so any Zstandard tool reads the whole file and a reader that
knows a record's frame reads only that frame. The record index maps page ids
to frames and to offsets within them.

Pages with equal payloads are stored once: the page with the smallest id as
a ``response``, the others as ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactum.llm.storage import file_system, read_range, spread
from pactum.session import run_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 30

INDEX_SCHEMA = ("path string, frame long, start long, size long, "
                "records array<struct<page_id: long, offset: long, length: long>>")
_INDEX = pa.schema([
    ("path", pa.string()), ("frame", pa.int64()), ("start", pa.int64()), ("size", pa.int64()),
    ("records", pa.list_(pa.struct([("page_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])))])


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's HTTP response, or without its payload a revisit of ``refers_to``."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {uri}"] if uri else []), f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at``, as a result row, and the start of the next one.

    The digest of a response is computed from its payload and must equal the stored one.
    """
    body = data.index(b"\r\n\r\n", at) + 4
    head = _fields(data[at:body - 4])
    end = body + int(head["content-length"])
    payload_at = data.index(b"\r\n\r\n", body, end) + 4
    size = int(_fields(data[body:payload_at - 4])["content-length"])
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    if head["warc-type"] == "response":
        payload = data[payload_at:end]
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {head['warc-record-id']}")
    number = lambda uri: int(x) if (x := uri[len("<urn:page:"):-1]) else None
    return {"page_id": number(head["warc-record-id"]), "payload_bytes": size, "payload_digest": digest,
            "record_type": head["warc-type"], "refers_to": number(head.get("warc-refers-to", "<urn:page:>"))}, end + 4


class SeekableFile:
    """A Zstandard file that is written frame by frame and closed with its seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, inner = file_system(self.path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(inner, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.size = 0

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Append a frame; returns its number, start and compressed size."""
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data)))
        self.size += len(packed)
        return len(self.frames) - 1, self.size - len(packed), len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """Compressed and original size of every frame, from the end of a file's bytes."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    return [struct.unpack_from("<II", data, len(data) - 9 - 8 * (count - i)) for i in range(count)]


def read_frame(path: str, start: int, size: int) -> bytes:
    """The records of one frame, reading only its bytes of the file."""
    return zstandard.ZstdDecompressor().decompress(read_range(path, start, size))


def _writer(folder: str, date: str):
    """Task function: stream pages into archive files, one index row per frame."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, data, entries = None, bytearray(), []

        def flush() -> pa.RecordBatch:
            frame, start, size = archive.add(bytes(data))
            row = {"path": archive.path, "frame": frame, "start": start, "size": size, "records": list(entries)}
            data.clear()
            entries.clear()
            return pa.RecordBatch.from_pylist([row], _INDEX)

        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                archive = archive or SeekableFile(folder)
                page_id = page_id.as_py()
                new = record(page_id, url.as_py(), html.as_py() or b"", refers_to.as_py(), date)
                entries.append({"page_id": page_id, "offset": len(data), "length": len(new)})
                data += new
                if len(data) >= FRAME_BYTES:
                    yield flush()
                    if archive.size >= FILE_BYTES:
                        archive.close()
                        archive = None
        if archive:
            if entries:
                yield flush()
            archive.close()

    return write


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``payload`` and the id of the page that their payload revisits.

    Only ids and digests are compared across pages, and only digests that
    occur more than once are joined back, so pages move once, by their id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    key: Column = F.concat_ws(":", F.sha1("payload"), F.octet_length("payload"))
    keyed = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", key.alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")) \
        .where("refers_to < last").drop("last")
    revisits = keyed.join(firsts, "key").where("refers_to < page_id").dropDuplicates(["page_id", "key"])
    return pages.withColumn("key", key).join(revisits, ["page_id", "key"], "left") \
        .select("page_id", "url", "payload", "refers_to")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) to archives in ``folder``; returns the record index.

    Null html is an empty payload. A row revisits the smallest ``page_id``
    with its payload if that is smaller than its own, so repeated rows of
    that page are all responses, as are rows without an id and payloads of
    fewer than ``min_revisit_bytes``. Archives hold ``date`` as the capture time.
    """
    with_revisits(pages, min_revisit_bytes).mapInArrow(_writer(f"{folder}/archives", date), INDEX_SCHEMA) \
        .write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for frame in batch.to_pylist():
            data, at, rows = read_frame(**frame), 0, []
            while at < len(data):
                row, at = parse(data, at)
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the archives in ``index``, one row each; frames are dealt out over all tasks."""
    return spread(index.select("path", "start", "size")).mapInArrow(
        _reader, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` below the shared checkpoint folder and list the records read back from there."""
    return read_archives(write_archives(pages, run_dir(pages.sparkSession, "warc")))
