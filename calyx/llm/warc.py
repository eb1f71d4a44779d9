"""Web archive files: one gzip member per record, written and read back as a sequence.

``write_archives`` stores a payload once. Of records with equal payloads the
one with the smallest id is a ``response``; the others are ``revisit``
records that name it and keep only the HTTP headers. ``read_archives`` walks
through a file member by member: it inflates in small steps, takes as many
bytes as ``Content-Length`` says and compares the payload with its digest.

A null payload is an empty one and a null address is left out. Rows with the
same id and payload become one response and revisits that refer to that id.
Rows without id have no record id to refer to; among equal payloads they are
revisits if any row has an id. An empty table gives no file, and reading none
gives an empty table.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calyx.llm.files import read_files, write_files
from calyx.sources.tables import read_table

ID = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An empty gzip member, which ends every file.
LAST_MEMBER = bytes.fromhex("1f8b0800000000000003" "0300" "0000000000000000")
ARCHIVE_BYTES = 16 << 20
STEP = 1 << 16


class BadRecord(ValueError):
    """A record that doesn't hold what its headers promise."""


def record_bytes(record_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None,
                 revisit: bool, date: str) -> bytes:
    """One record as a gzip member; ``size`` and ``digest`` are those of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{ID}{'' if record_id is None else record_id}>"),
               ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
               ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        headers.append(("WARC-Target-URI", " ".join(url.split())))
    if revisit:
        headers.append(("WARC-Profile", PROFILE))
        if refers_to is not None:
            headers.append(("WARC-Refers-To", f"<{ID}{refers_to}>"))
    headers.append(("Content-Length", str(len(http) + (0 if revisit else len(payload)))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    return b"".join([squeeze.compress(head.encode()), squeeze.compress(http), b"" if revisit else squeeze.compress(payload),
                     squeeze.compress(b"\r\n\r\n"), squeeze.flush()])


class _Member:
    """Reads one gzip member in steps, starting at ``at``."""

    def __init__(self, data: memoryview, at: int) -> None:
        self.data, self.at, self.ready = data, at, b""
        self.inflate = zlib.decompressobj(31)

    def more(self) -> bool:
        if self.inflate.eof:
            return False
        piece = self.inflate.unconsumed_tail or self.data[self.at:self.at + STEP]
        if not self.inflate.unconsumed_tail:
            self.at += len(piece)
        if not len(piece):
            raise BadRecord("the file ends within a record")
        self.ready += self.inflate.decompress(piece, 16 * STEP)
        if self.inflate.eof:
            self.at -= len(self.inflate.unused_data)
        return True

    def until(self, mark: bytes) -> bytes:
        """Bytes before ``mark``; none if the member is empty."""
        while mark not in self.ready:
            if not self.more():
                if self.ready:
                    raise BadRecord("headers without an end")
                return b""
        found, _, self.ready = self.ready.partition(mark)
        return found

    def take(self, n: int) -> bytes:
        parts, have = [], 0
        while True:
            piece, self.ready = self.ready[:n - have], self.ready[n - have:]
            parts.append(piece)
            have += len(piece)
            if have == n:
                return b"".join(parts)
            if not self.more():
                raise BadRecord("a record is shorter than its Content-Length")


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}


def _number(value: str | None) -> int | None:
    text = (value or "").strip("<>").removeprefix(ID)
    return int(text) if text else None


def read_records(data: bytes) -> Iterator[dict[str, object]]:
    """The records of one archive in order, each with its payload (null for a revisit)."""
    view, at = memoryview(data), 0
    while at < len(view):
        member = _Member(view, at)
        head = _headers(member.until(b"\r\n\r\n"))
        if head:
            block = member.take(int(head["content-length"]))
            if member.take(4) != b"\r\n\r\n":
                raise BadRecord("a record is longer than its Content-Length")
            http, _, payload = block.partition(b"\r\n\r\n")
            size, digest = int(_headers(http)["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
            full = head["warc-type"] == "response"
            if full and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                raise BadRecord(f"the payload of {head['warc-record-id']} differs from its digest")
            yield {"record_id": _number(head["warc-record-id"]), "url": head.get("warc-target-uri"),
                   "payload": payload if full else None, "payload_bytes": size, "payload_digest": digest,
                   "record_type": head["warc-type"], "refers_to": _number(head.get("warc-refers-to"))}
        while member.more():
            member.ready = b""
        at = member.at


def write_archives(pages: DataFrame, min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> str:
    """Write ``record_id, url, payload`` (binary) as archives; return their folder.

    Payloads below ``min_bytes`` are always stored in full. The first row of
    a group is found with a grouped minimum, so a payload that many rows
    share is counted in parts; only the join meets it again, and there Spark
    splits a partition that is too large.
    """
    rows = pages.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.length("payload"), "row": F.monotonically_increasing_id()})
    first = (rows.where(F.col("size") >= min_bytes).groupBy("digest")
             .agg(F.min_by(F.struct("record_id", "row"), F.struct(F.col("record_id").isNull(), "record_id", "row")).alias("first")))
    revisit = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))
    marked = rows.join(first, "digest", "left").select(
        "record_id", "url", "size", "digest", revisit.alias("revisit"), F.col("first.record_id").alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, held = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(r["digest"])).decode()
                member = record_bytes(r["record_id"], r["url"], r["payload"] or b"", r["size"], digest,
                                      r["refers_to"], r["revisit"], date)
                members.append(member)
                held += len(member)
                if held >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"content": pa.array([b"".join(members)], pa.binary())})
                    members, held = [], 0
        if members:
            yield pa.RecordBatch.from_pydict({"content": pa.array([b"".join(members)], pa.binary())})

    return write_files(marked.mapInArrow(pack, "content binary"), "warc", LAST_MEMBER)


SCHEMA = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record below ``path``; digests are verified, and payloads returned if asked for."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in read_records(content.as_buffer()):
                    held += len(record["payload"] or b"") if payloads else 0
                    rows.append(record if payloads else record | {"payload": None})
                    if held > ARCHIVE_BYTES or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return read_files(spark, path).mapInArrow(
        walk, "record_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back and describe each page's record."""
    pages = read_table(spark, data_dir, "pages")
    path = write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload")))
    return read_archives(spark, path, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
