"""Web archives: write pages as WARC records, and read archives that may be damaged.

Each record is a gzip member of its own.  The reader checks every member; where
a check fails it searches for the next valid member or plain version line, goes
on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.tables import stored
from gamelake.session import new_job_dir

#: An archive file is closed once it has so many bytes.
FILE_BYTES = 64 << 20
#: Bytes read at a time.
READ_BYTES = 1 << 20
GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
START = re.compile(re.escape(GZIP) + b"|" + re.escape(VERSION))
#: Equal payloads from this size on are stored once.
SHARED_BYTES = 100

RECORD = (
    "path string, offset long, length long, record_type string, record_id string, refers_to string, url string, "
    "payload_bytes long, payload_digest string, payload binary"
)


class Damaged(Exception):
    """No valid record starts here."""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def record_bytes(name: str | None, url: str | None, html: str | None, refers_to: str | None) -> bytes:
    """One record. A revisit names the response that has its payload, and the payload's size and digest."""
    payload = (html or "").encode()
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>" if name is not None else None,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to is not None else None,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{k}: {v}\r\n" for k, v in fields.items() if v is not None]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files; returns the files' ``path`` and ``size``.

    Of equal payloads of 100 bytes or more, the page with the smallest id is
    stored, the others refer to it; pages that repeat its id are stored too, as are
    pages without an id, which nothing refers to.  A null html is an empty payload.
    Only files in the returned list count: a task that ran twice leaves others.
    """
    folder = folder or new_job_dir(pages.sparkSession, "archives")
    pages = pages.select("page_id", "url", "html")
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(html, 256).alias("digest")).where(F.octet_length(html) >= SHARED_BYTES)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.withColumn("digest", F.when(F.octet_length(html) >= SHARED_BYTES, F.sha2(html, 256))).join(first, "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        done, path, size, out = [], "", 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{path}", compression=None)
                member = zlib.compress(record_bytes(*row), wbits=31)
                out.write(member)
                size += len(member)
                if size >= FILE_BYTES:
                    out.close()
                    done.append((f"{folder}/{path}", size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{path}", size))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.int64())], names=["path", "size"])

    named = rows.select(F.col("page_id").cast("string"), "url", "html", refers_to.cast("string").alias("refers_to"))
    return stored(named.mapInArrow(write, "path string, size long"), "files")


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """The uncompressed record that starts at ``at``, and where it ends."""
    head = file.read_at(READ_BYTES, at)
    if head.startswith(GZIP):
        unzip, parts, upto = zlib.decompressobj(wbits=31), [], at
        try:
            while not unzip.eof:
                if not head:
                    raise Damaged("member without end")
                parts.append(unzip.decompress(head))
                if upto == at and not parts[0].startswith(VERSION[: len(parts[0])]):
                    raise Damaged("member without record")
                upto += len(head)
                head = b"" if unzip.eof else file.read_at(READ_BYTES, upto)
        except zlib.error as e:
            raise Damaged(str(e)) from e
        return b"".join(parts), upto - len(unzip.unused_data)
    end = head.find(b"\r\n\r\n") + 4
    length = re.search(rb"\r\ncontent-length:\s*(\d+)\s*\r\n", head[: max(0, end)], re.I)
    if not head.startswith(VERSION) or end < 4 or not length:
        raise Damaged("no record")
    end += int(length[1])
    if file.read_at(4, at + end) != b"\r\n\r\n":
        raise Damaged("wrong length")
    return file.read_at(end + 4, at), at + end + 4


def _record(data: bytes) -> tuple:
    """Type, id, reference, URL, payload size and digest, and payload of a record, once its digests hold."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if not data.startswith(VERSION) or fields.get("content-length") != str(len(block) - 4) or not block.endswith(b"\r\n\r\n"):
        raise Damaged("wrong length")
    block = block[:-4]
    digest = fields.get("warc-block-digest", "").removeprefix("sha256:")
    if len(digest) == 64 and hashlib.sha256(block).hexdigest() != digest:
        raise Damaged("wrong digest")
    kind = fields.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    size, sha = len(payload), hashlib.sha256(payload).hexdigest()
    if kind == "revisit":
        size = int(fields["x-payload-length"]) if fields.get("x-payload-length", "").isdigit() else None
        sha, payload = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, None
    name = lambda k: re.sub(r"^<urn:page:(.*)>$", r"\1", fields[k]) if k in fields else None
    return kind, name("warc-record-id"), name("warc-refers-to"), fields.get("warc-target-uri"), size, sha, payload


def _records(data: bytes) -> list[tuple]:
    """The record in a member, or all that it holds, with the gaps between them, if it has several."""
    try:
        return [_record(data)]
    except Damaged:
        if data.find(VERSION, 1) < 0:
            raise
    found = [fields for _, _, *fields in salvage(pa.BufferReader(data))]
    if all(kind == "gap" for kind, *_ in found):
        raise Damaged("no record")
    return found


def salvage(file: pa.NativeFile) -> Iterator[tuple]:
    """Offset, length and fields of every valid record, and of the gaps between them, whose type is ``gap``.

    Records that share a gzip member all have the member's place.
    """
    at = gap = 0
    size = file.size()
    while at < size:
        try:
            data, end = _member(file, at)
            records = _records(data)
        except Damaged:
            at += 1
            while at < size:
                chunk = file.read_at(READ_BYTES, at)
                if found := START.search(chunk):
                    at += found.start()
                    break
                at += max(1, len(chunk) - len(VERSION)) if at + len(chunk) < size else len(chunk)
            continue
        if gap < at:
            yield gap, at - gap, "gap", None, None, None, None, None, None
        for record in records:
            yield at, end - at, *record
        at = gap = end
    if gap < size:
        yield gap, size - gap, "gap", None, None, None, None, None, None


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the files in ``path``, and every gap that damage left, with its place.

    ``payload`` is null for revisits and gaps, and for all records without ``payloads``.
    """
    schema = pa.schema(
        [(n, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string()) for n, t in (x.split() for x in RECORD.split(", "))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _open(path)
                rows, held = [], 0
                with system.open_input_file(name) as file:
                    for *fields, payload in salvage(file):
                        rows.append((path, *fields, payload if payloads else None))
                        held += len(rows[-1][-1] or b"") + 500
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    # A task for each archive: Spark would put many short paths together.
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, RECORD)
