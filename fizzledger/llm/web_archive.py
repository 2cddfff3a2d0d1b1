"""Writes web pages to WARC archives and reads archives back, damaged ones included.

Pages with the same content are stored once: the others refer to that record.
Each record is a gzip member of its own, so one damaged record costs no other.

The reader checks every record: the member's checksum, the version line, the
lengths and the payload's digest.  Where a check fails it searches for the next
gzip member or version line that starts a valid record, goes on from there and
reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.llm.shared import materialize

#: Shorter payloads are stored again each time; a reference would save nothing.
SHARED_FROM = 1000
#: An archive that has reached this size is closed and another one begun.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 4 << 20
BATCH_BYTES = 16 << 20

GZIP = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/[0-9]")
VERSION = re.compile(rb"WARC/[0-9]+\.[0-9]+\r\n")
HTTP = "application/http"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URL as Spark writes it, and the path there."""
    path = re.sub("^file:/+", "/", re.sub("^s3a:", "s3:", path))
    return fs.FileSystem.from_uri(path)


# Writing


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and, where another page holds the same payload, the ``original`` to refer to.

    The original is the one with the largest id.  A payload that more than one
    page in a thousand holds is looked up in a broadcast table, which has less than
    a thousand rows by that rule; so no join key is hot.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    long_enough = F.octet_length("html") >= SHARED_FROM
    groups = materialize(
        digested.where(long_enough).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    )
    most = (groups.agg(F.sum("rows")).first()[0] or 0) / 1000
    common = groups.where(F.col("rows") > most).select("digest", F.col("original").alias("common"))
    others = groups.where(F.col("rows") <= most).select(F.col("digest").alias("key"), "original")
    # Pages that need no lookup get keys of their own, which match nothing.
    own_key = F.concat(F.lit("-"), F.xxhash64("page_id", "url"))
    keyed = digested.join(F.broadcast(common), "digest", "left").withColumn(
        "key", F.when(long_enough & F.col("common").isNull(), F.col("digest")).otherwise(own_key)
    )
    original = F.when(long_enough, F.coalesce("common", "original"))
    return keyed.join(others, "key", "left").select(
        "page_id", "url", "html", "digest", F.when(~original.eqNullSafe(F.col("page_id")), original).alias("original")
    )


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """A ``response`` record with the page, or a ``revisit`` that refers to the original."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        # A control character or space would break the header.
        "WARC-Target-URI": url and re.sub("[\x00-\x20\x7f]", lambda c: quote_from_bytes(c[0].encode()), url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if original is None else page_urn(original),
        "WARC-Profile": None if original is None else SAME_PAYLOAD,
        "Content-Type": f"{HTTP};msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_pages(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to archives of its own and name them."""
    store, folder_there = locate(folder)
    store.create_dir(folder_there, recursive=True)
    out, name, records = None, "", 0

    def closed() -> pa.RecordBatch:
        size = out.tell()
        out.close()
        return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

    for batch in batches:
        for page_id, url, html, digest, original in zip(*(column.to_pylist() for column in batch.columns)):
            if out is None:
                name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(f"{folder_there}/{name}", compression=None)
            packer = zlib.compressobj(wbits=31)
            out.write(packer.compress(page_record(page_id, url, html.encode(), digest, original, date)) + packer.flush())
            records += 1
            if out.tell() >= ARCHIVE_BYTES:
                yield closed()
                out = None
    if out is not None:
        yield closed()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row as a WARC record below ``folder`` and return the archives (``path``, ``records``, ``bytes``).

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are
    ignored.  Of rows with equal payloads of at least 1000 bytes, the one with the
    largest id is stored and the others refer to it; rows that repeat that id are
    stored as well, and so are all rows if none has an id.  A null ``html`` is an
    empty payload, a null ``url`` is left out, and a null id gives an empty name.
    ``folder`` must be new and reachable for all executors.  The list of archives is
    written there last, as ``files``; an archive that a lost executor left behind
    is not on it.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    work = partial(write_pages, folder=folder, date=date)
    with_originals(pages).mapInArrow(work, "path string, records long, bytes long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


# Reading


class Damaged(Exception):
    """Says why there is no valid record at a place."""


class Window:
    """Reads any part of a file, keeping the last stretch in memory."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.start, self.data = file, file.size(), 0, b""

    def read(self, start: int, size: int) -> bytes:
        if not self.start <= start <= start + size <= self.start + len(self.data):
            self.start, self.data = start, self.file.read_at(min(max(size, READ_BYTES), self.size - start), start)
        return self.data[start - self.start:start - self.start + size]


def header_fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def unpacked_member(window: Window, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and where it ends."""
    unpacker, parts, at = zlib.decompressobj(wbits=31), [], start
    while not unpacker.eof:
        packed = window.read(at, min(1 << 16, window.size - at))
        if not packed:
            raise Damaged("gzip member is cut short")
        try:
            parts.append(unpacker.decompress(packed))
        except zlib.error as error:
            raise Damaged(f"gzip member is damaged: {error}") from None
        at += len(packed)
    return b"".join(parts), at - len(unpacker.unused_data)


def plain_record(window: Window, start: int) -> tuple[bytes, int]:
    """The uncompressed record at ``start``, as long as its header says, and where it ends."""
    size, head = 0, b""
    while b"\r\n\r\n" not in head:
        if size >= min(READ_BYTES, window.size - start):
            raise Damaged("header does not end")
        size = min(size + (1 << 12), window.size - start)
        head = window.read(start, size)
    head = head[:head.index(b"\r\n\r\n")]
    length = header_fields(head).get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", length):
        raise Damaged("no content length")
    end = start + len(head) + 4 + int(length) + 4
    if end > window.size:
        raise Damaged("record is cut short")
    return window.read(start, end - start), end


def hex_digest(labelled: str) -> str | None:
    """The SHA-1 of a field like ``sha1:...``, written in base 32 or 16, as lower-case hex; null for others."""
    label, _, value = labelled.partition(":")
    if label.lower() != "sha1":
        return None
    try:
        return (base64.b16decode if len(value) == 40 else base64.b32decode)(value.upper()).hex()
    except ValueError:
        raise Damaged("payload digest cannot be read") from None


def parsed_record(data: bytes) -> dict:
    """Check a whole record and take it apart."""
    version = VERSION.match(data)
    head_end = data.find(b"\r\n\r\n")
    if not version or head_end < 0:
        raise Damaged("no version line or header")
    fields = header_fields(data[version.end():head_end])
    payload = data[head_end + 4:-4]
    if fields.get("content-length") != str(len(payload)) or data[-4:] != b"\r\n\r\n":
        raise Damaged("length differs from the header's")
    length = len(payload)
    if fields.get("content-type", "").startswith(HTTP):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = len(payload)
        if fields.get("warc-type") == "revisit":
            told = header_fields(http).get("content-length", "")
            length = int(told) if re.fullmatch("[0-9]{1,15}", told) else None
    stored = fields.get("warc-type") != "revisit"
    digest = hex_digest(fields.get("warc-payload-digest", ""))
    if stored:
        own = hashlib.sha1(payload).hexdigest()
        if digest not in (None, own):
            raise Damaged("payload differs from its digest")
        digest = own
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"),
        "payload_bytes": length, "payload_digest": digest, "payload": payload if stored else None,
    }


def next_start(window: Window, start: int) -> int:
    """Where the next gzip member or version line seems to begin, or the file's end."""
    while True:
        data = window.read(start, min(READ_BYTES, window.size - start))
        found = START.search(data)
        if found:
            return start + found.start()
        if start + len(data) == window.size:
            return window.size
        start += len(data) - 5  # a start may lie across the border


def salvage(file: pa.NativeFile) -> Iterator[dict]:
    """All valid records of an archive in order, and the gaps between them."""
    window, at, gap = Window(file), 0, None
    while at < window.size:
        try:
            packed = window.read(at, min(3, window.size - at)) == GZIP
            data, end = (unpacked_member if packed else plain_record)(window, at)
            record = parsed_record(data)
        except Damaged as damage:
            gap = gap or (at, str(damage))
            at = next_start(window, at + 1)
            continue
        if gap:
            yield {"offset": gap[0], "bytes": at - gap[0], "damage": gap[1]}
        yield {"offset": at, "bytes": end - at, **record}
        at, gap = end, None
    if gap:
        yield {"offset": gap[0], "bytes": window.size - gap[0], "damage": gap[1]}


FOUND = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("bytes", pa.int64()), ("damage", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def read_paths(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = FOUND if payloads else FOUND.remove(len(FOUND) - 1)
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, there = locate(path)
            rows, size = [], 0
            with store.open_input_file(there) as file:
                for row in salvage(file):
                    rows.append({"path": path, **row})
                    size += 1000 + (len(row.get("payload") or b"") if payloads else 0)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record and every gap of the archives named in ``path``, gzipped by record or plain.

    Returns ``path``, ``offset`` and ``bytes`` (the place in the archive) with, for
    a record, ``record_type``, ``record_id``, ``refers_to``, ``url``, the full
    payload's ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) and, unless
    turned off, ``payload`` (null for a revisit); for a gap, only ``damage``, the
    first check that failed there.  An empty archive has neither.  A task reads one
    archive at a time and holds one record of it.
    """
    columns = "path string, offset long, bytes long, damage string, record_type string, record_id string, " \
        "refers_to string, url string, payload_bytes long, payload_digest string" + ", payload binary" * payloads
    paths = files.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(partial(read_paths, payloads=payloads), columns)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all crawled pages below ``spark.checkpoint.dir`` and return what the archives hold."""
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/web-archive-{uuid.uuid4().hex}"
    files = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)

    def page_of(urn: str):
        return F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return read_archives(files, payloads=False).where("damage is null").select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to")
    )
