"""Web archives: pages written as WARC records, and archives read in parallel pieces.

Each record is a gzip member of its own.  A task reads one range of bytes: it
looks for the first bytes of a gzip member, decodes what follows to see whether
a record begins there, and from the first real one on goes from member to
member.  It returns the records that begin in its range, so every record is
returned once, however the ranges cut it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.text_arrays import quoted
from hirelens.session import cut_lineage, scratch_path

GZIP_MEMBER = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
RANGE_BYTES = 32 << 20
FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20

# Profile of a record whose payload equals that of an earlier one, as the format's standard names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("intact", pa.bool_()),
    ("payload", pa.binary()),
])
RECORD_TYPES = ("record_id string, record_type string, uri string, date string, refers_to string, payload_digest string, "
                "payload_bytes long, intact boolean, payload binary")


def record_id(key: Column) -> Column:
    """The record id for a row's key; null for null."""
    return F.concat(F.lit("<urn:record:"), F.url_encode(key.cast("string")), F.lit(">"))


def key_of(record: Column) -> Column:
    """The key text in an id made by ``record_id``; null for other ids."""
    return F.url_decode(F.nullif(F.regexp_extract(record, "^<urn:record:(.*)>$", 1), F.lit("")))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    local = re.match(r"(?:file:/*(?=/)|(?=/))(.*)", uri)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(uri)


def encode_record(name: str | None, uri: str | None, payload: bytes | None, sha1: str, size: int, refers_to: str | None,
                  date: str) -> bytes:
    """One gzip member: a response with its payload, or, where ``refers_to`` is given, a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": name or f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date, "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), uri),
        "WARC-Payload-Digest": f"sha1:{sha1}", "WARC-Refers-To": refers_to,
        "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress(head.encode()) + gzip.compress(block) + gzip.compress(b"\r\n\r\n") + gzip.flush()


def write_archives(pages: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write one record per row into archives in ``folder``; returns their (path, length, records).

    Of rows with equal payloads of ``least_bytes`` or more, the one with the
    largest key is stored as a response, the others as revisits that refer to it.
    Null texts are empty payloads.  Rows without key are responses, unless a row
    with a key has their payload.  Repeated rows get a record each; those with
    the largest key are all responses.

    Every attempt of a task writes files of its own, and only those of finished
    attempts are returned.  ``folder`` must be open to all executors; by default
    it is a new one in the session's checkpoint folder.
    """
    root = folder or scratch_path(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(quoted(html).cast("binary"), F.lit(b""))
    rows = pages.select(quoted(key).alias("key"), quoted(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    sizes = rows.where(F.col("size") >= least_bytes).select("key", "sha1", "size")
    originals = sizes.groupBy("sha1", "size").agg(F.max("key").alias("original"), F.count("*").alias("n"))
    originals = originals.where("n > 1 and original is not null").drop("n")
    # Only keys and digests meet here; the payloads move once, by key.
    revisits = sizes.join(originals, ["sha1", "size"]).where(~F.col("key").eqNullSafe(F.col("original"))).distinct()
    same = F.coalesce(F.col("key").cast("string"), F.lit(""))
    rows = rows.withColumn("name", same).join(revisits.select(same.alias("name"), "sha1", "original"), ["name", "sha1"], "left")
    rows = rows.select(record_id(F.col("key")), "url", F.when(F.col("original").isNull(), F.col("payload")), F.unhex("sha1"),
                       "size", record_id(F.col("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _located(root)
        store.create_dir(path, recursive=True)
        out = None
        for batch in batches:
            for at in range(batch.num_rows):
                name, uri, content, sha1, size, refers_to = (batch.column(i)[at].as_py() for i in range(6))
                if out is None:
                    file, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{file}", compression=None)
                out.write(encode_record(name, uri, content, base64.b32encode(sha1).decode(), size, refers_to, date))
                records += 1
                if out.tell() >= FILE_BYTES:
                    yield _written(out, f"{root}/{file}", records)
                    out = None
        if out is not None:
            yield _written(out, f"{root}/{file}", records)

    return cut_lineage(rows.mapInArrow(write, "path string, length long, records long"), "archive-list")


def _written(out: pa.NativeFile, path: str, records: int) -> pa.RecordBatch:
    length = out.tell()
    out.close()
    return pa.RecordBatch.from_pydict({"path": [path], "length": [length], "records": [records]})


class _Archive:
    """Members of one file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.size = file.size()

    def read(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def content(self, at: int) -> tuple[bytes, int] | None:
        """What the member at ``at`` holds and where it ends; None if it is damaged or cut off."""
        gzip, parts, begin = zlib.decompressobj(31), [], at
        try:
            while not gzip.eof:
                data = self.read(at, READ_BYTES if at > begin else READ_BYTES >> 4)
                if not data:
                    return None
                parts.append(gzip.decompress(data))
                at += len(data)
        except zlib.error:
            return None
        return b"".join(parts), at - len(gzip.unused_data)

    def begins_record(self, at: int) -> bool:
        try:
            return zlib.decompressobj(31).decompress(self.read(at, 1024), 5) == b"WARC/"
        except zlib.error:
            return False

    def search(self, at: int, end: int) -> int | None:
        """The first place from ``at`` and before ``end`` where a member with a record begins, followed by another or the end."""
        while at < end:
            data = self.read(at, min(READ_BYTES, end - at) + len(GZIP_MEMBER) - 1)
            found = data.find(GZIP_MEMBER)
            while found >= 0:
                if self.begins_record(at + found):
                    member = self.content(at + found)
                    if member and (member[1] == self.size or self.begins_record(member[1])):
                        return at + found
                found = data.find(GZIP_MEMBER, found + 1)
            at += READ_BYTES
        return None

    def members(self, start: int, end: int) -> Iterator[bytes]:
        """Contents of the members that begin from ``start`` and before ``end``; damaged ones are passed over."""
        at = self.search(start, end)
        while at is not None and at < end:
            member = self.content(at)
            if member:
                yield member[0]
            after = member[1] if member else at + 1
            at = after if member and self.begins_record(after) else self.search(after, end)


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def decode_records(content: bytes) -> Iterator[dict]:
    """The records in a member, as rows of ``RECORD``."""
    at = 0
    while content.startswith(b"WARC/", at):
        blank = content.find(b"\r\n\r\n", at)
        if blank < 0:
            return
        head = _fields(content[at:blank])
        length = int(head.get("content-length") or 0)
        block = content[blank + 4: blank + 4 + length]
        at = blank + 4 + length + 4
        size = None
        if head.get("content-type", "").startswith("application/http"):
            http, _, block = block.partition(b"\r\n\r\n")
            size = _fields(http).get("content-length")
        row = {"record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"), "uri": head.get("warc-target-uri"),
               "date": head.get("warc-date"), "refers_to": head.get("warc-refers-to")}
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if row["record_type"] == "revisit":
            yield row | {"payload_digest": stated, "payload_bytes": int(size) if size else None, "intact": None, "payload": None}
        else:
            found = digest(block)
            yield row | {"payload_digest": found, "payload_bytes": len(block), "intact": found == stated if stated else None,
                         "payload": block}


def read_archives(files: DataFrame, columns: list[str] | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all archives in ``files`` (path, length), with the chosen columns of ``RECORD`` (all by default).

    For responses, digest and size are those of the payload read, and ``intact``
    tells whether the digest is the stated one.  Revisits have the size and digest
    of the payload they refer to, and a null ``payload``; ``with_payloads`` fetches
    it.  Archives need one gzip member per record, as is usual.  A damaged member
    is left out, the records after it are read.
    """
    schema = pa.schema([RECORD.field(c) for c in columns or RECORD.names])
    types = {t.split()[0]: t for t in RECORD_TYPES.split(", ")}
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.where("length > 0").select("path", starts.alias("start"))
    ranges = ranges.repartition(max(ranges.count(), 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, name = _located(path)
                with store.open_input_file(name) as file:
                    rows, size = [], 0
                    for content in _Archive(file).members(start, start + range_bytes):
                        for row in decode_records(content):
                            rows.append({c: row[c] for c in schema.names})
                            size += 200 + (len(row["payload"] or b"") if "payload" in schema.names else 0)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, ", ".join(types[c] for c in schema.names))


def with_payloads(records: DataFrame) -> DataFrame:
    """``records`` with the payloads of revisits filled in from the records they refer to."""
    held = records.where("record_type != 'revisit'").groupBy("record_id").agg(F.first("payload").alias("held"))
    joined = records.join(held.withColumnRenamed("record_id", "refers_to"), "refers_to", "left")
    return joined.withColumn("payload", F.coalesce("payload", "held")).select(records.columns)
