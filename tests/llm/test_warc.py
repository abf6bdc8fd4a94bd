"""Archives: exact round trips, whatever ranges the reader gets.  All pages are made up here."""

import base64
import gzip
import hashlib
import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirelens.llm import warc
from hirelens.llm.queries import archived_pages

PAGES = "page_id long, url string, html string"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def made_up_pages():
    rng = random.Random(5)
    page = lambda n: "".join(rng.choice("<p>é \n\r日x") for _ in range(n))
    shared = page(300)
    rows = [(i, f"http://a.org/{i}", page(rng.randrange(2000))) for i in range(150)]
    rows += [(1000 + i, "http://b.org/ x\r\ny", shared) for i in range(60)]
    rows += [(2000, None, None), (2001, "", ""), (2002, "u", "WARC/1.0\r\n\r\n"), (2003, "u", page(400_000)), (2004, "u", "\r\n\r\n"),
             (-7, "u", "\x1f")]
    return rows


@pytest.mark.parametrize("range_bytes", [5_000, 1 << 25])
def test_round_trip(spark, range_bytes):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    files = warc.write_archives(pages)
    assert files.agg(F.sum("records")).first()[0] == len(rows)
    records = warc.with_payloads(warc.read_archives(files, range_bytes=range_bytes))
    found = {int(r.key): r for r in records.withColumn("key", warc.key_of(F.col("record_id"))).collect()}
    assert len(found) == records.count() == len(rows)
    largest = {}
    for key, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", key), key)
    for key, _, html in rows:
        r, payload = found[key], (html or "").encode()
        assert (bytes(r.payload), r.payload_bytes, r.payload_digest) == (payload, len(payload), sha1(payload))
        first = largest[html or ""]
        assert r.record_type == ("response" if key == first else "revisit") and r.intact == (True if key == first else None)
        assert r.refers_to == (None if key == first else f"<urn:record:{first}>")


def test_members_are_plain_gzip_and_small_payloads_are_kept(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"), (4, "u", "abc"), (None, "u", "abc"), (None, "u", "z")]
    files = warc.write_archives(spark.createDataFrame(rows, PAGES), least_bytes=3)
    texts = [gzip.open(r.path.removeprefix("file:"), "rb").read() for r in files.collect()]
    assert sum(t.count(b"WARC/1.0\r\n") for t in texts) == len(rows)
    found = warc.read_archives(files, ["record_type", "payload_digest"]).groupBy("record_type", "payload_digest").count().collect()
    assert {tuple(r) for r in found} == {("response", sha1(b"ab"), 2), ("response", sha1(b"abc"), 2),
                                         ("revisit", sha1(b"abc"), 2), ("response", sha1(b"z"), 1)}


def test_damage_and_archives_inside_records(spark, tmp_path):
    """A broken member costs one record; an archive stored inside a record is no record, wherever a range begins."""
    def member(i, payload, level=6):
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <r{i}>\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
        z = zlib.compressobj(level, zlib.DEFLATED, 31)
        return z.compress(head.encode() + block + b"\r\n\r\n") + z.flush()

    parts = [member(i, bytes(random.Random(i).randbytes(500))) for i in range(9)]
    parts[3] = parts[3][:200] + b"\0" * 50 + parts[3][250:]
    parts[6] = member(6, member("inner", b"x" * 50) + b"rest", level=0)
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"".join(parts))
    files = spark.createDataFrame([(str(path), path.stat().st_size)], "path string, length long")
    for range_bytes in (150, 10_000):
        ids = sorted(r[0] for r in warc.read_archives(files, ["record_id"], range_bytes).collect())
        assert ids == [f"<r{i}>" for i in range(9) if i != 3]


def test_empty_table_and_query(spark, tmp_path, data_root):
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], PAGES))).collect() == []
    rows = pq.read_table(data_root / "sf0.001" / "pages.parquet").to_pylist()
    found = {r.page_id: r for r in archived_pages(spark, str(data_root / "sf0.001")).collect()}
    assert len(found) == len(rows)
    for r in rows:
        payload = (r["html"] or "").encode()
        assert (found[r["page_id"]].payload_bytes, found[r["page_id"]].payload_digest) == (len(payload), sha1(payload))
