"""Web archives: what is written comes back, record by record and through standard gzip tools."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from riskloom.llm import web_archives

# Made up for the test: pages with copies, short pages, odd characters and missing parts.
LONG = "<p>" + "same words again " * 20 + "\r\n\r\nWARC/1.1\r\nContent-Length: 7\r\n\r\n</p>"
PAGES = [(5, "http://a.example/1", LONG), (3, "http://a.example/2 with space\n", LONG), (9, None, LONG), (None, "http://a.example/3", LONG), (1, "http://b.example", "short"),
         (2, "http://b.example", "short"), (4, None, None), (6, "", ""), (7, "http://é.example", "é" * 50), (8, "http://é.example", "é" * 50),
         (10, "u", "é" * 49 + "x"), (11, "u", "é" * 49 + "x"), (None, "u", "only without id " * 9), (None, "u", "only without id " * 9), (3, "http://a.example/2", LONG),
         (12, "u", "x" * 3_000_000)]


def archived(spark, pages, path):
    web_archives.write_streams(web_archives.warc_records(pages), f"{path}/streams", 1)
    web_archives.normalise(spark, f"{path}/streams", str(path))
    return web_archives.read_archives(spark, str(path))


@pytest.mark.parametrize("archive_bytes", [1, 32 << 20])
def test_pages_come_back(spark, tmp_path, monkeypatch, archive_bytes):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", archive_bytes)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'mine' AS digest", "0 AS first").repartition(3)
    got = archived(spark, pages, tmp_path).collect()
    least = defaultdict(lambda: None)
    for i, _, html in PAGES:
        if i is not None and (least[html] is None or i < least[html]):
            least[html] = i
    want = Counter()
    for i, _, html in PAGES:
        data = (html or "").encode()
        again = len(data) >= 100 and least[html] != i and least[html] is not None
        want[i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", least[html] if again else None, None if again else data] += 1
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"] if r["payload"] is None else bytes(r["payload"])) for r in got) == want
    assert {r["url"] for r in got if r["page_id"] == 5} == {"http://a.example/1"}


def test_each_index_entry_is_a_gzip_member(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archived(spark, pages, tmp_path)
    index = spark.read.parquet(f"{tmp_path}/index").collect()
    assert len(index) == len(PAGES)
    for file in {r["file"] for r in index}:
        data = Path(tmp_path, "archives", file).read_bytes()
        parts = [gzip.decompress(data[r["offset"] : r["offset"] + r["length"]]) for r in sorted(index, key=lambda r: r["offset"]) if r["file"] == file]
        assert b"".join(parts) == gzip.decompress(data)
        assert all(p.startswith(b"WARC/1.1\r\n") and p.endswith(b"\r\n\r\n") for p in parts)


def test_records_of_streams_of_any_members():
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, b"y" * n) for n in (0, 5, 2_500_000, 1)]
    assert list(web_archives.inflated_records(gzip.compress(b"".join(records)))) == records
    assert list(web_archives.inflated_records(b"".join(map(gzip.compress, records)))) == records
    assert list(web_archives.inflated_records(b"")) == []
    for cut in (gzip.compress(b"".join(records))[:-300], gzip.compress(b"".join(records)[:-5])):
        with pytest.raises((ValueError, zlib.error)):
            list(web_archives.inflated_records(cut))


def test_no_pages(spark, tmp_path):
    assert archived(spark, spark.createDataFrame([], "page_id long, url string, html string"), tmp_path).count() == 0
