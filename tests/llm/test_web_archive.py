"""The web archive: an exact round trip, revisits against counting by hand, and searches by URL."""

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tidemark.llm import web_archive


def invented_pages():
    """Made-up pages: repeated payloads, short and empty ones, odd URLs, header-like text, repeated rows and ids."""
    long, other = "<p>é😀 shared</p>\r\n\r\nWARC/1.1\r\n" * 9, "<b>" + "x" * 120
    pages = [(k, f"https://www.site{k % 7}.example.org:80/a/{k}?q=1#top", f"<html>{k} " + "word " * (k * 13 % 90)) for k in range(60)]
    pages += [(100 + k, f"http://copy.example/{k}", long) for k in range(40)] + [(90, "http://late.example/", long)]
    pages += [(200, None, None), (201, "", ""), (202, "no host\t\r\nX: y", "short"), (203, "//bare.example", "short"), (204, None, other), (205, "http://ü.example/ä b", other)]
    return pages + [(204, None, other), (205, "http://ü.example/ä b", "another text of the same id " * 9), (None, "http://x.example/", long), (300, "http://big.example/", "ab" * 3_000_000)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive") / "pages")
    pages = spark.createDataFrame(invented_pages(), "page_id long, url string, html string").withColumn("first", F.lit("a column of the same name as one used inside"))
    web_archive.write_archive(pages.repartition(5), path)
    return path


def test_archive_round_trip(spark, archive):
    pages = [(i, (html or "").encode()) for i, _, html in invented_pages()]
    expected = []
    for i, payload in pages:
        first = min([j for j, p in pages if p == payload and j is not None])
        copy = len(payload) >= 100 and i is not None and i > first
        expected.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if copy else "response", first if copy else None, None if copy else payload))
    found = web_archive.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    order = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(((*r[:5], None if r[5] is None else bytes(r[5])) for r in found), key=order) == sorted(expected, key=order)


def test_files_are_concatenated_gzip_members(archive):
    files = [f for f in os.listdir(archive) if f.endswith(".warc.gz")]
    records = b"".join(gzip.open(os.path.join(archive, f)).read() for f in files)
    assert records.count(b"WARC/1.1\r\nWARC-Type: ") == len(invented_pages())


def test_search_by_url(spark, archive):
    urls = ["http://site3.example.org:80/a/3?q=1", "https://copy.example/7", "http://ü.example/ä b", "http://nowhere.example/", "zz"]
    found = web_archive.read_archive(spark, archive, urls, with_payload=False)
    assert sorted(r.page_id for r in found.collect()) == [3, 107, 205, 205]
    assert web_archive.read_archive(spark, archive, []).count() == 0


def test_blocks_of_few_lines(tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 4)
    rows = [{"key": key, "page_id": k, "url": key, "html": str(k), "first": None, "digest": None} for k, key in enumerate(sorted("aabbbbbbbbcdefgh"))]
    store, folder = web_archive.storage(str(tmp_path))
    blocks = list(web_archive.write_files(iter(rows), store, folder, "2026-01-01T00:00:00Z"))
    assert [b[:2] for b in blocks] == [("a", "b"), ("b", "b"), ("b", "d"), ("e", "h")]
    found = []
    for first, last, name, offset, length, _ in blocks:
        with open(tmp_path / f"{name}.index", "rb") as index, open(tmp_path / f"{name}.warc.gz", "rb") as archive:
            index.seek(offset)
            for at, size in web_archive.read_lines(index.read(length), ["b"]):
                archive.seek(at)
                found.append(web_archive.parse(archive.read(size))[0])
    assert found == list(range(2, 10))


def test_url_keys(spark):
    urls = {"https://www.a.example/b?c#d": "example,a)/b?c", "HTTP://user:pw@B.example:8080": "example,b):8080", "//c.example/x y": "example,c)/x%20y", None: ""}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", web_archive.url_key(F.col("url")).alias("key"))
    assert {r.url: r.key for r in rows.collect()} == urls


def test_archive_of_an_empty_table(spark, tmp_path):
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert web_archive.read_archive(spark, str(tmp_path / "none")).count() == 0
