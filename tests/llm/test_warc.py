"""Archives written and read back: every payload comes through, repeated ones once."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from sprocket.llm import warc

LONG = "<p>é\r\n\r\n</p>" * 30
# made up for the tests: null, empty and short payloads, copies, repeated rows and ids, odd urls, a clashing column
PAGES = [(1, "http://a.example/x y\n", None, "x"), (2, None, "", "x"), (3, "http://b.example/é?q=%20", "short", "x"),
         (4, "u", "short", "x"), (9, "u", LONG, "x"), (7, "u", LONG, "x"), (8, "v", LONG, "x"), (7, "u", LONG, "x"),
         (None, "u", LONG, "x"), (None, "u", LONG + "!", "x"), (10, "u", "w" * 12_000_000, "x")]
SCHEMA = "page_id long, url string, html string, digest string"


@pytest.fixture(scope="module")
def index(spark):
    return warc.write_archives(spark.createDataFrame(PAGES, SCHEMA))


def test_payloads_come_back(index):
    rows = warc.read_records(index).collect()
    assert len(rows) == len(PAGES)
    expected = []
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        first = 7 if html == LONG else page_id
        response = page_id == first
        expected.append((str(page_id), "response" if response else "revisit", None if response else first, payload if response else None,
                         len(payload), hashlib.sha256(payload).hexdigest()))
    got = [(str(r.page_id), r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload), r.stated_bytes, r.stated_digest)
           for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_index_picks_records(index):
    picked = index.where(F.col("url") == "v")
    assert [r.page_id for r in warc.read_records(picked).collect()] == [8]
    assert warc.read_records(index.where("false")).count() == 0


def test_files_are_plain_sequences_of_members(index):
    for (file,) in index.select("file").distinct().collect():
        with gzip.open(file.removeprefix("file:")) as archive:
            text = archive.read()
        assert text.count(b"WARC/1.1\r\n") == index.where(F.col("file") == file).count()


def test_neighbours_are_read_together():
    gap, most = warc.GAP_BYTES, warc.READ_BYTES
    places = [("a", 0, 10), ("a", 10, 5), ("a", 15 + gap, 5), ("a", 21 + 2 * gap, 5), ("b", 0, most + 5), ("b", most + 5, 1)]
    assert [(f, a, b, len(p)) for f, a, b, p in warc.joined_reads(iter(places))] == [
        ("a", 0, 20 + gap, 3), ("a", 21 + 2 * gap, 26 + 2 * gap, 1), ("b", 0, most + 5, 1), ("b", most + 5, most + 6, 1)]


def test_all_pages(spark, small_dir):
    pages = spark.read.parquet(os.path.join(small_dir, "pages.parquet")).collect()
    firsts = {}
    for page in sorted(pages, key=lambda p: p.page_id):
        firsts.setdefault(page.html, page.page_id)
    expected = []
    for page in pages:
        payload = (page.html or "").encode()
        first = firsts[page.html] if len(payload) >= 100 else page.page_id
        expected.append((page.page_id, len(payload), hashlib.sha256(payload).hexdigest(),
                         "response" if first == page.page_id else "revisit", None if first == page.page_id else first))
    assert sorted(map(tuple, warc.archived_pages(spark, small_dir).collect())) == sorted(expected)


def test_no_pages(spark):
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], SCHEMA))).count() == 0
