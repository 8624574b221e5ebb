"""Web archives: exact round trips, repeated payloads and the order of the index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import heapq
import random

import pytest

from lakeloom.llm.web_archive import (archived_pages, capture_index, merge_runs, read_payload, url_key, with_first_copy,
                                      write_archives)

SCHEMA = "page_id long, url string, html string, path string, captured_at timestamp"


def test_merge_runs():
    rng = random.Random(3)
    for count in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted((rng.randint(0, 9), n, i) for i in range(rng.randint(0, 6))) for n in range(count)]
        assert list(merge_runs(runs)) == list(heapq.merge(*runs))


@pytest.mark.parametrize("url, key", [
    ("https://www.Example.com/a?b=1#c", "com,example)/a?b=1"), ("http://user@m.example.org:80", "org,example,m)/"),
    ("example.com/x", "com,example)/x"), ("", ")/"), ("http://[::1", "[)/::1")])
def test_url_key(url, key):
    assert url_key(url) == key


def test_round_trip(spark, scratch):
    """Pages with odd names and many copies of a few payloads; all made up."""
    rng = random.Random(4)
    html = ["", None, "é\r\n\r\nWARC/1.1\r\n", "common", "x" * 200_000] + [f"page {i} \x00" for i in range(20)]
    urls = [None, "", "http://a.example.com/\r\nX: y", "https://www.example.com/ä b#c"] + [
        f"https://{h}.example.org/{i}" for h in "abc" for i in range(4)]
    rows = [(i, rng.choice(urls), rng.choice(html) if i % 3 else "common", "other", None) for i in range(400, 0, -1)]
    rows += [(None, "http://example.com/", "common", None, None), (None, None, "alone", None, None)]
    files = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(6), f"file://{scratch}/warc")
    found = capture_index(files).collect()

    assert [(r.url_key, r.captured) for r in found] == sorted((r.url_key, r.captured) for r in found)
    first = {}
    for page_id, _, text, *_ in rows:
        if page_id is not None:
            first[text or ""] = min(page_id, first.get(text or "", page_id))
    expected = []
    for page_id, _, text, *_ in rows:
        data, earlier = (text or "").encode(), first.get(text or "")
        earlier = None if earlier == page_id else earlier
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if earlier is None else "revisit", earlier))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)

    texts = {page_id: (text or "").encode() for page_id, _, text, *_ in rows}
    responses = [r for r in found if r.record_type == "response" and r.page_id is not None]
    assert all(read_payload(r.path, r.offset) == texts[r.page_id] for r in responses)
    for row in files.collect():  # any gzip reader can read a file as a whole
        with gzip.open(row.path.removeprefix("file://")) as file:
            assert file.read().count(b"WARC-Record-ID") == row.records + 1


def test_short_payloads_are_stored_again(spark):
    pages = spark.createDataFrame([(2, b"ab"), (1, b"ab"), (4, b"abc"), (3, b"abc")], "page_id long, payload binary")
    found = {r.page_id: r.refers_to for r in with_first_copy(pages, 3).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}


def test_capture_times(spark, scratch):
    rows = spark.createDataFrame([(1, "u", "a", None, None), (2, "u", "b", None, None)], SCHEMA)
    times = rows.selectExpr("page_id", "url", "html", "timestamp_seconds(1000000000 - page_id * 60) as taken")
    files = write_archives(times, f"file://{scratch}/warc", times.taken)
    assert [(r.page_id, r.captured) for r in capture_index(files).collect()] == [
        (2, "2001-09-09T01:44:40Z"), (1, "2001-09-09T01:45:40Z")]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []
