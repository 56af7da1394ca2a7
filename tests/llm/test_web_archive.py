"""Archives are read back as they were written. All pages are made up for the test."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from caseload.llm import web_archive

RANDOM = random.Random(2)
ODD = ["", None, "plain", "ends with a break\r\n", "\r\n\r\n", "\r\n\r\r\n\r\n\r", "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx", "é" * 5000,
       "0\r\n\r\n", "".join(RANDOM.choices("ab\r\n", k=30_000))]


def digest(payload):
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def expected(rows, least=0):
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    for page, _, html in rows:
        size = len((html or "").encode())
        kept = first.get(html or "") in (None, page) or size < least
        yield page, size, digest(html), "response" if kept else "revisit", None if kept else first[html or ""]


def test_pages_come_back(spark, tmp_path):
    rows = [(i, None if i % 3 else f"http://example.org/{i} a\r\nb", html) for i, html in enumerate(ODD * 3)]
    rows += [(100, "u", "plain"), (100, "u", "plain"), (None, None, "plain"), (None, "u", "alone"), (101, "x", "é" * 800_000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    got = [tuple(r) for r in web_archive.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert web_archive.archived_pages(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("segment", [100, 10**6])
def test_payloads_survive_segments(spark, tmp_path, segment):
    rows = [(f"urn:{i}", "u", (html or "").encode(), None) for i, html in enumerate(ODD)] + [("urn:0", "v", b"", None), ("urn:r", None, b"", "urn:3")]
    pages = spark.createDataFrame(rows, "name string, url string, payload binary, refers_to string").repartition(2)
    web_archive.write_archives(pages, str(tmp_path / "a"), segment)
    got = web_archive.read_archives(spark, str(tmp_path / "a")).collect()
    assert all(r.problem is None for r in got)
    assert sorted((r.name, r.url or "", None if r.payload is None else bytes(r.payload)) for r in got) == sorted(
        (n, u or "", None if ref else p) for n, u, p, ref in rows)


def test_short_payloads_are_kept(spark):
    rows = [(i, "u", t) for i, t in enumerate(["a", "a", "long enough", "long enough"])]
    got = web_archive.with_revisits(spark.createDataFrame(rows, "page_id long, url string, payload string"), least_bytes=5).collect()
    assert {r.page_id: r.refers_to is not None for r in got} == {0: False, 1: False, 2: False, 3: True}


def test_foreign_archives_and_their_faults(spark, tmp_path):
    """Members gzipped apart, other kinds of records, folded fields, and segments that lack one or do not add up."""
    def part(name, number, block, total=None, origin=None):
        return web_archive.record({"WARC-Type": "continuation" if origin else "resource", "WARC-Record-ID": f"<{name}>", "WARC-Segment-Number": number,
                                   "WARC-Segment-Origin-ID": origin and f"<{origin}>", "WARC-Segment-Total-Length": total}, block)
    files = {"a": [web_archive.record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<i>", "X": "folded\r\n over lines"}, b"software: none\r\n"),
                   part("b", 1, b"one "), part("c2", 2, b"two", 7, "c"), part("d", 1, b"one "), part("e", 1, b"1234")],
             "z": [part("b2", 2, b"two", 7, "b"), part("d3", 3, b"three", 12, "d"), part("e2", 2, b"5", 9, "e"),
                   web_archive.record({"WARC-Type": "response", "WARC-Record-ID": "<f>", "Content-Type": "application/http"},
                                      b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nabc\r\n0\r\n\r\n"),
                   web_archive.record({"WARC-Type": "resource", "WARC-Record-ID": "<g>", "WARC-Payload-Digest": "sha1:OTHER"}, b"changed")]}
    for name, records in files.items():
        Path(tmp_path / f"{name}.warc.gz").write_bytes(b"".join(gzip.compress(r + web_archive.END) for r in records))
    got = {r.name: (r.problem, r.payload and bytes(r.payload)) for r in web_archive.read_archives(spark, str(tmp_path)).collect()}
    assert got == {"i": (None, b"software: none\r\n"), "b": (None, b"one two"), "c": ("segments", None), "d": ("segments", None),
                   "e": ("segments", None), "f": ("chunks", None), "g": ("digest", b"changed")}
    Path(tmp_path / "cut.warc.gz").write_bytes(gzip.compress((part("h", None, b"cut off") + web_archive.END)[:-8]))
    with pytest.raises(Exception, match="ends within a record"):
        web_archive.read_archives(spark, str(tmp_path)).collect()
