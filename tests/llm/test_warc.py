"""Pages come back from their archives whole, whatever their size."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import warc


@pytest.mark.parametrize("chunk, file", [(1 << 20, 1 << 30), (7, 300)])
def test_round_trip(spark, run_dir, chunk, file):
    pages = [(1, "http://a.b/ü x\r\n", "<p>ü</p>", 0), (2, None, None, 0), (3, "http://c/", "", 0), (4, "", "WARC/1.1\r\n\r\nx: y\n" * 9, 0),
             (5, "x", "<p>ü</p>", 0), (6, "x", "<p>ü</p>", 0), (7, "x", "long ü " * 3000, 0), (None, "x", "no id", 0)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string, refers_to int").repartition(3)
    files = warc.write_archives(df, f"{run_dir}/archives", chunk_bytes=chunk, file_bytes=file)
    assert files.agg(F.sum("records")).first()[0] == len(pages)
    rows = {}
    for r in sorted(warc.read_archives(files, chunk_bytes=chunk).collect(), key=lambda r: r.chunk):
        rows.setdefault(r.record_id, []).append(r)
    full = {1: 6, 5: 6, 2: 3}
    for id, _, html, _ in pages[:-1]:
        chunks, data = rows[f"urn:page:{id}"], (html or "").encode()
        assert [r.chunk for r in chunks] == list(range(len(chunks))) and [r.last for r in chunks] == [False] * (len(chunks) - 1) + [True]
        last = chunks[-1]
        assert last.intact and last.payload_bytes == len(data)
        assert last.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert last.refers_to == (f"urn:page:{full[id]}" if id in full else None)
        assert b"".join(r.payload for r in chunks) == (b"" if id in full else data)
        assert all(len(r.payload) <= chunk for r in chunks)


def test_no_pages(spark, run_dir):
    df = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(warc.write_archives(df, f"{run_dir}/none")).count() == 0


def test_small_payloads_are_not_revisits(spark):
    df = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")], "page_id int, html string")
    got = {r.page_id: r.refers_to for r in warc.mark_revisits(df, "page_id", "html", 3).collect()}
    assert got == {1: None, 2: None, 3: 4, 4: None}
