"""Pages written to archives and read back, byte for byte."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from revlens.llm import warc

LONG = "é" * 60 + "<p>\r\n\r\n</p>"
# Pages made up for the test.
PAGES = [(5, "http://a/é x", LONG), (3, "u", LONG), (9, None, LONG), (1, "u", "short"), (2, "u", "short"), (4, "u", None),
         (6, "u", ""), (7, "u", "big" * 700_000)]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, first string").repartition(3)
    archives = warc.write(pages, scratch, "2024-01-01T00:00:00Z")
    rows = warc.read(spark, archives, chunk_bytes=500_000).withColumn("page_id", warc.key_of("record_id").cast("long")).collect()
    last = {r.page_id: r for r in rows if r["last"]}
    assert len(last) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), last[page_id]
        chunks = sorted((r.chunk, bytes(r.data)) for r in rows if r.page_id == page_id and r.data is not None)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.record_type == ("revisit" if page_id in (5, 9) else "response")
        assert row.refers_to == ("<urn:record:3>" if page_id in (5, 9) else None)
        if row.record_type == "response":
            assert b"".join(data for _, data in chunks) == payload
    assert sum(r.page_id == 7 for r in rows) == 5
    assert warc.read(spark, archives, with_data=False).where("data is not null").count() == 0


def test_damage_is_noticed_and_empty_tables_are_fine(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a" * 200)], "page_id long, url string, html string")
    archives = warc.write(pages, scratch, "2024-01-01T00:00:00Z")
    path = archives.first().path
    data = gzip.decompress(open(path, "rb").read())
    broken = os.path.join(scratch, "broken.warc.gz")
    with open(broken, "wb") as out:
        out.write(gzip.compress(data.replace(b"aaaa", b"aaab", 1)))
    with pytest.raises(Exception, match="doesn't match its digest"):
        warc.read(spark, spark.createDataFrame([(broken,)], "path string")).count()
    assert warc.read(spark, warc.write(pages.limit(0), scratch, "2024-01-01T00:00:00Z")).count() == 0
