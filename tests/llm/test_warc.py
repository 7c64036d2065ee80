"""Web archives: what is written is read back, alone or in whole."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from formgraph.llm import reports, warc

LONG = "<p>made-up page é</p>" * 80
PAGES = [(1, "http://www.Example.com:80/a?b=1#c", LONG), (2, "https://example.com/", LONG), (3, None, None), (4, "x\r\ny \"q\" \\", "short"),
         (5, "http://example.com/a", "short"), (6, "http://example.com/a", LONG + "!"), (7, "http://u@[::1]/", LONG), (8, "", "\r\n\r\n" * 300)]


@pytest.fixture(scope="module")
def archive(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").selectExpr("*", "0 digest", "1 refers_to", "2 bytes")
    return warc.write_archive(pages.repartition(3), block_lines=2)


def test_round_trip(archive):
    found = {r.page_id: r for r in archive.records().collect()}
    assert sorted(found) == [p[0] for p in PAGES]
    for page_id, url, html in PAGES:
        row, payload = found[page_id], (html or "").encode("utf-8")
        first = page_id in (1, 2)
        assert (row.url, row.payload_bytes, row.payload_digest) == (url or "", len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 7) if first else ("response", None))
        assert bytes(row.payload) == (b"" if first else payload)


def test_find(archive, monkeypatch):
    found = archive.find(["https://EXAMPLE.com/a", "http://example.com", "http://nowhere.org/"])
    assert sorted(r.page_id for r in found.collect()) == [2, 5, 6]


def test_find_reads_only_blocks_with_its_keys(archive):
    key = warc.url_key("http://example.com/a")
    away = (archive.blocks["first"] > key) | (archive.blocks["last"] < key)
    assert archive.blocks.where(away).count() > 0
    spoilt = archive.blocks.withColumn("lines", F.when(away, F.lit(b"no block")).otherwise(F.col("lines")))
    assert sorted(r.page_id for r in warc.Archive(archive.folder, spoilt).find(["http://example.com/a"]).collect()) == [5, 6]


def test_damaged_record():
    when, digest = "2025-06-01T00:00:00Z", hashlib.sha1(b"made up").hexdigest()
    raw = warc.record(1, "http://example.com", b"made up", digest, None, when)
    assert f"WARC-Date: {when}\r\n".encode() in raw and warc.parse(raw)[-3:] == (7, digest, b"made up")
    for damaged in (raw.replace(b"made up", b"made uq"), raw.replace(b"made up", b"made")):
        with pytest.raises(ValueError, match="damaged"):
            warc.parse(damaged)


def test_report_measures_what_was_read(spark, tmp_path):
    spark.createDataFrame(PAGES, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: tuple(r)[1:] for r in reports.archived_pages(spark, str(tmp_path)).collect()}
    payloads = {p[0]: (p[2] or "").encode("utf-8") for p in PAGES}
    assert found == {i: (len(p), hashlib.sha1(p).hexdigest(), *(("revisit", 7) if i in (1, 2) else ("response", None))) for i, p in payloads.items()}


def test_files_are_plain_gzip(archive):
    import os

    folder = archive.folder.removeprefix("file:")
    raw = b"".join(gzip.open(os.path.join(folder, n)).read() for n in os.listdir(folder) if n.endswith(".gz"))
    assert raw.count(b"WARC/1.1\r\n") == len(PAGES)


def test_no_pages(spark):
    empty = warc.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"))
    assert empty.records().collect() == []


def test_url_keys_keep_sites_together():
    assert warc.url_key("http://news.example.com/x?y") == "com,example,news)/x?y"
    assert warc.url_key("https://example.com") == "com,example)/"
