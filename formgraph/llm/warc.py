"""Archive web pages as WARC files behind a two-level index of their URLs.

Every task writes its pages into an archive of its own, each record compressed
by itself so that it can be read alone. The index has a line per record, sorted
by URL with the host reversed (``com,example)/path``), which keeps the pages of
a site together. Lines are packed into compressed blocks, and a sparse directory
holds the first and last key of each block. A look-up searches the directory
first, reads only the blocks that can hold a key, searches the lines inside, and
reads only the bytes of the record.

Pages with the same long payload are stored once; the others refer to that
record. An archive is named in the index only once its task has ended, so files
left by a lost executor are never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgraph.llm.tables import written
from formgraph.session import qualified, run_dir
from formgraph.sources.storage import open_storage

MIN_SHARED_BYTES = 1000
BLOCK_LINES = 2000
CAPTURES = "url_key string, page_id bigint, archive string, start bigint, size bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
BLOCKS = "first string, last string, bytes bigint, lines binary"
#: Bytes of compressed records that a task reads back, and bytes of index blocks that are read together.
TASK_BYTES = 16_000_000
GROUP_BYTES = 1_000_000


ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def arrow_rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the columns of a Spark schema."""
    names, types = zip(*(column.split() for column in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, ARROW_TYPES[t]) for c, t in zip(columns, types)], names)


def url_key(url: str) -> str:
    """The sort key of a URL: reversed host, then path and query; scheme, port and fragment don't matter."""
    rest = url.partition("://")[2] or url
    rest = rest.partition("#")[0]
    cut = min((i for i in map(rest.find, "/?") if i >= 0), default=len(rest))
    host = rest[:cut].rpartition("@")[2].partition(":")[0].lower()
    return ",".join(reversed(host.split("."))) + ")" + (rest[cut:] or "/")


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as bytes. A revisit has no payload; headers keep the size and digest of the one it stands for."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": json.dumps(url)[1:-1],  # keeps line breaks out of the header
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "X-Payload-Length": len(payload),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode("utf-8") + body + b"\r\n\r\n"


def parse(raw: bytes) -> tuple:
    """A record's fields in the order of ``RECORDS``.

    Size and digest are those of the payload as read; a payload that isn't the
    one archived is an error. A revisit has none, so it repeats what it was
    archived with.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    page = lambda name: int(headers[name][len("<urn:page:"):-1]) if name in headers else None
    payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    size, digest = int(headers["X-Payload-Length"]), base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex()
    if headers["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return page("WARC-Record-ID"), json.loads(f'"{headers["WARC-Target-URI"]}"'), headers["WARC-Type"], page("WARC-Refers-To"), size, digest, payload


def gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


def archive_writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_storage(folder)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with ExitStack() as stack:
            out = None
            for batch in batches:
                captures = []
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        files.create_dir(root, recursive=True)
                        out = stack.enter_context(files.open_output_stream(f"{root}/{name}", compression=None))
                    packed = gzip(record(page_id, url, html.encode("utf-8"), digest, refers_to, date))
                    out.write(packed)
                    captures.append((url_key(url), page_id, name, at, len(packed)))
                    at += len(packed)
                yield arrow_rows(captures, CAPTURES)

    return write


def block_packer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted captures to compressed blocks of ``size`` lines with their first and last key."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = [*zip(*(c.to_pylist() for c in batch.slice(at, size).columns))]
                lines = zlib.compress("\n".join(map(json.dumps, part)).encode(), 1)
                yield arrow_rows([(part[0][0], part[-1][0], sum(c[4] for c in part), lines)], BLOCKS)

    return pack


def record_reader(folder: str, keys: list[str] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_storage(folder)
        for batch in batches:
            for first, last, _, lines in zip(*(c.to_pylist() for c in batch.columns)):
                wanted = keys
                if keys is not None:
                    wanted = keys[bisect_left(keys, first):]
                    if not wanted or wanted[0] > last:
                        continue
                captures = [*map(json.loads, zlib.decompress(lines).decode().split("\n"))]
                if wanted is not None:
                    found = []
                    for key in wanted:
                        at = bisect_left(captures, key, key=lambda c: c[0])
                        while at < len(captures) and captures[at][0] == key:
                            found.append(captures[at])
                            at += 1
                    captures = found
                yield from read_records(files, root, captures)

    return read


def read_records(files, root: str, captures: list) -> Iterator[pa.RecordBatch]:
    """Read the records of some captures by their byte ranges, archive by archive, in batches of about 16 MB."""
    captures.sort(key=lambda c: c[2:4])
    name, source, rows, size = None, None, [], 0
    with ExitStack() as stack:
        for _, _, archive, start, length in captures:
            if archive != name:
                stack.close()
                name, source = archive, stack.enter_context(files.open_input_file(f"{root}/{archive}"))
            rows.append(parse(zlib.decompress(source.read_at(length, start), wbits=31)))
            size += len(rows[-1][-1])
            if size > 16_000_000:
                yield arrow_rows(rows, RECORDS)
                rows, size = [], 0
    if rows:
        yield arrow_rows(rows, RECORDS)


class Archive:
    """Archived pages in a folder of the shared storage."""

    def __init__(self, folder: str, blocks: DataFrame):
        self.folder = folder
        self.blocks = blocks

    def records(self) -> DataFrame:
        """All records, read through the index by as many tasks as their bytes need."""
        size = self.blocks.agg(F.sum("bytes")).first()[0] or 0
        return self.blocks.repartition(size // TASK_BYTES + 1).mapInArrow(record_reader(self.folder, None), RECORDS)

    def find(self, urls: list[str]) -> DataFrame:
        """The records of some URLs."""
        keys = sorted({*map(url_key, urls)})
        wanted = F.from_json(F.lit(json.dumps(keys)), "array<string>")
        directory = self.blocks.select("first", "last").where(F.exists(wanted, lambda key: key.between(F.col("first"), F.col("last"))))
        firsts = sorted({r["first"] for r in directory.collect()})  # a block or two for each URL
        return self.blocks.where(F.col("first").isin(firsts)).mapInArrow(record_reader(self.folder, keys), RECORDS)


def write_archive(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES, captured: dt.datetime | None = None,
                  block_lines: int = BLOCK_LINES) -> Archive:
    """Archive ``pages`` (page_id, url, html), a record for each row.

    Of pages with the same payload of at least ``min_shared_bytes`` bytes the
    one with the largest page_id keeps it and the others refer to it. Null
    pages and URLs are empty; other columns are ignored. ``page_id`` must be
    unique and not null. ``captured`` is the time of the records, by default now.
    """
    spark, pages = pages.sparkSession, pages.select("page_id", "url", "html")
    date = (captured or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    slim = written(pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes")), "payload-digests")
    shared = slim.where(F.col("bytes") >= min_shared_bytes).groupBy("digest", "bytes").agg(
        F.count("*").alias("pages"), F.max("page_id").alias("refers_to")).where("pages > 1").drop("pages")
    revisits = slim.join(shared, ["digest", "bytes"]).where("page_id < refers_to").select("page_id", "refers_to")
    rows = pages.join(written(revisits, "revisits"), "page_id", "left").select(
        "page_id", F.coalesce("url", F.lit("")), html, F.sha1(html), "refers_to")

    folder = qualified(spark, run_dir(spark, "archives"))
    captures = written(rows.mapInArrow(archive_writer(folder, date), CAPTURES), "captures")
    blocks = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInArrow(block_packer(block_lines), BLOCKS)
    index = run_dir(spark, "capture-index")
    blocks.write.option("parquet.block.size", GROUP_BYTES).parquet(index)
    return Archive(folder, spark.read.schema(BLOCKS).parquet(index))
