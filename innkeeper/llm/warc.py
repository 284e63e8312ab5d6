"""WARC archives: an index of records, and coalesced reads of byte ranges.

Tasks write their pages to compressed archives, one gzip member per record,
and return an index row for each: file, offset, length, URL and digest.  Reads
take index rows, sort them by place and fetch neighbouring records together.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeeper.session import new_work_dir

# Records read together may lie this far apart, and take this much in all.
GAP_BYTES = 64 << 10
READ_BYTES = 4 << 20

INDEX = "page_id long, url string, digest string, payload_bytes long, refers_to long, file string, offset long, length long"


def digest_of(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit holds no payload."""
    clean = " ".join((url or "").split())
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"),
            ("WARC-Target-URI", clean), ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}")]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is not None:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    block = http if refers_to is not None else http + payload
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict[str, str | int | bytes | None]:
    """Fields and payload of one compressed record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    size = int(http.rpartition(b"Content-Length: ")[2])
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": size, "payload": payload if fields["WARC-Type"] == "response" else None}


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI: local, HDFS or an object store."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page below ``folder`` and return the index.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Of pages with equal payloads of ``min_revisit_bytes`` or more,
    the one with the largest ``page_id`` is a response and the others revisit
    it; repeated rows of that page are responses too.  Null html is an empty
    payload, a null url is empty, and a page without id is always a response.

    A task that runs again writes new files; only those that the stored index
    names are ever read.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    key = F.sha1("payload")
    groups = (rows.where((F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()).groupBy(key.alias("_key"))
              .agg(F.max("page_id").alias("_last"), F.min("page_id").alias("_least")).where("_last != _least").drop("_least"))
    judged = (rows.join(groups, key == F.col("_key"), "left")
              .select("page_id", "url", "payload", F.when(F.col("page_id") != F.col("_last"), F.col("_last")).alias("refers_to")))
    archive = f"{folder.rstrip('/')}/archive"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _opened(archive)
        store.create_dir(base, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for page, url, payload, refers_to in zip(*(c for c in batch.columns)):
                    page, url, payload, refers_to = page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py()
                    member = _record(page, url, payload, refers_to)
                    out.write(member)
                    index.append((page, url, digest_of(payload), len(payload), refers_to, f"{archive}/{name}", offset, len(member)))
                    offset += len(member)
                if index:
                    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*index), kinds)], names=[x.split()[0] for x in INDEX.split(", ")])

    path = f"{folder.rstrip('/')}/index"
    judged.mapInArrow(run, INDEX).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def read_records(selected: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Read the records that rows of the index name.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and, with ``keep_payload``,
    ``payload`` (null for revisits).  The digest of a response is taken from
    the payload read, and must be the one in its header.  Records near each
    other are fetched in one read.
    """
    places = (selected.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset"))
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
              + ", payload binary" * keep_payload)
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def fetch(name: str, ranges: list[tuple[int, int]]) -> pa.RecordBatch:
        store, path = _opened(name)
        first = ranges[0][0]
        with store.open_input_file(path) as f:
            data = f.read_at(ranges[-1][0] + ranges[-1][1] - first, first)
        rows = []
        for offset, length in ranges:
            r = parse_record(data[offset - first : offset - first + length])
            if r["payload"] is not None and (digest_of(r["payload"]), len(r["payload"])) != (r["digest"], r["payload_bytes"]):
                raise ValueError(f"record at {offset} of {name} does not match its digest")
            rows.append((r["page_id"], r["url"], r["record_type"], r["refers_to"], r["payload_bytes"], r["digest"], r["payload"])[: len(names)])
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ranges = None, []
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if ranges and (file != name or offset - sum(ranges[-1]) > GAP_BYTES or offset + length - ranges[0][0] > READ_BYTES):
                    yield fetch(name, ranges)
                    ranges = []
                name = file
                ranges.append((offset, length))
        if ranges:
            yield fetch(name, ranges)

    return places.mapInArrow(run, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive every page in a new shared folder and read all records back."""
    index = write_archives(pages, new_work_dir(pages.sparkSession, "warc"))
    return read_records(index, keep_payload=False)
