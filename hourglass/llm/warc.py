"""Web archives in WARC format: written with an index, read back by byte ranges.

Archives are files of records, each compressed on its own, so that any record can be read
without the rest. Writing yields an index with the file, offset, length, URL and digest of every
record. Reading starts from rows of that index: neighbouring ranges of a file are joined into one
read. Files are reached through ``pyarrow.fs``, in any store that it knows, by the folder's URL.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.sources.scratch import saved

#: Stores that archives can be kept in: Spark's names for them, and the names for the library that opens the files.
STORES = {"hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}
#: Stores that every machine sees as a folder.
FOLDERS = {"file": "/", "dbfs": "/dbfs/"}
#: Payloads below this many bytes are stored again rather than referred to.
LEAST_SHARED = 100
#: Bytes of an archive that one task reads, and the largest gap that a read passes over.
SHARE_BYTES, GAP_BYTES = 64_000_000, 64_000
#: Parts that a payload found on very many pages is dealt into.
SALTS = 16

INDEX = "path string, offset bigint, length bigint, url string, digest string, page_id bigint"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"
)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit with the response's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The page of one record, as :data:`RECORDS` names its parts."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"] or None,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": payload if is_response else None,
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }


def store_url(folder: str) -> str:
    """The URL or path by which files of ``folder``, named as for Spark, are opened; an error if they can't be."""
    scheme, colon, rest = folder.partition(":")
    if not colon or "/" in scheme:
        return folder
    if scheme in FOLDERS:
        return FOLDERS[scheme] + rest.lstrip("/")
    if scheme not in STORES:
        raise ValueError(f"archives cannot be kept under {scheme}:, only under {', '.join([*FOLDERS, *STORES])}")
    return f"{STORES[scheme]}:{rest}"


def store(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder's URL or path, and the folder's path in it."""
    return FileSystem.from_uri(store_url(folder))


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``; return their index.

    The payload is the HTML in UTF-8, empty if null. Of pages with equal payloads of at least
    ``LEAST_SHARED`` bytes, the one with the smallest id holds the payload and the others refer to
    it; pages without an id refer to it too, unless none has one. White space in a URL becomes a
    single space. Each task writes a file of its own, named anew at each attempt. The index, which
    is stored beside the files, names those of the tasks that succeeded, so a file left behind by
    a lost executor is never read.
    """
    store_url(folder)  # refuse a store before any work is done
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    shared = pages.where(F.length("payload") >= LEAST_SHARED).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    shared = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    ready = pages.withColumn("salt", salt).join(shared, ["digest", "salt"], "left").withColumn("refers_to", refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = store(folder)
        files.create_dir(base, recursive=True)
        path, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            out = out or files.open_output_stream(f"{base}/{path}", compression=None)
            index = []
            for page_id, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = gzip.compress(record(page_id, url, payload, digest, first, date), 3, mtime=0)
                index.append((path, out.tell(), len(data), url, digest, page_id))
                out.write(data)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index, strict=True), types, strict=True)], names)
        if out:
            out.close()

    names = [part.split()[0] for part in INDEX.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return saved(ready.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, INDEX), "archive-index")


def joined_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Reads (start, end, the ranges inside) that cover sorted (offset, length) ranges with few gaps."""
    reads: list[tuple[int, int, list[tuple[int, int]]]] = []
    for offset, length in ranges:
        if reads and offset <= reads[-1][1] + GAP_BYTES and offset + length - reads[-1][0] <= SHARE_BYTES // 16:
            start, end, inside = reads.pop()
            reads.append((start, max(end, offset + length), [*inside, (offset, length)]))
        else:
            reads.append((offset, offset + length, [(offset, length)]))
    return reads


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records (:data:`RECORDS`) that rows of an index point to, one for each row.

    A revisit has no payload; its size and digest are those of the page that it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = store(folder)
        for batch in batches:
            wanted: dict[str, list[tuple[int, int]]] = {}
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wanted.setdefault(path, []).append((offset, length))
            for path, ranges in wanted.items():
                with files.open_input_file(f"{base}/{path}") as file:
                    for start, end, inside in joined_ranges(ranges):
                        data = file.read_at(end - start, start)
                        rows = [parse(gzip.decompress(data[at - start : at - start + n])) for at, n in inside]
                        yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in RECORDS.split(", "))])
    share = F.floor(F.col("offset") / SHARE_BYTES)
    ordered = index.select("path", "offset", "length").repartition("path", share).sortWithinPartitions("path", "offset")
    return ordered.mapInArrow(read, RECORDS)
