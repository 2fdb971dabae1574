"""WARC archives: parallel writing, and reading by byte ranges.

Each task writes one archive, a gzip member per record, into a folder that all executors share.  To
read, tasks get byte ranges of the archives.  A task looks for gzip's magic bytes in its range, accepts
a candidate if it decompresses to a WARC header, and reads every record that starts inside the range,
also when it ends behind it.  So one large archive is read by many tasks.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def _record(page_id: int, url: str | None, html: bytes, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(html).hexdigest()}",
        f"Payload-Length: {len(html)}",
        "Content-Type: text/html",
    ]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        html = b""
    headers.append(f"Content-Length: {len(html)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + html + b"\r\n\r\n"


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"  # a retried task writes another file; only listed files count
        size = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(_record(*row, date)) + packer.flush()
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return run


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` to archives in ``folder`` and return their (path, size).

    ``pages`` needs page_id, url and html; a null html is an empty payload.  Of pages with equal
    payloads of at least ``min_revisit_bytes``, the one with the smallest id is a response and the
    others revisit it; all other pages are responses.  The list of archives is itself kept in
    ``folder``, so the archives are written once.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    digests = rows.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id <> first").select("page_id", F.col("first").alias("refers_to"))
    store, base = fs.FileSystem.from_uri(f"{folder}/archives")
    store.create_dir(base, recursive=True)
    rows.join(revisits.distinct(), "page_id", "left").select("page_id", "url", "html", "refers_to").mapInArrow(
        _writer(f"{folder}/archives", date), "path string, size long"
    ).write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


class _Range:
    """Members of a gzip file that start in a byte range."""

    def __init__(self, path: str, start: int, end: int) -> None:
        store, name = fs.FileSystem.from_uri(path)
        self.file, self.start, self.end = store.open_input_file(name), start, end

    def _member(self, at: int) -> tuple[bytes, int] | None:
        """The member at ``at`` and where it ends, or None if no WARC record starts there."""
        reader, parts, held = zlib.decompressobj(31), [], 0
        self.file.seek(at)
        while not reader.eof:
            data = self.file.read(READ_BYTES if held else 4096)
            if not data:
                return None
            try:
                parts.append(reader.decompress(data))
            except zlib.error:
                return None
            if not b"".join(parts[:2])[:7].startswith(b"WARC/1."[: sum(map(len, parts[:2]))]):
                return None
            held += len(data)
        return b"".join(parts), at + held - len(reader.unused_data)

    def members(self) -> Iterator[bytes]:
        at = self.start
        while at < self.end:
            self.file.seek(at)
            data = self.file.read(min(READ_BYTES, self.end - at) + len(MAGIC) - 1)
            found = data.find(MAGIC)
            if found < 0:
                at += max(1, len(data) - len(MAGIC) + 1)
                continue
            member = self._member(at + found)
            if member:
                yield member[0]
            at = member[1] if member else at + found + 1


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block[: int(headers["Content-Length"])]
    page = lambda name: int(re.search(r"(-?\d+)>$", headers[name])[1]) if name in headers else None
    if headers["WARC-Type"] == "response":
        figures = len(payload), hashlib.sha256(payload).hexdigest()
    else:  # a revisit has no block; its headers describe the payload
        figures = int(headers["Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha256:")
    return page("WARC-Record-ID"), *figures, headers["WARC-Type"], page("WARC-Refers-To"), headers.get("WARC-Target-URI"), payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD.split(", ")] + ["payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            rows, held = [], 0
            for member in _Range(path, start, end).members():
                rows.append(_parsed(member))
                held += len(member)
                if held > 16 * READ_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(archives: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """Read all records of ``archives`` (path, size): the page's id, length and digest of the full
    payload, record type, the id of the response that a revisit refers to, url, and payload (empty for
    revisits)."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.col("size") - 1), F.lit(range_bytes).cast("long")))
    ranges = archives.where("size > 0").select("path", "size", starts.alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "size").alias("end"))
    # A given number of partitions, as Spark would merge so few bytes of ranges into one task.
    tasks = ranges.count() or 1
    return ranges.repartition(tasks, "path", "start").mapInArrow(_read, f"{RECORD}, payload binary")
