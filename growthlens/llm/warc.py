"""Web pages as WARC archives, and archives as a table of payload chunks.

Writing stores one gzip member per record.  A payload that an earlier page
already has becomes a revisit record, which names that page's record and keeps
only the HTTP headers.  Reading never holds a record whole: a payload comes out
as rows of (record, chunk number, bytes), each with the SHA-1 digest and length
of the payload up to there, so the last chunk's row describes the full payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices, utf8
from growthlens.llm.storage import new_folder, read_table, shuffled, store_of, stored

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _headers(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode()


def _record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> Iterator[bytes]:
    """The pieces of one record; ``first`` is the page it revisits, if any."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]
    )
    http += b"\r\n"
    body = payload if first is None else b""
    uri = "".join(c for c in url or "about:blank" if c > " ")
    lines = [
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", f"<{_ID}{'' if page is None else page}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(http) + len(body)),
    ]
    if first is not None:
        lines += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{_ID}{first}>")]
    yield b"WARC/1.1\r\n" + _headers(lines) + b"\r\n" + http
    yield from (body[at : at + CHUNK_BYTES] for at in range(0, len(body), CHUNK_BYTES))
    yield b"\r\n\r\n"


def with_first_page(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with an equal payload, where that is another page.

    Digests are summed up per payload before they are joined back, and both
    sides of the join are stored, so Spark can split a payload that many pages share.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    large = rows.filter(F.length("payload") >= min_revisit_bytes)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    first = stored(first.select(F.col("digest").alias("__digest"), "first"), "warc-payloads")
    same = (F.col("digest") == F.col("__digest")) & (F.length("payload") >= min_revisit_bytes)
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(shuffled(first), same, "left").select("page_id", "url", "payload", "digest", other.alias("refers_to"))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the archives' addresses.

    A null html is an empty payload and a null url ``about:blank``.  Payloads of
    at least ``min_revisit_bytes`` are stored once.  Repeated rows are all
    written; a row without a page_id gets a record id without a number and is
    revisited by no other.  Archives get new names in every attempt of a task;
    the returned table lists only those of attempts that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(folder)
        store.create_dir(path, recursive=True)
        name, out, records = None, None, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "n_records": [records]})

        for batch in slices(batches, 64):
            columns = [batch.column(k).to_pylist() for k in (0, 1, 3, 4)]
            for page, url, digest, first, payload in zip(*columns, utf8(batch.column(2))):
                if out and out.tell() >= archive_bytes:
                    yield closed()
                    out = None
                if not out:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
                for part in _record(page, url, payload, base32_sha1(digest), first, date):
                    out.write(gzip.compress(part))
                out.write(gzip.flush())
                records += 1
        if out:
            yield closed()

    return stored(with_first_page(pages, min_revisit_bytes).mapInArrow(write, "file string, n_records long"), "warc-files")


class _Reader:
    """The bytes of a gzip archive, decompressed little by little."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._gzip, self._rest, self.buffer = source, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        while True:
            if self._gzip.eof:
                self._rest, self._gzip = self._gzip.unused_data, zlib.decompressobj(31)
            data = self._rest or self._source.read(1 << 16)
            if not data:
                return False
            found = self._gzip.decompress(data, CHUNK_BYTES)
            self._rest = self._gzip.unconsumed_tail
            if found:
                self.buffer += found
                return True

    def head(self) -> list[str] | None:
        """The lines up to the next empty one; None at the end of the archive."""
        while b"\r\n\r\n" not in self.buffer:
            if not self._more():
                return None
        head, self.buffer = self.buffer.split(b"\r\n\r\n", 1)
        return head.decode().split("\r\n")

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces of at most CHUNK_BYTES."""
        while size:
            while len(self.buffer) < min(size, CHUNK_BYTES) and self._more():
                pass
            part, self.buffer = self.buffer[: min(size, CHUNK_BYTES)], self.buffer[min(size, CHUNK_BYTES) :]
            if not part:
                raise EOFError("the archive ends within a record")
            size -= len(part)
            yield part


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


CHUNKS = (
    "record_id string, page_id long, record_type string, refers_to long, chunk int, data binary, "
    "bytes_so_far long, digest_so_far string, last boolean, payload_bytes long, payload_digest string"
)


def read_chunks(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The records of all archives as rows of (record, chunk number), in ``CHUNKS``' columns.

    Every record has at least chunk 0, which is empty for empty payloads and
    revisits.  ``payload_bytes`` and ``payload_digest`` are what the record
    states of its full payload; for a revisit that is the payload it refers to.
    Without ``with_data`` only the last chunk's row of each record is returned, without bytes.
    """
    names = [part.split()[0] for part in CHUNKS.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.string()]

    def rows_of(file: str) -> Iterator[tuple]:
        store, path = store_of(file)
        with store.open_input_stream(path, compression=None) as source:
            reader = _Reader(source)
            while lines := reader.head():
                warc = _fields(lines)
                http_lines = reader.head() or []
                http = _fields(http_lines)
                http_bytes = sum(len(line.encode()) + 2 for line in http_lines) + 2
                same = (warc["warc-record-id"], _page(warc["warc-record-id"]), warc["warc-type"], _page(warc.get("warc-refers-to")))
                stated = (int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:"))
                left, done, sha1, chunk = int(warc["content-length"]) - http_bytes, 0, hashlib.sha1(), 0
                for data in reader.take(left) if left else [b""]:
                    sha1.update(data)
                    done += len(data)
                    last = done == left
                    if with_data or last:
                        yield (*same, chunk, data if with_data else None, done, base32_sha1(sha1.digest()), last, *stated)
                    chunk += 1
                for _ in reader.take(4):
                    pass

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows: list[tuple] = []
                size = 0
                for row in rows_of(file):
                    rows.append(row)
                    size += len(row[5] or b"")
                    if size >= 8 * CHUNK_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return archives.select("file").repartition("file").mapInArrow(read, CHUNKS)


def archived_pages(archives: DataFrame) -> DataFrame:
    """One row per record: page_id, size and digest of the full payload, record_type and refers_to.

    A response's size and digest are those of the bytes read; a revisit has the ones its record states.
    """
    response = F.col("record_type") == "response"
    return read_chunks(archives, with_data=False).select(
        "page_id",
        F.when(response, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and report every record as the files hold it."""
    return archived_pages(write_archives(read_table(spark, data_dir, "pages"), new_folder(spark, "warc")))
