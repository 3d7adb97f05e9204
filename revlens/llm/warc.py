"""Write web pages as WARC archives and read archives back in chunks.

Every record is a gzip member of its own, written and read as a stream. The
reader returns a table of chunks: a record's payload comes as rows of at most
``chunk_bytes``, numbered, each with the size and digest of the payload so
far, so no record is ever held whole and the last row of a record proves it.

Archives are written by the tasks straight to a shared folder (any file system
that ``pyarrow`` opens by its URI). A task that runs twice leaves two files;
only those that the finished tasks report are read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED_BYTES = 100  # smaller payloads are always written in full
CHUNK_BYTES = 1 << 20
READ_BYTES = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = (
    "record_id string, record_type string, target_uri string, refers_to string, chunk long, last boolean,"
    " payload_bytes long, payload_digest string, data binary"
)


def first_copies(pages: DataFrame, key: str, payload: str, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``key, refers_to`` of every page whose payload a page with a smaller key has, too."""
    hashed = pages.select(F.col(key), F.sha2(F.col(payload), 256).alias("digest")).where(F.octet_length(payload) >= least_bytes)
    first = hashed.groupBy("digest").agg(F.min(key).alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return hashed.join(first, "digest").where(F.col(key) != F.col("refers_to")).select(key, "refers_to").distinct()


def _record_id(key: object) -> str:
    return f"<urn:record:{quote(str(key), safe='')}>"


def _record(key: object, url: str | None, payload: bytes, refers_to: object, date: str) -> Iterator[bytes]:
    """The parts of one record: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(http) + (len(payload) if refers_to is None else 0)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    yield "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in headers.items()), "\r\n"]).encode() + http
    if refers_to is None:
        view = memoryview(payload)
        for start in range(0, len(payload), CHUNK_BYTES):
            yield view[start : start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page to archives under a new folder in ``folder``; return ``path, records`` of each archive.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest key is written as a response; the others are revisits of it. NULL
    payloads are empty. Rows repeated with their key are written each time,
    as responses if their key is the smallest. ``date`` is an ISO 8601 time.
    """
    spark, run = pages.sparkSession, f"{folder.rstrip('/')}/warc-{uuid.uuid4().hex}"
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    repeats = first_copies(rows, "key", "html").withColumnRenamed("refers_to", "first")
    records = rows.join(repeats, "key", "left")

    def save(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(run)
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        batches = (b for b in batches if b.num_rows)
        if (first := next(batches, None)) is None:
            return
        files.create_dir(root, recursive=True)
        records = 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            while first is not None:
                for one in first.to_pylist():
                    member = zlib.compressobj(4, wbits=31)
                    for part in _record(one["key"], one["url"], one["html"].encode(), one["first"], date):
                        out.write(member.compress(part))
                    out.write(member.flush())
                    records += 1
                first = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [f"{run}/{name}"], "records": [records]})

    records.mapInArrow(save, "path string, records long").write.parquet(f"{run}/archives.parquet")
    return spark.read.parquet(f"{run}/archives.parquet")


class _Stream:
    """The decompressed bytes of an archive, member after member."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._member, self._rest, self._held = source, zlib.decompressobj(wbits=31), b"", bytearray()

    def _more(self) -> bool:
        if self._member.eof:
            self._rest, self._member = self._member.unused_data, zlib.decompressobj(wbits=31)
        data = self._rest or self._source.read(READ_BYTES)
        if not data:
            return False
        self._held += self._member.decompress(data, READ_BYTES)
        self._rest = self._member.unconsumed_tail
        return True

    def read(self, size: int) -> bytes:
        """Up to ``size`` bytes, fewer only at the end."""
        while len(self._held) < size and self._more():
            pass
        data = bytes(self._held[:size])
        del self._held[:size]
        return data

    def head(self) -> dict[str, str] | None:
        """The start line (as '') and the fields of a header block; None at the end."""
        while (end := self._held.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self._held:
                    raise ValueError("the archive ends within a header")
                return None
        start, *lines = self.read(end + 4).decode().rstrip("\r\n").split("\r\n")
        return {"": start} | {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _chunks(source: pa.NativeFile, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    stream = _Stream(source)
    while (record := stream.head()) is not None:
        http = stream.head()
        length = int(http["content-length"])
        common = (record["warc-record-id"], record["warc-type"], record["warc-target-uri"], record.get("warc-refers-to"))
        expected = record["warc-payload-digest"].removeprefix("sha256:")
        if record["warc-type"] == "revisit":
            yield *common, 0, True, length, expected, None
        else:
            digest, done, number = hashlib.sha256(), 0, 0
            while not number or done < length:
                data = stream.read(min(chunk_bytes, length - done))
                if len(data) < min(chunk_bytes, length - done):
                    raise ValueError(f"the archive ends within {common[0]}")
                digest.update(data)
                done += len(data)
                yield *common, number, done == length, done, digest.hexdigest(), data if with_data else None
                number += 1
            if digest.hexdigest() != expected:
                raise ValueError(f"the payload of {common[0]} doesn't match its digest")
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{common[0]} doesn't end where it should")


def read(spark: SparkSession, archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The records of ``archives`` (``path``) as a table of payload chunks.

    Columns: ``record_id, record_type, target_uri, refers_to``; ``chunk``, from
    0; ``last``; ``payload_bytes`` and ``payload_digest`` (SHA-256) up to and
    with this chunk; ``data`` (NULL unless ``with_data``). Empty payloads and
    revisits are one row; a revisit's size and digest are those of the payload
    it stands for. A damaged archive raises an error.
    """

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in CHUNKS.split(",")]
        types = [pa.string()] * 4 + [pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            files, name = fs.FileSystem.from_uri(path)
            with files.open_input_stream(name, compression=None) as source:
                held, size = [], 0
                for row in _chunks(source, chunk_bytes, with_data):
                    held.append(row)
                    size += 200 + len(row[-1] or b"")
                    if size >= 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(load, CHUNKS)


def key_of(record_id: Column) -> Column:
    """The key, as text, that a record id was made of."""
    return F.url_decode(F.regexp_extract(record_id, "^<urn:record:(.*)>$", 1))
