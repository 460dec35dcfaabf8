"""Web archives: writes pages as WARC records, makes archives seekable, and reads them back.

An archive compressed as one gzip stream can only be read from its start. ``normalised``
inflates such a stream once, piece by piece, writes every record as a gzip member of its own
and, beside the archive, an index of where each member lies. ``read_records`` then
fetches any record by its place. Memory holds one record at a time.

Of pages with equal payloads the one with the smallest id is written in full; the others
refer to it (``revisit``). Payloads below ``min_payload`` bytes are always written.

A null or empty page has an empty payload, a null URL leaves the record without one, and a
null id never refers or is referred to. Repeated rows are a record each. Each task writes its own new
file, so a task that runs again leaves no half file in the result. Other columns are never read.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.files import created, opened
from streamtally.llm.storage import small_side, written
from streamtally.session import fresh_dir

CHUNK = 1 << 20
DATE = "2025-01-01T00:00:00Z"
ARCHIVES = "path string, records long"
INDEX = "archive string, offset long, length long, record_id string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"

_ID = "urn:page:"
_GZIP = 31  # zlib's number for the gzip format


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, date: str = DATE) -> bytes:
    """One WARC record: the HTTP response, or for a revisit its headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda x: f"<{_ID}{'' if x is None else x}>"
    lines = ["WARC/1.0", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    lines.append(f"WARC-Payload-Digest: sha1:{_digest(payload)}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """``page_id, refers_to`` for the pages whose payload a page with a smaller id has as well."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = written(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= min_payload), "payload-digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return digests.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()


def streamed(pages: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """Writes ``page_id, url, html`` as archives of one gzip stream each; the files' ``path, records``."""
    earlier = small_side(written(revisits(pages, min_payload), "revisits"))
    rows = pages.select("page_id", "url", "html").join(earlier, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count, packer = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(1, zlib.DEFLATED, _GZIP)
        out = None
        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (x.as_py() for x in row)
                out = out or created(path)
                out.write(packer.compress(record(page_id, url, (html or "").encode(), refers_to)))
                count += 1
        if out:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], ["path", "records"])

    return written(rows.mapInArrow(write, ARCHIVES), "archives")


def _inflated(path: str) -> Iterator[bytes]:
    """The file's content, whether it is one gzip stream or several in a row."""
    unpacker = zlib.decompressobj(_GZIP)
    with opened(path) as source:
        while chunk := source.read(CHUNK):
            while chunk:
                yield unpacker.decompress(chunk, 4 * CHUNK)
                chunk = unpacker.unconsumed_tail
                if unpacker.eof:
                    chunk, unpacker = unpacker.unused_data, zlib.decompressobj(_GZIP)
    if rest := unpacker.flush():
        yield rest


def _records(path: str) -> Iterator[tuple[str, bytes]]:
    """Record id and bytes of each record in a compressed archive."""
    held = bytearray()
    need = 0  # bytes of the record at the front, once its headers are known
    name = ""
    for part in _inflated(path):
        held += part
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                headers = _headers(bytes(held[:end]))
                need, name = end + 8 + int(headers["content-length"]), headers.get("warc-record-id", "")
            if len(held) < need:
                break
            yield name, bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError(f"{path} ends within a record")


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _each_alone(files: DataFrame, column: str) -> DataFrame:
    """One task for about each file."""
    return files.repartitionByRange(max(1, files.count()), column)


def normalised(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrites the archives at ``path`` with a member for each record; ``path, index, records`` of the new ones."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path, offset, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                with created(path) as out, created(f"{path}.index.json") as index:
                    for name, content in _records(source):
                        packer = zlib.compressobj(level, zlib.DEFLATED, _GZIP)
                        member = packer.compress(content) + packer.flush()
                        out.write(member)
                        index.write(json.dumps({"archive": path, "offset": offset, "length": len(member), "record_id": name}).encode() + b"\n")
                        offset, count = offset + len(member), count + 1
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([f"{path}.index.json"]), pa.array([count])], ["path", "index", "records"])

    return written(_each_alone(archives.select("path"), "path").mapInArrow(rewrite, "path string, index string, records long"), "seekable-archives")


def read_index(archives: DataFrame) -> DataFrame:
    """``archive, offset, length, record_id`` of every record, from the indexes beside the archives."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with opened(path) as source:
                    rows = [json.loads(line) for line in source.read().splitlines()]
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pylist(rows[at : at + 10_000], pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string())]))

    return _each_alone(archives.select("index"), "index").mapInArrow(read, INDEX)


def _page_id(name: str) -> int | None:
    found = re.fullmatch(rf"<{_ID}(-?\d+)>", name)
    return int(found[1]) if found else None


def read_records(index: DataFrame) -> DataFrame:
    """Fetches each record of ``index`` from its place and describes it; a payload that its digest belies is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(k).to_pylist() for k in ("archive", "offset", "length"))):
                if archive != name:
                    name, source = archive, opened(archive)
                source.seek(offset)
                head, _, block = zlib.decompress(source.read(length), _GZIP).partition(b"\r\n\r\n")
                http, _, payload = block[:-4].partition(b"\r\n\r\n")
                headers, digest = _headers(head), _headers(head)["warc-payload-digest"].removeprefix("sha1:")
                if headers["warc-type"] == "response" and _digest(payload) != digest:
                    raise ValueError(f"{archive} at {offset}: the payload does not match its digest")
                rows.append({
                    "page_id": _page_id(headers["warc-record-id"]), "url": headers.get("warc-target-uri"), "payload_bytes": int(_headers(http)["content-length"]),
                    "payload_digest": digest, "record_type": headers["warc-type"], "refers_to": _page_id(headers.get("warc-refers-to", "")),
                })
            kinds = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return index.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, makes the archives seekable and reads each record back by its place."""
    folder = fresh_dir(spark, "page-archives")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(F.col("page_id").cast("long"), "url", "html")
    return read_records(read_index(normalised(streamed(pages, f"{folder}/streams"), f"{folder}/seekable")))
