"""Read and write WARC 1.1 files on any file system that Spark supports."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skyreckon.runtime import run_concurrently, create_local_dataframe
from skyreckon.sources import files

RECORD_SCHEMA = """record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, http_head string, payload_bytes long,
    payload_digest string, payload binary, file string"""
_RECORD_START = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20
_MAX_HEADER_LINE_BYTES = 1 << 24


def write_records(records: DataFrame, folder: str) -> None:
    """Write a binary column of complete records to ``.warc.gz`` files. ``folder`` must not exist.

    Each record is a separate gzip member, as indexing tools expect. The bytes are written through
    Spark's text sink, whose commit protocol makes task retries safe. The sink appends a separator
    to every row, so each member's trailing zero byte is used as that separator.
    """
    spark = records.sparkSession
    members = F.arrow_udf(_to_unterminated_gzip_members, "binary")(*records.columns)
    writer = records.select(members.cast("string")).write.mode("errorifexists")
    writer.text(str(folder), compression="none", lineSep="\0")
    renames = [
        partial(files.rename, spark, path, path.removesuffix(".txt") + ".warc.gz")
        for path in files.find(spark, folder, "part-*.txt")
    ]
    run_concurrently(spark, renames)


def _to_unterminated_gzip_members(records: pa.Array) -> pa.Array:
    def compress_record(record: pa.Buffer) -> bytes:
        compressed = zlib.compress(record, level=3, wbits=31)
        # The last byte is the size's high byte. From 16 MiB, an empty member supplies the zero.
        return (
            compressed + zlib.compress(b"", wbits=31) if compressed[-1] else compressed
        )[:-1]

    return pa.array(
        [compress_record(record.as_buffer()) for record in records], pa.binary()
    )


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder``, returning one row per record.

    Payload size and SHA-1 digest are computed from the payload bytes, except for revisits, which
    use the values declared for the omitted payload. If ``payloads`` is false, only metadata records
    keep their bytes. Truncated or malformed files raise an error, and a folder with no archives
    returns no rows. ``.warc.gz`` files are streamed, so task memory does not depend on file size.
    Uncompressed ``.warc`` files are loaded fully into memory and are limited to 2 GB.
    """
    files.require_path(spark, folder)
    scans = [
        scan(spark.read.option("pathGlobFilter", pattern), str(folder))
        for pattern, scan in (
            ("*.warc.gz", _scan_in_chunks),
            ("*.warc", _scan_whole_files),
        )
        if next(files.find(spark, folder, pattern), None)
    ]
    if not scans:
        return create_local_dataframe(spark, [], RECORD_SCHEMA)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, stream in _iter_file_streams(batches):
            for fields, block in _split_records(stream, path):
                rows.append(_parse_record(fields, block, payloads) | {"file": path})
                if (
                    buffered_bytes := buffered_bytes + 1024 + len(block)
                ) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return reduce(lambda left, right: left.union(right), scans).mapInArrow(
        parse, RECORD_SCHEMA
    )


def _scan_in_chunks(reader: DataFrameReader, folder: str) -> DataFrame:
    """Read decompressed chunks. Gzip is not splittable, so one task reads each file in order."""
    chunks = reader.text(folder, lineSep=_RECORD_START.decode())
    return chunks.selectExpr("_metadata.file_path AS path", "binary(value) AS content")


def _scan_whole_files(reader: DataFrameReader, folder: str) -> DataFrame:
    """Read whole files, as an input split could start inside a payload that looks like a record."""
    return reader.load(folder, "binaryFile").select("path", "content")


def _iter_file_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, BinaryIO]]:
    """Yield each file's path and byte stream, rejoining all chunks since payloads can span them."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["content"])
    )
    for path, chunks in groupby(rows, itemgetter(0)):
        stream = io.BufferedReader(
            _ReassembledStream(content.as_buffer() for _, content in chunks)
        )
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(pa.CompressedInputStream(stream, "gzip"))
        yield path, stream


class _ReassembledStream(io.RawIOBase):
    """A stream over a file's chunks that restores the ``_RECORD_START`` delimiter between them."""

    def __init__(self, chunks: Iterator[pa.Buffer]):
        self._pieces = chunks
        self._current = pa.BufferReader(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        if (chunk := next(self._pieces, None)) is None:
            return 0
        self._current = io.BytesIO(_RECORD_START + chunk)
        return self._current.readinto(buffer)


def _split_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a WARC record, found {line[:40]!r}")
        fields, values = {}, [""]
        while (
            text := stream.readline(_MAX_HEADER_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if text[0] in " \t":
                values[-1] = f"{values[-1]} {text.strip()}".strip()
            else:
                name, _, value = text.partition(":")
                values = fields.setdefault(name.lower(), [])
                values.append(value.strip())
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"{path}: a record has no length or is cut short")
        yield fields, block


def _parse_record(fields: dict[str, list[str]], block: bytes, payloads: bool) -> dict:
    headers = {name: values[0] for name, values in fields.items()}
    record_type, http_head, payload = headers.get("warc-type"), None, block
    if headers.get("content-type", "").startswith("application/http"):
        blank_line = (
            b"\r\n\r\n" if block[: block.find(b"\n")].endswith(b"\r") else b"\n\n"
        )
        http_head, _, payload = block.partition(blank_line)
        http_head = http_head.decode(errors="replace")
    if record_type == "revisit":
        lines = (line.lower().partition(":") for line in (http_head or "").splitlines())
        content_length = next(
            (v.strip() for name, _, v in lines if name == "content-length"), ""
        )
        size = int(content_length) if content_length.isdecimal() else None
        payload = None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": headers.get("warc-refers-to"),
        "http_head": http_head,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if payloads or record_type == "metadata" else None,
    }
