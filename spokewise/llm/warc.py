"""Read and write web archives (WARC, ISO 28500) as DataFrames of records.

Each record has ``headers``, an ordered array of ``name``/``value`` structs, and a binary ``block``. I/O uses
Spark's built-in readers and writers, so any file system works and task retries leave no partial output.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    transform,
    when,
)

from spokewise.llm.tasks import map_partitions

Headers = list[tuple[str, str]]

RECORD_SCHEMA = "headers array<struct<name string, value string>>, block binary"
_VERSION = "WARC/1.1"
_END_OF_RECORD = "\r\n\r\n"
_READ_BYTES = 2**20


def header(name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is missing."""
    return get(
        F.filter("headers", lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(data: bytes) -> str:
    """Compute the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(labelled_digest: str, data: bytes) -> bool | None:
    """Return whether ``data`` matches a hex or Base32 labelled digest, or None if the algorithm is unsupported."""
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def parse_headers(lines: Iterable[bytes]) -> Headers:
    """Parse header fields up to the first blank line. An indented line continues the previous header."""
    headers = []
    for line in lines:
        text = line.decode(errors="replace")
        if not text.strip():
            break
        if text[0] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {text.strip()}")
        else:
            name, _, value = text.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _parse_records(
    stream: io.BufferedReader,
) -> Iterator[tuple[Headers, bytes, str | None]]:
    unparsed_bytes = bytearray()
    for line in stream:
        if not line.startswith(b"WARC/"):
            unparsed_bytes += line if unparsed_bytes or line.strip() else b""
            continue
        if unparsed_bytes:
            yield [], bytes(unparsed_bytes), "not a record"
            unparsed_bytes.clear()
        headers = parse_headers(stream)
        block = bytearray()
        length = headers_to_dict(headers).get("content-length", "")
        if not length.isdecimal() or len(length) > 18:
            yield headers, b"", "no length"
            continue
        while chunk := stream.read(min(int(length) - len(block), _READ_BYTES)):
            block += chunk
        yield headers, bytes(block), "cut short" if len(block) < int(length) else None
    if unparsed_bytes:
        yield [], bytes(unparsed_bytes), "not a record"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from all ``.warc`` and ``.warc.gz`` files at ``path``, adding ``file``, ``number`` and ``error``.

    Malformed records never fail the read. Each produces a row whose ``error`` is ``not a record``, ``no length`` or
    ``cut short``, and parsing resumes at the next record. Each file is read by one task. Compressed files are
    streamed regardless of size; uncompressed files are loaded fully into memory.
    """

    def parse_files(rows: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
        for file, chunks in groupby(rows, itemgetter(0)):
            stream = io.BufferedReader(
                _ChunkStream(map(itemgetter(1), chunks)), _READ_BYTES
            )
            for record_number, record in enumerate(_parse_records(stream)):
                yield file, record_number, *record

    # Gzip files are not splittable, so all chunks of a file reach the same task in order.
    gzip_text = spark.read.text(path, lineSep=_END_OF_RECORD, pathGlobFilter="*.gz")
    gzip_chunks = gzip_text.select(
        "_metadata.file_path", concat("value", lit(_END_OF_RECORD)).cast("binary")
    )
    uncompressed_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,txt}"
    ).select("path", "content")
    chunks = uncompressed_files.union(gzip_chunks)
    return map_partitions(
        chunks, parse_files, f"file string, number long, {RECORD_SCHEMA}, error string"
    )


def write_warc(
    records: DataFrame,
    path: str,
    *,
    compress: bool = True,
    records_per_file: int = 20_000,
) -> None:
    """Write records as WARC files to a new directory, using Spark's default part-file names for text output.

    ``Content-Length`` is always computed from the block and written as the last header. A null block is treated as
    empty, headers with a null name or value are dropped, and line breaks in headers are replaced with spaces.
    """
    block = coalesce("block", lit(b""))

    def format_header(field: Column) -> Column:
        text = regexp_replace(
            concat(field["name"], lit(": "), field["value"]), r"[\r\n]+", " "
        )
        return when(lower(field["name"]) != "content-length", text)

    length_header = concat(lit("Content-Length: "), F.length(block), lit("\r\n\r\n"))
    header_text = concat_ws(
        "\r\n", lit(_VERSION), transform("headers", format_header), length_header
    )
    serialized = records.select(
        concat(header_text.cast("binary"), block).cast("string")
    )
    writer = serialized.write.option("maxRecordsPerFile", records_per_file)
    writer.text(
        path, compression="gzip" if compress else "none", lineSep=_END_OF_RECORD
    )
