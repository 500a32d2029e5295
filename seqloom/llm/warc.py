"""Read and write WARC 1.1 archives, storing duplicate payloads as revisit records.

Each record is a separate gzip member, so it can be fetched by offset. All I/O uses Spark's
built-in writer and reader, so it works on any file system and tolerates task retries.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    expr,
    length,
    lit,
    sha2,
    timestamp_add,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seqloom.errors import CorruptFileError
from seqloom.llm.tables import null_to_empty
from seqloom.llm.workspace import broadcast_if_small, workspace
from seqloom.sources.location import Location

RECORDS_PER_ARCHIVE = 10_000
NO_URL = "about:blank"
NO_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP, _LEVEL, _READ_BYTES = 31, 4, 8192
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F]")

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: Location,
    captured_at: Column | None = None,
    revisit_bytes: int = 0,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``*.warc.gz`` files in a new folder.

    Payloads of at least ``revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is
    written as a response and the rest as revisits that refer to it. Rows tied for that id are all
    responses, and null ids sort lowest.

    Null html becomes an empty payload, and payloads are never truncated. Null URLs are written as
    ``NO_URL``; spaces and control characters in URLs are percent-encoded. Records without a
    ``captured_at`` timestamp use ``NO_DATE``. Other columns are ignored, and empty input produces
    a folder with no records.
    """
    epoch_seconds = unix_seconds(lit(captured_at).cast("timestamp"))
    utc_time = timestamp_add("SECOND", epoch_seconds, expr("timestamp_ntz'1970-01-01'"))
    pages = pages.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit(NO_URL)).alias("url"),
        coalesce(date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(NO_DATE)).alias(
            "date"
        ),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    with workspace(pages) as stage, folder.publishing() as staging_dir:
        by_hash = pages.where(length("payload") >= revisit_bytes).groupBy("content")
        originals = by_hash.agg(
            F.max("page_id").alias("original"), count("*").alias("n")
        )
        originals = stage(originals.where("n > 1").drop("n"))
        records = pages.join(broadcast_if_small(originals), "content", "left").drop(
            "content"
        )
        members = records.mapInArrow(_members, "member binary").select(
            expr("string(member)")
        )
        members.write.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(
            staging_dir.path, "none", "\0"
        )
        for index, part_file in enumerate((staging_dir / "part-*").matches()):
            part_file.move_to(staging_dir / f"pages-{index:06d}.warc.gz")


def read_archives(folder: Location, payloads: bool = False) -> DataFrame:
    """Read one row per response or revisit record, including ``payload`` if ``payloads`` is true.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) describe the full payload, even for
    revisits, where ``refers_to`` identifies the page that stores it. ``archive``, ``offset`` and
    ``length`` locate the record. A corrupt record fails its task with :class:`CorruptFileError`.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _RECORD_SCHEMA
    )

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                records = _iter_records(
                    posixpath.basename(path.as_py()), content.as_buffer()
                )
                while chunk := list(islice(records, 1024)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    reader = folder.spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.warc.gz"
    )
    files = reader.load(folder.path).select("path", "content")
    return files.mapInArrow(parse_archives, from_arrow_schema(schema))


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _format_record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    match = re.fullmatch(r"<urn:page:(-?\d+)>", record_id)
    return int(match[1]) if match else None


def _build_message(start_line: str, headers: dict[str, object], body: bytes) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    headers = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in headers}, body


def _build_record(
    page_id: int | None, url: str, date: str, payload: bytes, original: int | None
) -> bytes:
    is_revisit = original not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original),
        }
    return _build_message("WARC/1.1", warc_headers, block) + _BLANK_LINE


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record into a gzip member, omitting the trailing zero byte.

    The text writer restores that byte as the line separator. It is the most significant byte of
    the uncompressed size, so records of 16 MiB or more are followed by an empty member to make
    the output end in zero.
    """

    def compress_record(row: dict) -> bytes:
        member = zlib.compress(_build_record(**row), _LEVEL, _GZIP)
        return (member + zlib.compress(b"", _LEVEL, _GZIP) if member[-1] else member)[
            :-1
        ]

    for batch in batches:
        yield pa.record_batch(
            {"member": pa.array(map(compress_record, batch.to_pylist()), pa.binary())}
        )


def _iter_records(archive: str, content: pa.Buffer) -> Iterator[dict]:
    content, end = memoryview(content), 0
    while (offset := end) < len(content):
        try:
            record, end = _inflate(content, offset)
            parsed = _parse_record(record) if record else None
        except (zlib.error, ValueError, KeyError) as error:
            raise CorruptFileError(
                f"{archive} is damaged at byte {offset}: {error!r}"
            ) from error
        if parsed:
            yield parsed | {
                "archive": archive,
                "offset": offset,
                "length": end - offset,
            }


def _inflate(content: memoryview, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return its data and end offset."""
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    while not decompressor.eof:
        if not (chunk := content[offset : offset + _READ_BYTES]):
            raise ValueError("the file ends inside a record")
        parts.append(decompressor.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(decompressor.unused_data)


def _parse_record(record: bytes) -> dict | None:
    warc_headers, body = _split_message(record)
    content_length = int(warc_headers["content-length"])
    record_type = warc_headers["warc-type"]
    if body[content_length:] != _BLANK_LINE:
        raise ValueError("the record is not of its stated length")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_message(body[:content_length])
    digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
    if record_type == "response" and digest != _digest(payload):
        raise ValueError("the payload does not match its digest")
    return {
        "page_id": _parse_page_id(warc_headers["warc-record-id"]),
        "url": warc_headers["warc-target-uri"],
        "date": warc_headers["warc-date"],
        "record_type": record_type,
        "refers_to": _parse_page_id(warc_headers.get("warc-refers-to", "")),
        "payload_bytes": (
            len(payload)
            if record_type == "response"
            else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if record_type == "response" else None,
    }
