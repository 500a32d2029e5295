"""Read and write serialized examples as framed record files that a trainer consumes directly.

Each frame contains the payload length (8 bytes), the length checksum (4), the payload, and the
payload checksum (4), all little-endian. Spark has no writer for this format, so tasks stream the
files through Arrow's file systems in one-megabyte chunks.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from seqloom.errors import CorruptFileError, SchemaError
from seqloom.functions import wire
from seqloom.functions.checksum import masked_crc32c
from seqloom.functions.portions import MAX_CHUNK_BYTES, iter_chunks
from seqloom.operators.reading_order import record_position_columns
from seqloom.sources.location import Location

HEADER_BYTES, FOOTER_BYTES = 12, 4
READ_BYTES = MAX_CHUNK_BYTES


def write_payloads(payloads: DataFrame, folder: Location) -> None:
    """Write the ``payload`` column to ``part-*`` files in ``folder``.

    Rows with a ``file_name`` are written to that file in ``file_pos`` order. Otherwise each
    non-empty partition produces one file. Each task attempt writes a hidden staging file and then
    renames it, so retried or speculative tasks replace the whole file and never append to it.
    """
    if "file_name" in payloads.columns:
        position_columns = record_position_columns(payloads)
        payloads = payloads.repartition("file_name").sortWithinPartitions(
            *position_columns
        )
        file_name_col = col("file_name")
    else:
        file_name_col = lit("").alias("file_name")
    folder.make_folder()
    written_files = payloads.select(file_name_col, "payload").mapInArrow(
        partial(_write_files, folder.qualified), "file_name string"
    )
    written_files.write.format("noop").mode("append").save()


def read_payloads(folder: Location) -> DataFrame:
    """Read each frame's ``payload``, ``checksum`` and record position, verifying both checksums.

    Spark only lists the files and bin-packs them into tasks by size; the tasks read the contents.
    ``file_name`` is relative to ``folder``, so it is unique across subfolders.
    """
    files = folder.spark.read.load(
        folder.path, "binaryFile", pathGlobFilter="part-*", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        partial(_read_files, folder.qualified),
        "file_name string, file_pos bigint, payload binary, checksum bigint",
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not URL-encoded) to an Arrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    base_uri, subpath = re.fullmatch(r"(\w+://[^/]*)(.*)", path).groups()
    filesystem, root = fs.FileSystem.from_uri(base_uri.replace("s3a://", "s3://"))
    return filesystem, root.rstrip("/") + subpath


def _encode_frames(payloads: pa.Array) -> pa.Array:
    data, offsets = wire.unpack(payloads)
    lengths = np.diff(offsets)
    indices = np.arange(len(payloads) + 1)
    headers = np.empty(len(payloads), [("length", "<i8"), ("checksum", "<u4")])
    headers["length"] = lengths
    length_field_sizes = np.full(len(payloads), 8)
    headers["checksum"] = masked_crc32c(
        headers.view(np.uint8), HEADER_BYTES * indices[:-1], length_field_sizes
    )
    footers = masked_crc32c(data, offsets[:-1], lengths).astype("<u4")
    header_array = wire.pack(headers, HEADER_BYTES * indices)
    footer_array = wire.pack(footers, FOOTER_BYTES * indices)
    return wire.joined(header_array, wire.pack(data, offsets), footer_array)


def _iter_frames_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield ``(file_name, frames)`` for consecutive rows with the same file name in each chunk."""
    for batch in batches:
        for file_names, payloads in iter_chunks(batch["file_name"], batch["payload"]):
            frames, offsets = wire.unpack(_encode_frames(payloads))
            name_runs = pc.run_end_encode(file_names)
            end_offsets = offsets[name_runs.run_ends.to_numpy()]
            yield from zip(name_runs.values.to_pylist(), np.split(frames, end_offsets))


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    for explicit_name, chunks in groupby(_iter_frames_by_file(batches), itemgetter(0)):
        name = explicit_name or f"part-{TaskContext.get().partitionId():06d}"
        if not re.fullmatch(r"part-[\w.-]*", name):
            raise SchemaError(f"{name!r} cannot name a record file")
        staging_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            for _, frames in chunks:
                stream.write(frames)
        filesystem.move(staging_path, f"{root}/{name}")
        yield pa.record_batch({"file_name": [name]})


def _verify_checksums(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, path: str
) -> np.ndarray:
    """Verify each slice against the four-byte checksum that follows it; return the checksums."""
    expected = data[ends[:, None] + np.arange(4)].view("<u4")[:, 0]
    if not np.array_equal(expected, masked_crc32c(data, starts, ends - starts)):
        raise CorruptFileError(f"{path} fails a checksum")
    return expected


def _decode_frames(buffer: bytes, path: str) -> tuple[pa.Array, np.ndarray, bytes]:
    """Decode the complete frames in ``buffer``; return payloads, checksums and remaining bytes.

    Each frame's offset depends on the previous frame's length, so offsets are scanned sequentially.
    """
    offset = 0
    bounds = []
    max_header_offset = len(buffer) - HEADER_BYTES
    unpack_length = struct.Struct("<Q").unpack_from
    while offset <= max_header_offset:
        bounds.append(offset)
        offset += HEADER_BYTES + unpack_length(buffer, offset)[0] + FOOTER_BYTES
    data = np.frombuffer(buffer, np.uint8)
    header_offsets = np.array(bounds, np.int64)
    bounds = (
        np.append(header_offsets, offset) if offset <= len(buffer) else header_offsets
    )
    starts = bounds[:-1] + HEADER_BYTES
    ends = bounds[1:] - FOOTER_BYTES
    checksums = _verify_checksums(
        data,
        np.append(starts, header_offsets),
        np.append(ends, header_offsets + 8),
        path,
    )
    return (
        wire.extract_slices(data, starts, ends),
        checksums[: len(starts)],
        buffer[bounds[-1] :],
    )


def _read_file(path: str, name: str) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = _resolve_filesystem(path)
    count, pending = 0, b""
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        while chunk := stream.read(max(READ_BYTES, len(pending))):
            payloads, checksums, pending = _decode_frames(pending + chunk, path)
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(name, len(payloads)),
                    "file_pos": np.arange(count, count + len(payloads)),
                    "payload": payloads.cast(pa.binary()),
                    "checksum": checksums.astype(np.int64),
                }
            )
            count += len(payloads)
    if pending:
        raise CorruptFileError(f"{path} ends inside a frame")


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            yield from _read_file(path, path.removeprefix(f"{folder}/"))
