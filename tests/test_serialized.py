"""Tests for example serialization and record files, using protobuf and hand-built frames as references."""

import math
import random
import struct
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from seqloom.errors import SchemaError
from seqloom.functions import wire
from seqloom.functions.example_codec import decode_example, encode_example
from seqloom.plans.serialized import (
    decode_records,
    record_feature_census,
    record_file_export,
)
from seqloom.schema import WEATHER_FEATURES, Feature, FeatureSchema
from seqloom.session import create_small_dataframe
from seqloom.sources import record_files
from seqloom.sources.record_files import read_payloads, write_payloads
from seqloom.sources.runs import read_record_examples
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.sessions import fail_first_attempt
from tests.tables import make_record, read_rows, write_tables
from tests.wire import Example, frame, parse_weather, plain_masked_crc32c, serialize

COORDINATE_ENTRIES = [("latitude", "floats", [59.5]), ("longitude", "floats", [-18.25])]
ALL_KINDS_SCHEMA = FeatureSchema(
    (
        Feature("name", "string"),
        Feature("count", "int64"),
        Feature("flags", "string", sequential=True),
        Feature("days", "int64", sequential=True),
        Feature("degrees", sequential=True),
    )
)


def decode_to_df(spark, payloads, schema=WEATHER_FEATURES):
    df = create_small_dataframe(
        spark, enumerate(payloads), "number int, payload binary"
    )
    return df.withColumn("e", decode_example("payload", schema)).select("number", "e.*")


def assert_decoding_matches_protobuf(spark, payloads):
    actual = decode_to_df(spark, payloads).toArrow()
    expected = [
        {"number": n, **parse_weather(payload)} for n, payload in enumerate(payloads)
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))
    return [row["status"] for row in expected]


def encode_nested_fields(*field_numbers, body):
    for field_number in reversed(field_numbers):
        body = bytes([field_number << 3 | 2, len(body)]) + body
    return body


def write_file(folder, name, content):
    file = Path(folder.path, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)


def test_decoder_classifies_valid_mismatched_and_malformed_payloads(spark):
    valid_payload = serialize(
        *COORDINATE_ENTRIES, ("temperature", "floats", [1.5, math.nan, -1])
    )
    unpacked_floats = b"".join(
        b"\x0d" + struct.pack("<f", value) for value in (0, 2, 3)
    )
    unpacked_feature = encode_nested_fields(
        1,
        1,
        body=encode_nested_fields(1, body=b"duration")
        + encode_nested_fields(2, 2, body=unpacked_floats),
    )
    # The corrupt payloads are synthetic test data.
    statuses = {
        valid_payload: "ok",
        valid_payload + unpacked_feature: "ok",
        valid_payload + b"\x10\x05\x1b\x08\x01\x1c": "ok",
        serialize(
            ("latitude", "integers", [1]),
            *COORDINATE_ENTRIES,
            ("other", "bytes", [b"\xff"]),
        ): "ok",
        b"": "mismatch",
        serialize(COORDINATE_ENTRIES[0]): "mismatch",
        serialize(*COORDINATE_ENTRIES, ("latitude", "floats", [1, 2])): "mismatch",
        serialize(*COORDINATE_ENTRIES, ("duration", "integers", [])): "mismatch",
        None: "malformed",
        valid_payload[:-1]: "malformed",
        valid_payload + b"\x00\x00": "malformed",
        valid_payload + b"\x1b": "malformed",
    }
    assert assert_decoding_matches_protobuf(spark, list(statuses)) == list(
        statuses.values()
    )


def test_decoding_corrupt_payloads_matches_protobuf(spark):
    entries = [
        ("duration", "floats", [0, 1]),
        ("n", "integers", [-1, 300]),
        ("s", "bytes", [b"ab"]),
    ]
    valid_payload = serialize(*entries, *COORDINATE_ENTRIES)
    rng = random.Random(3)
    # Synthetic fuzz inputs: every possible truncation, plus random single-byte corruption.
    payloads = [valid_payload[:end] for end in range(len(valid_payload))]
    for offset in rng.choices(range(len(valid_payload)), k=4000):
        payloads.append(
            valid_payload[:offset] + rng.randbytes(1) + valid_payload[offset + 1 :]
        )
    assert set(assert_decoding_matches_protobuf(spark, payloads)) == {
        "ok",
        "mismatch",
        "malformed",
    }


def test_all_feature_types_round_trip(spark):
    rows = [
        ("Åre", -(2**63), ["", "-1"], [2**63 - 1, 0, -1], [-0.0, math.inf] * 100),
        ("", 0, [], [], []),
    ]
    encoded_df = create_small_dataframe(spark, rows, ALL_KINDS_SCHEMA.ddl).select(
        encode_example(ALL_KINDS_SCHEMA)
    )
    payloads = [payload for (payload,) in encoded_df.collect()]
    expected = [(index, "ok", *row) for index, row in enumerate(rows)]
    assert (
        collect_sorted_tuples(decode_to_df(spark, payloads, ALL_KINDS_SCHEMA))
        == expected
    )
    assert payloads[0] == serialize(
        ("name", "bytes", ["Åre".encode()]),
        ("count", "integers", [-(2**63)]),
        ("flags", "bytes", [b"", b"-1"]),
        ("days", "integers", rows[0][3]),
        ("degrees", "floats", rows[0][4]),
    )


def test_encoding_null_element_raises(spark):
    df = create_small_dataframe(spark, [(1.0, 2.0, [None], [])], WEATHER_FEATURES.ddl)
    with pytest.raises(PySparkException, match="cannot hold a null"):
        df.select(encode_example(WEATHER_FEATURES)).collect()


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_stored_payloads_are_decoded_or_quarantined(spark, folder, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        row | parse_weather(row["payload"])
        for row in read_rows(data_dir, "encoded_records")
    ]
    actual = decode_records(spark, data_dir, folder.path).toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))
    quarantined_df = spark.read.parquet(f"{folder}/outcome=quarantine")
    columns = "payload_id", "status", "payload"
    invalid_rows = [
        tuple(map(row.get, columns)) for row in expected if row["status"] != "ok"
    ]
    assert collect_sorted_tuples(quarantined_df, *columns) == sorted(invalid_rows)


def test_feature_census_counts_match_protobuf(spark, data_dir, tmp_path):
    untyped_payload = encode_nested_fields(
        1, 1, body=encode_nested_fields(1, body=b"bare")
    )
    duplicate_key_payload = serialize(
        ("n", "floats", [1]), ("n", "integers", [-1, 300]), ("", "bytes", [])
    )
    payloads = [row["payload"] for row in read_rows(data_dir, "encoded_records")]
    payloads += [
        untyped_payload,
        duplicate_key_payload,
        duplicate_key_payload,
        b"",
        None,
    ]
    messages = [
        {
            e.name.decode(): e.feature
            for e in Example.FromString(payload).features.entries
        }
        for payload in payloads
        if parse_weather(payload)["status"] != "malformed"
    ]
    kinds = {"bytes": "bytes", "floats": "float", "integers": "int64", None: "none"}
    lengths = defaultdict(list)
    for name, feature in (entry for message in messages for entry in message.items()):
        kind = feature.WhichOneof("kind")
        lengths[name, kinds[kind]].append(
            len(getattr(feature, kind).value) if kind else 0
        )
    rows = [
        {"payload_id": payload_id, "payload": payload}
        for payload_id, payload in enumerate(payloads)
    ]
    feature_stats_df = record_feature_census(
        spark, write_tables(tmp_path, encoded_records=rows)
    )
    assert collect_sorted_tuples(feature_stats_df) == sorted(
        (
            name,
            kind,
            len(sizes),
            sizes.count(1),
            min(sizes),
            max(sizes),
            sum(name not in m for m in messages),
        )
        for (name, kind), sizes in lengths.items()
    )


def test_write_payloads_rejects_path_traversal_in_file_name(spark, folder):
    ddl = "file_name string, file_pos int, payload binary"
    df = create_small_dataframe(spark, [("../part-0", 0, b"")], ddl)
    with pytest.raises(PySparkException, match="cannot name a record file"):
        write_payloads(df, folder)


def test_record_file_contains_concatenated_frames(spark, folder):
    payloads = [b"", b"a", bytes(range(256)) * 3, b"a"]
    df = create_small_dataframe(
        spark, [(payload,) for payload in payloads], "payload binary"
    )
    write_payloads(df.coalesce(1), folder)
    (file,) = Path(folder.path).iterdir()
    assert (file.name, file.read_bytes()) == (
        "part-000000",
        b"".join(map(frame, payloads)),
    )


def test_frames_can_span_read_buffers(spark, folder, monkeypatch):
    monkeypatch.setattr(record_files, "READ_BYTES", 10)
    payloads = [b"x" * length for length in (0, 5, 300, 1, 0)]
    write_file(folder, "day 1/part-0", b"".join(map(frame, payloads)))
    write_file(folder, "day 2/part-0", frame(b"y"))
    assert collect_sorted_tuples(
        read_payloads(folder), "file_name", "file_pos", "payload"
    ) == [
        *(
            ("day 1/part-0", file_pos, payload)
            for file_pos, payload in enumerate(payloads)
        ),
        ("day 2/part-0", 0, b"y"),
    ]


def test_large_batch_is_written_and_read_in_chunks(spark, folder, monkeypatch):
    original_pack = wire.pack

    def pack_with_size_limit(data, offsets):
        if data.nbytes > 2 * 2**20:
            raise MemoryError(f"{data.nbytes} bytes at once")
        return original_pack(data, offsets)

    monkeypatch.setattr(wire, "pack", pack_with_size_limit)
    schema = FeatureSchema(
        (Feature("id", "int64"), Feature("degrees", sequential=True))
    )
    degrees_expr = "array_repeat(float(id), if(id < 300, 5000, int(id % 3))) AS degrees"
    df = spark.range(3000, numPartitions=1).selectExpr("id", degrees_expr)
    write_payloads(df.withColumn("payload", encode_example(schema)), folder)
    stored_df = read_record_examples(folder, schema).select("id", "degrees", "file_pos")
    assert_same_rows(stored_df, df.withColumn("file_pos", df.id))


def test_example_larger_than_chunk_size_round_trips(spark, folder):
    schema = FeatureSchema(
        (Feature("id", "int64"), Feature("degrees", sequential=True))
    )
    degrees_expr = "array_repeat(float(id), if(id = 1, 400000, 0)) AS degrees"
    df = spark.range(4, numPartitions=1).selectExpr("id", degrees_expr)
    write_payloads(df.withColumn("payload", encode_example(schema)), folder)
    assert_same_rows(read_record_examples(folder, schema).select("id", "degrees"), df)


@pytest.mark.parametrize("at", [0, 7, 9, 13, -1], ids=lambda offset: f"byte {offset}")
def test_read_raises_on_corrupt_frame(spark, folder, at):
    # Flip one bit to simulate corruption.
    corrupt_frame = bytearray(frame(b"payload"))
    corrupt_frame[at] ^= 1
    write_file(folder, "part-0", frame(b"first") + corrupt_frame)
    with pytest.raises(PySparkException, match="fails a checksum"):
        read_payloads(folder).collect()


def test_read_raises_on_truncated_file(spark, folder):
    write_file(folder, "part-0", frame(b"payload")[:-2])
    with pytest.raises(PySparkException, match="ends inside a frame"):
        read_payloads(folder).collect()


def test_read_raises_on_schema_mismatch_in_valid_frame(spark, folder):
    write_file(folder, "part-0", frame(serialize(*COORDINATE_ENTRIES)) + frame(b""))
    with pytest.raises(PySparkException, match="record 1 of part-0: mismatch"):
        read_record_examples(folder, WEATHER_FEATURES).collect()


def test_task_retry_does_not_duplicate_records(spark, folder, many_tasks):
    df = spark.range(500, numPartitions=3).selectExpr("binary(string(id)) AS payload")
    write_payloads(fail_first_attempt(df), folder)
    assert collect_sorted_tuples(
        read_payloads(folder), "payload"
    ) == collect_sorted_tuples(df)


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_export_round_trips_latest_run(spark, folder, request, tables):
    data_dir = request.getfixturevalue(tables)
    latest_records = run_sql(
        "FROM records WHERE run = (SELECT max(run) FROM records)", data_dir
    )
    exported = collect_dicts(record_file_export(spark, data_dir, folder.path))

    def comparison_key(row):
        return repr([row[name] for name in ["mode", *WEATHER_FEATURES.names]])

    assert sorted(map(comparison_key, exported)) == sorted(
        map(comparison_key, latest_records.to_pylist())
    )
    for row in exported:
        assert comparison_key(row | parse_weather(row["payload"])) == comparison_key(
            row
        )
        assert row["checksum"] == plain_masked_crc32c(row["payload"])
    files = Path(folder.path).glob(f"{latest_records['run'][0]}/*/examples/part-*")
    assert sum(f.stat().st_size for f in files) == sum(
        len(r["payload"]) + 16 for r in exported
    )


def test_export_rejects_path_traversal_in_run_name(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path, records=[make_record(0, [1.0], run="../elsewhere")]
    )
    with pytest.raises(SchemaError, match="cannot name a folder"):
        record_file_export(spark, data_dir, folder.path)
