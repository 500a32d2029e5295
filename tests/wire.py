"""Independent reference implementations of the wire formats, using protobuf and bitwise CRC32C."""

from __future__ import annotations

import struct

from google.protobuf import descriptor_pb2, message_factory, text_format
from google.protobuf.message import DecodeError

from seqloom.schema import WEATHER_FEATURES

_PROTO_DESCRIPTOR = """
name: "example.proto" syntax: "proto3"
message_type { name: "Bytes" field { name: "value" number: 1 label: 3 type: TYPE_BYTES } }
message_type { name: "Floats" field { name: "value" number: 1 label: 3 type: TYPE_FLOAT } }
message_type { name: "Integers" field { name: "value" number: 1 label: 3 type: TYPE_INT64 } }
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes" number: 1 label: 1 type_name: ".Bytes" oneof_index: 0 }
  field { name: "floats" number: 2 label: 1 type_name: ".Floats" oneof_index: 0 }
  field { name: "integers" number: 3 label: 1 type_name: ".Integers" oneof_index: 0 }
}
message_type {
  name: "Entry"
  field { name: "name" number: 1 label: 1 type: TYPE_BYTES }
  field { name: "feature" number: 2 label: 1 type_name: ".Feature" }
}
message_type { name: "Features" field { name: "entries" number: 1 label: 3 type_name: ".Entry" } }
message_type {
  name: "Example" field { name: "features" number: 1 label: 1 type_name: ".Features" }
}
"""

Example = message_factory.GetMessages(
    [text_format.Parse(_PROTO_DESCRIPTOR, descriptor_pb2.FileDescriptorProto())]
)["Example"]


def serialize(*entries: tuple[str, str, list]) -> bytes:
    """Serialize (name, 'bytes' or 'floats' or 'integers', values) entries as an Example."""
    feature_entries = [
        {"name": name.encode(), "feature": {kind: {"value": values}}}
        for name, kind, values in entries
    ]
    return Example(features={"entries": feature_entries}).SerializeToString()


def parse_weather(payload: bytes | None) -> dict:
    """Parse a serialized Example and return the parse status and the four weather features."""
    null_features = dict.fromkeys(WEATHER_FEATURES.names)
    try:
        entries = Example.FromString(payload).features.entries
    except (DecodeError, TypeError):
        return {"status": "malformed", **null_features}
    features_by_name = {entry.name: entry.feature for entry in entries}
    parsed = {"status": "ok"}
    for feature in WEATHER_FEATURES:
        feature_proto = features_by_name.get(feature.name.encode())
        kind = feature_proto and feature_proto.WhichOneof("kind")
        values = list(feature_proto.floats.value) if feature_proto else []
        if kind not in (None, "floats") or not (feature.sequential or len(values) == 1):
            return {"status": "mismatch", **null_features}
        parsed[feature.name] = values if feature.sequential else values[0]
    return parsed


def plain_masked_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32


def frame(payload: bytes) -> bytes:
    parts = struct.pack("<Q", len(payload)), payload
    return b"".join(
        part + struct.pack("<I", plain_masked_crc32c(part)) for part in parts
    )
