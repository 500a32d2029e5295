"""Encode and decode Example messages in protobuf wire format.

Field 1 of an Example is a map whose repeated field 1 holds (1: name, 2: feature) entries. Each
feature holds one list, whose field number identifies its kind. A list stores its values in field 1.

Parsing is vectorized across a batch, one nesting level at a time. Floats are copied between
payloads and Arrow arrays as raw byte slices, which preserves their exact bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from seqloom.functions import wire
from seqloom.functions.portions import by_portions
from seqloom.schema import FeatureSchema

# The feature field number for each list kind, and the kind names used by the format.
LIST_FIELDS = {"string": 1, "float32": 2, "int64": 3}
BYTES, FLOATS, INTEGERS = LIST_FIELDS.values()
STORED_KINDS = ["none", "bytes", "float", "int64"]

# Wire type of an unpacked value, indexed by list field number.
UNPACKED = np.array([-1, wire.DELIMITED, wire.FIXED32, wire.VARINT])


def _last_index_per_group(
    group_ids: np.ndarray, num_groups: int, mask: np.ndarray | None = None
) -> np.ndarray:
    """Return the index of the last item in each group, or -1 for an empty group."""
    indices = np.arange(len(group_ids)) if mask is None else np.flatnonzero(mask)
    last_indices = np.full(num_groups, -1)
    np.maximum.at(last_indices, group_ids[indices], indices)
    return last_indices


class _FeatureEntries:
    """The parsed entries of a batch, each with a ``message``, ``name``, ``kind`` and ``length``.

    Within an entry, lists of the same kind are concatenated; a list of another kind replaces them.
    """

    def __init__(self, payloads: pa.Array) -> None:
        self._data, offsets = wire.unpack(payloads)
        fields, self.malformed = wire.read_fields(self._data, offsets[:-1], offsets[1:])
        self.malformed |= np.asarray(payloads.is_null())
        maps = fields.delimited(1)
        entries = self._inside(maps, maps.parent).delimited(1)
        self.message = maps.parent[entries.parent]

        entry_fields = self._inside(entries, self.message)
        names = entry_fields.delimited(1)
        features = entry_fields.delimited(2)
        name_indices = _last_index_per_group(names.parent, len(self.message))
        names = wire.extract_slices(self._data, names.start, names.end)
        self.name = names.take(pa.array(name_indices, mask=name_indices < 0)).fill_null(
            b""
        )

        lists = self._inside(features, self.message[features.parent])
        lists = lists.delimited(BYTES, FLOATS, INTEGERS)
        entry_ids = features.parent[lists.parent]
        segments = self._inside(lists, self.message[entry_ids])
        type_matches = (segments.wire == wire.DELIMITED) | (
            segments.wire == UNPACKED[lists.number[segments.parent]]
        )
        segments = segments.where(type_matches & (segments.number == 1))
        counts = self._count(
            segments,
            lists.number[segments.parent],
            self.message[entry_ids[segments.parent]],
        )

        last_list = _last_index_per_group(entry_ids, len(self.message))
        run_ids = np.cumsum(np.diff(4 * entry_ids + lists.number, prepend=0) != 0)
        in_last_run = (run_ids == run_ids[last_list[entry_ids]])[segments.parent]
        self._parts = segments._replace(parent=entry_ids[segments.parent]).where(
            in_last_run
        )
        self.kind = np.append(lists.number, 0)[last_list]
        self.length = np.bincount(
            self._parts.parent, counts[in_last_run], len(last_list)
        ).astype(np.int32)

    def values(self, entry_ids: np.ndarray, kind: int) -> pa.Array:
        """Concatenate the values of the given entries, which must be ascending and of one kind."""
        segments = self._parts.where(np.isin(self._parts.parent, entry_ids))
        raw_values = wire.extract_slices(self._data, segments.start, segments.end)
        data, offsets = wire.unpack(raw_values)
        if kind == BYTES:
            return raw_values.cast(pa.binary())
        if kind == FLOATS:
            return pa.array(data[: offsets[-1]].view("<f4"))
        starts = np.append(0, np.flatnonzero(data[: offsets[-1]] < 0x80) + 1)[:-1]
        return pa.array(wire.read_varints(data, starts)[0])

    def _inside(
        self, parent_fields: wire.Fields, message_ids: np.ndarray
    ) -> wire.Fields:
        fields, malformed = wire.read_fields(
            self._data, parent_fields.start, parent_fields.end
        )
        self.malformed[message_ids[malformed]] = True
        return fields

    def _count(
        self, segments: wire.Fields, kinds: np.ndarray, message_ids: np.ndarray
    ) -> np.ndarray:
        """Count the values in each segment. A truncated number marks its message as malformed."""
        sizes = segments.end - segments.start
        int_indices = np.flatnonzero(kinds == INTEGERS)
        counts = np.where(kinds == FLOATS, sizes // 4, 1)
        malformed = (kinds == FLOATS) & (sizes % 4 != 0)
        varints = wire.extract_slices(
            self._data, segments.start[int_indices], segments.end[int_indices]
        )
        varint_bytes, offsets = wire.unpack(varints)
        varint_ends = np.flatnonzero(varint_bytes[: offsets[-1]] < 0x80)
        counts[int_indices] = np.diff(np.searchsorted(varint_ends, offsets))
        segment_ids = np.repeat(np.arange(len(int_indices)), counts[int_indices])
        widths = np.minimum(
            np.diff(varint_ends, prepend=-1), varint_ends - offsets[segment_ids] + 1
        )
        malformed[int_indices] = (sizes[int_indices] > 0) & (
            self._data[segments.end[int_indices] - 1] >= 0x80
        )
        malformed[int_indices[segment_ids[widths > wire.MAX_VARINT_BYTES]]] = True
        self.malformed[message_ids[malformed]] = True
        return counts


def _decode_batch(
    payloads: pa.Array, features: list[tuple[str, int, bool]]
) -> pa.Array:
    entries = _FeatureEntries(payloads)
    kinds = np.append(entries.kind, 0)
    lengths = np.append(entries.length, 0)
    entries_by_name, valid = {}, ~entries.malformed
    for name, kind, sequential in features:
        name_matches = np.asarray(pc.equal(entries.name, name.encode()))
        entries_by_name[name] = entry_ids = _last_index_per_group(
            entries.message, len(payloads), name_matches
        )
        valid &= np.isin(kinds[entry_ids], (0, kind)) & (
            sequential | (lengths[entry_ids] == 1)
        )
    columns = [
        pa.array(["mismatch", "ok", "malformed"]).take(valid + 2 * entries.malformed)
    ]
    for name, kind, sequential in features:
        offsets = np.append(0, np.cumsum(lengths[entries_by_name[name]] * valid))
        values = entries.values(entries_by_name[name][valid], kind)
        lists = pa.ListArray.from_arrays(offsets, values, mask=pa.array(~valid))
        columns.append(
            lists if sequential else values.take(pa.array(offsets[:-1], mask=~valid))
        )
    return pa.StructArray.from_arrays(columns, ["status", *entries_by_name])


def decode_example(payload: Column | str, schema: FeatureSchema) -> Column:
    """Decode a payload into a struct of ``status`` and the declared features (null unless 'ok').

    The status is 'malformed' if the bytes are not a valid message, and 'mismatch' if a feature has
    the wrong kind or a scalar does not have exactly one value. Missing lists decode as empty,
    undeclared features are ignored, and duplicate names resolve to the last entry.
    """
    features = [(f.name, LIST_FIELDS[f.kind], f.sequential) for f in schema]

    @by_portions
    def decode(payloads: pa.Array) -> pa.Array:
        return _decode_batch(payloads, features)

    def build_struct_type(string_type: str) -> str:
        fields = [
            f"`{f.name}`: {f.sql_type.replace('string', string_type)}" for f in schema
        ]
        return f"struct<status: string, {', '.join(fields)}>"

    # Transfer strings as binary: Arrow requires valid UTF-8, which a bytes list does not guarantee.
    return arrow_udf(decode, build_struct_type("binary"))(payload).cast(
        build_struct_type("string")
    )


def stored_features(payload: Column | str) -> Column:
    """List the ``feature``, ``kind`` and ``length`` of each entry in a payload; null if malformed.

    The kind is one of ``STORED_KINDS``. Duplicate names resolve to the last entry.
    """

    @by_portions
    def describe(payloads: pa.Array) -> pa.Array:
        entries = _FeatureEntries(payloads)
        keys = (
            entries.message << 32 | entries.name.dictionary_encode().indices.to_numpy()
        )
        last_indices = len(keys) - 1 - np.unique(keys[::-1], return_index=True)[1]
        columns = [
            entries.name,
            pa.array(STORED_KINDS).take(entries.kind),
            entries.length,
        ]
        metadata = pa.StructArray.from_arrays(
            columns, ["feature", "kind", "length"]
        ).take(last_indices)
        offsets = np.searchsorted(
            entries.message[last_indices], np.arange(len(payloads) + 1)
        )
        return pa.ListArray.from_arrays(
            offsets, metadata, mask=pa.array(entries.malformed)
        )

    type_template = "array<struct<feature: {}, kind: string, length: int>>"
    return arrow_udf(describe, type_template.format("binary"))(payload).cast(
        type_template.format("string")
    )


def _write_lists(kind: int, lists: pa.ListArray) -> pa.Array:
    """Serialize each row as a list message. Numbers are packed; null lists are written as empty."""
    values = lists.flatten()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    if values.null_count:
        raise ValueError("a serialized example cannot hold a null")
    row_offsets = np.append(0, np.cumsum(lengths))
    if kind == BYTES:
        data, offsets = wire.unpack(wire.write_field(1, values.cast(pa.large_binary())))
        return wire.pack(data, offsets[row_offsets])
    if kind == INTEGERS:
        data, offsets = wire.unpack(wire.write_varints(values.to_numpy()))
        packed = wire.pack(data, offsets[row_offsets])
    else:
        packed = wire.pack(values.to_numpy().astype("<f4", copy=False), 4 * row_offsets)
    return pc.if_else(lengths > 0, wire.write_field(1, packed), packed)


def _encode_batch(
    columns: tuple[pa.Array, ...], features: list[tuple[str, int]]
) -> pa.Array:
    entries = []
    for (name, kind), column in zip(features, columns, strict=True):
        key = wire.write_field(1, pa.array([name], pa.large_binary()))[0].as_py()
        feature = wire.write_field(
            2, wire.write_field(kind, _write_lists(kind, column))
        )
        entries.append(wire.write_field(1, wire.joined(key, feature)))
    return wire.write_field(1, wire.joined(*entries)).cast(pa.binary())


def encode_example(schema: FeatureSchema) -> Column:
    """Serialize each row's declared features as an Example message."""
    features = [(feature.name, LIST_FIELDS[feature.kind]) for feature in schema]

    @by_portions
    def encode(*columns: pa.Array) -> pa.Array:
        return _encode_batch(columns, features)

    lists = [
        feature.as_list().cast(f"array<{feature.element_type}>") for feature in schema
    ]
    return arrow_udf(encode, "binary")(*lists)
