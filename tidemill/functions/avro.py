"""Avro in the schema registry wire format: a zero magic byte, a 4-byte big-endian schema ID, and one binary record.

Records are flat, with int, long, double and string fields that may be nullable. Spark's own
`from_avro` needs an extra package and one schema per column, while a topic mixes schema versions.
These Arrow UDFs are vectorized: they process one field at a time across a batch, with no per-row Python code.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK, TOMBSTONE, BAD_HEADER, UNKNOWN_SCHEMA, BAD_BODY = STATUSES = (
    "ok",
    "tombstone",
    "bad_header",
    "unknown_schema",
    "bad_body",
)
HEADER_BYTES = 5
_MAX_VARINT_BYTES = 10
# Strings are transferred as binary because they may not be valid UTF-8, which Arrow strings require.
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.binary(),
}


class AvroField(NamedTuple):
    """A record field with its Spark type. `null_branch` is the index of null in its union, if any."""

    name: str
    type: str
    null_branch: int | None = None


RecordSchema = Sequence[AvroField]


def decode_frames(
    frames: Column,
    schemas: Mapping[int, RecordSchema],
    output_fields: Sequence[tuple[str, str]],
) -> Column:
    """Decode frames into a struct of `status`, `schema_id` and `v0`, `v1`, ...

    There is one value per `(name, type)` pair in `output_fields`. A value is null unless the status
    is ok and the frame's schema has a field of that name and type.
    """
    ddl = ", ".join(
        [
            "status string, schema_id bigint",
            *(f"v{i} {data_type}" for i, (_, data_type) in enumerate(output_fields)),
        ]
    )

    def decode(batch: pa.Array) -> pa.Array:
        return decode_batch(batch, schemas, output_fields)

    decode_udf = F.arrow_udf(decode, ddl.replace(" string", " binary"))
    return decode_udf(frames).cast(f"struct<{ddl}>")


def encode_frames(
    schema_id: Column, values: Mapping[str, Column], schemas: Mapping[int, RecordSchema]
) -> Column:
    """Encode each row as a frame using its `schema_id`, looking up fields in `values` by name.

    The result is null if the ID is not in `schemas`, a required field is null, or a value does not fit its field.
    """
    names = list(values)

    # Passing separate columns to Python is several times faster than passing a single struct.
    def encode(ids: pa.Array, *columns: pa.Array) -> pa.Array:
        return encode_batch(ids, dict(zip(names, columns, strict=True)), schemas)

    return F.arrow_udf(encode, "binary")(schema_id, *values.values())


class _FrameCursors:
    """Vectorized reader with one offset per frame. `ok` becomes false for truncated or malformed frames."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        self.data = data
        self.at = start.copy()
        self.end = end
        self.ok = np.ones(len(start), bool)

    def field(self, field: AvroField) -> pa.Array:
        present = self.ok.copy()
        if field.null_branch is not None:
            branch = self.varint(present)
            self.ok &= (branch == 0) | (branch == 1)
            present &= branch != field.null_branch
        if field.type == "string":
            return pc.if_else(present, self.text(present), None)
        values = (
            self.fixed("<f8", present)
            if field.type == "double"
            else self.varint(present)
        )
        if field.type == "int":
            self.ok &= values == values.astype(np.int32)
            values = values.astype(np.int32)
        return pa.array(values, mask=~present)

    def fixed(self, dtype: str, present: np.ndarray) -> np.ndarray:
        size = np.dtype(dtype).itemsize
        values = (
            self.data.take(self.at[:, None] + np.arange(size), mode="clip")
            .view(dtype)
            .ravel()
        )
        self.at += size * present
        self.ok &= self.at <= self.end
        return values

    def varint(self, present: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(self.at), np.uint64)
        active_rows = np.flatnonzero(present)
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = self.data.take(self.at[active_rows], mode="clip")
            zigzag[active_rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            self.at[active_rows] += 1
            active_rows = active_rows[
                byte > (0x7F if byte_index < _MAX_VARINT_BYTES - 1 else 1)
            ]
            if not len(active_rows):
                break
        self.ok[active_rows] = False
        self.ok &= self.at <= self.end
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def text(self, present: np.ndarray) -> pa.Array:
        length = self.varint(present)
        self.ok &= (length >= 0) & (length <= self.end - self.at)
        length[~self.ok] = 0
        shift = np.repeat(self.at - (np.cumsum(length) - length), length)
        self.at += length
        return _to_binary_array(self.data[shift + np.arange(len(shift))], length)


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a contiguous byte buffer into an Arrow binary array with the given value lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def decode_batch(
    frames: pa.Array,
    schemas: Mapping[int, RecordSchema],
    output_fields: Sequence[tuple[str, str]],
) -> pa.Array:
    """Decode one Arrow batch of frames. See `decode_frames` for the output schema."""
    filled = frames.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    data = np.append(np.frombuffer(data_buffer or b"", np.uint8), np.uint8(0))

    header = _FrameCursors(data, offsets[:-1], offsets[1:])
    magic = header.fixed("u1", header.ok)
    ids = header.fixed(">u4", header.ok).astype(np.int64)
    has_valid_header = header.ok & (magic == 0)
    status = np.where(
        has_valid_header, STATUSES.index(UNKNOWN_SCHEMA), STATUSES.index(BAD_HEADER)
    )
    status[frames.is_null().to_numpy(zero_copy_only=False)] = STATUSES.index(TOMBSTONE)

    # Decode frames grouped by schema. `take_indices` then restores the input row order,
    # mapping rows without a decoded record to the null at index 0 of each column.
    column_chunks = [
        [pa.nulls(1, _ARROW_TYPES[data_type])] for _, data_type in output_fields
    ]
    take_indices = np.zeros(len(frames), np.int64)
    next_index = 1
    for schema_id in schemas.keys() & np.unique(ids[has_valid_header]).tolist():
        row_indices = np.flatnonzero(has_valid_header & (ids == schema_id))
        body = _FrameCursors(data, header.at[row_indices], header.end[row_indices])
        values = {
            (field.name, field.type): body.field(field) for field in schemas[schema_id]
        }
        for chunks, (name, data_type) in zip(column_chunks, output_fields, strict=True):
            chunks.append(
                values.get(
                    (name, data_type),
                    pa.nulls(len(row_indices), _ARROW_TYPES[data_type]),
                )
            )
        status[row_indices] = np.where(
            body.ok, STATUSES.index(OK), STATUSES.index(BAD_BODY)
        )
        take_indices[row_indices] = (next_index + np.arange(len(row_indices))) * body.ok
        next_index += len(row_indices)

    return pa.StructArray.from_arrays(
        [
            pa.array(STATUSES, pa.binary()).take(status),
            pa.array(ids, mask=~has_valid_header),
            *(pa.concat_arrays(chunks).take(take_indices) for chunks in column_chunks),
        ],
        ["status", "schema_id", *(f"v{i}" for i in range(len(output_fields)))],
    )


def _encode_varints(values: np.ndarray) -> pa.Array:
    signed = values.astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bits = int(zigzag.max(initial=1)).bit_length()
    shifted = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    return _to_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_field(values: pa.Array, field: AvroField) -> pa.Array:
    """Encode one field for every record, returning null where the value cannot be encoded."""
    is_integer = pa.types.is_integer(values.type)
    is_string = values.type in (pa.string(), pa.large_string())
    if field.type == "string" and is_string:
        text = values.cast(pa.binary()).fill_null(b"")
        encoded = pc.binary_join_element_wise(
            _encode_varints(pc.binary_length(text).to_numpy()), text, b""
        )
    elif field.type == "double" and (is_integer or pa.types.is_floating(values.type)):
        encoded = _to_binary_array(
            values.fill_null(0).to_numpy().astype("<f8").view(np.uint8),
            np.full(len(values), 8),
        )
    elif field.type in ("int", "bigint") and is_integer:
        numbers = values.fill_null(0).to_numpy()
        in_range = (numbers == numbers.astype(np.int32)) | (field.type == "bigint")
        encoded = pc.if_else(in_range, _encode_varints(numbers), None)
    else:
        encoded = pa.nulls(len(values), pa.binary())

    if field.null_branch is None:
        return pc.if_else(values.is_valid(), encoded, None)
    null_tag = bytes([2 * field.null_branch])
    value_tag = bytes([2 - 2 * field.null_branch])
    return pc.if_else(
        values.is_valid(),
        pc.binary_join_element_wise(value_tag, encoded, b""),
        null_tag,
    )


def encode_batch(
    schema_ids: pa.Array,
    columns: Mapping[str, pa.Array],
    schemas: Mapping[int, RecordSchema],
) -> pa.Array:
    """Encode one Arrow batch as frames. See `encode_frames` for null handling."""
    ids = schema_ids.fill_null(-1).to_numpy()
    chunks = [pa.nulls(1, pa.binary())]
    take_indices = np.zeros(len(ids), np.int64)
    next_index = 1
    for schema_id in schemas.keys() & np.unique(ids).tolist():
        row_indices = np.flatnonzero(ids == schema_id)
        header = pa.repeat(schema_id.to_bytes(HEADER_BYTES, "big"), len(row_indices))
        fields = [
            _encode_field(
                columns.get(field.name, pa.nulls(len(ids))).take(row_indices), field
            )
            for field in schemas[schema_id]
        ]
        chunks.append(pc.binary_join_element_wise(header, *fields, b""))
        take_indices[row_indices] = next_index + np.arange(len(row_indices))
        next_index += len(row_indices)
    return pa.concat_arrays(chunks).take(take_indices)
