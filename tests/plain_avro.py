"""Byte-by-byte reference Avro reader and writer, implemented from the specification to verify the batch codec."""

from __future__ import annotations

import io
import struct


def write_frame(schema_id: int, schema, row: dict) -> bytes | None:
    """Encode a row in the Confluent wire format, or return None if a required field is null."""
    frame = b"\0" + struct.pack(">I", schema_id)
    for name, field_type, null_branch in schema:
        value = row.get(name)
        if null_branch is not None:
            frame += _write_long(null_branch if value is None else 1 - null_branch)
        elif value is None:
            return None
        if value is not None and field_type == "string":
            frame += _write_long(len(value.encode())) + value.encode()
        elif value is not None:
            frame += (
                struct.pack("<d", value)
                if field_type == "double"
                else _write_long(value)
            )
    return frame


def read_frame(frame: bytes | None, schemas) -> tuple[str, int | None, dict]:
    """Decode a frame into its status, schema ID and fields, leaving strings as bytes."""
    if frame is None:
        return "tombstone", None, {}
    if len(frame) < 5 or frame[0]:
        return "bad_header", None, {}
    (schema_id,) = struct.unpack(">I", frame[1:5])
    if schema_id not in schemas:
        return "unknown_schema", schema_id, {}
    body = io.BytesIO(frame[5:])
    try:
        return (
            "ok",
            schema_id,
            {field.name: _read_field(body, field) for field in schemas[schema_id]},
        )
    except ValueError:
        return "bad_body", schema_id, {}


def _write_long(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, zigzag])


def _read_bytes(body: io.BytesIO, count: int) -> bytes:
    if not 0 <= count <= len(body.getvalue()) - body.tell():
        raise ValueError("cut off")
    return body.read(count)


def _read_long(body: io.BytesIO, bits: int = 64) -> int:
    zigzag = 0
    for byte_index in range(10):
        (byte,) = _read_bytes(body, 1)
        zigzag += byte % 128 * 128**byte_index
        if byte < 128:
            break
    if byte >= 128 or zigzag >= 2**bits:
        raise ValueError("out of range")
    return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2


def _read_field(body: io.BytesIO, field):
    if field.null_branch is not None:
        branch = _read_long(body)
        if branch not in (0, 1):
            raise ValueError("no such branch")
        if branch == field.null_branch:
            return None
    if field.type == "string":
        return _read_bytes(body, _read_long(body))
    if field.type == "double":
        return struct.unpack("<d", _read_bytes(body, 8))[0]
    return _read_long(body, 32 if field.type == "int" else 64)
