"""A plain decoder of Avro record bodies, one record at a time, to compare the library with."""

import json
import struct
from decimal import Decimal
from functools import lru_cache


class BodyError(ValueError):
    pass


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise BodyError("varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
    if acc >> 64:
        raise BodyError("varint")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    value, pos = _read_varint(buf, pos)
    if not -(1 << 31) <= value < 1 << 31:
        raise BodyError("int")
    return value, pos


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    n, pos = _read_varint(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise BodyError("length")
    return buf[pos : pos + n], pos + n


def _reader(t):
    """A function (buf, pos) -> (value, pos) for one Avro type."""
    kind = t["type"] if isinstance(t, dict) else t
    if isinstance(t, dict) and t.get("logicalType") == "decimal" and kind == "bytes":
        precision, scale = int(t.get("precision", 38)), int(t.get("scale", 0))
        limit = 10**precision

        def read_decimal(buf, pos):
            raw, pos = _read_bytes(buf, pos)
            unscaled = int.from_bytes(raw, "big", signed=True) if raw else 0
            if abs(unscaled) >= limit:
                raise BodyError("precision")
            return Decimal(unscaled).scaleb(-scale), pos

        return read_decimal
    if kind == "long":
        return _read_varint
    if kind == "int":
        return _read_int
    if kind == "string":

        def read_string(buf, pos):
            raw, pos = _read_bytes(buf, pos)
            try:
                return raw.decode("utf-8"), pos
            except UnicodeDecodeError as e:
                raise BodyError("utf8") from e

        return read_string
    if kind == "bytes":
        return _read_bytes
    if kind == "boolean":

        def read_boolean(buf, pos):
            if pos >= len(buf) or buf[pos] > 1:
                raise BodyError("boolean")
            return buf[pos] == 1, pos + 1

        return read_boolean
    if kind in ("double", "float"):
        width, fmt = (8, "<d") if kind == "double" else (4, "<f")

        def read_float(buf, pos):
            if pos + width > len(buf):
                raise BodyError(kind)
            return struct.unpack(fmt, buf[pos : pos + width])[0], pos + width

        return read_float
    if kind == "null":
        return lambda buf, pos: (None, pos)
    raise BodyError(f"type {kind}")


@lru_cache(maxsize=256)
def parse_schema(text: str) -> tuple[tuple[str, tuple], ...]:
    """Per field of a registry record schema: its name and one reader per union branch."""
    doc = json.loads(text)
    if doc.get("type") != "record":
        raise BodyError("not a record")
    out = []
    for f in doc["fields"]:
        t = f["type"]
        branches = tuple(t if isinstance(t, list) else [t])
        out.append((f["name"], tuple(_reader(b) for b in branches)))
    return tuple(out)


def decode_record(body: bytes, schema_text: str) -> dict[str, object]:
    """Decode a record body; raise :class:`BodyError` unless it uses exactly all bytes."""
    fields = parse_schema(schema_text)
    pos = 0
    out: dict[str, object] = {}
    for name, readers in fields:
        if len(readers) > 1:
            idx, pos = _read_varint(body, pos)
            if idx < 0 or idx >= len(readers):
                raise BodyError("union index")
            read = readers[idx]
        else:
            read = readers[0]
        out[name], pos = read(body, pos)
    if pos != len(body):
        raise BodyError("trailing bytes")
    return out
