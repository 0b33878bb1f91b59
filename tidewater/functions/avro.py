"""Framed Avro messages: a zero byte, a 4-byte big-endian schema id, an Avro body.

Encoding is written entirely with built-in expressions: a long is zig-zag
encoded with shifts, cut into 7-bit groups, and assembled through ``hex`` /
``unhex``; a string is its UTF-8 byte length followed by its bytes; a
nullable field is the union branch byte (0 for null, 2 for the value) then the
value.  Bodies are decoded by :mod:`tidewater.functions.avro_bodies`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# a frame starts with one zero byte and a 4-byte schema id
HEADER_BYTES = 5


# ---- encoding: column expressions -------------------------------------------------


def _hex_byte(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def varint_long(v: Column) -> Column:
    """Zig-zag variable-length encoding of a bigint column, as binary."""
    zz = F.shiftleft(v.cast("long"), 1).bitwiseXOR(F.shiftright(v.cast("long"), 63))
    parts = []
    for i in range(10):
        chunk = F.shiftrightunsigned(zz, 7 * i).bitwiseAND(F.lit(0x7F))
        # the tenth group holds the top bit and never continues (shifts past 63 wrap)
        more = F.lit(False) if i == 9 else F.shiftrightunsigned(zz, 7 * (i + 1)) != 0
        byte = F.when(more, chunk.bitwiseOR(F.lit(0x80))).otherwise(chunk)
        present = F.lit(True) if i == 0 else (F.shiftrightunsigned(zz, 7 * i) != 0)
        parts.append(F.when(present, _hex_byte(byte)).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def avro_value(v: Column, data_type: T.DataType) -> Column:
    """Avro binary of a non-null value: long/int zig-zag varint, string length + UTF-8."""
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return varint_long(v)
    if isinstance(data_type, T.StringType):
        utf8 = F.encode(v, "UTF-8")
        return F.concat(varint_long(F.octet_length(utf8)), utf8)
    raise TypeError(f"no Avro encoding for {data_type}")


def nullable_field(v: Column, data_type: T.DataType) -> Column:
    """A ``["null", type]`` union: 0x00 for null, else 0x02 and the value."""
    return F.when(v.isNull(), F.unhex(F.lit("00"))).otherwise(F.concat(F.unhex(F.lit("02")), avro_value(v, data_type)))


def record_body(fields: list[tuple[Column, T.DataType]]) -> Column:
    """Body of a record whose fields are nullable unions, in schema order."""
    return F.concat(*[nullable_field(c, t) for c, t in fields])


def frame(schema_id: int | Column, body: Column) -> Column:
    """Prefix a body with the zero byte and the 4-byte big-endian schema id."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    header = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("long")), 8, "0")))
    return F.concat(header, body)


# ---- frame header: column expressions ---------------------------------------------


def frame_length(msg: Column) -> Column:
    return F.octet_length(msg)


def frame_magic_ok(msg: Column) -> Column:
    return F.substring(msg, 1, 1) == F.unhex(F.lit("00"))


def frame_schema_id(msg: Column) -> Column:
    """Schema id of a frame (null when shorter than the header)."""
    return F.when(F.octet_length(msg) >= HEADER_BYTES, F.conv(F.hex(F.substring(msg, 2, 4)), 16, 10).cast("long"))


def frame_body(msg: Column) -> Column:
    return F.substring(msg, 6, 2_147_483_647)
