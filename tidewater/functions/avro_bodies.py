"""Decode Avro record bodies, a whole Arrow batch at a time.

All records of a batch advance together: each step reads the same field of
every record with a few array operations.  Records are flat; a field is a long,
int, string, bytes, boolean, double, float or bytes decimal, or a union of
these and null.  The schema comes with each record.  A record decodes if its
body uses exactly all its bytes and its values fit the columns they go to.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATS = {"double": ("<f8", pa.float64()), "float": ("<f4", pa.float32())}
KINDS = {"long", "int", "string", "bytes", "boolean", "null", *FLOATS}
ARROW_TYPES = {
    "long": pa.int64(), "integer": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64(), "float": pa.float32()
}


@lru_cache(maxsize=256)
def parse_schema(text: str) -> tuple[tuple[str, tuple], ...] | None:
    """Name and union branches of every field; each branch is its kind, and a decimal's precision and scale.  None if not understood."""
    try:
        schema = json.loads(text)
        fields = []
        for field in schema["fields"] if schema["type"] == "record" else [{}]:
            branches = []
            for t in field["type"] if isinstance(field["type"], list) else [field["type"]]:
                t = t if isinstance(t, dict) else {"type": t}
                decimal = t["type"] == "bytes" and t.get("logicalType") == "decimal"
                branches.append(("decimal", int(t.get("precision", 38)), int(t.get("scale", 0))) if decimal else (t["type"],))
                if t["type"] not in KINDS:
                    return None
            fields.append((field["name"], tuple(branches)))
    except (ValueError, KeyError, TypeError):
        return None
    return tuple(fields)


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def cast_where_possible(values: pa.Array, to: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """Values of another type, and which of them have one; halves are tried apart until the others are found."""
    try:
        return values.cast(to), np.ones(len(values), bool)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        if len(values) == 1:
            return pa.nulls(1, to), np.zeros(1, bool)
    half = len(values) // 2
    (a, a_fits), (b, b_fits) = (cast_where_possible(part, to) for part in (values[:half], values[half:]))
    return pa.concat_arrays([a, b]), np.concatenate([a_fits, b_fits])


class Bodies:
    """Record bodies, each read up to a position of its own.  ``good`` turns false at a record's first fault."""

    def __init__(self, column: pa.Array) -> None:
        binary = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
        self.data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.good = np.ones(len(binary), bool)

    def _require(self, rows: np.ndarray, holds: np.ndarray) -> None:
        self.good[rows[~holds]] = False

    def _fixed(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The next ``width`` bytes of each row; zeros where fewer are left."""
        left = self.end[rows] - self.at[rows] >= width
        self._require(rows, left)
        out = np.zeros((len(rows), width), np.uint8)
        out[left] = self.data[self.at[rows[left]][:, None] + np.arange(width)]
        self.at[rows[left]] += width
        return out

    def longs(self, rows: np.ndarray) -> np.ndarray:
        """Zig-zag numbers of up to ten bytes with seven bits each."""
        value, more = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for shift in range(0, 64, 7):
            byte = self._fixed(rows[more], 1)[:, 0].astype(np.uint64)
            value[more] |= (byte & np.uint64(127)) << np.uint64(shift)
            if shift == 63:  # one bit is left
                self._require(rows[more], byte <= 1)
            more = more[byte >= 128]
            if not len(more):
                break
        return ((value >> np.uint64(1)) ^ (np.uint64(0) - (value & np.uint64(1)))).view(np.int64)

    def spans(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of byte strings; a faulty one is empty."""
        lengths = self.longs(rows)
        holds = self.good[rows] & (lengths >= 0) & (lengths <= self.end[rows] - self.at[rows])
        self._require(rows, holds)
        starts, lengths = self.at[rows], np.where(holds, lengths, 0)
        self.at[rows] += lengths
        return starts, lengths

    def decimals(self, rows: np.ndarray, precision: int, scale: int) -> pa.Array:
        """Big-endian numbers of any length, as 16-byte little-endian ones."""
        starts, lengths = self.spans(rows)
        filled = lengths > 0
        sign = np.zeros(len(rows), np.uint8)
        sign[filled] = np.where(self.data[starts[filled]] >= 128, 255, 0)
        out = np.repeat(sign[:, None], 16, axis=1)
        for k in range(16):
            has = lengths > k
            out[has, k] = self.data[(starts + lengths - 1 - k)[has]]
        extra = np.maximum(lengths - 16, 0)  # these may only repeat the sign
        row = np.repeat(np.arange(len(rows)), extra)
        wrong = self.data[_places(starts, extra)] != sign[row]
        low, high = out.view("<u8")[:, 0], out.view("<i8")[:, 1]

        def below(n: int) -> np.ndarray:
            return (high < n >> 64) | ((high == n >> 64) & (low < np.uint64(n & (1 << 64) - 1)))

        limit = 10 ** min(precision, 38)
        fits = below(limit) & ~below(1 - limit) & ((high < 0) == (sign > 0)) & (np.bincount(row[wrong], minlength=len(rows)) == 0)
        self._require(rows, fits)
        out[~fits] = 0
        return pa.Array.from_buffers(pa.decimal128(min(precision, 38), scale), len(rows), [None, pa.py_buffer(out.tobytes())])

    def values(self, rows: np.ndarray, kind: str, *size: int) -> pa.Array:
        """The next value of each row."""
        if kind == "null":
            return pa.nulls(len(rows))
        if kind == "decimal":
            return self.decimals(rows, *size)
        if kind in FLOATS:
            layout, arrow = FLOATS[kind]
            return pa.array(self._fixed(rows, np.dtype(layout).itemsize).view(layout)[:, 0], arrow)
        if kind == "boolean":
            byte = self._fixed(rows, 1)[:, 0]
            self._require(rows, byte <= 1)
            return pa.array(byte == 1)
        if kind in ("long", "int"):
            numbers = self.longs(rows)
            if kind == "int":
                self._require(rows, numbers == numbers.astype(np.int32))
            return pa.array(numbers)
        starts, lengths = self.spans(rows)
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        binary = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[_places(starts, lengths)])])
        if kind == "bytes":
            return binary
        text, valid = cast_where_possible(binary, pa.large_string())
        self._require(rows, valid)
        return text


def decode_bodies(bodies: pa.Array, schemas: pa.Array, target: T.StructType) -> pa.StructArray:
    """A struct of ``_ok`` and the fields of ``target`` per body; all null where it does not decode."""
    types = {f.name: pa.decimal128(f.dataType.precision, f.dataType.scale) if isinstance(f.dataType, T.DecimalType) else ARROW_TYPES[f.dataType.typeName()] for f in target}
    found = {name: [pa.nulls(len(bodies), kind)] for name, kind in types.items()}
    read = Bodies(bodies)
    read.good &= bodies.is_valid().to_numpy(zero_copy_only=False) & schemas.is_valid().to_numpy(zero_copy_only=False)
    schemas = schemas.fill_null("").dictionary_encode()
    codes = schemas.indices.to_numpy()
    for code, text in enumerate(schemas.dictionary.to_pylist()):
        mine = np.flatnonzero((codes == code) & read.good)
        fields = parse_schema(text)
        if fields is None:
            read.good[mine] = False
            continue
        for name, branches in fields:
            mine = mine[read.good[mine]]
            branch = read.longs(mine) if len(branches) > 1 else np.zeros(len(mine), np.int64)
            read.good[mine[(branch < 0) | (branch >= len(branches))]] = False
            for k, kind in enumerate(branches):
                rows = mine[(branch == k) & read.good[mine]]
                if not len(rows):
                    continue
                values = read.values(rows, *kind)
                if name in types:
                    good = np.flatnonzero(read.good[rows])
                    values, fits = cast_where_possible(values.take(pa.array(good)), types[name])
                    read.good[rows[good[~fits]]] = False
                    place = np.full(len(bodies), -1)
                    place[rows[good]] = np.arange(len(good))
                    found[name].append(values.take(pa.array(place, mask=place < 0)))
        read.good[mine] &= read.at[mine] == read.end[mine]
    ok = pa.array(read.good)
    columns = [pc.if_else(ok, pc.coalesce(*found[name]), pa.scalar(None, kind)) for name, kind in types.items()]
    return pa.StructArray.from_arrays([ok, *columns], names=["_ok", *types])


def body_decoder(target: T.StructType):
    """A function of a body and its schema's text that gives ``_ok`` and the fields of ``target``.

    ``_ok`` is false when the body does not decode; fields missing from the
    writer's schema are null.
    """

    @F.arrow_udf(T.StructType([T.StructField("_ok", T.BooleanType()), *target.fields]))
    def decode(bodies: pa.Array, schemas: pa.Array) -> pa.Array:
        return decode_bodies(bodies, schemas, target)

    # evaluated once per row: keeps the optimizer from copying the call into
    # every expression that reads the decoded struct
    return decode.asNondeterministic()
