"""Whole texts as numpy arrays inside Spark tasks.

A task sees its documents as one UTF-8 byte buffer with row offsets.  Words,
lines and their 64-bit hashes are then computed for all rows at once, so the
cost per word is a few array operations instead of a Python call.

A null text counts as an empty one.  Texts are never cut: a slice holds whole
rows, as many as fit in ``SLICE_BYTES`` but at least one.  A longer text is
gone through in pieces of that size, so what it takes beyond its own bytes
grows with its words, by a few numbers each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
HASHES_AT_ONCE = 1 << 18

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)  # A-Z only
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
NOT_NEWLINE = _BYTES != 10
LETTER_OR_DIGIT = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)  # of lower-cased text

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20260601).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for places within a piece."""
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(SLICE_BYTES, b, np.uint64)))) for b in (_BASE, _INVERSE))


class Spans:
    """Byte spans ``starts[i]:ends[i]``, their row, and each row's first span."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> None:
        self.starts, self.ends = starts, ends
        self.first = np.searchsorted(starts, offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, n: int) -> np.ndarray:
        """Indices of the spans that begin a run of ``n`` spans within one row."""
        i = np.arange(max(0, len(self.starts) - n + 1))
        return i[self.row[i] == self.row[i + n - 1]] if len(i) else i


class Texts:
    """The texts of some rows: ``data[offsets[i]:offsets[i + 1]]`` is row ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        return Texts(LOWER[self.data], self.offsets)

    def spans(self, inside: np.ndarray) -> Spans:
        """Maximal runs of bytes for which the table ``inside`` is true."""
        starts, ends, last = [], [], False
        for at in range(0, len(self.data), SLICE_BYTES):
            w = inside[self.data[at : at + SLICE_BYTES]]
            apart = np.zeros(len(w), bool)  # from the byte before
            rows = self.offsets[np.searchsorted(self.offsets, at) : np.searchsorted(self.offsets, at + len(w))]
            apart[rows - at] = True
            before = np.concatenate(([last], w[:-1]))
            starts.append(np.flatnonzero(w & (~before | apart)) + at)
            ends.append(np.flatnonzero(before & (~w | apart)) + at)
            last = w[-1]
        ends.append(np.array([len(self.data)] if last else [], np.int64))
        return Spans(np.concatenate([*starts, ends[-1][:0]]), np.concatenate(ends), self.offsets)

    @cached_property
    def _sums(self) -> np.ndarray:
        return self._piece_sums(0)

    def _piece_sums(self, at: int) -> np.ndarray:
        """Hash sums of the piece that begins at byte ``at``, before each of its bytes and after the last."""
        piece = self.data[at : at + SLICE_BYTES]
        out = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * _powers()[0][: len(piece)], out=out[1:])
        return out

    def _sums_before(self, places: np.ndarray) -> np.ndarray:
        """Hash sums of all bytes before each of the ascending ``places``."""
        if len(self.data) <= SLICE_BYTES:
            return self._sums[places]
        out, done, total = np.empty(len(places), np.uint64), 0, 0
        for at in range(0, len(self.data), SLICE_BYTES):
            sums, scale = self._piece_sums(at), pow(_BASE, at, 1 << 64)
            to = int(np.searchsorted(places, at + len(sums) - 1, side="right"))
            out[done:to] = sums[places[done:to] - at] * np.uint64(scale) + np.uint64(total)
            done, total = to, (total + int(sums[-1]) * scale) % (1 << 64)
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each span's bytes, wherever the span stands.  Both arrays ascend."""
        out = self._sums_before(ends) - self._sums_before(starts)
        for at in range(0, max(1, len(self.data)), SLICE_BYTES):
            a, b = np.searchsorted(starts, (at, at + SLICE_BYTES))
            out[a:b] *= _powers()[1][starts[a:b] - at] * np.uint64(pow(_INVERSE, at, 1 << 64))
        return _in_parts(mix, out)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per row, how many of its bytes are flagged."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def sum_rows(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive positions ``first``; empty rows give 0."""
    total = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def _in_parts(fn: Callable[[np.ndarray], np.ndarray], values: np.ndarray) -> np.ndarray:
    """``fn`` of many values, some at a time, so that its intermediate arrays stay small."""
    if len(values) <= HASHES_AT_ONCE:
        return fn(values)
    out = np.empty(len(values), np.uint64)
    for at in range(0, len(values), HASHES_AT_ONCE):
        out[at : at + HASHES_AT_ONCE] = fn(values[at : at + HASHES_AT_ONCE])
    return out


def ngram_hashes(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive hashes that begin at each position ``at``."""

    def joined(at: np.ndarray) -> np.ndarray:
        out = np.full(len(at), n, np.uint64)
        for k in range(n):
            out = mix(out * np.uint64(_BASE) + hashes[at + k])
        return out

    return _in_parts(joined, at)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a column, in slices of whole rows with a bounded number of bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield Texts(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into slices of whole rows with a bounded number of text bytes."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(batch.schema.get_field_index(column)), limit):
            yield batch.slice(at, len(texts)), texts
            at += len(texts)


def map_texts(docs: DataFrame, fn: Callable[[Texts], dict], schema: str, text: str = "text") -> DataFrame:
    """Add columns computed from whole texts; ``fn`` gives one array per new column.

    ``docs`` should hold only the columns the caller needs.  The text itself
    is dropped; every other column passes through, unless a new one has its name.
    """
    added = StructType.fromDDL(schema)
    taken = {text.lower(), *(f.name.lower() for f in added)}
    keep = [f for f in docs.schema.fields if f.name.lower() not in taken]
    docs = docs.select(*(f"`{f.name}`" for f in keep), text)

    def run(batches):
        for batch, texts in slices(batches, text):
            new = fn(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(f.name)) for f in keep] + [v if isinstance(v, pa.Array) else pa.array(v) for v in new.values()],
                names=[f.name for f in keep] + list(new),
            )

    return docs.mapInArrow(run, StructType([*keep, *added]))
