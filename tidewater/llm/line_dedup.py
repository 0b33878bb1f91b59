"""Line deduplication with two Bloom filters.

The first filter holds line hashes seen in at least one document, the second
those seen in two or more.  Tasks build both over their own documents; merging
turns every bit that two tasks have set into a bit of the second filter.  Only
lines that the second filter lets through can be repeats, so only they are
shuffled, as 128-bit digests, to count their documents exactly and to pick the
first one.

The filters have a fixed size, so the broadcast is bounded.  The second one
travels compressed, segment by segment, because it is mostly zeros.  If a corpus
overfills them, more lines are shuffled; the result is the same.

A line's key is the line without white space at its ends, A-Z lower-cased.  A
null text is one empty line, and an empty key is never a repeat.  Every row
counts as a document; rows without an id keep all their lines and are not
counted.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read, stored
from tidewater.llm.texts import NOT_NEWLINE, NOT_SPACE, Texts, slices

FILTER_BITS = 1 << 28
SEGMENT_BITS = 1 << 20
PROBES = 2
READ_IN = 8  # parts in which the driver fetches the second filter
FLUSH_AT = 4_000_000  # hashes a task holds before it hands on its filters
WHITE = b" \t\n\r\x0b\x0c"


def line_key(line: bytes) -> bytes:
    return line.strip(WHITE).lower()


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(k) * step * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits.bit_length() + 1) for k in range(PROBES)])


def _keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row, hash and word count of each distinct key of each row (the first of equal ones)."""
    texts = texts.lower()
    lines, words = texts.spans(NOT_NEWLINE), texts.spans(NOT_SPACE)
    a, b = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    full = b > a
    start, end, row = words.starts[a[full]], words.ends[b[full] - 1], lines.row[full]
    n_words = (b - a)[full]
    points = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    long = points[end] - points[start] >= min_chars
    start, end, row, n_words = start[long], end[long], row[long], n_words[long]
    h = texts.hashes(start, end)
    _, first = np.unique(h + row.astype(np.uint64) * np.uint64(0xD1342543DE82EF95), return_index=True)
    first.sort()
    return start[first], end[first], row[first], h[first], n_words[first]


def repeated_filter(docs: DataFrame, min_chars: int = 1, bits: int = FILTER_BITS) -> dict[int, bytes]:
    """Compressed segments of the filter of keys that may stand in two or more documents."""
    segment = min(bits, SEGMENT_BITS)

    def build(batches):
        def rows(hashes):
            seen, n = np.unique(np.concatenate(hashes), return_counts=True)
            once, twice = (np.unique(_probes(x, bits)) for x in (seen, seen[n > 1]))
            ids = np.unique(once // np.uint64(segment))
            cut = [
                [(x[a:b] % np.uint64(segment)).astype(np.uint32).tobytes() for a, b in itertools.pairwise(_cuts(x, ids, segment))]
                for x in (once, twice)
            ]
            return pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(cut[0], pa.binary()), pa.array(cut[1], pa.binary())], names=["segment", "once", "twice"])

        held, n = [], 0
        for _, texts in slices(batches):
            held.append(_keys(texts, min_chars)[3])
            n += len(held[-1])
            if n >= FLUSH_AT:
                yield rows(held)
                held, n = [], 0
        if n:
            yield rows(held)

    def merge(batches):
        at, once, twice = None, None, None
        for batch in batches:
            for number, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                if number != at:
                    if at is not None:
                        yield _packed(at, twice)
                    at, once, twice = number, np.zeros(segment, bool), np.zeros(segment, bool)
                a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
                twice[a[once[a]]] = True
                twice[b] = True
                once[a] = True
        if at is not None:
            yield _packed(at, twice)

    parts = docs.where("doc_id is not null").select("text").mapInArrow(build, "segment long, once binary, twice binary")
    merged = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment long, bits binary")
    # read from the written rows: each part is a job of its own, and the merge has as many as there are shuffle partitions
    return {number: bytes(packed) for number, packed in stored(merged, "line-filter").coalesce(READ_IN).toLocalIterator()}


def filter_bits(segments: dict[int, bytes], bits: int) -> np.ndarray:
    """The whole filter, eight bits a byte."""
    out = np.zeros(bits // 8, np.uint8)
    size = min(bits, SEGMENT_BITS) // 8
    for number, packed in segments.items():
        out[number * size : (number + 1) * size] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return out


def _cuts(positions: np.ndarray, ids: np.ndarray, segment: int) -> np.ndarray:
    """Where the sorted positions of each segment begin and end."""
    return np.append(np.searchsorted(positions, ids * np.uint64(segment)), len(positions))


def _packed(number: int, bits: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([zlib.compress(np.packbits(bits, bitorder="little"), 1)])], names=["segment", "bits"])


def repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, bits: int = FILTER_BITS, passage_words: int | None = None) -> DataFrame:
    """``(doc_id, line, first)`` for every key that stands in at least ``min_docs`` documents.

    For keys of more than ``passage_words`` words, two documents are enough.
    ``line`` is the key's digest; ``first`` marks the document with the smallest id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, min_chars, bits))

    def suspects(batches):
        repeated = filter_bits(shared.value, bits)
        for batch, texts in slices(batches):
            start, end, row, h, n_words = _keys(texts, min_chars)
            hit = np.ones(len(h), bool)
            for p in _probes(h, bits):
                hit &= (repeated[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 == 1
            low = texts.lower().data.tobytes()
            found = [digest(low[a:b]) for a, b in zip(start[hit].tolist(), end[hit].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[hit])), pa.array(found, pa.binary()), pa.array(n_words[hit] > passage_words if passage_words is not None else np.zeros(len(found), bool))], names=["doc_id", "line", "passage"])

    seen = stored(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(suspects, "doc_id long, line binary, passage boolean"), "suspected-lines")
    common = seen.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"), F.first("passage").alias("passage"))
    common = common.where(F.col("n") >= F.when(F.col("passage"), min(2, min_docs)).otherwise(min_docs)).select("line", "first_doc")
    return seen.join(common, "line").select("doc_id", "line", (F.col("doc_id") == F.col("first_doc")).alias("first"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False, bits: int = FILTER_BITS, passage_words: int | None = None) -> DataFrame:
    """``docs`` with the lines of repeated keys removed, and columns ``n_lines`` and ``n_dropped``.

    ``keep_first`` spares the first such line of the first document.  Columns of
    ``docs`` that have the names of the new ones give way to them.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = repeated_lines(docs, min_docs, min_chars, bits, passage_words)
    per_doc = lines.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set(F.struct("line", "first")).alias("__lines"))
    joined = docs.join(per_doc, docs["doc_id"] == per_doc["__doc"], "left").drop("__doc")
    names = docs.columns

    def rewrite(batches):
        for batch in batches:
            texts = batch.column(names.index("text")).cast(pa.binary()).fill_null(b"")
            marked = batch.column(len(names))
            kept, n_lines, n_dropped = [], [], []
            for text, drop in zip(texts, marked):
                text = text.as_py()
                n_lines.append(text.count(b"\n") + 1)
                if not drop.is_valid:
                    kept.append(text)
                    n_dropped.append(0)
                    continue
                spare = {x["line"]: keep_first and x["first"] for x in drop.as_py()}
                left = []
                for line in text.split(b"\n"):
                    key = digest(line_key(line))
                    if key not in spare or spare[key]:
                        left.append(line)
                    if spare.get(key):
                        spare[key] = False
                kept.append(b"\n".join(left))
                n_dropped.append(n_lines[-1] - len(left))
            columns = [pa.array(kept, pa.binary()).cast(pa.string()) if n == "text" else batch.column(i) for i, n in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names=[*names, "n_lines", "n_dropped"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return joined.mapInArrow(rewrite, schema + ", n_lines long, n_dropped long")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents share: counts and the kept text's hash."""
    out = drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
