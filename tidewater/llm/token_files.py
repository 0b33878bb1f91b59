"""Token files: every document's ids in document order, one to four bytes each.

A block holds consecutive documents.  Its ids are replaced by their frequency
rank in the block, so common ids take one byte.  Ranks are written in as few
whole bytes as they need; the byte counts, two bits per id, stand apart in
control bytes, so a reader finds all lengths with one table lookup and no
branches.

Blocks are rows of a Parquet folder with the columns ``part`` and ``block``
(order), ``doc_ids``, ``lengths``, ``ranked_ids``, ``control`` and ``data``.
Parquet gives them what a bare file would lack: commits that survive retries,
and any store that Spark can reach.  Each block decodes on its own.

A null text is an empty one and holds only the end id.  Rows without an id
come first.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import read
from tidewater.llm.texts import slices
from tidewater.llm.tokens import SLICE_BYTES, text_encoder, tokenizer_definition
from tidewater.session import shared_dir

END_ID = 2
BLOCK_IDS = 4_000_000
WIDTHS = np.stack([(np.arange(256) >> (2 * k) & 3) + 1 for k in range(4)], axis=1).astype(np.uint8)  # bytes per id, by control byte
BLOCK = "part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, ranked_ids binary, control binary, data binary"


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(ranked ids, control bytes, data bytes)`` of a block's ids."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked), dtype=np.uint32)
    values = rank[ids]
    width = 1 + (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[: len(ids)] = width - 1
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    inside = np.arange(4, dtype=np.uint8) < width[:, None]
    return ranked.tobytes(), control.astype(np.uint8).tobytes(), values.astype("<u4").view(np.uint8).reshape(-1, 4)[inside].tobytes()


def decode_ids(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids of a block, by table lookup."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    start = np.cumsum(width, dtype=np.int64) - width
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = raw[start].astype(np.uint32)
    for k in range(1, int(width.max(initial=1))):
        values |= np.where(width > k, raw[start + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[values]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> str:
    """Write the ids of ``(doc_id, text)`` rows to token files at ``path``, in ascending id order."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def run(batches):
        encoder, part, block = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        held, names, lengths, size = [], [], [], 0

        def row():
            values = [part, block, size, names, lengths, *encode_ids(np.concatenate(held))]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=["part", "block", "n_ids", "doc_ids", "lengths", "ranked_ids", "control", "data"])

        for batch, texts in slices(batches, limit=SLICE_BYTES):
            (ids, ends), at = encoder.encode_all(texts, end_id), 0
            while at < len(texts):
                # up to the document that fills the block
                to = min(len(texts), int(np.searchsorted(ends, ends[at] + block_ids - size)))
                held.append(ids[ends[at] : ends[to]])
                names += batch.column(0).slice(at, to - at).to_pylist()
                lengths += np.diff(ends[at : to + 1]).tolist()
                size, at = size + len(held[-1]), to
                if size >= block_ids:
                    yield row()
                    held, names, lengths, size, block = [], [], [], 0, block + 1
        if held:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK).write.parquet(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: where its ids start among all ids, their number and their checksum."""
    blocks = spark.read.schema(BLOCK).parquet(path)

    def run(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ids = decode_ids(b["ranked_ids"], b["control"], b["data"], b["n_ids"]).tobytes()
                ends = np.cumsum(b["lengths"])
                crc = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), b["lengths"])]
                n = len(crc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b["part"]] * n, pa.int32()), pa.array([b["block"]] * n, pa.int32()), pa.array(b["doc_ids"], pa.int64()), pa.array(ends - b["lengths"]), pa.array(b["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                    names=["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    documents = blocks.mapInArrow(run, "part int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    sizes = blocks.select("part", "block", "n_ids")
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row per file
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before.alias("part_at"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = sizes.select("part", "block", within.alias("block_at")).join(parts, "part")
    return documents.join(starts, ["part", "block"]).select("doc_id", (F.col("part_at") + F.col("block_at") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back and report each document's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = write_token_files(read(spark, data_dir, "documents"), shared_dir(spark, "token-files"), tokenizer)
    return read_token_files(spark, path)
