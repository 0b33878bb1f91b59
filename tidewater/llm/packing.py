"""Pack documents into fixed-length training sequences as a cutting-stock problem.

A document's ids are cut into full sequences and one shorter rest.  The rests'
lengths form a histogram of at most ``size - 1`` bars, however many documents
there are.  A linear program over patterns (which lengths share a sequence)
covers it; new patterns come from a knapsack dynamic program over the current
prices, until the padding left is negligible.  Whole uses of each pattern are
kept, what rounding leaves over is packed greedily, and the documents of each
length, in ranked order, take the places that the patterns offer.

A sequence is padded to ``size``, except when its ids end at a power of two.
A null text is empty and holds only the end id.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import read, stored
from tidewater.llm.texts import slices
from tidewater.llm.tokens import SLICE_BYTES, text_encoder, tokenizer_definition

SIZE = 1024
END_ID = 0
WASTE = 1e-3  # padding share, or distance from the best plan, at which the linear program stops
MAX_PIVOTS = 500
RANKED_TOGETHER = 20_000  # pieces of one length ranked in one group, on average

Pattern = tuple[tuple[int, int], ...]  # (length, copies), longest first


def padded_size(fill: np.ndarray | int, size: int = SIZE) -> np.ndarray:
    fill = np.asarray(fill)
    return np.where((fill & (fill - 1)) == 0, fill, size)


def fullest_pattern(demand: dict[int, int], size: int) -> Pattern:
    """The fullest sequence that holds the longest piece left and no more pieces than there are."""
    longest = max(demand)
    items, reach = [], [1]
    for length in sorted(demand, reverse=True):
        copies, step = min(demand[length] - (length == longest), (size - longest) // length), 1
        while copies > 0 and not reach[-1] >> (size - longest) & 1:
            take = min(step, copies)
            items.append((length, take))
            reach.append((reach[-1] | reach[-1] << (length * take)) & ((1 << (size - longest + 1)) - 1))
            copies, step = copies - take, step * 2
    left, chosen = reach[-1].bit_length() - 1, {longest: 1}
    for (length, take), before in zip(reversed(items), reversed(reach[:-1])):
        if not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + take
            left -= length * take
    return tuple(sorted(chosen.items(), reverse=True))


def greedy_patterns(demand: dict[int, float], size: int, whole: bool) -> list[tuple[Pattern, float]]:
    """Fullest patterns first; each is used until one of its lengths runs out.

    Fractional uses drop exactly one length per pattern, so the patterns are
    as many as the lengths and linearly independent.
    """
    left, out = dict(demand), []
    while left:
        pattern = fullest_pattern({k: max(1, int(v)) if whole else size for k, v in left.items()}, size)
        uses = min(left[length] // copies if whole else left[length] / copies for length, copies in pattern)
        out.append((pattern, uses))
        spent = min(pattern, key=lambda p: left[p[0]] / p[1])[0]
        for length, copies in pattern:
            left[length] = max(0, left[length] - copies * uses)
        for length in [k for k, v in left.items() if not v] if whole else [spent]:
            del left[length]
    return out


def best_fills(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: the highest total price of pieces that fill exactly ``f``, and the last piece taken.

    ``prices[length]`` is minus infinity where there is no such piece.
    """
    best, last = np.full(len(prices), -np.inf), np.zeros(len(prices), int)
    best[0] = 0.0
    for fill in range(1, len(prices)):
        total = prices[1 : fill + 1] + best[fill - 1 :: -1][:fill]
        last[fill] = at = int(total.argmax()) + 1
        best[fill] = total[at - 1]
    return best, last


def read_pattern(fill: int, last: np.ndarray) -> Pattern:
    pieces: dict[int, int] = {}
    while fill:
        length = int(last[fill])
        pieces[length] = pieces.get(length, 0) + 1
        fill -= length
    return tuple(sorted(pieces.items(), reverse=True))


def plan_patterns(demand: dict[int, int], size: int = SIZE) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, covering ``demand`` (pieces per length) exactly."""
    if not demand:
        return []
    lengths = np.array(sorted(demand, reverse=True))
    place = {int(x): i for i, x in enumerate(lengths)}
    total = float(sum(k * v for k, v in demand.items()))

    def column(pattern):
        a = np.zeros(len(lengths))
        for length, copies in pattern:
            a[place[length]] = copies
        return a

    def cost(pattern):
        return 1.0 + float(padded_size(sum(length * copies for length, copies in pattern), size))

    # each greedy pattern uses up one length, so together they are a feasible basis
    basis = [p for p, _ in greedy_patterns(demand, size, whole=False)]
    inverse = np.linalg.inv(np.stack([column(p) for p in basis], axis=1))
    costs = np.array([cost(p) for p in basis])
    uses = inverse @ np.array([demand[int(x)] for x in lengths], float)
    fill_costs = 1.0 + padded_size(np.arange(1, size + 1), size)
    for _ in range(MAX_PIVOTS):
        if costs @ uses - uses.sum() <= total * (1 + WASTE):
            break
        prices = np.full(size + 1, -np.inf)
        prices[lengths] = costs @ inverse
        best, last = best_fills(prices)
        if (best[1:] / fill_costs).max() <= 1 + WASTE:  # no plan can cost less than this share of the present one
            break
        pattern = read_pattern(int((best[1:] - fill_costs).argmax()) + 1, last)
        change = inverse @ column(pattern)
        ratio = np.where(change > 1e-9, np.maximum(uses, 0) / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        uses = uses - step * change
        uses[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        basis[out], costs[out] = pattern, cost(pattern)
    left, plan = dict(demand), []
    for pattern, n in zip(basis, np.floor(uses + 1e-9).astype(int).tolist()):
        n = min([max(n, 0), *(left[length] // copies for length, copies in pattern)])
        if n:
            plan.append((pattern, n))
            for length, copies in pattern:
                left[length] -= n * copies
    return plan + [(p, int(n)) for p, n in greedy_patterns({k: v for k, v in left.items() if v}, size, whole=True)]


def cut_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """Full pieces and the rest of every document, with a checksum of each piece's ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def run(batches):
        encoder = text_encoder(shared.value)
        for batch, texts in slices(batches, limit=SLICE_BYTES):
            ids, ends = encoder.encode_all(texts, end_id)
            n = np.diff(ends)
            pieces = -(-n // size)
            row = np.repeat(np.arange(len(n)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length, at = np.minimum(size, n[row] - start), ends[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            columns = [pa.array(c, pa.int64()) for c in (start, length, crc, n[row])]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def place_pieces(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` ids."""
    demand = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    full = demand.pop(size, 0)
    plan = plan_patterns(demand, size) + ([(((size, 1),), full)] if full else [])
    # places of each length in order: (length, first rank, copies per sequence, first sequence, offset)
    taken, sequence, places = dict.fromkeys([*demand, size], 0), 0, []
    for pattern, n in plan:
        offset = 0
        for length, copies in pattern:
            places.append((length, taken[length], copies, sequence, offset))
            taken[length] += n * copies
            offset += length * copies
        sequence += n
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    # rank the pieces of a length in groups, so that a very common length is not ranked in one task
    groups = 1 + (sum(demand.values()) + full) // RANKED_TOGETHER
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    by_length = Window.partitionBy("length").orderBy("group")
    before = grouped.groupBy("length", "group").count().select("length", "group", (F.sum("count").over(by_length) - F.col("count")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start")) - 1
    ranked = grouped.withColumn("rank", rank).join(before, ["length", "group"]).withColumn("rank", F.col("rank") + F.col("before"))

    def run(batches):
        places = shared.value
        keys = (places[:, 0] << 45) + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 45) + rank, side="right") - 1
            _, first, copies, sequence, offset = places[at].T
            turn, slot = np.divmod(rank - first, copies)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + slot * length)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.select(*columns, "rank").mapInArrow(run, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """Every id of every document in exactly one place of one sequence; one row per piece."""
    return place_pieces(stored(cut_pieces(docs, tokenizer, size, end_id), "packing-pieces"), size)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, data_dir, "documents"), tokenizer)
