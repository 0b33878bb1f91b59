"""Near-duplicate documents by MinHash bands and odd sketches.

Every document becomes the set of its word shingles.  Documents with equal
sets are one class from the start.  For the rest, one hash of each shingle
fills ``BINS`` minima; five neighbouring minima form a band, and documents that
share a band are candidates.  Samples of the set are folded into a parity bitmap
(an odd sketch): the number of ones in the exclusive-or of two bitmaps tells how
many samples differ, most precisely when few do, so candidates below the
threshold are dropped without their texts.  The samples are all shingles where
there are few enough, and the minima of finer ranges in longer texts.  What
remains is confirmed on the full shingle sets.

Candidates are never all pairs of a band.  First each document meets one
randomly chosen member per band, then the member that most others were linked
with, and its likeliest match is confirmed.  Only members that are still in
different components after that are compared with each other.

A null or empty text has no shingles and is linked with nothing; a text with
fewer words than a shingle is one shingle.  Rows without an id are kept and
linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import read, stored
from tidewater.llm.texts import NOT_SPACE, Texts, map_texts, mix, ngram_hashes, slices

WORDS = 5
SIMILARITY_PERCENT = 80
BINS = 128
BAND_ROWS = 5
BANDS = BINS // BAND_ROWS
SAMPLES = 1024  # ranges whose minima a long text's sketch holds
WHOLE_SETS = 4096  # shingles; up to here a sketch holds all of them
SKETCH_BITS = 2048
SKETCH_ROWS = 1024  # sketches made at a time
SURE = 4  # standard errors by which a pair may look less alike than the threshold; a group of two has no other link


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, and where each row's begin."""
    texts = texts.lower()
    words = texts.spans(NOT_SPACE)
    h = texts.hashes(words.starts, words.ends)
    at = words.windows(size)
    hashes, rows = [ngram_hashes(h, at, size)], [words.row[at]]
    for short in range(1, size):
        row = np.flatnonzero(words.counts == short)
        hashes.append(ngram_hashes(h, words.first[row], short))
        rows.append(row)
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    out, row = np.concatenate(hashes)[order], row[order]
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    return out[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def smallest_per_range(hashes: np.ndarray, first: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the smallest hash in each of ``ranges`` ranges, per row, and the range of every hash."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = row * ranges + (hashes >> np.uint64(64 - ranges.bit_length() + 1)).astype(np.int64)
    head = np.ones(len(place), bool)
    head[1:] = place[1:] != place[:-1]  # hashes ascend within a row
    return head, place


def minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest hash in each of ``BINS`` ranges, per row; an empty range borrows from the next full one."""
    n = len(first) - 1
    head, place = smallest_per_range(hashes, first, BINS)
    out, full = np.zeros(n * BINS, np.uint64), np.zeros(n * BINS, bool)
    out[place[head]], full[place[head]] = hashes[head], True
    out, full = out.reshape(n, BINS), full.reshape(n, BINS)
    at = np.where(np.tile(full, 2), np.arange(2 * BINS), 4 * BINS)
    near = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    away = np.where(near < 4 * BINS, near - np.arange(BINS), 0)
    return mix(np.take_along_axis(out, near % BINS, axis=1) + away.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _as_lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(np.ascontiguousarray(values).view(np.int64).reshape(-1)))


def _as_sketches(row: np.ndarray, samples: np.ndarray, has: np.ndarray) -> pa.Array:
    """Parity bitmaps of the samples of each row; null for rows outside ``has``."""
    out = []
    for at in range(0, len(has), SKETCH_ROWS):
        n = min(SKETCH_ROWS, len(has) - at)
        a, b = np.searchsorted(row, (at, at + n))
        bit = (mix(samples[a:b]) % np.uint64(SKETCH_BITS)).astype(np.int64)
        parity = np.bincount((row[a:b] - at) * SKETCH_BITS + bit, minlength=n * SKETCH_BITS) & 1
        out.append(np.packbits(parity.astype(np.uint8).reshape(n, -1), axis=1).view(np.int64)[has[at : at + n]])
    ends = np.concatenate(([0], np.cumsum(has))).astype(np.int32) * (SKETCH_BITS // 64)
    return pa.ListArray.from_arrays(pa.array(ends, mask=np.append(~has, False)), pa.array(np.concatenate(out).reshape(-1)))


def sketches(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """Shingle count, set fingerprint, band keys and odd sketches of every ``(doc_id, text)`` row.

    ``whole`` is the sketch of all shingles and ``sampled`` that of the minima.
    Texts of medium length have both, so that any two texts of similar length
    have one in common.
    """

    def run(texts: Texts) -> dict:
        hashes, first = shingle_sets(texts, size)
        low = minima(hashes, first)
        bands = np.stack([ngram_hashes(low.reshape(-1), np.arange(len(texts)) * BINS + b * BAND_ROWS, BAND_ROWS) for b in range(BANDS)], axis=1)
        n = np.diff(first)
        row = np.repeat(np.arange(len(n)), n)
        few, many = n <= WHOLE_SETS, 2 * n > WHOLE_SETS
        least = smallest_per_range(hashes, first, SAMPLES)[0] & many[row]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes)))), np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(~hashes))))
        return {
            "n_shingles": n.astype(np.int64),
            "set1": (total[0][first[1:]] - total[0][first[:-1]]).view(np.int64),
            "set2": (total[1][first[1:]] - total[1][first[:-1]]).view(np.int64),
            "bands": _as_lists(bands),
            "whole": _as_sketches(row[few[row]], hashes[few[row]], few),
            "sampled": _as_sketches(row[least], hashes[least], many),
        }

    return map_texts(docs.select("doc_id", "text"), run, "n_shingles long, set1 long, set2 long, bands array<long>, whole array<long>, sampled array<long>")


def differing_bits() -> Column:
    """Ones in the exclusive-or of the odd sketches of rows ``a`` and ``b``: of the whole sets where both have one."""

    def ones(sketch: str) -> Column:
        per_word = F.zip_with(f"a.{sketch}", f"b.{sketch}", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        return F.aggregate(per_word, F.lit(0), lambda total, n: total + n)

    return F.coalesce(ones("whole"), ones("sampled"))


def may_match(percent: int) -> Column:
    """Whether rows ``a`` and ``b`` may reach the similarity, by sizes and odd sketches."""
    t = percent / 100
    sizes = 100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles")
    # samples that only one side has, for a pair at the threshold, and their variance
    whole = F.col("a.whole").isNotNull() & F.col("b.whole").isNotNull()
    differing = F.when(whole, (F.col("a.n_shingles") + F.col("b.n_shingles")) * ((1 - t) / (1 + t))).otherwise(2 * SAMPLES * (1 - t))
    spread = F.when(whole, 0.0).otherwise(4 * SAMPLES * t * (1 - t))
    # each of them flips one bit; flips that meet cancel out
    left = F.exp(-2 * differing / SKETCH_BITS)
    ones = SKETCH_BITS / 2 * (1 - left)
    variance = F.greatest(SKETCH_BITS / 4 * (1 - left * left) - differing * left * left, F.lit(0.0)) + spread * left * left
    return sizes & (differing_bits() <= ones + SURE * F.sqrt(variance) + 1)


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough; other columns pass through."""
    names = pairs.columns

    def run(batches):
        for batch in batches:
            for part, left in slices(iter([batch]), "text_a"):
                for rows, right in slices(iter([part]), "text_b"):
                    # slicing by the second text may cut the first slice further
                    if len(rows) != len(left):
                        left = next(slices(iter([rows]), "text_a"))[1]
                    (x, i), (y, j) = shingle_sets(left, size), shingle_sets(right, size)
                    keep = []
                    for k in range(len(rows)):
                        p, q = x[i[k] : i[k + 1]], y[j[k] : j[k + 1]]
                        shared = len(np.intersect1d(p, q, assume_unique=True))
                        keep.append(100 * shared >= percent * (len(p) + len(q) - shared))
                    yield rows.select(names).filter(pa.array(keep))

    a, b = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").select(*names, "text_a", "text_b").mapInArrow(run, pairs.schema)


def near_duplicates(docs: DataFrame, size: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links of at least ``percent``
    percent similarity reach; the document of that id is the one kept.
    """
    docs = docs.select("doc_id", "text")
    all_sketches = stored(sketches(docs, size), "sketches")
    full = all_sketches.where("doc_id is not null and n_shingles > 0")
    classes = full.groupBy("set1", "set2").agg(F.min("doc_id").alias("rep"))
    one_each = full.join(classes.select(F.col("rep").alias("doc_id")), "doc_id").select("doc_id", "n_shingles", "bands", "whole", "sampled")

    members = one_each.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = stored(members.join(shared, ["band", "key"]), "shared-bands")
    candidates = stored(one_each.join(buckets.select("doc_id").distinct(), "doc_id"), "candidate-sketches")
    texts = stored(docs.join(candidates.select("doc_id"), "doc_id"), "candidate-texts")

    def likeliest(met: DataFrame) -> DataFrame:
        """Of the members that a document meets, the one whose sketch is closest."""
        left, right = candidates.drop("bands").alias("a"), candidates.drop("bands").alias("b")
        met = met.where("doc_id != pivot").select("doc_id", "pivot").distinct()
        met = met.join(left, F.col("a.doc_id") == met["doc_id"]).join(right, (F.col("b.doc_id") == F.col("pivot")) & may_match(percent))
        found = met.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), differing_bits().alias("bits"))
        return found.groupBy("a").agg(F.min_by("b", F.struct("bits", "b")).alias("b"))

    # first a random member per band, then the one that most documents were linked with: often their common source
    links = stored(confirm(likeliest(buckets), texts, size, percent), "confirmed-links")
    popular = links.groupBy(F.col("b").alias("doc_id")).agg(F.count("*").alias("n"))
    sources = buckets.join(popular, "doc_id").groupBy("band", "key").agg(F.max_by("doc_id", F.struct("n", "doc_id")).alias("pivot"))
    met = buckets.drop("pivot").join(sources, ["band", "key"])
    links = stored(links.union(confirm(likeliest(met), texts, size, percent)), "confirmed-links")
    groups = connected_components(links)

    # members of one band that are still apart; a pair counts in the first band that it shares
    placed = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band", "key")
    apart = stored(placed.join(mixed, ["band", "key"]).select("band", "key", "doc_id", "component").join(candidates, "doc_id"), "open-bands")
    earlier = F.exists(F.sequence(F.lit(0), F.col("a.band")), lambda k: (k < F.col("a.band")) & (F.get("a.bands", k) == F.get("b.bands", k)))
    same_band = (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
    across = apart.alias("a").join(apart.alias("b"), same_band & (F.col("a.component") > F.col("b.component")) & may_match(percent) & ~earlier)
    across = across.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.col("a.component").alias("group_a"), F.col("b.component").alias("group_b"))
    more = confirm(across, texts, size, percent).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    joined = connected_components(more).select(F.col("node").alias("group"), F.col("component").alias("whole"))

    placed = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn("group", F.coalesce("component", "rep"))
    placed = placed.join(joined, "group", "left").select("set1", "set2", F.coalesce("whole", "group").alias("component"))
    known = F.col("n_shingles") > 0
    out = all_sketches.select("doc_id", "n_shingles", "set1", "set2").join(placed, ["set1", "set2"], "left")
    component = F.when(known & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), size=4)
