"""Quality rules: does a text read more like trusted pages or like the raw corpus?

Two multinomials over hashed word 1- and 2-grams are counted over all
documents, one on trusted documents and one on the whole corpus.  A document's
score is the log-likelihood ratio of its n-grams, divided by their number, and
one fixed threshold decides every document.  Plain counts (repeats, symbols,
length) are reported beside it, and two base rules reject on them first.

A null or empty text has no words: its counts and score are 0 and it fails the
base rules.  A null id passes through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read
from tidewater.llm.texts import NOT_NEWLINE, NOT_SPACE, Spans, Texts, map_texts, ngram_hashes, slices, sum_rows

BUCKETS = 1 << 16
BROADCAST_LABELS = 1_000_000  # tens of MB; more labels are joined by shuffling the texts
SMOOTHING = 1.0
MIN_RATIO = -0.15  # mean log-likelihood ratio per n-gram, in nats
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _grams(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 1- and 2-grams, and the row of each."""
    h = texts.hashes(words.starts, words.ends)
    pairs = words.windows(2)
    buckets = np.concatenate((h, ngram_hashes(h, pairs, 2))) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate((words.row, words.row[pairs]))


def gram_counts(docs: DataFrame, trusted: str = "trusted", text: str = "text") -> DataFrame:
    """Occurrences per n-gram bucket in trusted documents and in all documents."""

    def run(batches):
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch, texts in slices(batches, text):
            good = batch.column(batch.schema.get_field_index(trusted)).fill_null(False).to_numpy(zero_copy_only=False)
            buckets, row = _grams(texts, texts.spans(NOT_SPACE))
            seen[1] += np.bincount(buckets, minlength=BUCKETS)
            seen[0] += np.bincount(buckets[good[row]], minlength=BUCKETS)
        at = np.flatnonzero(seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0][at]), pa.array(seen[1][at])], names=["bucket", "trusted", "raw"])

    per_task = docs.select(trusted, text).mapInArrow(run, "bucket long, trusted long, raw long")
    return per_task.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Smoothed log probability ratio per bucket; at most ``BUCKETS`` rows reach the driver."""
    seen = np.zeros((2, BUCKETS))
    for r in counts.collect():
        seen[:, r["bucket"]] = r["trusted"], r["raw"]
    if not seen[0].any():
        return np.zeros(BUCKETS)  # nothing is trusted: no evidence either way
    p = (seen + SMOOTHING) / (seen.sum(axis=1, keepdims=True) + SMOOTHING * BUCKETS)
    return np.log(p[0]) - np.log(p[1])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it stands in ``keys`` at least twice."""
    order = np.argsort(keys)
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def text_counts(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    """Counts that the base rules use and reports show."""
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    lines = texts.spans(NOT_NEWLINE)
    full = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    by_row = np.uint64(0x9E3779B97F4A7C15)
    line_keys = texts.hashes(lines.starts[full], lines.ends[full]) ^ (lines.row[full].astype(np.uint64) * by_row)
    row = lines.row[full]
    _, first = np.unique(line_keys, return_index=True)
    at = words.windows(3)
    again = at[_repeats(ngram_hashes(texts.hashes(words.starts, words.ends), at, 3) ^ (words.row[at].astype(np.uint64) * by_row))]
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[again + k] = True
    n = len(texts)
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": texts.count(in_word & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.count(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(row, minlength=n) - np.bincount(row[first], minlength=n),
        "n_repeat_words": sum_rows(covered, words.first),
    }


def score_quality(docs: DataFrame, ratios: np.ndarray, text: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts, score and verdict of every document; columns other than the text pass through."""
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(texts: Texts) -> dict:
        words = texts.spans(NOT_SPACE)
        out = text_counts(texts, words)
        buckets, row = _grams(texts, words)
        total = np.bincount(row, weights=table.value[buckets], minlength=len(texts))
        ratio = total / np.maximum(np.bincount(row, minlength=len(texts)), 1)
        failed = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
        return out | {"base_failed": failed, "ratio": ratio, "kept": ~failed & (ratio >= min_ratio)}

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, ratio double, kept boolean"
    return map_texts(docs, run, schema, text)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, log-likelihood ratio and verdict of every document.

    Documents labelled as good are the trusted target.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    good = read(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("trusted")).dropDuplicates(["doc_id"])
    small = good.count() <= BROADCAST_LABELS
    counts = gram_counts(docs.join(F.broadcast(good) if small else good, "doc_id", "left"))
    return score_quality(docs, log_ratios(counts))
