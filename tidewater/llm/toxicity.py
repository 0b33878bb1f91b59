"""Toxic spans: a linear-chain conditional random field over the words of a text.

Labels say only which documents are toxic.  Words become labelled tokens in
two steps: a word form or word beginning that stands significantly more often
in toxic documents, and hardly ever in clean ones, is evidence; its tokens in
toxic documents get label 1, all other tokens label 0.  The field learns one
weight per hashed word feature and the four transitions.  Forward-backward
marginals then give each word's probability; a document's score is its highest
one, and neighbouring words above one half form an offending span.

The model is fitted on at most ``LABELLED_ROWS`` labelled documents, chosen by
a hash of their id.  Equal texts count once, as toxic if at least half of their
labels say so.  Every document is scored over its whole text.  A null or empty
text has no words and scores 0.  Without toxic examples all scores stay near 0.
Rows without an id and repeated rows are scored like any other; columns of the
documents that have the names of the new ones give way to them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import read, stored
from tidewater.llm.texts import LETTER_OR_DIGIT, Spans, Texts, map_texts, mix, slices

LABELLED_ROWS = 20_000
TRAINING_WORDS = 1_000_000
FEATURES = 1 << 20
PREFIX_BYTES = (4, 5, 6, 7, 8)
PIECE = 100  # words in a training sequence
EVIDENCE = 14.0  # nats by which a feature must prefer toxic documents
PURITY = 0.95  # share of toxic documents among those that hold the feature
SUPPORT = 0.03  # share of the toxic documents that hold it; a group of near copies stays below
STEPS = 40
NO_EVIDENCE = -12.0  # log-odds of every word when no document is toxic
REJECT_AT = 0.3


@dataclass
class TokenField:
    weights: np.ndarray
    bias: float
    transitions: np.ndarray


def word_features(texts: Texts, words: Spans) -> np.ndarray:
    """Feature ids of each word: the word itself and its beginnings (0: word too short)."""
    out = np.zeros((1 + len(PREFIX_BYTES), len(words.starts)), np.int32)
    room = np.uint64(FEATURES - 1)
    out[0] = 1 + texts.hashes(words.starts, words.ends) % room
    for k, size in enumerate(PREFIX_BYTES, 1):
        long = words.ends - words.starts >= size
        at = words.starts[long]
        out[k, long] = 1 + mix(texts.hashes(at, at + size) + np.uint64(k)) % room
    return out


def marginals(scores: np.ndarray, lengths: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward log-odds of label 1 and the probability of each word.

    ``scores`` holds the sequences one after the other.  All sequences step
    together, the longest first, so a step is one array operation.
    """
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(lengths) else np.zeros(0, np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    forward, backward = scores.astype(float), np.zeros(len(scores))
    e = np.exp(a)
    for t in range(1, longest):
        at = starts[: active[t]] + t
        odds = np.exp(np.clip(forward[at - 1], -50, 50))
        forward[at] += np.log((e[0, 1] + e[1, 1] * odds) / (e[0, 0] + e[1, 0] * odds))
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        odds = np.exp(np.clip(scores[at] + backward[at], -50, 50))
        backward[at - 1] = np.log((e[1, 0] + e[1, 1] * odds) / (e[0, 0] + e[0, 1] * odds))
    return forward, backward, 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))


def fit_field(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> TokenField:
    """Maximum likelihood by adaptive gradient steps over all sequences at once."""
    w, bias, a = np.zeros(FEATURES), -4.0, np.zeros((2, 2))
    seen_w, seen_b, seen_a = np.full(FEATURES, 1e-8), 1e-8, np.full((2, 2), 1e-8)
    if not labels.any():
        return TokenField(w, NO_EVIDENCE, a)
    joined = np.ones(len(labels), bool)
    joined[np.cumsum(lengths) - 1] = False  # the last word of a sequence has no next one
    left = np.flatnonzero(joined)
    observed = np.bincount(2 * labels[left] + labels[left + 1], minlength=4).reshape(2, 2)
    for _ in range(STEPS):
        w[0] = 0
        scores = np.full(len(labels), float(bias))
        for ids in features:  # one kind of feature at a time, so that memory stays small where the field is fitted
            scores += w[ids]
        forward, backward, p = marginals(scores, lengths, a)
        miss = p - labels
        pair = np.zeros((2, 2, len(left)))
        after = scores[left + 1] + backward[left + 1]
        for i in (0, 1):
            for j in (0, 1):
                pair[i, j] = a[i, j] + i * forward[left] + j * after
        pair -= pair.max(axis=(0, 1))
        np.exp(pair, out=pair)
        pair /= pair.sum(axis=(0, 1))
        expected = pair.sum(axis=2)
        g = 1e-3 * w
        for ids in features:
            g += np.bincount(ids, weights=miss, minlength=FEATURES)
        seen_w += g * g
        w -= 0.5 * g / np.sqrt(seen_w)
        seen_b += miss.sum() ** 2
        bias -= 0.5 * miss.sum() / np.sqrt(seen_b)
        ga = expected - observed
        seen_a += ga * ga
        a -= 0.1 * ga / np.sqrt(seen_a)
    w[0] = 0
    return TokenField(w, bias, a)


def _toxic_features(labelled: DataFrame) -> np.ndarray:
    """Features that speak for toxicity, judged by the documents they stand in."""

    def run(batches):
        seen = np.zeros((2, FEATURES), np.int64)
        for batch, texts in slices(batches):
            toxic = batch.column(batch.schema.get_field_index("toxic")).to_numpy()
            texts = texts.lower()
            words = texts.spans(LETTER_OR_DIGIT)
            ids = np.unique(words.row * np.int64(FEATURES) + word_features(texts, words))
            for label in (0, 1):
                seen[label] += np.bincount(ids[toxic[ids // FEATURES] == label] % FEATURES, minlength=FEATURES)
        at = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0][at]), pa.array(seen[1][at])], names=["feature", "clean", "toxic"])

    share, n_toxic = labelled.agg(F.avg("toxic"), F.sum("toxic")).first()
    if not share or share == 1:
        return np.zeros(0, np.int64)
    counts = labelled.mapInArrow(run, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    toxic, clean = F.col("toxic"), F.col("clean")
    n = toxic + clean
    gain = toxic * F.log(toxic / n / share) + F.when(clean > 0, clean * F.log(clean / n / (1 - share))).otherwise(0)
    strong = counts.where((F.col("feature") > 0) & (toxic >= PURITY * n) & (toxic >= SUPPORT * n_toxic) & (gain >= EVIDENCE)).select("feature")
    return np.array([r["feature"] for r in strong.collect()], np.int64)  # fewer than ``FEATURES``


def fit_toxicity(labelled: DataFrame) -> TokenField:
    """Fit the field on ``(text, toxic)`` rows; the caller bounds their number.

    One task fits it on about ``TRAINING_WORDS`` words and returns the weights.
    """
    known = labelled.select("doc_id", "text", F.col("toxic").cast("long").alias("toxic")).where("toxic in (0, 1)")
    once = known.groupBy("text").agg(F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("long").alias("toxic"))
    labelled = stored(once.select("doc_id", "text", "toxic"), "toxicity-labelled")
    strong = _toxic_features(labelled)

    def fit(batches):
        evidence = np.zeros(FEATURES, bool)
        evidence[strong] = True
        features, labels, lengths = [np.zeros((1 + len(PREFIX_BYTES), 0), np.int32)], [np.zeros(0, np.int64)], []
        for batch, texts in slices(batches):
            texts = texts.lower()
            words = texts.spans(LETTER_OR_DIGIT)
            toxic = batch.column(batch.schema.get_field_index("toxic")).to_numpy() == 1
            features.append(word_features(texts, words))
            labels.append((evidence[features[-1]].any(axis=0) & toxic[words.row]).astype(np.int64))
            for n in words.counts.tolist():
                lengths += [PIECE] * (n // PIECE) + ([n % PIECE] if n % PIECE else [])
        field = fit_field(np.concatenate(features, axis=1), np.concatenate(labels), np.array(lengths, np.int64))
        columns = [pa.array([x]) for x in (field.weights.astype(np.float32).tobytes(), float(field.bias), field.transitions.tobytes())]
        yield pa.RecordBatch.from_arrays(columns, names=["weights", "bias", "transitions"])

    # as many words of toxic as of clean documents, up to the bound on training words
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    earlier = Window.partitionBy("toxic").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    words_before = F.coalesce(F.sum(F.floor(F.length("text") / 6)).over(earlier), F.lit(0))
    chosen = labelled.withColumn("before", words_before).where(F.col("before") < TRAINING_WORDS // 2)
    rows = chosen.select("doc_id", "text", "toxic").repartition(1).sortWithinPartitions(F.desc("toxic"), *order)
    fitted = rows.mapInArrow(fit, "weights binary, bias double, transitions binary").first()
    if fitted is None:
        return TokenField(np.zeros(FEATURES, np.float32), NO_EVIDENCE, np.zeros((2, 2)))
    return TokenField(np.frombuffer(fitted["weights"], np.float32), fitted["bias"], np.frombuffer(fitted["transitions"]).reshape(2, 2))


def tag_toxicity(docs: DataFrame, field: TokenField, text: str = "text") -> DataFrame:
    """Score and offending spans (code point offsets) of every text; other columns pass through."""
    shared = docs.sparkSession.sparkContext.broadcast((field.weights, field.bias, field.transitions))

    def run(texts: Texts) -> dict:
        weights, bias, transitions = shared.value
        texts = texts.lower()
        words = texts.spans(LETTER_OR_DIGIT)
        scores = bias + weights[word_features(texts, words)].sum(axis=0, dtype=float)
        p = marginals(scores, words.counts, transitions)[2]
        score = np.zeros(len(texts))
        full = words.counts > 0
        if full.any():
            score[full] = np.maximum.reduceat(p, words.first[:-1][full])
        hot = np.flatnonzero(p >= 0.5)
        new = np.ones(len(hot), bool)
        new[1:] = (np.diff(hot) > 1) | (np.diff(words.row[hot]) > 0)
        last = np.append(new[1:], True) if len(hot) else new
        points = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
        row = words.row[hot[new]]
        base = points[texts.offsets[row]]
        spans = pa.StructArray.from_arrays([pa.array(points[words.starts[hot[new]]] - base), pa.array(points[words.ends[hot[last]]] - base)], names=["start", "end"])
        return {"score": score, "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)), spans)}

    return map_texts(docs, run, "score double, spans array<struct<start:long,end:long>>", text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out quarter, chosen by a hash of their id."""
    chosen = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, verdict and offending spans of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    field = fit_toxicity(labelled_sample(docs, read(spark, data_dir, "labels").select("doc_id", "toxic")))
    scored = tag_toxicity(docs, field)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"), "spans")
