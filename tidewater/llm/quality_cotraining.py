"""Quality classifier by co-training two views of a page.

One classifier sees the words of a page, the other its metadata: source,
language, length and layout.  Both start from the labelled pages.  In each
round each of them scores all unlabelled pages and labels those it is surest
about, more in every round, and the other one learns from these.  Both are then
calibrated on labelled pages that neither has learned from, and their evidence
is added.

A classifier needs only the share that each feature has in good and in bad
pages.  Tasks sum these shares over the unlabelled pages, so any number of them
can teach.  At most ``LABELLED_ROWS`` labelled pages, chosen by a hash of their
id, are brought together; every page is scored over its whole text.  A null or empty text has no words, and its
metadata decides.  Without labels of both kinds all scores are 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read, stored
from tidewater.llm.texts import NOT_SPACE, Texts, mix, slices
from tidewater.llm.toxicity import held_out

LABELLED_ROWS = 5_000
BROADCAST_LABELS = 1_000_000  # ids; more are joined by shuffling
FEATURES = 1 << 18
ROUNDS = 3
CONFIDENT_SHARE = 0.1  # of the unlabelled pages that a view labels for the other; grows by as much per round
STEPS = 60
LEVELS = 1_000  # steps of sureness
WHOLE = 1 << 32  # a page, split evenly among its features; whole numbers add up alike in any order
KEEP_AT = 0.5
FACTS = ["lang", "source"]


@dataclass
class View:
    """Mean weight of a page's features as log-odds, with its calibration."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


Pages = tuple[np.ndarray, np.ndarray]  # feature ids of all pages, and where each page's begin


def _flat(parts: list[tuple[np.ndarray, np.ndarray]], n: int) -> Pages:
    ids, row = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(row, kind="stable")
    return (ids[order] % np.uint64(FEATURES)).astype(np.int32), np.searchsorted(row[order], np.arange(n + 1))


def content_view(texts: Texts) -> Pages:
    """Each word and its last three bytes."""
    words = texts.spans(NOT_SPACE)
    tail = np.maximum(words.starts, words.ends - 3)
    return _flat([(texts.hashes(words.starts, words.ends), words.row), (mix(texts.hashes(tail, words.ends)), words.row)], len(texts))


def metadata_view(texts: Texts, facts: list[list]) -> Pages:
    """Source, language, and length and layout in coarse steps."""
    n = len(texts)
    size = np.maximum(np.diff(texts.offsets), 1)
    words = np.maximum(texts.spans(NOT_SPACE).counts, 1)
    b = texts.data
    steps = [
        np.log2(size),
        np.log2(size / (1 + texts.count(b == 10))),
        2 * np.log2(size / words),
        20 * texts.count((b >= 65) & (b <= 90)) / size,
        20 * texts.count((b > 32) & (b < 127) & ~(((b | 32) >= 97) & ((b | 32) <= 122))) / size,
    ]
    columns = [np.array([hash_text(f"{k}={v}") for v in values], np.uint64) for k, values in enumerate(facts)]
    columns += [mix(np.floor(v).astype(np.int64).astype(np.uint64) + np.uint64(1000 * (k + 1))) for k, v in enumerate(steps)]
    return _flat([(c, np.arange(n)) for c in columns], n)


def hash_text(value: str) -> int:
    data = value.encode()
    return int(Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)])).hashes(np.array([0]), np.array([len(data)]))[0])


def margins(view: View, pages: Pages) -> np.ndarray:
    ids, first = pages
    total = np.concatenate(([0.0], np.cumsum(view.weights[ids], dtype=float)))
    return view.slope * (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1) + view.shift


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def take(pages: Pages, rows: np.ndarray) -> Pages:
    ids, first = pages
    sizes = np.diff(first)[rows]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + np.repeat(first[rows], sizes)
    return ids[at], np.concatenate(([0], ends)).astype(np.int64)


def feature_shares(pages: Pages, labels: np.ndarray) -> np.ndarray:
    """Per label and feature, the sum of the shares that the feature has in the pages."""
    ids, first = pages
    sizes = np.diff(first)
    share, label = np.repeat(WHOLE // np.maximum(sizes, 1), sizes), np.repeat(labels, sizes)
    return np.stack([np.bincount(ids[label == k], weights=share[label == k], minlength=FEATURES) for k in (0, 1)]).astype(np.int64)


def fit_view(shares: np.ndarray, pages: Pages, labels: np.ndarray) -> View:
    """Weights from the feature shares of all bad and good pages, then adaptive gradient steps on the labelled ones; both classes weigh the same."""
    rates = shares / np.maximum(shares.sum(axis=1, keepdims=True), 1)
    once = 2 / max(1, len(pages[0])) * len(labels) * WHOLE / max(1, shares.sum())  # one more occurrence of a feature
    view = View(np.log(rates[1] + once) - np.log(rates[0] + once))
    raw = margins(view, pages)
    # a page's features share its weight evenly, so a shift of all weights shifts its log-odds as much
    view.weights = (view.weights - (raw[labels == 1].mean() + raw[labels == 0].mean()) / 2) / max(raw.std(), 1e-9)
    ids, first = pages
    sizes = np.diff(first)
    weight = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum())
    seen = np.full(FEATURES, 1e-12)
    for _ in range(STEPS):
        miss = (chance(margins(view, pages)) - labels) * weight / np.maximum(sizes, 1)
        g = np.bincount(ids, weights=np.repeat(miss, sizes), minlength=FEATURES)
        seen += g * g
        view.weights -= 0.5 * g / np.sqrt(seen)
    return view


def calibrate(view: View, pages: Pages, labels: np.ndarray) -> None:
    """Fit slope and shift so that the view's chances match how often it is right."""
    raw, n = margins(view, pages), max(1, len(labels))
    slope, shift = 1.0, 0.0
    for _ in range(500):
        miss = chance(slope * raw + shift) - labels
        slope, shift = slope - 0.5 * ((miss * raw).sum() / n + 1e-3 * (slope - 1)), shift - 0.5 * miss.sum() / n
    view.slope, view.shift = max(slope, 0.0), shift


def cotrain(content: Pages, metadata: Pages, labels: np.ndarray, unlabelled: DataFrame) -> tuple[View, View, float]:
    """Fit both views on labelled pages and on what they teach each other.  Also returns the share of good pages, as log-odds."""
    check = np.arange(0, len(labels), 4)
    learn = np.setdiff1d(np.arange(len(labels)), check)
    views = [content, metadata]
    if len(np.unique(labels[learn])) < 2:
        return View(np.zeros(FEATURES)), View(np.zeros(FEATURES)), 0.0
    known = [take(v, learn) for v in views]
    own = np.stack([feature_shares(v, labels[learn]) for v in known])
    fitted = [fit_view(s, v, labels[learn]) for s, v in zip(own, known)]
    for step in range(1, ROUNDS + 1):
        taught = own + taught_shares(unlabelled, fitted, step * CONFIDENT_SHARE)
        fitted = [fit_view(s, v, labels[learn]) for s, v in zip(taught, known)]
    for view, pages in zip(fitted, views):
        calibrate(view, take(pages, check), labels[check])
    good = (labels == 1).mean()
    return fitted[0], fitted[1], float(np.log(good / (1 - good)))


def taught_shares(unlabelled: DataFrame, fitted: list[View], share: float) -> np.ndarray:
    """Feature shares, per view and label, of the pages that the other view is surest about: ``share`` of all."""
    shared = unlabelled.sparkSession.sparkContext.broadcast(fitted)

    def judged(batches):
        """Both views of some pages, and each view's labels and sureness; equally sure pages are ordered by a hash of their id."""
        for batch, texts in slices(batches):
            views = [content_view(texts), metadata_view(texts, _facts(batch))]
            odds = [margins(v, pages) for v, pages in zip(shared.value, views)]
            draw = mix(batch.column(batch.schema.get_field_index("doc_id")).to_numpy().astype(np.uint64) + np.uint64(1)) / 2.0**64
            yield views, [(m >= 0).astype(int) for m in odds], [np.floor(LEVELS * np.abs(2 * chance(m) - 1)) + np.minimum(draw, 1 - 1e-9) for m in odds]

    def levels(batches):
        n = np.zeros((2, LEVELS + 1), np.int64)
        for _, _, sure in judged(batches):
            n += [np.bincount(s.astype(int), minlength=LEVELS + 1) for s in sure]
        k, level = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(level), pa.array(n[k, level])], names=["view", "level", "n"])

    counts = np.zeros((2, LEVELS + 1), np.int64)
    for r in unlabelled.mapInArrow(levels, "view long, level long, n long").groupBy("view", "level").agg(F.sum("n").alias("n")).collect():
        counts[r["view"], r["level"]] = r["n"]
    least = []
    for n in counts:
        above = np.cumsum(n[::-1])[::-1]  # pages at a level or higher
        level = int(np.flatnonzero(above >= share * above[0])[-1])
        least.append(level + (above[level] - share * above[0]) / max(1, n[level]))

    def shares(batches):
        total = np.zeros((2, 2, FEATURES), np.int64)
        for views, labels, sure in judged(batches):
            for k in (0, 1):
                rows = np.flatnonzero(sure[k] >= least[k])
                total[1 - k] += feature_shares(take(views[1 - k], rows), labels[k][rows])
        at = np.flatnonzero(total.any(axis=1).reshape(-1))
        bad, good = total[:, 0].reshape(-1)[at], total[:, 1].reshape(-1)[at]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bad), pa.array(good)], names=["feature", "bad", "good"])

    sums = unlabelled.mapInArrow(shares, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    out = np.zeros((2, 2, FEATURES), np.int64)
    view, feature = np.divmod(sums["feature"].to_numpy(), FEATURES)
    out[view, 0, feature], out[view, 1, feature] = sums["bad"].to_numpy(), sums["good"].to_numpy()
    return out


def _facts(batch: pa.RecordBatch) -> list[list]:
    return [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in FACTS]


def collect_pages(sample: DataFrame) -> tuple[Pages, Pages, np.ndarray]:
    """Features and labels of a bounded sample ``(doc_id, text, lang, source, quality)``; the texts stay in the tasks."""

    def run(batches):
        for batch, texts in slices(batches):
            views = [content_view(texts), metadata_view(texts, _facts(batch))]
            lists = [pa.array([ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()) for ids, first in views]
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("doc_id")), *lists, batch.column(batch.schema.get_field_index("quality"))], names=["doc_id", "content", "metadata", "quality"])

    rows = sorted(sample.mapInArrow(run, "doc_id long, content binary, metadata binary, quality int").collect(), key=lambda r: (r["doc_id"], bytes(r["content"])))
    pages = []
    for view in ("content", "metadata"):
        ids = [np.frombuffer(r[view], np.int32) for r in rows]
        pages.append((np.concatenate([np.zeros(0, np.int32), *ids]), np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int64)))
    return pages[0], pages[1], np.array([r["quality"] for r in rows], int)


def score_pages(docs: DataFrame, content: View, metadata: View, prior: float) -> DataFrame:
    """Chance of good quality per page: from its content, its metadata, and both together."""
    shared = docs.sparkSession.sparkContext.broadcast((content, metadata, prior))

    def run(batches):
        for batch, texts in slices(batches):
            content, metadata, prior = shared.value
            a, b = margins(content, content_view(texts)), margins(metadata, metadata_view(texts, _facts(batch)))
            score = chance(a + b - prior)  # each view's log-odds already hold the prior
            columns = [batch.column(batch.schema.get_field_index("doc_id")), *map(pa.array, (chance(a), chance(b), score, score >= KEEP_AT))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "content_score", "metadata_score", "score", "kept"])

    return docs.select("doc_id", "text", *FACTS).mapInArrow(run, "doc_id long, content_score double, metadata_score double, score double, kept boolean")


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labelled ones is never learned from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", *FACTS)
    labels = read(spark, data_dir, "labels").where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).orderBy(*order).limit(LABELLED_ROWS)
    sample = docs.join(F.broadcast(known), "doc_id")
    ids = labels.select("doc_id").distinct()
    small = ids.count() <= BROADCAST_LABELS
    unlabelled = docs.where("doc_id is not null").join(F.broadcast(ids) if small else ids, "doc_id", "left_anti")
    if not small:
        unlabelled = stored(unlabelled, "unlabelled-pages")
    return score_pages(docs, *cotrain(*collect_pages(sample), unlabelled))
