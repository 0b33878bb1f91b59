"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its words, A-Z lower-cased, each with its
number of occurrences.  Every sample draws, for each word, two gamma variables
``c`` and ``r`` and an offset from the word's hash alone.  The offset and ``r``
cut the weights into steps of a logarithmic scale, and the step that holds the
word's weight divides ``c``; the word of the least result is the sample.  Two
texts agree in a sample with a probability equal to their generalised Jaccard
similarity: the sum over all words of the smaller weight, divided by that of
the greater one.

The variables are built from exponential ones in such a way that a word that
occurs once, as most do, needs the first of these only.  A result is the same
whenever word and step are, so a fingerprint keeps just a hash of each least
one.  ``likeness`` is the share of equal samples, with a standard error of at
most 0.045 at ``SAMPLES`` samples.

Equal texts have equal fingerprints.  A null, empty or blank text has no words:
its fingerprint equals that of other such texts and shares no sample with any
other.  Texts are sampled whole, however long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidewater.llm.texts import NOT_SPACE, Texts, mix, text_slices

SAMPLES = 128
TERMS_AT_ONCE = 1 << 12
TEXT_BYTES = 4 << 20  # in more text at a time, more words are repeated as often
_SEEDS = mix(np.arange(1, 1 + 3 * SAMPLES, dtype=np.uint64)).reshape(3, SAMPLES)
_FACTORS = mix(_SEEDS) | np.uint64(1)
_SCALE = 2.0**32


def _draw(words: np.ndarray, number: int) -> np.ndarray:
    """32 random bits for every word and sample, one row a word."""
    x = words[:, None] ^ _SEEDS[number]
    x *= _FACTORS[number]
    x >>= np.uint64(32)
    return x.astype(np.uint32)


def sample_values(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Every word's result in every sample, as 32 bits of its place in the exponential distribution."""
    first, second, third = (-np.log1p((-0.5 - _draw(words, k)) / _SCALE) for k in range(3))
    c = first + second
    rest = np.log(c / first)  # first / c is uniform and independent of c
    r = rest + third
    offset = third / r
    step = np.floor(np.log(weights[:, None]) / r + offset)
    value = c * np.exp(-r * (step + 1 - offset))  # for weight 1: first
    return np.minimum(-np.expm1(-value) * _SCALE, _SCALE - 1).astype(np.uint32)


def _lower(least: np.ndarray, row: np.ndarray, values: np.ndarray) -> None:
    """Put the smallest values of each row into ``least``; ``row`` ascends."""
    begin = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
    at = row[begin]
    least[at] = np.minimum(least[at], np.minimum.reduceat(values, begin, axis=0))


def least_values(texts: Texts) -> np.ndarray:
    """The least result of each sample, one row a text; the greatest possible one without words."""
    texts = texts.lower()
    words = texts.spans(NOT_SPACE)
    h = texts.hashes(words.starts, words.ends)
    order = np.lexsort((h, words.row))
    h, row = h[order], words.row[order]
    head = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (row[1:] != row[:-1])))) if len(h) else np.zeros(0, np.int64)
    weight = np.diff(np.append(head, len(h)))
    h, row = h[head], row[head]
    out = np.full((len(texts), SAMPLES), 0xFFFFFFFF, np.uint32)
    single = np.flatnonzero(weight == 1)
    for at in range(0, len(single), TERMS_AT_ONCE):
        some = single[at : at + TERMS_AT_ONCE]
        _lower(out, row[some], _draw(h[some], 0))
    repeated = np.flatnonzero(weight > 1)
    for at in range(0, len(repeated), 16 * TERMS_AT_ONCE):
        some = repeated[at : at + 16 * TERMS_AT_ONCE]
        # many texts repeat the same words as often
        _, first, term = np.unique(h[some] + weight[some].astype(np.uint64) * np.uint64(0xD1342543DE82EF95), return_index=True, return_inverse=True)
        values = np.concatenate([sample_values(h[some[k]], weight[some[k]]) for k in np.array_split(first, 1 + len(first) // TERMS_AT_ONCE)])
        for part in range(0, len(some), TERMS_AT_ONCE):
            _lower(out, row[some[part : part + TERMS_AT_ONCE]], values[term[part : part + TERMS_AT_ONCE]])
    return out


@F.arrow_udf(BinaryType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text column: two bytes a sample."""
    out = []
    for texts in text_slices(text, TEXT_BYTES):
        samples = (mix(least_values(texts).astype(np.uint64)) >> np.uint64(48)).astype("<u2")
        out += [x.tobytes() for x in samples]
    return pa.array(out, pa.binary())


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two fingerprints agree."""
    same = F.aggregate(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), F.lit(0), lambda n, k: n + (F.substring(a, 2 * k + 1, F.lit(2)) == F.substring(b, 2 * k + 1, F.lit(2))).cast("int"))
    return same / SAMPLES


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of every ``text`` and its ``edited`` version, and how like the text that version and another one are.

    ``fingerprint`` is that of the text and ``next_fingerprint`` that of any
    other text.  Further columns than ``doc_id`` are dropped.
    """
    edited = F.coalesce("edited", F.lit(""))
    made = texts.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"), fingerprint("edited").alias("edited_fingerprint"), "fingerprint", "next_fingerprint")
    # in a step of its own: within one, the new columns' names would hide the old ones from the comparison
    compared = made.withColumns({near: likeness(F.col("fingerprint"), F.col(other)) for near, other in (("near_edited", "edited_fingerprint"), ("near_next", "next_fingerprint"))})
    strings = [F.hex(c).alias(c) for c in ("fingerprint", "edited_fingerprint")]
    return compared.select("doc_id", "n_chars", "edited_sha256", *strings, "near_edited", "near_next")
