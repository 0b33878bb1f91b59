"""Runs: stretches of a text in which the same words come round again and again.

A run is a stretch of at least ``MIN_WORDS`` words that repeats its first
``period`` words at least ``MIN_REPEATS`` times and that no neighbouring word
continues.  Loops of generated text, pasted menus and stuck templates look so.

The words of a text are sorted as suffixes by prefix doubling, which also names
every block of 1, 2, 4, ... words.  A run whose period is between ``b`` and
``2 * b`` words holds an aligned block of ``b`` words that stands again one
period later, so each aligned block asks a wavelet tree over the suffix array
for its next occurrences in the neighbouring windows.  Occurrences in one
window form an arithmetic progression.  One or two of them are candidate
periods as they stand; of a longer progression only the distances between the
ends of the two stretches it repeats in can be periods, so every block has at
most a few candidates.  Extending them to both sides by block names gives exact
runs.

A null, empty or blank text has no words and no runs.  Repeated rows give
repeated results, and other columns pass through, unless a new one has their
name.  Very long texts are handled whole, with some 100 bytes of memory a word
where blocks repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import NOT_SPACE, Texts, map_texts, ngram_hashes

MIN_WORDS = 24
MIN_REPEATS = 3
BLOCK = 8  # a run of 24 words holds an aligned block of 8 words and its next occurrence


class WaveletTree:
    """An array, split by one bit of its values a level, for counts and ranks within slices."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~one)))))
            values = np.concatenate((values[~one], values[one]))

    def below(self, lo: np.ndarray, hi: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each slice ``lo:hi`` are less than ``bound``."""
        out = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            one = (bound >> bit & 1).astype(bool)
            a, b = zeros[lo], zeros[hi]
            out += np.where(one, b - a, 0)
            lo, hi = np.where(one, zeros[-1] + lo - a, a), np.where(one, zeros[-1] + hi - b, b)
        return out

    def ranked(self, lo: np.ndarray, hi: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in each slice."""
        out = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[lo], zeros[hi]
            one = rank >= b - a
            out |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            lo, hi = np.where(one, zeros[-1] + lo - a, a), np.where(one, zeros[-1] + hi - b, b)
        return out


class SuffixOrder:
    """The suffixes of several word sequences in order, and the names of their blocks.

    ``names[k][i]`` is the place in ``order`` where suffixes begin that share
    the first ``2 ** k`` words of suffix ``i``; ``sizes[k][i]`` is their number.
    Blocks that reach over the end of a sequence equal no other.
    """

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        self.order = np.argsort(words, kind="stable")
        name, size = np.empty(n, np.int32), np.empty(n, np.int32)
        self.names, self.sizes = [], []
        active, key, first = self.order, words[self.order], np.zeros(n, np.int64)
        while True:
            head = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
            count = np.diff(np.append(head, len(key)))
            name[active] = np.repeat(first[head] + head, count)
            size[active] = np.repeat(count, count)
            self.names.append(name.copy())
            self.sizes.append(size.copy())
            width = 1 << (len(self.names) - 1)
            active = self.order[np.flatnonzero(size[self.order] > 1)]
            if not len(active):
                return
            after = active + width
            key = name[active] * np.int64(n + 1) + np.where(after < n, name[np.minimum(after, n - 1)] + 1, 0)
            by_key = np.argsort(key, kind="stable")
            place = name[active] + _within(name[active])
            active, key = active[by_key], key[by_key]
            self.order[place] = active
            first = place - np.arange(len(place))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words the suffixes ``i`` and ``j`` have in common from their start."""
        n, out = len(self.order), np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.names))):
            a, b = i + out, j + out
            inside = np.maximum(a, b) < n
            out += (inside & (self.names[k][np.minimum(a, n - 1)] == self.names[k][np.minimum(b, n - 1)])).astype(np.int64) << k
        return out

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words before ``i`` equal those before ``j``."""
        out = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.names))):
            a, b = i - out - (1 << k), j - out - (1 << k)
            out += ((np.minimum(a, b) >= 0) & (self.names[k][np.maximum(a, 0)] == self.names[k][np.maximum(b, 0)])).astype(np.int64) << k
        return out


def _within(groups: np.ndarray) -> np.ndarray:
    """The place of each entry within its group of equal neighbours."""
    at = np.arange(len(groups))
    head = np.concatenate(([True], groups[1:] != groups[:-1]))
    return at - np.maximum.accumulate(np.where(head, at, 0))


def find_runs(words: np.ndarray) -> np.ndarray:
    """``(start, end, period)`` of all runs, by start and period.

    ``words`` holds one number a word; numbers of different texts differ, so
    that no run reaches over a text's end.
    """
    suffixes = SuffixOrder(words)
    base = BLOCK.bit_length() - 1
    if len(suffixes.names) <= base:
        return np.zeros((0, 3), np.int64)
    n = len(words)
    repeated = suffixes.sizes[base][suffixes.order] > 1
    kept = np.concatenate(([0], np.cumsum(repeated)))
    tree = WaveletTree(suffixes.order[repeated], n.bit_length())
    found = []
    for k in range(base, len(suffixes.names)):
        b = 1 << k
        block = np.arange(0, n, b)
        block = block[suffixes.sizes[k][block] > 1]
        lo = suffixes.names[k][block].astype(np.int64)
        lo, hi = kept[lo], kept[lo + suffixes.sizes[k][block]]
        for start, end in [(1, b), (b, 2 * b)] if k == base else [(b, 2 * b)]:
            before = tree.below(lo, hi, np.minimum(block + start, n))
            count = tree.below(lo, hi, np.minimum(block + end, n)) - before
            some = np.flatnonzero(count)
            i, count = block[some], count[some]
            first = tree.ranked(lo[some], hi[some], before[some])
            last = tree.ranked(lo[some], hi[some], before[some] + count - 1)
            found += [(i, first - i), (i, last - i)]
            many = count > 2
            i, first, step = i[many], first[many], (last - first)[many] // (count[many] - 1)
            # the stretch around the block that repeats every ``step`` words, and the one around the progression
            found.append((i, first - suffixes.common_before(first, first + step) - i + suffixes.common_before(i, i + step)))
            found.append((i, first + suffixes.common(first, first + step) - i - suffixes.common(i, i + step)))
    at, period = (np.concatenate(x) for x in zip(*found))
    possible = (period > 0) & (at + period < n)
    at, period = at[possible], period[possible]
    start = at - suffixes.common_before(at, at + period)
    end = at + period + suffixes.common(at, at + period)
    enough = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    runs = np.unique(np.stack((start, end, period), axis=1)[enough], axis=0)
    smallest = np.ones(len(runs), bool)  # the same stretch also repeats after multiples of its period
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def mark_runs(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to the rows of ``docs``; the text itself is dropped.

    ``runs`` holds start (a word number from 0), length and period, by start
    and period.  ``collapsed`` is the text without the words that repeat a
    run's first period, its words joined by single spaces.
    """

    def run(texts: Texts) -> dict:
        words = texts.spans(NOT_SPACE)
        h = texts.hashes(words.starts, words.ends)
        at = words.windows(BLOCK)
        blocks = ngram_hashes(h, at, BLOCK) + words.row[at].astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        by_hash = np.argsort(blocks)
        again = by_hash[1:][blocks[by_hash[1:]] == blocks[by_hash[:-1]]]
        looping = np.zeros(len(texts), bool)  # only texts in which some block of words repeats can hold a run
        looping[words.row[at[again]]] = True
        chosen = np.flatnonzero(looping[words.row])
        _, name = np.unique(h[chosen], return_inverse=True)
        runs = find_runs(words.row[chosen] * (np.int64(name.max(initial=0)) + 1) + name)
        starts, ends = chosen[runs[:, 0]], chosen[runs[:, 1] - 1] + 1
        change = np.zeros(len(h) + 1, np.int64)
        np.add.at(change, starts + runs[:, 2], 1)
        np.add.at(change, ends, -1)
        kept = np.cumsum(change)[:-1] == 0
        row = words.row[starts]
        whole = np.ones(len(texts), bool)
        whole[row] = False
        data, offsets = texts.data.tobytes(), texts.offsets.tolist()
        collapsed = []
        for r in range(len(texts)):
            if whole[r]:
                collapsed.append(b" ".join(data[offsets[r] : offsets[r + 1]].split()))
            else:
                left = words.first[r] + np.flatnonzero(kept[words.first[r] : words.first[r + 1]])
                collapsed.append(b" ".join([data[a:b] for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist())]))
        spans = pa.StructArray.from_arrays([pa.array(starts - words.first[row]), pa.array(ends - starts), pa.array(runs[:, 2])], names=["start", "length", "period"])
        return {
            "n_words": words.counts.astype(np.int64),
            "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)), spans),
            "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
        }

    return map_texts(docs, run, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    Among runs with equally many repeats the first one counts.
    """
    marked = mark_runs(docs.select("doc_id", "text"))
    # the exponent is negated, so that the least struct is the most repeated run
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("order"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n"))))
    return marked.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
