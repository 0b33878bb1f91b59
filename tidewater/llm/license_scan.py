"""Licence statements in texts, by ordered signature rules.

A cheap keyword test picks the texts and rules worth trying.  Where detections
overlap, one that lies inside another is dropped: inside a longer one always,
inside an equally long one if its rule comes later.  The phrases of
``PHRASES`` are always reported.

Positions count words from 0.  A null or empty text has no words, no labels and
score 0.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.license_rules import PHRASES, SECTIONS
from tidewater.llm.tables import read
from tidewater.llm.texts import LETTER_OR_DIGIT, Texts, map_texts

Detection = tuple[int, int, str, float]  # first word, word after the last, label, strength

_GAPS = re.compile(rb"[^0-9a-z\x80-\xff]+")


def _compile(expression: str) -> re.Pattern:
    return re.compile(f" (?:{expression})(?= )".encode())


@cache
def rules() -> list[tuple[str, float, bytes, re.Pattern]]:
    """``(label, strength, keyword, expression)`` of every rule, in order; phrases come first."""
    out = [(label, 1.0, keyword.encode(), _compile(phrase)) for label, keyword, phrase in PHRASES]
    for strength, section in SECTIONS:
        for line in section.strip().splitlines():
            label, keyword, expression = (x.strip() for x in line.split(" | ", 2))
            out.append((label, strength, keyword.encode(), _compile(expression)))
    return out


@cache
def keywords() -> list[bytes]:
    """First words of the rules' keywords: what a raw text must contain."""
    return sorted({keyword.split()[0] for _, _, keyword, _ in rules()})


def suppress(found: list[Detection]) -> list[Detection]:
    """Drop detections inside longer ones, and later ones inside equal ones."""
    kept: list[Detection] = []
    end = -1
    for _, x in sorted(enumerate(found), key=lambda p: (p[1][0], -p[1][1], p[0])):
        if x[1] > end:  # starts no earlier than all kept ones, so it lies inside one unless it ends later
            kept.append(x)
            end = x[1]
    return kept


def find_licenses(text: bytes) -> tuple[list[Detection], list[Detection]]:
    """Phrases and other detections in one lower-cased text."""
    if not any(k in text for k in keywords()):
        return [], []
    words = b" " + _GAPS.sub(b" ", text).strip() + b" "
    found: list[list[Detection]] = [[], []]
    for number, (label, strength, keyword, expression) in enumerate(rules()):
        if keyword in words:
            for m in expression.finditer(words):
                first = words.count(b" ", 0, m.start())
                found[number >= len(PHRASES)].append((first, first + m[0].count(b" "), label, strength))
    return found[0], suppress(found[1])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Licence statements of every text; other columns pass through."""

    def run(texts: Texts) -> dict:
        texts = texts.lower()
        data, at = texts.data.tobytes(), texts.offsets.tolist()
        found = [find_licenses(data[a:b]) for a, b in zip(at[:-1], at[1:])]
        joined = lambda x: ",".join(sorted({d[2] for d in x}))
        return {
            "n_words": texts.spans(LETTER_OR_DIGIT).counts,
            "n_base": pa.array([len(base) for base, _ in found], pa.int64()),
            "first_word": pa.array([min((d[0] for d in base), default=None) for base, _ in found], pa.int64()),
            "last_word": pa.array([max((d[0] for d in base), default=None) for base, _ in found], pa.int64()),
            "base_labels": [joined(base) for base, _ in found],
            "labels": [joined(base + more) for base, more in found],
            "score": pa.array([max((d[3] for d in base + more), default=0.0) for base, more in found], pa.float64()),
        }

    return map_texts(docs, run, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double", text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
