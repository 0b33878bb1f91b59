"""Fingerprints against exact weighted similarity; all texts are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm.fingerprints import compare_versions, fingerprint, likeness


def similarity(a, b):
    a, b = (Counter((t or "").encode().lower().split()) for t in (a, b))
    union = sum((a | b).values())
    return sum((a & b).values()) / union if union else 1.0


def _likeness(spark, pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    made = rows.select("i", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    return [r[0] for r in made.orderBy("i").select(likeness(F.col("x"), F.col("y"))).collect()]


@pytest.mark.parametrize("vocabulary", [30, 10**6], ids=["repeated words", "single words"])
def test_likeness_is_weighted_similarity(spark, vocabulary):
    pick, pairs = random.Random(vocabulary), []
    for _ in range(400):
        words = [f"w{pick.randrange(vocabulary)}" for _ in range(300)]
        cut = pick.randrange(1, 200)
        pairs.append((" ".join(words[:200]), " ".join(words[cut : cut + pick.randrange(20, 100)])))
    misses = [got - similarity(a, b) for got, (a, b) in zip(_likeness(spark, pairs), pairs)]
    assert abs(sum(misses) / len(misses)) < 0.01
    assert max(map(abs, misses)) < 0.2  # over four standard errors


def test_odd_texts(spark, odd_texts):
    pairs = [(a, b) for a in odd_texts for b in odd_texts]
    for got, (a, b) in zip(_likeness(spark, pairs), pairs):
        assert got == pytest.approx(similarity(a, b), abs=0.2 if 0 < similarity(a, b) < 1 else 0)


def test_versions(spark):
    rows = spark.createDataFrame([(1, "One two", "one  TWO", "x"), (2, None, None, "")], "doc_id long, text string, edited string, other string")
    made = rows.withColumns({"fingerprint": fingerprint("text"), "next_fingerprint": fingerprint("other")})
    one, none = compare_versions(made).orderBy("doc_id").collect()
    assert (one.n_chars, one.near_edited, one.near_next) == (7, 1.0, 0.0)
    assert one.fingerprint == one.edited_fingerprint != none.fingerprint
    assert (none.n_chars, none.near_edited, none.near_next) == (0, 1.0, 1.0)
