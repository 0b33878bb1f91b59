"""Runs against a direct search over all periods; the texts are made up for the tests."""

import random

import numpy as np

from tidewater.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, find_runs, mark_runs, run_report


def all_runs(words):
    """``(start, length, period)`` of every run, found by comparing the words with themselves at every distance."""
    period_of = {}
    for q in range(1, len(words) // MIN_REPEATS + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(MIN_WORDS, MIN_REPEATS * q):
                period_of.setdefault((at, end + q), q)
            at = end + 1
    return sorted(((s, e - s, q) for (s, e), q in period_of.items()), key=lambda r: (r[0], r[2]))


def looping_words(pick):
    words = []
    for _ in range(pick.randrange(1, 6)):
        few = pick.choice([1, 2, 3, 50])
        pattern = [pick.randrange(few) for _ in range(pick.randrange(1, 40))] * pick.randrange(1, 5) + [pick.randrange(3)]
        words += [pattern[i % len(pattern)] for i in range(pick.randrange(250))]
        words += [pick.randrange(pick.choice([2, 1000])) for _ in range(pick.randrange(60))]
    return words


def test_runs_of_number_sequences():
    pick = random.Random(5)
    for _ in range(300):
        words = looping_words(pick)
        assert [(s, e - s, p) for s, e, p in find_runs(np.array(words, np.int64)).tolist()] == all_runs(words)


def test_texts_in_one_table(documents, odd_texts):
    pick = random.Random(6)
    texts = odd_texts + [" \n".join(f"w{x}" for x in looping_words(pick)) for _ in range(60)] + ["go " * 30, "go " * 30, "go " * 23, "Go go " * 12]
    found = 0
    for row in mark_runs(documents(texts)).collect():
        words = [w.decode() for w in (texts[row.doc_id - 1] or "").encode().split()]
        runs = all_runs(words) if len(words) < 10_000 else [(0, 200_000, 997)]
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == runs
        again = {i for s, length, period in runs for i in range(s + period, s + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
        found += len(runs)
    assert found > 60


def test_most_repeated_run(documents):
    loop = "a b c " * 8 + "x " + "d e " * 12 + "y " + "f g " * 12
    got = run_report(documents([loop, "nothing repeats here", None])).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [(3, 25, 24, 2, 12000), (0, None, None, None, None), (0, None, None, None, None)]
    assert run_report(documents([])).count() == 0
